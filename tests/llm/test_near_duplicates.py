"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest

from tallyline.llm import near_duplicates, queries
from tallyline.llm.near_duplicates import (
    MinMaxHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.helpers import assert_rows_equal
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_text,
    documents,
    is_similar,
    assign_doc_ids,
    generate_text,
)


def reference_duplicate_clusters(docs: list[tuple], length: int) -> list[tuple]:
    shingle_sets = []
    for words in (corpus.split_words(corpus.lowercase_ascii(text)) for _, text in docs):
        starts = range(max(len(words) - length + 1, bool(words)))
        shingle_sets.append(
            frozenset(tuple(words[start : start + length]) for start in starts)
        )
    clusters = {doc_id: {doc_id} for doc_id, _ in docs}
    for ((a, _), left), ((b, _), right) in combinations(zip(docs, shingle_sets), 2):
        if (
            None not in (a, b)
            and clusters[a] is not clusters[b]
            and is_similar(left, right)
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles), min(clusters[doc_id]), doc_id == min(clusters[doc_id]))
        for (doc_id, _), shingles in zip(docs, shingle_sets)
    ]


@pytest.mark.parametrize(("length", "block_size"), [(2, 4), (5, 1024)])
def test_clusters_match_pairwise_reference(spark, length, block_size):
    rng = random.Random(length)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 80)
    long_text = generate_text(rng, 30_000)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 10 // length))
    texts = [
        *(mutate_text(rng, original, rng.randrange(20 // length)) for _ in range(90)),
        *(f"{passage} {generate_text(rng, rng.randrange(5, 30))}" for _ in range(40)),
        *chain,
        *[
            long_text,
            mutate_text(rng, long_text, 100),
            original.upper(),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ],
    ]
    docs = assign_doc_ids(texts, seed=1)
    docs += [docs[0], (None, original), (10**15, chain[0]), (10**15, passage)]
    result_df = find_near_duplicates(
        documents(spark, docs), MinMaxHash(shingle_words=length), block_size
    )
    assert_rows_equal(result_df, reference_duplicate_clusters(docs, length))


def test_keeps_one_document_per_cluster_with_inclusive_threshold(spark):
    def build_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    expected = [
        (1, build_text("a", 80)),
        (3, build_text("b", 79)),
        (4, build_text("b", 100)),
        (5, None),
        (6, None),
        (None, "x"),
    ]
    docs_df = documents(spark, [*expected, (2, build_text("a", 100)), expected[0]])
    assert_rows_equal(drop_near_duplicates(docs_df), documents(spark, expected))


def test_comparisons_scale_linearly_for_large_clusters_and_shared_passages(
    spark, monkeypatch
):
    rng = random.Random(3)
    tile_sizes = []
    find_edges = near_duplicates._EdgeFinder._links
    original = generate_text(rng, 150)
    passage = generate_text(rng, 150)
    non_duplicates = [f"{passage} {generate_text(rng, 45, 10**6)}" for _ in range(1500)]
    docs = assign_doc_ids(
        [*(mutate_text(rng, original, 1) for _ in range(2000)), *non_duplicates]
    )

    def find_edges_spy(edge_finder, tiled_df, node):
        tile_sizes.extend(
            row["count"] for row in tiled_df.groupBy("tile").count().collect()
        )
        return find_edges(edge_finder, tiled_df, node)

    monkeypatch.setattr(near_duplicates._EdgeFinder, "_links", find_edges_spy)
    assert find_near_duplicates(documents(spark, docs), block_size=50).filter(
        "kept"
    ).count() == 1 + len(non_duplicates)
    assert sum(tile_sizes) < 3 * len(docs) and max(tile_sizes) < 150


def test_task_retry_with_reordered_rows_produces_same_edges():
    rng = random.Random(4)
    original = generate_text(rng, 200)
    rows = [
        {"tile": 1, "node": node, "text": mutate_text(rng, original, 1)}
        for node in (5, 3, 9)
    ]
    for permutation in permutations(
        [*rows, {"tile": 1, "node": 2, "text": generate_text(rng, 200)}]
    ):
        edges = near_duplicates._build_spanning_forest(
            pa.RecordBatch.from_pylist(list(permutation)), MinMaxHash()
        )
        assert edges.sort_by("b").to_pydict() == {"a": [3, 3], "b": [5, 9]}


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hasher = MinMaxHash(shingle_words=1, bands=2000)
    texts = [" ".join(map(str, range(start, start + 90))) for start in (0, 10)]
    signatures = hasher.signatures(hasher.shingles(pa.array(texts)))
    matches = signatures[:, 0] == signatures[:, 1]
    assert matches.mean(axis=0) == pytest.approx([0.8, 0.8], abs=0.015)
    assert np.all(matches.reshape(-1, 8), axis=1).mean() == pytest.approx(
        0.8**8, abs=0.025
    )
    assert MinMaxHash().miss_probability(0.8) < 1e-5


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_groups_query_matches_reference(spark, small_dir):
    expected = reference_duplicate_clusters(corpus.read_documents(small_dir), 2)
    assert_rows_equal(queries.near_duplicate_groups(spark, str(small_dir)), expected)
