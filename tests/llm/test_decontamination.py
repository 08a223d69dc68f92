"""Test benchmark decontamination against a brute-force n-gram search. All benchmark items are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row

from tallyline.llm import decontamination, queries
from tallyline.llm.support.words import ALPHANUMERIC, WordSpans
from tests.helpers import assert_rows_equal, create_df, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    assign_doc_ids,
    generate_text,
    read_documents,
)

ITEM_SCHEMA = "item_id bigint, text string"


def reference_contamination_search(
    docs: list[tuple], items: list[tuple]
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    ngram_index, results = defaultdict(set), []
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in docs):
        candidates = [
            (start, tuple(words[start : start + n]))
            for n in lengths
            for start in range(len(words) - n + 1)
        ]
        matches = [
            (start, ngram) for start, ngram in candidates if ngram in ngram_index
        ]
        hit_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        ids = sorted(
            {item_id for _, ngram in matches for item_id in ngram_index[ngram]}
        )
        results.append(
            (doc_id, len(words), len(hit_positions), ids, bool(hit_positions))
        )
    return results


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_BYTES, 1000])
def test_contamination_matches_brute_force_search(spark, index_bytes):
    rng = random.Random(1)
    items = list(
        enumerate(
            [
                *(generate_text(rng, size, 40) for size in range(2, 30)),
                *EDGE_CASE_TEXTS[:5],
            ]
        )
    )
    items += [(100, items[20][1]), (None, items[21][1]), items[22], (3, "é ß")]
    texts = [generate_text(rng, 30_000, 40), *EDGE_CASE_TEXTS]
    for _, text in items[:28] * 4:
        passage = rng.choice([" ", ", ", "_\n"]).join(
            text.upper().split()[rng.randrange(2) :]
        )
        texts.append(
            f"{generate_text(rng, rng.randrange(3))} {passage} {generate_text(rng, rng.randrange(3))}"
        )
    docs = [*assign_doc_ids(texts), (None, texts[-1]), (None, texts[-1])]
    result_df = decontamination.find_contamination(
        documents(spark, docs), create_df(spark, ITEM_SCHEMA, items), 10, index_bytes
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        reference_contamination_search(docs, items),
    )


def test_hash_collision_does_not_cause_false_positive(monkeypatch):
    monkeypatch.setattr(
        WordSpans,
        "_hashes",
        property(lambda words: np.ones(len(words.starts), np.uint64)),
    )
    index = decontamination._BenchmarkIndex.of(
        [Row(item_id="a", text="x y"), Row(item_id="b", text="y z")], 10
    )
    matches = index.occurrences(
        WordSpans.split(pa.array(["p q y z"]), ALPHANUMERIC), index.windows[0]
    )
    assert [(starts.tolist(), ids) for starts, ids in matches] == [([2], {"b"})]


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = create_df(spark, ITEM_SCHEMA, [(1, "what is é?")])
    clean_docs = [(2, "what is"), (3, "é"), (4, None)]
    docs_df = documents(
        spark, [(1, "😀 ß: WHAT, is é! then what is é what is é"), *clean_docs]
    )
    assert_rows_equal(
        decontamination.remove_contaminated_spans(docs_df, benchmark_df),
        documents(spark, [(1, "😀 ß: ! then "), *clean_docs]),
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert_rows_equal(clean_df, documents(spark, clean_docs))
    assert "Exchange" not in get_physical_plan(clean_df)


def test_handles_empty_inputs(spark):
    assert (
        decontamination.drop_contaminated(
            documents(spark, [(1, "a")]), create_df(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        decontamination.drop_contaminated(
            documents(spark, []), create_df(spark, ITEM_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )


def test_benchmark_contamination_query_matches_reference(spark, small_dir):
    items = spark.read.parquet(str(small_dir / "benchmark.parquet")).collect()
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, ids, is_contaminated in reference_contamination_search(
            read_documents(small_dir), items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, str(small_dir)), expected)
