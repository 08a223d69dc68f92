"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random

import pytest

from tallyline.llm import queries
from tallyline.llm.line_dedup import keep_new_lines, remove_similar_lines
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


def reference_line_dedup(
    docs: list[tuple], threshold_percent: int = 80, min_words: int = 1
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        lines, removed_indices = text.split("\n") if text else [], []
        for index, line in enumerate(lines):
            if (
                len(
                    words := frozenset(corpus.split_words(corpus.lowercase_ascii(line)))
                )
                >= min_words
            ):
                removed_indices += [index] * any(
                    is_similar(words, previous, threshold_percent) for previous in seen
                )
                seen.add(words)
        deduped_text = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results.append(
            (doc_id, deduped_text, len(lines), len(removed_indices), removed_indices)
        )
    return results


@pytest.mark.parametrize(
    ("percent", "min_words", "block_size"), [(80, 1, 2), (60, 3, 1024)]
)
def test_removes_lines_similar_to_earlier_lines(spark, percent, min_words, block_size):
    rng = random.Random(percent)
    originals = [
        generate_text(rng, size) for size in (5, 10, 10, 25, 50, 50, 60, 200, 1500)
    ]
    lines = [generate_text(rng, rng.randrange(12), 15) for _ in range(300)]
    for original in rng.choices(originals, k=500):
        lines.append(
            mutate_text(
                rng,
                original,
                rng.randint(0, original.count(" ") * (100 - percent) // 150 + 1),
            )
        )
    texts = ["\n".join(rng.sample(lines, rng.randrange(1, 9))) for _ in range(200)]
    docs = assign_doc_ids([*texts, *EDGE_CASE_TEXTS, texts[0].upper()], seed=2)
    result_df = remove_similar_lines(
        documents(spark, docs), percent / 100, min_words, block_size
    )
    expected = reference_line_dedup(docs, percent, min_words)
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines", "n_removed", "removed_lines"),
        expected,
    )


def test_handles_ties_null_or_duplicate_ids_and_emptied_documents(spark):
    unchanged = [
        (1, "a b c d"),
        (1, "a b c d"),
        (None, "a b c d"),
        (4, None),
        (5, " "),
        (6, "p q"),
        (6, "r s"),
    ]
    docs = [
        *unchanged,
        (2, "a b c d e\n\nnew\na b c"),
        (3, "D C B A\n"),
        (7, "\n".join(["again"] * 30_000)),
    ]
    expected = [*unchanged, (2, "\nnew\na b c"), (7, "again")]
    assert_rows_equal(
        keep_new_lines(documents(spark, docs)), documents(spark, expected)
    )


def test_handles_empty_input(spark):
    assert keep_new_lines(documents(spark, [])).collect() == []


def test_deduplicated_lines_query_matches_reference(spark, small_dir):
    expected = [
        (*row[:-1], ",".join(map(str, row[-1])))
        for row in reference_line_dedup(corpus.read_documents(small_dir))
    ]
    assert_rows_equal(queries.deduplicated_lines(spark, str(small_dir)), expected)
