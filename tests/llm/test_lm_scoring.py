"""Test Stupid Backoff scoring against an in-memory reference n-gram model."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tallyline.llm import lm_scoring, queries
from tallyline.llm.lm_scoring import score_documents
from tallyline.llm.support.tables import store
from tallyline.session import configured
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    assign_doc_ids,
    generate_text,
    read_documents,
    split_words,
)


def count_ngrams(texts: list[str | None], order: int) -> Counter:
    counts = Counter()
    for words in (split_words(lowercase_ascii(text)) for text in texts):
        counts[()] += len(words)
        counts.update(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    return counts


def reference_score(
    text: str | None, counts: Counter, held_out_counts: Counter, order: int
) -> tuple:
    words = split_words(lowercase_ascii(text))
    score = 0.0
    matches = [0] * (order + 1)
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(end - order, 0) : end])
        weight = 1.0
        while len(ngram) > 1 and counts[ngram] == held_out_counts[ngram]:
            ngram, weight = ngram[1:], weight * 0.4
        count = counts[ngram] - held_out_counts[ngram]
        context_count = counts[ngram[:-1]] - held_out_counts[ngram[:-1]]
        score += math.log10(
            weight * (count / context_count if count else 1 / (context_count + 1))
        )
        matches[len(ngram) if count else 0] += 1
    return len(words), score, 10 ** (-score / len(words)) if words else None, matches


def score_leave_one_out(docs: list[tuple], order: int) -> list[tuple]:
    counts = count_ngrams([text for _, text in docs], order)
    return [
        (doc_id, *reference_score(text, counts, count_ngrams([text], order), order))
        for doc_id, text in docs
    ]


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_leave_one_out_reference(spark, order):
    rng = random.Random(order)
    docs = assign_doc_ids(
        [
            *(generate_text(rng, rng.randrange(40), 30) for _ in range(80)),
            *EDGE_CASE_TEXTS,
            generate_text(rng, 20_000),
        ]
    )
    docs += [docs[0], (None, "w1 w2 w1"), (docs[1][0], "w1")]
    assert_rows_equal(
        score_documents(documents(spark, docs), order=order, block_bytes=500),
        score_leave_one_out(docs, order),
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    rng = random.Random(5)
    phrases = [generate_text(rng, 4, 200) for _ in range(30)]
    *train_texts, held_out = (" ".join(rng.choices(phrases, k=20)) for _ in range(40))
    docs = [
        (1, held_out),
        (2, " ".join(rng.sample(held_out.split(), 80))),
        (3, "never seen"),
    ]
    scores = (
        score_documents(
            documents(spark, docs), documents(spark, assign_doc_ids(train_texts))
        )
        .orderBy("doc_id")
        .collect()
    )
    counts = count_ngrams(train_texts, 3)
    assert_rows_equal(
        scores,
        [
            (doc_id, *reference_score(text, counts, Counter(), 3))
            for doc_id, text in docs
        ],
    )
    assert 5 * scores[0].perplexity < scores[1].perplexity < scores[2].perplexity


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, "all alone")]])
def test_handles_inputs_without_training_data(spark, docs):
    assert_rows_equal(
        score_documents(documents(spark, docs), order=2), score_leave_one_out(docs, 2)
    )


@pytest.fixture
def stored(monkeypatch) -> list:
    """Capture the intermediate tables written during scoring. The first is the blocks table."""
    tables = []

    def store_spy(df, **options):
        tables.append(store(df, **options))
        return tables[-1]

    monkeypatch.setattr(lm_scoring, "store", store_spy)
    return tables


@pytest.fixture
def fan_out(monkeypatch) -> int:
    """Simulate a large corpus by making a few thousand words need more shards than the per-block fan-out limit."""
    monkeypatch.setattr(lm_scoring, "SHARD_NGRAMS", 100)
    monkeypatch.setattr(lm_scoring, "FAN_OUT", 4, raising=False)
    return 4


def test_shuffle_rows_per_block_are_bounded_by_fan_out(spark, stored, fan_out):
    rng = random.Random(7)
    docs = assign_doc_ids(
        [generate_text(rng, 100, 200) + " again" * 15 for _ in range(22)]
    )
    assert_rows_equal(
        score_documents(documents(spark, docs), order=2, block_bytes=500),
        score_leave_one_out(docs, 2),
    )
    n_blocks, *shuffle_row_counts = (table.count() for table in stored)
    assert max(shuffle_row_counts) <= fan_out * n_blocks


def test_relays_count_training_texts_and_score_only_target_documents(spark, fan_out):
    rng = random.Random(8)
    train_texts = [generate_text(rng, 100, 20) for _ in range(12)]
    docs = [(1, generate_text(rng, 100, 25)), (2, None)]
    counts = count_ngrams(train_texts, 2)
    scores_df = score_documents(
        documents(spark, docs),
        documents(spark, assign_doc_ids(train_texts)),
        order=2,
        block_bytes=500,
    )
    assert_rows_equal(
        scores_df,
        [
            (doc_id, *reference_score(text, counts, Counter(), 2))
            for doc_id, text in docs
        ],
    )


def test_short_texts_share_one_block_across_arrow_batches(spark, stored):
    docs = assign_doc_ids([f"w{i} w{i % 7}" for i in range(200)])
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        assert_rows_equal(
            score_documents(documents(spark, docs).coalesce(1), order=1),
            score_leave_one_out(docs, 1),
        )
    assert stored[0].count() == 1


def test_backoff_scores_query_matches_reference(spark, small_dir):
    expected = [
        (*row[:-1], *row[-1])
        for row in score_leave_one_out(read_documents(small_dir), 3)
    ]
    assert_rows_equal(queries.backoff_scores(spark, str(small_dir)), expected)
