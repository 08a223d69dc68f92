"""Test quality metrics against a pure-Python reference, and host-level filtering on synthetic hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tallyline.llm import quality, queries
from tests.helpers import assert_rows_equal, create_df, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    read_documents,
    split_words,
)

MEASURED = ["doc_id", *quality.METRIC_COLUMNS[:5], "base_failed"]


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "#😀\t", "\n"], k=rng.randrange(60)))
        for _ in range(400)
    ]
    docs = [
        *assign_doc_ids([*texts, *EDGE_CASE_TEXTS, generate_text(rng, 60_000, 40)]),
        (None, "x y"),
        (None, "x y"),
    ]
    result_df = quality.evaluate_quality(documents(spark, docs), "host")
    assert_rows_equal(
        result_df.select(*MEASURED),
        [(doc_id, *reference_metrics(text)) for doc_id, text in docs],
    )


def test_rejects_low_quality_host_but_not_small_sample_host(spark):
    rng = random.Random(2)
    hosts = {f"good{i}.test": (60, 3 + i % 8) for i in range(20)}
    hosts |= {"farm.test": (100, 85), "tiny.test": (3, 2), None: (10, 9)}
    rows = [
        (
            host and f"https://WWW.{host}/{i}",
            "short" if i < n_failed else generate_text(rng, 40, 10**6),
        )
        for host, (n_docs, n_failed) in hosts.items()
        for i in range(n_docs)
    ]
    filtered_df = quality.filter_by_quality(
        create_df(spark, "kept string, text string", rows),
        quality.extract_domain("kept"),
    )
    assert_rows_equal(
        filtered_df,
        [
            (url, text)
            for url, text in rows
            if text != "short" and "farm" not in (url or "")
        ],
    )


def test_fitted_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(3)
    sizes = [rng.choice([1, 5, 40, 300]) for _ in range(6000)]
    counts = [
        (size, rng.binomialvariate(size, rng.betavariate(3, 12))) for size in sizes
    ]
    mean, weight = quality._fit_prior(
        create_df(spark, "n_docs bigint, n_failed bigint", counts)
    )
    assert mean == pytest.approx(0.2, abs=0.01) and weight == pytest.approx(
        15, rel=0.25
    )


def test_handles_empty_input(spark):
    assert quality.filter_by_quality(documents(spark, []), "host").collect() == []


def test_host_quality_query_matches_reference(spark, small_dir):
    result_df = queries.host_quality(spark, str(small_dir))
    expected = [
        (doc_id, *reference_metrics(text)) for doc_id, text in read_documents(small_dir)
    ]
    assert_rows_equal(
        result_df.select(*MEASURED, "kept"), [(*row, not row[-1]) for row in expected]
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
