"""Document quality rules and host-level quality filtering.

Failures are counted per host. Each host's failure rate is then shrunk towards the mean across hosts, using a beta
prior fitted to all hosts, so that a few bad pages do not get a small site rejected. All logic uses native Spark
expressions, and evaluating hosts only shuffles each task's partial counts per host.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.support.tables import index_range, let, store, unwrap, text_or_empty
from tallyline.operators.frames import compute_once
from tallyline.operators.joins import lookup

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
VERDICT_COLUMNS = (
    "failed_rules",
    "base_failed",
    "host_failure_rate",
    "host_rejected",
    "kept",
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Bounds on the prior's weight, in documents, so that neither the prior nor a large host's own data is ever ignored.
_PRIOR_WEIGHT_BOUNDS = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum failure rate allowed per host.

    A document that is too short or too repetitive fails a base rule and is rejected directly. The other rules are
    weaker signals and only count towards the host's failure rate.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    repeat_window: int = 5
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_lengths: tuple[float, float] = (3.0, 12.0)
    max_host_failure_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        """Return each base rule's failure condition over ``METRIC_COLUMNS``, keyed by rule name."""
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
        }

    def failures(self) -> dict[str, Column]:
        """Return every rule's failure condition over ``METRIC_COLUMNS``, keyed by rule name."""
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_lengths
        return self.base_failures() | {
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": F.col("n_dup_lines")
            > self.max_duplicate_line_share * F.col("n_lines"),
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def extract_domain(url: Column | str) -> Column:
    """Return the URL's lowercase host name without ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def evaluate_quality(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Evaluate each row and its ``host``, returning ``carry`` columns, ``METRIC_COLUMNS`` and ``VERDICT_COLUMNS``.

    Null or empty text has no words and therefore fails. Rows without a host can only be rejected by the base rules.
    Duplicate rows are each counted, and a host exactly at the threshold is not rejected. Texts are not truncated.
    Output columns overwrite input columns of the same name, and empty input produces empty output.
    """
    return unwrap(
        _apply_quality_rules(docs, host, rules, carry),
        *METRIC_COLUMNS,
        *VERDICT_COLUMNS,
    )


def filter_by_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as kept, unchanged."""
    return unwrap(_apply_quality_rules(docs, host, rules, carry=["*"]).filter("kept"))


def evaluate_hosts(
    outcomes: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``host`` and ``failed`` columns into per-host counts, a smoothed failure rate and a rejection flag."""
    by_host = outcomes.filter("host IS NOT NULL").groupBy("host")
    counts = store(
        by_host.agg(
            F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")
        )
    )
    prior_mean, prior_weight = _fit_prior(counts)
    rate = (F.col("n_failed") + prior_mean * prior_weight) / (
        F.col("n_docs") + prior_weight
    )
    return counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def _apply_quality_rules(
    docs: DataFrame, host: Column | str, rules: QualityRules, carry: Sequence[str]
) -> DataFrame:
    """Nest ``carry`` columns in ``doc`` and add metrics and verdicts. Metrics are materialized to compute them once."""
    rows = docs.select(F.struct(*carry), text_or_empty(), host).toDF(
        "doc", "text", "host"
    )
    failed_rules = F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in rules.failures().items()]
        )
    )
    doc_verdicts = {
        "failed_rules": failed_rules,
        "base_failed": F.greatest(*rules.base_failures().values()),
    }
    doc_metrics = store(
        _compute_metrics(rows, rules.repeat_window).drop("text")
    ).withColumns(doc_verdicts)

    hosts = evaluate_hosts(
        doc_metrics.select("host", (F.size("failed_rules") > 0).alias("failed")), rules
    )
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    joined = lookup(doc_metrics, hosts, ["host"], "left")
    return joined.withColumns(
        {"host_rejected": host_rejected, "kept": ~F.col("base_failed") & ~host_rejected}
    )


def _fit_prior(counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments, returning its mean and weight (alpha + beta).

    Part of the observed variance is sampling noise, which is larger for smaller hosts. The remaining variance
    equals ``1 / (weight + 1)`` times the maximum possible variance.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    moments = counts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    # Round away floating-point differences caused by the order in which partial sums are merged.
    mean, variance, noise_factor = (round(moment or 0.0, 10) for moment in moments)
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    max_variance = mean * (1 - mean) * (1 - noise_factor)
    excess_variance = variance - mean * (1 - mean) * noise_factor
    if max_variance <= 0 or excess_variance <= 0:
        return mean, max_weight
    return mean, min(max(max_variance / excess_variance - 1, min_weight), max_weight)


def _compute_metrics(rows: DataFrame, ngram_size: int) -> DataFrame:
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN))
    parts = F.struct(
        F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0).alias("words"),
        lines.alias("lines"),
    )
    words = F.col("parts.words")
    lines = F.col("parts.lines")
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, ngram_size),
        "n_lines": F.size(lines),
    }
    doc_metrics = compute_once(rows, "parts", parts).withColumns(
        {name: metrics[name].cast("long") for name in METRIC_COLUMNS}
    )
    return doc_metrics.drop("parts")


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams. A hash check skips the exact comparison for most texts."""
    starts = index_range(F.size(words) - ngram_size + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start + 1, ngram_size))
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start + 1, ngram_size), " ").alias("text"),
            start.alias("at"),
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, index - 1)["text"],
                F.get(sorted_ngrams, index + 1)["text"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(offsets: Column) -> Column:
        counts = F.transform(
            offsets,
            lambda start, index: F.least(
                F.get(offsets, index + 1) - start, F.lit(ngram_size)
            ),
        )
        return F.aggregate(counts, F.lit(0), lambda acc, count: acc + count)

    all_distinct = F.size(F.array_distinct(hashes)) > F.size(words) - ngram_size
    ngrams = F.sort_array(F.transform(starts, build_ngram))
    return F.when(all_distinct, 0).otherwise(
        let(let(ngrams, find_repeated_starts), count_covered_words)
    )
