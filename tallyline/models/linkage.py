"""Unsupervised record linkage based on Fellegi and Sunter ("A theory for record linkage", 1969).

Each field of a record pair has a comparison level: *different*, *close* or *same*. The level probabilities for
non-matches (u probabilities) are measured from the data. Those for matches (m probabilities), and the number of
matches, are estimated by expectation maximization. Spark counts the candidate pairs per comparison pattern, and
fitting needs only those counts, of which there are at most 4 ^ fields.

The number of pairs in a block grows quadratically with its size, so in a single model an entity with many records
would dominate the m probabilities. Large blocks are therefore bucketed by size, and each bucket gets a second model
trained on all of its pairs. A pair's score is the higher of its two probabilities.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.models.blocking import BLOCK_SIZE, expand_id_pairs
from tallyline.operators.frames import compute_once
from tallyline.operators.joins import lookup
from tallyline.operators.profile import has_value, value_counts
from tallyline.session import run_concurrently
from tallyline.sources.scratch import materialize

DIFFERENT, CLOSE, SAME, UNKNOWN = range(4)
MAX_FIELDS = 10

# Prior distribution of a field's comparison levels in true matches, and its weight as a pseudo-count of pairs.
_PRIOR_LEVELS = np.array([0.2, 0.1, 0.7])
_PRIOR_PAIRS = 10.0
# For large blocks the pseudo-count is at least this fraction of the pairs. Otherwise the fit could drift toward
# matching all records that share a name.
_CROWD_PRIOR_SHARE = 0.1
_FIT_STEPS = 100

# Maps each field to a similarity predicate for unequal values, or None for exact comparison only.
FieldComparators = Mapping[str, Callable[[Column, Column], Column] | None]
# The number of pairs per comparison pattern.
PatternCounts = Mapping[tuple[int, ...], int]


@dataclass(frozen=True)
class LinkageModel:
    """The prior log odds that two random records match, and the log weight of each field's comparison levels."""

    prior: float
    weights: np.ndarray

    def probability(self, levels: Column) -> Column:
        """Return the match probability of a pair with the given comparison levels."""
        field_weights = (
            F.get(F.lit(weights.tolist()), levels[i])
            for i, weights in enumerate(self.weights)
        )
        return 1 / (1 + F.exp(-sum(field_weights, F.lit(self.prior))))

    def is_match(self, levels: tuple[int, ...]) -> bool:
        """Return whether a single comparison pattern has a match probability above 0.5."""
        return (
            self.prior
            + sum(weights[level] for weights, level in zip(self.weights, levels))
            > 0
        )


def score_links(
    records: DataFrame,
    fields: FieldComparators,
    candidates: DataFrame,
    links: DataFrame,
) -> DataFrame:
    """Train models to score the ``candidates`` from ``block_pairs`` and return every match among them.

    ``links`` holds the ``candidate_links`` for the same blocking keys; these are returned even if they do not match.
    ``records`` is a materialized table with a unique ``id`` and the ``fields``. Returns ``id_a``, ``id_b``,
    ``match_probability``, ``same_fields``, ``close_fields`` and ``is_match`` (probability above 0.5).
    """
    if len(fields) > MAX_FIELDS:
        raise ValueError(f"At most {MAX_FIELDS} fields can be compared.")
    pairs = id_pairs = links.selectExpr("a AS id_a", "b AS id_b")
    for side in "ab":
        side_records = records.select(
            F.col("id").alias(f"id_{side}"), F.struct(*fields).alias(side)
        )
        pairs = lookup(pairs, side_records, [f"id_{side}"], sample_from=id_pairs)

    is_large_block = F.col("block_size") > BLOCK_SIZE
    bucketed_df = candidates.withColumn(
        "scale", F.when(is_large_block, F.floor(F.log2("block_size")))
    )
    candidate_levels = compute_once(bucketed_df, "levels", _comparison_levels(fields))

    n_records = records.count()
    jobs = {
        "compared": partial(
            materialize, pairs.select("id_a", "id_b", _comparison_levels(fields))
        ),
        "counted": candidate_levels.groupBy("scale", "levels")
        .agg(F.sum("n_pairs"))
        .collect,
        "same": partial(_compute_chance_agreement, records, fields),
        "close": partial(_estimate_chance_similarity, records, fields, n_records),
    }
    link_levels, count_rows, u_same, u_close = run_concurrently(
        records.sparkSession, jobs
    ).values()

    def train_model(
        pattern_counts: PatternCounts, prior_fraction: float = 0.0
    ) -> LinkageModel:
        return fit(
            patterns=np.array(list(pattern_counts), dtype=int).reshape(-1, len(fields)),
            counts=np.array(list(pattern_counts.values()), dtype=float),
            by_chance=np.column_stack(
                [np.maximum(1 - u_close - u_same, 0.01), u_close, u_same]
            ),
            n_pairs=n_records * (n_records - 1) / 2,
            prior_pairs=max(
                _PRIOR_PAIRS, prior_fraction * sum(pattern_counts.values())
            ),
        )

    counts_by_scale = defaultdict(dict)
    for scale, levels, count in count_rows:
        counts_by_scale[scale][tuple(levels)] = count
    small_block_counts = counts_by_scale.pop(None, {})
    large_block_models = {
        scale: train_model(counts, _CROWD_PRIOR_SHARE)
        for scale, counts in counts_by_scale.items()
    }
    # Train the general model on the links, excluding large-block pairs that their bucket's model already matches.
    train_counts = {
        tuple(levels): count
        for levels, count in link_levels.groupBy("levels").count().collect()
    }
    for scale, model in large_block_models.items():
        train_counts |= {
            levels: small_block_counts.get(levels, 0)
            for levels in counts_by_scale[scale]
            if model.is_match(levels)
        }

    general_prob = large_block_prob = train_model(train_counts).probability(
        F.col("levels")
    )
    for scale, model in large_block_models.items():
        large_block_prob = F.greatest(
            large_block_prob,
            F.when(F.col("scale") == scale, model.probability(F.col("levels"))),
        )

    is_match = F.col("match_probability") > 0.5
    matched_candidates = (
        candidate_levels.filter(is_large_block)
        .withColumn("match_probability", large_block_prob)
        .filter(is_match)
    )
    matches = materialize(
        expand_id_pairs(matched_candidates, "levels", "match_probability")
    )
    remaining_links = link_levels.join(
        matches, ["id_a", "id_b"], "left_anti"
    ).withColumn("match_probability", general_prob)

    def list_fields_at_level(level: int) -> Column:
        return F.concat_ws(
            ",",
            *[
                F.when(F.col("levels")[i] == level, name)
                for i, name in enumerate(fields)
            ],
        )

    return matches.unionByName(remaining_links).select(
        "id_a",
        "id_b",
        "match_probability",
        list_fields_at_level(SAME).alias("same_fields"),
        list_fields_at_level(CLOSE).alias("close_fields"),
        is_match.alias("is_match"),
    )


def fit(
    patterns: np.ndarray,
    counts: np.ndarray,
    by_chance: np.ndarray,
    n_pairs: float,
    prior_pairs: float = _PRIOR_PAIRS,
) -> LinkageModel:
    """Fit the model to the candidates' pattern counts. The rest of the ``n_pairs`` are treated as non-matches."""
    has_level = patterns[:, :, None] == np.arange(UNKNOWN)
    m_probs = np.tile(_PRIOR_LEVELS, (len(by_chance), 1))
    expected_matches = counts / 2
    for _ in range(_FIT_STEPS):
        prior = np.log(
            (expected_matches.sum() + 1) / (n_pairs - expected_matches.sum() + 1)
        )
        weights = np.log(m_probs / by_chance)
        expected_matches = counts / (
            1 + np.exp(-prior - np.tensordot(has_level, weights))
        )
        level_counts = (
            np.tensordot(expected_matches, has_level, axes=1)
            + prior_pairs * _PRIOR_LEVELS
        )
        m_probs = level_counts / level_counts.sum(axis=1, keepdims=True)
    return LinkageModel(float(prior), np.pad(weights, ((0, 0), (0, 1))))


def _comparison_levels(fields: FieldComparators) -> Column:
    """Build an array of each field's comparison level for the record structs ``a`` and ``b``."""
    levels = []
    for name, is_close in fields.items():
        a, b = F.col("a")[name], F.col("b")[name]
        level = F.when(a.isNull() | b.isNull(), UNKNOWN).when(a == b, SAME)
        levels.append(
            (level.when(is_close(a, b), CLOSE) if is_close else level).otherwise(
                DIFFERENT
            )
        )
    return F.array(*levels).alias("levels")


def _compute_chance_agreement(
    records: DataFrame, fields: FieldComparators
) -> np.ndarray:
    """Compute the probability that two random values of each field are equal.

    Agreement can be very rare, so this uses exact counts instead of a sample.
    """
    counts = value_counts({"records": records.select(*fields)})
    n = F.col("n").cast("double")
    rate = (F.sum(n * (n - 1)) + 1) / (F.sum(n) ** 2 + 2)
    rates = dict(
        counts.filter(has_value(counts)).groupBy("column_name").agg(rate).collect()
    )
    return np.array([rates.get(name, 0.5) for name in fields])


def _estimate_chance_similarity(
    records: DataFrame, fields: FieldComparators, n_records: int
) -> np.ndarray:
    """Estimate the probability that two random values of each field are close, sampling pairs by ID hash."""
    hash_bucket = F.pmod(F.xxhash64("id"), F.lit(n_records // 4 + 1))
    record = F.struct("id", *fields)
    random_pairs = (
        records.groupBy(hash_bucket)
        .agg(F.min(record).alias("a"), F.max(record).alias("b"))
        .filter("a.id < b.id")
    )
    levels = random_pairs.select(_comparison_levels(fields)).select(
        F.posexplode_outer("levels").alias("field_no", "level")
    )
    rate = (F.count_if(F.col("level") == CLOSE) + 1) / (
        F.count_if(F.col("level") != UNKNOWN) + 2
    )
    rates = dict(levels.groupBy("field_no").agg(rate).collect())
    return np.array([rates.get(field_no, 0.5) for field_no in range(len(fields))])
