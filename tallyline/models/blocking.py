"""Generate candidate pairs for record linkage from blocks of records that share a blocking key.

:func:`block_pairs` returns all such pairs. :func:`candidate_links` returns a smaller, more selective set using
dynamic blocking, following McNeill, Kardes and Borthwick, "Dynamic record blocking", 2012.

A *trait* is a column of blocking keys: an array of structs, each with a ``key`` and the ``origin`` that produced it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.frames import union_all
from tallyline.operators.joins import lookup
from tallyline.session import get_parallelism
from tallyline.sources.scratch import materialize
from tallyline.sources.tables import repartition_if_small

BLOCK_SIZE = 10
TILE_SIZE = 512


def exact_blocking_keys(value: Column) -> Column:
    """Return blocking keys that match equal values."""
    return _build_blocking_keys(value, F.array(F.xxhash64(value)), F.col("id"))


def nearly_spelled(text: Column) -> Column:
    """Return blocking keys that match strings that are equal after deleting at most one character from each."""

    def hash_deletion(position: Column) -> Column:
        return F.xxhash64(
            F.lit("near"),
            F.concat(F.left(text, position - 1), F.substr(text, position + 1)),
        )

    deletion_keys = F.transform(F.sequence(F.lit(0), F.length(text)), hash_deletion)
    return F.concat(
        exact_blocking_keys(text),
        _build_blocking_keys(text, F.array_distinct(deletion_keys), text),
    )


def range_blocking_keys(value: Column, distance: int) -> Column:
    """Return blocking keys that match all integers at most ``distance`` apart, and some up to twice as far apart."""
    bucket = F.floor(value.cast("decimal(20,0)") / distance)
    return _build_blocking_keys(
        value,
        F.array(
            F.xxhash64(bucket.cast("string")), F.xxhash64((bucket + 1).cast("string"))
        ),
        F.col("id"),
    )


def block_pairs(
    records: DataFrame, traits: Sequence[Column], tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return every pair of records that share a blocking key in ``traits`` exactly once, regardless of block size.

    Records that differ only by id are grouped together. Each row has the fields of two records as ``a`` and ``b``,
    their ids as ``ids_a`` and ``ids_b``, the number of id pairs as ``n_pairs``, and the size of their smallest
    shared block as ``block_size``. Blocks are split into tiles of about ``tile_size`` by ``tile_size`` records,
    which are distributed across tasks. The result is not materialized, because a large block yields very many
    rows; callers should aggregate or filter it.
    """
    members = repartition_if_small(_group_identical_records(records, traits, tile_size))
    entries = members.select("*", F.posexplode("blocks").alias("place", "block"))
    smaller_blocks = F.slice("blocks.key", 1, F.col("place")).alias("smaller")
    n_strips = F.ceil(F.col("block.size") / tile_size)
    strip = F.pmod(F.xxhash64("least"), n_strips)
    join_keys = ["block", "strip_a", "strip_b"]

    def build_join_side(side: str, other_col: str, other_strips: Column) -> DataFrame:
        member = F.struct("least", "ids", "fields", smaller_blocks).alias(side)
        tiled = entries.select(
            "block",
            member,
            strip.alias(f"strip_{side}"),
            F.explode(other_strips).alias(other_col),
        )
        return tiled.repartition(get_parallelism(records.sparkSession), *join_keys)

    left = build_join_side("a", "strip_b", F.sequence(strip, n_strips - 1))
    right = build_join_side("b", "strip_a", F.sequence(F.lit(0), strip))
    joined = left.join(right.hint("merge"), join_keys)
    unique_pairs = joined.filter(
        "(strip_a < strip_b OR a.least <= b.least) AND NOT arrays_overlap(a.smaller, b.smaller)"
    )
    n_a = F.size("a.ids").cast("long")
    n_b = F.size("b.ids")
    n_pairs = F.when(
        F.col("a.least") == F.col("b.least"), F.floor(n_a * (n_a - 1) / 2)
    ).otherwise(n_a * n_b)
    return unique_pairs.select(
        F.col("a.fields").alias("a"),
        F.col("b.fields").alias("b"),
        F.col("a.ids").alias("ids_a"),
        F.col("b.ids").alias("ids_b"),
        n_pairs.alias("n_pairs"),
        F.col("block.size").alias("block_size"),
    ).filter("n_pairs > 0")


def expand_id_pairs(pairs: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode the output of :func:`block_pairs` into one row per pair ``id_a < id_b``, retaining ``keep_cols``."""
    ids = pairs.select(
        *keep_cols,
        F.expr("ids_a[0] = ids_b[0] AS is_mirrored"),
        "ids_b",
        F.explode("ids_a").alias("one"),
    )
    ids = ids.select(
        *keep_cols, "is_mirrored", "one", F.explode("ids_b").alias("other")
    )
    unique_pairs = ids.filter("one < other OR NOT is_mirrored")
    return unique_pairs.select(
        F.least("one", "other").alias("id_a"),
        F.greatest("one", "other").alias("id_b"),
        *keep_cols,
    )


def candidate_links(
    records: DataFrame,
    traits: Sequence[Column],
    context: Sequence[Column],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return a materialized table of distinct id pairs ``a < b`` for records that share a blocking key in ``traits``.

    Records that share a key form a block, and all pairs in a block of at most ``block_size`` are linked. Larger
    blocks are split by each remaining trait and by ``context``: attributes such as age and city that are too common
    to block on alone. Two records are therefore always linked unless more than ``block_size`` records have *all*
    the keys those two share. Pairs in such an oversized block cannot be told apart, so a member with no further
    shared keys is linked to the block's minimum id.
    """
    keys = _find_shared_keys(records, [*traits, *context])
    members = _split_into_subblocks(
        keys.withColumns({"block": F.lit(0), "has_every_trait": F.lit(True)}),
        len(traits),
    )
    links = []
    while not links or not members.isEmpty():
        blocks = (
            members.groupBy("block")
            .agg(F.count("*").alias("size"), F.min("id").alias("least"))
            .filter("size > 1")
        )
        with_sizes = materialize(lookup(members, materialize(blocks), ["block"]))
        small = with_sizes.filter(F.col("size") <= block_size)
        large = with_sizes.filter(F.col("size") > block_size)
        id_lists = small.groupBy("block").agg(F.collect_list("id").alias("ids"))
        links.append(
            id_lists.select(F.explode("ids").alias("a"), "ids").select(
                "a", F.explode("ids").alias("b")
            )
        )
        links.append(
            large.filter("has_every_trait AND size(keys) = 0").selectExpr(
                "least AS a", "id AS b"
            )
        )
        members = _split_into_subblocks(large, len(traits) + len(context))
    return materialize(union_all(links).filter("a < b").distinct())


def _build_blocking_keys(value: Column, keys: Column, origin: Column) -> Column:
    entries = F.transform(
        keys, lambda key: F.struct(key.alias("key"), F.xxhash64(origin).alias("origin"))
    )
    return F.when(value.isNotNull(), entries)


def _find_shared_keys(records: DataFrame, traits: Sequence[Column]) -> DataFrame:
    """Return a materialized table of each ``id`` and its ``keys`` that have multiple origins, usually a small subset."""
    per_trait = repartition_if_small(records).select(
        "id", F.posexplode(F.array(*traits)).alias("trait", "entries")
    )
    entries = per_trait.select("id", "trait", F.inline("entries"))
    keys = materialize(entries.withColumn("key", F.xxhash64("trait", "key")))
    per_key = keys.groupBy("key").agg(
        (F.min("origin") < F.max("origin")).alias("is_shared")
    )
    shared_keys = lookup(
        keys,
        materialize(per_key.filter("is_shared").select("key")),
        ["key"],
        "left_semi",
    )
    return materialize(
        shared_keys.groupBy("id").agg(
            F.collect_list(F.struct("trait", "key")).alias("keys")
        )
    )


def _group_identical_records(
    records: DataFrame, traits: Sequence[Column], bucket_size: int
) -> DataFrame:
    """Group records that differ only by id into a materialized table.

    Each row has the ``fields``, their ``blocks`` (smallest first), their ``ids`` and the minimum id as ``least``.
    Large groups are salted into several rows of about ``bucket_size`` ids each.
    """
    keys = _find_shared_keys(records, traits).select(
        "id", F.explode("keys.key").alias("key")
    )
    with_sizes = lookup(
        keys, materialize(keys.groupBy("key").agg(F.count("*").alias("size"))), ["key"]
    )
    blocks = with_sizes.groupBy("id").agg(
        F.sort_array(F.collect_set(F.struct("size", "key"))).alias("blocks")
    )
    fields = F.struct(*records.drop("id").columns)
    hashed = records.select(
        "id", fields.alias("fields"), F.xxhash64(fields).alias("digest")
    )
    bucket_counts = (
        hashed.groupBy("digest")
        .agg(F.ceil(F.count("*") / bucket_size).alias("lots"))
        .filter("lots > 1")
    )
    members = lookup(hashed, materialize(bucket_counts), ["digest"], "left").join(
        blocks, "id"
    )
    grouped = members.groupBy(
        "fields", "blocks", F.pmod(F.xxhash64("id", "digest"), "lots").alias("lot")
    )
    return materialize(
        grouped.agg(F.collect_list("id").alias("ids"), F.min("id").alias("least")).drop(
            "lot"
        )
    )


def _split_into_subblocks(members: DataFrame, n_traits: int) -> DataFrame:
    """Assign each member to one sub-block per key of the first ``n_traits`` traits, keeping only later traits' keys."""
    by_key = members.withColumn("next", F.explode("keys")).filter(
        F.col("next.trait") < n_traits
    )
    later_keys = F.filter("keys", lambda key: key["trait"] > F.col("next.trait"))
    has_every_trait = F.expr(
        "has_every_trait AND next.trait = array_min(keys.trait) AS has_every_trait"
    )
    return by_key.select(
        "id",
        F.xxhash64("block", "next.key").alias("block"),
        later_keys.alias("keys"),
        has_every_trait,
    )
