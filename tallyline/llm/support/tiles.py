"""Split groups of any size into tiles that fit in a single task.

Input rows have ``group`` and ``member`` columns. A skewed group is hash-partitioned into blocks by member.
Similarity searches first compare within blocks, which is linear in the group size and resolves most members
of a large duplicate cluster. They then compare across blocks for the unresolved (``open``) members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.support.tables import index_range, store
from tallyline.operators.frames import total
from tallyline.operators.joins import lookup

_BLOCK_BYTES = 2 << 20


def text_block_fraction(block_size: int) -> Column:
    """Return the fraction of a block used by a text of ``n_bytes``.

    A block holds ``block_size`` texts, or fewer if they are long.
    """
    return F.greatest(
        F.least(F.col("n_bytes") / _BLOCK_BYTES, F.lit(1)), F.lit(1 / block_size)
    )


def find_skewed_groups(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Return a materialized table of each ``group`` that needs multiple ``blocks``.

    ``block_fraction`` is the fraction of a block that each member uses.
    """
    return store(
        members.groupBy("group")
        .agg(F.ceil(F.sum(block_fraction)).alias("blocks"))
        .filter("blocks > 1")
    )


def tile_within_blocks(
    members: DataFrame, skewed_groups: DataFrame, deals: int = 1
) -> DataFrame:
    """Add a ``tile`` column identifying the member's group, or one block of it for ``skewed_groups``.

    A skewed group is partitioned ``deals`` times, each time with a different salt, so that its blocks overlap.
    """
    with_counts = lookup(members, skewed_groups, ["group"], "left")
    salted = with_counts.withColumn("deal", F.lit(0))
    if deals > 1:
        salted = with_counts.withColumn(
            "deal", F.explode(index_range(F.nvl2("blocks", F.lit(deals), F.lit(1))))
        )
    block = F.pmod(F.xxhash64(_block_assignment_key(members), "deal"), "blocks")
    return salted.withColumn("tile", F.xxhash64("group", "deal", block)).drop(
        "blocks", "deal"
    )


def tile_across_blocks(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Replicate members into two-block tiles so each ``open`` member shares a ``tile`` with every group member.

    Blocks of resolved members are never paired with each other.
    """
    is_open = F.col("open")
    counts = members.groupBy("group").agg(
        F.ceil(total(F.when(is_open, block_fraction))).alias("open_blocks"),
        F.ceil(total(F.when(~is_open, block_fraction))).alias("settled_blocks"),
    )
    with_counts = lookup(
        members,
        store(counts.filter("open_blocks > 1 OR settled_blocks > 1")),
        ["group"],
        "left",
    )

    n_open = F.col("open_blocks")
    n_resolved = F.col("settled_blocks")
    key = _block_assignment_key(members)
    block = (
        F.when(n_open.isNull(), 0)
        .when(is_open, F.pmod(key, n_open))
        .otherwise(n_open + F.pmod(key, n_resolved))
    )
    n_replicas = (
        F.when(n_open.isNull(), 1).when(is_open, n_open + n_resolved).otherwise(n_open)
    )
    replicated = with_counts.withColumn("other", F.explode(index_range(n_replicas)))
    tile = F.xxhash64("group", F.least(block, "other"), F.greatest(block, "other"))
    return replicated.withColumn("tile", tile).drop(
        "open_blocks", "settled_blocks", "other"
    )


def _block_assignment_key(members: DataFrame) -> Column:
    """Return the hash that assigns a row to a block. A member's texts are distributed independently."""
    return (
        F.xxhash64("member", "text")
        if "text" in members.columns
        else F.xxhash64("member")
    )
