"""A Bloom filter over a table's join keys, used to identify most unmatched rows before a shuffle.

This is a split-block filter (Putze, Sanders and Singler, 2007): a key hashes to one block and sets one bit in each of
its words. Blocks are stored as DataFrame rows, so an aggregation builds the filter and a broadcast join probes it. It
uses about two bytes of memory per key, with no false negatives and a false positive rate of about 3%.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.frames import all_of
from tallyline.sources.scratch import materialize

_BLOCK = "_filter_block"
_WORDS = tuple(f"_filter_word_{i}" for i in range(8))
_KEYS_PER_BLOCK = 64
# Size of one block in a broadcast hash table: its index, its words and the hash table overhead.
_BLOCK_BYTES = 128


@dataclass(frozen=True)
class KeyBloomFilter:
    """Bloom filter over ``key_hash``, which must be a non-null 64-bit hash."""

    blocks: DataFrame
    n_blocks: int
    key_hash: Column

    @classmethod
    def of(
        cls, df: DataFrame, key_hash: Column, max_bytes: int
    ) -> KeyBloomFilter | None:
        """Build a filter from all rows of ``df``, or return None if it would exceed ``max_bytes`` on an executor."""
        n_blocks = max(math.ceil(df.count() / _KEYS_PER_BLOCK), 1)
        if n_blocks * _BLOCK_BYTES > max_bytes:
            return None
        words = [
            F.bit_or(mask).alias(word) for word, mask in _bit_masks(key_hash).items()
        ]
        return cls(
            materialize(
                df.groupBy(_block_index(key_hash, n_blocks).alias(_BLOCK)).agg(*words)
            ),
            n_blocks,
            key_hash,
        )

    def split(self, df: DataFrame, among: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows that satisfy ``among`` and whose key may be in the filter, and all other rows."""
        probed = df.join(
            F.broadcast(self.blocks),
            _block_index(self.key_hash, self.n_blocks) == F.col(_BLOCK),
            "left",
        )
        bit_checks = (
            F.zeroifnull(word).bitwiseAND(mask) != 0
            for word, mask in _bit_masks(self.key_hash).items()
        )
        is_candidate = among & all_of(bit_checks)
        return probed.filter(is_candidate).drop(_BLOCK, *_WORDS), probed.filter(
            ~is_candidate
        ).drop(_BLOCK, *_WORDS)


def _block_index(key_hash: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key_hash), F.lit(n_blocks))


def _bit_masks(key_hash: Column) -> dict[str, Column]:
    """Return a single-bit mask for each word, using six bits of the hash as the bit position."""
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORDS))
    )
    return {
        word: F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for word, position in zip(_WORDS, bit_positions)
    }
