"""Approximate corpus word frequencies, stored in a fixed-size table indexed by word hash.

Hash collisions can overestimate a word's frequency but never underestimate it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyline.llm.support.ragged import RaggedArray
from tallyline.llm.support.tables import store
from tallyline.llm.support.words import WordSpans
from tallyline.llm.support.workers import map_partitions, split_batches

_COUNTER_BITS = 22
# Number of tasks that merge the partial counts, one per segment of the table.
_SEGMENTS = 64
_SEGMENT_SIZE = (1 << _COUNTER_BITS) // _SEGMENTS


@dataclass(frozen=True)
class WordFrequencies:
    """Word counts stored as one byte per counter, on the log scale of :func:`quantize_counts`."""

    table: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame) -> WordFrequencies:
        """Build the frequency table from all words in the ``text`` column."""
        counts_schema = "segment int, counters array<int>, counts array<bigint>"
        by_segment = map_partitions(
            docs.select("text"), _count_words, counts_schema
        ).groupBy("segment")
        table = np.zeros((_SEGMENTS, _SEGMENT_SIZE), np.uint8)
        for segment, levels in store(
            by_segment.applyInArrow(_merge_counts, "segment int, levels binary")
        ).collect():
            table[segment] = np.frombuffer(levels, np.uint8)
        return cls(table.ravel())

    def levels(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the quantized count of each word hash."""
        return self.table[_get_counter_index(word_hashes)]


def quantize_counts(counts: np.ndarray | int) -> np.ndarray:
    """Quantize counts to a log scale with four levels per doubling."""
    return (4 * np.log2(1 + counts)).astype(np.uint8)


def _get_counter_index(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes >> (64 - _COUNTER_BITS)).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    counts = np.zeros(1 << _COUNTER_BITS, np.int64)
    for docs in split_batches(batches):
        np.add.at(
            counts, _get_counter_index(WordSpans.split(docs["text"]).by_text.values), 1
        )
    nonzero_indices = np.flatnonzero(counts)
    by_segment = RaggedArray(
        nonzero_indices,
        np.searchsorted(nonzero_indices, np.arange(_SEGMENTS + 1) * _SEGMENT_SIZE),
    )
    columns = {
        "segment": np.arange(_SEGMENTS),
        "counters": by_segment.holding(nonzero_indices % _SEGMENT_SIZE).to_arrow(),
        "counts": by_segment.holding(counts[nonzero_indices]).to_arrow(),
    }
    yield pa.table(columns).filter(by_segment.sizes > 0)


def _merge_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SEGMENT_SIZE, np.int64)
    for batch in batches:
        np.add.at(
            counts,
            RaggedArray.from_arrow(batch["counters"]).values,
            RaggedArray.from_arrow(batch["counts"]).values,
        )
    yield pa.record_batch(
        {"segment": pa.array(key), "levels": [quantize_counts(counts).tobytes()]}
    )
