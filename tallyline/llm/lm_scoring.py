"""Score documents with a stupid-backoff n-gram model (Brants, Popat, Xu, Och and Dean, 2007).

The model is fully distributed, with one hash-partitioned count table per n-gram length:

1. Texts are split on whitespace, with A-Z lowercased, and stored in blocks of a few megabytes.
2. Each block is exploded into its distinct n-grams and their counts, which are shuffled to shards by hash.
   This pre-aggregation limits even the most frequent n-gram to one entry per block.
3. Each shard aggregates its part of the count table and joins it to the exploded n-grams.
4. The counts are shuffled back to their blocks, where word scores are summed per document.

All n-grams sent from one block to one shard are serialized into a single row to avoid per-row overhead. The numbers
of blocks and shards both grow with the corpus, so one row per (block, shard) pair would scale quadratically. A block
therefore emits at most ``FAN_OUT`` rows. With more shards than that, rows pass through intermediate aggregation groups
(relays), each of which sums one hash range for a subset of the blocks and repartitions it into narrower ranges.
N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyline.llm.support.ragged import (
    CACHE_BLOCK_VALUES,
    RaggedArray,
    occurrences,
    run_offsets,
    slice_by_weight,
)
from tallyline.llm.support.tables import store
from tallyline.llm.support.words import WordSpans, ngrams
from tallyline.llm.support.workers import (
    coalesce_batches,
    map_partitions,
    split_batches,
    tune_allocator,
)
from tallyline.operators.frames import total, union_all
from tallyline.session import get_parallelism

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 4 << 20
SHARD_NGRAMS = 1_000_000
# Above this many rows per block, per-row overhead outweighs the extra shuffles of multi-level aggregation.
FAN_OUT = 8192

_SHARDS_PER_TASK = 8
# Spark converts arrays element by element but copies binary values in bulk. The high bytes of small codes and sorted
# hashes are repetitive, so they are stored in separate fields to compress better.
_NUMBERS = "struct<low: binary, middle: binary, high: binary>"
_CODE = np.dtype([("low", "<u2"), ("middle", "u1"), ("high", "u1")])
_HASH = np.dtype([("low", "<u4"), ("middle", "<u2"), ("high", "<u2")])
_BLOCKS = (
    f"doc_ids array<bigint>, lengths array<int>, vocabulary {_NUMBERS}, codes {_NUMBERS},"
    " n_words bigint, n_distinct bigint"
)
# Nearly all counts are small, so each is stored in one byte, with large counts in a separate overflow array.
_COUNTS = "struct<bytes: binary, large: array<bigint>>"
_LARGE = 255
_EXPLODED = (
    f"shard bigint, sender bigint, scored boolean, ngrams {_NUMBERS}, counts {_COUNTS}"
)
_JOINED = f"sender bigint, shard bigint, totals {_COUNTS}"
_SCORES = "doc_id bigint, n_words bigint, log10_score double, matches array<bigint>"
# Rows in these tables are megabytes in size, so the Parquet writer must check its buffer size after every row.
_LARGE_ROWS = {
    "compression": "zstd",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score``, ``perplexity`` and ``matches`` for each row of ``docs``.

    N-gram counts come from all texts in ``training``. If it is omitted, they come from all *other* rows of ``docs``
    (leave-one-out), since a document would otherwise match all of its own n-grams. A word's score is the relative
    frequency of the longest observed n-gram ending in it, multiplied by ``backoff`` for each context word dropped.
    An out-of-vocabulary word is treated as one additional occurrence. ``matches[n]`` is the number of words whose
    longest match had length ``n``, with index 0 for out-of-vocabulary words. Perplexity is ten to the power of the
    negative mean log10 score, so lower is more typical.

    A null or empty text has a score of 0 and null perplexity. IDs may be null or duplicated: each row is a separate
    document, so duplicates contribute to each other's counts. A text larger than ``block_bytes`` gets its own block.
    Other columns are ignored, and empty input returns no rows.
    """
    if order < 1:
        raise ValueError("The order of the model must be at least 1.")
    block_dfs = [
        _build_blocks(docs, block_bytes, counted=training is None, scored=True)
    ]
    if training is not None:
        texts = training.select(F.lit(None).alias("doc_id"), "text")
        block_dfs.append(_build_blocks(texts, block_bytes, counted=True, scored=False))
    blocks = store(
        union_all(block_dfs).withColumn("block", F.monotonically_increasing_id()),
        **_LARGE_ROWS,
    )
    corpus_stats = blocks.agg(
        total("n_words"),
        total("n_distinct"),
        total(F.when(F.col("counted"), F.col("n_words"))),
    )
    total_words, total_unigrams, training_words = corpus_stats.first()

    counts = union_all(
        _count_corpus_ngrams(blocks, n, total_words if n > 1 else total_unigrams)
        for n in range(1, order + 1)
    )
    model = _BackoffScorer(order, backoff, training_words)
    by_block = _group_by_sized_partitions(
        blocks.filter("scored"), "block", total_words
    ).cogroup(_group_by_sized_partitions(counts, "sender", total_words))
    scores = by_block.applyInArrow(
        lambda block, totals: model.score(block, totals), _SCORES
    )
    perplexity = F.pow(F.lit(10.0), -F.try_divide("log10_score", "n_words"))
    return scores.select(
        "doc_id", "n_words", "log10_score", perplexity.alias("perplexity"), "matches"
    )


def _build_blocks(
    docs: DataFrame, block_bytes: int, counted: bool, scored: bool
) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    blocks = map_partitions(
        texts,
        lambda batches: map(_encode_block, coalesce_batches(batches, block_bytes)),
        _BLOCKS,
    )
    return blocks.withColumns({"counted": F.lit(counted), "scored": F.lit(scored)})


def _group_by_sized_partitions(rows: DataFrame, key: str, n_ngrams: int) -> GroupedData:
    """Group by ``key``, repartitioning first if ``n_ngrams`` would cause spills at the session's parallelism."""
    n_tasks = math.ceil(n_ngrams / (SHARD_NGRAMS * _SHARDS_PER_TASK))
    return (
        rows.repartition(n_tasks, key)
        if n_tasks > get_parallelism(rows.sparkSession)
        else rows
    ).groupBy(key)


def _count_corpus_ngrams(blocks: DataFrame, length: int, n_ngrams: int) -> DataFrame:
    """Return the corpus-wide counts of each block's n-grams in hash order, with the block ID as ``sender``.

    ``n_ngrams`` is an upper bound on the number of n-grams emitted across all blocks.
    """
    n_shards = max(
        math.ceil(n_ngrams / SHARD_NGRAMS),
        min(get_parallelism(blocks.sparkSession), FAN_OUT),
    )
    n_levels = next(depth for depth in itertools.count(1) if FAN_OUT**depth >= n_shards)
    fan_out = next(width for width in itertools.count(1) if width**n_levels >= n_shards)
    exploded = map_partitions(
        blocks.drop("doc_ids"),
        partial(_explode_ngrams, length=length, n_shards=fan_out),
        _EXPLODED,
    )
    shards_by_level = [fan_out**level for level in range(1, n_levels + 1)]
    return _totals(exploded, shards_by_level, n_ngrams).withColumn(
        "length", F.lit(length)
    )


def _totals(
    exploded: DataFrame, shards_by_level: list[int], n_ngrams: int
) -> DataFrame:
    """Aggregate n-gram counts across all rows and materialize the totals for each scored row.

    Before the final level, a shard is too large for one group, so it is salted by sender across several relays.
    """
    n_shards, *next_levels = shards_by_level
    if not next_levels:
        return store(
            _group_by_sized_partitions(exploded, "shard", n_ngrams).applyInArrow(
                _count_and_join, _JOINED
            ),
            **_LARGE_ROWS,
        )
    relays_per_shard = next_levels[-1] // n_shards
    relay_key = F.col("shard") * relays_per_shard + F.pmod(
        F.xxhash64("sender"), F.lit(relays_per_shard)
    )
    by_relay = _group_by_sized_partitions(
        exploded.withColumn("relay", relay_key), "relay", n_ngrams
    )
    totals = _totals(
        by_relay.applyInArrow(
            lambda rows: _combine_partial_counts(rows, next_levels[0]), _EXPLODED
        ),
        next_levels,
        n_ngrams,
    )
    return store(
        by_relay.cogroup(
            _group_by_sized_partitions(totals, "sender", n_ngrams)
        ).applyInArrow(_distribute_totals, _JOINED),
        **_LARGE_ROWS,
    )


def _encode_block(docs: pa.RecordBatch) -> pa.Table:
    tune_allocator()
    words = RaggedArray.concatenate(
        [WordSpans.split(batch["text"]).by_text for batch in split_batches([docs])]
    )
    encoded = pa.array(words.values).dictionary_encode()
    list_columns = {"doc_ids": docs["doc_id"], "lengths": pa.array(words.sizes)}
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_columns.items()
    }
    for name, values, dtype in (
        ("vocabulary", encoded.dictionary, _HASH),
        ("codes", encoded.indices, _CODE),
    ):
        row[name] = _serialize_numbers(
            RaggedArray.from_sizes(values.to_numpy(), [len(values)]), dtype
        )
    return pa.table(
        {**row, "n_words": [len(encoded)], "n_distinct": [len(encoded.dictionary)]}
    )


def _decode_block(block: pa.Table) -> RaggedArray:
    vocabulary = _deserialize_numbers(block["vocabulary"], _HASH)
    codes = _deserialize_numbers(block["codes"], _CODE)
    return RaggedArray.from_sizes(
        vocabulary.values.take(codes.values), block["lengths"][0].values.to_numpy()
    )


def _extract_block_ngrams(words: RaggedArray, length: int) -> RaggedArray:
    if length == 1:
        return words
    return RaggedArray.concatenate(
        [
            ngrams(words.section(doc_slice), length)
            for doc_slice in slice_by_weight(words.sizes, CACHE_BLOCK_VALUES)
        ]
    )


def _explode_ngrams(
    batches: Iterator[pa.RecordBatch], length: int, n_shards: int
) -> Iterator[pa.Table]:
    tune_allocator()
    for block in (
        pa.table(batch[row : row + 1]) for batch in batches for row in range(len(batch))
    ):
        block_id, scored, counted = (
            block[name][0].as_py() for name in ("block", "scored", "counted")
        )
        hashes = np.sort(_extract_block_ngrams(_decode_block(block), length).values)
        offsets = run_offsets(hashes)
        yield _partition_by_hash_range(
            hashes[offsets[:-1]], np.diff(offsets) * counted, n_shards, block_id, scored
        )


def _partition_by_hash_range(
    hashes: np.ndarray, counts: np.ndarray, n_shards: int, sender: int, scored: bool
) -> pa.Table:
    """Range-partition n-grams into one row per shard. ``hashes`` must be sorted so that each shard is contiguous."""
    shards = ((hashes >> 32) * n_shards >> 32).view(np.int64)
    shard_hashes = RaggedArray(hashes, run_offsets(shards))
    columns = {
        "shard": shards[shard_hashes.offsets[:-1]],
        "sender": pa.repeat(sender, len(shard_hashes)),
        "scored": pa.repeat(scored, len(shard_hashes)),
        "ngrams": _serialize_numbers(shard_hashes, _HASH),
        "counts": _serialize_counts(shard_hashes.holding(counts)),
    }
    return pa.table(columns)


def _count_and_join(shard: pa.Table) -> pa.Table:
    tune_allocator()
    hashes = _deserialize_numbers(shard["ngrams"], _HASH)
    counts = _deserialize_counts(shard["counts"])
    for indices in occurrences(hashes.values):
        counts[indices.values] = np.repeat(
            indices.holding(counts[indices.values]).sums(), indices.sizes
        )
    return _build_count_responses(shard, hashes.holding(counts))


def _combine_partial_counts(relay: pa.Table, n_shards: int) -> pa.Table:
    hashes = _deserialize_numbers(relay["ngrams"], _HASH)
    counts = _deserialize_counts(relay["counts"])
    indices = RaggedArray.concatenate(list(occurrences(hashes.values)))
    distinct_hashes = hashes.values[indices.values[indices.offsets[:-1]]]
    sums = indices.holding(counts[indices.values]).sums()
    return _partition_by_hash_range(
        distinct_hashes,
        sums,
        n_shards,
        relay["relay"][0].as_py(),
        pc.any(relay["scored"]).as_py(),
    )


def _distribute_totals(relay: pa.Table, totals: pa.Table) -> pa.Table:
    """Join corpus totals back to a relay's scored rows. A training-only relay has no totals and returns no rows."""
    if not len(totals):
        return totals
    corpus_counts = _deserialize_counts(totals.sort_by("shard")["totals"])
    return _build_count_responses(
        relay,
        _leave_one_out_counts(
            _deserialize_numbers(relay["ngrams"], _HASH),
            corpus_counts,
            is_counted=False,
        ),
    )


def _build_count_responses(exploded: pa.Table, totals: RaggedArray) -> pa.Table:
    responses = exploded.select(["sender", "shard"]).append_column(
        "totals", _serialize_counts(totals)
    )
    return responses.filter(exploded["scored"])


def _serialize_numbers(numbers: RaggedArray, dtype: np.dtype) -> pa.Array:
    records = numbers.values.view(dtype)
    binary_fields = [
        numbers.holding(records[name].copy()).to_binary() for name in dtype.names
    ]
    return pa.StructArray.from_arrays(binary_fields, dtype.names)


def _deserialize_numbers(column: pa.ChunkedArray, dtype: np.dtype) -> RaggedArray:
    binary_fields = zip(dtype.names, column.flatten(), strict=True)
    fields = [
        RaggedArray.from_binary(field.combine_chunks(), dtype[name])
        for name, field in binary_fields
    ]
    records = np.rec.fromarrays([field.values for field in fields], dtype)
    return fields[0].holding(records.view(f"<u{dtype.itemsize}", np.ndarray))


def _serialize_counts(counts: RaggedArray) -> pa.Array:
    large_indices = np.flatnonzero(counts.values >= _LARGE)
    small = counts.holding(np.minimum(counts.values, _LARGE).astype(np.uint8))
    large = RaggedArray(
        counts.values[large_indices], np.searchsorted(large_indices, counts.offsets)
    )
    return pa.StructArray.from_arrays(
        [small.to_binary(), large.to_arrow()], ["bytes", "large"]
    )


def _deserialize_counts(column: pa.ChunkedArray) -> np.ndarray:
    small, large = column.flatten()
    counts = RaggedArray.from_binary(small.combine_chunks(), np.uint8).values.astype(
        np.int64
    )
    counts[counts == _LARGE] = RaggedArray.from_arrow(large).values
    return counts


@dataclass(frozen=True)
class _BackoffScorer:
    """Stupid-backoff scorer for a corpus of ``corpus_words`` words."""

    order: int
    backoff: float
    corpus_words: int

    def score(self, block: pa.Table, totals: pa.Table) -> pa.Table:
        tune_allocator()
        words = _decode_block(block)
        is_counted = block["counted"][0].as_py()
        totals = totals.sort_by("shard")
        counts_by_length = []
        for length in range(1, self.order + 1):
            corpus_counts = _deserialize_counts(
                totals.filter(pc.equal(totals["length"], length))["totals"]
            )
            counts_by_length.append(
                _leave_one_out_counts(
                    _extract_block_ngrams(words, length), corpus_counts, is_counted
                )
            )
        scores = pa.concat_tables(
            self._score_words(
                words.section(doc_slice),
                [counts.section(doc_slice) for counts in counts_by_length],
                is_counted,
            )
            for doc_slice in slice_by_weight(words.sizes, CACHE_BLOCK_VALUES)
        )
        return scores.add_column(0, "doc_id", block["doc_ids"][0].values)

    def _score_words(
        self, words: RaggedArray, counts_by_length: list[RaggedArray], is_counted: bool
    ) -> pa.Table:
        context_counts = self.corpus_words - is_counted * words.sizes[words.owners]
        frequency = 1 / (context_counts + 1)
        match_lengths = np.zeros(len(words.values), np.int64)
        for length, ngram_counts in enumerate(counts_by_length, 1):
            counts = np.zeros(len(words.values), np.int64)
            counts[words.positions >= length - 1] = ngram_counts.values
            np.divide(counts, context_counts, out=frequency, where=counts > 0)
            match_lengths[counts > 0] = length
            context_counts = np.roll(counts, 1)

        backoff_steps = np.minimum(words.positions + 1, self.order) - np.maximum(
            match_lengths, 1
        )
        scores = np.log10(frequency) + backoff_steps * math.log10(self.backoff)
        n_bins = self.order + 1
        matches = np.bincount(
            words.owners * n_bins + match_lengths, minlength=len(words) * n_bins
        )
        columns = {
            "n_words": words.sizes,
            "log10_score": np.bincount(words.owners, scores, len(words)).astype(float),
            "matches": RaggedArray(
                matches, np.arange(len(words) + 1) * n_bins
            ).to_arrow(),
        }
        return pa.table(columns)


def _leave_one_out_counts(
    hashes: RaggedArray, corpus_counts: np.ndarray, is_counted: bool
) -> RaggedArray:
    """Return each n-gram's count in all other documents. ``corpus_counts`` must be in hash order."""
    result = np.empty(len(hashes.values), np.int64)
    doc_indices = np.repeat(np.arange(len(hashes), dtype=np.int32), hashes.sizes)
    for indices in occurrences(hashes.values):
        counts = corpus_counts[indices.owners]
        corpus_counts = corpus_counts[len(indices) :]
        if is_counted:
            in_doc_counts = np.diff(
                run_offsets(indices.owners << 32 | doc_indices[indices.values])
            )
            counts -= np.repeat(in_doc_counts, in_doc_counts)
        result[indices.values] = counts
    return hashes.holding(result)
