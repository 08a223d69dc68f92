"""Pack tokenized documents into training sequences of bounded length.

A document is split into chunks only if it exceeds the sequence capacity. Each full chunk is its own sequence. The
remaining chunks are bin-packed into as few sequences as the Karmarkar-Karp largest differencing method allows. Each
task packs the documents it has just tokenized, one bounded pool at a time, so no tokens are shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.support.ragged import RaggedArray, sizes_to_offsets, concat_ranges
from tallyline.llm.support.tables import store
from tallyline.llm.support.tokens import Encoder, TokenizerConfig
from tallyline.llm.support.workers import map_partitions, split_batches
from tallyline.sources import storage

POOL_TOKENS = 4 << 20

_CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
# On overflow, add one bin, plus one more for every _GROWTH_STEP existing bins.
_GROWTH_STEP = 500

_Bin = tuple[int, list[int]]


def pack_documents(
    docs: DataFrame,
    tokenizer_config: TokenizerConfig,
    capacity: int = 2048,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Return one row per document chunk, with its assigned ``sequence_id`` and ``offset`` in that sequence.

    A chunk covers ``length`` tokens from position ``start`` of document ``doc_id``, which has ``doc_tokens`` tokens in
    total. ``ids`` holds the token IDs as little-endian unsigned 32-bit integers. Sequence IDs are unique but not
    consecutive. Every row is packed, even if its ID is null or duplicated, and a null or empty text yields only the
    EOS token. Chunks of equal length are processed in input order, so the output is deterministic for the same files
    and input splits. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    pack = partial(
        _pack_partition,
        encoder=tokenizer_config.encoder(docs.sparkSession),
        capacity=capacity,
        pool_tokens=pool_tokens,
    )
    return map_partitions(docs.select("doc_id", "text"), pack, _CHUNK_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and its chunks' ``doc_ids`` and ``lengths``.

    ``chunks`` is materialized first unless it is already a file scan. A retried packing task may receive documents in
    a different order and assign them differently, and a sequence must not mix chunks from different attempts.
    """
    chunks = chunks if storage.is_file_scan(chunks) else store(chunks)
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens")
    )
    padding = F.unhex(
        F.repeat(
            F.lit(pad_id.to_bytes(4, "little").hex()),
            (capacity - F.col("n_tokens")).cast("int"),
        )
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(token_ids, padding).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def pack_bins(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices in each bin, increasing the number of bins until none exceeds ``capacity``."""
    if any(length > capacity for length in lengths):
        raise ValueError("An item is longer than a window.")
    n_bins = max(
        math.ceil(sum(lengths) / capacity),
        sum(2 * length > capacity for length in lengths),
    )
    while (bins := balance_bins(lengths, n_bins)) and max(bins)[0] > capacity:
        n_bins += 1 + n_bins // _GROWTH_STEP
    return [items for _, items in bins]


def balance_bins(lengths: Sequence[int], n_bins: int) -> list[_Bin]:
    """Split items into at most ``n_bins`` bins of near-equal load, returned as (load, item indices) tuples.

    Each item starts in its own partition, with all other bins empty. The two partitions with the largest load spread
    are merged, pairing the heaviest bin of one with the lightest of the other, until one partition remains. A partition
    stores only its non-empty bins, in a heap, so a merge takes time proportional to the smaller partition.
    """
    partitions = [
        (-length, index, length, [(length, [index])])
        for index, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, max_load, bins), (_, _, other_max_load, other_bins) = (
            heapq.heappop(partitions),
            heapq.heappop(partitions),
        )
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        other_bins.sort(reverse=True)
        merged = other_bins[: n_bins - len(bins)]
        for load, items in other_bins[len(merged) :]:
            lightest_load, lightest_items = heapq.heappop(bins)
            merged.append((lightest_load + load, lightest_items + items))
        for merged_bin in merged:
            heapq.heappush(bins, merged_bin)
        max_load = max(max_load, other_max_load, max(merged)[0])
        min_load = bins[0][0] if len(bins) == n_bins else 0
        heapq.heappush(partitions, (min_load - max_load, tiebreaker, max_load, bins))
    return partitions[0][-1] if partitions else []


def _pack_partition(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, capacity: int, pool_tokens: int
) -> Iterator[pa.Table]:
    next_sequence_id = TaskContext.get().partitionId() << 32
    chunk_tables = (
        _chunk_documents(docs["doc_id"], encoder.encode(docs["text"]), capacity)
        for docs in split_batches(batches)
    )
    for pool in _iter_pools(chunk_tables, pool_tokens):
        lengths = pool["length"].to_numpy()
        sequences = _assign_sequences(lengths, capacity)
        prefix_sums = sizes_to_offsets(lengths[sequences.values])
        offsets = prefix_sums[:-1] - prefix_sums[sequences.offsets[sequences.owners]]
        pool_order = np.argsort(sequences.values)
        assigned = pool.append_column(
            "sequence_id", pa.array(next_sequence_id + sequences.owners[pool_order])
        )
        yield assigned.append_column("offset", pa.array(offsets[pool_order]))
        next_sequence_id += len(sequences)


def _chunk_documents(
    doc_ids: pa.Array, token_ids: RaggedArray, capacity: int
) -> pa.Table:
    chunk_counts = -(-token_ids.sizes // capacity)
    doc_indices = np.repeat(np.arange(len(token_ids)), chunk_counts)
    starts = capacity * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunks = RaggedArray.from_sizes(
        token_ids.values.astype("<u4", copy=False),
        np.minimum(token_ids.sizes[doc_indices] - starts, capacity),
    )
    columns = {
        "start": starts,
        "length": chunks.sizes,
        "ids": chunks.to_binary(),
        "doc_tokens": token_ids.sizes[doc_indices],
    }
    return pa.table({"doc_id": doc_ids.take(doc_indices), **columns})


def _iter_pools(tables: Iterable[pa.Table], pool_tokens: int) -> Iterator[pa.Table]:
    pool, n_tokens = [], 0
    for chunks in tables:
        pool.append(chunks)
        n_tokens += chunks["length"].to_numpy().sum()
        if n_tokens >= pool_tokens:
            yield pa.concat_tables(pool)
            pool, n_tokens = [], 0
    if pool:
        yield pa.concat_tables(pool)


def _assign_sequences(lengths: np.ndarray, capacity: int) -> RaggedArray:
    """Return the indices of the chunks assigned to each sequence."""
    full_indices = np.flatnonzero(lengths == capacity)
    partial_indices = np.flatnonzero(lengths < capacity)
    bins = pack_bins(lengths[partial_indices].tolist(), capacity)
    chunk_indices = np.concatenate(
        [full_indices, partial_indices[list(chain.from_iterable(bins))]]
    )
    return RaggedArray.from_sizes(
        chunk_indices,
        np.array([1] * len(full_indices) + [len(items) for items in bins]),
    )
