"""Detect and remove benchmark contamination in training documents.

Text is tokenized into runs of letters, digits and non-ASCII characters, with A-Z lower-cased. The hashes of the
benchmark's word n-grams are broadcast as an index. Every document n-gram is looked up in it, and hash matches are
verified against the item's words to rule out collisions. Documents are scanned map-side, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyline.llm.support.ragged import RaggedArray, pairs, run_offsets
from tallyline.llm.support.spans import replace_spans
from tallyline.llm.support.tables import (
    exclusive_prefix_sum,
    store,
    unwrap,
    text_or_empty,
    nest_doc_columns,
)
from tallyline.llm.support.words import ALPHANUMERIC, WordSpans, ngrams
from tallyline.llm.support.workers import make_text_udf
from tallyline.operators.frames import total

WINDOW = 10
INDEX_BYTES = 16 << 20

_CONTAMINATION_TYPE = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>,"
    " hit_spans: array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>>"
)
_FILTER_BITS = 22
_ITEM_BYTES = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Each item yields its n-grams of ``window`` words; a shorter, non-empty item yields a single n-gram. The added
    columns are ``n_words``; ``n_hit``, the number of words covered by a matching n-gram; ``item_ids``, the distinct
    ids of the matched items as sorted strings; ``hit_spans``, the spans of matched words with ``start`` and ``end``
    offsets in code points; and ``contaminated``. A null text has no words, and a null item id is treated as the empty
    string. Each row is scanned in full and independently, regardless of its id.
    Existing columns with the same names are overwritten. Empty input produces empty output.

    At most about ``index_bytes`` of item text is broadcast at a time. A larger benchmark is split into chunks of that
    size, each requiring one pass over the documents. Chunking does not affect the result.
    """
    scanned = _with_contamination(docs, benchmark, window, index_bytes)
    return unwrap(scanned, *scanned.columns[1:], contaminated=F.col("n_hit") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return the rows that contain no benchmark n-gram, unchanged."""
    return unwrap(_with_contamination(docs, benchmark, window).filter("n_hit = 0"))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return all rows with contaminated spans removed from ``text``. Clean texts and other columns are unchanged."""
    scanned = _with_contamination(docs, benchmark, window).withColumn(
        "text", F.col("doc.text")
    )
    deletions = F.transform(
        "hit_spans", lambda span: span.withField("replacement", F.lit(""))
    )
    return unwrap(replace_spans(scanned, deletions), "text")


def _with_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Return each row as a ``doc`` struct, followed by its contamination results across all benchmark chunks."""
    spark = docs.sparkSession
    rows = nest_doc_columns(docs, findings=F.lit(None).cast(_CONTAMINATION_TYPE))
    index = None
    for chunk in _split_benchmark(benchmark, index_bytes):
        if index is not None:
            rows = store(rows)
            index.destroy()
        index = spark.sparkContext.broadcast(
            _BenchmarkIndex.of(chunk.collect(), window)
        )
        scan_udf = make_text_udf(
            spark, partial(_scan, index=index), _CONTAMINATION_TYPE
        )
        rows = rows.withColumn("findings", scan_udf("doc.text", "findings"))
    return rows.select("doc", "findings.*")


def _split_benchmark(benchmark: DataFrame, index_bytes: int) -> list[DataFrame]:
    """Split the benchmark into one or more chunks, each exceeding ``index_bytes`` by at most a few items."""
    ids = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(ids.alias("item_id"), text_or_empty().alias("text"))
    item_size = F.octet_length("text") + F.octet_length("item_id") + _ITEM_BYTES
    n_items, n_bytes = items.agg(F.count("*"), total(item_size)).first()
    if n_bytes <= index_bytes:
        return [items]
    items = items.distinct().withColumn(
        "cell", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_items))
    )
    offsets = exclusive_prefix_sum(
        items.groupBy("cell").agg(F.sum(item_size).alias("size")), "cell", "size"
    )
    chunked = store(
        items.join(offsets, "cell").withColumn(
            "slice", F.floor(F.col("start") / index_bytes)
        )
    )
    chunk_ids = sorted(
        row.slice for row in chunked.select("slice").distinct().collect()
    )
    return [
        chunked.filter(F.col("slice") == chunk_id).select("item_id", "text")
        for chunk_id in chunk_ids
    ]


@dataclass(frozen=True)
class _NgramTable:
    """Benchmark n-grams of a single length, sorted by hash, with a bitmap prefilter that fits in the CPU cache."""

    length: int
    hashes: np.ndarray
    first_words: np.ndarray
    items: np.ndarray
    filter: np.ndarray

    @classmethod
    def of(
        cls, words: RaggedArray, item_indices: np.ndarray, length: int
    ) -> _NgramTable:
        item_ngrams = ngrams(words.take(item_indices), length)
        order = np.argsort(item_ngrams.values)
        ngram_items = item_indices[item_ngrams.owners[order]]
        bitmap = np.zeros(1 << _FILTER_BITS, bool)
        bitmap[_filter_slots(item_ngrams.values)] = True
        first_words = words.offsets[ngram_items] + item_ngrams.positions[order]
        return cls(
            length,
            item_ngrams.values[order],
            first_words,
            ngram_items,
            np.packbits(bitmap, bitorder="little"),
        )

    def propose(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that are present in this table."""
        slots = _filter_slots(hashes)
        candidates = np.flatnonzero(
            (self.filter[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1
        )
        nearest = self.hashes.take(
            np.searchsorted(self.hashes, hashes[candidates]), mode="clip"
        )
        return candidates[nearest == hashes[candidates]]


@dataclass(frozen=True)
class _BenchmarkIndex:
    """N-gram index over one benchmark chunk."""

    item_ids: list[str]
    words: WordSpans
    windows: list[_NgramTable]

    @classmethod
    def of(cls, items: Sequence[Row], window: int) -> _BenchmarkIndex:
        words = WordSpans.split(
            pa.array([item.text for item in items], pa.string()), ALPHANUMERIC
        )
        lengths = np.minimum(words.by_text.sizes, window)
        unique_lengths = sorted(set(lengths.tolist()) - {0})
        tables = [
            _NgramTable.of(words.by_text, np.flatnonzero(lengths == length), length)
            for length in unique_lengths
        ]
        return cls([item.item_id for item in items], words, tables)

    def occurrences(
        self, words: WordSpans, table: _NgramTable
    ) -> Iterator[tuple[np.ndarray, set[str]]]:
        """Yield the starting word indices and item ids of each distinct n-gram verified to occur in ``words``."""
        doc_ngrams = ngrams(words.by_text, table.length)
        hits = table.propose(doc_ngrams.values)
        doc_indices = np.searchsorted(doc_ngrams.offsets, hits, "right") - 1
        first_words = (
            words.by_text.offsets[doc_indices] + hits - doc_ngrams.offsets[doc_indices]
        )

        phrases = words.phrases(first_words, table.length).dictionary_encode()
        codes = phrases.indices.to_numpy()
        hits_by_phrase = RaggedArray.from_sizes(np.argsort(codes), np.bincount(codes))
        hashes = doc_ngrams.values[
            hits[hits_by_phrase.values[hits_by_phrase.offsets[:-1]]]
        ]
        starts, ends = (
            np.searchsorted(table.hashes, hashes, side) for side in ("left", "right")
        )

        item_ids_by_phrase: dict[int, set[str]] = defaultdict(set)
        for phrase_idx, entry_idx in pairs(starts, ends - starts, limit=1 << 14):
            expected = self.words.phrases(table.first_words[entry_idx], table.length)
            is_equal = pc.equal(phrases.dictionary.take(phrase_idx), expected).to_numpy(
                zero_copy_only=False
            )
            for code, item in zip(
                phrase_idx[is_equal].tolist(),
                table.items[entry_idx[is_equal]].tolist(),
                strict=True,
            ):
                item_ids_by_phrase[code].add(self.item_ids[item])
        return (
            (first_words[hits_by_phrase[code]], ids)
            for code, ids in item_ids_by_phrase.items()
        )


def _scan(
    texts: pa.Array, earlier: pa.StructArray, index: Broadcast[_BenchmarkIndex]
) -> pa.Array:
    """Scan ``texts`` against one benchmark chunk and merge the matches with the ``earlier`` chunks' results."""
    words = WordSpans.split(texts, ALPHANUMERIC)
    doc_words = words.by_text
    is_hit = np.zeros(len(doc_words.values), bool)
    item_ids = [
        set(ids or ()) for ids in pc.struct_field(earlier, "item_ids").to_pylist()
    ]
    for doc_idx, spans in enumerate(pc.struct_field(earlier, "hit_spans").to_pylist()):
        for span in spans or ():
            is_hit[doc_words.offsets[doc_idx] + span["first_word"] :][
                : span["n_words"]
            ] = True

    for table in index.value.windows:
        for first_words, ids in index.value.occurrences(words, table):
            is_hit[first_words[:, None] + np.arange(table.length)] = True
            for doc_idx in set(doc_words.owners[first_words].tolist()):
                item_ids[doc_idx] |= ids

    findings = {
        "n_words": doc_words.sizes,
        "n_hit": doc_words.holding(is_hit).sums(),
        "item_ids": pa.array([sorted(ids) for ids in item_ids], pa.list_(pa.string())),
        "hit_spans": _find_hit_spans(words, np.flatnonzero(is_hit)),
    }
    return pa.record_batch(findings).to_struct_array()


def _find_hit_spans(words: WordSpans, hit_indices: np.ndarray) -> pa.Array:
    """Merge consecutive matched words into spans and return one list of spans per document."""
    doc_indices = np.searchsorted(words.by_text.offsets, hit_indices, "right") - 1
    runs = run_offsets(hit_indices - np.arange(len(hit_indices)) + doc_indices)
    first = hit_indices[runs[:-1]]
    last = hit_indices[runs[1:] - 1]
    doc_indices = doc_indices[runs[:-1]]
    continuation_positions = np.flatnonzero((words.data.values & 0xC0) == 0x80)

    def to_code_point_offsets(byte_positions: np.ndarray) -> np.ndarray:
        return byte_positions - np.searchsorted(continuation_positions, byte_positions)

    doc_starts = to_code_point_offsets(words.data.offsets[doc_indices])
    spans = {
        "first_word": first - words.by_text.offsets[doc_indices],
        "n_words": last - first + 1,
        "start": to_code_point_offsets(words.starts[first]) - doc_starts,
        "end": to_code_point_offsets(words.ends[last]) - doc_starts,
    }
    offsets = pa.array(
        np.searchsorted(doc_indices, np.arange(len(words.by_text) + 1)), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, pa.record_batch(spans).to_struct_array())


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FILTER_BITS)).view(np.int64)
