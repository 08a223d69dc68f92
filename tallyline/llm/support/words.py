"""Compute platform-independent 64-bit hashes of the words and n-grams in a batch of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyline.llm.support.ragged import RaggedArray, concat_ranges


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables of the bytes that count as part of a word. Both include all non-ASCII characters.
NOT_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9a-z\x80-\xFF]")

FINGERPRINT_COLUMNS = ("set_high", "set_low")

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def random_numbers(seed: int, count: int) -> np.ndarray:
    """Generate pseudorandom uint64 values that depend only on the seed, not on the NumPy version."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA
        + np.uint64(seed % 2**64)
    )


@dataclass(frozen=True)
class WordSpans:
    """Word offsets into ``data``, which holds each text's UTF-8 bytes with A-Z lowercased and a line feed appended."""

    data: RaggedArray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> WordSpans:
        """Split texts into words, defined as maximal runs of ``word_bytes``. A null text has no words."""
        lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        data = RaggedArray.from_binary(
            pc.binary_join_element_wise(lowercased, "", "\n"), np.uint8
        )
        in_word = np.frombuffer(
            b"\0" + data.values.tobytes().translate(word_bytes), bool
        )
        starts, ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends)

    @cached_property
    def by_text(self) -> RaggedArray:
        """The word hashes grouped by text."""
        return RaggedArray(
            self._hashes, np.searchsorted(self.starts, self.data.offsets)
        )

    def by_line(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the word hashes grouped by line, and the line count of each text."""
        line_feeds = np.flatnonzero(self.data.values == ord("\n"))
        lines = RaggedArray(
            self._hashes,
            np.searchsorted(self.starts, np.concatenate([[0], line_feeds])),
        )
        return lines, np.diff(np.searchsorted(line_feeds, self.data.offsets))

    def phrases(self, start_indices: np.ndarray, length: int) -> pa.Array:
        """Return the bytes of the ``length`` words starting at each given word index, with a space after every word."""
        word_indices = concat_ranges(start_indices, np.full(len(start_indices), length))
        sizes = self.ends[word_indices] - self.starts[word_indices] + 1
        words = RaggedArray.from_sizes(
            self.data.values[concat_ranges(self.starts[word_indices], sizes)], sizes
        )
        words.values[words.offsets[1:] - 1] = ord(" ")
        return RaggedArray(words.values, words.offsets[::length]).to_binary()

    @cached_property
    def _hashes(self) -> np.ndarray:
        return hash_byte_ranges(self.data.values, self.starts, self.ends - self.starts)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range in 8-byte chunks, mixing every chunk with its position in the range."""
    windows = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (windows[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            ^ (remaining.view(np.uint64) * _GOLDEN_GAMMA)
        )

    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    counts = (lengths[long_idx] - 1) // 8
    idx = np.repeat(long_idx, counts)
    offset = 8 * concat_ranges(np.ones_like(long_idx), counts)
    hashes[long_idx] += RaggedArray.from_sizes(
        hash_chunks(starts[idx] + offset, lengths[idx] - offset), counts
    ).sums()
    return hashes


def ngrams(words: RaggedArray, length: int) -> RaggedArray:
    """Hash every n-gram of ``length`` words in each list, in order. Shorter lists yield no n-grams."""
    count = max(len(words.values) - length + 1, 0)
    hashes = words.values[:count].copy()
    for shift in range(1, length):
        hashes *= _GOLDEN_GAMMA
        hashes += words.values[shift : shift + count]
    return words.holding(hashes).heads(np.maximum(words.sizes - length + 1, 0))


def build_shingle_sets(words: RaggedArray, length: int) -> RaggedArray:
    """Return the distinct n-grams of each list. A non-empty list shorter than ``length`` yields a single shingle."""
    pad_sizes = np.where(words.sizes > 0, np.maximum(length - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_sizes), 0)
    return ngrams(
        RaggedArray.from_sizes(padded, words.sizes + pad_sizes), length
    ).distinct()


def compute_fingerprints(sets: RaggedArray) -> dict[str, np.ndarray]:
    """Return an order-independent 128-bit hash of each set, split across the two ``FINGERPRINT_COLUMNS``."""
    halves = (
        sets.holding(mix64(sets.values ^ salt)).sums().view(np.int64)
        for salt in _MULTIPLIERS
    )
    return dict(zip(FINGERPRINT_COLUMNS, halves, strict=True))
