"""Variable-length lists stored in one flat array, so that NumPy calls are vectorized over a whole batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of values per block, small enough to fit in the CPU cache.
CACHE_BLOCK_VALUES = 1 << 15


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length lists, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split ``values`` into lists of the given sizes."""
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from an Arrow list column, which must not contain nulls."""
        return cls.from_sizes(
            pc.list_flatten(column).to_numpy(), pc.list_value_length(column).to_numpy()
        )

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: type | str) -> RaggedArray:
        """Build from a string or binary column without nulls, reinterpreting each value's bytes as ``dtype``."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def concatenate(cls, arrays: list[RaggedArray]) -> RaggedArray:
        """Concatenate one or more ragged arrays."""
        values = np.concatenate([array.values for array in arrays])
        return cls.from_sizes(values, np.concatenate([array.sizes for array in arrays]))

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each list."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @cached_property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @cached_property
    def positions(self) -> np.ndarray:
        """The position of each value within its list."""
        return concat_ranges(np.zeros(len(self), np.int64), self.sizes)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def take(self, selection: np.ndarray) -> RaggedArray:
        """Select lists by index array or boolean mask."""
        sizes = self.sizes[selection]
        return RaggedArray.from_sizes(
            self.values[concat_ranges(self.offsets[:-1][selection], sizes)], sizes
        )

    def section(self, bounds: slice) -> RaggedArray:
        """Return the lists from ``bounds.start`` to ``bounds.stop`` (exclusive), without copying their values."""
        offsets = self.offsets[bounds.start : bounds.stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def heads(self, sizes: np.ndarray) -> RaggedArray:
        """Return the first ``sizes[i]`` values of each list ``i``."""
        return RaggedArray.from_sizes(
            self.values[concat_ranges(self.offsets[:-1], sizes)], sizes
        )

    def sums(self) -> np.ndarray:
        """Sum each list of integers or booleans. Unsigned sums wrap around on overflow."""
        cumulative = np.cumsum(self.values)
        return np.diff(
            np.concatenate([np.zeros(1, cumulative.dtype), cumulative])[self.offsets]
        )

    def distinct(self) -> RaggedArray:
        """Deduplicate each list and sort it in ascending order."""
        unique_values, codes = np.unique(self.values, return_inverse=True)
        sets = self.holding(codes).distinct_codes()
        return sets.holding(unique_values[sets.values])

    def distinct_codes(self) -> RaggedArray:
        """Deduplicate and sort like :meth:`distinct`, but faster. Values must be between 0 and 2**32 - 1."""
        keys = np.sort(self.owners << 32 | self.values)
        keys = keys[run_offsets(keys)[:-1]]
        return RaggedArray(
            keys & 0xFFFFFFFF, np.searchsorted(keys, np.arange(len(self) + 1) << 32)
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that split ``keys`` into runs of equal values."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def occurrences(
    hashes: np.ndarray, together: int = CACHE_BLOCK_VALUES
) -> Iterator[RaggedArray]:
    """Group indices by unsigned 64-bit hash and yield the groups in batches, sorted by hash and then by index.

    Sorting values is several times faster than an argsort, so each index is packed into the low bits of its sort key.
    """
    index_bits = len(hashes).bit_length()
    index_mask = np.uint64((1 << index_bits) - 1)
    keys = hashes - hashes.min(initial=2**64 - 1)
    keys >>= max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    keys <<= index_bits
    keys |= np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
    keys.sort()
    while len(keys):
        end = np.searchsorted(keys, keys[:together][-1] | index_mask, "right")
        order = (keys[:end] & index_mask).view(np.int64)
        keys = keys[end:]
        sorted_hashes = hashes[order]
        # Hashes can still be out of order only if they differ solely in the discarded low bits.
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            permutation = np.argsort(sorted_hashes, kind="stable")
            order = order[permutation]
            sorted_hashes = sorted_hashes[permutation]
        yield RaggedArray(order, run_offsets(sorted_hashes))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``limit``. An element over the limit gets its own slice."""
    offsets = sizes_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def pairs(
    starts: np.ndarray, counts: np.ndarray, limit: int = 1 << 18
) -> Iterator[tuple[np.ndarray, ...]]:
    """Pair each index ``i`` with the ``counts[i]`` indices starting at ``starts[i]``, yielding pairs in batches."""
    for batch in slice_by_weight(counts, limit):
        yield np.repeat(
            np.arange(batch.start, batch.stop), counts[batch]
        ), concat_ranges(starts[batch], counts[batch])
