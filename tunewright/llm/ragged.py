"""Ragged arrays backed by one flat buffer, for vectorized NumPy operations on document batches."""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Ragged(NamedTuple):
    """A ragged array whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: np.dtype | str = "u1") -> "Ragged":
        """Interpret each element of an Arrow binary or string array as a row of ``dtype`` values."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def binary(self) -> pa.Array:
        """Convert to an Arrow binary array with each row's raw bytes as one element."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Units(NamedTuple):
    """Texts split into short, dictionary-encoded units, so each distinct unit is processed once."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def cut(cls, texts: Ragged, split_mask: np.ndarray) -> "Units":
        """Split at text boundaries and before each byte flagged in ``split_mask``.

        Unit ``i`` is ``distinct[codes[i]]`` and starts at byte ``starts[i]``. Text ``t`` consists of
        the units from ``text_bounds[t]`` up to ``text_bounds[t + 1]``.
        """
        is_boundary = np.append(split_mask, True)
        is_boundary[texts.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        units = Ragged(texts.values, offsets).binary().dictionary_encode()
        text_bounds = np.searchsorted(offsets, texts.bounds)
        return cls(
            units.dictionary, units.indices.to_numpy(), offsets[:-1], text_bounds
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_indices(values: pa.Array | pa.ChunkedArray, targets: pa.Array) -> np.ndarray:
    """Return the index in ``values`` of each of the distinct ``targets``, or -1 if it is missing.

    Hashes the small ``targets`` array and scans the large ``values`` array, for cache efficiency.
    """
    target_indices = pc.index_in(values, targets).fill_null(-1).to_numpy()
    positions = np.full(len(targets), -1)
    matches = np.flatnonzero(target_indices >= 0)
    positions[target_indices[matches]] = matches
    return positions


def splitmix64(counters: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 pseudorandom number for each unsigned 64-bit counter."""
    bits = counters * np.uint64(0x9E3779B97F4A7C15)
    bits ^= bits >> 30
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits


@cache
def fixed_randoms(count: int) -> np.ndarray:
    """Return pseudorandom 64-bit numbers that are reproducible across machines and releases."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64))
