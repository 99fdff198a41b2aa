"""Per-worker cache of previously seen text units."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunewright.llm.ragged import Ragged, fixed_randoms, ranges


class UnitCache:
    """Open-addressing hash table that maps non-empty text units to binary values.

    Lookup and insert costs scale with the batch size, not the cache size. This matters because new
    words keep appearing throughout a corpus, so the cache stays nearly full in a long-running job.
    """

    def __init__(self):
        self.count = 0
        # Keys and values are interleaved: cell 2 * row holds a unit, and the next cell its value.
        self._bytes = np.empty(0, np.uint8)
        self._bounds = np.zeros(1, np.int32)
        self._hashes = np.empty(0, np.uint32)
        self._uses = np.empty(0, np.uint8)
        self._slots = np.full(16, -1, np.int32)

    @property
    def nbytes(self) -> int:
        """Size in bytes of the cached units, values and their offsets."""
        return (
            int(self._bounds[2 * self.count]) + 2 * self.count * self._bounds.itemsize
        )

    def find(self, units: pa.Array) -> np.ndarray:
        """Return the row index of each of the distinct ``units``, or -1 on a cache miss.

        Hash matches are verified by comparing bytes to rule out collisions.
        """
        hashes = unit_hashes(units)
        rows = np.full(len(units), -1)
        pending, probe_offset = np.arange(len(units)), 0
        while len(pending):
            slot_rows = self._slots[
                (hashes[pending] + probe_offset) & (len(self._slots) - 1)
            ]
            pending = pending[slot_rows >= 0]
            slot_rows = slot_rows[slot_rows >= 0]
            is_hash_match = self._hashes[slot_rows] == hashes[pending]
            rows[pending[is_hash_match]] = slot_rows[is_hash_match]
            pending = pending[~is_hash_match]
            probe_offset = probe_offset + 1
        matched = np.flatnonzero(rows >= 0)
        self._uses[rows[matched]] = np.minimum(self._uses[rows[matched]], 254) + 1
        is_collision = pc.not_equal(
            self._cells().take(2 * rows[matched]), units.take(matched)
        )
        rows[matched[is_collision.to_numpy(zero_copy_only=False)]] = -1
        return rows

    def values(self, rows: np.ndarray) -> pa.Array:
        """Return the values at the given row indices."""
        return self._cells().take(2 * rows + 1).cast(pa.large_binary())

    def add(self, units: pa.Array, values: pa.Array) -> None:
        """Insert units and their values, assigning the next row indices in input order."""
        first_row = self.count
        interleaved_indices = np.arange(2 * len(units)).reshape(2, -1).T.ravel()
        self._append(
            pa.concat_arrays([units, values]).take(interleaved_indices),
            unit_hashes(units),
            0,
        )
        if 2 * self.count > len(self._slots):
            first_row, self._slots = 0, np.full(
                2 << self.count.bit_length(), -1, np.int32
            )
        self._index(first_row)

    def forget_half(self) -> None:
        """Evict the least frequently used half of the entries. This invalidates row indices."""
        rows_by_usage = np.argsort(~self._uses[: self.count], kind="stable")
        keep_mask = np.zeros(self.count, bool)
        keep_mask[rows_by_usage[: self.count // 2]] = True
        cells = self._cells().filter(keep_mask.repeat(2))
        hashes = self._hashes[: self.count][keep_mask]
        hit_counts = self._uses[: self.count][keep_mask]
        self.count = 0
        self._append(cells, hashes, hit_counts // 2)
        self._slots.fill(-1)
        self._index(0)

    def _cells(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._bytes)]
        return pa.Array.from_buffers(pa.binary(), 2 * self.count, buffers)

    def _append(
        self, cells: pa.Array, hashes: np.ndarray, hit_counts: np.ndarray | int
    ) -> None:
        new_cells = Ragged.from_binary(cells)
        byte_offset = int(self._bounds[2 * self.count])
        if byte_offset + len(new_cells.values) >= 2**31:
            raise MemoryError(
                "The distinct units of one slice of texts must stay under 2 GB"
            )
        self._bytes = _write_with_resize(self._bytes, byte_offset, new_cells.values)
        self._bounds = _write_with_resize(
            self._bounds, 2 * self.count, byte_offset + new_cells.bounds
        )
        self._hashes = _write_with_resize(self._hashes, self.count, hashes)
        self._uses = _write_with_resize(
            self._uses, self.count, np.broadcast_to(hit_counts, len(hashes))
        )
        self.count += len(hashes)

    def _index(self, first: int) -> None:
        """Assign hash slots to the rows from ``first`` onward using linear probing."""
        pending = np.arange(first, self.count, dtype=np.int32)
        probe_offset = 0
        while len(pending):
            slots = (self._hashes[pending] + probe_offset) & (len(self._slots) - 1)
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            pending = pending[self._slots[slots] != pending]
            probe_offset = probe_offset + 1


def unit_hashes(units: pa.Array) -> np.ndarray:
    """Hash each non-empty unit to 32 bits by summing a fixed random value per (position, byte)."""
    unit_bytes = Ragged.from_binary(units)
    table_indices = (
        ranges(0, unit_bytes.lengths).astype(np.uint16) << 8 | unit_bytes.values
    )
    byte_hashes = fixed_randoms(2**15).view(np.uint32).take(table_indices)
    return np.add.reduceat(byte_hashes, unit_bytes.bounds[:-1], dtype=np.uint32)


def _write_with_resize(
    array: np.ndarray, offset: int, values: np.ndarray
) -> np.ndarray:
    """Write ``values`` at ``offset`` and return the array, reallocating it if they do not fit."""
    end = offset + len(values)
    if end > len(array):
        array, old_array = np.empty(2 * end, array.dtype), array
        array[:offset] = old_array[:offset]
    array[offset:end] = values
    return array
