"""Test that ``UnitCache`` lookups return the value stored for each key."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tunewright.llm import unit_memory


def cells(values):
    return pa.array(values, pa.large_binary())


@pytest.mark.parametrize("hash_mask", [2**32 - 1, 7])
def test_lookup_returns_correct_value_or_miss_despite_hash_collisions(hash_mask):
    rng = random.Random(5)
    cache = unit_memory.UnitCache()
    original_hashes = unit_memory.unit_hashes
    with patch.object(
        unit_memory, "unit_hashes", lambda units: original_hashes(units) & hash_mask
    ):
        for iteration in range(12):
            units = [b"%d" % n for n in rng.sample(range(900), 200)]
            misses = [
                unit for unit, row in zip(units, cache.find(cells(units))) if row < 0
            ]
            cache.add(cells(misses), cells([unit[1:] * 2 for unit in misses]))
            rows = cache.find(cells(units))
            hit_indices = np.flatnonzero(rows >= 0)
            assert cache.values(rows[hit_indices]).to_pylist() == [
                units[i][1:] * 2 for i in hit_indices
            ]
            assert len(hit_indices) == len(units) or hash_mask == 7
            if iteration % 4 == 3:
                count_before_eviction = cache.count
                cache.forget_half()
                assert cache.count == count_before_eviction // 2
