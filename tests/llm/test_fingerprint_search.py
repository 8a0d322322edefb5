"""The search for near fingerprints inside one leaf, against comparing all with all."""

import numpy as np
import pytest

from keyedflow.llm.near_duplicates import _linked


def groups(values, links):
    parent = {int(v): int(v) for v in values}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[root(int(a))] = root(int(b))
    return {v: root(v) for v in parent}


def near_pairs(values, half):
    """All pairs within 3 bits of which at most one lies in ``half``."""
    bits = values.view(np.uint64)
    apart = bits[:, None] ^ bits[None, :]
    in_half = np.bitwise_count((apart >> np.uint64(32 * half)).astype(np.uint32))
    left, right = np.nonzero((np.bitwise_count(apart) <= 3) & (in_half <= 1))
    return list(zip(values[left], values[right], strict=True))


@pytest.mark.parametrize("half", [0, 1])
@pytest.mark.parametrize("dense", [False, True])
def test_large_leaves_lose_no_pair_and_add_none(half, dense):
    draw = np.random.default_rng(half)
    values = draw.integers(0, 1 << 63, size=1 if dense else 800, dtype=np.uint64)
    for _ in range(3):
        flipped = values[draw.integers(len(values), size=600)] ^ (np.uint64(1) << draw.integers(0, 64, size=600, dtype=np.uint64))
        values = np.unique(np.concatenate([values, flipped]))
    values = values.view(np.int64)
    found = _linked(values, values, 3, half, block=50)
    joined = groups(values, found.to_numpy())
    for a, b in near_pairs(values, half):
        assert joined[int(a)] == joined[int(b)]
    every = groups(values, [p for h in (0, 1) for p in near_pairs(values, h)])
    assert all(every[int(a)] == every[int(b)] for a, b in found.to_numpy())


def test_nothing_to_compare_gives_no_links():
    none = np.array([], dtype=np.int64)
    assert _linked(none, none, 3).empty and _linked(np.array([5]), none, 3).empty
