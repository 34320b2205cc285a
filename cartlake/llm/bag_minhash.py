"""BagMinHash signatures (Ertl, 2018): two bags match in a slot with probability equal to their weighted Jaccard.

Weights are discretised into integer levels. Each level of each element has a unit-rate Poisson process whose points
are assigned to random slots. Each slot keeps the earliest point among the levels covered by the bag's weights.

To avoid iterating over every level, each power-of-two range of levels has a single process at their combined rate,
which is bisected only while its first point precedes the time horizon. Random draws are seeded by the element and
the level range, so all bags see the same points, and the cost is logarithmic in the weight.
"""

import math
from collections.abc import Iterator

import numpy as np

from cartlake.llm.arrays import (
    GOLDEN_RATIO,
    mix64,
    parent_indices,
    concat_ranges,
    segment_sums,
)

_POINT_BATCH_SIZE = 2**14


def compute_signatures(
    elements: np.ndarray, levels: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return one row of `num_slots` 64-bit hashes per bag. `levels` holds the elements' positive integer weights."""
    slot_minima = np.full((len(offsets) - 1, num_slots), np.inf)
    bag_idx = parent_indices(offsets)
    bag_weights = segment_sums(levels, offsets)
    # Most bags fill every slot within this time horizon. The rest are retried with a longer one.
    horizon = num_slots * (math.log(num_slots) + 2.5) / np.maximum(bag_weights, 1)
    pending = bag_weights > 0
    while pending.any():
        active = np.flatnonzero(pending[bag_idx])
        points = zip(
            *_first_points(elements[active], levels[active], horizon[bag_idx[active]])
        )
        element_idx, seed, time = map(np.concatenate, points)
        _update_slot_minima(
            slot_minima, bag_idx[active[element_idx]], seed, time, horizon
        )
        pending &= np.isinf(slot_minima).any(axis=1)
        horizon *= 1.5
    return mix64(slot_minima.view(np.uint64))


def _first_points(
    elements: np.ndarray, levels: np.ndarray, horizon: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the element index, seed and first arrival time of each covered level with a point before the horizon."""
    num_ranges = np.frexp(levels - 1)[1] + 1
    element_idx = np.repeat(np.arange(len(elements)), num_ranges)
    high = 1 << concat_ranges(0, num_ranges)
    low = high >> 1
    seed = _seed(elements[element_idx], low, high)
    time = _waiting_time(seed) / (high - low)
    while len(element_idx):
        is_active = (time < horizon[element_idx]) & (low < levels[element_idx])
        is_leaf = is_active & (high - low == 1)
        yield element_idx[is_leaf], seed[is_leaf], time[is_leaf]

        to_split = np.flatnonzero(is_active & ~is_leaf)
        element_idx = element_idx[to_split]
        low = low[to_split]
        high = high[to_split]
        time = time[to_split]
        draw = mix64(~seed[to_split])
        middle = (low + high) // 2
        # One half inherits the point. The process is memoryless, so the other draws a new waiting time from there.
        next_time = time + _waiting_time(draw) / (middle - low)
        in_lower_half = draw & 1 == 0
        time = np.concatenate(
            [
                np.where(in_lower_half, time, next_time),
                np.where(in_lower_half, next_time, time),
            ]
        )
        element_idx = np.tile(element_idx, 2)
        low = np.concatenate([low, middle])
        high = np.concatenate([middle, high])
        seed = _seed(elements[element_idx], low, high)


def _update_slot_minima(
    slot_minima: np.ndarray,
    bag_idx: np.ndarray,
    seed: np.ndarray,
    time: np.ndarray,
    horizon: np.ndarray,
):
    """Simulate each single-level process up to the horizon, updating each slot's minimum time in place."""
    num_slots, counter = slot_minima.shape[1], 1
    while len(bag_idx):
        steps = _POINT_BATCH_SIZE // max(len(bag_idx), 64) + 1
        draws = mix64(
            seed
            + np.arange(counter, counter + steps, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO
        )
        times = np.vstack([time, _waiting_time(draws)])
        for step in range(steps):
            times[step + 1] += times[step]
        times[times >= horizon[bag_idx]] = np.inf
        slot = ((draws & 0xFFFFFF) * num_slots >> 24).view(np.int64)
        np.minimum.at(
            slot_minima.ravel(),
            (bag_idx * num_slots + slot).ravel(),
            times[:-1].ravel(),
        )
        active = np.flatnonzero(np.isfinite(times[-1]))
        bag_idx = bag_idx[active]
        seed = seed[active]
        time = times[-1][active]
        counter = counter + steps


def _seed(elements: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Derive a seed per element and level range. Ranges come from bisection, so their midpoints are unique."""
    return mix64(elements ^ mix64((low + high).view(np.uint64)))


def _waiting_time(draws: np.ndarray) -> np.ndarray:
    """Return an exponential variate from the upper 40 bits. The lower 24 are reserved for choosing a slot or half."""
    return -np.log(((draws >> 24).view(np.int64) + 0.5) / 2**40)
