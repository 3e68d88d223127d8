"""Word-shingle multisets (bags), exact weighted Jaccard similarity, and BagMinHash signatures.

The signatures follow Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). Each
unit of a shingle's weight has its own Poisson process, whose points are assigned to random slots,
and each slot keeps its earliest point. Two bags match in a slot if that point comes from a shared
unit, which happens with probability equal to their weighted Jaccard similarity.

To avoid iterating over every unit, a range of units is modeled as one higher-rate process, which is
bisected only while it has a point early enough to affect the signature.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starload.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    SpanHashes,
    WordSpans,
    mix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

SIGNATURE_LENGTH = 160
# When few processes remain, each generates several points per step, up to this many in total.
POINTS_PER_STEP = 4096

_EMPTY = np.iinfo(np.uint64).max


class Bags:
    """Each text's shingle hashes as sorted ``elements``, with their counts as ``weights``.

    Words are lowercased. An empty text, or one shorter than a shingle, yields a single shingle.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = WordSpans(pc.utf8_lower(texts))
        self.totals = np.maximum(words.counts - shingle_words + 1, 1)
        starts = concat_ranges(words.offsets[:-1], self.totals)
        lengths = np.repeat(np.minimum(words.counts, shingle_words), self.totals)
        shingles = SpanHashes(words.hashes()).of(starts, starts + lengths)
        shingle_offsets = counts_to_offsets(self.totals)
        for start, end in pairwise(shingle_offsets.tolist()):
            shingles[start:end].sort()
        bag_indices = parent_indices(shingle_offsets)
        runs = run_offsets(shingles, bag_indices)
        self.elements = shingles[runs[:-1]]
        self.owners = bag_indices[runs[:-1]]
        self.weights = np.diff(runs)
        self.offsets = np.searchsorted(runs, shingle_offsets)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each bag. Equal bags have equal digests."""
        lanes = np.column_stack([self.elements, mix64(self.elements)])
        return np.add.reduceat(
            lanes * self.weights.view(np.uint64)[:, None], self.offsets[:-1]
        )

    def similarities(self, other: "Bags") -> np.ndarray:
        """Return each bag's weighted Jaccard similarity to the corresponding bag in ``other``."""
        keys = [
            bags.elements + mix64(bags.owners.view(np.uint64)) for bags in (self, other)
        ]
        _, left_idx, right_idx = np.intersect1d(
            *keys, assume_unique=True, return_indices=True
        )
        min_weights = np.minimum(self.weights[left_idx], other.weights[right_idx])
        intersection = np.bincount(self.owners[left_idx], min_weights, len(self.totals))
        return intersection / (self.totals + other.totals - intersection)

    def signatures(self) -> np.ndarray:
        """Return ``SIGNATURE_LENGTH`` slots per bag, each holding 16 bits of its earliest point."""
        slot_minima = np.full((len(self.totals), SIGNATURE_LENGTH), _EMPTY, np.uint64)
        # About 7 in 8 bags fill every slot by this time horizon. Double it and retry for the rest.
        horizons = SIGNATURE_LENGTH * (np.log(SIGNATURE_LENGTH) + 2) / self.totals
        while (has_empty_slots := (slot_minima == _EMPTY).any(axis=1)).any():
            idx = np.flatnonzero(has_empty_slots[self.owners])
            units = _units_before_horizon(
                self.elements[idx], self.weights[idx], self.owners[idx], horizons
            )
            _update_slot_minima(*units, horizons, slot_minima.ravel())
            horizons = 2 * horizons
        return slot_minima.astype("<u2")


class BagIndex:
    """Inverted index from shingles to bags, for exact one-to-many similarity queries."""

    def __init__(self, bags: Bags):
        order = np.argsort(bags.elements)
        self._bags = bags
        self._elements = bags.elements[order]
        self._owners = bags.owners[order]
        self._weights = bags.weights[order]

    def similarities(self, query_idx: int) -> np.ndarray:
        """Return the weighted Jaccard similarity of the bag at ``query_idx`` to every bag."""
        bags = self._bags
        query_slice = slice(bags.offsets[query_idx], bags.offsets[query_idx + 1])
        starts = np.searchsorted(self._elements, bags.elements[query_slice])
        counts = (
            np.searchsorted(self._elements, bags.elements[query_slice], "right")
            - starts
        )
        matches = concat_ranges(starts, counts)
        min_weights = np.minimum(
            self._weights[matches], np.repeat(bags.weights[query_slice], counts)
        )
        intersection = np.bincount(self._owners[matches], min_weights, len(bags.totals))
        return intersection / (bags.totals + bags.totals[query_idx] - intersection)


def _units_before_horizon(
    elements: np.ndarray,
    weights: np.ndarray,
    bag_indices: np.ndarray,
    horizons: np.ndarray,
) -> list[np.ndarray]:
    """Return the seed, first arrival time and bag of weight units that may arrive before the horizon.

    The weight ranges are (0, 1], (1, 2], (2, 4] and so on. A range's first point is equally likely
    to fall in either half, and the other half draws a later one. All draws are seeded only by the
    element and the range, so a unit generates the same points in every bag that contains it.
    """

    def derive_seeds(
        elements: np.ndarray, low: np.ndarray, width: np.ndarray
    ) -> np.ndarray:
        return mix64(
            elements + (low << 32 | width).view(np.uint64) * MIX_MULTIPLIERS[0]
        )

    seeds = derive_seeds(elements, np.array([0]), np.array([1]))
    units = [(seeds, _exponential_wait_times(seeds), bag_indices)]

    repeated_idx = np.flatnonzero(weights > 1)
    range_counts = np.ceil(np.log2(weights[repeated_idx])).astype(np.int64)
    idx = np.repeat(repeated_idx, range_counts)
    low = width = 1 << concat_ranges(0, range_counts)
    times = _exponential_wait_times(derive_seeds(elements[idx], low, width)) / width
    while len(idx):
        seeds = derive_seeds(elements[idx], low, width)
        is_relevant = (low < weights[idx]) & (times < horizons[bag_indices[idx]])
        is_unit = is_relevant & (width == 1)
        is_splittable = is_relevant & (width > 1)
        units.append((seeds[is_unit], times[is_unit], bag_indices[idx[is_unit]]))
        idx, low, half, times = (
            idx[is_splittable],
            low[is_splittable],
            width[is_splittable] >> 1,
            times[is_splittable],
        )
        shift = half * (seeds[is_splittable] & 1).view(np.int64)
        earlier_low = low + shift
        later_low = low + half - shift
        later_times = (
            times
            + _exponential_wait_times(derive_seeds(elements[idx], later_low, half))
            / half
        )
        idx, width = np.tile(idx, 2), np.tile(half, 2)
        low, times = np.concatenate([earlier_low, later_low]), np.concatenate(
            [times, later_times]
        )
    return [np.concatenate(parts) for parts in zip(*units)]


def _update_slot_minima(
    seeds: np.ndarray,
    times: np.ndarray,
    bag_indices: np.ndarray,
    horizons: np.ndarray,
    slot_minima: np.ndarray,
) -> None:
    """Advance each unit's Poisson process to the horizon, updating ``slot_minima`` in place."""
    while len(active_idx := np.flatnonzero(times < horizons[bag_indices])):
        seeds = seeds[active_idx]
        times = times[active_idx]
        bag_indices = bag_indices[active_idx]
        steps = np.arange(1, max(1, POINTS_PER_STEP // len(seeds)) + 1, dtype=np.uint64)
        states = seeds + (steps * GOLDEN_GAMMA)[:, None]
        random_bits = mix64(states)
        arrival_times = np.concatenate(
            [times[None], _exponential_wait_times(random_bits)]
        )
        if len(steps) == 1:
            arrival_times[1] += times
        else:
            np.cumsum(arrival_times, axis=0, out=arrival_times)
        is_before_horizon = arrival_times[:-1] < horizons[bag_indices]
        slots = bag_indices * SIGNATURE_LENGTH + (
            (random_bits & 0xFFFFFF) * SIGNATURE_LENGTH >> 24
        ).view(np.int64)
        # Positive doubles sort like their bit patterns. The low 16 bits are reused for the signature value.
        points = arrival_times[:-1].view(np.uint64) >> 16 << 16 | (
            random_bits >> 24 & 0xFFFF
        )
        np.minimum.at(
            slot_minima,
            slots.ravel(),
            np.where(is_before_horizon, points, _EMPTY).ravel(),
        )
        seeds, times = states[-1], arrival_times[-1]


def _exponential_wait_times(random_bits: np.ndarray) -> np.ndarray:
    """Convert the high bits of random integers to exponential wait times with mean 1."""
    return -np.log(((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40)
