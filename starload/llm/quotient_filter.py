"""An immutable counting quotient filter that supports bulk construction, merging and reading.

Based on Pandey, Bender, Johnson and Patro, "A General-Purpose Counting Filter" (2017).
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from starload.llm.arrays import run_offsets

FINGERPRINT_BITS = 60
FILTER_SCHEMA = (
    "remainder_bits long, occupied binary, run_ends binary, remainders binary, "
    "counted binary, counts binary"
)


class QuotientFilter(NamedTuple):
    """A multiset of fingerprints, each split into a quotient and a remainder.

    Each quotient uses one ``occupied`` bit. Its remainders form a sorted run of slots, with the
    last slot flagged in ``run_ends``. Only slots flagged in ``counted`` have a count above one.
    Fingerprints are stored losslessly, so filters of any size can be merged exactly.
    """

    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counted: bytes
    counts: bytes

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray) -> Self:
        """Build a filter from distinct ``fingerprints`` sorted in ascending order."""
        quotient_bits = len(fingerprints).bit_length()
        remainder_bits = FINGERPRINT_BITS - quotient_bits
        quotients = fingerprints >> remainder_bits
        occupied = np.zeros(2**quotient_bits, bool)
        occupied[quotients] = True
        remainders = (
            (fingerprints & (2**remainder_bits - 1)).astype("<i8").view(np.uint8)
        )
        return cls(
            remainder_bits,
            _pack_bits(occupied),
            _pack_bits(np.diff(quotients, append=-1) != 0),
            remainders.reshape(-1, 8)[:, : _bytes_for_bits(remainder_bits)].tobytes(),
            _pack_bits(counts > 1),
            counts[counts > 1].astype("<i8").tobytes(),
        )

    @classmethod
    def merge(cls, filters: Iterable[Self]) -> Self:
        """Merge one or more filters, summing the counts of matching fingerprints."""
        fingerprints, counts = map(
            np.concatenate, zip(*[qf.entries() for qf in filters])
        )
        order = np.argsort(fingerprints, kind="mergesort")
        run_starts = run_offsets(fingerprints[order])[:-1]
        return cls.of(
            fingerprints[order[run_starts]], np.add.reduceat(counts[order], run_starts)
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, along with their counts."""
        run_lengths = np.diff(_set_bit_indices(self.run_ends), prepend=-1)
        quotients = np.repeat(_set_bit_indices(self.occupied), run_lengths)
        remainder_bytes = _bytes_for_bits(self.remainder_bits)
        remainders = np.zeros((len(quotients), 8), np.uint8)
        remainders[:, :remainder_bytes] = np.frombuffer(
            self.remainders, np.uint8
        ).reshape(-1, remainder_bytes)
        counts = np.ones(len(quotients), np.int64)
        counts[_set_bit_indices(self.counted)] = np.frombuffer(self.counts, "<i8")
        return quotients << self.remainder_bits | remainders.view("<i8").ravel(), counts


def _bytes_for_bits(num_bits: int) -> int:
    return -(-num_bits // 8)


def _pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits).tobytes()


def _set_bit_indices(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
