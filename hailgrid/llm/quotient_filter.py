"""A counting quotient filter that is built, read and merged in bulk.

Based on Pandey, Bender, Johnson and Patro, "A general-purpose counting filter" (2017).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from hailgrid.llm.arrays import sum_by_key

FILTER_SCHEMA = (
    "quotient_bits int, remainder_bits int, "
    "occupied binary, run_ends binary, remainders binary, counts binary"
)

# Add a quotient bit when the load factor would otherwise exceed this limit.
_MAX_LOAD_FACTOR = 0.9


@dataclass(frozen=True, eq=False)
class QuotientFilter:
    """A multiset of fingerprints of up to 63 bits.

    A fingerprint's high bits (quotient) select its home slot; only the low bits (remainder) are
    stored. Remainders with the same quotient form a sorted run that starts at the home slot or, if
    that is taken, right after the previous run. The n-th set bit in `occupied` corresponds to the
    n-th set bit in `run_ends`, so all fingerprints can be reconstructed in ascending order.
    """

    quotient_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> Self:
        return cls._laid_out(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merged(cls, filters: Sequence[Self]) -> Self:
        """Merge the filters' sorted entries losslessly, summing the counts per fingerprint."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls._laid_out(*sum_by_key(fingerprints, counts), bits)

    @classmethod
    def _laid_out(cls, sorted_keys: np.ndarray, counts: np.ndarray, bits: int) -> Self:
        quotient_bits = min(bits, int(len(sorted_keys) / _MAX_LOAD_FACTOR).bit_length())
        remainder_bits = bits - quotient_bits
        quotients = sorted_keys >> remainder_bits
        indices = np.arange(len(sorted_keys))
        slots = np.maximum.accumulate(quotients - indices) + indices
        n_slots = slots.max(initial=-1) + 1
        qf = cls(
            quotient_bits,
            remainder_bits,
            occupied=np.zeros(1 << quotient_bits, bool),
            run_ends=np.zeros(n_slots, bool),
            remainders=np.zeros(n_slots, np.int64),
            counts=np.zeros(n_slots, np.int64),
        )
        qf.occupied[quotients] = True
        qf.run_ends[slots] = np.diff(quotients, append=-1) != 0
        qf.remainders[slots] = sorted_keys & ((1 << remainder_bits) - 1)
        qf.counts[slots] = counts
        return qf

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, with their counts."""
        slots = np.flatnonzero(self.counts)
        run_indices = np.cumsum(self.run_ends[slots]) - self.run_ends[slots]
        quotients = np.flatnonzero(self.occupied)[run_indices]
        return (quotients << self.remainder_bits) | self.remainders[slots], self.counts[
            slots
        ]

    def as_row(self) -> dict:
        """Serialise the filter to a row matching `FILTER_SCHEMA`."""
        return {
            "quotient_bits": self.quotient_bits,
            "remainder_bits": self.remainder_bits,
            "occupied": np.packbits(self.occupied).tobytes(),
            "run_ends": np.packbits(self.run_ends).tobytes(),
            "remainders": self.remainders.tobytes(),
            "counts": self.counts.tobytes(),
        }

    @classmethod
    def from_row(cls, row: Mapping) -> Self:
        bitmaps = (
            np.frombuffer(row[name], np.uint8) for name in ("occupied", "run_ends")
        )
        return cls(
            row["quotient_bits"],
            row["remainder_bits"],
            *(np.unpackbits(bitmap).view(bool) for bitmap in bitmaps),
            *(np.frombuffer(row[name], np.int64) for name in ("remainders", "counts")),
        )
