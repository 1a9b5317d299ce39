"""A Gray-order hierarchical index for Hamming-distance search over 64-bit fingerprints.

Based on Tang, Yu, Aref, Malluhi and Ouzzani, "Efficient processing of Hamming-distance-based
similarity-search queries over MapReduce" (2015). Neighbours in Gray order share many bits. Each
node stores the bits common to its subtree that no ancestor already stores, so a search compares
each bit once per path and prunes a subtree as soon as the distance exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hailgrid.llm.arrays import positions_within_runs, find_run_starts

_FANOUT = 4

# Number of (fingerprint, node) pairs processed per search step, to bound memory usage.
_STEP_PAIRS = 1 << 16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class _TreeLevel(NamedTuple):
    """The nodes at one tree level. `mask` selects the bits of `pattern` that each node stores."""

    mask: np.ndarray
    pattern: np.ndarray
    last_leaf: np.ndarray
    first_child: np.ndarray | None = None
    child_count: np.ndarray | None = None


class GrayIndex:
    """An index over unsigned `fingerprints`, with one tree per bucket."""

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), buckets))
        self.fingerprints = fingerprints[order]
        buckets = buckets[order]
        bucket_starts = find_run_starts(buckets)
        self._roots = (
            np.searchsorted(bucket_starts, np.arange(len(order)), side="right") - 1
        )
        level = _TreeLevel(
            ~np.zeros_like(fingerprints), self.fingerprints, np.arange(len(order))
        )
        self._levels = []
        while len(buckets) > len(bucket_starts):
            offsets = positions_within_runs(
                np.diff(find_run_starts(buckets), append=len(buckets))
            )
            starts = np.flatnonzero(offsets % _FANOUT == 0)
            counts = np.diff(starts, append=len(buckets))
            ones = np.bitwise_and.reduceat(level.mask & level.pattern, starts)
            zeros = np.bitwise_and.reduceat(level.mask & ~level.pattern, starts)
            shared = ones | zeros
            self._levels.append(
                level._replace(mask=level.mask & ~np.repeat(shared, counts))
            )
            level = _TreeLevel(
                shared, ones, level.last_leaf[starts + counts - 1], starts, counts
            )
            buckets = buckets[starts]
        self._levels.append(level)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each same-bucket pair within `max_distance` once, as `fingerprints` indices."""
        probes = np.arange(len(self.fingerprints))
        stack = [
            (
                len(self._levels) - 1,
                probes,
                self._roots,
                np.zeros(len(probes), np.uint8),
            )
        ]
        while stack:
            height, *columns = stack.pop()
            if len(columns[0]) > _STEP_PAIRS:
                stack.append((height, *(column[_STEP_PAIRS:] for column in columns)))
            probes, nodes, distances = (column[:_STEP_PAIRS] for column in columns)
            level = self._levels[height]
            diff_bits = (self.fingerprints[probes] ^ level.pattern[nodes]) & level.mask[
                nodes
            ]
            distances = distances + np.bitwise_count(diff_bits)
            keep_mask = (distances <= max_distance) & (level.last_leaf[nodes] > probes)
            probes = probes[keep_mask]
            nodes = nodes[keep_mask]
            distances = distances[keep_mask]
            if height == 0:
                yield probes, nodes
                continue
            counts = level.child_count[nodes]
            children = level.first_child[nodes].repeat(counts) + positions_within_runs(
                counts
            )
            stack.append(
                (height - 1, probes.repeat(counts), children, distances.repeat(counts))
            )
