"""The positional Burrows-Wheeler transform (Durbin 2014), applied to dosages.

At each marker, samples are sorted by their reversed dosage prefixes. A sample's longest match
ending at that marker is then with an adjacent sample, and all samples sharing it are contiguous.
The cost per marker is roughly linear in the number of samples, and pairs are never enumerated.
"""

from typing import NamedTuple

import numpy as np


class Matches(NamedTuple):
    """Matching segments that end at the same marker.

    ``low`` and ``high`` are the first and last index in ``order`` of the samples sharing a segment,
    including ``sample`` itself. ``partner`` is the lowest sample index among the others.
    """

    order: np.ndarray
    sample: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray
    partner: np.ndarray


def _measure_run(
    starts: np.ndarray, samples: np.ndarray, positions: np.ndarray, limit: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and lowest sample of the run of ``starts <= limit`` from each position.

    The last start must exceed every limit. Runs are measured by binary lifting over a sparse table.
    """
    levels = [(starts, samples)]
    while (levels[-1][0][positions] <= limit).any():
        step, (range_max, range_min) = 1 << len(levels) - 1, (
            array.copy() for array in levels[-1]
        )
        np.maximum(range_max[:-step], range_max[step:], out=range_max[:-step])
        np.minimum(range_min[:-step], range_min[step:], out=range_min[:-step])
        levels.append((range_max, range_min))
    length = np.zeros(len(positions), int)
    min_sample = np.full(len(positions), len(samples))
    for level, (range_max, range_min) in reversed(list(enumerate(levels))):
        in_run = range_max[positions + length] <= limit
        min_sample = np.where(
            in_run, np.minimum(min_sample, range_min[positions + length]), min_sample
        )
        length += in_run << level
    return length, min_sample


class PbwtSweep:
    """A PBWT sweep over one chromosome, with zero-indexed samples.

    Reports each sample's set-maximal matches: segments shared with another sample that are not
    contained in any longer match of that sample.
    """

    def __init__(self, n_samples: int, min_markers: int):
        self.n_markers = 0
        self._min_markers = max(min_markers, 1)
        self._order = np.arange(n_samples, dtype=np.int32)
        # Divergence array: the start of each sample's match with its predecessor in sort order.
        # The first and last entries are sentinels meaning no match.
        self._starts = np.zeros(n_samples + 1, np.int32)

    def _longest(self) -> np.ndarray:
        return np.minimum(self._starts[:-1], self._starts[1:])

    def _matches(self, positions: np.ndarray) -> Matches:
        order = self._order
        starts = self._starts
        start = self._longest()[positions]
        long_enough = self.n_markers - start >= self._min_markers
        positions = positions[long_enough]
        start = start[long_enough]
        n_after, min_after = _measure_run(
            starts[1:], np.roll(order, -1), positions, start
        )
        reversed_args = (
            starts[-2::-1],
            np.roll(order[::-1], -1),
            len(order) - 1 - positions,
        )
        n_before, min_before = _measure_run(*reversed_args, start)
        partner = np.minimum(min_after, min_before)
        return Matches(
            order,
            order[positions],
            start,
            positions - n_before,
            positions + n_after,
            partner,
        )

    def advance(self, dosages: np.ndarray) -> Matches:
        """Process the next marker and return the matches it terminates."""
        values = dosages[self._order]
        perm = np.argsort(values, kind="stable")
        starts = np.full(len(perm) + 1, self.n_markers + 1, np.int32)
        max_starts = np.maximum.reduceat(self._starts, perm + 1)[:-1]
        np.copyto(starts[1:-1], max_starts, where=np.diff(values[perm]) == 0)
        ended = self._matches(
            perm[np.minimum(starts[:-1], starts[1:]) > self._longest()[perm]]
        )
        self._order, self._starts, self.n_markers = (
            self._order[perm],
            starts,
            self.n_markers + 1,
        )
        return ended

    def finish(self) -> Matches:
        """Return the matches that extend to the last marker."""
        return self._matches(np.arange(len(self._order)))
