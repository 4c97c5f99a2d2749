"""Plan which piece lengths to pack into each sequence, using a length histogram.

Follows the non-negative least-squares histogram packing of Krell et al. (2021). The cost depends
only on the sequence capacity, not on the number of documents.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

_PASSES = 40
_STEPS_PER_PASS = 150


class PackingLayout(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``pieces`` maps length to count per sequence."""

    pieces: Counter
    repeats: int


def plan_layouts(histogram: np.ndarray) -> list[PackingLayout]:
    """Return layouts that pack exactly ``histogram[n]`` pieces of each length n, 1 to capacity.

    Repeat counts are fitted for the patterns that fill a sequence, then rounded down. The remaining
    pieces are packed with best-fit decreasing.
    """
    patterns = enumerate_patterns(histogram)
    repeats = np.floor(fit_repeats(patterns, histogram) + 1e-3).astype(np.int64)
    layouts, remaining = [], histogram.copy()
    for index in np.flatnonzero(repeats):
        pieces = Counter(length for length in patterns[index].tolist() if length)
        if count := min(
            repeats[index], *(remaining[length] // n for length, n in pieces.items())
        ):
            layouts.append(PackingLayout(pieces, int(count)))
            remaining[list(pieces)] -= count * np.array(list(pieces.values()))
    return layouts + best_fit_decreasing(remaining)


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """List all ways to fill a sequence with up to three observed lengths; 0 means no piece."""
    capacity = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    longest, middle = (
        grid.ravel() for grid in np.meshgrid(*[np.flatnonzero(is_present)] * 2)
    )
    shortest = capacity - longest - middle
    patterns = np.column_stack([longest, middle, shortest])
    patterns = patterns[(longest >= middle) & (middle >= shortest) & (shortest >= 0)]
    return patterns[is_present[patterns[:, 2]]]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Squared errors are weighted by piece length, since short pieces are easy to pack later. Each
    pass activates the highest-gain pattern for each longest-piece length, refits, and drops patterns
    that reach zero. This keeps the solution sparse, so rounding the counts loses little.
    """
    weights = np.arange(len(histogram), dtype=float)
    repeats = np.zeros(len(patterns))
    for _ in range(_PASSES):
        gains = _negative_gradient(patterns, repeats, histogram, weights)
        max_gains = np.zeros(len(histogram))
        np.maximum.at(max_gains, patterns[:, 0], gains)
        active = (repeats > 0) | ((gains > 0) & (gains == max_gains[patterns[:, 0]]))
        repeats[active] = _descend(
            patterns[active], repeats[active], histogram, weights
        )
    return repeats


def _negative_gradient(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the negative gradient of the loss with respect to each pattern's repeat count."""
    packed_counts = np.bincount(
        patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(histogram)
    )
    weighted_residuals = weights * (histogram - packed_counts)
    return sum(weighted_residuals[lengths] for lengths in patterns.T)


def _descend(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent. Gram matrix row sums give safe step sizes."""
    row_sums = -_negative_gradient(
        patterns, np.ones(len(patterns)), np.zeros_like(histogram), weights
    )
    lookahead = repeats
    for step in range(_STEPS_PER_PASS):
        updated = np.maximum(
            lookahead
            + _negative_gradient(patterns, lookahead, histogram, weights) / row_sums,
            0,
        )
        lookahead = updated + step / (step + 3) * (updated - repeats)
        repeats = updated
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingLayout]:
    """Pack pieces longest first into the fullest sequence they fit, batching equal lengths."""
    capacity = len(histogram) - 1
    bins = [(capacity, PackingLayout(Counter(), math.inf))]

    def get_free_space(entry: tuple[int, PackingLayout]) -> int:
        return entry[0]

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, (pieces, repeats) = bins.pop(
                bisect_left(bins, length, key=get_free_space)
            )
            per_sequence = min(free_space // length, remaining)
            n_sequences = min(repeats, remaining // per_sequence)
            remaining -= n_sequences * per_sequence
            new_layout = PackingLayout(
                pieces + Counter({length: per_sequence}), n_sequences
            )
            insort(
                bins,
                (free_space - per_sequence * length, new_layout),
                key=get_free_space,
            )
            if n_sequences < repeats:
                insort(
                    bins,
                    (free_space, PackingLayout(pieces, repeats - n_sequences)),
                    key=get_free_space,
                )
    return [layout for _, layout in bins if layout.pieces]
