"""SetSketch (Ertl, 2021): log-quantized minima of exponentially distributed hashes.

Each 16-bit register stores ``floor(1 - log_b(min hash))``. The sketch of a union is the
register-wise maximum. The collision probability of a register is at least the Jaccard similarity
of the two sets, and registers are independent, so LSH banding works as it does for MinHash.
"""

from __future__ import annotations

import math

import numpy as np

from audiencemill.llm.text_arrays import mix64, bounds_to_segment_ids

# The paper's base and rate for 16-bit registers, which cover sets of 1 to 10 ** 18 elements.
BASE = 1.001
RATE = 20

_POINTS_PER_STEP = 1 << 14
# Points use fixed-point arithmetic so that results do not depend on summation order.
_FIXED_POINT_SCALE = 2.0**40
_SEARCH_GRID = np.linspace(0, 1, 17)[:, None]
_REFINEMENT_STEPS = 3


def sketch_sets(
    elements: np.ndarray, bounds: np.ndarray, num_registers: int
) -> np.ndarray:
    """Return one row of registers per set of 64-bit elements, all zeros for an empty set.

    Each element generates ascending points with exponential spacing and assigns each to a random
    register. It stops once a point exceeds all of its set's minima, so an element of a large set
    generates only about one point.
    """
    minima = np.full((len(bounds) - 1, num_registers), np.iinfo(np.int64).max)
    seeds, set_ids = elements.view(np.uint64), bounds_to_segment_ids(bounds)
    last_points = np.zeros(len(seeds), np.int64)
    num_drawn = 0
    while len(seeds):
        num_points = min(math.ceil(_POINTS_PER_STEP / len(seeds)), num_registers)
        random_bits = mix64(
            seeds + mix64(np.arange(num_drawn, num_drawn + num_points) + 1)[:, None]
        )
        uniform = ((random_bits >> np.uint64(24)).view(np.int64) + 1) / 2.0**40
        points = last_points + np.cumsum(
            (np.log(uniform) * -_FIXED_POINT_SCALE).astype(np.int64) + 1, axis=0
        )
        flat_indices = set_ids * num_registers + (
            (random_bits.view(np.int64) & 0xFFFFFF) * num_registers >> 24
        )
        np.minimum.at(minima.reshape(-1), flat_indices.reshape(-1), points.reshape(-1))

        active = np.flatnonzero(points[-1] < minima.max(axis=1).take(set_ids))
        seeds, set_ids, last_points = (
            values.take(active) for values in (seeds, set_ids, points[-1])
        )
        num_drawn += num_points

    registers = 1 - np.log(
        minima / (_FIXED_POINT_SCALE * num_registers * RATE)
    ) / math.log(BASE)
    registers[np.diff(bounds) == 0] = 0
    return registers.clip(0, 2**16 - 1).astype(np.uint16)


class JointLikelihood:
    """Likelihood function for the Jaccard similarity between one sketch and several others.

    Uses the set sizes and the number of registers greater than, less than and equal to those of
    the other sketch, which is more informative than the fraction of equal registers alone.
    """

    def __init__(
        self,
        sketch: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self._above = (sketch > other_sketches).sum(axis=1)
        self._below = (sketch < other_sketches).sum(axis=1)
        self._equal = len(sketch) - self._above - self._below
        self._share = size / (size + sizes)
        self._greatest = np.minimum(size, sizes) / np.maximum(size, sizes)

    def estimate(self) -> np.ndarray:
        """Return maximum-likelihood similarities by refining a grid over the unimodal likelihood."""
        low = np.zeros(len(self._share))
        high = self._greatest
        for _ in range(_REFINEMENT_STEPS):
            best_idx = self._log_of(low + (high - low) * _SEARCH_GRID).argmax(axis=0)
            peak = low + (high - low) * _SEARCH_GRID[best_idx, 0]
            step = (high - low) * _SEARCH_GRID[1]
            low = np.maximum(peak - step, low)
            high = np.minimum(peak + step, high)
        return peak

    def may_reach(self, threshold: float, min_likelihood_ratio: float) -> np.ndarray:
        """Test whether a similarity of at least ``threshold`` is plausible for each pair.

        Its likelihood must be at least ``min_likelihood_ratio`` times that of the estimate.
        """
        estimate = self.estimate()
        log_ratio = self._log_of(np.maximum(estimate, threshold)) - self._log_of(
            estimate
        )
        return (threshold <= self._greatest) & (
            log_ratio >= math.log(min_likelihood_ratio)
        )

    def _log_of(self, jaccard: np.ndarray) -> np.ndarray:
        share, other_share = self._share, 1 - self._share
        p_above = _prob_register_greater(share - other_share * jaccard)
        p_below = _prob_register_greater(other_share - share * jaccard)
        outcomes = (
            (self._above, p_above),
            (self._below, p_below),
            (self._equal, 1 - p_above - p_below),
        )
        return sum(count * np.log(np.maximum(prob, 1e-300)) for count, prob in outcomes)


def _prob_register_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return P(a set has the greater register), given the fraction of the union exclusive to it."""
    return -np.log1p(exclusive_fraction * (1 / BASE - 1)) / math.log(BASE)
