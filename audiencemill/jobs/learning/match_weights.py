"""Record linkage match weights, used to estimate whether two ids belong to the same person.

The model is a logistic regression on a pair's agreement levels. It starts from hand-picked prior
weights and updates them with labels from manually reviewed pairs. It is trained on pair counts
per agreement pattern rather than on individual pairs, so its input is a few thousand rows at most.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NAME_LEVELS = {"different": -2.0, "unknown": 0.0, "one_edit": 1.5, "equal": 2.0}
# Prior log odds of each field's agreement levels, weakest first. A rare value is shared by a "few"
# ids or by only the "pair". Among high-frequency ("crowded") values, only the strongest type counts.
INITIAL_WEIGHTS = {
    "first_name": _NAME_LEVELS,
    "last_name": _NAME_LEVELS,
    "mailbox": {"few": 4.5, "pair": 5.0},
    "similar_mailbox": {"few": 3.0, "pair": 3.5},
    "card": {"few": 3.5, "pair": 4.0},
    "wallet": {"few": 1.5, "pair": 2.5},
    "crowded": {"wallet": 0.0, "card": 1.0, "similar_mailbox": 1.0, "mailbox": 3.0},
}
COMPARISON_FIELDS = tuple(INITIAL_WEIGHTS)
NAMES = COMPARISON_FIELDS[:2]
RARE_VALUES = COMPARISON_FIELDS[2:-1]
_INITIAL_BIAS = -5.5
_TERMS = [
    (field, level) for field in COMPARISON_FIELDS for level in INITIAL_WEIGHTS[field]
]
# Spread of the Gaussian prior around each initial weight. Despite the name, this is a variance.
_PRIOR_STDDEV = 2.0
_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class MatchModel:
    """Models the log odds of a match as ``bias`` plus the weight of each field's agreement level."""

    bias: float
    weights: dict[tuple[str, str], float]

    def probability(self) -> Column:
        """Return the match probability, for rows with one agreement level column per field.

        Pairs that share no rare value score zero, unless one name agrees and neither differs.
        """
        terms = [
            F.when(F.col(field) == level, weight).otherwise(0.0)
            for (field, level), weight in self.weights.items()
        ]
        name_levels = F.array(*NAMES)
        any_name_agrees = F.arrays_overlap(name_levels, F.lit(["one_edit", "equal"]))
        names_match = any_name_agrees & ~F.array_contains(name_levels, "different")
        is_candidate = F.coalesce(*RARE_VALUES).isNotNull() | names_match
        return F.when(
            is_candidate, 1 / (1 + F.exp(-sum(terms, F.lit(self.bias))))
        ).otherwise(0.0)


def fit(patterns: Iterable[Mapping]) -> MatchModel:
    """Fit the maximum a posteriori model to agreement patterns with ``pairs`` and ``matches``.

    Weights are then raised to be monotonic, so closer agreement never lowers the match probability.
    """
    patterns = list(patterns)
    prior_weights = np.array(
        [_INITIAL_BIAS, *(INITIAL_WEIGHTS[field][level] for field, level in _TERMS)]
    )
    design = np.array(
        [
            [1, *(pattern[field] == level for field, level in _TERMS)]
            for pattern in patterns
        ],
        float,
    ).reshape(-1, len(prior_weights))
    pairs, matches = (
        np.array([pattern[name] for pattern in patterns])
        for name in ("pairs", "matches")
    )

    weights = prior_weights
    for _ in range(_MAX_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (matches - pairs * probs)
            - (weights - prior_weights) / _PRIOR_STDDEV
        )
        hessian = design.T * (pairs * probs * (1 - probs)) @ design
        step = np.linalg.solve(
            hessian + np.eye(len(prior_weights)) / _PRIOR_STDDEV, gradient
        )
        weights = weights + step / max(1, np.abs(step).max())

    monotonic_weights = {}
    lower_bounds = {
        field: -np.inf if field in NAMES else 0.0 for field in COMPARISON_FIELDS
    }
    for (field, level), weight in zip(_TERMS, weights[1:].tolist()):
        monotonic_weights[field, level] = lower_bounds[field] = max(
            weight, lower_bounds[field]
        )
    return MatchModel(float(weights[0]), monotonic_weights)
