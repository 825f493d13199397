"""Find all maximal scoring segments of a sequence and estimate their statistical significance."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class _Segment(NamedTuple):
    first: int
    last: int
    before: float
    after: float
    lower: int


def find_maximal_segments(
    positive_steps: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return (start, length, score) for every maximal scoring segment, in linear time (Ruzzo and Tompa, 1999).

    `positive_steps` gives, for each positive score in order, its position and the cumulative sum before and after it.
    """
    stack: list[_Segment] = []
    for position, sum_before, sum_after in positive_steps:
        start = position
        while True:
            # Each segment links to the nearest earlier one with a lower starting sum, so none is scanned twice.
            lower_index = len(stack) - 1
            while lower_index >= 0 and stack[lower_index].before >= sum_before:
                lower_index = stack[lower_index].lower
            if lower_index < 0 or stack[lower_index].after >= sum_after:
                break
            start = stack[lower_index].first
            sum_before = stack[lower_index].before
            del stack[lower_index:]
        stack.append(_Segment(start, position, sum_before, sum_after, lower_index))
    return [
        (
            segment.first,
            segment.last - segment.first + 1,
            segment.after - segment.before,
        )
        for segment in stack
    ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution of the best segment score in n tokens: P(score <= s) = exp(-rate * n * exp(-decay * s)).

    This is the Gumbel distribution of Karlin and Altschul (1990). It accounts for long texts scoring higher by chance.
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, lengths: np.ndarray, best_scores: np.ndarray, weights: np.ndarray
    ) -> "ExtremeValueLaw":
        """Fit the distribution to background texts by maximum likelihood. Texts with no segment have best score 0."""
        # Add a pseudo-observation with the theoretically expected score, so the fit is defined if no text has a segment.
        lengths, best_scores, weights = (
            np.append(lengths, 100),
            np.append(best_scores, 1),
            np.append(weights, 1),
        )
        observed_weight = weights[best_scores > 0].sum()
        decays = np.geomspace(0.02, 5, 200)
        rates = np.array(
            [
                observed_weight / (weights * lengths @ np.exp(-decay * best_scores))
                for decay in decays
            ]
        )
        best_index = np.argmax(
            observed_weight * np.log(decays * rates) - decays * (weights @ best_scores)
        )
        return cls(float(rates[best_index]), float(decays[best_index]))

    def surprise(self, score: Column, length: Column) -> Column:
        """Return the negative log probability that a background text of this length has a segment scoring this high."""
        log_expected = F.log(self.rate * length) - self.decay * score
        return F.when(log_expected < -30, -log_expected).otherwise(
            -F.log(-F.expm1(-F.exp(log_expected)))
        )
