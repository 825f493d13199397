"""Column functions for classifier score vectors, which are indexed by class id."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_score_vector(scores_col: str) -> Column:
    """Check that a score vector is non-empty and contains no nulls or NaNs. Never returns null."""
    # array_contains returns true if there is a NaN, and otherwise null if the vector is null or contains a null.
    return F.expr(
        f"(array_contains({scores_col}, float('NaN')) <=> false) AND size({scores_col}) > 0"
    )


def argmax_class(scores_col: str) -> Column:
    """Return the zero-based index of the highest score. Ties resolve to the lowest index."""
    return F.expr(
        f"CAST(array_position({scores_col}, array_max({scores_col})) - 1 AS int)"
    )


def to_percent(score_col: str) -> Column:
    """Convert a score to a percentage using float32 arithmetic, so that 0.7 gives exactly 70."""
    return F.expr(f"{score_col} * 100F")


def class_label(class_id_col: str, labels: Sequence[str]) -> Column:
    """Return the label for a class id, or null if the id is out of range for `labels`."""
    return F.get(F.lit(list(labels)).cast("array<string>"), F.expr(class_id_col))
