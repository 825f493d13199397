"""Path normalization and validation. Camera-supplied paths are untrusted and are checked before any file is opened."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def resolve_path(path_col: str, root: str) -> Column:
    """Return the absolute path with empty, `.` and `..` segments resolved. Relative paths start from `root`."""
    raw_path = F.expr(path_col)
    absolute_path = F.when(raw_path.startswith("/"), raw_path).otherwise(
        F.concat(F.lit(f"{root}/"), raw_path)
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment.isin("", "."), acc)
            .when(
                segment == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
            )
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.aggregate(
        F.split(absolute_path, "/"), F.array().cast("array<string>"), apply_segment
    )
    needs_normalization = absolute_path.rlike(r"/\.{0,2}(?:/|\z)")
    return F.when(
        needs_normalization, F.concat(F.lit("/"), F.array_join(segments, "/"))
    ).otherwise(absolute_path)


def is_under_root(resolved_path_col: str, root: str) -> Column:
    """Check whether a resolved path is inside `root`. False for `root` itself and for siblings sharing its prefix."""
    return F.expr(resolved_path_col).startswith(f"{root.rstrip('/')}/")
