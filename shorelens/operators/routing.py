"""Route classified events to alerts or tracking, based on a watch list of suspicious vessel types."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPEEDBOAT = "speedboat"
DEFAULT_WATCH_LIST = (SPEEDBOAT,)


class Routes(NamedTuple):
    alerts: DataFrame
    tracking: DataFrame


def is_on_watch_list(
    label: str, watch_list: Sequence[str] = DEFAULT_WATCH_LIST
) -> Column:
    """Check for an exact watch list match, regardless of probability. Never null, so every row gets a route."""
    return F.expr(label).isin(list(watch_list)) & F.expr(f"{label} IS NOT NULL")


def with_route(
    classified: DataFrame, watch_list: Sequence[str] = DEFAULT_WATCH_LIST
) -> DataFrame:
    """Add `route`, which is `alert` or `tracking`, to rows with a `label`."""
    return classified.withColumn(
        "route",
        F.when(is_on_watch_list("label", watch_list), "alert").otherwise("tracking"),
    )


def split_by_route(
    classified: DataFrame, watch_list: Sequence[str] = DEFAULT_WATCH_LIST
) -> Routes:
    """Split rows with a `label` into alerts and tracking. Every row goes to exactly one route."""
    routed = with_route(classified, watch_list)
    return Routes(routed.filter("route = 'alert'"), routed.filter("route = 'tracking'"))
