"""Camera handoffs: match each sighting to the latest earlier sighting by a different camera nearby.

Each sighting probes the grid cells within its radius, in its own time slot and the previous one. In a sparse cell,
every sighting is a candidate. A dense cell yields only its best candidate, found by an as-of lookup, and is subdivided
only if that candidate is out of range but would otherwise rank first. This avoids pairwise comparisons in dense cells.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.analytics.sightings import to_slotted_sightings
from shorelens.functions.geo import distance_km
from shorelens.functions.times import elapsed_units, to_micros
from shorelens.operators.joins import lookup_join
from shorelens.operators.ordering import KeyedOrdering, last_before
from shorelens.operators.proximity import AXES, SpatialGrid, with_grid_cells
from shorelens.session import checkpoint

_SIGHTING_COLUMNS = ("event_id", "camera_id", "event_time", "lat", "lon", *AXES)
_GROUP_KEYS = ["slot", "group_id"]

# Fields are ordered so that the maximum is the best candidate: latest event time, then lowest event id.
_CANDIDATE_STRUCT = (
    "struct(event_time, ~event_id AS precedence, event_id, camera_id, lat, lon)"
)

# Most dense groups are a burst from one camera, which that camera can skip. The length limit keeps summaries small.
_GROUP_AGGREGATES = [
    "min(event_time) AS first_time",
    "if(min(camera_id) = max(camera_id) AND length(min(camera_id)) <= 64, min(camera_id), NULL) AS only_camera",
]
_CANDIDATE_GROUP_FILTER = (
    "first_time < event_time AND only_camera IS DISTINCT FROM camera_id"
)


def find_handoffs(
    alert_events: DataFrame,
    radius_km: float = 10,
    max_gap: timedelta = timedelta(minutes=30),
    few: int = 256,
) -> DataFrame:
    """Return each sighting with its predecessor, if any. `few`, the maximum sparse group size, only affects speed."""
    sightings = with_grid_cells(to_slotted_sightings(alert_events, max_gap), radius_km)
    members = sightings.selectExpr(
        "slot",
        "posexplode(groups) AS (level, group_id)",
        f"{_CANDIDATE_STRUCT} AS previous",
    )
    grid = SpatialGrid(sightings, radius_km, _GROUP_AGGREGATES, by=["slot"])
    distance = distance_km("lat", "lon", "previous.lat", "previous.lon")
    is_recent = elapsed_units("previous.event_time", "event_time").between(
        1, to_micros(max_gap)
    )

    candidate_dfs = []
    probes = grid.touched(
        sightings.selectExpr(
            *_SIGHTING_COLUMNS, "explode(array(slot - 1, slot)) AS slot"
        )
    )
    for level, finer_level in zip(grid.levels, [*grid.levels[1:], None]):
        probes = probes.filter(_CANDIDATE_GROUP_FILTER)
        level_members = members.filter(f"level = {level}").drop("level")
        candidate_dfs.append(
            probes.filter(f"group_size <= {few}").join(level_members, _GROUP_KEYS)
        )
        if grid.largest_group(level) <= few:
            break
        dense_probes = checkpoint(
            probes.filter(f"group_size > {few}").select(
                *_SIGHTING_COLUMNS, *_GROUP_KEYS
            )
        )
        candidate_dfs.append(
            checkpoint(
                _with_group_predecessor(dense_probes, level_members).filter(is_recent)
            )
        )
        unresolved = _find_unresolved_groups(
            candidate_dfs[-1].withColumn("is_near", distance <= radius_km)
        )
        if finer_level is None or unresolved.isEmpty():
            break
        probes = grid.opened(unresolved, finer_level)

    predecessors = (
        reduce(
            DataFrame.union,
            [df.select(*_SIGHTING_COLUMNS, "previous") for df in candidate_dfs],
        )
        .filter(
            F.expr("previous.camera_id <> camera_id")
            & is_recent
            & (distance <= radius_km)
        )
        .groupBy("event_id")
        .agg(F.expr("max(previous) AS previous"))
    )
    return sightings.join(predecessors, "event_id", "left").select(
        "event_id",
        "camera_id",
        "event_time",
        F.expr("previous.event_id AS previous_event_id"),
        F.expr("previous.camera_id AS previous_camera_id"),
        elapsed_units(
            "previous.event_time", "event_time", timedelta(milliseconds=1)
        ).alias("gap_ms"),
        distance.alias("distance_km"),
    )


def _with_group_predecessor(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Add `previous`: the latest group member that precedes the probe and comes from a different camera.

    In time order, this is the preceding member or, if that is from the probe's own camera, the member just before that
    camera's current run. Probes have a null `precedence`, so they sort before members with the same timestamp.
    """
    probed_members = lookup_join(
        members, probes.select(*_GROUP_KEYS).distinct(), *_GROUP_KEYS, how="left_semi"
    )
    member_rows = probed_members.selectExpr(
        *_GROUP_KEYS, "previous.event_time", "previous.precedence", "previous AS member"
    )
    time_order = KeyedOrdering(_GROUP_KEYS, ["event_time", "precedence"])
    timeline = time_order.slice(
        member_rows.unionByName(probes, allowMissingColumns=True)
    )
    timeline = time_order.accumulate(timeline, latest=last_before("member"))
    timeline = time_order.accumulate(
        timeline,
        relieved=last_before("if(member.camera_id <> latest.camera_id, latest, NULL)"),
    )
    previous_sql = "if(latest.camera_id = camera_id, relieved, latest) AS previous"
    return timeline.filter("member IS NULL").selectExpr(
        *_SIGHTING_COLUMNS, *_GROUP_KEYS, previous_sql
    )


def _find_unresolved_groups(candidates: DataFrame) -> DataFrame:
    """Return groups whose candidate is out of range but outranks all in-range ones, as they may hold a better match."""
    best_in_range_sql = (
        "max(if(is_near, previous, NULL)) OVER (PARTITION BY event_id) AS best_near"
    )
    return (
        candidates.selectExpr("*", best_in_range_sql)
        .filter("(previous <= best_near) IS NOT TRUE")
        .select(*_SIGHTING_COLUMNS, *_GROUP_KEYS)
    )
