"""Spatial analytics on camera events: tracks and hotspots of suspicious craft, and camera coverage zones.

Distances are exact great-circle distances; `operators.proximity` avoids pairwise comparisons in dense areas.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.functions.geo import parse_position
from shorelens.functions.once import evaluate_once
from shorelens.functions.times import elapsed_units, to_micros, parse_time, time_slot
from shorelens.operators.components import with_component
from shorelens.operators.joins import lookup_join
from shorelens.operators.proximity import SpatialGrid, with_grid_cells
from shorelens.session import checkpoint


def with_valid_position(events: DataFrame) -> DataFrame:
    """Filter to events with a valid position and add `lat` and `lon` columns."""
    valid_events = events.withColumn(
        "point", evaluate_once(parse_position("latitude", "longitude"))
    ).dropna(subset="point")
    return valid_events.selectExpr("* EXCEPT (point)", "point.*")


def aggregate_by_position(events: DataFrame) -> DataFrame:
    """Return one row per distinct valid position, with its `n_alerts` and its minimum event id as `spot_id`."""
    by_position = with_valid_position(events).groupBy("lat", "lon")
    return by_position.agg(
        F.expr("min(event_id) AS spot_id"), F.expr("count(*) AS n_alerts")
    )


def to_slotted_sightings(events: DataFrame, slot_length: timedelta) -> DataFrame:
    """Return the ids, time, position and time `slot` of each event with a valid timestamp and position."""
    event_time = evaluate_once(parse_time("timestamp"))
    valid_events = (
        with_valid_position(events)
        .withColumn("event_time", event_time)
        .dropna(subset="event_time")
    )
    slot_col = time_slot("event_time", slot_length).alias("slot")
    return checkpoint(
        valid_events.select(
            "event_id", "camera_id", "event_time", "lat", "lon", slot_col
        )
    )


def build_tracks(
    alert_events: DataFrame,
    radius_km: float = 5,
    max_gap: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Return one row per track: a connected component of sightings linked within `radius_km` and `max_gap`."""
    # Sightings in the same cell and time slot are all connected, so they collapse into a single graph node.
    node = F.expr("concat_ws('@', cell, slot)")
    sightings = with_grid_cells(
        to_slotted_sightings(alert_events, max_gap), radius_km
    ).withColumn("node", node)
    # A position connects to a group in the same or next slot if its last sighting connects to the group's first.
    probes = sightings.selectExpr(
        "node", "event_time", "x", "y", "z", "explode(array(slot, slot + 1)) AS slot"
    )
    latest_probes = probes.groupBy("node", "x", "y", "z", "slot").agg(
        F.expr("max(event_time) AS last_time")
    )
    edges = (
        SpatialGrid(
            sightings, radius_km, ["min(event_time) AS first_time"], by=["slot"]
        )
        .near(latest_probes)
        .filter(elapsed_units("last_time", "first_time") <= to_micros(max_gap))
        .select("node", "group_cell", "slot")
        .distinct()
        .selectExpr("node AS a", "concat_ws('@', group_cell, slot) AS b")
    )
    first_event, last_event = (
        f"{agg_func}(struct(event_time, event_id, camera_id))"
        for agg_func in ("min", "max")
    )
    return (
        with_component(sightings, "node", edges)
        .groupBy("component")
        .agg(
            F.expr("min(event_id) AS track_id"),
            F.expr("count(*) AS n_events"),
            F.expr("count(DISTINCT camera_id) AS n_cameras"),
            F.expr(f"{first_event}.event_time AS started_at"),
            F.expr(f"{last_event}.event_time AS ended_at"),
            F.expr(f"{first_event}.camera_id AS first_camera"),
            F.expr(f"{last_event}.camera_id AS last_camera"),
        )
        .drop("component")
    )


def find_hotspots(
    alert_events: DataFrame, radius_km: float = 3, min_alerts: int = 100
) -> DataFrame:
    """Cluster sighting positions with DBSCAN, labelling each point as `core`, `border` or `noise`."""
    points = checkpoint(aggregate_by_position(alert_events))
    gridded_points = with_grid_cells(points, radius_km)
    neighbors = SpatialGrid(
        gridded_points, radius_km, ["sum(n_alerts) AS n_in_group"]
    ).near(gridded_points)
    densities = neighbors.groupBy("spot_id").agg(F.expr("sum(n_in_group) AS n_nearby"))
    density_points = with_grid_cells(
        checkpoint(points.join(densities, "spot_id")), radius_km
    )
    density_points = density_points.withColumn(
        "is_core", F.expr(f"n_nearby >= {min_alerts}")
    )

    # Core points in a cell are all neighbors, so their edges are per cell. Only non-core points need their own rows.
    core_points = density_points.filter("is_core")
    probes = density_points.selectExpr(
        "if(is_core, NULL, spot_id) AS spot_id", "cell AS a", "x", "y", "z"
    )
    edges = checkpoint(
        SpatialGrid(core_points, radius_km)
        .near(probes)
        .selectExpr("spot_id", "a", "group_cell AS b")
        .distinct()
    )
    cells = core_points.groupBy("cell").agg(F.expr("min(spot_id) AS first_spot"))
    cells = _with_component_totals(
        cells, edges.filter("spot_id IS NULL"), "min(first_spot) AS hotspot_id"
    )

    border_points = edges.dropna(subset="spot_id").selectExpr("spot_id", "b AS cell")
    memberships = border_points.union(core_points.select("spot_id", "cell"))
    assignments = (
        lookup_join(memberships, cells, "cell")
        .groupBy("spot_id")
        .agg(F.expr("min(hotspot_id) AS hotspot_id"))
    )
    kind_expr = "CASE WHEN is_core THEN 'core' WHEN hotspot_id IS NULL THEN 'noise' ELSE 'border' END AS kind"
    return density_points.join(assignments, "spot_id", "left").selectExpr(
        "spot_id", "lat", "lon", "n_alerts", "n_nearby", kind_expr, "hotspot_id"
    )


def assign_coverage_zones(events: DataFrame, radius_km: float = 5) -> DataFrame:
    """Return each camera's latest position and zone: its connected component of cameras linked within `radius_km`."""
    latest_report_col = F.expr("max(struct(received_at, event_id, lat, lon)) AS last")
    latest_reports = (
        with_valid_position(events).groupBy("camera_id").agg(latest_report_col)
    )
    cameras = with_grid_cells(
        checkpoint(latest_reports.select("camera_id", "last.lat", "last.lon")),
        radius_km,
    )
    sites = cameras.select("cell", "x", "y", "z").distinct()
    edges = (
        SpatialGrid(cameras, radius_km)
        .near(sites)
        .selectExpr("cell AS a", "group_cell AS b")
    )
    cells = cameras.groupBy("cell").agg(
        F.expr("min(camera_id) AS first_camera"), F.expr("count(*) AS n_cameras")
    )
    cells = _with_component_totals(
        cells, edges, "min(first_camera) AS zone_id", "sum(n_cameras) AS zone_size"
    )
    return lookup_join(cameras, cells, "cell").select(
        "camera_id", "lat", "lon", "zone_id", "zone_size"
    )


def _with_component_totals(
    cells: DataFrame, edges: DataFrame, *aggregates: str
) -> DataFrame:
    """Compute `aggregates` per connected component of `edges` and join them back to each cell."""
    components = checkpoint(with_component(cells, "cell", edges))
    return lookup_join(
        components,
        components.groupBy("component").agg(*map(F.expr, aggregates)),
        "component",
    )
