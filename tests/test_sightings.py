"""Tests for the spatial reports against brute-force pairwise reference implementations."""

import random

import numpy as np
import pytest

from shorelens.analytics import sightings
from shorelens.analytics.handoffs import find_handoffs
from shorelens.operators import proximity
from shorelens.operators.components import with_component
from shorelens.plans import alerts, learning
from shorelens.plans.inputs import alert_events
from shorelens.plans.sql import prepend_views
from shorelens.sources.catalog import Catalog
from tests.support.expected import pick
from tests.support.rows import assert_same_rows, rows_of, run_sql


def to_cartesian(rows: list[dict]) -> np.ndarray:
    lat, lon = np.radians([(row["lat"], row["lon"]) for row in rows]).T
    return 6371 * np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def pairwise_within_distance(rows: list[dict], radius_km: float) -> np.ndarray:
    points = to_cartesian(rows)
    return (
        2
        * 6371
        * np.arcsin(
            (np.linalg.norm(points[:, None] - points, axis=2) / (2 * 6371)).clip(0, 1)
        )
        <= radius_km
    )


def components(rows: list[dict], adjacency: np.ndarray) -> list[list[dict]]:
    groups, unvisited = [], set(range(len(rows)))
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = unvisited & set(np.flatnonzero(adjacency[member]).tolist())
            unvisited -= neighbors
            members += neighbors
        groups.append([rows[member] for member in members])
    return groups


def test_tracks(spark, data_dir):
    events = run_sql(
        data_dir, prepend_views("SELECT * FROM sightings WHERE event_time IS NOT NULL")
    )
    times_ms = np.array(
        [int(event["event_time"].timestamp() * 1000 + 0.5) for event in events]
    )
    expected_rows = []
    for track in components(
        events,
        pairwise_within_distance(events, 5)
        & (abs(times_ms[:, None] - times_ms) <= 900_000),
    ):
        track.sort(key=lambda event: (event["event_time"], event["event_id"]))
        expected_rows.append(
            {
                "track_id": min(event["event_id"] for event in track),
                "n_events": len(track),
                "n_cameras": len({event["camera_id"] for event in track}),
                "started_at": track[0]["event_time"],
                "ended_at": track[-1]["event_time"],
                "first_camera": track[0]["camera_id"],
                "last_camera": track[-1]["camera_id"],
            }
        )
    assert_same_rows(alerts.alert_tracks(spark, data_dir), expected_rows)


def test_coverage_zones(spark, data_dir):
    is_latest = "row_number() OVER (PARTITION BY camera_id ORDER BY received_at DESC, event_id DESC) = 1"
    positions_sql = f"SELECT camera_id, lat, lon FROM typed_events WHERE lat IS NOT NULL QUALIFY {is_latest}"
    cameras = run_sql(data_dir, prepend_views(positions_sql))
    expected_rows = [
        camera
        | {
            "zone_id": min(member["camera_id"] for member in zone),
            "zone_size": len(zone),
        }
        for zone in components(cameras, pairwise_within_distance(cameras, 5))
        for camera in zone
    ]
    assert_same_rows(alerts.camera_coverage_zones(spark, data_dir), expected_rows)


def find_hotspots_brute_force(folder: str, min_alerts: int) -> list[dict]:
    spots_sql = "SELECT min(event_id) spot_id, lat, lon, count(*) n_alerts FROM sightings GROUP BY ALL"
    spots = run_sql(folder, prepend_views(spots_sql))
    is_neighbor = pairwise_within_distance(spots, 3)
    n_nearby = is_neighbor @ [spot["n_alerts"] for spot in spots]
    is_core = n_nearby >= min_alerts
    cluster_ids = {
        spot["spot_id"]: min(member["spot_id"] for member in cluster)
        for cluster in components(spots, is_neighbor & is_core & is_core[:, None])
        for spot in cluster
    }
    for index, spot in enumerate(spots):
        candidate_ids = [
            cluster_ids[spots[core]["spot_id"]]
            for core in np.flatnonzero(is_neighbor[index] & is_core)
        ]
        kind = "core" if is_core[index] else "border" if candidate_ids else "noise"
        spot |= {
            "n_nearby": int(n_nearby[index]),
            "kind": kind,
            "hotspot_id": min(candidate_ids, default=None),
        }
    return spots


def test_hotspots(spark, large_dir):
    assert_same_rows(
        alerts.alert_hotspots(spark, large_dir),
        find_hotspots_brute_force(large_dir, 100),
    )


def test_hotspots_with_border_points(spark, awkward_dir):
    expected_rows = find_hotspots_brute_force(awkward_dir, 15)
    assert {spot["kind"] for spot in expected_rows} == {"core", "border", "noise"}
    assert_same_rows(
        sightings.find_hotspots(
            alert_events(Catalog(spark, awkward_dir)), min_alerts=15
        ),
        expected_rows,
    )


@pytest.fixture(scope="module")
def crowd() -> list[dict]:
    """Generate synthetic sightings within one hour: a wide scatter and two dense clusters about 3 km apart."""
    rng, events = random.Random(3), []
    for event_id in rng.sample(range(10**6), 3000):
        center_lon, stddev = rng.choice([(0, 0.01), (0.0003, 0.0002), (0.0272, 0.0002)])
        lat, lon = (
            float(f"{rng.gauss(mean, stddev):.6f}") for mean in (0.0008, center_lon)
        )
        camera_id = rng.choice("aaaaaabc")
        second = rng.randrange(3600)
        events.append(
            {
                "event_id": event_id,
                "camera_id": camera_id,
                "second": second,
                "lat": lat,
                "lon": lon,
            }
        )
    return events


@pytest.mark.parametrize("max_broadcast_rows", [0, 10**6])
def test_dense_neighbor_counts_are_exact_with_far_fewer_rows_than_pairs(
    spark, crowd, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(proximity, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    points_df = proximity.with_grid_cells(spark.createDataFrame(crowd), radius_km=3)
    grid = proximity.SpatialGrid(points_df, radius_km=3)
    assert grid.levels[:5] == [0, 1, 2, 3, 4]
    pairs_pdf = grid.near(points_df).select("event_id", "group_size").toPandas()
    is_neighbor = pairwise_within_distance(crowd, 3)
    expected_counts = {
        event["event_id"]: count for event, count in zip(crowd, is_neighbor.sum(axis=1))
    }
    assert (
        pairs_pdf.groupby("event_id")["group_size"].sum().to_dict() == expected_counts
    )
    assert len(pairs_pdf) < is_neighbor.sum() / 5


def test_spatial_join_output_grows_subquadratically_with_point_density(spark):
    def count_join_rows(n_points: int) -> int:
        coord_exprs = [
            f"pmod(xxhash64(id, '{axis}'), 90000) / 1e6 AS {axis}"
            for axis in ("lat", "lon")
        ]
        points_df = proximity.with_grid_cells(
            spark.range(n_points).selectExpr(*coord_exprs), radius_km=3
        )
        return proximity.SpatialGrid(points_df, radius_km=3).near(points_df).count()

    assert count_join_rows(8000) < 4**1.6 * count_join_rows(2000)


@pytest.mark.parametrize("few", [0, 20])
def test_handoffs_in_dense_clusters(spark, crowd, few):
    events_df = spark.createDataFrame(crowd).selectExpr(
        "event_id",
        "camera_id",
        "string(1707127200000 + 1000 * second) AS timestamp",
        "format_string('%f', lat) AS latitude",
        "format_string('%f', lon) AS longitude",
    )
    sorted_events = sorted(
        crowd, key=lambda event: (-event["second"], event["event_id"])
    )
    seconds, cameras = (
        np.array([event[name] for event in sorted_events])
        for name in ("second", "camera_id")
    )
    gaps = seconds[:, None] - seconds
    is_candidate = (
        pairwise_within_distance(sorted_events, 3)
        & (gaps > 0)
        & (gaps <= 1800)
        & (cameras[:, None] != cameras)
    )
    expected_handoffs = {
        event["event_id"]: (
            sorted_events[candidates.argmax()]["event_id"] if candidates.any() else None
        )
        for event, candidates in zip(sorted_events, is_candidate)
    }
    assert (
        dict(
            find_handoffs(events_df, radius_km=3, few=few)
            .select("event_id", "previous_event_id")
            .collect()
        )
        == expected_handoffs
    )


def test_connected_components_of_long_chains_and_a_star(spark):
    nodes = random.Random(0).sample(range(10_000), 1500)
    groups = [nodes[:700], nodes[700:1000], nodes[1000:1499], nodes[1499:]]
    chain, reversed_chain, star, _ = groups
    edges = [
        *zip(chain, chain[1:]),
        *zip(reversed_chain[1:], reversed_chain),
        *((star[0], node) for node in star),
    ]
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node bigint")
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    result_pdf = with_component(nodes_df, "node", edges_df).toPandas()
    assert sorted(result_pdf.groupby("component")["node"].apply(sorted)) == sorted(
        map(sorted, groups)
    )


def test_patrol_base_placement_is_near_a_local_optimum(spark, data_dir):
    points = to_cartesian(
        run_sql(data_dir, prepend_views("SELECT lat, lon FROM sightings"))
    )
    bases = rows_of(
        learning.patrol_base_placement(spark, data_dir).orderBy("lat", "lon")
    )
    assert [base["base_no"] for base in bases] == list(range(1, 9))

    costs = np.square(points[:, None] - to_cartesian(bases)).sum(axis=2)
    recentered_cost = 0
    for index, base in enumerate(bases):
        is_assigned = costs.argmin(axis=1) == index
        expected_stats = {
            "n_alerts": is_assigned.sum(),
            "rms_km": np.sqrt(costs[is_assigned, index].mean()),
        }
        assert pick(base, *expected_stats) == pytest.approx(expected_stats, abs=1e-6)
        centroid = points[is_assigned].mean(axis=0)
        recentered_cost += np.square(
            points[is_assigned] - 6371 * centroid / np.linalg.norm(centroid)
        ).sum()
    assert recentered_cost >= 0.99 * costs.min(axis=1).sum()
    assert_same_rows(learning.patrol_base_placement(spark, data_dir), bases)
