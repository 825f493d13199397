"""Place patrol bases near sightings using weighted k-means on the sphere with Euclidean (chord) distance.

Both k-means++ initialisation and Lloyd's algorithm run over all sightings. MLlib's `KMeans` initialises from a sample
that depends on the partitioning and may leave clusters empty; this version is deterministic and leaves none empty.
"""

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.functions.geo import EARTH_RADIUS_KM, to_cartesian
from shorelens.session import checkpoint

# Convergence threshold: stop once updating the centroids would reduce the cost by less than this fraction.
TOLERANCE = 0.001
# The initialisations share the same passes over the points, and the one with the lowest cost is used.
_NUM_INITIALIZATIONS = 8
# Squared distance in km^2 below which two positions count as the same point, e.g. different longitudes at a pole.
_SAME_POINT_EPSILON = 1e-14


def place_bases(locations: DataFrame, count: int = 8) -> DataFrame:
    """Cluster distinct (`lat`, `lon`, `n_alerts`) rows into up to `count` bases, with alert count and RMS distance."""
    points = checkpoint(locations.withColumns(to_cartesian("lat", "lon")))
    centroids = _init_centroids(points, count)
    while len(centroids):
        centroids = centroids[np.lexsort(_to_lat_lon(centroids).T[::-1])]
        new_centroids = _lloyd_step(points, centroids)
        if new_centroids is None:
            break
        centroids = new_centroids
    return (
        _assign(points, centroids)
        .groupBy("base.base_no", "base.lat", "base.lon")
        .agg(
            F.expr("sum(n_alerts) AS n_alerts"),
            F.expr("sqrt(sum(n_alerts * base.cost) / sum(n_alerts)) AS rms_km"),
        )
    )


def _assign(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add a `base` struct with the nearest centroid (the first on ties) and its squared distance as `cost`."""
    candidates = [
        f"struct(pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2) + pow(z - {z!r}D, 2), {base_no}, {lat!r}D, {lon!r}D)"
        for base_no, (x, y, z, lat, lon) in enumerate(
            np.hstack([centroids, _to_lat_lon(centroids)]).tolist(), start=1
        )
    ]
    array_type = "array<struct<cost: double, base_no: int, lat: double, lon: double>>"
    return points.selectExpr(
        "*", f"array_min(CAST(array({', '.join(candidates)}) AS {array_type})) AS base"
    )


def _lloyd_step(points: DataFrame, centroids: np.ndarray) -> np.ndarray | None:
    """Run one iteration of Lloyd's algorithm over all points and return the new centroids, or None if converged."""
    clusters = (
        _assign(points, centroids)
        .groupBy("base.base_no")
        .agg(
            F.expr("sum(n_alerts) AS weight"),
            F.expr(
                "array(sum(n_alerts * x), sum(n_alerts * y), sum(n_alerts * z)) AS total"
            ),
            F.expr("sum(n_alerts * base.cost) AS cost"),
            F.expr("max(array(base.cost, x, y, z)) AS farthest"),
        )
        .collect()
    )
    weights = np.array([row.weight for row in clusters])
    means = np.array([row.total for row in clusters]) / weights[:, None]
    current = centroids[[row.base_no - 1 for row in clusters]]
    updated = _project_to_sphere(means, current)
    if len(clusters) < len(centroids):
        cost, *farthest_point = max(row.farthest for row in clusters)
        return (
            np.vstack([updated, farthest_point])
            if cost > _SAME_POINT_EPSILON
            else updated
        )
    cost_reduction = weights @ (
        np.square(means - current) - np.square(means - updated)
    ).sum(axis=1)
    return (
        updated
        if cost_reduction > TOLERANCE * sum(row.cost for row in clusters) + 1e-6
        else None
    )


def _init_centroids(points: DataFrame, count: int) -> np.ndarray:
    """Return the best of several k-means++ initialisations. Each centroid takes one pass of cost-weighted sampling."""
    initializations = [[] for _ in range(_NUM_INITIALIZATIONS)]
    for iteration in range(count + 1):
        centroids_sql = (
            f"from_json('{json.dumps(initializations)}', 'array<array<array<double>>>')"
        )
        squared_distance = (
            "pow(x - base[0], 2) + pow(y - base[1], 2) + pow(z - base[2], 2)"
        )
        costs = f"transform({centroids_sql}, bases -> coalesce(array_min(transform(bases, base -> {squared_distance})), 1D))"
        sampling_key = f"-ln((pmod(xxhash64(lat, lon, start, {iteration}), {1 << 52}) + 1D) / {1 << 52}) / (n_alerts * cost)"
        samples = (
            points.selectExpr("*", f"posexplode({costs}) AS (start, cost)")
            .groupBy("start")
            .agg(
                F.expr("sum(n_alerts * cost) AS total"),
                F.expr(
                    f"min(if(cost > {_SAME_POINT_EPSILON}, array({sampling_key}, x, y, z), NULL)) AS winner"
                ),
            )
            .collect()
        )
        if iteration == count or not any(sample.winner for sample in samples):
            break
        for sample in (sample for sample in samples if sample.winner):
            initializations[sample.start].append(sample.winner[1:])
    # Compare in float32 so that rounding errors from summation order do not break ties between initialisations.
    _, best_idx = min(
        ((np.float32(sample.total), sample.start) for sample in samples), default=(0, 0)
    )
    return np.array(initializations[best_idx]).reshape(-1, 3)


def _project_to_sphere(directions: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(directions, axis=1, keepdims=True)
    return np.divide(
        EARTH_RADIUS_KM * directions, norms, out=fallback.copy(), where=norms > 0
    )


def _to_lat_lon(points: np.ndarray) -> np.ndarray:
    x, y, z = points.T
    return np.degrees(
        np.column_stack([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
    ).round(11)
