"""Exact spatial radius joins that avoid materialising every matching pair.

Sightings cluster around cameras, so the number of pairs within a radius grows quadratically with traffic. Instead,
targets are pre-aggregated in a hierarchical grid. An origin matches a whole cell when the cell's bounding box lies
entirely within the radius, and only cells that cross the circle's boundary are expanded into child cells, down to exact
positions. A dense cluster thus costs one row per origin, and n targets spread over the circle cost about sqrt(n) rows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.functions.geo import to_cartesian, chord_km
from shorelens.session import checkpoint, get_task_count

AXES = ("x", "y", "z")

# Cells per radius at each grid level. At two per radius, any two points in a cell are within the radius of each other.
# The last level is finer than the accuracy of any camera's position.
CELLS_PER_RADIUS = (2, 8, 32, 128, 512, 2048, 8192)
_POSITION_LEVEL = len(CELLS_PER_RADIUS)

# Once a position's cell contains at most this many positions on average, cells expand directly into exact positions.
DENSE_CELL_THRESHOLD = 5
# Levels with up to this many rows use a broadcast join; larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 500_000


def with_grid_cells(points: DataFrame, radius_km: float) -> DataFrame:
    """Prepare rows with `lat` and `lon` for a `SpatialGrid` of the same radius.

    Adds `x`, `y` and `z`; `groups`, the point's cell ids from the coarsest level down to its exact position; and
    `cell`, the coarsest of these.
    """
    if radius_km <= 0:
        raise ValueError(f"The radius must be positive, not {radius_km}")
    cell_sizes = [chord_km(radius_km) / count for count in CELLS_PER_RADIUS]
    cell_id_exprs = [
        f"concat_ws(':', {level}, floor(x / {size}D), floor(y / {size}D), floor(z / {size}D))"
        for level, size in enumerate(cell_sizes)
    ]
    return points.withColumns(to_cartesian("lat", "lon")).selectExpr(
        "*",
        f"{cell_id_exprs[0]} AS cell",
        f"array({', '.join(cell_id_exprs)}, concat_ws(',', lat, lon)) AS groups",
    )


class SpatialGrid:
    """A spatial index of target groups, for joining to origins within `radius_km` that also match on the `by` columns.

    Both inputs must come from `with_grid_cells`. Each (origin, group) pair has the origin's columns plus `group_id`,
    `group_cell`, `group_size` and `summaries`, which are aliased SQL aggregates of bounded size over the group's targets.
    """

    def __init__(
        self,
        targets: DataFrame,
        radius_km: float,
        summaries: Sequence[str] = (),
        by: Sequence[str] = (),
    ):
        self._reach = chord_km(radius_km)
        self._by = list(by)
        bbox_exprs = [
            f"{bound}({axis}) AS {bound}_{axis}"
            for axis in AXES
            for bound in ("min", "max")
        ]
        self._groups = checkpoint(
            targets.selectExpr("*", "posexplode(groups) AS (level, group_id)")
            .groupBy(
                *by,
                "level",
                F.expr("slice(groups, 1, level) AS parents"),
                "group_id",
                F.expr("cell group_cell"),
            )
            .agg(*map(F.expr, ["count(*) AS group_size", *bbox_exprs, *summaries]))
        )
        self._columns = self._groups.drop(*by, "level", "parents").columns

        level_sizes = self._groups.groupBy("level").agg(
            F.expr("count(*) AS count"), F.expr("max(group_size) AS largest")
        )
        level_density = (
            self._groups.filter(f"level = {_POSITION_LEVEL}")
            .selectExpr(*by, "posexplode(parents) AS (level, group_id)")
            .groupBy(*by, "level", "group_id")
            .count()
            .groupBy("level")
            .agg(
                F.expr(
                    f"sum(pow(count, 2)) / sum(count) > {DENSE_CELL_THRESHOLD} AS is_crowded"
                )
            )
        )
        level_stats = level_sizes.join(level_density, "level", "left").collect()
        self._counts = {row.level: row["count"] for row in level_stats}
        self._largest = {row.level: row.largest for row in level_stats}
        self.levels = sorted(
            {
                0,
                _POSITION_LEVEL,
                *(row.level + 1 for row in level_stats if row.is_crowded),
            }
        )

    def largest_group(self, level: int) -> int:
        return self._largest.get(level, 0)

    def near(self, origins: DataFrame) -> DataFrame:
        """Join each origin to disjoint groups that together contain exactly the targets within its radius."""
        pairs, contained_pairs = self.touched(origins), []
        for level in self.levels[1:]:
            contained_pairs.append(pairs.filter("NOT is_cut"))
            pairs = self.opened(pairs.filter("is_cut"), level)
        return reduce(DataFrame.unionByName, contained_pairs, pairs)

    def touched(self, origins: DataFrame) -> DataFrame:
        """Join each origin to the top-level cells that its radius intersects; `is_cut` flags partial overlaps."""
        # The joins below fan out, so the small input size must not determine the parallelism.
        origins = origins.repartition(get_task_count(origins.sparkSession))
        # Partition space into blocks, and replicate each cell to the 8 to 27 blocks within the radius of it.
        block_cols = [f"block_{axis}" for axis in AXES]
        block_size = f"{2 * self._reach}D"
        cells = self._groups.filter("level = 0").select(*self._by, *self._columns)
        for block_col, axis in zip(block_cols, AXES):
            lower = f"(min_{axis} - {self._reach}D) / {block_size}"
            upper = f"(max_{axis} + {self._reach}D) / {block_size}"
            cells = cells.selectExpr(
                "*", f"explode(sequence(floor({lower}), floor({upper}))) AS {block_col}"
            )
            origins = origins.selectExpr(
                "*", f"floor({axis} / {block_size}) AS {block_col}"
            )
        return self._pair(origins, cells, block_cols, 27 * self._counts.get(0, 0))

    def opened(self, pairs: DataFrame, level: int) -> DataFrame:
        """Expand each pair's group into its children at `level`, the next in `levels`, that intersect the radius."""
        parent_level = self.levels[self.levels.index(level) - 1]
        children = self._groups.filter(f"level = {level}").selectExpr(
            *self._by, f"parents[{parent_level}] parent", *self._columns
        )
        origins = pairs.withColumnRenamed("group_id", "parent").drop(*self._columns)
        return self._pair(origins, children, ["parent"], self._counts.get(level, 0))

    def _pair(
        self, origins: DataFrame, groups: DataFrame, keys: list[str], max_rows: int
    ) -> DataFrame:
        def sum_of_squares(delta_template: str) -> str:
            return " + ".join(
                f"{delta_template} * {delta_template}".format(axis) for axis in AXES
            )

        min_sq_distance = sum_of_squares("greatest(min_{0} - {0}, {0} - max_{0}, 0)")
        max_sq_distance = sum_of_squares("greatest({0} - min_{0}, max_{0} - {0})")
        return (
            origins.join(
                F.broadcast(groups) if max_rows <= MAX_BROADCAST_ROWS else groups,
                [*self._by, *keys],
            )
            .drop(*keys)
            .filter(f"{min_sq_distance} <= {self._reach**2}D")
            .withColumn("is_cut", F.expr(f"{max_sq_distance} > {self._reach**2}D"))
        )
