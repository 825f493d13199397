"""Skew-tolerant running aggregates and run numbering over each key's ordered rows.

`Window.partitionBy(camera)` sends all rows of a busy camera to one task. Here the rows are first range-partitioned by
(key, order) into slices of roughly equal size, so a hot key spans many slices. Windows are evaluated within a slice,
then combined with the totals carried over from the preceding slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.session import checkpoint


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the preceding rows, as SQL templates for its window, group and combine steps."""

    value: str
    over_window: str
    over_group: str
    combine: str


def sum_before(value: str) -> RunningAggregate:
    """Sum `value` over the key's preceding rows; 0 if there are none."""
    return RunningAggregate(
        value,
        "sum({value})",
        "sum({value})",
        "coalesce({carried}, 0) + coalesce({local}, 0)",
    )


def max_before(value: str) -> RunningAggregate:
    """Take the maximum `value` over the key's preceding rows; null if there are none."""
    return RunningAggregate(
        value, "max({value})", "max({value})", "greatest({carried}, {local})"
    )


def last_before(value: str) -> RunningAggregate:
    """Take the last non-null `value` in the key's preceding rows."""
    over_group = "max_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)"
    return RunningAggregate(
        value, "last({value}, true)", over_group, "coalesce({local}, {carried})"
    )


@dataclass(frozen=True)
class KeyedOrdering:
    """A window specification that partitions by the `keys` columns and sorts ascending by the `order` columns."""

    keys: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Add the `_slice` column that the other methods require. Checkpoints, because range bounds are sampled."""
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return checkpoint(partitioned.withColumn("_slice", F.spark_partition_id()))

    def accumulate(self, sliced: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate."""
        keys = ", ".join(self.keys)
        order = ", ".join(self.order)
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        slice_window = f"(PARTITION BY {keys} ORDER BY _slice {frame})"
        row_window = f"(PARTITION BY {keys}, _slice ORDER BY {order} {frame})"

        total_exprs = []
        carry_exprs = []
        result_exprs = []
        for name, aggregate in columns.items():
            total_expr = aggregate.over_group.format(
                value=aggregate.value, order=f"struct({order})"
            )
            local_expr = f"{aggregate.over_window.format(value=aggregate.value)} OVER {row_window}"
            total_exprs.append(F.expr(f"{total_expr} AS {name}"))
            carry_exprs.append(
                f"{aggregate.over_window.format(value=name)} OVER {slice_window} AS {name}"
            )
            result_exprs.append(
                f"{aggregate.combine.format(carried=f'_carry.{name}', local=local_expr)} AS {name}"
            )

        # Only a slice's first key can continue from an earlier slice, so at most one row per slice is broadcast.
        carry_over = (
            sliced.groupBy(*self.keys, "_slice")
            .agg(*total_exprs)
            .selectExpr(
                f"struct({keys}, _slice, {', '.join(carry_exprs)}) AS _carry",
                f"count(*) OVER {slice_window} n",
            )
            .filter("n > 0")
            .select("_carry")
        )
        join_condition = F.expr(
            " AND ".join(f"{name} <=> _carry.{name}" for name in (*self.keys, "_slice"))
        )
        return sliced.join(F.broadcast(carry_over), join_condition, "left").selectExpr(
            "* EXCEPT (_carry)", *result_exprs
        )

    def numbered(self, sliced: DataFrame, name: str) -> DataFrame:
        """Add the 1-based row number within each key as the column `name`."""
        return self.accumulate(sliced, **{name: sum_before("1")}).withColumn(
            name, F.expr(f"{name} + 1")
        )

    def runs(self, sliced: DataFrame, value: str) -> DataFrame:
        """Add `run_no`, the 1-based index of each run of consecutive rows with the same non-null `value` in a key."""
        with_run_starts = self.accumulate(
            sliced, _previous=last_before(value)
        ).selectExpr(
            "* EXCEPT (_previous)",
            f"int(_previous IS DISTINCT FROM {value}) AS _starts",
        )
        return self.accumulate(
            with_run_starts, _ended=sum_before("_starts")
        ).selectExpr("* EXCEPT (_starts, _ended)", "_ended + _starts AS run_no")
