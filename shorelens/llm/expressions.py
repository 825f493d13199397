"""Building blocks for operators written in pure Spark SQL."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shorelens.functions.once import evaluate_once

_SCAN_BLOCK_SIZE = 256


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def identity() -> Column:
    """Return a composite key that distinguishes documents with null or duplicate IDs. It sorts by ID, nulls last."""
    fields = (
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*fields).alias("identity")


def stash_columns(docs: DataFrame) -> list[Column]:
    """Alias all columns to avoid name collisions with an operator's own columns. Undo with `restore_columns`."""
    return [
        F.col(f"`{name.replace('`', '``')}`").alias(f"aside_{i}")
        for i, name in enumerate(docs.columns)
    ]


def restore_columns(rows: DataFrame, docs: DataFrame, **replacements: str) -> DataFrame:
    """Restore the columns of `docs` from their `stash_columns` aliases in `rows`, applying any `replacements`."""
    source_cols = [
        replacements.get(name, f"aside_{i}") for i, name in enumerate(docs.columns)
    ]
    return rows.select(source_cols).toDF(*docs.columns)


def with_sequential_columns(rows: DataFrame, **exprs: Column | str) -> DataFrame:
    """Add columns in order, evaluating each once per row no matter how often later columns reference it."""
    for name, expr in exprs.items():
        rows = rows.withColumn(
            name, evaluate_once(F.expr(expr) if isinstance(expr, str) else expr)
        )
    return rows


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def total(values: Column, data_type: str = "long") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_scan_sql(values: str, combine_template: str) -> str:
    """Build SQL for a prefix scan over an array, starting from 0. `combine_template` combines two integer operands.

    Appending to an array copies it, so the array is scanned in blocks that are then concatenated.
    """
    prev_result = "coalesce(try_element_at(done, -1), 0)"
    blocks = f"""
        transform(sequence(1, size({values}) + 1, {_SCAN_BLOCK_SIZE}), at -> aggregate(
            slice({values}, at, {_SCAN_BLOCK_SIZE}), CAST(array() AS array<int>),
            (done, item) -> array_append(done, {combine_template.format(prev_result, 'item')})))"""
    return f"""
        aggregate({blocks}, CAST(array() AS array<int>),
            (done, block) -> concat(done, transform(block, item -> {combine_template.format(prev_result, 'item')})))"""


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample about `max_rows` rows, and never more, by content hash. Inputs within the limit are returned in full."""
    sampling_key = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 52)) / (1 << 52)
    # Filter first so that each task does not send `max_rows` rows to the final sort.
    return (
        rows.filter(sampling_key * rows.count() < max_rows)
        .orderBy(sampling_key)
        .limit(max_rows)
    )
