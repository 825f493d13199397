"""Optimizer barrier that prevents an expensive expression from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(column: Column) -> Column:
    """Wrap `column` in a single-row generator, for use in `withColumn`.

    Predicate pushdown inlines a projected expression into the filter once per reference, even inside lambdas.
    Spark does not push a filter through the generator that produces the filtered column.
    """
    return F.explode(F.array(column))
