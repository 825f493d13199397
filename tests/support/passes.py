"""Helpers for counting row evaluations and Spark jobs, used to detect recomputation."""

import uuid
from collections.abc import Callable

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def with_row_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the rows of `df`, incrementing `counter` each time one is evaluated and passes the non-UDF filters."""

    def increment_counter() -> bool:
        counter.add(1)
        return True

    return df.filter(F.udf(increment_counter, "boolean")())


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of Spark jobs that `action` triggers. With adaptive query execution, each shuffle is a job."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
