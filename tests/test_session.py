"""Tests for caching intermediate DataFrames."""

import pytest

from shorelens.session import cached
from tests.support.passes import with_row_counter, count_spark_jobs


@pytest.mark.parametrize("names", [[], ["a", "a", "", None]])
def test_cache_is_materialized_in_one_job(spark, names):
    def cache_and_collect() -> None:
        with cached(df) as cached_df:
            assert row_counter.value == len(names)
            assert [name for (name,) in cached_df.collect()] == names

    row_counter = spark.sparkContext.accumulator(0)
    df = with_row_counter(
        spark.createDataFrame([(name,) for name in names], "name string"), row_counter
    )
    assert count_spark_jobs(spark, cache_and_collect) == 2 and row_counter.value == len(
        names
    )
