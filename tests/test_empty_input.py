"""Tests that every query handles empty input feeds."""

import pytest

from shorelens.plans import all_queries
from shorelens.schemas import TABLE_SCHEMAS
from tests.support.rows import append_to_table, read_table

EMPTY_INPUT_ROW_COUNTS = {"alert_threshold_curve": 21, "load_labels": 63}


@pytest.fixture(scope="module")
def empty_dir(spark, tiny_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        is_feed = name not in ("classifier_models", "writer_schemas")
        append_to_table(folder, name, [] if is_feed else read_table(tiny_dir, name))
    return str(folder)


@pytest.mark.parametrize("name", all_queries())
def test_query_on_empty_feeds(spark, empty_dir, name):
    assert len(
        all_queries()[name](spark, empty_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
