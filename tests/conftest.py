import os

import pytest

from shorelens.operators.wire import ALERT_DEFINITION, ALERT_SUBJECT
from shorelens.session import build_session
from shorelens.sources.registry import RegistryTable
from tests.support.awkward import write_edge_case_catalog
from tests.support.broker import FakeBroker
from tests.support.rows import append_to_table, read_table

# The tests run thousands of short jobs, which do not benefit from a large heap or the optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        # Keep small inputs in multiple partitions so that the cross-partition merge logic is tested.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("local[4, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(spark, tiny_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_catalog(
        folder, tiny_dir, seed=int(os.environ.get("AWKWARD_SEED", 0))
    )
    return str(folder)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize tests over a realistic catalog and an edge-case catalog."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def registry(spark, tiny_dir, tmp_path) -> RegistryTable:
    append_to_table(tmp_path, "writer_schemas", read_table(tiny_dir, "writer_schemas"))
    table = RegistryTable(spark, f"{tmp_path}/writer_schemas.parquet")
    table.register(ALERT_SUBJECT, ALERT_DEFINITION)
    return table


@pytest.fixture
def broker(spark, tmp_path, monkeypatch) -> FakeBroker:
    return FakeBroker(spark, tmp_path, monkeypatch)
