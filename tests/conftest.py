import pytest
from pyspark.sql import SparkSession

from footfall import configure
from footfall.operators import joins
from footfall.session import overridden
from tests.awkward import build_edge_case_tables
from tests.builders import write_snapshot
from tests.support import get_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force the large-data code paths: disable broadcast joins and use a 100-row skew threshold."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a snapshot large enough to evaluate estimates and models."""
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small snapshot of edge cases and return its path."""
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **build_edge_case_tables()
    )
