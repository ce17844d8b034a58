"""Shared pytest fixtures."""

from contextlib import ExitStack

import pytest

from kerbstone.session import changed_settings, create_session
from kerbstone.sources.warehouse import Warehouse
from tests.samples import make_edge_case_tables
from tests.support import get_data_dir, write_tables

# Test inputs are tiny, so the C2 JIT compiler would cost more time than it saves.
C1_ONLY_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": C1_ONLY_JVM_OPTIONS,
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    """Create an edge-case data directory in which nearly every row has a data quality issue."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=7)
    )


@pytest.fixture(params=["sample", "awkward"])
def any_data(request, awkward_data):
    """Parametrize a test over the shared sample dataset and the edge-case dataset."""
    return get_data_dir("sf0.01") if request.param == "sample" else awkward_data
