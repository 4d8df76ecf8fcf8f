"""Shared Spark session and test data fixtures."""

from collections.abc import Callable, Iterator, Mapping

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import generate_edge_case_tables
from tests.rows import salon
from tests.support import Rows, get_sample_dir, write_tables
from vergence.reports import discover_reports
from vergence.session import LOCAL_MODE_SETTINGS, build_session
from vergence.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            **LOCAL_MODE_SETTINGS,
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to verify that local times are never shifted.
            "spark.sql.session.timeZone": "Europe/Warsaw",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of realistic tables, large enough for every report to return rows."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write small tables with nulls, duplicates, ties, invalid values and period boundary dates."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Write a dataset in which only the salons and places dimension tables have rows."""
    tables = generate_edge_case_tables(seed=1)
    data_dir = tmp_path_factory.mktemp("empty")
    return write_tables(data_dir, salons=tables["salons"], places=tables["places"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def report(spark, tmp_path_factory) -> Callable[..., DataFrame]:
    """Run a report by name on the given rows, defaulting to two markets with one salon each."""

    def run(
        name: str, options: Mapping[str, object] | None = None, **tables: Rows
    ) -> DataFrame:
        default_tables = {
            "salons": [salon("A1", "Północ"), salon("B1", "Zachód")],
            "places": [
                {"place_code": "North", "kind": "social_region", "area": "Północ"}
            ],
        }
        data_dir = write_tables(
            tmp_path_factory.mktemp(name), **{**default_tables, **tables}
        )
        return discover_reports()[name](spark, data_dir, **(options or {}))

    return run


@pytest.fixture
def no_auto_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
