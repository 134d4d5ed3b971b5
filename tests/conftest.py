"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marketlake.session import local_session
from marketlake.sources.layout import Lake
from tests.support.odd_market import generate_edge_case_tables
from tests.support.rows import values, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session at UTC+05:45 to catch results that depend on the time zone."""
    settings = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Tests run many small plans, for which the optimizing JIT compiler is not worth its cost.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    with local_session(4, settings) as session:
        yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of the medium-sized sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small data directory of edge-case rows."""
    return write_data_dir(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of empty tables."""
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(tmp_path: Path) -> Lake:
    """Return an empty lake in a temporary directory."""
    return Lake(str(tmp_path / "lake"))


@pytest.fixture
def worked(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Return a helper that runs a query on inline rows, with results sorted and rounded to 6 places."""

    def run_query(query: Callable, *columns: str, **tables: list[dict]) -> list[tuple]:
        rows = values(query(spark, write_data_dir(tmp_path, **tables)), *columns)
        return [
            tuple(round(x, 6) if isinstance(x, float) else x for x in row)
            for row in rows
        ]

    return run_query
