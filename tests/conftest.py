"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from hirelens.session import build_session
from hirelens.sources.schemas import CORE_TABLES, get_schema_ddl
from hirelens.warehouse.store import Warehouse
from tests.builders import build_arrow_table, write_sources
from tests.messy import write_messy_sources

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local Spark session in a time zone far from UTC and with daylight saving, to expose time zone bugs."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample deliveries sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir: Path) -> str:
    """The path to the smallest sample dataset."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """The path to a small dataset in which every kind of data quality issue is common."""
    return write_messy_sources(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """The path to a dataset of empty tables."""
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def raw(spark: SparkSession) -> Callable[..., DataFrame]:
    """A factory that builds a raw DataFrame from a table name, a subset of its columns, and rows for those columns."""

    def build_df(table_name: str, columns: str = "", *rows: object) -> DataFrame:
        return spark.createDataFrame(
            build_arrow_table(table_name, columns, *rows), get_schema_ddl(table_name)
        )

    return build_df


@pytest.fixture(scope="session")
def no_rows(raw: Callable[..., DataFrame]) -> dict[str, DataFrame]:
    """An empty DataFrame for each core raw table, for tests to override as needed."""
    return {name: raw(name) for name in CORE_TABLES}
