"""Shared fixtures for the Spark session and test input data."""

from collections.abc import Callable

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from careloom import Chart, Warehouse, build_session
from tests.building import make_source_df, write_tables
from tests.messy import generate_messy_tables

settings.register_profile(
    "spark", max_examples=10, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "careloom-tests",
        master="local[*]",
        conf={
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            # Allow extra stage retries: some tests lose shuffle output far more than a cluster would.
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
            # A zone with daylight saving time exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def chart_of(spark) -> Callable[..., Chart]:
    """Build a chart from lists of dicts. Omitted tables are empty and omitted fields are null."""

    def build_chart(**tables: list[dict]) -> Chart:
        return Chart(
            spark, lambda name: make_source_df(spark, name, tables.get(name, []))
        )

    return build_chart


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
