import os

import pytest
from pyspark.sql import SparkSession

from flagfall.schemas import RAW_TRIPS_SCHEMA
from flagfall.session import build_session
from flagfall.sources.landing import Landing
from flagfall.sources.warehouse import Warehouse
from flagfall.sources.zone_csv import CSV_OPTIONS
from tests.builders import write_parquet, make_zones_df
from tests.odd_inputs import write_edge_case_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Provide a session that retries failed tasks once and uses a non-UTC time zone, which must not affect results."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = SparkSession.getActiveSession() or build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, small_dir, tmp_path_factory) -> str:
    """Return a directory containing the small input tables with edge-case rows added."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_inputs(small_dir, folder)
    return str(folder)


@pytest.fixture(scope="session")
def tripless_dir(spark, small_dir, tmp_path_factory) -> str:
    """Return a directory containing the edge-case input tables with an empty ``raw_trips``."""
    folder = tmp_path_factory.mktemp("tripless")
    write_edge_case_inputs(small_dir, folder)
    write_parquet(folder / "raw_trips.parquet", [], RAW_TRIPS_SCHEMA)
    return str(folder)


@pytest.fixture(scope="session")
def zones(spark):
    return make_zones_df(spark)


@pytest.fixture(scope="session")
def zone_csv(zones, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("zones") / "zones.csv")
    zones.write.options(**CSV_OPTIONS).csv(path)
    return path


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture
def bucket(tmp_path):
    return tmp_path / "trip lake"


@pytest.fixture
def landing(spark, bucket) -> Landing:
    return Landing(spark, str(bucket))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
