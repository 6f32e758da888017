"""Shared test fixtures."""

import os

import pytest

from tests.support.odd_tables import write_edge_case_tables
from tests.support.rows import YEAR_END_SETTINGS, write_sources
from tillvoice.operators.skew import HOT_KEY_ROWS_CONF
from tillvoice.session import build_session
from tillvoice.settings import RUN_TIME_ENV_VAR
from tillvoice.sources.raw import Sources


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", returncode=4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session", autouse=True)
def pinned_run_time():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(RUN_TIME_ENV_VAR, YEAR_END_SETTINGS.run_time.isoformat())
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session in a time zone with daylight saving. Results must not depend on the zone."""
    session = build_session(
        "local[*]",
        **{
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def at_scale(spark):
    """Session that simulates large tables: no auto-broadcast, and any key can count as skewed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set(HOT_KEY_ROWS_CONF, "1")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of the medium-sized sample tables (scale factor 0.01)."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Small edge-case tables with many nulls, duplicates, ties, boundary dates and hot keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sources_of(spark, tmp_path_factory):
    """Return a factory that builds `Sources` from row lists keyed by table name."""
    return lambda **tables: Sources(
        spark, write_sources(tmp_path_factory.mktemp("raw"), **tables)
    )


@pytest.fixture
def run_on(spark, sources_of):
    """Return a function that runs a query on row lists keyed by table name."""
    return lambda query, **tables: query(spark, sources_of(**tables).folder)
