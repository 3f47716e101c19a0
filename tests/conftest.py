"""Shared pytest fixtures for the Spark session and test data."""

from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tallywatch.sources.datasets import TABLE_SCHEMAS, get_table_path
from tallywatch.sources.tables import Table
from tests.awkward_data import make_edge_case_tables
from tests.support import make_arrow_table


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST to verify that results are zone-independent."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "20")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a directory of small standard tables containing ties, nulls and boundary values."""
    return _write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a directory of empty standard tables."""
    return _write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture(scope="session")
def database(spark, tmp_path_factory):
    """Return a factory of JDBC URLs for new in-memory databases using Spark's embedded Derby."""
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    return lambda: f"jdbc:derby:memory:{uuid4().hex};create=true"


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def interrupt(monkeypatch):
    """Inject a failure just before the next commit to the table in the named directory."""
    original_publish = Table._publish
    pending_failures = []

    def fail_once(table, *args):
        if pending_failures and table.location.path.endswith(f"/{pending_failures[0]}"):
            raise OSError(f"stopped before writing {pending_failures.pop()}")
        original_publish(table, *args)

    monkeypatch.setattr(Table, "_publish", fail_once)
    return pending_failures.append


def _write_tables(data_dir, tables) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), get_table_path(data_dir, name)
        )
    return str(data_dir)
