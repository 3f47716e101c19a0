"""Helpers that expose the standard input tables as streams or writable tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallywatch.jobs.monitoring import BankTables, CryptoTables
from tallywatch.settings import Schedule
from tallywatch.sources.datasets import TABLE_SCHEMAS, get_table_path
from tallywatch.sources.scratch import new_workspace
from tallywatch.streaming.runner import read_file_stream

# Use a fixed default run time so query results are deterministic.
RUN_TIME = datetime(2024, 2, 10)
CATCH_UP_SCHEDULE = Schedule(until_caught_up=True)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a file stream with the default micro-batch size."""
    return read_file_stream(
        spark, get_table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def create_bank_tables(spark: SparkSession, data_dir: str) -> BankTables:
    """Create bank tables in a new workspace, seeded from the input data without copying it."""
    return BankTables.open(
        spark,
        new_workspace(spark, "bank"),
        live=get_table_path(data_dir, "bank_transactions"),
        archive=get_table_path(data_dir, "bank_archive"),
        alerts=get_table_path(data_dir, "bank_alerts"),
    )


def create_crypto_tables(spark: SparkSession, data_dir: str) -> CryptoTables:
    """Create crypto tables in a new workspace, seeded from the input data without copying it."""
    return CryptoTables.open(
        spark,
        new_workspace(spark, "crypto"),
        live=get_table_path(data_dir, "crypto_transactions"),
        alerts=get_table_path(data_dir, "crypto_alerts"),
    )
