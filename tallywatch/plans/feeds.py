"""Feed ingestion and compliance reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch import schemas
from tallywatch.jobs.compliance import REPORTING_TABLE, load_reportable, reconcile
from tallywatch.jobs.maintenance import merge_feed, ingest_crypto_lines
from tallywatch.operators import compliance, feeds
from tallywatch.plans.inputs import (
    CATCH_UP_SCHEDULE,
    create_bank_tables,
    create_crypto_tables,
    stream_table,
)
from tallywatch.sources.csv_files import write_csv
from tallywatch.sources.datasets import read_table
from tallywatch.sources.scratch import new_workspace
from tallywatch.sources.tables import Table
from tallywatch.streaming.ingest import read_ingested, start_ingest
from tallywatch.streaming.runner import await_queries
from tallywatch.streaming.totals import read_totals, start_compliance_summary


def feed_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the branch feed to the live table's types and flag unparseable dates."""
    return feeds.conform_feed(read_table(spark, data_dir, "branch_feed"))


def feed_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's transaction IDs that the live table would reject as duplicate keys."""
    return feeds.find_duplicate_keys(*_read_sources(spark, data_dir))


def feed_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the branch feed as CSV and read it back."""
    return write_csv(
        read_table(spark, data_dir, "branch_feed"), new_workspace(spark, "feed-csv")
    )


def bank_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the branch feed into the live table and return the table with each row's outcome."""
    live_table = create_bank_tables(spark, data_dir).live
    quarantine_table = Table(
        spark, new_workspace(spark, "quarantine"), schemas.FEED_QUARANTINE
    )
    changes = merge_feed(
        live_table, read_table(spark, data_dir, "branch_feed"), quarantine_table
    )
    outcomes = changes.select("transaction_id", "outcome")
    return (
        live_table.read()
        .join(outcomes, "transaction_id", "left")
        .fillna({"outcome": "unchanged"})
    )


def crypto_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw crypto lines into transfers, quarantine invalid lines and return each line's status."""
    root = new_workspace(spark, "crypto-feed")
    return ingest_crypto_lines(
        read_table(spark, data_dir, "crypto_feed"),
        Table(spark, f"{root}/transfers", schemas.CRYPTO_TRANSACTIONS),
        Table(spark, f"{root}/quarantine", schemas.CRYPTO_QUARANTINE),
    ).drop("raw_line")


def crypto_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw crypto lines into the live table and return the inserted transfers."""
    root = new_workspace(spark, "ingest")
    live_table = create_crypto_tables(spark, data_dir).live
    await_queries(
        start_ingest(
            stream_table(spark, data_dir, "crypto_feed"),
            live_table,
            root,
            CATCH_UP_SCHEDULE,
        )
    )
    return read_ingested(live_table, root)


def compliance_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the branch feed and the pending bank rows together as CSV, and read them back."""
    staged = compliance.extract_sources(*_read_sources(spark, data_dir))
    return write_csv(staged, new_workspace(spark, "compliance-extract"))


def compliance_reportable_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transactions above the reporting threshold and return the reporting table."""
    return _load_reporting_table(spark, data_dir).read().drop("processed", "line_id")


def compliance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source row counts and amounts by outcome against the stored report and summary."""
    reporting_table = _load_reporting_table(spark, data_dir)
    summary = write_csv(
        compliance.summarise_by_type(reporting_table.read()),
        new_workspace(spark, "summary"),
    )
    return reconcile(*_read_sources(spark, data_dir), reporting_table, summary)


def compliance_double_counting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much resent rows and cross-source duplicates overstate the compliance summary."""
    reportable = compliance.get_reportable_transactions(*_read_sources(spark, data_dir))
    return compliance.summarise_double_counting(reportable)


def compliance_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the branch feed and return the compliance summary per day and type."""
    root = new_workspace(spark, "compliance-summary")
    feed_stream = stream_table(spark, data_dir, "branch_feed")
    await_queries(
        *start_compliance_summary(feed_stream, root, schedule=CATCH_UP_SCHEDULE)
    )
    return read_totals(spark, root)


def _read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    feed = read_table(spark, data_dir, "branch_feed")
    return feed, read_table(spark, data_dir, "bank_transactions")


def _load_reporting_table(spark: SparkSession, data_dir: str) -> Table:
    root = new_workspace(spark, "compliance")
    reporting_table = Table(
        spark, f"{root}/{REPORTING_TABLE}", schemas.COMPLIANCE_TRANSACTIONS
    )
    quarantine_table = Table(spark, f"{root}/quarantine", schemas.FEED_QUARANTINE)
    load_reportable(*_read_sources(spark, data_dir), reporting_table, quarantine_table)
    return reporting_table
