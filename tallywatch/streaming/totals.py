"""Streaming aggregations. Each query maintains its running totals in ``<root>/totals``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallywatch.functions.times import to_activity_day
from tallywatch.operators.bank_activity import compute_daily_totals
from tallywatch.operators.compliance import is_reportable, summarise_by_type
from tallywatch.operators.feeds import get_parseable_feed_rows, get_rejected_feed_rows
from tallywatch.operators.metrics import daily_quality
from tallywatch.operators.watchlist import compute_watchlist_daily_totals
from tallywatch.settings import REPORTING_THRESHOLD, BankRules, Schedule
from tallywatch.sources.keyed_tables import KeyedTable
from tallywatch.streaming.runner import start_totals, start_writer


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """Read the totals for the stream at ``root``, as of its last completed batch."""
    return KeyedTable(spark, f"{root}/totals").read()


def start_account_days(
    transactions: DataFrame,
    root: str,
    rules: BankRules = BankRules(),
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Maintain totals for account-days whose transaction count exceeds the daily limit."""
    over_limit = compute_daily_totals(transactions).filter(
        col("payments") > rules.daily_limit
    )
    return _start_aggregate_sink(
        over_limit, ["account_id", "activity_day"], root, schedule
    )


def start_watchlist_totals(
    transfers: DataFrame,
    watchlist: DataFrame,
    root: str,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Maintain daily sent and received totals for each watchlisted address."""
    totals = compute_watchlist_daily_totals(transfers, watchlist)
    return _start_aggregate_sink(totals, ["address", "activity_day"], root, schedule)


def start_score_quality(
    outcomes: DataFrame, root: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Maintain each model's daily confusion matrix, precision and recall."""
    return _start_aggregate_sink(
        daily_quality(outcomes), ["model_name", "activity_day"], root, schedule
    )


def start_compliance_summary(
    feed: DataFrame,
    root: str,
    threshold: int = REPORTING_THRESHOLD,
    schedule: Schedule = Schedule(),
) -> tuple[StreamingQuery, StreamingQuery]:
    """Maintain the compliance summary by day and transaction type.

    A second query appends rows with unparseable dates to ``<root>/quarantine`` as Parquet.
    """
    summary = summarise_by_type(
        get_parseable_feed_rows(feed).filter(is_reportable(threshold)),
        to_activity_day("transaction_date"),
    )
    quarantine_writer = get_rejected_feed_rows(feed).writeStream.format("parquet")
    quarantine_writer = quarantine_writer.option("path", f"{root}/quarantine")
    return (
        _start_aggregate_sink(
            summary, ["activity_day", "transaction_type"], root, schedule
        ),
        start_writer(quarantine_writer, f"{root}/quarantine_checkpoint", schedule),
    )


def _start_aggregate_sink(
    totals: DataFrame, key_cols: list[str], root: str, schedule: Schedule
) -> StreamingQuery:
    return start_totals(
        totals, key_cols, f"{root}/totals", f"{root}/checkpoint", schedule
    )
