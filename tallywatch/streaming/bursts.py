"""Sessionize rapid bank transactions into bursts so that each burst is investigated once.

Spark's session windows require a watermark, which would drop late data, so bursts are stored in a
table instead. Single-transaction bursts are stored too, since a late row may still extend them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, make_dt_interval, sequence
from pyspark.sql.streaming import StreamingQuery

from tallywatch.operators.bank_activity import build_activity_spans, merge_spans
from tallywatch.operators.joins import filter_by_keys
from tallywatch.settings import BankRules, Schedule
from tallywatch.sources.keyed_tables import KeyedTable
from tallywatch.sources.scratch import materialize
from tallywatch.streaming.history import get_nearby_periods, get_period_index
from tallywatch.streaming.runner import MicroBatch, start_foreach_batch

BURSTS_SCHEMA = (
    "account_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, payments bigint, "
    "amount_sum decimal(28,2)"
)
# Parquet scans can skip row groups on a date filter, but not on a timestamp_ntz filter.
_STORED_SCHEMA = f"{BURSTS_SCHEMA}, ended_on date"
_KEY_COLUMNS = ["account_id", "started_at"]


def start_bursts(
    transactions: DataFrame,
    root: str,
    rules: BankRules = BankRules(),
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Merge each micro-batch into the stored bursts, upserting only the bursts that change."""
    table = KeyedTable(
        transactions.sparkSession, f"{root}/bursts", _STORED_SCHEMA, _KEY_COLUMNS
    )

    def process_batch(batch: MicroBatch) -> None:
        if table.has(batch.marks):
            return
        existing = _read_nearby_bursts(table, batch.rows, rules.rapid_gap_seconds)
        spans = build_activity_spans(batch.rows, rules).unionByName(
            existing.drop("ended_on")
        )
        ended_on = col("ended_at").cast("date")
        merged = materialize(merge_spans(spans, rules).withColumn("ended_on", ended_on))
        table.upsert(
            merged.join(existing, [*_KEY_COLUMNS, "payments"], "left_anti"),
            removed=existing.join(merged, _KEY_COLUMNS, "left_anti"),
            marks=batch.marks,
        )

    return start_foreach_batch(
        transactions, process_batch, f"{root}/checkpoint", schedule
    )


def read_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Return bursts with at least two transactions, as of the last completed batch."""
    return (
        KeyedTable(spark, f"{root}/bursts")
        .read()
        .filter("payments > 1")
        .drop("ended_on")
    )


def _read_nearby_bursts(
    table: KeyedTable, batch_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Read the current bursts that overlap a period within ``gap_seconds`` of a batch row."""
    if table.layers == 0:
        return table.read()
    min_timestamp = batch_df.agg(F.min("transaction_date").cast("string")).first()[0]
    lower_bound = lit(min_timestamp).cast("timestamp_ntz") - make_dt_interval(
        secs=lit(gap_seconds + 1)
    )
    periods = explode(
        sequence(
            get_period_index("started_at", gap_seconds),
            get_period_index("ended_at", gap_seconds),
        )
    )
    is_recent = col("ended_on") >= lower_bound.cast("date")
    burst_periods = table.unmerged().filter(is_recent).withColumn("period", periods)
    affected_keys = filter_by_keys(
        burst_periods, get_nearby_periods(batch_df, "account_id", gap_seconds)
    ).select(*_KEY_COLUMNS)
    return materialize(
        table.read(matching=materialize(affected_keys.distinct()), where=is_recent)
    )
