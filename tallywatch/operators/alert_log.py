"""Alert log maintenance: find new alerts, assign ids and deduplicate entries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, min_by, struct

from tallywatch.functions.conditions import all_not_null
from tallywatch.functions.times import timestamp_literal
from tallywatch.operators.joins import lookup
from tallywatch.operators.ordered import with_sequential_ids

BANK_ALERT_KEY = ("transaction_id", "alert_type")
CRYPTO_ALERT_KEY = ("transaction_id",)


def find_unlogged_alerts(
    alerts: DataFrame, log: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the alerts that are not yet in the log."""
    return alerts.join(log.select(*join_keys).distinct(), list(join_keys), "left_anti")


def to_log_entries(alerts: DataFrame, as_of: datetime, first_id: int) -> DataFrame:
    """Assign consecutive alert ids from ``first_id`` and set ``alert_date`` to ``as_of``."""
    numbered = with_sequential_ids(alerts, "alert_id", first_id)
    return numbered.withColumn("alert_date", timestamp_literal(as_of))


def deduplicate_log_entries(log: DataFrame) -> DataFrame:
    """Keep the first entry per transaction and type, adding ``last_logged_at`` and ``entries``."""
    return (
        log.filter(all_not_null(*BANK_ALERT_KEY))
        .groupBy(*BANK_ALERT_KEY)
        .agg(
            min_by(struct(*log.columns), "alert_id").alias("entry"),
            F.max("alert_date").alias("last_logged_at"),
            count("*").alias("entries"),
        )
        .select("entry.*", "last_logged_at", "entries")
    )


def mark_processed(transactions: DataFrame, ids: DataFrame) -> DataFrame:
    """Set ``processed`` to true for the transactions in ``ids``, leaving other rows unchanged."""
    processed_ids = (
        ids.select("transaction_id").distinct().withColumn("_listed", lit(True))
    )
    return (
        lookup(transactions, processed_ids, ["transaction_id"])
        .withColumn("processed", coalesce("_listed", "processed"))
        .drop("_listed")
    )
