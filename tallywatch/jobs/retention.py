"""Move expired transactions from a live table to its archive."""

from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallywatch.functions.conditions import null_as_false
from tallywatch.functions.times import timestamp_literal
from tallywatch.operators.joins import lookup
from tallywatch.settings import RETENTION_DAYS
from tallywatch.sources.tables import Table

# Checkpoint key under which each table stores the id of the last retention run it committed.
_RETENTION_KEY = "retention"


def apply_retention(
    live: Table, archive: Table, as_of: datetime, retention_days: int = RETENTION_DAYS
) -> None:
    """Archive, then purge, rows dated strictly before the cutoff. Rows with a null date are kept.

    If a previous run was interrupted between the two steps, its purge is completed first, so no
    row is lost or archived twice, even if the cutoff has changed since.
    """
    resume_interrupted_purge(live, archive)
    cutoff = as_of - timedelta(days=retention_days)
    is_expired = col("transaction_date") < timestamp_literal(cutoff)

    def may_have_expired_rows(partition_date: str | None) -> bool:
        return (
            partition_date is not None
            and partition_date <= (cutoff - timedelta.resolution).date().isoformat()
        )

    expired_df = live.read(days=may_have_expired_rows).filter(is_expired)
    if expired_df.isEmpty():
        return
    checkpoint = {_RETENTION_KEY: uuid4().hex}
    archive.append(expired_df, checkpoint)
    live.rewrite(
        affected=lambda df: df.filter(is_expired),
        change=lambda df: df.filter(~null_as_false(is_expired)),
        marks=checkpoint,
        days=may_have_expired_rows,
    )


def union_live_and_archive(live: Table, archive: Table) -> DataFrame:
    """Union both tables, adding a ``stored_in`` column with each row's source table."""
    return (
        live.read()
        .select(lit("live").alias("stored_in"), "*")
        .unionByName(archive.read().withColumn("stored_in", lit("archive")))
    )


def resume_interrupted_purge(live: Table, archive: Table) -> None:
    """Purge the rows that the last move archived, if it stopped before doing so."""
    checkpoint = {_RETENTION_KEY: archive.marks.get(_RETENTION_KEY)}
    if not archive.has(checkpoint) or live.has(checkpoint):
        return
    # Exclude `processed` from the join keys: a monitoring cycle may have set it since archiving.
    archived_df = archive.written_with(checkpoint).drop("processed")
    live.rewrite(
        affected=lambda df: lookup(df, archived_df, archived_df.columns, "left_semi"),
        change=lambda df: lookup(df, archived_df, archived_df.columns, "left_anti"),
        marks=checkpoint,
    )
