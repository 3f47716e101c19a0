"""Ingest streaming crypto CSV lines into the live table, deduplicating by primary key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tallywatch import schemas
from tallywatch.jobs.maintenance import put_transactions
from tallywatch.operators.feeds import parse_crypto_lines
from tallywatch.operators.joins import lookup
from tallywatch.settings import Schedule
from tallywatch.sources.keyed_tables import KeyedTable
from tallywatch.sources.scratch import materialize
from tallywatch.sources.tables import Table, retry_on_conflict
from tallywatch.streaming.runner import MicroBatch, start_foreach_batch

LOADED_LINES_SCHEMA = f"transaction_id string, {schemas.CRYPTO_FEED}, displaces boolean"
_LINE_COLUMNS = ["line_id", "file_name", "raw_line"]


def start_ingest(
    lines: DataFrame, live: Table, root: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Insert each new transfer as unprocessed, using its valid line with the lowest ``line_id``.

    If that line arrives late, it replaces the previously loaded one. Transfers written to the live
    table by other sources are never modified. Headers are skipped, and all other lines that are not
    loaded go to ``<root>/quarantine`` with a reason. Monitoring cycles may run concurrently on the
    live table.
    """
    spark = lines.sparkSession
    loaded_lines = KeyedTable(
        spark, f"{root}/loaded", LOADED_LINES_SCHEMA, key=["transaction_id"]
    )
    quarantine = Table(spark, f"{root}/quarantine", schemas.CRYPTO_QUARANTINE)

    def process_batch(batch: MicroBatch) -> None:
        if not loaded_lines.has(batch.marks):
            parsed = materialize(parse_crypto_lines(batch.rows))
            accepted, rejected = _route_lines(parsed, loaded_lines, live.reopened())
            quarantine.append(rejected, batch.marks)
            loaded_lines.upsert(accepted, marks=batch.marks)
        transfers = parse_crypto_lines(loaded_lines.written_with(batch.marks))
        transfers = transfers.withColumn("processed", lit(False))
        write_fn = (
            Table.append
            if transfers.filter("displaces").isEmpty()
            else put_transactions
        )
        retry_on_conflict(live, lambda table: write_fn(table, transfers, batch.marks))

    return start_foreach_batch(
        lines, process_batch, f"{root}/checkpoint", schedule, [quarantine]
    )


def read_ingested(live: Table, root: str) -> DataFrame:
    """Return the live transfers ingested by the stream, each with its source ``line_id``."""
    loaded_lines = KeyedTable(live.spark, f"{root}/loaded").read()
    line_ids = loaded_lines.select("transaction_id", "line_id")
    return live.reopened().read().join(line_ids, "transaction_id")


def _route_lines(
    parsed: DataFrame, loaded_lines: KeyedTable, live: Table
) -> tuple[DataFrame, DataFrame]:
    """Split a batch into accepted and rejected lines, also rejecting superseded earlier lines."""
    valid = parsed.filter("status = 'ok'").select("transaction_id", *_LINE_COLUMNS)
    ids = valid.select("transaction_id")
    existing_lines = materialize(loaded_lines.read(matching=ids).drop("displaces"))
    externally_loaded = live.read(matching=ids).join(
        existing_lines, "transaction_id", "left_anti"
    )
    candidates = valid.withColumn("is_new", lit(True)).unionByName(
        existing_lines.withColumn("is_new", lit(False))
    )
    deduplicated = materialize(
        candidates.groupBy("transaction_id")
        .agg(
            F.min(struct(*_LINE_COLUMNS, "is_new")).alias("line"),
            bool_or(~col("is_new")).alias("displaces"),
        )
        .join(externally_loaded, "transaction_id", "left_anti")
        .select("transaction_id", "line.*", "displaces")
    )
    duplicates = lookup(
        candidates, deduplicated, ["transaction_id", "line_id", "is_new"], "left_anti"
    )
    malformed = parsed.filter(~col("status").isin("ok", "header"))
    rejected = malformed.select(
        *_LINE_COLUMNS, col("status").alias("reason")
    ).unionByName(
        duplicates.select(*_LINE_COLUMNS, lit("duplicate_key").alias("reason"))
    )
    return deduplicated.filter("is_new"), rejected
