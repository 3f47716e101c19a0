"""Structured Streaming helpers for reading file sources and processing micro-batches."""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywatch.settings import BATCH_MEGABYTES, Schedule
from tallywatch.sources.csv_files import READ_OPTIONS
from tallywatch.sources.keyed_tables import KeyedTable
from tallywatch.sources.locations import Location
from tallywatch.sources.scratch import new_intermediate_path, temporary_results
from tallywatch.sources.tables import CommitMarkers, Table


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Table writes committed with its ``marks`` are skipped on replay."""

    rows: DataFrame
    number: int
    stream: str

    @property
    def marks(self) -> CommitMarkers:
        return {f"stream {self.stream}": self.number}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    batch_megabytes: float | None = BATCH_MEGABYTES,
    **options: str,
) -> DataFrame:
    """Read a directory or a single file as a stream with an explicit schema.

    Args:
        batch_megabytes: Maximum batch size, though a batch always contains at least one file. If
            None, each batch includes all available files.
        options: Spark file source options. ``maxFilesPerTrigger`` overrides the size limit.
    """
    if batch_megabytes is not None and "maxFilesPerTrigger" not in options:
        options["maxBytesPerTrigger"] = str(math.ceil(batch_megabytes * 2**20))
    if file_format == "csv":
        options = READ_OPTIONS | options
    if Location(spark, path).is_file():
        # The file source accepts a single file only as a glob pattern.
        path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path[:-1]) + f"[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .format(file_format)
        .options(**options)
        .load(path)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    checkpoint: str,
    schedule: Schedule,
    tables_to_compact: Sequence[Table] = (),
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, then clean up its intermediate results.

    Each batch is first materialized as Parquet. This allows repeated reads with column pruning,
    applies the caller's session config, and gives the planner size statistics.

    Args:
        tables_to_compact: Tables that ``process_batch`` appends to. Their small files are compacted
            between batches.
    """
    spark = stream_df.sparkSession
    # Batch IDs restart with a new checkpoint, so commit markers are scoped to this checkpoint.
    stream_id_file = Location(spark, checkpoint) / "stream_id"
    if not stream_id_file.exists():
        stream_id_file.publish_text(uuid4().hex)
    stream_id = stream_id_file.read_text()

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_results(spark):
            path = new_intermediate_path(spark)
            batch_df.write.parquet(path)
            process_batch(
                MicroBatch(
                    spark.read.schema(batch_df.schema).parquet(path),
                    batch_id,
                    stream_id,
                )
            )
        for table in tables_to_compact:
            table.merge_appends()

    return start_writer(
        stream_df.writeStream.foreachBatch(run_batch), checkpoint, schedule
    )


def start_totals(
    totals: DataFrame,
    key_cols: Sequence[str],
    path: str,
    checkpoint: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Upsert a streaming aggregate into the keyed table at ``path``.

    Each batch writes only the totals it changed. Replaying a batch is idempotent.
    """
    table = KeyedTable(totals.sparkSession, path, totals.schema.toDDL(), key_cols)
    writer = totals.writeStream.foreachBatch(lambda batch_df, _: table.upsert(batch_df))
    return start_writer(writer.outputMode("update"), checkpoint, schedule)


def start_writer(
    writer: DataStreamWriter, checkpoint: str, schedule: Schedule
) -> StreamingQuery:
    """Start a streaming query with the schedule's trigger, resuming from its checkpoint."""
    if schedule.until_caught_up:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{schedule.interval_seconds} seconds")
    return writer.option("checkpointLocation", checkpoint).start()


def catch_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available files."""
    # The first wait can return early based on a directory listing taken before this call.
    query.processAllAvailable()
    query.processAllAvailable()


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and propagate the error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
