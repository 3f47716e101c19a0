"""Generate a Suspicious Activity Report for each alert in a stream."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallywatch.functions.conditions import all_not_null
from tallywatch.jobs.monitoring import BankTables
from tallywatch.jobs.reports import (
    HTML,
    DocumentFormat,
    ReportOutput,
    document_status,
    export_records,
)
from tallywatch.operators.joins import lookup
from tallywatch.operators.reports import (
    TRANSACTION_FIELDS,
    get_rejected_alerts,
    build_report_records,
    get_valid_alerts,
)
from tallywatch.settings import Schedule
from tallywatch.sources.scratch import materialize
from tallywatch.streaming.runner import MicroBatch, start_foreach_batch


def start_reports(
    alerts: DataFrame,
    tables: BankTables,
    output: ReportOutput,
    checkpoint: str,
    document_format: DocumentFormat = HTML,
    schedule: Schedule = Schedule(),
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Write one document per valid alert, using the transaction tables as of processing time.

    If a document cannot be written, the batch fails before it is committed to the manifest, so a
    restart retries the batch and no report is lost.
    """

    def process_batch(batch: MicroBatch) -> None:
        output.rejected.append(get_rejected_alerts(batch.rows), batch.marks)
        if output.manifest.has(batch.marks):
            return
        # Rows are archived before they are deleted, so reading the live table first misses none.
        ids = get_valid_alerts(batch.rows).select("transaction_id")
        live = materialize(tables.live.reopened().read(matching=ids))
        unmatched_ids = lookup(
            ids, live.select("transaction_id"), ["transaction_id"], "left_anti"
        )
        archived = tables.archive.reopened().read(matching=unmatched_ids)
        records = build_report_records(batch.rows, live, archived, clock())
        export_results = materialize(export_records(records, output, document_format))
        if failure := export_results.filter(all_not_null("error")).first():
            raise OSError(f"cannot write {failure.file_name}: {failure.error}")
        output.manifest.append(export_results, batch.marks)

    return start_foreach_batch(
        alerts, process_batch, checkpoint, schedule, [output.manifest, output.rejected]
    )


def read_alert_outcomes(output: ReportOutput) -> DataFrame:
    """Return each alert's status: 'written' (with its file name) or 'rejected'."""
    documents = output.manifest.read().select(
        col("report_id").alias("alert_id"),
        document_status(),
        "file_name",
        *TRANSACTION_FIELDS,
    )
    rejected = output.rejected.read().select(
        "alert_id", lit("rejected").alias("status")
    )
    return documents.unionByName(rejected, allowMissingColumns=True)
