"""Generate Suspicious Activity Report documents."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallywatch.jobs.monitoring import BankTables, get_last_alert_id, log_new_alerts
from tallywatch.operators import reports
from tallywatch.operators.alert_log import BANK_ALERT_KEY
from tallywatch.operators.bank_rules import generate_rule_alerts
from tallywatch.settings import BankRules
from tallywatch.sources.documents import Connector, default_file_system, write_documents
from tallywatch.sources.pdf import UNSUPPORTED_CHAR_PATTERN, text_to_pdf
from tallywatch.sources.tables import Table

_REPORT_RECORD_SCHEMA = (
    "report_id bigint, report_date string, subject_name string, account_number string, "
    "transaction_id bigint, transaction_date timestamp_ntz, account_id bigint, "
    "amount decimal(18,2), activity_description string, comments string, file_name string"
)
MANIFEST_SCHEMA = (
    f"{_REPORT_RECORD_SCHEMA}, has_escapes boolean, file_bytes bigint, error string"
)
STORED_REPORTS_SCHEMA = f"{_REPORT_RECORD_SCHEMA}, document string"
REJECTED_ALERTS_SCHEMA = "alert_id bigint, missing_fields string"

_REPORT_WATERMARK_KEY = "reported_through"


@dataclass(frozen=True)
class DocumentFormat:
    """Settings for rendering a report record and encoding it as a file.

    Attributes:
        escape: Whether to escape markup in field values.
        unshowable: Regex matching characters that ``encode`` can only write as escape sequences.
    """

    template: str = reports.HTML_TEMPLATE
    extension: str = "html"
    escape: bool = True
    encode: Callable[[str], bytes] = str.encode
    unshowable: str | None = None


HTML = DocumentFormat()
PDF = DocumentFormat(
    reports.TEXT_TEMPLATE,
    "pdf",
    False,
    text_to_pdf,
    unshowable=UNSUPPORTED_CHAR_PATTERN,
)


@dataclass(frozen=True)
class ReportOutput:
    """Output locations: the document folder, manifest table and rejected alerts table."""

    folder: str
    manifest: Table
    rejected: Table
    connect: Connector = default_file_system

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, connect: Connector = default_file_system
    ) -> "ReportOutput":
        return cls(
            f"{root}/documents",
            Table(spark, f"{root}/manifest", MANIFEST_SCHEMA),
            Table(spark, f"{root}/rejected", REJECTED_ALERTS_SCHEMA),
            connect,
        )


def generate_reports(
    alerts_df: DataFrame,
    live_df: DataFrame,
    archive_df: DataFrame,
    output: ReportOutput,
    as_of: datetime,
    doc_format: DocumentFormat = HTML,
) -> DataFrame:
    """Write one document per valid alert, and record invalid alerts with their missing fields.

    Returns:
        The manifest: one row per report record, with its file size or write error.
    """
    output.rejected.replace(reports.get_rejected_alerts(alerts_df))
    records_df = reports.build_report_records(alerts_df, live_df, archive_df, as_of)
    output.manifest.replace(export_records(records_df, output, doc_format))
    return output.manifest.read()


def generate_external_reports(
    alerts_df: DataFrame,
    output: ReportOutput,
    as_of: datetime,
    defaults: Mapping[str, str | None] | None = None,
    doc_format: DocumentFormat = HTML,
) -> DataFrame:
    """Write one document per valid alert from an external system, without transaction data.

    Args:
        defaults: Values for report columns missing from the alerts, such as ``subject_name``.

    Returns:
        One row per alert: its manifest entry, or its ``missing_fields`` if it was rejected.
    """
    output.rejected.replace(reports.get_rejected_alerts(alerts_df))
    records_df = reports.build_alert_records(alerts_df, as_of, defaults)
    output.manifest.replace(export_records(records_df, output, doc_format))
    rejected_df = reports.get_rejected_alerts(
        alerts_df, keep=["transaction_id", "alert_type"]
    )
    column_mapping = {"alert_id": "report_id", "alert_type": "activity_description"}
    return output.manifest.read().unionByName(
        rejected_df.withColumnsRenamed(column_mapping), allowMissingColumns=True
    )


def export_records(
    records_df: DataFrame, output: ReportOutput, doc_format: DocumentFormat = HTML
) -> DataFrame:
    """Return the records' manifest rows. Files are written lazily, as the rows are evaluated."""
    # File writes are expensive relative to row size, so size-based partitioning is too coarse.
    num_partitions = int(
        records_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = records_df.repartition(num_partitions, "report_id")
    docs_df = reports.render_documents(
        repartitioned_df, doc_format.template, doc_format.extension, doc_format.escape
    )
    has_escapes = (
        col("document").rlike(doc_format.unshowable)
        if doc_format.unshowable
        else lit(False)
    )
    docs_df = docs_df.withColumn("has_escapes", has_escapes)
    return write_documents(docs_df, output.folder, doc_format.encode, output.connect)


def document_status() -> Column:
    """Return a manifest row's ``status``: 'written', 'written_with_escapes' or 'failed'."""
    success_status = when(col("has_escapes"), "written_with_escapes").otherwise(
        "written"
    )
    return (
        when(col("error").isNull(), success_status).otherwise("failed").alias("status")
    )


def monitor_and_report(
    tables: BankTables,
    report_table: Table,
    as_of: datetime,
    rules: BankRules = BankRules(),
    template: str = reports.HTML_TEMPLATE,
) -> DataFrame:
    """Apply the rules, log the new alerts and store a rendered document for each.

    ``report_table`` tracks the last processed alert id as a watermark, initialised to the latest
    id in the log on the first run. Alerts logged by an interrupted run are therefore reported by
    the next run.

    Returns:
        The reports added by this run.
    """
    if _REPORT_WATERMARK_KEY not in report_table.marks:
        report_table.set_marks(
            {_REPORT_WATERMARK_KEY: get_last_alert_id(tables.alerts)}
        )
    live_df = tables.live.read()
    log_new_alerts(
        tables.alerts, generate_rule_alerts(live_df, rules), BANK_ALERT_KEY, as_of
    )

    unreported_df = tables.alerts.read().filter(
        col("alert_id") > report_table.marks[_REPORT_WATERMARK_KEY]
    )
    records_df = reports.build_report_records(
        unreported_df, live_df, tables.archive.read(), as_of
    )
    previous_version = report_table.version
    watermark = {_REPORT_WATERMARK_KEY: get_last_alert_id(tables.alerts)}
    report_table.append(reports.render_documents(records_df, template), watermark)
    return report_table.added_since(previous_version)
