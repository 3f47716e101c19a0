"""Queries that prepare and write Suspicious Activity Reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywatch.jobs.reports import (
    PDF,
    STORED_REPORTS_SCHEMA,
    ReportOutput,
    document_status,
    generate_reports,
    monitor_and_report,
    generate_external_reports,
)
from tallywatch.operators import reports
from tallywatch.plans.inputs import (
    CATCH_UP_SCHEDULE,
    RUN_TIME,
    create_bank_tables,
    stream_table,
)
from tallywatch.sources.datasets import read_table
from tallywatch.sources.scratch import new_workspace
from tallywatch.sources.tables import Table
from tallywatch.streaming.reports import read_alert_outcomes, start_reports
from tallywatch.streaming.runner import await_queries

# Placeholder values for alerts that lack the subject and account columns.
PLACEHOLDERS = {"subject_name": "John Doe", "account_number": "1234567890"}


def sar_rejected_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that fail report validation, with their missing fields."""
    return reports.get_rejected_alerts(read_table(spark, data_dir, "bank_alerts"))


def sar_enrich_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its transaction from the live table or the archive."""
    return reports.enrich_alerts(*_read_inputs(spark, data_dir)).select(
        "alert_id",
        "transaction_id",
        "alert_type",
        "found_in",
        *reports.TRANSACTION_FIELDS,
    )


def sar_render_html(
    spark: SparkSession, data_dir: str, template: str = reports.BODY_TEMPLATE
) -> DataFrame:
    """Render the HTML report body for each valid alert."""
    records = reports.build_report_records(*_read_inputs(spark, data_dir), RUN_TIME)
    return reports.render_documents(records, template).select(
        "report_id", col("document").alias("body")
    )


def sar_account_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one case record per account that has alerts."""
    return reports.build_account_cases(*_read_inputs(spark, data_dir))


def sar_activity_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise account activity in the 30 days before each alerted transaction."""
    return reports.compute_activity_context(*_read_inputs(spark, data_dir))


def crypto_sar_records(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Build one report record per crypto transfer with a High Risk alert."""
    alerts = read_table(spark, data_dir, "crypto_alerts")
    transfers = read_table(spark, data_dir, "crypto_transactions")
    return reports.build_crypto_report_records(alerts, transfers, as_of)


def sar_generate(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Write an HTML report per valid alert and return the records with their file metadata."""
    output = ReportOutput.open(spark, new_workspace(spark, "reports"))
    return generate_reports(*_read_inputs(spark, data_dir), output, as_of).drop(
        "has_escapes", "error"
    )


def sar_pdf_export(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Write a PDF report per valid alert and return each file's status, and its size or error."""
    output = ReportOutput.open(spark, new_workspace(spark, "reports"))
    manifest = generate_reports(*_read_inputs(spark, data_dir), output, as_of, PDF)
    return manifest.select(
        "report_id", "file_name", document_status(), "file_bytes", "error"
    )


def sar_outside_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Write reports using only the four basic alert columns that an external system supplies."""
    basic_columns = "alert_id", "transaction_id", "alert_type", "alert_date"
    alerts = read_table(spark, data_dir, "bank_alerts").select(*basic_columns)
    output = ReportOutput.open(spark, new_workspace(spark, "reports"))
    return generate_external_reports(alerts, output, as_of, PLACEHOLDERS).select(
        "report_id",
        "transaction_id",
        "activity_description",
        "missing_fields",
        "report_date",
        *PLACEHOLDERS,
        "comments",
        "file_name",
    )


def monitor_to_sar(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Apply the bank rules, log the new alerts and return the reports stored for them."""
    reports_table = Table(spark, new_workspace(spark, "reports"), STORED_REPORTS_SCHEMA)
    return monitor_and_report(
        create_bank_tables(spark, data_dir), reports_table, as_of
    ).select(
        "report_id",
        "transaction_id",
        "activity_description",
        *reports.TRANSACTION_FIELDS,
        "file_name",
    )


def sar_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Stream the alert log into report documents and return each alert's outcome."""
    root = new_workspace(spark, "reports")
    output = ReportOutput.open(spark, root)
    query = start_reports(
        stream_table(spark, data_dir, "bank_alerts"),
        create_bank_tables(spark, data_dir),
        output,
        f"{root}/checkpoint",
        schedule=CATCH_UP_SCHEDULE,
        clock=lambda: as_of,
    )
    await_queries(query)
    return read_alert_outcomes(output)


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("bank_alerts", "bank_transactions", "bank_archive")
    return [read_table(spark, data_dir, name) for name in table_names]
