"""Tests for report generation. All subjects and account numbers are fictitious."""

import re
from pathlib import Path

import pytest

from tallywatch.jobs.monitoring import BankTables
from tallywatch.jobs.reports import (
    PDF,
    STORED_REPORTS_SCHEMA,
    DocumentFormat,
    ReportOutput,
    document_status,
    generate_reports,
    monitor_and_report,
)
from tallywatch.plans import bank_sql, reports, reports_sql
from tallywatch.schemas import BANK_ALERTS, BANK_TRANSACTIONS
from tallywatch.sources.pdf import text_to_pdf
from tallywatch.sources.tables import Table
from tests.support import (
    RUN_TIME,
    assert_matches_sql,
    at,
    make_dataframe,
    payment,
    values,
)

ALERTS = [
    (1, 10, "<b>Odd</b>", None, "Test & Subject", "ZZ01"),
    (2, 20, "Archived"),
    (3, 99, ""),
    (4, None, None),
]


@pytest.fixture
def generate(spark, tmp_path):
    live_df = make_dataframe(spark, BANK_TRANSACTIONS, [payment(10, at(0.75), "-0.50")])
    archive_df = make_dataframe(
        spark, BANK_TRANSACTIONS, [payment(20, amount="1"), payment(20, amount="2")]
    )
    output = ReportOutput.open(spark, str(tmp_path / "new folder é"))

    def run(*format_args, alerts=ALERTS):
        generate_reports(
            make_dataframe(spark, BANK_ALERTS, alerts),
            live_df,
            archive_df,
            output,
            RUN_TIME,
            *format_args,
        )
        return output

    return run


def read_output_files(output):
    files = filter(Path.is_file, Path(output.folder).iterdir())
    return {file.name: file.read_bytes() for file in files}


def test_renders_one_file_per_valid_alert_idempotently(generate):
    generate()
    output = generate()
    files = read_output_files(output)
    assert sorted(files) == ["SAR_1.html", "SAR_2.html", "SAR_3.html"]
    assert values(output.manifest.read(), "file_name", "file_bytes", "error") == [
        (name, len(files[name]), None) for name in sorted(files)
    ]
    for text in (
        "&lt;b&gt;Odd&lt;/b&gt;",
        "Test &amp; Subject",
        "2024-01-20 12:00:00<",
        "$-0.50<",
    ):
        assert text in files["SAR_1.html"].decode()
    assert b"$2.00<" in files["SAR_2.html"]
    assert b"$<" in files["SAR_3.html"]
    assert values(output.rejected.read()) == [(4, "transaction_id, alert_type")]


def test_failed_document_is_recorded_without_blocking_others(generate):
    output = generate(alerts=ALERTS[3:])
    assert output.manifest.read().isEmpty()
    (Path(output.folder) / "SAR_2.html").mkdir()
    generate(DocumentFormat("{{ report_id }} of {{ date }}"))
    assert read_output_files(output) == {
        "SAR_1.html": b"1 of 2024-02-10 00:00:00",
        "SAR_3.html": b"3 of 2024-02-10 00:00:00",
    }
    failed_df = output.manifest.read().filter("error IS NOT NULL")
    assert values(failed_df, "report_id", "file_bytes") == [(2, None)]


def test_pdf_reports_render_plain_text(generate):
    files = read_output_files(generate(PDF))
    assert sorted(files) == ["SAR_1.pdf", "SAR_2.pdf", "SAR_3.pdf"]
    assert b"(Alert Type: <b>Odd</b>) Tj" in files["SAR_1.pdf"]


def test_pdf_status_flags_unsupported_characters(generate):
    output = generate(PDF, alerts=[(1, 10, "Prüfung – 5 €"), (2, 10, "Prüfung 要確認")])
    status_df = output.manifest.read().select("report_id", document_status())
    assert values(status_df) == [(1, "written"), (2, "written_with_escapes")]


def test_multipage_pdf_is_well_formed_and_complete():
    document = text_to_pdf("(é) \\ 七\n" + "word " * 2000 + "end")
    assert document.startswith(b"%PDF-") and document.endswith(b"%%EOF\n")
    xref_offset = int(document.split()[-2])
    offsets = re.findall(rb"(\d{10}) 00000 n", document[xref_offset:])
    assert document[xref_offset:].startswith(b"xref") and len(
        offsets
    ) == document.count(b"endobj")
    for object_number, offset in enumerate(offsets, start=1):
        assert document[int(offset) :].startswith(b"%d 0 obj" % object_number)
    streams = re.findall(rb"/Length (\d+) >>\nstream\n(.*?)\nendstream", document)
    assert [int(length) for length, _ in streams] == [
        len(content) for _, content in streams
    ]
    assert len(streams) == 3 and b"/Count 3" in document
    assert document.count(b"word") == 2000 and b"end) Tj" in document
    assert b"(\\(\xe9\\) \\\\ \\\\u4e03) Tj" in document


def test_reports_are_stored_exactly_once_when_job_fails_after_logging_alerts(
    spark, tmp_path
):
    tables = BankTables.open(spark, str(tmp_path))
    tables.live.append(
        make_dataframe(
            spark, BANK_TRANSACTIONS, [payment(1, amount="2000", country="Iran")]
        )
    )
    tables.alerts.append(make_dataframe(spark, BANK_ALERTS, [(40, 1, "Round Amount")]))
    reports_table = Table(spark, str(tmp_path / "reports"), STORED_REPORTS_SCHEMA)
    with pytest.raises(ValueError, match="unknown template"):
        monitor_and_report(tables, reports_table, RUN_TIME, template="{{ mistake }}")
    assert values(tables.alerts.read(), "alert_id") == [40, 41]
    assert values(monitor_and_report(tables, reports_table, RUN_TIME), "file_name") == [
        "SAR_41.html"
    ]
    assert monitor_and_report(tables, reports_table, RUN_TIME).isEmpty()
    [document] = values(reports_table.read(), "document")
    assert "High-Risk Country" in document and "$2000.00" in document


def test_report_queries_cover_every_valid_alert(spark, awkward_dir):
    sql = f"""
        SELECT alert_id AS report_id, 'SAR_' || alert_id || '.{{}}' AS file_name, true AS is_written
        FROM ({reports_sql.ALERT_OUTCOMES}) WHERE status = 'written'"""
    for query, extension in (
        (reports.sar_generate, "html"),
        (reports.sar_pdf_export, "pdf"),
    ):
        files_df = query(spark, awkward_dir)
        files_df = files_df.selectExpr(
            "report_id", "file_name", "file_bytes > 0 AS is_written"
        )
        assert_matches_sql(files_df, sql.format(extension), awkward_dir)


def test_each_new_alert_is_reported_with_its_matching_transaction(spark, awkward_dir):
    sql = f"""
        SELECT transaction_id, alert_type AS activity_description,
               transaction_date, account_id, amount
        FROM ({bank_sql.UNLOGGED_ALERTS}) JOIN bank_transactions USING (transaction_id)"""
    reports_df = reports.monitor_to_sar(spark, awkward_dir)
    row_count = assert_matches_sql(
        reports_df.drop("report_id", "file_name"), sql, awkward_dir
    )
    assert len(set(values(reports_df, "file_name"))) == row_count
