"""Tests for streaming jobs, including out-of-order micro-batches and mid-batch failure recovery."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallywatch.jobs.monitoring import BankTables, CryptoTables, run_crypto_cycle
from tallywatch.jobs.reports import DocumentFormat, ReportOutput
from tallywatch.jobs.retention import union_live_and_archive
from tallywatch.plans import (
    bank_sql,
    crypto,
    crypto_sql,
    feeds_sql,
    reports_sql,
    scores_sql,
)
from tallywatch.plans.inputs import (
    CATCH_UP_SCHEDULE,
    create_bank_tables,
    create_crypto_tables,
)
from tallywatch.schemas import (
    BANK_ALERTS,
    BANK_ARRIVALS,
    BANK_TRANSACTIONS,
    CRYPTO_FEED,
    CRYPTO_TRANSACTIONS,
)
from tallywatch.settings import Schedule
from tallywatch.sources.datasets import TABLE_SCHEMAS, read_table, get_table_path
from tallywatch.sources.tables import Table
from tallywatch.streaming import totals
from tallywatch.streaming.bursts import read_bursts, start_bursts
from tallywatch.streaming.ingest import read_ingested, start_ingest
from tallywatch.streaming.monitors import (
    replay_bank_monitor,
    run_bank_monitor,
    run_crypto_monitor,
    get_active_alerts,
)
from tallywatch.streaming.reports import read_alert_outcomes, start_reports
from tallywatch.streaming.rescoring import RescoringTables, start_rescoring
from tallywatch.streaming.runner import (
    read_file_stream,
    catch_up,
    start_foreach_batch,
    await_queries,
)
from tests.support import (
    RUN_TIME,
    assert_matches_sql,
    at,
    append_parquet_file,
    make_dataframe,
    payment,
    make_transfer,
    values,
)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def watchlist(spark, awkward_dir):
    return read_table(spark, awkward_dir, "address_watchlist")


@pytest.fixture
def feed_roughly(spark, awkward_dir, tmp_path, interrupt):
    """Stream a table in three shuffled batches; the second fails once before writing each listed table."""

    def stream_with_failures(table_name, run_stream, failing_tables):
        table = pq.read_table(get_table_path(awkward_dir, table_name))
        shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
        input_dir = tmp_path / "inbox"
        schema = TABLE_SCHEMAS[table_name]

        def resume_stream():
            run_stream(
                read_file_stream(spark, str(input_dir), schema, maxFilesPerTrigger="1")
            )

        append_parquet_file(input_dir, schema, table.take(shuffled_indices[0::3]))
        resume_stream()
        append_parquet_file(input_dir, schema, table.take(shuffled_indices[1::3]))
        append_parquet_file(input_dir, schema, table.take(shuffled_indices[2::3]))
        for failing_table in failing_tables:
            interrupt(failing_table)
            with pytest.raises(
                StreamingQueryException, match=f"stopped before writing {failing_table}"
            ):
                resume_stream()
        resume_stream()

    return stream_with_failures


def test_bank_monitor(spark, awkward_dir, root, feed_roughly):
    def run_stream(stream_df, retention_days=100_000):
        run_bank_monitor(
            stream_df,
            BankTables.open(spark, root),
            f"{root}/checkpoint",
            schedule=CATCH_UP_SCHEDULE,
            retention_days=retention_days,
            clock=lambda: RUN_TIME,
        )

    feed_roughly("bank_transactions", run_stream, ["live"])
    run_stream(
        read_file_stream(spark, f"{root}/../inbox", BANK_TRANSACTIONS),
        retention_days=30,
    )

    tables = BankTables.open(spark, root)
    active_alerts_df = get_active_alerts(tables).select("transaction_id", "alert_type")
    assert_matches_sql(active_alerts_df, bank_sql.RULE_ALERTS, awkward_dir)
    alert_ids = values(tables.alerts.read(), "alert_id")
    assert alert_ids == list(range(1, len(alert_ids) + 1))
    all_issues_sql = bank_sql.VALIDATION_ISSUES.replace("NOT processed", "true")
    assert_matches_sql(tables.issues.read(), all_issues_sql, awkward_dir)
    assert_matches_sql(
        union_live_and_archive(tables.live, tables.archive),
        """SELECT IF(transaction_date < '2024-01-11', 'archive', 'live') AS stored_in,
                  * REPLACE (true AS processed) FROM bank_transactions""",
        awkward_dir,
    )


def test_bank_alerts_are_never_retracted_and_payee_is_new_after_expiry(
    spark, tmp_path, root
):
    def process_transaction(row):
        append_parquet_file(tmp_path / "inbox", BANK_TRANSACTIONS, [row])
        tables = BankTables.open(spark, root)
        stream_df = read_file_stream(spark, str(tmp_path / "inbox"), BANK_TRANSACTIONS)
        now = row["transaction_date"]
        checkpoint = f"{root}/checkpoint"
        run_bank_monitor(
            stream_df, tables, checkpoint, schedule=CATCH_UP_SCHEDULE, clock=lambda: now
        )
        return values(tables.alerts.read(), "transaction_id", "alert_type")

    assert process_transaction(payment(1, at(days=0), payee_id=7)) == [(1, "New Payee")]
    assert process_transaction(payment(2, at(days=31), payee_id=7)) == [
        (1, "New Payee")
    ]
    assert process_transaction(payment(3, at(days=32), account_id=2)) == [
        (1, "New Payee"),
        (2, "New Payee"),
    ]


def test_replay_expires_rows_between_cycles_and_resumes_after_failure(
    spark, root, interrupt
):
    rows = [payment(1, at(days=0), payee_id=7), payment(2, at(days=5), payee_id=7)]
    transactions_df = make_dataframe(
        spark, BANK_TRANSACTIONS, [*rows, payment(3, None, "1000")]
    )
    arrivals_df = make_dataframe(
        spark, BANK_ARRIVALS, [(1, at(days=0)), (2, at(days=5)), (3, at(days=31))]
    )
    cycle_times = [at(days=days) for days in (6, 31, 32)]

    def run_replay():
        tables = BankTables.open(spark, root)
        replay_bank_monitor(
            transactions_df, arrivals_df, cycle_times, tables, f"{root}/checkpoint"
        )
        return tables

    interrupt("archive")
    with pytest.raises(OSError, match="archive"):
        run_replay()
    tables = run_replay()
    alerts = values(tables.alerts.read(), "transaction_id", "alert_type", "alert_date")
    assert alerts == [
        (2, "New Payee", cycle_times[2]),
        (3, "Round Amount", cycle_times[2]),
    ]
    assert values(tables.archive.read(), "transaction_id") == [1]


def test_idle_monitor_expires_rows_at_exact_retention_cutoff(spark, tmp_path, root):
    tables, now = BankTables.open(spark, root), at(0)
    expired_payment = payment(1, now - timedelta(days=30, hours=1), payee_id=7)
    tables.live.append(make_dataframe(spark, BANK_TRANSACTIONS, [expired_payment]))
    (tmp_path / "inbox").mkdir()
    stream_df = read_file_stream(spark, str(tmp_path / "inbox"), BANK_TRANSACTIONS)
    timing_kwargs = {"schedule": Schedule(1), "clock": lambda: now}
    with ThreadPoolExecutor() as pool:
        monitor = pool.submit(
            run_bank_monitor, stream_df, tables, f"{root}/checkpoint", **timing_kwargs
        )
        deadline = time.monotonic() + 60
        while tables.live.parts and not monitor.done() and time.monotonic() < deadline:
            time.sleep(0.1)
        purged_while_running = not tables.live.parts and not monitor.done()
        append_parquet_file(
            tmp_path / "inbox", BANK_TRANSACTIONS, [payment(2, now, payee_id=7)]
        )
        for query in spark.streams.active:
            catch_up(query)
            query.stop()
        monitor.result()
    assert purged_while_running
    assert values(tables.archive.read(), "transaction_id") == [1]
    assert values(tables.alerts.read(), "transaction_id", "alert_type") == [
        (2, "New Payee")
    ]


def test_crypto_monitor_scores_each_batch_independently(
    spark, tmp_path, root, interrupt
):
    transfer_chain = [
        make_transfer(f"t{n}", f"a{n}", f"a{n + 1}", at(0)) for n in range(7)
    ]
    late_transfer = make_transfer("late", "a0", None, at(days=-40), "20000")
    append_parquet_file(tmp_path / "inbox", CRYPTO_TRANSACTIONS, transfer_chain[:5])
    append_parquet_file(
        tmp_path / "inbox", CRYPTO_TRANSACTIONS, [*transfer_chain[5:], late_transfer]
    )

    def run_stream():
        tables = CryptoTables.open(spark, root)
        run_crypto_monitor(
            read_file_stream(
                spark,
                str(tmp_path / "inbox"),
                CRYPTO_TRANSACTIONS,
                maxFilesPerTrigger="1",
            ),
            tables,
            make_dataframe(spark, "address string", [("a7",)]),
            f"{root}/checkpoint",
            schedule=CATCH_UP_SCHEDULE,
            clock=lambda: RUN_TIME,
        )
        return tables

    interrupt("live")
    with pytest.raises(StreamingQueryException, match="stopped before"):
        run_stream()
    tables = run_stream()
    scores = values(tables.alerts.read(), "transaction_id", "risk_score")
    assert scores == [("late", 30), *((f"t{n}", 20) for n in range(5)), ("t6", 50)]
    assert values(tables.alerts.read(), "alert_id") == list(range(1, 8))
    assert values(tables.findings.read(), "batch_id") == [0] * 5 + [1] * 3
    assert values(tables.issues.read(), "transaction_id", "issue") == [
        ("late", "missing_data")
    ]
    assert values(tables.archive.read(), "transaction_id") == ["late"]
    assert values(tables.live.read(), "processed") == [True] * 7


def test_cycle_between_stream_failure_and_restart_loses_no_alerts(
    spark, tmp_path, root, interrupt
):
    tables = CryptoTables.open(spark, root)
    watchlist = make_dataframe(spark, "address string", [("a",)])
    tables.live.append(
        make_dataframe(spark, CRYPTO_TRANSACTIONS, [make_transfer("loaded", "a", None)])
    )
    append_parquet_file(
        tmp_path / "inbox", CRYPTO_TRANSACTIONS, [make_transfer("streamed", "a", None)]
    )
    stream_df = read_file_stream(spark, str(tmp_path / "inbox"), CRYPTO_TRANSACTIONS)
    interrupt("alerts")
    with pytest.raises(StreamingQueryException, match="stopped before"):
        run_crypto_monitor(
            stream_df,
            tables,
            watchlist,
            f"{root}/checkpoint",
            schedule=CATCH_UP_SCHEDULE,
        )
    run_crypto_cycle(tables, watchlist, RUN_TIME)
    run_crypto_monitor(
        stream_df, tables, watchlist, f"{root}/checkpoint", schedule=CATCH_UP_SCHEDULE
    )
    assert values(tables.alerts.read(), "transaction_id") == ["loaded", "streamed"]


def test_single_file_is_screened_as_one_batch(spark, awkward_dir):
    expected_sql = f"""
        SELECT * REPLACE (IF(alert_type IS NULL, NULL, risk_score) AS risk_score)
        FROM ({crypto_sql.RISK_SCORES})"""
    screened_df = crypto.crypto_monitor_stream(spark, awkward_dir)
    assert_matches_sql(
        screened_df.filter("batch_id = 0").drop("batch_id"), expected_sql, awkward_dir
    )


def test_rescoring(spark, awkward_dir, root, watchlist, feed_roughly):
    def run_stream(stream_df):
        tables = RescoringTables.open(spark, root)
        checkpoint = f"{root}/checkpoint"
        await_queries(
            start_rescoring(
                stream_df, tables, watchlist, checkpoint, schedule=CATCH_UP_SCHEDULE
            )
        )

    feed_roughly("crypto_transactions", run_stream, ["groups", "labels", "history"])
    tables = RescoringTables.open(spark, root)
    assert_matches_sql(tables.alerts.read(), crypto_sql.CURRENT_ALERTS, awkward_dir)
    labels_sql = f"SELECT address, component_id FROM ({crypto_sql.ADDRESS_COMPONENTS})"
    assert_matches_sql(tables.labels.read(), labels_sql, awkward_dir)


def test_bursts(spark, awkward_dir, root, feed_roughly):
    def run_stream(stream_df):
        await_queries(start_bursts(stream_df, root, schedule=CATCH_UP_SCHEDULE))

    feed_roughly("bank_transactions", run_stream, ["bursts"])
    assert_matches_sql(read_bursts(spark, root), bank_sql.BURSTS, awkward_dir)


def test_ingest(spark, awkward_dir, root, feed_roughly):
    live_table = create_crypto_tables(spark, awkward_dir).live

    def run_stream(stream_df):
        await_queries(start_ingest(stream_df, live_table, root, CATCH_UP_SCHEDULE))

    feed_roughly("crypto_feed", run_stream, ["loaded", "live"])
    assert_matches_sql(
        read_ingested(live_table, root), feeds_sql.INGESTED_TRANSFERS, awkward_dir
    )
    assert_matches_sql(
        live_table.read(),
        f"""FROM crypto_transactions
            UNION ALL SELECT * EXCLUDE (line_id) FROM ({feeds_sql.INGESTED_TRANSFERS})""",
        awkward_dir,
    )
    assert_matches_sql(
        Table(spark, f"{root}/quarantine").read().select("line_id", "reason"),
        f"""SELECT line_id, IF(status = 'ok', 'duplicate_key', status) AS reason
            FROM ({feeds_sql.PARSED_CRYPTO_LINES})
            ANTI JOIN ({feeds_sql.INGESTED_TRANSFERS}) USING (line_id) WHERE status <> 'header'""",
        awkward_dir,
    )


def test_ingest_stream_keeps_running_across_monitoring_cycles(spark, tmp_path, root):
    input_dir = tmp_path / "inbox"
    watchlist = make_dataframe(spark, "address string", [("a",)])
    input_dir.mkdir()
    stream_df = read_file_stream(spark, str(input_dir), CRYPTO_FEED)
    ingest_query = start_ingest(
        stream_df, CryptoTables.open(spark, root).live, root, Schedule(1)
    )
    try:
        for line_id in (1, 2):
            append_parquet_file(
                input_dir, CRYPTO_FEED, [(line_id, "f.csv", f"t{line_id},a,b,1,,,x")]
            )
            catch_up(ingest_query)
            run_crypto_cycle(CryptoTables.open(spark, root), watchlist, RUN_TIME)
    finally:
        ingest_query.stop()
    tables = CryptoTables.open(spark, root)
    assert values(tables.findings.read(), "transaction_id") == ["t1", "t2"]
    assert values(tables.alerts.read(), "alert_id", "transaction_id") == [
        (1, "t1"),
        (2, "t2"),
    ]
    assert values(tables.live.read(), "processed") == [True, True]


def test_failed_document_is_written_after_restart(spark, tmp_path, root):
    def fail_on_second_report(text):
        if text == "report 2":
            raise OSError("the share is away")
        return text.encode()

    def run_stream(encode):
        alerts_df = read_file_stream(spark, str(tmp_path / "inbox"), BANK_ALERTS)
        doc_format = DocumentFormat("report {{ report_id }}", encode=encode)
        await_queries(
            start_reports(
                alerts_df,
                tables,
                output,
                f"{root}/checkpoint",
                doc_format,
                CATCH_UP_SCHEDULE,
            )
        )

    tables = BankTables.open(spark, root)
    output = ReportOutput.open(spark, root)
    append_parquet_file(
        tmp_path / "inbox", BANK_ALERTS, [(1, 10, "Odd"), (2, 10, "Odd")]
    )
    with pytest.raises(StreamingQueryException, match="SAR_2.html.*the share is away"):
        run_stream(fail_on_second_report)
    run_stream(str.encode)
    assert values(read_alert_outcomes(output), "alert_id", "status") == [
        (1, "written"),
        (2, "written"),
    ]
    file_contents = {
        file.name: file.read_text() for file in Path(output.folder).iterdir()
    }
    assert file_contents == {"SAR_1.html": "report 1", "SAR_2.html": "report 2"}


def test_reports(spark, awkward_dir, root, feed_roughly):
    tables = create_bank_tables(spark, awkward_dir)
    output = ReportOutput.open(spark, root)

    def run_stream(stream_df):
        await_queries(
            start_reports(
                stream_df,
                tables,
                output,
                f"{root}/checkpoint",
                schedule=CATCH_UP_SCHEDULE,
            )
        )

    feed_roughly("bank_alerts", run_stream, ["manifest"])
    assert_matches_sql(
        read_alert_outcomes(output), reports_sql.ALERT_OUTCOMES, awkward_dir
    )
    assert_matches_sql(output.rejected.read(), reports_sql.REJECTED_ALERTS, awkward_dir)
    file_names = sorted(file.name for file in Path(output.folder).iterdir())
    assert file_names == values(output.manifest.read(), "file_name")


def test_account_days(spark, awkward_dir, root, feed_roughly):
    def run_stream(stream_df):
        await_queries(
            totals.start_account_days(stream_df, root, schedule=CATCH_UP_SCHEDULE)
        )

    feed_roughly("bank_transactions", run_stream, ["totals"])
    assert_matches_sql(
        totals.read_totals(spark, root), bank_sql.BUSY_ACCOUNT_DAYS, awkward_dir
    )


def test_watchlist_totals(spark, awkward_dir, root, watchlist, feed_roughly):
    def run_stream(stream_df):
        await_queries(
            totals.start_watchlist_totals(stream_df, watchlist, root, CATCH_UP_SCHEDULE)
        )

    feed_roughly("crypto_transactions", run_stream, ["totals"])
    totals_df = totals.read_totals(spark, root)
    assert_matches_sql(totals_df, crypto_sql.WATCHLIST_DAILY_TOTALS, awkward_dir)


def test_score_quality(spark, awkward_dir, root, feed_roughly):
    def run_stream(stream_df):
        await_queries(totals.start_score_quality(stream_df, root, CATCH_UP_SCHEDULE))

    feed_roughly("score_outcomes", run_stream, ["totals"])
    assert_matches_sql(
        totals.read_totals(spark, root), scores_sql.DAILY_QUALITY, awkward_dir
    )


def test_compliance_summary(spark, awkward_dir, root, feed_roughly):
    def run_stream(stream_df):
        await_queries(
            *totals.start_compliance_summary(
                stream_df, root, schedule=CATCH_UP_SCHEDULE
            )
        )

    feed_roughly("branch_feed", run_stream, ["totals"])
    assert_matches_sql(
        totals.read_totals(spark, root), feeds_sql.DAILY_SUMMARY, awkward_dir
    )
    unparseable_dates_sql = f"""
        SELECT line_id FROM ({feeds_sql.CONFORMED_FEED}) WHERE date_status = 'unreadable'"""
    quarantined_df = spark.read.parquet(f"{root}/quarantine").select("line_id")
    assert_matches_sql(quarantined_df, unparseable_dates_sql, awkward_dir)


def test_batches_from_new_checkpoint_are_not_skipped_as_replays(spark, tmp_path, root):
    table = Table(spark, root, "number int")
    for number in (1, 2):
        csv_path = tmp_path / f"numbers [{number}].csv"
        csv_path.write_text(f"number\n{number}\n")
        query = start_foreach_batch(
            read_file_stream(spark, str(csv_path), "number int", "csv"),
            lambda batch: table.append(batch.rows, batch.marks),
            str(tmp_path / f"checkpoint{number}"),
            CATCH_UP_SCHEDULE,
        )
        await_queries(query)
    assert values(table.read(), "number") == [1, 2]
