"""Check that micro-batches do not scan or shuffle unrelated historical data."""

import pytest

from tallywatch.jobs.monitoring import BankTables, CryptoTables
from tallywatch.jobs.reports import ReportOutput
from tallywatch.plans.inputs import CATCH_UP_SCHEDULE
from tallywatch.schemas import (
    BANK_ALERTS,
    BANK_TRANSACTIONS,
    CRYPTO_FEED,
    CRYPTO_TRANSACTIONS,
)
from tallywatch.streaming.bursts import start_bursts
from tallywatch.streaming.ingest import start_ingest
from tallywatch.streaming.monitors import run_bank_monitor, run_crypto_monitor
from tallywatch.streaming.reports import start_reports
from tallywatch.streaming.rescoring import RescoringTables, start_rescoring
from tallywatch.streaming.runner import read_file_stream, await_queries
from tests.measuring import measured
from tests.support import (
    RUN_TIME,
    at,
    append_parquet_file,
    make_dataframe,
    payment,
    make_transfer,
)

MONITOR_OPTIONS = {"schedule": CATCH_UP_SCHEDULE, "clock": lambda: RUN_TIME}


def bank_row(number, day):
    return payment(number, at(number % 500 * 70, day), "1000", payee_id=number)


def crypto_row(number, day):
    return make_transfer(
        f"t{number}", f"a{number}x", f"a{number}y", at(number % 500, day), "20000"
    )


def crypto_line(number, day):
    return number, "f.csv", f"t{number},a,b,1,,{at(0, day)},x"


def bank_monitor(spark, root, rows):
    run_bank_monitor(
        rows, BankTables.open(spark, root), f"{root}/checkpoint", **MONITOR_OPTIONS
    )


def crypto_monitor(spark, root, rows):
    tables = CryptoTables.open(spark, root)
    watchlist_df = make_dataframe(spark, "address string", [])
    run_crypto_monitor(
        rows, tables, watchlist_df, f"{root}/checkpoint", **MONITOR_OPTIONS
    )


def rescoring(spark, root, rows):
    tables = RescoringTables.open(spark, root)
    watchlist_df = make_dataframe(spark, "address string", [])
    await_queries(
        start_rescoring(
            rows, tables, watchlist_df, f"{root}/checkpoint", schedule=CATCH_UP_SCHEDULE
        )
    )


def ingest(spark, root, rows):
    await_queries(
        start_ingest(rows, CryptoTables.open(spark, root).live, root, CATCH_UP_SCHEDULE)
    )


def bursts(spark, root, rows):
    await_queries(start_bursts(rows, root, schedule=CATCH_UP_SCHEDULE))


@pytest.mark.parametrize(
    ("stream", "schema", "row"),
    [
        (bank_monitor, BANK_TRANSACTIONS, bank_row),
        (bursts, BANK_TRANSACTIONS, bank_row),
        (crypto_monitor, CRYPTO_TRANSACTIONS, crypto_row),
        (rescoring, CRYPTO_TRANSACTIONS, crypto_row),
        (ingest, CRYPTO_FEED, crypto_line),
    ],
    ids=["bank_monitor", "bursts", "crypto_monitor", "rescoring", "ingest"],
)
def test_micro_batch_reads_and_shuffles_under_ten_percent_of_history(
    spark, tmp_path, configure, stream, schema, row
):
    def process_batch(rows):
        append_parquet_file(tmp_path / "inbox", schema, rows)
        stream(
            spark,
            str(tmp_path / "job"),
            read_file_stream(spark, str(tmp_path / "inbox"), schema),
        )

    process_batch([row(10_000 + number, number // 500 - 10) for number in range(5_000)])
    process_batch([row(20_000, 2)])
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with measured(spark, tmp_path) as metrics:
        process_batch([row(20_001, 2), row(20_002, 2)])
    assert 0 < metrics.rows_read < 500 and metrics.rows_shuffled < 500


def test_report_stream_skips_files_that_cannot_contain_alerted_transactions(
    spark, tmp_path
):
    tables = BankTables.open(spark, str(tmp_path))
    output = ReportOutput.open(spark, str(tmp_path))
    tables.archive.append(
        make_dataframe(spark, BANK_TRANSACTIONS, map(payment, range(0, 20_000, 4)))
    )
    tables.live.append(
        make_dataframe(spark, BANK_TRANSACTIONS, map(payment, range(5_000)))
    )
    tables.live.append(make_dataframe(spark, BANK_TRANSACTIONS, [payment(9_001)]))
    append_parquet_file(tmp_path / "inbox", BANK_ALERTS, [(1, 9_001, "Odd")])
    alerts_df = read_file_stream(spark, str(tmp_path / "inbox"), BANK_ALERTS)
    with measured(spark, tmp_path) as metrics:
        await_queries(
            start_reports(
                alerts_df,
                tables,
                output,
                f"{tmp_path}/checkpoint",
                schedule=CATCH_UP_SCHEDULE,
            )
        )
    assert output.manifest.read().first().account_id == 1
    assert 0 < metrics.rows_read < 500 and metrics.rows_shuffled < 500
