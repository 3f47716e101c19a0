"""End-to-end tests for the CLI."""

import pytest

from tallywatch.cli import main
from tallywatch.schemas import BANK_LOADS, BANK_TRANSACTIONS, CRYPTO_TRANSACTIONS
from tallywatch.settings import HIGH_RISK_ADDRESSES
from tallywatch.sources.csv_files import read_csv, write_csv
from tallywatch.sources.datasets import read_table
from tallywatch.sources.keyed_tables import open_table
from tallywatch.sources.tables import Table
from tallywatch.streaming.scoring import read_scoring_results
from tests.support import (
    at,
    append_parquet_file,
    require_sample_data,
    make_transfer,
    values,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table_name, *columns: values(
        Table(spark, str(tmp_path / table_name)).read(), *columns
    )


def test_crypto_jobs(tmp_path, run, stored):
    append_parquet_file(
        tmp_path / "old",
        CRYPTO_TRANSACTIONS,
        [make_transfer("t1", HIGH_RISK_ADDRESSES[0], "b")],
    )
    append_parquet_file(
        tmp_path / "inbox",
        CRYPTO_TRANSACTIONS,
        [make_transfer("t2", "b", "c", at(0), "20000")],
    )
    append_parquet_file(tmp_path / "list", "address string", [("c",)])
    run("load crypto --tables @crypto --input @old")
    run("crypto-cycle --tables @crypto")
    run("crypto-monitor --tables @crypto --input @inbox --watchlist @list --catch-up")
    assert stored("crypto/alerts", "alert_id", "risk_score") == [(1, 50), (2, 80)]


def test_batch_size_is_configurable(tmp_path, run, stored):
    for i in range(2):
        append_parquet_file(
            tmp_path / "inbox",
            CRYPTO_TRANSACTIONS,
            [make_transfer(f"t{i}", "a", "b", at(0))],
        )
    run(
        "crypto-monitor --tables @crypto --input @inbox --catch-up --batch-megabytes 0.001"
    )
    assert stored("crypto/findings", "batch_id", "is_rapid") == [(0, False), (1, False)]


def test_insert_loads_and_external_alert_reports(tmp_path, run, stored):
    append_parquet_file(
        tmp_path / "loads", BANK_LOADS, [(1, 1, 5), (2, 2, 5), (3, 3, None)]
    )
    run("insert-loads --tables @bank --input @loads")
    assert stored("bank/live", "transaction_id") == [5, 6]
    assert stored("bank/rejected_loads") == [(2, 5, "live")]

    (tmp_path / "alerts.csv").write_text(
        "Alert_ID,transaction_id,alert_type\n4,5,Odd\n6,,Odd\n"
    )
    run(
        "outside-reports --input @alerts.csv --format csv --output @sar --account-number ZZ01"
    )
    [document] = (tmp_path / "sar/documents").iterdir()
    assert document.name == "SAR_4.html" and "<dd>ZZ01</dd>" in document.read_text()


def test_fraud_jobs(spark, tmp_path, run, stored):
    data_dir = require_sample_data("sf0.001")
    column_mapping = {"time_sec": "Time", "amount": "Amount", "fraud_class": "Class"}
    cards_df = read_table(spark, data_dir, "card_transactions").drop("row_id")
    write_csv(cards_df.withColumnsRenamed(column_mapping), str(tmp_path / "cards"))
    settings = "[grid]\ntrees = [3]\ndepth = [2, 3]\n[split]\nfolds = 2\n"
    (tmp_path / "model.toml").write_text(settings)
    run(
        "preprocess --input @cards --output @scaled --scaling @scaling --features-from-header"
    )
    run("import-payments --input @scaled --output @payments --features-from-header")
    run(
        "train --input @payments --model @model --settings @model.toml --scaled-by @scaling"
    )
    run("evaluate --input @payments --model @model --output @quality --preprocessed")
    scoring_args = f"--input {data_dir}/score_requests.parquet --model @model"
    run(f"score {scoring_args} --output @batch")
    run(f"score-stream {scoring_args} --output @stream --catch-up")
    assert read_csv(spark, str(tmp_path / "quality/summary"), None).count() == 1
    streamed_df = read_scoring_results(spark, str(tmp_path / "stream")).filter(
        "status = 'ok'"
    )
    assert set(values(streamed_df.drop("payload", "status"))) == set(
        stored("batch/responses")
    )
    assert not streamed_df.isEmpty()


@pytest.mark.parametrize(
    ("command", "source", "result"),
    [
        ("track account-days --output @out", "bank_transactions", "out/totals"),
        ("track bursts --output @out", "bank_transactions", "out/bursts"),
        ("track compliance --output @out", "branch_feed", "out/totals"),
        ("track crypto-risk --output @out", "crypto_transactions", "out/alerts"),
        ("track score-quality --output @out", "score_outcomes", "out/totals"),
        (
            "track watchlist --output @out --watchlist @list",
            "crypto_transactions",
            "out/totals",
        ),
        ("crypto-ingest --tables @crypto", "crypto_feed", "crypto/live"),
        (
            "reports-stream --tables @bank --output @out --pdf",
            "bank_alerts",
            "out/manifest",
        ),
    ],
)
def test_streaming_commands_write_output(
    spark, tmp_path, run, awkward_dir, command, source, result
):
    append_parquet_file(tmp_path / "list", "address string", [("hub",)])
    run(f"{command} --input {awkward_dir}/{source}.parquet --catch-up")
    assert not open_table(spark, str(tmp_path / result)).read().isEmpty()


def test_predefined_query_saves_result(spark, tmp_path, run, awkward_dir):
    run(f"query bank_large_amount --data {awkward_dir} --save @result")
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert set(values(saved_df, "alert_type")) == {"Large Amount"}


def test_rejects_unknown_settings_section(tmp_path, run, capsys):
    (tmp_path / "rules.toml").write_text("[bnak]\n")
    with pytest.raises(SystemExit):
        run("bank-cycle --tables @bank --settings @rules.toml")
    assert "bnak" in capsys.readouterr().err
