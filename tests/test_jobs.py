"""Test batch job output, idempotency and recovery from interrupted runs."""

from datetime import datetime, timedelta

import pytest

from tallywatch import schemas
from tallywatch.jobs import maintenance
from tallywatch.jobs.monitoring import (
    BankTables,
    CryptoTables,
    get_last_alert_id,
    run_bank_cycle,
    run_crypto_cycle,
)
from tallywatch.jobs.retention import apply_retention
from tallywatch.operators.loads import find_key_violations
from tallywatch.plans import bank, bank_sql, crypto, crypto_sql
from tallywatch.schemas import BANK_ALERTS, BANK_TRANSACTIONS, CRYPTO_TRANSACTIONS
from tallywatch.sources.datasets import read_table
from tallywatch.sources.keyed_tables import KeyedTable
from tallywatch.sources.tables import Table
from tests.support import (
    RUN_TIME,
    assert_matches_sql,
    at,
    make_dataframe,
    payment,
    make_transfer,
    values,
)

CUTOFF = datetime(2024, 1, 11)


def create_bank_tables(spark, root, rows=None) -> BankTables:
    tables = BankTables.open(spark, str(root))
    if rows:
        tables.live.append(make_dataframe(spark, BANK_TRANSACTIONS, rows))
    return tables


@pytest.mark.parametrize(
    ("cycle", "sql", "log"),
    [
        (bank.bank_monitor_cycle, bank_sql.UNLOGGED_ALERTS, "bank_alerts"),
        (crypto.crypto_monitor_cycle, crypto_sql.UNLOGGED_ALERTS, "crypto_alerts"),
    ],
    ids=["bank", "crypto"],
)
def test_cycle_logs_new_alerts_with_sequential_ids(spark, awkward_dir, cycle, sql, log):
    new_alerts_df = cycle(spark, awkward_dir)
    count = assert_matches_sql(
        new_alerts_df.drop("alert_id", "alert_date"), sql, awkward_dir
    )
    first_id = values(read_table(spark, awkward_dir, log), "alert_id")[-1] + 1
    assert values(new_alerts_df, "alert_id", "alert_date") == [
        (first_id + n, RUN_TIME) for n in range(count)
    ]


def test_bank_cycle_recovers_from_failure_before_each_write(spark, tmp_path, interrupt):
    rows = [payment(1, at(0), "5000", processed=True), payment(2, at(1), "-5")]
    create_bank_tables(spark, tmp_path, rows + [payment(3, at(500), processed=None)])
    for table_name in ("issues", "alerts", "live"):
        interrupt(table_name)
        with pytest.raises(OSError, match=table_name):
            run_bank_cycle(create_bank_tables(spark, tmp_path), RUN_TIME)
    tables = create_bank_tables(spark, tmp_path)
    assert run_bank_cycle(tables, RUN_TIME).isEmpty()
    alerts_df = tables.alerts.read()
    assert values(alerts_df, "transaction_id", "alert_type") == [
        (1, "Round Amount"),
        (2, "Rapid Succession"),
    ]
    assert values(alerts_df, "alert_id") == [1, 2]
    assert values(tables.issues.read()) == [(2, "invalid_amount", -5)]
    assert values(tables.live.read(), "processed") == [None, True, True]


def test_bank_cycle_is_noop_without_pending_rows(spark, tmp_path):
    tables = create_bank_tables(
        spark, tmp_path, [payment(1, amount="5000", processed=None)]
    )
    assert run_bank_cycle(tables, RUN_TIME).isEmpty()
    assert tables.alerts.version == 1


def test_crypto_cycle_screens_only_pending_rows_and_is_idempotent(
    spark, tmp_path, interrupt
):
    rows = [
        make_transfer(f"t{n}", f"a{n}", f"a{n + 1}", at(0), processed=n == 0)
        for n in range(5)
    ]
    rows += [
        make_transfer("odd", "a0", None, at(1), "0"),
        make_transfer("unset", "x", "y", processed=None),
    ]
    watchlist_df = make_dataframe(spark, "address string", [("a5",), ("x",)])
    CryptoTables.open(spark, str(tmp_path)).live.append(
        make_dataframe(spark, CRYPTO_TRANSACTIONS, rows)
    )
    for table_name in ("alerts", "live"):
        interrupt(table_name)
        with pytest.raises(OSError, match=table_name):
            run_crypto_cycle(
                CryptoTables.open(spark, str(tmp_path)), watchlist_df, RUN_TIME
            )
    tables = CryptoTables.open(spark, str(tmp_path))
    for _ in range(2):
        assert run_crypto_cycle(tables, watchlist_df, RUN_TIME).isEmpty()
    assert values(tables.alerts.read()) == [(1, "t4", "Moderate Risk", RUN_TIME, 50)]
    assert values(tables.issues.read(), "issue") == ["invalid_value", "missing_data"]
    assert tables.findings.read().count() == 5
    assert values(tables.live.read(), "processed") == [None] + [True] * 6


def test_cycle_marks_only_screened_rows_processed_with_interleaved_upserts(
    spark, tmp_path, interrupt
):
    def upsert_transfers(*rows):
        live_table = CryptoTables.open(spark, str(tmp_path)).live
        maintenance.put_transactions(
            live_table, make_dataframe(spark, CRYPTO_TRANSACTIONS, rows)
        )

    tables = CryptoTables.open(spark, str(tmp_path))
    watchlist_df = make_dataframe(spark, "address string", "a")
    upsert_transfers(
        make_transfer("seen", "a", None), make_transfer("corrected", "b", None)
    )
    interrupt("live")
    with pytest.raises(OSError, match="live"):
        run_crypto_cycle(tables, watchlist_df, RUN_TIME)
    upsert_transfers(
        make_transfer("corrected", "a", None), make_transfer("added", "a", None)
    )
    run_crypto_cycle(tables, watchlist_df, RUN_TIME)
    screened_ids = values(tables.findings.read(), "transaction_id")
    assert screened_ids == ["added", "corrected", "corrected", "seen"]
    assert values(tables.alerts.read(), "transaction_id") == [
        "added",
        "corrected",
        "seen",
    ]
    assert values(tables.live.read(), "processed") == [True] * 3


def test_insert_loads_is_atomic_per_load_and_idempotent(spark, tmp_path, interrupt):
    ids_by_load = {
        2: [1, 20],
        4: [21, None, 20],
        5: [22, 22, None],
        7: [21, 23],
        9: [None, 23, 22],
    }
    pairs = [
        (load_id, transaction_id)
        for load_id, ids in ids_by_load.items()
        for transaction_id in ids
    ]
    loads_df = make_dataframe(
        spark, schemas.BANK_LOADS, [(-i, *pair) for i, pair in enumerate(pairs)]
    )
    live_table = Table(spark, str(tmp_path / "live"), schemas.LOADED_TRANSACTIONS)
    live_table.append(
        make_dataframe(spark, BANK_TRANSACTIONS, [payment(1, processed=None)])
    )
    rejections_table = Table(
        spark, str(tmp_path / "rejections"), schemas.LOAD_REJECTIONS
    )
    interrupt("live")
    with pytest.raises(OSError, match="live"):
        maintenance.insert_loads(loads_df, live_table, rejections_table)
    for _ in range(2):
        maintenance.insert_loads(loads_df, live_table, rejections_table)
    explicit_id_rows = [(20, 4, False), (21, 4, False), (22, 9, False), (23, 9, False)]
    generated_id_rows = [(24, 4, False), (25, 9, False)]
    stored_rows = values(live_table.read(), "transaction_id", "load_id", "processed")
    assert stored_rows == [(1, None, None), *explicit_id_rows, *generated_id_rows]
    assert values(rejections_table.read()) == [
        (2, 1, "live"),
        (5, 22, "repeated"),
        (7, 21, "live"),
    ]


@pytest.mark.parametrize("claims_per_task", [0, 6])
def test_chained_key_conflicts_reject_alternate_loads(spark, claims_per_task):
    rows = [
        (2 * load_id + offset, load_id, load_id + offset)
        for load_id in range(6)
        for offset in (0, 1)
    ]
    loads_df = make_dataframe(spark, schemas.BANK_LOADS, rows)
    live_df = make_dataframe(spark, BANK_TRANSACTIONS, [])
    violations_df = find_key_violations(loads_df, live_df, claims_per_task)
    assert values(violations_df, "load_id", "transaction_id") == [
        (1, 1),
        (3, 3),
        (5, 5),
    ]


def test_retention_recovers_when_table_changes_between_retries(
    spark, tmp_path, interrupt
):
    expired = payment(1, CUTOFF - timedelta(microseconds=1))
    tables = create_bank_tables(
        spark, tmp_path, [expired, payment(2, CUTOFF), payment(3, None)]
    )
    tables.archive.append(make_dataframe(spark, BANK_TRANSACTIONS, [expired]))
    for table_name in ("archive", "live"):
        interrupt(table_name)
        with pytest.raises(OSError, match=table_name):
            apply_retention(tables.live, tables.archive, RUN_TIME)
    assert values(tables.live.read(), "transaction_id") == [1, 2, 3]
    assert values(tables.archive.read(), "transaction_id") == [1, 1]

    tables = create_bank_tables(spark, tmp_path, [payment(4, at(days=-40)), payment(5)])
    maintenance.set_processed(
        tables.live, make_dataframe(spark, "transaction_id bigint", [(1,)])
    )
    for _ in range(2):
        apply_retention(tables.live, tables.archive, RUN_TIME + timedelta(hours=1))
        assert values(tables.live.read(), "transaction_id") == [3, 5]
        assert values(tables.archive.read(), "transaction_id") == [1, 1, 2, 4]


def test_insert_enforces_table_schema_and_applies_defaults(spark, tmp_path):
    live_table = create_bank_tables(spark, tmp_path).live
    raw_df = make_dataframe(
        spark, "transaction_id string, Amount string", [("1", "250000000.00")]
    )
    maintenance.insert_transactions(live_table, raw_df)
    assert values(live_table.read(), "transaction_id", "amount", "processed") == [
        (1, 250_000_000, False)
    ]
    for ids in (["01"], ["2", "02"], [None]):
        with pytest.raises(ValueError, match="primary key"):
            maintenance.insert_transactions(
                live_table, make_dataframe(spark, "transaction_id string", zip(ids))
            )
    with pytest.raises(ValueError, match="amuont"):
        maintenance.insert_transactions(
            live_table, raw_df.toDF("transaction_id", "amuont")
        )
    assert live_table.read().count() == 1


def test_merge_feed_is_idempotent(spark, tmp_path):
    live_table = create_bank_tables(
        spark, tmp_path, [payment(n, processed=True) for n in (1, 2)]
    ).live
    quarantine_table = Table(
        spark, str(tmp_path / "quarantine"), schemas.FEED_QUARANTINE
    )
    noon = "2024-01-20T12:00:00"
    lines = [
        (1, 99.0, noon),
        (1, 12.344, noon),
        (1, 5.0, "soon"),
        (2, 12.34, None),
        (3, 1.0, noon),
    ]
    feed_df = make_dataframe(
        spark,
        schemas.BRANCH_FEED,
        [
            (line_id, transaction_id, 1, amount, date, "Canada", "wire")
            for line_id, (transaction_id, amount, date) in enumerate(
                [*lines, (None, 1.0, noon)]
            )
        ],
    )
    changes_df = maintenance.merge_feed(live_table, feed_df, quarantine_table)
    assert values(changes_df, "transaction_id", "outcome") == [
        (2, "updated"),
        (3, "inserted"),
    ]
    assert maintenance.merge_feed(live_table, feed_df, quarantine_table).isEmpty()
    assert values(live_table.read(), "transaction_id", "processed") == [
        (1, True),
        (2, False),
        (3, False),
    ]
    assert values(quarantine_table.read(), "line_id", "reason") == [
        (2, "unreadable_date"),
        (5, "no_id"),
    ]


def test_compact_alert_log_deduplicates_and_quarantines_incomplete_alerts(
    spark, tmp_path, interrupt
):
    alerts = [(5, 1, "A", at(0), None, None), (3, 1, "A", None, "Test Subject", "ZZ01")]
    alert_log, incomplete_table = (
        Table(spark, f"{tmp_path}/{name}", BANK_ALERTS) for name in ("log", "rest")
    )
    alert_log.append(
        make_dataframe(spark, BANK_ALERTS, [*alerts, (7, None, "A"), (8, 1, None)])
    )
    interrupt("log")
    with pytest.raises(OSError, match="log"):
        maintenance.compact_alert_log(alert_log, incomplete_table)
    for _ in range(2):
        maintenance.compact_alert_log(alert_log, incomplete_table)
    assert values(alert_log.read()) == [alerts[1]]
    assert values(incomplete_table.read(), "alert_id") == [7, 8]
    assert get_last_alert_id(alert_log) == 8


def test_crypto_ingest_loads_valid_lines_and_quarantines_malformed_lines(
    spark, tmp_path
):
    raw_lines = [
        "transaction_id,a,b,c,d,e,f",
        "t1,a,,1.5,,2024-01-20,x",
        "t2;a;b",
        "t3,a,b,1e3,,,x",
    ]
    lines_df = make_dataframe(
        spark,
        schemas.CRYPTO_FEED,
        [(n, "f.csv", line) for n, line in enumerate(raw_lines)],
    )
    transfers_table = Table(spark, str(tmp_path / "good"), CRYPTO_TRANSACTIONS)
    quarantine_table = Table(spark, str(tmp_path / "bad"), schemas.CRYPTO_QUARANTINE)
    maintenance.ingest_crypto_lines(lines_df, transfers_table, quarantine_table)
    midnight = datetime(2024, 1, 20)
    assert values(transfers_table.read()) == [
        ("t1", "a", None, 1.5, None, midnight, "x", False)
    ]
    assert values(quarantine_table.read()) == [
        (2, "f.csv", raw_lines[2], "bad_layout"),
        (3, "f.csv", raw_lines[3], "bad_number"),
    ]


def test_update_address_components_is_idempotent(spark, tmp_path):
    labels_table = KeyedTable(
        spark, str(tmp_path), schemas.ADDRESS_LABELS, key=["address"]
    )
    labels_table.upsert(
        make_dataframe(spark, schemas.ADDRESS_LABELS, ["aa", "ba", "cc", "dc", "zz"])
    )
    transfers_df = make_dataframe(
        spark,
        CRYPTO_TRANSACTIONS,
        [make_transfer("t1", "d", "e"), make_transfer("t2", "e", "b")],
    )
    assert values(
        maintenance.update_address_components(labels_table, transfers_df)
    ) == [
        ("c", "c", "a", 5),
        ("d", "c", "a", 5),
        ("e", None, "a", 5),
    ]
    assert maintenance.update_address_components(labels_table, transfers_df).isEmpty()
    assert dict(values(labels_table.read())) == dict.fromkeys("abcde", "a") | {"z": "z"}
