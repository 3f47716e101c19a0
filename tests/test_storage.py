"""Tests for table storage, CSV I/O and materialized intermediate results."""

import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, raise_error
from tallywatch.jobs.maintenance import set_processed
from tallywatch.schemas import BANK_TRANSACTIONS
from tallywatch.sources.csv_files import read_csv, write_csv
from tallywatch.sources.keyed_tables import KeyedTable, open_table
from tallywatch.sources.scratch import materialize, get_shared_folder, temporary_results
from tallywatch.sources.tables import Table
from tests.support import at, append_parquet_file, make_dataframe, payment, values

NAME_SIZE_SCHEMA = "name string, size bigint"


def test_missing_table_is_created_and_can_be_reopened(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path))
    table = Table(spark, str(tmp_path), NAME_SIZE_SCHEMA)
    assert table.read().dtypes == [("name", "string"), ("size", "bigint")]
    table.append(make_dataframe(spark, "size int, extra string", [(1, "dropped")]))
    assert values(Table(spark, str(tmp_path)).read()) == [(None, 1)]


def test_missing_initial_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path), NAME_SIZE_SCHEMA, initial=str(tmp_path / "absent"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), NAME_SIZE_SCHEMA)
    table.append(make_dataframe(spark, NAME_SIZE_SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="disk full"):
        table.replace(table.read().withColumn("name", raise_error("disk full")))
    assert values(table.reopened().read()) == [("a", 1)]
    table.replace(table.read().withColumn("size", lit(2)))
    assert values(table.reopened().read()) == [("a", 2)]


def test_append_with_commit_marker_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), NAME_SIZE_SCHEMA)
    for batch_id in (0, 0, 1):
        table.reopened().append(
            make_dataframe(spark, NAME_SIZE_SCHEMA, [("a", batch_id)]),
            {"batch": batch_id},
        )
    assert values(table.reopened().read(), "size") == [0, 1]


def test_stale_handle_cannot_overwrite_newer_commit(spark, tmp_path):
    stale_table = Table(spark, str(tmp_path), NAME_SIZE_SCHEMA)
    stale_table.reopened().append(
        make_dataframe(spark, NAME_SIZE_SCHEMA, [("first", 1)])
    )
    with pytest.raises(FileExistsError):
        stale_table.append(make_dataframe(spark, NAME_SIZE_SCHEMA, [("second", 2)]))
    assert values(stale_table.reopened().read()) == [("first", 1)]


def test_shared_handles_conflict_only_when_rewriting_same_file(spark, tmp_path):
    def set_size(table, size):
        table.rewrite(lambda df: df, lambda df: df.withColumn("size", lit(size)))

    table = Table(spark, str(tmp_path), NAME_SIZE_SCHEMA)
    table.append(make_dataframe(spark, NAME_SIZE_SCHEMA, [("old", 1)]))
    appender = table.shared()
    updater = table.shared()
    conflicting_updater = table.shared()
    appender.append(make_dataframe(spark, NAME_SIZE_SCHEMA, [("new", 1)]))
    set_size(updater, 2)
    appender.append(make_dataframe(spark, NAME_SIZE_SCHEMA, [("newer", 1)]))
    with pytest.raises(FileExistsError):
        set_size(conflicting_updater, 3)
    assert values(table.reopened().read()) == [("new", 1), ("newer", 1), ("old", 2)]


def test_marking_one_row_processed_rewrites_one_file(spark, tmp_path):
    for txn_id in range(6):
        append_parquet_file(
            tmp_path / "a start",
            BANK_TRANSACTIONS,
            [payment(txn_id), payment(txn_id + 10)],
        )
    path = str(tmp_path / "table")
    initial_path = str(tmp_path / "a start")
    table = Table(
        spark,
        path,
        BANK_TRANSACTIONS,
        initial=initial_path,
        day_column="transaction_date",
    )
    for txn_id in (2, 4, 12):
        files_before = set(table.read().inputFiles())
        version = table.version
        set_processed(
            table, make_dataframe(spark, "transaction_id bigint", [(txn_id,)])
        )
        assert len(files_before ^ set(table.read().inputFiles())) == 2
        same_file_ids = [txn_id % 10, txn_id % 10 + 10]
        assert values(table.added_since(version), "transaction_id") == same_file_ids
        assert values(table.removed_since(version), "transaction_id") == same_file_ids
    assert values(table.read().filter("processed"), "transaction_id") == [2, 4, 12]
    assert table.read().count() == 12 and len(table.superseded_parts()) == 1


def test_rewrite_replaces_only_affected_day_partition(spark, tmp_path):
    append_parquet_file(tmp_path / "start", BANK_TRANSACTIONS, [payment(0)])
    path = str(tmp_path / "a table")
    initial_path = str(tmp_path / "start")
    table = Table(
        spark,
        path,
        BANK_TRANSACTIONS,
        initial=initial_path,
        day_column="transaction_date",
    )
    rows = [payment(1, at(days=1)), payment(2, at(days=2)), payment(3, None)]
    table.append(make_dataframe(spark, BANK_TRANSACTIONS, rows))
    parts_before = set(table.parts)
    table.rewrite(
        lambda df: df.filter("transaction_id = 2"), lambda df: df.drop("amount")
    )
    assert values(table.read().filter("amount IS NOT NULL"), "transaction_id") == [
        0,
        1,
        3,
    ]
    assert table.read().count() == 4
    [removed_part] = parts_before - set(table.parts)
    assert table.superseded_parts() == [f"{path}/{removed_part}"]
    assert removed_part.endswith("day=2024-01-22")


def test_appends_are_compacted_per_day_and_reads_prune_partitions(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), BANK_TRANSACTIONS, day_column="transaction_date"
    )
    for rows in ([payment(1), payment(2, None)], [payment(3), payment(4, at(days=1))]):
        table.append(
            make_dataframe(spark, BANK_TRANSACTIONS, rows),
            {"batch": rows[0]["transaction_id"]},
        )
    table.merge_appends(max_parts=1)
    assert len(table.parts) == 3 and table.has({"batch": 3})
    assert values(table.read(), "transaction_id") == [1, 2, 3, 4]
    pruned_df = table.read(days=lambda day: day in ("2024-01-21", None))
    assert values(pruned_df, "transaction_id") == [2, 4]


@pytest.mark.parametrize("max_layers", [1, 2, 32])
def test_upsert_updates_and_deletes_by_key(spark, tmp_path, max_layers):
    table = KeyedTable(spark, str(tmp_path), NAME_SIZE_SCHEMA, key=["name"])
    table.upsert(
        make_dataframe(
            spark, NAME_SIZE_SCHEMA, [(None, 1), ("a", 1), ("b", 1), ("c", 1), ("d", 1)]
        )
    )
    updates_df = make_dataframe(spark, NAME_SIZE_SCHEMA, [(None, 2), ("a", None)])
    table.upsert(
        updates_df,
        removed=make_dataframe(spark, NAME_SIZE_SCHEMA, ["b", "d"]),
        max_layers=max_layers,
    )
    table.upsert(
        make_dataframe(spark, NAME_SIZE_SCHEMA, [("d", 3)]), max_layers=max_layers
    )
    current_df = open_table(spark, str(tmp_path)).read()
    assert values(current_df) == [(None, 2), ("a", None), ("c", 1), ("d", 3)]
    assert values(table.read(matching=updates_df.select("name"))) == [
        (None, 2),
        ("a", None),
    ]
    assert table.layers <= max_layers


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(11)
    alphabet = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        " ",
        "#",
        "'",
        "a",
        "é",
        "🙂",
        " ",
        "﻿",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000)]
    df = make_dataframe(
        spark, "a string, b string", zip(texts + ["null"], ["long " * 20_000] + texts)
    )
    path = str(tmp_path / "out")
    assert values(write_csv(df, path)) == values(df)
    assert values(read_csv(spark, path, df.schema)) == values(df)


def test_write_csv_is_idempotent_and_lossless(spark, tmp_path):
    high_precision_row = payment(
        2**62, datetime(2024, 3, 10, 2, 30, 0, 1), "9999999999999999.99"
    )
    df = make_dataframe(
        spark, BANK_TRANSACTIONS, [high_precision_row, payment(1, None, None)]
    )
    write_csv(df, str(tmp_path / "out"))
    stored_df = write_csv(df, str(tmp_path / "out"))
    assert values(stored_df) == values(df)
    with pytest.raises(ValueError, match="read from it"):
        write_csv(stored_df, str(tmp_path / "out"))


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_csv_parses_externally_generated_files(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'name,size\r\n"a ""b""",1\r\n,2\r\n')
    assert values(read_csv(spark, str(tmp_path), NAME_SIZE_SCHEMA)) == [
        (None, 2),
        ('a "b"', 1),
    ]
    assert read_csv(spark, str(tmp_path), None).dtypes == [
        ("name", "string"),
        ("size", "int"),
    ]


@pytest.mark.parametrize("text", ["size,name\n1,2\n", "name,size\na,many\n"])
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "in.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), NAME_SIZE_SCHEMA).collect()


def test_temporary_results_use_shared_folder_and_are_deleted_on_exit(spark):
    with temporary_results(spark):
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
        assert file.is_relative_to(urlparse(get_shared_folder(spark).path).path)
    assert not file.exists()


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
