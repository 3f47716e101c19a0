"""Test data builders and helpers for comparing Spark results with DuckDB."""

import math
import os
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NOON = datetime(2024, 1, 20, 12)
RUN_TIME = datetime(2024, 2, 10)


def require_sample_data(scale: str) -> str:
    """Return the sample data directory for a scale factor. Skip if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(seconds: float | None = 0, days: int = 0) -> datetime | None:
    return None if seconds is None else NOON + timedelta(days=days, seconds=seconds)


def payment(
    number: int, time: datetime | None = NOON, amount: str | None = "12.34", **fields
):
    """Build an unprocessed bank transaction whose defaults trigger no row-level rule."""
    return {
        "transaction_id": number,
        "account_id": 1,
        "amount": amount and Decimal(amount),
        "transaction_date": time,
        "country": "Canada",
        "transaction_type": "wire",
        "payee_id": None,
        "processed": False,
    } | fields


def make_transfer(
    transfer_id: str,
    sender,
    receiver,
    time: datetime | None = None,
    value="5",
    **fields,
):
    """Build an unprocessed crypto transfer with a small default value."""
    return {
        "transaction_id": transfer_id,
        "from_address": sender,
        "to_address": receiver,
        "value_usd": value and Decimal(value),
        "transaction_date": time,
        "blockchain": "Testnet",
        "processed": False,
    } | fields


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing columns with nulls."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_parquet_file(directory: Path, schema: str, rows) -> None:
    """Add a Parquet file with a later modification time than the others in the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    file_index = len(list(directory.iterdir()))
    temp_file = directory / ".arriving"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(schema, rows),
        temp_file,
    )
    os.utime(temp_file, (1_700_000_000 + file_index,) * 2)
    temp_file.rename(directory / f"{file_index:04d}.parquet")


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns (default: all) as sorted tuples, or scalars if only one is named."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=_row_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that schema and rows match DuckDB within float tolerance. Return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_counts = Counter(_iter_row_tuples(actual))
    expected_counts = Counter(_iter_row_tuples(expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_row_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_row_sort_key)
    assert len(extra) == len(missing), f"extra {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"
    return len(actual)


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _iter_row_tuples(table: pa.Table):
    for row in zip(*(column.to_pylist() for column in table.columns)):
        yield tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _row_sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _is_close(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
