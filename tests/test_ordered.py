"""Test sliced running totals, sequential IDs and velocity flags against pure-Python references."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from tallywatch.operators import ordered
from tallywatch.operators.pace import with_velocity_flags
from tallywatch.schemas import BANK_TRANSACTIONS
from tests.support import at, make_dataframe, payment, values


def make_skewed_payments(offsets_seconds):
    """Generate skewed payments: about half belong to one account, and many share a timestamp."""
    rng = random.Random(3)
    return [
        payment(
            transaction_id,
            at(rng.choice(offsets_seconds)),
            rng.choice([None, "-5", "1", "7.25", "300"]),
            account_id=rng.choice([1, 1, None, rng.randrange(50)]),
        )
        for transaction_id in rng.sample(range(-1000, 1000), 900)
    ]


def get_preceding_rows(row, rows):
    def sort_key(other):
        return other["transaction_date"], other["transaction_id"]

    account_rows = [other for other in rows if other["account_id"] == row["account_id"]]
    preceding_rows = [
        other for other in account_rows if sort_key(other) < sort_key(row)
    ]
    return sorted(preceding_rows, key=sort_key)


def get_non_null_amounts(rows):
    return [row["amount"] for row in rows if row["amount"] is not None]


def test_preceding_totals(spark):
    rows = make_skewed_payments(range(12))
    totals_df = ordered.with_preceding_totals(
        make_dataframe(spark, BANK_TRANSACTIONS, rows),
        keys=["account_id"],
        order=["transaction_date", "transaction_id"],
        sums={"spent": col("amount")},
        maxima={"largest": col("amount")},
    )
    preceding_amounts = {
        row["transaction_id"]: get_non_null_amounts(get_preceding_rows(row, rows))
        for row in rows
    }
    assert values(totals_df, "transaction_id", "spent", "largest") == sorted(
        (transaction_id, sum(amounts), max(amounts, default=None))
        for transaction_id, amounts in preceding_amounts.items()
    )


def test_group_with_identical_timestamps_is_split_into_small_slices(spark):
    df = spark.range(50_000).select("id", lit(1).alias("account"), lit(0).alias("time"))
    slice_sizes_df = (
        ordered._with_slices(df, ["account"], ["time", "id"]).groupBy("_slice").count()
    )
    assert max(values(slice_sizes_df, "count")) < 5_000


@pytest.mark.parametrize("include_present", [True, False])
def test_rolling_totals(spark, include_present):
    window_duration = timedelta(seconds=7)
    rows = make_skewed_payments([*range(30), 6.999999, 7.000001])

    def get_window_amounts(row):
        window_end = row["transaction_date"]
        return get_non_null_amounts(
            other
            for other in rows
            if other["account_id"] == row["account_id"]
            and window_end - window_duration <= other["transaction_date"] <= window_end
            and other["transaction_date"]
            != (window_end - window_duration if include_present else window_end)
        )

    totals_df = ordered.compute_rolling_totals(
        make_dataframe(spark, BANK_TRANSACTIONS, rows),
        "account_id",
        window_duration,
        wanted=col("transaction_id") > 0,
        include_present=include_present,
        sums={"spent": col("amount")},
        maxima={"largest": col("amount")},
    )
    assert values(totals_df, "transaction_id", "spent", "largest") == sorted(
        (
            row["transaction_id"],
            sum(get_window_amounts(row)),
            max(get_window_amounts(row), default=None),
        )
        for row in rows
        if row["transaction_id"] > 0
    )


@pytest.mark.parametrize(
    ("gap", "count_fractions"), [(7, True), (7, False), (100_000, True)]
)
def test_velocity_flags_with_gaps_not_aligned_to_day_boundaries(
    spark, gap, count_fractions
):
    midnight_offsets = [43_200 + 86_400 * day for day in (0, 1, 3, 4)]
    rows = make_skewed_payments(
        [offset + 0.7 * step for offset in midnight_offsets for step in range(-40, 40)]
    )
    daily_counts = Counter(
        (row["account_id"], row["transaction_date"].date()) for row in rows
    )

    def is_rapid(row):
        timestamps = [
            other["transaction_date"]
            for other in [*get_preceding_rows(row, rows)[-1:], row]
        ]
        if not count_fractions:
            timestamps = [timestamp.replace(microsecond=0) for timestamp in timestamps]
        return len(timestamps) == 2 and timestamps[1] - timestamps[0] < timedelta(
            seconds=gap
        )

    flagged_df = with_velocity_flags(
        make_dataframe(spark, BANK_TRANSACTIONS, rows),
        "account_id",
        gap,
        count_fractions,
        2,
    )
    assert values(flagged_df, "transaction_id", "is_rapid", "is_busy_day") == sorted(
        (
            row["transaction_id"],
            is_rapid(row),
            daily_counts[row["account_id"], row["transaction_date"].date()] > 2,
        )
        for row in rows
    )


def test_sequential_ids_have_no_gaps_despite_empty_partitions(spark):
    df = spark.range(0, 1000, 1, 10).filter(
        "id BETWEEN 150 AND 280 OR id BETWEEN 700 AND 720"
    )
    first_id = 2**40
    numbered_df = ordered.with_sequential_ids(df, "number", first_id)
    assert values(numbered_df, "number") == list(range(first_id, first_id + 152))
    assert values(numbered_df, "id") == values(df, "id")
