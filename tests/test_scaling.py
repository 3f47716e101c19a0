"""Tests for the query plan properties needed to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallywatch.operators.joins import lookup, filter_by_keys
from tallywatch.operators.ordered import with_previous
from tallywatch.operators.pace import aggregate_time_slots, with_velocity_flags
from tallywatch.operators.watchlist import compute_watchlist_daily_totals
from tallywatch.plans import bank, crypto_sql
from tallywatch.sources.datasets import read_table
from tests.support import assert_matches_sql, make_dataframe, values

ROW_COUNT = 120_000


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling auto-broadcast and scaling down AQE size thresholds."""
    configure(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half the rows share one account and timestamp."""
    return spark.range(0, ROW_COUNT, 1, 16).selectExpr(
        "xxhash64(id) AS transaction_id",
        "IF(id % 2 = 0, 0, id % 1000) AS account_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id % 2 * id) AS transaction_date",
    )


def get_max_partition_share(df):
    return max(values(df.groupBy(spark_partition_id()).count(), "count")) / ROW_COUNT


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_against_aggregate_splits_hot_key(as_if_large, lopsided):
    aggregated_df = lopsided.groupBy("account_id").agg(
        F.max("transaction_id").alias("last")
    )
    joined_df = lookup(lopsided, aggregated_df, ["account_id"]).filter(
        "transaction_id <= last"
    )
    assert get_max_partition_share(joined_df) < 0.1


def test_filter_by_keys_prefilters_before_shuffle(spark, as_if_large):
    df = spark.range(-5000, 5000).selectExpr(
        "nullif(id, 7) AS number", "string(id % 2) AS odd"
    )
    keys_df = make_dataframe(
        spark, "number int, odd string", [(-3, "-1"), (4, "0"), (4, "0"), (None, "1")]
    )
    matched_df = filter_by_keys(
        df, keys_df.union(make_dataframe(spark, "n int, odd string", [(5, "0")]))
    )
    assert values(matched_df) == [(None, "1"), (-3, "-1"), (4, "0")]
    assert re.search(
        r"Exchange hash.*\n.*BroadcastHashJoin.*LeftSemi", get_executed_plan(matched_df)
    )


def test_key_set_over_limit_is_not_broadcast(spark, as_if_large):
    matched_df = filter_by_keys(
        spark.range(100), spark.range(10, 40, 10), max_broadcast=2
    )
    assert values(matched_df, "id") == [
        10,
        20,
        30,
    ] and "Broadcast" not in get_executed_plan(matched_df)


def test_large_key_set_is_broadcast_only_for_much_larger_input(spark):
    keys_df = spark.range(0, 12_000_000, 200)
    filtered_small_df = filter_by_keys(spark.range(0, 12_000_000, 40), keys_df)
    filtered_large_df = filter_by_keys(spark.range(12_000_000), keys_df)
    assert "Broadcast" not in get_executed_plan(
        filtered_small_df
    ) and "Broadcast" in get_executed_plan(filtered_large_df)
    assert (
        values(filtered_small_df, "id")
        == values(filtered_large_df, "id")
        == list(range(0, 12_000_000, 200))
    )


def test_velocity_flags_spread_hot_key_across_partitions(as_if_large, lopsided):
    assert (
        aggregate_time_slots(lopsided, "account_id", 60, 60)
        .filter("account_id = 0")
        .count()
        == 1
    )
    rapid_df = with_velocity_flags(
        lopsided, "account_id", 60, count_fractions=False
    ).filter("is_rapid")
    assert rapid_df.count() == ROW_COUNT / 2 - 1
    assert get_max_partition_share(rapid_df) < 0.1


def test_with_previous_spreads_hot_key_across_partitions(as_if_large, lopsided):
    df = with_previous(lopsided, ["account_id"], ["transaction_date", "transaction_id"])
    assert get_max_partition_share(df.filter("previous IS NOT NULL")) < 0.1


def test_large_watchlist_is_salted_instead_of_broadcast(
    spark, as_if_large, awkward_dir
):
    transfers_df = read_table(spark, awkward_dir, "crypto_transactions")
    watchlist_df = read_table(spark, awkward_dir, "address_watchlist")
    totals_df = compute_watchlist_daily_totals(
        transfers_df, watchlist_df, max_broadcast=3
    )
    assert "Broadcast" not in get_executed_plan(totals_df)
    assert_matches_sql(totals_df, crypto_sql.WATCHLIST_DAILY_TOTALS, awkward_dir)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, configure, awkward_dir):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(bank.bank_large_amount(spark, awkward_dir))
    assert "GreaterThan(amount,10000.00)" in plan and "country" not in plan
    assert "transaction_type" not in get_executed_plan(
        bank.bank_rule_alerts(spark, awkward_dir)
    )
