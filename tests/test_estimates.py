"""Test approximate queries against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tallywatch.operators.bank_estimates import (
    estimate_amount_quantiles,
    estimate_distinct_parties,
)
from tallywatch.plans import bank, crypto
from tallywatch.sources.datasets import get_table_path
from tests.support import require_sample_data


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else require_sample_data("sf0.01")


def read_rows(data_dir, table_name):
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def test_amount_quantile_rank_error_is_within_one_per_mille(spark, data_dir):
    amounts_by_type = defaultdict(list)
    for row in read_rows(data_dir, "bank_transactions"):
        if (row["amount"] or 0) > 0:
            amounts_by_type[row["transaction_type"]].append(row["amount"])
    estimates = bank.bank_amount_quantiles(spark, data_dir).collect()
    assert (
        len({row[:2] for row in estimates})
        == len(estimates)
        == 4 * len(amounts_by_type)
    )
    for transaction_type, per_mille, payment_count, estimate in estimates:
        sorted_amounts = sorted(amounts_by_type[transaction_type])
        assert payment_count == len(sorted_amounts) and estimate in sorted_amounts
        assert (
            bisect_left(sorted_amounts, estimate)
            <= (per_mille + 1) * payment_count / 1000 + 1
        )
        assert (
            bisect_right(sorted_amounts, estimate)
            >= (per_mille - 1) * payment_count / 1000 - 1
        )


def test_distinct_parties_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "bank_transactions") + read_rows(
        data_dir, "bank_archive"
    ):
        if row["transaction_date"]:
            groups[row["country"], f"{row['transaction_date']:%Y-%m}"].append(row)
            groups[row["country"], "all"].append(row)
    estimates = bank.bank_distinct_parties(spark, data_dir).collect()
    assert {row[:2] for row in estimates} == set(groups)
    for country, period, *counts in estimates:
        for party_column, estimate in zip(["account_id", "payee_id"], counts):
            exact = len({row[party_column] for row in groups[country, period]} - {None})
            assert abs(estimate - exact) <= 0.05 * exact


def test_saturated_sketches_stay_accurate_after_merge(spark):
    row_count = 1_000_000
    df = spark.range(1, row_count + 1, 1, 12).selectExpr(
        "id AS account_id",
        "id % 50000 AS payee_id",
        "CAST(id AS decimal(18,2)) AS amount",
        "TIMESTAMP_NTZ '2024-01-20' AS transaction_date",
        "'wire' AS transaction_type",
        "'Canada' AS country",
    )
    quantiles = {
        row.per_mille: int(row.estimate)
        for row in estimate_amount_quantiles(df).collect()
    }
    exact = {
        per_mille: per_mille * row_count / 1000 for per_mille in (500, 900, 990, 999)
    }
    assert quantiles == pytest.approx(exact, abs=row_count / 1000)
    [overall] = estimate_distinct_parties(df).filter("period = 'all'").collect()
    assert (overall.accounts, overall.payees) == pytest.approx(
        (row_count, 50_000), rel=0.05
    )


def test_two_hop_reach_is_within_ten_percent(spark, data_dir):
    neighbourhoods = defaultdict(set)
    for row in read_rows(data_dir, "crypto_transactions"):
        endpoints = {row["from_address"], row["to_address"]}
        if None not in endpoints:
            for endpoint in endpoints:
                neighbourhoods[endpoint] |= endpoints
    estimates = crypto.crypto_two_hop_reach(spark, data_dir).collect()
    assert sorted(row.address for row in estimates) == sorted(neighbourhoods)
    for address, neighbour_count, reach in estimates:
        exact = len(
            set().union(
                *(neighbourhoods[neighbour] for neighbour in neighbourhoods[address])
            )
        )
        assert neighbour_count == len(neighbourhoods[address]) - 1
        assert abs(reach - exact) <= max(0.1 * exact, 1)
