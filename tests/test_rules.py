"""Tests for bank and crypto rules on handwritten cases, with default and custom settings."""

from datetime import date
from decimal import Decimal

import pytest

from tallywatch.operators import bank_rules
from tallywatch.operators.crypto_rules import screen_transfers
from tallywatch.schemas import BANK_TRANSACTIONS, CRYPTO_TRANSACTIONS
from tallywatch.settings import BankRules, CryptoRules
from tests.support import at, make_dataframe, payment, make_transfer, values


def get_alerted_ids(spark, rows, alert_type, rules=BankRules()):
    alerts_df = bank_rules.generate_rule_alerts(
        make_dataframe(spark, BANK_TRANSACTIONS, rows), rules
    )
    return [txn_id for txn_id, label in values(alerts_df) if label == alert_type]


def test_rapid_succession_uses_exclusive_threshold_on_truncated_timestamps(spark):
    rows = [
        payment(txn_id, at(seconds))
        for txn_id, seconds in enumerate([0, 59, 119, 119], 1)
    ]
    rows += [payment(5, at(0.9), account_id=2), payment(6, at(60.1), account_id=2)]
    rows += [
        payment(7, at(43_190), account_id=None),
        payment(8, at(43_210), account_id=None),
    ]
    rows += [payment(9, None), payment(10, None)]
    assert get_alerted_ids(spark, rows, "Rapid Succession") == [2, 4, 8]


def test_high_frequency_counts_per_calendar_day(spark):
    at_limit = [payment(txn_id, account_id=1) for txn_id in range(10)]
    around_midnight = [payment(20 + n, at(43_194 + n), account_id=2) for n in range(11)]
    undated = [payment(txn_id, None, account_id=None) for txn_id in range(40, 51)]
    assert get_alerted_ids(
        spark, at_limit + around_midnight + undated, "High Frequency"
    ) == [*range(40, 51)]


def test_new_payee_flags_account_payee_pairs_with_one_payment(spark):
    pairs = [(1, 7), (1, 8), (1, 8), (2, 8), (1, None), (None, 9)]
    rows = [
        payment(n, account_id=account, payee_id=payee)
        for n, (account, payee) in enumerate(pairs)
    ]
    assert get_alerted_ids(spark, rows, "New Payee") == [0, 3]


def test_bank_rules_are_configurable(spark):
    rules = BankRules(
        high_risk_countries=["Côte d'Ivoire"],
        round_multiple=250,
        round_counts_cents=True,
        rapid_gap_seconds=500,
        daily_limit=2,
        large_amount=Decimal("750.25"),
        alert_large_amounts=True,
        custom_rules={"Cash": "transaction_type = 'cash' AND amount > 5"},
    )
    rows = [
        payment(1, at(0), "750", country="Iran"),
        payment(2, at(499), "750.50", country="Côte d'Ivoire"),
        payment(3, at(999), transaction_type="cash"),
    ]
    assert values(
        bank_rules.summarise_rule_overlap(
            make_dataframe(spark, BANK_TRANSACTIONS, rows), rules
        )
    ) == [
        ("Cash+High Frequency", 1, Decimal("12.34")),
        (
            "High Frequency+High-Risk Country+Large Amount+Rapid Succession",
            1,
            Decimal("750.50"),
        ),
        ("High Frequency+Round Amount", 1, 750),
    ]
    assert get_alerted_ids(spark, rows, "Large Amount", rules) == [2]


def test_rules_accept_double_amounts_and_timezone_aware_timestamps(spark):
    df = make_dataframe(
        spark, BANK_TRANSACTIONS, [payment(1, at(0)), payment(2, at(5))]
    ).selectExpr(
        "* EXCEPT (amount, transaction_date)",
        "IF(transaction_id = 1, 3000.5D, double('NaN')) AS amount",
        "CAST(transaction_date AS timestamp) AS transaction_date",
    )
    assert values(bank_rules.generate_rule_alerts(df)) == [
        (1, "Round Amount"),
        (2, "Rapid Succession"),
    ]


def test_invalid_settings_are_rejected(spark):
    with pytest.raises(ValueError, match="round_multiple"):
        BankRules(round_multiple=0)
    with pytest.raises(ValueError, match="New Payee"):
        get_alerted_ids(spark, [], "", BankRules(custom_rules={"New Payee": "true"}))


def test_replay_flags_new_payee_again_after_earlier_payment_expires(spark):
    rows = [payment(1, at(days=0), payee_id=7), payment(2, at(days=10), payee_id=7)]
    rows += [payment(3, at(days=30)), payment(4, at(days=33))]
    assert values(
        bank_rules.replay_daily(make_dataframe(spark, BANK_TRANSACTIONS, rows))
    ) == [
        (1, "New Payee", date(2024, 1, 20)),
        (2, "New Payee", date(2024, 2, 22)),
    ]


def get_risk_scores(spark, rows, watchlist_addresses, rules=CryptoRules()):
    watchlist_df = make_dataframe(
        spark, "address string", [(address,) for address in watchlist_addresses]
    )
    screened_df = screen_transfers(
        make_dataframe(spark, CRYPTO_TRANSACTIONS, rows), watchlist_df, rules
    )
    return {
        row.transaction_id: (row.risk_score, row.alert_type)
        for row in screened_df.collect()
    }


def test_every_possible_risk_score(spark):
    large_value = "10000.01"
    rows = [
        make_transfer(f"five{n}", f"f{n}", f"f{n + 1}", value="10000") for n in range(4)
    ]
    rows += [make_transfer(f"six{n}", f"s{n}", f"s{n + 1}") for n in range(5)]
    rows += [
        make_transfer(f"r{n}", "r", None, at(s))
        for n, s in enumerate([0, 599.999, 1199.999])
    ]
    rows += [
        make_transfer("large", None, None, value=large_value),
        make_transfer("both ends", "x", "y"),
    ]
    rows += [make_transfer("listed large", None, "s0", value=large_value)]
    rows += [make_transfer("all", "s1", "s0", value=large_value)]
    scores = get_risk_scores(spark, rows, ["s0", "x", "y", "x", None])
    assert scores["five0"] == scores["r0"] == scores["r2"] == (0, None)
    assert scores["r1"] == (0, "Moderate Risk")
    assert scores["six4"] == (20, "Moderate Risk")
    assert scores["large"] == (30, "Moderate Risk")
    assert scores["both ends"] == (50, "Moderate Risk")
    assert scores["six0"] == (70, "High Risk")
    assert scores["listed large"] == (80, "High Risk")
    assert scores["all"] == (100, "High Risk")


def test_crypto_thresholds_and_weights_are_configurable(spark):
    rules = CryptoRules(
        large_value_usd=1,
        rapid_gap_seconds=2,
        cluster_size_limit=1,
        cluster_weight=40,
        max_score=65,
        high_risk_from=40,
    )
    rows = [
        make_transfer("capped", "a", "b", at(0)),
        make_transfer("pair", "b", "a", value="1"),
    ]
    rows += [make_transfer("slow", "a", None, at(2), value="1")]
    assert get_risk_scores(spark, rows, [], rules) == {
        "capped": (65, "High Risk"),
        "pair": (40, "High Risk"),
        "slow": (0, None),
    }
