"""Threshold sweeps: alert volume per rule, with all of a rule's settings evaluated in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tallywatch.functions.conditions import null_as_false, all_not_null
from tallywatch.functions.numbers import is_multiple, sum_or_zero
from tallywatch.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    whole_seconds_between,
)
from tallywatch.operators.bank_rules import (
    HIGH_FREQUENCY,
    LARGE_AMOUNT,
    RAPID_SUCCESSION,
    ROUND_AMOUNT,
)
from tallywatch.operators.clusters import find_cluster_transfers
from tallywatch.operators.pace import aggregate_time_slots
from tallywatch.settings import CryptoRules

# Maps (rule name, setting) to an expression for the number of flagged transactions per row.
HitCounts = Mapping[tuple[str, int], Column]


def sweep_bank_thresholds(
    transactions: DataFrame,
    amount_thresholds: Sequence[int] = (5000, 10_000, 20_000, 50_000),
    multiples: Sequence[int] = (100, 500, 1000, 5000),
    gap_thresholds: Sequence[int] = (10, 30, 60, 300),
    daily_limits: Sequence[int] = (5, 10, 20, 50),
) -> DataFrame:
    """Count ``flagged`` transactions and their ``accounts`` per ``alert_type`` and ``setting``."""
    amount = col("amount")
    amount_hits = {(LARGE_AMOUNT, limit): amount > limit for limit in amount_thresholds}
    amount_hits |= {
        (ROUND_AMOUNT, multiple): is_multiple(amount, multiple)
        for multiple in multiples
    }

    slots = aggregate_time_slots(
        transactions,
        "account_id",
        width=min(gap_thresholds),
        look_back=max(gap_thresholds),
    )
    gap_seconds = whole_seconds_between(col("previous_at"), col("first_at"))
    timing_hits = {
        (RAPID_SUCCESSION, limit): _count_rapid_events(gap_seconds < limit)
        for limit in gap_thresholds
    }
    timing_hits |= {
        (HIGH_FREQUENCY, limit): when(col("day_events") > limit, col("events"))
        for limit in daily_limits
    }
    return (
        _aggregate_hits(transactions, "account_id", amount_hits)
        .unionByName(_aggregate_hits(slots, "account_id", timing_hits))
        .withColumnsRenamed({"rule": "alert_type", "parties": "accounts"})
    )


def sweep_crypto_thresholds(
    transfers: DataFrame,
    value_thresholds: Sequence[int] = (5000, 10_000, 20_000, 50_000),
    gap_thresholds: Sequence[int] = (60, 300, 600, 1800),
    cluster_limits: Sequence[int] = (3, 5, 20, 100),
) -> DataFrame:
    """Count ``flagged`` transfers and their ``senders`` per ``test`` and ``setting``."""
    value_hits = {
        ("large", limit): col("value_usd") > limit for limit in value_thresholds
    }

    with_sender = transfers.filter(all_not_null("from_address"))
    slots = aggregate_time_slots(
        with_sender,
        "from_address",
        width=min(gap_thresholds),
        look_back=max(gap_thresholds),
    )
    gap_micros = micros_between(col("previous_at"), col("first_at"))
    timing_hits = {
        ("rapid", limit): _count_rapid_events(gap_micros < limit * MICROS_PER_SECOND)
        for limit in gap_thresholds
    }

    clustered = find_cluster_transfers(
        transfers, CryptoRules(cluster_size_limit=min(cluster_limits))
    )
    cluster_hits = {
        ("clustered", limit): col("component_size") > limit for limit in cluster_limits
    }
    return (
        _aggregate_hits(transfers, "from_address", value_hits)
        .unionByName(_aggregate_hits(slots, "from_address", timing_hits))
        .unionByName(_aggregate_hits(clustered, "from_address", cluster_hits))
        .withColumnsRenamed({"rule": "test", "parties": "senders"})
    )


def _count_rapid_events(first_is_rapid: Column) -> Column:
    """Count a time slot's rapid events: all after the first, plus one if ``first_is_rapid``."""
    return when(
        all_not_null("slot"),
        col("events") - 1 + null_as_false(first_is_rapid).cast("int"),
    )


def _aggregate_hits(df: DataFrame, party_column: str, hits: HitCounts) -> DataFrame:
    """Sum hits and count distinct parties with at least one hit, per rule and setting."""
    hit_columns = [f"hits_{index}" for index in range(len(hits))]
    hits_per_party = df.groupBy(party_column).agg(
        *(
            F.sum(count.cast("bigint")).alias(name)
            for name, count in zip(hit_columns, hits.values())
        )
    )
    result_structs = [
        struct(
            lit(rule).alias("rule"),
            lit(setting).alias("setting"),
            sum_or_zero(name).alias("flagged"),
            F.count(when(col(name) > 0, col(party_column))).alias("parties"),
        )
        for name, (rule, setting) in zip(hit_columns, hits)
    ]
    return hits_per_party.agg(array(*result_structs).alias("outcomes")).select(
        inline("outcomes")
    )
