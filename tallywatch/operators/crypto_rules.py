"""Screening rules and risk scoring for crypto transfers.

* Large: the value exceeds the threshold.
* Listed: the sender or the receiver is on the watchlist.
* Rapid: the time since the sender's previous transfer is below the threshold.
* Clustered: the addresses belong to a connected component that exceeds the size limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, least, lit, when

from tallywatch.functions.conditions import any_of, null_as_false, all_not_null
from tallywatch.functions.times import MICROS_PER_SECOND, micros_between
from tallywatch.operators.clusters import find_address_components
from tallywatch.operators.joins import lookup
from tallywatch.operators.ordered import with_previous
from tallywatch.operators.pace import with_velocity_flags
from tallywatch.operators.watchlist import with_watchlist_flag
from tallywatch.settings import CryptoRules

HIGH_RISK = "High Risk"
MODERATE_RISK = "Moderate Risk"
FLAG_COLUMNS = ("is_large", "is_listed", "is_rapid", "is_clustered")


def screen_transfers(
    transfers: DataFrame,
    watchlist: DataFrame,
    rules: CryptoRules = CryptoRules(),
    cluster_members: DataFrame | None = None,
) -> DataFrame:
    """Add the four rule flags, ``risk_score`` and ``alert_type`` (null if no rule is triggered).

    Args:
        cluster_members: one row per receiving ``address`` known to belong to a cluster. By
            default, clusters are computed from ``transfers``.
    """
    if cluster_members is None:
        cluster_members = find_address_components(transfers, rules).filter("is_large")
    members = cluster_members.select("address", lit(True).alias("_in_cluster"))

    # Alternate sender and receiver join keys so each join's partitions can be split independently.
    enriched = with_velocity_flags(
        transfers, "from_address", rules.rapid_gap_seconds, count_fractions=True
    )
    enriched = with_watchlist_flag(
        enriched, watchlist, "to_address", "_listed_receiver"
    )
    enriched = with_watchlist_flag(
        enriched, watchlist, "from_address", "_listed_sender"
    )
    enriched = lookup(enriched, members, {"to_address": "address"})
    flagged = enriched.select(
        *transfers.columns,
        null_as_false(col("value_usd") > rules.large_value_usd).alias("is_large"),
        (col("_listed_sender") | col("_listed_receiver")).alias("is_listed"),
        (all_not_null("from_address") & col("is_rapid")).alias("is_rapid"),
        all_not_null("from_address", "_in_cluster").alias("is_clustered"),
    )
    return flagged.withColumn("risk_score", risk_score(rules)).withColumn(
        "alert_type",
        when(any_of(map(col, FLAG_COLUMNS)), classify_risk(col("risk_score"), rules)),
    )


def risk_score(rules: CryptoRules = CryptoRules()) -> Column:
    """Return the capped weighted sum of flags. ``is_rapid`` triggers an alert but has no weight."""
    weights = {
        "is_large": rules.large_weight,
        "is_listed": rules.listed_weight,
        "is_clustered": rules.cluster_weight,
    }
    raw_score = sum(col(flag).cast("int") * weight for flag, weight in weights.items())
    return least(raw_score, lit(rules.max_score)).cast("decimal(5,2)")


def classify_risk(score: Column, rules: CryptoRules = CryptoRules()) -> Column:
    """Map a risk score to its alert type."""
    return when(score >= rules.high_risk_from, HIGH_RISK).otherwise(MODERATE_RISK)


def count_detections(screened: DataFrame) -> DataFrame:
    """Count screened transfers per blockchain: in total, per triggered rule, and with any alert."""
    return screened.groupBy("blockchain").agg(
        count("*").alias("transfers"),
        *(count_if(flag).alias(flag.removeprefix("is_")) for flag in FLAG_COLUMNS),
        count("alert_type").alias("flagged"),
    )


def find_rapid_transfers(
    transfers: DataFrame, rules: CryptoRules = CryptoRules()
) -> DataFrame:
    """Return each rapid transfer with the sender's previous transfer and the time gap."""
    order_cols = ["transaction_date", "transaction_id"]
    valid_transfers = transfers.filter(all_not_null("from_address", "transaction_date"))
    gap = micros_between(col("previous.transaction_date"), col("transaction_date"))
    return (
        with_previous(
            valid_transfers.select("from_address", *order_cols),
            ["from_address"],
            order_cols,
        )
        .select(
            "transaction_id",
            "from_address",
            col("previous.transaction_id").alias("previous_id"),
            gap.alias("gap_micros"),
        )
        .filter(col("gap_micros") < rules.rapid_gap_seconds * MICROS_PER_SECOND)
    )


def find_frequent_senders(
    transfers: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find senders of at least ``1 / share_denominator`` of the transfers, with exact counts."""
    valid_transfers = transfers.filter(all_not_null("from_address"))
    total_count = valid_transfers.agg(count("*")).scalar()
    return (
        valid_transfers.groupBy("from_address")
        .agg(count("*").alias("transfers"))
        .withColumn("total", total_count)
        .filter(col("transfers") * share_denominator >= col("total"))
    )
