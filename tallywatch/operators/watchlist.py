"""Watchlist screening. Addresses are matched exactly, and nulls never match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tallywatch.functions.conditions import null_as_false, all_not_null
from tallywatch.functions.numbers import sum_or_zero
from tallywatch.functions.times import to_activity_day
from tallywatch.operators.joins import lookup

_MAX_BROADCAST_ADDRESSES = 500_000
_NUM_SALT_BUCKETS = 64


def get_watchlist_addresses(watchlist: DataFrame) -> DataFrame:
    """Return the distinct non-null ``address`` values in the watchlist."""
    return watchlist.select("address").filter(all_not_null("address")).distinct()


def with_watchlist_flag(
    df: DataFrame, watchlist: DataFrame, address_column: str, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether ``address_column`` is on the watchlist."""
    watchlisted = get_watchlist_addresses(watchlist).withColumn(flag_column, lit(True))
    return lookup(df, watchlisted, {address_column: "address"}).withColumn(
        flag_column, null_as_false(col(flag_column))
    )


def explode_transfer_sides(transfers: DataFrame) -> DataFrame:
    """Return a row per non-null transfer side, adding ``address``, ``partner`` and ``is_sender``."""

    def build_side_struct(address_column: str, counterparty_column: str) -> Column:
        is_sender = lit(address_column == "from_address").alias("is_sender")
        return struct(
            col(address_column).alias("address"),
            col(counterparty_column).alias("partner"),
            is_sender,
        )

    sides = array(
        build_side_struct("from_address", "to_address"),
        build_side_struct("to_address", "from_address"),
    )
    return transfers.select("*", inline(sides)).filter(all_not_null("address"))


def build_flow_aggregates() -> list[Column]:
    """Build sent and received count and value aggregates for ``explode_transfer_sides`` output."""
    is_sender = col("is_sender")
    value = col("value_usd")
    return [
        count_if(is_sender).alias("sent"),
        count_if(~is_sender).alias("received"),
        sum_or_zero(when(is_sender, value)).alias("sent_usd"),
        sum_or_zero(when(~is_sender, value)).alias("received_usd"),
    ]


def compute_watchlist_daily_totals(
    transfers: DataFrame,
    watchlist: DataFrame,
    max_broadcast: int = _MAX_BROADCAST_ADDRESSES,
) -> DataFrame:
    """Compute daily sent and received totals per watchlisted address. ``transfers`` may be a stream.

    Stateful streams run without adaptive query execution, so a watchlist that is too large to
    broadcast uses a salted join to spread skewed addresses across tasks.
    """
    sides = explode_transfer_sides(transfers)
    watchlisted = get_watchlist_addresses(watchlist)
    if watchlist.count() <= max_broadcast:
        watchlisted = broadcast(watchlisted)
    else:
        sides = sides.withColumn(
            "salt", pmod(F.hash("transaction_id"), _NUM_SALT_BUCKETS)
        )
        watchlisted = watchlisted.withColumn(
            "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
        )
    return (
        sides.join(watchlisted, watchlisted.columns, "left_semi")
        .groupBy("address", to_activity_day("transaction_date"))
        .agg(*build_flow_aggregates())
    )


def find_unalerted_hits(
    transfers: DataFrame, watchlist: DataFrame, alert_log: DataFrame
) -> DataFrame:
    """Return processed transfers that involve a watchlisted address but have no logged alert."""
    listings = (
        watchlist.filter(all_not_null("address"))
        .groupBy("address")
        .agg(struct(F.min("listed_at").alias("since")).alias("listing"))
    )
    screened = transfers.filter("processed")
    for address_column, side in (
        ("from_address", "sender"),
        ("to_address", "receiver"),
    ):
        screened = lookup(
            screened,
            listings.withColumnRenamed("listing", side),
            {address_column: "address"},
        )
    listed_side = (
        when(all_not_null("sender", "receiver"), "both")
        .when(all_not_null("sender"), "sender")
        .otherwise("receiver")
    )
    listed_at = least("sender.since", "receiver.since")
    return (
        screened.filter(all_not_null("sender") | all_not_null("receiver"))
        .join(
            alert_log.select("transaction_id").distinct(), "transaction_id", "left_anti"
        )
        .select(
            "transaction_id",
            listed_side.alias("listed_side"),
            listed_at.alias("listed_at"),
            (col("transaction_date") < listed_at).alias("before_listing"),
            "value_usd",
        )
    )
