"""Transaction velocity checks per account or sender.

To avoid sorting rows per key, they are aggregated by key and time slot, with slots no longer than
the gap threshold. Every row in a slot except the first is then within the threshold of its
predecessor, and the first is compared with the last row of the previous slot. The number of slots
per key and day is bounded regardless of row count, even if all rows share the same timestamp.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    floor,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from tallywatch.functions.conditions import null_as_false
from tallywatch.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    to_whole_seconds,
    whole_seconds_between,
)
from tallywatch.operators.joins import lookup


def slot_start(width: int) -> Column:
    """Return the start of a transaction's time slot in seconds. Slots never span midnight."""
    event_seconds = to_whole_seconds(col("transaction_date"))
    return (event_seconds - event_seconds % SECONDS_PER_DAY % width).alias("slot")


def aggregate_time_slots(
    df: DataFrame, key: str, width: int, look_back: int
) -> DataFrame:
    """Aggregate transactions by key and time slot of ``width`` seconds.

    Rows with a null date form a single slot and day per key.

    Returns:
        The key and ``slot``; its number of ``events``; ``first_id`` and ``first_at`` of its
        earliest row; ``day_events``, the key's row count for that calendar day; and
        ``previous_at``, the timestamp of the last row before the slot, which may be null if that
        row is more than ``look_back`` seconds earlier.
    """
    first_event = F.min(struct("transaction_date", "transaction_id"))
    slots_df = df.groupBy(key, slot_start(width)).agg(
        count("*").alias("events"),
        first_event["transaction_id"].alias("first_id"),
        first_event["transaction_date"].alias("first_at"),
        F.max("transaction_date").alias("last_at"),
    )
    # Replicate slots just before midnight into the next day's partition as possible predecessors.
    slot_day = floor(col("slot") / SECONDS_PER_DAY)
    last_day = floor((col("slot") + width + look_back) / SECONDS_PER_DAY)
    exploded_df = slots_df.withColumn(
        "day", explode_outer(sequence(slot_day, last_day))
    )
    is_slot_day = col("day").eqNullSafe(slot_day)
    day_window = Window.partitionBy(key, "day").orderBy("slot")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        exploded_df.select(
            key,
            "slot",
            "day",
            "events",
            "first_id",
            "first_at",
            lag("last_at").over(day_window).alias("previous_at"),
            F.sum(when(is_slot_day, col("events")))
            .over(full_day_window)
            .alias("day_events"),
        )
        .filter(is_slot_day)
        .drop("day")
    )


def with_velocity_flags(
    df: DataFrame,
    key: str,
    gap_seconds: int,
    count_fractions: bool,
    daily_limit: int | None = None,
) -> DataFrame:
    """Add non-null ``is_rapid`` and ``is_busy_day`` flags. Null keys are grouped together.

    Args:
        gap_seconds: a dated row is rapid if it follows the previous row for its key, ordered by
            timestamp and id, by less than this many seconds.
        count_fractions: whether to keep fractional seconds or truncate them before subtracting.
        daily_limit: a day is busy for a key if its row count exceeds this limit.
    """
    previous_at = col("previous_at")
    first_at = col("first_at")
    if count_fractions:
        is_within_gap = (
            micros_between(previous_at, first_at) < gap_seconds * MICROS_PER_SECOND
        )
    else:
        is_within_gap = whole_seconds_between(previous_at, first_at) < gap_seconds
    is_busy_day = lit(False) if daily_limit is None else col("day_events") > daily_limit
    flagged_slots_df = (
        aggregate_time_slots(df, key, width=gap_seconds, look_back=gap_seconds)
        .filter((col("events") > 1) | is_within_gap | is_busy_day)
        .select(
            key,
            "slot",
            "first_id",
            is_within_gap.alias("first_is_rapid"),
            is_busy_day.alias("is_busy_day"),
        )
    )
    is_rapid = col("slot").isNotNull() & (
        col("first_is_rapid") | (col("transaction_id") != col("first_id"))
    )
    return lookup(
        df.select("*", slot_start(gap_seconds)), flagged_slots_df, [key, "slot"]
    ).select(
        *df.columns,
        null_as_false(is_rapid).alias("is_rapid"),
        null_as_false(col("is_busy_day")).alias("is_busy_day"),
    )
