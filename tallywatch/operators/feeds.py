"""Transform the branch feed and raw crypto lines into rows for the live tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    max_by,
    nullif,
    size,
    split,
    struct,
    when,
)

from tallywatch.functions.conditions import null_as_false, all_not_null
from tallywatch.functions.numbers import round_to_cents
from tallywatch.functions.times import date_status, parse_timestamp

BANK_VALUE_COLUMNS = (
    "account_id",
    "amount",
    "transaction_date",
    "country",
    "transaction_type",
    "payee_id",
)
CRYPTO_FIELDS = (
    "transaction_id",
    "from_address",
    "to_address",
    "value_usd",
    "transaction_fee",
    "transaction_date",
    "blockchain",
)

_NUMBER_PATTERN = r"\A-?\d{1,20}(\.\d{1,8})?\z"


def conform_feed(feed_df: DataFrame) -> DataFrame:
    """Apply the live table's types and defaults to the feed, and add ``date_status``.

    No rows are dropped, and columns that are not in the live schema pass through.
    """
    typed_df = feed_df.withColumns(
        {
            "amount": round_to_cents(col("amount")),
            "transaction_date": parse_timestamp(col("transaction_date")),
            "date_status": date_status(col("transaction_date")),
            "processed": (
                col("processed") if "processed" in feed_df.columns else lit(False)
            ),
        }
    )
    leading_cols = ["line_id", "transaction_id", *BANK_VALUE_COLUMNS, "processed"]
    return typed_df.select(
        *leading_cols, *(name for name in typed_df.columns if name not in leading_cols)
    )


def has_unparseable_date() -> Column:
    """Return a condition matching raw feed rows with a non-blank date that cannot be parsed."""
    return date_status(col("transaction_date")) == "unreadable"


def get_parseable_feed_rows(feed_df: DataFrame) -> DataFrame:
    """Return the conformed feed, excluding rows with an unparseable date."""
    return conform_feed(feed_df.filter(~has_unparseable_date())).drop("date_status")


def get_rejected_feed_rows(feed_df: DataFrame, require_id: bool = False) -> DataFrame:
    """Return the raw feed rows that cannot be loaded, with a rejection ``reason``."""
    reason = when(has_unparseable_date(), "unreadable_date")
    if require_id:
        reason = reason.when(~all_not_null("transaction_id"), "no_id")
    return feed_df.withColumn("reason", reason).filter(all_not_null("reason"))


def find_duplicate_keys(feed_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Return the feed ids that would violate the live table's primary key."""
    id_counts_df = (
        feed_df.filter(all_not_null("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            count("*").alias("feed_rows"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )
    live_ids_df = live_df.select("transaction_id", lit(True).alias("is_live"))
    is_live = null_as_false(col("is_live"))
    return (
        id_counts_df.join(live_ids_df, "transaction_id", "left")
        .select(
            "transaction_id",
            "feed_rows",
            is_live.alias("is_live"),
            (col("feed_rows") - (~is_live).cast("int")).alias("rejected_rows"),
            "first_line_id",
            "last_line_id",
        )
        .filter(col("rejected_rows") > 0)
    )


def get_feed_changes(feed_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Return the rows to upsert: the latest valid feed row per id, if new or changed.

    Rows are marked as unprocessed, and their ``outcome`` is 'inserted' or 'updated'.
    """
    value_struct = struct(*BANK_VALUE_COLUMNS)
    latest_df = (
        get_parseable_feed_rows(feed_df.filter(all_not_null("transaction_id")))
        .groupBy("transaction_id")
        .agg(max_by(value_struct, "line_id").alias("new"))
    )
    return (
        latest_df.join(
            live_df.select("transaction_id", value_struct.alias("old")),
            "transaction_id",
            "left",
        )
        .filter(~col("new").eqNullSafe(col("old")))
        .select(
            "transaction_id",
            "new.*",
            lit(False).alias("processed"),
            when(all_not_null("old"), "updated").otherwise("inserted").alias("outcome"),
        )
    )


def parse_crypto_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each raw line into a ``status`` and seven typed fields, which are null unless 'ok'.

    An invalid line gets the first status that applies: 'bad_layout', 'header', 'no_id',
    'bad_number' or 'bad_date'.
    """
    raw_fields = {
        name: nullif(get("_fields", index), lit(""))
        for index, name in enumerate(CRYPTO_FIELDS)
    }
    value = raw_fields["value_usd"]
    fee = raw_fields["transaction_fee"]
    date = raw_fields["transaction_date"]
    status = (
        when(~null_as_false(size("_fields") == len(CRYPTO_FIELDS)), "bad_layout")
        .when(raw_fields["transaction_id"] == "transaction_id", "header")
        .when(raw_fields["transaction_id"].isNull(), "no_id")
        .when(~value.rlike(_NUMBER_PATTERN) | ~fee.rlike(_NUMBER_PATTERN), "bad_number")
        .when(date_status(date) == "unreadable", "bad_date")
        .otherwise("ok")
    )
    typed_fields = raw_fields | {
        "value_usd": value.try_cast("decimal(28,8)"),
        "transaction_fee": fee.try_cast("decimal(28,8)"),
        "transaction_date": parse_timestamp(date),
    }
    return (
        lines_df.withColumn("_fields", split("raw_line", ","))
        .withColumn("status", status)
        .withColumns(
            {
                name: when(col("status") == "ok", typed_fields[name])
                for name in typed_fields
            }
        )
        .drop("_fields")
    )
