"""Compliance reporting over two sources: the branch feed and the pending bank transactions.

A row's ``origin`` is 'feed' or 'table', and ``origin_id`` is its key in that source. Transactions
that are resent or appear in both sources are not deduplicated; ``summarise_double_counting``
measures the effect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    length,
    lit,
    max_by,
    struct,
    when,
)

from tallywatch.functions.conditions import null_as_false, is_pending, all_not_null
from tallywatch.functions.numbers import (
    AMOUNT_TYPE,
    AMOUNT_SUM_TYPE,
    round_to_cents,
    sum_or_zero,
)
from tallywatch.functions.times import format_micros, parse_timestamp
from tallywatch.operators.feeds import has_unparseable_date
from tallywatch.settings import REPORTING_THRESHOLD
from tallywatch.sources.csv_files import blanks_to_null

_REQUIRED_COLUMNS = ("transaction_date", "amount", "transaction_type")


def extract_sources(feed: DataFrame, transactions: DataFrame) -> DataFrame:
    """Union both sources into a raw dataset with the feed's types: double amounts, string dates."""
    converted = transactions.withColumns(
        {
            "amount": col("amount").cast("double"),
            "transaction_date": format_micros(col("transaction_date")),
        }
    )
    return _union_sources(feed, converted.filter(is_pending())).drop("line_id")


def get_reportable_transactions(
    feed: DataFrame, transactions: DataFrame, threshold: int = REPORTING_THRESHOLD
) -> DataFrame:
    """Return rows from both sources whose amount, rounded to cents, exceeds the threshold.

    All columns of either source pass through, aligned by name and null where a source lacks them.

    Raises:
        ValueError: if the date, amount or type column is missing from both sources.
    """
    feed, transactions = _with_required_columns(feed, transactions)
    parsed_feed = feed.filter(~has_unparseable_date()).withColumns(
        {
            "amount": round_to_cents(col("amount")),
            "transaction_date": parse_timestamp(col("transaction_date")),
        }
    )
    return _union_sources(parsed_feed, transactions.filter(is_pending())).filter(
        is_reportable(threshold)
    )


def summarise_source_outcomes(
    feed: DataFrame, transactions: DataFrame, threshold: int = REPORTING_THRESHOLD
) -> DataFrame:
    """Count and sum source rows by ``origin`` and ``fate`` ('reported' or an exclusion reason)."""
    feed, transactions = _with_required_columns(feed, transactions)

    def classify_rows(
        df: DataFrame, origin: str, exclusion_reason: Column, amount: Column
    ) -> DataFrame:
        outcome = (
            exclusion_reason.when(amount.isNull(), "no_amount")
            .when(col("amount") <= 0, "not_positive")
            .when(amount <= max(threshold, 0), "under_floor")
            .when(_has_type(), "reported")
            .otherwise("untyped")
        )
        return df.select(
            lit(origin).alias("origin"), outcome.alias("fate"), amount.alias("cents")
        )

    bad_date = when(has_unparseable_date(), "bad_date")
    not_pending = when(~null_as_false(is_pending()), "not_pending")
    return (
        classify_rows(feed, "feed", bad_date, round_to_cents(col("amount")))
        .unionByName(classify_rows(transactions, "table", not_pending, col("amount")))
        .groupBy("origin", "fate")
        .agg(
            count("*").alias("source_rows"),
            sum_or_zero("cents").cast(AMOUNT_SUM_TYPE).alias("amount_sum"),
        )
    )


def profile_columns(
    df: DataFrame, feed_cols: Sequence[str], table_cols: Sequence[str]
) -> DataFrame:
    """Return each column's source (``found_in``) and its non-null, null and distinct counts."""

    def build_profile(name: str) -> Column:
        found_in = (
            "feed"
            if name not in table_cols
            else "both" if name in feed_cols else "table"
        )
        return struct(
            lit(name).alias("column_name"),
            lit(found_in).alias("found_in"),
            count(name).alias("filled"),
            (count("*") - count(name)).alias("missing"),
            count_distinct(name).alias("distinct_values"),
        )

    profiles = array(*map(build_profile, dict.fromkeys([*feed_cols, *table_cols])))
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))


def is_reportable(threshold: int = REPORTING_THRESHOLD) -> Column:
    """Check whether the amount is positive and exceeds the reporting threshold."""
    return col("amount") > max(threshold, 0)


def summarise_by_type(reportable: DataFrame, *group_cols: Column) -> DataFrame:
    """Sum and count amounts per transaction type, excluding rows with a null or empty type."""
    return (
        reportable.filter(_has_type())
        .groupBy(*group_cols, "transaction_type")
        .agg(F.sum("amount").alias("amount_sum"), count("*").alias("amount_count"))
    )


def summarise_double_counting(reportable: DataFrame) -> DataFrame:
    """Return reported totals per transaction type and the excess caused by duplicates.

    Among rows sharing an ID, the bank table row takes precedence, then the latest feed line.
    """
    typed_rows = reportable.filter(_has_type())
    precedence = struct(col("origin") == "table", "origin_id")
    deduplicated = (
        typed_rows.filter(all_not_null("transaction_id"))
        .groupBy("transaction_id")
        .agg(max_by(struct("transaction_type", "amount"), precedence).alias("row"))
        .select("row.*", lit(0).alias("reported"), lit(-1).alias("excess"))
    )
    # Count every row with an ID as excess, then subtract the one row retained per ID.
    entries = typed_rows.select(
        "transaction_type",
        "amount",
        lit(1).alias("reported"),
        all_not_null("transaction_id").cast("int").alias("excess"),
    ).unionByName(deduplicated)
    agg_exprs = []
    for name in ("reported", "excess"):
        agg_exprs.append(F.sum(name).alias(f"{name}_count"))
        agg_exprs.append(
            F.sum(col(name) * col("amount")).cast(AMOUNT_SUM_TYPE).alias(f"{name}_sum")
        )
    return entries.groupBy("transaction_type").agg(*agg_exprs)


def _has_type() -> Column:
    # A comparison with '' would be pushed down, and databases handle empty strings inconsistently.
    return length("transaction_type") > 0


def _with_required_columns(
    feed: DataFrame, transactions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    def add_missing_columns(
        df: DataFrame, date_type: str, amount_type: str
    ) -> DataFrame:
        col_types = zip(_REQUIRED_COLUMNS, (date_type, amount_type, "string"))
        null_cols = {
            name: lit(None).cast(dtype)
            for name, dtype in col_types
            if name not in df.columns
        }
        return df.withColumns(null_cols)

    if missing := sorted(
        set(_REQUIRED_COLUMNS) - {*feed.columns, *transactions.columns}
    ):
        raise ValueError(f"neither source has the columns {missing}")
    return add_missing_columns(feed, "string", "double"), add_missing_columns(
        transactions, "timestamp_ntz", AMOUNT_TYPE
    )


def _union_sources(feed: DataFrame, transactions: DataFrame) -> DataFrame:
    def with_origin(df: DataFrame, origin: str, key_col: str) -> DataFrame:
        origin_id = col(key_col) if key_col in df.columns else lit(None).cast("bigint")
        return df.select(lit(origin).alias("origin"), origin_id.alias("origin_id"), "*")

    from_table = with_origin(transactions, "table", "transaction_id")
    from_feed = with_origin(feed, "feed", "line_id")
    return blanks_to_null(from_table.unionByName(from_feed, allowMissingColumns=True))
