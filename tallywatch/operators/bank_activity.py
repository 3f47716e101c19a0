"""Analyses of bank activity that detect patterns the basic rules miss."""

import string
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    make_dt_interval,
    sequence,
    struct,
    substring_index,
    translate,
    trim,
    unix_date,
    when,
)

from tallywatch.functions.conditions import null_as_false, all_not_null
from tallywatch.functions.numbers import AMOUNT_SUM_TYPE, sum_or_zero
from tallywatch.functions.times import to_activity_day, whole_seconds_between
from tallywatch.operators.components import find_component_roots
from tallywatch.operators.joins import lookup
from tallywatch.operators.ordered import compute_rolling_totals
from tallywatch.operators.pace import slot_start
from tallywatch.settings import BankRules
from tallywatch.sources.scratch import materialize


def compute_country_exposure(
    transactions: DataFrame, rules: BankRules = BankRules()
) -> DataFrame:
    """Aggregate daily activity per high-risk country, including case and padding variants."""

    def normalize(name: Column) -> Column:
        return translate(trim(name), string.ascii_uppercase, string.ascii_lowercase)

    country = normalize(col("country"))
    canonical_name = lit(None).cast("string")
    high_risk_names = {name: normalize(lit(name)) for name in rules.high_risk_countries}
    for name, normalized_name in high_risk_names.items():
        canonical_name = when(country == normalized_name, name).otherwise(
            canonical_name
        )
    is_exact = col("country") == col("listed_country")
    return (
        transactions.filter(country.isin(list(high_risk_names.values())))
        .withColumn("listed_country", canonical_name)
        .groupBy("listed_country", to_activity_day("transaction_date"))
        .agg(
            count_if(is_exact).alias("alerted"),
            count_if(~is_exact).alias("missed"),
            count_distinct("account_id").alias("accounts"),
            sum_or_zero("amount").alias("amount_sum"),
        )
    )


def compute_daily_totals(transactions: DataFrame) -> DataFrame:
    """Count and sum payments per account and day. Also supports streaming DataFrames."""
    return transactions.groupBy("account_id", to_activity_day("transaction_date")).agg(
        count("*").alias("payments"), sum_or_zero("amount").alias("amount_sum")
    )


def find_first_payments(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Find live transactions that are an account's first to a payee, counting archived history."""
    pair_cols = ["account_id", "payee_id"]
    is_complete = all_not_null(*pair_cols, "transaction_date")
    archived = (
        archive.filter(is_complete)
        .groupBy(*pair_cols, "transaction_id")
        .agg(F.min("transaction_date").alias("transaction_date"))
    )
    purged = lookup(
        archived, live.select("transaction_id"), ["transaction_id"], "left_anti"
    )
    history = (
        live.filter(is_complete)
        .withColumn("is_live", lit(True))
        .unionByName(purged, allowMissingColumns=True)
    )
    payment = struct("transaction_date", "transaction_id", "amount", "is_live")
    return (
        history.groupBy(*pair_cols)
        .agg(F.min(payment).alias("first"), (count("*") - 1).alias("later_payments"))
        .filter("first.is_live")
        .select(
            *pair_cols,
            "first.transaction_id",
            "first.transaction_date",
            "first.amount",
            "later_payments",
        )
    )


def find_rolling_limit_breaches(
    transactions: DataFrame, rules: BankRules = BankRules()
) -> DataFrame:
    """Find transactions where the account's rolling 24-hour count exceeds the daily limit."""
    epoch_day = unix_date(col("transaction_date").cast("date"))
    valid_rows = transactions.filter(
        all_not_null("account_id", "transaction_date")
    ).select("transaction_id", "account_id", "transaction_date", epoch_day.alias("day"))
    # A 24-hour window spans two calendar days, so keep only days that exceed the limit when
    # combined with an adjacent day.
    account_window = Window.partitionBy("account_id").orderBy("day")
    max_two_day_count = greatest(
        F.sum("same_day").over(account_window.rangeBetween(-1, 0)),
        F.sum("same_day").over(account_window.rangeBetween(0, 1)),
    )
    candidate_days = (
        valid_rows.groupBy("account_id", "day")
        .agg(count("*").alias("same_day"))
        .withColumn("two_days", max_two_day_count)
        .filter(col("two_days") > rules.daily_limit)
        .drop("two_days")
    )
    rolling_counts = compute_rolling_totals(
        materialize(
            lookup(valid_rows, candidate_days, ["account_id", "day"], "inner").drop(
                "day"
            )
        ),
        key="account_id",
        length=timedelta(hours=24),
        wanted=lit(True),
        include_present=True,
        sums={"last_24h": lit(1)},
        keep=["same_day"],
    )
    return rolling_counts.filter(col("last_24h") > rules.daily_limit).select(
        "transaction_id",
        "account_id",
        "last_24h",
        "same_day",
        (col("same_day") <= rules.daily_limit).alias("missed_by_daily_rule"),
    )


def detect_structuring(
    transactions: DataFrame, rules: BankRules = BankRules()
) -> DataFrame:
    """Find account-days where amounts at or below the large-amount threshold together exceed it."""
    amount = col("amount")
    return (
        transactions.filter(all_not_null("account_id", "transaction_date"))
        .filter((amount > 0) & (amount <= rules.large_amount))
        .groupBy("account_id", to_activity_day("transaction_date"))
        .agg(
            count("*").alias("payments"),
            F.sum(amount).alias("amount_sum"),
            F.max(amount).alias("largest_amount"),
            F.min("transaction_date").alias("first_at"),
            F.max("transaction_date").alias("last_at"),
        )
        .filter(col("amount_sum") > rules.large_amount)
    )


def find_shared_payee_groups(
    transactions: DataFrame, rules: BankRules = BankRules()
) -> DataFrame:
    """Find connected components of accounts linked by shared high-risk payees.

    Accounts and payees form a bipartite graph, so a payee shared by many accounts needs one edge
    per account rather than one per pair of accounts.
    """
    edges = transactions.filter(
        col("country").isin(list(rules.high_risk_countries))
    ).select(concat(lit("account "), "account_id"), concat(lit("payee "), "payee_id"))
    party_id = substring_index("node", " ", -1).cast("bigint")
    members = find_component_roots(edges).select(
        "root", when(col("node").startswith("account"), party_id).alias("account_id")
    )
    groups = (
        members.groupBy("root")
        .agg(
            F.min("account_id").alias("group_id"),
            count("account_id").alias("group_accounts"),
            count_if(~all_not_null("account_id")).alias("group_payees"),
        )
        .filter(col("group_accounts") > 1)
    )
    return lookup(
        members.filter(all_not_null("account_id")), groups, ["root"], "inner"
    ).drop("root")


def build_activity_spans(
    transactions: DataFrame, rules: BankRules = BankRules()
) -> DataFrame:
    """Pre-aggregate each account's rows into time spans short enough to lie within one burst."""
    return (
        transactions.filter(all_not_null("account_id", "transaction_date"))
        .groupBy("account_id", slot_start(rules.rapid_gap_seconds))
        .agg(
            F.min("transaction_date").alias("started_at"),
            F.max("transaction_date").alias("ended_at"),
            count("*").alias("payments"),
            sum_or_zero("amount").alias("amount_sum"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, rules: BankRules = BankRules()) -> DataFrame:
    """Merge an account's spans into bursts where they overlap or follow in rapid succession.

    Spans are merged per day, and a span that extends into later days is replicated to them. Only
    each day's first and last bursts are then merged per account, so no task sorts an account's
    whole history.
    """
    gap = rules.rapid_gap_seconds
    start_day = col("started_at").cast("date")
    last_day = (col("ended_at") + make_dt_interval(secs=lit(gap))).cast("date")
    day_window = Window.partitionBy("account_id", "day")
    ordered_window = day_window.orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_burst = null_as_false(
        whole_seconds_between(prev_max_end, col("started_at")) < gap
    )
    starts_burst = (col("day") == start_day) & ~continues_burst
    has_later_burst = col("opening") < F.max("opening").over(day_window)
    aggs = [
        F.max("ended_at").alias("ended_at"),
        F.sum("payments").alias("payments"),
        F.sum("amount_sum").cast(AMOUNT_SUM_TYPE).alias("amount_sum"),
    ]
    # At this stage, "opening" is null for a burst that started on an earlier day.
    daily_bursts = (
        spans.withColumn("day", explode(sequence(start_day, last_day)))
        .withColumn("opening", when(starts_burst, col("started_at")))
        .withColumn("opening", F.max("opening").over(ordered_window))
        .withColumn("closed", when(has_later_burst, col("opening")))
        .filter(col("day") == start_day)
        .groupBy("account_id", "day", "opening", "closed")
        .agg(*aggs)
    )
    cross_day_window = Window.partitionBy("account_id", "closed").orderBy(
        "day", "opening"
    )
    bursts = daily_bursts.withColumn(
        "started_at", F.max("opening").over(cross_day_window)
    )
    return bursts.groupBy("account_id", "started_at").agg(*aggs)
