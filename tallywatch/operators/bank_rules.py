"""Bank transaction monitoring rules and reports on their results.

* High-Risk Country: the country exactly matches a configured high-risk country.
* Round Amount: the amount is a multiple of the configured number.
* Rapid Succession: the time since the account's previous transaction is below the threshold.
* High Frequency: the account's transaction count for the calendar day exceeds the limit.
* New Payee: the transaction is the only one for its account and payee.
* Large Amount, if enabled: the amount exceeds the threshold.

Null account IDs are treated as one account. An account's rows with null dates are treated as one
day and never trigger Rapid Succession.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from tallywatch.functions.conditions import any_of, null_as_false, all_not_null
from tallywatch.functions.numbers import is_multiple, sum_or_zero
from tallywatch.functions.times import SECONDS_PER_DAY, whole_seconds_between
from tallywatch.operators.joins import lookup
from tallywatch.operators.ordered import with_previous
from tallywatch.operators.pace import with_velocity_flags
from tallywatch.settings import RETENTION_DAYS, BankRules

HIGH_RISK_COUNTRY = "High-Risk Country"
ROUND_AMOUNT = "Round Amount"
RAPID_SUCCESSION = "Rapid Succession"
HIGH_FREQUENCY = "High Frequency"
NEW_PAYEE = "New Payee"
LARGE_AMOUNT = "Large Amount"


def generate_rule_alerts(
    transactions: DataFrame, rules: BankRules = BankRules()
) -> DataFrame:
    """Return one ``transaction_id``, ``alert_type`` row per transaction and triggered rule."""
    return generate_activity_alerts(transactions, rules).unionByName(
        generate_new_payee_alerts(transactions)
    )


def generate_activity_alerts(
    transactions: DataFrame, rules: BankRules = BankRules(), keep: Sequence[str] = ()
) -> DataFrame:
    """Generate the alerts that later transactions cannot invalidate: all except New Payee.

    Row-level rules are evaluated during the scan, so their input columns are never shuffled.
    """

    def build_alerts(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
        labels = array(
            *(when(condition, label) for label, condition in conditions.items())
        )
        labelled = df.select(
            "transaction_id", explode(labels).alias("alert_type"), *keep
        )
        return labelled.filter(all_not_null("alert_type"))

    return build_alerts(transactions, _value_rules(rules)).unionByName(
        build_alerts(_with_velocity(transactions, rules), _timing_rules())
    )


def generate_new_payee_alerts(transactions: DataFrame) -> DataFrame:
    """Generate New Payee alerts. A repeated account-payee pair gets none, even for its first row."""
    return (
        count_payments_by_payee(
            transactions.filter(all_not_null("account_id", "payee_id"))
        )
        .filter(col("payments") == 1)
        .select(
            col("new_payee_transaction_id").alias("transaction_id"),
            lit(NEW_PAYEE).alias("alert_type"),
        )
    )


def count_payments_by_payee(transactions: DataFrame) -> DataFrame:
    """Count payments per account and payee, with the transaction ID if it triggers New Payee."""
    is_new_payee = (count("*") == 1) & all_not_null("account_id", "payee_id")
    return transactions.groupBy("account_id", "payee_id").agg(
        count("*").alias("payments"),
        when(is_new_payee, F.min("transaction_id")).alias("new_payee_transaction_id"),
    )


def generate_large_amount_alerts(
    transactions: DataFrame, rules: BankRules = BankRules()
) -> DataFrame:
    """Generate only Large Amount alerts, with each transaction's account, amount and date."""
    return transactions.filter(_is_large_amount(rules)).select(
        "transaction_id",
        lit(LARGE_AMOUNT).alias("alert_type"),
        "account_id",
        "amount",
        "transaction_date",
    )


def find_round_amounts(
    transactions: DataFrame, rules: BankRules = BankRules()
) -> DataFrame:
    """Find round amounts, ignoring cents; ``is_exact`` marks those still round including cents."""
    amount = col("amount")
    return transactions.filter(is_multiple(amount, rules.round_multiple)).select(
        "transaction_id",
        "account_id",
        "amount",
        is_multiple(amount, rules.round_multiple, count_cents=True).alias("is_exact"),
    )


def find_rapid_succession(
    transactions: DataFrame, rules: BankRules = BankRules()
) -> DataFrame:
    """The evidence behind each Rapid Succession alert: the previous transaction and the gap."""
    order_cols = ["transaction_date", "transaction_id"]
    dated = transactions.filter(all_not_null("transaction_date")).select(
        "account_id", *order_cols
    )
    gap = whole_seconds_between(
        col("previous.transaction_date"), col("transaction_date")
    )
    return (
        with_previous(dated, ["account_id"], order_cols)
        .select(
            "transaction_id",
            "account_id",
            col("previous.transaction_id").alias("previous_id"),
            gap.alias("gap_seconds"),
        )
        .filter(col("gap_seconds") < rules.rapid_gap_seconds)
    )


def with_rule_matches(
    transactions: DataFrame, rules: BankRules = BankRules()
) -> DataFrame:
    """Add ``matches``: a struct with one flag per rule, named and sorted by alert type."""
    new_payees = generate_new_payee_alerts(transactions).select(
        "transaction_id", lit(True).alias("_single")
    )
    conditions = _value_rules(rules) | _timing_rules() | {NEW_PAYEE: col("_single")}
    matches = struct(
        *(null_as_false(conditions[label]).alias(label) for label in sorted(conditions))
    )
    return (
        _with_velocity(transactions, rules)
        .join(new_payees, "transaction_id", "left")
        .select(*transactions.columns, matches.alias("matches"))
    )


def summarise_rule_overlap(
    transactions: DataFrame, rules: BankRules = BankRules()
) -> DataFrame:
    """Count transactions and sum their amounts by the exact combination of triggered rules."""
    matched = with_rule_matches(transactions, rules)
    rule_names = concat_ws(
        "+", *(when(flag, label) for label, flag in _get_match_flags(matched).items())
    )
    combination = when(rule_names == "", "none").otherwise(rule_names)
    return matched.groupBy(combination.alias("alert_types")).agg(
        count("*").alias("transaction_count"), sum_or_zero("amount").alias("amount_sum")
    )


def rank_flagged_accounts(
    transactions: DataFrame, rules: BankRules = BankRules(), top_n: int = 100
) -> DataFrame:
    """Rank the ``top_n`` accounts by number of distinct rules triggered, then by flagged amount."""
    matched = with_rule_matches(transactions.filter(all_not_null("account_id")), rules)
    flags = _get_match_flags(matched).values()
    order_cols = [desc("rules_hit"), desc("flagged_amount"), asc("account_id")]
    top_accounts = (
        matched.filter(any_of(flags))
        .groupBy("account_id")
        .agg(
            sum(F.max(flag).cast("int") for flag in flags).alias("rules_hit"),
            count("*").alias("flagged"),
            sum_or_zero("amount").alias("flagged_amount"),
        )
        .orderBy(*order_cols)
        .limit(top_n)
    )
    # The unpartitioned window is safe because its input is limited to top_n rows.
    return top_accounts.select(
        row_number().over(Window.orderBy(*order_cols)).alias("place"), "*"
    )


def reconcile_alert_log(
    transactions: DataFrame, alert_log: DataFrame, rules: BankRules = BankRules()
) -> DataFrame:
    """Reconcile the alert log with current rule results, counting transactions per alert type.

    A logged alert is ``confirmed`` if the rules reproduce it, ``unsupported`` if they do not, or
    ``not_live`` if its transaction is absent. Alerts missing from the log are ``unlogged``.
    """
    join_keys = ["transaction_id", "alert_type"]
    live_ids = transactions.select("transaction_id", lit(True).alias("is_live"))
    logged_alerts = (
        alert_log.filter(all_not_null(*join_keys))
        .select(*join_keys)
        .distinct()
        .join(live_ids, "transaction_id", "left")
        .fillna({"is_live": False})
    )
    detected_alerts = generate_rule_alerts(transactions, rules).withColumn(
        "found", lit(True)
    )
    is_live = col("is_live")
    is_detected = all_not_null("found")
    return (
        logged_alerts.join(detected_alerts, join_keys, "full")
        .groupBy("alert_type")
        .agg(
            count_if(is_live & is_detected).alias("confirmed"),
            count_if(is_live & ~is_detected).alias("unsupported"),
            count_if(~is_live).alias("not_live"),
            count_if(is_live.isNull()).alias("unlogged"),
        )
    )


def replay_daily(
    transactions: DataFrame,
    rules: BankRules = BankRules(),
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Compute the date each alert would first have been logged if the monitor had run daily.

    A cycle runs on every day with a transaction and covers that day and the preceding retention
    period. Results are derived without running each cycle: all rules except New Payee are decided
    on the transaction date, and New Payee fires in the first cycle after the account-payee pair's
    previous payment has expired, unless its next payment has arrived by then.
    """
    if rules.rapid_gap_seconds > retention_days * SECONDS_PER_DAY:
        raise ValueError("the retention period must cover the rapid-succession gap")
    day = col("day")
    dated = transactions.filter(all_not_null("transaction_date")).withColumn(
        "day", col("transaction_date").cast("date")
    )
    activity_alerts = generate_activity_alerts(
        dated, rules, keep=["day"]
    ).withColumnRenamed("day", "logged_on")

    next_cycle = (
        dated.select("day")
        .distinct()
        .select("day", explode(sequence(day - retention_days, day)).alias("alone_from"))
        .groupBy("alone_from")
        .agg(F.min("day").alias("logged_on"))
    )
    # With one row per pair and day, window partition size is bounded by the number of days.
    payee_window = Window.partitionBy("account_id", "payee_id").orderBy("day")
    ttl_days = retention_days + 1
    candidates = (
        dated.filter(all_not_null("account_id", "payee_id"))
        .groupBy("account_id", "payee_id", "day")
        .agg(
            count("*").alias("payments"),
            F.min("transaction_id").alias("transaction_id"),
        )
        .select(
            "transaction_id",
            "payments",
            greatest(day, lag(day).over(payee_window) + ttl_days).alias("alone_from"),
            least(day + ttl_days, lead(day).over(payee_window)).alias("alone_until"),
        )
        .filter((col("payments") == 1) & (col("alone_from") < col("alone_until")))
    )
    new_payee_alerts = (
        lookup(candidates, next_cycle, ["alone_from"], "inner")
        .filter(col("logged_on") < col("alone_until"))
        .select("transaction_id", lit(NEW_PAYEE).alias("alert_type"), "logged_on")
    )
    return activity_alerts.unionByName(new_payee_alerts)


def _with_velocity(transactions: DataFrame, rules: BankRules) -> DataFrame:
    return with_velocity_flags(
        transactions,
        "account_id",
        rules.rapid_gap_seconds,
        count_fractions=False,
        daily_limit=rules.daily_limit,
    )


def _is_large_amount(rules: BankRules) -> Column:
    return col("amount") > rules.large_amount


def _timing_rules() -> dict[str, Column]:
    """Map alert types to conditions on the columns added by ``_with_velocity``."""
    return {RAPID_SUCCESSION: col("is_rapid"), HIGH_FREQUENCY: col("is_busy_day")}


def _value_rules(rules: BankRules) -> dict[str, Column]:
    """Map alert types to row-level conditions."""
    conditions = {
        HIGH_RISK_COUNTRY: col("country").isin(list(rules.high_risk_countries)),
        ROUND_AMOUNT: is_multiple(
            col("amount"), rules.round_multiple, rules.round_counts_cents
        ),
    }
    if rules.alert_large_amounts:
        conditions[LARGE_AMOUNT] = _is_large_amount(rules)
    built_in = {NEW_PAYEE, RAPID_SUCCESSION, HIGH_FREQUENCY, *conditions}
    if conflicts := sorted(built_in & set(rules.custom_rules)):
        raise ValueError(f"custom rules cannot reuse the alert types {conflicts}")
    return conditions | {label: expr(sql) for label, sql in rules.custom_rules.items()}


def _get_match_flags(matched: DataFrame) -> dict[str, Column]:
    return {
        label: col("matches")[label]
        for label in matched.schema["matches"].dataType.names
    }
