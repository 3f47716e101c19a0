"""Queries on bank transactions and their alert log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallywatch import schemas
from tallywatch.functions.conditions import is_pending
from tallywatch.jobs.maintenance import compact_alert_log, insert_loads, set_processed
from tallywatch.jobs.monitoring import BankTables, run_bank_cycle
from tallywatch.jobs.retention import apply_retention, union_live_and_archive
from tallywatch.operators import bank_activity, bank_estimates, bank_rules, sweeps
from tallywatch.operators.validation import find_bank_issues
from tallywatch.plans.inputs import (
    CATCH_UP_SCHEDULE,
    RUN_TIME,
    create_bank_tables,
    stream_table,
)
from tallywatch.sources.datasets import read_table, get_table_path
from tallywatch.sources.scratch import new_workspace
from tallywatch.sources.tables import Table
from tallywatch.streaming.bursts import read_bursts, start_bursts
from tallywatch.streaming.monitors import (
    replay_bank_monitor,
    run_bank_monitor,
    get_active_alerts,
)
from tallywatch.streaming.runner import await_queries
from tallywatch.streaming.totals import read_totals, start_account_days


def bank_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the five monitoring rules and return one alert per transaction and triggered rule."""
    return bank_rules.generate_rule_alerts(_read_transactions(spark, data_dir))


def bank_validation_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pending transactions with a non-positive amount or missing data."""
    return find_bank_issues(_read_transactions(spark, data_dir).filter(is_pending()))


def bank_large_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for the optional Large Amount rule."""
    return bank_rules.generate_large_amount_alerts(_read_transactions(spark, data_dir))


def bank_round_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return round-amount transactions, flagging those still round when cents are included."""
    return bank_rules.find_round_amounts(_read_transactions(spark, data_dir))


def bank_rapid_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Rapid Succession transactions with the previous transaction ID and the time gap."""
    return bank_rules.find_rapid_succession(_read_transactions(spark, data_dir))


def bank_payee_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per account and payee, identifying those that trigger New Payee."""
    return bank_rules.count_payments_by_payee(_read_transactions(spark, data_dir))


def bank_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by the combination of rules they trigger."""
    return bank_rules.summarise_rule_overlap(_read_transactions(spark, data_dir))


def bank_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 accounts by number of rules triggered, then by flagged amount."""
    return bank_rules.rank_flagged_accounts(_read_transactions(spark, data_dir))


def bank_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume for four rules at four thresholds each."""
    return sweeps.sweep_bank_thresholds(_read_transactions(spark, data_dir))


def bank_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the alert log against the current rules, per alert type."""
    alert_log = read_table(spark, data_dir, "bank_alerts")
    return bank_rules.reconcile_alert_log(
        _read_transactions(spark, data_dir), alert_log
    )


def bank_monitor_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date on which a daily monitor would first have logged each alert."""
    return bank_rules.replay_daily(_read_transactions(spark, data_dir))


def bank_country_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily exposure per high-risk country, ignoring case and padding in country names."""
    return bank_activity.compute_country_exposure(_read_transactions(spark, data_dir))


def bank_first_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live payments that are an account's first to a payee across live and archived data."""
    archive = read_table(spark, data_dir, "bank_archive")
    return bank_activity.find_first_payments(
        _read_transactions(spark, data_dir), archive
    )


def bank_rolling_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the frequency limit over a rolling 24-hour window instead of calendar days."""
    return bank_activity.find_rolling_limit_breaches(
        _read_transactions(spark, data_dir)
    )


def bank_split_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: account-days whose smaller payments total over the large-amount limit."""
    return bank_activity.detect_structuring(_read_transactions(spark, data_dir))


def bank_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per transaction type for threshold tuning."""
    return bank_estimates.estimate_amount_quantiles(_read_transactions(spark, data_dir))


def bank_distinct_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct account and payee counts per country across live and archived data."""
    archive = read_table(spark, data_dir, "bank_archive")
    return bank_estimates.estimate_distinct_parties(
        _read_transactions(spark, data_dir).unionByName(archive)
    )


def bank_shared_payee_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by shared payees in high-risk countries."""
    return bank_activity.find_shared_payee_groups(_read_transactions(spark, data_dir))


def bank_monitor_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Run one monitoring cycle and return the alerts that it logs."""
    logged_alerts = run_bank_cycle(create_bank_tables(spark, data_dir), as_of)
    return logged_alerts.select(
        "alert_id", "transaction_id", "alert_type", "alert_date"
    )


def bank_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Archive expired transactions and return the union of the live and archive tables."""
    tables = create_bank_tables(spark, data_dir)
    apply_retention(tables.live, tables.archive, as_of)
    return union_live_and_archive(tables.live, tables.archive)


def bank_mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark alerted transactions as processed and return the live table with a ``changed`` flag."""
    tables = create_bank_tables(spark, data_dir)
    changed = set_processed(tables.live, tables.alerts.read()).withColumn(
        "changed", lit(True)
    )
    return (
        tables.live.read()
        .join(changed, "transaction_id", "left")
        .fillna({"changed": False})
    )


def bank_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each load that satisfies the primary key constraint and return the live table."""
    workspace = new_workspace(spark, "bank-loads")
    initial_path = get_table_path(data_dir, "bank_transactions")
    schema = schemas.LOADED_TRANSACTIONS
    live = Table(
        spark,
        f"{workspace}/live",
        schema,
        initial=initial_path,
        day_column="transaction_date",
    )
    rejections = Table(spark, f"{workspace}/rejected_loads", schemas.LOAD_REJECTIONS)
    insert_loads(read_table(spark, data_dir, "bank_loads"), live, rejections)
    return live.read()


def alert_log_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the alert log and return the remaining entries."""
    incomplete_alerts = Table(
        spark, new_workspace(spark, "incomplete-alerts"), schemas.BANK_ALERTS
    )
    deduplicated = compact_alert_log(
        create_bank_tables(spark, data_dir).alerts, incomplete_alerts
    )
    return deduplicated.drop("subject_name", "account_number")


def bank_monitor_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Stream all transactions through the monitor and return the active alerts."""
    workspace = new_workspace(spark, "bank-monitor")
    tables = BankTables.open(spark, workspace)
    stream = stream_table(spark, data_dir, "bank_transactions")
    run_bank_monitor(
        stream,
        tables,
        f"{workspace}/checkpoint",
        schedule=CATCH_UP_SCHEDULE,
        clock=lambda: as_of,
    )
    return get_active_alerts(tables).select("transaction_id", "alert_type")


def bank_monitor_expiry_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Replay arrivals over ten cycles four days apart, with retention, and return the alert log."""
    workspace = new_workspace(spark, "bank-monitor")
    tables = BankTables.open(spark, workspace)
    arrivals = read_table(spark, data_dir, "bank_arrivals")
    cycle_times = [as_of - timedelta(days=4 * offset) for offset in range(10)]
    transactions = _read_transactions(spark, data_dir)
    replay_bank_monitor(
        transactions, arrivals, cycle_times, tables, f"{workspace}/checkpoint"
    )
    return tables.alerts.read().select("transaction_id", "alert_type", "alert_date")


def bank_high_frequency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transactions and return the account-days that exceed the frequency limit."""
    workspace = new_workspace(spark, "account-days")
    stream = stream_table(spark, data_dir, "bank_transactions")
    await_queries(start_account_days(stream, workspace, schedule=CATCH_UP_SCHEDULE))
    return read_totals(spark, workspace)


def bank_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transactions and return the detected bursts."""
    workspace = new_workspace(spark, "bursts")
    stream = stream_table(spark, data_dir, "bank_transactions")
    await_queries(start_bursts(stream, workspace, schedule=CATCH_UP_SCHEDULE))
    return read_bursts(spark, workspace)


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_transactions")
