"""Run a single bank or crypto monitoring cycle.

A cycle logs its alerts before marking any rows as processed, and skips alerts that are already
logged. An interrupted run can therefore be retried without losing or duplicating alerts. Rows
inserted into the live table concurrently stay pending until the next cycle.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit, when

from tallywatch import schemas
from tallywatch.functions.conditions import is_pending, all_not_null
from tallywatch.operators.alert_log import (
    BANK_ALERT_KEY,
    CRYPTO_ALERT_KEY,
    to_log_entries,
    find_unlogged_alerts,
)
from tallywatch.operators.bank_rules import generate_rule_alerts
from tallywatch.operators.crypto_rules import FLAG_COLUMNS, screen_transfers
from tallywatch.operators.joins import lookup
from tallywatch.operators.validation import find_bank_issues, find_crypto_issues
from tallywatch.settings import BankRules, CryptoRules
from tallywatch.sources.scratch import materialize
from tallywatch.sources.tables import CommitMarkers, Table, retry_on_conflict

logger = logging.getLogger(__name__)

# Commit marker on every alert log write: the highest alert id issued before that commit.
LAST_ALERT_ID_KEY = "last_alert_id"
# Commit marker on a cycle's writes: the version of the live table being screened.
_CYCLE_KEY = "cycle"


@dataclass(frozen=True)
class BankTables:
    """The bank monitor's tables. Instantiate directly to use a custom location for each table."""

    live: Table
    archive: Table
    alerts: Table
    issues: Table

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        live: str | None = None,
        archive: str | None = None,
        alerts: str | None = None,
    ) -> "BankTables":
        """Open the tables under ``root``, seeding missing ones from the given Parquet paths."""
        return cls(
            _open_transactions_table(
                spark, f"{root}/live", schemas.BANK_TRANSACTIONS, live
            ),
            _open_transactions_table(
                spark, f"{root}/archive", schemas.BANK_TRANSACTIONS, archive
            ),
            Table(spark, f"{root}/alerts", schemas.BANK_ALERTS, initial=alerts),
            Table(spark, f"{root}/issues", schemas.BANK_ISSUES),
        )


@dataclass(frozen=True)
class CryptoTables:
    """The crypto monitor's tables. ``findings`` stores the four rule results for each transfer."""

    live: Table
    archive: Table
    alerts: Table
    issues: Table
    findings: Table

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        live: str | None = None,
        archive: str | None = None,
        alerts: str | None = None,
    ) -> "CryptoTables":
        """Open the tables under ``root``, seeding missing ones from the given Parquet paths."""
        return cls(
            _open_transactions_table(
                spark, f"{root}/live", schemas.CRYPTO_TRANSACTIONS, live
            ),
            _open_transactions_table(
                spark, f"{root}/archive", schemas.CRYPTO_TRANSACTIONS, archive
            ),
            Table(spark, f"{root}/alerts", schemas.CRYPTO_ALERTS, initial=alerts),
            Table(spark, f"{root}/issues", schemas.CRYPTO_ISSUES),
            Table(spark, f"{root}/findings", schemas.CRYPTO_FINDINGS),
        )


def run_bank_cycle(
    tables: BankTables, as_of: datetime, rules: BankRules = BankRules()
) -> DataFrame:
    """Validate the pending rows, log new alerts and mark the rows as processed.

    Rules are evaluated over the entire live table, so a new row can trigger an alert on an older
    one. This is a no-op if there are no pending rows.

    Returns:
        The entries appended to the alert log.
    """

    def screen(transactions_df: DataFrame, cycle_id: int) -> None:
        tables.issues.append(
            find_bank_issues(transactions_df.filter(is_pending())),
            {_CYCLE_KEY: cycle_id},
        )
        log_new_alerts(
            tables.alerts,
            generate_rule_alerts(transactions_df, rules),
            BANK_ALERT_KEY,
            as_of,
        )

    return _run_cycle(tables, screen)


def run_crypto_cycle(
    tables: CryptoTables,
    watchlist_df: DataFrame,
    as_of: datetime,
    rules: CryptoRules = CryptoRules(),
) -> DataFrame:
    """Validate and screen the pending transfers, log new alerts and mark the batch as processed.

    Rules are evaluated over the pending batch only.

    Returns:
        The entries appended to the alert log.
    """

    def screen(transfers_df: DataFrame, cycle_id: int) -> None:
        pending_df = transfers_df.filter(is_pending())
        alerts_df = screen_batch(
            tables, pending_df, watchlist_df, rules, cycle_id, {_CYCLE_KEY: cycle_id}
        )
        log_new_alerts(tables.alerts, alerts_df, CRYPTO_ALERT_KEY, as_of)

    return _run_cycle(tables, screen)


def screen_batch(
    tables: CryptoTables,
    transfers_df: DataFrame,
    watchlist_df: DataFrame,
    rules: CryptoRules,
    batch_id: int,
    marks: CommitMarkers,
) -> DataFrame:
    """Write a batch's issues and findings idempotently, log per-rule counts and return alerts."""
    tables.issues.append(find_crypto_issues(transfers_df), marks)
    if not tables.findings.has(marks):
        screened_df = screen_transfers(transfers_df, watchlist_df, rules)
        tables.findings.append(screened_df.withColumn("batch_id", lit(batch_id)), marks)
    findings_df = tables.findings.written_with(marks)
    flag_counts = findings_df.agg(
        *(count_if(flag).alias(flag) for flag in FLAG_COLUMNS)
    ).first()
    logger.info(
        "Transfers found by each test in batch %d: %s", batch_id, flag_counts.asDict()
    )
    flagged_df = findings_df.filter(all_not_null("alert_type"))
    return flagged_df.select("transaction_id", "alert_type", "risk_score")


def log_new_alerts(
    alert_log: Table,
    alerts: DataFrame,
    key_cols: Sequence[str],
    as_of: datetime,
    few: bool = False,
) -> None:
    """Append alerts that are not already logged, assigning ids and a timestamp.

    Args:
        few: whether ``alerts`` is small relative to the log. If so, the alerts are materialized
            and looked up in the log within their id range, which avoids shuffling the log.
    """
    logged_df = alert_log.read()
    if few and alert_log.parts:
        alerts = materialize(alerts)
        logged_df = alert_log.read(matching=alerts.select(*key_cols))
    append_alerts(alert_log, find_unlogged_alerts(alerts, logged_df, key_cols), as_of)


def append_alerts(
    alert_log: Table,
    alerts: DataFrame,
    as_of: datetime,
    marks: CommitMarkers | None = None,
) -> None:
    """Append alerts known to be new, with ids and a timestamp. Idempotent for given ``marks``."""
    if not alert_log.has(marks):
        last_id = get_last_alert_id(alert_log)
        # Include the version so this append is not mistaken for a retry of an earlier empty one.
        commit_markers = {
            **(marks or {}),
            LAST_ALERT_ID_KEY: last_id,
            "appended_to": alert_log.version,
        }
        alert_log.append(
            to_log_entries(alerts, as_of, first_id=last_id + 1), commit_markers
        )


def get_last_alert_id(alert_log: Table) -> int:
    """Return the highest alert id ever written to the log, or 0 if there is none.

    Only entries written since the high-water mark was last recorded are scanned.
    """
    recent_df = alert_log.added_since(
        max(alert_log.marked_in(LAST_ALERT_ID_KEY) - 1, 0)
    )
    candidate_ids = [
        recent_df.agg(F.max("alert_id")).first()[0],
        alert_log.marks.get(LAST_ALERT_ID_KEY),
    ]
    return max(
        (alert_id for alert_id in candidate_ids if alert_id is not None), default=0
    )


def _open_transactions_table(
    spark: SparkSession, path: str, schema: str, seed_path: str | None
) -> Table:
    return Table(spark, path, schema, initial=seed_path, day_column="transaction_date")


def _run_cycle(
    tables: BankTables | CryptoTables, screen: Callable[[DataFrame, int], None]
) -> DataFrame:
    """Resume any interrupted cycle on its original snapshot, then screen currently pending rows."""

    def process_snapshot(live: Table) -> None:
        if live.read().filter(is_pending()).isEmpty():
            logger.info("Nothing is pending in %s", live.location.path)
        else:
            screen(live.read(), live.version)
            _mark_pending_processed(live)

    log_start_version = tables.alerts.version
    last_cycle_id = tables.issues.marks.get(_CYCLE_KEY)
    if last_cycle_id and not tables.live.reopened().has({_CYCLE_KEY: last_cycle_id}):
        process_snapshot(tables.live.shared(last_cycle_id))
    process_snapshot(tables.live.shared())
    tables.live.refresh()
    return tables.alerts.added_since(log_start_version)


def _mark_pending_processed(live: Table) -> None:
    """Set ``processed`` on exactly the rows that are pending in this table snapshot."""
    screened_df = live.read().filter(is_pending())
    marks = {_CYCLE_KEY: live.version}

    def mark_screened_rows(df: DataFrame) -> DataFrame:
        joined_df = lookup(
            df, screened_df.withColumn("_seen", lit(True)), screened_df.columns
        )
        return joined_df.withColumn("processed", coalesce("_seen", "processed"))

    def filter_pending(df: DataFrame) -> DataFrame:
        return df.filter(is_pending())

    try:
        processed_flag = when(all_not_null("processed"), True)
        live.rewrite(
            filter_pending, lambda df: df.withColumn("processed", processed_flag), marks
        )
    except FileExistsError:
        # A concurrent job rewrote some of these files, so match the screened rows by value.
        retry_on_conflict(
            live,
            lambda latest: latest.rewrite(filter_pending, mark_screened_rows, marks),
        )
