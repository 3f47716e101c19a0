"""Long-running streaming jobs for bank and crypto monitoring, with retention.

Each transaction ID is expected to arrive once. Feeds that resend rows should go through
``merge_feed`` or ``start_ingest`` instead, and are then screened by a monitoring cycle.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, least, lit, size, when

from tallywatch.functions.conditions import all_not_null
from tallywatch.functions.times import to_activity_day, timestamp_literal
from tallywatch.jobs.monitoring import (
    BankTables,
    CryptoTables,
    append_alerts,
    log_new_alerts,
    screen_batch,
)
from tallywatch.jobs.retention import apply_retention, resume_interrupted_purge
from tallywatch.operators.alert_log import BANK_ALERT_KEY
from tallywatch.operators.bank_rules import (
    NEW_PAYEE,
    generate_activity_alerts,
    generate_new_payee_alerts,
    generate_rule_alerts,
)
from tallywatch.operators.joins import filter_by_keys
from tallywatch.operators.validation import find_bank_issues
from tallywatch.schemas import BANK_TRANSACTIONS
from tallywatch.settings import RETENTION_DAYS, BankRules, CryptoRules, Schedule
from tallywatch.sources.locations import Location
from tallywatch.sources.records import VersionedRecord
from tallywatch.sources.scratch import materialize
from tallywatch.sources.tables import Table
from tallywatch.streaming.history import (
    PAIR_KEY,
    PairCounts,
    explode_nearby_days,
    read_nearby_days,
)
from tallywatch.streaming.runner import (
    MicroBatch,
    read_file_stream,
    start_foreach_batch,
)

Clock = Callable[[], datetime]

# Commit marker on the live table that stores the archive version seen by its last batch.
_ARCHIVE_SEEN_MARKER = "archive_seen"


def run_bank_monitor(
    arrivals: DataFrame,
    tables: BankTables,
    checkpoint: str,
    rules: BankRules = BankRules(),
    schedule: Schedule = Schedule(),
    retention_days: int = RETENTION_DAYS,
    clock: Clock = datetime.now,
) -> None:
    """Screen incoming transactions against the live history until the stream terminates.

    Each alert is logged once and never retracted. The batch is appended to the history last, so a
    replayed batch sees the same history as its first attempt.
    """

    def process_batch(batch: MicroBatch) -> None:
        tables.issues.append(find_bank_issues(batch.rows), batch.marks)
        last_archive_version = tables.live.marks.get(
            _ARCHIVE_SEEN_MARKER, tables.archive.version
        )
        expired = tables.archive.added_since(last_archive_version)
        alerts = _compute_incremental_alerts(tables.live, batch.rows, expired, rules)
        log_new_alerts(tables.alerts, alerts, BANK_ALERT_KEY, clock(), few=True)
        tables.live.append(
            _with_processed_flag(batch.rows),
            {**batch.marks, _ARCHIVE_SEEN_MARKER: tables.archive.version},
        )

    _run_with_retention(
        arrivals, process_batch, tables, checkpoint, schedule, retention_days, clock
    )


def replay_bank_monitor(
    transactions: DataFrame,
    arrivals: DataFrame,
    cycle_times: Sequence[datetime],
    tables: BankTables,
    checkpoint: str,
    rules: BankRules = BankRules(),
    retention_days: int = RETENTION_DAYS,
) -> None:
    """Replay historical transactions through the monitor in arrival order, one batch per cycle.

    Each row is assigned to the first cycle strictly after its arrival, falling back to the last
    cycle. Retention runs after every cycle, even an empty one, so a payee can become new again. An
    interrupted replay resumes from its checkpoint.

    Args:
        arrivals: The ``arrived_at`` timestamp for each ``transaction_id``.
    """
    spark = transactions.sparkSession
    sorted_times = sorted(set(cycle_times))
    root = Location(spark, checkpoint)
    staging_record = VersionedRecord(root / "deliveries")
    if staging_record.value is None:
        staging_dir = f"inbox-{uuid4().hex}"
        run_times = array(*map(timestamp_literal, sorted_times))
        prior_runs = F.filter(run_times, lambda run_time: run_time <= col("arrived_at"))
        cycle = least(
            when(all_not_null("arrived_at"), size(prior_runs)),
            lit(len(sorted_times) - 1),
        )
        staged_df = transactions.join(arrivals, "transaction_id", "left").withColumn(
            "cycle", cycle
        )
        staged_df.write.partitionBy("cycle").parquet((root / staging_dir).path)
        staging_record.update({"inbox": staging_dir})
    for cycle_index, cycle_time in enumerate(sorted_times):
        partition_dir = root / staging_record.value["inbox"] / f"cycle={cycle_index}"
        partition_dir.make_folder()
        run_bank_monitor(
            read_file_stream(
                spark, partition_dir.path, BANK_TRANSACTIONS, batch_megabytes=None
            ),
            tables,
            (root / f"cycle-{cycle_index}").path,
            rules,
            Schedule(until_caught_up=True),
            retention_days,
            clock=lambda now=cycle_time: now,
        )


def run_crypto_monitor(
    arrivals: DataFrame,
    tables: CryptoTables,
    watchlist: DataFrame,
    checkpoint: str,
    rules: CryptoRules = CryptoRules(),
    schedule: Schedule = Schedule(),
    retention_days: int = RETENTION_DAYS,
    clock: Clock = datetime.now,
) -> None:
    """Screen each micro-batch of transfers independently until the stream terminates."""

    def process_batch(batch: MicroBatch) -> None:
        alerts = screen_batch(
            tables, batch.rows, watchlist, rules, batch.number, batch.marks
        )
        append_alerts(tables.alerts, alerts, clock(), batch.marks)
        tables.live.append(_with_processed_flag(batch.rows), batch.marks)

    _run_with_retention(
        arrivals, process_batch, tables, checkpoint, schedule, retention_days, clock
    )


def get_active_alerts(tables: BankTables) -> DataFrame:
    """Return logged alerts, excluding New Payee alerts for pairs that have another payment."""
    alert_log = tables.alerts.read()
    new_payee_alerts = generate_new_payee_alerts(
        tables.live.read().unionByName(tables.archive.read())
    )
    confirmed = alert_log.join(new_payee_alerts, list(BANK_ALERT_KEY), "left_semi")
    return alert_log.filter(col("alert_type") != NEW_PAYEE).unionByName(confirmed)


def _compute_incremental_alerts(
    live: Table, batch_df: DataFrame, expired: DataFrame, rules: BankRules
) -> DataFrame:
    """Return all alerts triggered by new or expired rows, possibly along with existing alerts.

    The activity rules are evaluated only on the account-days around the new rows, and New Payee
    only on the counts of pairs that gained or lost a row.
    """
    if not live.parts:
        return generate_rule_alerts(batch_df, rules)
    gap_seconds = rules.rapid_gap_seconds
    history = read_nearby_days(live, batch_df, gap_seconds).select(
        "*", to_activity_day("transaction_date")
    )
    account_history = materialize(
        filter_by_keys(
            history, batch_df.select("account_id", explode_nearby_days(gap_seconds))
        )
    )
    alerts = generate_activity_alerts(
        batch_df.unionByName(account_history, allowMissingColumns=True), rules
    )

    pairs = (
        batch_df.select(*PAIR_KEY)
        .union(expired.select(*PAIR_KEY))
        .filter(all_not_null(*PAIR_KEY))
    )
    single_payment_ids = PairCounts(live).only_payments(pairs, batch_df)
    return alerts.unionByName(
        single_payment_ids.withColumn("alert_type", lit(NEW_PAYEE))
    )


def _with_processed_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("processed", lit(True))


def _run_with_retention(
    arrivals: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    tables: BankTables | CryptoTables,
    checkpoint: str,
    schedule: Schedule,
    retention_days: int,
    clock: Clock,
) -> None:
    """Run the stream and apply retention separately, as Spark triggers no batch without new data.

    Retention is applied at the exact cutoff after every interval. An ``until_caught_up`` run counts
    as a single cycle, so retention is applied once, at the end.
    """
    write_lock = Lock()

    def process_batch_idempotently(batch: MicroBatch) -> None:
        with write_lock:
            if not tables.live.has(batch.marks):
                process_batch(batch)
            for table in vars(tables).values():
                table.merge_appends()

    def run_retention() -> None:
        with write_lock:
            apply_retention(tables.live, tables.archive, clock(), retention_days)

    resume_interrupted_purge(tables.live, tables.archive)
    query = start_foreach_batch(
        arrivals, process_batch_idempotently, checkpoint, schedule
    )
    try:
        while not query.awaitTermination(schedule.interval_seconds):
            if not schedule.until_caught_up:
                run_retention()
    finally:
        query.stop()
    run_retention()
