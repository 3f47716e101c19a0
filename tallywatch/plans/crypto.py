"""Queries on crypto transfers, their address graph and the watchlist."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywatch import schemas
from tallywatch.functions.conditions import null_as_false, is_pending
from tallywatch.jobs.maintenance import update_address_components
from tallywatch.jobs.monitoring import CryptoTables, run_crypto_cycle
from tallywatch.jobs.retention import apply_retention, union_live_and_archive
from tallywatch.operators import clusters, crypto_rules, exposure, flows, sweeps
from tallywatch.operators.validation import find_crypto_issues
from tallywatch.operators.watchlist import find_unalerted_hits
from tallywatch.plans.inputs import (
    CATCH_UP_SCHEDULE,
    RUN_TIME,
    create_crypto_tables,
    stream_table,
)
from tallywatch.sources.datasets import read_table
from tallywatch.sources.keyed_tables import KeyedTable
from tallywatch.sources.scratch import new_workspace
from tallywatch.streaming.monitors import run_crypto_monitor
from tallywatch.streaming.rescoring import RescoringTables, start_rescoring
from tallywatch.streaming.runner import await_queries
from tallywatch.streaming.totals import read_totals, start_watchlist_totals


def crypto_validation_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pending transfers with a non-positive value or missing data."""
    return find_crypto_issues(_read_transfers(spark, data_dir).filter(is_pending()))


def crypto_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all transfers as one batch and return their four rule flags, risk score and tier."""
    screened = crypto_rules.screen_transfers(
        *_read_transfers_and_watchlist(spark, data_dir)
    )
    return screened.select(
        "transaction_id", *crypto_rules.FLAG_COLUMNS, "risk_score", "alert_type"
    )


def crypto_detection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's detections among pending transfers, per blockchain."""
    transfers, watchlist = _read_transfers_and_watchlist(spark, data_dir)
    screened = crypto_rules.screen_transfers(transfers.filter(is_pending()), watchlist)
    return crypto_rules.count_detections(screened)


def crypto_rapid_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rapid transfers with the previous transfer and the time gap."""
    return crypto_rules.find_rapid_transfers(_read_transfers(spark, data_dir))


def crypto_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers flagged by the large, rapid and cluster rules at four thresholds each."""
    return sweeps.sweep_crypto_thresholds(_read_transfers(spark, data_dir))


def crypto_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses that send at least 0.1% of all transfers."""
    return crypto_rules.find_frequent_senders(_read_transfers(spark, data_dir))


def crypto_watchlist_rescreen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed transfers that match the current watchlist but have no logged alert."""
    alert_log = read_table(spark, data_dir, "crypto_alerts")
    return find_unalerted_hits(
        *_read_transfers_and_watchlist(spark, data_dir), alert_log
    )


def crypto_address_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the undirected address graph."""
    return clusters.build_address_edges(_read_transfers(spark, data_dir))


def crypto_address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of each address."""
    return clusters.find_address_components(_read_transfers(spark, data_dir))


def crypto_cluster_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending transfer flagged by the cluster rule, with its cluster as evidence."""
    pending = _read_transfers(spark, data_dir).filter(is_pending())
    return clusters.find_cluster_transfers(
        pending.select("transaction_id", *clusters.ADDRESS_COLUMNS, "value_usd")
    )


def crypto_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size, watchlisted members, value and time span of each cluster."""
    return clusters.summarise_clusters(*_read_transfers_and_watchlist(spark, data_dir))


def crypto_daily_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find address clusters within each calendar day."""
    return clusters.find_daily_clusters(_read_transfers(spark, data_dir))


def crypto_clusters_without_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clusters that remain after excluding exchange-like hubs."""
    return clusters.find_clusters_without_hubs(_read_transfers(spark, data_dir))


def crypto_components_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store components for processed transfers, merge in the rest and return the changes."""
    transfers = _read_transfers(spark, data_dir)
    is_processed = null_as_false(col("processed"))
    labels = KeyedTable(
        spark, new_workspace(spark, "labels"), schemas.ADDRESS_LABELS, ["address"]
    )
    labels.upsert(clusters.find_address_components(transfers.filter(is_processed)))
    return update_address_components(labels, transfers.filter(~is_processed))


def crypto_address_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each address's flows, fan-in, fan-out and watchlisted counterparties."""
    return flows.build_address_profiles(*_read_transfers_and_watchlist(spark, data_dir))


def crypto_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transfers that forward nearly all of an incoming transfer within minutes."""
    return flows.detect_pass_through(_read_transfers(spark, data_dir))


def crypto_layering_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect chains of three or more transfers, each forwarding nearly all of the previous one."""
    return flows.detect_layering_chains(_read_transfers(spark, data_dir))


def crypto_scatter_gather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect funds that fan out from one address to intermediaries and converge on another."""
    return flows.detect_scatter_gather(_read_transfers(spark, data_dir))


def crypto_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cycles of two or three addresses that return funds to their origin."""
    return flows.round_trips(_read_transfers(spark, data_dir))


def crypto_watchlist_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses within six hops of a watchlisted address."""
    return exposure.compute_watchlist_hops(
        *_read_transfers_and_watchlist(spark, data_dir)
    )


def crypto_fund_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace where and when funds from watchlisted addresses could arrive within six transfers."""
    return exposure.trace_funds(*_read_transfers_and_watchlist(spark, data_dir))


def crypto_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each address's inflow that originates from watchlisted addresses."""
    return exposure.propagate_risk(*_read_transfers_and_watchlist(spark, data_dir))


def crypto_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of addresses within two hops of each address."""
    return exposure.estimate_two_hop_reach(_read_transfers(spark, data_dir))


def crypto_monitor_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Run one monitoring cycle and return the alerts that it logs."""
    return run_crypto_cycle(
        create_crypto_tables(spark, data_dir), _read_watchlist(spark, data_dir), as_of
    )


def crypto_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Move expired transfers to a new archive and return the union of live and archived rows."""
    tables = create_crypto_tables(spark, data_dir)
    apply_retention(tables.live, tables.archive, as_of)
    return union_live_and_archive(tables.live, tables.archive)


def crypto_monitor_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Stream all transfers through the monitor and return their batch IDs, flags and alerts."""
    workspace = new_workspace(spark, "crypto-monitor")
    tables = CryptoTables.open(spark, workspace)
    run_crypto_monitor(
        _stream_transfers(spark, data_dir),
        tables,
        _read_watchlist(spark, data_dir),
        f"{workspace}/checkpoint",
        schedule=CATCH_UP_SCHEDULE,
        clock=lambda: as_of,
    )
    findings = tables.findings.read().select(
        "transaction_id", "batch_id", *crypto_rules.FLAG_COLUMNS
    )
    logged_alerts = tables.alerts.read().select(
        "transaction_id", "risk_score", "alert_type"
    )
    return findings.join(logged_alerts, "transaction_id", "left")


def crypto_rescore_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transfers, rescoring as data arrives, and return the current alerts."""
    workspace = new_workspace(spark, "rescoring")
    tables = RescoringTables.open(spark, workspace)
    stream = _stream_transfers(spark, data_dir)
    watchlist = _read_watchlist(spark, data_dir)
    await_queries(
        start_rescoring(
            stream,
            tables,
            watchlist,
            f"{workspace}/checkpoint",
            schedule=CATCH_UP_SCHEDULE,
        )
    )
    return tables.alerts.read()


def crypto_watchlist_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transfers and return daily totals per watchlisted address."""
    workspace = new_workspace(spark, "watchlist-totals")
    stream = _stream_transfers(spark, data_dir)
    watchlist = _read_watchlist(spark, data_dir)
    await_queries(
        start_watchlist_totals(stream, watchlist, workspace, CATCH_UP_SCHEDULE)
    )
    return read_totals(spark, workspace)


def _read_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crypto_transactions")


def _stream_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "crypto_transactions")


def _read_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "address_watchlist")


def _read_transfers_and_watchlist(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_transfers(spark, data_dir), _read_watchlist(spark, data_dir)
