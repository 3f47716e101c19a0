"""Incrementally rescore crypto alerts as new transfers form clusters and fill time gaps.

Connected components only ever merge, so a replaced label is never reused. Any stored row with a
current label is therefore up to date and can be looked up without merging the table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct
from pyspark.sql.streaming import StreamingQuery

from tallywatch import schemas
from tallywatch.functions.conditions import null_as_false, all_not_null
from tallywatch.operators.clusters import (
    ADDRESS_COLUMNS,
    expand_component_members,
    merge_components,
    filter_relabelled_nodes,
)
from tallywatch.operators.crypto_rules import screen_transfers
from tallywatch.operators.joins import filter_by_keys
from tallywatch.settings import CryptoRules, Schedule
from tallywatch.sources.keyed_tables import KeyedTable
from tallywatch.sources.scratch import materialize
from tallywatch.sources.tables import Table
from tallywatch.streaming.history import (
    get_nearby_periods,
    get_period_index,
    read_nearby_days,
)
from tallywatch.streaming.runner import MicroBatch, start_foreach_batch

CURRENT_ALERTS_SCHEMA = (
    "transaction_id string, risk_score decimal(5,2), alert_type string"
)
COMPONENTS_SCHEMA = (
    "node string, old_size bigint, component_id string, component_size bigint"
)


@dataclass(frozen=True)
class RescoringTables:
    """State tables for transfer history, address labels, component sizes and current alerts."""

    history: Table
    labels: KeyedTable
    groups: KeyedTable
    alerts: KeyedTable

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "RescoringTables":
        transfer_schema = schemas.CRYPTO_TRANSACTIONS
        return cls(
            Table(
                spark, f"{root}/history", transfer_schema, day_column="transaction_date"
            ),
            KeyedTable(
                spark, f"{root}/labels", schemas.ADDRESS_LABELS, key=["address"]
            ),
            KeyedTable(spark, f"{root}/groups", COMPONENTS_SCHEMA, key=["node"]),
            KeyedTable(
                spark, f"{root}/alerts", CURRENT_ALERTS_SCHEMA, key=["transaction_id"]
            ),
        )


def start_rescoring(
    transfers: DataFrame,
    tables: RescoringTables,
    watchlist: DataFrame,
    checkpoint: str,
    rules: CryptoRules = CryptoRules(),
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Score each batch against the full history and rescore the earlier transfers it affects.

    New transfers can only add rule matches, so stored scores never decrease. Tables are written in
    reverse dependency order, so a replayed batch derives its remaining writes from the same state
    as its first attempt.
    """

    def process_batch(batch: MicroBatch) -> None:
        if not tables.groups.has(batch.marks):
            addresses = batch.rows.select(
                explode(array(*ADDRESS_COLUMNS)).alias("address")
            )
            existing_labels = materialize(tables.labels.read(matching=addresses))
            sizes = tables.groups.read(
                matching=existing_labels.select(col("component_id").alias("node"))
            )
            nodes = merge_components(
                existing_labels, sizes.select("node", "component_size"), batch.rows
            )
            alerts = _rescore_batch(
                batch.rows, nodes, existing_labels, tables, watchlist, rules
            )
            tables.alerts.upsert(alerts, marks=batch.marks)
            tables.groups.upsert(nodes, marks=batch.marks)
        relabelled = filter_relabelled_nodes(tables.groups.written_with(batch.marks))
        tables.labels.upsert(
            _get_component_members(relabelled, tables.labels), marks=batch.marks
        )
        tables.history.append(batch.rows, batch.marks)

    return start_foreach_batch(
        transfers, process_batch, checkpoint, schedule, [tables.history]
    )


def _rescore_batch(
    batch_df: DataFrame,
    nodes: DataFrame,
    existing_labels: DataFrame,
    tables: RescoringTables,
    watchlist: DataFrame,
    rules: CryptoRules,
) -> DataFrame:
    """Screen the batch together with the earlier transfers whose results it can change."""
    clustered_nodes = nodes.filter(col("component_size") > rules.cluster_size_limit)
    members = expand_component_members(clustered_nodes, existing_labels)
    affected = batch_df
    if tables.history.parts:
        newly_clustered_nodes = clustered_nodes.filter(
            col("old_size") <= rules.cluster_size_limit
        )
        new_members = materialize(
            _get_component_members(newly_clustered_nodes, tables.labels)
        )
        affected_history = materialize(
            _get_affected_history(tables.history, batch_df, new_members, rules)
        )
        members = members.unionByName(new_members).distinct()
        affected = batch_df.unionByName(affected_history, allowMissingColumns=True)
    existing_alerts = tables.alerts.read(matching=affected.select("transaction_id"))
    return _get_new_or_escalated_alerts(
        screen_transfers(affected, watchlist, rules, members), existing_alerts
    )


def _get_component_members(nodes: DataFrame, labels: KeyedTable) -> DataFrame:
    return expand_component_members(
        nodes, labels.unmerged(nodes.select(col("node").alias("component_id")))
    )


def _get_affected_history(
    history: Table, batch_df: DataFrame, new_members: DataFrame, rules: CryptoRules
) -> DataFrame:
    """Return past transfers close in time to a new one or sent to a newly clustered address."""
    gap_seconds = rules.rapid_gap_seconds
    recent = read_nearby_days(history, batch_df, gap_seconds)
    recent = recent.withColumn(
        "period", get_period_index("transaction_date", gap_seconds)
    )
    nearby = filter_by_keys(
        recent, get_nearby_periods(batch_df, "from_address", gap_seconds)
    ).drop("period")
    clustered = history.read(
        matching=new_members.select(col("address").alias("to_address"))
    )
    return nearby.unionByName(clustered).distinct()


def _get_new_or_escalated_alerts(
    scored: DataFrame, existing_alerts: DataFrame
) -> DataFrame:
    """Return each transfer's top alert if it is new or scores higher than the existing one."""
    return (
        scored.filter(all_not_null("alert_type"))
        .groupBy("transaction_id")
        .agg(F.max(struct("risk_score", "alert_type")).alias("alert"))
        .join(
            existing_alerts.select("transaction_id", "risk_score"),
            "transaction_id",
            "left",
        )
        .filter(~null_as_false(col("alert.risk_score") <= col("risk_score")))
        .select("transaction_id", "alert.*")
    )
