"""The undirected address graph and its connected components.

A transfer with two non-null addresses is an edge, regardless of value and direction. A component's
ID is its minimum address. A cluster is a component whose size exceeds the configured limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    lit,
    split,
)

from tallywatch.functions.conditions import all_not_null
from tallywatch.functions.numbers import sum_or_zero
from tallywatch.operators.components import find_component_roots, connected_components
from tallywatch.operators.joins import lookup
from tallywatch.operators.watchlist import explode_transfer_sides, with_watchlist_flag
from tallywatch.settings import CryptoRules
from tallywatch.sources.scratch import materialize

ADDRESS_COLUMNS = ("from_address", "to_address")


def build_address_edges(transfers: DataFrame) -> DataFrame:
    """Return one row per unordered address pair, with its transfer count and total value."""
    return (
        transfers.filter(all_not_null(*ADDRESS_COLUMNS))
        .groupBy(
            least(*ADDRESS_COLUMNS).alias("address_a"),
            greatest(*ADDRESS_COLUMNS).alias("address_b"),
        )
        .agg(count("*").alias("transfers"), sum_or_zero("value_usd").alias("value_sum"))
    )


def find_counterparties(transfers: DataFrame) -> DataFrame:
    """Return distinct ``address``, ``partner`` pairs, including self-loops from self-transfers."""
    return (
        explode_transfer_sides(transfers.filter(all_not_null(*ADDRESS_COLUMNS)))
        .select("address", "partner")
        .distinct()
    )


def find_address_components(
    transfers: DataFrame, rules: CryptoRules = CryptoRules()
) -> DataFrame:
    """Return each address in the graph with its component ID, component size and cluster flag."""
    return (
        connected_components(transfers.select(*ADDRESS_COLUMNS))
        .withColumnRenamed("node", "address")
        .withColumn("is_large", col("component_size") > rules.cluster_size_limit)
    )


def find_cluster_transfers(
    transfers: DataFrame, rules: CryptoRules = CryptoRules()
) -> DataFrame:
    """Return transfers within clusters, each with its ``component_id`` and ``component_size``."""
    members = (
        find_address_components(transfers, rules).filter("is_large").drop("is_large")
    )
    return lookup(
        transfers.filter(all_not_null(*ADDRESS_COLUMNS)),
        members,
        {"from_address": "address"},
        "inner",
    )


def summarise_clusters(
    transfers: DataFrame, watchlist: DataFrame, rules: CryptoRules = CryptoRules()
) -> DataFrame:
    """Summarise each cluster's size, watchlisted members, transfers, total value and time span."""
    return (
        with_watchlist_flag(
            _components_with_transfer_totals(transfers), watchlist, "node", "is_listed"
        )
        .groupBy("root")
        .agg(
            F.min("node").alias("component_id"),
            count("*").alias("addresses"),
            count_if("is_listed").alias("listed_addresses"),
            F.sum("transfers").alias("transfers"),
            sum_or_zero("value_sum").alias("value_sum"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        .filter(col("addresses") > rules.cluster_size_limit)
        .drop("root")
    )


def find_daily_clusters(
    transfers: DataFrame, rules: CryptoRules = CryptoRules()
) -> DataFrame:
    """Find clusters separately for each calendar day's transfers.

    Prefixing addresses with the date keeps days disjoint, so all days are processed as one graph.
    """
    day = col("transaction_date").cast("date").cast("string")
    prefixed = transfers.withColumns(
        {col_name: concat(day, lit(" "), col_name) for col_name in ADDRESS_COLUMNS}
    )
    min_node_parts = split(F.min("node"), " ", 2)
    return (
        _components_with_transfer_totals(prefixed)
        .groupBy("root")
        .agg(
            min_node_parts[0].cast("date").alias("activity_day"),
            min_node_parts[1].alias("component_id"),
            count("*").alias("addresses"),
            F.sum("transfers").alias("transfers"),
            sum_or_zero("value_sum").alias("value_sum"),
        )
        .filter(col("addresses") > rules.cluster_size_limit)
        .drop("root")
    )


def find_clusters_without_hubs(
    transfers: DataFrame, rules: CryptoRules = CryptoRules(), max_degree: int = 20
) -> DataFrame:
    """Return the members of the clusters that remain after removing exchange-like hubs.

    A hub has more than ``max_degree`` counterparties, excluding itself. ``hub_links`` counts the
    hubs adjacent to each member.
    """
    edges = materialize(
        find_counterparties(transfers).filter(col("address") != col("partner"))
    )
    hubs = (
        edges.groupBy("address")
        .count()
        .filter(col("count") > max_degree)
        .select("address", lit(True).alias("to_hub"))
    )
    non_hub_edges = lookup(edges, hubs, ["address"], "left_anti")
    non_hub_edges = lookup(non_hub_edges, hubs, {"partner": "address"})
    hub_counts = non_hub_edges.filter("to_hub").groupBy("address").count()
    members = (
        connected_components(
            non_hub_edges.filter(~all_not_null("to_hub")).select("address", "partner")
        )
        .filter(col("component_size") > rules.cluster_size_limit)
        .withColumnRenamed("node", "address")
    )
    return members.join(hub_counts, "address", "left").select(
        *members.columns, coalesce("count", lit(0)).alias("hub_links")
    )


def compute_component_sizes(labels: DataFrame) -> DataFrame:
    """Compute the ``component_size`` of each ``component_id``."""
    return labels.groupBy("component_id").agg(count("*").alias("component_size"))


def merge_components(
    labels: DataFrame, sizes: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Merge new transfers into existing components without reprocessing historical transfers.

    Each existing component is contracted to a single node, so the cost of the iterative step
    depends only on the new transfers.

    Args:
        labels: the ``component_id`` of each known ``address``, at least for those in the transfers.
        sizes: the output of ``compute_component_sizes`` for the existing components.

    Returns:
        One row per affected ``node``, with its updated ``component_id`` and ``component_size``.
        A node is either an existing component's ID, with its ``old_size``, or a new address.
    """
    edges = transfers.filter(all_not_null(*ADDRESS_COLUMNS)).select(*ADDRESS_COLUMNS)
    for col_name in ADDRESS_COLUMNS:
        edges = lookup(edges, labels, {col_name: "address"})
        edges = edges.withColumn(col_name, coalesce("component_id", col_name)).drop(
            "component_id"
        )
    nodes = find_component_roots(edges).join(
        sizes.toDF("node", "old_size"), "node", "left"
    )
    components = nodes.groupBy("root").agg(
        F.min("node").alias("component_id"),
        F.sum(coalesce("old_size", lit(1))).alias("component_size"),
    )
    return materialize(lookup(nodes, components, ["root"], "inner").drop("root"))


def expand_component_members(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Expand ``merge_components`` rows into addresses with their old and new component IDs."""
    existing_addresses = lookup(
        labels.withColumnRenamed("component_id", "old_component_id"),
        nodes,
        {"old_component_id": "node"},
        "inner",
    )
    new_addresses = nodes.filter(~all_not_null("old_size")).withColumnRenamed(
        "node", "address"
    )
    return existing_addresses.unionByName(new_addresses, allowMissingColumns=True).drop(
        "old_size"
    )


def filter_relabelled_nodes(nodes: DataFrame) -> DataFrame:
    """Filter ``merge_components`` rows to nodes that are new or whose component ID changed."""
    return nodes.filter(
        ~all_not_null("old_size") | (col("node") != col("component_id"))
    )


def _components_with_transfer_totals(transfers: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and totals of its transfers to non-null addresses."""
    outgoing_totals = (
        transfers.filter(all_not_null(*ADDRESS_COLUMNS))
        .groupBy(col("from_address").alias("node"))
        .agg(
            count("*").alias("transfers"),
            F.sum("value_usd").alias("value_sum"),
            F.min("transaction_date").alias("first_at"),
            F.max("transaction_date").alias("last_at"),
        )
    )
    return find_component_roots(transfers.select(*ADDRESS_COLUMNS)).join(
        outgoing_totals, "node", "left"
    )
