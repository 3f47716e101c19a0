"""Address exposure metrics: watchlist distance, fund tracing, risk propagation and two-hop reach."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    when,
)

from tallywatch.functions.conditions import all_not_null
from tallywatch.operators.clusters import ADDRESS_COLUMNS, find_counterparties
from tallywatch.operators.flows import build_weighted_edges
from tallywatch.operators.joins import lookup, union_all
from tallywatch.operators.watchlist import get_watchlist_addresses, with_watchlist_flag
from tallywatch.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def compute_watchlist_hops(
    transfers: DataFrame, watchlist: DataFrame, max_hops: int = 6
) -> DataFrame:
    """Find each address's nearest watchlisted address and the number of hops to it.

    Runs a multi-source breadth-first search from the watchlist, breaking ties by minimum address.
    """
    edges = materialize(find_counterparties(transfers))
    seeds = get_watchlist_addresses(watchlist).select(
        "address", lit(0).alias("hops"), col("address").alias("nearest_listed")
    )
    frontiers = [seeds]
    for hops in range(1, max_hops + 1):
        # In an undirected graph, a hop can only revisit nodes in the last two frontiers.
        visited = union_all(frontiers[-2:])
        frontier = materialize(
            lookup(edges, frontiers[-1], ["address"], "inner")
            .groupBy(col("partner").alias("address"))
            .agg(
                lit(hops).alias("hops"), F.min("nearest_listed").alias("nearest_listed")
            )
            .transform(lookup, visited.select("address"), ["address"], "left_anti")
        )
        if frontier.isEmpty():
            break
        frontiers.append(frontier)
    connected_seeds = seeds.join(
        edges.select("address").distinct(), "address", "left_semi"
    )
    return union_all([connected_seeds, *frontiers[1:]])


def trace_funds(
    transfers: DataFrame, watchlist: DataFrame, max_transfers: int = 6
) -> DataFrame:
    """Find the earliest arrival and fewest transfers from the watchlist to each unlisted address.

    Timestamps must strictly increase along a path. An earlier arrival allows every onward transfer
    that a later one does, so each iteration expands only the addresses whose earliest arrival has
    just improved, and paths are never enumerated.
    """
    edges = transfers.filter(
        all_not_null(*ADDRESS_COLUMNS, "transaction_date") & (col("value_usd") > 0)
    )
    edges = materialize(edges.select(*ADDRESS_COLUMNS, "transaction_date"))
    # A null arrival marks a watchlisted address, whose funds are treated as always available.
    steps = [
        get_watchlist_addresses(watchlist).withColumn(
            "arrival", lit(None).cast("timestamp_ntz")
        )
    ]
    is_after_arrival = expr("arrival IS NULL OR transaction_date > arrival")
    is_already_reached = expr(
        "address = known AND (known_arrival IS NULL OR arrival >= known_arrival)"
    )
    for path_length in range(1, max_transfers + 1):
        known_arrivals = union_all(
            [step.select("address", "arrival") for step in steps]
        )
        frontier = materialize(
            lookup(edges, steps[-1], {"from_address": "address"}, "inner")
            .filter(is_after_arrival)
            .groupBy(col("to_address").alias("address"))
            .agg(
                F.min("transaction_date").alias("arrival"),
                lit(path_length).alias("length"),
            )
            .join(
                known_arrivals.toDF("known", "known_arrival"),
                is_already_reached,
                "left_anti",
            )
        )
        steps.append(frontier)
        if frontier.isEmpty():
            break
    return (
        union_all(steps[1:])
        .groupBy("address")
        .agg(
            F.min("arrival").alias("earliest_arrival"),
            F.min("length").alias("fewest_transfers"),
        )
    )


def propagate_risk(
    transfers: DataFrame, watchlist: DataFrame, steps: int = 10
) -> DataFrame:
    """Estimate the share of each address's inflow that originates from watchlisted addresses.

    Watchlisted addresses have risk 1. In each step, every other address takes the value-weighted
    mean risk of its senders. Only addresses with non-zero risk are processed in a step.
    """
    edges = build_weighted_edges(transfers)
    inflows = edges.groupBy("to_address").agg(F.sum("weight").alias("received"))
    share = col("weight").cast("double") / col("received").cast("double")
    shares = lookup(edges, inflows, ["to_address"], "inner").select(
        *ADDRESS_COLUMNS, share.alias("share")
    )
    shares = materialize(shares)

    seeds = get_watchlist_addresses(watchlist).withColumn("risk", lit(1.0))
    risks = seeds
    for step in range(1, steps + 1):
        contributions = lookup(
            shares, risks, {"from_address": "address"}, "inner"
        ).select(
            col("to_address").alias("address"),
            (col("share") * col("risk")).alias("risk"),
        )
        # The cap keeps watchlisted addresses at 1 regardless of incoming risk.
        capped_risk = least(F.sum("risk"), lit(1.0))
        risks = (
            contributions.unionByName(seeds)
            .groupBy("address")
            .agg(capped_risk.alias("risk"))
        )
        if step % _CHECKPOINT_INTERVAL == 0 and step < steps:
            risks = materialize(risks)

    addresses = shares.select(
        explode(array(*ADDRESS_COLUMNS)).alias("address")
    ).distinct()
    return (
        with_watchlist_flag(addresses, watchlist, "address", "is_listed")
        .transform(lookup, risks, ["address"])
        .fillna({"risk": 0.0})
    )


def estimate_two_hop_reach(transfers: DataFrame, sketch_bits: int = 11) -> DataFrame:
    """Count each address's neighbours and estimate the number of addresses within two hops.

    Enumerating two-hop paths is quadratic in a hub's degree. Instead, each address sends its
    neighbours a HyperLogLog sketch of its neighbour set, as in Boldi, Rosa and Vigna, "HyperANF",
    WWW 2011. The default size has a standard error of 2.3%. A leaf's reach follows from its only
    neighbour's degree, so a hub's many one-off customers get exact counts without merging sketches.
    """
    edges = materialize(find_counterparties(transfers))
    is_not_self_loop = col("address") != col("partner")
    neighbourhoods = materialize(
        edges.groupBy("address").agg(
            count_if(is_not_self_loop).alias("neighbours"),
            F.max(when(is_not_self_loop, col("partner"))).alias("partner"),
            hll_sketch_agg("partner", sketch_bits).alias("sketch"),
        )
    )
    is_non_leaf = col("neighbours") > 1
    degrees = neighbourhoods.select("address", col("neighbours").alias("beyond"))
    leaf_reach = lookup(
        neighbourhoods.filter(~is_non_leaf), degrees, {"partner": "address"}
    ).select("address", "neighbours", (coalesce("beyond", lit(0)) + 1).alias("reach"))

    non_leaf_sketches = neighbourhoods.filter(is_non_leaf).select("address", "sketch")
    non_leaf_edges = lookup(
        edges.filter(is_not_self_loop), non_leaf_sketches, ["address"], "left_semi"
    )
    neighbour_sketches = lookup(
        non_leaf_edges,
        neighbourhoods.select("address", "sketch"),
        {"partner": "address"},
        "inner",
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    non_leaf_reach = (
        non_leaf_sketches.unionByName(neighbour_sketches.drop("partner"))
        .groupBy("address")
        .agg(
            (count("*") - 1).alias("neighbours"),
            greatest(estimate, count("*")).alias("reach"),
        )
    )
    return leaf_reach.unionByName(non_leaf_reach)
