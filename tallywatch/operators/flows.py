"""Fund flow analysis: address profiles, layering, scatter-gather and cycle detection."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tallywatch.functions.conditions import all_not_null
from tallywatch.functions.times import micros_between
from tallywatch.operators.clusters import ADDRESS_COLUMNS
from tallywatch.operators.joins import lookup, union_all
from tallywatch.operators.ordered import with_preceding_totals
from tallywatch.operators.watchlist import (
    build_flow_aggregates,
    explode_transfer_sides,
    with_watchlist_flag,
)
from tallywatch.sources.scratch import materialize

MIN_FORWARDED_SHARE = Decimal("0.9")
# Each pointer-doubling step halves the distance to the chain's root, so this covers any chain.
MAX_DOUBLING_STEPS = 64


def build_weighted_edges(transfers_df: DataFrame) -> DataFrame:
    """Sum positive transfer values into a ``weight`` per directed edge, excluding self-loops."""
    return (
        transfers_df.filter(_is_value_transfer())
        .groupBy(*ADDRESS_COLUMNS)
        .agg(F.sum("value_usd").alias("weight"))
    )


def build_address_profiles(
    transfers_df: DataFrame, watchlist_df: DataFrame
) -> DataFrame:
    """Aggregate flows, fan-in, fan-out, watchlisted counterparties and time range per address."""
    pair_totals_df = (
        explode_transfer_sides(transfers_df)
        .groupBy("address", "partner")
        .agg(
            *build_flow_aggregates(),
            F.min("transaction_date").alias("first_at"),
            F.max("transaction_date").alias("last_at"),
        )
    )
    is_counterparty = col("partner") != col("address")
    return (
        with_watchlist_flag(pair_totals_df, watchlist_df, "partner", "is_listed")
        .groupBy("address")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("sent", "received", "sent_usd", "received_usd")
            ),
            count_if(is_counterparty & (col("sent") > 0)).alias("fan_out"),
            count_if(is_counterparty & (col("received") > 0)).alias("fan_in"),
            count_if(is_counterparty & col("is_listed")).alias("listed_partners"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )


def match_forwarded_receipts(
    transfers_df: DataFrame, min_share: Decimal = MIN_FORWARDED_SHARE
) -> DataFrame:
    """Match each dated value transfer from ``address`` to ``partner`` with its ``receipt``.

    The receipt is the latest strictly earlier transfer to the sender, provided the forwarded
    fraction is between ``min_share`` and 1; otherwise it is null. This as-of join merges sends and
    receipts into one timeline per address and forward-fills the latest receipt, so each send is
    compared with at most one receipt.
    """
    value_transfers_df = transfers_df.filter(
        _is_value_transfer() & all_not_null("transaction_date")
    )
    detail_cols = ["transaction_date", "transaction_id", "value_usd", "partner"]
    timeline_df = explode_transfer_sides(value_transfers_df).select(
        "address", (~col("is_sender")).alias("is_receipt"), *detail_cols
    )
    # Sends sort first on timestamp ties, so every preceding receipt is strictly earlier.
    sends_df = with_preceding_totals(
        timeline_df,
        keys=["address"],
        order=["transaction_date", "is_receipt", "transaction_id"],
        maxima={"receipt": when(col("is_receipt"), struct(*detail_cols))},
    ).filter(~col("is_receipt"))
    received_usd = col("receipt.value_usd")
    is_forwarded = col("value_usd").between(received_usd * min_share, received_usd)
    return sends_df.select(
        "address", *detail_cols, when(is_forwarded, col("receipt")).alias("receipt")
    )


def detect_pass_through(
    transfers_df: DataFrame,
    time_window: timedelta = timedelta(minutes=10),
    min_share: Decimal = MIN_FORWARDED_SHARE,
) -> DataFrame:
    """Find transfers that forward nearly all of the sender's last receipt within ``time_window``."""
    gap_micros = micros_between(
        col("receipt.transaction_date"), col("transaction_date")
    )
    retained_usd = col("receipt.value_usd") - col("value_usd")
    sends_df = match_forwarded_receipts(transfers_df, min_share)
    return sends_df.filter(
        gap_micros < time_window // timedelta(microseconds=1)
    ).select(
        "transaction_id",
        "address",
        col("receipt.transaction_id").alias("receipt_id"),
        gap_micros.alias("gap_micros"),
        retained_usd.cast(transfers_df.schema["value_usd"].dataType).alias("kept_usd"),
    )


def detect_scatter_gather(
    transfers_df: DataFrame,
    min_intermediaries: int = 3,
    min_share: Decimal = MIN_FORWARDED_SHARE,
) -> DataFrame:
    """Find address pairs with funds forwarded between them through multiple intermediaries."""
    source = col("receipt.partner")
    target = col("partner")
    return (
        match_forwarded_receipts(transfers_df, min_share)
        .filter(source != target)
        .groupBy(source.alias("source_address"), target.alias("target_address"))
        .agg(
            count_distinct("address").alias("go_betweens"),
            count("*").alias("transfers"),
            F.sum("value_usd").alias("gathered_usd"),
            F.min("transaction_date").alias("first_at"),
            F.max("transaction_date").alias("last_at"),
        )
        .filter(col("go_betweens") >= min_intermediaries)
    )


def detect_layering_chains(
    transfers_df: DataFrame,
    min_hops: int = 3,
    min_share: Decimal = MIN_FORWARDED_SHARE,
    max_doublings: int = MAX_DOUBLING_STEPS,
) -> DataFrame:
    """Find complete chains of forwarded receipts, with the root and deepest transfer of each.

    A transfer that forwards no receipt is a chain's root, and chains may branch. Roots are found
    by pointer doubling: each transfer points to an ancestor and adopts that ancestor's pointer on
    every iteration, so a chain of n hops takes about log2(n) iterations.

    Raises:
        RuntimeError: if a chain is still unresolved after ``max_doublings`` iterations.
    """
    sends_df = materialize(match_forwarded_receipts(transfers_df, min_share))
    positions_df = _compute_chain_positions(
        sends_df.filter(all_not_null("receipt")), max_doublings
    )
    end_struct = struct(
        "depth", "transaction_id", "partner", "value_usd", "transaction_date"
    )
    chain_stats_df = (
        positions_df.join(sends_df, "transaction_id")
        .groupBy("chain_id")
        .agg(F.max(end_struct).alias("end"), (count("*") + 1).alias("transfers"))
    )
    roots_df = sends_df.filter(~all_not_null("receipt")).withColumn(
        "depth", lit(1).cast("bigint")
    )
    chains_df = roots_df.join(
        chain_stats_df, col("transaction_id") == col("chain_id"), "left"
    )
    return (
        chains_df.withColumn("end", coalesce("end", end_struct))
        .filter(col("end.depth") >= min_hops)
        .selectExpr(
            "transaction_id AS chain_id",
            "address AS origin_address",
            "value_usd AS origin_usd",
            "transaction_date AS started_at",
            "end.depth AS hops",
            "coalesce(transfers, 1) AS transfers",
            "end.partner AS end_address",
            "end.value_usd AS end_usd",
            "end.transaction_date AS ended_at",
        )
    )


def round_trips(transfers_df: DataFrame) -> DataFrame:
    """Find directed cycles of two or three addresses, with their minimum edge weight.

    Each cycle is listed starting from its smallest address.
    """
    edges_df = materialize(build_weighted_edges(transfers_df))
    two_cycles_df = (
        edges_df.filter(col("from_address") < col("to_address"))
        .toDF("address_a", "address_b", "out")
        .join(
            edges_df.toDF("address_b", "address_a", "back"), ["address_a", "address_b"]
        )
        .select(
            "address_a",
            "address_b",
            lit(None).cast("string").alias("address_c"),
            least("out", "back").alias("weakest_usd"),
        )
    )
    second_hop_df = edges_df.toDF("y", "z", "yz").withColumn("z_hash", xxhash64("z"))
    rotations = (
        struct(
            *(
                col(vertex).alias(name)
                for vertex, name in zip(rotation, two_cycles_df.columns)
            )
        )
        for rotation in ("xyz", "yzx", "zxy")
    )
    three_cycles_df = (
        _find_triangle_hashes(edges_df)
        .transform(lookup, second_hop_df, ["y", "z_hash"], "inner")
        .transform(lookup, edges_df.toDF("z", "x", "zx"), ["z", "x"], "inner")
        .select(
            least(*rotations).alias("path"),
            least("xy", "yz", "zx").alias("weakest_usd"),
        )
    )
    return two_cycles_df.unionByName(three_cycles_df.select("path.*", "weakest_usd"))


def _is_value_transfer() -> Column:
    return (col("from_address") != col("to_address")) & (col("value_usd") > 0)


def _compute_chain_positions(forwarding_df: DataFrame, max_doublings: int) -> DataFrame:
    """Return the ``chain_id`` and ``depth`` of each forwarding ``transaction_id``."""
    pointers_df = forwarding_df.selectExpr(
        "transaction_id",
        "receipt.transaction_id AS above",
        "1L AS steps",
        "false AS at_start",
    )
    resolved_dfs = []
    for _ in range(max_doublings):
        ancestors_df = union_all([pointers_df, *resolved_dfs]).select(
            "transaction_id", struct("above", "steps", "at_start").alias("next")
        )
        advanced_df = materialize(
            lookup(pointers_df, ancestors_df, {"above": "transaction_id"}).selectExpr(
                "transaction_id",
                "coalesce(next.above, above) AS above",
                "steps + coalesce(next.steps, 0) AS steps",
                "coalesce(next.at_start, true) AS at_start",
            )
        )
        resolved_dfs.append(advanced_df.filter("at_start"))
        pointers_df = advanced_df.filter("NOT at_start")
        if pointers_df.isEmpty():
            position_exprs = "transaction_id", "above AS chain_id", "steps + 1 AS depth"
            return union_all(resolved_dfs).selectExpr(*position_exprs)
    raise RuntimeError(
        f"layering chains are unfinished after {max_doublings} doublings"
    )


def _find_triangle_hashes(edges_df: DataFrame) -> DataFrame:
    """Return one row per directed triangle.

    Each row holds an edge ``x`` to ``y``, its weight ``xy`` and the third vertex's ``z_hash``.

    An edge is stored only in the adjacency list of its lower-degree endpoint. High-degree vertices
    then have very short lists, and no list exceeds roughly the square root of the edge count (Suri
    and Vassilvitskii, "Counting triangles and the curse of the last reducer", WWW 2011). Outgoing
    and incoming neighbours are stored separately, so only vertices that close a cycle are exploded.
    """
    endpoints = posexplode(array(*ADDRESS_COLUMNS)).alias("side", "address")
    degrees_df = (
        edges_df.select(endpoints)
        .groupBy("address")
        .agg(count("*").alias("degree"), F.sum("side").alias("incoming"))
        .filter("incoming BETWEEN 1 AND degree - 1")
    )
    oriented_df = edges_df.toDF("x", "y", "xy")
    for endpoint in "xy":
        endpoint_degrees_df = degrees_df.select(
            "address", col("degree").alias(f"{endpoint}_degree")
        )
        oriented_df = lookup(
            oriented_df, endpoint_degrees_df, {endpoint: "address"}, "inner"
        )
    sender_owns_edge = expr("x_degree < y_degree OR x_degree = y_degree AND x < y")
    oriented_df = materialize(
        oriented_df.select("x", "y", "xy", sender_owns_edge.alias("by_sender"))
    )
    outgoing_df = (
        oriented_df.filter("by_sender").groupBy("x").agg(collect_list(xxhash64("y")))
    )
    incoming_df = (
        oriented_df.filter("NOT by_sender")
        .groupBy("y")
        .agg(collect_list(xxhash64("x")))
    )
    return (
        lookup(oriented_df, outgoing_df.toDF("y", "paid_by_y"), ["y"], "inner")
        .transform(lookup, incoming_df.toDF("x", "payers_of_x"), ["x"], "inner")
        .selectExpr(
            "x", "y", "xy", "explode(array_intersect(paid_by_y, payers_of_x)) AS z_hash"
        )
    )
