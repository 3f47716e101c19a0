"""Test flow and exposure operators on small graphs with hand-computed expected results."""

import pytest

from tallywatch.operators import exposure, flows
from tallywatch.operators.bank_activity import merge_spans
from tallywatch.schemas import CRYPTO_TRANSACTIONS
from tallywatch.streaming.bursts import BURSTS_SCHEMA
from tests.measuring import measured
from tests.support import at, make_dataframe, make_transfer, values


@pytest.fixture
def graph(spark):
    """Build transfers t0, t1, ... from specs like ``ab:5@0`` (sender, receiver, value, seconds)."""

    def build_transfers(edge_specs: str):
        rows = []
        for i, edge_spec in enumerate(edge_specs.split()):
            value, _, seconds = edge_spec[3:].partition("@")
            rows.append(
                make_transfer(
                    f"t{i}", *edge_spec[:2], at(int(seconds or 0)), value or "1"
                )
            )
        return make_dataframe(spark, CRYPTO_TRANSACTIONS, rows)

    return build_transfers


@pytest.fixture
def listed(spark):
    return lambda addresses: make_dataframe(spark, "address string", addresses)


def test_round_trips_follow_edge_direction(graph):
    bidirectional = "ab:4 ab:5 bc:8 ca:7 ac:3 cb:2 ba:6"
    unidirectional = "zx:5 xy:4 yz:6"
    acyclic = "pq qr pr"
    assert values(
        flows.round_trips(graph(f"{bidirectional} {unidirectional} {acyclic} rp:0 pp"))
    ) == [
        ("a", "b", None, 6),
        ("a", "b", "c", 7),
        ("a", "c", None, 3),
        ("a", "c", "b", 2),
        ("b", "c", None, 2),
        ("x", "y", "z", 4),
    ]


def test_round_trips_avoid_triangle_enumeration_on_dense_acyclic_graph(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges_df = (
        spark.range(150 * 150)
        .selectExpr("id div 150 AS a", "id % 150 AS b")
        .filter("a < b")
    )
    address_exprs = "md5(string(a)) AS from_address", "md5(string(b)) AS to_address"
    with measured(spark, tmp_path) as metrics:
        assert (
            flows.round_trips(
                edges_df.selectExpr(*address_exprs, "1 AS value_usd")
            ).collect()
            == []
        )
    triangle_count = 150 * 149 * 148 // 6
    assert metrics.rows_shuffled < triangle_count / 3


def test_pass_through_matches_latest_prior_inbound_transfer(graph):
    transfers_df = graph(
        "ab:50@0 cb:100@10 bd:100@10 be:90@20 bf:89@20 bg:101@20 bh:95@610"
    )
    assert values(flows.detect_pass_through(transfers_df)) == [
        ("t3", "b", "t1", 10_000_000, 10)
    ]


def test_branching_layering_chains_end_at_deepest_transfer(graph):
    transfers_df = graph(
        "ab:100@0 bc:90@1 cd:90@2 ce:81@2 ef:80@3 eg:75@3 gh:60@4 hi:60@5 wx xy yz"
    )
    chains_df = flows.detect_layering_chains(transfers_df)
    assert values(chains_df) == [("t0", "a", 100, at(0), 4, 6, "g", 75, at(3))]
    with pytest.raises(RuntimeError, match="unfinished"):
        flows.detect_layering_chains(transfers_df, max_doublings=1)


def test_scatter_gather_requires_three_distinct_intermediaries(graph):
    scatter = "sa:10@0 sb:20@0 sc:30@0"
    back_to_source = "as:10@1 bs:20@1 cs:30@1"
    gather = "at:9@1 at:10@2 bt:20@3 ct:27@4"
    below_threshold = "au:10@1 au:10@2 bu:20@1 cu:26@1"
    result_df = flows.detect_scatter_gather(
        graph(f"{scatter} {gather} {below_threshold} {back_to_source}")
    )
    assert values(result_df) == [("s", "t", 3, 4, 66, at(1), at(4))]


def test_watchlist_hops_ignore_direction_and_respect_max_hops(graph, listed):
    hops_df = exposure.compute_watchlist_hops(
        graph("ab cb zb cd xy"), listed("azq"), max_hops=2
    )
    assert values(hops_df) == [
        ("a", 0, "a"),
        ("b", 1, "a"),
        ("c", 2, "a"),
        ("z", 0, "z"),
    ]


def test_trace_funds_follows_only_chronological_paths(graph, listed):
    transfers_df = graph("ab:1@10 bc:1@20 ac:1@50 cd:1@30 be:1@10 bf:1@5 bg:0@40")
    traced_df = exposure.trace_funds(transfers_df, listed("a"))
    assert values(traced_df) == [("b", at(10), 1), ("c", at(20), 1), ("d", at(30), 3)]


def test_propagated_risk_is_weighted_mean_of_sender_risk(graph, listed):
    risks_df = exposure.propagate_risk(
        graph("ab:25 xb:75 bc:10 ac:10 ca:5"), listed("a"), steps=3
    )
    assert dict(values(risks_df, "address", "risk")) == {
        "a": 1,
        "b": 0.25,
        "c": 0.625,
        "x": 0,
    }


def test_multi_day_burst_merges_overlapping_and_adjacent_spans(spark):
    def make_span(start, end):
        return 1, start, end, 1, None

    long_span_end = at(0, days=3)
    spans = [
        make_span(at(-900), at(-800)),
        make_span(at(0), long_span_end),
        make_span(at(5, days=1), at(9, days=1)),
    ]
    spans += [
        make_span(at(59, days=3), at(70, days=3)),
        make_span(at(130, days=3), at(131, days=3)),
    ]
    bursts_df = merge_spans(make_dataframe(spark, BURSTS_SCHEMA, spans))
    assert values(bursts_df, "started_at", "ended_at", "payments") == [
        (at(-900), at(-800), 1),
        (at(0), at(70, days=3), 3),
        (at(130, days=3), at(131, days=3), 1),
    ]
