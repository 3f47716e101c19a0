"""Test water-filling against hand-computed allocations, and the sampled mix against its targets."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from tallywatch.llm.mixing import (
    MixSettings,
    assign_round_robin_weights,
    allocate_capped_budget,
    build_mix_report,
    mix_sources,
)
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_documents,
    uses_python_udf,
    words_of,
)
from tests.support import make_dataframe, values

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize(
    "budget, targets",
    [
        (6, [3, 2, 1, 0]),
        (60, [10, 100 / 3, 50 / 3, 0]),
        (90, [10, 45, 35, 0]),
        (900, [10, 45, 200, 0]),
    ],
)
def test_redistributes_excess_budget_within_source_caps(spark, budget, targets):
    rows = [("a", 3.0, 10.0), ("b", 2.0, 45.0), ("c", 1.0, 200.0), ("d", 0.0, 50.0)]
    allocation_df = allocate_capped_budget(
        make_dataframe(spark, f"{WEIGHTS_SCHEMA}, cap double", rows), budget
    )
    assert [
        target for _, target in values(allocation_df, "source", "target")
    ] == pytest.approx(targets)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    weights_df = assign_round_robin_weights(
        make_documents_df(spark, make_edge_case_documents()), (1, 2, 3)
    )
    assert dict(weights_df.collect()) == {"B": 1, "a": 2, "b": 3, "é": 1, None: 2}


def test_mix_approximates_source_targets_regardless_of_partitioning(spark):
    rng = random.Random(3)
    sources = ["hot"] * 5 + ["c", "d", None]
    rows = [
        (doc_id, "w " * rng.randrange(200), rng.choice(sources))
        for doc_id in range(20, 900)
    ]
    rows += [*make_edge_case_documents(), (19, None, "wordless")]
    weight_rows = [
        ("hot", 1.0),
        ("c", 1.0),
        ("c", 1.0),
        ("d", 0.5),
        (None, 1.0),
        ("b", 1.0),
        ("a", 1.0),
    ]
    weights_df = make_dataframe(
        spark,
        WEIGHTS_SCHEMA,
        [*weight_rows, ("wordless", 1.0), ("B", float("nan")), ("é", None)],
    )
    docs_df = make_documents_df(spark, rows)
    settings = MixSettings(bucket_rows=40)
    report_df = build_mix_report(docs_df, weights_df, settings)
    assert not uses_python_udf(report_df)

    rows_by_source = defaultdict(list)
    for row in report_df.collect():
        rows_by_source[row.source].append(row)
    targets = {
        source: source_rows[0].target for source, source_rows in rows_by_source.items()
    }
    assert sum(targets.values()) == pytest.approx(
        sum(len(words_of(text)) for _, text, _ in rows)
    )
    assert targets["hot"] == pytest.approx(2 * targets["d"])
    assert [targets[name] for name in ("b", "wordless", "B", "é")] == [3 * 240, 0, 0, 0]
    for source, source_rows in rows_by_source.items():
        copy_counts = {row.copies for row in source_rows}
        abs_error = abs(sum(row.taken for row in source_rows) - targets[source])
        assert abs_error <= max(row.size for row in source_rows) / 2
        assert max(copy_counts) <= min(min(copy_counts) + 1, 3)

    mixed_df = mix_sources(
        docs_df.repartition(5), weights_df, replace(settings, max_broadcast_sources=0)
    )
    report_rows = [
        row for source_rows in rows_by_source.values() for row in source_rows
    ]
    assert mixed_df.dtypes == docs_df.dtypes
    assert collect_row_counts(mixed_df, "doc_id") == Counter(
        (r.doc_id,) for r in report_rows for _ in range(r.copies)
    )


def test_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        build_mix_report(
            docs_df, assign_round_robin_weights(docs_df, (1, 2, 3))
        ).count()
        == 0
    )
