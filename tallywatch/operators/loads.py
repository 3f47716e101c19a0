"""Validate sequentially applied loads against a table's primary key.

A load is rejected if an id is duplicated within it, already exists in the live table, or belongs to
an earlier accepted load. Only the last check depends on load order, and only for ids that appear in
multiple loads. A claim is a distinct (``load_id``, ``transaction_id``) pair.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallywatch.functions.conditions import all_not_null
from tallywatch.operators.joins import lookup, union_all
from tallywatch.operators.ordered import with_preceding_totals
from tallywatch.sources.scratch import materialize

CLAIMS_PER_TASK = 1_000_000


def find_key_violations(
    loads_df: DataFrame, live_df: DataFrame, claims_per_task: int = CLAIMS_PER_TASK
) -> DataFrame:
    """Return each rejected ``load_id`` with every violating ``transaction_id`` and its ``reason``."""
    live_ids_df = live_df.select("transaction_id", lit(True).alias("is_live"))
    id_counts_df = (
        loads_df.filter(all_not_null("transaction_id"))
        .groupBy("load_id", "transaction_id")
        .count()
    )
    initial_reason = when(col("count") > 1, "repeated").when(col("is_live"), "live")
    claims_df = materialize(
        lookup(id_counts_df, live_ids_df, ["transaction_id"]).select(
            "load_id", "transaction_id", initial_reason.alias("reason")
        )
    )
    candidates_df = _exclude_loads(claims_df, claims_df.filter(all_not_null("reason")))
    accepted_df = _exclude_loads(
        candidates_df,
        _find_conflicting_loads(candidates_df.drop("reason"), claims_per_task),
    )
    owners_df = accepted_df.select("transaction_id", col("load_id").alias("owner"))
    reason = coalesce("reason", when(col("owner") < col("load_id"), "live"))
    checked_df = lookup(claims_df, owners_df, ["transaction_id"]).withColumn(
        "reason", reason
    )
    return checked_df.filter(all_not_null("reason")).drop("owner")


def with_generated_ids(df: DataFrame, first_id: int) -> DataFrame:
    """Fill null transaction ids sequentially from ``first_id``, ordered by load and line."""
    missing_id_df = materialize(df.filter(~all_not_null("transaction_id")))
    ranked_df = with_preceding_totals(
        missing_id_df,
        ["transaction_id"],
        ["load_id", "line_id"],
        sums={"_rank": lit(1)},
    )
    generated_id_df = ranked_df.withColumn(
        "transaction_id", col("_rank") + first_id
    ).drop("_rank")
    return df.filter(all_not_null("transaction_id")).unionByName(generated_id_df)


def _exclude_loads(claims_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return lookup(
        claims_df, excluded_df.select("load_id").distinct(), ["load_id"], "left_anti"
    )


def _find_conflicting_loads(claims_df: DataFrame, claims_per_task: int) -> DataFrame:
    """Return the loads that share an id with an earlier accepted load.

    Each iteration accepts the loads that are earliest for all their ids and rejects those that
    conflict with them. Conflict chains shrink by only one step per iteration, so once at most
    ``claims_per_task`` conflicting claims remain, they are resolved in a single task.
    """
    rejected_dfs = []
    while True:
        id_stats_df = claims_df.groupBy("transaction_id").agg(
            F.min("load_id").alias("first_load"), count("*").alias("rivals")
        )
        conflicts_df = lookup(
            claims_df, id_stats_df.filter("rivals > 1"), ["transaction_id"], "inner"
        )
        conflicts_df = materialize(conflicts_df)
        claims_df = conflicts_df.select("load_id", "transaction_id")
        if claims_df.count() <= claims_per_task:
            sorted_df = claims_df.repartition(1).sortWithinPartitions("load_id")
            return union_all(
                [
                    *rejected_dfs,
                    sorted_df.mapInArrow(_resolve_conflicts_in_order, "load_id bigint"),
                ]
            )
        accepted_df = _exclude_loads(
            claims_df, conflicts_df.filter("load_id > first_load")
        )
        resolved_df = lookup(
            conflicts_df,
            accepted_df.select("transaction_id"),
            ["transaction_id"],
            "inner",
        )
        resolved_df = materialize(resolved_df)
        rejected_dfs.append(
            resolved_df.filter("load_id > first_load").select("load_id")
        )
        claims_df = _exclude_loads(claims_df, resolved_df)


def _resolve_conflicts_in_order(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    ids_by_load = {}
    accepted_ids = set()
    rejected_load_ids = []
    for batch in batches:
        for load_id, transaction_id in zip(*batch.to_pydict().values()):
            ids_by_load.setdefault(load_id, []).append(transaction_id)
    for load_id, transaction_ids in ids_by_load.items():
        if accepted_ids.isdisjoint(transaction_ids):
            accepted_ids.update(transaction_ids)
        else:
            rejected_load_ids.append(load_id)
    yield pa.record_batch({"load_id": pa.array(rejected_load_ids, pa.int64())})
