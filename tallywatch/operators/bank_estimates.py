"""Estimate bank transaction statistics with mergeable sketches, in one scan and a small shuffle.

Each scan task produces one sketch per group. Sketches are merged in two stages, so no single task
has to merge the sketches from the whole cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    spark_partition_id,
    substring_index,
    trunc,
)

from tallywatch.functions.conditions import all_not_null
from tallywatch.functions.numbers import from_cents

_SKETCH_MERGE_TASKS = 256


def estimate_amount_quantiles(
    transactions: DataFrame,
    per_mille: Sequence[int] = (500, 900, 990, 999),
    sketch_size: int = 16_384,
) -> DataFrame:
    """Estimate quantiles of positive amounts per type; each estimate is an observed amount.

    A KLL sketch of the default size has a rank error below 0.02% with 99% confidence.
    """
    cents = F.round(col("amount") * 100).cast("bigint")
    probabilities = lit([rank / 1000 for rank in per_mille])
    return (
        transactions.filter(col("amount") > 0)
        .groupBy("transaction_type", _merge_task_id())
        .agg(kll_sketch_agg_bigint(cents, sketch_size).alias("sketch"))
        .groupBy("transaction_type")
        .agg(kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"))
        .select(
            "transaction_type",
            kll_sketch_get_n_bigint("sketch").alias("payments"),
            posexplode(kll_sketch_get_quantile_bigint("sketch", probabilities)).alias(
                "at", "cents"
            ),
        )
        .select(
            "transaction_type",
            get(lit(list(per_mille)), "at").alias("per_mille"),
            "payments",
            from_cents(col("cents")).alias("estimate"),
        )
    )


def estimate_distinct_parties(
    transactions: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct account and payee counts per country, by month and for the period 'all'.

    A HyperLogLog sketch of the default size has a standard error of 0.8%.
    """
    parties = {"accounts": "account_id", "payees": "payee_id"}
    month = trunc(col("transaction_date").cast("date"), "month")
    monthly_sketches = (
        transactions.filter(all_not_null("transaction_date"))
        .groupBy("country", month.alias("month"), _merge_task_id())
        .agg(
            *(
                hll_sketch_agg(party, sketch_bits).alias(name)
                for name, party in parties.items()
            )
        )
    )
    periods = array(substring_index(col("month").cast("string"), "-", 2), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("country", "period")
        .agg(
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in parties)
        )
    )


def _merge_task_id() -> Column:
    return (spark_partition_id() % _SKETCH_MERGE_TASKS).alias("merging_task")
