"""Mix sources to target weights using capped water-filling.

A word budget is allocated across sources by weight. Any source that would exceed ``max_epochs`` is
clamped, and its excess is redistributed proportionally until no source exceeds its cap. Each source
is then repeated for as many full epochs as its target allows, and a seeded sample of its documents
fills the remaining partial epoch.

The sampling plan has one small row per source, so it is applied as a per-document predicate.
Only Spark SQL functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_min,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallywatch.llm.expressions import sanitized_text, word_count
from tallywatch.llm.rows import salted_left_join, row_as_struct
from tallywatch.operators.joins import lookup
from tallywatch.operators.ordered import with_preceding_totals
from tallywatch.sources.scratch import materialize


@dataclass(frozen=True)
class MixSettings:
    """Budget and sampling settings for the mix.

    Attributes:
        budget_share: the word budget as a fraction of the total input word count.
        max_epochs: the maximum number of passes over a source.
        bucket_rows: the approximate number of documents per hash bucket. Sampling selects whole
            buckets, then individual documents from one more.
        max_broadcast_sources: above this many sources, per-source stats use a salted join.
    """

    budget_share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 42
    bucket_rows: int = 256
    max_broadcast_sources: int = 10_000

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs <= 0 or self.bucket_rows < 1:
            raise ValueError(
                "the budget must not be negative; epochs and buckets must be positive"
            )


def build_mix_report(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Report how many times each input row appears in the mix.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    ``copies`` and ``taken``, the word count across all copies. Documents are never split, and each
    source is within half a document of its target. The result depends only on values and seed.

    Null text has size 0, and null sources are grouped as one source. Duplicate rows are all
    counted, and rows with the same id and text are sampled together. If every source reaches its
    cap, the mix is smaller than the budget. Other columns are ignored. Empty input produces empty
    output.

    Args:
        weights: ``source`` and ``weight``. Weights for duplicate sources are summed; a source
            without a positive, finite weight is excluded from the mix.
    """
    sizes = _compute_document_sizes(docs, settings)
    with_plan = _join_source_stats(
        sizes, _build_sampling_plan(sizes, weights, settings), settings
    )
    return with_plan.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        _copy_count().alias("copies"),
    ).withColumn("taken", col("size") * col("copies"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Repeat each row, with all its columns, by its ``copies`` count in ``build_mix_report``."""
    plan = _build_sampling_plan(
        _compute_document_sizes(docs, settings), weights, settings
    )
    rows = docs.select(
        "source", _sampling_hash(settings), row_as_struct(docs).alias("row")
    )
    repeats = explode(array_repeat(lit(0), _copy_count()))
    return (
        _join_source_stats(rows, plan, settings).select("row", repeats).select("row.*")
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to sources round-robin, in code point order with null last."""
    helper_columns = {"all": lit(0), "is_unnamed": col("source").isNull()}
    sources = materialize(docs.select("source").distinct().withColumns(helper_columns))
    ranked = with_preceding_totals(
        sources, ["all"], ["is_unnamed", "source"], {"rank": lit(1)}
    )
    weight = get(
        lit(list(map(float, weights))), (col("rank") % len(weights)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def allocate_capped_budget(sources: DataFrame, budget: float) -> DataFrame:
    """Add ``target``: the budget allocated by ``weight``, limited to each source's ``cap``.

    The fill level, in words per unit of weight, increases with each iteration, so clamped sources
    stay clamped and the loop terminates.
    """
    level, prev_n_clamped = 0.0, -1
    while True:
        is_clamped = col("weight") * level > col("cap")
        n_clamped, clamped_words, unclamped_weight = sources.agg(
            count_if(is_clamped),
            F.sum(when(is_clamped, col("cap")).otherwise(0)),
            F.sum(when(~is_clamped, col("weight"))),
        ).first()
        if n_clamped <= prev_n_clamped or not unclamped_weight:
            return sources.withColumn(
                "target", least(col("weight") * level, col("cap"))
            )
        level = (budget - clamped_words) / unclamped_weight
        prev_n_clamped = n_clamped


def _sampling_hash(settings: MixSettings) -> Column:
    return xxhash64(lit(settings.seed), "doc_id", sanitized_text()).alias("draw")


def _compute_document_sizes(docs: DataFrame, settings: MixSettings) -> DataFrame:
    size = word_count(sanitized_text()).alias("size")
    return materialize(docs.select("doc_id", "source", size, _sampling_hash(settings)))


def _join_source_stats(
    df: DataFrame, source_stats: DataFrame, settings: MixSettings
) -> DataFrame:
    if source_stats.count() <= settings.max_broadcast_sources:
        return lookup(df, broadcast(source_stats), ["source"])
    return salted_left_join(df, source_stats, "source", col("draw"))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's size, ``target``, full ``epochs``, ``rest`` (words) and ``buckets``."""
    weight = col("weight").cast("double")
    weights = weights.filter((weight > 0) & (weight < float("inf")))
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") / settings.bucket_rows).alias("buckets"),
    )
    sources = materialize(
        lookup(
            sources,
            weights.groupBy("source").agg(F.sum(weight).alias("weight")),
            ["source"],
        )
        .fillna({"weight": 0.0})
        .withColumn("cap", col("source_size") * float(settings.max_epochs))
    )
    budget = settings.budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - epochs * col("source_size")
    return allocate_capped_budget(sources, budget).withColumns(
        {"epochs": epochs, "rest": remainder}
    )


def _build_sampling_plan(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return source targets with each sample's ``last_bucket`` and the hashes ``picked`` in it."""
    targets = _compute_source_targets(sizes, weights, settings)
    bucketed = _join_source_stats(sizes, targets, settings).withColumn(
        "bucket", _sampling_bucket()
    )
    buckets = bucketed.filter("rest > 0").groupBy("source", "rest", "bucket")
    buckets = materialize(buckets.agg(F.sum("size").alias("words")))
    last_buckets = materialize(
        with_preceding_totals(buckets, ["source"], ["bucket"], {"before": col("words")})
        .filter("before < rest AND rest <= before + words")
        .selectExpr("source", "bucket AS last_bucket", "rest - before AS gap")
    )
    selections = (
        _join_source_stats(bucketed, last_buckets, settings)
        .filter("bucket = last_bucket")
        .groupBy("source", "last_bucket", "gap", "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy("source", "last_bucket", "gap")
        .agg(sort_array(collect_list(struct("draw", "size"))).alias("members"))
        .select(
            "source",
            "last_bucket",
            _fill_remaining_budget(col("members"), col("gap")).alias("picked"),
        )
    )
    return materialize(lookup(targets, selections, ["source"]))


def _fill_remaining_budget(candidates: Column, budget: Column) -> Column:
    """Greedily select candidates that fit the budget and return their sampling hashes.

    The smallest unselected candidate is added if it brings the total closer to the budget.
    """

    def make_state(remaining: Column, selected: Column) -> Column:
        return struct(remaining.alias("room"), selected.alias("picked"))

    def add_if_fits(acc: Column, candidate: Column) -> Column:
        updated = make_state(
            acc["room"] - candidate["size"], array_append(acc["picked"], candidate)
        )
        return when(candidate["size"] <= acc["room"], updated).otherwise(acc)

    def finalize_selection(acc: Column) -> Column:
        unselected = array_except(candidates, acc["picked"])
        size_hash_pairs = transform(unselected, lambda x: array(x["size"], x["draw"]))
        smallest = array_min(size_hash_pairs)
        hashes = acc["picked"]["draw"]
        reduces_error = smallest[0] < 2 * acc["room"]
        return when(reduces_error, array_append(hashes, smallest[1])).otherwise(hashes)

    empty_selection = array().cast("array<struct<draw: bigint, size: bigint>>")
    return aggregate(
        candidates, make_state(budget, empty_selection), add_if_fits, finalize_selection
    )


def _sampling_bucket() -> Column:
    return pmod("draw", "buckets")


def _copy_count() -> Column:
    is_picked = (_sampling_bucket() == col("last_bucket")) & array_contains(
        "picked", col("draw")
    )
    is_sampled = (_sampling_bucket() < col("last_bucket")) | is_picked
    return (col("epochs") + when(is_sampled, 1).otherwise(0)).cast("int")
