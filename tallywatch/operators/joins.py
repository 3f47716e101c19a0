"""Join and union helpers for DataFrames whose keys may be heavily skewed."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, struct, xxhash64

MAX_BROADCAST_KEYS = 16_000_000

# Broadcasts go through the driver, so above _FEW_KEYS keys require a minimum rows-per-key ratio.
_FEW_KEYS, _ROWS_PER_KEY = 50_000, 100


def lookup(
    rows: DataFrame,
    facts: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join ``facts`` to ``rows`` using null-safe equality on the join keys.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. A plain join to an aggregate on its grouping key reuses the aggregate's
    partitioning, so it is never split. A null-safe join reshuffles both sides, which enables skew
    handling. Spark decides from the size of ``facts`` whether to broadcast it instead.

    Args:
        on: the join keys, or a mapping from their names in ``rows`` to those in ``facts``.
        how: a join type that needs no key from ``facts``: left, inner, left_semi or left_anti.
    """
    key_pairs = on.items() if isinstance(on, Mapping) else [(name, name) for name in on]
    key_aliases = {right: f"_key_{right}" for _, right in key_pairs}
    join_condition = " AND ".join(
        f"`{left}` <=> `{key_aliases[right]}`" for left, right in key_pairs
    )
    joined_df = rows.join(
        facts.withColumnsRenamed(key_aliases), expr(join_condition), how
    )
    return joined_df.drop(*key_aliases.values())


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Semi-join a large table to a comparatively small key set on all columns of ``keys_df``.

    A range filter on each key column is pushed down to the scan to skip row groups. If the key
    count is at most ``max_broadcast`` and is either small or far below the number of rows in
    range, 64-bit key hashes are broadcast to prefilter rows before any shuffle. Otherwise a
    sort-merge join is used. ``keys_df`` is read several times; materialise it if it is expensive.
    """
    key_cols = keys_df.columns
    keys_df = keys_df.select(
        *(col(name).cast(rows.schema[name].dataType) for name in key_cols)
    )
    # Collect the bounds as strings to avoid time zone conversion.
    key_stats = (
        struct(F.min(name).cast("string"), F.max(name).cast("string"), count(name))
        for name in key_cols
    )
    key_count, *key_stats = keys_df.agg(count("*"), *key_stats).first()
    if key_count == 0:
        return rows.limit(0)
    for name, (min_value, max_value, non_null_count) in zip(key_cols, key_stats):
        bounds = (
            lit(bound).cast(rows.schema[name].dataType)
            for bound in (min_value, max_value)
        )
        in_range = col(name).between(*bounds)
        rows = rows.filter(
            in_range if non_null_count == key_count else in_range | col(name).isNull()
        )
    if key_count <= max_broadcast and (
        key_count <= _FEW_KEYS or key_count * _ROWS_PER_KEY <= rows.count()
    ):
        hashes_df = broadcast(keys_df.select(xxhash64(*key_cols).alias("_key_hash")))
        rows = rows.join(
            hashes_df, xxhash64(*key_cols) == col("_key_hash"), "left_semi"
        )
        return lookup(rows, keys_df.distinct(), key_cols, "left_semi")
    # Force a sort-merge join: stored keys compress so well that Spark would otherwise broadcast
    # them based on their file size.
    return lookup(rows, keys_df.distinct().hint("merge"), key_cols, "left_semi")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
