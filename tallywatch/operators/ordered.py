"""Skew-tolerant running totals, rolling totals and ranks.

A window function processes each group in a single task. These operators range-partition large
groups into slices, apply the window within each slice, and add the totals of the preceding slices.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallywatch.functions.times import micros_between, timestamp_literal
from tallywatch.operators.joins import lookup
from tallywatch.sources.scratch import materialize

_SLICES_PER_PARTITION = 16
_MAX_SLICE_BITS = 16

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_POSITION_BITS = 33


def _compute_slice_bits(df: DataFrame) -> int:
    """Return log2 of the slice count needed to balance the session's shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(
        (num_partitions * _SLICES_PER_PARTITION - 1).bit_length(), _MAX_SLICE_BITS
    )


def _with_slices(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add a ``_slice`` index that follows each group's sort order, and ``_is_cut`` for split groups.

    Slice boundaries are a hash sample of the rows, so groups are split in proportion to their
    size and deterministically across task retries. The boundary count is capped to limit the
    broadcast size. The choice of boundaries affects only load balancing, never the results.
    """
    slice_bits = _compute_slice_bits(df)
    sample_interval = max(df.count() >> slice_bits, 1)
    sort_key = struct(*order)
    boundaries_df = (
        df.filter(xxhash64(*keys, *order) % sample_interval == 0)
        .select(*keys, sort_key.alias("_cut"))
        .orderBy(xxhash64(*keys, "_cut"), *keys, "_cut")
        .limit((2 << slice_bits) - 1)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
    )
    sliced_df = lookup(df, broadcast(boundaries_df), keys).withColumns(
        {"_position": sort_key, "_slice": lit(0), "_is_cut": col("_cuts").isNotNull()}
    )
    # An unrolled binary search supports codegen, unlike a higher-order function over the array.
    for step in (1 << bit for bit in range(slice_bits, -1, -1)):
        slice_expr = (
            f"_slice + IF(get(_cuts, _slice + {step - 1}) <= _position, {step}, 0)"
        )
        sliced_df = sliced_df.withColumn("_slice", expr(slice_expr))
    return sliced_df.drop("_cuts", "_position")


def with_preceding_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, excluding the current row.

    The input is scanned several times and shuffled once; materialise it if it is expensive.

    Args:
        keys: the grouping columns. Null is treated as a regular key value.
        order: the ascending sort columns, which together must be unique within a group.
        sums: maps output column names to expressions to sum; 0 if there is no preceding value.
        maxima: maps output column names to expressions to take the maximum of; null if there is
            no preceding value.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_specs = [(name, F.sum, value) for name, value in sums.items()]
    agg_specs += [(name, F.max, value) for name, value in maxima.items()]
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    sliced_df = _with_slices(df, keys, order)

    # Small enough to broadcast: at most two rows per slice boundary.
    slice_window = preceding_frame.partitionBy(*keys).orderBy("_slice")
    prefix_totals_df = (
        sliced_df.filter("_is_cut")
        .groupBy(*keys, "_slice")
        .agg(*(agg_fn(value).alias(name) for name, agg_fn, value in agg_specs))
        .select(
            *keys,
            "_slice",
            struct(
                *(
                    agg_fn(name).over(slice_window).alias(name)
                    for name, agg_fn, _ in agg_specs
                )
            ).alias("_carried"),
        )
    )

    row_window = preceding_frame.partitionBy(*keys, "_slice").orderBy(*order)
    zero, prefix = lit(0), col("_carried")
    totals = {
        name: coalesce(prefix[name], zero)
        + coalesce(F.sum(value).over(row_window), zero)
        for name, value in sums.items()
    } | {
        name: greatest(prefix[name], F.max(value).over(row_window))
        for name, value in maxima.items()
    }
    joined_df = lookup(sliced_df, broadcast(prefix_totals_df), [*keys, "_slice"])
    return joined_df.withColumns(totals).drop("_slice", "_is_cut", "_carried")


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of the ``order`` columns of the group's preceding row."""
    return with_preceding_totals(df, keys, order, maxima={"previous": struct(*order)})


def compute_rolling_totals(
    df: DataFrame,
    key: str,
    length: timedelta,
    wanted: Column,
    include_present: bool,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute per-key rolling window aggregates for each transaction matching ``wanted``.

    Time is divided into blocks of the given length. A rolling window then covers a prefix of one
    block and a suffix of the previous one, so it can be computed from two running totals, and the
    cost does not depend on the number of rows in the window.

    Args:
        df: transactions with non-null dates and unique ids.
        include_present: true for the window (t - length, t], false for [t - length, t).
        keep: additional columns of the matching rows to return with the id and the key.
    """
    maxima = maxima or {}
    window_micros = length // timedelta(microseconds=1)
    event_micros = micros_between(
        timestamp_literal(datetime.min), col("transaction_date")
    )
    events_df = df.select(
        "transaction_id",
        key,
        *keep,
        wanted.alias("_wanted"),
        event_micros.alias("_micros"),
        *(value.alias(f"_{name}") for name, value in {**sums, **maxima}.items()),
    )
    block = expr(f"_micros div {window_micros}")
    offset = col("_micros") % window_micros

    # On timestamp ties, a query entry sorts after the data rows in its window and before the rest.
    def build_entry(is_forward: bool, is_query: bool) -> Column:
        tiebreaker = (1 if is_forward == include_present else -1) if is_query else 0
        return struct(
            (block - int(is_query and not is_forward)).alias("_block"),
            lit(is_forward).alias("_is_forward"),
            (offset if is_forward else -offset).alias("_offset"),
            lit(tiebreaker).alias("_tie"),
        )

    entries = [
        build_entry(is_forward, is_query)
        for is_forward in (True, False)
        for is_query in (True, False)
    ]
    is_data_row = col("_tie") == 0
    partial_totals_df = with_preceding_totals(
        events_df.select("*", inline(array(*entries))).filter(
            is_data_row | col("_wanted")
        ),
        keys=[key, "_block", "_is_forward"],
        order=["_offset", "_tie", "transaction_id"],
        sums={name: when(is_data_row, col(f"_{name}")) for name in sums},
        maxima={name: when(is_data_row, col(f"_{name}")) for name in maxima},
    )
    agg_exprs = [F.sum(name).alias(name) for name in sums]
    agg_exprs += [F.max(name).alias(name) for name in maxima]
    return (
        partial_totals_df.filter(~is_data_row)
        .groupBy("transaction_id", key, *keep)
        .agg(*agg_exprs)
    )


def with_shuffled_rank(
    df: DataFrame, group_col: str, id_col: str, seed: int
) -> DataFrame:
    """Add a zero-based, seeded pseudo-random ``rank`` within each group, and ``group_size``.

    The order depends only on the seed and the ids. Hashes are uniformly distributed, so their
    high bits serve as the slice index.
    """
    id_hash = xxhash64(lit(seed), id_col)
    sliced_df = df.withColumn(
        "_slice", shiftright(id_hash, 64 - _compute_slice_bits(df))
    )
    group_window = Window.partitionBy(group_col)
    offsets_df = (
        sliced_df.groupBy(group_col, "_slice")
        .count()
        .select(
            group_col,
            "_slice",
            (F.sum("count").over(group_window.orderBy("_slice")) - col("count")).alias(
                "_offset"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    row_window = Window.partitionBy(group_col, "_slice").orderBy(id_hash, id_col)
    return (
        lookup(sliced_df, offsets_df, [group_col, "_slice"])
        .withColumn("rank", col("_offset") + row_number().over(row_window) - 1)
        .drop("_slice", "_offset")
    )


def with_sequential_ids(df: DataFrame, id_col: str, first_id: int) -> DataFrame:
    """Assign consecutive ids from ``first_id``, in no particular order and without a shuffle.

    Row positions are materialised before counting, so a task retry cannot change an id. Only one
    count per partition is collected to the driver.
    """
    indexed_df = materialize(df.withColumn("_position", monotonically_increasing_id()))
    partition_id = shiftright("_position", _POSITION_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    row_counts = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = from_json(
        lit(str(list(accumulate(row_counts, initial=first_id)))), "array<bigint>"
    )
    row_index = col("_position") % (1 << _POSITION_BITS)
    return indexed_df.select(
        (get(offsets, partition_id) + row_index).alias(id_col), *df.columns
    )
