"""Exact deduplication by deterministic block naming.

Texts are split into fixed-size blocks. Sorting assigns equal blocks the same integer id (the
``name`` column), then equal pairs of adjacent ids the same new id, and so on until each text has a
single id (Karp, Miller and Rosenberg, STOC 1972). Ids are assigned by comparing contents, so
different texts never collide. No shuffled row is larger than a block, and each level is half the
size of the previous one.
"""

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallywatch.llm.expressions import sanitized_text
from tallywatch.llm.rows import document_key, select_documents_by_key, salted_left_join
from tallywatch.llm.shards import map_shards
from tallywatch.operators.joins import union_all
from tallywatch.sources.scratch import materialize

BLOCK_BYTES = 1024

# Id bit layout, from high to low: level, range partition id, dense rank within the partition.
_LEVEL_SHIFT, _RANGE_SHIFT = 58, 36
# Rows with the same doc_id and text are aggregated to a count, then exploded in runs of at most
# this size.
_REPEATS_PER_RUN = 1 << 16


def find_exact_duplicate_groups(
    docs_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Null text is treated as empty, and null ids sort last. Duplicate rows are all counted, and
    exactly one row per group is marked as kept. Other columns are ignored, and empty input returns
    an empty DataFrame.

    Returns:
        One row per input row, with ``doc_id``, ``keep_id`` (the group's smallest id),
        ``group_size``, ``kept``, ``text_sha256`` (of the normalised text) and ``identity`` (an id
        for the normalised text, valid only within this run).
    """
    groups_df = _group_duplicates(docs_df, block_bytes)
    run_end = least("repeats", col("run_start") + _REPEATS_PER_RUN - 1)
    repeat_idx = explode(sequence("run_start", run_end)).alias("repeat")
    return groups_df.select("*", repeat_idx).select(
        "key.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        ((col("key") == col("keeper")) & (col("repeat") == 1)).alias("kept"),
        lower(F.hex("checksum")).alias("text_sha256"),
        col("name").alias("identity"),
    )


def drop_exact_duplicates(
    docs_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the rows ``find_exact_duplicate_groups`` marks as kept, with all columns unchanged."""
    canonical_keys_df = (
        _compute_document_signatures(docs_df, block_bytes)
        .groupBy("name")
        .agg(F.min("key").alias("key"))
    )
    return select_documents_by_key(docs_df, canonical_keys_df)


def _group_duplicates(docs_df: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per run of duplicate rows, with its group's ``keeper`` and ``group_size``."""
    signatures_df = _compute_document_signatures(docs_df, block_bytes)
    groups_df = signatures_df.groupBy("name").agg(
        F.min("key").alias("keeper"), F.sum("repeats").alias("group_size")
    )
    run_starts = sequence(lit(1), "repeats", lit(_REPEATS_PER_RUN))
    runs_df = signatures_df.withColumn("run_start", explode(run_starts))
    return salted_left_join(runs_df, groups_df, "name", struct("key", "run_start"))


def _compute_document_signatures(docs_df: DataFrame, block_bytes: int) -> DataFrame:
    """Return each document ``key`` with its signature (``name``), ``checksum`` and ``repeats``."""
    if block_bytes < 1:
        raise ValueError("a block holds at least one byte")
    blocks_df = _split_into_blocks(docs_df, block_bytes)
    completed_dfs = []
    for level in count():
        block_ids_df = _assign_ids_by_sorting(blocks_df, level)
        completed_dfs.append(block_ids_df.filter("pieces = 1"))
        pending_df = block_ids_df.filter("pieces > 1")
        if pending_df.isEmpty():
            break
        blocks_df = _merge_adjacent_pairs(pending_df)
    grouped_signatures = union_all(completed_dfs).groupBy("key", "name", "checksum")
    return materialize(grouped_signatures.agg(F.sum("repeats").alias("repeats")))


def _split_into_blocks(docs_df: DataFrame, block_bytes: int) -> DataFrame:
    """Split each normalised text into one row per block. Empty text produces one empty block."""

    def split_shard(texts: pa.Array) -> tuple[list, list]:
        # The sentinel characters stop split() from stripping leading and trailing whitespace.
        normalised = [
            b" ".join((b"<%b>" % text).split())[1:-1] for text in texts.to_pylist()
        ]
        blocks = [
            [
                text[start : start + block_bytes]
                for start in range(0, len(text) or 1, block_bytes)
            ]
            for text in normalised
        ]
        return blocks, [hashlib.sha256(text).digest() for text in normalised]

    keyed_df = docs_df.select(
        document_key().alias("key"), sanitized_text().cast("binary").alias("text")
    )
    return (
        map_shards(
            keyed_df,
            col("text"),
            split_shard,
            "blocks array<binary>, checksum binary",
            ["key"],
        )
        .withColumns({"pieces": size("blocks"), "repeats": lit(1).cast("long")})
        .select(
            "key",
            "pieces",
            "repeats",
            "checksum",
            posexplode("blocks").alias("at", "value"),
        )
        .withColumn("checksum", when(col("at") == 0, col("checksum")))
    )


def _merge_adjacent_pairs(block_ids_df: DataFrame) -> DataFrame:
    """Concatenate each id at an even position with the next id, if any, into a new ``value``."""
    is_left = col("at") % 2 == 0
    left_id, right_id = (F.max(when(side, col("name"))) for side in (is_left, ~is_left))
    num_pairs = shiftright(col("pieces") + 1, 1).alias("pieces")
    return block_ids_df.groupBy("key", num_pairs, shiftright("at", 1).alias("at")).agg(
        F.sum(when(is_left, col("repeats"))).alias("repeats"),
        F.max("checksum").alias("checksum"),
        concat_ws(",", left_id, right_id).cast("binary").alias("value"),
    )


def _assign_ids_by_sorting(blocks_df: DataFrame, level: int) -> DataFrame:
    """Replace ``value`` with an id (``name``) that rows share if and only if their values match.

    Values are sorted by hash first, which keeps the sampled range bounds small, then by their
    bytes. A skewed value can span as many range partitions as it needs. Only values at a partition
    boundary can occur in another partition, so broadcasting about two rows per partition is enough
    to reconcile the ids.
    """
    sorted_df = (
        blocks_df.withColumn("order", xxhash64("value"))
        .repartitionByRange("order", xxhash64("key", "at"))
        .sortWithinPartitions("order", "value")
    )
    schema = (
        StructType([*blocks_df.drop("value").schema])
        .add("name", "long")
        .add("value", "binary")
    )
    ranked_df = materialize(
        sorted_df.mapInArrow(
            lambda batches: _rank_sorted_partition(batches, level), schema
        )
    )
    boundary_ids_df = ranked_df.filter("value IS NOT NULL").select(
        "name", F.min("name").over(Window.partitionBy("value")).alias("agreed")
    )
    return (
        ranked_df.filter("value IS NULL")
        .join(broadcast(boundary_ids_df), "name", "left")
        .withColumn("name", coalesce("agreed", "name"))
        .drop("value", "agreed")
    )


def _rank_sorted_partition(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    """Assign ids by dense rank within one sorted partition.

    Yields every row with a null ``value``, followed by extra rows holding the boundary values.
    """
    last_id = level << _LEVEL_SHIFT | TaskContext.get().partitionId() << _RANGE_SHIFT
    last_value, boundary_rows = None, None
    for batch in batches:
        values = batch["value"]
        value_changed = pc.not_equal(values[1:], values[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_new = np.concatenate([[values[0].as_py() != last_value], value_changed])
        ids = last_id + np.cumsum(is_new)
        last_id = int(ids[-1])
        last_value = values[-1].as_py()
        ranked_batch = batch.drop_columns("value").append_column("name", pa.array(ids))
        yield ranked_batch.drop_columns("order").append_column(
            "value", pa.nulls(len(batch), values.type)
        )

        distinct_rows = ranked_batch.append_column("value", values).filter(
            pa.array(is_new)
        )
        boundary_rows = (
            distinct_rows
            if boundary_rows is None
            else pa.concat_batches([boundary_rows, distinct_rows])
        )
        hashes = boundary_rows["order"].to_numpy()
        boundary_rows = boundary_rows.filter(
            pa.array((hashes == hashes[0]) | (hashes == hashes[-1]))
        )
    if boundary_rows is not None:
        yield boundary_rows.drop_columns("order")
