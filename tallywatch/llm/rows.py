"""Helpers for row keys, deterministic sampling and salted joins on skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tallywatch.llm.expressions import column, sanitized_text
from tallywatch.operators.joins import lookup


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into one struct to avoid name collisions with temporary columns."""
    return struct(*map(column, df.columns))


def document_key() -> Column:
    """Build a key that sorts by id (nulls last) and distinguishes texts that share an id.

    The key depends only on the row's values, so it is stable across task retries.
    """
    return struct(
        col("doc_id").isNull().alias("is_unnamed"),
        col("doc_id"),
        unhex(sha2(sanitized_text(), 256)).alias("version"),
    )


def select_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one unchanged row of ``docs`` for each ``document_key`` in the ``key`` column.

    Among rows with the same id and text, the one whose other columns sort first as JSON is kept.
    Partial aggregation deduplicates before the shuffle, and the join reuses that partitioning, so
    the text is shuffled only once.
    """
    tiebreaker = to_json(row_as_struct(docs.drop("text")))
    deduplicated = docs.groupBy(document_key().alias("key")).agg(
        min_by(row_as_struct(docs), tiebreaker).alias("row")
    )
    return deduplicated.join(keys.select("key"), "key").select("row.*")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: Column
) -> DataFrame:
    """Left join ``lookup_df`` (one row per key), salting the join key with a hash of ``salt_by``.

    A lookup row is replicated only for the salts that occur with its key: once for a rare key, and
    at most once per shuffle partition for a hot key. The join is null-safe.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df)))
    )
    salted_lookup = lookup(
        salted.select(join_key, "_salt").distinct(), lookup_df, [join_key], "inner"
    )
    return lookup(salted, salted_lookup, [join_key, "_salt"]).drop("_salt")


def seeded_sample(df: DataFrame, sample_key: Column, size: int, seed: int) -> DataFrame:
    """Sample at most ``size`` rows by a hash of ``sample_key``, independent of partitioning.

    The scan filters down to slightly more than ``size`` rows, which keeps the sort small.
    """
    sample_hash = pmod(xxhash64(lit(seed), sample_key), lit(1 << 53))
    fraction = (1.1 * size + 100) / max(df.count(), 1)
    return (
        df.filter(sample_hash < fraction * (1 << 53)).orderBy(sample_hash).limit(size)
    )
