"""Build a tokenised training dataset from raw documents: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output DataFrame and the input directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tallywatch.llm import bpe, mixing, quality
from tallywatch.llm.exact_dedup import drop_exact_duplicates
from tallywatch.llm.queries import (
    SOURCE_WEIGHTS,
    read_corpus_table,
    load_default_vocabulary,
)
from tallywatch.llm.rows import row_as_struct
from tallywatch.llm.simhash import drop_near_duplicates
from tallywatch.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.drop_low_quality(docs, quality.plan_cascade(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Keep the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document zero to three times to match the target source weights.

    Null sources are grouped as one source, and null text counts as zero words.
    """
    return mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (true if the ids decode to the text).

    All rows are kept and null text yields no tokens. Existing columns with these names are
    overwritten.
    """
    row_struct = row_as_struct(docs.drop("token_ids", "n_tokens", "round_trips")).alias(
        "row"
    )
    encoded_df = bpe.encode_and_verify(
        docs.select(row_struct, "text"), load_default_vocabulary(spark), ["row"]
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("row.*", "token_ids", n_tokens, "round_trips")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory.

    Input columns pass through unchanged, and an empty table produces an empty result.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
