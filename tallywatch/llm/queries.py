"""Predefined queries over a directory with the tables ``documents``, ``pages`` and ``labels``."""

import os
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    greatest,
    length,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
)

from tallywatch.llm import bpe, mixing, quality, secret_scan
from tallywatch.llm.exact_dedup import find_exact_duplicate_groups
from tallywatch.llm.html.extraction import extract_main_text, train_content_model
from tallywatch.llm.html.labels import bootstrap_labels
from tallywatch.llm.line_dedup import drop_boilerplate_lines
from tallywatch.llm.simhash import find_simhash_groups
from tallywatch.llm.toxicity import score_toxicity, train_toxicity
from tallywatch.llm.url_filter import ALLOW, BLOCK, classify_urls
from tallywatch.sources.datasets import get_table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
# Weights assigned round-robin to the sources in the default mix.
SOURCE_WEIGHTS = (1, 2, 3)
# Default URL rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with all of its columns."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def load_default_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Vocabulary:
    """Load the 50k byte-level vocabulary from a local path or URI (default: ``TOKENIZER_DIR``)."""
    base_path = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    if not urlsplit(base_path).scheme:
        base_path = f"file:{os.path.abspath(base_path)}"
    return bpe.load_vocabulary(spark, f"{base_path}/{TOKENIZER_FILE}")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text as one line, using a model trained on bootstrapped labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_content_model(bootstrap_labels(pages)))
    texts = extracted.select("page_id", "url", array_join("blocks", " ").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.encode_and_decode(docs, load_default_vocabulary(spark)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def text_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated across a site's documents, using ``source`` as the site."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return drop_boilerplate_lines(docs, col("source"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages. Training holds out 20% of ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").cast("long").alias("n_passages"),
        to_json("passages").alias("passages"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, with flags for failing a base rule and passing all rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    report = quality.build_quality_report(docs, quality.plan_cascade(docs))
    base_failed = greatest(*(rule.rejects(report) for rule in quality.BASE_RULES))
    return report.select(
        "doc_id", *quality.BASE_METRICS, base_failed.alias("base_failed"), "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the default mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    report = mixing.build_mix_report(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = find_simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group by whitespace-normalized text, and the id to keep."""
    return find_exact_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("identity")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all credential spans per document, plus counts and a digest for the base rules."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the default rules. Unmatched URLs are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)
