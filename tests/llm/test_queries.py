"""Test the built-in corpus queries on the sample tables."""

import hashlib
import html
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallywatch.llm import queries, queries_sql
from tallywatch.sources.datasets import get_table_path
from tests.llm.test_secret_scan import find_reference_spans
from tests.llm.test_simhash import compute_reference_fingerprint
from tests.support import assert_matches_sql, require_sample_data

SQL_BY_QUERY = {
    queries.exact_duplicate_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.text_without_boilerplate: queries_sql.TEXT_WITHOUT_BOILERPLATE,
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
}


@pytest.fixture(scope="module")
def data_dir():
    return require_sample_data("sf0.01")


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(get_table_path(data_dir, table_name))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


def test_main_text_matches_article_element(spark, data_dir):
    pages = read_column_by_id(data_dir, "pages", "html")
    for row in queries.page_main_text(spark, data_dir).collect():
        article = re.search(
            "<article>(.*)</article>", pages.pop(row.page_id), re.DOTALL
        )[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row.text, row.n_chars) == (expected, len(expected))
    assert not pages


def test_token_digests(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = set()
    for doc_id, text in read_column_by_id(data_dir, "documents", "text").items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.add(
            (
                doc_id,
                len(token_ids),
                digest(",".join(map(str, token_ids))),
                digest(text),
            )
        )
    assert set(queries.token_round_trip(spark, data_dir).collect()) == expected


def test_secret_digests(spark, data_dir):
    expected = set()
    for doc_id, text in read_column_by_id(data_dir, "documents", "text").items():
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_reference_spans(text)
        )
        counts = map(formatted_spans.count, ("assign", "access", "hex"))
        expected.add((doc_id, *counts, digest(formatted_spans), formatted_spans))
    assert set(queries.secret_spans(spark, data_dir).collect()) == expected


def test_fingerprints_are_unsigned_hexadecimal(spark, data_dir):
    texts = read_column_by_id(data_dir, "documents", "text")
    rows = sorted(queries.near_duplicate_groups(spark, data_dir).collect())
    assert len(rows) == len(texts) > len({row.component_id for row in rows})
    for row in rows[:100]:
        assert (
            row.fingerprint
            == f"{compute_reference_fingerprint(texts[row.doc_id]) % 2**64:016x}"
        )


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    data_dir = require_sample_data("sf0.1")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives = F.sum(col("toxic") * col("predicted"))
    precision, recall = predictions_df.agg(
        true_positives / F.sum("predicted"), true_positives / F.sum("toxic")
    ).first()
    # Label noise limits recall: about 5% of toxic labels are on junk text with no insults.
    assert precision > 0.95 and recall > 0.9
