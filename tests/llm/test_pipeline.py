"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tallywatch.sources.datasets import get_table_path
from tests.llm.corpus import make_documents_df, make_edge_case_documents, make_text


def run_pipeline_on_rows(spark, data_dir, rows):
    docs_df = make_documents_df(spark, rows)
    docs_df.write.parquet(get_table_path(data_dir, "documents"))
    result_df = corpus_pipeline.run(spark, str(data_dir))
    assert set(result_df.columns) == {*docs_df.columns, "n_tokens", "round_trips"}
    return result_df.collect()


def test_applies_all_stages(spark, tmp_path):
    short_docs = [
        row for row in make_edge_case_documents() if len(row[1] or "") < 1_000
    ]
    rows = [(doc_id, text, "a") for doc_id, text, _ in short_docs]
    rows += [
        (20, make_text(8).replace(" ", "\t"), "a"),
        (21, make_text(8).capitalize(), "a"),
    ]
    rows += [
        (22, make_text(22).replace(" ", " | "), "a"),
        (23, make_text(23, 120), None),
    ]
    result = run_pipeline_on_rows(spark, tmp_path, rows)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in result
    )

    # Source "a" has three 80-word texts left before mixing. Its target is a third of the
    # 360-word budget, so one or two of them are sampled.
    *source_a_rows, first, second = sorted(result, key=lambda row: row.source is None)
    assert (first.doc_id, second.doc_id) == (23, 23) and len(source_a_rows) in (1, 2)
    eligible_docs = Counter(
        [(8, make_text(8)), (8, make_text(9)), (None, make_text(10))]
    )
    assert Counter((row.doc_id, row.text) for row in source_a_rows) <= eligible_docs


def test_empty_input(spark, tmp_path):
    assert run_pipeline_on_rows(spark, tmp_path, []) == []
