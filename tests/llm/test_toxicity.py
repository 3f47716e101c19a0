"""Test maximal segments against exhaustive search, and the toxicity model on held-out documents."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatch.llm.segments import ExtremeValueLaw, find_maximal_segments
from tallywatch.llm.toxicity import ToxicitySettings, score_toxicity, train_toxicity
from tests.llm.corpus import make_documents_df, make_edge_case_documents, make_text
from tests.support import make_dataframe

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic insults for testing only.
INSULTS = ["blargfool", "blargface", "blargling", "snerd"]
VOCABULARY = make_text(0, 400).split()


def best_first(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring positive segment (shortest on ties), then recurse on both sides."""
    spans = [
        (a, b)
        for a in range(start, end)
        for b in range(a, end)
        if sum(scores[a : b + 1]) > 0
    ]
    if not spans:
        return []
    a, b = max(
        spans, key=lambda span: (sum(scores[span[0] : span[1] + 1]), span[0] - span[1])
    )
    best_segment = a, b, sum(scores[a : b + 1])
    return [
        *best_first(scores, start, a),
        best_segment,
        *best_first(scores, b + 1, end),
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from([-2, -2, -2, -2, 1, 2, 3, 7]), max_size=40))
def test_maximal_segments_match_brute_force(scores):
    positive_scores = [(i, score) for i, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(positive_scores, -2) == best_first(
        scores, 0, len(scores)
    )


def test_score_significance_decreases_with_text_length():
    distribution = ExtremeValueLaw.fit(positions=9_999, segments=99, total_score=199)
    assert (distribution.rate, distribution.decay) == (0.01, 0.5)
    assert (
        0
        <= distribution.surprise(6, 10**9)
        < distribution.surprise(6, 100)
        < distribution.surprise(10_000, 100)
    )


def text(rng: random.Random, num_insults: int, num_clean_words: int = 80) -> str:
    words = rng.choices(VOCABULARY, k=num_clean_words) + rng.choices(
        INSULTS, k=num_insults
    )
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    rows = [
        (doc_id, text(rng, 3 * (doc_id % 5 == 0)), None) for doc_id in range(20, 620)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(20, 640)]
    labels += [(1, 0), (2, None), (None, 1), (8, 0), (8, 0), (6, 7)]
    docs_df = make_documents_df(spark, rows + make_edge_case_documents())
    training_settings = ToxicitySettings(max_training_rows=500)
    return train_toxicity(
        docs_df, make_dataframe(spark, LABEL_SCHEMA, labels), training_settings
    )


def test_accuracy_on_held_out_documents(spark, model):
    rng = random.Random(8)
    rows = [
        (doc_id, text(rng, 3 * (doc_id % 2), rng.choice([5, 80, 300])), None)
        for doc_id in range(200)
    ]
    scored_rows = score_toxicity(make_documents_df(spark, rows), model).collect()
    assert sum((row.score >= 0.5) == (row.doc_id % 2) for row in scored_rows) >= 196


def test_locates_toxic_passages_in_long_text_including_unseen_spellings(spark, model):
    filler = text(random.Random(9), 0, 20_000)
    first_passage = "Snerd, snerd"
    second_passage = "BLARGHEAD blargish"
    toxic_text = f"😀İ {filler} {first_passage}! {filler} {second_passage}"
    rows = [(1, toxic_text, None), (2, filler, None)]
    toxic_row, clean_row = sorted(
        score_toxicity(make_documents_df(spark, rows), model).collect()
    )
    assert [
        toxic_text[passage.start : passage.end] for passage in toxic_row.passages
    ] == [first_passage, second_passage]
    assert toxic_row.score > 0.5 > clean_row.score and clean_row.passages == []


def test_edge_cases_score_as_non_toxic(spark, model):
    scored_rows = score_toxicity(
        make_documents_df(spark, make_edge_case_documents()), model
    ).collect()
    assert len(scored_rows) == len(make_edge_case_documents())
    assert all(0 <= row.score < 0.5 and row.passages == [] for row in scored_rows)


def test_empty_labels_and_empty_input(spark):
    docs_df = make_documents_df(spark, [(1, "snerd", None), (2, None, None)])
    baseline_model = train_toxicity(docs_df, make_dataframe(spark, LABEL_SCHEMA, []))
    (score,) = {row.score for row in score_toxicity(docs_df, baseline_model).collect()}
    assert 0 < score < 0.5
    assert score_toxicity(make_documents_df(spark, []), baseline_model).count() == 0
