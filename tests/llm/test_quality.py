"""Test quality metrics against a Python reference, plus rule ordering and short-circuiting."""

import random
from collections import Counter

from pyspark.sql.functions import col, length

from tallywatch.llm import expressions, quality
from tallywatch.llm.quality import DEFAULT_RULES, QualityRule, CascadeStep
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_documents,
    make_text,
    uses_python_udf,
    words_of,
)
from tests.support import values

METRIC_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def make_ordered_steps(*rules: QualityRule) -> list[CascadeStep]:
    return [CascadeStep(rule, 1.0, 0.0) for rule in rules]


def compute_reference_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_and_random_texts(spark):
    rng, fragments = random.Random(2), [
        "a ",
        "b ",
        "ab",
        "\n",
        "\r\n",
        "#<",
        "😀 ",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    rows = make_edge_case_documents() + [
        (doc_id, text, None) for doc_id, text in enumerate([*texts, "a a a a"], 20)
    ]
    report_df = quality.build_quality_report(
        make_documents_df(spark, rows), make_ordered_steps(*DEFAULT_RULES)
    )
    expected = Counter(
        (doc_id, *compute_reference_metrics(text)) for doc_id, text, _ in rows
    )
    assert collect_row_counts(report_df, "doc_id", *METRIC_COLUMNS) == expected
    assert not uses_python_udf(report_df)


def test_splits_words_on_ascii_whitespace_only(spark):
    chars = [*map(chr, range(0xA1)), "\u2028", "\u3000"]
    rows = [
        (doc_id, f"{char}a{char}b{char}{char}c{char}", None)
        for doc_id, char in enumerate(chars)
    ]
    words_df = make_documents_df(spark, rows).select(
        "text", expressions.words(col("text"))
    )
    assert dict(words_df.collect()) == {text: words_of(text) for _, text, _ in rows}


def test_each_rule_rejects_matching_text_regardless_of_order(spark):
    texts_by_rule = {
        None: make_text(1, 50),
        "too_short": make_text(2, 49),
        "repeated_phrases": "buy it now " * 30,
        "many_symbols": make_text(3).replace(" ", " | "),
        "repeated_lines": make_text(4) + "\nmore" * 13,
        "shouting": make_text(5).upper(),
        "odd_words": make_text(6, 800).replace(" ", ""),
    }
    docs_df = make_documents_df(
        spark,
        [(doc_id, text, None) for doc_id, text in enumerate(texts_by_rule.values())],
    )
    cascade = quality.plan_cascade(docs_df)
    report_df = quality.build_quality_report(docs_df, cascade)
    assert values(report_df, "doc_id", "rejected_by") == list(enumerate(texts_by_rule))
    filtered_df = quality.drop_low_quality(docs_df, cascade[::-1])
    assert filtered_df.dtypes == docs_df.dtypes and values(filtered_df, "doc_id") == [0]


def test_accepts_heading_repeated_as_footer(spark):
    text = "\n".join(["site name", " ".join(make_text(1).split()), "site name"])
    docs_df = make_documents_df(spark, [(1, text, None)])
    assert (
        quality.drop_low_quality(docs_df, make_ordered_steps(*DEFAULT_RULES)).count()
        == 1
    )


def test_orders_rules_by_marginal_rejections_per_cost():
    rules = [QualityRule(name, None) for name in ("dear", "cheap", "redundant", "idle")]
    outcomes = [([1, 1, 1, 0], 20), ([1, 0, 0, 0], 40), ([0, 0, 0, 0], 40)]
    steps = quality.order_rules(rules, [10.0, 1.0, 2.0, 0.5], outcomes)
    assert [step.rule.name for step in steps] == ["cheap", "dear", "idle", "redundant"]
    assert [step.rejected_share for step in steps] == [0.2, 0.5, 0, 0]


def test_cascade_short_circuits_after_rejection(spark):
    fails_on_empty_text = QualityRule("ratio", lambda doc: 1 / length(doc["text"]) > 1)
    cascade = make_ordered_steps(DEFAULT_RULES[0], fails_on_empty_text)
    docs_df = make_documents_df(spark, [(1, "", None), (2, make_text(2), None)])
    assert values(quality.drop_low_quality(docs_df, cascade), "doc_id") == [2]


def test_report_computes_unselected_metric_only_if_its_rule_is_reached(
    spark, monkeypatch
):
    original_text_measures = quality.text_measures

    def fail_on_empty_text(text, words):
        return original_text_measures(text, words) | {"n_capitals": 1 / length(text)}

    monkeypatch.setattr(quality, "text_measures", fail_on_empty_text)
    docs_df = make_documents_df(spark, [(1, "", None), (2, make_text(2), None)])
    report_df = quality.build_quality_report(
        docs_df, make_ordered_steps(*DEFAULT_RULES), ["n_words"]
    )
    assert values(report_df) == [(1, 0, "too_short", False), (2, 80, None, True)]


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # Among 400,000 distinct trigrams, about 18 pairs collide on 32 bits of their hashes.
    text = " ".join(map(str, [*range(400_000), 7, 8, 9]))
    report_df = quality.build_quality_report(
        make_documents_df(spark, [(1, text, None)]), []
    )
    assert values(report_df, "n_repeat_words") == [6]


def test_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        quality.build_quality_report(docs_df, quality.plan_cascade(docs_df)).count()
        == 0
    )
