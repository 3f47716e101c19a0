"""Quality rules, applied as a cascade that short-circuits on the first rejection.

Each rule is timed on a sample, and the rules with the most rejections per unit cost run first.
Rule order affects only performance, never which documents are kept. Everything here is built from
Spark SQL functions, and only the sample is shuffled.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallywatch.functions.conditions import null_as_false
from tallywatch.llm.expressions import (
    WORD_PATTERN,
    evaluate_once,
    sanitized_text,
    words,
)
from tallywatch.llm.rows import seeded_sample
from tallywatch.sources.scratch import materialize

SAMPLE_ROWS = 2_000
BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Lower bound on a rule's cost, as a fraction of the time to read and tokenize the sample.
_TIMER_NOISE = 0.02
_SAMPLE_ROWS_PER_TASK = 500


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate over ``text`` and ``text_measures``. A null result passes."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its cost on the sample and its rejection rate among the rows that reach it."""

    rule: QualityRule
    seconds: float
    rejected_share: float


BASE_RULES = (
    QualityRule("too_short", lambda doc: doc["n_words"] < 50),
    QualityRule(
        "repeated_phrases", lambda doc: 2 * doc["n_repeat_words"] > doc["n_words"]
    ),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("many_symbols", lambda doc: 10 * doc["n_symbols"] > doc["n_words"]),
    QualityRule("repeated_lines", lambda doc: 2 * doc["n_dup_lines"] > doc["n_lines"]),
    QualityRule("shouting", lambda doc: 2 * doc["n_capitals"] > doc["word_chars"]),
    QualityRule(
        "odd_words",
        lambda doc: ~try_divide(doc["word_chars"], doc["n_words"]).between(2, 15),
    ),
)


def text_measures(text: Column, found: Column) -> dict[str, Column]:
    """Return the quality metric columns for ``text``, given its word array ``found``.

    * ``n_words``: word count; ``word_chars``: total code points in those words
    * ``n_symbols``: characters among ``#*$%&|<>``; ``n_capitals``: uppercase letters
    * ``n_lines``: lines containing a word; ``n_dup_lines``: those that duplicate an earlier line
    * ``n_repeat_words``: words in any word trigram that occurs more than once
    """

    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"[{char_class}]+", ""))

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = {
        "n_words": size(found),
        "word_chars": length(concat_ws("", found)),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": evaluate_once(
            lines, lambda arr: size(arr) - size(array_distinct(arr))
        ),
        "n_repeat_words": _count_words_in_repeated_ngrams(found),
        "n_lines": size(lines),
        "n_capitals": count_chars(r"\p{Lu}"),
    }
    return {name: value.cast("long") for name, value in metrics.items()}


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 42,
) -> list[CascadeStep]:
    """Order the rules by rejections per unit cost, measured on up to ``sample_rows`` documents."""
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    sampled_texts = seeded_sample(texts, struct("doc_id", "text"), sample_rows, seed)
    sample = materialize(
        sampled_texts.repartition(max(sample_rows // _SAMPLE_ROWS_PER_TASK, 1))
    )
    predicates = [
        _evaluate_on_text(lambda doc, rule=rule: null_as_false(rule.rejects(doc)))
        for rule in rules
    ]
    # One row per combination of rule results. This pass also warms up the rules before timing.
    outcomes = sample.groupBy(array(*predicates)).count().collect()
    baseline = min(
        _time_predicate(sample, _evaluate_on_text(lambda doc: doc["n_words"]))
        for _ in range(2)
    )
    costs = [
        max(_time_predicate(sample, predicate) - baseline, _TIMER_NOISE * baseline)
        for predicate in predicates
    ]
    return order_rules(rules, costs, [tuple(row) for row in outcomes])


def order_rules(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    outcomes: Sequence[tuple[Sequence[bool], int]],
) -> list[CascadeStep]:
    """Greedily order the rules by how many remaining rows they reject per unit cost.

    Rules that reject nothing are ordered by cost, and ties keep their input order.

    Args:
        outcomes: each combination of rule results with its row count.
    """
    remaining, steps = list(range(len(rules))), []
    while remaining:
        rejected_counts = {
            i: sum(count for is_rejected, count in outcomes if is_rejected[i])
            for i in remaining
        }
        best = min(remaining, key=lambda i: (-rejected_counts[i] / costs[i], costs[i]))
        input_count = sum(count for _, count in outcomes)
        steps.append(
            CascadeStep(
                rules[best], costs[best], rejected_counts[best] / max(input_count, 1)
            )
        )
        outcomes = [
            (is_rejected, count)
            for is_rejected, count in outcomes
            if not is_rejected[best]
        ]
        remaining.remove(best)
    return steps


def drop_low_quality(docs: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Return the rows that pass every rule, unchanged.

    A rule's metrics are computed only if the cascade reaches it. Null text is treated as empty.
    Rows are evaluated independently, so duplicates get the same result. Empty input returns no rows.
    """
    return docs.filter(
        _evaluate_on_text(lambda doc: _first_failed_rule(cascade, doc)).isNull()
    )


def build_quality_report(
    docs: DataFrame,
    cascade: Sequence[CascadeStep],
    metric_names: Sequence[str] = BASE_METRICS,
) -> DataFrame:
    """Return ``doc_id``, the requested metrics, ``rejected_by`` and ``kept`` for each input row.

    ``kept`` matches the result of ``drop_low_quality``. If several rules reject a text,
    ``rejected_by`` names the first in the cascade. The ``text_measures`` in ``metric_names`` are
    computed for every row, the others only when the cascade reaches a rule that uses them. Other
    columns are ignored.
    """
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    doc = {"text": col("text"), **text_measures(col("text"), col("words"))}
    rejected_by = _first_failed_rule(
        cascade, doc | {name: col(name) for name in metric_names}
    )
    return (
        texts.withColumn("words", words(col("text")))
        .withColumns({name: doc[name] for name in metric_names})
        .select("doc_id", *metric_names, rejected_by.alias("rejected_by"))
        .withColumn("kept", col("rejected_by").isNull())
    )


def _evaluate_on_text(build_expr: Callable[[Mapping[str, Column]], Column]) -> Column:
    """Apply ``build_expr`` to a row, tokenizing once and computing only the metrics it uses."""

    def with_text(text: Column) -> Column:
        return evaluate_once(
            words(text),
            lambda found: build_expr({"text": text, **text_measures(text, found)}),
        )

    return evaluate_once(sanitized_text(), with_text)


def _first_failed_rule(
    cascade: Sequence[CascadeStep], doc: Mapping[str, Column]
) -> Column:
    """Return the first failed rule's name, or null. ``coalesce`` short-circuits in rule order."""
    names = [when(step.rule.rejects(doc), lit(step.rule.name)) for step in cascade]
    return coalesce(*names, lit(None).cast("string"))


def _time_predicate(sample: DataFrame, predicate: Column) -> float:
    writer = sample.select(predicate).write.format("noop").mode("append")
    start = time.perf_counter()
    writer.save()
    return time.perf_counter() - start


def _count_words_in_repeated_ngrams(found: Column) -> Column:
    """Count words in repeated trigrams, using a cheap hash prefilter before comparing text."""

    def ngram_at(pos: Column) -> list[Column]:
        return [get(found, pos), get(found, pos + 1), get(found, pos + 2)]

    def to_ngram_struct(pos: Column) -> Column:
        return struct(concat_ws(" ", *ngram_at(pos)).alias("window"), pos.alias("at"))

    def count_covered_words(hashes: Column) -> Column:
        candidates = transform(_matching_hash_positions(hashes), to_ngram_struct)
        starts = _filter_to_duplicate_keys(candidates, lambda entry: entry["window"])[
            "at"
        ]
        positions = flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
        has_repeats = size(array_distinct(hashes)) < size(hashes)
        return when(has_repeats, size(array_distinct(positions))).otherwise(0)

    starts = sequence(lit(0), size(found) - 3)
    hashes = transform(starts, lambda pos: xxhash64(*ngram_at(pos)))
    return when(size(found) > 3, evaluate_once(hashes, count_covered_words)).otherwise(
        0
    )


def _matching_hash_positions(hashes: Column) -> Column:
    """Return the positions of hashes whose low 32 bits match those of another hash.

    Each hash is packed with its position so that the pair sorts as a single number.
    """
    packed = transform(hashes, lambda value, pos: shiftleft(value, 32).bitwiseOR(pos))
    matches = _filter_to_duplicate_keys(packed, lambda value: shiftright(value, 32))
    return transform(matches, lambda value: value.bitwiseAND(0xFFFFFFFF).cast("int"))


def _filter_to_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries with a duplicate ``key``, which must be their leading sort key."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_entries, index + offset)) for offset in (-1, 1)
            )
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return evaluate_once(sort_array(entries), filter_adjacent_duplicates)
