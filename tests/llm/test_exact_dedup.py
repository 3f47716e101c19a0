"""Test block-based exact deduplication against grouping by the full normalised text."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from tallywatch.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_documents,
)

COLUMNS = "doc_id", "keep_id", "group_size", "kept", "text_sha256"


def brute_force_dedup(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (member_id, ids[0], len(ids), i == 0, digest)
            for i, member_id in enumerate(ids)
        )
    return expected


def test_edge_cases_match_brute_force(spark):
    rows = make_edge_case_documents()
    assert collect_row_counts(
        find_exact_duplicate_groups(make_documents_df(spark, rows), 16_384), *COLUMNS
    ) == brute_force_dedup(rows)


def test_shared_blocks_across_partitions_and_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    texts = ["".join(rng.choices("aé \n", [6, 1, 1, 1], k=i % 14)) for i in range(400)]
    texts += ["aaaaaa"] * 200 + ["a" * length for length in range(17)]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    assert collect_row_counts(
        find_exact_duplicate_groups(make_documents_df(spark, rows), 2), *COLUMNS
    ) == brute_force_dedup(rows)


def test_keeps_one_unmodified_row_per_group(spark):
    rows = [(3, "a  b", "x"), (2, "a\nb", "z"), (2, "a\nb", "y"), (None, "a b", "x")]
    rows += [(2, " a b", "x"), (None, None, None), (None, "", "x"), (None, "c", None)]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (2, "a\nb", "y"),
        (2, " a b", "x"),
        (None, None, None),
        (None, "c", None),
    ]
    assert collect_row_counts(deduped_df, "doc_id", "text", "source") == Counter(
        expected
    )


def test_empty_input(spark):
    assert find_exact_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_preserves_row_count_when_duplicates_span_multiple_runs(spark):
    docs_df = spark.range(140_000).selectExpr(
        "IF(id = 0, 2, 1) AS doc_id", "'same' AS text"
    )
    counts_df = (
        find_exact_duplicate_groups(docs_df)
        .groupBy("doc_id", "keep_id", "group_size", "kept")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        (1, 1, 140_000, False, 139_998),
        (1, 1, 140_000, True, 1),
        (2, 1, 140_000, False, 1),
    ]
