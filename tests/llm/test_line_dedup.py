"""Test per-site boilerplate removal against brute-force line counting."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallywatch.llm.line_dedup import drop_boilerplate_lines
from tallywatch.llm.url_filter import url_host
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_documents,
    make_text,
    uses_python_udf,
)
from tests.support import make_dataframe, values


def brute_force_dedup(rows, ratio: float, min_pages: int) -> Counter:
    def strip_line(line: str) -> str:
        return line.strip(" \t\r\x0b\x0c")

    pages = [
        (doc_id, site, text.split("\n") if text else []) for doc_id, text, site in rows
    ]
    pages_per_site = Counter(site for _, site, _ in pages)
    pages_per_line = Counter(
        (site, line) for _, site, lines in pages for line in set(map(strip_line, lines))
    )
    repeated = [
        (site, line)
        for (site, line), n in pages_per_line.items()
        if line and n >= min_pages
    ]
    boilerplate = {
        key for key in repeated if pages_per_line[key] / pages_per_site[key[0]] > ratio
    }
    expected = Counter()
    for doc_id, site, lines in pages:
        retained_lines = [
            line for line in lines if (site, strip_line(line)) not in boilerplate
        ]
        expected[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return expected


@pytest.mark.parametrize("max_broadcast_values", [0, 1_000])
def test_edge_cases_match_brute_force_with_and_without_broadcast(
    spark, max_broadcast_values
):
    rows = make_edge_case_documents()
    for i in range(90):
        line_ending = "\r" * (i % 2)
        shared_lines = [
            f"menu {line}{line_ending}" for line in range(1, 30) if i % line == 0
        ]
        text = "\n".join(
            [*shared_lines, "", make_text(100 + i, 9), "own", "own", shared_lines[0]]
        )
        rows.append((100 + i, text, ["a", "a", "a", None, "c"][i % 5]))
    docs_df = make_documents_df(spark, rows)
    cleaned_df = drop_boilerplate_lines(
        docs_df, col("source"), 0.1, 2, max_broadcast_values
    )
    assert collect_row_counts(
        cleaned_df, "doc_id", "text", "n_lines", "n_removed"
    ) == brute_force_dedup(rows, 0.1, 2)
    assert set(cleaned_df.columns) == {*docs_df.columns, "n_lines", "n_removed"}
    assert not uses_python_udf(cleaned_df)


def test_boilerplate_threshold_is_per_host_and_exclusive(spark):
    rows = [("http://A.example/1", "Home\nx"), ("http://a.example/2", "y\nHome")]
    rows += [
        (f"http://b.example/{i}", text)
        for i, text in enumerate(["Home", "Home", "p", "q"])
    ]
    pages_df = make_dataframe(spark, "url string, text string", rows)
    cleaned_df = drop_boilerplate_lines(
        pages_df, url_host(col("url")), ratio=0.5, min_pages=2
    )
    assert values(cleaned_df, "text") == ["Home", "Home", "p", "q", "x", "y"]


def test_empty_input(spark):
    assert (
        drop_boilerplate_lines(make_documents_df(spark, []), col("source")).count() == 0
    )
