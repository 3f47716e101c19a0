"""Test the URL filter's range join against brute-force rule matching."""

import random
import re
from collections import Counter

from tallywatch.llm.url_filter import classify_urls
from tests.llm.corpus import collect_row_counts, make_documents_df
from tests.support import make_dataframe, values

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def classify_url_brute_force(url: str | None, rules) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_nested_rules_skewed_host_and_edge_case_urls(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "9"})
    rng = random.Random(6)

    def make_host() -> str:
        return ".".join(
            rng.choices(["a", "ab", "a-b", "b", "é😀"], k=rng.randint(1, 4))
        )

    def make_path() -> str:
        return "/" + "".join(rng.choices("x/y", k=rng.randrange(5)))

    rules = [
        (make_host(), make_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = [
        f"http://{make_host() if i % 3 else 'a.b'}{make_path()}?q=/x"
        for i in range(2_000)
    ]
    urls += [None, "", "a.b/x", "x://", "HTTP://A.B", "h://É.b#/x", "h://a.b:80/x"]
    urls += [
        "h://" + "a." * 9_000 + "b/" + "x" * 50_000,
        "h://a\n.b/\nx",
        "h://b.?u=h://a",
    ]
    rows = [*enumerate(urls), (1, urls[1]), (None, urls[2])]
    classified_df = classify_urls(
        make_documents_df(spark, rows, PAGES), make_dataframe(spark, RULES, rules)
    )
    expected = Counter(
        (page_id, *classify_url_brute_force(url, rules)) for page_id, url in rows
    )
    assert collect_row_counts(classified_df, *classified_df.columns) == expected


def test_edge_case_rules_and_default_verdict(spark):
    rules = [
        ("A.Example", None, "allow"),
        (None, "/", "allow"),
        ("example", "/", "maybe"),
    ]
    rules += [
        ("c.example", "/", "allow"),
        ("c.example", "/", "block"),
        ("example", "/", None),
    ]
    rows = list(enumerate(["h://a.example", "h://aa.example/", "h://c.example/"]))
    classified_df = classify_urls(
        make_dataframe(spark, PAGES, rows),
        make_dataframe(spark, RULES, rules),
        default="block",
    )
    assert values(classified_df, "page_id", "rule", "verdict") == [
        (0, "a.example", "allow"),
        (1, None, "block"),
        (2, "c.example/", "block"),
    ]


def test_empty_pages_or_empty_rules(spark):
    pages_df = make_dataframe(spark, PAGES, [(1, "h://a/")])
    rules_df = make_dataframe(spark, RULES, [("a", "/", "block")])
    assert classify_urls(pages_df.limit(0), rules_df).count() == 0
    assert values(classify_urls(pages_df, rules_df.limit(0)), "verdict") == ["allow"]
