"""Test trigram-indexed secret scanning against a brute-force regex scan."""

import random
import re
from collections import Counter

import pytest

from tallywatch.llm.secret_scan import DEFAULT_RULES, find_secrets
from tallywatch.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query
from tests.llm.corpus import make_documents_df, make_edge_case_documents, make_text

# Fake credentials for testing only.
SECRETS = {
    "assign": "API_Key' : \"made-up-value",
    "access": "AKIA" + "X" * 12,
    "hex": "0f" * 16,
    "private_key": "-----BEGIN MADE UP PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 10,
    "stripe": "sk_live_" + "x" * 16,
    "google": "AIza" + "x" * 35,
    "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "url_password": "://user:made-up@",
}


def find_reference_spans(text: str | None) -> tuple:
    spans = [
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple(
        (DEFAULT_RULES[rule_index].kind, start, end)
        for start, rule_index, end in sorted(spans)
    )


def collect_spans(spark, rows) -> Counter:
    results = find_secrets(make_documents_df(spark, rows)).collect()
    return Counter((row.doc_id, tuple(map(tuple, row.spans))) for row in results)


def test_indexed_scan_matches_brute_force(spark):
    rng = random.Random(4)
    fragments = [*SECRETS.values(), "token=", "😀", " ", "\n", "AKIA", "ab"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(500)]
    texts.append(make_text(1, 30_000) + " " + SECRETS["access"])
    rows = make_edge_case_documents() + [
        (doc_id, text, None) for doc_id, text in enumerate(texts, 20)
    ]
    assert collect_spans(spark, rows) == Counter(
        (doc_id, find_reference_spans(text)) for doc_id, text, _ in rows
    )


def test_spans_use_code_point_offsets_and_exclude_short_matches(spark):
    cases = {
        f"😀 {secret}": ((kind, 2, 2 + len(secret)),)
        for kind, secret in SECRETS.items()
    }
    cases |= dict.fromkeys(
        ["AKIA" + "X" * 11, "f" * 31, "token=1234567", "ſecret=12345678"], ()
    )
    cases['token=token="12345678"'] = ()
    rows = [(doc_id, text, None) for doc_id, text in enumerate(cases)]
    assert collect_spans(spark, rows) == Counter(enumerate(cases.values()))


def test_only_rule_without_required_trigrams_needs_full_scan():
    for rule in DEFAULT_RULES:
        query = build_trigram_query(re.compile(rule.pattern, re.ASCII))
        index = TrigramIndex(
            [b"plain words", SECRETS[rule.kind].encode(), b""], query.trigrams()
        )
        assert (query == MATCH_ALL) == (rule.kind == "hex")
        assert index.candidates(query).tolist() == (
            [0, 1, 2] if rule.kind == "hex" else [1]
        )


@pytest.mark.parametrize("flags", [re.ASCII, re.IGNORECASE])
def test_trigram_query_has_no_false_negatives(flags):
    rng = random.Random(5)
    atoms = ["a", "b", "k", "é", "ab", "kab", "[ab]", "[^a]", "."]
    atoms += ["(ab|ka|)", "(?i:Bk)", "(a|bk+a)"]
    suffixes = [
        "",
        "",
        "",
        "",
        "?",
        "*",
        "+",
        "{2}",
        "{2,3}",
        "{0}",
        "{4}",
        r"\b",
        "(?!b)",
    ]
    texts = [
        "".join(rng.choices("aaabbkkBé\u212a ", k=rng.randrange(14)))
        for _ in range(400)
    ]
    for _ in range(300):
        parts = (
            rng.choice(atoms) + rng.choice(suffixes) for _ in range(rng.randint(1, 4))
        )
        pattern = re.compile("".join(parts), flags)
        query = build_trigram_query(pattern)
        candidates = TrigramIndex(
            list(map(str.encode, texts)), query.trigrams()
        ).candidates(query)
        assert {i for i, text in enumerate(texts) if pattern.search(text)} <= set(
            candidates
        )


def test_empty_input(spark):
    assert collect_spans(spark, []) == Counter()


def test_private_key_span_extends_through_pem_footer(spark):
    # Fake key for testing only.
    pem_header = "-----BEGIN RSA PRIVATE KEY-----"
    key = f"{pem_header}\nProc-Type: 4,ENCRYPTED\n\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    text = f"cut off: {pem_header} and whole: {key} and the rest"
    (row,) = find_secrets(make_documents_df(spark, [(1, text, None)])).collect()
    assert [text[span.start : span.end] for span in row.spans] == [pem_header, key]
