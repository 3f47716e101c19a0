"""Credential scanning with a trigram inverted index.

The index is partitioned by document, as in code search: each task indexes its own texts, intersects
the posting lists that a rule's pattern requires, and runs the pattern only on those candidates.
As a result, no text is shuffled and posting lists are bounded by the shard size. A rule with no
required trigrams scans every text.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tallywatch.llm.expressions import sanitized_text
from tallywatch.llm.shards import map_shards
from tallywatch.llm.trigrams import TrigramIndex, build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A regex whose matches are reported if ``group`` has at least ``min_length`` characters.

    Character classes such as ``\\w`` and case-insensitive matching are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# A private key match extends to its END line; if that is missing, only the BEGIN line is reported.
_PEM_BOUNDARY_TEMPLATE = r"-----%s [A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
_PRIVATE_KEY_PATTERN = rf"{_PEM_BOUNDARY_TEMPLATE % 'BEGIN'}(?:(?:[^-]++|-(?!----))*+{_PEM_BOUNDARY_TEMPLATE % 'END'})?"
# The base rules plus the published formats of common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", _PRIVATE_KEY_PATTERN),
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}|\bgithub_pat_\w{22,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols`` and ``spans`` (``kind``, ``start``, ``end``) for each input row.

    Each rule reports its leftmost non-overlapping matches, excluding those that are too short. A
    span covers the full match, in code point offsets with an exclusive end. Spans from different
    rules may overlap; they are ordered by start, then by rule. Null or empty text has no spans.
    Duplicate rows are preserved, and empty input returns no rows.
    """
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    queries = [build_trigram_query(pattern) for pattern in patterns]
    query_trigrams = set().union(*(query.trigrams() for query in queries))

    def scan_shard(shard: pa.Array) -> list[list]:
        texts = shard.to_pylist()
        index = TrigramIndex([text.encode() for text in texts], query_trigrams)
        spans = [[] for _ in texts]
        for rule, pattern, query in zip(rules, patterns, queries):
            for doc_idx in index.candidates(query).tolist():
                spans[doc_idx] += [
                    (rule.kind, *match.span())
                    for match in pattern.finditer(texts[doc_idx])
                    if match.end(rule.group) - match.start(rule.group)
                    >= rule.min_length
                ]
        return [[sorted(doc_spans, key=lambda span: span[1]) for doc_spans in spans]]

    result_ddl = "spans array<struct<kind: string, start: long, end: long>>"
    return map_shards(docs, sanitized_text(), scan_shard, result_ddl, passthrough_cols)
