"""Boolean trigram queries that narrow down where a regular expression can match.

Based on Cox, "Regular expression matching with a trigram index" (2012). Trigrams are
taken from UTF-8 bytes with A to Z lower-cased, so one index serves patterns of either case.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# A subpattern is expanded to its exact matches as long as there are at most this many.
_MAX_EXACT_STRINGS = 64

# Letters that also match characters outside ASCII when Unicode case is ignored.
_NON_ASCII_CASEFOLD_CHARS = frozenset(map(ord, "IKSiks"))


class TrigramQuery(NamedTuple):
    """An AND of ``terms``, or an OR if ``needs_all`` is false.

    A term is either a trigram, which matches the texts that contain it, or a nested query.
    """

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[bytes]:
        nested = (
            {term} if isinstance(term, bytes) else term.trigrams()
            for term in self.terms
        )
        return set().union(*nested)


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: re.Pattern) -> TrigramQuery:
    """Build a prefilter query with no false negatives; ``MATCH_ALL`` if no trigram is required."""
    return _to_query(
        _analyse_sequence(syntax.parse(pattern.pattern, pattern.flags), pattern.flags)
    )


class TrigramIndex:
    """An inverted index from each ``wanted`` trigram to the sorted indices of matching texts."""

    def __init__(self, texts: Sequence[bytes], wanted: Iterable[bytes]) -> None:
        self._size = len(texts)
        is_wanted = np.zeros(1 << 24, bool)
        is_wanted[[int.from_bytes(trigram) for trigram in wanted]] = True
        # The byte 0xFF never occurs in UTF-8, so no indexed trigram spans two texts.
        data = np.frombuffer(b"\xff".join(texts).lower(), np.uint8).astype(np.int32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        offsets = np.flatnonzero(is_wanted[codes])
        text_ids = np.searchsorted(
            np.cumsum([len(text) + 1 for text in texts]), offsets, "right"
        )
        self._entries = np.unique(codes[offsets].astype(np.int64) << 32 | text_ids)

    def candidates(self, query: TrigramQuery | bytes) -> np.ndarray:
        """Return the indices of the texts that match the query."""
        if isinstance(query, bytes):
            base_key = int.from_bytes(query) << 32
            start, end = np.searchsorted(
                self._entries, [base_key, base_key + (1 << 32)]
            )
            return self._entries[start:end] - base_key
        if query == MATCH_ALL:
            return np.arange(self._size)
        postings = sorted(map(self.candidates, query.terms), key=len)
        return reduce(np.intersect1d if query.needs_all else np.union1d, postings)


# The result of analysing a subpattern: its exact set of matches, or a query they all satisfy.
_MatchInfo = set[bytes] | TrigramQuery


def _all_of(terms: Iterable[TrigramQuery | bytes]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def _to_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyse_sequence(items: Iterable[tuple], flags: int) -> _MatchInfo:
    return _analyse_concatenation(
        [part for item in items for part in _analyse_item(*item, flags)]
    )


def _analyse_concatenation(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    conjuncts, exact = [], {b""}
    for part in parts:
        if isinstance(part, TrigramQuery):
            conjuncts, exact = [*conjuncts, exact, part], {b""}
        elif len(exact) * len(part) > _MAX_EXACT_STRINGS:
            conjuncts, exact = [*conjuncts, exact], part
        else:
            exact = {prefix + suffix for prefix in exact for suffix in part}
    return _all_of(map(_to_query, [*conjuncts, exact])) if conjuncts else exact


def _analyse_alternation(branches: Sequence[_MatchInfo]) -> _MatchInfo:
    if any(isinstance(branch, TrigramQuery) for branch in branches):
        return _any_of(map(_to_query, branches))
    return set().union(*branches)


def _analyse_item(opcode, argument, flags: int) -> list[_MatchInfo]:
    """Convert a parsed regex item to consecutive parts. Unsupported items add no constraint."""
    if opcode is syntax.LITERAL:
        return [_analyse_char_class([(opcode, argument)], flags)]
    if opcode is syntax.IN:
        return [_analyse_char_class(argument, flags)]
    if opcode is syntax.BRANCH:
        return [
            _analyse_alternation(
                [_analyse_sequence(branch, flags) for branch in argument[1]]
            )
        ]
    if opcode is syntax.SUBPATTERN:
        _, added_flags, _, items = argument
        return [
            part for item in items for part in _analyse_item(*item, flags | added_flags)
        ]
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_count, max_count, items = argument
        body = _analyse_sequence(items, flags)
        if (min_count, max_count) == (0, 1):
            return [_analyse_alternation([body, {b""}])]
        return (
            [body] * min_count
            if min_count == max_count <= 3
            else [*[body] * min(min_count, 3), MATCH_ALL]
        )
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return []
    return [MATCH_ALL]


def _analyse_char_class(members: Iterable[tuple], flags: int) -> _MatchInfo:
    """Expand a class of literal characters; ranges and categories are too broad to expand."""
    if any(opcode is not syntax.LITERAL for opcode, _ in members):
        return MATCH_ALL
    code_points = {cp for _, cp in members}
    ignores_unicode_case = flags & re.IGNORECASE and flags & re.UNICODE
    if ignores_unicode_case and (
        max(code_points) > 127 or code_points & _NON_ASCII_CASEFOLD_CHARS
    ):
        return MATCH_ALL
    return {chr(cp).encode(errors="surrogatepass").lower() for cp in code_points}
