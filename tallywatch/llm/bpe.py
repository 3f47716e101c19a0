"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Each word starts as a sequence of byte tokens. One array holds its tokens, and a parallel array
holds the merge rank of each adjacent pair. Each step scans for the lowest rank, merges that pair
and updates the two neighbouring ranks. The step is vectorised: a shard's distinct words with the
same token count are processed as rows of one matrix. No shuffle is needed, and only the vocabulary
is broadcast.
"""

import heapq
import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from tallywatch.llm.expressions import sanitized_text
from tallywatch.llm.shards import map_shards
from tallywatch.sources.locations import Location

# Byte-level pre-tokenizer regex, which splits text into words before merging. The placeholders
# are the character classes for letters (L), numbers (N) and whitespace (S).
_PRETOKENIZER_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")

# Letters and numbers added after Unicode 16. The tokenizers library splits them as symbols.
_NEWER_UNICODE_RANGES = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4"
    r"\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959"
    r"\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB"
    r"\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF"
    r"\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191"
    r"\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24"
    r"\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE"
    r"\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479"
)

# Scanning is quadratic in word length, so longer words use a heap to find the lowest rank.
SHORT_WORD_BYTES = 128

_NO_MERGE_RANK = 2**31 - 1


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, merges as id pairs in rank order, and special tokens."""

    tokens: list[bytes]
    merges: list[tuple[int, int]]
    special: dict[str, int]


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a byte-level BPE vocabulary from a JSON file in the ``tokenizers`` library format.

    Raises:
        ValueError: If the file uses unsupported pre-tokenizer, normalizer or merge options.
    """
    config = json.loads(Location(spark, path).read_text())
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    token_to_id = config["model"]["vocab"]
    char_to_byte = _unicode_to_bytes()
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    tokens = [b""] * (max((token_to_id | special_tokens).values()) + 1)
    for token, token_id in (token_to_id | special_tokens).items():
        tokens[token_id] = (
            token.encode()
            if token in special_tokens
            else bytes(map(char_to_byte.get, token))
        )
    merges = config["model"]["merges"]
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    return Vocabulary(
        tokens,
        [(token_to_id[left], token_to_id[right]) for left, right in pairs],
        special_tokens,
    )


def encode_texts(
    docs_df: DataFrame, vocabulary: Vocabulary, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``keep_cols`` and ``token_ids``.

    Null or empty text produces no tokens. Special tokens are never added, but any that appear in
    the text are encoded as their ids. Duplicate rows are preserved, and empty input returns an
    empty DataFrame.
    """
    get_codec = _make_codec_factory(docs_df.sparkSession, vocabulary)

    def encode_shard(texts: pa.Array) -> list[pa.Array]:
        return [get_codec().encode(texts.to_pylist())]

    return map_shards(
        docs_df, sanitized_text(), encode_shard, "token_ids array<int>", keep_cols
    )


def encode_and_decode(
    docs_df: DataFrame, vocabulary: Vocabulary, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode like ``encode_texts`` and add the ``decoded`` column from ``decode_tokens``.

    Chaining those functions would need two Python workers per task, each with its own codec.
    """
    get_codec = _make_codec_factory(docs_df.sparkSession, vocabulary)

    def round_trip_shard(texts: pa.Array) -> tuple[pa.Array, list[str]]:
        token_ids = get_codec().encode(texts.to_pylist())
        return token_ids, get_codec().decode(token_ids)

    return map_shards(
        docs_df,
        sanitized_text(),
        round_trip_shard,
        "token_ids array<int>, decoded string",
        keep_cols,
    )


def encode_and_verify(
    docs_df: DataFrame, vocabulary: Vocabulary, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode like ``encode_texts`` and add ``round_trips``: whether decoding restores the text."""
    get_codec = _make_codec_factory(docs_df.sparkSession, vocabulary)

    def verify_shard(shard: pa.Array) -> tuple[pa.Array, list[bool]]:
        token_ids = get_codec().encode(texts := shard.to_pylist())
        return token_ids, [
            text == decoded
            for text, decoded in zip(texts, get_codec().decode(token_ids))
        ]

    return map_shards(
        docs_df,
        sanitized_text(),
        verify_shard,
        "token_ids array<int>, round_trips boolean",
        keep_cols,
    )


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``keep_cols`` and the ``decoded`` text.

    Special tokens are included in the output. Null arrays, null ids and unknown ids decode to an
    empty string. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_codec = _make_codec_factory(df.sparkSession, vocabulary)
    token_ids = coalesce(col("token_ids"), array().cast("array<int>"))
    return map_shards(
        df,
        token_ids,
        lambda shard: [get_codec().decode(shard)],
        "decoded string",
        keep_cols,
    )


def _make_codec_factory(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], "Codec"]:
    """Broadcast the vocabulary and return a function that lazily builds one codec per task."""
    broadcast_vocab = spark.sparkContext.broadcast(vars(vocabulary))
    cache = []

    def get_codec() -> Codec:
        if not cache:
            cache.append(Codec(Vocabulary(**broadcast_vocab.value)))
        return cache[0]

    return get_codec


class Codec:
    """Encodes texts as lists of token ids and decodes them back to text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens = vocabulary.tokens
        merges = vocabulary.merges
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        self._token_bytes = pa.array([*tokens, b""])
        self._byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merged = np.array(
            [token_to_id[tokens[a] + tokens[b]] for a, b in merges], np.int32
        )
        self._rank_of = {pair: rank for rank, pair in enumerate(merges)}
        self._pairs = pd.Index([left << 32 | right for left, right in self._rank_of])
        self._pair_ranks = np.array([*self._rank_of.values(), _NO_MERGE_RANK], np.int32)

        self._special = vocabulary.special
        longest_first = sorted(self._special, key=len, reverse=True)
        special_pattern = "|".join(map(regex.escape, longest_first)) or "(?!)"
        self._split_special = regex.compile(f"({special_pattern})").split
        unicode16_classes = {
            category: rf"[\p{{{category}}}--[{_NEWER_UNICODE_RANGES}]]"
            for category in "LN"
        }
        self._any_words = regex.compile(
            _PRETOKENIZER_PATTERN.format(S=r"\s", **unicode16_classes), regex.VERSION1
        ).findall
        # With explicit character ranges, `re` is much faster on Basic Multilingual Plane text.
        bmp_chars = "".join(map(chr, range(0x10000)))
        runs = {
            category: regex.findall(f"(?V1){pattern}+", bmp_chars)
            for category, pattern in unicode16_classes.items()
        }
        runs["S"] = regex.findall(r"\s+", bmp_chars)
        bmp_ranges = {
            category: "".join(f"{run[0]}-{run[-1]}" for run in runs[category])
            for category in runs
        }
        self._basic_words = re.compile(
            _PRETOKENIZER_PATTERN.format(**bmp_ranges)
        ).findall

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        words, text_offsets = [], [0]
        for text in texts:
            pretokenize = (
                self._any_words if _NON_BMP_PATTERN.search(text) else self._basic_words
            )
            for i, segment in enumerate(self._split_special(text)):
                words += [segment] if i % 2 else pretokenize(segment)
            text_offsets.append(len(words))
        dict_encoded = pa.array(words, pa.string()).dictionary_encode()
        ids_by_word = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        unknown_id = len(self._token_bytes) - 1
        ids = id_lists.flatten().fill_null(unknown_id)
        ids = pc.if_else(
            pc.less(ids, 0), unknown_id, pc.min_element_wise(ids, unknown_id)
        )
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._token_bytes.take(ids)), b""
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each word into a shared buffer at its byte offset, then drop the unused slots."""
        lengths = pc.binary_length(words).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        byte_ids = self._byte_ids[
            np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        ]
        output_ids = np.full(len(byte_ids), -1, np.int32)
        is_special = pc.is_in(words, pa.array(list(self._special), pa.string()))
        is_short = (lengths <= SHORT_WORD_BYTES) & ~is_special.to_numpy(
            zero_copy_only=False
        )
        self._merge_by_scanning(
            byte_ids, offsets[:-1][is_short], lengths[is_short], output_ids
        )
        for word_idx in np.flatnonzero(~is_short):
            start, end = offsets[word_idx : word_idx + 2]
            special_id = self._special.get(words[word_idx].as_py())
            ids = (
                self._merge_by_heap(byte_ids[start:end].tolist())
                if special_id is None
                else [special_id]
            )
            output_ids[start : start + len(ids)] = ids
        used_slots = np.flatnonzero(output_ids >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(used_slots, offsets), output_ids[used_slots]
        )

    def _merge_by_scanning(
        self,
        byte_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        output_ids: np.ndarray,
    ) -> None:
        """Apply merges and write each word's token ids to ``output_ids`` at its start offset.

        Words are batched by token count, longest first. Each merge moves a word to the next batch.
        """
        max_width = lengths.max(initial=1)
        active_starts = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            columns = np.arange(width)
            unmerged = byte_ids[new_starts[:, None] + columns]
            active_starts = np.concatenate([active_starts, new_starts])
            tokens = np.vstack([tokens, unmerged])
            ranks = np.vstack([ranks, self._ranks(unmerged[:, :-1], unmerged[:, 1:])])
            if width == 1:
                output_ids[active_starts] = tokens[:, 0]
                return

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks != _NO_MERGE_RANK
            output_ids[active_starts[~can_merge, None] + columns] = tokens[~can_merge]

            keep_mask = can_merge[:, None] & (columns != merge_pos[:, None])
            active_starts = active_starts[can_merge]
            merge_pos = merge_pos[can_merge]
            tokens = tokens[keep_mask].reshape(len(merge_pos), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(merge_pos), width - 2)
            tokens[np.arange(len(merge_pos)), merge_pos] = self._merged[
                min_ranks[can_merge]
            ]
            for pair_pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                left = pair_pos[rows]
                ranks[rows, left] = self._ranks(
                    tokens[rows, left], tokens[rows, left + 1]
                )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        return self._pair_ranks[self._pairs.get_indexer(pair_keys.ravel())].reshape(
            left.shape
        )

    def _merge_by_heap(self, byte_ids: list[int]) -> list[int]:
        """Apply merges in the same order as the scan, using a heap and a doubly linked list.

        The list has a None sentinel at each end.
        """
        tokens = [None, *byte_ids, None]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))

        def get_pair_rank(pos: int) -> int:
            return self._rank_of.get(
                (tokens[pos], tokens[next_pos[pos]]), _NO_MERGE_RANK
            )

        heap = sorted((get_pair_rank(pos), pos) for pos in range(len(byte_ids)))
        while heap[0][0] != _NO_MERGE_RANK:
            min_rank, pos = heapq.heappop(heap)
            if min_rank == get_pair_rank(pos):
                tokens[pos], tokens[next_pos[pos]] = int(self._merged[min_rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for neighbour in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_pair_rank(neighbour), neighbour))
        return [token for token in tokens if token is not None]


def _unicode_to_bytes() -> dict[str, int]:
    """Map visible Latin-1 characters to their own byte, and U+0100 onwards to the other bytes."""
    visible_bytes = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    other_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    remapped = {chr(256 + i): byte for i, byte in enumerate(other_bytes)}
    return {chr(byte): byte for byte in visible_bytes} | remapped


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["normalizer"]
        and not any(map(model.get, model_options))
        and not any(
            any(map(token.get, token_options)) for token in config["added_tokens"]
        )
    )
