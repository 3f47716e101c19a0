"""Test BPE encoding and decoding against the tokenizers library."""

import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallywatch.llm.bpe import (
    Codec,
    decode_tokens,
    encode_and_decode,
    encode_texts,
    load_vocabulary,
)
from tallywatch.llm.queries import TOKENIZER_FILE, load_default_vocabulary
from tests.llm.corpus import make_documents_df, make_edge_case_documents, make_text
from tests.support import make_dataframe, values


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_default_vocabulary(spark)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def encode_with_library(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_edge_cases_match_library_and_round_trip(spark, vocabulary, library):
    rows = make_edge_case_documents() + [
        (20, "it's <|endoftext|> <|endoftext  \n\n 12", None)
    ]
    rows.append((21, "".join(make_text(21, 3_000).split()), None))
    encoded_df = encode_texts(
        make_documents_df(spark, rows), vocabulary, ["doc_id", "token_ids", "odd.name"]
    )
    decoded_df = decode_tokens(encoded_df, vocabulary, encoded_df.columns)
    assert decoded_df.columns == ["doc_id", "odd.name", "token_ids", "decoded"]
    actual = Counter(
        (row.doc_id, tuple(row.token_ids), row.decoded) for row in decoded_df.collect()
    )
    assert actual == Counter(
        (doc_id, tuple(encode_with_library(library, text)), text or "")
        for doc_id, text, _ in rows
    )
    single_pass_rows = encode_and_decode(
        make_documents_df(spark, rows), vocabulary
    ).collect()
    assert (
        Counter(
            (row.doc_id, tuple(row.token_ids), row.decoded) for row in single_pass_rows
        )
        == actual
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    text=st.text() | st.text("ab 'st\n\t\x1c\x85\u00a0\u20281é!"),
    repeats=st.sampled_from([1, 90]),
)
def test_arbitrary_text_encoding_matches_library(codec, library, text, repeats):
    assert codec.encode([text * repeats]).to_pylist() == [
        encode_with_library(library, text * repeats)
    ]


def test_unicode_letter_and_number_classes_match_library(codec, library):
    bmp_code_points = [*range(0xD800), *range(0xE000, 0x10000)]
    mixed_code_points = [*range(0x3400), *range(0x10000, 0x34000, 7)]
    texts = [
        "".join(f"{chr(cp)}'s 1{chr(cp)}" for cp in code_points)
        for code_points in (bmp_code_points, mixed_code_points)
    ]
    assert codec.encode(texts).to_pylist() == [
        encode_with_library(library, text) for text in texts
    ]


def test_decoding_invalid_token_ids_matches_library(spark, vocabulary, library):
    rows = [(1, None), (2, [None, 64, -5, 99_999]), (3, [8582, 64])]
    decoded_df = decode_tokens(
        make_dataframe(spark, "doc_id long, token_ids array<int>", rows), vocabulary
    )
    assert values(decoded_df) == [(1, ""), (2, "a"), (3, library.decode([8582, 64]))]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_empty_input(spark, vocabulary):
    assert (
        decode_tokens(
            encode_texts(make_documents_df(spark, []), vocabulary), vocabulary
        ).count()
        == 0
    )
