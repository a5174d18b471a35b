"""Tests for byte-pair encoding, using the `tokenizers` library as the reference."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up_texts import EDGE_CASE_TEXTS
from wordcast.llm import bpe
from wordcast.llm.bpe_vocabulary import BpeVocabulary
from wordcast.llm.tables import TOKENIZER_NAME, get_default_tokenizer_path

TEXT_FRAGMENTS = [
    "'s",
    "'LL",
    "'",
    "a",
    "ha",
    "!",
    ".",
    " ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "Σ",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def assert_like_the_library(definition):
    vocabulary = BpeVocabulary(definition)
    reference = Tokenizer.from_str(definition)

    def check(texts: list[str]) -> None:
        encoded = bpe.encode_texts(pa.array(texts), vocabulary)
        decoded = bpe.decode_ids(encoded, vocabulary).to_pylist()
        for text, ids, decoded_text in zip(
            texts, encoded.to_pylist(), decoded, strict=True
        ):
            expected = reference.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == expected, ascii(text)
            assert decoded_text == reference.decode(expected, skip_special_tokens=False)

    return check


@settings(derandomize=True, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_arbitrary_text_matches_reference(assert_like_the_library, texts):
    assert_like_the_library(texts)


def test_low_code_points_and_token_prefixes_match_reference(
    assert_like_the_library, definition
):
    assert_like_the_library(
        [f"{c} a{c}b 1{c}{c}! {c}́" for c in map(chr, range(0x2100))]
    )
    tokens = [
        token.removesuffix("</w>") for token in json.loads(definition)["model"]["vocab"]
    ]
    assert_like_the_library(
        [f"{token} {token}s {token}{token}" for token in tokens[::5]]
    )


def test_shared_prefix_is_encoded_once(definition):
    vocabulary = BpeVocabulary(definition)
    prefix = "antidisestablishmentarian" * 4

    def count_lookups(words: list[str]) -> int:
        vocabulary._can_follow.cache_clear()
        assert len([*vocabulary.encode_words(words)]) == len(words)
        return sum(vocabulary._can_follow.cache_info()[:2])

    assert count_lookups(
        [prefix + letter for letter in "abcdefghij"]
    ) < 1.5 * count_lookups([prefix + "a"])


def test_rejects_unsupported_tokenizer(definition):
    with pytest.raises(ValueError, match="word-end suffix"):
        BpeVocabulary(json.dumps(json.loads(definition) | {"normalizer": None}))


def test_encodes_and_decodes_columns_without_truncation(table, definition):
    reference = Tokenizer.from_str(definition)
    docs = table(
        "text string, n_tokens string",
        [(text, "clash") for text in EDGE_CASE_TEXTS * 2],
    )
    rows = bpe.decode(
        bpe.encode(docs, get_default_tokenizer_path()), get_default_tokenizer_path()
    ).collect()
    assert [row.text for row in rows] == EDGE_CASE_TEXTS * 2
    for row in rows:
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.token_ids) == (
            len(ids),
            np.array(ids, "<u4").tobytes(),
        )
        assert row.decoded_text == reference.decode(ids, skip_special_tokens=False)
    invalid_ids_df = table(
        "token_ids binary", [(None,), (np.array([0, 2**31, 1], "<u4").tobytes(),)]
    )
    assert [
        row[1]
        for row in bpe.decode(invalid_ids_df, get_default_tokenizer_path()).collect()
    ] == ["", '! "']
