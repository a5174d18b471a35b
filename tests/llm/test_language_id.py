"""Tests for compression-based language identification."""

from __future__ import annotations

import re

import pytest
import zstandard

from tests.llm.made_up_texts import EDGE_CASE_TEXTS, SYLLABLES, prose
from wordcast.llm import language_id


def make_examples(seeds: range) -> list[tuple[str, str]]:
    return [
        (prose(seed, 1 + seed % 5, lang), lang) for seed in seeds for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = make_examples(range(40)) + [(None, "aa"), ("12", "dd"), ("words", None)]
    docs = spark.createDataFrame(
        rows + [("copy", "bb")] * 900, "text string, lang string"
    )
    return language_id.train_language_profiles(docs)


def test_identifies_unseen_texts_regardless_of_case_and_punctuation(profiles, table):
    rows = make_examples(range(100, 120)) + [(prose(1, 3000, "bb"), "bb")]
    rows += [(text.upper().replace(" ", "### "), lang) for text, lang in rows[:9]]
    docs = table("text string, lang string", rows)
    predictions = language_id.identify_language(docs, profiles).collect()
    assert [row.language for row in predictions] == [lang for _, lang in rows]
    assert all(
        0.5 < row.language_confidence < 1 and not row.language_rejected
        for row in predictions
    )


def test_texts_without_letters_are_undetermined_and_ties_are_rejected(profiles, table):
    texts = [*EDGE_CASE_TEXTS, "汉字没有学过", prose(7), prose(7)]
    docs = table("text string, language int", [(text, 0) for text in texts])
    predictions = {
        row[0]: row[1:]
        for row in language_id.identify_language(docs, profiles).collect()
    }
    for text in texts:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            predictions[text][0] in SYLLABLES
            if has_letter
            else predictions[text] == ("und", 0, True)
        )
    assert predictions["汉字没有学过"] == ("bb", 0, True)
    identified_rows = language_id.drop_unidentified(docs, profiles).collect()
    assert [tuple(row) for row in identified_rows] == [
        (text, 0) for text in texts if not predictions[text][2]
    ]


def test_rare_labels_do_not_shrink_other_dictionaries(table):
    rows = make_examples(range(40))
    # Synthetic rare labels with one short text each.
    rare_rows = [(f"stray {letter}", f"x{letter}") for letter in "abcdefgh"]
    baseline, with_rare_labels = (
        language_id.train_language_profiles(
            table("text string, lang string", training_rows)
        ).samples
        for training_rows in (rows, rows + rare_rows)
    )
    assert [len(with_rare_labels[lang]) for lang in baseline] == [
        *map(len, baseline.values())
    ]
    assert with_rare_labels == baseline | {
        lang: f" {text} ".encode() for text, lang in rare_rows
    }


def test_hundreds_of_rare_labels_are_ignored_in_training(table):
    rows = make_examples(range(40))
    rare_rows = [(prose(seed), f"x{seed}") for seed in range(1000, 1300)]
    baseline, with_rare_labels = (
        language_id.train_language_profiles(
            table("text string, lang string", training_rows)
        ).samples
        for training_rows in (rows, rows + rare_rows)
    )
    assert with_rare_labels == baseline


def test_learns_hundreds_of_well_represented_languages_within_sample_budget(table):
    letters = [chr(0x4E00 + n) for n in range(300)]
    rows = [(letter * (20 + n), letter) for letter in letters for n in range(14)]
    docs = table("text string, lang string", rows)
    profiles = language_id.train_language_profiles(docs, sample_excerpts=3600)
    assert [len(sample.split()) for sample in profiles.samples.values()] == [12] * 300
    predictions = language_id.identify_language(
        docs.where("length(text) = 25"), profiles
    ).collect()
    assert [row.language for row in predictions] == letters


def test_predictions_match_compressing_each_text_separately(profiles, table):
    params = zstandard.ZstdCompressionParameters(**language_id._COMPRESSION_PARAMS)

    def compressed_size(text: str, sample: bytes) -> int:
        dictionary = zstandard.ZstdCompressionDict(
            sample, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compress = zstandard.ZstdCompressor(3, dictionary, params).compress
        normalized = " ".join(
            ["", *re.findall(r"[a-z\x80-\U0010ffff]+", text.lower()), ""]
        ).encode()
        chunks = [
            normalized[start : start + 2048] + bytes(64)
            for start in range(0, len(normalized), 2048)
        ]
        return sum(
            max(len(compress(chunk)) - len(compress(bytes(64))), 1) for chunk in chunks
        )

    texts = [text for text, _ in make_examples(range(200, 205))] + [
        prose(1, 90, "cc"),
        "x",
        "Kaver 12",
    ]
    texts += [
        f"{prose(seed, 1, 'aa')} {prose(seed, 1, 'bb')}" for seed in range(300, 310)
    ]
    docs = table("text string", [(text,) for text in texts])
    for text, *prediction in language_id.identify_language(docs, profiles).collect():
        sizes = {
            lang: compressed_size(text, sample)
            for lang, sample in profiles.samples.items()
        }
        best, second_best, _ = sorted(sizes, key=sizes.get)
        margin = 1 - sizes[best] / sizes[second_best]
        assert prediction == [
            best,
            pytest.approx(margin / (margin + 0.05)),
            margin <= 0.02,
        ]
