"""Tests for counting and scoring trigrams in compressed blocks. All texts are synthetic."""

from __future__ import annotations

import random

from tests.compare import assert_same_rows, collect_rows
from tests.shuffles import run_with_shuffle_bytes
from wordcast.models.jobs import build_models_by_language
from wordcast.operators import blocks
from wordcast.operators.counts import count_text_trigrams
from wordcast.operators.model import score_trigrams
from wordcast.operators.wordlist import WordList
from wordcast.runtime.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"


def test_packed_model_matches_unpacked_and_splits_hot_keys_across_buckets(
    table, monkeypatch
):
    rng = random.Random(1)
    texts = [
        (f"a{i} hot pair ב{i} hot c{rng.randrange(9)} x x x x", None)
        for i in range(3000)
    ]
    texts += [
        ("hot pair x stop x x y", ""),
        ("hot pair x", "en"),
        (None, "en"),
        ("a b", "fr"),
    ]
    documents_df = table(DOCUMENTS_SCHEMA, [(i, *text) for i, text in enumerate(texts)])
    stop_words = WordList(table("word string", [("stop",)]))
    unpacked_df, packed_df = (
        materialize(
            count_text_trigrams(documents_df, "text", stop_words, ["lang"], packed)
        )
        for packed in (False, True)
    )
    original_per_bucket = blocks.per_bucket

    def per_bucket_with_size_check(df, key, n_rows, func):
        def check_size_and_apply(bucket):
            if len(bucket) >= 3000:
                raise AssertionError("one bucket holds all rows of a hot key")
            return func(bucket)

        return original_per_bucket(df, key, n_rows, check_size_and_apply)

    monkeypatch.setattr(blocks, "ROWS_PER_BUCKET", 1000)
    monkeypatch.setattr(blocks, "per_bucket", per_bucket_with_size_check)
    model_df = score_trigrams(packed_df, ["lang"], packed=True)
    assert_same_rows(
        collect_rows(model_df), collect_rows(score_trigrams(unpacked_df, ["lang"]))
    )


def test_models_by_language_limit_shuffle_bytes_per_trigram(
    spark, table, tmp_path, as_on_a_cluster
):
    rng = random.Random(2)
    words = [f"{rng.getrandbits(24):x}" for _ in range(20_000)]
    texts = [(i, " ".join(rng.choices(words, k=502)), "en") for i in range(300)]
    table(DOCUMENTS_SCHEMA, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows, shuffle_bytes = run_with_shuffle_bytes(
        spark, lambda: build_models_by_language(spark, str(tmp_path))
    )
    assert sum(row[4] for row in rows) == 300 * 500
    assert shuffle_bytes < 120 * len(rows)
