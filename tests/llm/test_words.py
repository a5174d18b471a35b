"""Tests for the helpers shared by all operators."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from tests.compare import collect_rows
from tests.llm import brute_force
from wordcast.llm.batches import iter_text_slices
from wordcast.llm.components import connected_components
from wordcast.llm.examples import sample_labelled_examples
from wordcast.llm.key_filter import broadcast_bloom_filter
from wordcast.llm.words import TokenizedTexts

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B", "É", "\x00", " ", "\n", " ", "abcdefg", "z" * 47]
)


@settings(derandomize=True, deadline=None)
@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join)))
def test_tokens_and_hashes_match_regex_tokenizer(texts):
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()))
    expected = [brute_force.split_words(text) for text in texts]
    tokens = tokenized.strings().to_pylist()
    assert tokens == sum(expected, []) and tokenized.counts.tolist() == [
        *map(len, expected)
    ]
    pairs = set(zip(tokens, tokenized.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(tokens)) == len(set(tokenized.hashes.tolist()))


def test_slices_preserve_text_boundaries_and_order():
    slices = [
        batch.to_pylist()
        for batch in iter_text_slices(pa.array(["ab", None, "c" * 50, "d"]), 10)
    ]
    assert slices == [["ab", "", "c" * 50], ["d"]]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(22_000).select("id", xxhash64("id").alias("key"))
    keys = hashes_df.toArrow()["key"].to_numpy()
    matches = broadcast_bloom_filter(
        hashes_df.where("id < 2000"), "key"
    ).value.may_hold(keys)
    assert matches[:2000].all() and matches[2000:].mean() < 0.002


@pytest.mark.parametrize("links_per_task", [150, 100_000])
def test_connected_components_on_chain_star_and_small_clusters(
    table, as_on_a_cluster, links_per_task
):
    rng = Random(1)
    ids = rng.sample(range(-(2**60), 2**60), 700)
    edges = [(n, n + 1) for n in range(200)] + [(300, n) for n in range(301, 550)]
    edges += [tuple(rng.sample(range(550, 700), 2)) for _ in range(70)]
    rng.shuffle(edges)
    edges_df = table("a bigint, b bigint", [(ids[a], ids[b]) for a, b in edges])
    component_ids = brute_force.min_component_ids(ids, edges)
    expected = sorted((ids[n], component_ids[n]) for n in np.unique(edges))
    assert (
        sorted(collect_rows(connected_components(edges_df, links_per_task))) == expected
    )


def test_sample_is_bounded_and_deduplicated_by_id(table):
    texts = [(1, "a"), (1, "b"), (2, None), (None, "c"), (3, "d")]
    docs = table("doc_id bigint, text string", texts)
    labels = table(
        "doc_id bigint, y int", [(1, 0), (1, 1), (2, 1), (None, 1), (3, None), (3, 0)]
    )
    assert sorted(collect_rows(sample_labelled_examples(docs, labels, "y", 9))) == [
        ("b", True),
        ("d", False),
    ]
    assert sample_labelled_examples(docs, labels, "y", 1).count() <= 1
