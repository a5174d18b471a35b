"""Tests for MinHash near-duplicate detection."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, replace_random_words, words
from wordcast.llm import family_tiles
from wordcast.llm.lsh_forest import LSHForest
from wordcast.llm.minhash_dedup import drop_near_duplicates, find_near_duplicate_groups
from wordcast.llm.prefix_filter import (
    count_candidate_pairs,
    find_cross_group_pairs,
    build_prefix_index,
)


def test_root_collision_rate_at_threshold_matches_theory():
    shingles = np.random.default_rng(0).integers(-(2**63), 2**63, (3000, 50))
    offsets = np.arange(3001) * 45
    forest = LSHForest()
    left, right = (
        forest.sign(subset.ravel(), offsets)[0].flatten().to_numpy().reshape(3000, -1)
        for subset in (shingles[:, :45], shingles[:, 5:])
    )
    assert abs((left == right).mean() - 0.8**4) < 0.01
    assert (left == right).any(axis=1).all()


def test_only_oversized_regions_are_split_deeper():
    common_prefix_lengths = np.array([-1, 0, -1, 3, 1, 8, 8, 0])
    assert LSHForest(region_size=2).region_depths(common_prefix_lengths).tolist() == [
        0,
        0,
        2,
        2,
        8,
        8,
        8,
        1,
    ]


def test_duplicate_groups_match_brute_force(table, configure, as_on_a_cluster):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    chain_words = words(1, 600)
    unique_words = [f"w{n}" for n in range(101)]
    texts = [
        replace_random_words(words(2, 120), seed, 3 + seed % 7) for seed in range(200)
    ]
    texts += [
        replace_random_words(words(seed // 3, 60), seed, seed % 5)
        for seed in range(300, 420)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 9)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:81]),
        " ".join(unique_words[21:]),
    ]
    texts += ["One", "one\n", "one one"]
    docs = list(enumerate(texts + ["the same text"] * 150 + EDGE_CASE_TEXTS * 2))[::-1]
    groups_df = find_near_duplicate_groups(
        table("doc_id bigint, text string", docs), shingle_words=2, tile_shingles=20_000
    )
    assert_same_rows(
        collect_rows(groups_df.drop("row_key")),
        brute_force.text_duplicate_groups(docs, 2),
    )


def test_finds_pair_at_threshold_among_many_documents_with_shared_passage(table):
    def make_text(doc_id: int, n_unique_words: int) -> str:
        return " ".join(
            [f"p{n}" for n in range(81)]
            + [f"d{doc_id}w{n}" for n in range(n_unique_words)]
        )

    # The pair shares 80 of 100 shingles, but other documents separate it in every shared root bucket.
    docs = [(n, make_text(n, 80)) for n in range(2000)] + [
        (n, make_text(n, 10)) for n in (2239, 2278)
    ]
    groups_df = find_near_duplicate_groups(
        table("doc_id bigint, text string", docs), shingle_words=2
    )
    assert collect_rows(
        groups_df.where("NOT kept").select("doc_id", "component_id")
    ) == [(2278, 2239)]


def test_small_root_bucket_split_across_tasks_is_flagged_as_crowded(
    table, as_on_a_cluster
):
    schema = (
        "node bigint, roots array<bigint>, paths array<bigint>, sketch array<bigint>"
    )
    sketches = np.random.default_rng(0).integers(-(2**63), 2**63, (30, 5)).tolist()
    nodes = table(schema, [(n, [7], [n], sketch) for n, sketch in enumerate(sketches)])
    crowded_df = LSHForest().neighbours(nodes, 0.8).where("crowded")
    assert {row.node for row in crowded_df.collect()} == set(range(30))


def test_prefix_filter_finds_all_similar_cross_group_pairs(table, as_on_a_cluster):
    rng = Random(0)
    shingles = [rng.getrandbits(64) - 2**63 for _ in range(14)]
    sets = [set(rng.sample(shingles, rng.randint(1, 14))) for _ in range(300)]
    sets = [
        shingle_set | {n} if n % 2 else shingle_set
        for n, shingle_set in enumerate(sets)
    ]
    rows = [
        (n, max(n, 100) // 3, len(shingle_set), sorted(shingle_set))
        for n, shingle_set in enumerate(sets)
    ]
    expected = {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if rows[a][1] != rows[b][1]
        and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    sets_df = table(
        "node bigint, group bigint, size bigint, shingles array<bigint>", rows
    )
    index_df = build_prefix_index(sets_df, Fraction(4, 5)).join(
        sets_df.select("node", "group"), "node"
    )
    pairs = set(
        collect_rows(
            find_cross_group_pairs(index_df, sets_df, Fraction(4, 5), sets_per_salt=10)
        )
    )
    assert expected <= pairs and len(pairs) < 2 * len(expected)
    assert all(rows[a][1] != rows[b][1] for a, b in pairs)


def test_templated_pages_just_below_threshold_yield_no_candidate_pairs(table):
    rows = [
        (n, 100, [*range(85), *range(100 * n, 100 * n + 15)]) for n in range(1, 3000)
    ]
    sets_df = table("node bigint, size bigint, shingles array<bigint>", rows)
    index_df = build_prefix_index(sets_df, Fraction(4, 5)).selectExpr(
        "*", "0 AS family", "node AS group"
    )
    assert count_candidate_pairs(index_df, "family").isEmpty()


def test_large_template_family_matches_brute_force_without_tiling(table, monkeypatch):
    def make_page(n: int, n_unique_words: int) -> str:
        return " ".join(
            [f"t{i}" for i in range(170)] + [f"d{n}w{i}" for i in range(n_unique_words)]
        )

    monkeypatch.setattr(
        family_tiles, "links_across_tiles", lambda *_: pytest.fail("tiled")
    )
    texts = [make_page(n, 10 + n % 30) for n in range(400)] + [
        make_page(n, 36) for n in range(29, 400, 60)
    ]
    docs = list(enumerate(texts))
    groups_df = find_near_duplicate_groups(
        table("doc_id bigint, text string", docs), tile_shingles=20_000
    )
    expected = brute_force.text_duplicate_groups(docs, 5)
    assert 50 < sum(row[-1] for row in expected) < 200
    assert_same_rows(collect_rows(groups_df.drop("row_key")), expected)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(table):
    base_words = words(1, 200)
    other_text = " ".join(words(2, 50))
    retained_rows = [
        (3, replace_random_words(base_words, 1, 1)),
        (5, other_text),
        (5, "a different text"),
        (None, "alone"),
    ]
    retained_rows += [(8, None), (9, None), (10, "")]
    dropped_rows = [
        (4, replace_random_words(base_words, 2, 1)),
        (None, replace_random_words(base_words, 3, 1)),
        (5, other_text),
        (6, other_text.upper()),
    ]
    docs = table(
        "doc_id bigint, text string, kept int",
        [(*row, 0) for row in dropped_rows + retained_rows],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(collect_rows(deduped_df), [(*row, 0) for row in retained_rows])
