"""Tests for deobfuscation and toxicity scoring, using synthetic insults and obfuscations."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.made_up_texts import EDGE_CASE_TEXTS, prose
from wordcast.llm.character_model import (
    to_code_points,
    encode_symbols,
    train_character_model,
)
from wordcast.llm.deobfuscation import decode_best_paths, lattice, deobfuscate
from wordcast.llm.noisy_or import is_candidate_feature, select_features
from wordcast.llm.toxicity import PREFIX_LENGTHS, score_toxicity, train_toxicity_model
from wordcast.llm.words import TokenizedTexts, mix64

INSULTS = ["idiot", "worthless", "loser", "stupid"]


@pytest.fixture(scope="module")
def model(spark):
    def make_text(n: int) -> str:
        insult = INSULTS[n // 4 % 4] if n % 20 else f"grob{'abcdefg'[n % 7]}n"
        return f"{prose(n)} A hello to a {insult if n % 4 == 0 else 'friend'}."

    rows = [(n, make_text(n), int(n % 4 == 0)) for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return train_toxicity_model(docs.drop("toxic"), docs)


@pytest.mark.parametrize(
    ("written", "plain"),
    [
        ("1D10T!", "idiot!"),
        ("l0$3r, 5tup!d.", "loser, stupid."),
        ("w0rthle$$", "worthless"),
        ("hello i d i o t friend", "hello idiot friend"),
        ("to a l o s e r.", "to a loser."),
        ("s.t.u.p.i.d l-0-s-3-r", "stupid loser"),
        ("stuuuuupiiid helllllo", "stupid hello"),
        ("iidiott", "idiot"),
        ("st*pid id​iot", "stupid idiot"),
        ("1 d 1 0 t", "idiot"),
        ("Hello,  friend!! 1337 $5 friend$$$", "hello, friend!! 1337 $5 friend$$$"),
    ],
)
def test_deobfuscate_restores_obfuscated_words_and_preserves_plain_words(
    model, written, plain
):
    assert deobfuscate(pa.array([written, ""]), model.characters).to_pylist() == [
        plain,
        "",
    ]


@pytest.mark.parametrize("written", ["1o0s.3r", "k4 r u11", "d!!*0t"])
def test_viterbi_finds_minimum_cost_path(model, written):
    candidates, costs = lattice(to_code_points(pa.array([written])))

    def path_cost(path) -> float:
        context, total = np.zeros(1, np.int64), 0.0
        for position, candidate in enumerate(path):
            total += costs[position][candidates[position] == candidate].min()
            if candidate >= 0:
                symbol = encode_symbols(np.array([candidate]))
                context, surprisal = model.characters.advance(context, symbol)
                total += surprisal[0]
        return total

    options = (
        row[np.isfinite(row_costs)]
        for row, row_costs in zip(candidates, costs, strict=True)
    )
    min_cost = min(map(path_cost, product(*options)))
    assert path_cost(
        decode_best_paths(candidates, costs, model.characters)
    ) == pytest.approx(min_cost)


def test_long_segment_decoding_matches_single_pass_viterbi(model):
    rng = np.random.default_rng(0)
    fragments = ["stuuuup1d", "karumi", "1", "o o", "l0$3r", "-", "h3ll0", "t*", "4444"]
    texts = [
        "".join(rng.choice(fragments, 90)),
        "1d" * 150 + "0t",
        "s" + "t" * 300 + "up1d",
    ]
    candidates, costs = lattice(to_code_points(pa.array(texts)))

    def min_path_cost(costs: np.ndarray) -> float:
        states = {0: 0.0}
        for options, option_costs in zip(candidates, costs.astype(float), strict=True):
            prev_states, states = states, {}
            for (context, total), n in product(
                prev_states.items(), np.flatnonzero(option_costs < np.inf)
            ):
                if options[n] >= 0:
                    step = np.array([context]), encode_symbols(options[n : n + 1])
                    (context,), (surprisal,) = model.characters.advance(*step)
                    total += surprisal
                states[context] = min(
                    states.get(context, np.inf), total + option_costs[n]
                )
        return min(states.values())

    on_path = (
        candidates == decode_best_paths(candidates, costs, model.characters)[:, None]
    )
    assert min_path_cost(np.where(on_path, costs, np.inf)) == pytest.approx(
        min_path_cost(costs)
    )
    padded = pa.array(["karu" * 22 + "#" * n + "stuuuup1d" for n in range(1, 9)])
    assert all(
        text.endswith("#stupid")
        for text in deobfuscate(padded, model.characters).to_pylist()
    )


def test_character_model_counts_all_ngrams_in_fixed_memory(table):
    letters = np.random.default_rng(0).permuted(
        np.tile(np.arange(97, 123), (60_000, 1)), axis=1
    )
    texts = [bytes(row).decode() for row in letters.tolist()]
    for corpus, min_exact_fraction in ((texts[:3000], 0.99), (texts, 0.5)):
        char_model = train_character_model(
            table("text string", [(text,) for text in corpus])
        )
        ngrams = Counter(
            f"    {text} "[start : start + 5] for text in corpus for start in range(27)
        )
        symbols = encode_symbols(to_code_points(pa.array([*ngrams]))).reshape(-1, 6)[
            :, :5
        ]
        estimates = char_model.counts(symbols @ 4096 ** np.arange(4, -1, -1))[0][-1]
        overcounts = estimates - [*ngrams.values()]
        assert overcounts.min() == 0 and (overcounts == 0).mean() > min_exact_fraction
        assert char_model.table.sum(dtype=float) == 20 * ngrams.total()
        assert char_model.table.nbytes == 16 << 20
    assert len(ngrams) > 1 << 20


def test_gain_bound_never_prunes_a_selectable_feature(table):
    rng = np.random.default_rng(0)
    feature_lists = [(rng.zipf(1.3, 30) % 500).tolist() for _ in range(100)]
    negative_counts = rng.integers(0, 60, 500)
    rows = []
    for feature in {feature for features in feature_lists for feature in features}:
        occurrences = [
            features.count(feature) for features in feature_lists if feature in features
        ]
        rows.append(
            (feature, len(occurrences), sum(occurrences), int(negative_counts[feature]))
        )
    counts_df = table("cue int, n int, listed int, negatives int", rows)
    is_candidate = is_candidate_feature(col("n"), col("listed"), col("negatives"), 0.1)
    candidates = {row.cue for row in counts_df.where(is_candidate).collect()}
    assert 0 < len(candidates) < len(rows) / 2
    for feature, _, n_occurrences, _ in rows:
        single_feature = pa.array(
            [[0] * features.count(feature) for features in feature_lists]
        )
        selected = select_features(
            single_feature,
            np.arange(n_occurrences),
            negative_counts[feature : feature + 1],
            0.1,
        )
        assert feature in candidates or len(selected) == 0


def test_score_is_calibrated_noisy_or_over_deobfuscated_words(model, table):
    strengths = dict(
        zip(model.cues.view(np.uint64), model.classifier.strengths, strict=True)
    )

    def expected_score(restored_text: str) -> float:
        p_no_activation = 1.0
        for word in set(re.findall(r"[a-z0-9\x80-\U0010ffff]+", restored_text)):
            token, sizes = TokenizedTexts.of(pa.array([word])), range(
                len(word.encode()) + 1
            )
            prefix_sizes = np.array(
                [size for size in PREFIX_LENGTHS if size in sizes], int
            )
            for feature in [
                *mix64(token.hashes),
                *token.hash_spans(token.starts.repeat(len(prefix_sizes)), prefix_sizes),
            ]:
                p_no_activation *= 1 - strengths.get(feature, 0)
        p_non_toxic = 0.98 * p_no_activation
        log_size = math.log((len(restored_text.encode()) + 100) / 1000)
        inputs = [
            1,
            math.log(1 / p_non_toxic - 1),
            p_no_activation < 1,
            (p_no_activation < 1) * log_size,
        ]
        return 1 / (1 + math.exp(-model.classifier.calibration @ inputs))

    texts = [
        f"{prose(n, n + 1)} {' '.join(INSULTS[:n])} gr0bzn" * (n % 3) for n in range(6)
    ]
    docs = table(
        "text string", [(text,) for text in [*texts, prose(9), *EDGE_CASE_TEXTS[:8]]]
    )
    for row in score_toxicity(docs, model).collect():
        assert row.toxicity == pytest.approx(expected_score(row.restored_text))


def test_unseen_texts_are_scored_on_deobfuscated_words(model, table):
    toxic = [
        f"{prose(900)} {word} {prose(901)}" for word in ("1d10t", "l o s e r", "grobzn")
    ]
    clean = [prose(seed, 30) for seed in range(1000, 1020)] + EDGE_CASE_TEXTS
    rows = [(None, text, "clash") for text in toxic * 2 + clean]
    scored_df = score_toxicity(
        table("doc_id bigint, text string, toxicity string", rows), model
    )
    scores = [row.toxicity for row in scored_df.collect()]
    assert [score >= 0.7 for score in scores] == [True] * 6 + [False] * len(clean)
    assert all(0 <= score <= 1 for score in scores)
