"""Tests for line labelling and document quality scoring, using synthetic low-quality text."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up_texts import EDGE_CASE_TEXTS, prose
from wordcast.llm.crf import ChainCrf
from wordcast.llm.line_features import LineFeatures, get_sequence_positions
from wordcast.llm.quality import drop_low_quality, score_quality, train_quality_model


def junk(seed: int, n_lines: int = 4) -> str:
    text = prose(seed, n_lines)
    repeated = "\n".join(f"{line.split()[1]} " * 30 for line in text.splitlines())
    return [text.upper().replace(" ", "!! "), text.replace(" ", " | "), repeated][
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, (prose if n % 4 else junk)(n, 1 + n % 7), int(n % 4 > 0))
        for n in range(300)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return train_quality_model(docs.drop("quality"), docs)


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 7, 2, 4])
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(14, 3))
    expected = []
    log_partition = 0.0
    for emissions in np.split(features @ crf.weights, np.cumsum(lengths)[:-1]):
        labels = np.array(list(product([0, 1], repeat=len(emissions))))
        transitions = crf.transitions[labels[:, :-1], labels[:, 1:]]
        weights = np.exp(labels @ emissions + transitions.sum(axis=1))
        expected.extend(weights @ labels / weights.sum())
        log_partition += np.log(weights.sum())
    assert crf.marginals(features, get_sequence_positions(lengths)) == pytest.approx(
        expected
    )
    assert crf.forward_backward(features, get_sequence_positions(lengths))[
        1
    ] == pytest.approx(log_partition)


def test_drops_unseen_junk_and_keeps_prose(model, table):
    rows = [
        (make_text(seed), int(make_text is prose))
        for seed in range(500, 530)
        for make_text in (prose, junk)
    ]
    filtered_df = drop_low_quality(table("text string, quality int", rows), model)
    assert [tuple(row) for row in filtered_df.collect()] == [
        row for row in rows if row[1]
    ]


def test_mixed_document_score_is_fraction_of_good_text(model, table):
    good_text, bad_text = prose(600, 8), junk(600, 5)
    row = score_quality(
        table("text string", [(f"{good_text}\n\n{bad_text}",)]), model
    ).first()
    assert [round(p) for p in row.line_quality] == [1] * 8 + [0] * 5
    assert row.quality == pytest.approx(
        len(good_text) / len(good_text + bad_text), abs=0.02
    )


def test_edge_case_texts_get_valid_scores_and_blank_texts_score_zero(model, table):
    docs = table(
        "text string, quality string", [(text, "clash") for text in EDGE_CASE_TEXTS * 2]
    )
    scores = [row.quality for row in score_quality(docs, model).collect()]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :]
    )


def test_score_matches_brute_force_expected_fraction_of_good_bytes(model, table):
    texts = [
        "\n".join([prose(n, 1), "Ka ru", junk(n, 2), "mi | é"][n % 3 :])
        for n in range(6)
    ]
    scored_rows = score_quality(
        table("text string", [(text,) for text in texts]), model
    ).collect()
    for text, row in zip(texts, scored_rows, strict=True):
        scaled = (
            LineFeatures.of(pa.array([text])).features - model.centre
        ) / model.spread
        windows = zip(
            scaled, [scaled[0], *scaled[:-1]], [*scaled[1:], scaled[-1]], strict=True
        )
        emissions = [
            model.field.weights @ [1, *line, *before, *after]
            for line, before, after in windows
        ]
        labels = np.array(list(product([0, 1], repeat=len(emissions))))
        transitions = model.field.transitions[labels[:, :-1], labels[:, 1:]].sum(axis=1)
        sizes = [len(line.strip().encode()) for line in text.split("\n")]
        expected = np.average(
            labels @ sizes / sum(sizes),
            weights=np.exp(labels @ emissions + transitions),
        )
        assert row.quality == pytest.approx(expected)


@pytest.mark.parametrize(("sample_lines", "n_taken"), [(1 << 17, 20), (1000, 14)])
def test_sampling_does_not_truncate_long_examples(table, sample_lines, n_taken):
    rows = [(n, (prose if n % 2 else junk)(n, 70), n % 2) for n in range(20)]
    docs = table("doc_id bigint, text string, quality int", rows)
    n_bad, n_good = train_quality_model(docs, docs, sample_lines=sample_lines).n_lines
    assert (n_bad + n_good, n_bad % 70) == (70 * n_taken, 0)
