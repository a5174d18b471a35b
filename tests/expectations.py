"""Checks for jobs with no SQL equivalent: reference implementations, error bounds and quality.

Each check is named after its job. It takes the job's output rows and `run_query`, which runs a
DuckDB query over the shared relations of the same data directory.
"""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import cache
from itertools import groupby

import numpy as np
from pytest import approx

from tests.compare import assert_same_rows

Rows = list[tuple]
QueryFn = Callable[[str], Rows]


def reference_model(trigram_counts: dict[tuple, int]) -> dict[tuple, float | None]:
    """Compute interpolated trigram probabilities from counts in pure Python."""
    ngram_counts: Counter = Counter()
    for (a, b, c), n in trigram_counts.items():
        for key in (a, b, c, (a, b), (b, c)):
            ngram_counts[key] += n
    c0 = 3 * sum(trigram_counts.values())

    def probability(a: str, b: str, c: str) -> float | None:
        n3 = trigram_counts[a, b, c]
        n2 = ngram_counts[b, c]
        if min(n2, n3) < 0 or 0 in (ngram_counts[a, b], ngram_counts[b], c0):
            return None
        k2, k3 = (1 - 1 / (math.log(n + 1) + 2) for n in (n2, n3))
        lower_order_prob = k2 * n2 / ngram_counts[b] + (1 - k2) * ngram_counts[c] / c0
        return k3 * n3 / ngram_counts[a, b] + (1 - k3) * lower_order_prob

    return {trigram: probability(*trigram) for trigram in trigram_counts}


def _load_next_word_probs(run_query: QueryFn) -> dict[tuple, dict[str, float]]:
    """Return each context's candidate next words and their probabilities, in rank order."""
    probs_by_context = defaultdict(dict)
    for w1, w2, w3, p in run_query(
        "SELECT w1, w2, w3, probability FROM ranked ORDER BY rank_no"
    ):
        probs_by_context[w1, w2][w3] = p
    return dict(probs_by_context)


def _score_phrase(model: dict, context: tuple, phrase: str) -> tuple[float, tuple]:
    """Return the probability of a phrase and its final context."""
    probability = 1.0
    for word in phrase.split(" "):
        probability *= model[context][word]
        context = (context[1], word)
    return probability, context


def normalized_spelling_model(rows: Rows, run_query: QueryFn) -> None:
    def normalize_word(word: str) -> str:
        chars = unicodedata.normalize("NFD", word)
        chars = [c for c in chars if unicodedata.category(c) not in {"Mn", "Cf"}]
        return "".join(c.lower() if c.isascii() else c for c in chars)

    stop_words = {
        "",
        *(normalize_word(word) for (word,) in run_query("FROM stop_words")),
    }
    counts, spellings = Counter(), defaultdict(set)
    for *raw_words, n in run_query("SELECT w1, w2, w3, match_count FROM grams"):
        key = tuple(map(normalize_word, raw_words))
        if stop_words.isdisjoint(key):
            counts[key] += n
            spellings[key].add(tuple(raw_words))
    model = reference_model(counts)
    assert_same_rows(
        rows, [(*key, counts[key], len(spellings[key]), model[key]) for key in counts]
    )


def quantize_model(rows: Rows, run_query: QueryFn) -> None:
    assert_same_rows(
        [row[:4] for row in rows],
        run_query("SELECT w1, w2, w3, probability FROM ranked"),
    )
    quantized = sorted({row[3:] for row in rows})
    assert len(quantized) == len({p for p, _, _ in quantized})
    assert len({row[1:] for row in quantized}) == len(
        {code for _, code, _ in quantized}
    )
    for col_idx in (1, 2):
        assert [row[col_idx] for row in quantized] == sorted(
            row[col_idx] for row in quantized
        )
    for p, code, decoded in quantized:
        assert 0 <= code <= 255
        assert (
            abs(math.log(decoded / p))
            <= math.log(quantized[-1][0] / quantized[0][0]) / 510 + 1e-12
        )


def generate_beam(rows: Rows, run_query: QueryFn) -> None:
    model = _load_next_word_probs(run_query)
    expected = []
    for prompt in run_query(
        "SELECT DISTINCT w1, w2 FROM requests WHERE w1 IS NOT NULL"
    ):
        beam = [(1.0, prompt)]
        for _ in range(4):
            candidates = [
                (p * word_prob, (*words, word))
                for p, words in beam
                for word, word_prob in model.get(words[-2:], {}).items()
            ]
            beam = sorted(
                candidates, key=lambda phrase: (-phrase[0], " ".join(phrase[1]))
            )[:3]
        expected += [
            (*prompt, i + 1, " ".join(words[2:]), p)
            for i, (p, words) in enumerate(beam)
        ]
    assert_same_rows(rows, expected)


def generate_sampled(rows: Rows, run_query: QueryFn) -> None:
    model = _load_next_word_probs(run_query)
    requests = run_query(
        "SELECT request_id, w1, w2 FROM requests SEMI JOIN best USING (w1, w2)"
    )
    prompts = {request_id: (w1, w2) for request_id, w1, w2 in requests}
    assert sorted(row[0] for row in rows) == sorted(prompts)
    n_top1, top1_probs = 0, []
    for request_id, phrase, n_words, probability in rows:
        expected_prob, final_context = _score_phrase(model, prompts[request_id], phrase)
        assert probability == approx(expected_prob, rel=1e-9, abs=0)
        assert n_words == len(phrase.split(" ")) <= 10
        assert n_words == 10 or final_context not in model
        candidates = model[prompts[request_id]]
        n_top1 += phrase.split(" ")[0] == next(iter(candidates))
        top1_probs.append(max(candidates.values()) / sum(candidates.values()))
    assert abs(n_top1 - sum(top1_probs)) <= 1 + 5 * math.sqrt(
        sum(p * (1 - p) for p in top1_probs)
    )


def best_phrase_per_context(rows: Rows, run_query: QueryFn) -> None:
    model = _load_next_word_probs(run_query)

    @cache
    def max_phrase_prob(context: tuple, length: int) -> float:
        if length == 0:
            return 1.0
        candidates = model.get(context, {}).items()
        return max(
            (p * max_phrase_prob((context[1], w), length - 1) for w, p in candidates),
            default=0.0,
        )

    assert sorted(row[:2] for row in rows) == sorted(
        c for c in model if max_phrase_prob(c, 5) > 0
    )
    for w1, w2, phrase, probability in rows:
        assert len(phrase.split(" ")) == 5
        assert probability == approx(max_phrase_prob((w1, w2), 5), rel=1e-9, abs=0)
        assert probability == approx(
            _score_phrase(model, (w1, w2), phrase)[0], rel=1e-9, abs=0
        )


def word_stationary_distribution(rows: Rows, run_query: QueryFn) -> None:
    edges = run_query("SELECT a, b, n2 / sum(n2) OVER (PARTITION BY a) FROM seen2")
    words = [word for word, _ in run_query("FROM seen1")]
    dangling_nodes = set(words) - {a for a, _, _ in edges}
    ranks = {word: 1 / len(words) for word in words}
    for _ in range(20):
        teleport_mass = 0.15 + 0.85 * sum(ranks[word] for word in dangling_nodes)
        next_ranks = {word: teleport_mass / len(words) for word in words}
        for a, b, weight in edges:
            next_ranks[b] += 0.85 * ranks[a] * weight
        ranks = next_ranks
    assert_same_rows(rows, ranks.items())


def greedy_generation_fate(rows: Rows, run_query: QueryFn) -> None:
    top_words = {(w1, w2): word for w1, w2, word, _ in run_query("FROM best")}
    assert_same_rows(
        rows,
        [
            (*context, *simulate_greedy_walk(top_words, context))
            for context in top_words
        ],
    )


def simulate_greedy_walk(top_words: dict[tuple, str], context: tuple) -> tuple:
    """Run greedy decoding from `context` and return the outcome, step count and cycle length."""
    visited: dict[tuple, int] = {}
    while context in top_words and context not in visited:
        visited[context] = len(visited)
        context = (context[1], top_words[context])
    if context in visited:
        return "loop", len(visited), len(visited) - visited[context]
    return "dead_end", len(visited), None


def approx_ngram_cardinality(rows: Rows, run_query: QueryFn) -> None:
    groups = defaultdict(list)
    for subcorpus, *trigram in run_query("SELECT subcorpus, w1, w2, w3 FROM kept"):
        for key in ((False, subcorpus), (True, None)):
            groups[key].append(tuple(trigram))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(g)) for key, g in groups.items()]
    )
    for is_total, subcorpus, _, *estimates in rows:
        for n, estimate in enumerate(estimates, start=1):
            exact_count = len(
                {
                    t[i : i + n]
                    for t in groups[is_total, subcorpus]
                    for i in range(4 - n)
                }
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def approx_frequent_trigrams(rows: Rows, run_query: QueryFn) -> None:
    count_rows = run_query(
        "SELECT w1, w2, w3, sum(match_count)::BIGINT FROM kept WHERE match_count > 0 GROUP BY ALL"
    )
    exact_counts = {row[:3]: row[3] for row in count_rows}
    total = sum(exact_counts.values())
    reported = {row[:3] for row in rows}
    assert len(reported) == len(rows)
    assert reported >= {
        trigram for trigram, n in exact_counts.items() if n >= total / 5000
    }
    for *trigram, estimate, total_count in rows:
        assert total_count == total
        assert exact_counts[tuple(trigram)] >= total / 10000
        assert 0 <= exact_counts[tuple(trigram)] - estimate <= total / 20000


def sketch_bigram_counts(rows: Rows, run_query: QueryFn) -> None:
    exact_counts: Counter = Counter()
    for w1, w2, w3, n in run_query(
        "SELECT w1, w2, w3, match_count FROM kept WHERE match_count > 0"
    ):
        exact_counts[w1, w2] += n
        exact_counts[w2, w3] += n
    queried_bigrams = run_query(
        "SELECT DISTINCT w2, w3 FROM tokens WHERE w2 IS NOT NULL"
        " AND w2 NOT IN (FROM stop_words) AND w3 NOT IN (FROM stop_words)"
    )
    assert sorted(row[:2] for row in rows) == sorted(queried_bigrams)
    errors = [n - exact_counts[a, b] for a, b, n in rows]
    error_bound = exact_counts.total() / 100_000
    assert all(error >= 0 for error in errors)
    assert sum(error > error_bound for error in errors) <= 0.01 * len(rows)


def trigram_membership_filter(rows: Rows, run_query: QueryFn) -> None:
    known_trigrams = set(run_query("SELECT w1, w2, w3 FROM seen3"))
    queried_trigrams = run_query(
        "SELECT DISTINCT w1, w2, w3 FROM tokens WHERE w1 IS NOT NULL"
    )
    assert sorted(row[:3] for row in rows) == sorted(queried_trigrams)
    assert all(row[3] for row in rows if row[:3] in known_trigrams)
    false_positive_flags = [row[3] for row in rows if row[:3] not in known_trigrams]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 10


def approx_probability_quantiles(rows: Rows, run_query: QueryFn) -> None:
    bands = defaultdict(list)
    query = "SELECT n3, probability FROM model WHERE n3 > 0 AND probability IS NOT NULL ORDER BY 2"
    for n3, p in run_query(query):
        bands["once" if n3 == 1 else "few" if n3 < 10 else "many"].append(p)
    expected = [
        (band, p, len(bands[band]))
        for band in bands
        for p in (1, 10, 25, 50, 75, 90, 99)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for band, percentile, n_rows, p in rows:
        min_rank = bisect_left(bands[band], p - 1e-12) + 1
        max_rank = bisect_right(bands[band], p + 1e-12)
        tolerance = 1 + 0.005 * n_rows
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= percentile * n_rows / 100
            <= max_rank + tolerance
        )


def fit_interpolation_weights(rows: Rows, run_query: QueryFn) -> None:
    estimates = np.array(
        run_query("SELECT e1, e2, e3 FROM test_estimates WHERE e1 > 0")
    )
    weights, expected = np.full(3, 1 / 3), []
    for iteration in range(21 if len(estimates) else 0):
        mixture = estimates @ weights
        expected.append(
            (iteration, *weights.tolist(), math.exp(-np.log(mixture).mean()))
        )
        weights = (estimates * weights / mixture[:, None]).mean(axis=0)
    assert_same_rows(rows, expected)


def fit_subcorpus_mixture(rows: Rows, run_query: QueryFn) -> None:
    counts = defaultdict(Counter)
    query = "SELECT subcorpus, w1, w2, w3, match_count FROM kept WHERE subcorpus IS NOT NULL"
    for name, *trigram, n in run_query(query):
        counts[name][tuple(trigram)] += n
    models = {name: reference_model(trigrams) for name, trigrams in counts.items()}
    likelihoods = [
        {
            name: model[observed]
            for name, model in models.items()
            if (model.get(observed) or 0) > 0
        }
        for observed in run_query("SELECT w1, w2, chosen_word FROM requests")
    ]
    observations = [likelihood for likelihood in likelihoods if likelihood]
    coverage = Counter(name for likelihood in observations for name in likelihood)
    weights = {name: 1 / len(coverage) for name in coverage}
    for _ in range(15):
        next_weights = dict.fromkeys(coverage, 0.0)
        for likelihood in observations:
            mixture = sum(weights[name] * p for name, p in likelihood.items())
            for name, p in likelihood.items():
                next_weights[name] += weights[name] * p / mixture / len(observations)
        weights = next_weights
    assert_same_rows(rows, [(name, coverage[name], weights[name]) for name in coverage])


def learn_word_classes(rows: Rows, run_query: QueryFn) -> None:
    words = run_query("FROM seen1 ORDER BY n1 DESC, word")
    bigrams = run_query("FROM seen2")
    assert sorted(row[:2] for row in rows) == sorted(words)
    assert all(0 <= class_id < 32 for _, _, class_id in rows)

    def mutual_information(word_to_class: dict[str, int]) -> float:
        joint = Counter()
        left = Counter()
        right = Counter()
        for a, b, n in bigrams:
            joint[word_to_class[a], word_to_class[b]] += n
            left[word_to_class[a]] += n
            right[word_to_class[b]] += n
        total = joint.total()
        return sum(
            n * math.log(n * total / left[a] / right[b]) for (a, b), n in joint.items()
        )

    learned_mi = mutual_information({word: class_id for word, _, class_id in rows})
    round_robin_mi = mutual_information(
        {word: rank % 32 for rank, (word, _) in enumerate(words)}
    )
    assert learned_mi >= (1.5 if len(words) >= 500 else 1 - 1e-9) * round_robin_mi


def learn_word_vectors(rows: Rows, run_query: QueryFn) -> None:
    assert sorted(row[:2] for row in rows) == sorted(
        run_query("FROM seen1 WHERE n1 >= 5")
    )
    vectors = {word: np.array(vector) for word, _, vector in rows}
    assert all(
        v.shape == (32,) and np.linalg.norm(v) == approx(1) for v in vectors.values()
    )
    top2_pairs = [
        list(words)[:2]
        for words in _load_next_word_probs(run_query).values()
        if len(words) > 1
    ]
    cosines = [
        vectors[a] @ vectors[b] for a, b in top2_pairs if a in vectors and b in vectors
    ]
    if len(cosines) >= 200:
        vector_sum = sum(vectors.values())
        n = len(vectors)
        assert np.mean(cosines) >= (vector_sum @ vector_sum - n) / (n * (n - 1)) + 0.05


def date_passages(rows: Rows, run_query: QueryFn) -> None:
    expected = run_query(
        "SELECT passage_id, pub_year, count(word), body FROM passages LEFT JOIN"
        " (SELECT passage_id, w3 AS word FROM tokens"
        "  WHERE w3 IN (SELECT unnest([w1, w2, w3]) FROM dated)) USING (passage_id) GROUP BY ALL"
    )
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in expected])
    ((min_year, max_year),) = run_query(
        "SELECT min(pub_year), max(pub_year) FROM dated"
    )
    assert all(
        min_year <= year <= max_year if n else year is None for _, _, n, year in rows
    )
    bodies = {row[0]: row[3] for row in expected}
    assert len({(bodies[row[0]], row[3]) for row in rows}) == len(set(bodies.values()))
    eval_pairs = [
        row[1::2]
        for row in rows
        if row[2] >= 20 and min_year <= (row[1] or -1) <= max_year
    ]
    if len(eval_pairs) >= 200:
        y_true, y_pred = np.array(eval_pairs).T
        assert (
            np.abs(y_pred - y_true).mean()
            <= 0.7 * np.abs(np.median(y_true) - y_true).mean()
        )


def learn_suggestion_acceptance(rows: Rows, run_query: QueryFn) -> None:
    expected = run_query(
        "SELECT request_id, suggestions[1], coalesce(suggestions[1] = chosen_word, false)"
        " FROM requests JOIN request_answers USING (request_id)"
        " WHERE len(suggestions) > 0 AND typed_at >= TIMESTAMPTZ '2024-03-13 00:00:00+00'"
    )
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(0 <= row[3] <= 1 for row in rows)
    pos_scores = np.array([score for _, _, accepted, score in rows if accepted])[
        :, None
    ]
    neg_scores = np.array([score for _, _, accepted, score in rows if not accepted])
    if len(rows) >= 300:
        assert (
            np.mean((pos_scores > neg_scores) + (pos_scores == neg_scores) / 2) >= 0.7
        )


def learn_unseen_context_predictor(rows: Rows, run_query: QueryFn) -> None:
    unseen = run_query("SELECT w1, w2, w3 FROM tests ANTI JOIN best USING (w1, w2)")
    words = [word for word, _ in run_query("FROM seen1 ORDER BY n1 DESC, word")]
    assert sorted(row[:2] for row in rows) == sorted(
        {trigram[:2] for trigram in unseen}
    )
    predictions = {row[:2]: row[2] for row in rows}
    vocabulary = set(words)
    for suggestions in predictions.values():
        assert (
            len(suggestions)
            == len(vocabulary.intersection(suggestions))
            == min(3, len(words))
        )
    if len(unseen) >= 500:
        hits = sum(w3 in predictions[w1, w2] for w1, w2, w3 in unseen)
        assert hits >= 1.25 * sum(w3 in words[:3] for _, _, w3 in unseen)


def decode_keypad_text(rows: Rows, run_query: QueryFn) -> None:
    word_counts = dict(run_query("FROM seen1"))
    ngram_counts = Counter(
        {row[:-1]: row[-1] for row in run_query("FROM seen2") + run_query("FROM seen3")}
    )
    total = sum(word_counts.values())
    letter_keys = np.repeat(range(8), [3, 3, 3, 4, 4, 4, 3, 3])
    keypad = {chr(0x5D0 + n): key for n, key in enumerate(letter_keys)}
    words_by_keys = defaultdict(list)

    def to_keys(word: str) -> tuple:
        return tuple(keypad.get(letter, letter) for letter in word)

    def log_score(a: str | None, b: str | None, c: str) -> float:
        k2, k3 = (
            1 - 1 / (math.log(n + 1) + 2)
            for n in (ngram_counts[b, c], ngram_counts[a, b, c])
        )
        lower_order_prob = (
            k2 * ngram_counts[b, c] / word_counts.get(b, 1)
            + (1 - k2) * word_counts[c] / total
        )
        return math.log(
            k3 * ngram_counts[a, b, c] / (ngram_counts[a, b] or 1)
            + (1 - k3) * lower_order_prob
        )

    for word in word_counts:
        words_by_keys[to_keys(word)].append(word)
    segments = {}
    for passage_id, text in run_query(
        "SELECT passage_id, coalesce(w, []) FROM passage_words"
    ):
        for in_vocabulary, run in groupby(
            enumerate(text), lambda token: token[1] in word_counts
        ):
            if in_vocabulary:
                positions, segment = zip(*run, strict=True)
                segments[passage_id, positions[0]] = segment
    assert sorted(row[:2] for row in rows) == sorted(segments)

    for passage_id, word_no, n_words, decoded, score, n_wrong in rows:
        target, predicted, scores = (
            segments[passage_id, word_no],
            decoded.split(" "),
            {(None, None): 0.0},
        )
        for word in target:
            prev_scores = scores
            scores = defaultdict(lambda: -math.inf)
            for (a, b), path_score in prev_scores.items():
                for c in words_by_keys[to_keys(word)]:
                    scores[b, c] = max(scores[b, c], path_score + log_score(a, b, c))
        assert n_words == len(target) and [*map(to_keys, predicted)] == [
            *map(to_keys, target)
        ]
        assert n_wrong == sum(a != b for a, b in zip(target, predicted, strict=True))
        assert math.isclose(score, max(scores.values()))
        assert math.isclose(
            score,
            sum(
                map(log_score, [None, None, *predicted], [None, *predicted], predicted)
            ),
        )
