"""Brute-force reference implementations of the training-data operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from hashlib import sha256
from itertools import combinations

import numpy as np


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def min_component_ids(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest id in each row's connected component; `edges` are row index pairs."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            for row in smaller:
                components[row] = larger
    return [min(ids[row] for row in component) for component in components]


def shingle_set(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words(text)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    return {tuple(words[start : start + shingle_size]) for start in starts}


def text_duplicate_groups(
    docs: Sequence[tuple[int, str | None]], shingle_size: int
) -> list[tuple]:
    """Return `doc_id, n_shingles, component_id, kept` using all-pairs Jaccard similarity."""
    ids = [row[0] for row in docs]
    shingles = [shingle_set(row[1], shingle_size) for row in docs]
    edges = [
        (a, b)
        for a, b in combinations(range(len(docs)), 2)
        if (n_shared := len(shingles[a] & shingles[b]))
        and 100 * n_shared >= 80 * (len(shingles[a]) + len(shingles[b]) - n_shared)
    ]
    component_ids = min_component_ids(ids, edges)
    return [
        (i, len(s), c, i == c)
        for i, s, c in zip(ids, shingles, component_ids, strict=True)
    ]


def vector_duplicate_groups(
    rows: Sequence[tuple[int, Sequence[float]]], threshold: float
) -> list[tuple]:
    """Return `vec_id, n_links, component_id, kept` using all-pairs cosine similarity.

    All input vectors must be valid.
    """
    ids = [row[0] for row in rows]
    vectors = np.array([row[1] for row in rows], np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= threshold
    component_ids = min_component_ids(ids, np.argwhere(adjacency).tolist())
    n_links = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (i, n, c, i == c) for i, n, c in zip(ids, n_links, component_ids, strict=True)
    ]


def contamination(
    docs: Iterable[tuple], benchmark_items: Iterable[tuple]
) -> list[tuple]:
    """Return `doc_id, n_words, n_hit, item_ids, contaminated` by checking every word offset."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[words[start : start + 13]].add(item_id)
    sizes = {len(ngram) for ngram in ngram_index}
    results = []
    for doc_id, text in docs:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if ngram_item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ngram_item_ids
        item_ids = sorted(str(item) for item in matched_ids if item is not None)
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                item_ids,
                0 < len(words) <= 20 * len(hit_positions),
            )
        )
    return results


def unigram_scores(
    train_texts: Iterable[str | None], docs: Iterable[tuple]
) -> list[tuple]:
    """Return `doc_id, n_tokens, n_known` and the log probability with add-one smoothing."""
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), ""]
    )
    total = counts.total() + len(counts) + 1
    results = []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in [*split_words(text), ""]]
        score = math.fsum(math.log10((n + 1) / total) for n in token_counts)
        results.append(
            (doc_id, len(token_counts), sum(n > 0 for n in token_counts), score)
        )
    return results


def hard_negatives(
    rows: Iterable[tuple], is_anchor: Callable[[int], bool]
) -> list[tuple]:
    """Mine hard negatives from `id, vector, label` rows using exhaustive integer dot products."""
    valid_rows = [
        (row_id, [math.floor(256 * x) for x in vector], label)
        for row_id, vector, label in rows
        if None not in (row_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for idx, (anchor_id, anchor, anchor_label) in enumerate(valid_rows):
        if not is_anchor(anchor_id):
            continue
        ranked = sorted(
            (-sum(x * y for x, y in zip(anchor, vector, strict=True)), row_id, label)
            for row_id, vector, label in valid_rows[:idx] + valid_rows[idx + 1 :]
            if len(vector) == len(anchor)
        )
        negatives = [
            (row_id, -score) for score, row_id, label in ranked if label != anchor_label
        ]
        for positive_id, pos_score in [
            (i, -score) for score, i, label in ranked if label == anchor_label
        ][:5]:
            candidates = [
                (i, score)
                for i, score in negatives
                if 80 * pos_score <= 100 * score <= 100 * pos_score
            ]
            for rank, (negative_id, score) in enumerate(candidates[:5], 1):
                results.append(
                    (anchor_id, positive_id, rank, negative_id, pos_score, score)
                )
    return results


def sha256_hex(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: Sequence) -> str:
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def compute_merkle_root(leaf: str, proof: Iterable[dict]) -> str:
    for step in proof:
        leaf = sha256_hex(step["left"] or "", leaf, step["right"] or "")
    return leaf


def merkle_proofs(docs: Iterable[tuple]) -> list[tuple]:
    """Return `doc_id, leaf, subroot, root, proof` for `doc_id, source, lang, n_chars, text`."""

    def build_tree(level: list[str]) -> tuple[str, list[list[dict]]]:
        proofs, height = [[] for _ in level], 0
        while len(level) > 1:
            for leaf_idx, proof in enumerate(proofs):
                idx = leaf_idx >> height
                left = level[idx - 1] if idx % 2 else None
                right = None if idx % 2 or idx + 1 == len(level) else level[idx + 1]
                proof.append({"left": left, "right": right})
            level = [
                sha256_hex(*level[idx : idx + 2]) for idx in range(0, len(level), 2)
            ]
            height += 1
        return level[0], proofs

    rows_by_lang = defaultdict(list)
    for row in sorted(
        docs, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    ):
        rows_by_lang[row[2] is not None, (row[2] or "").encode()].append(row)
    groups = [rows_by_lang[key] for key in sorted(rows_by_lang)]
    subtrees = [build_tree([*map(leaf_of, rows)]) for rows in groups]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees])
    return [
        (row[0], leaf_of(row), subroot, root, leaf_proof + subroot_proof)
        for rows, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for row, leaf_proof in zip(rows, proofs, strict=True)
    ]
