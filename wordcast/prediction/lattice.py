"""Sparse Viterbi search for the best path through word lattices under a trigram model.

An arc gives the `log_score` of word `w3` at position `word_no` after `w1 w2`. A bigram arc (null
`w1`) applies only if there is no matching trigram arc, and a unigram arc (null `w1` and `w2`) only
if there is no matching bigram arc. Every word has a unigram arc, and both bigrams of every trigram
have bigram arcs.

A higher-order arc may score lower than the backoff arc it overrides, so a backoff arc extends only
the best path that it actually applies to. Runtime is roughly linear in the number of arcs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.runtime.shipping import ship_package

_PATHS_PER_BATCH = 1_000

Arcs = dict[tuple[str | None, str | None, str], float]


class _Path(NamedTuple):
    log_score: float
    # The last two words. For an unseen bigram the first is None, as it cannot affect later scores.
    context: tuple[str | None, str | None]
    earlier: _Path | None


def decode_lattices(arcs: DataFrame) -> DataFrame:
    """Return the words (`decoded`) and `log_score` of the best path through each `lattice`.

    Arcs are streamed in sorted order, so a task holds only one position's arcs and the active
    paths in memory. The sort order also breaks ties deterministically.
    """
    ship_package(arcs.sparkSession)
    sort_cols = ["lattice", "word_no", *TRIGRAM_KEYS]
    return (
        arcs.select(*sort_cols, "log_score")
        .repartition("lattice")
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(_decode_partition, "lattice long, decoded string, log_score double")
    )


def find_best_path(arcs_by_position: Iterable[Arcs]) -> tuple[list[str], float]:
    """Return the words and score of the best path through the arcs of consecutive positions."""
    paths = [_Path(0.0, (None, None), None)]
    for arcs in arcs_by_position:
        paths = _extend_paths(paths, arcs)
    words, path = [], paths[0]
    while path.earlier is not None:
        words.append(path.context[1])
        path = path.earlier
    return words[::-1], paths[0].log_score


def _extend_paths(paths: list[_Path], arcs: Arcs) -> list[_Path]:
    """Advance one position, keeping the best path per context. Both lists are sorted best first."""
    by_context = {path.context: path for path in paths}
    by_last_word = defaultdict(list)
    for path in paths:
        by_last_word[path.context[1]].append(path)
    extended: dict[tuple, _Path] = {}
    for (w1, w2, w3), log_score in arcs.items():
        if w1 is not None:
            predecessor = by_context.get((w1, w2))
        elif w2 is not None:
            predecessor = next(
                (
                    path
                    for path in by_last_word[w2]
                    if _is_trigram_missing(path, w3, arcs)
                ),
                None,
            )
        else:
            predecessor = next(
                (path for path in paths if _is_bigram_missing(path, w3, arcs)), None
            )
        if predecessor is not None:
            total_score = predecessor.log_score + log_score
            if (w2, w3) not in extended or total_score > extended[w2, w3].log_score:
                extended[w2, w3] = _Path(total_score, (w2, w3), predecessor)
    return sorted(extended.values(), key=attrgetter("log_score"), reverse=True)


def _is_trigram_missing(path: _Path, word: str, arcs: Arcs) -> bool:
    return path.context[0] is None or (*path.context, word) not in arcs


def _is_bigram_missing(path: _Path, word: str, arcs: Arcs) -> bool:
    return path.context[1] is None or (None, path.context[1], word) not in arcs


def _decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    best_paths = (_decode_lattice(*group) for group in groupby(rows, itemgetter(0)))
    while results := list(islice(best_paths, _PATHS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(results)


def _decode_lattice(lattice_id: int, rows: Iterable[tuple]) -> dict[str, object]:
    arcs_by_position = (
        {row[2:5]: row[5] for row in group} for _, group in groupby(rows, itemgetter(1))
    )
    words, log_score = find_best_path(arcs_by_position)
    return {"lattice": lattice_id, "decoded": " ".join(words), "log_score": log_score}
