"""Extract character and repetition features for every non-blank line in a batch of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wordcast.llm.words import TokenizedTexts, counts_to_offsets

# Character classes to count. Unlisted ASCII bytes are symbols, and non-ASCII bytes are letters.
_CHAR_CLASSES = {
    "letter": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "full_stop": b".",
    "pause": b",;:'\"()-",
    "emphasis": b"!?",
    "symbol": b"",
}
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHAR_CLASSES.values())
            if byte in members
        ),
        len(_CHAR_CLASSES) - 1,
    )
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3
N_FEATURES = 26


@dataclass(frozen=True)
class LineFeatures:
    """Per-line features and byte sizes. Text `t` spans lines `offsets[t]:offsets[t + 1]`."""

    features: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineFeatures:
        """Compute features for each line of non-null texts, ignoring surrounding whitespace."""
        words = TokenizedTexts.of(texts, lower=False)
        if len(words) == 0:
            return cls(
                np.zeros((0, N_FEATURES)), np.zeros(0), np.zeros(len(texts) + 1, int)
            )
        data = np.frombuffer(words.data, np.uint8)
        line_bounds = np.unique(
            np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
        )
        first_word_idx = line_bounds[:-1]
        n_words = np.diff(line_bounds)
        starts = words.starts[first_word_idx]
        ends = words.ends[line_bounds[1:] - 1]
        sizes = ends - starts

        def compute_word_ratio(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask, first_word_idx, dtype=np.int64) / n_words

        line_ids = np.repeat(np.arange(len(first_word_idx)), n_words)
        ratios = np.column_stack(
            [
                _count_char_classes(words.data, starts, ends)[:, 1:] / sizes[:, None],
                compute_word_ratio(words.ends - words.starts <= _SHORT_WORD_BYTES),
                compute_word_ratio(
                    (words.hashes == np.roll(words.hashes, 1)) & (words.position > 0)
                ),
                _count_duplicates(line_ids, words.hashes) / n_words,
                _count_duplicates(line_ids, words.shingles(3).view(np.uint64))
                / n_words,
            ]
        )
        shape_features = [
            np.log(sizes),
            np.log(sizes / n_words).clip(max=4),
            np.isin(data[ends - 1], list(b'.!?"')),
            np.isin(data[starts], list(string.ascii_lowercase.encode())),
        ]
        features = np.column_stack([ratios, np.sqrt(ratios), *shape_features])
        return cls(features, sizes, np.searchsorted(first_word_idx, words.offsets))


def get_sequence_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position within consecutive sequences of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(
        counts_to_offsets(lengths)[:-1], lengths
    )


def add_neighbour_features(features: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Add a bias term and the features of the previous and next lines.

    At a sequence boundary, a line's own features replace those of the missing neighbour.
    """
    idx = np.arange(len(position))
    prev_idx = idx - (position > 0)
    next_idx = idx + (np.roll(position, -1) > 0)
    return np.column_stack(
        [np.ones(len(idx)), features, features[prev_idx], features[next_idx]]
    )


def _count_char_classes(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    class_ids = np.frombuffer(data.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    span_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    bin_ids = np.repeat(np.arange(len(span_lengths)) * len(_CHAR_CLASSES), span_lengths)
    bin_ids += class_ids
    counts = np.bincount(bin_ids, minlength=len(span_lengths) * len(_CHAR_CLASSES))
    return counts.reshape(-1, len(_CHAR_CLASSES))[1::2]


def _count_duplicates(line_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Count the duplicate hashes in each line, excluding first occurrences."""
    keys = np.sort(line_ids << 32 | (hashes >> 32).view(np.int64))
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=line_ids[-1] + 1
    )
