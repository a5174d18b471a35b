"""A character 5-gram language model trained on the unobfuscated words of a corpus.

An n-gram is packed into an integer at 12 bits per character, with the most recent character in the
lowest bits. Zero marks a word boundary and pads the positions before the first letter.

N-grams of all orders and their contexts share one fixed-size count-min sketch: each is hashed to
two cells, and its estimated count is the smaller of the two. No n-gram is pruned, and model size is
independent of corpus size. Hash collisions can only overestimate a count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.llm.batches import iter_text_slices
from wordcast.llm.table_sums import sum_over_texts
from wordcast.llm.words import TokenizedTexts, mix64

ORDER = 5
TABLE_BITS = 22
_SYMBOL_BITS = 12
# Bit masks for the counted parts of an n-gram: its suffixes of length 1 to 5, then their contexts.
_SUFFIX_MASKS = [2 ** (_SYMBOL_BITS * order) - 1 for order in range(1, ORDER + 1)]
_NGRAM_MASKS = np.array(
    [*_SUFFIX_MASKS, *(mask >> _SYMBOL_BITS << _SYMBOL_BITS for mask in _SUFFIX_MASKS)],
    np.uint64,
)[:, None]
_NGRAM_TAGS = (
    np.arange(len(_NGRAM_MASKS), dtype=np.uint64)[:, None] << _SYMBOL_BITS * ORDER
)
# Backoff penalty, in nats, per character of context dropped.
_BACKOFF_COST = 3.0
_PUNCTUATION = ".,;:!?\"'()"


def to_code_points(texts: pa.Array) -> np.ndarray:
    """Return the concatenated code points of all texts, with a newline after each text."""
    return np.frombuffer("\n".join([*texts.to_pylist(), ""]).encode("utf-32-le"), "<i4")


def encode_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map letters to 12-bit symbols and all other characters to the word boundary symbol (0)."""
    distinct_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct_points.max(initial=0) + 1, np.int64)
    letters = distinct_points[
        np.array([chr(point).isalpha() for point in distinct_points], bool)
    ]
    lookup[letters] = letters % (2**_SYMBOL_BITS - 1) + 1
    return lookup[code_points]


def advance_contexts(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Shift one symbol into each context. A word boundary resets the context."""
    return np.where(
        symbols == 0, 0, (contexts << _SYMBOL_BITS | symbols) & _SUFFIX_MASKS[-2]
    )


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model backed by a count-min sketch."""

    table: np.ndarray

    def counts(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the counts of each n-gram's suffixes and of their contexts, by ascending order.

        Each count is capped by those of its context and shorter suffixes to limit collision error.
        """
        counts = np.minimum(
            *map(self.table.take, _hash_to_cells(ngrams, len(self.table)))
        )
        ngram_counts = counts[:ORDER]
        context_counts = counts[ORDER:]
        return (
            np.minimum.accumulate(np.minimum(ngram_counts, context_counts)),
            context_counts,
        )

    def advance(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next context and the cost of each symbol. A repeated word boundary costs 0."""
        ngrams = contexts << _SYMBOL_BITS | symbols
        ngram_counts, context_counts = self.counts(ngrams)
        order = (ngram_counts > 0).sum(axis=0)
        longest_idx = order - 1, np.arange(len(ngrams))
        inverse_probs = np.where(
            order > 0,
            context_counts[longest_idx] / np.maximum(ngram_counts[longest_idx], 1),
            1,
        )
        costs = (
            np.log(inverse_probs, dtype=np.float64) + (ORDER - order) * _BACKOFF_COST
        )
        return advance_contexts(contexts, symbols), costs * (ngrams > 0)


def train_character_model(
    docs: DataFrame, text_col: str = "text", table_bits: int = TABLE_BITS
) -> CharacterModel:
    """Count the n-grams of all documents in a sketch of 2 ** `table_bits` four-byte cells.

    Words containing digits, symbols or the same letter three times in a row are excluded, so that
    the model does not learn obfuscated spellings from the corpus.
    """
    shape = (2**table_bits,)
    return CharacterModel(
        sum_over_texts(docs, text_col, shape, _count_ngrams, slice_bytes=4 << 20)
    )


def _hash_to_cells(ngrams: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(ngrams.view(np.uint64) & _NGRAM_MASKS | _NGRAM_TAGS).view(np.int64)
    return hashes & (n_cells - 1), (hashes >> 32 ^ 1) & (n_cells - 1)


def _count_ngrams(table: np.ndarray, texts: pa.Array) -> None:
    word_counts = TokenizedTexts.of(texts).strings().value_counts()
    words = pc.utf8_trim(pc.utf8_lower(word_counts.field("values")), _PUNCTUATION)
    is_alpha = pc.utf8_is_alpha(words)
    weights = word_counts.field("counts").filter(is_alpha).to_numpy()
    for word_slice in iter_text_slices(words.filter(is_alpha), 1 << 18):
        ngrams, counts = _sum_by_key(
            *_extract_ngrams(word_slice, weights[: len(word_slice)])
        )
        weights = weights[len(word_slice) :]
        for cells in _hash_to_cells(ngrams, len(table)):
            np.add.at(table, cells.ravel(), np.tile(counts, len(cells)))


def _extract_ngrams(
    words: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    code_points = to_code_points(words)
    symbols = encode_symbols(code_points)
    word_idx = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy() + 1)
    ngrams = symbols.copy()
    for lag in range(1, ORDER):
        ngrams[lag:] |= (symbols[:-lag] << _SYMBOL_BITS * lag) * (
            word_idx[lag:] == word_idx[:-lag]
        )
    is_elongated = np.zeros(len(words), bool)
    is_elongated[
        word_idx[2:][
            (code_points[2:] == code_points[1:-1])
            & (code_points[2:] == code_points[:-2])
        ]
    ] = True
    is_valid = ~is_elongated[word_idx]
    return ngrams[is_valid], weights[word_idx[is_valid]]


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(keys).dictionary_encode()
    distinct_keys = encoded.dictionary.to_numpy()
    sums = np.bincount(encoded.indices.to_numpy(), values, len(distinct_keys))
    return distinct_keys, sums.astype(np.float32)
