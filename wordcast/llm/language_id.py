"""Compression-based language identification.

Each language has a Zstandard dictionary of raw sample text. A text is compressed with every
dictionary, in short chunks so that matches come from the dictionary rather than from the text
itself. The language with the smallest total size is predicted, and its margin over the second-best
language determines the confidence.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    desc,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from wordcast.llm.batches import Columns, with_text_columns, filter_by_text, list_array
from wordcast.llm.words import TokenizedTexts
from wordcast.runtime.scratch import materialize_with_totals, release

UNDETERMINED = "und"
_LETTER_TABLE = bytes(bytes([byte]).isalpha() or byte > 127 for byte in range(256))
_CHUNK_BYTES = 2048
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "window_log": 20,
    "hash_log": 18,
    "chain_log": 18,
    "search_log": 4,
    "min_match": 4,
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": False,
}
# Without padding, a short text that compresses poorly is stored raw, so all languages would tie.
_PADDING = bytes(64)
# The margin that maps to a confidence of 0.5.
_HALF_CONFIDENCE_MARGIN = 0.05
# A label with at least this fraction of all examples is not treated as noise, whatever its count.
_MIN_LANGUAGE_SHARE = 0.005


@dataclass(frozen=True)
class LanguageProfiles:
    """Compression dictionary content per language, ordered by descending language frequency."""

    samples: Mapping[str, bytes]

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and margin (relative size reduction over the second best)."""
        languages = np.full(len(texts), UNDETERMINED, object)
        margins = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.samples and has_letters.any():
            normalized = _normalize_texts(texts.filter(has_letters))
            sizes = np.array(
                [
                    [*_iter_compressed_sizes(sample, normalized)]
                    for sample in self.samples.values()
                ]
            )
            languages[has_letters] = np.array([*self.samples], object)[
                sizes.argmin(axis=0)
            ]
            sizes.sort(axis=0)
            margins[has_letters] = 1 - sizes[0] / sizes[1] if len(sizes) > 1 else 1
        return languages, margins


def train_language_profiles(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    n_excerpts: int = 512,
    excerpt_chars: int = 400,
    min_texts: int = 10,
    sample_excerpts: int = 1 << 17,
) -> LanguageProfiles:
    """Build a dictionary per language from up to `n_excerpts` excerpts of up to `excerpt_chars`.

    Texts and excerpt offsets are sampled by hash, and excerpts are deduplicated. Rows with a null
    language or no letters are ignored. Each dictionary includes all excerpts sampled for its
    language, even if other languages have much less text.

    A label with fewer than `min_texts` rows and under 0.5% of all rows is treated as noise: it gets
    no dictionary, and its texts are later classified like any others. `sample_excerpts` caps the
    total number of excerpts. To fit the cap, the per-language limit is first lowered as far as
    `min_texts`, and only then are the rarest languages dropped.
    """
    text, lang = col("text"), col("lang")
    examples = docs.select(col(lang_col).cast("string"), text_col).toDF("lang", "text")
    examples = examples.where(lang.isNotNull() & text.rlike(r"\p{L}"))
    languages, n_excerpts = _plan_language_samples(
        examples, n_excerpts, min_texts, sample_excerpts
    )
    if not languages:
        return LanguageProfiles({})

    # Downsample each language during the scan to about twice the number of texts needed.
    labels, _, n_texts = zip(*languages, strict=True)
    strides = pa.table(
        {"lang": labels, "stride": [max(n // (2 * n_excerpts), 1) for n in n_texts]}
    )
    n_offsets = greatest(length(text) - excerpt_chars + 1, lit(1))
    excerpt = substring(
        text, (pmod(xxhash64(text), n_offsets) + 1).cast("int"), excerpt_chars
    )
    rank_window = Window.partitionBy(lang).orderBy(xxhash64("excerpt"), "excerpt")
    excerpts = (
        examples.join(broadcast(docs.sparkSession.createDataFrame(strides)), "lang")
        .where(pmod(F.hash(text), "stride") == 0)
        .select(lang, excerpt.alias("excerpt"))
        .distinct()
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= n_excerpts)
        .toArrow()
        .sort_by("rank")
    )
    chunks_by_lang: dict[str, list[bytes]] = {row.lang: [] for row in languages}
    normalized = _normalize_texts(
        excerpts["excerpt"].combine_chunks().cast(pa.string())
    )
    for language, chunk in zip(excerpts["lang"].to_pylist(), normalized, strict=True):
        chunks_by_lang[language].append(chunk)
    samples = {
        language: b"".join(chunks)
        for language, chunks in chunks_by_lang.items()
        if chunks
    }
    return LanguageProfiles(samples)


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_col: str = "text",
    min_margin: float = 0.02,
) -> DataFrame:
    """Add `language`, `language_confidence` (0 to 1) and `language_rejected` to every row.

    A text is rejected if its relative size reduction over the second-best language is at most
    `min_margin`; `language` still holds the best prediction. Ties go to the most common language.
    Null texts and texts without letters are labeled `und` with confidence 0 and rejected, as are
    all texts if `profiles` is empty. Texts are never truncated, and duplicate rows get the same
    result. Existing columns with these names are overwritten. Empty input gives empty output.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    def classify_batch(texts: pa.Array) -> Columns:
        languages, margins = broadcast_profiles.value.classify(texts)
        return (
            languages,
            margins / (margins + _HALF_CONFIDENCE_MARGIN),
            margins <= min_margin,
        )

    schema = "language string, language_confidence double, language_rejected boolean"
    return with_text_columns(docs, text_col, schema, classify_batch)


def drop_unidentified(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_col: str = "text",
    min_margin: float = 0.02,
) -> DataFrame:
    """Drop the rows that `identify_language` would reject, preserving all columns.

    If `profiles` is empty, nothing can be classified, so warn and return `docs` unchanged.
    """
    if not profiles.samples:
        warnings.warn("no language was learned; all documents stay", stacklevel=2)
        return docs
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    return filter_by_text(
        docs,
        text_col,
        lambda texts: broadcast_profiles.value.classify(texts)[1] > min_margin,
    )


def _plan_language_samples(
    examples: DataFrame, n_excerpts: int, min_texts: int, sample_excerpts: int
) -> tuple[list[Row], int]:
    """Return `lang, n, n_texts` rows by descending count, and the per-language excerpt limit."""
    counts, (total,) = materialize_with_totals(
        examples.groupBy("lang").agg(
            count("*").alias("n"), approx_count_distinct("text").alias("n_texts")
        ),
        F.sum("n"),
    )
    eligible = counts.where(col("n") >= min(min_texts, _MIN_LANGUAGE_SHARE * total))
    languages = eligible.orderBy(desc("n"), "lang").take(sample_excerpts // min_texts)
    release(counts)
    row_counts = np.array([row.n for row in languages])
    while np.minimum(row_counts, n_excerpts).sum() > sample_excerpts:
        n_excerpts -= 1
    return languages, n_excerpts


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts and collapse ASCII digits, punctuation and whitespace to single spaces."""
    words = TokenizedTexts.of(texts, _LETTER_TABLE)
    joined = pc.binary_join(list_array(words.offsets, words.strings()), " ")
    return [
        b" %b " % text for text in pc.utf8_lower(joined).cast(pa.binary()).to_pylist()
    ]


@lru_cache(maxsize=32)
def _build_compressor(sample: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(sample, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(3, dictionary, params)


def _iter_compressed_sizes(sample: bytes, texts: list[bytes]) -> Iterator[int]:
    compressor = _build_compressor(sample)
    overhead = len(compressor.compress(_PADDING))
    for text in texts:
        chunks = (
            text[start : start + _CHUNK_BYTES]
            for start in range(0, len(text), _CHUNK_BYTES)
        )
        yield sum(
            max(len(compressor.compress(chunk + _PADDING)) - overhead, 1)
            for chunk in chunks
        )
