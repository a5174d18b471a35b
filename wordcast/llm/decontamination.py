"""Detect benchmark contamination in documents with a prefix-filtered set containment join.

Each window of a benchmark item is a set of word shingles. A document containing the window must
contain all of them, so with shingles ordered by ascending corpus frequency, the prefix filter only
needs the first (rarest) one. That token is the only join key between documents and windows. Each
candidate match determines the window's position, which is bounds-checked against the document and
then verified word by word.

The benchmark can be arbitrarily large, since only bounded-size Bloom filters are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from wordcast.llm.batches import (
    Columns,
    with_text_columns,
    select_keyed_texts,
    list_array,
    map_texts,
)
from wordcast.llm.key_filter import (
    KeyBloomFilter,
    broadcast_bloom_filter,
    drop_listed_documents,
)
from wordcast.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from wordcast.operators.joins import skew_safe_join
from wordcast.runtime.scratch import materialize, release

# Matches a word in lowercased text, consistent with `ALPHANUMERIC_TABLE` tokenization.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOCUMENT_KEYS = ["id", "row_key"]
_PROBES_SCHEMA = "n_words long, probes array<struct<token: long, at: long, lead: long, context: string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = 13,
    shingle_words: int = 3,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Report the overlap of each row of `docs` with a benchmark of `item_id, text` rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is `window_words` consecutive words of an item, or the entire item if it is shorter. In addition
    to `id_col` and the text's `row_key`, the result contains:

    - `n_words` and `n_hit`: the total word count and the number covered by a matching window;
    - `spans`: the ranges of matched words, as 0-based `start` and exclusive `end`;
    - `item_ids`: the ids of items with a matching window, as sorted strings;
    - `contaminated`: whether any words match and they cover at least `min_hit_percent` of the text.

    Null texts have no words. Rows with null or duplicate ids are each evaluated on their own text.
    Items with the same id count as one item; items with a null id still match but are not listed.
    Texts and items are never truncated. An empty benchmark matches nothing, and empty `docs` gives
    an empty result. All other columns of both DataFrames are ignored.
    """
    shingle_words = min(shingle_words, window_words)
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words, shingle_words)
    )
    width = least("length", lit(shingle_words))
    widths = [row[0] for row in windows.select(width).distinct().collect()] or [
        shingle_words
    ]

    texts = select_keyed_texts(docs, id_col, text_col)
    prefixes = materialize(_select_rarest_shingles(windows, texts, widths))
    bloom_filter = broadcast_bloom_filter(prefixes, "token")

    def build_slice_probes(text_slice: pa.Array) -> Columns:
        return _build_probes(
            text_slice, bloom_filter.value, widths, window_words, shingle_words
        )

    doc_probes = materialize(
        with_text_columns(texts, "text", _PROBES_SCHEMA, build_slice_probes).drop(
            "text"
        )
    )
    occurrences = materialize(_find_occurrences(doc_probes, prefixes))
    release(prefixes)

    report = skew_safe_join(
        doc_probes.drop("probes"), _merge_hit_spans(occurrences), _DOCUMENT_KEYS, "left"
    )
    report = skew_safe_join(
        report, _collect_matched_item_ids(occurrences, windows), _DOCUMENT_KEYS, "left"
    )
    n_hit = coalesce("n_hit", lit(0))
    return report.select(
        col("id").alias(id_col),
        "row_key",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options: int,
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, preserving all columns."""
    report = find_contamination(docs, benchmark, id_col, text_col, **options)
    flagged_keys = (
        report.where("contaminated")
        .select(id_col, "row_key")
        .toDF(*_DOCUMENT_KEYS)
        .distinct()
    )
    return drop_listed_documents(docs, materialize(flagged_keys), id_col, text_col)


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return `item_id, phrase, length, shingles` for every window of every item."""

    def tokenize(texts: pa.Array) -> Columns:
        words = TokenizedTexts.of(texts, ALPHANUMERIC_TABLE)
        shingles = words.shingles(shingle_words)
        return list_array(words.offsets, words.strings()), list_array(
            words.offsets, shingles
        )

    items = benchmark.select(col("item_id").cast("string"), "text")
    items = with_text_columns(
        items, "text", "words array<string>, shingles array<long>", tokenize
    )
    n_shingles = greatest(col("length") - shingle_words + 1, lit(1))
    return (
        items.where(size("words") > 0)
        .withColumn("length", least(size("words"), lit(window_words)))
        .withColumn(
            "first", explode(sequence(lit(1), size("words") - col("length") + 1))
        )
        .select(
            "item_id",
            array_join(F.slice("words", "first", "length"), " ").alias("phrase"),
            "length",
            F.slice("shingles", "first", n_shingles).alias("shingles"),
        )
    )


def _match_shingles(
    words: TokenizedTexts, bloom_filter: KeyBloomFilter, widths: Sequence[int]
) -> np.ndarray:
    """Return rows of first word index, width and hash for Bloom filter matches, in text order."""
    matches_by_width = []
    for width in widths:
        shingles = words.shingles(width)
        first_idx = np.flatnonzero(
            bloom_filter.may_hold(shingles) & (words.remaining >= width)
        )
        matches_by_width.append(
            np.stack([first_idx, np.full(len(first_idx), width), shingles[first_idx]])
        )
    matches = np.concatenate(matches_by_width, axis=1)
    return matches[:, np.argsort(matches[0], kind="stable")]


def _select_rarest_shingles(
    windows: DataFrame, texts: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return each distinct window's rarest `token` and its `shift`, if it occurs in the corpus."""
    window_shingles = windows.select(
        "phrase", "length", posexplode("shingles").alias("shift", "token")
    )
    bloom_filter = broadcast_bloom_filter(window_shingles, "token")

    def count_shingles(slices: Iterator[pa.Array]) -> Iterator[Columns]:
        for text_slice in slices:
            _, _, tokens = _match_shingles(
                TokenizedTexts.of(text_slice, ALPHANUMERIC_TABLE),
                bloom_filter.value,
                widths,
            )
            yield np.unique(tokens, return_counts=True)

    counts = map_texts(texts, "text", "token long, n long", count_shingles)
    counts = counts.groupBy("token").agg(F.sum("n").alias("n"))
    return (
        skew_safe_join(window_shingles, counts, ["token"], "left")
        .fillna({"n": 0})
        .groupBy("phrase", "length")
        .agg(F.min(struct("n", "token", "shift")).alias("rarest"))
        .where("rarest.n > 0")
        .select("phrase", "length", "rarest.token", "rarest.shift")
    )


def _build_probes(
    texts: pa.Array,
    bloom_filter: KeyBloomFilter,
    widths: Sequence[int],
    window_words: int,
    shingle_words: int,
) -> Columns:
    """Return each text's word count and prefix tokens, with the context a window could cover."""
    words = TokenizedTexts.of(texts, ALPHANUMERIC_TABLE)
    first_idx, width, token = _match_shingles(words, bloom_filter, widths)
    max_length = np.where(width < shingle_words, width, window_words)
    n_preceding = np.minimum(words.position[first_idx], max_length - width)
    last_idx = first_idx + np.minimum(words.remaining[first_idx], max_length) - 1
    byte_ranges = zip(
        words.starts[first_idx - n_preceding].tolist(),
        words.ends[last_idx].tolist(),
        strict=True,
    )
    context = pa.array(
        [words.data[start:end] for start, end in byte_ranges], pa.string()
    )
    probes = pa.StructArray.from_arrays(
        [token, words.position[first_idx], n_preceding, context],
        ["token", "at", "lead", "context"],
    )
    return words.counts, list_array(np.searchsorted(first_idx, words.offsets), probes)


def _find_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on the prefix token, apply length and position filters, and verify the exact phrase."""
    probes = doc_probes.select(*_DOCUMENT_KEYS, "n_words", inline("probes"))
    length = col("length")
    start = col("at") - col("shift")
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    context_words = regexp_extract_all("context", lit(_WORD_PATTERN), 0)
    candidate_words = F.slice(
        context_words, (col("lead") - col("shift") + 1).cast("int"), length
    )
    is_match = when(in_bounds, array_join(candidate_words, " ")) == col("phrase")
    return skew_safe_join(
        probes, prefixes, ["token"], condition=in_bounds & is_match
    ).select(
        *_DOCUMENT_KEYS, "phrase", start.alias("start"), (start + length).alias("end")
    )


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping occurrences per document, after reducing to at most one row per word."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.groupBy(*_DOCUMENT_KEYS, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span_no", count_if("after_gap").over(doc_window))
        .groupBy(*_DOCUMENT_KEYS, "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )


def _collect_matched_item_ids(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    matched_phrases = occurrences.select(*_DOCUMENT_KEYS, "phrase").distinct()
    return (
        skew_safe_join(
            matched_phrases, windows.select("phrase", "item_id").distinct(), ["phrase"]
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
