"""Score documents for toxicity after deobfuscating their text.

The classifier is a noisy-OR over whole-word and word-prefix features (`cues`). Each distinct word
that matches a feature independently makes the text toxic with that feature's probability, and other
words contribute nothing. A final step calibrates the score for text length, since long texts match
weak features by chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit

from wordcast.llm.batches import Columns, with_text_columns, list_array, map_texts
from wordcast.llm.character_model import (
    TABLE_BITS,
    CharacterModel,
    train_character_model,
)
from wordcast.llm.deobfuscation import deobfuscate
from wordcast.llm.examples import sample_labelled_examples
from wordcast.llm.key_filter import broadcast_bloom_filter
from wordcast.llm.noisy_or import (
    NoisyOrClassifier,
    is_candidate_feature,
    select_features,
)
from wordcast.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, find_sorted, mix64
from wordcast.operators.joins import skew_safe_join
from wordcast.runtime.scratch import materialize, release

PREFIX_LENGTHS = range(3, 13)
_SLICE_BYTES = 4 << 20
_MIN_TOXIC_TEXTS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, sorted feature hashes (`cues`), and a classifier over their indices."""

    characters: CharacterModel
    cues: np.ndarray
    classifier: NoisyOrClassifier

    def score(self, deobfuscated: pa.Array) -> np.ndarray:
        """Return the probability that each deobfuscated text is toxic."""
        matches, _, sizes = _match_features(self.cues, deobfuscated)
        return self.classifier.predict(matches, sizes)


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 20_000,
    table_bits: int = TABLE_BITS,
) -> ToxicityModel:
    """Train the character model on all documents and the classifier on a labelled sample.

    The sample has at most `max_examples` untruncated documents, and all their features are
    considered. With no toxic examples, as with empty input, the model has no features and gives
    every text the same low score. The character model's table has 2 ** `table_bits` entries;
    increase this for corpora with many writing systems.
    """
    char_model = train_character_model(docs_df, text_col, table_bits)
    char_model_bc = docs_df.sparkSession.sparkContext.broadcast(char_model)
    sample_df = sample_labelled_examples(
        docs_df, labels_df, label_col, max_examples, id_col, text_col
    )
    sample_df = materialize(
        with_text_columns(
            sample_df,
            "text",
            "text string",
            lambda texts: [deobfuscate(texts, char_model_bc.value)],
            _SLICE_BYTES,
        )
    )
    features = _select_toxic_features(
        sample_df.where("label"), sample_df.where("NOT label")
    )
    matches, sizes, is_toxic = _collect_columns(
        _add_matched_features(sample_df, features), "cues", "size", "label"
    )
    classifier = NoisyOrClassifier.fit(
        matches, np.array(sizes), np.array(is_toxic, bool), len(features)
    )
    release(sample_df)
    char_model_bc.destroy()
    return ToxicityModel(char_model, features, classifier)


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `restored_text`, the deobfuscated text, and a `toxicity` score from 0 to 1.

    Null text is treated as empty and scored as having no features. Each row is scored independently
    on its full text, so duplicate rows get the same score. Existing columns with these names are
    overwritten, and empty input produces empty output.
    """
    model_bc = docs_df.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        deobfuscated = deobfuscate(texts, model_bc.value.characters)
        return deobfuscated, model_bc.value.score(deobfuscated)

    return with_text_columns(
        docs_df,
        text_col,
        "restored_text string, toxicity double",
        score_batch,
        _SLICE_BYTES,
    )


def _extract_features(
    texts: pa.Array, feature_filter: Callable[[np.ndarray], np.ndarray] | None = None
) -> tuple[np.ndarray, ...]:
    """Return text index, word hash and feature hash for each feature of a text's distinct words.

    If `feature_filter` is given, only the features it accepts are returned.
    """
    words = TokenizedTexts.of(texts, ALPHANUMERIC_TABLE)
    encoded = words.strings().dictionary_encode()
    vocabulary = TokenizedTexts.of(encoded.dictionary)
    vocab_ids = [np.arange(len(vocabulary))]
    features = [mix64(vocabulary.hashes)]
    for prefix_len in PREFIX_LENGTHS:
        vocab_ids.append(
            np.flatnonzero(vocabulary.ends - vocabulary.starts >= prefix_len)
        )
        starts = vocabulary.starts[vocab_ids[-1]]
        features.append(vocabulary.hash_spans(starts, np.full(len(starts), prefix_len)))
    vocab_ids = np.concatenate(vocab_ids)
    features = np.concatenate(features).view(np.int64)
    if feature_filter:
        mask = np.asarray(feature_filter(features))
        vocab_ids = vocab_ids[mask]
        features = features[mask]
    order = np.argsort(vocab_ids, kind="stable")
    offsets = np.searchsorted(vocab_ids[order], np.arange(len(vocabulary) + 1))

    token_ids = encoded.indices.to_numpy()
    has_feature = np.diff(offsets).astype(bool)[token_ids]
    text_word_keys = _deduplicate_sorted(
        words.text_no[has_feature] << 32 | token_ids[has_feature]
    )
    feature_lists = list_array(offsets, features[order]).take(
        text_word_keys & 0xFFFFFFFF
    )
    text_word_keys = text_word_keys[pc.list_parent_indices(feature_lists).to_numpy()]
    word_hashes = vocabulary.hashes.view(np.int64)[text_word_keys & 0xFFFFFFFF]
    return text_word_keys >> 32, word_hashes, feature_lists.flatten().to_numpy()


def _match_features(cues: np.ndarray, texts: pa.Array) -> Columns:
    """Return each text's matched indices into `cues`, matching word hashes, and size in bytes."""
    text_idx, word_hashes, matches = _extract_features(
        texts, partial(pc.is_in, value_set=pa.array(cues))
    )
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    sizes = pc.binary_length(texts).to_numpy()
    return (
        list_array(offsets, find_sorted(cues, matches)),
        list_array(offsets, word_hashes),
        sizes,
    )


def _select_toxic_features(toxic_df: DataFrame, clean_df: DataFrame) -> np.ndarray:
    """Run feature selection on features at least three times as frequent in toxic examples.

    Features are prefiltered in Spark, and only those with enough potential gain on their own are
    collected to the driver.
    """
    n_toxic = toxic_df.count() + 1
    n_clean = clean_df.count() + 1
    base_rate = n_toxic / (n_toxic + n_clean)
    toxic_counts_df = materialize(_count_repeated_features(toxic_df))
    toxic_count = col("in_toxic")
    clean_count = coalesce("in_clean", lit(0))
    candidates = (
        skew_safe_join(
            toxic_counts_df,
            _count_clean_occurrences(clean_df, toxic_counts_df),
            ["cue"],
            "left",
        )
        .where(toxic_count / n_toxic >= 3 * clean_count / n_clean)
        .where(
            is_candidate_feature(col("n_texts"), toxic_count, clean_count, base_rate)
        )
        .select("cue", clean_count)
        .toArrow()
    )
    release(toxic_counts_df)
    features, negative_counts = (
        column.to_numpy() for column in candidates.sort_by("cue").columns
    )
    matches, word_hashes = _collect_columns(
        _add_matched_features(toxic_df, features), "cues", "words"
    )
    return features[
        select_features(
            matches, word_hashes.flatten().to_numpy(), negative_counts, base_rate
        )
    ]


def _count_repeated_features(toxic_df: DataFrame) -> DataFrame:
    """Count the matching texts and words for each feature that occurs in multiple texts.

    A prefix feature must also match more than one distinct word.
    """

    def count_partition(slices: Iterator[pa.Array]) -> Iterator[Columns]:
        for texts in slices:
            text_idx, word_hashes, occurrences = _extract_features(texts)
            features, first_idx, feature_idx = np.unique(
                occurrences, return_index=True, return_inverse=True
            )
            min_hash = word_hashes[first_idx]
            max_hash = word_hashes[first_idx]
            np.minimum.at(min_hash, feature_idx, word_hashes)
            np.maximum.at(max_hash, feature_idx, word_hashes)
            is_word = mix64(min_hash.view(np.uint64)).view(np.int64) == features
            n_texts = np.bincount(
                _deduplicate_sorted(feature_idx << 32 | text_idx) >> 32
            )
            yield features, is_word, n_texts, np.bincount(
                feature_idx
            ), min_hash, max_hash

    schema = (
        "cue long, is_word boolean, n_texts long, n_words long, least long, most long"
    )
    return (
        map_texts(toxic_df, "text", schema, count_partition)
        .groupBy("cue")
        .agg(
            F.sum("n_texts").alias("n_texts"),
            F.sum("n_words").alias("in_toxic"),
            (bool_or("is_word") | (F.min("least") < F.max("most"))).alias("eligible"),
        )
        .where((col("n_texts") >= _MIN_TOXIC_TEXTS) & col("eligible"))
    )


def _count_clean_occurrences(clean_df: DataFrame, cues: DataFrame) -> DataFrame:
    """Count the distinct words matching each feature in `cues`, summed over the clean texts."""
    bloom_filter_bc = broadcast_bloom_filter(cues, "cue")

    def count_partition(slices: Iterator[pa.Array]) -> Iterator[Columns]:
        for texts in slices:
            yield np.unique(
                _extract_features(texts, bloom_filter_bc.value.may_hold)[2],
                return_counts=True,
            )

    counts_df = map_texts(
        clean_df, "text", "cue long, n long", count_partition, _SLICE_BYTES
    )
    return counts_df.groupBy("cue").agg(F.sum("n").alias("in_clean"))


def _add_matched_features(examples_df: DataFrame, cues: np.ndarray) -> DataFrame:
    schema = "cues array<int>, words array<long>, size long"
    return with_text_columns(
        examples_df, "text", schema, partial(_match_features, cues)
    )


def _collect_columns(df: DataFrame, *columns: str) -> list[pa.Array]:
    return [column.combine_chunks() for column in df.select(*columns).toArrow().columns]


def _deduplicate_sorted(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=-1) > 0]
