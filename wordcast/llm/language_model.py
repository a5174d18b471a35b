"""Train a class-based language model on a corpus and score documents by log probability.

    P(word | context) = P(class | context) * P(word | class)

The first factor is the maximum-entropy model in `maxent`. The second is a softmax over the words in
the class with the word as its only feature, whose optimum is the relative frequency (with add-one
smoothing). The model therefore has a fixed-size part, which is broadcast, and a vocabulary, which
grows with the corpus and remains a DataFrame. The most frequent words are also broadcast, and the
rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    rpad,
    xxhash64,
)

from wordcast.llm import batches
from wordcast.llm.batches import Columns
from wordcast.llm.maxent import (
    KEY_BYTES,
    N_CLASSES,
    MaxEntModel,
    WordClasses,
    words_to_tokens,
    tokenize_texts,
)
from wordcast.llm.table_sums import sum_over_texts
from wordcast.llm.words import TokenizedTexts
from wordcast.operators.joins import skew_safe_join
from wordcast.operators.ranking import with_preceding_sums
from wordcast.runtime.scratch import materialize, materialize_with_totals, scratch_scope

_TOKENS_PER_TASK = 1 << 25
# At this many tokens, a task's input text is about as large as the gradient table it outputs.
_MIN_TOKENS_PER_TASK = 1 << 21


@dataclass(frozen=True)
class LanguageModel:
    """A trained class-based language model.

    `vocabulary` holds `word, n` for all training tokens, and `frequent` holds its most frequent
    rows. The end-of-text token is the empty string. `class_mass` is the sum of n + 1 over the words
    in each class, plus 1 reserved for out-of-vocabulary words.
    """

    vocabulary: DataFrame
    frequent: pa.Table
    n_tokens: int
    n_words: int
    class_mass: np.ndarray
    maxent: MaxEntModel


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    hash_bits: int = 18,
    n_rounds: int = 6,
    broadcast_words: int = 1 << 19,
) -> LanguageModel:
    """Build the vocabulary of `docs` and train the weights for one epoch of `n_rounds` batches.

    In each round, all tasks compute gradients against the same weights. Spark sums the gradients,
    and each weight is updated once with its own step size, so partitioning affects the model only
    through rounding. The weight table takes 2 ** `hash_bits` * 64 bytes. `broadcast_words` affects
    only the query plan.
    """
    partial_counts = batches.map_texts(
        docs, text_col, "word string, n long", _count_words, 16 << 20
    )
    vocabulary = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    frequent = _collect_frequent_words(vocabulary, broadcast_words)
    classes = _build_balanced_classes(vocabulary)
    n_tokens, n_words = _compute_class_totals(vocabulary, classes)
    class_mass = n_tokens + n_words + (np.arange(N_CLASSES) <= len(classes.boundaries))

    maxent = MaxEntModel.untrained(classes, class_mass, hash_bits)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = tasks_for_round(int(n_tokens.sum()) // n_rounds, n_cores)
    cumulative_expected = np.zeros_like(maxent.weights)
    for round_idx in range(n_rounds):
        round_docs = docs.where(pmod(xxhash64(text_col), n_rounds) == round_idx)
        counts = _compute_gradient(round_docs, text_col, maxent, n_tasks)
        maxent = maxent.stepped(counts, cumulative_expected)
        cumulative_expected += counts[1]
    totals = int(n_tokens.sum()), int(n_words.sum())
    return LanguageModel(vocabulary, frequent, *totals, class_mass, maxent)


def tasks_for_round(n_tokens: int, n_cores: int) -> int:
    """Return the number of tasks to use for a training round of `n_tokens`.

    Every task outputs a full gradient table, so idle cores are used only if there is enough text
    to justify it. Network traffic then scales with corpus size rather than cluster size.
    """
    max_useful_tasks = max(math.ceil(n_tokens / _MIN_TOKENS_PER_TASK), 2)
    return max(min(max_useful_tasks, n_cores), n_tokens // _TOKENS_PER_TASK)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `id_col, n_tokens, n_known, unigram_log10, log10_probability` for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    `n_known` counts the tokens seen in training, and `unigram_log10` is a baseline score from an
    add-one unigram model. A null or blank text has only the end-of-text token. Rows with null or
    duplicate ids are scored independently, and texts are never truncated. Other columns are
    ignored, and empty input gives empty output. A model trained on an empty corpus has an empty
    vocabulary and scores every text as 0.
    """
    hashes = words_to_tokens(model.frequent["word"].combine_chunks()).hashes
    broadcast_scorer = docs.sparkSession.sparkContext.broadcast(
        _Scorer(
            model.maxent,
            np.log10(np.maximum(model.class_mass, 1)),
            pd.Index(hashes),
            np.append(np.log10(model.frequent["n"].to_numpy() + 1), 0),
        )
    )
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    scored = batches.with_text_columns(
        texts, "text", _Scorer.COLUMNS, lambda batch: broadcast_scorer.value(batch)
    )
    scored = materialize(
        scored.drop("text").withColumn("row", monotonically_increasing_id())
    )

    rare_words = scored.select("row", explode("rare_words").alias("word"))
    rare_totals = (
        skew_safe_join(rare_words, model.vocabulary, ["word"])
        .groupBy("row")
        .agg(count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("rare_logs"))
    )
    log_count_sum = col("frequent_logs") + coalesce("rare_logs", lit(0.0))
    log_total = math.log10(model.n_tokens + model.n_words + 1)
    return skew_safe_join(
        scored.drop("rare_words"), rare_totals, ["row"], "left"
    ).select(
        col("id").alias(id_col),
        "n_tokens",
        expr("n_frequent + coalesce(n_rare, 0)").alias("n_known"),
        (log_count_sum - col("n_tokens") * log_total).alias("unigram_log10"),
        (log_count_sum + col("class_logs")).alias("log10_probability"),
    )


@dataclass(frozen=True)
class _Scorer:
    """Computes partial scores per text from the broadcast model and lists rare words to join."""

    COLUMNS = (
        "n_tokens long, class_logs double, n_frequent long, frequent_logs double, "
        "rare_words array<string>"
    )

    maxent: MaxEntModel
    log_class_mass: np.ndarray
    frequent: pd.Index
    log_counts: np.ndarray

    def __call__(self, texts: pa.Array) -> Columns:
        tokens = tokenize_texts(texts)
        class_ids = self.maxent.classes.of(tokens)
        log_probs = (
            self.maxent.log10_probabilities(tokens, class_ids)
            - self.log_class_mass[class_ids]
        )
        word_ids = self.frequent.get_indexer(tokens.hashes)
        rare_idx = np.flatnonzero(word_ids < 0)
        offsets = np.searchsorted(rare_idx, tokens.offsets)
        rare_words = TokenizedTexts(
            tokens.data, tokens.starts[rare_idx], tokens.ends[rare_idx], offsets
        )
        return (
            tokens.counts,
            np.add.reduceat(log_probs, tokens.offsets[:-1]),
            tokens.counts - rare_words.counts,
            np.add.reduceat(self.log_counts[word_ids], tokens.offsets[:-1]),
            batches.list_array(offsets, rare_words.strings()),
        )


def _count_words(slices: Iterator[pa.Array]) -> Iterator[Columns]:
    for texts in slices:
        words = pa.chunked_array(
            tokenize_texts(chunk).strings() for chunk in batches.iter_text_slices(texts)
        )
        yield words.value_counts().flatten()


def _collect_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect the most frequent words, using the lowest count cutoff that keeps at most `limit`."""
    # N tokens have at most sqrt(2 N) distinct counts, and only the top `limit` counts are needed.
    histogram = (
        vocabulary.groupBy("n").count().orderBy(desc("n")).limit(limit).toArrow()
    )
    valid_cutoffs = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    is_frequent = (
        col("n") >= int(valid_cutoffs[-1]) if len(valid_cutoffs) else lit(False)
    )
    return vocabulary.where(is_frequent).toArrow()


def _build_balanced_classes(vocabulary: DataFrame) -> WordClasses:
    """Range-partition the vocabulary by word prefix into classes with similar token counts.

    A very frequent prefix is capped at the mass of two classes, which gives it a class of its own.
    """
    prefix = rpad(col("word").cast("binary"), KEY_BYTES, lit(b"\0")).alias("key")
    with scratch_scope(vocabulary.sparkSession):
        prefix_counts, (total,) = materialize_with_totals(
            vocabulary.groupBy(prefix).agg(F.sum("n").alias("n")), F.sum("n")
        )
        top_prefixes = prefix_counts.orderBy(desc("n")).take(N_CLASSES + 1)
        if len(top_prefixes) <= N_CLASSES:
            return WordClasses.opening_with(sorted(row.key for row in top_prefixes))
        capped_total = total
        for _ in range(32):
            cap = 2 * capped_total // N_CLASSES + 1
            capped_total = total - sum(max(row.n - cap, 0) for row in top_prefixes)
        mass = least("n", lit(cap))
        class_id = floor((col("before") + mass / 2) * N_CLASSES / capped_total)
        cumulative = with_preceding_sums(prefix_counts, [], ["key"], {"before": mass})
        lower_bounds = (
            cumulative.groupBy(class_id).agg(F.min("key").alias("key")).collect()
        )
    return WordClasses.opening_with(sorted(row.key for row in lower_bounds))


def _compute_class_totals(vocabulary: DataFrame, classes: WordClasses) -> np.ndarray:
    """Return the token count and the distinct word count of each class."""

    def assign_classes(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in partition:
            yield classes.of(words_to_tokens(batch["word"].cast(pa.string()))), batch[
                "n"
            ]

    classified = batches.map_batches(
        vocabulary, "class_no long, n long", assign_classes
    )
    class_ids, *sums = (
        classified.groupBy("class_no").agg(F.sum("n"), count("*")).toArrow().columns
    )
    totals = np.zeros((2, N_CLASSES), np.int64)
    totals[:, class_ids.to_numpy()] = [column.to_numpy() for column in sums]
    return totals


def _compute_gradient(
    docs: DataFrame, text_col: str, maxent: MaxEntModel, n_tasks: int
) -> np.ndarray:
    """Return the observed and expected feature counts for every weight, summed over all texts."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(maxent)

    def accumulate_gradient(counts: np.ndarray, texts: pa.Array) -> None:
        broadcast_model.value.add_gradient(counts, tokenize_texts(texts))

    shape = (2, *maxent.weights.shape)
    counts = sum_over_texts(
        docs, text_col, shape, accumulate_gradient, rounded=True, n_tasks=n_tasks
    )
    broadcast_model.destroy()
    return counts
