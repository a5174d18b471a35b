"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

Training labels are per document, and each line inherits its document's label. With one document per
chain, the CRF would never see a label transition and would learn to classify whole documents, so
each training chain concatenates several documents.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, size

from wordcast.llm.batches import Columns, with_text_columns, filter_by_text, list_array
from wordcast.llm.crf import ChainCrf
from wordcast.llm.examples import sample_labelled_examples
from wordcast.llm.line_features import (
    N_FEATURES,
    LineFeatures,
    get_sequence_positions,
    add_neighbour_features,
)
from wordcast.runtime.scratch import materialize, release

_DOCUMENTS_PER_CHAIN = 4
# Prevents a feature that is nearly constant in the sample from dominating on data where it varies.
_MIN_FEATURE_SCALE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A CRF over line features, standardised by their mean (`centre`) and scale (`spread`).

    `n_lines` holds the number of bad and good training lines, in that order.
    """

    centre: np.ndarray
    spread: np.ndarray
    field: ChainCrf
    n_lines: tuple[int, int]

    def assess(self, texts: pa.Array) -> Columns:
        """Return each text's line marginals, and their mean weighted by line length."""
        lines = LineFeatures.of(texts)
        n_lines = np.diff(lines.offsets)
        positions = get_sequence_positions(n_lines)
        text_idx = np.repeat(np.arange(len(texts)), n_lines)
        features = add_neighbour_features(
            (lines.features - self.centre) / self.spread, positions
        )
        good_probs = self.field.marginals(features, positions)
        good_bytes = np.bincount(text_idx, good_probs * lines.sizes, len(texts))
        total_bytes = np.bincount(text_idx, lines.sizes, len(texts))
        return list_array(lines.offsets, good_probs), good_bytes / np.maximum(
            total_bytes, 1
        )


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 4_000,
    sample_lines: int = 1 << 17,
) -> QualityModel:
    """Fit the CRF on a sample of labelled documents.

    Up to `max_examples` documents are added in pseudo-random order, skipping any that would push
    the total line count over `sample_lines`. Documents are never truncated. With no training
    examples, the model assigns every line a probability of 0.5.
    """

    def extract_features(texts: pa.Array) -> Columns:
        lines = LineFeatures.of(texts)
        return [list_array(lines.offsets * N_FEATURES, lines.features.ravel())]

    sample_df = sample_labelled_examples(
        docs_df, labels_df, label_col, max_examples, id_col, text_col
    )
    features_df = with_text_columns(
        sample_df, "text", "features array<float>", extract_features
    )
    examples_df = materialize(
        features_df.select(
            F.hash("text").alias("shuffled"), "label", "features"
        ).withColumns(
            {
                "row": monotonically_increasing_id(),
                "n_lines": size("features") / N_FEATURES,
            }
        )
    )
    example_sizes = sorted(
        examples_df.select("shuffled", "label", "n_lines", "row").collect()
    )
    remaining_lines = sample_lines
    skipped_row_ids = []
    for example in example_sizes:
        if example.n_lines <= remaining_lines:
            remaining_lines -= example.n_lines
        else:
            skipped_row_ids.append(example.row)
    train_table = examples_df.where(~col("row").isin(skipped_row_ids)).toArrow()
    release(examples_df)
    return _fit_model(
        train_table.sort_by([("shuffled", "ascending"), ("label", "ascending")])
    )


def score_quality(
    docs_df: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add `line_quality`, a probability for each non-blank line, and `quality` from 0 to 1.

    Null or blank text has no lines and a quality of 0. Each row is scored independently on its full
    text, so duplicate rows get the same score. Existing columns with these names are overwritten,
    and empty input produces empty output.
    """
    return with_text_columns(
        docs_df, text_col, "line_quality array<double>, quality double", model.assess
    )


def drop_low_quality(
    docs_df: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    min_quality: float = 0.5,
) -> DataFrame:
    """Keep rows whose `score_quality` score is at least `min_quality`, preserving all columns.

    A model that was not trained on both good and bad lines cannot distinguish them. In that case,
    warn and return the input unfiltered.
    """
    if not all(model.n_lines):
        warnings.warn(
            "no good and bad examples to learn from; all documents stay", stacklevel=2
        )
        return docs_df
    return filter_by_text(
        docs_df, text_col, lambda texts: model.assess(texts)[1] >= min_quality
    )


def _fit_model(examples: pa.Table) -> QualityModel:
    features = pc.list_flatten(examples["features"]).to_numpy().reshape(-1, N_FEATURES)
    n_lines = pc.list_value_length(examples["features"]).to_numpy() // N_FEATURES
    labels = np.repeat(examples["label"].to_numpy().astype(np.int64), n_lines)
    chain_idx = np.arange(len(examples)) // _DOCUMENTS_PER_CHAIN
    positions = get_sequence_positions(np.bincount(chain_idx, n_lines).astype(np.int64))
    mean = np.zeros(N_FEATURES)
    scale = np.ones(N_FEATURES)
    if len(features):
        mean = features.mean(axis=0, dtype=np.float64)
        scale = np.maximum(features.std(axis=0, dtype=np.float64), _MIN_FEATURE_SCALE)
    standardised = add_neighbour_features((features - mean) / scale, positions)
    crf = ChainCrf.fit(standardised, labels, positions)
    return QualityModel(
        mean, scale, crf, tuple(np.bincount(labels, minlength=2).tolist())
    )
