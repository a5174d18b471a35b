"""Prepare a training corpus: filter, deduplicate, decontaminate and tokenise the documents.

    spark-submit --py-files wordcast.zip corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the output of the previous one, and all but the last preserve the input columns,
regardless of their names. Every stage processes texts of any length without truncation and returns
no rows for empty input. `data_dir` contains the `documents`, `labels` and `benchmark` tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wordcast.llm import bpe, decontamination, language_id, minhash_dedup, quality
from wordcast.llm.examples import in_fold
from wordcast.llm.tables import get_default_tokenizer_path, read_table
from wordcast.runtime import files
from wordcast.runtime.scratch import materialize, release
from wordcast.runtime.session import get_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with mostly low-quality lines, using the model `quality_scores` evaluates.

    Null and blank texts are dropped, and a score of exactly 0.5 is kept. The filter depends only
    on the text, so duplicate rows get the same result and null ids are allowed. Training needs both
    good and bad labelled documents; otherwise the stage warns and passes all rows through.
    """
    labels = read_table(spark, data_dir, "labels").where(~in_fold("doc_id", 3, 1))
    return quality.drop_low_quality(docs, quality.train_quality_model(docs, labels))


def keep_clear_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that compression-based language identification cannot clearly classify.

    Null texts, texts without letters and ties between languages are dropped. Classification ignores
    the row's own `lang`, so it may be null or invalid, and duplicate rows get the same result. If
    no language profile can be trained, the stage warns and passes all rows through.
    """
    profiles = language_id.train_language_profiles(docs.where(~in_fold("doc_id", 4, 2)))
    return language_id.drop_unidentified(docs, profiles)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles.

    Each group keeps the row with the smallest id, nulls last. Only one row is kept among ties or
    exact duplicates. Null and blank texts never count as duplicates and are kept. Five-word
    shingles are specific to a text: a near-duplicate can differ in at most about one word in 45.
    """
    return minhash_dedup.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words.

    Null texts and texts without words are kept, and an empty benchmark drops nothing. Each row is
    evaluated on its own text, even if its id is null or duplicated.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each document's text with its `token_ids` and `n_tokens`.

    All rows are kept, including duplicates. A null or empty text has no tokens, and existing
    `token_ids` and `n_tokens` columns are overwritten.
    """
    return bpe.encode(docs, get_default_tokenizer_path()).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_clear_language),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to `documents`, materializing each result in the shared scratch space."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        release(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the tokenised documents")
    args = parser.parse_args()
    spark = get_session("corpus pipeline")
    output_path = files.require_new_path(spark, args.output)
    run(spark, args.data_dir).write.parquet(output_path)


if __name__ == "__main__":
    main()
