"""Batch jobs that each run an operator on a table in a data directory and return per-row results.

Jobs that train a model exclude a fixed fold of the documents from training and flag it in
`held_out`, so their output can be used for model evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, length, lit, sha2, size

from wordcast.llm import (
    bpe,
    language_id,
    language_model,
    page_archive,
    quality,
    toxicity,
)
from wordcast.llm.decontamination import find_contamination
from wordcast.llm.embedding_dedup import find_near_duplicate_vectors
from wordcast.llm.exact_dedup import exact_duplicate_groups
from wordcast.llm.examples import in_fold
from wordcast.llm.main_text import extract_main_text
from wordcast.llm.minhash_dedup import find_near_duplicate_groups
from wordcast.llm.tables import get_default_tokenizer_path, read_table
from wordcast.runtime.scratch import resolve_output_path


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC, with duplicate payloads as revisit records, and list the archive."""
    path = resolve_output_path(spark, output)
    page_archive.write_pages(read_table(spark, data_dir, "pages"), path)
    return page_archive.list_pages(spark, path)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 13-gram shared with a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings connected by a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical texts, flag the largest id per group as kept, and report text digests."""
    digest = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", digest)
    return exact_duplicate_groups(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents connected by a word-bigram Jaccard similarity >= 0.8."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, including obfuscated spellings."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    train_labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored_df = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, train_labels)
    )
    return _decisions(scored_df, held_out, col("toxicity"), threshold=0.7)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report the token count and digests of both forms."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, tokenizer_file or get_default_tokenizer_path(), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a corpus model and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 7, 2)
    model = language_model.train_language_model(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_log10").alias("base_score"),
        col("log10_probability").alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by the fraction of its text in high-quality lines."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    train_labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored_df = quality.score_quality(
        docs, quality.train_quality_model(docs, train_labels)
    )
    return _decisions(scored_df, held_out, col("quality"), threshold=0.5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language and flag low-confidence predictions as rejected."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    profiles = language_id.train_language_profiles(docs.where(~held_out))
    return language_id.identify_language(docs, profiles).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        col("language_confidence").alias("score"),
        col("language_rejected").alias("rejected"),
    )


def _decisions(
    scored_df: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    predicted = (score >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )
