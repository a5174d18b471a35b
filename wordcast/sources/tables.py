"""Schemas and readers for the input tables, stored as `<name>.parquet` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordcast.runtime.files import join_path

SCHEMAS = {
    "corpus_lines": "line_id bigint, subcorpus string, line string",
    "corpus_additions": (
        "line_id bigint, delivery_no int, arrived_at timestamp, subcorpus string, line string"
    ),
    "stop_words": "word string",
    "stage_lines": "folder string, line string",
    "model_lines": "line string",
    "passages": "passage_id bigint, volume_id bigint, pub_year int, subcorpus string, body string",
    "typing_log": (
        "request_id bigint, user_id bigint, typed_at timestamp, arrived_at timestamp, "
        "left_text string, typed_prefix string, chosen_word string"
    ),
    "documents": "doc_id bigint, text string, lang string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        join_path(data_dir, f"{table_name}.parquet")
    )


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in `input_dir`, using the schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
