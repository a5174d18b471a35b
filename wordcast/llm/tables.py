"""Input helpers for the table jobs: read Parquet tables and locate the tokenizer file."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from wordcast.runtime.files import join_path

TOKENIZER_NAME = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def get_default_tokenizer_path() -> str:
    """Return the tokenizer file's URI under `$TOKENIZER_DIR`, a URI or a local directory."""
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"name a tokenizer file, or set TOKENIZER_DIR to find {TOKENIZER_NAME}"
        )
    uri = (
        tokenizer_dir
        if urlparse(tokenizer_dir).scheme
        else f"file://{os.path.abspath(tokenizer_dir)}"
    )
    return join_path(uri, TOKENIZER_NAME)
