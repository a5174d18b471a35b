"""Build a corpus of yearly trigram counts from raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.operators.sequences import explode_word_windows


def yearly_trigram_counts(passages_df: DataFrame) -> DataFrame:
    """Count each trigram's occurrences and distinct volumes per year, stop words included."""
    occurrences_df = explode_word_windows(
        passages_df.select("pub_year", "volume_id", "body"), "body", TRIGRAM_KEYS
    )
    return occurrences_df.groupBy(*TRIGRAM_KEYS, "pub_year").agg(
        count("*").alias("match_count"),
        count_distinct("volume_id").alias("volume_count"),
    )
