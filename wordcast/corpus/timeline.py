"""Corpus statistics by publication year.

Years have four digits, so no window partition or broadcast in this module exceeds 10,000 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from wordcast.operators.counts import explode_words
from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.runtime.scratch import materialize


def word_shares_by_year(dated_records: DataFrame, radius: int = 3) -> DataFrame:
    """Return each word's relative frequency per year, raw and smoothed over +/- `radius` years."""
    yearly_counts = materialize(
        dated_records.select(explode_words(), "pub_year", "match_count")
        .groupBy("word", "pub_year")
        .agg(F.sum("match_count").alias("word_count"))
    )
    rolling_window = Window.orderBy("pub_year").rangeBetween(-radius, radius)
    yearly_totals = (
        yearly_counts.groupBy("pub_year")
        .agg(F.sum("word_count").alias("year_total"))
        .withColumn("nearby_total", F.sum("year_total").over(rolling_window))
    )
    rolling_count = F.sum("word_count").over(rolling_window.partitionBy("word"))
    return yearly_counts.join(broadcast(yearly_totals), "pub_year").select(
        "word",
        "pub_year",
        "word_count",
        (col("word_count") / col("year_total")).alias("share"),
        (rolling_count / col("nearby_total")).alias("smoothed_share"),
    )


def growth_by_year(dated_records: DataFrame) -> DataFrame:
    """Count the words and trigrams first seen in each year, with running totals."""
    # One scan yields each trigram's first year and, in rows with null words, all distinct years.
    first_seen = materialize(
        dated_records.withColumn("year", col("pub_year"))
        .groupingSets([TRIGRAM_KEYS, ["year"]], *TRIGRAM_KEYS, "year")
        .agg(F.min("pub_year").alias("pub_year"))
    )
    years = first_seen.where(col("w1").isNull()).select("pub_year")
    trigrams = first_seen.where(col("w1").isNotNull())
    words = (
        trigrams.select(explode_words(), "pub_year")
        .groupBy("word")
        .agg(F.min("pub_year").alias("pub_year"))
    )
    for name, first_occurrences in (("new_words", words), ("new_trigrams", trigrams)):
        yearly_counts = first_occurrences.groupBy("pub_year").agg(
            count("*").alias(name)
        )
        years = years.join(yearly_counts, "pub_year", "left")
    cumulative_window = Window.orderBy("pub_year")
    return years.fillna(0).withColumns(
        {
            "total_words": F.sum("new_words").over(cumulative_window),
            "total_trigrams": F.sum("new_trigrams").over(cumulative_window),
        }
    )
