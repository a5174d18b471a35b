"""Parse raw corpus lines into typed trigram records.

Each line has the format `w1 w2 w3<TAB>year<TAB>match_count<TAB>volume_count`. The operators
preserve other input columns, require no shuffle, and support batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, get, split, when

from wordcast.functions.text import (
    once,
    parse_integer,
    parse_year,
    trim_space_and_controls,
    words,
)
from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.operators.wordlist import WordList

MIN_FIELDS = 4


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each `line` into `ngram`, `pub_year`, `match_count`, `volume_count` and `n_fields`.

    No rows are dropped: missing or malformed fields are set to null.
    """
    return (
        lines.withColumn(
            "_fields", once(split(trim_space_and_controls(col("line")), "\t"))
        )
        .withColumn("match_count", once(parse_integer(get("_fields", 2), "int")))
        .withColumns(
            {
                "ngram": get("_fields", 0),
                "pub_year": parse_year(get("_fields", 1)),
                "volume_count": parse_integer(get("_fields", 3), "int"),
                "n_fields": array_size("_fields"),
            }
        )
        .drop("_fields")
    )


def drop_malformed(records: DataFrame) -> DataFrame:
    """Keep records with all four fields and a valid count. Year and volumes are not validated."""
    return records.where(
        (col("n_fields") >= MIN_FIELDS) & col("match_count").isNotNull()
    )


def split_trigrams(records: DataFrame) -> DataFrame:
    """Keep the records whose `ngram` has exactly three words and add them as `w1`, `w2`, `w3`."""
    return (
        _with_words(records).where(col("n_words") == len(TRIGRAM_KEYS)).drop("n_words")
    )


def parse_trigram_records(lines: DataFrame) -> DataFrame:
    """Parse lines into well-formed trigram records, without filtering stop words."""
    return split_trigrams(drop_malformed(parse_records(lines)))


def parse_valid_records(lines: DataFrame, stop_words: WordList) -> DataFrame:
    """Return the records used to build a model: well-formed trigrams with no stop words."""
    return stop_words.exclude(parse_trigram_records(lines), TRIGRAM_KEYS)


def filter_dated_records(valid_records: DataFrame) -> DataFrame:
    """Keep records with a non-null publication year and a positive count."""
    return valid_records.where(col("pub_year").isNotNull() & (col("match_count") > 0))


def get_rejected_records(lines: DataFrame, stop_words: WordList) -> DataFrame:
    """Return the rows that `parse_valid_records` drops, with their rejection `reason`."""
    return with_rejection_reason(lines, stop_words).dropna(subset="reason")


def with_rejection_reason(lines: DataFrame, stop_words: WordList) -> DataFrame:
    """Add a `reason` column with the first failed validation rule, or null for valid lines."""
    reason = (
        when(col("line").isNull(), "null_line")
        .when(col("n_fields") < MIN_FIELDS, "few_fields")
        .when(col("match_count").isNull(), "bad_count")
        .when(col("n_words") != len(TRIGRAM_KEYS), "not_trigram")
        .when(col("w1_listed") | col("w2_listed") | col("w3_listed"), "stop_word")
    )
    flagged = stop_words.mark(_with_words(parse_records(lines)), TRIGRAM_KEYS)
    return flagged.select(*lines.columns, reason.alias("reason"))


def _with_words(records: DataFrame) -> DataFrame:
    word_columns = {
        name: get("_words", index) for index, name in enumerate(TRIGRAM_KEYS)
    }
    return (
        records.withColumn("_words", once(words("ngram")))
        .withColumns({**word_columns, "n_words": array_size("_words")})
        .drop("_words")
    )
