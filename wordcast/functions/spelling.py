"""Normalize word variants that differ in diacritics, directional marks or ASCII case."""

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

_DROPPED_CATEGORIES = ("Mn", "Cf")
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def normalize_spelling(word: Column | str) -> Column:
    """Decompose (NFD), drop non-spacing marks and format characters, and lowercase ASCII letters.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF that normalizes each
    distinct word once per Arrow batch. The UDF is nested so that executors do not need this
    package installed.
    """

    def normalize_text(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text)
        base_chars = (
            c for c in decomposed if unicodedata.category(c) not in _DROPPED_CATEGORIES
        )
        return "".join(base_chars).translate(_ASCII_LOWER)

    @pandas_udf("string")
    def normalize_batch(batch: pd.Series) -> pd.Series:
        normalized_by_text = {
            text: normalize_text(text) for text in set(batch.dropna())
        }
        return batch.map(normalized_by_text.get)

    return normalize_batch(word)
