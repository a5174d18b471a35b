"""Column expressions for tokenizing text and strictly parsing numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    explode,
    lit,
    regexp_extract_all,
    substring,
    when,
)

_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))
_NON_SPACE_WHITESPACE = "\t\n\v\f\r"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_YEAR_PATTERN = r"\A[0-9]{4}\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def once(value: Column) -> Column:
    """Evaluate an expensive expression only once per row.

    The optimiser inlines a column's expression into every filter that references it. It cannot
    inline through a generator, so a single-element explode acts as an optimisation barrier.
    """
    return explode(array(value))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def normalize_whitespace(text: Column) -> Column:
    """Trim and collapse whitespace to single spaces. Already normalised text skips the regex."""
    needs_normalizing = text.startswith(" ") | text.endswith(" ")
    for separator in ("  ", *_NON_SPACE_WHITESPACE):
        needs_normalizing |= text.contains(separator)
    return when(needs_normalizing, array_join(words(text), " ")).otherwise(text)


def trim_space_and_controls(text: Column) -> Column:
    """Strip all characters up to U+0020 from both ends. Already trimmed text is not copied."""
    needs_trim = (text < "!") | (substring(text.cast("binary"), -1, 1) < lit(b"!"))
    return when(needs_trim, btrim(text, lit(_SPACE_AND_CONTROLS))).otherwise(text)


def parse_integer(text: Column, sql_type: str) -> Column:
    """Parse optionally signed ASCII digits; return null if invalid or outside `sql_type`'s range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type).cast("bigint"))


def parse_year(text: Column) -> Column:
    """Parse a year of exactly four ASCII digits; return null if invalid."""
    return when(text.rlike(_YEAR_PATTERN), text.try_cast("int"))


def parse_finite_decimal(text: Column) -> Column:
    """Parse a finite decimal number such as `0.25` or `1.0E-5`; return null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
