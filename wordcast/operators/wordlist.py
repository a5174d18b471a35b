"""Membership tests against a word list, such as the stop word list."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from wordcast.operators.joins import skew_safe_join

MAX_INLINE_WORDS = 1000


class WordList:
    """An exact-match lookup against the `word` column of a table.

    Lists of up to `max_inline` words are inlined as an `IN` predicate, which is evaluated as a
    hash set during the scan and avoids a shuffle. Longer lists use a join.
    """

    def __init__(self, words: DataFrame, max_inline: int = MAX_INLINE_WORDS) -> None:
        self.words = words.select("word").where(col("word").isNotNull())
        self._max_inline = max_inline

    @cached_property
    def _inline(self) -> str | None:
        """The words as SQL literals, hex-encoded to avoid escaping; None if there are too many."""
        rows = self.words.take(self._max_inline + 1)
        if len(rows) > self._max_inline:
            return None
        return ", ".join(
            f"CAST(X'{row.word.encode().hex()}' AS STRING)" for row in rows
        )

    def mark(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add a non-null boolean flag `<column>_listed` for each of `columns`."""
        if self._inline == "":
            return df.withColumns({f"{name}_listed": lit(False) for name in columns})
        if self._inline is not None:
            flag_exprs = {
                f"{name}_listed": expr(
                    f"`{name}` IS NOT NULL AND `{name}` IN ({self._inline})"
                )
                for name in columns
            }
            return df.withColumns(flag_exprs)
        for name in columns:
            flag_column = f"{name}_listed"
            lookup = self.words.distinct().withColumn(flag_column, lit(True))
            df = skew_safe_join(df, lookup, {name: "word"}, "left").fillna(
                {flag_column: False}
            )
        return df

    def exclude(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Drop the rows that have a listed word in any of `columns`."""
        flag_columns = [f"{name}_listed" for name in columns]
        return (
            self.mark(df, columns)
            .where(f"NOT ({' OR '.join(flag_columns)})")
            .drop(*flag_columns)
        )
