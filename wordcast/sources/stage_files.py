"""Read and write the intermediate text files passed between build stages.

total    total words:<TAB>c0
context  w1 w2 w3<TAB>c1, c2, n3
target   w1 w2 w3<TAB>c0, n1, n2, n3
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    concat_ws,
    count,
    get,
    lit,
    split,
    substring_index,
    when,
)

from wordcast.functions.text import once
from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.operators.records import split_trigrams
from wordcast.operators.stats import (
    ALL_COUNT_COLUMNS,
    CONTEXT_COUNT_COLUMNS,
    TARGET_COUNT_COLUMNS,
)
from wordcast.sources.lines import read_lines, trigram_text, write_lines

COUNT_COLUMNS_BY_SIDE = {
    "context": CONTEXT_COUNT_COLUMNS,
    "target": TARGET_COUNT_COLUMNS,
}
TOTAL_LABEL = "total words:"
_TOTAL_LINE_PATTERN = re.compile(rf"{TOTAL_LABEL}\s*([+-]?[0-9]+)\s*")
_NUMBER_PATTERN = r" *[+-]?[0-9]+ *"
_STATS_LINE_PATTERN = rf"\A[^\t]*\t{_NUMBER_PATTERN}(,{_NUMBER_PATTERN}){{2,3}}\z"


def write_total(total: DataFrame, path: str) -> None:
    """Write the total word count of the corpus. An empty corpus produces an empty file."""
    write_lines(total, concat_ws("\t", lit(TOTAL_LABEL), "c0"), path)


def read_total(spark: SparkSession, path: str) -> DataFrame:
    """Read the total word count as `c0`, failing fast if the file is missing or malformed."""
    lines = [row.line for row in read_lines(spark, path).take(2)]
    if not lines:
        return spark.range(0).toDF("c0")
    match = _TOTAL_LINE_PATTERN.fullmatch(lines[0])
    if len(lines) > 1 or match is None or int(match[1]).bit_length() > 63:
        raise ValueError(f"{path} must hold the one line '{TOTAL_LABEL}<TAB>number'")
    return spark.range(1, numPartitions=1).select(
        lit(int(match[1])).cast("bigint").alias("c0")
    )


def write_stats(stats: DataFrame, side: str, path: str) -> None:
    """Write the `context` or `target` statistics of each trigram."""
    line = concat_ws(
        "\t", trigram_text(), concat_ws(", ", *COUNT_COLUMNS_BY_SIDE[side])
    )
    write_lines(stats, line, path)


def load_stats(lines: DataFrame) -> DataFrame:
    """Parse stage lines into one typed row per `side` and trigram, skipping invalid lines.

    The side is inferred from the number of values in a line, not from its directory. Duplicates
    are counted in `n_lines` and resolved by keeping the lexicographically largest array of counts.
    Count columns that do not apply to a side are null.
    """
    deduplicated = (
        _parse_valid_lines(lines)
        .groupBy("side", *TRIGRAM_KEYS)
        .agg(F.max("numbers").alias("numbers"), count("*").alias("n_lines"))
    )
    count_cols = [
        when(col("side") == "context", _extract_count("numbers", "context", name))
        .otherwise(_extract_count("numbers", "target", name))
        .alias(name)
        for name in sorted(ALL_COUNT_COLUMNS)
    ]
    return deduplicated.select("side", *TRIGRAM_KEYS, *count_cols, "n_lines")


def load_side(lines: DataFrame, side: str) -> DataFrame:
    """Parse the lines that `write_stats` wrote for one side, without deduplicating them."""
    count_cols = [
        _extract_count("numbers", side, name).alias(name)
        for name in COUNT_COLUMNS_BY_SIDE[side]
    ]
    return (
        _parse_valid_lines(lines)
        .where(col("side") == side)
        .select(*TRIGRAM_KEYS, *count_cols)
    )


def load_both_sides(lines: DataFrame) -> DataFrame:
    """Pivot the deduplicated counts of both sides into one row per trigram, in a single shuffle.

    `n3` comes from the context side and `target_n3` from the target side. `context_conflict` and
    `target_conflict` flag conflicting duplicates on a side, and are null if that side is missing.
    """
    aggregates = []
    for side in COUNT_COLUMNS_BY_SIDE:
        side_counts = when(col("side") == side, col("numbers"))
        has_conflict = F.max(side_counts) != F.min(side_counts)
        aggregates += [
            F.max(side_counts).alias(side),
            has_conflict.alias(f"{side}_conflict"),
        ]
    pivoted = _parse_valid_lines(lines).groupBy(*TRIGRAM_KEYS).agg(*aggregates)
    return pivoted.select(
        *TRIGRAM_KEYS,
        *(
            _extract_count("context", "context", name).alias(name)
            for name in CONTEXT_COUNT_COLUMNS
        ),
        *(
            _extract_count("target", "target", name).alias(name)
            for name in ("c0", "n1", "n2")
        ),
        _extract_count("target", "target", "n3").alias("target_n3"),
        *(f"{side}_conflict" for side in COUNT_COLUMNS_BY_SIDE),
    )


def load_joined_stats(lines: DataFrame) -> DataFrame:
    """Return all six counts for each trigram that is present on both sides."""
    return load_both_sides(lines).select(*TRIGRAM_KEYS, *ALL_COUNT_COLUMNS).dropna()


def _parse_valid_lines(lines: DataFrame) -> DataFrame:
    counts = split(substring_index("line", "\t", -1), ",").try_cast("array<bigint>")
    n_counts = array_size("numbers")
    parsed = (
        lines.where(col("line").rlike(_STATS_LINE_PATTERN))
        .select(
            substring_index("line", "\t", 1).alias("ngram"),
            once(counts).alias("numbers"),
        )
        .where(array_size(array_compact("numbers")) == n_counts)
    )
    side = when(n_counts == len(CONTEXT_COUNT_COLUMNS), "context").otherwise("target")
    return split_trigrams(parsed).select(side.alias("side"), *TRIGRAM_KEYS, "numbers")


def _extract_count(array_col: str, side: str, count_name: str) -> Column:
    side_cols = COUNT_COLUMNS_BY_SIDE[side]
    return (
        get(array_col, side_cols.index(count_name))
        if count_name in side_cols
        else lit(None)
    )
