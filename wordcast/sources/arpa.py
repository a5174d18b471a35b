"""Read and write back-off models in the ARPA text format used by speech decoders and keyboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_first,
    col,
    concat_ws,
    count_if,
    format_string,
    get,
    inline,
    lit,
    split,
    struct,
)

from wordcast.functions.text import once
from wordcast.sources.lines import read_lines, write_lines

ORDERS = (1, 2, 3)


def write_arpa(entries: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a materialized table of `n`, `ngram`, `log10_prob` and `log10_backoff` as ARPA.

    Concatenating the part files in filename order yields a single ARPA file.
    """
    line = concat_ws("\t", "log10_prob", "ngram", "log10_backoff").alias("line")
    lines = entries.select("n", "ngram", line).unionByName(
        _build_section_markers(entries)
    )
    write_lines(lines, col("line"), path, ["n", asc_nulls_first("ngram")], single_file)


def _build_section_markers(entries: DataFrame) -> DataFrame:
    """Return the header, section titles and end marker, with sort keys that position them."""

    def build_marker(n: int, text: Column) -> Column:
        null_ngram = lit(None).cast("string")
        return struct(lit(n).alias("n"), null_ngram.alias("ngram"), text.alias("line"))

    count_lines = [
        format_string(f"ngram {n}=%d", count_if(col("n") == n)) for n in ORDERS
    ]
    header = entries.agg(concat_ws("\n", lit("\\data\\"), *count_lines).alias("header"))
    markers = [
        build_marker(0, col("header")),
        *(build_marker(n, lit(f"\n\\{n}-grams:")) for n in ORDERS),
        build_marker(ORDERS[-1] + 1, lit("\n\\end\\")),
    ]
    return header.select(inline(array(*markers)))


def read_arpa(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries of a tab-separated ARPA model."""
    fields = read_lines(spark, path).select(once(split("line", "\t")).alias("fields"))
    ngram = get("fields", 1)
    return fields.where(ngram.isNotNull()).select(
        array_size(split(ngram, " ")).alias("n"),
        ngram.alias("ngram"),
        get("fields", 0).cast("double").alias("log10_prob"),
        get("fields", 2).cast("double").alias("log10_backoff"),
    )
