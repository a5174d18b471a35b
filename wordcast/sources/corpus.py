"""I/O for corpus files (`w1 w2 w3<TAB>year<TAB>match_count<TAB>volume_count`) and stop words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    lit,
    ltrim,
    split,
    substring,
)

from wordcast.functions.text import words
from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.sources.lines import Paths, as_list, read_lines, trigram_text, write_lines


def read_sequence_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the values of LongWritable/Text SequenceFiles into a `line` column, ignoring the keys.

    `SparkContext.sequenceFile` would serialize every line to a Python worker and back. Spark's
    Java API converts each value to a row with its byte buffer and length inside the JVM.
    """
    hadoop_io = spark._jvm.org.apache.hadoop.io
    key_class = hadoop_io.LongWritable().getClass()
    text_class = hadoop_io.Text().getClass()
    values = spark._jsc.sequenceFile(
        ",".join(as_list(paths)), key_class, text_class
    ).values()
    buffers = DataFrame(spark._jsparkSession.createDataFrame(values, text_class), spark)
    return buffers.select(
        substring("bytes", 1, col("length")).cast("string").alias("line")
    )


CORPUS_FORMATS = {"text": read_lines, "sequencefile": read_sequence_files}


def read_corpus(
    spark: SparkSession, paths: Paths, corpus_format: str = "text"
) -> DataFrame:
    """Read the raw lines of a corpus in one of the `CORPUS_FORMATS`."""
    if corpus_format not in CORPUS_FORMATS:
        raise ValueError(
            f"corpus format must be one of {list(CORPUS_FORMATS)}: {corpus_format!r}"
        )
    return CORPUS_FORMATS[corpus_format](spark, paths)


def read_stop_words(spark: SparkSession, paths: Paths | None) -> DataFrame:
    """Read whitespace-separated words into a `word` column. Return no rows if `paths` is None."""
    if paths is None:
        return spark.range(0).select(lit("").alias("word"))
    return read_lines(spark, paths).select(explode(words("line")).alias("word"))


def write_corpus(records: DataFrame, path: str) -> None:
    """Write yearly trigram counts as corpus files. A null year is written as an empty field."""
    year = coalesce(col("pub_year").cast("string"), lit(""))
    line = concat_ws("\t", trigram_text(), year, "match_count", "volume_count")
    write_lines(records, line, path)


def read_exported_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_corpus` as is, without the filters applied in a model build."""
    fields = read_lines(spark, path).select(
        split(ltrim("line"), "[ \t]").alias("fields")
    )
    column_types = {
        **dict.fromkeys(TRIGRAM_KEYS, "string"),
        "pub_year": "int",
        "match_count": "bigint",
        "volume_count": "bigint",
    }
    return fields.select(
        *(
            get("fields", i).try_cast(column_types[name]).alias(name)
            for i, name in enumerate(column_types)
        )
    )
