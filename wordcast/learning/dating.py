"""Estimate a text's publication year using naive Bayes over its words, with one class per decade.

Each decade's word distribution is smoothed over the neighbouring decades and interpolated equally
with the corpus-wide distribution. Relative to the corpus, a word then has non-zero lift only near
the decades in which it occurs, so the model is a sparse table applied with an ordinary join. The
estimate is the posterior median over the decades with lift, which minimises expected absolute error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exp,
    explode,
    lit,
    log,
    log1p,
    posexplode,
    rint,
    sequence,
    struct,
    when,
)

from wordcast.functions.periods import decade_of
from wordcast.operators.counts import explode_words
from wordcast.operators.joins import skew_safe_join
from wordcast.operators.sequences import explode_word_windows
from wordcast.runtime.files import join_path, write_table
from wordcast.runtime.scratch import materialize, release

# Logarithms are stored as fixed-point integers so that sums do not depend on aggregation order.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class PeriodModel:
    """`words` has `word, decade, lift`; `decades` has `decade`, its mean `year` and its `prior`."""

    words: DataFrame
    decades: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> PeriodModel:
        """Load a model saved by `train_period_model`."""
        return cls(
            *(
                spark.read.parquet(join_path(path, name))
                for name in ("words", "decades")
            )
        )


def train_period_model(
    records: DataFrame, output: str, smoothing_radius: int = 2
) -> PeriodModel:
    """Train on trigram records with a `pub_year`, and save the model to the `output` directory.

    Each record counts once regardless of its match count, so no single record can dominate a word's
    distribution. It also contributes, with linearly decaying weight, to up to `smoothing_radius`
    decades on either side.
    """
    counts = materialize(
        records.select(explode_words(), "pub_year")
        .groupBy("word", decade_of("pub_year").alias("decade"))
        .agg(count("*").alias("n"), F.sum("pub_year").alias("years"))
    )
    decades = counts.groupBy("decade").agg(
        F.round(F.sum("years") / F.sum("n")).cast("int").alias("year"),
        _to_fixed_point(log(F.sum("n"))).alias("prior"),
    )
    decades = write_table(decades, join_path(output, "decades"))

    offset = col("offset")
    smoothed = materialize(
        counts.withColumn(
            "offset", explode(sequence(lit(-smoothing_radius), lit(smoothing_radius)))
        )
        .groupBy("word", (col("decade") + 10 * offset).alias("decade"))
        .agg(F.sum(col("n") * (smoothing_radius + 1 - F.abs(offset))).alias("n"))
        .join(decades, "decade", "left_semi")
    )
    word_totals = smoothed.groupBy("word").agg(F.sum("n").alias("in_word"))
    decade_totals = materialize(
        smoothed.groupBy("decade").agg(F.sum("n").alias("in_decade"))
    )
    corpus_probability = col("in_word") / decade_totals.agg(F.sum("in_decade")).scalar()
    lift = log1p(col("n") / col("in_decade") / corpus_probability)
    words = skew_safe_join(
        skew_safe_join(smoothed, word_totals, ["word"]), decade_totals, ["decade"]
    )
    write_table(
        words.select("word", "decade", _to_fixed_point(lift).alias("lift")),
        join_path(output, "words"),
    )
    release(counts, smoothed, decade_totals)
    return PeriodModel.read(records.sparkSession, output)


def estimate_years(
    texts: DataFrame, id_col: str, text_col: str, model: PeriodModel
) -> DataFrame:
    """Return `n_known` and `estimated_year` for each id whose text has an in-vocabulary word.

    Four-digit years span at most 1,000 decades, which bounds the rows per word and per text.
    """
    tokens = explode_word_windows(texts.select(id_col, text_col), text_col, ["word"])
    lifts = model.words.groupBy("word").agg(
        collect_list(struct("decade", "lift")).alias("of")
    )
    decade_lifts = (
        skew_safe_join(tokens.groupBy(id_col, "word").count(), lifts, ["word"])
        .select(id_col, "count", posexplode("of").alias("place", "entry"))
        .groupBy(id_col, "entry.decade")
        .agg(
            F.sum(col("count") * col("entry.lift")).alias("lift"),
            F.sum(when(col("place") == 0, col("count"))).alias("n_known"),
        )
    )
    text_window = Window.partitionBy(id_col)
    score = col("lift") + col("prior")
    cumulative_odds, total_odds = (
        F.sum("odds").over(w) for w in (text_window.orderBy("decade"), text_window)
    )
    return (
        skew_safe_join(decade_lifts, model.decades, ["decade"])
        .withColumn(
            "odds",
            _to_fixed_point(
                exp((score - F.max(score).over(text_window)) / _FIXED_POINT_SCALE)
            ),
        )
        .withColumn("year", when(2 * cumulative_odds >= total_odds, col("year")))
        .groupBy(id_col)
        .agg(F.sum("n_known").alias("n_known"), F.min("year").alias("estimated_year"))
    )


def _to_fixed_point(value: Column) -> Column:
    return rint(value * _FIXED_POINT_SCALE).cast("long")
