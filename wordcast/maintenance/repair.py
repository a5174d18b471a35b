"""Rebuild a run whose unigram and bigram counts were assigned to the wrong trigrams.

All other counts are sums of trigram counts, so a repair needs only the saved `n3`, not the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from wordcast.functions import smoothing
from wordcast.operators.counts import total_count
from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.operators.model import with_probability
from wordcast.operators.stats import ALL_COUNT_COLUMNS, compute_trigram_stats
from wordcast.runtime.files import join_path, require_new_path
from wordcast.runtime.scratch import materialize, release
from wordcast.sources import model_files, stage_files
from wordcast.sources.lines import Paths, read_lines


def reconcile_counts(lines: DataFrame) -> DataFrame:
    """Return each saved trigram's `n3` from the context side, falling back to the target side.

    `saved_probability` is computed from the saved counts and is null if either side is missing.
    """
    return stage_files.load_both_sides(lines).select(
        *TRIGRAM_KEYS,
        smoothing.probability().alias("saved_probability"),
        coalesce("n3", "target_n3").alias("n3"),
    )


def repair_run(
    spark: SparkSession, stats_paths: Paths, output: str, single_file: bool = False
) -> DataFrame:
    """Rebuild the `total`, `context`, `target` and `model` directories from saved statistics.

    Returns the written counts, `probability` and `pos`, along with each trigram's
    `saved_probability`. Sums use decimal arithmetic, so they are exact even when very large counts
    cancel out. If a final count overflows 64 bits, the job fails before writing any output.
    """
    require_new_path(spark, output)
    saved_counts = materialize(reconcile_counts(read_lines(spark, stats_paths)))
    decimal_counts = saved_counts.select(*TRIGRAM_KEYS, col("n3").cast("decimal(20)"))
    decimal_stats = materialize(compute_trigram_stats(decimal_counts))
    stats = decimal_stats.withColumns(
        {name: col(name).try_cast("long") for name in ALL_COUNT_COLUMNS}
    )
    if stats.dropna(subset=list(ALL_COUNT_COLUMNS)).count() < decimal_stats.count():
        raise ValueError("a sum of the saved trigram counts does not fit into 64 bits")

    repaired = with_probability(stats)
    total = total_count(decimal_counts).select(col("c0").cast("long"))
    stage_files.write_total(total, join_path(output, "total"))
    for side in stage_files.COUNT_COLUMNS_BY_SIDE:
        stage_files.write_stats(repaired, side, join_path(output, side))
    model_files.write_sorted_model(repaired, join_path(output, "model"), single_file)
    release(decimal_stats)
    return _read_run(spark, output).join(saved_counts.drop("n3"), list(TRIGRAM_KEYS))


def _read_run(spark: SparkSession, run_dir: str) -> DataFrame:
    lines = read_lines(
        spark, [join_path(run_dir, side) for side in stage_files.COUNT_COLUMNS_BY_SIDE]
    )
    model = model_files.read_model_in_order(spark, join_path(run_dir, "model"))
    return model.join(stage_files.load_joined_stats(lines), list(TRIGRAM_KEYS)).select(
        *TRIGRAM_KEYS, *sorted(ALL_COUNT_COLUMNS), "probability", "pos"
    )
