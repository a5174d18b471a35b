"""Find the most frequent trigrams in a single pass using mergeable Misra-Gries summaries.

See Agarwal et al., "Mergeable Summaries" (PODS 2012). Spark's built-in top-k sketch does not
support weighted rows, and every record here is weighted by its count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.runtime.scratch import materialize


def find_frequent_trigrams(records: DataFrame, one_in: int = 5000) -> DataFrame:
    """Find every trigram that accounts for at least 1/`one_in` of the sum of positive counts.

    `approx_count` never overestimates, and underestimates by at most a quarter of that threshold.
    Each partition is reduced to `4 * one_in` counters, which are then summed by trigram. A
    partition's error is proportional to its share of the counts, so the bound holds for any
    number of partitions.
    """
    n_counters = 4 * one_in
    weighted_trigrams = records.where(col("match_count") > 0).select(
        *TRIGRAM_KEYS, "match_count"
    )
    summaries = materialize(_summarise_partitions(weighted_trigrams, n_counters))
    is_total = col("w1").isNull()
    total = summaries.where(is_total).agg(F.sum("match_count")).scalar()
    upper_bound = col("approx_count") + col("total_count") / n_counters
    return (
        summaries.where(~is_total)
        .groupBy(*TRIGRAM_KEYS)
        .agg(F.sum("match_count").alias("approx_count"))
        .withColumn("total_count", total)
        .where(upper_bound >= col("total_count") / one_in)
    )


def _summarise_partitions(weighted_trigrams: DataFrame, n_counters: int) -> DataFrame:
    """Reduce each partition to at most `n_counters` rows plus a null-key row with its exact total."""
    keys = list(TRIGRAM_KEYS)
    weight_col = "match_count"

    def merge_and_prune(tables: list[pa.Table]) -> pa.Table:
        combined = pa.concat_tables(tables)
        sums = combined.group_by(keys, use_threads=False).aggregate(
            [(weight_col, "sum")]
        )
        counts = sums[f"{weight_col}_sum"]
        if len(sums) > n_counters:
            counts = pc.subtract(counts, counts.sort("descending")[n_counters])
        return (
            sums.select(keys)
            .append_column(weight_col, counts)
            .filter(pc.greater(counts, 0))
        )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [*((key, pa.string()) for key in keys), (weight_col, pa.int64())]
        )
        tables, total = [schema.empty_table()], 0
        for batch in batches:
            tables.append(pa.table(batch).cast(schema))
            total += pc.sum(batch[weight_col], min_count=0).as_py()
            if sum(map(len, tables)) > 10 * n_counters:
                tables = [merge_and_prune(tables)]
        yield from merge_and_prune(tables).to_batches()
        yield pa.RecordBatch.from_pylist([{weight_col: total}], schema)

    return weighted_trigrams.mapInArrow(
        summarise_partition, "w1 string, w2 string, w3 string, match_count bigint"
    )
