"""Tests for the shared operators on skewed data, where one hot key holds many of the rows."""

from __future__ import annotations

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import (
    col,
    count,
    desc,
    md5,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.compare import assert_same_rows, collect_rows
from tests.folders import read_output_lines, list_part_files, write_text
from wordcast.operators.joins import skew_safe_join, repeated_lookup
from wordcast.operators.model import score_trigrams, top_words
from wordcast.operators.ranking import (
    with_preceding_minima,
    with_preceding_sums,
    top_k,
    with_global_index,
)
from wordcast.plans.jobs import trigram_counts, trigram_probability
from wordcast.plans.steps import sort_saved_model
from wordcast.runtime.scratch import materialize
from wordcast.sketches import count_min, heavy_hitters
from wordcast.streaming.base import deduplicate_within_batches


def get_final_plan(df, capsys) -> str:
    """Execute a query and return its final adaptive query execution (AQE) plan."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]


@pytest.fixture
def tiny_partitions(configure, as_on_a_cluster):
    """Lower the AQE partition size thresholds so that test data triggers skew handling."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_splits_hot_key_unlike_plain_join(
    spark, tiny_partitions, capsys, how
):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(30_000, numPartitions=8).select(
        key, xxhash64("id").alias("x")
    )
    key_counts_df = (
        skewed_df.groupBy("key").agg(count("*").alias("size")).where("size > 1")
    )
    plain_df = skewed_df.join(key_counts_df, "key", how).groupBy("key").max()
    skew_safe_df = (
        skew_safe_join(skewed_df, key_counts_df, ["key"], how).groupBy("key").max()
    )
    assert "skew=true" not in get_final_plan(plain_df, capsys)
    assert "skew=true" in get_final_plan(skew_safe_df, capsys)
    assert_same_rows(collect_rows(skew_safe_df), collect_rows(plain_df))


def test_scoring_handles_skewed_words_contexts_and_suffixes(
    spark, tiny_partitions, capsys
):
    word = md5(col("id").cast("string"))
    bucket = col("id") % 3
    trigrams_df = spark.range(30_000, numPartitions=8).select(
        when(bucket == 0, "hot").otherwise(word).alias("w1"),
        when(bucket < 2, ",").otherwise(word).alias("w2"),
        when(bucket == 1, "end").otherwise(word).alias("w3"),
        (col("id") % 5 + 1).alias("n3"),
    )
    plan = get_final_plan(
        top_words(score_trigrams(materialize(trigrams_df)), 5), capsys
    )
    assert plan.count("skew=true") >= 3
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_sort_distributes_duplicate_lines_across_files(
    spark, tmp_path, as_on_a_cluster
):
    lines = ["m m m\t0.5"] * 3000 + [
        f"{letter} b {i}\t0.5" for letter in "az" for i in range(500)
    ]
    sort_saved_model(
        spark, write_text(tmp_path / "model", lines), str(tmp_path / "out")
    )
    assert read_output_lines(tmp_path / "out") == sorted(lines)
    assert (
        max(file.read_text().count("\n") for file in list_part_files(tmp_path / "out"))
        < 1000
    )


def test_skew_safe_join_matches_null_keys_and_maps_key_names(table):
    left_df = table("a string, x int", [(None, 1), ("", 2), ("k", 3)])
    lookup_df = table("b string, y int", [(None, 10), ("", 20)])
    joined_df = skew_safe_join(left_df, lookup_df, {"a": "b"}, "left")
    assert_same_rows(
        collect_rows(joined_df), [(None, 1, 10), ("", 2, 20), ("k", 3, None)]
    )


def test_skew_safe_join_rejects_mismatched_key_types(table):
    with pytest.raises(TypeError):
        skew_safe_join(table("key int", [(1,)]), table("key bigint", [(1,)]), ["key"])


def test_running_aggregates_handle_hot_key_spanning_partitions(table, as_on_a_cluster):
    rng = random.Random(3)
    keys = rng.choices(["hot", None, "", "rare"], [10, 6, 1, 1], k=500)
    rows = [(key, i, rng.choice([None, *range(-i, 9)])) for i, key in enumerate(keys)]
    input_df = table("key string, i int, value bigint", rng.sample(rows, len(rows)))
    result_df = with_preceding_sums(input_df, ["key"], ["i"], {"total": col("value")})
    assert len(result_df.inputFiles()) == 8
    result_df = with_preceding_minima(
        result_df, ["key"], ["i"], {"least": col("value")}
    )

    expected = []
    for key, i, value in rows:
        preceding = [v for k, j, v in rows if k == key and j < i and v is not None]
        expected.append((key, i, value, sum(preceding), min(preceding, default=None)))
    assert_same_rows(collect_rows(result_df), expected)


def test_global_index_and_running_sums_without_partition_keys(table, as_on_a_cluster):
    values = sorted(random.Random(4).sample(range(10_000), 300), reverse=True)
    input_df = table("value bigint", zip(sorted(values, key=str)))
    indexed_df = with_global_index(input_df, [desc("value")])
    summed_df = with_preceding_sums(
        indexed_df, [], [desc("value")], {"before": col("value")}
    )
    expected = zip(values, range(300), accumulate(values, initial=0), strict=False)
    assert_same_rows(collect_rows(summed_df), expected)


def test_counting_reads_one_column_and_shuffles_once(
    spark, data_dirs, as_on_a_cluster, capsys
):
    plan = get_final_plan(trigram_counts(spark, data_dirs["small"]), capsys)
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan and "Join" not in plan and "Python" not in plan


def test_scoring_reuses_bigram_exchange(spark, data_dirs, as_on_a_cluster, capsys):
    plan = get_final_plan(trigram_probability(spark, data_dirs["small"]), capsys)
    assert len(re.findall(r"\w+Join ", plan)) == 3 and "ReusedExchange" in plan
    assert not re.search("Cartesian|NestedLoop|Window|Python|corpus_lines", plan)


@pytest.mark.parametrize("rows_per_salt", [2000, 200_000], ids=["salted", "no hot key"])
def test_repeated_lookup_does_not_reshuffle_cached_side(
    spark, as_on_a_cluster, capsys, rows_per_salt
):
    skewed_df = materialize(
        spark.range(180_000).selectExpr("if(id % 3 = 0, 0, id % 500) AS key", "id")
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "string(id) AS name")
    with repeated_lookup(skewed_df, "key", rows_per_salt) as join:
        joined_df = join(lookup_df).withColumn("task", spark_partition_id())
        assert (
            "Exchange"
            not in get_final_plan(joined_df, capsys).split("InMemoryTableScan")[0]
        )
        actual = collect_rows(joined_df)
    assert sorted(row[:3] for row in actual) == sorted(
        collect_rows(skewed_df.join(lookup_df, "key"))
    )
    hot_key_partitions = {
        partition_id for key, _, _, partition_id in actual if key == 0
    }
    assert (len(hot_key_partitions) > 4) == (rows_per_salt == 2000)


def test_top_k_with_large_k_ranks_across_partitions(spark, as_on_a_cluster):
    skewed_df = spark.range(4000).selectExpr(
        "if(id < 3900, 'hot', 'cold') AS key", "id"
    )
    top_k_df = top_k(skewed_df, ["key"], [desc("id")], 1500)
    expected = [("hot", 3899 - n, n + 1) for n in range(1500)]
    assert len(top_k_df.inputFiles()) == 8
    assert_same_rows(
        collect_rows(top_k_df),
        expected + [("cold", 3999 - n, n + 1) for n in range(100)],
    )


def test_duplicate_events_are_dropped_before_shuffle(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    events_df = spark.range(9000, numPartitions=3).selectExpr(key_expr, "id")
    first_per_partition = [
        row for n in (0, 3000, 6000) for row in ((0, n), (None, n + 2))
    ]
    unique_rows = [(n, n) for n in range(1, 9000, 3)]
    assert_same_rows(
        collect_rows(deduplicate_within_batches(events_df, ["key"])),
        first_per_partition + unique_rows,
    )


def test_sketch_error_bounds_hold_across_many_partitions(spark, tmp_path):
    word_expr = "if(id % 3 = 0, 'hot', string(id))"
    words_df = spark.range(9000, numPartitions=40).selectExpr(
        f"{word_expr} AS w", "1L AS n"
    )
    trigrams_df = words_df.select("w", "w", "w", "n").toDF(
        "w1", "w2", "w3", "match_count"
    )
    (heavy_hitter,) = heavy_hitters.find_frequent_trigrams(
        trigrams_df, one_in=5
    ).collect()
    assert (
        heavy_hitter.total_count == 9000
        and 3000 - 9000 / 20 <= heavy_hitter.approx_count <= 3000
    )

    bigrams_df = words_df.select("w", "w", "n").toDF(
        "left_word", "right_word", "bigram_count"
    )
    count_min.write_sketch(bigrams_df, str(tmp_path))
    estimates_df = count_min.estimate_counts(
        bigrams_df.where("left_word IN ('hot', '1')"), str(tmp_path)
    )
    assert sorted(row.approx_count for row in estimates_df.collect()) == [1, 3000]
