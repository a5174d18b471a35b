"""Generate phrases from two-word contexts, using one join per added word across all contexts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wordcast.operators.joins import skew_safe_join, disable_broadcast
from wordcast.operators.keys import CONTEXT_KEYS, LAST_BIGRAM_KEYS, TRIGRAM_KEYS
from wordcast.operators.model import filter_positive_probabilities, top_words
from wordcast.operators.ranking import with_preceding_sums, top_k, top_one
from wordcast.runtime.scratch import materialize

# Join keys: maps the last two words of a partial phrase to the model's context columns.
_TAIL_TO_CONTEXT = {"second_last": "w1", "last": "w2"}
_RESULT_COLUMNS = ("continuation", "n_words", "probability")
_MAX_SAMPLING_WEIGHT = 2**30
_WORDS_PER_BUCKET = 32


def _get_transitions(model: DataFrame) -> DataFrame:
    return model.select(*TRIGRAM_KEYS, col("probability").alias("step"))


def _start(prompts: DataFrame) -> DataFrame:
    return prompts.withColumns(
        {
            **{
                tail_col: col(context_col)
                for tail_col, context_col in _TAIL_TO_CONTEXT.items()
            },
            "continuation": lit(None).cast("string"),
            "n_words": lit(0),
            "probability": lit(1.0),
        }
    )


def _append_next_word(phrases: DataFrame) -> DataFrame:
    """Append the joined word `w3` to each phrase, leaving unmatched phrases unchanged."""
    extended_cols = {
        "second_last": col("last"),
        "last": col("w3"),
        "continuation": concat_ws(" ", "continuation", "w3"),
        "n_words": col("n_words") + 1,
        "probability": col("probability") * col("step"),
    }
    has_next = col("w3").isNotNull()
    updates = {
        name: when(has_next, value).otherwise(col(name))
        for name, value in extended_cols.items()
    }
    return phrases.withColumns(updates).drop("w3", "step")


def generate_greedy_phrases(
    prompts: DataFrame, model: DataFrame, max_words: int
) -> DataFrame:
    """Extend each prompt with the most probable word until `max_words` or an unknown context."""
    transitions = materialize(_get_transitions(top_words(model, 1)))
    phrases = _start(prompts.select(*CONTEXT_KEYS).distinct())
    for _ in range(max_words):
        phrases = _append_next_word(
            skew_safe_join(phrases, transitions, _TAIL_TO_CONTEXT, "left")
        )
    phrases = phrases.select(*CONTEXT_KEYS, *_RESULT_COLUMNS).fillna(
        {"continuation": ""}
    )
    return skew_safe_join(prompts, phrases, CONTEXT_KEYS)


def generate_beam_phrases(
    prompts: DataFrame, model: DataFrame, n_words: int, beam_width: int
) -> DataFrame:
    """Return up to `beam_width` phrases of exactly `n_words` for each distinct prompt.

    A phrase can contribute at most `beam_width` extensions to the beam, so only the top
    `beam_width` words of each context are joined.
    """
    transitions = materialize(_get_transitions(top_words(model, beam_width)))
    phrases = _start(prompts.select(*CONTEXT_KEYS).distinct())
    for _ in range(n_words):
        extended = _append_next_word(
            skew_safe_join(phrases, transitions, _TAIL_TO_CONTEXT)
        )
        phrases = top_k(
            extended, CONTEXT_KEYS, [desc("probability"), "continuation"], beam_width
        )
    return phrases.select(*CONTEXT_KEYS, "rank_no", "continuation", "probability")


def generate_viterbi_phrases(model: DataFrame, n_words: int) -> DataFrame:
    """Return each context's most probable phrase of exactly `n_words`, using backward Viterbi.

    A context's best phrase is the best combination of one word and the best shorter phrase of
    the resulting context, so only one row per context is carried between iterations.
    """
    transitions = materialize(_get_transitions(filter_positive_probabilities(model)))
    order_by = [desc("probability"), "continuation"]
    columns = (*CONTEXT_KEYS, "continuation", "probability")
    best_phrases = top_one(transitions.toDF(*columns), CONTEXT_KEYS, order_by)
    for _ in range(n_words - 1):
        candidates = skew_safe_join(
            transitions,
            best_phrases.toDF(*LAST_BIGRAM_KEYS, "rest", "rest_probability"),
            LAST_BIGRAM_KEYS,
        )
        candidates = candidates.select(
            *CONTEXT_KEYS,
            concat_ws(" ", "w3", "rest"),
            col("step") * col("rest_probability"),
        )
        best_phrases = top_one(candidates.toDF(*columns), CONTEXT_KEYS, order_by)
    return best_phrases


def generate_sampled_phrases(
    requests: DataFrame, model: DataFrame, max_words: int, seed: int = 0
) -> DataFrame:
    """Extend each request with words sampled in proportion to their probability.

    Each draw is a hash of `seed`, `request_id` and the word position, so it is deterministic
    regardless of row order or task retries. Requests with an unknown context are dropped.
    """
    bucket_stats, buckets = _build_sampling_tables(model)
    if max_words < 1:
        requests = skew_safe_join(
            requests, buckets.where("cell = 0").select(*CONTEXT_KEYS), CONTEXT_KEYS
        )
    phrases = _start(requests)
    for position in range(max_words):
        draw = pmod(xxhash64(lit(seed), "request_id", lit(position)), col("n_tickets"))
        with_bucket = (
            skew_safe_join(phrases, bucket_stats, _TAIL_TO_CONTEXT, "left")
            .withColumn("ticket", draw)
            .withColumn("cell", coalesce(_cell("ticket"), lit(0)))
            .drop("n_tickets", "cell_width")
        )
        how = "left" if position else "inner"
        with_ranges = skew_safe_join(
            with_bucket,
            disable_broadcast(buckets),
            {**_TAIL_TO_CONTEXT, "cell": "cell"},
            how,
        )
        # Sorting the draw among the upper bounds gives the index of the range that contains it.
        bounds = sort_array(concat("runs.last_ticket", array(draw)))
        selected_range = get("runs", array_position(bounds, draw).cast("int") - 1)
        sampled = with_ranges.withColumn("run", selected_range)
        phrases = _append_next_word(
            sampled.select(*phrases.columns, "run.w3", "run.step")
        )
    return phrases.select(*requests.columns, *_RESULT_COLUMNS)


def _cell(offset_col: str) -> Column:
    return expr(f"{offset_col} div cell_width")


def _sampling_weight(max_probability: Column) -> Column:
    return ceil(col("step") / max_probability * _MAX_SAMPLING_WEIGHT)


def _build_sampling_tables(model: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each next word a cumulative weight range proportional to its probability.

    Integer weights sum exactly in any order. Ranges are grouped into buckets of about
    `_WORDS_PER_BUCKET` words, one row each, so a draw scans few words regardless of context size.
    Most contexts fit in bucket 0. Returns the bucket stats (`n_tickets`, `cell_width`) of the
    larger contexts, and all buckets with their ranges (`runs`) and their context's total weight
    (`n_tickets`).
    """
    transitions = materialize(_get_transitions(filter_positive_probabilities(model)))
    large_contexts = materialize(
        transitions.groupBy(*CONTEXT_KEYS)
        .agg(F.max("step").alias("best_step"), count("*").alias("n_moves"))
        .where(col("n_moves") > _WORDS_PER_BUCKET)
        .drop("n_moves")
    )
    transitions = skew_safe_join(transitions, large_contexts, CONTEXT_KEYS, "left")
    bucket_stats, large_ranges = _bucket_transitions(
        transitions.where(col("best_step").isNotNull())
    )
    small_ranges = _add_cumulative_weights(transitions.where(col("best_step").isNull()))
    sorted_ranges = sort_array(collect_list(struct("last_ticket", "w3", "step"))).alias(
        "runs"
    )
    small_buckets = small_ranges.groupBy(*CONTEXT_KEYS).agg(
        sorted_ranges, F.sum("n_held").alias("n_tickets")
    )
    large_buckets = large_ranges.groupBy(*CONTEXT_KEYS, "cell", "n_tickets").agg(
        sorted_ranges
    )
    return bucket_stats, materialize(
        large_buckets.unionByName(small_buckets.withColumn("cell", lit(0)))
    )


def _add_cumulative_weights(transitions: DataFrame) -> DataFrame:
    """Add each weight range's upper bound (`last_ticket`), for contexts with few words."""
    window = Window.partitionBy(*CONTEXT_KEYS).orderBy("w3")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weighted = transitions.withColumn(
        "n_held", _sampling_weight(F.max("step").over(full_window))
    )
    return weighted.withColumn("last_ticket", F.sum("n_held").over(running_window) - 1)


def _bucket_transitions(transitions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return bucket stats for contexts of any size, and each transition once per bucket it spans."""
    weighted = transitions.withColumn(
        "n_held", _sampling_weight(col("best_step"))
    ).drop("best_step")
    ranges = with_preceding_sums(
        materialize(weighted), CONTEXT_KEYS, ["w3"], {"first_ticket": col("n_held")}
    )
    ranges = ranges.withColumn("last_ticket", col("first_ticket") + col("n_held") - 1)
    bucket_stats = materialize(
        ranges.groupBy(*CONTEXT_KEYS).agg(
            F.sum("n_held").alias("n_tickets"),
            ceil(avg("n_held") * _WORDS_PER_BUCKET).alias("cell_width"),
        )
    )
    bucket_ids = sequence(_cell("first_ticket"), _cell("last_ticket"))
    return bucket_stats, skew_safe_join(ranges, bucket_stats, CONTEXT_KEYS).withColumn(
        "cell", explode(bucket_ids)
    )
