"""Jobs that validate and update the results stored in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordcast.maintenance import audits, releases
from wordcast.maintenance.best_word_table import apply_changes, diff_best_words
from wordcast.maintenance.deliveries import CountTable, added_records
from wordcast.operators.counts import trigram_counts
from wordcast.operators.keys import CONTEXT_KEYS, TRIGRAM_KEYS
from wordcast.operators.model import (
    best_words,
    score_trigrams,
    filter_positive_probabilities,
)
from wordcast.plans.dataset import Dataset
from wordcast.runtime.files import join_path
from wordcast.runtime.scratch import materialize, resolve_output_path, new_scratch_path
from wordcast.runtime.versions import VersionedFolder
from wordcast.sources.model_files import parse_model_lines, write_sorted_model
from wordcast.sources.stage_files import load_both_sides, load_stats
from wordcast.sources.tables import read_table


def reconcile_saved_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find saved trigrams that would be dropped or scored from inconsistent counts."""
    return audits.find_stats_violations(
        load_both_sides(read_table(spark, data_dir, "stage_lines"))
    )


def find_stale_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unigrams and bigrams whose counts differ between the lines of one saved run."""
    return audits.find_conflicting_counts(
        load_stats(read_table(spark, data_dir, "stage_lines"))
    )


def audit_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trigrams in the saved model that are duplicated or lack a single valid probability."""
    return audits.find_model_violations(
        parse_model_lines(read_table(spark, data_dir, "model_lines"))
    )


def merge_count_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    through: int | None = None,
) -> DataFrame:
    """Incrementally update the count table in `output`, applying each delivered line exactly once.

    The first run counts the base corpus; later runs parse only new lines, including late-arriving
    lines from earlier deliveries. If set, `through` is the last delivery number to apply.
    """
    dataset = Dataset(spark, data_dir)
    table = CountTable(spark, output or new_scratch_path(spark, "counts"))
    if not table.exists():
        table.create(dataset.count_trigrams())
    additions = dataset.table("corpus_additions")
    if through is not None:
        additions = additions.where(col("delivery_no") <= through)
    table.merge(additions, dataset.stop_words)
    return table.read()


def refresh_best_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each context's stored best word to reflect the deliveries, and return the changeset.

    The `best_words` table is initialized from the base corpus. Each run publishes a changeset to
    `changes`, which is all that devices need to download, and then applies it. The whole model is
    rescored because new unigram and total counts can change the ranking in any context.

    Each changeset is tagged with its source and target table revisions. If nothing has changed,
    the run publishes nothing and returns the changeset that produced the current table.
    """
    output = output or new_scratch_path(spark, "best_words")
    dataset = Dataset(spark, data_dir)
    serving_table = VersionedFolder(spark, join_path(output, "best_words"))
    if serving_table.latest() is None:
        serving_table.publish_table(
            best_words(dataset.model).select(*CONTEXT_KEYS, "best_word"), revision=0
        )

    new_records = added_records(dataset.table("corpus_additions"), dataset.stop_words)
    all_counts = new_records.select(*TRIGRAM_KEYS, "match_count").union(
        dataset.trigrams
    )
    new_best_words = best_words(score_trigrams(materialize(trigram_counts(all_counts))))
    changelog = VersionedFolder(spark, join_path(output, "changes"))
    changes = materialize(diff_best_words(serving_table.read_table(), new_best_words))
    if changelog.latest() is None or not changes.isEmpty():
        revision = serving_table.current().notes["revision"]
        changelog.publish_table(
            changes, from_revision=revision, to_revision=revision + 1
        )
        serving_table.publish_table(
            apply_changes(serving_table.read_table(), changes), revision=revision + 1
        )
    return changelog.read_table()


def diff_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model with a fresh build per context, as a pre-release check."""
    dataset = Dataset(spark, data_dir)
    return releases.compare_contexts(
        filter_positive_probabilities(dataset.model), dataset.saved_model
    )


def blend_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    saved_weight: float = 0.3,
) -> DataFrame:
    """Blend the saved model with a fresh build and write the result as sorted model files.

    Probabilities are blended because the saved model's corpus is no longer available.
    """
    output = resolve_output_path(spark, output)
    dataset = Dataset(spark, data_dir)
    blended = materialize(
        releases.blend(
            filter_positive_probabilities(dataset.model),
            dataset.saved_model,
            saved_weight,
        )
    )
    write_sorted_model(blended, output)
    return blended
