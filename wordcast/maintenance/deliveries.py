"""A trigram count table updated incrementally from deliveries of new and corrected corpus lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, sort_array

from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.operators.records import parse_valid_records
from wordcast.operators.wordlist import WordList
from wordcast.runtime.files import join_path
from wordcast.runtime.scratch import materialize, scratch_scope
from wordcast.runtime.versions import IncrementalAggregate, VersionedFolder


def added_records(additions: DataFrame, stop_words: WordList) -> DataFrame:
    """Parse delivered lines and return the valid records, deduplicated."""
    records = parse_valid_records(additions, stop_words)
    return records.select(
        "line_id", "delivery_no", *TRIGRAM_KEYS, "match_count"
    ).distinct()


def _fold_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*TRIGRAM_KEYS).agg(
        F.sum("n3").alias("n3"), F.max("last_delivery").alias("last_delivery")
    )


class CountTable:
    """Persisted trigram counts (`n3`), each with the `last_delivery` that updated it.

    A write-ahead journal in the `applied` subdirectory records every ingested line.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._totals = IncrementalAggregate(spark, folder, _fold_counts)
        self._journal = VersionedFolder(spark, join_path(folder, "applied"))

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._totals.exists()

    def create(self, trigrams: DataFrame) -> None:
        """Initialize the table with the base corpus counts."""
        self._totals.create(trigrams.withColumn("last_delivery", lit(None).cast("int")))

    def merge(self, additions: DataFrame, stop_words: WordList) -> list[int]:
        """Merge lines with unseen IDs in ascending delivery order and return the delivery numbers.

        Lines are written to the journal first, then each delivery's counts are added atomically.
        A run can be interrupted at any point: the next run starts by replaying the last journal
        entry.
        """
        self._apply_last_entry()
        with scratch_scope(self._spark):
            new_ids = materialize(
                self._unapplied(additions.select("line_id", "delivery_no"))
            )
            # Collect only the delivery numbers to the driver.
            delivery_numbers = new_ids.agg(
                sort_array(collect_set("delivery_no"))
            ).first()[0]
            if delivery_numbers:
                lines = additions.where(col("delivery_no").isin(delivery_numbers))
                lines = skew_safe_join(lines, new_ids, ["line_id"], "left_semi")
                records = added_records(lines, stop_words)
                entry = skew_safe_join(
                    new_ids, records, ["line_id", "delivery_no"], "left"
                )
                last_entry = self._journal.latest()
                self._journal.publish_table(
                    entry.hint("rebalance", "delivery_no"),
                    ["delivery_no"],
                    deliveries=delivery_numbers,
                    n_batches=len(delivery_numbers)
                    + (last_entry.notes["n_batches"] if last_entry else 0),
                )
                self._apply_last_entry()
        return delivery_numbers

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._totals.read()

    def _unapplied(self, ids: DataFrame) -> DataFrame:
        if entry_paths := [version.path for version in self._journal.finished()]:
            reader = self._spark.read.schema("line_id bigint")
            applied_ids = reader.parquet(*entry_paths, recursiveFileLookup=True)
            ids = skew_safe_join(ids, applied_ids, ["line_id"], "left_anti")
        return ids.distinct()

    def _apply_last_entry(self) -> None:
        if entry := self._journal.latest():
            delivery_numbers = entry.notes["deliveries"]
            records = self._journal.read_table()
            counts = records.dropna(subset="match_count").selectExpr(
                *TRIGRAM_KEYS, "match_count AS n3", "delivery_no AS last_delivery"
            )
            for batch_no, delivery_no in enumerate(
                delivery_numbers, entry.notes["n_batches"] - len(delivery_numbers)
            ):
                self._totals.add(
                    counts.where(col("last_delivery") == delivery_no), batch_no
                )
