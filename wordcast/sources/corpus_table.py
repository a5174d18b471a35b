"""Store the parsed and filtered corpus as a Parquet table partitioned by decade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wordcast.functions.periods import decade_of
from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.runtime.versions import VersionedFolder

COLUMNS = (
    "line_id",
    "subcorpus",
    *TRIGRAM_KEYS,
    "pub_year",
    "match_count",
    "volume_count",
)


def publish_corpus_table(records: DataFrame, path: str) -> None:
    """Publish the records as a new version. Those without a year go to `decade=unknown`.

    Rebalancing gives files of even size however unevenly the decades are filled.
    """
    decade = coalesce(decade_of("pub_year").cast("string"), lit("unknown"))
    rebalanced = records.select(*COLUMNS, decade.alias("decade")).hint(
        "rebalance", "decade"
    )
    VersionedFolder(records.sparkSession, path).publish_table(
        rebalanced, partition_by=["decade"]
    )


def read_corpus_table(
    spark: SparkSession, path: str, decade_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read the corpus table, optionally pruning partitions to the inclusive `decade_range`."""
    records = VersionedFolder(spark, path).read_table()
    if decade_range is not None:
        records = records.where(col("decade").try_cast("int").between(*decade_range))
    return records.select(*COLUMNS)
