"""A large persisted table optimized for looking up a few keys at a time.

Keys are hashed to slots (the `cell` column). The table is partitioned into buckets of slots and
sorted by slot, so a lookup prunes unneeded buckets and Parquet's page index skips the other slots
in those it reads.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod

from wordcast.operators.joins import skew_safe_join
from wordcast.runtime.scratch import materialize, release
from wordcast.runtime.versions import VersionedFolder

N_HASH_SLOTS = 2**20
_ROWS_PER_BUCKET = 2_000_000
_BUCKET_RANGE = (8, 4096)
# A longer IN list skips too few pages to be worth pushing down to the scan.
_MAX_IN_LIST_SLOTS = 10_000


class LookupTable:
    """Key lookups over the result of `build`, which is called only if `folder` lacks the table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        build: Callable[[], DataFrame],
    ) -> None:
        self._keys = keys
        versions = VersionedFolder(spark, folder)
        if versions.latest() is None:
            self._publish(versions, materialize(build()))
        self._rows = versions.read_table()
        self._n_buckets = versions.current().notes["n_buckets"]

    def rows_for(self, requests: DataFrame) -> DataFrame:
        """Return the rows whose key appears in `requests`.

        Collects at most `N_HASH_SLOTS` slot IDs to the driver.
        """
        requested_keys = requests.select(*self._keys).distinct()
        slots = requests.select(self._cell()).distinct().toArrow()[0].to_pylist()
        candidates = self._rows.where(
            _in_predicate("bucket", {slot % self._n_buckets for slot in slots})
        )
        if len(slots) <= _MAX_IN_LIST_SLOTS:
            candidates = candidates.where(_in_predicate("cell", set(slots)))
        return skew_safe_join(
            candidates.drop("bucket", "cell"), requested_keys, self._keys, "left_semi"
        )

    def _cell(self) -> Column:
        return pmod(F.hash(*self._keys), N_HASH_SLOTS)

    def _publish(self, versions: VersionedFolder, df: DataFrame) -> None:
        min_buckets, max_buckets = _BUCKET_RANGE
        n_buckets = min(max(df.count() // _ROWS_PER_BUCKET, min_buckets), max_buckets)
        bucketed_df = df.withColumns(
            {"cell": self._cell(), "bucket": self._cell() % n_buckets}
        )
        # Sort by all remaining columns too, so a slot with a hot key can be split across tasks.
        sorted_df = bucketed_df.orderBy("bucket", "cell", *df.columns)
        versions.publish_table(sorted_df, ["bucket"], n_buckets=n_buckets)
        release(df)


def _in_predicate(column: str, values: set[int]) -> Column:
    return expr(
        f"{column} IN ({', '.join(map(str, sorted(values)))})" if values else "false"
    )
