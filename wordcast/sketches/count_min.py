"""Approximate bigram counts with a fixed-size Count-Min sketch (Cormode and Muthukrishnan, 2005)."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, lit, pmod, xxhash64

from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import BIGRAM_KEYS
from wordcast.runtime.versions import VersionedFolder


@dataclass(frozen=True)
class SketchShape:
    """Sketch dimensions: `depth` rows of `width` counters.

    The sketch never underestimates. It overestimates by more than epsilon times the total count
    with probability at most (epsilon * width) ** -depth: by default 0.13% for epsilon = 1e-5.
    """

    width: int = 2**19
    depth: int = 4

    def cells(self) -> Column:
        """Explode a bigram into one counter index (`cell`) per sketch row."""
        cells = [
            row * self.width + pmod(xxhash64(lit(row), *BIGRAM_KEYS), lit(self.width))
            for row in range(self.depth)
        ]
        return explode(array(*cells)).alias("cell")


def write_sketch(
    bigram_counts: DataFrame, path: str, shape: SketchShape | None = None
) -> None:
    """Aggregate positive `bigram_count` values into a sketch and publish it. Bigrams may repeat.

    Each input partition builds a partial sketch, and the final aggregation sums them by cell.
    """
    shape = shape or SketchShape()
    counters = (
        bigram_counts.select(shape.cells(), "bigram_count")
        .groupBy("cell")
        .agg(F.sum("bigram_count").alias("counter"))
    )
    VersionedFolder(bigram_counts.sparkSession, path).publish_table(
        counters, shape=asdict(shape)
    )


def estimate_counts(bigrams: DataFrame, path: str) -> DataFrame:
    """Return each distinct bigram with its `approx_count` from the stored sketch."""
    sketch = VersionedFolder(bigrams.sparkSession, path)
    shape = SketchShape(**sketch.current().notes["shape"])
    probes = bigrams.select(*BIGRAM_KEYS).distinct().select(*BIGRAM_KEYS, shape.cells())
    return (
        skew_safe_join(probes, sketch.read_table(), ["cell"], "left")
        .groupBy(*BIGRAM_KEYS)
        .agg(F.min(coalesce("counter", lit(0))).alias("approx_count"))
    )
