"""A bitmap of hashed keys that is built, broadcast and probed with built-in Spark functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
)

from wordcast.llm.batches import unique_column_name
from wordcast.runtime.scratch import materialize, release

MAX_BYTES = 64 << 20
# Size of a single bitmap returned by `bitmap_construct_agg`.
_PAGE_BYTES = 4096
_PAGE_BITS = 8 * _PAGE_BYTES
_BITS_PER_KEY = 64


@dataclass(frozen=True)
class KeyBitmap:
    """A bitmap that sets one bit per key, stored as at most `n_pages` rows of `page, bits`."""

    pages: DataFrame
    n_pages: int

    @classmethod
    def of_repeated(
        cls, df: DataFrame, key: Column, max_bytes: int = MAX_BYTES
    ) -> KeyBitmap:
        """Build a bitmap of the values of the 64-bit hash `key` that occur in more than one row."""
        duplicate_keys = materialize(
            df.groupBy(key.alias("key")).count().where("count > 1")
        )
        target_pages = duplicate_keys.count() * _BITS_PER_KEY // _PAGE_BITS + 1
        n_pages = min(target_pages, max(max_bytes // _PAGE_BYTES, 1))
        page, bit = _get_bit_address(col("key"), n_pages)
        # Repartition before aggregating so that each task does not build a copy of every page.
        addresses = duplicate_keys.select(
            page.alias("page"), bit.alias("bit")
        ).repartition("page")
        pages = materialize(
            addresses.groupBy("page").agg(bitmap_construct_agg("bit").alias("bits"))
        )
        release(duplicate_keys)
        return cls(pages, n_pages)

    def mark(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add `output_col`, which is true for every key in the bitmap and for false positives.

        Does not shuffle `df`. The false positive rate increases as the bitmap fills up.
        """
        page_col = unique_column_name()
        bits_col = unique_column_name()
        page, bit = _get_bit_address(key, self.n_pages)
        byte = substring(bits_col, (shiftright(bit, 3) + 1).cast("int"), 1)
        is_set = getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
        pages = broadcast(self.pages.toDF(page_col, bits_col))
        return (
            df.join(pages, page == col(page_col), "left")
            .withColumn(output_col, is_set.eqNullSafe(1))
            .drop(page_col, bits_col)
        )


def _get_bit_address(key: Column, n_pages: int) -> tuple[Column, Column]:
    return pmod(shiftright(key, 32), lit(n_pages)), pmod(key, lit(_PAGE_BITS))
