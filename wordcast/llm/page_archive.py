"""Write web pages as WARC records with payload deduplication, and list an archive's contents."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    when,
)

from wordcast.llm.warc_source import read_warc, write_warc
from wordcast.operators.joins import skew_safe_join
from wordcast.runtime.scratch import materialize, release

PAGE_ID_FIELD = "WARC-Page-ID"
# Values defined by the WARC and HTTP specifications.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of `page_id, url, html`. Other columns are ignored.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the largest id becomes a response record, and
    the rest become revisit records that refer to it and have no payload. Rows that tie for the
    largest id are all responses, and null ids sort first.

    A null URL or id omits the corresponding header. Duplicate rows produce duplicate records, pages
    are never truncated, and empty input produces an empty directory.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_pages = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": sha1("payload"), "size": octet_length("payload")}
    )
    originals = materialize(
        hashed_pages.where(col("size") >= min_revisit_bytes)
        .groupBy("digest", "size")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )

    def build_record_id(page_id_col: str, url_col: str) -> Column:
        record_hash = md5(
            concat_ws(
                "\n", lit(warc_date), "digest", col(page_id_col).cast("string"), url_col
            )
        )
        uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
        return regexp_replace(record_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    original_id = col("original.page_id")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(col("page_id"))
    records = skew_safe_join(
        hashed_pages, originals, ["digest", "size"], "left"
    ).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        build_record_id("page_id", "url").alias("record_id"),
        lit(warc_date).alias("date"),
        col("url").alias("target_uri"),
        when(is_revisit, build_record_id("original.page_id", "original.url")).alias(
            "refers_to"
        ),
        concat(lit("sha1:"), "digest").alias("payload_digest"),
        lit(_HTTP_RESPONSE_CONTENT_TYPE).alias("content_type"),
        create_map(
            lit(PAGE_ID_FIELD),
            col("page_id").cast("string"),
            lit("WARC-Profile"),
            when(is_revisit, _REVISIT_PROFILE),
        ).alias("headers"),
        concat(lit(_HTTP_HEADERS), "size").alias("http_headers"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, path)
    release(originals)


def list_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return `page_id, payload_bytes, payload_digest, record_type, refers_to` for each record.

    The size and SHA-1 digest are computed from the stored payload. A revisit record takes both from
    the response it references, and `refers_to` is that response's page id. All three are null if
    the response is not in the archive.
    """

    def read_records(record_type: str, *columns: str) -> DataFrame:
        filters = [("record_type", "=", record_type)]
        records = read_warc(spark, path, ["record_type", "headers", *columns], filters)
        return records.withColumn(
            "page_id", col("headers")[PAGE_ID_FIELD.lower()].try_cast("long")
        )

    responses = materialize(
        read_records("response", "record_id", "payload").select(
            "page_id",
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            "record_type",
            "record_id",
        )
    )
    revisit_targets = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = read_records("revisit", "refers_to").selectExpr(
        "page_id", "record_type", "refers_to AS record_id"
    )
    resolved_revisits = skew_safe_join(
        revisits, revisit_targets.dropna(subset="record_id"), ["record_id"], "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "record_id"
    )
