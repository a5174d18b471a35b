"""Tests for the WARC data source and page archives."""

from __future__ import annotations

import gzip
from hashlib import sha1
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.compare import assert_same_rows, collect_rows
from wordcast.llm import warc_format
from wordcast.llm.page_archive import list_pages, write_pages
from wordcast.llm.warc_source import WarcReader, read_warc, write_warc

SCHEMA = pa.schema(
    [("record_type", "string"), ("target_uri", "string"), ("payload", "binary")]
)
NESTED_RECORD = warc_format.serialize_record(
    [("WARC-Type", "response")], b"a record inside a payload"
)
RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: a\r\n  b\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
    warc_format.serialize_record(
        [
            ("WARC-Type", "response"),
            ("WARC-Target-URI", "u1"),
            ("Content-Type", "application/http"),
        ],
        b"HTTP/1.1 200 OK\r\n\r\n" + NESTED_RECORD,
    ),
    warc_format.serialize_record(
        [("WARC-Type", "resource"), ("WARC-Target-URI", "v" * 3000)], b""
    ),
]
EXPECTED_ROWS = [
    ("warcinfo", None, b"hi"),
    ("response", "u1", NESTED_RECORD),
    ("resource", "v" * 3000, b""),
]
LAYOUTS = {
    "plain.warc": b"".join(RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
    "sized.warc.gz": b"".join(warc_format.gzip_member(record, 1) for record in RECORDS),
}


def read(path, *conditions, partition_bytes=1 << 20):
    reader = WarcReader(str(path), SCHEMA, partition_bytes, conditions)
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return collect_rows(pa.Table.from_batches(batches, SCHEMA))


@pytest.mark.parametrize("name", LAYOUTS)
def test_all_layouts_return_same_rows_and_truncated_file_raises(tmp_path, name):
    (tmp_path / name).write_bytes(LAYOUTS[name])
    assert read(tmp_path) == EXPECTED_ROWS
    assert read(tmp_path / name, ("record_type", "=", "resource")) == EXPECTED_ROWS[2:]
    assert read(tmp_path, ("target_uri", "not starts with", "v")) == EXPECTED_ROWS[1:2]
    assert read(tmp_path, ("target_uri", "not in", ["u1", None])) == []
    assert (
        read(tmp_path, ("target_uri", "is", None), ("block_bytes", "<", 3))
        == EXPECTED_ROWS[:1]
    )
    assert read(tmp_path, ("headers.x-note", "contains", "a b")) == EXPECTED_ROWS[:1]
    assert read(tmp_path, partition_bytes=7) == EXPECTED_ROWS
    (tmp_path / name).write_bytes(LAYOUTS[name][:-20])
    with pytest.raises(warc_format.MalformedArchiveError, match=name):
        read(tmp_path)


def test_filtered_out_payload_is_not_decompressed(tmp_path):
    record = warc_format.serialize_record([("WARC-Type", "metadata")], bytes(5000))
    # Corrupt the gzip member's checksum, which is only detected on full decompression.
    corrupt_member = warc_format.gzip_member(record, 1)[:-8] + bytes(8)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_member + LAYOUTS["sized.warc.gz"])
    assert read(tmp_path, ("record_type", "!=", "metadata")) == EXPECTED_ROWS
    with pytest.raises(warc_format.MalformedArchiveError):
        read(tmp_path)


def test_packs_files_into_partitions_and_skips_hidden_files(tmp_path):
    for name in ("a.warc", "b.warc", "c.warc", ".unfinished.warc", "notes.txt"):
        (tmp_path / name).write_bytes(bytes(40))
    reader = WarcReader(f"file://{tmp_path}", SCHEMA, 100)
    assert [len(partition.value) for partition in reader.partitions()] == [2, 1]


@pytest.mark.parametrize("compress", [gzip.compress, warc_format.gzip_member])
@pytest.mark.parametrize("level", [0, 1])
def test_large_file_splits_only_at_top_level_record_boundaries(
    tmp_path, compress, level
):
    def build_archive(payloads: list[bytes]) -> bytes:
        records = (
            warc_format.serialize_record([("WARC-Type", "resource")], p)
            for p in payloads
        )
        return b"".join(compress(record, level) for record in records)

    rng = Random(0)
    payloads = [rng.randbytes(rng.randrange(3000)) for _ in range(200)]
    payloads[50], payloads[199] = build_archive(payloads[:150]), build_archive(
        payloads[:9]
    )
    (tmp_path / "large.warc.gz").write_bytes(build_archive(payloads))
    reader = WarcReader(str(tmp_path), SCHEMA, 20_011)
    assert sum(any(reader.read(partition)) for partition in reader.partitions()) > 12
    assert [row[2] for row in read(tmp_path, partition_bytes=20_011)] == payloads


@pytest.mark.parametrize("condition", [("payload", "is", None), ("date", "like", "2%")])
def test_rejects_unsupported_header_filter(spark, tmp_path, condition):
    with pytest.raises(ValueError, match="not a"):
        read_warc(spark, str(tmp_path), where=[condition])


@pytest.mark.parametrize("by_format", [False, True])
def test_loaded_dataframe_can_be_reused_with_different_filters(
    spark, table, configure, tmp_path, by_format
):
    configure({"spark.sql.python.filterPushdown.enabled": "true"})
    rows = [("response", "r", None)] + [("revisit", f"v{n}", "r") for n in range(4)]
    write_warc(
        table("record_type string, record_id string, refers_to string", rows),
        str(tmp_path),
    )
    load = (
        spark.read.format("warc").load
        if by_format
        else lambda path: read_warc(spark, path)
    )
    records = load(str(tmp_path)).select("record_type", "record_id", "refers_to")
    responses, revisits = (
        records.where(f"record_type = '{k}'") for k in ("response", "revisit")
    )
    assert collect_rows(responses) == rows[:1]
    assert_same_rows(collect_rows(records), rows)
    assert_same_rows(collect_rows(responses.union(revisits)), rows)
    assert (
        revisits.join(
            responses.selectExpr("record_id AS refers_to"), "refers_to"
        ).count()
        == 4
    )


def test_failed_write_removes_partial_output_and_keeps_existing_files(table, tmp_path):
    (tmp_path / "earlier.warc").write_bytes(LAYOUTS["plain.warc"])
    # The last field name is deliberately invalid, so the task fails after it has written files.
    field_names_df = table("name string", [("X-Fine",)] * 3 + [("not fine",)]).coalesce(
        1
    )
    with pytest.raises(PythonException, match="field name"):
        write_warc(
            field_names_df.selectExpr("map(name, 'v') AS headers"),
            str(tmp_path),
            file_bytes=1,
        )
    assert [file.name for file in tmp_path.iterdir()] == ["earlier.warc"]


def test_records_round_trip_as_standard_gzip_and_filters_are_pushed_down(
    spark, table, tmp_path
):
    rows = EXPECTED_ROWS + [("resource", "a\r\nb", None)]
    records = table("record_type string, target_uri string, payload binary", rows)
    write_warc(records, str(tmp_path), file_bytes=1)
    version_lines = [
        gzip.decompress(file.read_bytes())[:8] for file in tmp_path.iterdir()
    ]
    assert version_lines == [b"WARC/1.1"] * 4
    loaded_df = read_warc(spark, str(tmp_path), SCHEMA.names)
    responses = read_warc(
        spark, str(tmp_path), SCHEMA.names, [("record_type", "=", "response")]
    )
    assert "Filter " not in responses._jdf.queryExecution().executedPlan().toString()
    assert collect_rows(responses) == EXPECTED_ROWS[1:2]
    assert_same_rows(
        collect_rows(loaded_df), EXPECTED_ROWS + [("resource", "a%0D%0Ab", b"")]
    )


def test_large_duplicate_payloads_are_written_as_revisit_records(
    spark, table, tmp_path
):
    large, small = "é" * 500, "x" * 999
    html = [
        (1, large),
        (7, large),
        (7, large),
        (None, large),
        (2, small),
        (3, small),
        (4, None),
    ]
    html += [(5, ""), (6, "\r\n\r\nWARC/1.1\r\n" * 50_000)]
    pages = [
        (page_id, None if page_id == 1 else "u\n", text, "clash")
        for page_id, text in html
    ]
    pages_df = table("page_id bigint, url string, html string, digest string", pages)
    write_pages(pages_df, str(tmp_path))
    expected = []
    for page_id, text in html:
        payload = (text or "").encode()
        type_and_reference = (
            ("revisit", 7) if page_id in (1, None) else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *type_and_reference)
        )
    assert_same_rows(collect_rows(list_pages(spark, str(tmp_path))), expected)
