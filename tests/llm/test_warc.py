"""Tests for WARC reading, writing and capture assembly. All pages and records are synthetic."""

import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from shelfrank.llm.captures import assemble_captures
from shelfrank.llm.queries import archive_inventory
from shelfrank.llm.warc import parse_records, read_records, write_archives
from shelfrank.sources.literals import create_literal_df
from tests.llm.building import collect_sorted, sort_rows, with_colliding_columns

PAGES_SCHEMA = "page_id bigint, url string, payload binary"
RECORDS_SCHEMA = "record_id string, record_type string, concurrent_to array<string>, refers_to string"


def record(headers: str, block: bytes) -> bytes:
    return (
        f"WARC/1.0\r\n{headers}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_round_trip_preserves_arbitrary_bytes(spark, tmp_path):
    payloads = [
        bytes(range(256)),
        b"\r\n\r\n",
        record("WARC-Type: response", b"inner"),
        b"\n\nx" * 10**6,
        b"",
    ]
    fetched_at = datetime(2024, 4, 6, 14, 30, 5, tzinfo=UTC)
    rows = [
        (i, "http://é.example/a\r\nb", payload, fetched_at)
        for i, payload in enumerate(payloads)
    ]
    write_archives(
        create_literal_df(spark, rows, f"{PAGES_SCHEMA}, fetched_at timestamp"),
        str(tmp_path / "with space"),
    )
    records_df = read_records(spark, str(tmp_path / "with space"))
    assert collect_sorted(records_df.select("page_id", "payload", "stated_digest")) == [
        (i, payload, f"sha256:{hashlib.sha256(payload).hexdigest()}")
        for i, payload in enumerate(payloads)
    ]
    headers = records_df.selectExpr("url", "unix_seconds(date)").collect()
    assert set(headers) == {("http://é.example/a%0D%0Ab", fetched_at.timestamp())}


def test_deduplicates_large_payloads_as_revisit_records(spark, tmp_path):
    large, small = b"x" * 100, b"x" * 99
    rows = [
        (9, "a", large),
        (10, None, large),
        (-2, "c", large),
        (None, "d", large),
        (3, "e", small),
        (4, "f", small),
    ]
    rows += [(5, "g", None), (6, "h", b""), (7, "i", large + b"!")]
    pages_df = create_literal_df(spark, [*rows, rows[2]], PAGES_SCHEMA).selectExpr(
        "*", "'GET /' as request", "url as metadata"
    )
    inventory_df = archive_inventory(
        with_colliding_columns(pages_df, "digest", "seed"), str(tmp_path / "archives")
    )
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert collect_sorted(
        inventory_df.selectExpr(*columns, "size(requests)", "size(metadata)")
    ) == sort_rows(
        (page_id, len(payload or b""), hashlib.sha256(payload or b"").hexdigest())
        + (
            ("revisit", -2)
            if payload == large and page_id != -2
            else ("response", None)
        )
        + (1, int(url is not None))
        for page_id, url, payload in rows
    )


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    rows = [(1, "a", b"short"), (2, "b", bytes(17 * 2**20)), (3, "c", b"")]
    write_archives(
        create_literal_df(spark, rows, PAGES_SCHEMA).coalesce(1),
        str(tmp_path / "archives"),
    )
    remaining, members = (
        b"".join(path.read_bytes() for path in (tmp_path / "archives").glob("part-*")),
        [],
    )
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(
            [
                parsed["payload"]
                for parsed in parse_records(
                    io.BytesIO(decompressor.decompress(remaining))
                )
            ]
        )
        remaining = decompressor.unused_data
    assert sorted(filter(None, members)) == sorted([payload] for *_, payload in rows)


def test_resolves_archive_paths_through_hadoop_configuration(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawls.link./mounted", tmp_path.as_uri()
    )
    rows = [(n, "a", bytes(range(n))) for n in range(40)]
    write_archives(
        create_literal_df(spark, rows, PAGES_SCHEMA),
        "viewfs://crawls/mounted/archives",
        records_per_file=7,
    )
    viewfs_df = read_records(spark, "viewfs://crawls/mounted/archives")
    for records_df in (
        viewfs_df,
        read_records(spark, str(tmp_path / "archives"), streamed=False),
    ):
        assert collect_sorted(
            records_df.select("page_id", "url", "payload")
        ) == sort_rows(rows)


def test_empty_input_returns_no_captures(spark, tmp_path):
    assert (
        archive_inventory(
            create_literal_df(spark, [], PAGES_SCHEMA), str(tmp_path / "archives")
        ).collect()
        == []
    )


def test_reads_third_party_archives(spark, tmp_path):
    concurrent_to_headers = "WARC-Concurrent-To: <a>\r\nWARC-Concurrent-To:\r\n <b>"
    records = [
        record(
            "warc-type: Response\r\nContent-Type: application/http",
            b"HTTP/1.0 200 OK\n\nbody\r\n\r\n",
        ),
        record(
            f"WARC-Type: metadata\r\n{concurrent_to_headers}\r\nWARC-Date: ?", b"k: v"
        ),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    records_df = read_records(spark, str(tmp_path)).select(
        "record_type", "concurrent_to", "http_head", "payload", "date"
    )
    metadata = ("metadata", ["<a>", "<b>"], None, b"k: v", None)
    assert collect_sorted(records_df) == sort_rows(
        [metadata, ("response", [], "HTTP/1.0 200 OK", b"body\r\n\r\n", None)] * 2
    )


def test_corrupt_archive_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record("WARC-Type: resource", b"0123456789")[:-8]
    )
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        read_records(spark, str(tmp_path)).collect()
    with pytest.raises(ValueError, match="starts with"):
        list(parse_records(io.BytesIO(b"<html>")))


def test_joins_records_regardless_of_reference_direction(spark):
    rows = [
        ("r1", "response", [], None),
        ("q1", "request", ["r1"], None),
        ("q1", "request", ["r1"], None),
        ("m1", "metadata", ["r2", "r1", None], None),
        ("r2", "revisit", ["q2"], "r1"),
        ("q2", "request", None, None),
        ("m2", "metadata", ["q2"], None),
        ("m3", "metadata", ["q1", "r2"], None),
        ("r3", "revisit", ["r1"], "lost"),
        ("q4", "request", ["lost"], None),
        (None, "metadata", ["r3"], None),
        ("info", "warcinfo", [], None),
        ("untyped", None, ["r1"], None),
    ]
    captures_df = assemble_captures(
        with_colliding_columns(
            create_literal_df(spark, rows, RECORDS_SCHEMA), "record", "capture_id"
        )
    )
    id_columns = (
        f"{name}.record_id" for name in ("response", "original", "requests", "metadata")
    )
    assert collect_sorted(captures_df.select("capture_id", *id_columns)) == [
        ("q4", None, None, ["q4"], []),
        ("r1", "r1", None, ["q1"], ["m1"]),
        ("r2", "r2", "r1", ["q2"], ["m2", "m3"]),
        ("r3", "r3", None, [], [None]),
    ]


def test_splits_oversized_capture_across_rows(spark):
    rows = [
        ("r", "response", [], None),
        *((f"m{i}", "metadata", ["r"], None) for i in range(300)),
    ]
    parts = (
        assemble_captures(
            create_literal_df(spark, rows, RECORDS_SCHEMA), part_records=50
        )
        .orderBy("part")
        .collect()
    )
    assert [part.response is not None for part in parts] == [True] + [False] * 5
    assert len({entry.record_id for part in parts for entry in part.metadata}) == 300
    assert max(len(part.metadata) for part in parts) < 100
