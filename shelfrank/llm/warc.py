"""Read and write web archives in the WARC format (ISO 28500)."""

import gzip
import io
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    current_timestamp,
    explode,
    expr,
    lit,
    lower,
    make_dt_interval,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from shelfrank.operators.partitioning import broadcast_if_small
from shelfrank.sources.folders import Folder
from shelfrank.sources.schemas import InputError
from shelfrank.sources.scratch import ScratchArea

# The extension header for the page id, and the standard profile URI for identical-payload revisit records.
PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Bytes of record data that a read task buffers before yielding a batch to Spark.
BATCH_BYTES = 8 * 2**20

# Hadoop URI schemes of the file systems that Arrow can open.
STREAMED_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs")

_GZIP_MAGIC = b"\x1f\x8b"
_COMPANION_CONTENT_TYPES = {
    "request": "application/http; msgtype=request",
    "metadata": "application/warc-fields",
}

# Maps lowercase WARC header names to output column names.
_HEADER_TO_COLUMN = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-target-uri": "url",
    "warc-date": "date",
    "warc-refers-to": "refers_to",
    "warc-payload-digest": "stated_digest",
    PAGE_ID_FIELD.lower(): "page_id",
    "content-type": "content_type",
}
_RECORD_SCHEMA = pa.schema(
    [(name, pa.string()) for name in _HEADER_TO_COLUMN.values()]
    + [
        ("concurrent_to", pa.list_(pa.string())),
        ("http_head", pa.string()),
        ("payload", pa.binary()),
    ]
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    records_per_file: int = 150_000,
) -> None:
    """Write each page as a response record, or as a revisit record if a page with a smaller id has the same payload.

    ``pages`` requires an integer ``page_id``, ``url`` and ``payload`` (binary, or a string written as UTF-8).
    Optional columns are ``fetched_at`` and the strings ``request`` and ``metadata``, which are written as records
    concurrent to the response. Payloads smaller than ``min_revisit_bytes`` are never deduplicated. ``path`` is a new
    directory on any file system Spark can access; files are committed like any other Spark output. Each record is a
    separate gzip member, so it can be fetched by offset.

    A null payload is written as empty, a null id or URL omits that header, a null timestamp defaults to the write
    time, and a null request or metadata produces no record. Pages without an id rank last when choosing the
    original of a payload. Duplicate rows produce duplicate records with the same record id. Each payload is held
    fully in memory, an empty DataFrame produces no records, and other columns are ignored.
    """

    def optional_column(name: str, data_type: str) -> Column:
        return (col(name) if name in pages.columns else lit(None)).try_cast(data_type)

    payload = coalesce(col("payload").cast("binary"), lit(b""))
    captures = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
        *(
            optional_column(name, "string").alias(name)
            for name in ("request", "metadata")
        ),
        optional_column("fetched_at", "timestamp").alias("fetched_at"),
    ).withColumn(
        "seed",
        md5(to_json(struct("page_id", "url", "digest", unix_micros("fetched_at")))),
    )

    with ScratchArea(pages.sparkSession) as scratch:
        original_seed = F.min(struct(col("page_id").isNull(), "page_id", "seed"))[
            "seed"
        ]
        by_digest = captures.filter(
            octet_length("payload") >= min_revisit_bytes
        ).groupBy("digest")
        duplicates = (
            by_digest.agg(original_seed.alias("original"), count("*").alias("n"))
            .filter("n > 1")
            .drop("n")
        )
        duplicates = scratch.materialize(duplicates)
        captures = captures.join(
            broadcast_if_small(duplicates, duplicates.count()), "digest", "left"
        )
        records = captures.select(
            explode(array(*_build_capture_records())).alias("record")
        ).dropna()
        # The text writer does not validate UTF-8, and the NUL line separator restores each gzip member's last byte.
        members = records.select(
            arrow_udf(_to_truncated_gzip_members, "binary")("record").cast("string")
        )
        members.write.option("maxRecordsPerFile", records_per_file).text(
            path, compression="none", lineSep="\0"
        )


def read_records(
    spark: SparkSession, path: str, streamed: bool | None = None
) -> DataFrame:
    """Read the plain or gzipped archives under ``path`` into a DataFrame with one row per record.

    With ``streamed``, files can be any size, but they are opened by Arrow, which ignores the Hadoop configuration.
    Otherwise Spark reads them using the session's credentials and mounts, and a task loads each stored file fully
    into memory. By default, files are streamed only for ``STREAMED_SCHEMES``.

    The columns are ``record_id``, ``record_type``, ``url``, ``date``, ``refers_to``, ``stated_digest``,
    ``page_id``, ``content_type``, the array ``concurrent_to``, the ``http_head`` of an HTTP message, the
    ``payload`` that follows it, and the payload's ``payload_bytes`` and hex ``payload_sha256``. Missing or
    unparseable fields are null. A truncated or non-WARC file fails the job with an error naming the file.
    """
    if streamed is None:
        file_system, _ = Folder(spark, path).hadoop()
        streamed = file_system.getUri().getScheme() in STREAMED_SCHEMES
    # Spark lists the files and assigns them to tasks by size. It reads ``content`` only if that column is selected.
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    header_ddl = ", ".join(f"{name} string" for name in _HEADER_TO_COLUMN.values())
    content = lit(None).cast("binary") if streamed else col("content")
    records = files.select("_metadata.file_path", content.alias("content")).mapInArrow(
        _read_files,
        f"{header_ddl}, concurrent_to array<string>, http_head string, payload binary",
    )
    return records.withColumns(
        {
            "record_type": lower("record_type"),
            "date": try_to_timestamp("date"),
            "page_id": col("page_id").try_cast("bigint"),
            "payload_bytes": octet_length("payload").cast("bigint"),
            "payload_sha256": sha2("payload", 256),
        }
    )


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of an uncompressed archive. Blocks are read by Content-Length, so they may hold any bytes."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:20]!r}")
        fields = _read_header_fields(stream)
        content_length = int(dict(fields).get("content-length", -1))
        if (
            content_length < 0
            or len(block := stream.read(content_length)) < content_length
        ):
            raise ValueError("a record has no length or is shorter than it")
        record = {
            _HEADER_TO_COLUMN[name]: value
            for name, value in fields
            if name in _HEADER_TO_COLUMN
        }
        record["concurrent_to"] = [
            value for name, value in fields if name == "warc-concurrent-to"
        ]
        if record.get("content_type", "").lower().startswith("application/http"):
            head, block = _split_http(block)
            record["http_head"] = head.decode("utf-8", "replace")
        yield record | {"payload": block}


def _read_header_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read header fields up to the blank line. A line starting with whitespace continues the previous field."""
    fields = []
    while line := stream.readline().rstrip(b"\r\n").decode("utf-8", "replace"):
        if line[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}".strip())
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip().lower(), value.strip()))
    return fields


def _split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into head and body, allowing for servers that use bare LF line endings."""
    head, _, body = message.partition(b"\r\n\r\n")
    return tuple(message.split(b"\n\n", 1)) if b"\n\n" in head else (head, body)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, n_bytes = [], 0
    for uri, content in (file for batch in batches for file in zip(*batch.columns)):
        for record in _read_file(uri.as_py(), content.as_buffer()):
            records.append(record)
            n_bytes += len(record["payload"]) + 1024
            if n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _open_stream(uri: str) -> pa.NativeFile:
    # Hadoop and Arrow use different URI schemes for S3.
    file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return file_system.open_input_stream(path, compression=None)


def _read_file(uri: str, content: pa.Buffer | None) -> Iterator[dict]:
    with io.BufferedReader(
        _open_stream(uri) if content is None else pa.BufferReader(content), 2**20
    ) as stream:
        is_gzipped = stream.peek(2).startswith(_GZIP_MAGIC)
        try:
            yield from parse_records(
                io.BufferedReader(gzip.GzipFile(fileobj=stream), 2**20)
                if is_gzipped
                else stream
            )
        except (ValueError, EOFError, gzip.BadGzipFile) as error:
            raise InputError(f"Archive {uri} is damaged: {error}") from error


def _to_truncated_gzip_members(records: pa.Array) -> pa.Array:
    """Gzip each record and drop the trailing zero byte.

    For records of 16 MB or more the last byte is nonzero, so an empty gzip member is appended first.
    """
    members = (
        gzip.compress(record + b"\r\n\r\n", 1, mtime=0)
        for record in records.to_pylist()
    )
    return pa.array(
        [
            (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
            for member in members
        ],
        records.type,
    )


def _build_capture_records() -> list[Column]:
    response_id = _record_id("seed", "response")
    is_revisit = coalesce(col("original") != col("seed"), lit(False))
    http_head = concat(
        lit("HTTP/1.1 200 OK\r\nContent-Length: "),
        octet_length("payload").cast("string"),
        lit("\r\n\r\n"),
    )
    response = _format_record(
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": response_id,
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _record_id("original", "response")),
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "Content-Type": lit("application/http; msgtype=response"),
        },
        concat(
            http_head.cast("binary"),
            when(is_revisit, lit(b"")).otherwise(col("payload")),
        ),
    )
    request, metadata = (
        _format_record(
            {
                "WARC-Type": lit(record_type),
                "WARC-Record-ID": _record_id("seed", record_type),
                "WARC-Concurrent-To": response_id,
                "Content-Type": lit(content_type),
            },
            col(record_type).cast("binary"),
        )
        for record_type, content_type in _COMPANION_CONTENT_TYPES.items()
    )
    return [request, response, metadata]


def _format_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize a record without its trailing CRLFs. Null fields are omitted; a null block returns null."""
    epoch_seconds = unix_seconds(coalesce("fetched_at", current_timestamp()))
    utc_timestamp = expr("timestamp_ntz'1970-01-01'") + make_dt_interval(
        secs=epoch_seconds
    )
    common_fields = {
        "WARC-Date": concat(
            replace(utc_timestamp.cast("string"), lit(" "), lit("T")), lit("Z")
        ),
        "WARC-Target-URI": replace(
            replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
        ),
        PAGE_ID_FIELD: col("page_id").cast("string"),
        "Content-Length": octet_length(block).cast("string"),
    }
    header_lines = (
        concat(lit(f"{name}: "), value)
        for name, value in {**fields, **common_fields}.items()
    )
    return concat(
        concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit("\r\n")).cast("binary"),
        block,
    )


def _record_id(seed: str, record_type: str) -> Column:
    """Build a deterministic name-based UUID, so that task retries write the same ids."""
    hex_digest = md5(concat(seed, lit(record_type)))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
