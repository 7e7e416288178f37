"""Read and write web archives (WARC 1.1, ISO 28500).

All I/O goes through Spark's text data source, so archives can be stored on any file system that
Spark supports, and a failed task leaves no partial file behind.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha1,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searoom.operators.joins import broadcast_if_small
from searoom.session import overridden
from searoom.sources import files
from searoom.sources.scratch import scratch_scope, materialize

RECORD_START, BLANK_LINE = b"WARC/1.", b"\r\n\r\n"
# Some servers use LF line endings instead of CRLF.
HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
URL_PARTS = re.compile(r"(?:[^:/?#]+://(?P<host>[^/?#]*))?/?(?P<path>[^#]*)")
PAGE_ID_FIELD = "page-id"

MIN_REVISIT_BYTES = 1000
BROADCAST_ORIGINALS = 200_000
COMPRESSION_LEVEL, GZIP_FORMAT = 3, 31
ROWS_PER_BATCH = 500
ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}

RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, "
    "url string, date string, http_head string, fields map<string, string>, payload binary, "
    "payload_bytes long, payload_digest string"
)


def _serialise_record(record_type: str, headers: dict[str, str], block: bytes) -> bytes:
    """Serialise a record as a separate gzip member so that other tools can seek to it."""
    fields = {"WARC-Type": record_type, **headers, "Content-Length": len(block)}
    header = "WARC/1.1" + "".join(
        f"\r\n{name}: {value}" for name, value in fields.items()
    )
    record = header.encode() + BLANK_LINE + block + BLANK_LINE
    return zlib.compress(record, COMPRESSION_LEVEL, GZIP_FORMAT)


def _record_id(capture_id: bytes, role: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, capture_id + role.encode())}>"


def _serialise_capture(page: dict, date: str) -> bytes:
    """Serialise the request, response (or revisit) and metadata records for one page."""
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or UNKNOWN_URL
    )
    roles = ("request", "response", "metadata")
    record_ids = {role: _record_id(page["capture"], role) for role in roles}

    def build_headers(role: str, content_type: str) -> dict[str, str]:
        return {
            "WARC-Record-ID": record_ids[role],
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "Content-Type": content_type,
        }

    host, path = URL_PARTS.match(url).groups("")
    http_request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    request_headers = build_headers("request", "application/http;msgtype=request")
    request = _serialise_record("request", request_headers, http_request.encode())

    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    )
    response_headers = build_headers(
        "response", "application/http;msgtype=response"
    ) | {
        "WARC-Concurrent-To": record_ids["request"],
        "WARC-Payload-Digest": f"sha1:{page['digest'].hex()}",
    }
    if page["original"] in (None, page["capture"]):
        response = _serialise_record(
            "response", response_headers, http_head.encode() + page["payload"]
        )
    else:
        response_headers["WARC-Profile"] = REVISIT_PROFILE
        response_headers["WARC-Refers-To"] = _record_id(page["original"], "response")
        response = _serialise_record("revisit", response_headers, http_head.encode())

    metadata_headers = build_headers("metadata", "application/warc-fields")
    metadata_headers["WARC-Concurrent-To"] = record_ids["response"]
    fields = (
        "" if page["page_id"] is None else f"{PAGE_ID_FIELD}: {page['page_id']}\r\n"
    )
    return (
        request
        + response
        + _serialise_record("metadata", metadata_headers, fields.encode())
    )


def _with_original_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Link each page with a duplicate payload to the ``original`` capture that stores it."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    ).withColumn("capture", unhex(sha1(to_json(struct("page_id", "url", "digest")))))
    originals = (
        captures.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "capture")).alias("last"), count("*").alias("count")
        )
        .where(col("count") > 1)
        .select("digest", col("last.capture").alias("original"))
    )
    originals = broadcast_if_small(
        materialize(originals, "originals"), BROADCAST_ORIGINALS
    )
    return captures.join(originals, "digest", "left")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write ``page_id, url, html`` to ``.warc.gz`` files in a new directory, three records per row.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID stores
    the payload and the others get revisit records. Null IDs sort lowest, and ties are broken by a
    hash of the URL. Identical rows produce identical records. Null HTML becomes an empty payload, a
    null URL becomes ``about:blank``, payloads are never truncated, and other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                rows = batch.slice(start, ROWS_PER_BATCH).to_pylist()
                # A small gzip member ends in a zero byte. Strip it; the line separator restores it.
                yield pa.record_batch(
                    {"value": [_serialise_capture(row, date)[:-1] for row in rows]}
                )

    spark = pages.sparkSession
    target = files.OwnedFolder(spark, output_dir)
    with scratch_scope():
        encoded = _with_original_captures(pages, min_revisit_bytes).mapInArrow(
            encode_batches, "value binary"
        )
        writer = encoded.select(col("value").cast("string")).write.mode("append")
        writer.text(output_dir, compression="none", lineSep="\0")
    for entry in files.list_entries(spark, output_dir, "part-*.txt"):
        target.rename(entry.name, entry.name.removesuffix(".txt") + ".warc.gz")


def _parse_header_fields(raw_headers: bytes) -> list[tuple[str, str]]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\r\n"))
    return [(name.lower(), value.strip(" \t")) for name, colon, value in parts if colon]


def _reassemble_records(
    chunks: Iterable[bytes], path: str
) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Yield each record's headers and content block from a file split on ``RECORD_START``.

    The delimiter can also occur inside a record, so fragments are rejoined up to Content-Length.
    """
    fragments = (fragment for chunk in chunks for fragment in chunk.split(RECORD_START))

    def read_continuation() -> bytes:
        if (fragment := next(fragments, None)) is None:
            raise ValueError(f"{path} ends in the middle of a record")
        return RECORD_START + fragment

    if next(fragments).strip():
        raise ValueError(f"{path} does not start with a WARC record")
    for fragment in fragments:
        while BLANK_LINE not in fragment:
            fragment += read_continuation()
        raw_headers, _, rest = fragment.partition(BLANK_LINE)
        headers = _parse_header_fields(raw_headers)
        block = bytearray(rest)
        content_length = dict(headers).get("content-length", "")
        if not content_length.isdecimal():
            raise ValueError(f"{path} has a record without a length")
        while len(block) < int(content_length):
            block += read_continuation()
        yield headers, bytes(block[: int(content_length)])


def _parse_record(
    headers: list[tuple[str, str]], block: bytes, include_payloads: bool
) -> dict:
    get_header = dict(headers).get
    content_type = get_header("content-type", "")
    http_head, payload = None, block
    if content_type.startswith("application/http"):
        raw_head, payload, *_ = *HTTP_HEAD_END.split(block, maxsplit=1), b""
        http_head = raw_head.decode(errors="replace")
    has_fields = content_type.startswith("application/warc-fields")
    return {
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "concurrent_to": [
            value for name, value in headers if name == "warc-concurrent-to"
        ],
        "refers_to": get_header("warc-refers-to"),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "http_head": http_head,
        "fields": dict(_parse_header_fields(block)) if has_fields else None,
        "payload": payload if include_payloads else None,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha1(payload).hexdigest(),
    }


def _read_chunks(spark: SparkSession, input_dir: str, pattern: str) -> DataFrame:
    """Read matching files as ``RECORD_START``-delimited chunks, with file path and split offset."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    return reader.text(
        files.escape_glob(input_dir), lineSep=RECORD_START.decode()
    ).select(
        col("_metadata.file_path").alias("file"),
        "_metadata.file_block_start",
        col("value").cast("binary"),
    )


def _parse_chunks(
    chunks_df: DataFrame, include_payloads: bool, whole_files: bool
) -> DataFrame:
    """Parse each input split. A parse error emits an ``is_cut`` row, or raises if ``whole_files``."""
    schema = StructType.fromDDL(f"{RECORD_SCHEMA}, file string, is_cut boolean")
    arrow_schema = to_arrow_schema(schema)

    def parse_split(path: str, offset: int, chunks: Iterable[bytes]) -> Iterator[dict]:
        try:
            for record in _reassemble_records(
                chain([b""], chunks) if offset else chunks, path
            ):
                yield {**_parse_record(*record, include_payloads), "file": path}
        except ValueError:
            if whole_files:
                raise
            yield {"file": path, "is_cut": True}

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            )
        )
        for split, chunks in groupby(rows, itemgetter(0, 1)):
            for records in batched(
                parse_split(*split, map(itemgetter(2), chunks)), ROWS_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(list(records), arrow_schema)

    return chunks_df.mapInArrow(decode_batches, schema)


def _parse_uncompressed_splits(
    chunks_df: DataFrame, include_payloads: bool
) -> DataFrame:
    """Parse uncompressed files, each of which may be split across multiple tasks.

    Each split begins at a ``RECORD_START``, which is a real record boundary if the previous split
    ends with a complete record. In the rare case that it is not, the file is re-read in one task.
    """
    records = materialize(
        _parse_chunks(chunks_df, include_payloads, whole_files=False), "records"
    )
    retry_paths = [
        row.file for row in records.where("is_cut").select("file").distinct().collect()
    ]
    if not retry_paths:
        return records
    needs_retry = col("file").isin(retry_paths)
    with overridden(chunks_df.sparkSession, ONE_TASK_PER_FILE):
        reparsed = materialize(
            _parse_chunks(
                chunks_df.where(needs_retry), include_payloads, whole_files=True
            ),
            "records",
        )
    return records.where(~needs_retry).union(reparsed)


def read_records(
    spark: SparkSession, input_dir: str, include_payloads: bool = True
) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files under a directory, one row per record.

    Files are never fully loaded into memory. Each compressed file is streamed through one task;
    uncompressed files are split across tasks and read eagerly into a scratch table. Payload length
    and SHA-1 are computed from the bytes read, even if ``include_payloads`` is false. A corrupt
    file raises an error that includes its path.
    """
    records = _parse_chunks(
        _read_chunks(spark, input_dir, "*.warc.gz"), include_payloads, whole_files=True
    )
    if (uncompressed := _read_chunks(spark, input_dir, "*.warc")).inputFiles():
        records = records.union(
            _parse_uncompressed_splits(uncompressed, include_payloads)
        )
    return records.drop("file", "is_cut")
