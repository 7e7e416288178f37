import gzip
import hashlib
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import input_file_name, unix_seconds

from searoom.llm.captures import assemble_captures
from searoom.llm.warc_files import read_records, write_archives
from searoom.session import overridden
from searoom.sources.scratch import materialize
from tests.hot_keys import simulate_large_tables, max_task_row_fraction
from tests.llm.corpus import generate_text, count_row_values, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "4001"}
SHARED, SMALL = "é" * 500, "x" * 999
NESTED_WARC_CONTENT = (
    "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n\x00😀\r\n\r\nWARC/1."
)
PAGES = [
    (1, "http://a.example/one?x=1#top", SHARED),
    (2, "http://a.example/two", SHARED),
    (2, "http://a.example/two", SHARED),
    (None, "http://a.example/none", SHARED),
    (9, "http://b.example", SHARED),
    (3, "http://a.example/WARC/1.0", SMALL),
    (4, "http://a.example/line\r\nbreak", SMALL),
    (5, None, None),
    (6, "", ""),
    (7, "http://a.example/nested", NESTED_WARC_CONTENT),
    (7, "http://a.example/nested", NESTED_WARC_CONTENT),
    (8, "http://ü.example/long", generate_text(8, 300_000)),
]


def make_warc_record(
    record_type: str,
    record_id: str,
    *concurrent_ids: str,
    block: bytes = b"",
    extra: str = "",
) -> bytes:
    """Build a synthetic WARC record that mimics a third-party crawler's output."""
    headers = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
    ]
    headers += [
        f"WARC-Concurrent-To:\r\n <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    headers.append(f"{extra}Content-Length: {len(block)}")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("crawl") / "archives"
    pages_df = with_conflicting_columns(
        spark.createDataFrame(PAGES, PAGE_SCHEMA)
    ).repartition(3)
    write_archives(pages_df, str(path), captured_at=datetime(2020, 1, 2, tzinfo=UTC))
    return path


def test_resolves_revisits_of_one_page_without_task_skew(spark, tmp_path):
    pages_df = spark.range(2000).selectExpr(
        "id AS page_id", "'' AS url", "repeat('x', 1000) AS html"
    )
    write_archives(pages_df, str(tmp_path / "archives"))
    records_df = materialize(read_records(spark, str(tmp_path / "archives")), "records")
    with simulate_large_tables(spark):
        revisits_df = assemble_captures(records_df).filter(
            "original.capture_id != capture_id"
        )
        assert (
            revisits_df.count() == 1999 and max_task_row_fraction(revisits_df) < 1 / 2
        )


def test_round_trip_preserves_pages(spark, folder):
    captures = assemble_captures(read_records(spark, str(folder)))
    captures = captures.withColumn("seconds", unix_seconds("captured_at")).collect()
    actual = Counter(
        (row.metadata.fields.get("page-id"), bytes(row.response.payload))
        for row in captures
    )
    assert actual == Counter(
        (page_id and str(page_id), (html or "").encode()) for page_id, _, html in PAGES
    )
    for row in captures:
        assert (
            row.response.payload_digest
            == hashlib.sha1(row.response.payload).hexdigest()
        )
        assert row.response.payload_bytes == len(row.response.payload)
        assert (row.response.status, row.n_companions, row.seconds) == (
            200,
            2,
            1577923200,
        )
    revisits = [row for row in captures if row.response.record_type == "revisit"]
    assert [row.original.url for row in revisits] == ["http://b.example"] * 4
    requests = {row.url: row.request.http_head for row in captures}
    assert requests[PAGES[0][1]] == "GET /one?x=1 HTTP/1.1\r\nHost: a.example"
    assert {"about:blank", "http://a.example/line%0D%0Abreak"} < requests.keys()


def test_writes_one_gzip_member_per_record_and_deduplicates_payloads(folder):
    members = []
    for file in folder.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(members) == 3 * len(PAGES)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert sum(SHARED.encode() in member for member in members) == 1


def test_resolves_record_links_in_both_directions_across_files(spark, tmp_path):
    binary_payload = bytes(range(256))
    primary_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "a", "a-request", block=binary_payload),
        make_warc_record("response", "b"),
        make_warc_record("resource", "alone"),
        make_warc_record("revisit", "dangling", extra="WARC-Refers-To: <gone>\r\n"),
    ]
    companion_records = [
        make_warc_record("request", "a-request"),
        make_warc_record("metadata", "a-notes", "a-request"),
        make_warc_record("request", "b-request", "b"),
        make_warc_record("metadata", "b-notes-2", "b"),
        make_warc_record("metadata", "b-notes-1", "b", "b-request"),
        make_warc_record("request", "unanswered", "gone"),
    ]
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(b"".join(primary_records)))
    (tmp_path / "two.warc").write_bytes(b"".join(companion_records))
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    columns = (
        "request.record_id",
        "metadata.record_id",
        "n_companions",
        "response.payload",
    )
    assert set(count_row_values(captures_df, "capture_id", *columns)) == {
        ("<a>", "<a-request>", "<a-notes>", 2, binary_payload),
        ("<b>", "<b-request>", "<b-notes-1>", 3, b""),
        ("<alone>", None, None, 0, b""),
        ("<dangling>", None, None, 0, None),
    }


def test_splits_uncompressed_file_across_tasks(spark, tmp_path):
    blocks = {f"r{n}": generate_text(n, n % 50).encode() for n in range(300)}
    content = b"".join(
        make_warc_record("resource", record_id, block=block)
        for record_id, block in blocks.items()
    )
    (tmp_path / "large.warc").write_bytes(content)
    with overridden(spark, SMALL_SPLIT_CONF):
        records_df = read_records(spark, str(tmp_path))
    expected = {(f"<{record_id}>", block): 1 for record_id, block in blocks.items()}
    assert count_row_values(records_df, "record_id", "payload") == expected
    assert max_task_row_fraction(records_df, input_file_name()) < 1 / 5


def test_preserves_nested_archive_payload_across_splits(spark, tmp_path):
    inner = b"".join(
        make_warc_record("resource", f"inner{n}", block=b"x" * 90) for n in range(100)
    )
    outer = [
        make_warc_record("warcinfo", "first"),
        make_warc_record("resource", "outer", block=inner),
    ]
    (tmp_path / "nested 100%.warc").write_bytes(
        b"".join([*outer, make_warc_record("resource", "last")])
    )
    (tmp_path / "other.warc").write_bytes(make_warc_record("resource", "other"))
    (tmp_path / "empty.warc").touch()
    with overridden(spark, SMALL_SPLIT_CONF):
        records_df = read_records(spark, str(tmp_path))
    expected = [("<first>", b""), ("<outer>", inner), ("<last>", b""), ("<other>", b"")]
    assert count_row_values(records_df, "record_id", "payload") == Counter(expected)


def test_truncated_file_error_includes_file_name(spark, tmp_path):
    # Intentionally truncate the record.
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("response", "a", block=b"x" * 100)[:-50]
    )
    with pytest.raises(PythonException, match="cut.warc ends in the middle"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_yields_no_captures_and_existing_output_dir_raises(spark, tmp_path):
    empty_df = spark.createDataFrame([], PAGE_SCHEMA)
    path = str(tmp_path / "archives")
    write_archives(empty_df, path)
    assert assemble_captures(read_records(spark, path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(empty_df, path)
