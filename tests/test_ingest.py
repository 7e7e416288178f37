"""Test ingestion from folders on disk. All reports are synthetic; some are deliberately invalid."""

import gzip
import logging
from pathlib import Path

import pytest

from searoom import Circle
from searoom.jobs.analysis import classify_encounters
from searoom.jobs.ingest import (
    IngestOptions,
    FileCounts,
    audit_lines,
    ingest_files,
    ingest_folder,
    quarantine_lines,
)
from searoom.plans import ingest_sql
from searoom.sources import daily_csv, ping_store
from searoom.sources.ping_store import PingStore
from searoom.sources.tables import load, read_pings
from searoom.streaming.ingest import start_ingest
from searoom.streaming.targets import StreamTarget
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import (
    HEADER,
    timestamp_at,
    collect_sorted_column,
    rows,
    write_tables,
)

SAMPLE_CSV = f"""{HEADER}
22/12/2021 00:00:00,219000001,55.225,14.245,Under way,8.5,ALFA,Cargo,kept
22/12/2021 00:00:10,002190047,55.226,14.246,Under way,abc,"BRAVO, ""II\""",Fishing,kept

22/12/2021 00:00:20,219000003,55.227,14.247
31/02/2021 00:00:30,219000004,55.225,14.245,Under way,8.5,DELTA,Cargo,bad date
22/12/2021 00:00:40,,55.225,14.245,Under way,8.5,ECHO,Cargo,no id
22/12/2021 00:00:50,219000006,91.0,14.245,Under way,8.5,FOXTROT,Cargo,bad latitude
22/12/2021 00:01:00,219000007,57.0,14.245,Under way,8.5,GOLF,Cargo,outside the box
22/12/2021 00:01:10,219000008,56.0,15.6,Under way,8.5,HOTEL,Cargo,outside the circle
"""


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in [box]").mkdir()
    return tmp_path / "in [box]"


@pytest.fixture
def table(tmp_path):
    return tmp_path / "pings"


def write_daily_csv(
    inbox: Path, day: int, *mmsis: int, latitude: float = 55.225
) -> str:
    """Write a small CSV with a different column order from SAMPLE_CSV and return its name."""
    lines = [f"{mmsi},14.245,{latitude},22/12/2021 00:00:00,Moored,1" for mmsi in mmsis]
    name = f"aisdk-2021-12-{day:02d}.csv"
    header = "MMSI,Longitude,Latitude,Timestamp,Navigational status,SOG"
    (inbox / name).write_text("\r\n".join([header, *lines]))
    return name


def stored(spark, table_dir: Path) -> list[tuple[int, int]]:
    pings = rows(PingStore(spark, str(table_dir)).read())
    return sorted((int(row["source_file"][-2:]), row["mmsi"]) for row in pings)


def list_partition_files(table_dir: Path, day: int) -> set[Path]:
    return set(table_dir.glob(f"source_file=*-{day:02d}/*.snappy.parquet"))


def test_files_with_different_schemas_are_parsed_filtered_and_counted(
    spark, inbox, table, caplog
):
    (inbox / "aisdk-2021-12-01.csv").write_text(SAMPLE_CSV)
    (inbox / "aisdk-2021-11-30.csv").write_text(SAMPLE_CSV)
    reordered_file = write_daily_csv(inbox, 2, 7, 7)
    empty_file = write_daily_csv(inbox, 3)
    with caplog.at_level(logging.INFO, "searoom"):
        report = ingest_folder(spark, str(inbox), str(table))

    assert report.stored == {
        "aisdk-2021-12-01.csv": FileCounts(8, 5, 3),
        reordered_file: FileCounts(2, 2, 2),
        empty_file: FileCounts(0, 0, 0),
    }
    assert "aisdk-2021-12-01.csv: 5 valid reports, 3 inside the circle" in caplog.text
    pings = rows(PingStore(spark, str(table)).read().orderBy("mmsi"))
    assert [
        (row["mmsi"], row["timestamp"], row["sog"], row["name"]) for row in pings
    ] == [
        (7, timestamp_at(0), 1.0, None),
        (7, timestamp_at(0), 1.0, None),
        (2190047, timestamp_at(10), None, 'BRAVO, "II"'),
        (219000001, timestamp_at(0), 8.5, "ALFA"),
        (219000003, timestamp_at(20), None, None),
    ]
    assert pings[0]["distance_from_center_nm"] == 0


def test_read_folder_matches_reference_sql(spark, data_dir, inbox):
    contents_sql = """SELECT file_name, coalesce(header, '') || chr(10)
        || coalesce(string_agg(line, chr(10) ORDER BY line_id), '') AS content
        FROM daily_files LEFT JOIN daily_lines USING (file_id) GROUP BY file_name, header"""
    for file in run_sql(contents_sql, data_dir).to_pylist():
        (inbox / file["file_name"]).write_text(file["content"], encoding="utf-8")
    expected_sql = f"""WITH {ingest_sql.build_parsing_ctes()}
        SELECT file_name, {ingest_sql.REPORT_COLUMNS} FROM reports WHERE accepted"""
    reports_df = daily_csv.read_folder(spark, str(inbox))
    assert_same_rows(reports_df.toArrow(), run_sql(expected_sql, data_dir))


def test_ingest_raises_when_no_files_match(spark, inbox, table):
    (inbox / "AISDK-2021-12-01.csv").write_text(SAMPLE_CSV)
    with pytest.raises(FileNotFoundError, match="aisdk-2021-12"):
        ingest_folder(spark, str(inbox), str(table))


def test_glob_pattern_matches_files_in_subfolders(spark, inbox, table):
    for day in (1, 2):
        (inbox / f"week {day}").mkdir()
        write_daily_csv(inbox / f"week {day}", day, 7)
    ingest_folder(spark, str(inbox), str(table), "week*/*.csv")
    assert stored(spark, table) == [(1, 7), (2, 7)]


def test_file_with_invalid_header_is_reported_and_not_written(
    spark, inbox, table, caplog
):
    (inbox / "aisdk-2021-12-01.csv").write_text(
        SAMPLE_CSV.replace("MMSI", "Id").replace("SOG", "Kn")
    )
    (inbox / "aisdk-2021-12-02.csv").write_text(
        SAMPLE_CSV.replace("Extra (unused)", "ship-type")
    )
    (inbox / "aisdk-2021-12-03.csv").touch()
    report = ingest_folder(spark, str(inbox), str(table))
    assert len(report.rejected) == 3 and not report.stored
    assert "aisdk-2021-12-01.csv is rejected: missing columns: mmsi, sog" in caplog.text
    assert not table.exists() and stored(spark, table) == []
    assert daily_csv.read_folder(spark, str(inbox)).count() == 0


def test_ingest_raises_on_partition_name_collision(spark, inbox, table):
    for name in ("day.csv", "day.txt"):
        (inbox / name).write_text(SAMPLE_CSV)
    with pytest.raises(ValueError, match="stored as: day"):
        ingest_folder(spark, str(inbox), str(table), "day.*")


def test_ingest_handles_gzip_special_file_names_and_long_lines(spark, inbox, table):
    name = "day 1+2 {50%} [a=b]"
    long_line = "22/12/2021 00:00:00,5,55.225,14.245" + ",x" * 30_000
    (inbox / f"{name}.gz").write_bytes(
        gzip.compress(f"\ufeff{SAMPLE_CSV}{long_line}".encode())
    )
    store = PingStore(spark, str(table))
    for circle, n_rows in ((Circle(radius_nm=200), 6), (Circle(radius_nm=0.1), 3)):
        ingest_folder(spark, str(inbox), str(table), "*.gz", circle, resume=True)
        assert store.describe().select("source_file", "n_rows").collect() == [
            (name, n_rows)
        ]
    ingest_folder(spark, str(inbox), str(table), "*.gz", Circle(0, 0, 1))
    assert store.read().count() == 0


def test_redelivered_file_overwrites_only_its_partition(spark, inbox, table):
    for day in (1, 2, 3):
        write_daily_csv(inbox, day, 10 * day, 10 * day + 1)
    ingest_folder(spark, str(inbox), str(table))
    original_files = list_partition_files(table, 1)

    write_daily_csv(inbox, 2, 99)
    write_daily_csv(inbox, 3, 99, latitude=10)
    for _ in range(2):
        ingest_folder(spark, str(inbox), str(table), "*-0[23].csv")
        assert stored(spark, table) == [(1, 10), (1, 11), (2, 99)]
    assert original_files and list_partition_files(table, 1) == original_files


def test_interrupted_ingest_resumes_from_last_commit(spark, inbox, table, monkeypatch):
    names = [write_daily_csv(inbox, day, day, day + 10) for day in (1, 2, 3)]
    original_write = ping_store.replace_partitions

    def fail_during_second_file(pings_df, *args, **kwargs):
        original_write(pings_df.filter("mmsi <> 12"), *args, **kwargs)
        if list_partition_files(table, 2):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ping_store, "replace_partitions", fail_during_second_file)
        entries = daily_csv.find_files(spark, str(inbox), "*")
        ingest_files(spark, entries, str(table), files_per_commit=1)
    assert stored(spark, table) == [(1, 1), (1, 11), (2, 2)]
    committed_files = list_partition_files(table, 1)

    report = ingest_folder(spark, str(inbox), str(table), resume=True)
    assert (report.skipped, list(report.stored)) == (names[:1], names[1:])
    assert stored(spark, table) == [
        (day, day + offset) for day in (1, 2, 3) for offset in (0, 10)
    ]
    assert list_partition_files(table, 1) == committed_files

    write_daily_csv(inbox, 3, 1000)
    assert (
        list(ingest_folder(spark, str(inbox), str(table), resume=True).stored)
        == names[2:]
    )


def test_streaming_ingest_processes_each_file_once(
    spark, inbox, table, tmp_path, caplog
):
    target = StreamTarget(str(table), str(tmp_path / "checkpoint"))
    write_daily_csv(inbox, 2, 20)
    (inbox / "aisdk-2021-12-09.csv").write_text("Timestamp\n")
    (inbox / "aisdk-2021-12-02.csv.bak").write_text(SAMPLE_CSV)
    start_ingest(spark, str(inbox), target).awaitTermination()
    original_files = list_partition_files(table, 2)
    assert "aisdk-2021-12-09.csv is rejected" in caplog.text

    write_daily_csv(inbox, 1, 10)
    start_ingest(spark, str(inbox), target).awaitTermination()
    assert stored(spark, table) == [(1, 10), (2, 20)]
    assert list_partition_files(table, 2) == original_files


def test_streaming_ingest_detects_empty_and_hidden_files(
    spark, inbox, table, tmp_path, caplog
):
    target = StreamTarget(
        str(table), str(tmp_path / "checkpoint"), interval="100 milliseconds"
    )
    (inbox / "_early-01.csv").write_text(SAMPLE_CSV)
    query = start_ingest(spark, str(inbox), target, "*.csv")
    (inbox / "empty.csv").touch()
    query.processAllAvailable()
    query.stop()
    assert (
        caplog.text.count("empty.csv is rejected") == 1
        and len(stored(spark, table)) == 3
    )


@pytest.mark.parametrize("name", ["ALFA", '"ALFA, ""I"""'])
def test_million_field_line_is_parsed_from_file_and_table(spark, inbox, tmp_path, name):
    line = (
        f"22/12/2021 00:00:00,5,55.225,14.245,Under way,8.5,{name},Cargo"
        + "," * 1_000_000
    )
    (inbox / "wide.csv").write_text(f"{HEADER}\n{line}\n")
    tables = {
        "daily_files": [{"file_id": 1, "file_name": "wide.csv", "header": HEADER}],
        "daily_lines": [{"line_id": 1, "file_id": 1, "line": line}],
    }
    files_df, lines_df = (
        load(spark, write_tables(tmp_path, tables), table_name) for table_name in tables
    )
    ingest_folder(spark, str(inbox), str(tmp_path / "stored"), "*.csv")
    for reports_df in (
        daily_csv.read_folder(spark, str(inbox)),
        daily_csv.parse_lines(lines_df, daily_csv.check_headers(files_df)),
        PingStore(spark, str(tmp_path / "stored")).read(),
    ):
        (report,) = reports_df.collect()
        assert (report.mmsi, report.sog, report.ship_type) == (5, 8.5, "Cargo")


def test_ingest_reads_hidden_files_and_continues_past_corrupt_file(
    spark, inbox, table, scratch_dir
):
    names = [".x.csv", "10:30.csv", "_x.csv", "plain.csv"]
    for name in names:
        (inbox / name).write_bytes(
            SAMPLE_CSV.replace("Extra", "Længde").encode("latin-1")
        )
    (inbox / "broken.gz").write_text("not packed at all")
    report = ingest_folder(spark, str(inbox), str(table), "*")
    assert report.stored == dict.fromkeys(names, FileCounts(8, 5, 3))
    assert "cannot be opened" in report.rejected["broken.gz"]
    assert PingStore(spark, str(table)).read().count() == 12 and not any(
        scratch_dir.iterdir()
    )
    assert collect_sorted_column(
        daily_csv.read_folder(spark, str(inbox)), "file_name"
    ) == sorted(names * 8)


def test_files_with_special_names_are_read_in_place(spark, inbox, scratch_dir):
    names = [f"10:{minute:02}.csv" for minute in range(40)]
    names += [
        "_50% å+#?.csv",
        ".x",
        "x.csv._COPYING_",
        "_bare",
        "_dot.",
        "9:00.csv.gz",
        "_y.GZ",
    ]
    for name in names:
        maybe_compress = gzip.compress if name.lower().endswith(".gz") else bytes
        (inbox / name).write_bytes(maybe_compress(SAMPLE_CSV.encode()))
    assert collect_sorted_column(
        daily_csv.read_folder(spark, str(inbox)), "file_name"
    ) == sorted(names * 8)
    assert not any(scratch_dir.iterdir())


def test_audit_accounts_for_every_line_after_each_run(spark, inbox, table, tmp_path):
    options = IngestOptions(quarantine_dir=str(tmp_path / "quarantine"))

    def ingest_and_audit(good_csv: str, bad_csv: str) -> list[tuple]:
        (inbox / "good.csv").write_text(good_csv)
        (inbox / "bad.csv").write_text(bad_csv)
        report = ingest_folder(spark, str(inbox), str(table), "*", extras=options)
        return sorted(
            map(tuple, audit_lines(spark, report, options.quarantine_dir).collect())
        )

    lines = SAMPLE_CSV.splitlines()
    for _ in range(2):
        assert ingest_and_audit(f"{SAMPLE_CSV}{HEADER}\n \t\n", "\nx\n\nx\n") == [
            ("bad.csv", "bad_header", "x", 2),
            ("bad.csv", "blank", None, 1),
            ("good.csv", "bad_mmsi", lines[6], 1),
            ("good.csv", "bad_timestamp", HEADER, 1),
            ("good.csv", "bad_timestamp", lines[5], 1),
            ("good.csv", "blank", None, 2),
            ("good.csv", "out_of_range", lines[7], 1),
            ("good.csv", "outside", None, 2),
            ("good.csv", "stored", None, 3),
        ]
    assert ingest_and_audit("\n".join(lines[:2]), "") == [
        ("good.csv", "stored", None, 1)
    ]


def test_head_on_encounter_is_classified_end_to_end_from_csv(spark, inbox, table):
    vessels = [(1, 0.002, 14.245, "360,2"), (2, -0.002, 14.246, "181.5,511")]
    lines = [
        f"22/12/2021 00:0{step + 1}:00,{mmsi},{55.2255 + dlat * step},{lon},Sailing,8,{direction}"
        for step in (-1, 0, 1)
        for mmsi, dlat, lon, direction in vessels
    ]
    header = "Timestamp,MMSI,Latitude,Longitude,Navigational status,SOG,COG,Heading"
    (inbox / "day.csv").write_text("\n".join([header, *lines]))
    ingest_folder(
        spark, str(inbox), str(table), "*", extras=IngestOptions(directions=True)
    )
    directions = read_pings(spark, str(table)).select("cog", "heading").collect()
    assert set(directions) == {(None, 2), (181.5, None)}
    (encounter,) = classify_encounters(spark, str(table)).collect()
    assert (encounter.angle, encounter.situation) == (179.5, "head_on")


def test_every_line_is_either_valid_or_quarantined(spark, odd_dir, tmp_path):
    lines_df = load(spark, odd_dir, "daily_lines")
    files_df = load(spark, odd_dir, "daily_files")
    quarantine_lines(lines_df.limit(20), files_df, str(tmp_path))
    valid_path, quarantine_path = quarantine_lines(
        lines_df, files_df, str(tmp_path)
    ).values()
    valid_df = spark.read.parquet(valid_path).drop("file_name", "reason", "line")
    assert_same_rows(valid_df.toArrow(), run_sql(ingest_sql.VALID_REPORTS, odd_dir))
    expected_ids = run_sql(
        f"WITH {ingest_sql.build_parsing_ctes()} SELECT line_id FROM reports", odd_dir
    )
    ids_df = valid_df.select("line_id").union(
        spark.read.parquet(quarantine_path).select("line_id")
    )
    assert_same_rows(ids_df.toArrow(), expected_ids)

    quarantine_lines(lines_df.filter("line_id < 0"), files_df, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).isEmpty()
