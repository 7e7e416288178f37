import json

import pyarrow.parquet as pq

from searoom import cli
from searoom.sources.tables import PING_SCHEMA
from tests.made_up import HEADER, ENCOUNTER_PINGS, ping, write_parquet, write_tables


def test_ingest_and_report_build_map_from_csv_files(tmp_path):
    lines = [
        f"{row['timestamp']:%d/%m/%Y %H:%M:%S},{row['mmsi']},{row['latitude'] - 50},0.001,Sailing,5"
        for row in ENCOUNTER_PINGS
    ]
    (tmp_path / "monday.csv").write_text("\n".join([HEADER, *lines]))
    (tmp_path / "broken.csv").write_text("MMSI\n")
    pings_dir = str(tmp_path / "pings")
    maps_dir = tmp_path / "maps"

    area_options = ["--latitude", "5", "--longitude", "0", "--radius-nm", "20"]
    assert (
        cli.main(
            ["ingest", str(tmp_path), pings_dir, "--pattern", "*.csv", *area_options]
        )
        == 1
    )
    assert (
        cli.main(["report", pings_dir, str(maps_dir), "--map-name", "monday.geojson"])
        == 0
    )
    assert len(json.loads((maps_dir / "monday.geojson").read_text())["features"]) == 8


def test_analyse_applies_rule_options(tmp_path):
    pings_path = tmp_path / "pings.parquet"
    output_dir = tmp_path / "findings"
    write_parquet(pings_path, ENCOUNTER_PINGS, PING_SCHEMA)
    options = ["--service-types", "cargo", "--output-dir", str(output_dir)]
    assert cli.main(["analyse", str(pings_path), *options]) == 0
    assert pq.read_table(output_dir / "event").num_rows == 0


def test_query_writes_result_to_parquet(tmp_path):
    data_dir = write_tables(tmp_path, {"pings": ENCOUNTER_PINGS})
    output_dir = tmp_path / "result"
    assert cli.main(["query", "vessel_ping_count", data_dir, str(output_dir)]) == 0
    assert sorted(pq.read_table(output_dir)["n_pings"].to_pylist()) == [1, 1, 1, 3, 3]


def test_streaming_job_processes_available_data_and_stops(spark, tmp_path):
    feed_dir, output_dir, checkpoint_dir = (
        tmp_path / name for name in ("feed", "table", "checkpoint")
    )
    feed_dir.mkdir()
    write_parquet(feed_dir / "first.parquet", ENCOUNTER_PINGS, PING_SCHEMA)
    assert (
        cli.main(
            [
                "follow",
                "latest_positions",
                str(feed_dir),
                str(output_dir),
                str(checkpoint_dir),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(output_dir)).count() == 5


def test_closing_feed_flushes_buffered_pings(spark, tmp_path):
    feed_dir, output_dir, checkpoint_dir = (
        tmp_path / name for name in ("feed", "table", "checkpoint")
    )
    feed_dir.mkdir()
    write_parquet(
        feed_dir / "all.parquet",
        [ping(1, 60 * step) for step in range(30)],
        PING_SCHEMA,
    )
    command = [
        "follow",
        "jump_filter",
        str(feed_dir),
        str(output_dir),
        str(checkpoint_dir),
    ]
    assert cli.main(command) == 0 and spark.read.parquet(str(output_dir)).count() == 18
    assert (
        cli.main([*command, "--close"]) == 0
        and spark.read.parquet(str(output_dir)).count() == 30
    )
