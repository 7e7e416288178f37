"""Synthetic test data. All vessels, reports and incidents are fictional."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from searoom.sources.stored import create_local_df
from searoom.sources.tables import PING_SCHEMA, SCHEMAS, table_path

# Midnight aligns with the start of a time slice, a day and every shorter period.
MIDNIGHT = datetime(2021, 12, 22, tzinfo=timezone.utc)
SECONDS_PER_DAY = 86400

HEADER = "# Timestamp,MMSI,Latitude,Longitude,Navigational status,SOG,Name,Ship type,Extra (unused)"

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(second: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=second)


def ping(
    mmsi: int, second: int, latitude=55.225, longitude=14.245, delay=1, **overrides
) -> dict:
    return {
        "mmsi": mmsi,
        "timestamp": timestamp_at(second),
        "latitude": latitude,
        "longitude": longitude,
        "sog": 8.0,
        "navigational_status": "Under way",
        "name": f"V{mmsi}",
        "ship_type": "Cargo",
        "received_at": timestamp_at(second + delay),
        **overrides,
    }


def create_pings_df(spark: SparkSession, pings: list[dict]) -> DataFrame:
    return create_local_df(spark, pings, PING_SCHEMA)


def rows(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_column(df: DataFrame, column: str) -> list:
    return [row[column] for row in rows(df.orderBy(column))]


def write_parquet(path: Path | str, records: list[dict], schema: str) -> None:
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``data_dir`` and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(table_path(str(data_dir), name), tables.get(name, []), schema)
    return str(data_dir)


# Vessel 2 passes vessel 1, but has only one ping within ten minutes of the encounter.
ENCOUNTER_PINGS = [
    ping(1, -60, 55.224, 14.245, sog=2.675, name="OLD NAME"),
    ping(1, 0, 55.225, 14.245, sog=None, name='ÅSA "I"'),
    ping(1, 900, 55.226, 14.245),
    ping(2, -900, 55.24, 14.245, name=None),
    ping(2, 11, 55.2255, 14.245, name=None),
    ping(2, 900, 55.21, 14.245, name=None),
    ping(3, 0, ship_type="Tug"),
    ping(4, 0, sog=0.0),
    ping(5, 0),
]

PLACES = [(55.225, 14.245), (-24.5, 179.9995), (0.0, 0.0), (80.0, 4.0), (89.9985, 30.0)]
NAMES = ["ALFA", "alfa", "ALFA@@ ", "ÅLFA", "\U0001f6a2", "Ａ", "@@", "", None]
STATUSES = ["Under way"] * 24 + ["Moored", "moored", "At anchor ", "Aground", None]
SHIP_TYPES = ["Cargo"] * 12 + [
    " cargo ",
    "Fishing",
    "",
    "Undefined",
    None,
    "Harbour TUG",
]
PING_INTERVALS_SECONDS = [3, 20, 30, 45, 59, 60, 61] * 15 + [600, 601, 1800, 1801]


def _wrap_longitude(longitude: float) -> float:
    return round((longitude + 180) % 360 - 180, 6)


def _generate_voyage(
    rng: random.Random, mmsi: int, center: tuple, start: int
) -> list[dict]:
    """Generate a track within about 0.1 NM of ``center``, with all kinds of data quality issues."""
    pings = []
    second = start + rng.randrange(60)
    name = rng.choice(NAMES)
    speed = 7.0
    for _ in range(70):
        second += rng.choice(PING_INTERVALS_SECONDS)
        if rng.random() < 0.06:
            name = rng.choice(NAMES)
            speed = rng.choice([0.0, 0.4, 0.5, 2.675, 7.0, 12.0])
        max_lon_offset = 0.0012 / max(math.cos(math.radians(center[0])), 1e-5)
        latitude = round(center[0] + rng.uniform(-0.0012, 0.0012), 6)
        longitude = _wrap_longitude(
            center[1] + rng.uniform(-max_lon_offset, max_lon_offset)
        )
        if rng.random() < 0.04:
            latitude, longitude = rng.choice(
                [(0.0, 0.0), (latitude - 0.1, longitude), center]
            )
        for duplicate_index in range(rng.choice([1] * 12 + [2, 3])):
            pings.append(
                ping(
                    mmsi,
                    second,
                    latitude - (duplicate_index and rng.choice([0, 0, 1e-5, 0.05])),
                    longitude,
                    delay=rng.choice(
                        [0, 1, 5, 40, 300, 600] * 4 + [-5, 601, 9 * SECONDS_PER_DAY]
                    ),
                    sog=rng.choice([speed] * 8 + [None]),
                    navigational_status=rng.choice(STATUSES),
                    name=rng.choice(NAMES) if duplicate_index else name,
                    ship_type=rng.choice(SHIP_TYPES),
                    cog=rng.choice([None, 90.0, rng.randrange(3600) / 10]),
                    heading=rng.choice([None, rng.randrange(360)]),
                )
            )
    return pings


def make_edge_case_pings() -> list[dict]:
    """Generate midnight traffic at edge-case locations, a ferry, a shared MMSI and short tracks."""
    rng, pings = random.Random(11), []
    for index, center in enumerate(PLACES):
        for start in (-6 * SECONDS_PER_DAY - 1500, -1500):
            for vessel_index in range(5):
                pings += _generate_voyage(
                    rng, 100 * index + vessel_index + 8, center, start
                )
    for step in range(480):
        lat_offset = min(max(abs(step % 80 - 40) - 10, 0), 20) * 0.005
        noise = rng.randrange(1000) * 1e-7
        pings.append(
            ping(
                900,
                step * 120 - SECONDS_PER_DAY // 3,
                55.0 + lat_offset + noise,
                14.0 - noise,
            )
        )
    for step in range(90):
        pings.append(ping(901, step * 40 - 1800, 54.5 + step % 2 + step * 1e-4, 13.5))
    pings += [ping(902, 5), ping(903, 5), ping(903, 65), *[ping(904, 5)] * 3]
    pings += [ping(905, second, sog=None) for second in (0, 60, 120)]
    pings += [ping(906, second, ship_type="SAR") for second in (0, 60, 120)]
    pings += [ping(907, second, sog=0.1) for second in range(-900, 900, 300)]
    rng.shuffle(pings)
    return pings


def make_edge_case_geofences() -> list[dict]:
    circles = [
        ("study area", 55.225, 14.245, 50.0),
        ("watch area", 55.2255, 14.245, 0.06),
        ("watch area", -24.5, -179.9995, 0.08),
        ("study area", 89.0, -150.0, 660.0),
        (None, 90.0, 0.0, 0.09),
        ("study area", -60.0, -100.0, 10_000.0),
        ("watch area", 0.0, 0.0, 0.0),
        ("watch area", 0.0, 0.0, -1.0),
        ("harbour", 55.0, 14.0, 0.5),
        ("harbour", 55.1, 14.0, 0.5),
        ("harbour", 55.1, 14.001, 0.7),
    ]
    fields = ("geofence_id", "kind", "center_latitude", "center_longitude", "radius_nm")
    return [
        dict(zip(fields, (geofence_id, *circle)))
        for geofence_id, circle in enumerate(circles, start=-1)
    ]


def _make_edge_case_files() -> tuple[list[dict], list[dict]]:
    headers = {
        "aisdk-2021-12-01.csv": HEADER,
        "aisdk-2021-12-02.b.csv": 'TIMESTAMP," mmsi",Lati#tude,LONGITUDE,navigational.status,`Sog,',
        "aisdk-2021-12-03.csv": HEADER + ",Ship-Type",
        "aisdk-2021-12-04.csv": '"Timestamp, UTC",MMSI,,Latitude,Longitude,',
        "AISDK-2021-12-05.csv": HEADER,
        "aisdk-2021-12-06.csv": "",
        "aisdk-2021-12-07.csv": None,
    }
    # These lines are deliberately corrupted.
    raw_lines = [
        "01/12/2021 10:00:00,219000001,55.225,14.245,Under way,8.5,ALFA,Cargo,kept",
        '01/12/2021 10:00:10, +002190047 ,5.5226e1,"14.246", Moored ,abc,"BRAVO, II",,x,y,z',
        "01/12/2021 10:00:20,219000003,55.227,14.247",
        "01/12/2021 10:00:20,219000003,55.227,14.247",
        "01/12/2021 10:00:21,-3,.5,14.,Under way,1e999,ÅLFA",
        "31/02/2021 10:00:30,219000004,55.225,14.245,Under way,8.5",
        "1/12/2021 10:00:30,219000004,55.225,14.245,Under way,8.5",
        "2021-12-01 10:00:30,219000004,55.225,14.245,Under way,8.5",
        "01/12/2021 10:00:40,123.7,55.225,14.245,Under way,NaN",
        "01/12/2021 10:00:40,9223372036854775808,55.225,14.245,Under way,8d",
        "01/12/2021 10:00:45,219000005,55.2N,14.245,Under way,8.5",
        "01/12/2021 10:00:50,219000006,91.0,181,Under way,8.5",
        "01/12/2021 10:01:10,219000008,56.0,15.6,Under way,Infinity",
        HEADER,
        ",,,,",
        " \t ",
        "",
    ]
    files = [
        {"file_id": index, "file_name": name, "header": header}
        for index, (name, header) in enumerate(headers.items())
    ]
    files.append({"file_id": 50, "file_name": "aisdk-2021-12-08.csv", "header": HEADER})
    lines = [
        {"line_id": 100 * file_id + 3 * index, "file_id": file_id, "line": raw_line}
        for file_id in (*range(len(headers)), 99)
        for index, raw_line in enumerate(raw_lines)
    ]
    return files, lines


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build a small version of every input table with ties, nulls, duplicates and edge cases."""
    rng = random.Random(12)
    pings = make_edge_case_pings()
    static_reports = [
        {
            "mmsi": source_ping["mmsi"],
            "reported_at": source_ping["timestamp"],
            "name": rng.choice(NAMES),
            "ship_type": rng.choice(SHIP_TYPES[-7:]),
            "length_m": rng.choice([None, 0, -1, 20, 85, 200]),
            "width_m": rng.choice([None, 0, 6, 30]),
        }
        for source_ping in rng.sample(pings, 70) * 2
    ]
    incidents = [
        {
            "incident_id": incident_id,
            "mmsi_1": source_ping["mmsi"],
            "mmsi_2": rng.choice(
                [None, 906, *[source_ping["mmsi"] + n for n in (-1, 0, 1, 100)]]
            ),
            "occurred_at": source_ping["timestamp"]
            + timedelta(seconds=rng.choice([0, 600, -601])),
            "latitude": rng.choice([None, *[source_ping["latitude"]] * 5]),
            "longitude": source_ping["longitude"],
            "outcome": rng.choice([None, "collision", "close pass"]),
        }
        for incident_id, source_ping in enumerate(rng.sample(pings, 60))
    ]
    files, lines = _make_edge_case_files()
    return {
        "pings": pings,
        "geofences": make_edge_case_geofences(),
        "static_reports": static_reports,
        "incident_reports": incidents + incidents[:5],
        "daily_files": files,
        "daily_lines": lines,
        "resent_lines": [lines[12], lines[19]],
    }
