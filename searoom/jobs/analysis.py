"""The analysis: which two moving vessels came closest, and what their tracks looked like."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import format_string, unix_seconds

from searoom.functions.clock import format_utc
from searoom.functions.text import vessel_label
from searoom.operators.approach import classify_encounter_geometry
from searoom.operators.cleaning import (
    clean_tracks,
    cleaning_funnel,
    filter_valid_slices,
    summarise_slices,
)
from searoom.operators.encounters import (
    get_closest_event_per_pair,
    summarise_encounters_with_events,
    leaderboard,
    primary_event,
)
from searoom.operators.proximity import (
    find_candidates,
    mark_snapshots,
    filter_marked_snapshots,
    get_minute_snapshots,
)
from searoom.operators.trajectories import build_map_features, get_event_trajectory
from searoom.settings import CleaningRules, ProximityRules
from searoom.sources import files
from searoom.sources.scratch import scratch_scope, materialize
from searoom.sources.stored import materialize_first_row
from searoom.sources.tables import read_pings

log = logging.getLogger(__name__)

MAP_NAME = "closest_encounter.geojson"


@dataclass(frozen=True)
class AnalysisResult:
    """Output of ``analyse``. ``event`` and ``trajectory`` are empty if no event was found."""

    funnel: list[Row]
    leaderboard: list[Row]
    event: DataFrame
    trajectory: DataFrame

    @property
    def has_event(self) -> bool:
        """Whether any close encounter was found."""
        return bool(self.leaderboard)

    def save(self, output_dir: str) -> None:
        """Write the event and its trajectory as two new Parquet tables under ``output_dir``."""
        self.event.write.parquet(f"{output_dir}/event")
        self.trajectory.write.parquet(f"{output_dir}/trajectory")


@dataclass(frozen=True)
class MapReport:
    """An analysis result, its map features and the GeoJSON path, if a file was written."""

    analysis: AnalysisResult
    features: DataFrame
    path: str | None


def analyse(
    spark: SparkSession,
    ping_dir: str,
    cleaning: CleaningRules = CleaningRules(),
    proximity: ProximityRules = ProximityRules(),
) -> AnalysisResult:
    """Find the closest encounter among the pings in ``ping_dir``, logging intermediate results.

    The pings are scanned twice. Cleaned pings and encounters are each materialized once and dropped
    at the end. Only the four funnel rows, the leaderboard and the event are collected.
    """
    pings = read_pings(spark, ping_dir)
    with scratch_scope() as persist:
        summaries = materialize(summarise_slices(pings, cleaning), "slices")
        valid_slices = filter_valid_slices(summaries, cleaning)
        clean_df = clean_tracks(
            pings, cleaning, keep=["sog", "name"], slices=valid_slices
        )
        clean_df = materialize(mark_snapshots(clean_df, proximity), "clean")
        funnel = cleaning_funnel(summaries, clean_df).collect()
        for stage in funnel:
            log.info("Stage %s: %d pings of %d vessels", *stage)

        candidates = find_candidates(
            filter_marked_snapshots(clean_df, proximity), proximity, carry=["name"]
        )
        encounters = materialize(
            summarise_encounters_with_events(candidates), "encounters"
        )
        closest_encounters = leaderboard(encounters.drop("event")).collect()
        for encounter in closest_encounters:
            log.info("%2d. %d and %d (%s, %s): %d events, down to %.4f NM", *encounter)

        event = materialize_first_row(primary_event(encounters))
        log.info("%s", _describe_event(event))
        trajectory = persist(
            get_event_trajectory(event, clean_df.drop("is_snapshot")), "trajectory"
        )
    return AnalysisResult(funnel, closest_encounters, event, trajectory)


def classify_encounters(
    spark: SparkSession,
    ping_dir: str,
    cleaning: CleaningRules = CleaningRules(),
    proximity: ProximityRules = ProximityRules(),
) -> DataFrame:
    """Classify each vessel pair's closest approach as head-on, crossing or parallel.

    The pings must have been ingested with course and heading; otherwise every encounter is unknown.
    """
    directions = ["cog", "heading"]
    clean_df = clean_tracks(read_pings(spark, ping_dir), cleaning, keep=directions)
    candidates = find_candidates(
        get_minute_snapshots(clean_df, proximity), proximity, carry=directions
    )
    return classify_encounter_geometry(
        get_closest_event_per_pair(candidates), carry=["pair_distance_nm"]
    )


def _describe_event(event: DataFrame) -> str:
    message = format_string(
        "Closest encounter: %s and %s, %.4f NM apart at %s UTC, at (%.6f, %.6f)",
        vessel_label("name_1", "mmsi_1"),
        vessel_label("name_2", "mmsi_2"),
        "pair_distance_nm",
        format_utc("event_timestamp"),
        "event_latitude",
        "event_longitude",
    )
    row = event.select(message).first()
    return row[0] if row else "No two moving vessels came close to each other"


def report_map(
    spark: SparkSession,
    ping_dir: str,
    output_dir: str,
    map_name: str = MAP_NAME,
    cleaning: CleaningRules = CleaningRules(),
    proximity: ProximityRules = ProximityRules(),
) -> MapReport:
    """Run ``analyse`` and write the event to a single GeoJSON file, overwriting any existing one.

    No file is written if there is no event. Each of the two vessels has at most one cleaned ping
    per second of the trajectory, so the file has at most a few thousand features at any input size.
    """
    files.make_folder(spark, output_dir)
    analysis = analyse(spark, ping_dir, cleaning, proximity)
    features = build_map_features(analysis.event, analysis.trajectory)
    if not analysis.has_event:
        log.info("No map was written")
        return MapReport(analysis, features, None)

    rows = sorted(
        features.select("kind", "mmsi", unix_seconds("timestamp"), "feature").collect()
    )
    body = ",\n".join(row.feature for row in rows)
    path = f"{output_dir}/{map_name}"
    files.write_text(
        spark, path, f'{{"type":"FeatureCollection","features":[\n{body}\n]}}\n'
    )
    log.info("Map written to %s", path)
    return MapReport(analysis, features, path)
