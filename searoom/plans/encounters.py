"""Queries that rank, summarise and map vessel encounters."""

from pyspark.sql import DataFrame, SparkSession

from searoom.jobs.analysis import analyse, report_map
from searoom.operators import encounters, proximity, trajectories
from searoom.operators.encounters import EVENT_COLUMNS
from searoom.operators.receptions import POSITION
from searoom.plans import stages
from searoom.sources.scratch import create_scratch_folder, materialize
from searoom.sources.tables import table_path


def closest_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole analysis: which two moving vessels came closest, and when and where."""
    return analyse(spark, table_path(data_dir, "pings")).event


def encounter_map_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis, write the closest encounter as a GeoJSON map and return its features."""
    report = report_map(
        spark, table_path(data_dir, "pings"), create_scratch_folder(spark, "map")
    )
    return report.features.drop(*trajectories.EVENT_KEY)


def encounter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and minimum distance per vessel pair and name combination."""
    return encounters.summarise_encounters(stages.candidates(spark, data_dir, "name"))


def top_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 closest encounters."""
    return encounters.leaderboard(encounter_summary(spark, data_dir))


def best_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked encounter, from which the closest event is selected."""
    return encounters.get_closest_encounter(encounter_summary(spark, data_dir))


def best_pair_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all proximity events for the closest pair, to show whether the vessels often meet."""
    candidates = materialize(stages.candidates(spark, data_dir, "name"), "candidates")
    return encounters.get_closest_pair_events(candidates)


def primary_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``closest_encounter`` event as a single lazy plan, with no reporting or writes."""
    candidates = stages.candidates(spark, data_dir, "name")
    return encounters.primary_event(
        encounters.summarise_encounters_with_events(candidates)
    )


def event_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both vessels' clean pings within ten minutes of the closest event, in sequence."""
    clean_pings, candidates = stages.load_clean_pings_and_candidates(
        spark, data_dir, "sog", "name"
    )
    event = encounters.primary_event(
        encounters.summarise_encounters_with_events(candidates)
    )
    return trajectories.get_event_trajectory(event, clean_pings).select(
        "seq", "event_timestamp", "timestamp", "mmsi", "name", *POSITION, "sog"
    )


def pair_closest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest proximity event for each vessel pair."""
    events = encounters.get_closest_event_per_pair(
        stages.candidates(spark, data_dir, "name")
    )
    return events.select(*EVENT_COLUMNS)


def encounter_polylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both polylines around each pair's closest event and write them as line-delimited GeoJSON."""
    clean_pings, candidates = stages.load_clean_pings_and_candidates(
        spark, data_dir, "name"
    )
    event_tracks = trajectories.get_tracks_around_events(
        encounters.get_closest_event_per_pair(candidates), clean_pings
    )
    polylines = materialize(trajectories.polylines(event_tracks), "polylines")
    trajectories.build_polyline_features(polylines).write.text(
        f"{create_scratch_folder(spark, 'map')}/polylines"
    )
    return polylines.select(
        *proximity.PAIR_KEY,
        "mmsi",
        "event_timestamp",
        "label",
        "n_points",
        "start_latitude",
        "start_longitude",
        "points",
    )


def map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled map features for each pair's closest event, so any pair can be inspected."""
    clean_pings, candidates = stages.load_clean_pings_and_candidates(
        spark, data_dir, "sog", "name"
    )
    events = materialize(
        encounters.get_closest_event_per_pair(candidates.select(*EVENT_COLUMNS)),
        "events",
    )
    event_tracks = materialize(
        trajectories.get_tracks_around_events(events, clean_pings), "trajectories"
    )
    return trajectories.build_map_features(events, event_tracks)


def daily_closest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 closest vessel pairs for each UTC day."""
    return encounters.rank_daily_closest_pairs(stages.candidates(spark, data_dir))


def encounter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each pair's proximity events into episodes, splitting on gaps over ten minutes."""
    return encounters.episodes(stages.candidates(spark, data_dir))


def sustained_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs that loitered or sailed together for long periods, the usual cause of false positives."""
    return encounters.find_sustained_proximity(
        proximity.find_all_close_pairs(stages.snapshots(spark, data_dir))
    )


def ship_type_encounter_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate proximity events by ship type pair to reveal service craft missed by cleaning."""
    return encounters.build_ship_type_matrix(
        stages.candidates(spark, data_dir, "ship_type")
    )
