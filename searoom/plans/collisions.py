"""Queries that distinguish collisions from safe passes and investigate reported incidents."""

from pyspark.sql import DataFrame, SparkSession

from searoom.operators import (
    aftermath,
    approach,
    contacts,
    encounters,
    identity,
    incidents,
    proximity,
    similarity,
    tracks,
    trajectories,
)
from searoom.operators.receptions import POSITION
from searoom.plans import stages
from searoom.sources.scratch import materialize
from searoom.sources.tables import load


def interpolated_closest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's closest approach by interpolating both tracks to common timestamps."""
    clean_pings, candidates = stages.load_clean_pings_and_candidates(spark, data_dir)
    events = materialize(encounters.get_closest_event_per_pair(candidates), "events")
    return approach.interpolated_approach(
        events, trajectories.get_tracks_around_events(events, clean_pings)
    )


def encounter_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pair's closest event as head-on, crossing or parallel."""
    candidates = stages.candidates(spark, data_dir, "cog", "heading")
    return approach.classify_encounter_geometry(
        encounters.get_closest_event_per_pair(candidates)
    )


def track_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute path similarity around each pair's closest event to detect co-moving vessels."""
    clean_pings, candidates = stages.load_clean_pings_and_candidates(spark, data_dir)
    event_tracks = trajectories.get_tracks_around_events(
        encounters.get_closest_event_per_pair(candidates), clean_pings
    )
    return similarity.compute_path_similarity(event_tracks).drop("event_timestamp")


def hull_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each proximity event's distance in metres and in the pair's mean ship length."""
    candidates = materialize(stages.candidates(spark, data_dir), "candidates")
    return approach.hull_clearance(candidates, load(spark, data_dir, "static_reports"))


def hull_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hull overlaps, including those between pings, that indicate likely physical contact."""
    register_entries = identity.to_register_entries(
        load(spark, data_dir, "static_reports")
    )
    clean_pings = stages.clean(spark, data_dir, "cog", "heading")
    return contacts.find_hull_contacts(
        clean_pings, identity.merge_register_entries(register_entries)
    )


def post_encounter_blackouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessels that stopped reporting just after an encounter's closest approach."""
    episodes = encounters.episodes(stages.candidates(spark, data_dir))
    return aftermath.blackouts_after(
        episodes, tracks.blackouts(load(spark, data_dir, "pings"))
    )


def collision_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close passes after which a vessel lost most of its speed or stopped reporting."""
    passes = materialize(
        proximity.find_full_rate_passes(stages.clean(spark, data_dir)), "passes"
    )
    return aftermath.find_suspected_collisions(passes, load(spark, data_dir, "pings"))


def incident_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the involved vessels' clean pings within ten minutes of each reported incident."""
    clean_pings = stages.clean(spark, data_dir, "sog", "name")
    return incidents.get_incident_tracks(
        load(spark, data_dir, "incident_reports"),
        clean_pings.select("mmsi", "timestamp", "name", *POSITION, "sog"),
    )


def incident_detection_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the proximity search detects each reported incident and explain any misses."""
    reports = load(spark, data_dir, "incident_reports")
    pings = load(spark, data_dir, "pings")
    return incidents.check_incident_detection(
        reports, pings, *stages.load_clean_pings_and_candidates(spark, data_dir)
    )


def incident_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find other vessels within two nautical miles and ten minutes of each reported incident."""
    reports = load(spark, data_dir, "incident_reports")
    return incidents.find_witnesses(reports, load(spark, data_dir, "pings"))
