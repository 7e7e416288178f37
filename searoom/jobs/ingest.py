"""Ingest daily CSV files into the geofenced ping table."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from searoom.operators.validation import rejection_reason, flag_reports
from searoom.settings import DAILY_FILE_PATTERN, Circle
from searoom.sources import daily_csv
from searoom.sources.daily_csv import DIRECTION_COLUMNS, REPORT_COLUMNS, DailyFile
from searoom.sources.files import FileEntry
from searoom.sources.ping_store import PingStore
from searoom.sources.scratch import scratch_scope, materialize
from searoom.sources.stored import (
    truncate_partitions,
    overwrite_partitions,
    read_table,
    replace_partitions,
    create_local_df,
)

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = "line_id bigint, file_name string, reason string, line string"
FOLDER_QUARANTINE_SCHEMA = (
    "file_name string, reason string, line string, n_lines bigint"
)

# Line outcomes that are not validation failures.
BLANK, OUTSIDE, STORED = SOUND_OUTCOMES = ("blank", "outside", "stored")
VALID, FAULTY = VERDICTS = ("valid", "faulty")

# Files are committed in batches of this size. A restart reprocesses at most one batch.
FILES_PER_COMMIT = 500


@dataclass(frozen=True)
class FileCounts:
    """Row counts for one file: total, valid, and valid inside the geofence."""

    rows_read: int = 0
    rows_before: int = 0
    rows_after: int = 0


@dataclass(frozen=True)
class IngestOptions:
    """Optional ingest outputs, in addition to the standard columns of the geofenced pings.

    ``directions`` adds ``cog`` and ``heading``. ``quarantine_dir`` is the table path for invalid
    lines and their rejection reasons, including lines from rejected files.
    """

    directions: bool = False
    quarantine_dir: str | None = None


@dataclass(frozen=True)
class IngestReport:
    """Ingest status and line counts per outcome for each input file, by file name."""

    stored: dict[str, FileCounts] = field(default_factory=dict)
    rejected: dict[str, str] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)
    outcomes: dict[str, Counter] = field(default_factory=dict)


def ingest_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pattern: str = DAILY_FILE_PATTERN,
    circle: Circle = Circle(),
    resume: bool = False,
    extras: IngestOptions = IngestOptions(),
) -> IngestReport:
    """Run ``ingest_files`` on a directory. Raises ``FileNotFoundError`` if no file matches."""
    entries = daily_csv.find_files(spark, input_dir, pattern)
    return ingest_files(spark, entries, output_dir, circle, resume, extras)


def ingest_files(
    spark: SparkSession,
    entries: Sequence[FileEntry],
    output_dir: str,
    circle: Circle = Circle(),
    resume: bool = False,
    extras: IngestOptions = IngestOptions(),
    files_per_commit: int = FILES_PER_COMMIT,
) -> IngestReport:
    """Write each file's valid reports inside ``circle``, overwriting that file's existing rows.

    Rows from other files are untouched, and reruns and redeliveries are idempotent. A file that is
    unreadable or has an invalid header is reported as rejected, and none of its pings are written.
    With ``resume``, files that were fully ingested and have not changed are skipped.
    """
    store = PingStore(spark, output_dir)
    inspected_files = daily_csv.inspect_files(spark, entries)
    name_counts = Counter(
        file.source_file for file in inspected_files if not file.problem
    )
    if duplicate_names := sorted(
        name for name, count in name_counts.items() if count > 1
    ):
        raise ValueError(
            f"Several input files would be stored as: {', '.join(duplicate_names)}"
        )

    stored_fingerprints = dict(store.finished_files().collect()) if resume else {}
    report, pending = IngestReport(), []
    for file in inspected_files:
        if file.problem:
            log.error("%s is rejected: %s", file.entry.name, file.problem)
            report.rejected[file.entry.name] = file.problem
            if extras.quarantine_dir:
                pending.append(file)
        elif stored_fingerprints.get(file.source_file) == _fingerprint(
            file, circle, extras
        ):
            log.info("%s is already stored", file.entry.name)
            report.skipped.append(file.entry.name)
        else:
            pending.append(file)

    for start in range(0, len(pending), files_per_commit):
        with scratch_scope():
            outcomes = _ingest_file_group(
                spark, pending[start : start + files_per_commit], store, circle, extras
            )
        _update_report(report, outcomes)
    return report


def _fingerprint(file: DailyFile, circle: Circle, extras: IngestOptions) -> str:
    geofence = (
        float(circle.latitude),
        float(circle.longitude),
        float(circle.radius_nm),
    )
    base = f"{file.entry.size} bytes, modified at {file.entry.modified_ms}, cut to {geofence}"
    return base if extras == IngestOptions() else f"{base}, with {extras}"


def _update_report(report: IngestReport, outcomes: Mapping[str, Counter]) -> None:
    report.outcomes.update(outcomes)
    for name, counts in outcomes.items():
        if name not in report.rejected:
            n_valid = counts[STORED] + counts[OUTSIDE]
            report.stored[name] = FileCounts(
                counts.total() - counts[BLANK], n_valid, counts[STORED]
            )
            log.info(
                "%s: %d valid reports, %d inside the circle",
                name,
                n_valid,
                counts[STORED],
            )


def _rejection_reason() -> Column:
    return when(col("accepted"), rejection_reason()).otherwise("bad_header")


def _classify_lines(
    spark: SparkSession,
    files: Sequence[DailyFile],
    circle: Circle,
    extras: IngestOptions,
) -> DataFrame:
    """Assign each line an ``outcome``. ``ping`` and ``line`` are null unless needed for output."""
    columns = REPORT_COLUMNS + (DIRECTION_COLUMNS if extras.directions else ())
    flagged_df = flag_reports(daily_csv.read_all_lines(spark, files, columns), circle)
    is_invalid = ~col("accepted") | ~col("is_valid")
    outcome = (
        when(
            is_invalid, when(daily_csv.is_blank(), BLANK).otherwise(_rejection_reason())
        )
        .when(col("is_inside"), STORED)
        .otherwise(OUTSIDE)
    )
    ping = struct(*columns, "distance_from_center_nm")
    return flagged_df.select(
        "file_name",
        "like_header",
        outcome.alias("outcome"),
        when(~is_invalid & col("is_inside"), ping).alias("ping"),
        when(is_invalid & lit(bool(extras.quarantine_dir)), col("line")).alias("line"),
    )


def _count_lines(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count lines by file and ``keys``, excluding the header line."""
    n_lines = F.count("*") - F.max(col("like_header").cast("int"))
    return (
        df.groupBy("file_name", *keys)
        .agg(n_lines.alias("n_lines"))
        .filter("n_lines > 0")
    )


def _ingest_file_group(
    spark: SparkSession,
    files: Sequence[DailyFile],
    store: PingStore,
    circle: Circle,
    extras: IngestOptions,
) -> dict[str, Counter]:
    # Parsing is expensive, so materialize the result once. Discarded lines take only a few bits.
    classified_df = materialize(_classify_lines(spark, files, circle, extras), "lines")
    outcomes = {file.entry.name: Counter() for file in files}
    for name, outcome, n_lines in _count_lines(classified_df, "outcome").collect():
        outcomes[name][outcome] = n_lines

    if extras.quarantine_dir:
        invalid_df = classified_df.filter(~col("outcome").isin(*SOUND_OUTCOMES))
        invalid_df = _count_lines(invalid_df, col("outcome").alias("reason"), "line")
        clean_files = {
            name
            for name, counts in outcomes.items()
            if set(counts) <= set(SOUND_OUTCOMES)
        }
        replace_partitions(invalid_df, extras.quarantine_dir, "file_name")
        truncate_partitions(invalid_df, extras.quarantine_dir, "file_name", clean_files)

    if accepted := [file for file in files if not file.problem]:
        source_file = daily_csv.source_name("file_name").alias("source_file")
        store.replace(
            classified_df.filter(col("outcome") == STORED).select(
                source_file, "ping.*"
            ),
            {file.source_file: _fingerprint(file, circle, extras) for file in accepted},
            emptied={
                file.source_file
                for file in accepted
                if not outcomes[file.entry.name][STORED]
            },
        )
    return outcomes


def audit_lines(
    spark: SparkSession, report: IngestReport, quarantine_dir: str
) -> DataFrame:
    """Return a run's line counts by file and outcome, with invalid lines also grouped by text."""
    non_error_counts = [
        {"file_name": name, "reason": outcome, "n_lines": n_lines}
        for name, counts in report.outcomes.items()
        for outcome, n_lines in counts.items()
        if outcome in SOUND_OUTCOMES
    ]
    quarantine_df = read_table(spark, quarantine_dir, FOLDER_QUARANTINE_SCHEMA)
    invalid_df = quarantine_df.filter(col("file_name").isin(list(report.outcomes)))
    audit_df = invalid_df.union(
        create_local_df(spark, non_error_counts, FOLDER_QUARANTINE_SCHEMA)
    )
    return audit_df.withColumnRenamed("reason", "outcome")


def quarantine_lines(
    lines: DataFrame, file_metadata: DataFrame, output_dir: str
) -> dict[str, str]:
    """Split raw lines into valid typed reports and invalid lines with a rejection reason.

    ``file_metadata`` holds each file's id, name and header. Both tables are written in one pass,
    overwriting the output of any previous or interrupted run. Returns their paths keyed by verdict.
    """
    parsed_df = daily_csv.parse_lines(lines, daily_csv.check_headers(file_metadata))
    is_invalid = isnotnull("reason")
    validated_df = parsed_df.withColumn("reason", _rejection_reason()).select(
        when(is_invalid, FAULTY).otherwise(VALID).alias("verdict"),
        *("line_id", "file_name", "reason"),
        when(is_invalid, col("line")).alias("line"),
        *REPORT_COLUMNS,
    )
    truncate_partitions(validated_df, output_dir, "verdict", VERDICTS)
    overwrite_partitions(validated_df, output_dir, "verdict")
    return {verdict: f"{output_dir}/verdict={verdict}" for verdict in VERDICTS}
