"""CLI: ``python -m searoom ingest | watch | analyse | report | query | follow``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from searoom.jobs.analysis import MAP_NAME, analyse, report_map
from searoom.jobs.ingest import IngestOptions, ingest_folder
from searoom.plans.catalogue import QUERIES
from searoom.session import build_session
from searoom.settings import DAILY_FILE_PATTERN, Circle, CleaningRules, ProximityRules
from searoom.streaming import summaries, tracking
from searoom.streaming.feed import read_feed, send_heartbeat
from searoom.streaming.ingest import start_ingest
from searoom.streaming.targets import StreamTarget

log = logging.getLogger(__name__)

# Numeric thresholds exposed as command-line options, with their help text.
THRESHOLDS = {
    CleaningRules: {
        "min_median_sog": "least median speed of a moving vessel, in knots",
        "max_speed_knots": "faster steps are GPS jumps",
        "min_pings": "shorter tracks are left out",
    },
    ProximityRules: {
        "cell_degrees": "only vessels in the same grid cell of this size are compared",
        "box_degrees": "pairs farther apart than this on either axis are not close",
        "min_distance_nm": "nearer pairs are taken for errors",
        "max_distance_nm": "farther pairs are not close",
    },
}

# Streaming jobs whose only input is the ping feed.
LIVE_JOBS = {
    "jump_filter": tracking.start_jump_filter,
    "proximity_alerts": tracking.start_proximity_alerts,
    "episodes": tracking.start_episodes,
    "blackout_alerts": summaries.start_blackout_alerts,
    "latest_positions": summaries.start_latest_positions,
    "traffic_windows": summaries.start_traffic_windows,
}


def _build_circle(options: argparse.Namespace) -> Circle:
    return Circle(options.latitude, options.longitude, options.radius_nm)


def _build_ingest_options(options: argparse.Namespace) -> IngestOptions:
    return IngestOptions(options.directions, options.quarantine_dir)


def _build_rules(options: argparse.Namespace) -> tuple[CleaningRules, ProximityRules]:
    cleaning, proximity = (
        {name: getattr(options, name) for name in names}
        for names in THRESHOLDS.values()
    )
    return CleaningRules(tuple(options.service_types), **cleaning), ProximityRules(
        **proximity
    )


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Store daily CSV files as a geofenced ping table. Exits with 1 if any file is rejected."""
    dirs = (options.csv_dir, options.ping_dir)
    circle = _build_circle(options)
    report = ingest_folder(
        spark,
        *dirs,
        options.pattern,
        circle,
        options.resume,
        _build_ingest_options(options),
    )
    return 1 if report.rejected else 0


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest daily CSV files as they land."""
    target = StreamTarget(options.ping_dir, options.checkpoint_dir, options.every)
    ingest_args = (
        options.pattern,
        _build_circle(options),
        _build_ingest_options(options),
    )
    start_ingest(spark, options.csv_dir, target, *ingest_args).awaitTermination()
    return 0


def _run_analysis(spark: SparkSession, options: argparse.Namespace) -> int:
    """Report the closest encounters among the stored pings."""
    analysis = analyse(spark, options.ping_dir, *_build_rules(options))
    if options.output_dir:
        analysis.save(options.output_dir)
    return 0


def _run_report(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the analysis and save the closest encounter as a GeoJSON map."""
    report_map(
        spark,
        options.ping_dir,
        options.output_dir,
        options.map_name,
        *_build_rules(options),
    )
    return 0


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a ready-made query on a data folder, and save its result as a new Parquet table."""
    QUERIES[options.name](spark, options.data_dir).write.parquet(options.output_dir)
    return 0


def _run_follow(spark: SparkSession, options: argparse.Namespace) -> int:
    """Keep a table up to date from a live feed of pings."""
    target = StreamTarget(options.table_dir, options.checkpoint_dir, options.every)
    if options.close:
        send_heartbeat(spark, options.feed_dir)
    LIVE_JOBS[options.job](
        read_feed(spark, options.feed_dir), target
    ).awaitTermination()
    if not options.close:
        log.info(
            "Results that later pings could change are held back; --close releases them"
        )
    return 0


def _add_ingest_options(add_arg: Callable) -> None:
    add_arg("csv_dir", help="folder of daily CSV files")
    add_arg("ping_dir", help="folder of the ping table")
    add_arg("--pattern", default=DAILY_FILE_PATTERN, help="names of the files to take")
    add_arg(
        "--latitude", type=float, default=Circle.latitude, help="centre of the circle"
    )
    add_arg(
        "--longitude", type=float, default=Circle.longitude, help="centre of the circle"
    )
    add_arg(
        "--radius-nm", type=float, default=Circle.radius_nm, help="radius of the circle"
    )
    add_arg("--directions", action="store_true", help="also store course and heading")
    add_arg(
        "--quarantine-dir", help="folder of a table for faulty lines and their reasons"
    )


def _add_analysis_options(add_arg: Callable) -> None:
    add_arg("ping_dir", help="folder of the ping table")
    add_arg(
        "--service-types",
        nargs="*",
        default=CleaningRules.service_types,
        help="types to omit",
    )
    for rules_cls, thresholds in THRESHOLDS.items():
        for name, doc in thresholds.items():
            default = getattr(rules_cls, name)
            add_arg(
                f"--{name.replace('_', '-')}",
                type=type(default),
                default=default,
                help=doc,
            )


def _add_stream_options(add_arg: Callable) -> None:
    add_arg("checkpoint_dir", help="folder in which the stream records its progress")
    add_arg("--every", help="such as '5 minutes'; without it, catch up once and stop")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="searoom", description="Vessel tracks and encounters."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> Callable:
        formatter = argparse.ArgumentDefaultsHelpFormatter
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, formatter_class=formatter
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_command("ingest", _run_ingest)
    _add_ingest_options(add_arg)
    add_arg("--resume", action="store_true", help="skip files that are already stored")

    add_arg = add_command("watch", _run_watch)
    _add_ingest_options(add_arg)
    _add_stream_options(add_arg)

    add_arg = add_command("analyse", _run_analysis)
    _add_analysis_options(add_arg)
    add_arg("--output-dir", help="new folder for the event and its trajectory")

    add_arg = add_command("report", _run_report)
    _add_analysis_options(add_arg)
    add_arg("output_dir", help="folder for the map")
    add_arg("--map-name", default=MAP_NAME, help="file name of the map")

    add_arg = add_command("query", _run_query)
    add_arg("name", choices=QUERIES, metavar="name", help="one of: %(choices)s")
    add_arg("data_dir", help="folder of the input tables")
    add_arg("output_dir", help="new folder for the result")

    add_arg = add_command("follow", _run_follow)
    add_arg("job", choices=LIVE_JOBS)
    add_arg("feed_dir", help="folder in which Parquet files of pings land")
    add_arg("table_dir", help="folder of the output table")
    _add_stream_options(add_arg)
    add_arg(
        "--close",
        action="store_true",
        help="end the feed for good, for all who follow it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("searoom").setLevel(logging.INFO)
    return options.run(build_session("searoom"), options)
