"""Shared CLI options. Each `add_` function is followed by the helpers that consume its options."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hailgrid.functions.clock import BUCKET_SECONDS
from hailgrid.operators import decode, versions
from hailgrid.options import EventRules, Feed, JobOptions, Pacing, Stores
from hailgrid.schemas import (
    ARCHIVE_FOLDERS,
    CATALOG_PREFIX,
    EVENT_TYPES,
    STREAMS,
    VERSION_COLUMNS,
)
from hailgrid.session import build_session
from hailgrid.sinks.archive import EVENTS_PER_FILE
from hailgrid.sinks.version_table import VersionTable
from hailgrid.sources import stores
from hailgrid.sources.archive_tree import read_archive_pieces, read_archive_tree
from hailgrid.sources.feeds import read_messages
from hailgrid.streaming import JOBS
from hailgrid.streaming.base import FeedJob, WindowedJob


def option(name: str, **kwargs: object) -> Callable[[ArgumentParser], object]:
    """Return a function that adds one option to a parser, forwarding to `add_argument`."""
    return lambda parser: parser.add_argument(name, **kwargs)


def summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def epoch_microseconds(text: str) -> int:
    """Parse an ISO timestamp into epoch microseconds, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    epoch = datetime(1970, 1, 1, tzinfo=UTC if timestamp.tzinfo else None)
    return (timestamp - epoch) // timedelta(microseconds=1)


def session(args: Namespace) -> SparkSession:
    return build_session(args.master)


add_output_option = option("--output", required=True, help="where the job writes")
add_window_option = option(
    "--window-seconds",
    type=int,
    default=BUCKET_SECONDS,
    help="length of buckets and publish windows (default: %(default)s)",
)


def add_rules(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("event rules")
    add_window_option(group)
    group.add_argument(
        "--epoch-zone",
        default="UTC",
        help="zone of the passenger and trip clocks (default: UTC)",
    )
    for setting, defaults in (("type", EVENT_TYPES), ("folder", ARCHIVE_FOLDERS)):
        for stream, value in defaults.items():
            group.add_argument(
                f"--{stream}-{setting}", default=value, help=f"default: {value}"
            )


def rules(args: Namespace) -> EventRules:
    folders = {
        stream: folder.strip("/")
        for stream, folder in _get_stream_settings(args, "folder").items()
    }
    return EventRules(
        args.window_seconds,
        args.epoch_zone,
        _get_stream_settings(args, "type"),
        folders,
    )


def add_feed_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("feeds")
    for stream in STREAMS:
        group.add_argument(
            f"--{stream}-source", metavar="SOURCE", help="a path, topic or table"
        )
    format_help = "parquet (default), orc, json, text, kafka or table"
    group.add_argument("--format", default="parquet", help=format_help)
    group.add_argument(
        "--reader-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="passed to Spark's reader; may be repeated",
    )
    add_rules(parser)


def build_job_options(args: Namespace, pacing: Pacing = Pacing()) -> JobOptions:
    feeds = tuple(
        Feed(stream, source, args.format, dict(args.reader_option))
        for stream, source in _get_stream_settings(args, "source").items()
        if source
    )
    return JobOptions(feeds, rules(args), pacing)


def add_messages(parser: ArgumentParser) -> None:
    add_feed_options(parser)
    parser.add_argument(
        "--load", help="instead of feeds: what mend-feeds or reroute-feeds wrote"
    )


def messages(args: Namespace) -> DataFrame:
    if not args.load:
        feeds = build_job_options(args).reading(*STREAMS).feeds
        return read_messages(session(args), feeds)
    if any(_get_stream_settings(args, "source").values()):
        raise ValueError("give either a load or the sources of the feeds")
    return stores.read_load(session(args), args.load)


def decoded(args: Namespace) -> DataFrame:
    return decode.decode(messages(args), rules(args))


def add_streaming(parser: ArgumentParser) -> None:
    jobs_help = "".join(
        f"\n  {name:18} {summary(job_class)}" for name, job_class in JOBS.items()
    )
    parser.epilog = f"jobs, of which the first is the default:{jobs_help}"
    parser.add_argument("--job", choices=JOBS, default=next(iter(JOBS)), metavar="JOB")
    parser.add_argument(
        "--folder", required=True, help="where the job keeps progress and tables"
    )
    parser.add_argument("--history", help="totals of earlier runs, which are only read")
    parser.add_argument(
        "--totals", help="a path or table:NAME (default: FOLDER/totals)"
    )
    add_ratios_option(parser)
    add_feed_options(parser)
    archive_group = parser.add_argument_group("archive")
    archive_group.add_argument(
        "--archive-root", help="a folder or URI (default: FOLDER/archive)"
    )
    archive_group.add_argument(
        "--events-per-file",
        type=int,
        help=f"split larger files; 0 never splits (ride-events: {EVENTS_PER_FILE}, archive: 0)",
    )
    pacing_group = parser.add_argument_group("pacing")
    pacing_group.add_argument(
        "--trigger-seconds", type=int, help="keep running, a batch this often"
    )
    pacing_group.add_argument(
        "--files-per-batch", type=int, help="take a backlog in several batches"
    )
    pacing_group.add_argument(
        "--disorder-seconds",
        type=int,
        help="a publish window is complete once all feeds are so far past its end",
    )
    pacing_group.add_argument(
        "--end-of-input",
        action="store_true",
        help="the feeds hold all there is, so every publish window is complete",
    )


def build_streaming_job(args: Namespace) -> FeedJob:
    job_class, job_kwargs = JOBS[args.job], {}
    pacing = Pacing(args.files_per_batch, args.trigger_seconds, args.disorder_seconds)
    options = build_job_options(args, pacing).reading(*job_class.streams)
    store_locations = Stores(args.ratios, args.history, args.totals, args.archive_root)
    if (
        issubclass(job_class, WindowedJob)
        and args.disorder_seconds is None
        and not args.end_of_input
    ):
        raise ValueError(
            "say when windows are complete: --disorder-seconds or --end-of-input"
        )
    if args.events_per_file is not None:
        if not hasattr(job_class, "events_per_file"):
            raise ValueError(f"the job {args.job} writes no archive")
        job_kwargs["events_per_file"] = args.events_per_file or None
    return job_class(session(args), options, args.folder, store_locations, **job_kwargs)


add_ratios_option = option(
    "--ratios", help="the ratio store; without it every ratio is 1"
)


def ratio_store(args: Namespace) -> DataFrame:
    return stores.read_ratios(session(args), args.ratios)


add_totals_option = option(
    "--totals", nargs="+", required=True, help="totals tables, read as one"
)


def load_stored_versions(args: Namespace, bucket_date: date | None = None) -> DataFrame:
    tables = [stores.read_versions(session(args), path) for path in args.totals]
    if bucket_date:
        tables = [versions.filter_by_dates(table, [bucket_date]) for table in tables]
    return reduce(DataFrame.union, (table.select(*VERSION_COLUMNS) for table in tables))


def usable_totals(args: Namespace) -> DataFrame:
    """Load the valid current totals. Requires `add_totals_option` and `add_window_option`."""
    bucket_seconds = EventRules(args.window_seconds).window_seconds
    return versions.get_valid_current_rows(load_stored_versions(args), bucket_seconds)


def add_version_table(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--totals", required=True, help="the table that gets the corrections"
    )
    parser.add_argument("--history", help="totals of earlier runs, which are only read")
    parser.add_argument("--ratios", required=True, help="the ratio store")


def open_version_table(args: Namespace) -> VersionTable:
    if args.totals.startswith(CATALOG_PREFIX):
        raise ValueError(
            "give a catalog table as --history, and export the corrections to it"
        )
    spark = session(args)
    history_df = stores.read_versions(spark, args.history) if args.history else None
    return VersionTable(spark, args.totals, history_df)


def add_archive(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--archive-root", required=True, help="a folder or URI, which is only read"
    )
    parser.add_argument(
        "--archive-dates",
        nargs="+",
        type=date.fromisoformat,
        metavar="DATE",
        help="only the folders of these dates, to take a large archive in parts",
    )


def archive_files(args: Namespace) -> DataFrame:
    return read_archive_tree(session(args), args.archive_root, dates=args.archive_dates)


def load_archive_fragments(args: Namespace) -> DataFrame:
    return read_archive_pieces(
        session(args), args.archive_root, dates=args.archive_dates
    )


def _get_stream_settings(args: Namespace, setting: str) -> dict[str, str]:
    return {stream: getattr(args, f"{stream}_{setting}") for stream in STREAMS}
