"""CLI subcommands. Each takes the parsed arguments and returns a DataFrame to show, or None."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from hailgrid import plans
from hailgrid.cli import arguments as given
from hailgrid.cli.arguments import option
from hailgrid.jobs import archive, feeds, learning, ratios, totals
from hailgrid.operators import archive_upkeep, versions
from hailgrid.operators.archive import open_files
from hailgrid.sinks.table import overwrite_table
from hailgrid.sinks.version_table import VersionTable

# Maps each command to the functions that add its options to a parser.
COMMANDS: dict[Callable, tuple[Callable, ...]] = {}


def command(*option_groups: Callable) -> Callable:
    def register(func: Callable) -> Callable:
        COMMANDS[func] = option_groups
        return func

    return register


@command(given.add_streaming)
def stream(args: Namespace) -> DataFrame:
    """Run a streaming job on the feeds. Rerun with the same folder to resume."""
    job = given.build_streaming_job(args)
    return (job.run_to_end() if args.end_of_input else job.run()).result()


@command(given.add_messages, given.add_ratios_option, given.add_output_option)
def rebuild(args: Namespace) -> DataFrame:
    """Aggregate all feed messages into a table with one version per key."""
    return totals.write_totals(
        given.decoded(args), given.ratio_store(args), args.output
    )


@command(given.add_messages, given.add_ratios_option, given.add_output_option)
def backfill(args: Namespace) -> DataFrame:
    """Aggregate all feed messages into a new table with one version per publish window."""
    return totals.backfill(given.decoded(args), given.ratio_store(args), args.output)


@command(
    given.add_messages,
    given.add_ratios_option,
    given.add_output_option,
    option("--load-id", required=True, help="a load with a known id is skipped"),
)
def merge_load(args: Namespace) -> DataFrame:
    """Idempotently merge messages into a new table or one written by compact-totals."""
    decoded_df = given.decoded(args)
    table = totals.KeyedTotals(given.session(args), args.output)
    return table.merge(args.load_id, decoded_df, given.ratio_store(args))


@command(given.add_messages, given.add_output_option)
def decode_feeds(args: Namespace) -> DataFrame:
    """Decode the feeds and write their events to a single typed table."""
    return feeds.write_events(given.decoded(args), args.output)


@command(given.add_messages, given.add_output_option)
def quarantine_feeds(args: Namespace) -> DataFrame:
    """Quarantine invalid feed messages, each with its failure reason."""
    return feeds.quarantine(given.decoded(args), args.output)


@command(given.add_messages, given.add_output_option)
def mend_feeds(args: Namespace) -> DataFrame:
    """Repair invalid messages that have an unambiguous fix, and write them for use with --load."""
    return feeds.repair(given.decoded(args), args.output, given.rules(args))


@command(given.add_messages, given.add_output_option)
def reroute_feeds(args: Namespace) -> DataFrame:
    """Reroute messages that arrived on the wrong feed, and write them for use with --load."""
    return feeds.reroute(given.messages(args), args.output, given.rules(args))


@command(
    given.add_totals_option,
    option("--date", type=date.fromisoformat, help="only the buckets of this date"),
    option("--cell", help="only this cell, by its id or its token"),
    option("--model", help="only this vehicle model"),
)
def show_totals(args: Namespace) -> DataFrame:
    """Look up the current totals, newest bucket first."""
    return versions.look_up_totals(
        given.load_stored_versions(args, args.date), args.cell, args.model
    )


@command(given.add_totals_option, given.add_output_option)
def compact_totals(args: Namespace) -> DataFrame:
    """Write the current row for each key to a table partitioned by date."""
    return totals.compact(given.load_stored_versions(args), args.output)


@command(
    option("--totals", required=True, help="the table that a streaming job writes"),
    option(
        "--dates",
        required=True,
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
    ),
)
def trim_totals(args: Namespace) -> None:
    """Drop superseded versions in a date range from a job's totals. Stop the stream first."""
    VersionTable(given.session(args), args.totals).trim(*args.dates)


@command(
    given.add_totals_option,
    given.add_output_option,
    option(
        "--moment",
        required=True,
        type=given.epoch_microseconds,
        help="like 2025-02-28T08:00",
    ),
)
def rewind_totals(args: Namespace) -> DataFrame:
    """Write a point-in-time snapshot of the totals to another table."""
    return overwrite_table(
        versions.get_rows_as_of(given.load_stored_versions(args), args.moment),
        args.output,
    )


@command(
    given.add_totals_option,
    option("--table", required=True, help="a table of Spark's catalog"),
)
def export_totals(args: Namespace) -> DataFrame:
    """Append missing versions to a warehouse table."""
    return totals.export(given.load_stored_versions(args), args.table)


@command(given.add_version_table)
def restate(args: Namespace) -> DataFrame:
    """Append corrected versions after the ratios have changed. Stop the stream first."""
    return totals.restate(given.open_version_table(args), given.ratio_store(args))


@command(given.add_version_table, given.add_archive, given.add_rules)
def recover_counts(args: Namespace) -> DataFrame:
    """Append corrected versions where the archive holds more events. Stop the stream first."""
    rules = given.rules(args)
    archive_counts_df = archive_upkeep.recount(
        open_files(given.archive_files(args), rules), rules
    )
    return totals.restore_missing_counts(
        given.open_version_table(args), archive_counts_df, given.ratio_store(args)
    )


@command(
    given.add_totals_option,
    given.add_ratios_option,
    given.add_output_option,
    option("--update-id", required=True, help="an update with a known id is skipped"),
)
def update_ratios(args: Namespace) -> DataFrame:
    """Idempotently update a copy of the ratio store from the stored totals."""
    versions_df = given.load_stored_versions(args)
    return ratios.update_ratio_store(
        versions_df, given.ratio_store(args), args.output, args.update_id
    )


@command(given.add_totals_option, given.add_window_option, given.add_output_option)
def fit_ratios(args: Namespace) -> DataFrame:
    """Fit ratios to the stored totals and write them to a new ratio store."""
    return learning.fit_ratio_store(given.usable_totals(args), args.output)


@command(
    given.add_totals_option,
    given.add_window_option,
    given.add_output_option,
    option(
        "--days",
        type=int,
        default=2,
        choices=range(1, 29),
        metavar="DAYS",
        help="default: 2",
    ),
)
def forecast(args: Namespace) -> DataFrame:
    """Forecast each area's hourly demand for the days after the stored totals."""
    forecast_df = learning.forecast_demand(
        given.usable_totals(args), f"{args.output}/model", args.days
    )
    return overwrite_table(forecast_df.drop("actual_demand"), f"{args.output}/forecast")


@command(
    given.add_archive, given.add_rules, given.add_ratios_option, given.add_output_option
)
def replay_archive(args: Namespace) -> DataFrame:
    """Rebuild the totals from an archive."""
    fragments_df = given.load_archive_fragments(args)
    return archive.replay(
        fragments_df, given.ratio_store(args), args.output, given.rules(args)
    )


@command(given.add_archive, given.add_rules, given.add_output_option)
def migrate_archive(args: Namespace) -> DataFrame:
    """Copy an archive, migrating all files to the current layout. Rerun to resume."""
    return archive.migrate(given.archive_files(args), args.output, given.rules(args))


@command(given.add_archive, given.add_rules, given.add_output_option)
def refile_archive(args: Namespace) -> DataFrame:
    """Rewrite an archive, repartitioning events by their own model and bucket."""
    return archive.repartition_archive(
        given.archive_files(args), args.output, given.rules(args)
    )


@command(given.add_archive, given.add_rules, given.add_output_option)
def pack_archive(args: Namespace) -> DataFrame:
    """Compact an archive's small files into one table."""
    return archive.compact(given.archive_files(args), args.output, given.rules(args))


@command(given.add_archive, given.add_rules, given.add_output_option)
def salvage_archive(args: Namespace) -> DataFrame:
    """Recover complete events from truncated archive files."""
    return archive.salvage(given.archive_files(args), args.output, given.rules(args))


@command(
    option("name", choices=plans.get_query_catalogue(), metavar="NAME"),
    option("--tables", required=True, help="folder with the feeds and the stores"),
    option("--output", help="a new path for the result, as plain Parquet"),
)
def query(args: Namespace) -> DataFrame:
    """Run a predefined query on a folder of tables."""
    spark = given.session(args)
    result = plans.get_query_catalogue()[args.name](spark, args.tables)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


@command()
def list_queries(args: Namespace) -> None:
    """List the predefined queries."""
    for name, func in plans.get_query_catalogue().items():
        print(f"{name:30} {given.summary(func)}")
