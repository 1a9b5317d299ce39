"""Queries on the raw-event archive."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.jobs import archive as archive_jobs
from hailgrid.jobs.totals import restore_missing_counts
from hailgrid.operators import archive, archive_upkeep
from hailgrid.schemas import ARCHIVE_FOLDERS, DRIVER
from hailgrid.session import new_scratch_path
from hailgrid.sinks.version_table import VersionTable
from hailgrid.sources.archive_tree import read_archive_pieces
from hailgrid.sources.dataset import Dataset


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild demand and supply from the archive directory when the feeds are no longer available.

    Reads both layouts. Only the stream is taken from the path, so misplaced events count correctly.
    """
    dataset = Dataset(spark, data_dir)
    files = read_archive_pieces(spark, dataset.archive_tree())
    totals = archive_jobs.replay(
        files, dataset.ratios(), new_scratch_path(spark, "replay")
    )
    return totals.drop("insertion_time")


def archive_driver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the driver events in the archive directory as a flat, typed table.

    Includes fields not used for counting, such as speed, current trip and profile checks.
    """
    root = Dataset(spark, data_dir).archive_tree()
    return archive.driver_events(
        read_archive_pieces(spark, root, ARCHIVE_FOLDERS[DRIVER])
    )


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archive folders with their file count, event count, size and next available file name.

    Covers both layouts and excludes unrecognized files. The next name follows the highest
    sequence number, so gaps in the numbering never cause an overwrite.
    """
    return archive.inventory(
        archive.open_files(Dataset(spark, data_dir).archive_files())
    )


def archive_layout_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all archive files to the current layout and return the file moves.

    Moved files are numbered after those already in the target folder, so nothing is overwritten.
    """
    files = Dataset(spark, data_dir).archive_files()
    return archive_jobs.migrate(files, new_scratch_path(spark, "migration"))


def archive_refiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the archive by each event's model and bucket, and list the output files.

    Reading a single folder would otherwise miss events stored in the wrong partition. Duplicate
    files are read once, output files hold at most 50,000 events, and anything skipped is recorded
    in a table next to the new archive.
    """
    files = Dataset(spark, data_dir).archive_files()
    return archive_jobs.repartition_archive(files, new_scratch_path(spark, "refiled"))


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive's many small files into one table to reduce storage and scan costs.

    Returns input file and output element counts per stream, model and date.
    """
    files = Dataset(spark, data_dir).archive_files()
    return archive_jobs.compact(files, new_scratch_path(spark, "packed-archive"))


def archive_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive files that are unrecognized, unreadable, empty, duplicated or misplaced.

    Returns one row per such file with its first problem. For readable files, also counts elements
    that are not events with a model, and those that belong under another model or bucket.
    """
    files = Dataset(spark, data_dir).archive_files()
    return archive_upkeep.find_integrity_problems(archive.open_files(files))


def archive_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the complete events at the start of truncated files into a separate archive.

    Replaying that archive yields the counts that other readers miss because of the corrupt files.
    """
    files = Dataset(spark, data_dir).archive_files()
    return archive_jobs.salvage(files, new_scratch_path(spark, "salvage"))


def archive_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored totals with a recount of the archive to find lost or duplicate writes.

    For each key in the buckets the archive covers, returns the table's counts minus the archive's
    and a status: match, differs, archive_only or table_only.
    """
    dataset = Dataset(spark, data_dir)
    return archive_upkeep.reconcile_counts(
        dataset.archive_files(), dataset.usable_totals()
    )


def lost_count_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a corrected version for each key whose totals are missing archived events.

    Returns those keys with their new totals. Duplicate files count once, and counts never decrease.
    """
    dataset = Dataset(spark, data_dir)
    table = VersionTable(
        spark, new_scratch_path(spark, "recovered"), dataset.versions()
    )
    archive_counts = archive_upkeep.recount(archive.open_files(dataset.archive_files()))
    return restore_missing_counts(table, archive_counts, dataset.ratios())
