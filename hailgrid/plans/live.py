"""Queries that run a streaming job until the feeds are consumed and return its stored output."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hailgrid.operators.archive import events_by_age
from hailgrid.operators.version_audits import compute_late_corrections
from hailgrid.operators.versions import summarize_buckets
from hailgrid.options import Stores
from hailgrid.schemas import CATALOG_PREFIX, MEASURE_COLUMNS, STORED_KEY
from hailgrid.session import new_scratch_path
from hailgrid.sinks.archive import write_tree
from hailgrid.sources import hadoop
from hailgrid.sources.archive_tree import read_archive_pieces
from hailgrid.sources.dataset import Dataset
from hailgrid.streaming import recovery
from hailgrid.streaming.alerts import ShortageAlertJob
from hailgrid.streaming.base import FeedJob
from hailgrid.streaming.closing import ClosedBucketJob, WindowIncrementJob
from hailgrid.streaming.counting import DeduplicatedCountJob, SlidingDemandJob
from hailgrid.streaming.live_ratios import LiveRatioJob
from hailgrid.streaming.monitors import BusiestCellJob, OutcomeJob, FeedGapJob
from hailgrid.streaming.people import (
    DriverDropoutJob,
    DriverSessionJob,
    DriverStateJob,
    OpenToTripJob,
)
from hailgrid.streaming.ride_events import ArchiveJob, RideEventsJob, TotalsJob


def ride_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job against the existing totals and archive, and return the current totals.

    Every event with a vehicle model is archived, counted events update their key regardless of
    lateness, and invalid messages are quarantined. `updated` flags keys that got a new version.
    """
    dataset = Dataset(spark, data_dir)
    history_path = dataset.path("count_versions")
    archive_root = dataset.archive_tree()
    return _run_job(
        RideEventsJob, dataset, history=history_path, archive_root=archive_root
    ).result()


def demand_supply_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feeds on top of the existing totals and return the appended versions.

    Returns one version per key and publish window with the running counts, demand and supply.
    """
    dataset = Dataset(spark, data_dir)
    appended_versions = _run_job(
        TotalsJob, dataset, history=dataset.path("count_versions")
    ).totals.appended.read()
    return appended_versions.select(
        *STORED_KEY, "publish_window", "insertion_time", *MEASURE_COLUMNS
    )


def event_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feeds into the existing archive and list the new files.

    Writes one file per stream, model, bucket and publish window. Numbering continues from the
    existing files in each directory.
    """
    dataset = Dataset(spark, data_dir)
    new_files = _run_job(
        ArchiveJob, dataset, archive_root=dataset.archive_tree()
    ).result()
    return new_files.drop("part", "group_events")


def split_archive_stream(
    spark: SparkSession, data_dir: str, events_per_file: int = 10
) -> DataFrame:
    """Stream the feeds into the existing archive as size-limited files and list them.

    A publish window in a high-volume directory is split into consecutively numbered files, so no
    single task writes all of it. `part` is the file's index within that group, and `group_events`
    is the group's total event count.
    """
    dataset = Dataset(spark, data_dir)
    job = _create_job(ArchiveJob, dataset, archive_root=dataset.archive_tree())
    return replace(job, events_per_file=events_per_file).run_to_end().result()


def object_store_archive(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream the feeds into an object store archive, then read it back to count old and new events.

    The existing archive is first uploaded to the `store` URI. If `store` is omitted, a directory is
    mounted as a store accessible only through the session configuration. Returns one row per
    stream, model and bucket.
    """
    dataset = Dataset(spark, data_dir)
    store = store or hadoop.mount_folder(spark, new_scratch_path(spark, "store"))
    write_tree(dataset.archive_files(), store)
    new_files = _run_job(ArchiveJob, dataset, archive_root=store).result()
    return events_by_age(read_archive_pieces(spark, store), new_files)


def catalog_totals_stream(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Stream the feeds into a catalog table seeded with the existing totals, and summarize it.

    `table` is an unused name such as `dataset.table`. The table is read back by name, as a
    dashboard would read it. Returns the row count and the sums of current rows per bucket and model.
    """
    dataset = Dataset(spark, data_dir)
    table = table or f"default.totals_{uuid.uuid4().hex}"
    dataset.versions().write.option(
        "path", new_scratch_path(spark, "catalog-totals")
    ).saveAsTable(table)
    return summarize_buckets(
        _run_job(TotalsJob, dataset, totals=CATALOG_PREFIX + table).totals.read()
    )


def job_restart_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the main job mid-write, restart it, and return counts for reconciling its output.

    Counts the stored versions, files and events per publish window. Lost or duplicate writes show
    up as differences from an uninterrupted run. The job writes one file per directory and window
    here so that file counts can also be verified.
    """
    job = replace(
        _create_job(RideEventsJob, Dataset(spark, data_dir)), events_per_file=None
    )
    return recovery.build_ledger(recovery.run_with_restart(job))


def late_bucket_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feeds into a new totals table and measure how late events changed past buckets.

    Returns the on-time and final demand and supply for each key with a late event.
    """
    dataset = Dataset(spark, data_dir)
    return compute_late_corrections(
        _run_job(TotalsJob, dataset).totals.appended.read(), dataset.ratios()
    )


def ingest_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by stream, publish window and ingestion outcome.

    Every message has exactly one outcome, so the counts sum to the feed's total.
    """
    return _run_job(OutcomeJob, Dataset(spark, data_dir)).result()


def stream_closed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each key's demand and supply once, for consumers that cannot handle updates.

    A bucket closes fifteen minutes after its start. Later events and open buckets are excluded.
    """
    return _run_job(ClosedBucketJob, Dataset(spark, data_dir)).result()


def stream_window_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit increments per key and publish window, for consumers that maintain their own totals.

    No events are dropped, so a key's increments sum to its totals.
    """
    return _run_job(WindowIncrementJob, Dataset(spark, data_dir)).result()


def stream_deduplicated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and supply from deduplicated events.

    `duplicates` is the number of events by which the main job overcounts each key.
    """
    return _run_job(DeduplicatedCountJob, Dataset(spark, data_dir)).result()


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and supply over fifteen-minute windows that slide every five minutes.

    Individual buckets are too sparse to act on. Each event falls into three overlapping windows.
    """
    return _run_job(SlidingDemandJob, Dataset(spark, data_dir)).result()


def stream_live_ratio_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and supply, using each day's conversions to set the next day's ratios.

    Each key includes the ratio in effect when its last event was published.
    """
    return _run_job(LiveRatioJob, Dataset(spark, data_dir)).result()


def stream_shortage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert per key as soon as its demand exceeds its supply by two.

    Each alert records the window and values that triggered it, and whether it has cleared.
    """
    return _run_job(ShortageAlertJob, Dataset(spark, data_dir)).result()


def stream_driver_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each driver's latest status and last known cell for a live fleet map.

    Reports are ordered by event time, so a late report cannot overwrite newer state.
    """
    return _run_job(DriverStateJob, Dataset(spark, data_dir)).result()


def stream_driver_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drivers who stop reporting for over ten minutes without going off shift.

    Each row has the time of the driver's last message, even if malformed, and the state, model and
    cell of their last event. The fleet map and dispatch treat the driver as active until the
    dropout is emitted.
    """
    return _run_job(DriverDropoutJob, Dataset(spark, data_dir)).result()


def stream_driver_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's on-shift reports.

    A gap of more than ten minutes ends a session. A late report may merge two sessions.
    """
    return _run_job(DriverSessionJob, Dataset(spark, data_dir)).result()


def stream_open_to_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each app open to the trip its passenger requested within ten minutes.

    Unmatched app opens are retained, so the result also gives the conversion rate.
    """
    return _run_job(OpenToTripJob, Dataset(spark, data_dir)).result()


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of over ten minutes in which a feed delivered no messages.

    If other feeds were active during the gap, the feed stalled and demand or supply is undercounted.
    """
    return _run_job(FeedGapJob, Dataset(spark, data_dir)).result()


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track approximate counts for heavy-hitter cells that account for at least 0.5% of a feed.

    These indicate terminals, stations, or a device flooding the feed.
    """
    return _run_job(BusiestCellJob, Dataset(spark, data_dir)).result()


def _run_job(job: type[FeedJob], dataset: Dataset, **store_locations: str) -> FeedJob:
    return _create_job(job, dataset, **store_locations).run_to_end()


def _create_job(
    job: type[FeedJob], dataset: Dataset, **store_locations: str
) -> FeedJob:
    stores = Stores(ratios=dataset.path("cell_ratios"), **store_locations)
    return job(
        dataset.spark,
        dataset.options(),
        new_scratch_path(dataset.spark, job.name),
        stores,
    )
