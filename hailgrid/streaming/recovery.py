"""Fault injection on real feeds, to verify that the main job recovers from a mid-write failure."""

from dataclasses import fields, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hailgrid.functions.columns import zero_if_null
from hailgrid.operators.counts import total_count
from hailgrid.operators.versions import derive_increments
from hailgrid.schemas import TRIP
from hailgrid.streaming.ride_events import RideEventsJob


class _FaultInjectingJob(RideEventsJob):
    """Fails in `stop_batch` after writing its version rows and only the trip stream's files."""

    stop_batch = 0
    has_stopped = False

    def flush_archive(self, events: DataFrame, number: int) -> None:
        if number != self.flush_number(self.stop_batch):
            return super().flush_archive(events, number)
        self.archive.reserve_names(events, number)
        self.archive.write_files(events.filter(col("stream") == TRIP), number)
        self.has_stopped = True
        raise InterruptedError("planned stop of the restart drill")


def run_with_restart(job: RideEventsJob, stop_batch: int = 0) -> RideEventsJob:
    """Inject a failure before `stop_batch` commits, then restart and run the job to completion."""
    failing_job = _FaultInjectingJob(
        *(getattr(job, field.name) for field in fields(job))
    )
    failing_job.stop_batch = stop_batch
    try:
        failing_job.run_to_end()
    except StreamingQueryException:
        if not failing_job.has_stopped:
            raise
    return replace(job).run_to_end()


def build_ledger(job: RideEventsJob) -> DataFrame:
    """Summarize the output per publish window, for a job that started with empty stores.

    Counts are read directly from the version rows and archive files. Files missing from the job's
    manifest appear under a null window.
    """
    increments = derive_increments(job.totals.appended.read())
    version_counts = increments.select("publish_window", total_count().alias("counted"))
    archive_counts = job.archive.recount().join(
        job.archive.files(), "file_path", "left"
    )
    return (
        version_counts.unionByName(archive_counts, allowMissingColumns=True)
        .groupBy("publish_window")
        .agg(
            count("counted").alias("version_rows"),
            zero_if_null(F.sum("counted")).alias("counted_events"),
            count("file_path").alias("files_written"),
            zero_if_null(F.sum("stored_events")).alias("archived_events"),
        )
    )
