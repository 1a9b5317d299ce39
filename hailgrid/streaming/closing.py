"""Append-only jobs that emit each row once and never update it."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from hailgrid.functions.columns import zero_if_null, sum_if, sum_columns
from hailgrid.operators import counts, decode
from hailgrid.schemas import (
    COUNT_COLUMNS,
    COUNTS_SCHEMA,
    KEY,
    KEY_SCHEMA,
    MEASURES_SCHEMA,
    REPORT_KEY,
    REPORT_KEY_SCHEMA,
)
from hailgrid.session import cached
from hailgrid.sinks.table import BatchTable
from hailgrid.streaming.base import WindowedJob


@dataclass
class ClosedBucketJob(WindowedJob):
    """Emits each key's demand and supply once, `close_after` seconds after its bucket starts.

    Events published before this deadline are on time, and a bucket is emitted once all feeds are
    complete up to it. An event-time watermark is unsuitable, since one device with a future
    timestamp would close every bucket. A straggler can miss its bucket, but is still recorded in
    `stragglers`.
    """

    close_after: int = 900

    name = "closed-buckets"

    @cached_property
    def closed(self) -> BatchTable:
        schema = f"{REPORT_KEY_SCHEMA}, {MEASURES_SCHEMA}"
        return BatchTable(self.spark, self.path("closed"), schema)

    @cached_property
    def _open(self) -> BatchTable:
        return BatchTable(
            self.spark, self.path("open"), f"{KEY_SCHEMA}, {COUNTS_SCHEMA}"
        )

    @cached_property
    def _too_late(self) -> BatchTable:
        return BatchTable(self.spark, self.path("too-late"), "events bigint")

    def flush(self, decoded: DataFrame, number: int) -> None:
        closes_at = unix_seconds("bucket_start") + self.close_after
        was_closed = closes_at <= self.progress.clock(before=number)
        is_closed = closes_at <= self.progress.clock(before=number + 1)
        is_late = (unix_seconds("publish_time") >= closes_at).alias("is_late")
        with cached(
            counts.count_events(decode.filter_counted_events(decoded), is_late)
        ) as event_counts:
            late_count = sum_if(col("is_late"), counts.total_count()).alias("events")
            self._too_late.append(event_counts.agg(late_count), number)
            increments = event_counts.filter(~col("is_late") & ~was_closed).select(
                *KEY, *COUNT_COLUMNS
            )
            totals = (
                increments.union(self._open.read_last(number))
                .groupBy(*KEY)
                .agg(*sum_columns(*COUNT_COLUMNS))
            )
            closed_totals = counts.compute_demand_supply(
                totals.filter(is_closed), self.ratio_store()
            )
            self.closed.append(closed_totals, number)
            self._open.append(totals.filter(~is_closed), number)

    def result(self) -> DataFrame:
        """Return demand and supply per key for the closed buckets."""
        return self.closed.read()

    def too_late(self) -> int:
        """Return the running total of counted events published after their bucket closed."""
        return self._too_late.read().agg(zero_if_null(F.sum("events"))).first()[0]


class WindowIncrementJob(WindowedJob):
    """Emits increments per publish window and key, for consumers that maintain their own totals.

    A straggler is emitted as an extra increment for its window, so increments sum to the totals.
    """

    name = "window-increments"

    @cached_property
    def increments(self) -> BatchTable:
        schema = f"publish_window timestamp, {REPORT_KEY_SCHEMA}, {COUNTS_SCHEMA}"
        return BatchTable(self.spark, self.path("increments"), schema)

    def flush(self, decoded: DataFrame, number: int) -> None:
        self.increments.append(counts.count_windows(decoded), number)

    def result(self) -> DataFrame:
        """Return the four event counts per key for each complete publish window."""
        return (
            self.increments.read()
            .groupBy("publish_window", *REPORT_KEY)
            .agg(*sum_columns(*COUNT_COLUMNS))
        )
