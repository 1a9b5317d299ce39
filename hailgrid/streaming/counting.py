"""Streaming jobs for deduplicated and sliding-window demand and supply."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, to_date

from hailgrid.functions import s2
from hailgrid.functions.columns import sum_columns
from hailgrid.operators import counts, decode
from hailgrid.operators.ratios import with_ratio
from hailgrid.schemas import (
    COUNT_COLUMNS,
    KEY,
    KEY_SCHEMA,
    MEASURES_SCHEMA,
    REPORT_KEY,
    REPORT_KEY_SCHEMA,
)
from hailgrid.session import cached
from hailgrid.sinks.incremental import FirstSeenTable, UpsertTable
from hailgrid.streaming.base import FeedJob


class DeduplicatedCountJob(FeedJob):
    """Maintains demand and supply over deduplicated events, however late a duplicate arrives.

    Within each key and kind, events are deduplicated by event ID, falling back to message ID.
    """

    name = "deduplicated"

    @cached_property
    def totals(self) -> UpsertTable:
        schema = f"{REPORT_KEY_SCHEMA}, {MEASURES_SCHEMA}, duplicates bigint, bucket_date date"
        return UpsertTable(
            self.spark, self.path("totals"), schema, REPORT_KEY, "bucket_date"
        )

    @cached_property
    def _known(self) -> FirstSeenTable:
        schema = f"{KEY_SCHEMA}, kind string, identity string, bucket_date date"
        dedup_key = (*KEY, "kind", "identity")
        return FirstSeenTable(
            self.spark, self.path("known"), schema, dedup_key, "bucket_date"
        )

    def write_batch(self, batch: DataFrame, number: int) -> None:
        dedup_id = expr("coalesce('event ' || event_id, 'message ' || message_id)")
        events = (
            decode.filter_counted_events(self.decode(batch))
            .withColumns({"identity": dedup_id, "bucket_date": to_date("bucket_start")})
            .groupBy(*self._known.columns)
            .agg(count("*").alias("deliveries"))
        )
        with cached(events):
            new_events = self._known.add_new(events, number)
            duplicate_count = (F.sum("deliveries") - count("kind")).alias("duplicates")
            increments = (
                new_events.unionByName(events.drop("kind"), allowMissingColumns=True)
                .groupBy(*KEY, "bucket_date")
                .agg(*counts.kind_counts(), duplicate_count)
                .withColumn("cell_id", s2.cell_id("cell"))
            )
            totals = self.totals.running_sums(
                increments, (*COUNT_COLUMNS, "duplicates"), number
            )
            totals_with_ratio = with_ratio(totals, self.ratio_store())
            self.totals.upsert(counts.with_demand_supply(totals_with_ratio), number)

    def result(self) -> DataFrame:
        """Return demand and supply per key, with the number of `duplicates` dropped."""
        return self.totals.current().drop("bucket_date")


@dataclass
class SlidingDemandJob(FeedJob):
    """Maintains demand and supply over windows of `span_buckets` buckets, sliding by one bucket."""

    span_buckets: int = 3

    name = "sliding"

    @cached_property
    def spans(self) -> UpsertTable:
        schema = (
            "cell_id string, vehicle_model string, span_start timestamp, span_end timestamp, "
            f"{MEASURES_SCHEMA}, span_date date"
        )
        key = ("cell_id", "vehicle_model", "span_start")
        return UpsertTable(self.spark, self.path("spans"), schema, key, "span_date")

    def write_batch(self, batch: DataFrame, number: int) -> None:
        slide = self.options.rules.window_seconds
        window = F.window(
            "bucket_start", f"{self.span_buckets * slide} seconds", f"{slide} seconds"
        )
        # Pre-aggregate by bucket so that overlapping windows replicate counts, not raw events.
        increments = (
            counts.count_events(decode.filter_counted_events(self.decode(batch)))
            .groupBy("cell", "vehicle_model", window)
            .agg(*sum_columns(*COUNT_COLUMNS))
            .select(
                s2.cell_id("cell").alias("cell_id"),
                "vehicle_model",
                col("window.start").alias("span_start"),
                col("window.end").alias("span_end"),
                to_date("window.start").alias("span_date"),
                *COUNT_COLUMNS,
            )
        )
        totals_with_ratio = with_ratio(
            self.spans.running_sums(increments, COUNT_COLUMNS, number),
            self.ratio_store(),
        )
        self.spans.upsert(counts.with_demand_supply(totals_with_ratio), number)

    def result(self) -> DataFrame:
        """Return one row per cell, vehicle model and sliding window that has a counted event."""
        return self.spans.current().drop("span_date")
