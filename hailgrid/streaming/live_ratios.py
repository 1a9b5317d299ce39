"""The totals job with nightly ratio updates enabled."""

import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, to_date

from hailgrid.functions import clock
from hailgrid.functions.columns import sum_columns
from hailgrid.operators import counts, ratios
from hailgrid.schemas import (
    COUNT_COLUMNS,
    NONZERO_OPEN_COUNT,
    RATIO_SCHEMA,
    REPORT_KEY,
    STORED_KEY,
    TRIP_REQUEST_COUNT,
)
from hailgrid.session import cached
from hailgrid.sinks.table import BatchTable, Table
from hailgrid.streaming.ride_events import TotalsJob

_CELL_DAY_KEY = ["cell_id", "publish_date"]


class LiveRatioJob(TotalsJob):
    """Maintains totals and updates each cell's ratio at midnight from the previous publish date.

    Ratios are snapshotted as of the start of each day. A batch reads only the latest snapshot and
    the counts since then, so its cost does not grow with history and a restart cannot apply a
    daily update twice.
    """

    name = "live-ratios"

    @cached_property
    def updated_ratios(self) -> Table:
        """A copy of the input ratio store, updated with the current ratios."""
        return Table(self.spark, self.path("ratios"), RATIO_SCHEMA)

    @cached_property
    def _mornings(self) -> BatchTable:
        schema = f"{RATIO_SCHEMA}, publish_date date"
        return BatchTable(self.spark, self.path("mornings"), schema, ["publish_date"])

    @cached_property
    def _conversions(self) -> BatchTable:
        schema = "cell_id string, publish_date date, trips bigint, nonzero_opens bigint"
        return BatchTable(
            self.spark, self.path("conversions"), schema, ["publish_date"]
        )

    def flush(self, decoded: DataFrame, number: int) -> None:
        window_counts = counts.count_windows(decoded.filter("publish_time IS NOT NULL"))
        with cached(
            window_counts.withColumn("publish_date", to_date("publish_window"))
        ) as increments:
            conversions = increments.selectExpr(
                *_CELL_DAY_KEY,
                f"{TRIP_REQUEST_COUNT} AS trips",
                f"{NONZERO_OPEN_COUNT} AS nonzero_opens",
            )
            self._conversions.append(_aggregate_daily(conversions), number)
            snapshot_date, store = self._last_morning(number)
            dates = [
                d
                for d in self._conversions.dates(self._conversions.numbers())
                if d >= snapshot_date
            ]
            ratio_history = _compute_ratio_history(
                self._conversions.read(dates=dates), store
            )
            increments_with_ratio = increments.join(
                ratio_history.selectExpr(*_CELL_DAY_KEY, "ratio_before AS ratio"),
                _CELL_DAY_KEY,
            )
            self.totals.append(increments_with_ratio, number)
        if dates and dates[-1] > snapshot_date:
            self._mornings.append(
                _get_store_as_of(dates[-1], ratio_history, store), number
            )
            self.updated_ratios.replace(
                self._mornings.read_batches(number), f"flush-{number}"
            )

    def daily_ratios(self) -> DataFrame:
        """Return each cell's ratio during and after every publish date on which it had events."""
        return _compute_ratio_history(self._conversions.read(), self.ratio_store())

    def result(self) -> DataFrame:
        """Return each key's totals, using the ratio in effect on its latest publish date."""
        latest_totals = (
            self.totals.appended.read()
            .groupBy(*STORED_KEY)
            .agg(
                *(max_by(name, "insertion_time").alias(name) for name in COUNT_COLUMNS),
                to_date(F.max("publish_window")).alias("publish_date"),
            )
            .join(
                self.daily_ratios().selectExpr(*_CELL_DAY_KEY, "ratio_before AS ratio"),
                _CELL_DAY_KEY,
            )
            .withColumn("bucket_start", clock.parse_label(col("bucket_label")))
        )
        return counts.with_demand_supply(latest_totals).selectExpr(
            *REPORT_KEY,
            *COUNT_COLUMNS,
            "publish_date AS last_publish_date",
            "ratio AS ratio_used",
            "demand",
            "supply",
        )

    def _last_morning(self, number: int) -> tuple[datetime.date, DataFrame]:
        """Return the date and ratios of the latest snapshot before this flush.

        If there is no snapshot or a straggler predates it, fall back to the input ratio store to
        force a full recompute.
        """
        snapshot_dates = self._mornings.dates(
            self._mornings.numbers(before=number)[-1:]
        )
        affected_dates = self._conversions.dates(
            self._conversions.numbers(before=number + 1)[-1:]
        )
        if snapshot_dates and all(date >= snapshot_dates[0] for date in affected_dates):
            return snapshot_dates[0], self._mornings.read_last(number).drop(
                "publish_date"
            )
        return datetime.date.min, self.ratio_store()


def _aggregate_daily(conversions: DataFrame) -> DataFrame:
    return conversions.groupBy(*_CELL_DAY_KEY).agg(
        *sum_columns("trips", "nonzero_opens")
    )


def _compute_ratio_history(conversions: DataFrame, store: DataFrame) -> DataFrame:
    return ratios.with_ratio_history(
        _aggregate_daily(conversions), store, "publish_date"
    )


def _get_store_as_of(
    date: datetime.date, ratio_history: DataFrame, store: DataFrame
) -> DataFrame:
    """Return the ratio store as of the start of `date`, with all earlier daily updates applied."""
    changed_ratios = (
        ratio_history.filter(col("publish_date") < date)
        .groupBy("cell_id")
        .agg(
            max_by("ratio_after", "publish_date").alias("ratio"),
            min_by("ratio_before", "publish_date").alias("first_ratio"),
        )
        .filter("ratio != first_ratio")
    )
    return ratios.upsert_ratios(store, changed_ratios).withColumn(
        "publish_date", lit(date)
    )
