"""Alerts for keys whose cumulative demand exceeds their supply."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from hailgrid.functions import clock
from hailgrid.functions.columns import round_for_comparison
from hailgrid.schemas import REPORT_KEY, STORED_KEY, STORED_KEY_SCHEMA
from hailgrid.sinks.incremental import FirstSeenTable
from hailgrid.streaming.ride_events import TotalsJob

_ALERT_SCHEMA = f"{STORED_KEY_SCHEMA}, alert_window timestamp, demand double, supply bigint, bucket_date date"


@dataclass
class ShortageAlertJob(TotalsJob):
    """Maintains totals and alerts once per key, when its shortage first reaches `least_shortage`."""

    least_shortage: float = 2

    name = "shortage-alerts"

    @cached_property
    def alerts(self) -> FirstSeenTable:
        path = self.path("alerts")
        return FirstSeenTable(
            self.spark, path, _ALERT_SCHEMA, STORED_KEY, "bucket_date"
        )

    def flush(self, decoded_df: DataFrame, number: int) -> None:
        super().flush(decoded_df, number)
        alert_struct = struct(
            col("publish_window").alias("alert_window"), "demand", "supply"
        )
        first_shortages_df = (
            self.totals.appended.read_batches(number)
            .filter(self._is_short())
            .groupBy(*STORED_KEY, "bucket_date")
            .agg(F.min(alert_struct).alias("first"))
            .select(*STORED_KEY, "bucket_date", "first.*")
        )
        self.alerts.add_new(first_shortages_df, number)

    def result(self) -> DataFrame:
        """Return all alerts, with a `cleared` flag for shortages that later events resolved."""
        status_df = self.totals.current().select(
            *STORED_KEY, (~self._is_short()).alias("cleared")
        )
        return (
            self.alerts.read()
            .join(status_df, list(STORED_KEY))
            .withColumn("bucket_start", clock.parse_label(col("bucket_label")))
            .select(*REPORT_KEY, "alert_window", "demand", "supply", "cleared")
        )

    def _is_short(self) -> Column:
        return (
            round_for_comparison(col("demand") - col("supply")) >= self.least_shortage
        )
