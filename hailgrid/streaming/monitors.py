"""Feed monitoring jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from hailgrid.operators import decode, quality, silences, sketches
from hailgrid.session import cached, stored
from hailgrid.sinks.incremental import UpsertTable, collect_distinct_dates
from hailgrid.sinks.table import BatchTable, Table
from hailgrid.streaming.base import FeedJob, StatefulJob


class OutcomeJob(StatefulJob):
    """Counts messages by processing outcome, so that a faulty sender is visible immediately.

    State is bounded at 30 rows per publish window, regardless of feed volume.
    """

    name = "outcomes"

    @cached_property
    def table(self) -> UpsertTable:
        path = self.path("outcomes")
        return UpsertTable(
            self.spark, path, quality.OUTCOME_SCHEMA, quality.OUTCOME_KEY
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return quality.outcome_counts(self.decode(messages))


@dataclass
class FeedGapJob(FeedJob):
    """Detects gaps in which a feed delivered no messages, without reading payloads."""

    longer_than: int = 600

    name = "silences"

    @cached_property
    def _arrivals(self) -> BatchTable:
        return BatchTable(
            self.spark, self.path("arrivals"), silences.ARRIVAL_SCHEMA, ["slot_date"]
        )

    @cached_property
    def _slots(self) -> BatchTable:
        return BatchTable(self.spark, self.path("slots"), silences.SLOT_SCHEMA)

    def transform(self, messages: DataFrame) -> DataFrame:
        return messages.select("stream", "publish_time")

    def write_batch(self, batch: DataFrame, number: int) -> None:
        with cached(silences.count_arrivals(batch, self.longer_than)) as arrival_counts:
            self._arrivals.append(arrival_counts, number)
            self._slots.append(silences.aggregate_slots(arrival_counts), number)

    def result(self) -> DataFrame:
        """Return the gaps detected so far. An out-of-order message can split or close a gap."""
        boundaries = stored(
            silences.find_gap_boundaries(self._slots.read(), self.longer_than)
        )
        dates = collect_distinct_dates(
            silences.with_slot_date(boundaries, self.longer_than), "slot_date"
        )
        return silences.summarize_gaps(boundaries, self._arrivals.read(dates=dates))


@dataclass
class BusiestCellJob(FeedJob):
    """Tracks heavy hitters (cells with a large `share` of a feed) using fixed-size state."""

    share: float = 0.005

    name = "busiest-cells"
    output_mode = "complete"

    @cached_property
    def table(self) -> Table:
        return Table(self.spark, self.path("busiest"), sketches.BUSIEST_CELL_SCHEMA)

    def transform(self, messages: DataFrame) -> DataFrame:
        return sketches.estimate_busiest_cells(
            decode.filter_located_events(self.decode(messages)), self.share
        )

    def write_batch(self, batch: DataFrame, number: int) -> None:
        self.table.replace(batch)

    def result(self) -> DataFrame:
        """Return the busiest cells in each stream, with estimated event counts."""
        return self.table.read()
