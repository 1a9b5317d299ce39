"""Streaming jobs that track individual drivers and passengers."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    sequence,
    struct,
    timestamp_seconds,
    to_date,
    unix_seconds,
    when,
)

from hailgrid.functions import clock
from hailgrid.operators import decode, drivers, passengers
from hailgrid.operators.skew import join_skewed
from hailgrid.schemas import DRIVER, PASSENGER, TRIP
from hailgrid.session import cached
from hailgrid.sinks.incremental import FirstSeenTable, UpsertTable
from hailgrid.sinks.table import BatchTable, Table
from hailgrid.streaming.base import FeedJob, StatefulJob, WindowedJob

_EVENT_COLUMNS = ("message_id", "sender_id", "event_time", "kind")
_EVENT_SCHEMA = "message_id bigint, sender_id bigint, event_time timestamp, kind string"


class DriverStateJob(StatefulJob):
    """Maintains each driver's latest status and last known cell.

    Each batch upserts only the drivers it updated. At the end of a run, `fleet` is overwritten
    with one row per driver.
    """

    name = "driver-state"
    streams = (DRIVER,)

    @cached_property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.spark, self.path("changes"), drivers.STATE_SCHEMA, ["sender_id"]
        )

    @cached_property
    def fleet(self) -> Table:
        return Table(self.spark, self.path("fleet"), drivers.STATE_SCHEMA)

    def transform(self, messages: DataFrame) -> DataFrame:
        return drivers.get_latest_driver_state(
            decode.filter_valid_events(self.decode(messages))
        )

    def finish(self, last_batch_id: int) -> None:
        self.fleet.replace(self.result(), f"batches-{len(self.table.numbers())}")


class DriverDropoutJob(WindowedJob):
    """Reports drivers who become inactive while on shift, so that dispatch can exclude them.

    Any message counts as activity, but only events determine a driver's status. State is retained
    only for active drivers.
    """

    name = "driver-dropouts"
    streams = (DRIVER,)

    @cached_property
    def dropouts(self) -> BatchTable:
        return BatchTable(self.spark, self.path("dropouts"), drivers.DROPOUT_SCHEMA)

    @cached_property
    def _in_contact(self) -> BatchTable:
        return BatchTable(self.spark, self.path("contacts"), drivers.CONTACT_SCHEMA)

    def flush(self, decoded: DataFrame, number: int) -> None:
        timeout_cutoff = (
            self.progress.clock(before=number + 1) - drivers.INACTIVITY_TIMEOUT_SECONDS
        )
        is_closed = col("has_returned") | (unix_seconds("last_heard") < timeout_cutoff)
        with cached(
            drivers.sessionize_contacts(decoded, self._in_contact.read_last(number))
        ) as sessions:
            self.dropouts.append(drivers.dropouts(sessions.filter(is_closed)), number)
            self._in_contact.append(sessions.filter(~is_closed), number)

    def result(self) -> DataFrame:
        """Return one row per driver and period of inactivity."""
        return self.dropouts.read()


class DriverSessionJob(FeedJob):
    """Sessionizes each driver's on-shift reports.

    A late report can merge two sessions, so storing sessions would require retractions. Instead,
    each batch aggregates its new reports by time slot, and sessions are built from slots on read.
    """

    name = "driver-sessions"
    streams = (DRIVER,)

    @cached_property
    def _reports(self) -> FirstSeenTable:
        path = self.path("reports")
        schema = f"{_EVENT_SCHEMA}, cell bigint, event_date date"
        return FirstSeenTable(self.spark, path, schema, ["message_id"], "event_date")

    @cached_property
    def _slots(self) -> BatchTable:
        return BatchTable(self.spark, self.path("slots"), drivers.SLOT_SCHEMA)

    def write_batch(self, batch: DataFrame, number: int) -> None:
        reports = drivers.get_shift_reports(
            decode.filter_valid_events(self.decode(batch))
        )
        new_reports = self._reports.add_new(_with_event_date(reports), number)
        self._slots.append(drivers.aggregate_shift_slots(new_reports), number)

    def result(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        return drivers.build_sessions(self._slots.read())


class OpenToTripJob(FeedJob):
    """Matches each app open to the sender's next trip request, regardless of arrival order.

    A stream-stream outer join requires a watermark and would drop late rows. Instead, each batch is
    matched together with stored events that are close in time, and each open uses its best match
    so far.
    """

    name = "open-to-trip"
    streams = (PASSENGER, TRIP)

    @cached_property
    def _events(self) -> FirstSeenTable:
        path = self.path("events")
        schema = f"stream string, {_EVENT_SCHEMA}, event_date date"
        return FirstSeenTable(
            self.spark, path, schema, ["stream", "message_id"], "event_date"
        )

    @cached_property
    def _matches(self) -> BatchTable:
        schema = f"{_EVENT_SCHEMA}, trip_message_id bigint, wait_seconds bigint"
        return BatchTable(self.spark, self.path("matches"), schema)

    def write_batch(self, batch: DataFrame, number: int) -> None:
        events_with_sender = decode.filter_valid_events(self.decode(batch)).filter(
            "sender_id IS NOT NULL"
        )
        distinct_events = events_with_sender.select(
            "stream", *_EVENT_COLUMNS
        ).distinct()
        events = self._events.add_new(_with_event_date(distinct_events), number)
        if self._events.numbers(before=number):
            events = events.union(self._stored_near(events, before=number))
        opens, trips = (
            events.filter(col("stream") == stream) for stream in self.streams
        )
        self._matches.append(passengers.with_next_trip(opens, trips), number)

    def result(self) -> DataFrame:
        """Return one row per app open, with its matched trip request, if any."""
        match = when(
            isnotnull("wait_seconds"), struct("wait_seconds", "trip_message_id")
        )
        best_matches = (
            self._matches.read()
            .groupBy(*_EVENT_COLUMNS)
            .agg(F.min(match).alias("best"))
        )
        return best_matches.select(
            *_EVENT_COLUMNS, "best.trip_message_id", "best.wait_seconds"
        )

    def _stored_near(self, new_events: DataFrame, before: int) -> DataFrame:
        """Return previously stored events from the same senders in the same or adjacent slots."""
        slot_seconds = passengers.CONVERSION_WINDOW_SECONDS
        join_keys = ["sender_id", "slot"]
        slot = clock.time_slot("event_time", slot_seconds)
        lookup_slots = (
            new_events.select(
                "sender_id", explode(sequence(slot - 1, slot + 1)).alias("slot")
            )
            .distinct()
            .withColumn(
                "event_date", to_date(timestamp_seconds(col("slot") * slot_seconds))
            )
        )
        stored_events = self._events.read_matching(
            lookup_slots, ["sender_id"], before
        ).withColumn("slot", slot)
        return join_skewed(
            stored_events, lookup_slots.select(*join_keys), join_keys, "left_semi"
        ).select(*new_events.columns)


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", to_date("event_time"))
