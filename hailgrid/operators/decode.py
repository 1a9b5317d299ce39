"""Decode raw messages into typed events.

Decoding is a single narrow stage of built-in expressions, shared by batch and streaming jobs.
Malformed payloads never fail a job: values that cannot be parsed become null.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_utc_timestamp,
    get,
    isnull,
    to_json,
    when,
)

from hailgrid.functions import clock, json_values, s2
from hailgrid.functions.columns import case_when, with_columns_no_pushdown
from hailgrid.options import EventRules
from hailgrid.schemas import DRIVER, PASSENGER, TRIP

# Schema of the payload fields that the jobs read, across all three streams. A leaf field is a
# variant where its JSON type matters, and a string where its text is enough.
_POSITION = "struct<lat: string, lng: string>"
MEMBER_FIELDS = f"""
    type: string, id: variant, createdAt: variant, created_at: variant,
    body: struct<
        lastUpdatedAt: string, status: variant, shiftIn: variant, availableDrivers: variant,
        vehicleModel: variant, vehicle_type: variant,
        location: {_POSITION}, passengerLocation: {_POSITION},
        pickup: struct<location: array<{_POSITION}>>>"""

_LOCATION_PATHS = {
    DRIVER: "$.body.location",
    PASSENGER: "$.body.passengerLocation",
    TRIP: "$.body.pickup.location[0]",
}


def decode(messages: DataFrame, rules: EventRules = EventRules()) -> DataFrame:
    """Add the event fields, `publish_window` and `outcome` to each message. No rows are dropped.

    The outcome is "counted", or the first reason the message is excluded from the counts: bad_json,
    not_object, other_type, bad_time, no_vehicle, no_location, bad_location, bad_drivers (an app
    open whose `availableDrivers` is not an array) or not_free (a driver who is busy or off shift).
    """
    decoded = extract_event_fields(parse_messages(messages), rules)
    window_start = clock.publish_window("publish_time", rules.window_seconds)
    return decoded.withColumns(
        {"publish_window": window_start, "outcome": _decode_outcome()}
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's JSON `payload`, adding the `is_json` flag and the `members` struct."""
    return json_values.parse_json_object(messages, "payload", MEMBER_FIELDS)


def extract_event_fields(
    parsed: DataFrame, rules: EventRules = EventRules()
) -> DataFrame:
    """Extract typed event columns from `members` according to each row's `stream`.

    Adds `event_time`, `bucket_start`, `vehicle_model`, `lat`, `lng` and `kind`, all null for rows
    that are not valid events, as well as `has_type`, `event_id`, `status` and `on_shift`.
    """
    has_type = col("members.type").eqNullSafe(case_when("stream", rules.event_types))
    extracted = parsed.withColumns({"has_type": has_type, **_raw_fields()})
    decoded = with_columns_no_pushdown(
        with_columns_no_pushdown(extracted, _typed_fields()), _event_fields()
    )
    if rules.epoch_zone != "UTC":
        local_time = from_utc_timestamp("event_time", rules.epoch_zone)
        driver_time = when(col("stream") == DRIVER, col("event_time"))
        decoded = decoded.withColumn("event_time", driver_time.otherwise(local_time))
    bucket = clock.bucket_start("event_time", rules.window_seconds)
    decoded = decoded.withColumns({"bucket_start": bucket, **_detail_fields()})
    return decoded.drop(*_raw_fields(), *_typed_fields())


def filter_valid_events(decoded: DataFrame) -> DataFrame:
    """Return rows with the expected event type for their stream and a valid timestamp."""
    return decoded.filter("event_time IS NOT NULL")


def filter_archivable_events(decoded: DataFrame) -> DataFrame:
    """Return events that have a vehicle model, with or without coordinates."""
    return decoded.filter("vehicle_model IS NOT NULL")


def filter_located_events(decoded: DataFrame) -> DataFrame:
    """Return events that have coordinates, adding their S2 `cell`."""
    return s2.with_cell(decoded.filter("lat IS NOT NULL"))


def filter_counted_events(decoded: DataFrame) -> DataFrame:
    """Return events that contribute to one of the four counts, adding their S2 `cell`."""
    return s2.with_cell(decoded.filter(is_counted()))


def is_counted() -> Column:
    return expr("kind IS NOT NULL AND vehicle_model IS NOT NULL AND lat IS NOT NULL")


# The expressions below are cached because building them takes hundreds of calls into the JVM,
# which every micro-batch would otherwise repeat.


@cache
def _raw_fields() -> dict[str, Column]:
    """Select the raw timestamp, location and vehicle model from their stream-specific fields."""
    timestamps = {
        DRIVER: col("members.body.lastUpdatedAt"),
        PASSENGER: json_values.as_numeric_string(col("members.createdAt")),
        TRIP: json_values.as_numeric_string(col("members.created_at")),
    }
    models = {
        DRIVER: col("members.body.vehicleModel"),
        PASSENGER: col("members.body.vehicleModel"),
        TRIP: col("members.body.vehicle_type"),
    }
    locations = {
        DRIVER: col("members.body.location"),
        PASSENGER: col("members.body.passengerLocation"),
        TRIP: get("members.body.pickup.location", 0),
    }
    return {
        "_clock": case_when("stream", timestamps),
        "_location": case_when("stream", locations),
        "_model": case_when("stream", models),
    }


@cache
def _typed_fields() -> dict[str, Column]:
    raw_timestamp = col("_clock")
    timestamps = {
        DRIVER: clock.parse_iso_timestamp(raw_timestamp),
        PASSENGER: clock.parse_epoch_timestamp(raw_timestamp, ticks_per_second=10**9),
        TRIP: clock.parse_epoch_timestamp(raw_timestamp, ticks_per_second=10**3),
    }
    return {
        "_time": case_when("stream", timestamps),
        "_lat": json_values.as_double(col("_location.lat")),
        "_lng": json_values.as_double(col("_location.lng")),
    }


@cache
def _event_fields() -> dict[str, Column]:
    is_valid_event = col("has_type") & clock.is_valid_event_time("_time")
    is_located = is_valid_event & expr("_lat IS NOT NULL AND _lng IS NOT NULL")
    return {
        "event_time": when(is_valid_event, col("_time")),
        "vehicle_model": when(is_valid_event, json_values.as_string(col("_model"))),
        "lat": when(is_located, col("_lat")),
        "lng": when(is_located, col("_lng")),
        "kind": when(is_valid_event, _event_kind()),
    }


def _event_kind() -> Column:
    is_free = (col("members.body.status").try_cast("string") == "F") & _detail_fields()[
        "on_shift"
    ]
    available_drivers = col("members.body.availableDrivers")
    has_drivers = json_values.get_field(available_drivers, "$[0]").isNotNull()
    has_no_drivers = available_drivers.isNull() | to_json(available_drivers).isin(
        "null", "[]"
    )
    app_open_kind = when(has_drivers, "nonzero").when(has_no_drivers, "zero")
    return case_when(
        "stream",
        {DRIVER: when(is_free, "free"), PASSENGER: app_open_kind, TRIP: "trip"},
    )


@cache
def _detail_fields() -> dict[str, Column]:
    """Return columns that only some jobs use; Spark prunes them from the others."""
    return {
        "event_id": json_values.text(col("members.id")),
        "status": json_values.text(col("members.body.status")),
        "on_shift": json_values.is_truthy(col("members.body.shiftIn")),
    }


@cache
def _decode_outcome() -> Column:
    has_location = json_values.has_value(
        "payload", case_when("stream", _LOCATION_PATHS)
    )
    return (
        when(~col("is_json"), "bad_json")
        .when(isnull("members"), "not_object")
        .when(~col("has_type"), "other_type")
        .when(isnull("event_time"), "bad_time")
        .when(isnull("vehicle_model"), "no_vehicle")
        .when(
            isnull("lat"), when(has_location, "bad_location").otherwise("no_location")
        )
        .when(
            isnull("kind"),
            case_when("stream", {DRIVER: "not_free", PASSENGER: "bad_drivers"}),
        )
        .otherwise("counted")
    )
