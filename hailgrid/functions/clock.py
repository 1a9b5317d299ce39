"""Timestamp parsing, bucketing and formatting. All times are UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    when,
)

BUCKET_SECONDS = 300
DAY_SECONDS = 86_400
ROUNDING_MODES = ("down", "up", "nearest")

# Valid event times range from 1970 through 2200; this is the last second of 2200.
MAX_EVENT_EPOCH_SECONDS = 7_289_654_399

# Bucket timestamp formats for the totals table and archive paths.
LABEL_FORMAT = "dd-MM-yyyy HH:mm:ss"
LABEL_PATTERN = r"\d\d-\d\d-(?!0000)\d{4} \d\d:\d\d:\d\d"
PATH_FORMAT = "yyyy/MM/dd/HH-mm-ss"
PATH_PATTERN = r"(?!0000)\d{4}/\d\d/\d\d/\d\d-\d\d-\d\d"

_YEAR_FIRST_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_ISO_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer floor division; `/` would convert to a double."""
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def time_slot(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned interval of length `seconds` containing `timestamp`."""
    return floor_div(unix_seconds(timestamp), seconds)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return timestamp_add("SECOND", lit(seconds), timestamp)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start`, truncating each to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def bucket_start(
    timestamp: Column | str, seconds: int = BUCKET_SECONDS, mode: str = "down"
) -> Column:
    """Round `timestamp` to a multiple of `seconds` since midnight of the same day.

    This differs from Spark's epoch-aligned `window` whenever `seconds` does not divide a day.
    """
    rounding_offsets = {"down": 0, "up": seconds - 1, "nearest": seconds // 2}
    if mode not in rounding_offsets:
        raise ValueError(f"mode must be one of {ROUNDING_MODES}, not {mode!r}")
    epoch_seconds = unix_seconds(timestamp)
    remainder = (pmod(epoch_seconds, DAY_SECONDS) + rounding_offsets[mode]) % seconds
    return timestamp_seconds(epoch_seconds + rounding_offsets[mode] - remainder)


def publish_window(timestamp: Column | str, seconds: int = BUCKET_SECONDS) -> Column:
    """Return the start of the epoch-aligned tumbling window containing `timestamp`."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, seconds))


def bucket_label(timestamp: Column | str) -> Column:
    return date_format(timestamp, LABEL_FORMAT)


def format_bucket_path(timestamp: Column | str) -> Column:
    return date_format(timestamp, PATH_FORMAT)


def parse_label(text: Column) -> Column:
    """Strictly parse a day-first bucket label as a timestamp; return null if invalid."""
    return try_to_timestamp(_full_match_or_null(text, LABEL_PATTERN), lit(LABEL_FORMAT))


def parse_year_first_label(text: Column) -> Column:
    """The time of a text exactly like 2025-03-04 10:15:00, else null."""
    return _full_match_or_null(text, _YEAR_FIRST_PATTERN).try_cast("timestamp")


def parse_path_time(text: Column) -> Column:
    """Strictly parse the timestamp part of a bucket's folder path; return null if invalid."""
    return try_to_timestamp(_full_match_or_null(text, PATH_PATTERN), lit(PATH_FORMAT))


def parse_iso_timestamp(text: Column) -> Column:
    """Strictly parse a timestamp of the form 2025-03-04T10:15:07Z; return null if invalid."""
    return _full_match_or_null(text, _ISO_TIMESTAMP_PATTERN).try_cast("timestamp")


def parse_epoch_timestamp(text: Column, ticks_per_second: int) -> Column:
    """Parse epoch ticks as a whole-second timestamp; return null if negative or out of range.

    A double lacks nanosecond precision, so it is used only for the range check. The conversion
    itself uses a decimal.
    """
    approx_ticks = text.cast("double")
    epoch_seconds = call_function(
        "div", text.try_cast("decimal(38,18)"), lit(ticks_per_second)
    )
    is_in_range = approx_ticks.between(1, 1e10 * ticks_per_second)
    return timestamp_seconds(
        when(approx_ticks.between(0, 1), 0).when(is_in_range, epoch_seconds)
    )


def is_valid_event_time(timestamp: Column | str) -> Column:
    return unix_seconds(timestamp).between(0, MAX_EVENT_EPOCH_SECONDS)


def is_bucket_start(timestamp: Column | str, seconds: int = BUCKET_SECONDS) -> Column:
    """Check whether `timestamp` is a valid start for a bucket of length `seconds`."""
    return is_valid_event_time(timestamp) & (
        unix_seconds(timestamp) % DAY_SECONDS % seconds == 0
    )


def _full_match_or_null(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"^{pattern}\z"), text)
