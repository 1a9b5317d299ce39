"""Build event-level, bucket-level and cell-level tables from decoded events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct

from hailgrid.functions import archive_paths, clock, s2
from hailgrid.functions.canonical_json import canonical_json
from hailgrid.operators.skew import broadcast_if_small
from hailgrid.options import EventRules


def to_typed_events(events: DataFrame) -> DataFrame:
    """Project events from all streams onto a common flat schema."""
    return s2.with_cell(events).select(
        "stream",
        "message_id",
        "publish_time",
        "sender_id",
        "event_id",
        "event_time",
        "bucket_start",
        "vehicle_model",
        "lat",
        "lng",
        s2.cell_id("cell").alias("cell_id"),
        "kind",
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages. Duplicate ids are found first so only their payloads are shuffled."""
    key_columns = ["stream", "message_id"]
    duplicate_keys = broadcast_if_small(
        messages.groupBy(*key_columns).count().filter("count > 1")
    )
    deduplicated = messages.join(duplicate_keys, key_columns, "left_semi").distinct()
    return messages.join(duplicate_keys, key_columns, "left_anti").union(deduplicated)


def canonicalize_events(
    archivable_events: DataFrame, rules: EventRules = EventRules()
) -> DataFrame:
    """Return each event's canonical JSON and the archive folder for its model and bucket."""
    folder = archive_paths.build_folder_path(rules.archive_folders).alias(
        "archive_folder"
    )
    event_json = canonical_json("payload").alias("event_json")
    return archivable_events.select("stream", "message_id", folder, event_json)


def count_events_per_bucket(
    events: DataFrame,
    window_sizes: Sequence[int],
    modes: Sequence[str] = clock.ROUNDING_MODES,
) -> DataFrame:
    """Count events per bucket for each window size and rounding mode.

    Events are pre-aggregated by second, so only those counts are exploded across the combinations.
    """
    bucket_structs = [
        struct(
            lit(window_seconds).alias("window_seconds"),
            lit(mode).alias("mode"),
            clock.bucket_start("event_time", window_seconds, mode).alias(
                "bucket_start"
            ),
        )
        for window_seconds in window_sizes
        for mode in modes
    ]
    return (
        events.groupBy("event_time")
        .count()
        .select("count", inline(array(*bucket_structs)))
        .groupBy("window_seconds", "mode", "bucket_start")
        .agg(
            clock.format_bucket_path("bucket_start").alias("bucket_path"),
            clock.bucket_label("bucket_start").alias("bucket_label"),
            F.sum("count").alias("event_count"),
        )
    )


def build_cell_index(located_events: DataFrame) -> DataFrame:
    """Return the id, token, cube face, centre and event count of every S2 cell with events."""
    cell_counts = located_events.groupBy("cell").agg(count("*").alias("event_count"))
    return s2.with_centre(cell_counts).select(
        s2.cell_id("cell").alias("cell_id"),
        s2.token("cell").alias("cell_token"),
        s2.parent("cell", 0).cast("int").alias("face"),
        "centre_lat",
        "centre_lng",
        "event_count",
    )
