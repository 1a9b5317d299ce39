"""Decoding and data quality queries on the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.jobs import feeds as feed_jobs
from hailgrid.operators import decode, event_tables, quality, schema_drift, sketches
from hailgrid.session import new_scratch_path
from hailgrid.sinks.table import overwrite_table
from hailgrid.sources.dataset import Dataset


def typed_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the three feeds into one typed event table, partitioned by stream and date.

    Gives analysts common time, location, model and kind columns without having to parse JSON.
    """
    return feed_jobs.write_events(
        Dataset(spark, data_dir).decoded(), new_scratch_path(spark, "events")
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that cannot be counted, by stream and rejection reason.

    Payloads are preserved unchanged so they can be replayed once the sender is fixed.
    """
    decoded = Dataset(spark, data_dir).decoded()
    return feed_jobs.quarantine(decoded, new_scratch_path(spark, "quarantine"))


def rejected_message_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected messages that have an unambiguous fix, and write them as a new input batch.

    Fixes incorrect quoting and wrapping, and normalizes alternative type, timestamp and location
    formats. Returns each message with the repairs applied and its new outcome.
    """
    return feed_jobs.repair(
        Dataset(spark, data_dir).decoded(), new_scratch_path(spark, "mended")
    )


def faulty_sender_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List senders of invalid messages with their most common error, so their apps can be fixed.

    Returns one row per stream and sender, with total and invalid message counts.
    """
    return quality.faulty_senders(Dataset(spark, data_dir).decoded())


def bucket_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per bucket under every rounding mode and three window sizes.

    Buckets are aligned to midnight, which matters when the size does not divide a day evenly.
    """
    events = decode.filter_valid_events(Dataset(spark, data_dir).decoded())
    return event_tables.count_events_per_bucket(events, window_sizes=(10, 300, 420))


def s2_cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the S2 cells that contain events, with their token, face and centre for mapping.

    Includes all located events, with or without a model. Ids are strings, as some overflow a bigint.
    """
    return event_tables.build_cell_index(
        decode.filter_located_events(Dataset(spark, data_dir).decoded())
    )


def canonical_event_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each archivable event as JSON with sorted keys, along with its archive folder.

    Equal events serialize identically, regardless of the original key order or whitespace.
    """
    messages = event_tables.deduplicate_messages(Dataset(spark, data_dir).messages())
    return event_tables.canonicalize_events(
        decode.filter_archivable_events(decode.decode(messages))
    )


def event_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report publish lag per stream and day, and how many events miss their window.

    Events are counted by lag range, from early to over a day late. Each event that misses its
    window creates an extra version and archive file, so this report explains storage growth.
    """
    return quality.lateness(
        decode.filter_valid_events(Dataset(spark, data_dir).decoded())
    )


def closing_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many events and keys would be dropped for each candidate bucket closing delay.

    Returns one row per delay, from five minutes to two days after the bucket start.
    """
    delays = (300, 600, 900, 1800, 3600, 21_600, 86_400, 172_800)
    return quality.closing_losses(
        decode.filter_counted_events(Dataset(spark, data_dir).decoded()), delays
    )


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events delivered more than once, and whether the broker or the sender duplicated them.

    Returns one row per stream and event id. `extra_counted` is the resulting overcount in the
    totals. Multiple payload variants mean that an id was reused for different events.
    """
    return quality.duplicate_deliveries(
        decode.filter_valid_events(Dataset(spark, data_dir).decoded())
    )


def misrouted_event_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write misrouted messages as input for the correct feed, and return a report on them.

    The event type check would otherwise drop them silently.
    """
    return feed_jobs.reroute(
        Dataset(spark, data_dir).messages(), new_scratch_path(spark, "rerouted")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every payload field with its observed JSON types and when each was seen.

    A new app version shows up as a field path or type that first appears at a certain time.
    """
    return schema_drift.infer_observed_schema(
        decode.filter_valid_events(Dataset(spark, data_dir).decoded())
    )


def approx_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct senders per area, by day and overall.

    The daily sketches are stored and can be merged to estimate any date range.
    """
    daily_sketches = sketches.build_daily_sender_sketches(
        decode.filter_located_events(Dataset(spark, data_dir).decoded())
    )
    return sketches.estimate_active_senders(
        overwrite_table(daily_sketches, new_scratch_path(spark, "sender-summaries"))
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery lag per stream and hour.

    Lag is the seconds from event time to publish time. Its 50th, 90th and 99th percentiles indicate
    how long buckets should stay open.
    """
    return sketches.estimate_lag_quantiles(
        decode.filter_valid_events(Dataset(spark, data_dir).decoded())
    )
