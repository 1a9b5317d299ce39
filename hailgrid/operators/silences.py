"""Gap detection: periods in which a stream delivered no messages.

Time is divided into slots as wide as the gap threshold, so no gap fits within one slot. Gaps are
detected from slot aggregates, and individual arrivals are read only for a gap's two boundary slots.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    struct,
    timestamp_seconds,
    to_date,
    unix_micros,
)

from hailgrid.functions import clock
from hailgrid.functions.columns import zero_if_null, sum_if, sum_columns
from hailgrid.operators.skew import join_skewed

ARRIVAL_SCHEMA = "slot bigint, publish_time timestamp, messages bigint, slot_date date"
SLOT_SCHEMA = (
    "stream string, slot bigint, first timestamp, last timestamp, messages bigint"
)


def count_arrivals(messages: DataFrame, threshold_seconds: int) -> DataFrame:
    """Count `messages` per stream and publish time, adding `slot` and `slot_date`."""
    slot = clock.time_slot("publish_time", threshold_seconds)
    arrivals = messages.groupBy("stream", "publish_time").agg(
        count("*").alias("messages")
    )
    return with_slot_date(
        arrivals.withColumn("slot", slot).filter("slot IS NOT NULL"), threshold_seconds
    )


def with_slot_date(df: DataFrame, threshold_seconds: int) -> DataFrame:
    return df.withColumn(
        "slot_date", to_date(timestamp_seconds(col("slot") * threshold_seconds))
    )


def aggregate_slots(arrivals: DataFrame) -> DataFrame:
    """Aggregate `arrivals` to first and last publish time and message count per stream and slot."""
    time_bounds = F.min("publish_time").alias("first"), F.max("publish_time").alias(
        "last"
    )
    return arrivals.groupBy("stream", "slot").agg(
        *time_bounds, *sum_columns("messages")
    )


def find_gap_boundaries(slots: DataFrame, threshold_seconds: int) -> DataFrame:
    """Return a start row and an end row for each gap in `slots` longer than `threshold_seconds`.

    Each row has the boundary's `slot` and the message count across all streams `before` that slot.
    The time range bounds the number of slots in the global sort.
    """
    merged = slots.groupBy("stream", "slot").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *sum_columns("messages"),
    )
    prior_slots = Window.orderBy("slot").rangeBetween(Window.unboundedPreceding, -1)
    cumulative = merged.withColumn(
        "before", zero_if_null(F.sum("messages").over(prior_slots))
    )
    stream_window = Window.partitionBy("stream").orderBy("slot")
    lagged = cumulative.withColumn(
        "start", lag(struct("last", "slot", "before")).over(stream_window)
    )
    gap_micros = unix_micros("first") - unix_micros("start.last")
    return lagged.filter(gap_micros > threshold_seconds * 1_000_000).selectExpr(
        "stream",
        "start.last AS silent_from",
        "first AS silent_until",
        "stack(2, -1, start.slot, start.before, 1, slot, before) AS (sign, slot, before)",
    )


def summarize_gaps(boundaries: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return each gap's duration and the number of messages other streams delivered during it.

    `other_messages` is the cumulative count before the gap's end minus the count through its start.
    """
    gap_key = ["stream", "silent_from", "silent_until"]
    is_before = expr(
        "if(sign > 0, publish_time < silent_until, publish_time <= silent_from)"
    )
    gap_micros = unix_micros("silent_until") - unix_micros("silent_from")
    return (
        join_skewed(
            arrivals.select("slot", "publish_time", "messages"), boundaries, ["slot"]
        )
        .groupBy(*gap_key, "sign", "before")
        .agg(sum_if(is_before, "messages").alias("within"))
        .groupBy(*gap_key)
        .agg(
            clock.floor_div(gap_micros, 1_000_000).alias("silent_seconds"),
            expr("sum(sign * (before + within)) AS other_messages"),
        )
    )
