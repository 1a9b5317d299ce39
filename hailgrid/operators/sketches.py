"""Approximate aggregations using fixed-size sketches, which Spark merges on the map side."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_trunc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    to_date,
)

from hailgrid.functions import s2
from hailgrid.functions.columns import sum_columns
from hailgrid.operators.quality import lag_seconds

AREA_LEVEL = 10

# 2^14 registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A cell's count error is less than 1 / TRACKED_CELLS of its stream's event count.
TRACKED_CELLS = 4000

BUSIEST_CELL_SCHEMA = (
    "stream string, cell_id string, stream_events bigint, estimated_events bigint"
)


def build_daily_sender_sketches(located_events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch (`summary`) of sender ids per stream, area and date."""
    area = s2.parent("cell", AREA_LEVEL)
    date = to_date("event_time")
    return (
        located_events.filter("sender_id IS NOT NULL")
        .groupBy("stream", area.alias("area_id"), date.alias("event_date"))
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg("sender_id", HLL_REGISTER_BITS).alias("summary"),
        )
        .withColumn("area_id", s2.cell_id("area_id", AREA_LEVEL))
    )


def estimate_active_senders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders per stream, area and date. A null date marks the overall rollup."""
    overall_keys = ["stream", "area_id"]
    daily_keys = ["stream", "area_id", "event_date"]
    senders = hll_sketch_estimate(hll_union_agg("summary")).alias("senders")
    return sketches.groupingSets([daily_keys, overall_keys], *daily_keys).agg(
        *sum_columns("event_count"), senders
    )


def estimate_lag_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery lag per stream and hour."""
    percentiles = (50, 90, 99)
    lag_quantiles = percentile_approx(
        lag_seconds(), [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return events.groupBy(
        "stream", date_trunc("hour", "publish_time").alias("publish_hour")
    ).agg(
        count("*").alias("event_count"),
        *(
            lag_quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ),
    )


def estimate_busiest_cells(
    located_events: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: cells with at least `min_share` of their stream's events.

    Supports batch and streaming input. The cutoff is 75% of `min_share` to allow for estimation
    error.
    """
    if min_share < 4 / TRACKED_CELLS:
        raise ValueError(f"the summaries cannot resolve a share of {min_share}")
    top_cells = expr(
        f"approx_top_k(cell, {TRACKED_CELLS}, {TRACKED_CELLS}) AS frequent"
    )
    return (
        located_events.groupBy("stream")
        .agg(count("*").alias("stream_events"), top_cells)
        .select("stream", "stream_events", inline("frequent"))
        .filter(col("count") >= 0.75 * min_share * col("stream_events"))
        .select(
            "stream",
            s2.cell_id("item").alias("cell_id"),
            "stream_events",
            col("count").alias("estimated_events"),
        )
    )
