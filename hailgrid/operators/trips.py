"""Trip request outcomes, derived from the trip feed's status updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from hailgrid.functions import clock, s2
from hailgrid.functions.columns import sum_columns
from hailgrid.operators import counts, drivers
from hailgrid.operators.skew import compute_exact_percentiles, join_skewed
from hailgrid.schemas import (
    COUNT_COLUMNS,
    KEY,
    REPORT_KEY,
    TRIP_REQUEST_COUNT,
    ZERO_OPEN_COUNT,
)
from hailgrid.session import truncate_lineage

# Maps each request outcome to the statuses that imply it. The first match takes precedence.
OUTCOME_STATUSES = {
    "served": ("picked_up", "completed"),
    "cancelled": ("cancelled",),
    "expired": ("expired",),
}
UNRESOLVED = "unresolved"


def compute_net_demand(
    counted_events: DataFrame, updates: DataFrame, ratio_store: DataFrame
) -> DataFrame:
    """Compute demand per key, both including and excluding requests that were ever cancelled."""
    request_id = expr("if(kind = 'trip', event_id, NULL)").alias("request_id")
    demand_counts = counts.count_events(
        counted_events.filter("kind IN ('trip', 'zero')"), request_id
    )
    cancellations = updates.filter("status = 'cancelled' AND request_id IS NOT NULL")
    cancelled_requests = cancellations.selectExpr(
        "request_id", "true AS is_cancelled"
    ).distinct()
    counts_by_key = (
        join_skewed(demand_counts, cancelled_requests, ["request_id"], "left")
        .withColumn(
            "cancelled_trips", expr(f"if(is_cancelled, {TRIP_REQUEST_COUNT}, 0)")
        )
        .groupBy(*KEY)
        .agg(*sum_columns(*COUNT_COLUMNS, "cancelled_trips"))
        .withColumn("net_trips", expr(f"{TRIP_REQUEST_COUNT} - cancelled_trips"))
    )
    net_demand = counts.estimate_demand(col("net_trips"), col(ZERO_OPEN_COUNT)).alias(
        "net_demand"
    )
    return counts.compute_demand_supply(counts_by_key, ratio_store).select(
        *REPORT_KEY,
        ZERO_OPEN_COUNT,
        TRIP_REQUEST_COUNT,
        "cancelled_trips",
        "net_trips",
        "demand",
        net_demand,
    )


def compute_fulfilment(
    counted_trips: DataFrame, updates: DataFrame, driver_events: DataFrame
) -> DataFrame:
    """Compute request counts by outcome and wait time percentiles per cell, model and date.

    Trip events are deduplicated by event id, falling back to message id when it is null. A served
    request is `tracked` if any driver has reported its trip.
    """
    group_cols = ["cell", "vehicle_model", "event_date"]
    first_event = F.min(
        struct("message_id", "cell", "vehicle_model", "event_time")
    ).alias("first")
    requests = truncate_lineage(
        counted_trips.groupBy(
            "event_id", expr("if(event_id IS NULL, message_id, NULL)")
        )
        .agg(first_event)
        .selectExpr(
            "event_id AS request_id", "first.*", "date(first.event_time) AS event_date"
        )
    )
    updates = updates.filter("request_id IS NOT NULL")
    outcome = coalesce("outcome", lit(UNRESOLVED))
    outcome_counts = (
        join_skewed(
            requests, _resolve_outcomes(updates, driver_events), ["request_id"], "left"
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("requests"),
            *(
                count_if(outcome == name).alias(name)
                for name in (*OUTCOME_STATUSES, UNRESOLVED)
            ),
            expr("count_if(outcome = 'served' AND is_reported) AS tracked"),
        )
    )
    pickups = updates.filter("status = 'picked_up'").select("request_id", "status_time")
    histogram = (
        join_skewed(pickups, requests, ["request_id"])
        .filter("status_time >= event_time")
        .groupBy("request_id", *group_cols)
        .agg(F.min(clock.seconds_between("event_time", "status_time")).alias("wait"))
        .groupBy(*group_cols, "wait")
        .agg(count("*").alias("rows"))
    )
    percentiles = {"p50_wait_seconds": 50, "p90_wait_seconds": 90}
    report = outcome_counts.join(
        compute_exact_percentiles(histogram, group_cols, "wait", percentiles),
        group_cols,
        "left",
    )
    return report.withColumn("cell", s2.cell_id("cell")).withColumnRenamed(
        "cell", "cell_id"
    )


def _resolve_outcomes(updates: DataFrame, driver_events: DataFrame) -> DataFrame:
    """Return each request's `outcome`, if any, and whether a driver reported any of its trips."""
    trip_reports = drivers.with_reported_trip(driver_events).filter("trip_id != 0")
    reported_trips = trip_reports.selectExpr(
        "trip_id", "true AS is_reported"
    ).distinct()
    outcome_exprs = (
        when(bool_or(col("status").isin(*statuses)), outcome)
        for outcome, statuses in OUTCOME_STATUSES.items()
    )
    return (
        join_skewed(updates, reported_trips, ["trip_id"], "left")
        .groupBy("request_id")
        .agg(
            coalesce(*outcome_exprs).alias("outcome"),
            bool_or("is_reported").alias("is_reported"),
        )
    )
