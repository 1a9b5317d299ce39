"""Passenger funnel metrics: vehicles offered on app open and conversion to trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    session_window,
    to_date,
    transform,
    try_variant_get,
    when,
)

from hailgrid.functions import clock, json_values, s2
from hailgrid.functions.columns import sum_columns, with_columns_no_pushdown
from hailgrid.operators import counts, decode, drivers
from hailgrid.operators.as_of import join_as_of
from hailgrid.operators.ratios import with_ratio
from hailgrid.operators.skew import compute_exact_percentiles
from hailgrid.schemas import DRIVER, KEY, REPORT_KEY
from hailgrid.session import truncate_lineage

# A trip request is attributed to an app open if it follows within this window.
CONVERSION_WINDOW_SECONDS = 600


def compute_daily_conversion(
    counted_events: DataFrame, ratio_store: DataFrame
) -> DataFrame:
    """Compute the no-vehicle share, conversion rate and lost demand per cell, model and date."""
    event_date = to_date("event_time").alias("event_date")
    daily_counts = counted_events.groupBy("cell", "vehicle_model", event_date).agg(
        expr("count_if(kind = 'zero') AS zero_opens"),
        expr("count_if(kind = 'nonzero') AS nonzero_opens"),
        expr("count_if(kind = 'trip') AS trips"),
    )
    return with_ratio(
        daily_counts.withColumn("cell_id", s2.cell_id("cell")), ratio_store
    ).selectExpr(
        "cell_id",
        "vehicle_model",
        "event_date",
        "zero_opens",
        "nonzero_opens",
        "trips",
        "try_divide(zero_opens, zero_opens + nonzero_opens) AS no_vehicle_share",
        "try_divide(trips, nonzero_opens) AS conversion",
        "ratio * zero_opens AS lost_demand",
    )


def compute_unique_passenger_demand(
    counted_events: DataFrame, ratio_store: DataFrame
) -> DataFrame:
    """Compute demand per key from both event counts and distinct passengers per event kind.

    Each message with a null sender counts as a separate passenger.
    """
    anonymous_id = when(isnull("sender_id"), col("message_id"))
    key_counts = (
        counted_events.filter("kind IN ('zero', 'trip')")
        .groupBy(*KEY, "kind", "sender_id", anonymous_id)
        .agg(count("*").alias("rows"))
        .groupBy(*KEY)
        .agg(
            expr("sum(if(kind = 'zero', rows, 0)) AS zero_opens"),
            expr("count_if(kind = 'zero') AS unserved_people"),
            expr("sum(if(kind = 'trip', rows, 0)) AS trips"),
            expr("count_if(kind = 'trip') AS riding_people"),
        )
    )
    return with_ratio(
        key_counts.withColumn("cell_id", s2.cell_id("cell")), ratio_store
    ).select(
        *REPORT_KEY,
        "zero_opens",
        "unserved_people",
        "trips",
        "riding_people",
        counts.estimate_demand(col("trips"), col("zero_opens")).alias("demand"),
        counts.estimate_demand(col("riding_people"), col("unserved_people")).alias(
            "people_demand"
        ),
    )


def with_next_trip(opens: DataFrame, trips: DataFrame) -> DataFrame:
    """Add `wait_seconds` and `trip_message_id` for the sender's next trip in the conversion window.

    Both are null if no trip matches. Ties are broken by the lowest message id.
    """
    trip_requests = trips.select("sender_id", "event_time", "message_id")
    return join_as_of(
        opens, trip_requests, "sender_id", CONVERSION_WINDOW_SECONDS
    ).select(
        *opens.columns,
        col("closest.message_id").alias("trip_message_id"),
        clock.seconds_between("event_time", "closest.event_time").alias("wait_seconds"),
    )


def sessionize_searches(events: DataFrame) -> DataFrame:
    """Sessionize each passenger's counted app opens, using the conversion window as the gap.

    `events` must include both passenger and trip events. A search is `booked` if a trip followed
    any of its opens, and takes the cell of its first open. Opens are pre-aggregated per second, so
    the time range bounds the number of rows a task receives for one sender.
    """
    is_trip = col("kind") == "trip"
    identified_events = s2.with_cell(
        events.filter(isnotnull("sender_id") & (is_trip | decode.is_counted()))
    )
    message_columns = ("sender_id", "event_time", "message_id", "kind", "cell")
    messages = truncate_lineage(identified_events.select(*message_columns).distinct())
    opens_per_second = (
        messages.filter(~is_trip)
        .groupBy("sender_id", "event_time")
        .agg(
            count("*").alias("opens"),
            expr("count_if(kind = 'zero') AS zero_opens"),
            min_by("cell", "message_id").alias("cell"),
        )
    )
    return (
        with_next_trip(opens_per_second, messages.filter(is_trip))
        .groupBy(
            "sender_id",
            session_window("event_time", f"{CONVERSION_WINDOW_SECONDS} seconds"),
        )
        .agg(
            F.min("event_time").alias("search_start"),
            F.max("event_time").alias("search_end"),
            s2.cell_id(min_by("cell", "event_time")).alias("cell_id"),
            *sum_columns("opens", "zero_opens"),
            (count("trip_message_id") > 0).alias("booked"),
        )
        .drop("session_window")
    )


def summarize_offered_etas(counted_events: DataFrame) -> DataFrame:
    """Compute percentiles of the closest offered vehicle's ETA per cell and model.

    Each app open contributes the minimum non-negative integer `eta` among its offers, in seconds.
    """
    etas = F.filter(_extract_offer_integers("eta"), lambda seconds: seconds >= 0)
    opens = with_columns_no_pushdown(
        counted_events.filter("kind = 'nonzero'"), {"seconds": array_min(etas)}
    )
    group_keys = ("cell_id", "vehicle_model")
    histogram = (
        opens.filter("seconds IS NOT NULL")
        .groupBy(s2.cell_id("cell").alias("cell_id"), "vehicle_model", "seconds")
        .agg(count("*").alias("rows"))
    )
    percentiles = {"p50_seconds": 50, "p90_seconds": 90}
    return compute_exact_percentiles(
        histogram, group_keys, "seconds", percentiles, F.sum("rows").alias("opens")
    )


def compute_offer_freshness(events: DataFrame) -> DataFrame:
    """Count offered vehicles per date and model by their driver's last reported state.

    `events` must include both driver and passenger events. A driver with no report in the preceding
    ten minutes is "silent". Redeliveries are deduplicated, and offers without an id are ignored.
    """
    is_report = col("stream") == DRIVER
    is_open = expr("kind = 'nonzero' AND vehicle_model IS NOT NULL")
    offered_ids = _extract_offer_integers("id")
    derived_columns = {
        "state": when(is_report, drivers.driver_state()),
        "offered": when(is_open, offered_ids),
    }
    reports_and_opens = truncate_lineage(
        events.filter(is_report | is_open)
        .withColumns(derived_columns)
        .select(
            "stream",
            "message_id",
            "sender_id",
            "event_time",
            "vehicle_model",
            *derived_columns,
        )
    )
    reports = reports_and_opens.filter(is_report).select(
        "sender_id", "event_time", "message_id", "state"
    )
    driver_id = explode(array_compact("offered")).alias("sender_id")
    offers = (
        reports_and_opens.filter(~is_report)
        .distinct()
        .select("event_time", "vehicle_model", driver_id)
    )
    state = coalesce("closest.state", lit("silent"))
    return (
        join_as_of(offers, reports, "sender_id", -drivers.INACTIVITY_TIMEOUT_SECONDS)
        .withColumn("state", state)
        .groupBy(to_date("event_time").alias("event_date"), "vehicle_model")
        .agg(
            count("*").alias("offers"),
            *(
                count_if(col("state") == name).alias(f"{name}_offers")
                for name in ("free", "busy", "off", "silent")
            ),
        )
    )


def _extract_offer_integers(field_name: str) -> Column:
    """Extract `field_name` from each offer in an app open, with null for non-integer values."""
    offers = try_variant_get("members.body.availableDrivers", "$", "array<variant>")
    path = f"$.{field_name}"
    return transform(
        offers, lambda offer: json_values.as_integer(json_values.get_field(offer, path))
    )
