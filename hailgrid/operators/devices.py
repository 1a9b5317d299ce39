"""Detect driver device faults that undercount supply or assign it to the wrong bucket or cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from hailgrid.functions import clock, json_values, s2
from hailgrid.functions.columns import (
    zero_if_null,
    sum_columns,
    with_columns_no_pushdown,
)
from hailgrid.functions.sphere import great_circle_distance_metres
from hailgrid.operators import decode, drivers
from hailgrid.operators.as_of import join_as_of
from hailgrid.operators.skew import compute_exact_percentiles, join_skewed
from hailgrid.schemas import KEY
from hailgrid.session import truncate_lineage

# Time zone offsets are multiples of half an hour, at most fourteen hours from UTC.
TIMEZONE_STEP_SECONDS = 1800
MAX_TIMEZONE_OFFSET_SECONDS = 50_400
CLOCK_TOLERANCE_SECONDS = 60

# Upper bounds on vehicle speed and on the position error of a working GPS receiver.
MAX_SPEED_METRES_PER_SECOND = 60
POSITION_TOLERANCE_METRES = 1000


def clock_offsets(driver_events: DataFrame) -> DataFrame:
    """Summarize, per driver, the offset between each message's ISO and epoch timestamps.

    The `verdict` is "ok", "zone" for a device that reports local time, or "drift".
    """
    return _classify_clock_offsets(
        _with_clock_offset(driver_events.filter("sender_id IS NOT NULL"))
    )


def timezone_corrected_supply(driver_events: DataFrame) -> DataFrame:
    """Return the keys whose supply changes after correcting clocks with a "zone" verdict."""
    required_columns = (
        "sender_id",
        "message_id",
        "event_time",
        "offset",
        "vehicle_model",
        "lat",
        "lng",
    )
    reports = truncate_lineage(
        _with_clock_offset(driver_events).select(*required_columns, "kind")
    )
    zone_sql = f"bigint(round(median_offset / {TIMEZONE_STEP_SECONDS})) * {TIMEZONE_STEP_SECONDS} AS zone"
    zone_offsets = (
        _classify_clock_offsets(reports)
        .filter("verdict = 'zone'")
        .selectExpr("sender_id", zone_sql)
    )
    buckets = {
        "as_written": clock.bucket_start("event_time"),
        "set_right": clock.bucket_start(
            clock.add_seconds("event_time", -zero_if_null("zone"))
        ),
    }
    unpivot_sql = "stack(2, as_written, 1, 0, set_right, 0, 1) AS (bucket_start, supply, corrected_supply)"
    return (
        join_skewed(
            decode.filter_counted_events(reports), zone_offsets, ["sender_id"], "left"
        )
        .withColumns(buckets)
        .selectExpr("cell", "vehicle_model", unpivot_sql)
        .groupBy(*KEY)
        .agg(*sum_columns("supply", "corrected_supply"))
        .filter("supply != corrected_supply")
        .withColumn("cell", s2.cell_id("cell"))
        .withColumnRenamed("cell", "cell_id")
    )


def gap_filled_supply(driver_events: DataFrame) -> DataFrame:
    """Return the keys that gain supply after forward-filling incomplete free-driver reports.

    A missing cell or vehicle model is taken from the driver's last complete report, provided it is
    within the inactivity timeout.
    """
    required_columns = ("sender_id", "event_time", "message_id", *KEY, "kind")
    reports = truncate_lineage(s2.with_cell(driver_events).select(*required_columns))
    free_reports = reports.filter("kind = 'free'")
    is_complete = isnotnull("cell") & isnotnull("vehicle_model")
    complete_reports = reports.filter(is_complete).drop("bucket_start", "kind")
    filled_columns = {
        name: coalesce(name, f"closest.{name}") for name in ("cell", "vehicle_model")
    }
    return (
        join_as_of(
            free_reports.filter(~is_complete),
            complete_reports,
            "sender_id",
            -drivers.INACTIVITY_TIMEOUT_SECONDS,
        )
        .filter("closest IS NOT NULL")
        .withColumns(filled_columns)
        .unionByName(free_reports.filter(is_complete), allowMissingColumns=True)
        .groupBy(s2.cell_id("cell").alias("cell_id"), "bucket_start", "vehicle_model")
        .agg(
            count_if(isnull("closest")).alias("supply"),
            count("closest").alias("recovered_supply"),
        )
        .filter("recovered_supply > 0")
    )


def find_position_faults(driver_events: DataFrame) -> DataFrame:
    """Return deduplicated reports from known drivers whose coordinates are invalid.

    The `fault` is "no_fix" at exactly (0, 0), "out_of_range" outside the latitude or longitude
    bounds, or "jump". When two consecutive reports imply an impossible speed, the jump is the one
    in the one-degree grid square where the driver has fewer reports. On a tie, a report is flagged
    only if it is unreachable from both the previous and the next report.
    """
    fault = when(expr("lat = 0 AND lng = 0"), "no_fix").when(
        expr("abs(lat) > 90 OR abs(lng) > 180"), "out_of_range"
    )
    report_columns = ("message_id", "sender_id", "event_time", "lat", "lng")
    located_events = driver_events.filter("sender_id IS NOT NULL AND lat IS NOT NULL")
    reports = truncate_lineage(
        located_events.select(*report_columns, fault.alias("fault"))
    )
    jumps = _find_position_jumps(
        reports.filter("fault IS NULL").select(*report_columns).distinct()
    )
    coordinate_faults = reports.filter("fault IS NOT NULL").distinct()
    return jumps.unionByName(coordinate_faults, allowMissingColumns=True)


def _find_position_jumps(reports: DataFrame) -> DataFrame:
    """Flag the outlier endpoint of each impossible move, never the adjacent valid report."""
    area_keys = ["sender_id", "area"]
    with_area = reports.withColumn("area", array(floor("lat"), floor("lng")))
    area_counts = with_area.groupBy(*area_keys).agg(count("*").alias("nearby"))
    with_area_counts = join_skewed(with_area, area_counts, area_keys).drop("area")
    distance = great_circle_distance_metres(struct("lat", "lng"), col("previous"))
    max_distance = POSITION_TOLERANCE_METRES + MAX_SPEED_METRES_PER_SECOND * col("gap")
    report_pairs = drivers.with_previous_report(with_area_counts).withColumn(
        "metres", distance
    )
    endpoints_sql = """stack(2, message_id, event_time, lat, lng, nearby - previous.nearby,
        previous.message_id, previous.event_time, previous.lat, previous.lng,
        previous.nearby - nearby) AS (message_id, event_time, lat, lng, lead)"""
    return (
        report_pairs.filter(col("metres") > max_distance)
        .selectExpr("sender_id", "metres", endpoints_sql)
        .groupBy(*reports.columns)
        .agg(
            F.min("metres").alias("jump_metres"),
            expr("min(lead) < 0 OR count_if(lead = 0) = 2 AS is_to_blame"),
        )
        .filter("is_to_blame")
        .select(*reports.columns, lit("jump").alias("fault"), "jump_metres")
    )


def _with_clock_offset(driver_events: DataFrame) -> DataFrame:
    """Add `offset`, the ISO minus the epoch timestamp in seconds; null if the latter is invalid."""
    epoch_nanos = json_values.as_numeric_string(col("members.createdAt"))
    created_at = clock.parse_epoch_timestamp(col("ticks"), ticks_per_second=10**9)
    with_created_at = driver_events.withColumn("ticks", epoch_nanos).withColumn(
        "created", created_at
    )
    offset = when(
        clock.is_valid_event_time("created"),
        clock.seconds_between("created", "event_time"),
    )
    return with_columns_no_pushdown(with_created_at, {"offset": offset})


def _classify_clock_offsets(reports: DataFrame) -> DataFrame:
    histogram = (
        reports.dropna(subset=["sender_id", "offset"])
        .groupBy("sender_id", "offset")
        .agg(count_distinct("message_id").alias("rows"))
    )
    driver_stats = compute_exact_percentiles(
        histogram,
        ["sender_id"],
        "offset",
        {"median_offset": 50},
        F.sum("rows").alias("event_count"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    abs_offset = F.abs("median_offset")
    tolerance = CLOCK_TOLERANCE_SECONDS
    is_near_step = (abs_offset + tolerance) % TIMEZONE_STEP_SECONDS <= 2 * tolerance
    is_zone_offset = is_near_step & (
        abs_offset <= MAX_TIMEZONE_OFFSET_SECONDS + tolerance
    )
    verdict = (
        when(abs_offset <= tolerance, "ok")
        .when(is_zone_offset, "zone")
        .otherwise("drift")
    )
    offset_columns = ("median_offset", "min_offset", "max_offset")
    return driver_stats.select(
        "sender_id", "event_count", *offset_columns, verdict.alias("verdict")
    )
