"""Derive driver state, sessions and activity metrics from status reports.

A driver's events are ordered by event time and then message id. Redeliveries are deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    make_dt_interval,
    max_by,
    sequence,
    struct,
    to_date,
    try_parse_json,
    when,
)

from hailgrid.functions import clock, json_values, s2
from hailgrid.functions.columns import sum_if, sum_columns, with_columns_no_pushdown
from hailgrid.operators import decode
from hailgrid.operators.skew import join_skewed, with_sequence
from hailgrid.schemas import FREE_DRIVER_COUNT, KEY
from hailgrid.session import truncate_lineage

# A driver's state is unknown between two reports that are further apart than this.
INACTIVITY_TIMEOUT_SECONDS = 600

SLOT_SCHEMA = (
    "sender_id bigint, slot bigint, cell bigint, first timestamp, last timestamp, "
    "reports bigint, free_reports bigint"
)
CONTACT_SCHEMA = (
    "sender_id bigint, first_heard timestamp, last_heard timestamp, report struct<"
    "event_time: timestamp, message_id: bigint, state: string, vehicle_model: string, cell: bigint>"
)
DROPOUT_SCHEMA = "sender_id bigint, last_heard timestamp, state string, vehicle_model string, cell_id string"
STATE_SCHEMA = (
    "sender_id bigint, event_time timestamp, vehicle_model string, on_shift boolean, "
    "status string, is_free boolean, cell_id string, located_at timestamp"
)

_ORDER_COLUMNS = ("event_time", "message_id")
_IS_FREE = "kind <=> 'free'"


def driver_state() -> Column:
    """Classify a driver event as "free", "busy" (on shift but not free) or "off"."""
    return when(expr(_IS_FREE), "free").when(col("on_shift"), "busy").otherwise("off")


def with_previous_report(reports: DataFrame) -> DataFrame:
    """Deduplicate known drivers' reports and add the `previous` report and the `gap` in seconds."""
    value_columns = [
        name for name in reports.columns if name not in ("sender_id", *_ORDER_COLUMNS)
    ]
    deduplicated = reports.filter("sender_id IS NOT NULL").distinct()
    sequenced = with_sequence(
        deduplicated, ["sender_id"], _ORDER_COLUMNS, value_columns
    )
    return sequenced.withColumn(
        "gap", clock.seconds_between("previous.event_time", "event_time")
    )


def count_free_drivers(events: DataFrame) -> DataFrame:
    """Count free-driver reports, distinct drivers and drivers still free at bucket end, per key.

    Reports are first grouped by driver, bucket and `place` (cell and vehicle model), which is null
    for uncounted reports. The group with the latest report determines where a driver is still free.
    """
    place = when(decode.is_counted(), struct("cell", "vehicle_model")).alias("place")
    report_groups = truncate_lineage(
        s2.with_cell(events)
        .groupBy("sender_id", "bucket_start", place)
        .agg(count("*").alias("reports"), F.max(struct(*_ORDER_COLUMNS)).alias("last"))
    )
    last_places = (
        report_groups.filter("sender_id IS NOT NULL")
        .groupBy("sender_id", "bucket_start")
        .agg(max_by("place", "last").alias("place"))
    )
    return (
        report_groups.unionByName(last_places, allowMissingColumns=True)
        .filter("place IS NOT NULL")
        .select("*", "place.*")
        .groupBy(*KEY)
        .agg(
            F.sum("reports").alias(FREE_DRIVER_COUNT),
            sum_if(isnull("sender_id"), "reports").alias("anonymous_reports"),
            expr("count(sender_id, reports) AS distinct_drivers"),
            expr("count_if(reports IS NULL) AS still_free"),
        )
        .withColumn("cell", s2.cell_id("cell"))
        .withColumnRenamed("cell", "cell_id")
    )


def utilisation(events: DataFrame) -> DataFrame:
    """Compute the seconds spent free, busy and off shift per driver and day.

    The whole interval between consecutive reports is attributed to the earlier report's date and
    state.
    """
    report_pairs = with_previous_report(
        events.select("sender_id", *_ORDER_COLUMNS, driver_state().alias("state"))
    )
    # Emit two rows: one counts the report on its own date, the other closes the previous interval.
    unpivot_sql = f"""inline(array(
        struct(event_time, state, 1 AS reports, 0L AS seconds),
        struct(previous.event_time, previous.state, 0 AS reports,
               if(gap <= {INACTIVITY_TIMEOUT_SECONDS}, gap, 0) AS seconds)))"""
    durations = [
        sum_if(col("state") == state, "seconds").alias(f"{state}_seconds")
        for state in ("free", "busy", "off")
    ]
    return (
        report_pairs.selectExpr("sender_id", unpivot_sql)
        .filter("event_time IS NOT NULL")
        .groupBy("sender_id", to_date("event_time").alias("event_date"))
        .agg(*sum_columns("reports"), *durations)
        .withColumn(
            "utilisation", expr("try_divide(busy_seconds, free_seconds + busy_seconds)")
        )
    )


def free_time(events: DataFrame) -> DataFrame:
    """Compute the total seconds drivers spent free and the mean number of free drivers per key.

    A counted report applies until the driver's next report. That interval is split across the
    buckets it overlaps.
    """
    place = when(decode.is_counted(), struct("cell", "vehicle_model")).alias("place")
    report_pairs = with_previous_report(
        s2.with_cell(events).select("sender_id", *_ORDER_COLUMNS, place)
    )
    free_intervals = report_pairs.filter(
        f"previous.place IS NOT NULL AND gap BETWEEN 1 AND {INACTIVITY_TIMEOUT_SECONDS}"
    )
    start = col("previous.event_time")
    end = col("event_time")
    bucket_size = make_dt_interval(secs=lit(clock.BUCKET_SECONDS))
    buckets = sequence(
        clock.bucket_start(start), clock.add_seconds(end, -1), bucket_size
    )
    bucket = col("bucket_start")
    free_seconds = F.sum(
        clock.seconds_between(greatest(start, bucket), least(end, bucket + bucket_size))
    )
    return (
        free_intervals.select(
            "*", "previous.place.*", explode(buckets).alias("bucket_start")
        )
        .groupBy(s2.cell_id("cell").alias("cell_id"), "bucket_start", "vehicle_model")
        .agg(
            free_seconds.alias("free_seconds"),
            (free_seconds / clock.BUCKET_SECONDS).alias("mean_free_drivers"),
        )
    )


def idle_waits(events: DataFrame) -> DataFrame:
    """Aggregate drivers' free-to-busy wait times by the cell where the wait started.

    A wait is a run of consecutive "free" reports. It is abandoned if it ends in an inactivity
    timeout or with the driver going off shift.
    """
    reports = s2.with_cell(events).select(
        "sender_id", *_ORDER_COLUMNS, "cell", driver_state().alias("state")
    )
    is_within_timeout = col("gap") <= INACTIVITY_TIMEOUT_SECONDS
    transitions = (
        with_previous_report(reports)
        .withColumn("goes_on", is_within_timeout.eqNullSafe(True))
        .filter("NOT goes_on OR state != previous.state")
        .select(*reports.columns, "goes_on")
    )
    # A transition to free starts a wait, and a transition from free to busy completes it.
    waits_sql = """inline(array(
        if(state = 'free', struct(cell, bigint(NULL) AS seconds), NULL),
        if(state = 'busy' AND goes_on AND previous.state = 'free',
           struct(previous.cell, gap AS seconds), NULL)))"""
    return (
        with_previous_report(transitions)
        .selectExpr(waits_sql)
        .filter("cell IS NOT NULL")
        .groupBy(s2.cell_id("cell").alias("cell_id"))
        .agg(
            count_if(isnull("seconds")).alias("waits"),
            count("seconds").alias("completed_waits"),
            avg("seconds").alias("mean_wait_seconds"),
            F.max("seconds").alias("longest_wait_seconds"),
        )
    )


def with_reported_trip(events: DataFrame) -> DataFrame:
    """Add `trip_id`, the event's `body.currentTrip` if that is a 64-bit integer."""
    trip = json_values.get_field(try_parse_json("payload"), "$.body.currentTrip")
    trip_id = json_values.as_integer(col("trip"))
    return with_columns_no_pushdown(
        events.withColumn("trip", trip), {"trip_id": trip_id}
    ).drop("trip")


def trip_legs(events: DataFrame, position_faults: DataFrame) -> DataFrame:
    """Return the first and last report time and known cell per driver and `body.currentTrip`.

    Trip requests only include a pickup, so destinations are derived from driver reports. A report
    whose event time is over a day from its publish time contributes neither a time nor a cell, and
    one in `position_faults` contributes no cell. `implausible_reports` counts both cases,
    including redeliveries.
    """
    trip_reports = with_reported_trip(events.filter("sender_id IS NOT NULL")).filter(
        "trip_id > 0"
    )
    faults = position_faults.select("message_id", "fault")
    has_plausible_time = (
        F.abs(clock.seconds_between("publish_time", "event_time")) <= clock.DAY_SECONDS
    )
    is_plausible = has_plausible_time & isnull("fault")
    report_time = when(has_plausible_time, col("event_time"))
    waypoint = when(is_plausible & isnotnull("cell"), struct(*_ORDER_COLUMNS, "cell"))
    return (
        join_skewed(s2.with_cell(trip_reports), faults, ["message_id"], "left")
        .groupBy("sender_id", "trip_id")
        .agg(
            F.min(report_time).alias("first_report"),
            F.max(report_time).alias("last_report"),
            s2.cell_id(F.min(waypoint)["cell"]).alias("from_cell"),
            s2.cell_id(F.max(waypoint)["cell"]).alias("to_cell"),
            count_if(~is_plausible).alias("implausible_reports"),
        )
    )


def get_driver_moves(located_events: DataFrame) -> DataFrame:
    """Return one row per pair of a driver's consecutive located reports in different cells."""
    reports = located_events.selectExpr(
        "sender_id", *_ORDER_COLUMNS, "cell", f"{_IS_FREE} AS is_free"
    )
    report_pairs = with_previous_report(reports)
    return report_pairs.filter(
        f"cell != previous.cell AND gap <= {INACTIVITY_TIMEOUT_SECONDS}"
    ).selectExpr(
        "sender_id",
        "previous.cell AS from_cell",
        "cell AS to_cell",
        "gap AS seconds",
        "is_free AND previous.is_free AS is_free",
    )


def aggregate_cell_flows(driver_moves: DataFrame) -> DataFrame:
    """Aggregate the output of `get_driver_moves` by origin and destination cell."""
    return (
        driver_moves.groupBy("from_cell", "to_cell")
        .agg(
            count("*").alias("moves"),
            count_if("is_free").alias("free_moves"),
            count_distinct("sender_id").alias("drivers"),
            avg("seconds").alias("mean_seconds"),
        )
        .withColumns({name: s2.cell_id(name) for name in ("from_cell", "to_cell")})
    )


def get_latest_driver_state(events: DataFrame) -> DataFrame:
    """Return each driver's latest status and last known cell, for batch or streaming input.

    Events dated over a day after their publish time are ignored, as they would mask later updates.
    """
    is_plausible = (
        clock.seconds_between("publish_time", "event_time") <= clock.DAY_SECONDS
    )
    valid_events = s2.with_cell(events.filter(isnotnull("sender_id") & is_plausible))
    state_columns = (
        "vehicle_model",
        "on_shift",
        "status",
        expr(f"{_IS_FREE} AS is_free"),
    )
    return (
        valid_events.groupBy("sender_id")
        .agg(
            F.max(struct(*_ORDER_COLUMNS, *state_columns)).alias("latest"),
            F.max(when(isnotnull("cell"), struct(*_ORDER_COLUMNS, "cell"))).alias(
                "located"
            ),
        )
        .select(
            "sender_id",
            "latest.*",
            s2.cell_id("located.cell").alias("cell_id"),
            col("located.event_time").alias("located_at"),
        )
        .drop("message_id")
    )


def sessionize_contacts(decoded: DataFrame, previous_contacts: DataFrame) -> DataFrame:
    """Sessionize each driver's messages, regardless of payload, together with `previous_contacts`.

    A contact is a session that ends at the inactivity timeout, measured in publish time. `report`
    holds its latest event, if any, and `has_returned` is true if the driver has a later contact.
    Messages are pre-aggregated by time slot, so a driver has at most 144 rows a day to sort.
    """
    report = struct(
        *_ORDER_COLUMNS, driver_state().alias("state"), "vehicle_model", "cell"
    )
    new_contacts = s2.with_cell(
        decoded.dropna(subset=["sender_id", "publish_time"])
    ).select(
        "sender_id",
        col("publish_time").alias("first_heard"),
        col("publish_time").alias("last_heard"),
        when(isnotnull("event_time"), report).alias("report"),
    )
    latest_aggs = [expr(f"max({name}) AS {name}") for name in ("last_heard", "report")]
    slots = (
        new_contacts.union(previous_contacts)
        .groupBy(
            "sender_id",
            clock.time_slot("last_heard", INACTIVITY_TIMEOUT_SECONDS).alias("slot"),
        )
        .agg(F.min("first_heard").alias("first_heard"), *latest_aggs)
    )
    window_sql = "OVER (PARTITION BY sender_id ORDER BY slot)"
    is_within_timeout = f"first_heard <= lag(last_heard) {window_sql} + INTERVAL {INACTIVITY_TIMEOUT_SECONDS} SECONDS"
    driver_last_seen = expr("max(last_heard) OVER (PARTITION BY sender_id)")
    return (
        slots.selectExpr("*", f"if({is_within_timeout}, NULL, first_heard) AS start")
        .withColumn("first_heard", expr(f"max(start) {window_sql}"))
        .groupBy("sender_id", "first_heard")
        .agg(*latest_aggs)
        .withColumn("has_returned", col("last_heard") < driver_last_seen)
    )


def dropouts(ended_contacts: DataFrame) -> DataFrame:
    """Return contacts that ended while the driver was on shift, with the last reported state."""
    return ended_contacts.filter("report.state != 'off'").select(
        "sender_id",
        "last_heard",
        "report.state",
        "report.vehicle_model",
        s2.cell_id("report.cell").alias("cell_id"),
    )


def get_shift_reports(events: DataFrame) -> DataFrame:
    """Return deduplicated on-shift reports from known drivers, with their `cell` if available."""
    shift_reports = s2.with_cell(events.filter("sender_id IS NOT NULL AND on_shift"))
    return shift_reports.select(
        "message_id", "sender_id", "event_time", "kind", "cell"
    ).distinct()


def aggregate_shift_slots(reports: DataFrame) -> DataFrame:
    """Aggregate the output of `get_shift_reports` by driver, time slot and cell.

    The slot length equals the inactivity timeout, so a slot never spans two sessions.
    """
    slot = clock.time_slot("event_time", INACTIVITY_TIMEOUT_SECONDS).alias("slot")
    return reports.groupBy("sender_id", slot, "cell").agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        count("*").alias("reports"),
        count("kind").alias("free_reports"),
    )


def build_sessions(slots: DataFrame) -> DataFrame:
    """Merge the output of `aggregate_shift_slots` into working sessions.

    A driver has at most 144 slots a day to sort.
    """
    slot_bounds = slots.groupBy("sender_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    window_sql = "OVER (PARTITION BY sender_id ORDER BY slot)"
    is_within_timeout = f"unix_seconds(first) - unix_seconds(lag(last) {window_sql}) <= {INACTIVITY_TIMEOUT_SECONDS}"
    session_starts = slot_bounds.selectExpr(
        "sender_id", "slot", f"if({is_within_timeout}, NULL, first) AS start"
    )
    session_labels = session_starts.selectExpr(
        "sender_id", "slot", f"max(start) {window_sql} AS session_start"
    )
    return (
        join_skewed(slots, session_labels, ["sender_id", "slot"])
        .groupBy("sender_id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            *sum_columns("reports", "free_reports"),
            count_distinct("cell").alias("cells_visited"),
        )
    )
