"""Find the nearest free driver for every app open with no available vehicles.

Comparing each app open with every report in range would be quadratic at a busy terminal. Reports
are therefore grouped into spatiotemporal boxes and searched with branch and bound: boxes whose
minimum distance exceeds that of a known candidate are pruned, dense boxes are subdivided, and only
small ones are compared report by report. The result is exact.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, count, expr, least, min_by, struct

from hailgrid.functions.sphere import EARTH_RADIUS_METRES
from hailgrid.operators.skew import join_skewed
from hailgrid.session import truncate_lineage

# A box with more reports than this is subdivided rather than scanned.
MAX_REPORTS_PER_BOX = 64

_AXES = ("x", "y", "z")
_SPLIT_FACTOR = 4
# Distances are compared in whole millimetres, so a box this much farther away may still tie.
_TIE_TOLERANCE_METRES = 0.002


def find_nearest_free_driver(
    counted_events: DataFrame,
    radius_metres: float = 1000,
    max_age_seconds: int = 300,
    max_reports_per_box: int = MAX_REPORTS_PER_BOX,
) -> DataFrame:
    """Return one row per app open of kind "zero", with the nearest free-driver report, if any.

    A report qualifies if it has the same vehicle model, is at most `max_age_seconds` old and is
    within `radius_metres`. Ties are broken by the lowest message id.
    """
    points = truncate_lineage(_to_points(counted_events))
    app_opens = points.filter("kind = 'zero'")
    reports = points.filter("kind = 'free'")
    chord = _chord_distance("open", "point")
    distance = 2 * EARTH_RADIUS_METRES * asin(chord / (2 * EARTH_RADIUS_METRES))
    candidate = struct(
        F.round(1000 * col("distance_m")).alias("millimetres"),
        col("point.message_id").alias("driver_message_id"),
        col("point.sender_id").alias("driver_id"),
        "distance_m",
        "age_seconds",
    )
    candidates = (
        _find_candidate_pairs(
            app_opens, reports, radius_metres, max_age_seconds, max_reports_per_box
        )
        .withColumns(
            {"distance_m": distance, "age_seconds": expr("open.second - point.second")}
        )
        .filter(
            (col("distance_m") <= radius_metres)
            & col("age_seconds").between(0, max_age_seconds)
        )
        .select("open.message_id", candidate.alias("candidate"))
    )
    return (
        candidates.unionByName(
            app_opens.select("point.message_id"), allowMissingColumns=True
        )
        .groupBy("message_id")
        .agg(F.min("candidate").alias("nearest"))
        .select("message_id", "nearest.*")
        .drop("millimetres")
    )


def _to_points(counted_events: DataFrame) -> DataFrame:
    """Convert app opens and driver reports to timestamped 3D Cartesian `point` structs.

    App opens are deduplicated by message id, and reports by vehicle model, position and second.
    """
    app_open_id = expr("if(kind = 'zero', message_id, NULL)")
    point_sql = f"""struct(
        unix_seconds(event_time) AS second,
        {EARTH_RADIUS_METRES}D * cos(radians(lat)) * cos(radians(lng)) AS x,
        {EARTH_RADIUS_METRES}D * cos(radians(lat)) * sin(radians(lng)) AS y,
        {EARTH_RADIUS_METRES}D * sin(radians(lat)) AS z,
        message_id, sender_id) AS point"""
    return (
        counted_events.filter("kind IN ('zero', 'free')")
        .groupBy("kind", "vehicle_model", "event_time", "lat", "lng", app_open_id)
        .agg(
            F.min("message_id").alias("message_id"),
            min_by("sender_id", "message_id").alias("sender_id"),
        )
        .selectExpr("kind", "vehicle_model", point_sql)
    )


def _find_candidate_pairs(
    app_opens: DataFrame,
    reports: DataFrame,
    radius_metres: float,
    max_age_seconds: int,
    max_reports_per_box: int,
) -> DataFrame:
    """Return candidate (`open`, `point`) pairs that include each app open's nearest report."""
    outer_box_size = box_size = 4.0 * radius_metres
    searches = _build_initial_searches(
        app_opens, radius_metres, max_age_seconds, box_size
    )
    pair_dfs = []
    while True:
        box_keys = {
            "outer": _box_key(outer_box_size, max_age_seconds),
            "box": _box_key(box_size, max_age_seconds),
        }
        keyed_reports = reports.withColumns(box_keys)
        should_split = (col("reports") > max_reports_per_box) & (
            _chord_distance("low", "high") > _TIE_TOLERANCE_METRES
        )
        candidate_boxes = truncate_lineage(
            _find_candidate_boxes(searches, keyed_reports, max_age_seconds).select(
                "open", "bound", "box", should_split.alias("is_crowded")
            )
        )
        pair_dfs.append(
            candidate_boxes.filter("NOT is_crowded")
            .join(keyed_reports, "box")
            .select("open", "point")
        )
        searches = candidate_boxes.filter("is_crowded").selectExpr(
            "open", "bound", "box AS outer"
        )
        if searches.isEmpty():
            return reduce(DataFrame.union, pair_dfs)
        dense_boxes = searches.selectExpr("outer AS box").distinct()
        dense_box_reports = join_skewed(
            keyed_reports, dense_boxes, ["box"], "left_semi"
        )
        reports = truncate_lineage(dense_box_reports.select("vehicle_model", "point"))
        outer_box_size = box_size
        box_size = box_size / _SPLIT_FACTOR


def _build_initial_searches(
    app_opens: DataFrame, radius_metres: float, max_age_seconds: int, box_size: float
) -> DataFrame:
    """Pair each app open with the top-level boxes its range overlaps, at most two per axis."""
    bound = radius_metres + _TIE_TOLERANCE_METRES
    slot_sql = f"point.second div {max_age_seconds}"
    searches = app_opens.selectExpr(
        "*", f"explode(array({slot_sql} - 1, {slot_sql})) AS slot"
    )
    for axis in _AXES:
        first_index, last_index = (
            f"floor((point.{axis} {sign} {bound}D) / {box_size}D)" for sign in "-+"
        )
        searches = searches.selectExpr(
            "*", f"explode(sequence({first_index}, {last_index})) AS {axis}"
        )
    return searches.selectExpr(
        "point AS open",
        f"{bound}D AS bound",
        "struct(vehicle_model, slot, x, y, z) AS outer",
    )


def _find_candidate_boxes(
    searches: DataFrame, keyed_reports: DataFrame, max_age_seconds: int
) -> DataFrame:
    """Return the boxes inside each search's `outer` box that may contain the nearest report.

    A box spans `max_age_seconds`, so if any of its reports is in the allowed age range, its
    earliest or its latest is too. That report gives an upper bound on the nearest distance.
    """
    boxes = keyed_reports.groupBy("outer", "box").agg(
        count("*").alias("reports"),
        struct(*(F.min(f"point.{axis}").alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(f"point.{axis}").alias(axis) for axis in _AXES)).alias("high"),
        F.min("point").alias("earliest"),
        F.max("point").alias("latest"),
    )
    clamped_sql = ", ".join(
        f"least(greatest(open.{axis}, low.{axis}), high.{axis}) AS {axis}"
        for axis in _AXES
    )
    upper_bound = F.min(_chord_distance("open", "witness")).over(
        Window.partitionBy("open.message_id")
    )
    return (
        searches.join(boxes, "outer")
        .selectExpr(
            "*",
            "if(latest.second <= open.second, latest, earliest) AS witness",
            f"struct({clamped_sql}) AS closest",
        )
        .filter(f"open.second - witness.second BETWEEN 0 AND {max_age_seconds}")
        .withColumn("gap", _chord_distance("open", "closest"))
        .filter("gap <= bound")
        .withColumn("bound", least("bound", upper_bound + _TIE_TOLERANCE_METRES))
        .filter("gap <= bound")
    )


def _box_key(box_size: float, slot_seconds: int) -> Column:
    indices_sql = ", ".join(
        f"floor(point.{axis} / {box_size}D) AS {axis}" for axis in _AXES
    )
    return expr(
        f"struct(vehicle_model, point.second div {slot_seconds} AS slot, {indices_sql})"
    )


def _chord_distance(left: str, right: str) -> Column:
    """Return the Euclidean distance between two points, which preserves great-circle ordering."""
    differences = (f"({left}.{axis} - {right}.{axis})" for axis in _AXES)
    return expr(f"sqrt({' + '.join(f'{d} * {d}' for d in differences)})")
