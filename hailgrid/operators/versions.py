"""Operators for the append-only totals table. Each row is a *version*: a snapshot of a key's totals.

A key's versions are ordered by insertion time and then by their measures, nulls first. The latest
version is the key's *current row*.
"""

import datetime
import time
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    substring,
    to_date,
    when,
)

from hailgrid.functions import clock, s2
from hailgrid.functions.columns import (
    finite_or_null,
    zero_if_null,
    sum_columns,
    with_columns_no_pushdown,
)
from hailgrid.operators.counts import total_count, estimate_demand, with_demand_supply
from hailgrid.operators.ratios import with_ratio
from hailgrid.schemas import (
    COUNT_COLUMNS,
    FREE_DRIVER_COUNT,
    KEY,
    MEASURE_COLUMNS,
    STORED_KEY,
    TRIP_REQUEST_COUNT,
    VERSION_COLUMNS,
    ZERO_OPEN_COUNT,
)

VERSION_ORDER = ("insertion_time", *MEASURE_COLUMNS)
DEMAND_TOLERANCE = 1e-6

# Above this many dates, evaluating one predicate per date costs more than the pushdown saves.
_MAX_PUSHDOWN_DATES = 64


def get_current_rows(versions: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Return the current row for each key, with the key's row count as `stored_rows`.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    latest = F.max(struct(*VERSION_ORDER, *carried)).alias("newest")
    grouped = versions.groupBy(*STORED_KEY).agg(latest, count("*").alias("stored_rows"))
    return grouped.select(*STORED_KEY, "newest.*", "stored_rows")


def summarize_buckets(versions: DataFrame) -> DataFrame:
    """Count total and `updated` rows and sum the current measures, per bucket label and model."""
    stats_by_key = versions.groupBy(*STORED_KEY).agg(
        F.max(struct(*VERSION_ORDER)).alias("newest"),
        count("*").alias("version_rows"),
        count_if("updated").alias("appended_rows"),
    )
    return stats_by_key.groupBy("bucket_label", "vehicle_model").agg(
        *sum_columns("version_rows", "appended_rows"),
        count("*").alias("cells"),
        *(F.sum(value).alias(name) for name, value in _latest_measures().items()),
    )


def look_up_totals(
    versions: DataFrame, cell: str | None = None, model: str | None = None
) -> DataFrame:
    """Return current rows, newest bucket first. Optionally filter by `cell` (id or token) and `model`."""
    if cell is not None:
        cell_id = s2.cell_id(s2.parse_cell_id_or_token(lit(cell)))
        versions = versions.filter(col("cell_id") == cell_id)
    if model is not None:
        versions = versions.filter(col("vehicle_model") == model)
    newest_first = clock.parse_label(col("bucket_label")).desc()
    return get_current_rows(versions).orderBy(newest_first, *STORED_KEY)


def get_valid_current_rows(
    versions: DataFrame, bucket_seconds: int = clock.BUCKET_SECONDS
) -> DataFrame:
    """Return the current rows that have a valid key, with typed columns for analysis.

    Includes the typed key, `bucket_date`, `insertion_time`, whether the key was `revised` after its
    first write, and the measures, with null or non-finite values replaced by 0.
    """
    latest = F.max(struct(*VERSION_ORDER)).alias("newest")
    current_rows = versions.groupBy(*STORED_KEY).agg(
        latest, F.min("insertion_time").alias("first")
    )
    typed_rows = with_columns_no_pushdown(current_rows, _typed_key())
    is_valid = isnotnull("cell") & clock.is_bucket_start("bucket_start", bucket_seconds)
    return typed_rows.filter(is_valid).select(*KEY, *_analysis_columns())


def parse_label_date() -> Column:
    """Parse the date from `bucket_label`, returning null if the label is malformed."""
    return to_date(clock.parse_label(col("bucket_label")))


def filter_by_dates(versions: DataFrame, dates: Sequence[datetime.date]) -> DataFrame:
    """Filter by bucket date, using partition pruning or Parquet predicate pushdown if possible."""
    if dict(versions.dtypes).get("bucket_date") == "date":
        return versions.filter(col("bucket_date").isin(list(dates)))
    prefixes = [date.strftime("%d-%m-%Y") for date in dates]
    if len(prefixes) > _MAX_PUSHDOWN_DATES:
        return versions.filter(substring("bucket_label", 1, 10).isin(prefixes))
    predicates = (f"startswith(bucket_label, '{prefix}')" for prefix in prefixes)
    return versions.filter(" OR ".join(predicates) or "false")


def filter_by_buckets(
    versions: DataFrame, labels: Sequence[str] | None, dates: Sequence[datetime.date]
) -> DataFrame:
    """Filter versions by bucket date and, if `labels` are given, by bucket label."""
    filtered = filter_by_dates(versions, dates).select(*VERSION_COLUMNS)
    if not labels:
        return filtered
    # Build a single SQL string, since one JVM call per label would take longer than the scan.
    return filtered.filter(f"bucket_label IN ({', '.join(map(repr, labels))})")


def insertion_time_after(previous_time_col: str | None = None) -> Column:
    """Return the current epoch microseconds, forced past `previous_time_col` in case of clock skew."""
    now = lit(time.time_ns() // 1000)
    return (
        now if previous_time_col is None else greatest(now, col(previous_time_col) + 1)
    )


def apply_increments(increments: DataFrame, stored: DataFrame) -> DataFrame:
    """Add each increment to the matching counts in `stored` and recompute demand and supply."""
    return _add_stored_counts(_join_stored(increments, stored)).drop("stored")


def merge_increments(stored: DataFrame, increments: DataFrame) -> DataFrame:
    """Upsert `increments` with one full outer join. Affected keys get `action` and `added_events`."""
    existing = stored.select(
        *STORED_KEY, struct(*VERSION_ORDER, "bucket_date").alias("stored")
    )
    incoming = increments.withColumn("added_events", total_count())
    joined = incoming.join(existing, list(STORED_KEY), "full")
    is_unchanged = isnull("added_events")
    merged_cols = (
        when(is_unchanged, col(f"stored.{name}")).otherwise(col(name)).alias(name)
        for name in (*VERSION_ORDER, "bucket_date")
    )
    action = when(~is_unchanged, expr("if(stored IS NULL, 'insert', 'update')"))
    return _add_stored_counts(joined).select(
        *STORED_KEY, *merged_cols, action.alias("action"), "added_events"
    )


def apply_minimum_counts(min_counts: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the keys with any stored count below `min_counts`, raised to that minimum.

    Each row includes its `missing_events` count and the stored row's `insertion_time`, if any.
    """
    missing_expr = " + ".join(
        f"greatest({name} - coalesce(stored.{name}, 0), 0)" for name in COUNT_COLUMNS
    )
    corrected = _join_stored(min_counts, stored).withColumns(
        {
            **{name: greatest(name, f"stored.{name}") for name in COUNT_COLUMNS},
            "insertion_time": col("stored.insertion_time"),
            "missing_events": expr(missing_expr),
        }
    )
    return with_demand_supply(corrected.filter("missing_events > 0").drop("stored"))


def build_next_versions(increments: DataFrame, stored: DataFrame) -> DataFrame:
    """Build one cumulative version per key and `publish_window` in `increments`.

    The input has one row per key and publish window, regardless of the number of events.
    """
    running_window = Window.partitionBy(*STORED_KEY).orderBy("publish_window")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {name: F.sum(name).over(running_window) for name in COUNT_COLUMNS}
    numbered = increments.withColumns(
        {**running_totals, "_place": row_number().over(running_window)}
    )
    insertion_time = expr("insertion_time + _place - 1")
    return (
        apply_increments(numbered, stored)
        .withColumn("insertion_time", insertion_time)
        .drop("_place")
    )


def derive_increments(appended_versions: DataFrame) -> DataFrame:
    """Derive per-version increments, inverting `build_next_versions` for an initially empty table."""
    version_window = Window.partitionBy(*STORED_KEY).orderBy("insertion_time")
    deltas = {
        name: col(name) - lag(name, default=0).over(version_window)
        for name in COUNT_COLUMNS
    }
    return appended_versions.withColumns(deltas)


def restate_demand_supply(current_rows: DataFrame, ratio_store: DataFrame) -> DataFrame:
    """Recompute demand and supply from the counts and current ratios; return the rows that differ.

    Rows contain the corrected values, with the stored ones in `old_demand` and `old_supply`.
    """
    stored = current_rows.withColumnsRenamed(
        {"demand": "old_demand", "supply": "old_supply"}
    )
    recomputed = {
        "demand": estimate_demand(
            zero_if_null(TRIP_REQUEST_COUNT), zero_if_null(ZERO_OPEN_COUNT)
        ),
        "supply": zero_if_null(FREE_DRIVER_COUNT),
    }
    is_within_tolerance = F.abs(col("old_demand") - col("demand")) <= DEMAND_TOLERANCE
    is_unchanged = is_within_tolerance & (col("old_supply") == col("supply"))
    return (
        with_ratio(stored, ratio_store)
        .withColumns(recomputed)
        .filter(~is_unchanged.eqNullSafe(True))
    )


def get_rows_as_of(versions: DataFrame, as_of_time: int) -> DataFrame:
    """Return the rows that were current at `as_of_time`, given in epoch microseconds.

    `later_versions` counts each key's distinct versions inserted after that time.
    """
    version = struct(*VERSION_ORDER)
    is_visible = col("insertion_time") <= as_of_time
    return (
        versions.groupBy(*STORED_KEY)
        .agg(
            F.max(when(is_visible, version)).alias("seen"),
            count_distinct(when(~is_visible, version)).alias("later_versions"),
        )
        .filter("seen IS NOT NULL")
        .select(*STORED_KEY, "seen.*", "later_versions")
    )


def _add_stored_counts(joined: DataFrame) -> DataFrame:
    totals = {
        name: expr(f"{name} + coalesce(stored.{name}, 0)") for name in COUNT_COLUMNS
    }
    time_cols = {
        "insertion_time": insertion_time_after("stored.insertion_time"),
        "bucket_date": to_date("bucket_start"),
    }
    return with_demand_supply(joined.withColumns(totals | time_cols))


def _join_stored(df: DataFrame, stored: DataFrame) -> DataFrame:
    existing = stored.select(
        *STORED_KEY, struct("insertion_time", *COUNT_COLUMNS).alias("stored")
    )
    return df.join(existing, list(STORED_KEY), "left")


@cache
def _typed_key() -> dict[str, Column]:
    return {
        "cell": s2.parse_cell_id(col("cell_id")),
        "bucket_start": clock.parse_label(col("bucket_label")),
    }


def _latest_measures() -> dict[str, Column]:
    """Extract the measures from the `newest` struct, replacing null or non-finite values with 0."""
    measures = {name: col(f"newest.{name}") for name in MEASURE_COLUMNS}
    measures["demand"] = finite_or_null(measures["demand"])
    return {name: zero_if_null(value) for name, value in measures.items()}


@cache
def _analysis_columns() -> list[Column]:
    return [
        to_date("bucket_start").alias("bucket_date"),
        col("newest.insertion_time"),
        expr("first < newest.insertion_time AS revised"),
        *(value.alias(name) for name, value in _latest_measures().items()),
    ]
