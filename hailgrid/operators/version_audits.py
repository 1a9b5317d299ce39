"""Audits of writes to the totals table, based on each key's version history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    struct,
    unix_seconds,
    when,
)

from hailgrid.functions import clock
from hailgrid.functions.columns import sum_if, sum_columns
from hailgrid.operators.counts import total_count, estimate_demand, with_demand_supply
from hailgrid.operators.ratios import with_ratio
from hailgrid.operators.skew import compute_exact_percentiles, with_sequence
from hailgrid.operators.versions import VERSION_ORDER, derive_increments
from hailgrid.schemas import (
    COUNT_COLUMN_BY_KIND,
    COUNT_COLUMNS,
    FREE_DRIVER_COUNT,
    MEASURE_COLUMNS,
    REPORT_KEY,
    STORED_KEY,
    TRIP_REQUEST_COUNT,
    ZERO_OPEN_COUNT,
)


def build_change_feed(versions: DataFrame) -> DataFrame:
    """Return one row per distinct version with its count deltas, treating nulls as 0."""
    delta_exprs = [
        f"coalesce({name}, 0) - coalesce(previous.{name}, 0) AS {kind}_change"
        for kind, name in COUNT_COLUMN_BY_KIND.items()
    ]
    version_exprs = ("position AS version_number", "insertion_time")
    return _build_version_chains(versions).selectExpr(
        *STORED_KEY, *version_exprs, *delta_exprs, "is_last AS is_current"
    )


def audit_version_chains(versions: DataFrame) -> DataFrame:
    """Find keys whose versions indicate retries, concurrent writes, lost updates or bad values."""
    checks = {
        "repeated_rows": "sum(copies - 1)",
        "tied_versions": "count_if(insertion_time = previous.insertion_time)",
        "falling_versions": f"count_if({' OR '.join(f'{n} < previous.{n}' for n in COUNT_COLUMNS)})",
        "incomplete_versions": f"count_if({' OR '.join(f'{n} IS NULL' for n in MEASURE_COLUMNS)})",
        "supply_mismatches": f"count_if(supply != {FREE_DRIVER_COUNT})",
    }
    aggregates = [expr(sql_expr).alias(name) for name, sql_expr in checks.items()]
    stats_by_key = (
        _build_version_chains(versions)
        .groupBy(*STORED_KEY)
        .agg(count("*").alias("versions"), *aggregates)
    )
    return stats_by_key.filter(greatest(*checks) > 0)


def compute_settling_times(
    valid_rows: DataFrame, bucket_seconds: int = clock.BUCKET_SECONDS
) -> DataFrame:
    """Summarize the delay in seconds from bucket end to each key's last write, by date and model."""
    bucket_end = unix_seconds("bucket_start") + bucket_seconds
    delay_seconds = clock.floor_div(col("insertion_time"), 1_000_000) - bucket_end
    group_cols = ("bucket_date", "vehicle_model")
    histogram = valid_rows.groupBy(*group_cols, delay_seconds.alias("seconds")).agg(
        count("*").alias("rows"), count_if("revised").alias("revised")
    )
    return compute_exact_percentiles(
        histogram,
        group_cols,
        "seconds",
        {"p50_seconds": 50, "p95_seconds": 95},
        F.sum("rows").alias("key_count"),
        F.sum("revised").alias("revised_keys"),
        F.max("seconds").alias("max_seconds"),
    ).select(
        *group_cols,
        "key_count",
        "revised_keys",
        "p50_seconds",
        "p95_seconds",
        "max_seconds",
    )


def compute_late_corrections(
    appended_versions: DataFrame,
    ratio_store: DataFrame,
    bucket_seconds: int = clock.BUCKET_SECONDS,
) -> DataFrame:
    """Measure the impact of late events per key, from the versions a stream wrote to a new table.

    An event is late if its publish window starts more than `bucket_seconds` after its bucket starts.
    """
    increments = derive_increments(appended_versions).withColumn(
        "bucket_start", clock.parse_label(col("bucket_label"))
    )
    is_late = clock.seconds_between("bucket_start", "publish_window") > bucket_seconds
    late_window = when(is_late, col("publish_window"))
    corrected_keys = (
        increments.groupBy(*STORED_KEY, "bucket_start")
        .agg(
            sum_if(is_late, total_count()).alias("late_events"),
            count_distinct(late_window).alias("corrections"),
            F.max(late_window).alias("last_correction"),
            struct(
                *(sum_if(~is_late, name).alias(name) for name in COUNT_COLUMNS)
            ).alias("on_time"),
            *sum_columns(*COUNT_COLUMNS),
        )
        .filter("late_events > 0")
    )
    on_time = col("on_time")
    return with_demand_supply(with_ratio(corrected_keys, ratio_store)).select(
        *REPORT_KEY,
        "late_events",
        "corrections",
        "last_correction",
        estimate_demand(on_time[TRIP_REQUEST_COUNT], on_time[ZERO_OPEN_COUNT]).alias(
            "demand_on_time"
        ),
        on_time[FREE_DRIVER_COUNT].alias("supply_on_time"),
        "demand",
        "supply",
    )


def _build_version_chains(versions: DataFrame) -> DataFrame:
    distinct_versions = versions.groupBy(*STORED_KEY, *VERSION_ORDER).agg(
        count("*").alias("copies")
    )
    return with_sequence(distinct_versions, STORED_KEY, VERSION_ORDER)
