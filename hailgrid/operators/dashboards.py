"""Temporal and spatial aggregations of the usable totals for dashboards.

The input has one row per key, so each cell and vehicle model has at most 288 rows per day. This
keeps the window partitions small regardless of a cell's event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    expr,
    grouping_id,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

from hailgrid.functions import clock, s2
from hailgrid.functions.columns import round_for_comparison, zero_if_null, sum_columns
from hailgrid.operators.skew import rebalance_for_write
from hailgrid.schemas import MEASURE_COLUMNS
from hailgrid.session import truncate_lineage

GRAINS = {
    "model_hour": ("vehicle_model", "bucket_date", "bucket_hour"),
    "model_day": ("vehicle_model", "bucket_date"),
    "model": ("vehicle_model",),
    "day": ("bucket_date",),
    "total": (),
}


def unmet_demand() -> Column:
    """Return a row's demand in excess of supply, floored at 0."""
    return expr("greatest(demand - supply, 0)")


def rollup(totals_df: DataFrame) -> DataFrame:
    """Sum the measures and count active cells at each of the `GRAINS`."""
    finest_grain = GRAINS["model_hour"]
    with_hour_df = totals_df.withColumn("bucket_hour", F.hour("bucket_start"))
    per_cell_df = with_hour_df.groupBy(*finest_grain, "cell").agg(
        *sum_columns(*MEASURE_COLUMNS)
    )
    grain_labels = []
    for grain, columns in GRAINS.items():
        grouping_bits = "".join(
            "0" if column in columns else "1" for column in finest_grain
        )
        grain_labels.append(when(grouping_id() == int(grouping_bits, 2), grain))
    return (
        per_cell_df.groupingSets(list(GRAINS.values()), *finest_grain)
        .agg(
            coalesce(*grain_labels).alias("grain"),
            *sum_columns(*MEASURE_COLUMNS),
            count_distinct("cell").alias("active_cells"),
        )
        .selectExpr(
            "grain",
            *finest_grain,
            *MEASURE_COLUMNS,
            "active_cells",
            "try_divide(demand, supply) AS demand_per_supply",
        )
    )


def heatmap(totals_df: DataFrame, levels: Sequence[int] = (7, 10, 13)) -> DataFrame:
    """Aggregate daily totals by parent S2 cell at each of the given `levels`."""
    per_cell_df = totals_df.groupBy("cell", "bucket_date").agg(
        *sum_columns("demand", "supply"), F.sum(unmet_demand()).alias("unmet_demand")
    )
    return (
        per_cell_df.select("*", inline(array(*map(_area_at, levels))))
        .groupBy("s2_level", "area", "bucket_date")
        .agg(
            s2.token("area", col("s2_level")).alias("area_token"),
            count("*").alias("active_cells"),
            *sum_columns("demand", "supply", "unmet_demand"),
        )
        .withColumn("area", s2.cell_id("area", col("s2_level")))
        .withColumnRenamed("area", "area_id")
    )


def adaptive_zones(
    totals_df: DataFrame, max_demand: float = 200, top_level: int = 8
) -> DataFrame:
    """Build S2 zones, recursively subdividing any zone whose demand exceeds `max_demand`.

    Each cell is assigned to its coarsest unsplit ancestor. All zone sums share one shuffle, as
    they are partitioned by the top-level ancestor, which contains a fixed number of cells.
    """
    cells_df = totals_df.groupBy("cell").agg(*sum_columns("demand", "supply"))
    cells_df = cells_df.withColumn("top", s2.parent("cell", top_level)).repartition(
        "top"
    )
    candidate_zones = []
    for level in range(top_level, s2.LEVEL):
        zone_demand = F.sum("demand").over(
            Window.partitionBy("top", s2.parent("cell", level))
        )
        candidate_zones.append(
            when(round_for_comparison(zone_demand) <= max_demand, _area_at(level))
        )
    return (
        cells_df.withColumn("zone", coalesce(*candidate_zones, _area_at(s2.LEVEL)))
        .groupBy("top", "zone.area", "zone.s2_level")
        .agg(count("*").alias("active_cells"), *sum_columns("demand", "supply"))
        .select(
            s2.cell_id("area", col("s2_level")).alias("zone_id"),
            "s2_level",
            "active_cells",
            "demand",
            "supply",
        )
    )


def hourly_grid(totals_df: DataFrame) -> DataFrame:
    """Return 24 hourly rows for every cell and date in the input, filling missing hours with 0.

    Rows are rebalanced by `bucket_date` before the hours are exploded, to shuffle fewer rows.
    """
    observed_hours = sort_array(collect_list(struct("hour", "demand", "supply")))
    daily_df = (
        _aggregate_hourly(totals_df)
        .groupBy("cell", "bucket_date")
        .agg(observed_hours.alias("busy_hours"))
    )
    cumulative_demand_sql = "aggregate(busy_hours, 0D, (total, h) -> if(h.hour <= hour, total + h.demand, total))"
    return (
        rebalance_for_write(
            daily_df.withColumn("cell_id", s2.cell_id("cell")), ["bucket_date"]
        )
        .withColumn("hour", expr("explode(sequence(0, 23))"))
        .withColumn("sums", expr("get(filter(busy_hours, h -> h.hour = hour), 0)"))
        .selectExpr(
            "cell_id",
            "timestamp_seconds(86400L * unix_date(bucket_date) + 3600 * hour) AS hour_start",
            "coalesce(sums.demand, 0) AS demand",
            "coalesce(sums.supply, 0) AS supply",
            "sums IS NOT NULL AS observed",
            f"{cumulative_demand_sql} AS demand_so_far",
            "bucket_date",
        )
    )


def weekly_profile(totals_df: DataFrame) -> DataFrame:
    """Average each cell's totals by weekday (1 is Monday) and hour, over all such days in the table."""
    hourly_df = truncate_lineage(
        _aggregate_hourly(totals_df).withColumn(
            "day_of_week", weekday("bucket_date") + 1
        )
    )
    weekday_counts_df = hourly_df.groupBy("day_of_week").agg(
        count_distinct("bucket_date").alias("table_days")
    )
    return (
        hourly_df.join(broadcast(weekday_counts_df), "day_of_week")
        .groupBy("cell", "day_of_week", col("hour").alias("bucket_hour"), "table_days")
        .agg(
            count("*").alias("active_days"),
            expr("sum(demand) / table_days AS mean_demand"),
            expr("sum(supply) / table_days AS mean_supply"),
            F.max("demand").alias("peak_demand"),
        )
        .withColumn("cell", s2.cell_id("cell"))
        .withColumnRenamed("cell", "cell_id")
    )


def trailing_half_hour(totals_df: DataFrame) -> DataFrame:
    """Compute rolling 30-minute sums per key, plus demand for the same window one day earlier."""
    lookback_seconds = 30 * 60 - 1
    base_window = Window.partitionBy("cell", "vehicle_model").orderBy("second")
    current_window = base_window.rangeBetween(-lookback_seconds, 0)
    previous_day_window = base_window.rangeBetween(
        -clock.DAY_SECONDS - lookback_seconds, -clock.DAY_SECONDS
    )
    demand = F.sum("demand").over(current_window)
    supply = F.sum("supply").over(current_window)
    return totals_df.withColumn("second", unix_seconds("bucket_start")).select(
        s2.cell_id("cell").alias("cell_id"),
        "bucket_start",
        "vehicle_model",
        demand.alias("demand_30m"),
        supply.alias("supply_30m"),
        try_divide(demand, supply).alias("pressure"),
        zero_if_null(F.sum("demand").over(previous_day_window)).alias(
            "demand_30m_day_before"
        ),
    )


def demand_spikes(
    totals_df: DataFrame,
    lookback_days: int = 7,
    z_threshold: float = 3,
    min_demand: float = 10,
) -> DataFrame:
    """Find dates when a cell's demand is over `z_threshold` standard deviations above its trailing mean."""
    daily_df = truncate_lineage(
        totals_df.groupBy("cell", "bucket_date").agg(*sum_columns("demand"))
    )
    first_date = daily_df.agg(F.min("bucket_date")).scalar()
    baseline_window = (
        Window.partitionBy("cell")
        .orderBy(unix_date("bucket_date"))
        .rangeBetween(-lookback_days, -1)
    )
    # Missing days count as 0, so each adds the squared mean to the sum of squared deviations.
    sum_squares_sql = f"""aggregate(recent, ({lookback_days} - size(recent)) * pow(baseline_mean, 2),
                            (total, day) -> total + pow(day - baseline_mean, 2))"""
    baseline_df = (
        daily_df.withColumn("recent", collect_list("demand").over(baseline_window))
        .filter(datediff("bucket_date", first_date) >= lookback_days)
        .withColumn(
            "baseline_mean",
            expr(f"aggregate(recent, 0D, (a, b) -> a + b) / {lookback_days}"),
        )
        .withColumn(
            "baseline_stddev", expr(f"sqrt({sum_squares_sql} / {lookback_days})")
        )
    )
    spike_threshold = round_for_comparison(
        col("baseline_mean") + z_threshold * col("baseline_stddev")
    )
    demand = round_for_comparison("demand")
    return baseline_df.filter(
        (demand >= min_demand) & (demand > spike_threshold)
    ).select(
        s2.cell_id("cell").alias("cell_id"),
        "bucket_date",
        "demand",
        "baseline_mean",
        "baseline_stddev",
    )


def _aggregate_hourly(totals_df: DataFrame) -> DataFrame:
    hour = F.hour("bucket_start").alias("hour")
    return totals_df.groupBy("cell", "bucket_date", hour).agg(
        *sum_columns("demand", "supply")
    )


def _area_at(level: int) -> Column:
    return struct(lit(level).alias("s2_level"), s2.parent("cell", level).alias("area"))
