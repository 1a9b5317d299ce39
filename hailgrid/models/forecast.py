"""A seasonal forecast of hourly demand per area.

Demand is bursty, so an area's hourly means are noisy. James-Stein shrinkage moves each one towards
a moving average of the adjacent hours, shrinking more when day-to-day noise explains more of the
difference. Each day is then scaled by a weekday factor, which gains weight as the history grows.
"""

import datetime
from collections import defaultdict
from statistics import fmean, pvariance

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    try_divide,
    try_element_at,
)

from hailgrid.functions import s2
from hailgrid.functions.columns import zero_if_null, sum_columns

AREA_LEVEL = 10

# Fraction of the noise variance that ends up in the residual of the three-hour 1:2:1 smoothing.
_NOISE_IN_DETAIL = 3 / 8


def hourly_demand(totals_df: DataFrame) -> DataFrame:
    """Aggregate demand by `area_id`, `bucket_date` and `hour`."""
    area = s2.parent("cell", AREA_LEVEL)
    hour = F.hour("bucket_start")
    hourly_groups = totals_df.groupBy(
        area.alias("area_id"), "bucket_date", hour.alias("hour")
    )
    return hourly_groups.agg(*sum_columns("demand")).withColumn(
        "area_id", s2.cell_id("area_id", AREA_LEVEL)
    )


def fit(history_df: DataFrame) -> DataFrame:
    """Estimate demand `by_weekday` (Monday first) per area and hour from `hourly_demand` output."""
    num_days, weekday_factors = _compute_weekday_factors(history_df)
    mean = F.sum("demand") / num_days
    noise_variance = (F.sum(F.pow("demand", 2)) / num_days - mean**2) / max(
        num_days - 1, 1
    )
    hourly_df = (
        history_df.groupBy("area_id", "hour")
        .agg(mean.alias("mean"), noise_variance.alias("noise"))
        .groupBy("area_id")
        .agg(
            expr("map_from_entries(collect_list(struct(hour, mean))) AS means"),
            *sum_columns("noise"),
        )
        .withColumn("hour", expr("explode(sequence(0, 23))"))
    )
    smoothed_mean = (_mean_at(-1) + 2 * _mean_at(0) + _mean_at(1)) / 4
    residual = _mean_at(0) - smoothed_mean
    residual_sum_squares = F.sum(residual**2).over(Window.partitionBy("area_id"))
    residual_weight = greatest(
        1 - try_divide(_NOISE_IN_DETAIL * col("noise"), residual_sum_squares), lit(0)
    )
    baseline_df = hourly_df.withColumn(
        "typical", greatest(smoothed_mean + residual_weight * residual, lit(0))
    )
    by_weekday = array(*(factor * col("typical") for factor in weekday_factors))
    return baseline_df.select("area_id", "hour", by_weekday.alias("by_weekday"))


def predict(model_df: DataFrame, dates: list[datetime.date]) -> DataFrame:
    """Return the `forecast` for every area and hour of the given dates."""
    return model_df.withColumn("bucket_date", explode(lit(dates))).selectExpr(
        "area_id", "bucket_date", "hour", "by_weekday[weekday(bucket_date)] AS forecast"
    )


def _mean_at(hour_offset: int) -> Column:
    return zero_if_null(try_element_at("means", pmod(col("hour") + hour_offset, 24)))


def _compute_weekday_factors(history_df: DataFrame) -> tuple[int, list[float]]:
    """Return the number of days and each weekday's demand relative to the daily mean.

    A single observation of a weekday could be a holiday or an outage, so its factor starts at 1.
    It moves away from 1 with more observations, and does so faster if week-to-week variance is low.
    """
    totals_by_weekday = defaultdict(list)
    for date, demand in (
        history_df.groupBy("bucket_date").agg(*sum_columns("demand")).collect()
    ):
        totals_by_weekday[date.weekday()].append(demand)
    daily_totals = [
        demand for samples in totals_by_weekday.values() for demand in samples
    ]
    factors = [1.0] * 7
    if sum(daily_totals) > 0 and (total_variance := pvariance(daily_totals)) > 0:
        # An extra degree of freedom treats all variance as noise until weekdays repeat.
        within_sum_squares = sum(
            len(samples) * pvariance(samples) for samples in totals_by_weekday.values()
        )
        noise_variance = (within_sum_squares + total_variance) / (
            len(daily_totals) - len(totals_by_weekday) + 1
        )
        signal_variance = max(total_variance - noise_variance, 0)
        for weekday, samples in totals_by_weekday.items():
            scaled_signal = signal_variance * (len(samples) - 1)
            weight = scaled_signal / (scaled_signal + noise_variance)
            factors[weekday] = max(
                1 + weight * (fmean(samples) / fmean(daily_totals) - 1), 0.0
            )
    return max(len(daily_totals), 1), factors
