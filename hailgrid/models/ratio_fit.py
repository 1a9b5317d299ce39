"""Estimate a stable ratio of trips per app open with vehicles, even for cells with little history.

Uses the Buhlmann-Straub credibility estimator: a weighted average of each cell's own ratio and the
global ratio. The weights are estimated by comparing the variance between cells with the day-to-day
variance within a cell.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, expr, greatest, lit, when

from hailgrid.functions import s2
from hailgrid.functions.columns import sum_if
from hailgrid.operators.ratios import DEFAULT_RATIO
from hailgrid.schemas import NONZERO_OPEN_COUNT, TRIP_REQUEST_COUNT
from hailgrid.session import truncate_lineage

# The global ratio gets this fraction of its theoretical weight. This keeps nearly all of the
# benefit and limits over-shrinkage in small towns where a few cells are true outliers.
PRIOR_SHARE = 0.5


def fit_ratios(totals_df: DataFrame, holdout_days: int = 0) -> DataFrame:
    """Return each cell's `fitted_ratio` with its counts for the training and holdout periods."""
    daily_df = truncate_lineage(
        totals_df.groupBy("cell", "bucket_date").agg(
            F.sum(TRIP_REQUEST_COUNT).alias("trips"),
            F.sum(NONZERO_OPEN_COUNT).alias("opens"),
        )
    )
    age_days = datediff(daily_df.agg(F.max("bucket_date")).scalar(), "bucket_date")
    is_train = col("is_train")
    trips = col("trips").cast("double")
    opens = col("opens").cast("double")
    cell_stats_df = truncate_lineage(
        daily_df.withColumn("is_train", age_days >= holdout_days)
        .groupBy("cell")
        .agg(
            sum_if(is_train, "trips").alias("train_trips"),
            sum_if(is_train, "opens").alias("train_opens"),
            sum_if(~is_train, "trips").alias("test_trips"),
            sum_if(~is_train, "opens").alias("test_opens"),
            count_if(is_train & (opens > 0)).alias("days"),
            F.sum(when(is_train & (opens > 0), trips)).alias("weighed_trips"),
            F.sum(when(is_train & (opens > 0), trips * trips / opens)).alias("squares"),
        )
    )
    global_ratio, prior_opens = _estimate_prior(cell_stats_df)
    residual = col("train_trips") - global_ratio * col("train_opens")
    adjustment = when(
        col("train_opens") > 0, residual / (col("train_opens") + prior_opens)
    )
    return cell_stats_df.select(
        s2.cell_id("cell").alias("cell_id"),
        "train_trips",
        "train_opens",
        "test_trips",
        "test_opens",
        greatest(global_ratio + adjustment.otherwise(0), lit(0)).alias("fitted_ratio"),
    )


def _estimate_prior(cell_stats_df: DataFrame) -> tuple[float, float]:
    """Return the global ratio and its prior weight, as an equivalent number of app opens."""
    moments = (
        cell_stats_df.filter("train_opens > 0")
        .withColumn(
            "daily_variation", expr("squares - pow(weighed_trips, 2) / train_opens")
        )
        .selectExpr(
            "count(*) AS cells",
            "sum(train_opens) AS opens",
            "sum(train_trips) / sum(train_opens) AS ratio",
            "sum(train_opens) - sum(pow(train_opens, 2)) / sum(train_opens) AS balanced_opens",
            "sum(pow(train_trips, 2) / train_opens) AS squares",
            "try_divide(sum(daily_variation), sum(days - 1)) AS noise",
        )
        .first()
    )
    if moments.cells == 0:
        return DEFAULT_RATIO, float("inf")
    # Fall back to the Poisson variance if no cell has multiple days to estimate it from.
    within_variance = max(
        moments.ratio if moments.noise is None else moments.noise, 0.0
    )
    excess_sum_squares = (
        moments.squares
        - moments.opens * moments.ratio**2
        - (moments.cells - 1) * within_variance
    )
    if moments.cells == 1 or excess_sum_squares <= 0:
        return moments.ratio, float("inf")
    return (
        moments.ratio,
        PRIOR_SHARE * within_variance * moments.balanced_opens / excess_sum_squares,
    )
