"""K-means clustering of cells by their daily demand profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    struct,
)

from hailgrid.functions import s2
from hailgrid.functions.columns import round_for_comparison, sum_columns
from hailgrid.session import cached, truncate_lineage, run_concurrently

_HOURS = range(24)


def daily_profiles(totals_df: DataFrame, min_demand: float = 20) -> DataFrame:
    """Build a `profile` of hourly demand shares for each cell with at least `min_demand`."""
    hourly_df = totals_df.groupBy("cell", F.hour("bucket_start").alias("hour")).agg(
        *sum_columns("demand")
    )
    cells_df = hourly_df.groupBy("cell").agg(
        F.sum("demand").alias("total_demand"),
        map_from_entries(collect_list(struct("hour", "demand"))).alias("by_hour"),
    )
    share_sql = "coalesce(try_element_at(by_hour, hour), 0) / total_demand"
    return cells_df.filter(round_for_comparison("total_demand") >= min_demand).select(
        s2.cell_id("cell").alias("cell_id"),
        "total_demand",
        expr(f"transform(sequence(0, 23), hour -> {share_sql}) AS profile"),
    )


def cluster_profiles(
    profiles_df: DataFrame, num_clusters: int = 4, num_runs: int = 6
) -> DataFrame:
    """Add a `cluster_id` from the best of several k-means runs, to avoid poor local optima."""
    profiles_df = truncate_lineage(profiles_df)
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster_id", lit(0))
    # The default solver fails when there are fewer cells than clusters.
    k_means = partial(
        KMeans, k=num_clusters, maxIter=100, solver="row", predictionCol="cluster_id"
    )
    with cached(
        profiles_df.withColumn("features", array_to_vector("profile"))
    ) as features_df:
        fit_tasks = [
            partial(k_means(seed=seed).fit, features_df) for seed in range(num_runs)
        ]
        models = run_concurrently(features_df.sparkSession, *fit_tasks)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return truncate_lineage(best_model.transform(features_df).drop("features"))


def mean_profiles(clustered_df: DataFrame) -> DataFrame:
    """Return the cell count and mean profile of each cluster from `cluster_profiles`."""
    mean_profile = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})"
    )
    return clustered_df.groupBy("cluster_id").agg(
        count("*").alias("cells"), mean_profile.alias("mean_profile")
    )


def with_distance(clustered_df: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Add each cell's `squared_distance` to its centroid; `centroids_df` has one row per cluster."""
    squared_diffs_sql = (
        "zip_with(profile, mean_profile, (own, mean) -> pow(own - mean, 2))"
    )
    return clustered_df.join(broadcast(centroids_df), "cluster_id").selectExpr(
        *clustered_df.columns,
        f"aggregate({squared_diffs_sql}, 0D, (a, b) -> a + b) AS squared_distance",
    )
