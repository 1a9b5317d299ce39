"""Shortage analysis: cells and buckets in the usable totals where demand exceeds supply."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    session_window,
    struct,
)

from hailgrid.functions import clock, s2
from hailgrid.functions.columns import round_for_comparison, zero_if_null, sum_columns
from hailgrid.operators.dashboards import unmet_demand
from hailgrid.schemas import KEY, ZERO_OPEN_COUNT
from hailgrid.session import truncate_lineage


def find_hotspots(usable_totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` cells by unmet demand per date and model.

    Spark keeps only each task's `top_n` rows per group before shuffling for the ranking.
    """
    cell_shortages = (
        usable_totals.filter("demand > supply")
        .groupBy("bucket_date", "vehicle_model", "cell")
        .agg(
            F.sum(unmet_demand()).alias("unmet_demand"),
            count("*").alias("short_buckets"),
        )
    )
    sort_order = (round_for_comparison("unmet_demand").desc(), "cell")
    rank_window = Window.partitionBy("bucket_date", "vehicle_model").orderBy(
        *sort_order
    )
    return (
        cell_shortages.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "bucket_date",
            "vehicle_model",
            "place",
            s2.cell_id("cell").alias("cell_id"),
            s2.token("cell").alias("cell_token"),
            "unmet_demand",
            "short_buckets",
        )
    )


def find_shortage_episodes(
    usable_totals: DataFrame,
    min_buckets: int = 2,
    bucket_seconds: int = clock.BUCKET_SECONDS,
) -> DataFrame:
    """Find runs of at least `min_buckets` consecutive shortage buckets per cell and model."""
    episode_window = session_window("bucket_start", f"{bucket_seconds} seconds")
    return (
        usable_totals.filter("demand > supply")
        .withColumn("severity", struct(-unmet_demand(), "bucket_start"))
        .groupBy("cell", "vehicle_model", episode_window)
        .agg(
            count("*").alias("bucket_count"),
            F.sum(unmet_demand()).alias("unmet_demand"),
            F.min("severity")["bucket_start"].alias("worst_bucket"),
        )
        .filter(col("bucket_count") >= min_buckets)
        .select(
            s2.cell_id("cell").alias("cell_id"),
            "vehicle_model",
            col("session_window.start").alias("episode_start"),
            col("session_window.end").alias("episode_end"),
            "bucket_count",
            "unmet_demand",
            "worst_bucket",
        )
    )


def neighbour_supply(usable_totals: DataFrame) -> DataFrame:
    """For each key with a shortage, sum its model's surplus supply in the four adjacent cells."""
    balances = truncate_lineage(
        usable_totals.selectExpr(*KEY, "demand - supply AS shortage")
    )
    surplus_cells = balances.filter("shortage < 0").selectExpr(
        "cell AS neighbour", "bucket_start", "vehicle_model", "-shortage AS spare"
    )
    return (
        s2.with_neighbours(balances.filter("shortage > 0"))
        .join(surplus_cells, ["neighbour", "bucket_start", "vehicle_model"], "left")
        .groupBy(*KEY, "shortage")
        .agg(
            zero_if_null(F.sum("spare")).alias("neighbour_spare"),
            expr("min(struct(-spare, neighbour)) FILTER (WHERE spare > 0) AS best"),
        )
        .select(
            s2.cell_id("cell").alias("cell_id"),
            "bucket_start",
            "vehicle_model",
            "shortage",
            "neighbour_spare",
            s2.cell_id("best.neighbour").alias("best_neighbour"),
            (
                round_for_comparison("neighbour_spare")
                >= round_for_comparison("shortage")
            ).alias("coverable"),
        )
    )


def model_substitution(usable_totals: DataFrame) -> DataFrame:
    """For each model pair, count how often one had unserved opens where the other had free drivers.

    The totals have one row per cell, bucket and model, so the join's fan-out depends on the number
    of models rather than on event volume.
    """
    active_totals = truncate_lineage(
        usable_totals.select(*KEY, ZERO_OPEN_COUNT, "supply").filter(
            f"{ZERO_OPEN_COUNT} > 0 OR supply > 0"
        )
    )
    join_keys = ["cell", "bucket_start"]
    unserved = active_totals.filter(f"{ZERO_OPEN_COUNT} > 0").selectExpr(
        *join_keys, "vehicle_model AS wanted_model", f"{ZERO_OPEN_COUNT} AS zero_opens"
    )
    available_supply = active_totals.filter("supply > 0").selectExpr(
        *join_keys, "vehicle_model AS other_model", "supply AS other_supply"
    )
    model_pairs = (
        unserved.join(available_supply, join_keys)
        .filter("wanted_model != other_model")
        .groupBy("wanted_model", "other_model")
        .agg(count("*").alias("occasions"), *sum_columns("zero_opens", "other_supply"))
    )
    unserved_totals = unserved.groupBy("wanted_model").agg(
        F.sum("zero_opens").alias("all_opens")
    )
    return model_pairs.join(unserved_totals, "wanted_model").selectExpr(
        *model_pairs.columns, "zero_opens / all_opens AS share"
    )


def surge_multipliers(
    usable_totals: DataFrame, step: float = 0.25, max_multiplier: float = 3
) -> DataFrame:
    """Compute a surge multiplier for each key with demand, pooling its cell and four neighbours.

    Pooling smooths prices across cell boundaries. The multiplier rises by `step` for every whole
    request per free driver beyond the first, capped at `max_multiplier`.
    """
    active_totals = truncate_lineage(
        usable_totals.select(*KEY, "demand", "supply").filter(
            "demand != 0 OR supply != 0"
        )
    )
    neighbour_totals = (
        s2.with_neighbours(active_totals)
        .drop("cell")
        .withColumnRenamed("neighbour", "cell")
    )
    requests_per_driver = round_for_comparison(
        expr("area_demand / greatest(area_supply, 1)")
    )
    step_count = greatest(floor(requests_per_driver) - 1, lit(0))
    return (
        active_totals.withColumn("has_demand", col("demand") > 0)
        .unionByName(neighbour_totals, allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(
            F.max("has_demand").alias("has_demand"),
            F.sum("demand").alias("area_demand"),
            F.sum("supply").alias("area_supply"),
        )
        .filter("has_demand")
        .select(
            s2.cell_id("cell").alias("cell_id"),
            "bucket_start",
            "vehicle_model",
            "area_demand",
            "area_supply",
            least(1 + step * step_count, lit(max_multiplier)).alias("multiplier"),
        )
    )
