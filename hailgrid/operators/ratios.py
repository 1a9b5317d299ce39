"""The ratio store: per-cell estimates of trips lost for each app open that found no vehicle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    expr,
    first,
    isnotnull,
    lit,
    min_by,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hailgrid.functions import s2
from hailgrid.functions.columns import finite_or_null, zero_if_null
from hailgrid.operators.skew import join_skewed
from hailgrid.schemas import NONZERO_OPEN_COUNT, TRIP_REQUEST_COUNT, ZERO_OPEN_COUNT

DEFAULT_RATIO = 1.0


def resolve_ratios(store: DataFrame) -> DataFrame:
    """Deduplicate finite ratios to one row per cell, keeping the lowest `entity_id`."""
    valid_entries = store.filter(
        isnotnull("cell_id") & finite_or_null(col("ratio")).isNotNull()
    )
    return valid_entries.groupBy("cell_id").agg(
        min_by("ratio", "entity_id").alias("ratio"),
        F.min("entity_id").alias("entity_id"),
        count("*").alias("entries"),
        (F.min("ratio") != F.max("ratio")).alias("conflicting"),
    )


def with_ratio(df: DataFrame, store: DataFrame) -> DataFrame:
    """Add the `ratio` for each row's `cell_id`, and `had_ratio` (false if the default is used).

    The store grows with the service area, so Spark decides by its size whether to broadcast it.
    """
    joined = join_skewed(
        df, resolve_ratios(store).select("cell_id", "ratio"), ["cell_id"], "left"
    )
    ratio = coalesce("ratio", lit(DEFAULT_RATIO))
    return joined.withColumns({"had_ratio": isnotnull("ratio"), "ratio": ratio})


def effective_ratios(store: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the effective ratio and its provenance for every cell in the store or the totals."""
    store_cells = store.selectExpr("cell_id", "false AS in_use").filter(
        "cell_id IS NOT NULL"
    )
    cells = (
        store_cells.union(versions.selectExpr("cell_id", "true"))
        .groupBy("cell_id")
        .agg(F.max("in_use").alias("in_use"))
    )
    return (
        cells.join(resolve_ratios(store), "cell_id", "left")
        .fillna({"ratio": DEFAULT_RATIO, "entries": 0, "conflicting": False})
        .select("cell_id", "ratio", "entity_id", "entries", "conflicting", "in_use")
    )


def compute_next_ratio(
    ratio: Column, trips: Column, opens_with_vehicles: Column
) -> Column:
    """Scale `ratio` by trips per app open with vehicles, or keep it if there were no such opens."""
    return when(opens_with_vehicles == 0, ratio).otherwise(
        ratio * trips / opens_with_vehicles
    )


def compute_ratio_update(current_totals: DataFrame, store: DataFrame) -> DataFrame:
    """Compute each cell's ratio before and after one update from the current totals."""
    cell_counts = current_totals.groupBy("cell_id").agg(
        F.sum(zero_if_null(TRIP_REQUEST_COUNT)).alias("trips"),
        F.sum(zero_if_null(NONZERO_OPEN_COUNT)).alias("opens_with_vehicles"),
    )
    new_ratio = compute_next_ratio(
        col("ratio"), col("trips"), col("opens_with_vehicles")
    )
    return with_ratio(cell_counts, store).select(
        *cell_counts.columns,
        col("ratio").alias("old_ratio"),
        new_ratio.alias("new_ratio"),
        "had_ratio",
    )


def generate_entity_id() -> Column:
    """Generate a deterministic id for a cell's first entry by hashing `cell_id`."""
    return shiftrightunsigned(xxhash64("cell_id"), 1)


def upsert_ratios(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the store, leaving exactly one entry for each updated `cell_id`.

    An updated cell keeps its lowest existing `entity_id`. Other cells' entries are unchanged.
    """
    existing_ids = store.groupBy("cell_id").agg(F.min("entity_id").alias("entity_id"))
    entity_id = coalesce("entity_id", generate_entity_id())
    upserted = updates.join(existing_ids, "cell_id", "left").withColumn(
        "entity_id", entity_id
    )
    unchanged = store.join(updates, "cell_id", "left_anti")
    columns = ("entity_id", "cell_id", "ratio")
    return upserted.select(*columns).union(unchanged.select(*columns))


def with_ratio_history(
    daily_counts: DataFrame, store: DataFrame, date_column: str
) -> DataFrame:
    """Apply the update rule in date order, adding `ratio_before` and `ratio_after`.

    `daily_counts` has one row per `cell_id` and `date_column`, with `trips` and `nonzero_opens`.
    Each cell's rows are collected into one array, whose size is bounded by the number of dates.
    """

    def append_next_ratio(history: Column, day: Column) -> Column:
        ratio = compute_next_ratio(
            element_at(history, -1), day["trips"], day["nonzero_opens"]
        )
        return array_append(history, ratio)

    value_columns = [
        name for name in daily_counts.columns if name not in ("cell_id", date_column)
    ]
    sorted_days = sort_array(collect_list(struct(date_column, *value_columns))).alias(
        "days"
    )
    cells = with_ratio(daily_counts.groupBy("cell_id").agg(sorted_days), store)
    histories = cells.withColumn(
        "path", aggregate("days", array("ratio"), append_next_ratio)
    )
    updates_sql = "transform(days, (day, n) -> struct(day, path[n] AS before, path[n + 1] AS after))"
    return histories.selectExpr("cell_id", f"inline({updates_sql})").selectExpr(
        "cell_id", "day.*", "before AS ratio_before", "after AS ratio_after"
    )


def simulate_daily_feedback(usable_totals: DataFrame, store: DataFrame) -> DataFrame:
    """Simulate nightly updates over the stored dates, returning daily ratio and demand per cell."""
    daily_counts = (
        usable_totals.groupBy("cell", "bucket_date")
        .agg(
            F.sum(TRIP_REQUEST_COUNT).alias("trips"),
            F.sum(ZERO_OPEN_COUNT).alias("zero_opens"),
            F.sum(NONZERO_OPEN_COUNT).alias("nonzero_opens"),
        )
        .withColumn("cell_id", s2.cell_id("cell"))
        .drop("cell")
    )
    demand = col("trips") + col("ratio_before") * col("zero_opens")
    return with_ratio_history(daily_counts, store, "bucket_date").withColumn(
        "demand", demand
    )


def compute_rule_errors(feedback: DataFrame) -> DataFrame:
    """Compute each rule's trip prediction error per date from `simulate_daily_feedback` output.

    The rules are "stored" (a fixed ratio), "compounding" (the nightly update) and "running" (the
    cell's trips per app open with vehicles over all prior days). A cell is evaluated only on days
    when it had such opens, and `missed_trips` is the sum of the cells' absolute errors.
    """
    cell_window = Window.partitionBy("cell_id").orderBy("bucket_date")
    prior_days = cell_window.rowsBetween(Window.unboundedPreceding, -1)
    stored_ratio = first("ratio_before").over(cell_window)
    running_ratio = try_divide(
        F.sum("trips").over(prior_days), F.sum("nonzero_opens").over(prior_days)
    )
    rules = {
        "stored": stored_ratio,
        "compounding": col("ratio_before"),
        "running": coalesce(running_ratio, stored_ratio),
    }
    return (
        feedback.withColumns(rules)
        .filter("nonzero_opens > 0")
        .unpivot(
            ["bucket_date", "trips", "nonzero_opens"], list(rules), "rule", "ratio"
        )
        .groupBy("bucket_date", "rule")
        .agg(
            count("*").alias("cells"),
            expr("count_if(ratio = 0) AS zero_ratio_cells"),
            F.sum("trips").alias("trips"),
            expr("sum(ratio * nonzero_opens) AS expected_trips"),
            expr("sum(abs(ratio * nonzero_opens - trips)) AS missed_trips"),
        )
    )
