"""Dashboard and planning reports built on the stored totals.

All reports read the *usable* rows: the current row for each well-formed key, with nulls set to 0.
"""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.operators import dashboards, rebalancing, regions, shortages
from hailgrid.session import truncate_lineage, new_scratch_path
from hailgrid.sinks.table import overwrite_table
from hailgrid.sources.dataset import Dataset


def demand_supply_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts, demand and supply by model, day and hour, with subtotals.

    `grain` identifies which of the five aggregation levels a row belongs to. Columns outside a
    level's grouping set are null. Every level sums to the same grand totals.
    """
    return dashboards.rollup(Dataset(spark, data_dir).usable_totals())


def cell_level_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily demand and supply to three coarser S2 levels for a zoomable map.

    Returns one row per date and area at level 7, 10 or 13. Unmet demand is computed per key before
    summing, so surplus drivers elsewhere in the area do not offset it.
    """
    return dashboards.heatmap(Dataset(spark, data_dir).usable_totals())


def adaptive_demand_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide the service area into zones, with finer resolution where demand is high.

    Each zone starts as a level 8 S2 cell and is split in four while its demand exceeds 200, down
    to level 15. Zones never overlap, so they can serve as pricing or dispatch areas.
    """
    return dashboards.adaptive_zones(Dataset(spark, data_dir).usable_totals())


def hourly_demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a zero-filled hourly time series for each cell, partitioned by date.

    The totals table omits empty buckets, but charts and forecasts need explicit zeros.
    """
    grid = dashboards.hourly_grid(Dataset(spark, data_dir).usable_totals())
    stored_grid = overwrite_table(
        grid, new_scratch_path(spark, "hourly-grid"), ["bucket_date"], gather=False
    )
    return stored_grid.drop("bucket_date")


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's mean demand and supply by weekday and hour, for shift planning.

    Means cover every occurrence of the weekday in the table, so a cell's inactive days count as 0.
    """
    return dashboards.weekly_profile(Dataset(spark, data_dir).usable_totals())


def rolling_demand_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 30-minute demand and supply, alongside the previous day's values.

    Returns one row per key. The trailing window is time-based, so missing buckets contribute 0.
    `pressure` is the window's demand per unit of supply.
    """
    return dashboards.trailing_half_hour(Dataset(spark, data_dir).usable_totals())


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a cell's demand was three standard deviations above its prior-week baseline.

    Spikes suggest local events, weather or a faulty sender. Demand must be at least 10 to be
    flagged, and the table's first week is not evaluated.
    """
    return dashboards.demand_spikes(Dataset(spark, data_dir).usable_totals())


def shortage_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten cells by unmet demand per day and model.

    These cells would benefit most from more drivers. Surplus in one bucket does not offset another.
    """
    return shortages.find_hotspots(Dataset(spark, data_dir).usable_totals())


def shortage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of two or more consecutive shortage buckets per cell and model.

    Unlike a sustained run, a single shortage bucket is often noise. Returns each episode's start,
    end, unmet demand and worst bucket.
    """
    return shortages.find_shortage_episodes(Dataset(spark, data_dir).usable_totals())


def neighbour_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the four adjacent cells had enough drivers to cover each shortage.

    For each key with a shortage, returns the adjacent surplus of the same model and the neighbour
    with the largest surplus. A surplus driver may count toward several keys, whereas
    `driver_rebalancing_plan` assigns each driver only once.
    """
    return shortages.neighbour_supply(Dataset(spark, data_dir).usable_totals())


def surge_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's price multiplier from the demand and supply in and around its cell.

    It starts at 1, increases by 0.25 for each additional request per free driver, and is capped at 3.
    """
    return shortages.surge_multipliers(Dataset(spark, data_dir).usable_totals())


def model_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which alternative vehicle models were free where the requested model was unavailable.

    Returns one row per requested and alternative model, with the share of the requested model's
    zero-vehicle app opens that the alternative might have served.
    """
    return shortages.model_substitution(Dataset(spark, data_dir).usable_totals())


def shortage_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's shortage cells into connected regions.

    An isolated cell can be served by its neighbours, while a large region needs distant drivers.
    """
    return regions.shortage_regions(Dataset(spark, data_dir).usable_totals())


def driver_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a plan that moves surplus drivers to adjacent cells to cover the most unmet demand.

    Returns the shortfall, surplus drivers and planned moves per bucket and model.
    """
    cell_balances = truncate_lineage(
        rebalancing.compute_cell_balances(Dataset(spark, data_dir).usable_totals())
    )
    plan = overwrite_table(
        rebalancing.compute_optimal_plan(cell_balances),
        new_scratch_path(spark, "rebalancing-plan"),
    )
    return rebalancing.compute_plan_coverage(cell_balances, plan)
