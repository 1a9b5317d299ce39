"""Aggregate the four event counts per key and derive demand and supply from them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from hailgrid.functions import clock, s2
from hailgrid.operators import decode
from hailgrid.operators.ratios import with_ratio
from hailgrid.schemas import (
    COUNT_COLUMN_BY_KIND,
    COUNT_COLUMNS,
    FREE_DRIVER_COUNT,
    KEY,
    TRIP_REQUEST_COUNT,
    ZERO_OPEN_COUNT,
)


def kind_counts() -> list[Column]:
    """Return aggregate expressions that count events by `kind`."""
    return [
        expr(f"count_if(kind = '{kind}') AS {name}")
        for kind, name in COUNT_COLUMN_BY_KIND.items()
    ]


def total_count() -> Column:
    """Return the sum of a row's four count columns."""
    return expr(" + ".join(COUNT_COLUMNS))


def count_events(events_df: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Compute the four counts per key in a single shuffle, with map-side aggregation of hot keys."""
    return events_df.groupBy(*KEY, *extra_keys).agg(*kind_counts())


def count_windows(decoded_df: DataFrame) -> DataFrame:
    """Compute incremental counts per key and publish window, adding `bucket_label` and `cell_id`."""
    return with_key_text(
        count_events(decode.filter_counted_events(decoded_df), "publish_window")
    )


def count_kind(events_df: DataFrame, kind: str) -> DataFrame:
    """Count events of one `kind` per key, omitting keys that have none."""
    filtered_df = events_df.filter(col("kind") == kind)
    return filtered_df.groupBy(*KEY).agg(count("*").alias(COUNT_COLUMN_BY_KIND[kind]))


def cogroup_counts(*count_dfs: DataFrame) -> DataFrame:
    """Full outer join the four separately computed counts, filling missing values with 0."""
    joined_df = reduce(
        lambda left, right: left.join(right, list(KEY), "full"), count_dfs
    )
    return joined_df.fillna(0, list(COUNT_COLUMNS))


def with_key_text(df: DataFrame) -> DataFrame:
    """Add `bucket_label` and `cell_id`, the key columns in their storage format."""
    bucket_label = clock.bucket_label("bucket_start")
    return df.withColumns({"bucket_label": bucket_label, "cell_id": s2.cell_id("cell")})


def estimate_demand(trips: Column, zero_opens: Column) -> Column:
    """Estimate demand as trips plus `ratio` times the app opens with no available vehicle."""
    return trips + col("ratio") * zero_opens


def with_demand_supply(totals_df: DataFrame) -> DataFrame:
    """Set `demand` and `supply` from a row's counts and `ratio`."""
    return totals_df.withColumns(
        {
            "demand": estimate_demand(col(TRIP_REQUEST_COUNT), col(ZERO_OPEN_COUNT)),
            "supply": col(FREE_DRIVER_COUNT),
        }
    )


def compute_demand_supply(counts_df: DataFrame, ratios_df: DataFrame) -> DataFrame:
    """Enrich per-key counts with the formatted key columns, the cell's ratio, demand and supply."""
    return with_demand_supply(with_ratio(with_key_text(counts_df), ratios_df))
