"""Skew-handling utilities that preserve parallelism when one group holds a large share of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from hailgrid.functions.columns import zero_if_null
from hailgrid.session import truncate_lineage, get_shuffle_partitions

# Groups above this row count are sorted across multiple tasks.
HOT_GROUP_ROWS = 100_000

# Maximum row count for the broadcast side of a join.
MAX_BROADCAST_ROWS = 1 << 21

# Hot group detection samples about this many rows from a group at the size threshold.
_SAMPLED_ROWS = 100
_WRITE_SALT_BUCKETS = 8


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Large inputs are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def rebalance_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance rows so that a write partitioned by `partition_cols` produces few files.

    Spark coalesces small partitions and splits huge ones; salting keeps mid-sized ones parallel.
    The salt comes from the partition id rather than row values, so duplicate rows are spread too.
    """
    salted = df.withColumn("_salt", spark_partition_id() % _WRITE_SALT_BUCKETS)
    return salted.hint("rebalance", *partition_cols, "_salt").drop("_salt")


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys in `left`.

    AQE splits a skewed partition only if both sides come directly from a shuffle, which is not the
    case for a side just aggregated by the join keys. Joining on a struct of the keys forces a
    separate shuffle on each side. It also makes the join null-safe.
    """
    join_key = struct(*keys)
    right = right.withColumn("_key", join_key).drop(*keys)
    return left.withColumn("_key", join_key).join(right, "_key", how).drop("_key")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it has at most `MAX_BROADCAST_ROWS` rows."""
    df = truncate_lineage(df)
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def with_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    extra_cols: Sequence[str] = (),
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add row numbers and lagged values per group; `order_cols` must be unique within a group.

    Adds `position` (1-based), `is_last`, and `previous`, a struct of the previous row's
    `order_cols` and `extra_cols`. Groups with more than `hot_rows` rows are range-partitioned by
    `order_cols`, processed in parallel, and then adjusted across partition boundaries.
    """
    record = struct(*order_cols, *extra_cols)
    group_hash = xxhash64(*keys)
    df = truncate_lineage(df)
    hot_groups = _find_hot_groups(df, group_hash, hot_rows)
    if not hot_groups:
        return _with_window_sequence(df, keys, order_cols, record)

    is_hot = group_hash.isin(hot_groups)
    range_partitioned = df.filter(is_hot).repartitionByRange(*keys, *order_cols)
    hot_df = truncate_lineage(
        range_partitioned.withColumn("_slice", spark_partition_id())
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    # At most one row per hot group plus one per slice, i.e. twice the shuffle partition count.
    boundaries = (
        hot_df.groupBy(*keys, "_slice")
        .agg(count("*").alias("rows"), F.max(record).alias("last"))
        .select(
            *keys,
            "_slice",
            (F.sum("rows").over(slice_window) - col("rows")).alias("_rows_before"),
            lag("last").over(slice_window).alias("_last_before"),
            lead("_slice").over(slice_window).alias("_next_slice"),
        )
    )
    non_hot_df = df.filter(~is_hot).withColumn("_slice", lit(-1))
    numbered = _with_window_sequence(
        non_hot_df.unionByName(hot_df), [*keys, "_slice"], order_cols, record
    )
    return join_skewed(
        numbered, broadcast(boundaries), [*keys, "_slice"], "left"
    ).select(
        *df.columns,
        (col("position") + zero_if_null("_rows_before")).alias("position"),
        (col("is_last") & isnull("_next_slice")).alias("is_last"),
        coalesce("previous", "_last_before").alias("previous"),
    )


def compute_exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of `value_col` for each group.

    `histogram` has one row per group and value, with the frequency in `rows`. Building it with a
    plain `groupBy` reduces a hot group to its distinct values before any sort. `extra_aggs` are
    additional aggregates over the histogram.
    """
    group_window = Window.partitionBy(*keys)
    scaled_running_count = 100 * F.sum("rows").over(group_window.orderBy(value_col))
    cumulative = histogram.withColumns(
        {"_reached": scaled_running_count, "_all": F.sum("rows").over(group_window)}
    )
    percentile_aggs = [
        F.min(when(col("_reached") >= percent * col("_all"), col(value_col))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(*percentile_aggs, *extra_aggs)


def _find_hot_groups(df: DataFrame, group_hash: Column, hot_rows: int) -> list[int]:
    """Find the hashes of hot groups by sampling. Errors affect performance, not correctness.

    Returns at most one per shuffle partition, as any further group is below the mean partition size.
    """
    fraction = _SAMPLED_ROWS / max(hot_rows, _SAMPLED_ROWS)
    sample_counts = (
        df.sample(fraction, seed=0).groupBy(group_hash.alias("group")).count()
    )
    largest_first = sample_counts.filter(col("count") > fraction * hot_rows).orderBy(
        desc("count")
    )
    return [
        row.group for row in largest_first.take(get_shuffle_partitions(df.sparkSession))
    ]


def _with_window_sequence(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], record: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumns(
        {
            "position": row_number().over(window).cast("bigint"),
            "is_last": lead(lit(False), default=True).over(window),
            "previous": lag(record).over(window),
        }
    )
