"""Test that the skew-aware operators return the same results as naive implementations."""

import math
import random

import pytest

from hailgrid.operators.as_of import join_as_of
from hailgrid.operators.skew import compute_exact_percentiles, with_sequence
from tests.support import rows
from tests.support.compare import to_sorted_tuples


@pytest.mark.parametrize("hot_rows", [0, 20, 1000])
def test_sequence_is_independent_of_hot_key_threshold(spark, hot_rows):
    rng = random.Random(3)
    groups = {
        "hot": [None, *range(300)],
        "warm": list(range(25)),
        "cold": [7, 8],
        "lone": [1],
    }
    records = [(key, rank) for key, ranks in groups.items() for rank in ranks]
    df = rows.create_df(
        spark, rng.sample(records, len(records)), "key string, rank bigint"
    )
    sequenced_df = with_sequence(df, ["key"], ["rank"], hot_rows=hot_rows)
    assert to_sorted_tuples(
        sequenced_df.select("key", "position", "rank", "previous.rank", "is_last")
    ) == [
        (
            key,
            index + 1,
            rank,
            ranks[index - 1] if index else None,
            index == len(ranks) - 1,
        )
        for key, ranks in sorted(groups.items())
        for index, rank in enumerate(ranks)
    ]


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, hot_key):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(60_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, -id) AS key", "id"
    )
    sequenced_df = with_sequence(skewed_df, ["key"], ["id"], hot_rows=5000).selectExpr(
        "spark_partition_id() AS task", "position = id div 3 + 1 AS is_right", "id"
    )
    partition_sizes = to_sorted_tuples(
        sequenced_df.filter("id % 3 = 0 AND is_right").groupBy("task").count()
    )
    assert sum(size for _, size in partition_sizes) == 20_000
    assert max(size for _, size in partition_sizes) < 20_000 / 3


def test_histogram_percentiles_match_row_level_percentiles(spark):
    rng = random.Random(4)
    groups = {
        size: sorted(rng.randrange(-9, 9) for _ in range(size)) for size in range(1, 42)
    }
    records = [(size, value) for size, group in groups.items() for value in group]
    df = rows.create_df(spark, records, "size bigint, value bigint")
    histogram_df = (
        df.groupBy("size", "value").count().withColumnRenamed("count", "rows")
    )
    assert to_sorted_tuples(
        compute_exact_percentiles(
            histogram_df, ["size"], "value", {"p50": 50, "p95": 95}
        )
    ) == [
        (
            size,
            *(group[math.ceil(size * percentile / 100) - 1] for percentile in (50, 95)),
        )
        for size, group in groups.items()
    ]


@pytest.mark.parametrize("seconds", [10, -10])
def test_as_of_join_matches_brute_force_search(spark, seconds):
    rng = random.Random(5)
    events, candidates = (
        [
            (message_id, rng.choice([None, 1, 1, 2]), rng.randrange(200))
            for message_id in range(size)
        ]
        for size in (300, 60)
    )
    sign = 1 if seconds > 0 else -1

    def find_closest(key, time):
        matches = [
            (sign * candidate_time, sign * message_id)
            for message_id, candidate_key, candidate_time in candidates
            if key is not None
            and candidate_key == key
            and 0 <= sign * (candidate_time - time) <= 10
        ]
        return sign * min(matches)[1] if matches else None

    schema = "message_id bigint, key bigint, event_time timestamp"
    input_dfs = (
        rows.create_df(spark, records, schema) for records in (events, candidates)
    )
    joined_df = join_as_of(*input_dfs, "key", seconds).select(
        "message_id", "closest.message_id"
    )
    assert to_sorted_tuples(joined_df) == [
        (message_id, find_closest(key, time)) for message_id, key, time in events
    ]
