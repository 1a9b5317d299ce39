"""An as-of join with a time tolerance, for which Spark has no built-in join type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    collect_list,
    explode,
    isnotnull,
    struct,
)

from hailgrid.functions import clock
from hailgrid.operators.skew import join_skewed


def join_as_of(
    left_df: DataFrame, candidates_df: DataFrame, join_key: str, tolerance_seconds: int
) -> DataFrame:
    """Add a `closest` struct: the candidate with the same `join_key` and the nearest `event_time`.

    A positive `tolerance_seconds` searches forward and a negative one backward, with inclusive
    bounds. `closest` is null if there is no match. Ties within a second are broken by `message_id`.

    A range join would pair every row of a hot key with every candidate. Instead, candidates are
    deduplicated to one per key and second and collected into an array per time slot, so each row
    joins to a single array that spans at most two slots.
    """
    slot_seconds = abs(tolerance_seconds)
    direction, tie_breaker, select_closest = (
        (1, F.min, array_min) if tolerance_seconds > 0 else (-1, F.max, array_max)
    )
    payload_columns = [
        name
        for name in candidates_df.columns
        if name not in (join_key, "event_time", "message_id")
    ]
    slot = clock.time_slot("event_time", slot_seconds)
    slot_candidates_df = (
        candidates_df.filter(isnotnull(join_key))
        .groupBy(join_key, "event_time")
        .agg(
            tie_breaker(struct("event_time", "message_id", *payload_columns)).alias(
                "candidate"
            )
        )
        .withColumn("_slot", explode(array(slot, slot - direction)))
        .groupBy(join_key, "_slot")
        .agg(collect_list("candidate").alias("_candidates"))
    )

    def is_within_tolerance(candidate: Column) -> Column:
        delta_seconds = direction * clock.seconds_between(
            "event_time", candidate["event_time"]
        )
        return delta_seconds.between(0, slot_seconds)

    joined_df = join_skewed(
        left_df.withColumn("_slot", slot),
        slot_candidates_df,
        [join_key, "_slot"],
        "left",
    )
    closest = select_closest(F.filter("_candidates", is_within_tolerance))
    return joined_df.select(*left_df.columns, closest.alias("closest"))
