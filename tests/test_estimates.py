"""Tests that approximate results stay within their documented error bounds."""

import random
from collections import Counter

import pytest

from hailgrid.operators import sketches
from hailgrid.plans import feeds
from hailgrid.streaming.monitors import BusiestCellJob
from tests.support import plain, rows
from tests.support.compare import to_sorted_tuples


def assert_busiest_cells(estimates, exact_counts):
    """Check (cell, stream events, estimate) rows against the exact counts for all cells."""
    total = exact_counts.total()
    heavy_hitters = {
        cell for cell, count in exact_counts.items() if count >= total / 200
    }
    assert heavy_hitters <= {cell for cell, *_ in estimates}
    for cell, stream_events, estimate in estimates:
        assert stream_events == total
        assert exact_counts[cell] >= total / 400 >= abs(estimate - exact_counts[cell])


def test_estimates_distinct_senders_for_date_range_from_daily_sketches(spark):
    events_df = spark.range(600_000).selectExpr(
        "'driver' AS stream",
        "5L AS cell",
        "timestamp_seconds(86400 * (id % 3)) AS event_time",
        "id div 3 + 100000 * (id % 3) AS sender_id",
    )
    sketches_df = sketches.build_daily_sender_sketches(events_df)
    two_day_df = sketches.estimate_active_senders(
        sketches_df.filter("event_date > DATE '1970-01-01'")
    )
    overall_df = two_day_df.filter("event_date IS NULL").select(
        "event_count", "senders"
    )
    assert to_sorted_tuples(overall_df) == [(400_000, pytest.approx(300_000, rel=0.03))]


def test_finds_busiest_cells_across_restart_when_cardinality_exceeds_state_capacity(
    spark, tmp_path
):
    rng = random.Random(10)
    hot_locations = [(lat, 10) for lat in range(1, 21) for _ in range(15 * lat)]
    random_locations = [
        (rng.uniform(-60, 60), rng.uniform(20, 170)) for _ in range(30_000)
    ]
    job = BusiestCellJob(
        spark, rows.options(rows.write_tables(tmp_path)), f"{tmp_path}/job"
    )
    for locations in (hot_locations, random_locations):
        trips = [
            rows.make_message(n, rows.trip_event(place=location))
            for n, location in enumerate(locations)
        ]
        rows.append_rows(tmp_path, "trip_messages", trips)
        job.run()
    exact_counts = Counter(
        plain.cell_id(*location) for location in hot_locations + random_locations
    )
    assert_busiest_cells(to_sorted_tuples(job.result().drop("stream")), exact_counts)
