"""End-to-end tests of the main job using a few synthetic messages."""

import json
import os
import threading
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hailgrid import Stores
from hailgrid.plans import live
from hailgrid.streaming.closing import ClosedBucketJob, WindowIncrementJob
from hailgrid.streaming.live_ratios import LiveRatioJob
from tests.support import rows
from tests.support.compare import to_sorted_tuples
from tests.support.rows import (
    CELL,
    T0,
    to_utc_datetime,
    driver_event,
    make_message,
    passenger_event,
    trip_event,
)

FAR_FUTURE = 4_000_000_000 * 10**6


def test_restart_ledger_handles_path_unsafe_model_names(spark, tmp_path):
    trips = [
        make_message(n, trip_event(model=model))
        for n, model in enumerate(["/", ".", "x" * 400])
    ]
    data_dir = rows.write_tables(tmp_path, trip_messages=trips)
    assert to_sorted_tuples(live.job_restart_ledger(spark, data_dir)) == [
        (to_utc_datetime(T0), 3, 3, 3, 3)
    ]


def test_closed_bucket_includes_all_on_time_events_and_is_emitted_once(spark, tmp_path):
    trips = [
        make_message(1, trip_event(), T0 + 899.9),
        make_message(2, trip_event(), T0 + 900),
    ]
    options = rows.options(rows.write_tables(tmp_path, trip_messages=trips))
    job = ClosedBucketJob(spark, options, f"{tmp_path}/job").run()
    for message_id in (3, 4):
        rows.append_rows(
            tmp_path, "trip_messages", [make_message(message_id, trip_event(), T0 + 5)]
        )
        assert (
            to_sorted_tuples(job.run_to_end().result().select("demand")),
            job.too_late(),
        ) == ([(2.0,)], 1)
    assert to_sorted_tuples(job.stragglers.read().select("message_id")) == [(4,)]


def test_late_event_appends_increment_to_its_window(spark, tmp_path):
    options = rows.options(
        rows.write_tables(tmp_path, trip_messages=[make_message(1, trip_event())])
    )
    job = WindowIncrementJob(spark, options, f"{tmp_path}/job").run_to_end()
    rows.append_rows(tmp_path, "trip_messages", [make_message(2, trip_event())])
    key = (to_utc_datetime(T0), CELL, to_utc_datetime(T0), "1")
    assert (
        to_sorted_tuples(job.run_to_end().increments.read()) == [(*key, 0, 0, 0, 1)] * 2
    )
    assert to_sorted_tuples(job.result()) == [(*key, 0, 0, 0, 2)]


def test_conversions_only_affect_next_day_ratio(spark, tmp_path):
    tomorrow = T0 + 86_400
    opens = [make_message(n, passenger_event(offers=[5])) for n in range(4)]
    rows.write_tables(
        tmp_path,
        passenger_messages=[*opens, make_message(4, passenger_event())],
        trip_messages=[make_message(1, trip_event())],
        cell_ratios=[(1, CELL, 2.0), (2, "elsewhere", 3.0)],
    )
    stores = Stores(f"{tmp_path}/cell_ratios.parquet")
    job = LiveRatioJob(
        spark, rows.options(tmp_path), f"{tmp_path}/job", stores
    ).run_to_end()
    assert to_sorted_tuples(job.updated_ratios.read()) == [
        (1, CELL, 2.0),
        (2, "elsewhere", 3.0),
    ]
    rows.append_rows(
        tmp_path,
        "passenger_messages",
        [make_message(5, passenger_event(tomorrow), tomorrow)],
    )
    assert to_sorted_tuples(job.run_to_end().updated_ratios.read()) == [
        (1, CELL, 0.5),
        (2, "elsewhere", 3.0),
    ]
    versions_df = job.totals.appended.read().select("publish_window", "demand")
    assert to_sorted_tuples(versions_df) == [
        (to_utc_datetime(T0), 3.0),
        (to_utc_datetime(tomorrow), 0.5),
    ]
    rows.append_rows(tmp_path, "trip_messages", [make_message(2, trip_event())])
    assert to_sorted_tuples(job.run_to_end().updated_ratios.read())[0] == (1, CELL, 1.0)
