"""Test each query's boundary conditions and ties on small synthetic inputs with hand-computed results."""

import datetime
from collections import Counter

import pytest

from hailgrid.plans import get_query_catalogue
from tests.support import plain, rows
from tests.support.compare import to_sorted_tuples
from tests.support.rows import (
    CELL,
    DEFAULT_LOCATION,
    T0,
    to_utc_datetime,
    make_message,
    passenger_event,
    trip_event,
    update,
)

DAY = 86_400
TODAY = datetime.date(2025, 3, 4)
MIDNIGHT = T0 + 14 * 3600
NEARBY = (DEFAULT_LOCATION[0] + 0.005, DEFAULT_LOCATION[1])
SWAPPED = DEFAULT_LOCATION[::-1]
NO_FIX = (0, 0)
LOCATION_OVERRIDES = {2: SWAPPED, 5: NO_FIX, 7: (6.5, 79.5), 9: SWAPPED, 10: SWAPPED}
NEARBY_CELL = plain.cell_id(*NEARBY)

# The four children of one level-14 cell. Each shares an edge with the next, and D with A.
PARENT_CELL_INDEX = plain.cell_index(*DEFAULT_LOCATION) >> 2
A, B, C, D = (plain.cell_id_from_index(4 * PARENT_CELL_INDEX + n) for n in range(4))


def total(demand=0, supply=0, bucket=T0, cell=A, model="1", inserted=1):
    """Build a `count_versions` row whose demand comes only from app opens with no available vehicle."""
    return rows.make_totals_row(inserted, (supply, demand, 0, 0), bucket, cell, model)


def make_driver_message(
    message_id,
    seconds,
    coords=DEFAULT_LOCATION,
    status="F",
    sender=1,
    published=None,
    **body,
):
    """Build a driver message with an event time `seconds` after T0."""
    event = rows.driver_event(T0 + seconds, coords, status=status)
    event["body"] |= body
    return make_message(
        message_id, event, T0 + (seconds if published is None else published), sender
    )


def make_clock_skewed_message(message_id, clock_offset, sender):
    """Build a driver message created at T0 whose reported time is `clock_offset` seconds ahead."""
    return make_message(
        message_id,
        rows.driver_event(T0 + clock_offset, createdAt=T0 * 10**9),
        sender=sender,
    )


def make_app_open_message(message_id, seconds=0, sender=1, offers=(), etas=None):
    event = passenger_event(T0 + seconds, offers=offers)
    if etas:
        event["body"]["availableDrivers"] = [{"eta": eta} for eta in etas]
    return make_message(message_id, event, sender=sender)


def make_trip_request_message(message_id, seconds=0, sender=1, **event_fields):
    return make_message(
        message_id, trip_event(T0 + seconds, **event_fields), sender=sender
    )


def make_case(columns, expected, **tables):
    return columns.split(), expected, tables


CASES = {
    "demand_supply_rollup": make_case(
        "grain demand active_cells demand_per_supply",
        [
            *((grain, 8, 2, 4) for grain in ("day", "model", "model_day", "total")),
            ("model_hour", 3, 1, None),
            ("model_hour", 5, 2, 2.5),
        ],
        count_versions=[
            *(total(9, inserted=0), total(4, 2)),
            *(total(1, cell=B), total(3, 0, T0 - 300)),
        ],
    ),
    "cell_level_heatmap": make_case(
        "s2_level active_cells demand supply unmet_demand",
        [(level, 2, 6, 10, 4) for level in (7, 10, 13)],
        count_versions=[total(5, 1), total(1, 9, cell=B)],
    ),
    "adaptive_demand_zones": make_case(
        "s2_level demand",
        [(8, 200), (15, 1), (15, 200)],
        count_versions=[
            total(200),
            total(1, cell=B),
            total(200, cell=plain.cell_id(50, 8)),
        ],
    ),
    "hourly_demand_grid": make_case(
        "demand observed demand_so_far",
        [
            *[(0, False, 0)] * 10,
            (2, True, 2),
            (0, True, 2),
            *[(0, False, 2)] * 11,
            (3, True, 5),
        ],
        count_versions=[total(2), total(0, 1, T0 + 3600), total(3, 0, MIDNIGHT - 300)],
    ),
    "weekly_demand_profile": make_case(
        "cell_id day_of_week table_days active_days mean_demand peak_demand",
        [(A, 2, 2, 1, 3, 6), (B, 2, 2, 1, 0.5, 1)],
        count_versions=[total(2), total(4, model="2"), total(1, 0, T0 - 7 * DAY, B)],
    ),
    "rolling_demand_supply": make_case(
        "demand_30m pressure demand_30m_day_before",
        [(1, 0.5, 0), (11, 5.5, 0), (110, None, 0), (1000, None, 110)],
        count_versions=[
            total(1, 2, MIDNIGHT - 600),
            total(10, 0, MIDNIGHT + 900),
            total(100, 0, MIDNIGHT + 1200),
            total(1000, 0, MIDNIGHT + 1500 + DAY),
        ],
    ),
    "demand_spikes": make_case(
        "cell_id bucket_date demand baseline_mean",
        [(A, TODAY, 10, 0)],
        count_versions=[
            total(10),
            total(9, cell=B),
            total(50, 0, T0 - DAY, C),
            *(total(20, 0, T0 - days * DAY, D) for days in range(8)),
        ],
    ),
    "shortage_hotspots": make_case(
        "place cell_id unmet_demand short_buckets",
        [(1, C, 3, 1), (2, A, 2, 1), (3, B, 2, 2)],
        count_versions=[
            *(total(2), total(0, 9, T0 + 300)),
            *(total(1, cell=B), total(1, 0, T0 + 300, B)),
            *(total(3, cell=C), total(4, 4, cell=D)),
        ],
    ),
    "shortage_episodes": make_case(
        "episode_start episode_end unmet_demand worst_bucket",
        [
            (
                to_utc_datetime(MIDNIGHT - 300),
                to_utc_datetime(MIDNIGHT + 600),
                5,
                to_utc_datetime(MIDNIGHT),
            )
        ],
        count_versions=[
            total(demand, 0, MIDNIGHT + 300 * n)
            for n, demand in [(-1, 1), (0, 2), (1, 2), (3, 9)]
        ],
    ),
    "neighbour_supply": make_case(
        "cell_id neighbour_spare best_neighbour coverable",
        [(A, 4, B, True)],
        count_versions=[
            total(4),
            total(0, 2, cell=B),
            total(0, 9, cell=C),
            total(1, 3, cell=D),
        ],
    ),
    "surge_multipliers": make_case(
        "area_demand area_supply multiplier",
        [(1, 0, 1), (4, 2, 1.25), (99, 0, 3)],
        count_versions=[
            total(4),
            total(0, 2, cell=B),
            total(1, model="2"),
            total(99, model="3"),
        ],
    ),
    "model_substitution": make_case(
        "wanted_model other_model zero_opens other_supply share",
        [("1", "2", 3, 5, 0.75), ("1", "3", 3, 1, 0.75)],
        count_versions=[
            *(total(3, 1), total(1, cell=B)),
            *(total(0, 5, model="2"), total(0, 1, model="3"), total(0, 0, model="4")),
        ],
    ),
    "version_change_feed": make_case(
        "version_number free_change is_current",
        [(1, 0, False), (2, 5, False), (3, -2, True)],
        count_versions=[
            total(0, 3, inserted=2),
            total(0, 5),
            total(0, 5),
            total(0, None),
        ],
    ),
    "version_chain_audit": make_case(
        "cell_id versions repeated_rows tied_versions falling_versions incomplete_versions",
        [(A, 3, 1, 1, 1, 1)],
        count_versions=[
            *(total(0, 3, inserted=2), total(0, 5), total(0, 5), total(0, None)),
            *(total(1, cell=B), total(2, cell=B, inserted=2)),
        ],
    ),
    "bucket_settling_time": make_case(
        "key_count revised_keys p50_seconds p95_seconds",
        [(2, 1, -1, 60)],
        count_versions=[
            *[total(inserted=(T0 + 300) * 10**6 - 1)] * 2,
            *(total(cell=B), total(cell=B, inserted=(T0 + 361) * 10**6 - 1)),
        ],
    ),
    "late_bucket_corrections": make_case(
        "late_events corrections demand_on_time demand",
        [(2, 1, 1, 3)],
        trip_messages=[make_message(n, trip_event(), T0 + n) for n in (599, 600, 600)],
    ),
    "stream_feed_silences": make_case(
        "stream silent_from silent_seconds other_messages",
        [("trip", to_utc_datetime(T0 + 600), 600, 3)],
        trip_messages=[
            make_message(1, "", T0 + seconds) for seconds in (0, 1200.5, 600)
        ],
        driver_messages=[
            make_message(1, "", T0 + seconds)
            for seconds in (600, 900, 900, 1200, 1200.5)
        ],
    ),
    "payload_schema_drift": make_case(
        "json_path json_type event_count share",
        [
            *(("type", "string", 2, 1), ("created_at", "number", 2, 1)),
            *(
                ("a", "array", 1, 0.5),
                ("a[]", "number", 1, 0.5),
                ("A", "string", 1, 0.5),
            ),
        ],
        trip_messages=[
            make_message(
                1, '{"type": "trip_created", "created_at": 5, "a": null, "a": [1, 2]}'
            ),
            make_message(2, '{"type": "trip_created", "created_at": 5, "A": "1"}'),
        ],
    ),
    "driver_clock_offsets": make_case(
        "sender_id median_offset verdict",
        [(1, 60, "ok"), (2, 61, "drift"), (3, -50_460, "zone"), (4, 52_200, "drift")],
        driver_messages=[
            *(
                make_clock_skewed_message(1, 60, sender=1),
                *[make_clock_skewed_message(2, 999, sender=1)] * 2,
            ),
            *(
                make_clock_skewed_message(3, 61, sender=2),
                make_clock_skewed_message(4, -50_460, sender=3),
                make_clock_skewed_message(5, 52_200, sender=4),
            ),
        ],
    ),
    "clock_corrected_supply": make_case(
        "bucket_start supply corrected_supply",
        [(to_utc_datetime(T0), 1, 2), (to_utc_datetime(T0 + 19_800), 1, 0)],
        driver_messages=[
            make_clock_skewed_message(1, 19_830, 1),
            make_clock_skewed_message(2, 0, 2),
            make_clock_skewed_message(3, 900, 3),
        ],
    ),
    "gap_filled_supply": make_case(
        "cell_id bucket_start supply recovered_supply",
        [(CELL, to_utc_datetime(T0 + 600), 0, 1)],
        driver_messages=[
            make_driver_message(1, 0),
            *(make_driver_message(n, n, location=None) for n in (600, 601)),
        ],
    ),
    "driver_position_faults": make_case(
        "message_id fault",
        [(2, "jump"), (5, "no_fix"), (7, "jump"), (9, "jump"), (10, "jump")],
        driver_messages=[
            make_driver_message(n, 10 * n, LOCATION_OVERRIDES.get(n, DEFAULT_LOCATION))
            for n in range(1, 12)
        ],
    ),
    "driver_trip_legs": make_case(
        "trip_id first_report last_report from_cell to_cell implausible_reports",
        [(7, to_utc_datetime(T0), to_utc_datetime(T0 + 180), CELL, NEARBY_CELL, 3)],
        driver_messages=[
            make_driver_message(0, 5 - T0, published=30, currentTrip=7),
            *(
                make_driver_message(1 + n, 60 * n, coords, currentTrip=7)
                for n, coords in enumerate([NO_FIX, DEFAULT_LOCATION, NEARBY, SWAPPED])
            ),
        ],
    ),
    "stream_driver_dropouts": make_case(
        "sender_id last_heard state",
        [(1, to_utc_datetime(T0 + 1200), "busy")],
        driver_messages=[
            *(
                make_driver_message(1, 0),
                make_message(2, "{cut off", T0 + 500),
                make_driver_message(3, 1100, status="B"),
            ),
            make_message(4, None, T0 + 1200),
            *(
                make_driver_message(5, 0, sender=2),
                make_driver_message(6, 60, sender=2, shiftIn=False),
            ),
            *(
                make_driver_message(7, 1201, sender=3),
                make_driver_message(8, 1801, sender=None),
            ),
        ],
    ),
    "distinct_free_drivers": make_case(
        "free_driver_count anonymous_reports distinct_drivers still_free",
        [(4, 1, 2, 1)],
        driver_messages=[
            *(make_driver_message(1, 5), make_driver_message(2, 5, status="B")),
            *(
                make_driver_message(3, 5, status="B", sender=2),
                *[make_driver_message(4, 5, sender=2)] * 2,
            ),
            make_driver_message(5, 0, sender=None),
        ],
    ),
    "driver_utilisation": make_case(
        "reports free_seconds busy_seconds off_seconds utilisation",
        [(4, 600, 200, 0, 0.25)],
        driver_messages=[
            make_driver_message(4, 1401),
            make_driver_message(3, 800),
            make_driver_message(2, 600, status="B"),
        ]
        + [make_driver_message(1, 0)] * 2,
    ),
    "time_weighted_supply": make_case(
        "bucket_start free_seconds",
        [(to_utc_datetime(T0), 100), (to_utc_datetime(T0 + 300), 300)],
        driver_messages=[
            make_driver_message(1, 200),
            make_driver_message(2, 600),
            make_driver_message(3, 1201),
        ],
    ),
    "driver_idle_waits": make_case(
        "cell_id waits completed_waits longest_wait_seconds",
        [(CELL, 2, 1, 900)],
        driver_messages=[
            *(
                make_driver_message(1, 0),
                make_driver_message(2, 600, NEARBY),
                make_driver_message(3, 900, status="B"),
            ),
            *(make_driver_message(4, 1000), make_driver_message(5, 1601, status="B")),
        ],
    ),
    "driver_cell_flows": make_case(
        "from_cell to_cell moves free_moves mean_seconds",
        [(CELL, NEARBY_CELL, 2, 1, 300)],
        driver_messages=[
            *(make_driver_message(1, 0), *[make_driver_message(2, 600, NEARBY)] * 2),
            *(make_driver_message(4, 1201, NEARBY, "B"), make_driver_message(3, 1201)),
        ],
    ),
    "stream_driver_state": make_case(
        "event_time status cell_id located_at",
        [(to_utc_datetime(T0 + DAY), "B", NEARBY_CELL, to_utc_datetime(T0 + DAY))],
        driver_messages=[
            *(
                make_driver_message(2, DAY, status="B", published=0, location=None),
                make_driver_message(1, DAY, NEARBY),
            ),
            *(
                make_driver_message(3, DAY + 1, published=0),
                make_driver_message(4, 0, published=2 * DAY),
            ),
        ],
    ),
    "stream_driver_sessions": make_case(
        "session_start session_end reports",
        [
            (to_utc_datetime(T0), to_utc_datetime(T0 + 600), 2),
            (to_utc_datetime(T0 + 1201), to_utc_datetime(T0 + 1201), 1),
        ],
        driver_messages=[make_driver_message(n, n) for n in (0, 600, 600, 1201)]
        + [make_driver_message(9, 900, shiftIn=0)],
    ),
    "stream_open_to_trip": make_case(
        "message_id trip_message_id wait_seconds",
        [(1, None, None), (2, 5, 600), (3, 5, 0), (4, None, None)],
        passenger_messages=[
            make_app_open_message(1, -1),
            make_app_open_message(2),
            make_app_open_message(3, 600),
            make_app_open_message(4, 601),
        ],
        trip_messages=[
            make_trip_request_message(6, 600),
            make_trip_request_message(5, 600),
            make_trip_request_message(7, 0, sender=2),
        ],
    ),
    "app_open_conversion": make_case(
        "zero_opens nonzero_opens no_vehicle_share conversion lost_demand",
        [(3, 1, 0.75, 2, 1.5), (0, 0, None, None, 0)],
        passenger_messages=[make_app_open_message(1)] * 3
        + [make_app_open_message(2, offers=[5])],
        trip_messages=[
            make_trip_request_message(1),
            make_trip_request_message(1),
            make_trip_request_message(2, DAY),
        ],
        cell_ratios=[(1, CELL, 0.5)],
    ),
    "distinct_passenger_demand": make_case(
        "zero_opens unserved_people demand people_demand",
        [(5, 3, 5, 3)],
        passenger_messages=[
            make_app_open_message(1),
            make_app_open_message(2),
            *(make_app_open_message(n, 0, None) for n in (3, 4, 4)),
        ],
    ),
    "passenger_searches": make_case(
        "search_start opens zero_opens booked",
        [(to_utc_datetime(T0), 2, 1, False), (to_utc_datetime(T0 + 1201), 1, 1, True)],
        passenger_messages=[
            make_app_open_message(1),
            make_app_open_message(2, 600, offers=[5]),
            *[make_app_open_message(3, 1201)] * 2,
        ],
        trip_messages=[make_trip_request_message(1, 1801)],
    ),
    "offered_pickup_waits": make_case(
        "p50_seconds p90_seconds opens",
        [(0, 70, 2)],
        passenger_messages=[
            make_app_open_message(n, etas=etas)
            for n, etas in enumerate([[90, 0], [-1, 70], ["5", 1.5]])
        ],
    ),
    "stale_vehicle_offers": make_case(
        "offers free_offers busy_offers silent_offers",
        [(4, 1, 1, 2)],
        passenger_messages=[make_app_open_message(1, 600, offers=[1, 2, 3, 4])] * 2,
        driver_messages=[
            *(
                make_driver_message(1, 0),
                make_driver_message(2, -1, sender=2),
                make_driver_message(3, 601, sender=3),
            ),
            *(
                make_driver_message(4, 600, sender=4),
                make_driver_message(5, 600, status="B", sender=4),
            ),
        ],
    ),
    "net_trip_demand": make_case(
        "trip_request_count cancelled_trips demand net_demand",
        [(4, 2, 5, 3), (1, 1, 1, 0)],
        passenger_messages=[make_message(1, passenger_event(id="a"))],
        trip_messages=[
            *[make_trip_request_message(1, id="a")] * 2,
            make_trip_request_message(2, id="b"),
            make_trip_request_message(3),
        ]
        + [make_trip_request_message(4, 300, id="c")],
        trip_updates=[
            *(
                update("a", "cancelled"),
                update("a", "cancelled"),
                update("a", "completed"),
            ),
            *(
                update("b", "Cancelled"),
                update(None, "cancelled"),
                update("c", "cancelled", None),
            ),
        ],
    ),
    "trip_fulfilment": make_case(
        "requests served cancelled expired unresolved tracked p50_wait_seconds p90_wait_seconds",
        [(5, 2, 1, 0, 2, 1, 0, 90)],
        trip_messages=[
            make_trip_request_message(n, id=request_id)
            for n, request_id in enumerate("abca")
        ]
        + [make_trip_request_message(n) for n in (7, 7, 8)],
        trip_updates=[
            *(update("a", "picked_up", T0 - 1), update("a", "picked_up", T0 + 90.9)),
            *(
                update("a", "cancelled", trip_id=7),
                update("b", "picked_up", T0, trip_id=8),
            ),
            *(update("c", "expired"), update("c", "cancelled", trip_id=7)),
        ],
        driver_messages=[
            make_driver_message(1, 0, currentTrip=7),
            make_driver_message(2, 0, currentTrip="8"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, run_ahead):
    base_dir = tmp_path_factory.mktemp("examples")

    def run_case(name):
        columns, _, tables = CASES[name]
        return to_sorted_tuples(
            get_query_catalogue()[name](
                spark, rows.write_tables(base_dir / name, **tables)
            )[columns]
        )

    return run_ahead(test_worked_example, run_case)


@pytest.mark.parametrize("name", CASES)
def test_worked_example(results, name):
    assert Counter(results[name].result()) == Counter(CASES[name][1])
