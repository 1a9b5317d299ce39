"""Tests that payload repair exactly restores intentionally corrupted synthetic events."""

import json

import pytest

from hailgrid import EventRules
from hailgrid.jobs import feeds
from hailgrid.sources.dataset import Dataset
from tests.support import rows
from tests.support.compare import to_sorted_tuples
from tests.support.rows import driver_event, make_message, trip_event

VALID_PAYLOAD = json.dumps(driver_event(note="lat 6,9 [sic]"))
CLOCK = "2025-03-04T10:00:00Z"
TYPE = "DriverStatusChanged"


@pytest.fixture
def mend(spark, tmp_path):
    def run_repair(rules=EventRules(), **tables):
        dataset = Dataset(spark, rows.write_tables(tmp_path, **tables))
        return feeds.repair(dataset.decoded(rules=rules), f"{tmp_path}/mended", rules)

    return run_repair


def test_repairs_each_corruption_type(mend):
    cases = [
        (VALID_PAYLOAD.replace('"', "'"), "single_quotes"),
        (json.dumps(VALID_PAYLOAD), "double_encoding"),
        (f" [{VALID_PAYLOAD}]\n", "list_wrapping"),
        (VALID_PAYLOAD.replace(TYPE, f"{TYPE.upper()} "), "type_spelling"),
        (VALID_PAYLOAD.replace(CLOCK, "2025-03-04 10:00:00"), "clock_form"),
        (VALID_PAYLOAD.replace(CLOCK, "2025-03-04T10:00:00.250+00:00"), "clock_form"),
        (json.dumps(f"[{VALID_PAYLOAD}]"), "double_encoding list_wrapping"),
        (
            VALID_PAYLOAD.replace(TYPE, TYPE.lower()).replace('"', "'"),
            "single_quotes type_spelling",
        ),
    ]
    messages = [make_message(n, payload) for n, (payload, _) in enumerate(cases)]
    report_df = mend(driver_messages=messages * 2)
    assert to_sorted_tuples(
        report_df.select("message_id", "repairs", "payload", "deliveries")
    ) == [(n, repairs, VALID_PAYLOAD, 2) for n, (_, repairs) in enumerate(cases)]


def test_skips_valid_and_ambiguous_messages(mend):
    payloads = [
        *(VALID_PAYLOAD, None, "", "[]", '""', VALID_PAYLOAD[:-1]),
        f"[{VALID_PAYLOAD}, {VALID_PAYLOAD}]",
        f"{json.dumps(VALID_PAYLOAD)} trailing",
        VALID_PAYLOAD.replace(CLOCK, "2025-03-04T10:00:00+05:30"),
        VALID_PAYLOAD.replace(CLOCK, "2025-02-30 10:00:00"),
        VALID_PAYLOAD.replace(TYPE, "trip_created"),
        json.dumps(driver_event(place=("1,006,9", 79.8))),
    ]
    assert (
        to_sorted_tuples(
            mend(driver_messages=[make_message(*case) for case in enumerate(payloads)])
        )
        == []
    )


def test_configured_event_type_is_treated_as_literal(mend):
    event = trip_event(place=("-6,9", 79.8), type="TRIP.$1")
    unmatched_event = trip_event(type="TRIP-$1")
    rules = EventRules(event_types={"trip": "trip.$1"})
    report_df = mend(
        rules, trip_messages=[make_message(1, event), make_message(2, unmatched_event)]
    )
    expected = json.dumps(trip_event(place=("-6.9", 79.8), type="trip.$1"))
    assert to_sorted_tuples(report_df.select("payload")) == [(expected,)]
