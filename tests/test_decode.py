import json
import random

from pyspark.sql.functions import unix_seconds

from hailgrid import EventRules
from hailgrid.operators import decode
from hailgrid.schemas import MESSAGE_SCHEMA
from hailgrid.sources.feeds import from_kafka_records
from tests.support import rows
from tests.support.compare import to_sorted_tuples
from tests.support.rows import T0, driver_event, passenger_event, trip_event


def decoded(spark, cases, rules=EventRules()):
    messages = [
        (stream, *rows.make_message(n, event))
        for n, (stream, event) in enumerate(cases)
    ]
    df = rows.create_df(spark, messages, f"stream string, {MESSAGE_SCHEMA}")
    return decode.decode(df.repartition(2), rules)


def with_body(event, **overrides):
    return event | {"body": event["body"] | overrides}


def test_assigns_expected_outcome_to_each_payload(spark):
    # These payloads are intentionally corrupted.
    valid_payload = json.dumps(driver_event())
    cases = [
        ("driver", valid_payload, "counted"),
        ("driver", None, "bad_json"),
        ("driver", "", "bad_json"),
        ("driver", valid_payload[:-1], "bad_json"),
        ("driver", valid_payload + " trailing", "bad_json"),
        ("driver", '{}], "list": [' + valid_payload, "bad_json"),
        ("driver", valid_payload[:-1] + ', "speed": NaN}', "bad_json"),
        ("driver", "null", "not_object"),
        ("driver", f"[{valid_payload}]", "not_object"),
        ("driver", json.dumps(valid_payload), "not_object"),
        ("driver", {}, "other_type"),
        ("driver", trip_event(), "other_type"),
        ("driver", valid_payload[:-1] + ', "type": "heartbeat"}', "other_type"),
        ("driver", '{"type": "heartbeat", ' + valid_payload[1:], "counted"),
        ("driver", driver_event(body=None), "bad_time"),
        (
            "driver",
            with_body(driver_event(), lastUpdatedAt="2025-03-04 10:00:00"),
            "bad_time",
        ),
        ("driver", driver_event(model=None), "no_vehicle"),
        ("driver", driver_event(model=1.0), "no_vehicle"),
        ("driver", driver_event(model=0), "counted"),
        ("driver", driver_event(model=""), "counted"),
        ("driver", with_body(driver_event(), location=None), "no_location"),
        ("driver", with_body(driver_event(), location="depot"), "bad_location"),
        ("driver", driver_event(place=("6,9", 79.8)), "bad_location"),
        ("driver", driver_event(place=("6.9", "79.8")), "counted"),
        ("driver", driver_event(status="f"), "not_free"),
        ("driver", with_body(driver_event(), shiftIn=0), "not_free"),
        ("driver", with_body(driver_event(), shiftIn="false"), "counted"),
        ("passenger", passenger_event(createdAt="n/a"), "bad_time"),
        ("passenger", passenger_event(createdAt=-1), "bad_time"),
        ("passenger", passenger_event(body=None), "no_vehicle"),
        ("passenger", with_body(passenger_event(), availableDrivers=None), "counted"),
        ("passenger", with_body(passenger_event(), availableDrivers=3), "bad_drivers"),
        ("trip", trip_event(created_at=str(T0 * 1000)), "counted"),
        ("trip", trip_event(created_at=T0 * 10**9), "bad_time"),
        ("trip", with_body(trip_event(), pickup={"location": []}), "no_location"),
        ("trip", with_body(trip_event(), pickup={"location": [{}]}), "bad_location"),
    ]
    result_df = decoded(spark, [case[:2] for case in cases]).select(
        "message_id", "outcome"
    )
    assert to_sorted_tuples(result_df) == [(n, case[2]) for n, case in enumerate(cases)]


def test_rules_configure_event_types_bucket_size_and_epoch_time_zone(spark):
    rules = EventRules(10, "Asia/Kolkata", event_types={"driver": "status"})
    cases = [
        ("driver", driver_event(T0 + 19, type="status")),
        ("driver", driver_event(T0 + 19)),
        ("trip", trip_event(T0 + 19)),
    ]
    result_df = decoded(spark, cases, rules)
    assert to_sorted_tuples(
        result_df.select("message_id", unix_seconds("bucket_start") - T0)
    ) == [
        (0, 10),
        (1, None),
        (2, 19_810),
    ]


def test_converts_kafka_records_to_messages(spark):
    records = [(b"42", b"{}", 0, 7, T0), (b"not a number", b"\xff", 1, 7, T0)]
    schema = (
        "key binary, value binary, partition bigint, offset bigint, timestamp timestamp"
    )
    assert to_sorted_tuples(
        from_kafka_records(rows.create_df(spark, records, schema))
    ) == [
        (7, rows.to_utc_datetime(T0), 42, "{}"),
        (2**48 + 7, rows.to_utc_datetime(T0), None, "\ufffd"),
    ]
