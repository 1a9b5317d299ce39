"""Small tables of edge-case rows. All payloads, including the corrupted ones, are synthetic."""

import json
import math
import random
from tests.support import plain, rows

# 2025-02-28 23:30:00, shortly before a day and month boundary.
START_EPOCH_SECONDS = 1_740_785_400

# A typical location, an S2 cube edge and corner, the antimeridian, and a face with large cell ids.
TOWN_COORDINATES = (
    rows.DEFAULT_LOCATION,
    (0.5, 45.0),
    (35.26439, 45.0),
    (-16.5, 179.999),
    (40.758, -73.9855),
)
MODELS = (1, 1, 1, 1, "1", 2, 2, 0, "", "van", "éco", "_a b", "a/b", "..", "🚕")

# Pipe-delimited JSON literals that can be substituted for any field value.
EDGE_CASE_VALUES = r"""
    null | true | false | 0 | -0 | 0.0 | 1 | 1.0 | -1 | 1.5 | 1e2 | 1e999 |
    123456789012345678901234567890 | "" | " " | "1" | "1.0" | "7.5" | "1e1" | " 7.5" | "7,5" |
    "+7" | ".5" | "07" | "7d" | "7\n" | "NaN" | "Infinity" | "F" | "f" | "true" | "false" |
    "null" | "[]" | "a \"b\": 1" | [] | {} | [null] | [1, "a", [{}]] | {"lat": 1} |
    {"lat": 1, "lng": "2"} | [{"lat": 95.5, "lng": 200.25}] | {"a.b": {"é": 1}} |
    "2025-02-30T10:00:00Z" | "2025-03-01T24:00:00Z" | "2025-03-01T10:00:60Z" |
    "2025-03-01T10:00:00.5Z" | "2025-3-1T10:00:00Z" | "2025-03-01T10:00:00+00:00" |
    "1969-12-31T23:59:59Z" | "1970-01-01T00:00:00Z" | "2200-12-31T23:59:59Z" |
    "2201-01-01T00:00:00Z" | 7289654399999 | 7289654400000 | "7289654399999999999" |
    7289654400000000000 | 1.7407854e12 | "1.7407854e18" | 1740785400000.5
""".split("|")
_EVENT_BUILDERS = {
    "driver": rows.driver_event,
    "passenger": rows.passenger_event,
    "trip": rows.trip_event,
}


def _random_location(rng):
    town = rng.choice([TOWN_COORDINATES[0], *TOWN_COORDINATES])
    return tuple(round(degrees + rng.uniform(-0.004, 0.004), 6) for degrees in town)


def _iter_fields(node):
    for key in range(len(node)) if isinstance(node, list) else node:
        yield node, key
        if isinstance(node[key], dict | list):
            yield from _iter_fields(node[key])


def _corrupt_payload(rng, text):
    suffixes = (" x", "]", "}", ",", ",1", text, "\n")
    return rng.choice(
        [
            *(None, "", " ", "null", "7", "[]", f"[{text}]", json.dumps(text)),
            *(text[: rng.randrange(len(text))], text.replace('"', "'")),
            *(
                text[:-1] + ",}",
                text[:-1] + ', "speed": NaN}',
                text + rng.choice(suffixes),
            ),
        ]
    )


def _generate_trip_updates(rng):
    statuses = (
        "assigned",
        "picked_up",
        "picked_up",
        "completed",
        "cancelled",
        "expired",
    )
    updates = []
    for message_id in range(5000):
        request_id = rng.choice(
            [f"event-{rng.randrange(3000)}"] * 9 + [None, "", "0" * 8]
        )
        status = rng.choice([*statuses, None, "Cancelled", "picked_up "])
        event_time = rng.choice(
            [None, 0, *[START_EPOCH_SECONDS + rng.randrange(3 * 86_400) + 0.75] * 8]
        )
        row = (
            message_id,
            START_EPOCH_SECONDS,
            request_id,
            rng.choice([None, *range(-1, 20)]),
            status,
            event_time,
        )
        updates += [row] * rng.choice([1] * 15 + [2])
    return updates


def _cell_id_variants(cell):
    token = f"{int(cell):016x}".rstrip("0")
    return [
        token,
        token.upper(),
        f" {cell}",
        f"0{cell}",
        str(int(cell) + 1),
        "",
        "9" * 20,
    ]


def _generate_ratios(rng, cells):
    cell_ids = [
        *cells,
        *cells,
        None,
        *_cell_id_variants(cells[0]),
        *_cell_id_variants(plain.cell_id(1, 1)),
    ]
    ratios = (0.25, 0.5, 0.75, 1.25, 2.0, 0.0, 12.5, None, math.nan, math.inf)
    entity_ids = rng.sample(range(1000), len(cell_ids))
    return [
        (entity_id, cell, rng.choice(ratios))
        for entity_id, cell in zip(entity_ids, cell_ids)
    ]


def _generate_versions(rng, cells):
    versions = []
    for _ in range(2500):
        days_back = rng.choice([0, 0, 0, 0, 0, 0, 1, 1, *range(2, 11)])
        bucket = START_EPOCH_SECONDS - 86_400 * days_back + 300 * rng.randrange(12)
        label = rows.format_time_label(bucket)
        cell = rng.choice(cells)
        if rng.random() < 0.03:
            edge_case_labels = (
                str(rows.to_utc_datetime(bucket)),
                "30-02-2025 10:00:00",
                rows.format_time_label(bucket + 1),
                f"{label} ",
            )
            label = rng.choice(edge_case_labels)
        if rng.random() < 0.03:
            cell = rng.choice(_cell_id_variants(cell))
        key = label, cell, rng.choice(["1", "1", "1", "1", "2", "", "éco"])
        for _ in range(rng.choice([1, 1, 1, 2, 4])):
            inserted_at = (
                bucket + rng.choice([-5, 300, 301, 600, 90_000])
            ) * 10**6 + 500
            counts = [rng.choice([None, 0, 0, 0, 1, 1, 2, 5]) for _ in range(4)]
            demand = rng.choice(
                [None, math.nan, math.inf, 0.0, 0.0, 0.5, 1.0, 2.25, 3.0, 6.0]
            )
            supply = rng.choice([counts[0]] * 5 + [None, 3])
            versions += [(inserted_at, *key, *counts, demand, supply)] * rng.choice(
                [1] * 9 + [2]
            )
    return versions
