"""Builders for small test inputs. All people, places and payloads are synthetic."""

import datetime
import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hailgrid import Feed, JobOptions
from hailgrid.schemas import (
    ARCHIVE_SCHEMA,
    EVENT_TYPES,
    MESSAGE_SCHEMA,
    RATIO_SCHEMA,
    STREAMS,
    TRIP_UPDATE_SCHEMA,
    VERSION_SCHEMA,
)
from tests.support import plain

# 2025-03-04 10:00:00 UTC. Test timestamps are in epoch seconds.
T0 = 1_741_082_400
DEFAULT_LOCATION = (6.9271, 79.8612)
CELL = plain.cell_id(*DEFAULT_LOCATION)

TABLE_SCHEMAS = {
    **{f"{stream}_messages": MESSAGE_SCHEMA for stream in STREAMS},
    "trip_updates": TRIP_UPDATE_SCHEMA,
    "cell_ratios": RATIO_SCHEMA,
    "count_versions": VERSION_SCHEMA,
    "archive_files": ARCHIVE_SCHEMA,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_utc_datetime(second):
    """Convert epoch seconds to a naive UTC datetime."""
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=second)


def format_time_label(second):
    return to_utc_datetime(second).strftime("%d-%m-%Y %H:%M:%S")


def format_time_path(second):
    return to_utc_datetime(second).strftime("%Y/%m/%d/%H-%M-%S")


def driver_event(second=T0, place=DEFAULT_LOCATION, model=1, status="F", **members):
    body = {
        "lastUpdatedAt": to_utc_datetime(second).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "location": {"lat": place[0], "lng": place[1]},
        "vehicleModel": model,
        "status": status,
        "shiftIn": True,
    }
    return {
        "type": EVENT_TYPES["driver"],
        "createdAt": str(second * 10**9),
        "body": body,
    } | members


def passenger_event(second=T0, place=DEFAULT_LOCATION, model=1, offers=(), **members):
    body = {
        "passengerLocation": {"lat": place[0], "lng": place[1]},
        "vehicleModel": model,
        "availableDrivers": [{"id": driver_id, "eta": 90} for driver_id in offers],
    }
    created_at = second * 10**9 + 999_999_999
    return {
        "type": EVENT_TYPES["passenger"],
        "createdAt": created_at,
        "body": body,
    } | members


def trip_event(second=T0, place=DEFAULT_LOCATION, model=1, **members):
    body = {
        "pickup": {"location": [{"lat": place[0], "lng": place[1]}]},
        "vehicle_type": model,
    }
    return {
        "type": EVENT_TYPES["trip"],
        "created_at": second * 1000 + 999,
        "body": body,
    } | members


def make_message(message_id, event, published_at=T0 + 10, sender=1):
    payload = json.dumps(event) if isinstance(event, dict) else event
    return message_id, published_at, sender, payload


def update(request_id, status, second=T0 + 60, trip_id=None):
    """Build a status update row for the trip feed."""
    return 1, T0 + 70, request_id, trip_id, status, second


def make_totals_row(inserted_at, counts, bucket=T0, cell=CELL, model="1"):
    """Build a totals row from (free, zero, nonzero, trip) counts, using a ratio of 1."""
    free_count, zero_count, _, trip_count = (count or 0 for count in counts)
    return (
        inserted_at,
        format_time_label(bucket),
        cell,
        model,
        *counts,
        float(trip_count + zero_count),
        free_count,
    )


def make_minimal_tables():
    """Return every input table with a single valid row."""
    return {
        "driver_messages": [make_message(1, driver_event())],
        "passenger_messages": [make_message(1, passenger_event())],
        "trip_messages": [make_message(1, trip_event())],
        "trip_updates": [update("a", "completed")],
        "cell_ratios": [(1, CELL, 0.5)],
        "count_versions": [make_totals_row(1, (1, 20, 3, 4))],
        "archive_files": [
            (
                f"trip-events/1/{format_time_path(T0)}/00.json",
                T0,
                json.dumps([trip_event()]),
            )
        ],
    }


def to_arrow_table(rows, schema):
    """Convert tuples to an Arrow table using a flat DDL `schema`. Timestamps are epoch seconds."""
    columns = {}
    for index, (name, data_type) in enumerate(
        field.split() for field in schema.split(", ")
    ):
        values = [row[index] for row in rows]
        if data_type == "timestamp":
            values = [second and round(second * 10**6) for second in values]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def create_df(spark, rows, schema):
    return spark.createDataFrame(to_arrow_table(rows, schema))


def write_tables(folder, **tables):
    """Write all input tables to `folder` and return its path. Omitted tables are empty."""
    for table_name in TABLE_SCHEMAS:
        append_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_rows(folder, table_name, rows):
    append_arrow_table(
        folder, table_name, to_arrow_table(rows, TABLE_SCHEMAS[table_name])
    )


def append_arrow_table(folder, table_name, arrow_table):
    """Append a Parquet file to a table. Streaming queries read the files in append order."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / f".{file_index}.parquet"
    pq.write_table(arrow_table, temp_path)
    os.utime(temp_path, (T0 + file_index, T0 + file_index))
    temp_path.rename(table_dir / f"{file_index}.parquet")


def options(folder, **choices):
    feeds = tuple(
        Feed(stream, f"{folder}/{stream}_messages.parquet") for stream in STREAMS
    )
    return JobOptions(feeds, **choices)


def read_text_files(root):
    """Return the contents of every file under a local directory, keyed by relative path."""
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes().decode() for path in files}
