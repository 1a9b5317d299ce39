"""Scalar, pure Python reference implementations of S2 cell indexing and payload parsing."""

import calendar
import datetime
import json
import math
import re
from decimal import Decimal

from hailgrid.schemas import EVENT_TYPES

_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_TIMESTAMP_PATTERN = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", re.ASCII)


def cell_index(lat, lng, level=15):
    """Pack the cube face and Hilbert position into an index, rotating the quadrant at each level."""
    lat, lng = math.radians(lat), math.radians(lng)
    x, y, z = point = (
        math.cos(lng) * math.cos(lat),
        math.sin(lng) * math.cos(lat),
        math.sin(lat),
    )
    axis = max((2, 1, 0), key=lambda dim: abs(point[dim]))
    face = axis + 3 * (point[axis] < 0)
    i, j = (
        _grid_index(numerator / point[axis], level)
        for numerator in ((y, z), (-x, z), (-x, -y), (z, y), (z, -x), (-y, -x))[face]
    )
    if face % 2:
        i, j = j, i
    index = face
    for bit in reversed(range(level)):
        i_bit, j_bit = i >> bit & 1, j >> bit & 1
        index = 4 * index + (3 * i_bit ^ j_bit)
        if not j_bit:
            i, j = (~j, ~i) if i_bit else (j, i)
    return index


def cell_id_from_index(index, level=15):
    return str((2 * index + 1) << 2 * (30 - level))


def cell_id(lat, lng):
    return cell_id_from_index(cell_index(lat, lng))


def decode_message(stream, payload):
    """Parse a stream's payload into (outcome, epoch second, vehicle model, lat, lng, kind)."""
    null_fields = (None,) * 5
    try:
        event = json.loads(payload, parse_float=Decimal, parse_constant=int)
    except (TypeError, ValueError):
        return "bad_json", *null_fields
    if not isinstance(event, dict):
        return "not_object", *null_fields
    if event.get("type") != EVENT_TYPES[stream]:
        return "other_type", *null_fields
    epoch_second = _parse_event_second(stream, event)
    if epoch_second is None or not 0 <= epoch_second < calendar.timegm(
        (2201, 1, 1, 0, 0, 0)
    ):
        return "bad_time", *null_fields

    model = _get_nested_field(
        event, "body", "vehicle_type" if stream == "trip" else "vehicleModel"
    )
    model = str(model) if type(model) in (str, int) else None
    location_paths = {"driver": ["location"], "passenger": ["passengerLocation"]}
    location = _get_nested_field(
        event, "body", *location_paths.get(stream, ["pickup", "location", 0])
    )
    coordinates = [
        _parse_number(_get_nested_field(location, name)) for name in ("lat", "lng")
    ]
    lat, lng = (None, None) if None in coordinates else map(float, coordinates)
    kind = _classify_event(stream, event)
    rejection_checks = {
        "no_vehicle": model is None,
        "no_location": location is None,
        "bad_location": lat is None,
        "not_free" if stream == "driver" else "bad_drivers": kind is None,
    }
    outcome = next(
        (reason for reason, failed in rejection_checks.items() if failed), "counted"
    )
    return outcome, epoch_second, model, lat, lng, kind


def _grid_index(u, level):
    s = math.sqrt(1 + 3 * u) / 2 if u >= 0 else 1 - math.sqrt(1 - 3 * u) / 2
    return min(int(s * 2**level), 2**level - 1)


def _get_nested_field(value, *path):
    for key in path:
        if isinstance(key, int):
            value = value[key] if isinstance(value, list) and value else None
        else:
            value = value.get(key) if isinstance(value, dict) else None
    return value


def _parse_number(value):
    is_number = (
        type(value) in (int, Decimal)
        or isinstance(value, str)
        and _NUMBER.fullmatch(value)
    )
    return (
        Decimal(value) if is_number and math.isfinite(float(Decimal(value))) else None
    )


def _parse_event_second(stream, event):
    if stream != "driver":
        field_name, ticks_per_second = (
            ("created_at", 10**3) if stream == "trip" else ("createdAt", 10**9)
        )
        ticks = _parse_number(event.get(field_name))
        return None if ticks is None else math.floor(ticks) // ticks_per_second
    text = _get_nested_field(event, "body", "lastUpdatedAt")
    if not isinstance(text, str) or not _TIMESTAMP_PATTERN.fullmatch(text):
        return None
    try:
        return calendar.timegm(
            datetime.datetime(*map(int, re.findall(r"\d+", text))).timetuple()
        )
    except ValueError:
        return None


def _classify_event(stream, event):
    if stream == "trip":
        return "trip"
    if stream == "driver":
        is_free = (
            _get_nested_field(event, "body", "shiftIn")
            and _get_nested_field(event, "body", "status") == "F"
        )
        return "free" if is_free else None
    available_drivers = _get_nested_field(event, "body", "availableDrivers")
    if available_drivers is None or available_drivers == []:
        return "zero"
    return "nonzero" if isinstance(available_drivers, list) else None
