"""Schema inference for schemaless feeds.

No built-in function traverses arbitrarily nested JSON, and traversing every payload in Python would
be slow. Payloads differ mostly in their values, so masking the values reduces billions of payloads
to a few thousand distinct *skeletons*, and only those are traversed.
"""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    count,
    explode_outer,
    expr,
    regexp_replace,
)

from hailgrid.session import truncate_lineage

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}

# Each match starts where the previous one ended and consumes entire keys, so string contents are
# never mistaken for a value. Group 1 is the text before the value; group 2 is a string's quote.
_JSON_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NEXT_VALUE = rf'\G((?:[^"0-9-]++|"{_JSON_STRING_BODY}"\s*+:)*+)(?:("){_JSON_STRING_BODY}"|[0-9.eE+-]++)'


def infer_observed_schema(events: DataFrame) -> DataFrame:
    """List each field path and JSON type per stream, with frequency and first/last seen times."""
    skeletons = truncate_lineage(
        events.groupBy("stream", _mask_values("payload").alias("skeleton")).agg(
            count("*").alias("events"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
    )
    stream_totals = skeletons.groupBy("stream").agg(
        F.sum("events").alias("stream_events")
    )
    fields = arrow_udf(_extract_fields_batch, "array<array<string>>")("skeleton")
    return (
        skeletons.withColumn("member", explode_outer(fields))
        .groupBy(
            "stream", expr("member[0] AS json_path"), expr("member[1] AS json_type")
        )
        .agg(
            F.sum("events").alias("event_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .join(
            broadcast(stream_totals), "stream"
        )  # Safe to broadcast: only three streams.
        .selectExpr(
            "stream",
            "json_path",
            "json_type",
            "event_count",
            "event_count / stream_events AS share",
            "first_seen",
            "last_seen",
        )
    )


def _mask_values(payload_column: str) -> Column:
    """Replace every string value in valid JSON with "0" and every number with 0."""
    return regexp_replace(payload_column, _NEXT_VALUE, r"$1$2\0$2")


def _extract_fields_batch(skeletons: pa.Array) -> pa.Array:
    fields = [
        _extract_fields(json.loads(skeleton)) for skeleton in skeletons.to_pylist()
    ]
    return pa.array(fields, pa.list_(pa.list_(pa.string())))


def _extract_fields(payload: dict) -> list[tuple[bytes, str]]:
    """Return the distinct (path, JSON type) pairs in a payload."""
    fields = list(payload.items())
    for path, value in fields:
        if isinstance(value, dict):
            fields.extend([(f"{path}.{name}", child) for name, child in value.items()])
        elif isinstance(value, list):
            fields.extend([(f"{path}[]", child) for child in value])
    # A field name may contain an unpaired surrogate, which UTF-8 cannot encode.
    return list(
        {(path.encode(errors="replace"), _JSON_TYPES[type(v)]) for path, v in fields}
    )
