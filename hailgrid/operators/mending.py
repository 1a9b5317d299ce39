"""Repair malformed messages whose intended content is unambiguous.

Repairs only rewrite the payload text. The strict decoder then validates the result, so a
misapplied repair can never let an invalid message through.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    regexp_replace,
    translate,
    try_parse_json,
    when,
)

from hailgrid.functions.columns import case_when, with_columns_no_pushdown
from hailgrid.operators import decode, quality
from hailgrid.options import EventRules
from hailgrid.schemas import MESSAGE_COLUMNS

_SINGLE_QUOTED_OBJECT = r"""^\s*\{\s*'[^"]*\z"""
_ARRAY_WRAPPER = r"(?s)^\s*\[(.*)\]\s*\z"
_LENIENT_UTC_TIMESTAMP = r'("lastUpdatedAt"\s*:\s*"\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(?:\.\d+)?(?:Z|\+00:00)?"'
_COORDINATE_WITH_COMMA = r'("(?:lat|lng)"\s*:\s*"-?\d+),(\d+")'


def repair_messages(decoded: DataFrame, rules: EventRules = EventRules()) -> DataFrame:
    """Repair malformed messages and return those that become valid, including redeliveries.

    Each row has the repaired `payload`, the original rejection `reason`, the names of the applied
    `repairs`, and the new `outcome`.
    """
    messages = decoded.filter(quality.is_flawed()).selectExpr(
        "stream", *MESSAGE_COLUMNS, "outcome AS reason", "array() AS repairs"
    )
    for repair_name, repair_expr in _build_repair_expressions(rules).items():
        applied_repair = when(col("repaired") != col("payload"), repair_name)
        messages = messages.withColumn(
            "repaired", coalesce(repair_expr, "payload")
        ).withColumns(
            {
                "payload": col("repaired"),
                "repairs": concat("repairs", array(applied_repair)),
            }
        )
    with_repair_names = with_columns_no_pushdown(
        messages, {"repairs": array_join("repairs", " ")}
    )
    valid_messages = decode.decode(
        with_repair_names.filter("repairs != ''"), rules
    ).filter(~quality.is_flawed())
    return valid_messages.select(
        "stream", *MESSAGE_COLUMNS, "reason", "repairs", "outcome"
    )


def build_repair_report(repaired_messages: DataFrame) -> DataFrame:
    """Return one row per message from `repair_messages`, with its number of `deliveries`."""
    group_columns = ("stream", "message_id", "reason", "repairs", "outcome", "payload")
    return repaired_messages.groupBy(*group_columns).agg(count("*").alias("deliveries"))


def _build_repair_expressions(rules: EventRules) -> dict[str, Column]:
    """Map each repair name to an expression for the repaired `payload`.

    Repairs are ordered from the outer encoding to individual fields. Where a repair does not
    apply, it yields null or the unchanged payload.
    """
    payload = col("payload")
    is_non_object = col("reason") == "not_object"
    is_json_string = is_non_object & payload.rlike(r'^\s*"')
    type_repairs = {
        stream: _normalize_event_type(event_type)
        for stream, event_type in rules.event_types.items()
    }
    return {
        "single_quotes": when(
            payload.rlike(_SINGLE_QUOTED_OBJECT), translate(payload, "'", '"')
        ),
        "double_encoding": when(
            is_json_string, try_parse_json(payload).try_cast("string")
        ),
        "list_wrapping": when(
            is_non_object, regexp_replace(payload, _ARRAY_WRAPPER, "$1")
        ),
        "type_spelling": case_when("stream", type_repairs),
        "clock_form": regexp_replace(payload, _LENIENT_UTC_TIMESTAMP, '$1T$2Z"'),
        "decimal_comma": regexp_replace(payload, _COORDINATE_WITH_COMMA, "$1.$2"),
    }


def _normalize_event_type(event_type: str) -> Column:
    """Rewrite the payload's type to `event_type` if it differs only in case or space padding."""
    pattern = rf'("type"\s*:\s*") *(?i:{re.escape(event_type)}) *"'
    return regexp_replace(
        "payload", pattern, "$1" + re.sub(r"(.)", r"\\\1", event_type) + '"'
    )
