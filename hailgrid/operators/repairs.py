"""Repairs for malformed keys, ratio entries and archive files written by earlier runs."""

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    left,
    lit,
    struct,
    when,
)

from hailgrid.functions import clock, s2
from hailgrid.functions.columns import finite_or_null, with_columns_no_pushdown
from hailgrid.operators import archive, counts, versions
from hailgrid.schemas import COUNT_COLUMNS, STORED_KEY

_ARRAY_START = re.compile(r"[ \t\r\n]*\[[ \t\r\n]*")
_SEPARATOR = re.compile(r"[ \t\r\n]*,[ \t\r\n]*")


def find_malformed_keys(stored_versions: DataFrame) -> DataFrame:
    """Return the malformed stored keys that reports exclude, each with its repaired key.

    Handles year-first labels, cell tokens and padded cell ids. The `action` is "rename" by default,
    "merge" if the repaired key already exists, or "discard" if the key cannot be repaired.
    """
    label = col("bucket_label")
    cell = col("cell_id")
    bucket_time = coalesce(
        clock.parse_label(label), clock.parse_year_first_label(label)
    )
    parsed = stored_versions.withColumns(
        {"time": bucket_time, "cell": s2.parse_cell_id_or_token(cell)}
    )
    repaired_columns = {
        "repaired_label": when(
            clock.is_bucket_start("time"), clock.bucket_label("time")
        ),
        "repaired_cell_id": s2.cell_id("cell"),
    }
    is_valid = "bucket_label <=> repaired_label AND cell_id <=> repaired_cell_id"
    malformed = with_columns_no_pushdown(parsed, repaired_columns).filter(
        f"NOT ({is_valid})"
    )
    repaired_key = [*repaired_columns, "vehicle_model"]
    stored_keys = stored_versions.select(*STORED_KEY).distinct().toDF(*repaired_key)
    action = (
        when(isnull("repaired_label") | isnull("repaired_cell_id"), "discard")
        .when(col("is_stored"), "merge")
        .otherwise("rename")
    )
    return (
        versions.get_current_rows(malformed, carried=list(repaired_columns))
        .fillna(0, list(COUNT_COLUMNS))
        .join(stored_keys.withColumn("is_stored", lit(True)), repaired_key, "left")
        .select(
            *STORED_KEY,
            *repaired_columns,
            action.alias("action"),
            counts.total_count().alias("events"),
        )
    )


def clean_ratio_store(store: DataFrame) -> DataFrame:
    """Deduplicate the ratio store to one entry per valid cell, keyed by its canonical id.

    Each cell keeps its currently effective entry. An entry is `recovered` from a token or a padded
    id only if the cell has no such entry.
    """
    parsed = with_columns_no_pushdown(
        store, {"cell": s2.parse_cell_id_or_token(col("cell_id"))}
    )
    is_recovered = (s2.cell_id("cell") != col("cell_id")).alias("recovered")
    return (
        parsed.filter(isnotnull("cell") & finite_or_null(col("ratio")).isNotNull())
        .groupBy("cell")
        .agg(
            F.min(struct(is_recovered, "entity_id", "ratio")).alias("kept"),
            (count("*") - 1).alias("dropped_entries"),
        )
        .select(
            "kept.entity_id",
            s2.cell_id("cell").alias("cell_id"),
            "kept.ratio",
            "kept.recovered",
            "dropped_entries",
        )
    )


def repair_truncated_files(archive_files: DataFrame) -> DataFrame:
    """Trim unreadable archive files to their leading complete elements and report `lost_bytes`."""
    unreadable_files = archive_files.filter(
        archive.file_problem() == "unreadable"
    ).select("file_path", "file_text")
    valid_prefix = left(
        "file_text", arrow_udf(_valid_prefix_lengths, "int")("file_text")
    )
    return unreadable_files.withColumn("whole", valid_prefix).selectExpr(
        "file_path",
        r"if(whole = '', '[', whole) || '\n]\n' AS file_text",
        "bigint(octet_length(file_text) - octet_length(whole)) AS lost_bytes",
    )


def _valid_prefix_lengths(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_valid_prefix_length(text) for text in texts.to_pylist()], pa.int32()
    )


def _valid_prefix_length(text: str) -> int:
    """Return the character offset where a malformed JSON array's last complete element ends."""
    # `int` rejects NaN and Infinity, which Python's decoder would otherwise accept.
    decoder = json.JSONDecoder(parse_constant=int)
    length, delimiter = 0, _ARRAY_START.match(text)
    while delimiter:
        try:
            element, end = decoder.raw_decode(text, delimiter.end())
        except (ValueError, RecursionError):
            break
        delimiter = _SEPARATOR.match(text, end)
        # A number without a trailing separator may have been truncated.
        if delimiter or not isinstance(element, int | float):
            length = end
    return length
