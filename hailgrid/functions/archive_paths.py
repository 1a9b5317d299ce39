"""Build and parse archive paths.

The current layout is `<stream folder>/<model>/<time>/<NN>.json` and the old layout is
`<stream folder>/<time>/<model>/<NN>.json`. Any other path is unrecognized.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    isnotnull,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    sha2,
    when,
)

from hailgrid.functions import clock
from hailgrid.functions.columns import case_when, with_columns_no_pushdown

FILE_NAME_PATTERN = r"([0-9]{2,9})\.json"

# Delimits the fragments of a large file: a comma padded with whitespace that no other writer is
# likely to emit. The file remains a single JSON array but can be read one fragment at a time.
FRAGMENT_SEPARATOR = "\t \t,\n"

# A model is invalid as a folder name if it exceeds this length, contains a NUL, or has a path
# segment that is empty, "." or "..", or looks like an escaped name or an archive file name.
_MAX_MODEL_BYTES = 255
_INVALID_MODEL_PATTERN = rf"(^|/)((\.{{0,2}}|{FILE_NAME_PATTERN})(/|\z)|%~)|\x00"


def build_folder_path(
    folders: Mapping[str, str],
    model_col: str = "vehicle_model",
    time_col: str = "bucket_start",
) -> Column:
    """Build the current-layout folder path for the row's `stream`, omitting an empty model."""
    model_segment = nullif(col(model_col), lit(""))
    return concat_ws(
        "/",
        case_when("stream", folders),
        model_segment,
        clock.format_bucket_path(time_col),
    )


def build_safe_folder_path(folders: Mapping[str, str]) -> Column:
    """Like `build_folder_path`, but hash any model that is not a valid folder name."""
    model = nullif(col("vehicle_model"), lit(""))
    is_invalid = (octet_length(model) > _MAX_MODEL_BYTES) | model.rlike(
        _INVALID_MODEL_PATTERN
    )
    model_segment = when(
        is_invalid, concat(lit("sha256-"), sha2(model, 256))
    ).otherwise(model)
    return concat_ws(
        "/",
        case_when("stream", folders),
        model_segment,
        clock.format_bucket_path("bucket_start"),
    )


def format_file_name(file_number: Column) -> Column:
    return format_string("%02d.json", file_number)


def with_path_parts(files_df: DataFrame, folders: Mapping[str, str]) -> DataFrame:
    """Add `stream`, `layout`, `path_model`, `path_time`, `folder` and `file_number`.

    All are parsed from `file_path`, and are null if the path is unrecognized.
    """
    stream_pattern = "|".join(map(re.escape, folders.values()))
    time_pattern = clock.PATH_PATTERN
    pattern = rf"^(({stream_pattern})/(?:([^/]+)/({time_pattern})|({time_pattern})/([^/]+)))/{FILE_NAME_PATTERN}\z"
    (
        folder,
        stream_folder,
        current_model,
        current_time,
        old_time,
        old_model,
        file_number,
    ) = (regexp_extract("file_path", pattern, group) for group in range(1, 8))
    path_time = clock.parse_path_time(concat(current_time, old_time))
    parsed_df = with_columns_no_pushdown(
        files_df, {"path_time": path_time, "_top": stream_folder}
    )
    parts = {
        "stream": case_when("_top", {name: stream for stream, name in folders.items()}),
        "layout": when(current_model == "", "old").otherwise("current"),
        "path_model": concat(current_model, old_model),
        "folder": folder,
        "file_number": file_number.try_cast("bigint"),
    }
    is_valid_path = isnotnull("path_time")
    path_columns = {name: when(is_valid_path, part) for name, part in parts.items()}
    return parsed_df.withColumns(path_columns).drop("_top")
