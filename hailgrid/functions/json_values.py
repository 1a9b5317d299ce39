"""Strict parsing of schemaless JSON.

Spark's built-in parsers are lenient: they ignore trailing content after the first value, and casts
coerce 1 to "1" and true to 1.0. These helpers return null for any value that is not of the
requested JSON type, so one malformed field never affects another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    isnull,
    lit,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from hailgrid.functions.columns import finite_or_null, with_columns_no_pushdown

_NUMBER_PATTERN = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
_FALSY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# The input is parsed as the first element of an array and accepted only if this sentinel is the
# second, which rules out trailing content. The array's field name is chosen to avoid collisions
# with the input.
_END_SENTINEL = 7_046_029_254_386_353_131
_LIST_FIELD = f"list{_END_SENTINEL}"


def parse_json_object(df: DataFrame, json_col: str, fields_ddl: str) -> DataFrame:
    """Parse `json_col` with the schema `fields_ddl`, whose leaf types are string or variant.

    Adds `is_json` and the struct `members`, which is null unless the input is a JSON object.
    `from_json` is the fast path, since it skips undeclared fields. It cannot distinguish syntax
    errors from schema mismatches, so records that it rejects are reparsed as variants.
    """
    element_type = f"struct<{fields_ddl}, end_mark: bigint>"
    sentinel = f'{{"end_mark":{_END_SENTINEL}}}'
    fast_parse = _parse_with_sentinel(json_col, element_type, sentinel)
    fallback_parse = try_parse_json(_wrap_with_sentinel(json_col, sentinel)).try_cast(
        f"array<{element_type}>"
    )
    wrapper_array = when(isnull("_quick.misfit"), col("_quick")[_LIST_FIELD]).otherwise(
        fallback_parse
    )
    is_json = expr(f"get(_list, 1).end_mark <=> {_END_SENTINEL}")
    output_columns = {"is_json": is_json, "members": when(is_json, col("_list")[0])}
    parsed_df = df.withColumn("_quick", fast_parse).withColumn("_list", wrapper_array)
    return with_columns_no_pushdown(parsed_df, output_columns).drop("_quick", "_list")


def parse_json_array(df: DataFrame, json_col: str) -> DataFrame:
    """Add `elements`: `json_col` parsed as an array of variants, or null if not a JSON array."""
    parsed_df = df.withColumn(
        "_parsed",
        _parse_with_sentinel(json_col, "array<variant>", f"[{_END_SENTINEL}]"),
    )
    wrapper_array = col("_parsed")[_LIST_FIELD]
    sentinel = get(get(wrapper_array, 1), 0).try_cast("bigint")
    elements = when(
        isnull("_parsed.misfit") & (sentinel == _END_SENTINEL), wrapper_array[0]
    )
    return with_columns_no_pushdown(parsed_df, {"elements": elements}).drop("_parsed")


def get_field(value: Column, path: str) -> Column:
    """Return the variant at `path`, or null if the path traverses a null or the wrong type."""
    return try_variant_get(value, path, "variant")


def has_value(json_col: Column | str, path: Column) -> Column:
    """Check for a non-null value at `path`. This parses the JSON string, so use it sparingly."""
    return try_variant_get(try_parse_json(json_col), path, "string").isNotNull()


def is_true(value: Column) -> Column:
    """Check whether a variant is the JSON literal true."""
    return to_json(value).eqNullSafe("true")


def is_truthy(value: Column) -> Column:
    """Return false for a missing variant, null, false, 0 or an empty string, array or object."""
    return ~coalesce(to_json(value), lit("null")).isin(*_FALSY_VALUES)


def text(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Return a variant's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_string(value: Column) -> Column:
    """Cast a string or integer variant to a string; return null for other types."""
    value_type = schema_of_variant(value)
    is_oversized_integer = (
        value_type.like("DECIMAL(%,0)") & value.try_cast("bigint").isNull()
    )
    return when(
        value_type.isin("STRING", "BIGINT") | is_oversized_integer,
        value.try_cast("string"),
    )


def as_numeric_string(value: Column) -> Column:
    """Return the text of a JSON number or of a string in JSON number syntax, otherwise null."""
    string_value = value.try_cast("string")
    return when(string_value.rlike(_NUMBER_PATTERN), string_value)


def as_double(value: Column) -> Column:
    """Cast a JSON number or numeric string to a double; return null if invalid or not finite."""
    return finite_or_null(as_numeric_string(value).cast("double"))


def _wrap_with_sentinel(json_col: str, sentinel: str) -> Column:
    return concat(lit("["), json_col, lit(f",{sentinel}]"))


def _parse_with_sentinel(json_col: str, element_type: str, sentinel: str) -> Column:
    """Parse the input and sentinel into a struct holding the wrapper array and `misfit`.

    `misfit` is the corrupt record field, and is null if every element matches `element_type`.
    """
    wrapped_json = concat(
        lit(f'{{"{_LIST_FIELD}":'), _wrap_with_sentinel(json_col, sentinel), lit("}")
    )
    return from_json(
        wrapped_json,
        f"{_LIST_FIELD} array<{element_type}>, misfit string",
        _STRICT_JSON_OPTIONS,
    )
