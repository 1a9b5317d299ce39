"""General-purpose column helpers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

# Sums of doubles depend on the order of addition, so they are compared at this many decimals.
COMPARED_DECIMALS = 6


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but block predicate pushdown so each column is evaluated once per row.

    Spark pushes a filter below a projection by copying the projected expressions into it, which
    would reparse a payload for every reference. Filters cannot be pushed through a generator's
    output, so the values are passed through a one-row `inline`. That also starts a new method in
    the generated code, which matters because the JVM does not JIT-compile methods over 8,000 bytes.
    """
    struct_fields = ", ".join(f"`{name}`" for name in columns)
    passthrough_columns = [f"`{name}`" for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).selectExpr(
        *passthrough_columns, f"inline(array(struct({struct_fields})))"
    )


def case_when(key_col: str, cases: Mapping[str, Column | str]) -> Column:
    """Build a CASE expression that looks up `key_col` in `cases`; unmatched values give null."""
    (first_key, first_result), *remaining_cases = cases.items()
    value = col(key_col)
    case_expr = when(value == first_key, first_result)
    for key, result in remaining_cases:
        case_expr = case_expr.when(value == key, result)
    return case_expr


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def round_for_comparison(value: Column | str) -> Column:
    """Round a sum of doubles so that summation order does not affect comparisons."""
    return F.round(value, COMPARED_DECIMALS)


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows that match `condition`, counting other rows as 0."""
    value = col(value) if isinstance(value, str) else value
    return F.sum(when(condition, value).otherwise(0))
