"""Readers for the stored tables, with schema validation.

A table is specified either by its Parquet path or as `table:<name>` for a table in the session's
catalog, which covers any warehouse that Spark is connected to.
"""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.operators.skew import ensure_parallelism
from hailgrid.schemas import (
    ARCHIVE_SCHEMA,
    CATALOG_PREFIX,
    LOAD_SCHEMA,
    MESSAGE_COLUMNS,
    RATIO_SCHEMA,
    TRIP_UPDATE_SCHEMA,
    VERSION_SCHEMA,
    WAREHOUSE_NAMES,
    validate_schema,
    create_empty_df,
)
from hailgrid.sources import hadoop


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read an append-only totals table."""
    return read_table(spark, path, VERSION_SCHEMA)


def read_ratios(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the ratio store. With no path it is empty, so every cell uses the default ratio."""
    return (
        read_table(spark, path, RATIO_SCHEMA)
        if path
        else create_empty_df(spark, RATIO_SCHEMA)
    )


def read_trip_updates(spark: SparkSession, path: str) -> DataFrame:
    """Read the trip feed's follow-up messages, which record the outcome of each request."""
    return read_table(spark, path, TRIP_UPDATE_SCHEMA)


def read_load(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of messages tagged with their `stream`, in the feed readers' output schema."""
    return ensure_parallelism(
        read_table(spark, path, LOAD_SCHEMA).select("stream", *MESSAGE_COLUMNS)
    )


def read_archive_table(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive stored as a table with one row per file."""
    return ensure_parallelism(read_table(spark, path, ARCHIVE_SCHEMA))


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet or catalog table and validate it against the DDL `schema`."""
    if path.startswith(CATALOG_PREFIX):
        return validate_schema(
            _normalize_column_names(spark.table(path.removeprefix(CATALOG_PREFIX))),
            schema,
        )
    if (names := hadoop.list_child_names(spark, path)) and all(
        name[0] in "._" for name in names
    ):
        # An empty partitioned table has no data files to infer the schema from.
        return create_empty_df(spark, schema)
    return validate_schema(_normalize_column_names(spark.read.parquet(path)), schema)


def _normalize_column_names(df: DataFrame) -> DataFrame:
    """Map warehouse-specific column names to the library's names and lowercase the rest."""
    column_mapping = {
        warehouse_name: library_name
        for library_name, warehouse_name in WAREHOUSE_NAMES.items()
    }
    return df.toDF(*(column_mapping.get(name, name.lower()) for name in df.columns))
