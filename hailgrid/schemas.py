"""Names and schemas shared by the feeds, stores and jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DRIVER, PASSENGER, TRIP = STREAMS = ("driver", "passenger", "trip")

# The payload `type` value that identifies each stream's events, and the stream's archive directory.
EVENT_TYPES = {
    DRIVER: "DriverStatusChanged",
    PASSENGER: "driver_requested",
    TRIP: "trip_created",
}
ARCHIVE_FOLDERS = {
    DRIVER: "driver-events",
    PASSENGER: "passenger-events",
    TRIP: "trip-events",
}

# The four count columns and the event kind that increments each.
FREE_DRIVER_COUNT = "free_driver_count"
ZERO_OPEN_COUNT = "app_open_count_zero_vehicles"
NONZERO_OPEN_COUNT = "app_open_count_nonzero_vehicles"
TRIP_REQUEST_COUNT = "trip_request_count"
COUNT_COLUMN_BY_KIND = {
    "free": FREE_DRIVER_COUNT,
    "zero": ZERO_OPEN_COUNT,
    "nonzero": NONZERO_OPEN_COUNT,
    "trip": TRIP_REQUEST_COUNT,
}
COUNT_COLUMNS = (
    FREE_DRIVER_COUNT,
    ZERO_OPEN_COUNT,
    NONZERO_OPEN_COUNT,
    TRIP_REQUEST_COUNT,
)
MEASURE_COLUMNS = (*COUNT_COLUMNS, "demand", "supply")

# The composite key is (cell, bucket, vehicle model). Jobs use typed columns, the totals table
# stores strings, and reports use a string cell ID with a timestamp column.
KEY = ("cell", "bucket_start", "vehicle_model")
STORED_KEY = ("bucket_label", "cell_id", "vehicle_model")
REPORT_KEY = ("cell_id", "bucket_start", "vehicle_model")

KEY_SCHEMA = "cell bigint, bucket_start timestamp, vehicle_model string"
STORED_KEY_SCHEMA = "bucket_label string, cell_id string, vehicle_model string"
REPORT_KEY_SCHEMA = "cell_id string, bucket_start timestamp, vehicle_model string"
COUNTS_SCHEMA = ", ".join(f"{column} bigint" for column in COUNT_COLUMNS)
MEASURES_SCHEMA = f"{COUNTS_SCHEMA}, demand double, supply bigint"

MESSAGE_COLUMNS = ("message_id", "publish_time", "sender_id", "payload")
MESSAGE_SCHEMA = (
    "message_id bigint, publish_time timestamp, sender_id bigint, payload string"
)
LOAD_SCHEMA = f"stream string, {MESSAGE_SCHEMA}"

VERSION_COLUMNS = ("insertion_time", *STORED_KEY, *MEASURE_COLUMNS)
VERSION_SCHEMA = f"insertion_time bigint, {STORED_KEY_SCHEMA}, {MEASURES_SCHEMA}"

# Prefix that distinguishes a catalog table name from a path where either is accepted.
CATALOG_PREFIX = "table:"

# Maps totals columns to their names in the warehouse table that dashboards query.
WAREHOUSE_NAMES = {name: name.upper() for name in VERSION_COLUMNS} | {
    "bucket_label": "TIMESTAMP"
}

RATIO_SCHEMA = "entity_id bigint, cell_id string, ratio double"
TRIP_UPDATE_SCHEMA = (
    "message_id bigint, publish_time timestamp, request_id string, trip_id bigint, status string, "
    "status_time timestamp"
)
ARCHIVE_SCHEMA = "file_path string, written_at timestamp, file_text string"


class SchemaMismatchError(ValueError):
    """Raised when a stored table is missing a column or has a column of the wrong type."""


def validate_schema(df: DataFrame, schema: str) -> DataFrame:
    """Check that `df` has every column in the DDL `schema` with the declared type, and return it."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")
