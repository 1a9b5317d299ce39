"""Batch jobs that build, merge, compact, correct and export the totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, to_date

from hailgrid.functions.columns import zero_if_null
from hailgrid.operators import counts, decode, versions
from hailgrid.operators.ratios import with_ratio
from hailgrid.schemas import (
    CATALOG_PREFIX,
    COUNT_COLUMNS,
    MEASURE_COLUMNS,
    STORED_KEY,
    VERSION_COLUMNS,
    VERSION_SCHEMA,
    WAREHOUSE_NAMES,
)
from hailgrid.session import cached, truncate_lineage
from hailgrid.sinks.incremental import collect_distinct_dates
from hailgrid.sinks.table import Table, overwrite_table
from hailgrid.sinks.version_table import VersionTable
from hailgrid.sources import stores


def write_totals(events: DataFrame, ratio_store: DataFrame, output: str) -> DataFrame:
    """Aggregate events into one version per key, overwrite the table at `output` and return it."""
    return write_counts(
        counts.count_events(decode.filter_counted_events(events)), ratio_store, output
    )


def write_counts(
    key_counts: DataFrame, ratio_store: DataFrame, output: str
) -> DataFrame:
    """Like `write_totals`, but for event counts that are already aggregated by key."""
    totals = counts.compute_demand_supply(key_counts, ratio_store)
    timestamped = totals.withColumn("insertion_time", versions.insertion_time_after())
    return overwrite_table(timestamped.selectExpr(*VERSION_COLUMNS), output)


def backfill(decoded: DataFrame, ratio_store: DataFrame, output: str) -> DataFrame:
    """Backfill a new table with the versions that streaming these messages would have appended."""
    table = VersionTable(decoded.sparkSession, output)
    if table.appended.numbers():
        raise ValueError(f"{output} already holds versions")
    table.append(with_ratio(counts.count_windows(decoded), ratio_store), number=0)
    return table.appended.read()


class KeyedTotals:
    """A totals table with one row per key, partitioned by bucket date.

    Each load rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(
            spark, path, f"{VERSION_SCHEMA}, bucket_date date", ["bucket_date"]
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def fill_from(self, stored_versions: DataFrame) -> None:
        """Overwrite this table with the current rows of an append-only table."""
        current_rows = versions.get_current_rows(stored_versions)
        self._table.replace(
            current_rows.withColumn("bucket_date", versions.parse_label_date())
        )

    def merge(
        self, load_id: str, decoded: DataFrame, ratio_store: DataFrame
    ) -> DataFrame:
        """Merge a load of decoded messages into the totals. Idempotent per `load_id`.

        Returns the affected rows as of that load, each with its `action`, even on a rerun.
        """
        report_path = f"{self._table.path}/_loads/{load_id}"
        if self._table.has_applied(load_id):
            return decoded.sparkSession.read.parquet(report_path)
        load_totals = counts.compute_demand_supply(
            counts.count_events(decode.filter_counted_events(decoded)), ratio_store
        )
        with cached(
            load_totals.withColumn("bucket_date", to_date("bucket_start"))
        ) as increments:
            existing = versions.filter_by_dates(
                self.read(), collect_distinct_dates(increments, "bucket_date")
            )
            with cached(versions.merge_increments(existing, increments)) as merged:
                report_rows = merged.select(
                    *STORED_KEY, "action", "added_events", *MEASURE_COLUMNS
                )
                report = overwrite_table(
                    report_rows.filter("action IS NOT NULL"), report_path
                )
                self._table.replace_partitions(merged, load_id)
        return report


def compact(stored_versions: DataFrame, output: str) -> DataFrame:
    """Write one row per key to `output`, and report before and after counts per bucket date."""
    table = KeyedTotals(stored_versions.sparkSession, output)
    table.fill_from(stored_versions)
    counts_before = stored_versions.groupBy("bucket_label").count()
    return (
        counts_before.withColumn("bucket_date", versions.parse_label_date())
        .unionByName(table.read(), allowMissingColumns=True)
        .groupBy("bucket_date")
        .agg(
            F.sum("count").alias("rows_before"),
            count("insertion_time").alias("rows_after"),
            *(zero_if_null(F.sum(name)).alias(name) for name in COUNT_COLUMNS),
        )
    )


def restate(table: VersionTable, ratio_store: DataFrame) -> DataFrame:
    """Append and return a corrected version for each key with incorrect demand or supply."""
    corrections = truncate_lineage(
        versions.restate_demand_supply(table.current(), ratio_store)
    )
    table.append_corrections(corrections)
    return corrections.select(
        *STORED_KEY, "ratio", "old_demand", "old_supply", "demand", "supply"
    )


def restore_missing_counts(
    table: VersionTable, recount: DataFrame, ratio_store: DataFrame
) -> DataFrame:
    """Append and return a corrected version for each key with fewer events than in `recount`.

    Counts are never decreased, since some archive files may have been lost or expired.
    """
    minimum_counts = counts.compute_demand_supply(recount, ratio_store)
    corrections = truncate_lineage(
        versions.apply_minimum_counts(minimum_counts, table.current())
    )
    table.append_corrections(corrections)
    return corrections.select(*STORED_KEY, "missing_events", *MEASURE_COLUMNS)


def export(stored_versions: DataFrame, table_name: str) -> DataFrame:
    """Append any versions missing from the catalog table `table_name`, and return them.

    The table uses the column names in `WAREHOUSE_NAMES` and is created if it does not exist. Only
    missing rows are appended, so the export is idempotent and safe to retry after a partial failure.
    """
    spark = stored_versions.sparkSession
    missing = stored_versions.select(*VERSION_COLUMNS).distinct()
    if spark.catalog.tableExists(table_name):
        exported = stores.read_versions(spark, CATALOG_PREFIX + table_name)
        missing = missing.subtract(exported.select(*VERSION_COLUMNS).distinct())
    missing = truncate_lineage(missing)
    missing.withColumnsRenamed(WAREHOUSE_NAMES).write.mode("append").saveAsTable(
        table_name
    )
    return missing
