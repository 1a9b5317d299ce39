"""Incrementally updated tables that hold a streaming job's state.

Events can arrive days late and must still be counted, so no watermark can bound this state and it
would grow indefinitely in Spark's state store. These tables are partitioned by date instead, and
each batch reads only the partitions it affects.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from hailgrid.functions.columns import zero_if_null
from hailgrid.operators.skew import broadcast_if_small
from hailgrid.session import truncate_lineage
from hailgrid.sinks.table import BatchTable


def collect_distinct_dates(df: DataFrame, date_col: str) -> list[datetime.date]:
    """Return the sorted distinct dates in `date_col`. Low cardinality makes them safe to collect."""
    return sorted(date for (date,) in df.select(date_col).distinct().collect())


class KeyedTable(BatchTable):
    """A table keyed by `key` and optionally partitioned by the column named in `date`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        date: str | None = None,
    ):
        super().__init__(spark, path, schema, partition_by=[date] if date else [])
        self.key = list(key)
        self.date = date

    def read_matching(
        self, df: DataFrame, join_keys: Sequence[str], before: int
    ) -> DataFrame:
        """Read rows from earlier batches that match `df` on `join_keys`, pruned to its dates."""
        previous_df = self.read(before, collect_distinct_dates(df, self.date))
        return previous_df.join(
            broadcast_if_small(df.select(*join_keys)), list(join_keys), "left_semi"
        )


class FirstSeenTable(KeyedTable):
    """A table that deduplicates across batches, keeping the first row seen for each key."""

    def add_new(self, df: DataFrame, batch_number: int) -> DataFrame:
        """Append and return rows whose keys are not in earlier batches. Expects one row per key."""
        if self.numbers(before=batch_number) and not self.has(batch_number):
            df = truncate_lineage(df)
            df = df.join(
                self.read_matching(df, self.key, batch_number), self.key, "left_anti"
            )
        self.append(df, batch_number)
        return self.read_batches(batch_number)


class UpsertTable(KeyedTable):
    """A merge-on-read table: batches append changed rows, and the latest row per key is current.

    Use `read_batches` for a batch's changes and `current` for the full snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        date: str | None = None,
    ):
        super().__init__(spark, path, f"{schema}, batch bigint", key, date)

    def upsert(self, df: DataFrame, batch_number: int) -> None:
        """Insert or update the rows in `df`. Expects one row per key."""
        self.append(
            df.withColumn("batch", lit(batch_number).cast("bigint")), batch_number
        )

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        if len(batch_numbers := self.numbers()) <= 1:
            return self.read_batches(*batch_numbers).drop("batch")
        return self._newest(self.read())

    def running_sums(
        self, increments_df: DataFrame, sum_cols: Sequence[str], batch_number: int
    ) -> DataFrame:
        """Add the totals stored before this batch to `sum_cols`. Expects one increment per key."""
        if not self.numbers(before=batch_number):
            return increments_df
        increments_df = truncate_lineage(increments_df)
        stored_df = self._newest(
            self.read_matching(increments_df, self.key, batch_number)
        )
        previous_df = stored_df.select(*self.key, struct(*sum_cols).alias("earlier"))
        totals = {
            name: col(name) + zero_if_null(f"earlier.{name}") for name in sum_cols
        }
        return (
            increments_df.join(previous_df, self.key, "left")
            .withColumns(totals)
            .drop("earlier")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        columns = [name for name in self.columns if name != "batch"]
        values = struct(*(name for name in columns if name not in self.key))
        latest_df = df.groupBy(*self.key).agg(max_by(values, "batch").alias("newest"))
        return latest_df.select(*self.key, "newest.*").select(*columns)
