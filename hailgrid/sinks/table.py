"""Output tables, written by Spark as plain Parquet folders that any Parquet reader can read.

Spark's `overwrite` mode deletes existing data before the new rows are written, even if the path is
mistyped. These tables never delete data. Replaced files and leftovers from failed writes move to
`_replaced`, which readers ignore because of its leading underscore.
"""

import datetime
import re
import uuid
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hailgrid.operators.skew import rebalance_for_write
from hailgrid.schemas import create_empty_df
from hailgrid.sources import hadoop

_CHANGE_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")
_BATCH_PREFIX = "batch_id="


def filter_data_file_names(names: Iterable[str]) -> list[str]:
    """Return only the names of Spark part files and partition folders."""
    return [name for name in names if re.match(r"part-|[A-Za-z]\w*=", name)]


class _ParquetFolder:
    """Base class for Parquet tables.

    Rows are rebalanced by the partition columns on write. Disable `gather` if the caller has
    already done so.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.partition_by = tuple(partition_by)
        self.gather = gather

    def _names(self, folder: str = "") -> list[str]:
        return hadoop.list_child_names(self.spark, f"{self.path}/{folder}")

    def _write(self, df: DataFrame, folder: str) -> None:
        df = df.selectExpr(*self.columns)
        if self.partition_by and self.gather:
            df = rebalance_for_write(df, self.partition_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self.partition_by).mode("append").parquet(
            f"{self.path}/{folder}"
        )

    def _load(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.option("basePath", self.path).schema(self.schema)
        return reader.parquet(*(f"{self.path}/{f}" for f in folders)).selectExpr(
            *self.columns
        )

    def _move(self, source: str, target: str) -> None:
        hadoop.move(self.spark, f"{self.path}/{source}", f"{self.path}/{target}")

    def _set_aside(self, names: Iterable[str]) -> None:
        backup_folder = f"_replaced/{uuid.uuid4().hex}"
        for name in names:
            self._move(name, f"{backup_folder}/{name}")


class Table(_ParquetFolder):
    """A table that batch jobs overwrite in full or by partition. Supports one writer at a time.

    New rows are fully staged before any existing file is moved, and the next write completes an
    interrupted swap. Applied change IDs are recorded, which makes changes with an ID idempotent.
    """

    def read(self) -> DataFrame:
        return self._load([""] if filter_data_file_names(self._names()) else [])

    def replace(self, df: DataFrame, change_id: str | None = None) -> None:
        """Overwrite the entire table with `df`, which may be derived from the table itself."""
        if change_id is None and not self._names():
            self._write(df, "")
        else:
            self._change(df, "all", change_id or uuid.uuid4().hex)

    def replace_partitions(self, df: DataFrame, change_id: str) -> None:
        """Like `replace`, but overwrite only the top-level partitions present in `df`."""
        self._change(df, "partitions", change_id)

    def has_applied(self, change_id: str) -> bool:
        if not _CHANGE_ID.fullmatch(change_id):
            raise ValueError(
                f"an id takes letters, digits, _ and - only, not {change_id!r}"
            )
        self._swap_in_staged()
        return change_id in self._names("_applied")

    def _change(self, df: DataFrame, scope: str, change_id: str) -> None:
        if not self.has_applied(change_id):
            self._write(df, f"_staged/{scope}.{change_id}")
            self._swap_in_staged()

    def _swap_in_staged(self) -> None:
        for name in self._names("_staged"):
            staging_folder, (scope, change_id) = f"_staged/{name}", name.split(".")
            staged_names = self._names(staging_folder)
            if "_SUCCESS" not in staged_names:
                self._set_aside([staging_folder])
                continue
            if "_room_made" not in staged_names:
                existing_names = filter_data_file_names(self._names())
                self._set_aside(
                    old
                    for old in existing_names
                    if scope == "all" or old in staged_names
                )
                hadoop.make_folder(
                    self.spark, f"{self.path}/{staging_folder}/_room_made"
                )
            for new in filter_data_file_names(staged_names):
                self._move(f"{staging_folder}/{new}", new)
            self._move(staging_folder, f"_applied/{change_id}")


class BatchTable(_ParquetFolder):
    """A table that a streaming job appends to, with one `batch_id=N` folder per batch.

    Batches that are already committed are skipped, so replays are idempotent.
    """

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self._finished: dict[int, list[str]] = {}

    def append(self, df: DataFrame, number: int) -> None:
        if not self.has(number):
            folder = f"{_BATCH_PREFIX}{number}"
            self._set_aside([folder] if self._names(folder) else [])
            self._write(df, folder)

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the sorted committed batch numbers, optionally only those less than `before`."""
        for name in self._names():
            number = (
                int(name.removeprefix(_BATCH_PREFIX))
                if name.startswith(_BATCH_PREFIX)
                else None
            )
            if number is not None and number not in self._finished:
                if "_SUCCESS" in (child_names := self._names(name)):
                    self._finished[number] = filter_data_file_names(child_names)
        return sorted(
            number for number in self._finished if before is None or number < before
        )

    def has(self, number: int) -> bool:
        return number in self._finished or number in self.numbers()

    def read(
        self, before: int | None = None, dates: Collection[datetime.date] | None = None
    ) -> DataFrame:
        """Read all committed batches, or only those preceding batch `before`.

        For a date-partitioned table, `dates` prunes partitions before their files are listed.
        """
        if dates is None:
            return self.read_batches(*self.numbers(before))
        return self._load(self._folders_of(dates, self.numbers(before)))

    def read_batches(self, *batch_numbers: int) -> DataFrame:
        non_empty = (
            number
            for number in batch_numbers
            if self.has(number) and self._finished[number]
        )
        return self._load([f"{_BATCH_PREFIX}{number}" for number in non_empty])

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch of a table that stores a full snapshot per batch."""
        return self.read_batches(*self.numbers(before)[-1:])

    def dates(self, batch_numbers: Iterable[int]) -> list[datetime.date]:
        """Return the sorted dates in the given committed batches of a date-partitioned table."""
        partitions = {
            name for number in batch_numbers for name in self._finished[number]
        }
        return sorted(
            datetime.date.fromisoformat(name.partition("=")[2]) for name in partitions
        )

    def set_aside(
        self, dates: Collection[datetime.date], batch_numbers: Sequence[int]
    ) -> None:
        """Move the partitions for `dates` from the given committed batches to `_replaced`."""
        self._set_aside(self._folders_of(dates, batch_numbers))
        self._finished.clear()

    def _folders_of(
        self, dates: Collection[datetime.date], batch_numbers: Sequence[int]
    ) -> list[str]:
        partitions = {f"{self.partition_by[0]}={date}" for date in dates}
        return [
            f"{_BATCH_PREFIX}{n}/{name}"
            for n in batch_numbers
            for name in partitions & {*self._finished[n]}
        ]


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), gather: bool = True
) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the rows read back from storage."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
    table = Table(df.sparkSession, path, schema, partition_by, gather)
    table.replace(df)
    return table.read()
