"""A dataset folder containing the three feeds and the three stores under their standard names."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.operators import decode, versions
from hailgrid.options import EventRules, Feed, JobOptions
from hailgrid.schemas import STREAMS
from hailgrid.session import configure, new_scratch_path
from hailgrid.sinks.archive import write_tree
from hailgrid.sources import feeds, stores


class Dataset:
    """Reads the Parquet tables for `<stream>_messages`, `trip_updates` and the three stores.

    The stores are `cell_ratios`, `count_versions` and `archive_files`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def options(self) -> JobOptions:
        """Return job options for reading this dataset's feeds."""
        return JobOptions(tuple(Feed(s, self.path(f"{s}_messages")) for s in STREAMS))

    def messages(self, *streams: str) -> DataFrame:
        """Read raw messages from the given streams, or from all streams by default."""
        return feeds.read_messages(
            self.spark, self.options().reading(*streams or STREAMS).feeds
        )

    def decoded(self, *streams: str, rules: EventRules = EventRules()) -> DataFrame:
        return decode.decode(self.messages(*streams), rules)

    def ratios(self) -> DataFrame:
        return stores.read_ratios(self.spark, self.path("cell_ratios"))

    def versions(self) -> DataFrame:
        return stores.read_versions(self.spark, self.path("count_versions"))

    def trip_updates(self) -> DataFrame:
        return stores.read_trip_updates(self.spark, self.path("trip_updates"))

    def usable_totals(self) -> DataFrame:
        return versions.get_valid_current_rows(self.versions())

    def archive_files(self) -> DataFrame:
        return stores.read_archive_table(self.spark, self.path("archive_files"))

    def archive_tree(self) -> str:
        """Restore the archive table, unchanged, as a new folder tree and return its root."""
        root = new_scratch_path(self.spark, "archive")
        write_tree(self.archive_files(), root)
        return root
