"""Archive writer that stores numbered JSON array files by stream, vehicle model and bucket."""

import logging
import re
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    json_array_length,
    lit,
    octet_length,
    unix_seconds,
)

from hailgrid.functions import archive_paths
from hailgrid.functions.arrow_rows import map_rows
from hailgrid.functions.canonical_json import canonical_json
from hailgrid.operators.skew import broadcast_if_small, join_skewed
from hailgrid.schemas import ARCHIVE_FOLDERS
from hailgrid.session import task_count
from hailgrid.sinks.table import BatchTable
from hailgrid.sources.archive_tree import read_archive_pieces
from hailgrid.sources.file_tree import FileTree

log = logging.getLogger(__name__)

# Tens of megabytes per file, which a single task can write quickly.
EVENTS_PER_FILE = 50_000

# Target payload size per task when numbering or writing events, small enough to sort in memory.
BYTES_PER_TASK = 64 << 20

# Minimum target slice size when salting a group for row numbering. Keeps the offsets table small.
EVENTS_PER_SLICE = 1024

GROUP_KEY = ("stream", "vehicle_model", "bucket_start", "publish_window")
EVENT_COLUMNS = (*GROUP_KEY, "message_id", "payload")

_MANIFEST_SCHEMA = (
    "stream string, vehicle_model string, bucket_start timestamp, publish_window timestamp, "
    "part bigint, file_path string, group_events bigint, event_count bigint"
)
_EVENTS_PER_CHUNK = 1024


class ArchiveWriter:
    """Archives events under `root`, grouped by stream, model, bucket and publish window.

    Each group is split into as few files as `events_per_file` allows, which are written in
    parallel. If it is None, each group is written to one file by a single task.

    File names are reserved in a manifest table before any file is written. A replayed flush or a
    retried task therefore reuses the same names and writes only the missing files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        manifest_path: str,
        events_per_file: int | None,
        folders: Mapping[str, str] = ARCHIVE_FOLDERS,
    ):
        if events_per_file is not None and events_per_file < 1:
            raise ValueError("events_per_file must be a positive whole number")
        self.spark = spark
        self.root = root
        self._most_events = events_per_file or 1 << 62
        self._tree = FileTree(spark, root)
        self._folder = archive_paths.build_safe_folder_path(folders)
        self._manifest = BatchTable(spark, manifest_path, _MANIFEST_SCHEMA)

    def flush(self, events_df: DataFrame, number: int) -> None:
        """Archive decoded events that have a vehicle model. The input is scanned more than once."""
        self.reserve_names(events_df, number)
        self.write_files(events_df, number)

    def reserve_names(self, events_df: DataFrame, number: int) -> None:
        """Reserve the next file numbers in each target folder. Only those folders are listed."""
        limit = self._most_events
        files_df = (
            events_df.groupBy(*GROUP_KEY)
            .agg(count("*").alias("group_events"))
            .selectExpr(
                "*", f"explode(sequence(1, (group_events - 1) DIV {limit} + 1)) AS part"
            )
            .selectExpr(
                "*",
                f"least({limit}, group_events - (part - 1) * {limit}) AS event_count",
            )
            .withColumn("folder", self._folder)
            .repartition(task_count(self.spark), "folder")
        )
        folder_window = Window.partitionBy("folder").orderBy(
            "publish_window", "vehicle_model", "part"
        )
        numbered_df = files_df.withColumn("place", F.row_number().over(folder_window))
        file_name = archive_paths.format_file_name(
            _max_file_number(self._tree, "folder") + col("place")
        )
        manifest_df = numbered_df.withColumn(
            "file_path", concat_ws("/", "folder", file_name)
        )
        self._manifest.append(manifest_df, number)

    def write_files(self, events_df: DataFrame, number: int) -> None:
        """Write any missing files reserved for these events, which must form complete groups.

        Events are serialized before the shuffle, while a hot group is still spread across all
        tasks. They are then sorted after their file's path row, so tasks only stream bytes out.
        """
        tree = self._tree
        manifest_df = self._manifest.read_batches(number)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            num_written = 0
            for file_key, group in groupby(_iter_chunks(batches), key=itemgetter(0)):
                _, is_event, path = next(group)
                if is_event:
                    raise LookupError(
                        f"no name is reserved for the events of {file_key}"
                    )
                chunks = map(itemgetter(2), group)
                if first_chunk := next(chunks, None):
                    num_written += tree.create(
                        path.decode(), _iter_json_array(first_chunk, chunks)
                    )
            yield pa.record_batch({"written": [num_written]})

        epoch_seconds = map(unix_seconds, ("bucket_start", "publish_window"))
        file_key = concat_ws(" ", "stream", "part", *epoch_seconds, "vehicle_model")
        num_tasks = self._tasks_for(events_df)
        assigned_df = self._with_part(events_df, manifest_df, num_tasks)
        serialized_df = assigned_df.withColumn("text", canonical_json("payload"))
        lines_df = (
            serialized_df.select(
                file_key.alias("file"), lit(True).alias("is_event"), "text"
            )
            .union(manifest_df.select(file_key, lit(False), "file_path"))
            .repartition(num_tasks, "file")
            .sortWithinPartitions("file", "is_event")
        )
        (num_written,) = (
            lines_df.mapInArrow(write_partition, "written bigint")
            .agg(F.sum("written"))
            .first()
        )
        log.info("added %d files to %s", num_written or 0, self.root)

    def files(self) -> DataFrame:
        """Return the manifest of all flushes, with each file's group, `part` and `event_count`."""
        return self._manifest.read()

    def recount(self) -> DataFrame:
        """Read the archive back and count the events in each JSON file as `stored_events`."""
        chunks_df = read_archive_pieces(self.spark, self.root).filter(
            "endswith(file_path, '.json')"
        )
        stored_events = F.sum(json_array_length("file_text")).alias("stored_events")
        return chunks_df.groupBy("file_path").agg(stored_events)

    def _tasks_for(self, events_df: DataFrame) -> int:
        """Scale the task count with the total payload size to limit the data per task."""
        (total_bytes,) = events_df.agg(F.sum(octet_length("payload"))).first()
        return max(task_count(self.spark), (total_bytes or 0) // BYTES_PER_TASK + 1)

    def _with_part(
        self, events_df: DataFrame, manifest_df: DataFrame, num_tasks: int
    ) -> DataFrame:
        """Assign each event to a `part` of its group, deterministically across retries.

        Large groups are salted into slices whose rows are numbered in parallel. Only the slice
        counts are summed in a single task. This shuffles payloads once, into `num_tasks` partitions.
        """
        single_part_df = events_df.select(*EVENT_COLUMNS).withColumn(
            "part", lit(1).cast("bigint")
        )
        split_groups_df = manifest_df.filter("part = 2")
        if split_groups_df.isEmpty():
            return single_part_df
        slice_size = max(self._most_events, EVENTS_PER_SLICE)
        num_slices_expr = f"group_events DIV {slice_size} AS slices"
        large_groups_df = split_groups_df.filter(
            f"group_events > {slice_size}"
        ).selectExpr(*GROUP_KEY, num_slices_expr)
        joined_df = join_skewed(
            single_part_df, broadcast_if_small(large_groups_df), GROUP_KEY, "left"
        )
        salted_df = joined_df.withColumn(
            "slice", expr("pmod(xxhash64(message_id), slices)")
        )
        slice_key = (*GROUP_KEY, "slice")
        is_large = isnotnull("slices")

        offset = F.sum("count").over(
            Window.partitionBy(*GROUP_KEY).orderBy("slice")
        ) - col("count")
        offsets_df = (
            salted_df.filter(is_large)
            .groupBy(*slice_key)
            .count()
            .select(*slice_key, offset.alias("before"))
        )
        # If a full slice fits in one file, only large groups need more than one file.
        may_split = is_large | lit(self._most_events < slice_size)
        with_offsets_df = join_skewed(
            salted_df.filter(may_split),
            broadcast_if_small(offsets_df),
            slice_key,
            "left",
        )
        row_number = F.row_number().over(
            Window.partitionBy(*slice_key).orderBy("message_id", "payload")
        )
        part = expr(f"(coalesce(before, 0) + place - 1) DIV {self._most_events} + 1")
        split_df = (
            with_offsets_df.repartition(num_tasks, *slice_key)
            .withColumn("place", row_number)
            .withColumn("part", part)
        )
        return (
            salted_df.filter(~may_split)
            .select(*single_part_df.columns)
            .union(split_df.select(*single_part_df.columns))
        )


def write_tree(files_df: DataFrame, root: str) -> int:
    """Write each `file_text` to its `file_path` under `root` and return the number of new files."""
    tree = FileTree(files_df.sparkSession, root)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for path, content in rows:
            yield (tree.create(path, [content]),)

    contents_df = files_df.selectExpr("file_path", "CAST(file_text AS binary)")
    return (
        map_rows(contents_df, write_partition, "is_new boolean")
        .filter("is_new")
        .count()
    )


def _max_file_number(tree: FileTree, folder_col: str) -> Column:
    """Return the highest existing file number in each folder, or -1 if there is none.

    Using the file count instead would reuse a name whenever the numbering has a gap.
    """
    file_name_regex = re.compile(rf"/{archive_paths.FILE_NAME_PATTERN}\Z")

    def get_max_number(path: str) -> int:
        matches = map(file_name_regex.search, tree.children(path))
        return max((int(match[1]) for match in matches if match), default=-1)

    def look_up_max_numbers(folders: pa.Array) -> pa.Array:
        paths = folders.to_pylist()
        max_by_path = {path: get_max_number(path) for path in set(paths)}
        return pa.array([max_by_path[path] for path in paths], pa.int64())

    return arrow_udf(look_up_max_numbers, "bigint").asNondeterministic()(folder_col)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bool, bytes]]:
    """Yield (file, is_event, text), where text is a file path or a chunk of joined event lines."""
    for batch in batches:
        for start in range(0, len(batch), _EVENTS_PER_CHUNK):
            chunk = pa.table(batch.slice(start, _EVENTS_PER_CHUNK))
            indexed = chunk.append_column("row", pa.array(range(len(chunk))))
            groups = indexed.group_by(["file", "is_event"], use_threads=False)
            groups = groups.aggregate([("row", "min"), ("text", "list")]).sort_by(
                "row_min"
            )
            texts = pc.binary_join(
                groups["text_list"].cast(pa.list_(pa.binary())), b",\n"
            )
            yield from zip(
                *(c.to_pylist() for c in (groups["file"], groups["is_event"], texts))
            )


def _iter_json_array(
    first_chunk: bytes, remaining_chunks: Iterator[bytes]
) -> Iterator[bytes]:
    yield b"[\n" + first_chunk
    for chunk in remaining_chunks:
        yield archive_paths.FRAGMENT_SEPARATOR.encode() + chunk
    yield b"\n]\n"
