"""Spark session configuration and helpers for using the cluster's shared directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hailgrid.sources import hadoop

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Required for correct results.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These affect only performance and memory usage, so cluster-level values take precedence.
PREFERRED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cache compression cannot shrink payloads, but would still hash each one to pick an encoding.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Arrow batches are copied several times off-heap, so large strings need small batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Pre-aggregate a high-volume sender's rows into a few sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Static settings that must be set before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Use small row groups and check sizes from the first row so very large rows remain readable.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}


def build_session(
    master: str | None = None, extra_settings: dict | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("hailgrid")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map=_STARTUP_SETTINGS | (extra_settings or {})).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any unset preferred settings to an existing session.

    The session then uses UTC and keeps the last value of a duplicate JSON key.
    """
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hailgrid-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so the data survives executor loss."""
    spark = rows.sparkSession
    shared_dir = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table that is deleted when the application exits.

    Like `truncate_lineage`, but with compact storage, size statistics and column pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)
    hadoop.remove_on_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` in a temporary Parquet table that is deleted when the context exits.

    Prefer this to `cached` for rows with large strings. A cached partition holds a scan's entire
    decompressed output, and every action reads it in full. With a staged table, each task reads
    one compressed split and only the columns it needs.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "staged")
    try:
        rows.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        hadoop.remove(spark, path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession) -> int:
    """Return the parallelism for work that is compute-heavy for its size, such as Python loops."""
    return max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark) // 4
    )
