"""Path helpers that use the Spark session's Hadoop file systems and configuration."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names directly under `folder`, or an empty list if it is not a folder."""
    path, file_system = _get_path_and_filesystem(spark, folder)
    if not file_system.isDirectory(path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    # Fetching one string over Py4J is much faster than fetching thousands of objects.
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return [line.rpartition("/")[2] for line in listing.splitlines()]


def is_file(spark: SparkSession, location: str) -> bool:
    path, file_system = _get_path_and_filesystem(spark, location)
    return file_system.isFile(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    path, file_system = _get_path_and_filesystem(spark, location)
    return file_system.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    path, file_system = _get_path_and_filesystem(spark, folder)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    target_path, file_system = _get_path_and_filesystem(spark, target)
    file_system.mkdirs(target_path.getParent())
    source_path = spark._jvm.org.apache.hadoop.fs.Path(source)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"{source} cannot be moved to {target}")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify `location` with the session's default file system, unless it already has a scheme."""
    path, file_system = _get_path_and_filesystem(spark, location)
    return file_system.makeQualified(path).toString()


def mount_folder(spark: SparkSession, folder: str) -> str:
    """Mount `folder` in a new session-scoped ViewFs mount table and return its URI."""
    mount_table = f"store-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    path, file_system = _get_path_and_filesystem(spark, folder)
    target = file_system.makeQualified(path).toUri().toString()
    spark.conf.set(f"fs.viewfs.mounttable.{mount_table}.link./bucket", target)
    return f"viewfs://{mount_table}/bucket"


def resolve_uri(spark: SparkSession, location: str) -> str:
    """Return the URI Spark would write to, applying the default file system and ViewFs mounts."""
    path, file_system = _get_path_and_filesystem(spark, location)
    path = file_system.makeQualified(path)
    missing_segments = []
    if path.toUri().getScheme() != "viewfs":
        return path.toString()
    while not file_system.exists(path):
        missing_segments.insert(0, path.getName())
        path = path.getParent()
    target = file_system.resolvePath(path).toString()
    if target.startswith("viewfs:"):
        raise ValueError(f"{location} is below no mount")
    return "/".join([target, *missing_segments])


def get_setting(spark: SparkSession, names: Iterable[str]) -> str | None:
    """Return the first non-empty value among the given Hadoop settings, or None."""
    hadoop_conf = _get_hadoop_conf(spark)
    return next(filter(None, map(hadoop_conf.getTrimmed, names)), None)


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete a folder. Only use this for folders created by the current run."""
    path, file_system = _get_path_and_filesystem(spark, location)
    file_system.delete(path, True)


def remove_on_exit(spark: SparkSession, location: str) -> None:
    """Mark a folder created by the current run for deletion when the application exits."""
    path, file_system = _get_path_and_filesystem(spark, location)
    file_system.deleteOnExit(path)


def _get_path_and_filesystem(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(_get_hadoop_conf(spark))


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()
