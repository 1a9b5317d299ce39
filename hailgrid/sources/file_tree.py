"""Access to explicitly named files under a root path, for use inside Spark tasks.

Spark's writers generate their own file names. When names matter, tasks use Arrow's file systems
instead, which cover mounted folders, HDFS, S3, GCS and Azure.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from hailgrid.sources import hadoop

ESCAPE_PREFIX = "%~"
_MAX_NAME_LENGTH = 255
_BLOCK_BYTES = 1 << 16

# File systems with atomic rename. On the others, a rename copies the whole file.
_RENAME_CAPABLE_FILESYSTEMS = ("local", "hdfs")

# Maps Arrow S3 options to the equivalent Hadoop settings.
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "role_arn": "assumed.role.arn",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


class FileTree:
    """Accesses files by slash-separated path under `root`, which is resolved as Spark would.

    Path segments that a file system would reject or misinterpret, such as "..", are escaped to
    prevent path traversal. Segments that are too long are replaced by their hash.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._connect, base_path = connection(spark, root)
        self._base = base_path.rstrip("/")
        self._connected = None

    def __getstate__(self) -> dict:
        """Drop the cached connection when pickling, so each task opens its own."""
        return vars(self) | {"_connected": None}

    @property
    def _files(self) -> fs.FileSystem:
        self._connected = self._connected or self._connect()
        return self._connected

    def children(self, folder: str) -> list[str]:
        """List the paths directly under `folder`."""
        return [path for path, _ in self._entries(folder)]

    def folders(self, folder: str | None) -> list[str]:
        """List the immediate subfolders of `folder`, or of the root if it is None."""
        return [path for path, entry in self._entries(folder) if not entry.is_file]

    def files(self, folder: str | None) -> list[tuple[str, int]]:
        """Recursively list (path, size) for the files under `folder`, or the root if it is None."""
        entries = self._entries(folder, recursive=True)
        return [(path, entry.size) for path, entry in entries if entry.is_file]

    def exists(self, path: str) -> bool:
        return (
            self._files.get_file_info(self._location(path)).type != fs.FileType.NotFound
        )

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._files.open_input_file(self._location(path))

    def blocks(self, path: str) -> Iterator[bytes]:
        """Yield a file's content in blocks."""
        with self._files.open_input_stream(
            self._location(path), compression=None
        ) as stream:
            while block := stream.read(_BLOCK_BYTES):
                yield block

    def written_at(self, path: str) -> int:
        """Return a file's modification time in epoch microseconds."""
        return self._files.get_file_info(self._location(path)).mtime_ns // 1000

    def create(self, path: str, chunks: Iterable[bytes]) -> bool:
        """Create a file atomically, never overwriting an existing one.

        Returns False if a previous attempt already wrote the same lines, in any order.
        """
        location = self._location(path)
        if self.exists(path):
            if _hash_lines(self.blocks(path)) != _hash_lines(chunks):
                raise FileExistsError(f"{location} already holds something else")
            return False
        if self._files.type_name in _RENAME_CAPABLE_FILESYSTEMS:
            folder = location.rpartition("/")[0]
            temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
            self._files.create_dir(folder)
            self._upload(temp_path, chunks)
            self._files.move(temp_path, location)
        else:
            # An object becomes visible only when its upload completes, so no temp file is needed.
            self._upload(location, chunks)
        return True

    def _entries(self, folder: str | None, recursive: bool = False) -> Iterator[tuple]:
        location = self._base if folder is None else self._location(folder)
        selector = fs.FileSelector(location, allow_not_found=True, recursive=recursive)
        for entry in self._files.get_file_info(selector):
            segments = entry.path[len(self._base) + 1 :].split("/")
            yield "/".join(map(_unescape_segment, segments)), entry

    def _upload(self, location: str, chunks: Iterable[bytes]) -> None:
        stream = self._files.open_output_stream(location, None, _BLOCK_BYTES)
        try:
            for chunk in chunks:
                stream.write(chunk)
        except BaseException:
            # Arrow cannot abort an upload, so close the stream and delete the partial file.
            stream.close()
            self._files.delete_file(location)
            raise
        stream.close()

    def _location(self, path: str) -> str:
        return "/".join([self._base, *map(_escape_segment, path.split("/"))])


def connection(
    spark: SparkSession, root: str
) -> tuple[Callable[[], fs.FileSystem], str]:
    """Return a file system factory for tasks to call, and the path of `root` in that file system."""
    scheme, _, rest = root.partition("://")
    if rest and scheme in ("s3", "s3a", "s3n"):
        return (
            partial(fs.S3FileSystem, **_get_s3_options(spark, rest.partition("/")[0])),
            rest,
        )
    if not rest or scheme in ("file", "viewfs"):
        uri = hadoop.resolve_uri(spark, root)
        if uri.startswith("file:"):
            return fs.LocalFileSystem, "/" + uri.removeprefix("file:").lstrip("/")
        return connection(spark, uri)
    file_system, base_path = fs.FileSystem.from_uri(root)
    return lambda: file_system, base_path


def _get_s3_options(spark: SparkSession, bucket: str) -> dict:
    """Return the session's S3 credentials and endpoint. Per-bucket settings override global ones."""

    def get_s3a_setting(name: str) -> str | None:
        return hadoop.get_setting(
            spark, (f"fs.s3a.bucket.{bucket}.{name}", f"fs.s3a.{name}")
        )

    options = {option: get_s3a_setting(name) for option, name in _S3_SETTINGS.items()}
    options["scheme"] = (
        "http" if get_s3a_setting("connection.ssl.enabled") == "false" else "https"
    )
    return {option: value for option, value in options.items() if value}


def _hash_lines(chunks: Iterable[bytes]) -> int:
    """Compute a checksum that ignores line order and trailing separators on each line."""
    checksum, partial_line = 0, b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        checksum += sum(map(_hash_line, lines))
    return checksum + _hash_line(partial_line)


def _hash_line(line: bytes) -> int:
    return int.from_bytes(hashlib.sha256(line.rstrip(b", \t")).digest())


def _escape_segment(level: str) -> str:
    if level in ("", ".", "..") or "\0" in level or level.startswith(ESCAPE_PREFIX):
        level = ESCAPE_PREFIX + quote(level, safe="")
    if len(level.encode()) > _MAX_NAME_LENGTH:
        level = f"sha256-{hashlib.sha256(level.encode()).hexdigest()}"
    return level


def _unescape_segment(name: str) -> str:
    return (
        unquote(name.removeprefix(ESCAPE_PREFIX))
        if name.startswith(ESCAPE_PREFIX)
        else name
    )
