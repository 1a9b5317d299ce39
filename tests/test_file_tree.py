"""Tests for writing files with exact names to local disk and an in-memory object store."""

import pytest
from pyarrow import fs

from hailgrid.sources import file_tree, hadoop
from hailgrid.sources.file_tree import FileTree, connection


@pytest.fixture(params=["local", "store"])
def tree(request, spark, tmp_path, monkeypatch):
    if request.param == "store":
        mock_fs = fs._MockFileSystem()
        mock_fs.create_dir("bucket/folder")
        monkeypatch.setattr(
            file_tree, "connection", lambda *_: (lambda: mock_fs, "bucket")
        )
    return FileTree(spark, str(tmp_path))


def test_create_accepts_retry_with_reordered_lines_and_never_overwrites(tree):
    assert tree.create("folder/00.json", [b"[\n12,\n3", b"4\n]"])
    assert not tree.create("folder/00.json", [b"[\n34,\n12\n]"])
    for conflicting_content in (b"[\n21,\n34\n]", b"[\n12\n]", b""):
        with pytest.raises(FileExistsError):
            tree.create("folder/00.json", [conflicting_content])
    assert b"".join(tree.blocks("folder/00.json")) == b"[\n12,\n34\n]"
    assert tree.files(None) == [("folder/00.json", 10)]


def test_interrupted_upload_leaves_no_file_and_can_be_retried(tree):
    def failing_chunks():
        yield b"[" * 100_000
        raise ConnectionError("shuffle lost")

    with pytest.raises(ConnectionError):
        tree.create("folder/00.json", failing_chunks())
    assert tree.files(None) == []
    assert tree.create("folder/00.json", [b"[]"])


@pytest.mark.parametrize("tree", ["store"], indirect=True)
def test_object_store_upload_writes_directly_to_final_path(tree):
    def generate_chunks():
        yield b"["
        assert set(tree.children("folder")) <= {"folder/00.json"}
        yield b"]"

    assert tree.create("folder/00.json", generate_chunks())


def test_prevents_path_traversal_outside_root(spark, tmp_path):
    tree = FileTree(spark, str(tmp_path / "root"))
    assert tree.create("a/../../00.json", [b"[]"]) and tree.create(
        f"{'long' * 99}/00.json", []
    )
    assert [path.name for path in tmp_path.iterdir()] == ["root"]
    assert tree.files("a") == [("a/../../00.json", 2)]


def test_root_without_scheme_uses_session_default_file_system(spark, tmp_path):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(
        "fs.defaultFS",
        hadoop.mount_folder(isolated_spark, str(tmp_path)).removesuffix("/bucket"),
    )
    FileTree(isolated_spark, "/bucket/jobs/archive").create("00.json", [b"[]"])
    assert (tmp_path / "jobs/archive/00.json").read_bytes() == b"[]"


def test_s3_connection_uses_session_credentials_and_endpoint(spark):
    isolated_spark = spark.newSession()
    # The credentials and hosts are dummy test values.
    for name, value in {
        "fs.s3a.access.key": "key",
        "fs.s3a.secret.key": "secret",
        "fs.s3a.endpoint": "general.example",
        "fs.s3a.bucket.rides.endpoint": "rides.example",
    }.items():
        isolated_spark.conf.set(name, value)
    fs_factory, base_path = connection(isolated_spark, "s3a://rides/archive")
    assert (fs_factory.func, base_path) == (fs.S3FileSystem, "rides/archive")
    assert fs_factory.keywords == {
        "access_key": "key",
        "secret_key": "secret",
        "endpoint_override": "rides.example",
        "scheme": "https",
    }
