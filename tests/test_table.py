"""Test that a plain Parquet reader sees the correct rows after successful, failed or retried writes."""

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from hailgrid.schemas import SchemaMismatchError
from hailgrid.sinks.incremental import FirstSeenTable, UpsertTable
from hailgrid.sinks.table import BatchTable, Table, overwrite_table
from hailgrid.sources import hadoop
from hailgrid.sources.stores import read_table
from tests.support import rows
from tests.support.compare import to_sorted_tuples

SCHEMA = "name string, amount bigint, day date"
MONDAY = datetime.date(2025, 3, 3)
TUESDAY = datetime.date(2025, 3, 4)
A = ("a", 1, MONDAY)
B = ("b", 2, TUESDAY)
C = ("c", 3, TUESDAY)


@pytest.fixture
def frame(spark):
    return lambda *records: rows.create_df(spark, records, SCHEMA)


@pytest.fixture
def plainly_read(spark, tmp_path):
    return lambda: to_sorted_tuples(spark.read.parquet(str(tmp_path)).drop("batch_id"))


@pytest.fixture
def batches(spark, tmp_path):
    return BatchTable(spark, str(tmp_path), SCHEMA, partition_by=["day"])


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), SCHEMA, partition_by=["day"])


def test_batch_append_is_idempotent(batches, frame, plainly_read):
    assert to_sorted_tuples(batches.read()) == []
    for batch_id, batch in [(0, [A]), (1, [B]), (1, [B]), (2, [])]:
        batches.append(frame(*batch), batch_id)
    assert plainly_read() == to_sorted_tuples(batches.read()) == [A, B]
    assert to_sorted_tuples(batches.read(before=1)) == [A]
    assert (
        to_sorted_tuples(batches.read(dates=[TUESDAY]))
        == to_sorted_tuples(batches.read_last(before=2))
        == [B]
    )


def test_partially_committed_batch_is_rewritten(batches, frame, plainly_read):
    no_marker_writer = frame(A).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.partitionBy("day").parquet(f"{batches.path}/batch_id=0")
    assert not batches.has(0)
    batches.append(frame(A, B), 0)
    assert plainly_read() == [A, B]


def test_failed_write_raises_and_preserves_existing_rows(table, frame, plainly_read):
    table.replace(frame(A))
    failing_df = (
        frame(B, C).repartition(2).withColumn("amount", expr("1 div (amount - 3)"))
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert plainly_read() == [A]


def test_replace_partitions_preserves_other_partitions_and_archives_old_rows(
    spark, table, frame, plainly_read, tmp_path
):
    table.replace(frame(A, B))
    (tmp_path / "_notes.txt").write_text("kept")
    table.replace_partitions(frame(C), "first")
    table.replace_partitions(frame(B), "first")
    assert plainly_read() == [A, C]
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/_replaced/*")) == [B]
    assert (tmp_path / "_notes.txt").exists()


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_replace_resumes_when_interrupted_after_each_move(
    spark, frame, plainly_read, tmp_path, monkeypatch, partition_by
):
    def move_then_interrupt(*args):
        original_move(*args)
        raise InterruptedError

    table = Table(spark, str(tmp_path), SCHEMA, partition_by)
    original_move = hadoop.move
    table.replace(frame(A, B))
    doubled_df = table.read().withColumn("amount", 2 * col("amount"))
    monkeypatch.setattr(hadoop, "move", move_then_interrupt)
    while not (tmp_path / "_applied" / "doubling").exists():
        with pytest.raises(InterruptedError):
            table.replace(doubled_df, "doubling")
    assert plainly_read() == [("a", 2, MONDAY), ("b", 4, TUESDAY)]


def test_read_table_supports_catalog_tables(spark, frame):
    frame(A).createOrReplaceTempView("amounts")
    assert to_sorted_tuples(read_table(spark, "table:amounts", SCHEMA)) == [A]


def test_overwrite_table_replaces_previous_output(spark, frame, plainly_read, tmp_path):
    overwrite_table(frame(A, B), str(tmp_path), ["day"])
    assert (
        to_sorted_tuples(overwrite_table(frame(C), str(tmp_path), ["day"]))
        == plainly_read()
        == [C]
    )
    overwrite_table(frame(), str(tmp_path), ["day"])
    assert to_sorted_tuples(read_table(spark, str(tmp_path), SCHEMA)) == []


def test_read_table_rejects_schema_mismatch(spark, frame, tmp_path):
    overwrite_table(frame(A), str(tmp_path))
    with pytest.raises(
        SchemaMismatchError, match="amount is bigint, not double; owner is missing"
    ):
        read_table(spark, str(tmp_path), "name string, amount double, owner string")


def test_replace_rejects_path_traversal_in_change_id(table, frame):
    with pytest.raises(ValueError, match="an id takes"):
        table.replace(frame(A), "../elsewhere")


def test_incremental_tables_are_idempotent_on_batch_replay(spark, frame, tmp_path):
    first_seen_table = FirstSeenTable(
        spark, str(tmp_path / "seen"), SCHEMA, ["name"], "day"
    )
    sums_table = UpsertTable(spark, str(tmp_path / "sums"), SCHEMA, ["name"], "day")
    for batch_id, batch, expected_new_rows in [
        (0, [A, B], [A, B]),
        (1, [B, C], [C]),
        (1, [B, C], [C]),
    ]:
        assert (
            to_sorted_tuples(first_seen_table.add_new(frame(*batch), batch_id))
            == expected_new_rows
        )
        sums_table.upsert(
            sums_table.running_sums(frame(*batch), ["amount"], batch_id), batch_id
        )
    assert to_sorted_tuples(first_seen_table.read()) == [A, B, C]
    assert to_sorted_tuples(sums_table.current()) == [A, ("b", 4, TUESDAY), C]
