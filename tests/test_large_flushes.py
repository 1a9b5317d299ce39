"""Tests that large flushes keep payloads compressed and scale task count with data size."""

import json
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import spark_partition_id, struct, to_json

from hailgrid import session
from hailgrid.plans import archive, live
from hailgrid.sinks.archive import EVENT_COLUMNS, ArchiveWriter
from hailgrid.sources.dataset import Dataset
from hailgrid.sources.file_tree import FileTree
from tests.support import rows
from tests.support.compare import to_sorted_tuples
from tests.support.rows import T0, to_utc_datetime, make_message, trip_event

EVENT_COUNT = 205
# Synthetic padding that makes each event large but highly compressible.
LARGE_NOTE = "at the gate " * 1000
FOLDER = f"trip-events/1/{rows.format_time_path(T0)}"


@pytest.fixture(scope="module")
def long_events(tmp_path_factory):
    events = [trip_event(id=str(n), note=LARGE_NOTE) for n in range(EVENT_COUNT)]
    return rows.write_tables(
        tmp_path_factory.mktemp("long-events"),
        trip_messages=[make_message(n, event) for n, event in enumerate(events)],
        archive_files=[(f"{FOLDER}/00.json", T0, json.dumps(events))],
    )


@pytest.fixture
def held_shares(monkeypatch):
    """Record the ratio of source size to total uncompressed note size per `write_files` call."""
    size_ratios = []
    original_write_files = ArchiveWriter.write_files

    def write_and_measure(writer, events_df, flush_id):
        original_write_files(writer, events_df, flush_id)
        source = events_df._jdf.queryExecution().optimizedPlan().collectLeaves().head()
        size_ratios.append(
            int(str(source.computeStats().sizeInBytes()))
            / (EVENT_COUNT * len(LARGE_NOTE))
        )

    monkeypatch.setattr(ArchiveWriter, "write_files", write_and_measure)
    return size_ratios


def shuffled_bytes(plan):
    """Return the total uncompressed shuffle bytes of a plan executed with AQE disabled."""
    children = plan.children()
    node_bytes = (
        plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    )
    return node_bytes + sum(
        shuffled_bytes(children.apply(n)) for n in range(children.size())
    )


def test_staging_cleans_up_only_its_own_table_on_success_or_failure(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "staged-earlier").mkdir()
    with session.staged(spark.range(3)) as staged_df:
        assert to_sorted_tuples(staged_df) == [(0,), (1,), (2,)]
        assert len(list(tmp_path.iterdir())) == 2
    with pytest.raises(InterruptedError), session.staged(spark.range(3)):
        raise InterruptedError
    failing_df = spark.range(3).selectExpr(
        "if(id = 2, raise_error('no row'), id) AS id"
    )
    with pytest.raises(SparkRuntimeException, match="no row"), session.staged(
        failing_df
    ):
        pass
    assert [path.name for path in tmp_path.iterdir()] == ["staged-earlier"]


def test_restarted_job_keeps_payloads_compressed_in_both_runs(
    spark, long_events, held_shares
):
    assert to_sorted_tuples(live.job_restart_ledger(spark, long_events)) == [
        (to_utc_datetime(T0), 1, EVENT_COUNT, 1, EVENT_COUNT)
    ]
    assert len(held_shares) == 2 and max(held_shares) < 0.1


def test_main_job_scales_write_tasks_with_payload_size(spark, tmp_path, monkeypatch):
    class RecordingFileTree(FileTree):
        def create(self, path, chunks):
            with open(
                tmp_path / f"task-{TaskContext.get().partitionId()}", "a"
            ) as task_log:
                print(path, file=task_log)
            return super().create(path, chunks)

    monkeypatch.setattr("hailgrid.sinks.archive.FileTree", RecordingFileTree)
    monkeypatch.setattr(
        "hailgrid.sinks.archive.BYTES_PER_TASK", 10 * len(LARGE_NOTE), raising=False
    )
    messages = [
        make_message(n, trip_event(model=n, note=LARGE_NOTE))
        for n in range(EVENT_COUNT)
    ]
    totals_df = live.ride_events_job(
        spark, rows.write_tables(tmp_path, trip_messages=messages)
    )
    assert (
        to_sorted_tuples(totals_df.select("trip_request_count")) == [(1,)] * EVENT_COUNT
    )
    files_per_task = [
        len(log_path.read_text().splitlines()) for log_path in tmp_path.glob("task-*")
    ]
    assert sum(files_per_task) == EVENT_COUNT and max(files_per_task) <= 20


def test_archive_job_keeps_payloads_compressed(spark, long_events, held_shares):
    files_df = live.event_archive_stream(spark, long_events)
    assert to_sorted_tuples(files_df.select("file_path", "event_count")) == [
        (f"{FOLDER}/01.json", EVENT_COUNT)
    ]
    assert max(held_shares) < 0.1


def test_archive_repartition_keeps_payloads_compressed(spark, long_events, held_shares):
    files_df = archive.archive_refiling(spark, long_events)
    assert to_sorted_tuples(files_df.select("file_path", "event_count")) == [
        (f"{FOLDER}/00.json", EVENT_COUNT)
    ]
    assert max(held_shares) < 0.1


def test_object_store_archive_keeps_payloads_compressed(
    spark, long_events, held_shares
):
    counts_df = live.object_store_archive(spark, long_events)
    assert to_sorted_tuples(counts_df) == [
        ("trip", "1", to_utc_datetime(T0), 1, EVENT_COUNT, 1, EVENT_COUNT)
    ]
    assert max(held_shares) < 0.1


def test_object_store_read_shuffles_counts_without_payloads(spark, long_events):
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session.settings(spark, shuffle_conf):
        counts_df = live.object_store_archive(spark, long_events)
        assert [row[3:] for row in counts_df.collect()] == [
            (1, EVENT_COUNT, 1, EVENT_COUNT)
        ]
    assert (
        0
        < shuffled_bytes(counts_df._jdf.queryExecution().executedPlan())
        < len(LARGE_NOTE)
    )


def test_group_splitting_keeps_payloads_compressed(spark, long_events, held_shares):
    files_df = live.split_archive_stream(spark, long_events).select(
        "file_path", "event_count"
    )
    assert to_sorted_tuples(files_df) == [
        (f"{FOLDER}/{n:02}.json", 10 if n < 21 else 5) for n in range(1, 22)
    ]
    assert max(held_shares) < 0.1


def test_row_numbering_of_large_split_groups_is_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    def encode_message_and_partition_ids(_):
        return to_json(struct("message_id", spark_partition_id().alias("task")))

    monkeypatch.setattr(
        "hailgrid.sinks.archive.canonical_json", encode_message_and_partition_ids
    )
    monkeypatch.setattr("hailgrid.sinks.archive.BYTES_PER_TASK", 20 * len(LARGE_NOTE))
    monkeypatch.setattr("hailgrid.sinks.archive.EVENTS_PER_SLICE", 20, raising=False)
    group_sizes = [EVENT_COUNT, 41, 21, 20, *[15] * 10, 10, 1]
    models = [model for model, size in enumerate(group_sizes) for _ in range(size)]
    messages = [
        make_message(n, trip_event(model=model, note=LARGE_NOTE))
        for n, model in enumerate(models)
    ]
    dataset = Dataset(spark, rows.write_tables(tmp_path, trip_messages=messages))
    writer = ArchiveWriter(
        spark, f"{tmp_path}/tree", f"{tmp_path}/manifest", events_per_file=10
    )
    with session.staged(dataset.decoded().select(*EVENT_COLUMNS)) as events_df:
        writer.flush(events_df, 0)
    files = {
        path: json.loads(text)
        for path, text in rows.read_text_files(writer.root).items()
    }
    event_counts = sorted((path, len(records)) for path, records in files.items())
    assert event_counts == to_sorted_tuples(
        writer.files().select("file_path", "event_count")
    )
    written_records = [record for records in files.values() for record in records]
    assert sorted(record["message_id"] for record in written_records) == list(
        range(len(models))
    )
    assert (
        max(Counter(record["task"] for record in written_records).values())
        < len(models) / 4
    )
