import datetime
import json

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from hailgrid.jobs import archive as archive_jobs
from hailgrid.operators import decode
from hailgrid.schemas import ARCHIVE_SCHEMA, MESSAGE_SCHEMA
from hailgrid.session import staged
from hailgrid.sinks.archive import EVENT_COLUMNS, ArchiveWriter, write_tree
from hailgrid.sources.file_tree import FileTree
from tests.support import rows
from tests.support.compare import to_sorted_tuples
from tests.support.rows import T0, make_message, trip_event

TIME_PATH = rows.format_time_path(T0)


def create_archive_df(spark, contents):
    return rows.create_df(
        spark, [(path, T0, text) for path, text in contents.items()], ARCHIVE_SCHEMA
    )


def create_trip_df(spark, messages):
    df = rows.create_df(spark, messages, MESSAGE_SCHEMA).selectExpr(
        "'trip' AS stream", "*"
    )
    return decode.filter_archivable_events(decode.decode(df))


def read_archived_ids(root):
    contents = rows.read_text_files(root).items()
    return {
        path: sorted(event["id"] for event in json.loads(text))
        for path, text in contents
    }


def test_flush_continues_from_highest_file_number_and_is_idempotent(spark, tmp_path):
    folder = f"trip-events/1/{TIME_PATH}"
    existing_files = {
        f"{folder}/{name}": "kept" for name in ("07.json", "99.json", "500.json.tmp")
    }
    write_tree(create_archive_df(spark, existing_files), f"{tmp_path}/archive")
    events_df = create_trip_df(
        spark,
        [make_message(1, trip_event(id="b"), T0 + 300), make_message(2, trip_event())],
    )
    writer = ArchiveWriter(spark, f"{tmp_path}/archive", f"{tmp_path}/manifest", None)
    writer.flush(events_df, 0)
    writer.flush(events_df, 0)
    contents = rows.read_text_files(writer.root)
    assert json.loads(contents.pop(f"{folder}/100.json")) == [trip_event()]
    assert json.loads(contents.pop(f"{folder}/101.json")) == [trip_event(id="b")]
    assert contents == existing_files


def test_splits_large_group_into_full_files_despite_duplicates(spark, tmp_path):
    ids = [*range(201), *[200] * 150]
    messages = [make_message(n, trip_event(id=n, model=1 if n else 2)) for n in ids]
    writer = ArchiveWriter(
        spark, f"{tmp_path}/tree", f"{tmp_path}/manifest", events_per_file=100
    )
    writer.flush(create_trip_df(spark, messages), 0)
    files = {
        path: json.loads(text)
        for path, text in rows.read_text_files(writer.root).items()
    }
    assert sorted(event["id"] for events in files.values() for event in events) == ids
    event_counts = sorted((path, len(events)) for path, events in files.items())
    assert [count for _, count in event_counts] == [100, 100, 100, 50, 1]
    assert (
        to_sorted_tuples(writer.files().select("file_path", "event_count"))
        == event_counts
    )
    assert to_sorted_tuples(writer.recount()) == event_counts


@pytest.mark.parametrize("events_per_file", [4, 10])
def test_sliced_groups_produce_same_files_regardless_of_task_count(
    spark, tmp_path, monkeypatch, events_per_file
):
    monkeypatch.setattr("hailgrid.sinks.archive.EVENTS_PER_SLICE", 8, raising=False)
    ids = [*range(50), *[49] * 12]
    events_df = create_trip_df(
        spark, [make_message(n, trip_event(id=n, model=min(n // 7, 1))) for n in ids]
    )
    writer = ArchiveWriter(
        spark, f"{tmp_path}/tree", f"{tmp_path}/manifest", events_per_file
    )
    other_writer = ArchiveWriter(
        spark, f"{tmp_path}/other", f"{tmp_path}/manifest", events_per_file
    )
    with staged(events_df.select(*EVENT_COLUMNS)) as events_df:
        writer.flush(events_df, 0)
        monkeypatch.setattr("hailgrid.sinks.archive.task_count", lambda _: 7)
        other_writer.flush(events_df, 0)
    ids_by_path = read_archived_ids(writer.root)
    assert read_archived_ids(other_writer.root) == ids_by_path
    assert sorted(n for event_ids in ids_by_path.values() for n in event_ids) == ids
    event_counts = sorted(
        (path, len(event_ids)) for path, event_ids in ids_by_path.items()
    )
    assert (
        to_sorted_tuples(writer.files().select("file_path", "event_count"))
        == event_counts
    )


def test_task_failure_mid_write_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    class FailingFileTree(FileTree):
        """Fail each task's first attempt partway through writing its second file."""

        files_begun = 0

        def create(self, path, chunks):
            def failing_chunks():
                yield b"["
                (tmp_path / "died").touch()
                raise ConnectionError("executor lost")

            self.files_begun += 1
            should_fail = (
                self.files_begun == 2 and TaskContext.get().attemptNumber() == 0
            )
            return super().create(path, failing_chunks() if should_fail else chunks)

    monkeypatch.setattr("hailgrid.sinks.archive.FileTree", FailingFileTree)
    writer = ArchiveWriter(spark, f"{tmp_path}/tree", f"{tmp_path}/manifest", None)
    writer.flush(
        create_trip_df(
            spark, [make_message(n, trip_event(model=n)) for n in range(20)]
        ),
        0,
    )
    files = {
        path: json.loads(text)
        for path, text in rows.read_text_files(writer.root).items()
    }
    assert (tmp_path / "died").exists()
    assert files == {
        f"trip-events/{n}/{TIME_PATH}/00.json": [trip_event(model=n)] for n in range(20)
    }


def test_write_fails_without_reserved_file_name(spark, tmp_path):
    writer = ArchiveWriter(spark, f"{tmp_path}/tree", f"{tmp_path}/manifest", None)
    with pytest.raises(PythonException, match="no name is reserved"):
        writer.write_files(create_trip_df(spark, [make_message(1, trip_event())]), 0)


def test_unsafe_vehicle_model_names_are_archived_at_manifest_paths(spark, tmp_path):
    models = [
        "1",
        f"1/{TIME_PATH}/00.json",
        "ab/" * 1700,
        "x" * 256,
        "..",
        "a//b",
        "%~",
        "nul\0",
        "a/b",
    ]
    writer = ArchiveWriter(spark, f"{tmp_path}/tree", f"{tmp_path}/manifest", None)
    writer.flush(
        create_trip_df(
            spark, [make_message(1, trip_event(model=model)) for model in models]
        ),
        0,
    )
    files = {
        path: json.loads(text)
        for path, text in rows.read_text_files(writer.root).items()
    }
    manifest_rows = to_sorted_tuples(
        writer.files().select("vehicle_model", "file_path")
    )
    assert [model for model, _ in manifest_rows] == sorted(models)
    assert files == {path: [trip_event(model=model)] for model, path in manifest_rows}


def test_repartition_deduplicates_retried_flush_and_reports_skipped_input(
    spark, tmp_path
):
    folder = f"trip-events/1/{TIME_PATH}"
    batch_json = json.dumps([trip_event(model=2), trip_event(model=None)])
    contents = {
        f"{folder}/00.json": batch_json,
        f"{folder}/01.json": batch_json,
        f"{folder}/02.json": "[{",
    }
    archive_jobs.repartition_archive(
        create_archive_df(spark, contents | {"notes.txt": batch_json}), str(tmp_path)
    )
    files = {
        path: json.loads(text)
        for path, text in rows.read_text_files(tmp_path / "tree").items()
    }
    assert files == {f"trip-events/2/{TIME_PATH}/00.json": [trip_event(model=2)]}
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/skipped")) == [
        ("notes.txt", None, "stray"),
        (f"{folder}/00.json", 1, "no_vehicle"),
        (f"{folder}/01.json", None, "copy"),
        (f"{folder}/02.json", None, "unreadable"),
    ]


def test_compaction_writes_each_element_once_and_reports_skipped_files(spark, tmp_path):
    batch_json = json.dumps([trip_event(), trip_event(), None, "text"], indent=4)
    contents = {
        f"trip-events/1/{TIME_PATH}/00.json": batch_json,
        f"trip-events/{TIME_PATH}/1/00.json": batch_json,
        f"trip-events/1/{TIME_PATH}/01.json": batch_json[:-9],
        "notes.txt": "[1]",
    }
    for _ in range(2):
        archive_jobs.compact(create_archive_df(spark, contents), str(tmp_path))
    compacted_df = spark.read.parquet(f"{tmp_path}/elements").select(
        "position", "element_json"
    )
    assert [
        json.loads(text) for _, text in to_sorted_tuples(compacted_df)
    ] == json.loads(batch_json)
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/skipped")) == [
        ("notes.txt", "stray"),
        (f"trip-events/1/{TIME_PATH}/01.json", "unreadable"),
    ]


def test_salvage_recovers_exactly_the_complete_elements_at_any_truncation_offset(
    spark, tmp_path
):
    # Truncate one synthetic file at every character offset.
    elements = [trip_event(note='é ], "x"'), [1, {}], 1234, trip_event()]
    fragments = [json.dumps(element, ensure_ascii=False) for element in elements]
    text = f"[ {', '.join(fragments)}\n]"
    end_offsets = [
        text.rindex(fragment) + len(fragment) + fragment.isdigit()
        for fragment in fragments
    ]
    lengths = {
        f"trip-events/1/{TIME_PATH}/{length:02}.json": length
        for length in range(len(text))
    }
    truncated_df = create_archive_df(
        spark, {path: text[:length] for path, length in lengths.items()}
    )

    report_df = archive_jobs.salvage(truncated_df, str(tmp_path))
    expected_counts = {
        path: sum(end <= length for end in end_offsets)
        for path, length in lengths.items()
    }
    assert to_sorted_tuples(
        report_df.select("file_path", "saved_elements", "saved_events")
    ) == sorted(
        (path, count, (count > 0) + (count == 4))
        for path, count in expected_counts.items()
    )
    recovered_files = {
        path: json.loads(text)
        for path, text in rows.read_text_files(tmp_path / "tree").items()
    }
    assert recovered_files == {
        path: elements[:count] for path, count in expected_counts.items() if count
    }
