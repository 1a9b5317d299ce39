import json

import pytest

from hailgrid import cli
from hailgrid.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA, STREAMS
from hailgrid.sources.stores import read_ratios, read_versions
from tests.support import rows
from tests.support.compare import to_sorted_tuples
from tests.support.rows import CELL, T0, make_message, passenger_event, trip_event

AGGREGATION_COMMANDS = [
    "rebuild --output @/totals",
    "stream --job totals --end-of-input --folder @",
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands @ to the test data directory and FEEDS to source flags."""
    rows.write_tables(
        tmp_path,
        passenger_messages=[
            make_message(1, passenger_event(T0 + 25)),
            *(make_message(n, passenger_event(T0 + 25, offers=[5])) for n in (2, 3)),
        ],
        trip_messages=[
            make_message(1, trip_event(T0 + 25)),
            make_message(2, trip_event(type="booked")),
        ],
        cell_ratios=[(1, CELL, 0.5)],
    )
    source_args = " ".join(f"--{s}-source @/{s}_messages.parquet" for s in STREAMS)
    return lambda command: cli.main(
        command.replace("FEEDS", source_args).replace("@", str(tmp_path)).split()
    )


@pytest.fixture
def demand_in(spark, tmp_path):
    return lambda name: to_sorted_tuples(
        read_versions(spark, f"{tmp_path}/{name}")["bucket_label", "demand"]
    )


def test_stream_and_replay_apply_same_rules(run, demand_in, tmp_path):
    shared_args = (
        "--ratios @/cell_ratios.parquet --archive-root @/raw --trip-folder bookings "
        "--trip-type booked --window-seconds 10 --epoch-zone +05:30"
    )
    table_args = "--folder @/job --totals @/new --history @/count_versions.parquet"
    run(f"stream FEEDS --end-of-input {table_args} {shared_args}")
    run(f"replay-archive --output @/replay {shared_args}")
    assert demand_in("new") == [
        ("04-03-2025 15:30:00", 1.0),
        ("04-03-2025 15:30:20", 0.5),
    ]
    assert demand_in("replay/totals") == demand_in("new")
    assert sorted(rows.read_text_files(tmp_path / "raw")) == [
        "bookings/1/2025/03/04/15-30-00/00.json",
        "passenger-events/1/2025/03/04/15-30-20/00.json",
    ]


def test_maintenance_commands_process_main_job_output(spark, run, demand_in, tmp_path):
    label = rows.format_time_label(T0)
    run("stream FEEDS --end-of-input --folder @/job --ratios @/cell_ratios.parquet")
    run(
        "update-ratios --totals @/job/totals --ratios @/cell_ratios.parquet --output @/ratios "
        "--update-id first"
    )
    assert to_sorted_tuples(read_ratios(spark, f"{tmp_path}/ratios")) == [
        (1, CELL, 0.25)
    ]
    run("restate --totals @/job/totals --ratios @/ratios")
    run(
        "compact-totals --totals @/job/totals @/count_versions.parquet --output @/compact"
    )
    assert demand_in("compact") == [(label, 1.25)]
    run("merge-load FEEDS --load-id again --output @/compact")
    assert demand_in("compact") == [(label, 4.0)]
    run("migrate-archive --archive-root @/job/archive --output @/moved")
    assert rows.read_text_files(tmp_path / "moved/tree") == rows.read_text_files(
        tmp_path / "job/archive"
    )


def test_merge_load_accepts_repaired_and_rerouted_messages(
    spark, run, demand_in, tmp_path
):
    # Add two synthetic trips: one double-encoded and one sent to the wrong feed.
    rows.append_rows(
        tmp_path,
        "trip_messages",
        [make_message(3, json.dumps(json.dumps(trip_event())))],
    )
    rows.append_rows(tmp_path, "driver_messages", [make_message(1, trip_event())])
    run("quarantine-feeds FEEDS --output @/rejects")
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 3
    for command in ("mend-feeds", "reroute-feeds"):
        run(f"{command} FEEDS --output @/{command}")
        run(f"merge-load --load @/{command} --load-id {command} --output @/totals")
    assert demand_in("totals") == [(rows.format_time_label(T0), 2.0)]


def test_totals_can_be_recovered_from_archive_and_restored_to_point_in_time(
    run, demand_in
):
    run("stream FEEDS --end-of-input --job archive --folder @/job")
    run(
        "recover-counts --archive-root @/job/archive --totals @/t --ratios @/cell_ratios.parquet"
    )
    run("rewind-totals --totals @/t --moment 2025-03-04T15:30+05:30 --output @/before")
    run("rewind-totals --totals @/t --moment 2200-01-01 --output @/after")
    assert (demand_in("before"), demand_in("after")) == (
        [],
        [(rows.format_time_label(T0), 1.5)],
    )


def test_model_fitting_supports_custom_bucket_size(spark, run, tmp_path):
    run("rebuild FEEDS --window-seconds 10 --output @/totals")
    run("fit-ratios --totals @/totals --window-seconds 10 --output @/fitted")
    assert to_sorted_tuples(
        read_ratios(spark, f"{tmp_path}/fitted").drop("entity_id")
    ) == [(CELL, 0.5)]
    run("forecast --totals @/totals --window-seconds 10 --days 1 --output @/ahead")
    positive_forecast_df = spark.read.parquet(f"{tmp_path}/ahead/forecast").filter(
        "forecast > 0"
    )
    assert to_sorted_tuples(positive_forecast_df.drop("area_id")) == [
        (rows.to_utc_datetime(T0 + 86_400), 2.0)
    ]


@pytest.mark.parametrize("command", AGGREGATION_COMMANDS)
@pytest.mark.parametrize("form", ["json", "text"])
def test_reads_feeds_as_json_messages_or_raw_payloads(
    run, demand_in, tmp_path, command, form
):
    row = dict(zip(MESSAGE_COLUMNS, make_message(1, trip_event())))
    (tmp_path / "feed.txt").write_text(
        json.dumps(row) if form == "json" else row["payload"]
    )
    run(
        f"{command} --format {form} "
        + " ".join(f"--{s}-source @/feed.txt" for s in STREAMS)
    )
    assert demand_in("totals") == [(rows.format_time_label(T0), 1.0)]


@pytest.mark.parametrize("command", AGGREGATION_COMMANDS)
def test_reads_feed_from_catalog_table(spark, run, demand_in, command):
    table_name = f"feed_to_{command.split()[0]}"
    rows.create_df(
        spark, [make_message(1, trip_event())], MESSAGE_SCHEMA
    ).write.saveAsTable(table_name)
    run(
        f"{command} --format table "
        + " ".join(f"--{s}-source {table_name}" for s in STREAMS)
    )
    assert demand_in("totals") == [(rows.format_time_label(T0), 1.0)]


@pytest.mark.parametrize(
    ("wanted", "is_found"),
    [
        (f"--date 2025-03-04 --cell {CELL} --model 1", True),
        (f"--cell {int(CELL):016x}".rstrip("0"), True),
        ("--date 2025-03-05", False),
        ("--cell 7", False),
        ("--model 2", False),
    ],
)
def test_show_totals_filters_by_date_cell_and_model(
    run, tmp_path, capsys, wanted, is_found
):
    rows.append_rows(
        tmp_path, "count_versions", [rows.make_totals_row(1, (1, 0, 0, 0))]
    )
    run(f"show-totals --totals @/count_versions.parquet {wanted}")
    assert (CELL in capsys.readouterr().out) == is_found


def test_lists_queries_and_writes_query_result(spark, run, tmp_path, capsys):
    run("list-queries")
    assert "effective_ratios" in capsys.readouterr().out
    run("query effective_ratios --tables @ --output @/result")
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/result")) == [
        (CELL, 0.5, 1, 1, False, False)
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("", "at least one source"),
        ("--driver-source @", "no source is given for: passenger, trip"),
        ("FEEDS --window-seconds 0", "positive whole number"),
        ("FEEDS --window-seconds 2.5", "invalid int"),
        ("FEEDS --epoch-zone Atlantis", "epoch_zone"),
        ("FEEDS --trip-folder driver-events", "a different text"),
        ("FEEDS", "say when windows are complete"),
        ("FEEDS --end-of-input --trigger-seconds 5", "keeps running"),
        ("FEEDS --job sliding --events-per-file 5", "writes no archive"),
        ("FEEDS --totals table:t --history @/t", "their own history"),
        ("FEEDS --totals @/t --history @/t", "different tables"),
    ],
)
def test_rejects_invalid_options(run, capsys, tmp_path, arguments, complaint):
    with pytest.raises(SystemExit):
        run(f"stream --folder @/job {arguments}")
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "job").exists()
