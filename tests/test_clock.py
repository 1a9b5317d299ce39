import pytest
from pyspark.sql.functions import lit

from hailgrid.functions import clock
from tests.support.compare import to_sorted_tuples


def evaluate_as_strings(spark, *columns):
    return to_sorted_tuples(
        spark.range(1).select(*(column.cast("string") for column in columns))
    )[0]


@pytest.mark.parametrize(
    ("time", "seconds", "expected"),
    [
        ("27 09:39:03.5", 10, ("27 09:39:00", "27 09:39:10", "27 09:39:00")),
        ("27 09:39:05", 10, ("27 09:39:00", "27 09:39:10", "27 09:39:10")),
        ("27 09:39:03.5", 300, ("27 09:35:00", "27 09:40:00", "27 09:40:00")),
        ("27 09:39:03.5", 420, ("27 09:34:00", "27 09:41:00", "27 09:41:00")),
        ("27 09:40:00.9", 300, ("27 09:40:00", "27 09:40:00", "27 09:40:00")),
        ("27 23:59:59", 300, ("27 23:55:00", "28 00:00:00", "28 00:00:00")),
        ("27 23:59:59", 420, ("27 23:55:00", "28 00:02:00", "28 00:02:00")),
        ("27 09:39:03", 100_000, ("27 00:00:00", "28 03:46:40", "27 00:00:00")),
    ],
)
def test_buckets_are_aligned_to_midnight(spark, time, seconds, expected):
    timestamp = lit(f"2019-05-{time}").cast("timestamp")
    buckets = (
        clock.bucket_start(timestamp, seconds, mode)
        for mode in ("down", "up", "nearest")
    )
    assert evaluate_as_strings(spark, *buckets) == tuple(
        f"2019-05-{text}" for text in expected
    )


def test_rejects_unknown_rounding_mode():
    with pytest.raises(ValueError, match="mode"):
        clock.bucket_start("time", mode="sideways")


def test_labels_and_paths_round_trip(spark):
    timestamp = lit("2025-03-04 10:15:00").cast("timestamp")
    label = clock.bucket_label(timestamp)
    path = clock.format_bucket_path(timestamp)
    assert evaluate_as_strings(
        spark, label, path, clock.parse_label(label), clock.parse_path_time(path)
    ) == (
        "04-03-2025 10:15:00",
        "2025/03/04/10-15-00",
        "2025-03-04 10:15:00",
        "2025-03-04 10:15:00",
    )


def test_parse_label_returns_null_for_invalid_labels(spark):
    invalid_labels = [
        "30-02-2025 10:00:00",
        "4-3-2025 10:00:00",
        "04-03-2025 24:00:00",
        "04-03-2025 10:00:00\n",
        "2025-03-04 10:00:00",
        "",
    ]
    assert set(
        evaluate_as_strings(
            spark, *(clock.parse_label(lit(label)) for label in invalid_labels)
        )
    ) == {None}
