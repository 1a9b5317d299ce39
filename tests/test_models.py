"""Test that the models outperform simple baselines on held-out days excluded from training."""

import datetime

import numpy as np
import pytest

from hailgrid.models import forecast
from hailgrid.plans import learning
from tests.support import plain, rows
from tests.support.compare import run_sql, to_sorted_tuples


@pytest.fixture(params=["sample_tables", "large_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def best_kmeans_cost(points, num_restarts=100):
    """Return the lowest sum of squared distances across random restarts of k-means (k=4)."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_forecast_outperforms_hourly_mean_baseline(spark, large_tables):
    sql = """-- uses: usable
        WITH days AS (
            SELECT *, (((cell >> 10) * 2 + 1)::HUGEINT << 40)::VARCHAR AS area,
                   max(bucket_date) OVER () - 1 AS split FROM usable
        ), grid AS (
            SELECT DISTINCT area, split + to_hours(unnest(range(48))) AS hour_start
            FROM days WHERE bucket_date < split
        )
        SELECT area, hour_start, sum(if(date_trunc('hour', bucket_start) = hour_start, demand, 0)),
               sum(if(bucket_date < split AND hour(bucket_start) = hour(hour_start), demand, 0))
               / (SELECT count(DISTINCT bucket_date) FROM days WHERE bucket_date < split)
        FROM grid JOIN days USING (area) GROUP BY area, hour_start"""
    result = to_sorted_tuples(learning.demand_forecast(spark, large_tables))
    baseline = to_sorted_tuples(run_sql(large_tables, sql))
    assert [row[:3] for row in result] == [
        (*row[:2], pytest.approx(row[2])) for row in baseline
    ]
    errors = [
        sum((row[2] - row[3]) ** 2 for row in predictions)
        for predictions in (result, baseline)
    ]
    assert min(row[3] for row in result) >= 0 and errors[0] < errors[1]


def test_forecast_captures_weekly_seasonality_and_peak_hour(spark):
    dates = [datetime.date(2025, 1, 6) + datetime.timedelta(days) for days in range(63)]
    demand = {date: 200.0 if date.weekday() >= 5 else 100.0 for date in dates}
    train_rows = [("area", date, 8, demand[date]) for date in dates[:-7]]
    schema = "area_id string, bucket_date date, hour bigint, demand double"
    train_df = rows.create_df(spark, train_rows, schema)
    assert to_sorted_tuples(forecast.predict(forecast.fit(train_df), dates[-7:])) == [
        ("area", date, hour, pytest.approx(demand[date] * (hour == 8), abs=1))
        for date in dates[-7:]
        for hour in range(24)
    ]


def test_fitted_ratios_outperform_raw_cell_ratios(spark, folder):
    sql = """-- uses: usable
        SELECT cell_id, sum(if(is_test, 0, trip))::INT, sum(if(is_test, 0, nonzero))::INT,
               sum(if(is_test, trip, 0))::INT, sum(if(is_test, nonzero, 0))::INT
        FROM (SELECT *, bucket_date >= max(bucket_date) OVER () - 3 AS is_test FROM usable)
        GROUP BY cell_id"""
    result_df = learning.cell_ratio_fit(spark, folder)
    assert to_sorted_tuples(result_df.drop("fitted_ratio")) == to_sorted_tuples(
        run_sql(folder, sql)
    )
    cells = result_df.where("test_opens > 0").toPandas()

    def weighted_squared_error(ratios):
        return (
            (cells.test_trips - ratios * cells.test_opens) ** 2 / cells.test_opens
        ).sum()

    raw_ratios = (cells.train_trips / cells.train_opens).where(
        cells.train_opens > 0, 1.0
    )
    assert weighted_squared_error(cells.fitted_ratio) < weighted_squared_error(
        raw_ratios
    )


def test_conversion_model_learns_booking_rate_per_cell(spark, tmp_path):
    high_rate, low_rate, unseen = locations = [
        rows.DEFAULT_LOCATION,
        (10, 10),
        (20, 20),
    ]
    samples = [(high_rate, index < 90) for index in range(100)] + [
        (low_rate, n < 10) for n in range(100)
    ]
    opens, trips, tomorrow = [], [], rows.T0 + 86_400
    for index, (location, booked) in enumerate(samples):
        opens.append(
            rows.make_message(index, rows.passenger_event(place=location), sender=index)
        )
        trips += [rows.make_message(index, rows.trip_event(), sender=index)] * booked
    for index, location in enumerate(locations, start=len(samples)):
        opens.append(
            rows.make_message(index, rows.passenger_event(tomorrow, location), tomorrow)
        )
    rows.write_tables(tmp_path, passenger_messages=opens, trip_messages=trips)
    predictions = dict(
        zip(
            locations, to_sorted_tuples(learning.trip_conversion_model(spark, tmp_path))
        )
    )
    assert predictions[high_rate][3] > 0.7 and predictions[low_rate][3] < 0.3
    assert predictions[unseen][3] == pytest.approx(0.5)


def test_profile_clusters_are_stable_and_near_optimal(spark, folder):
    hourly_sums = ", ".join(
        f"sum(if(hour(bucket_start) = {hour}, demand, 0))" for hour in range(24)
    )
    sql = f"""-- uses: usable
        SELECT cell_id, {hourly_sums} FROM usable GROUP BY cell_id HAVING round(sum(demand), 6) >= 20"""
    cells = to_sorted_tuples(run_sql(folder, sql))
    ids, totals, labels, distances = zip(
        *to_sorted_tuples(learning.cell_profile_clusters(spark, folder))
    )
    demand = np.array([row[1:] for row in cells])
    assert ids == tuple(row[0] for row in cells) and totals == pytest.approx(
        demand.sum(axis=1)
    )
    assert set(labels) == {0, 1, 2, 3}

    profiles, labels = demand / demand.sum(axis=1, keepdims=True), np.array(labels)
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    centroid_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(labels)), labels]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.95
    assert sum(distances) <= 1.1 * best_kmeans_cost(profiles)


@pytest.mark.parametrize("peak_hours", [[8], [8] * 60, [8] * 57 + [12, 18, 23]])
def test_few_distinct_profiles_get_separate_clusters(spark, tmp_path, peak_hours):
    versions = [
        rows.make_totals_row(
            1, (0, 0, 0, 20), bucket=3600 * hour, cell=plain.cell_id(index, 0)
        )
        for index, hour in enumerate(peak_hours)
    ]
    data_dir = rows.write_tables(tmp_path, count_versions=versions)
    _, _, labels, distances = zip(
        *to_sorted_tuples(learning.cell_profile_clusters(spark, data_dir))
    )
    assert len(set(labels)) == len(set(peak_hours))
    assert distances == (0,) * len(peak_hours)
