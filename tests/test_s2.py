import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, struct

from hailgrid.functions import s2
from hailgrid.functions.sphere import great_circle_distance_metres
from tests.support import plain, rows
from tests.support.compare import to_sorted_tuples

KNOWN_CELLS = [
    (-90.0, 0.0, "12682136551749058560", "b00000004"),
    (-33.8688, 151.2093, "7715420700466479104", "6b12ae3fc"),
    (0.0, 0.0, "1152921505680588800", "100000004"),
    (7.2914, 80.64658, "4243347635626311680", "3ae366314"),
    (40.758, -73.9855, "9926593653994684416", "89c25855c"),
    (51.5074, -0.1278, "5221366101866184704", "487604ce4"),
    (90.0, 0.0, "5764607524107976704", "500000004"),
]


@pytest.fixture(scope="module")
def points(spark):
    """Return random points across the sphere and near every corner and edge of the S2 cube."""
    rng = random.Random(2)
    random_points = [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(1000)
    ]
    corners = [
        (lat, lng) for lat in (-35.26439, 0, 35.26439) for lng in (-135, -45, 45, 135)
    ]
    edges = [(lat, lng) for lat in (-45, 45) for lng in (-90, 0, 90, 180)]
    boundary_points = [
        (lat + rng.uniform(-0.003, 0.003), lng + rng.uniform(-0.003, 0.003))
        for lat, lng in (corners + edges) * 20
    ]
    return rows.create_df(
        spark,
        [*random_points, *boundary_points, (100.0, 400.0)],
        "lat double, lng double",
    )


def test_known_cells_on_every_face(spark):
    locations_df = rows.create_df(spark, KNOWN_CELLS, "lat double, lng double")
    cells_df = s2.with_cell(locations_df).select(
        "lat", "lng", s2.cell_id("cell"), s2.token("cell")
    )
    assert to_sorted_tuples(cells_df) == KNOWN_CELLS


@pytest.mark.parametrize("level", [1, 8, 15, 22, 30])
def test_cell_ids_match_reference_implementation(points, level):
    cells_df = s2.with_cell(points, level).select(
        "lat", "lng", s2.cell_id("cell", level)
    )
    for lat, lng, cell_id in to_sorted_tuples(cells_df):
        assert cell_id == plain.cell_id_from_index(
            plain.cell_index(lat, lng, level), level
        )


def test_parent_matches_coarser_cell_of_same_point(points):
    parents_df = s2.with_cell(points).select("lat", "lng", s2.parent("cell", 10))
    assert all(
        parent == plain.cell_index(lat, lng, 10)
        for lat, lng, parent in to_sorted_tuples(parents_df)
    )


def test_centre_lies_within_its_cell(points):
    centres_df = s2.with_centre(s2.with_cell(points).select("cell"))
    assert all(
        cell == plain.cell_index(lat, lng)
        for cell, lat, lng in to_sorted_tuples(centres_df)
    )


def test_cells_have_four_mutual_nearby_neighbours_including_across_faces(points):
    neighbours_df = s2.with_neighbours(s2.with_cell(points)).selectExpr(
        "struct(lat, lng) AS point", "cell AS start", "neighbour AS cell"
    )
    centre = struct(col("centre_lat").alias("lat"), col("centre_lng").alias("lng"))
    two_hop_df = s2.with_neighbours(s2.with_centre(neighbours_df)).select(
        "start", "cell", "neighbour", great_circle_distance_metres(col("point"), centre)
    )
    mutual_neighbours = defaultdict(set)
    for start, cell, second_hop, distance_metres in to_sorted_tuples(two_hop_df):
        assert distance_metres < 600
        mutual_neighbours[start] |= {cell} if second_hop == start else set()
    assert {len(cells - {start}) for start, cells in mutual_neighbours.items()} == {4}
    assert any(
        start >> 30 != cell >> 30
        for start, cells in mutual_neighbours.items()
        for cell in cells
    )


def test_strict_and_lenient_cell_id_parsing(spark):
    cell_id, token = KNOWN_CELLS[4][2:]
    cell_index = int(cell_id) >> 31
    non_canonical_ids = [token, token.upper(), f" {cell_id} ", f"00{cell_id}"]
    invalid_ids = [
        "",
        "-1",
        str(int(cell_id) + 1),
        str((6 << 61) + (1 << 30)),
        "9" * 25,
    ]
    input_df = rows.create_df(
        spark,
        [(text,) for text in [cell_id, *non_canonical_ids, *invalid_ids]],
        "text string",
    )
    text = col("text")
    parsed_df = input_df.select(
        text, s2.parse_cell_id(text), s2.parse_cell_id_or_token(text)
    )
    assert set(to_sorted_tuples(parsed_df)) == {
        (cell_id, cell_index, cell_index),
        *((text, None, cell_index) for text in non_canonical_ids),
        *((text, None, None) for text in invalid_ids),
    }


def test_null_coordinates_return_null_cell(spark):
    null_coords_df = rows.create_df(
        spark, [(None, None), (1.0, None)], "lat double, lng double"
    )
    assert to_sorted_tuples(s2.with_cell(null_coords_df).select("cell")) == [
        (None,),
        (None,),
    ]
