"""Test spatial searches and graph algorithms over cells against brute-force implementations.

The tests also use very low size limits so that small inputs exercise the large-input code paths.
"""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from hailgrid.operators import decode, drivers, rebalancing, regions
from hailgrid.operators.steady_state import compute_steady_state, build_tiled_edges
from hailgrid.sources.dataset import Dataset
from tests.support import plain, rows
from tests.support.compare import assert_matches_statement, run_sql, to_sorted_tuples
from tests.support.rows import T0, make_message

CUBE_CORNER = (35.26439, 45.0)


def cells_around(centre, max_offset_degrees):
    offsets = np.arange(-max_offset_degrees, max_offset_degrees, 0.0008)
    return sorted(
        {
            plain.cell_id(lat, lng)
            for lat in centre[0] + offsets
            for lng in centre[1] + offsets
        }
    )


def read_neighbours(data_dir):
    neighbours = defaultdict(list)
    for cell, neighbour in to_sorted_tuples(
        run_sql(data_dir, "-- uses: adjacent\nFROM adjacent")
    ):
        neighbours[cell].append(neighbour)
    return neighbours


def max_matching_size(surplus, deficit, neighbours):
    """Return the size of a maximum bipartite matching of spare drivers to units of unmet demand."""
    driver_by_slot = {}

    def try_augment(driver, visited):
        for cell in neighbours[driver[0]]:
            for slot in ((cell, index) for index in range(deficit.get(cell, 0))):
                if slot not in visited:
                    visited.add(slot)
                    if slot not in driver_by_slot or try_augment(
                        driver_by_slot[slot], visited
                    ):
                        driver_by_slot[slot] = driver
                        return True
        return False

    return sum(
        try_augment((cell, n), set())
        for cell, count in surplus.items()
        for n in range(count)
    )


def test_shortage_regions_span_tiles_and_cube_faces(spark, tmp_path):
    rng = random.Random(7)
    shortage_cells = [
        cell for cell in cells_around(CUBE_CORNER, 0.025) if rng.random() < 0.62
    ]
    versions = [
        rows.make_totals_row(1, (0, 0, 0, 1), cell=cell) for cell in shortage_cells
    ]
    rows.write_tables(tmp_path, count_versions=versions)
    result = regions.shortage_regions(
        Dataset(spark, tmp_path).usable_totals(), (14, 13)
    ).toArrow()
    assert max(result["region_cells"].to_pylist()) > 50
    assert_matches_statement(result, tmp_path, "shortage_regions")


@pytest.mark.parametrize("tile_levels", [regions.TILE_LEVELS, (14, 13)])
def test_rebalancing_plan_is_feasible_and_optimal(spark, tmp_path, tile_levels):
    rng = random.Random(8)
    balances = {
        cell: rng.choice([-2, -1, 1, 2]) for cell in cells_around(CUBE_CORNER, 0.008)
    }
    surplus = {cell: balance for cell, balance in balances.items() if balance > 0}
    deficit = {cell: -balance for cell, balance in balances.items() if balance < 0}
    versions = [
        rows.make_totals_row(1, (surplus.get(c, 0), 0, 0, deficit.get(c, 0)), cell=c)
        for c in balances
    ]
    neighbours = read_neighbours(rows.write_tables(tmp_path, count_versions=versions))

    balances_df = rebalancing.compute_cell_balances(
        Dataset(spark, tmp_path).usable_totals()
    )
    outflow, inflow = Counter(), Counter()
    for _, _, source, target, count in to_sorted_tuples(
        rebalancing.compute_optimal_plan(balances_df, tile_levels)
    ):
        assert count > 0 and target in neighbours[source]
        outflow[source] += count
        inflow[target] += count
    assert outflow <= Counter(surplus) and inflow <= Counter(deficit)
    assert outflow.total() == max_matching_size(surplus, deficit, neighbours)


def test_steady_state_edges_are_spread_across_tiles(spark, large_tables):
    located_df = decode.filter_located_events(
        Dataset(spark, large_tables).decoded("driver")
    )
    tile_sizes = dict(
        to_sorted_tuples(
            build_tiled_edges(drivers.get_driver_moves(located_df))
            .groupBy("tile")
            .count()
        )
    )
    assert max(tile_sizes.values()) < sum(tile_sizes.values()) / 2


@pytest.mark.parametrize("tile_level", [13, 7])
def test_steady_state_matches_stationary_distribution(spark, tile_level):
    rng = random.Random(9)
    sources = [rng.randrange(40) for _ in range(300)]
    moves = [(source, source + rng.choice([-2, -1, 1, 3])) for source in sources] + [
        (90, 91)
    ]
    cells = sorted({cell for move in moves for cell in move})
    counts = np.zeros((len(cells), len(cells)))
    for source, target in moves:
        counts[cells.index(source), cells.index(target)] += 1
    out_degree = counts.sum(axis=1, keepdims=True)
    teleport = 1 / len(cells)
    transition_matrix = np.where(
        out_degree > 0,
        0.85 * counts / np.maximum(out_degree, 1) + 0.15 * teleport,
        teleport,
    )
    expected_shares = np.linalg.matrix_power(transition_matrix, 1000)[0]

    base_index = plain.cell_index(*rows.DEFAULT_LOCATION)
    cell_moves = [
        (base_index + source, base_index + target) for source, target in moves
    ]
    moves_df = rows.create_df(spark, cell_moves, "from_cell bigint, to_cell bigint")
    assert to_sorted_tuples(compute_steady_state(moves_df, tile_level=tile_level)) == [
        (
            plain.cell_id_from_index(base_index + cell),
            counts[n].sum(),
            counts[:, n].sum(),
            pytest.approx(share, 1e-8),
        )
        for n, (cell, share) in enumerate(zip(cells, expected_shares))
    ]
