"""Steady-state distribution of the fleet, computed as PageRank over observed driver moves.

A random walk either follows an outgoing move or restarts in any cell. A cell's steady-state share
is proportional to its expected visits when every cell starts with unit mass and restarts are dropped.
Propagating that mass one step per shuffle would take over a hundred shuffles. Since most moves are
short, edges are grouped by S2 tile instead: each task propagates mass locally within a tile,
and only cross-tile transitions need a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hailgrid.functions import s2
from hailgrid.functions.columns import sum_columns
from hailgrid.session import stored

# A tile at this S2 level is about 80 km across and contains at most 65,536 cells.
TILE_LEVEL = 7

_MIN_WALKER_MASS = 1e-13
_SHUFFLES_PER_CHECKPOINT = 4


def compute_steady_state(
    driver_moves: DataFrame,
    follow: float = 0.85,
    tolerance: float = 1e-9,
    tile_level: int = TILE_LEVEL,
) -> DataFrame:
    """Compute each cell's move counts and steady-state `share`, within relative error `tolerance`.

    `follow` is the damping factor: the probability of following a move rather than restarting.
    """
    if not 0 <= follow < 1:
        raise ValueError(f"follow must be at least 0 and below 1, not {follow}")
    edges = stored(build_tiled_edges(driver_moves, tile_level))
    endpoints_expr = "stack(2, from_cell, count, 0L, to_cell, 0L, count) AS (cell, moves_out, moves_in)"
    cells = (
        edges.selectExpr(endpoints_expr)
        .groupBy("cell")
        .agg(*sum_columns("moves_out", "moves_in"))
    )

    def walk_tile(tile_state: pa.Table, tile_edges: pa.Table) -> pa.Table:
        return _walk_within_tile(tile_state, tile_edges, follow)

    state = cells.selectExpr("cell", "0D AS visits", "1D AS walkers")
    while not state.filter(col("walkers") > tolerance).isEmpty():
        for _ in range(_SHUFFLES_PER_CHECKPOINT):
            state_by_tile = state.withColumn(
                "tile", s2.parent("cell", tile_level)
            ).groupBy("tile")
            state = state_by_tile.cogroup(edges.groupBy("tile")).applyInArrow(
                walk_tile, "cell bigint, visits double, walkers double"
            )
        state = stored(state.groupBy("cell").agg(*sum_columns("visits", "walkers")))
    share = col("visits") / state.agg(F.sum("visits")).scalar()
    return cells.join(state, "cell").select(
        s2.cell_id("cell").alias("cell_id"),
        "moves_out",
        "moves_in",
        share.alias("share"),
    )


def build_tiled_edges(
    driver_moves: DataFrame, tile_level: int = TILE_LEVEL
) -> DataFrame:
    """Build cell-to-cell edges with their move `count` and the `tile` of the source cell."""
    edges = driver_moves.groupBy("from_cell", "to_cell").count()
    return edges.withColumn("tile", s2.parent("from_cell", tile_level))


def _walk_within_tile(state: pa.Table, edges: pa.Table, follow: float) -> pa.Table:
    """Propagate the `walkers` mass within a tile; return updated visits and the outgoing mass."""
    cell_arrays = [
        state["cell"].to_numpy(),
        edges["from_cell"].to_numpy(),
        edges["to_cell"].to_numpy(),
    ]
    cells = np.unique(np.concatenate(cell_arrays))
    state_idx, src_idx, dst_idx = (
        np.searchsorted(cells, cell_ids) for cell_ids in cell_arrays
    )

    def sum_by_cell(indices: np.ndarray, weights) -> np.ndarray:
        return np.bincount(indices, np.asarray(weights, float), len(cells)).astype(
            float
        )

    is_in_tile = np.isin(cells, cell_arrays[0])
    transition_prob = (
        follow
        * edges["count"].to_numpy()
        / sum_by_cell(src_idx, edges["count"])[src_idx]
    )
    visits = sum_by_cell(state_idx, state["visits"])
    active_mass = sum_by_cell(state_idx, state["walkers"])
    outgoing_mass = np.zeros(len(cells))
    while active_mass.max() > _MIN_WALKER_MASS:
        visits += active_mass
        next_mass = sum_by_cell(dst_idx, active_mass[src_idx] * transition_prob)
        active_mass = next_mass * is_in_tile
        outgoing_mass += next_mass - active_mass
    return pa.table({"cell": cells, "visits": visits, "walkers": outgoing_mass})
