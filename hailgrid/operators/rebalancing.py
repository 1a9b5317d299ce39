"""Driver rebalancing: move as many spare drivers as possible to adjacent cells with a shortage.

Drivers only move between a surplus cell and a shortage cell that share an edge, so each connected
component of such cells, per bucket and model, is an independent maximum-flow problem. These regions
are separated by cells that were inactive or balanced in the bucket, and are solved in parallel.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, timestamp_seconds, unix_seconds

from hailgrid.functions import s2
from hailgrid.functions.arrow_rows import map_rows
from hailgrid.functions.columns import zero_if_null
from hailgrid.operators import regions
from hailgrid.schemas import KEY
from hailgrid.session import truncate_lineage, task_count

_PROBLEM_KEY = ["second", "vehicle_model"]
_FLOW_SCHEMA = "second bigint, vehicle_model string, from_cell bigint, to_cell bigint, drivers bigint"


def compute_cell_balances(usable_totals: DataFrame) -> DataFrame:
    """Compute each key's shortage (`need`) or surplus (`spare`) as an integer driver count."""
    return usable_totals.selectExpr(
        *KEY,
        "greatest(ceil(demand - supply), 0) AS need",
        "greatest(floor(supply - demand), 0) AS spare",
    ).filter("need > 0 OR spare > 0")


def compute_optimal_plan(
    balances: DataFrame, tile_levels: Sequence[int] = regions.TILE_LEVELS
) -> DataFrame:
    """Maximize the `drivers` moved between adjacent cells, given `compute_cell_balances` output."""
    balances = balances.withColumn("second", unix_seconds("bucket_start"))
    surplus_cells = balances.filter("spare > 0").selectExpr(
        *_PROBLEM_KEY, "cell AS from_cell", "spare"
    )
    edges = truncate_lineage(
        s2.with_neighbours(balances.filter("need > 0"))
        .selectExpr(*_PROBLEM_KEY, "neighbour AS from_cell", "cell AS to_cell", "need")
        .join(surplus_cells, [*_PROBLEM_KEY, "from_cell"])
    )
    vertices = edges.selectExpr(
        *_PROBLEM_KEY, "explode(array(from_cell, to_cell)) AS cell"
    )
    labels = regions.find_connected_components(vertices, tile_levels).withColumnRenamed(
        "cell", "to_cell"
    )
    flows = _solve_regions(edges.join(labels, [*_PROBLEM_KEY, "to_cell"]))
    return flows.select(
        timestamp_seconds("second").alias("bucket_start"),
        "vehicle_model",
        *(s2.cell_id(name).alias(name) for name in ("from_cell", "to_cell")),
        "drivers",
    )


def compute_plan_coverage(balances: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute how much of the shortage the plan covers, for each bucket and model that has one."""
    return (
        balances.unionByName(plan, allowMissingColumns=True)
        .groupBy("bucket_start", "vehicle_model")
        .agg(
            F.sum("need").alias("needed"),
            F.sum("spare").alias("spare"),
            zero_if_null(F.sum("drivers")).alias("moved"),
        )
        .filter("needed > 0")
        .withColumn("uncovered", expr("needed - moved"))
    )


def _solve_regions(edges: DataFrame) -> DataFrame:
    def solve_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (epoch_seconds, model, _), group in groupby(rows, key=itemgetter(0, 1, 2)):
            for flow in _compute_max_flow([row[3:] for row in group]):
                yield epoch_seconds, model, *flow

    partitioned = (
        edges.select(*_PROBLEM_KEY, "region", "from_cell", "spare", "to_cell", "need")
        .repartition(task_count(edges.sparkSession), *_PROBLEM_KEY, "region")
        .sortWithinPartitions(*_PROBLEM_KEY, "region", "from_cell", "to_cell")
    )
    return map_rows(partitioned, solve_partition, _FLOW_SCHEMA)


def _compute_max_flow(edges: list[tuple]) -> list[tuple]:
    """Compute a maximum flow using augmenting paths.

    Takes (source, spare, sink, need) edges and returns (source, sink, drivers) flows.
    `residual[u][v]` is the remaining capacity from u to v. On a reverse edge, from sink to source,
    it equals the number of drivers already moved.
    """
    surplus = {source: drivers for source, drivers, _, _ in edges}
    shortage = {sink: drivers for _, _, sink, drivers in edges}
    residual = defaultdict(dict)
    for source, drivers, sink, _ in edges:
        residual[source][sink], residual[sink][source] = drivers, 0
    dead_ends = set()
    for source in surplus:
        while surplus[source] and (
            path := _find_augmenting_path(source, residual, shortage, dead_ends)
        ):
            drivers = min(
                surplus[source],
                shortage[path[-1]],
                *(residual[u][v] for u, v in pairwise(path)),
            )
            surplus[source] -= drivers
            shortage[path[-1]] -= drivers
            for u, v in pairwise(path):
                residual[u][v] -= drivers
                residual[v][u] += drivers
    flows = ((source, sink, residual[sink][source]) for source, _, sink, _ in edges)
    return [flow for flow in flows if flow[2]]


def _find_augmenting_path(
    source: int, residual: dict, shortage: dict, dead_ends: set
) -> list[int]:
    """Find a shortest path to a cell with a remaining shortage using breadth-first search.

    Cells that cannot reach a shortage never will later, so they are added to `dead_ends`.
    """
    predecessors, queue = {source: None}, [source]
    for cell in queue:
        if shortage.get(cell):
            path = [cell]
            while path[-1] != source:
                path.append(predecessors[path[-1]])
            return path[::-1]
        for neighbour, capacity in residual[cell].items():
            if (
                capacity
                and neighbour not in predecessors
                and neighbour not in dead_ends
            ):
                predecessors[neighbour] = cell
                queue.append(neighbour)
    dead_ends.update(queue)
    return []
