"""Connected components (regions) of cells with a supply shortage.

Label propagation needs as many passes as a region's diameter. Using the S2 hierarchy takes three:
merge cells within small tiles, then those tiles' border cells within large tiles, then the large
tiles' border cells. The tile geometry bounds the number of cells a task handles in each pass.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, shiftright

from hailgrid.functions import s2
from hailgrid.functions.arrow_rows import map_rows
from hailgrid.functions.columns import round_for_comparison
from hailgrid.operators.skew import join_skewed
from hailgrid.session import truncate_lineage, task_count

# A level-7 tile has 65,536 cells. A level-3 tile has about 260,000 cells on level-7 tile borders.
TILE_LEVELS = (7, 3)

_WHOLE_SPHERE_BITS = 2 * s2.LEVEL + 3
_LINKED_SCHEMA = "cell bigint, was bigint, region bigint, beyond array<bigint>"


def shortage_regions(
    usable_totals: DataFrame, tile_levels: Sequence[int] = TILE_LEVELS
) -> DataFrame:
    """Return each cell with a net daily shortage, labelled with its connected shortage region."""
    shortage_cells = truncate_lineage(
        usable_totals.groupBy("bucket_date", "cell")
        .agg(expr("sum(demand) - sum(supply) AS shortage"))
        .filter(round_for_comparison("shortage") > 0)
    )
    labels = find_connected_components(
        shortage_cells.select("bucket_date", "cell"), tile_levels
    )
    labelled_cells = truncate_lineage(
        shortage_cells.join(labels, ["bucket_date", "cell"])
    )
    region_totals = labelled_cells.groupBy("bucket_date", "region").agg(
        count("*").alias("region_cells"), F.sum("shortage").alias("region_shortage")
    )
    return join_skewed(labelled_cells, region_totals, ["bucket_date", "region"]).select(
        "bucket_date",
        s2.cell_id("cell").alias("cell_id"),
        s2.cell_id("region").alias("region_id"),
        "region_cells",
        "region_shortage",
    )


def find_connected_components(
    cells: DataFrame, tile_levels: Sequence[int] = TILE_LEVELS
) -> DataFrame:
    """Label each `cell` with its `region`: the lowest cell connected to it through shared edges.

    All other columns act as grouping keys: cells connect only within a group. Duplicate rows are
    dropped.
    """
    keys = cells.drop("cell").columns
    key_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in cells.drop("cell").dtypes
    )
    border_cells = (
        s2.with_neighbours(cells)
        .groupBy(*keys, "cell")
        .agg(col("cell").alias("region"), collect_set("neighbour").alias("beyond"))
    )
    pass_results = []
    for tile_bits in (
        *(2 * (s2.LEVEL - level) for level in tile_levels),
        _WHOLE_SPHERE_BITS,
    ):
        tile = shiftright("cell", tile_bits).alias("tile")
        partitioned = (
            border_cells.select("cell", "region", "beyond", tile, *keys)
            .repartition(task_count(cells.sparkSession), *keys, "tile")
            .sortWithinPartitions(*keys, "tile")
        )
        merge_regions = partial(_merge_regions_in_tiles, tile_bits)
        pass_results.append(
            truncate_lineage(
                map_rows(partitioned, merge_regions, f"{key_schema}, {_LINKED_SCHEMA}")
            )
        )
        border_cells = pass_results[-1].filter("size(beyond) > 0")
        if border_cells.isEmpty():
            break

    labels = pass_results[0].select(*keys, "cell", "region")
    for pass_result in pass_results[1:]:
        label_mapping = pass_result.selectExpr(
            *keys, "was AS region", "region AS merged"
        ).distinct()
        labels = join_skewed(
            labels, label_mapping, [*keys, "region"], "left"
        ).selectExpr(*keys, "cell", "coalesce(merged, region) AS region")
    return labels


def _merge_regions_in_tiles(tile_bits: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Merge adjacent regions in each tile using union-find, keeping neighbours outside the tile."""
    for (tile, *key), group in groupby(rows, key=itemgetter(slice(3, None))):
        cells = {cell: (region, neighbours) for cell, region, neighbours, *_ in group}
        parent = {region: region for region, _ in cells.values()}
        for region, neighbours in cells.values():
            for neighbour in cells.keys() & neighbours:
                low, high = sorted(
                    (
                        _find_root(parent, region),
                        _find_root(parent, cells[neighbour][0]),
                    )
                )
                parent[high] = low
        for cell, (region, neighbours) in cells.items():
            external_neighbours = [
                neighbour for neighbour in neighbours if neighbour >> tile_bits != tile
            ]
            yield *key, cell, region, _find_root(parent, region), external_neighbours


def _find_root(parent: dict[int, int], region: int) -> int:
    while parent[region] != region:
        parent[region] = parent[parent[region]]
        region = parent[region]
    return region
