"""Batch job that updates the ratio store."""

from pyspark.sql import DataFrame

from hailgrid.operators import ratios, versions
from hailgrid.schemas import RATIO_SCHEMA
from hailgrid.sinks.table import Table, overwrite_table


def update_ratio_store(
    stored_versions: DataFrame, initial_ratios: DataFrame, output: str, update_id: str
) -> DataFrame:
    """Apply the update rule to the ratio store at `output`, seeded from `initial_ratios` if empty.

    The rule is multiplicative and must not be applied twice, so rerunning an applied `update_id`
    is a no-op. Returns each cell's old and new ratio.
    """
    spark = stored_versions.sparkSession
    changes_path = f"{output}/_updates/{update_id}"
    table = Table(spark, output, RATIO_SCHEMA)
    if table.has_applied(update_id):
        return spark.read.parquet(changes_path)
    store = initial_ratios if table.read().isEmpty() else table.read()
    changes = overwrite_table(
        ratios.compute_ratio_update(versions.get_current_rows(stored_versions), store),
        changes_path,
    )
    new_ratios = changes.selectExpr("cell_id", "new_ratio AS ratio")
    table.replace(ratios.upsert_ratios(store, new_ratios), update_id)
    return changes
