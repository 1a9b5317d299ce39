"""Tests for batch job output tables, including idempotency on reruns."""

import pytest

from hailgrid.jobs import totals
from hailgrid.jobs.ratios import update_ratio_store
from hailgrid.operators import versions
from hailgrid.plans.statements import load_statement
from hailgrid.schemas import RATIO_SCHEMA, VERSION_SCHEMA
from hailgrid.sources.stores import read_ratios, read_versions
from tests.support import rows
from tests.support.compare import to_sorted_tuples


def test_ratio_update_is_idempotent_per_id_and_preserves_other_cells(spark, tmp_path):
    stored_totals = [
        rows.make_totals_row(1, (0, 0, 4, 1), cell=cell) for cell in ("known", "new")
    ]
    stored_totals = rows.create_df(spark, stored_totals, VERSION_SCHEMA)
    unrelated_rows = [(3, "other", 0.1), (4, "other", 0.2), (5, None, 0.3)]
    ratios_df = rows.create_df(
        spark, [(1, "known", 2.0), (2, "known", 9.0), *unrelated_rows], RATIO_SCHEMA
    )
    for update_id, factor in [
        ("monday", 1 / 4),
        ("monday", 1 / 4),
        ("tuesday", 1 / 16),
    ]:
        changes_df = update_ratio_store(
            stored_totals, ratios_df, str(tmp_path), update_id
        )
        assert to_sorted_tuples(changes_df.select("new_ratio")) == [
            (factor,),
            (2 * factor,),
        ]
        updated, *unchanged, inserted = to_sorted_tuples(
            read_ratios(spark, str(tmp_path))
        )
        assert (updated, unchanged, inserted[1:]) == (
            (1, "known", 2 * factor),
            unrelated_rows,
            ("new", factor),
        )


def test_new_cell_gets_unique_id_when_max_bigint_is_in_use(spark, tmp_path):
    totals_df = rows.create_df(
        spark, [rows.make_totals_row(1, (0, 0, 4, 1))], VERSION_SCHEMA
    )
    ratios_df = rows.create_df(spark, [(2**63 - 1, "other", 2.0)], RATIO_SCHEMA)
    update_ratio_store(totals_df, ratios_df, str(tmp_path), "monday")
    assert (
        len(
            set(to_sorted_tuples(read_ratios(spark, str(tmp_path)).select("entity_id")))
        )
        == 2
    )
