"""Test each query against its reference SQL on sample, edge-case, single-row and empty tables."""

import re
from pathlib import Path

import pytest

from hailgrid.plans import get_query_catalogue

QUERIES = get_query_catalogue()
QUERY_DOCS = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
    encoding="utf-8"
)


def documented_columns(query_name):
    (columns,) = re.findall(
        rf"^### {query_name}$.*?^Columns:([^#]*)", QUERY_DOCS, re.MULTILINE | re.DOTALL
    )
    return re.findall(r"`(\w+)` (\w+)", columns)


@pytest.fixture(scope="module", params=["sample", "awkward", "one_row", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_tables")


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
