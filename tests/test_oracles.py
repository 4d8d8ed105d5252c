"""Queries whose result plain SQL can state: Spark against the DuckDB reference SQL."""

from __future__ import annotations

import pytest

from graphfold.oracles import ORACLES
from graphfold.plans import landing
from helpers import duckdb_rows, spark_rows

TABLES = ["ld_documents", "nt_lines", "csv_lines", "manifest_log", "price_quotes", "fund_register", "prefix_map"]


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    columns, expected = duckdb_rows(folder, ORACLES[name], TABLES)
    got = spark_rows(getattr(landing, name)(spark, folder), columns)
    assert got == expected
