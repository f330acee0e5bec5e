"""Every query with reference SQL returns exactly the rows the SQL returns (as multisets)."""

from __future__ import annotations

import pytest

from baize import queries as q
from baize.plans.sql import oracle_queries
from tests.helpers import duckdb_rows, rows_of

SQL = oracle_queries()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    got = rows_of(getattr(q, name)(spark, root))
    assert got == duckdb_rows(root, SQL[name])
