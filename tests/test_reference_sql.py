"""Every report with reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from pitwall import reports
from pitwall.reference_sql import BY_QUERY

from compare import duckdb_rows, same_rows, spark_rows


@pytest.mark.parametrize("name", sorted(BY_QUERY))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    job = getattr(reports, name)
    s_cols, s_rows = spark_rows(job(spark, tables))
    d_cols, d_rows = duckdb_rows(tables, BY_QUERY[name])
    assert s_cols == d_cols
    ok, msg = same_rows(s_rows, d_rows)
    assert ok, msg
