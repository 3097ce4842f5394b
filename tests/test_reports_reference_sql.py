"""Profiling reports and SQL sanity queries against their reference SQL, run by DuckDB."""

from __future__ import annotations

import pytest

from carestrata.plans import reports as R
from carestrata.plans import reports_sql as Q
from tests.conftest import assert_same_rows, duck_views

CASES = [(name, getattr(R, name), sql) for name, sql in Q.REFERENCE_SQL.items()]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    con = duck_views(data_dir)
    assert_same_rows(job(spark, data_dir), con, sql)
