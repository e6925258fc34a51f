"""Every job that has SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from flowlane.plans import jobs
from flowlane.plans.oracles import oracle_queries
from tests.oracle_compare import assert_same

ORACLES = oracle_queries()
# Bytes spread over intervals are rounded to a millionth of a byte.
TOLERANCES = {"exporter_p95_rate": 1e-10}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    tables_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, ORACLES[name], tables_dir, TOLERANCES.get(name, 0))
