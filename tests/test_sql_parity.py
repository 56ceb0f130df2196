"""Each job with reference SQL returns the same rows as DuckDB over the raw tables."""

import pytest
from compare import diff, duck_connection

from shortfall.plans import history_jobs, snapshot_jobs
from shortfall.plans.history_sql import HISTORY_SQL
from shortfall.plans.snapshot_sql import SNAPSHOT_SQL

JOBS = {**{n: getattr(history_jobs, n) for n in HISTORY_SQL},
        **{n: getattr(snapshot_jobs, n) for n in SNAPSHOT_SQL}}
SQL = {**HISTORY_SQL, **SNAPSHOT_SQL}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    df = JOBS[name](spark, base)
    expected = duck_connection(base).sql(SQL[name]).fetchall()
    assert diff([tuple(r) for r in df.collect()], expected, df.columns) is None
