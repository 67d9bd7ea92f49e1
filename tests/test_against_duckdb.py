"""Each job with an independent DuckDB formulation must return the same rows."""

import duckdb
import pytest

from frames import diff_rows
from triplens.plans import duckdb_sql, jobs, ml_jobs

NAMES = sorted(duckdb_sql.BY_QUERY)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in ("announcements", "timetable_responses", "stations"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield c
    c.close()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_duckdb(spark, folder, con, name):
    expected = con.sql(duckdb_sql.BY_QUERY[name]).df()
    job = getattr(jobs, name, None) or getattr(ml_jobs, name)
    actual = job(spark, folder).toPandas()
    assert diff_rows(actual, expected) == ""
