"""Every job with reference SQL equals DuckDB's answer on the odd tables
(nulls, repeated rows, repeated keys)."""

import decimal
import math

import duckdb
import pytest

from metrostar.plans import jobs

from .conftest import data_dir

TABLES = ["tourism_matrix", "labour_matrix", "city_register", "country_list", "indicator_catalog"]

JOBS = {
    name: (getattr(jobs, name), getattr(jobs, f"{name.upper()}_SQL"))
    for name in [n[: -len("_SQL")].lower() for n in dir(jobs) if n.endswith("_SQL") and not n.startswith("_")]
    if hasattr(jobs, name)
}
JOBS["unpivot_years"] = (jobs.unpivot_years_job, jobs.UNPIVOT_YEARS_SQL)
FAILING = {"pivot_complete_strict"}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def multiset(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["odd"])
def source(request):
    path = data_dir(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, source, name):
    path, con = source
    fn, sql = JOBS[name]
    if name in FAILING:
        with pytest.raises(Exception):
            fn(spark, path).collect()
        return
    df = fn(spark, path)
    got = multiset(df.collect())
    res = con.sql(sql)
    assert df.columns == res.columns
    assert got == multiset(res.fetchall())
