import glob
import os

import duckdb
import pytest

from postlens.plans import jobs
from postlens.plans.oracles import ORACLE_SQL


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(d, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(d, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f'CREATE VIEW "{name}" AS SELECT * FROM read_parquet(\'{f}\')')
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, small, odd, name):
    for d in (small, odd, small.replace("sf0.001", "sf0.01")):
        got = sorted((tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, d).collect()), key=repr)
        want = sorted((tuple(_norm(x) for x in r) for r in _duck(d, ORACLE_SQL[name])), key=repr)
        assert got == want
