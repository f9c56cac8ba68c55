"""Jobs that plain SQL can state, compared with their reference SQL run by DuckDB."""

import math
import os

import duckdb
import pytest

from fleetmerge import jobs, sql

from .conftest import data_dir

TABLES = ["export_files", "template_files", "template_runs", "report_specs"]


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    return v


@pytest.mark.parametrize("name", sorted(sql.statements()))
@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_job_equals_reference_sql(spark, name, table_set):
    folder = data_dir(table_set)
    want = {tuple(_norm(v) for v in r) for r in _duck(folder).execute(sql.statements()[name]).fetchall()}
    df = getattr(jobs, name)(spark, folder)
    got = {tuple(_norm(v) for v in r) for r in df.collect()}
    assert got == want
