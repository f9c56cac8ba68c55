"""The Spark jobs against the plain-Python model, on the small table sets and the odd one."""

import pytest

from fleetmerge import jobs
from fleetmerge.plans.fleet import Fleet

from .conftest import data_dir

SETS = ["sf0.001", "sf0.01", "odd"]


def _set(df, cols=None):
    return {tuple(r) for r in (df.select(*cols) if cols else df).collect()}


def test_store_round_trip(spark, tmp_path):
    folder = data_dir("sf0.001")
    store = str(tmp_path / "store")
    first = _set(jobs.merge_exports(spark, folder, store))
    again = _set(jobs.write_sections(spark, folder, store))
    assert first == again == _set(Fleet(spark, folder).merged.cells(), ["instance", "section", "row_no", "col_no", "column_name", "file_name", "value"])
