"""Plan shape: no Python evaluation, pruned scans, and results that do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from fleetmerge import jobs
from fleetmerge.plans.fleet import Fleet

from .conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["report_tables", "chart_series", "resolve_specs", "template_status", "export_manifest", "resolved_template_text"])
def test_no_python_in_plans(spark, job):
    plan = _plan(getattr(jobs, job)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_listing_reads_only_paths(spark):
    plan = _plan(jobs.list_exports(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<path:string>" in plan


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = {tuple(r) for r in Fleet(spark, folder).tables("standard").collect()}
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = {tuple(r) for r in Fleet(spark, folder).tables("standard").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many and few


def test_offsets_split_hot_groups(spark):
    """File offsets stay exact when one section holds many files spread over many slices."""
    from fleetmerge.operators.ordering import block_offsets, running_offsets

    rows = [("hot", f"f{i:05d}", i % 7) for i in range(3000)] + [("cold", f"g{i}", 1) for i in range(5)]
    df = spark.createDataFrame(rows, "grp string, name string, n long")
    got = {(r.grp, r.name): r.offset for r in running_offsets(df, ["grp"], ["name"], "n", "offset", slices=16).collect()}
    want, acc = {}, {}
    for g, name, n in sorted(rows, key=lambda r: (r[0], r[1])):
        want[(g, name)] = acc.get(g, 0)
        acc[g] = acc.get(g, 0) + n
    assert got == want
    numbered = df.withColumn("pos", F.regexp_extract("name", r"(\d+)", 1).cast("long"))
    got2 = {(r.grp, r.name): r.offset for r in block_offsets(numbered, ["grp"], "pos", "n", "offset", block_rows=64).collect()}
    assert got2 == want
