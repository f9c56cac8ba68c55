"""Template catalog, matching, binding and text resolution against the model."""

import pytest

from fleetmerge import jobs
from fleetmerge.operators import templates

from .conftest import arrow_rows, data_dir

AS_OF = "2026-01-15"


def test_stamp_and_substitute(spark):
    folder = data_dir("sf0.01")
    stamped = {r.file_name: (r.period, r.replaced) for r in jobs.stamp_period(spark, folder, AS_OF).collect()}
    runs = arrow_rows(folder, "template_runs")
    for f, (period, replaced) in stamped.items():
        assert period == "01.2026"
        mine = {(r["block_no"], r["run_no"]): r for r in runs if r["file_name"] == f}
        assert replaced == sum(r["text"].count("<collect_date>") for r in mine.values() if r["region"] in ("body", "table", "footer"))
    subs = jobs.substitute_text(spark, folder, AS_OF).collect()
    assert all("<collect_date>" not in r.text for r in subs if r.region != "header")
    assert any("<collect_date>" in r.text for r in subs if r.region == "header")


def test_key_match_takes_least_dataset(spark):
    keys = spark.createDataFrame([("a.docx", "INS0001"), ("b.docx", "INS9"), ("c.docx", None), ("d.docx", "INSX")], "file_name string, key string")
    inst = spark.createDataFrame([("INS00012XYZ",), ("INS0001ABC",), ("INS77INSXQ",)], "instance string")
    got = {r.file_name: (r.instance, r.status) for r in templates.match_templates(keys, inst).collect()}
    assert got == {
        "a.docx": ("INS00012XYZ", "matched"),
        "b.docx": (None, "no_dataset"),
        "c.docx": (None, "no_key"),
        "d.docx": ("INS77INSXQ", "matched"),
    }
