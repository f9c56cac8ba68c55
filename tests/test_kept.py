"""Kept exports and reports: nothing is parsed twice, and only what new files change is renewed."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetmerge import jobs
from fleetmerge.operators import ingest
from fleetmerge.plans.fleet import Fleet
from fleetmerge.plans.kept import KeptExports, KeptReports
from fleetmerge.sources import tables

from .conftest import data_dir

FOLDER = "odd"


def _set(df):
    return {tuple(row) for row in df.collect()}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("kept"))
    jobs.keep_exports(spark, data_dir(FOLDER), folder)
    return folder


def test_jobs_read_the_store_and_parse_nothing(spark, store, monkeypatch):
    want_section = _set(jobs.read_section(spark, data_dir(FOLDER), "Volume Info"))
    want_status = _set(jobs.template_status(spark, data_dir(FOLDER)))
    want_cells = _set(jobs.report_tables(spark, data_dir(FOLDER)))

    def fail(*args, **kwargs):
        raise AssertionError("an export was parsed")

    monkeypatch.setattr(ingest, "parse_exports", fail)
    assert _set(jobs.read_section(spark, data_dir(FOLDER), "Volume Info", store=store)) == want_section and want_section
    assert _set(jobs.template_status(spark, data_dir(FOLDER), store=store)) == want_status and want_status
    assert _set(jobs.report_tables(spark, data_dir(FOLDER), store=store)) == want_cells and want_cells
    plan = jobs.read_section(spark, data_dir(FOLDER), "Volume Info", store=store)._jdf.queryExecution().executedPlan().toString()
    assert "export_files" not in plan


def test_a_second_run_keeps_no_file_twice(spark, store):
    before = KeptExports(spark, store).table.count()
    batches = jobs.keep_exports(spark, data_dir(FOLDER), store).collect()
    assert KeptExports(spark, store).table.count() == before == sum(row.n_files for row in batches)


def test_statuses_parse_once(spark, monkeypatch):
    parses = []
    parse = ingest.parse_exports
    monkeypatch.setattr(ingest, "parse_exports", lambda *args, **kwargs: parses.append(1) or parse(*args, **kwargs))
    jobs.template_status(spark, data_dir(FOLDER)).collect()
    assert len(parses) == 1


def test_only_tables_with_new_files_are_renewed(spark, tmp_path):
    files = tables.export_files(spark, data_dir(FOLDER))
    specs = tables.report_specs(spark, data_dir(FOLDER))
    volumes = F.col("path").contains("Volume Info")
    kept = KeptExports(spark, str(tmp_path / "exports"))
    reports = KeptReports(spark, str(tmp_path / "reports"), specs)
    kept.take(files.where(~volumes))
    reports.refresh(kept)
    known = {row.instance for row in reports.status().collect()}
    kept.take(files.where(volumes))
    reports.refresh(kept)
    second = reports.log.complete()[-1]
    renewed = reports.log.read("status", "instance string, placeholder string").where(F.col("batch") == second).collect()
    assert {row.placeholder for row in renewed if row.instance in known} == {"<volume_info>"}
    reports.refresh(kept)
    assert reports.log.complete()[-1] == second  # nothing new, nothing written
    fleet = Fleet(spark, data_dir(FOLDER))
    assert _set(reports.cells()) == _set(fleet.tables())
    assert _set(reports.status()) == _set(fleet.status())
    assert {(r[0], r[1], r[3], r[4], round(r[6], 9)) for r in reports.slices().collect()} == {(r[0], r[1], r[3], r[4], round(r[6], 9)) for r in fleet.charts().collect()}


def test_capped_tables_skip_files_past_the_cap(spark):
    merged = Fleet(spark, data_dir(FOLDER)).merged
    limits = merged.sections.select("section", F.lit(5).cast("bigint").alias("needed")).distinct()
    want = {(r.instance, r.section, r.row_no) for r in merged.rows.where("row_no < 5").collect()}
    assert {(r.instance, r.section, r.row_no) for r in merged.first_rows(limits).collect()} == want


def test_unchanged_reports_are_not_written_again(spark, store, tmp_path):
    folder = str(tmp_path / "reports")
    run = lambda month: _set(jobs.write_report(spark, data_dir(FOLDER), folder, as_of=f"2026-{month}-01", store=store))
    first = run("01")
    written = os.listdir(f"{folder}/complete")
    assert run("01") == first and os.listdir(f"{folder}/complete") == written
    assert run("02") == first and len(os.listdir(f"{folder}/complete")) > len(written)


def test_landing_folder_from_a_time_on(spark, tmp_path):
    old, new = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    for name, when in (("INS1/a-DQ-1-A.csv", old), ("INS2/a-DQ-1-A.csv", old), ("INS2/late-DQ-1-A.csv", new)):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text("x\n1\n")
        os.utime(path, (when.timestamp(), when.timestamp()))
    os.utime(tmp_path / "INS1", (old.timestamp(), old.timestamp()))
    found = tables.read_landing_folder(spark, str(tmp_path), since=new)
    assert {row.path for row in found.collect()} == {"INS2/late-DQ-1-A.csv"}
    assert tables.read_landing_folder(spark, str(tmp_path)).count() == 3
