"""Jobs on a small made-up fleet whose every expected value is written by hand."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetmerge import jobs
from fleetmerge.sources import store

STAMP = "202601050011000000"
FILES = {
    f"INS1A/H$S-DQ-1-CPU Usage by Database-{STAMP}.csv": "Rank,Name,x,Percent\n1,db1,0,75\n2,db2,0,25\n",
    f"INS1A/H$S-DQ-2-Numbers-{STAMP}.csv": 'lsn,int,num,flag,line,a,a,a.1\n1234567890123456789012345,1,1.5,True,"12\n",p,q,r\n7,-2,3,false,"1\n",s,t,u\n',
    "INS1A/H$S-My-Db-DQ-3-Space-202601040011000000.csv": "v\nold\n",
    f"INS1A/H$S-My-Db-DQ-3-Space-{STAMP}.csv": "v\nnew\n",
    "INS1A/H$S-My-Db-DQ-3-Space-202601060011000000.csv": 'v\n"open\n',
    "INS1A/H$S-DQ-4-Late-99999999999999000.csv": "v\n1\n",
    "INS1A/H$S-DQ-4-Late-999999999999990000.csv": "v\n1\n",
    f"INS2/H$S-DQ-3-Space-{STAMP}.csv": "v\n1\n",
}
SPECS = [
    ("standard", 0, "<cpu>", "table", "CPU Usage by Database", [1, 3]),
    ("standard", 1, "<none>", "table", "Space", [5, 9]),
    ("tables_only", 0, "<cpu>", "table", "CPU Usage by Database", [1, 3]),
    ("tables_only", 1, "<space>", "table", "Space", None),
    ("tables_only", 2, "<gone>", "table", "No Such Section", None),
]
RUNS = [(0, 0, "body", "CPU <c"), (0, 1, "body", "pu> and <space> here"), (1, 0, "body", "<gone>"), (2, 0, "table", "<cpu>")]


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    folder = tmp_path_factory.mktemp("fleet")
    landed = dt.datetime(2026, 1, 5, 12)
    spec = {"max_rows": None, "transpose": False, "title": None, "label_col": None, "value_col": None, "top_n": None}
    kinds = {"columns": pa.list_(pa.int32()), "spec_no": pa.int32(), "max_rows": pa.int32(), "transpose": pa.bool_(), "label_col": pa.int32(), "value_col": pa.int32(), "top_n": pa.int32()}
    names = ["spec_set", "spec_no", "placeholder", "kind", "section", "columns"]
    rows = [dict(zip(names, values)) | spec for values in SPECS]
    tables = {
        "export_files": pa.table({"file_id": list(range(len(FILES))), "path": list(FILES), "content": [text.encode() for text in FILES.values()], "arrived_at": pa.array([landed] * len(FILES), pa.timestamp("us"))}),
        "report_specs": pa.Table.from_pylist(rows, pa.schema([(name, kinds.get(name, pa.string())) for name in rows[0]])),
        "template_files": pa.table({"file_name": ["R_INS1_x.docx"], "modified_at": pa.array([landed], pa.timestamp("us")), "size_bytes": [1]}),
        "template_runs": pa.table({"file_name": ["R_INS1_x.docx"] * 4, "block_no": pa.array([r[0] for r in RUNS], pa.int32()), "run_no": pa.array([r[1] for r in RUNS], pa.int32()), "region": [r[2] for r in RUNS], "text": [r[3] for r in RUNS]}),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_types_never_lose_a_digit(spark, fleet):
    types = {row.column_name: row.type for row in jobs.infer_types(spark, fleet).where("section = 'Numbers'").collect()}
    assert types == {"lsn": "string", "int": "bigint", "num": "double", "flag": "boolean", "line": "string", "a": "string", "a.2": "string", "a.1": "string"}
    row = jobs.read_section(spark, fleet, "Numbers").where("column_name = 'lsn' and row_no = 0").first()
    assert (row.value_text, row.value_double) == ("1234567890123456789012345", None)


def test_renamed_columns_keep_their_values(spark, fleet):
    cells = {row.column_name: row.value for row in jobs.read_exports(spark, fleet).where("file_name like '%Numbers%' and record_no = 0").collect()}
    assert (cells["a"], cells["a.2"], cells["a.1"]) == ("p", "q", "r")
    assert {(row.n_files, row.missing_rows) for row in jobs.union_sections(spark, fleet).where("section = 'Numbers'").collect()} == {(1, 0)}


def test_store_has_reasons_and_counts_and_hides_unfinished_runs(spark, fleet, tmp_path):
    folder = str(tmp_path / "store")
    jobs.merge_exports(spark, fleet, folder)
    run = store.latest_run(spark, folder)
    files = {row.file_name: (row.status, row.error is None, row.n_rows) for row in spark.read.parquet(f"{run}/files").collect()}
    assert len(files) == len(FILES) and files["H$S-My-Db-DQ-3-Space-202601060011000000.csv"] == ("quarantined", False, None)
    sizes = {(row.instance, row.section): (row.n_files, row.n_rows) for row in spark.read.parquet(f"{run}/sections").collect()}
    assert sizes["INS1A", "Space"] == (2, 2)
    unfinished = store.new_run(folder)
    spark.range(1).write.parquet(f"{unfinished}/cells")
    assert store.latest_run(spark, folder) == run


def test_a_report_table_merges_only_its_section(spark, fleet, monkeypatch):
    from fleetmerge.plans.fleet import Fleet

    one = Fleet(spark, fleet, placeholder="<cpu>")
    assert {(row.header, row.text) for row in one.tables().collect()} == {("Name", "db1"), ("Name", "db2"), ("Percent", "75"), ("Percent", "25")}
    assert {row.section for row in one.reported("standard").parsed.collect()} == {"CPU Usage by Database"}


def test_a_table_without_columns_is_empty(spark, fleet):
    found = {(row.instance, row.placeholder): (row.status, row.n_rows) for row in jobs.resolve_specs(spark, fleet).collect()}
    assert found == {("INS1A", "<cpu>"): ("ok", 2), ("INS1A", "<none>"): ("empty", 0), ("INS2", "<cpu>"): ("missing", None), ("INS2", "<none>"): ("empty", 0)}


def test_tables_land_after_their_blocks(spark, fleet, tmp_path):
    want = {(0, 0, "body", "text", "CPU  and  here"), (0, 1, "body", "table", "<space>"), (0, 2, "body", "table", "<cpu>"), (1, 0, "body", "text", "<gone>"), (2, 0, "table", "text", "<cpu>")}
    assert {tuple(row)[1:] for row in jobs.tables_only_layout(spark, fleet).collect()} == want
    folder = str(tmp_path / "report")
    cells = jobs.tables_only_report(spark, fleet, "INS1A", "R_INS1_x.docx", folder)
    assert {row.placeholder for row in cells.collect()} == {"<cpu>", "<space>"}
    assert {tuple(row)[1:] for row in spark.read.parquet(f"{store.latest_run(spark, folder)}/layout").collect()} == want


def test_late_exports_survive_impossible_stamps(spark, fleet):
    found = {row.file_name: (row.collected_at, row.late) for row in jobs.late_exports(spark, fleet).collect()}
    assert found["H$S-DQ-4-Late-999999999999990000.csv"] == (None, False)
    assert found["H$S-My-Db-DQ-3-Space-202601040011000000.csv"] == (dt.datetime(2026, 1, 4, 0, 11), True)


def test_collections_and_latest_exports(spark, fleet):
    timeline = {(row.instance, row.stamp): row for row in jobs.collection_timeline(spark, fleet).collect()}
    row = timeline["INS1A", STAMP]
    assert (row.collected_at, row.n_files, row.sections, row.databases) == (dt.datetime(2026, 1, 5, 0, 11), 3, ["CPU Usage by Database", "Numbers", "Space"], ["My-Db"])
    assert timeline["INS1A", "999999999999990000"].collected_at is None and timeline["INS2", STAMP].databases == []
    latest = {(row.instance, row.section, row.database): (row.file_name, row.n_files) for row in jobs.latest_exports(spark, fleet).collect()}
    assert latest["INS1A", "Space", "My-Db"] == (f"H$S-My-Db-DQ-3-Space-{STAMP}.csv", 2)
    assert latest["INS2", "Space", None] == (f"H$S-DQ-3-Space-{STAMP}.csv", 1)


def test_batch_report_jobs(spark, fleet, tmp_path):
    status = {tuple(row) for row in jobs.template_status(spark, fleet).collect()}
    assert status == {("R_INS1_x.docx", None, "INS1A", "matched", None), ("R_INS1_x.docx", "<cpu>", "INS1A", "ok", 2), ("R_INS1_x.docx", "<none>", "INS1A", "empty", 0)}
    assert {tuple(row) for row in jobs.write_report(spark, fleet, str(tmp_path / "reports")).collect()} == status
    assert jobs.template_report_cells(spark, fleet).count() == 4 and jobs.template_chart_slices(spark, fleet).count() == 0
    summary = jobs.fleet_reports(spark, fleet).first()
    assert (summary.instance, summary.n_tables, summary.n_cells, summary.n_placeholders_ok, summary.n_placeholders_not_filled) == ("INS1A", 1, 4, 1, 1)
    dated = {row.placeholder for row in jobs.tables_dated_report(spark, fleet).collect()}
    assert dated == set()
