"""Settings, queries, indexes, waits, growth, gaps and monthly reports on a small made-up fleet, worked out by hand."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetmerge import jobs

OLD, MID, NEW = "202601040000000000", "202601060000000000", "202602010000000000"
FILES = {
    f"I1/H$S-DQ-1-Configuration Values-{OLD}.csv": "name,value,value_in_use\nold,1,1\n",
    f"I1/H$S-DQ-1-Configuration Values-{NEW}.csv": "name,value,value_in_use\nmem,8,4\nclr,0,0\n,1,1\n",
    f"I2/H$S-DQ-1-Configuration Values-{NEW}.csv": "value_in_use,name,value\n8,mem,8\n0,clr,0\n",
    f"I3/H$S-DQ-1-Configuration Values-{NEW}.csv": "value_in_use,name\n8,mem\n",
    f"I1/H$S-a-DQ-2-Top Avg Elapsed Time Queries-{NEW}.csv": 'Database Name,Short Query Text,Creation Time,Execution Count,Avg Elapsed Time\na,"q\r\n1",t,5,90\na,q2,t,1,90\na,q3,t,1,7\na,q4,t,x,7\n',
    f"I1/H$S-b-DQ-2-Top Avg Elapsed Time Queries-{NEW}.csv": 'Database Name,Short Query Text,Creation Time,Execution Count,Avg Elapsed Time\na,"q\n1",t,6,80\n',
    f"I1/H$S-b-DQ-2-Top Avg Elapsed Time Queries-{OLD}.csv": "Database Name,Short Query Text,Creation Time,Execution Count,Avg Elapsed Time\na,gone,t,6,800\n",
    f"I1/H$S-a-DQ-3-Index Usage - Writes-{NEW}.csv": "ObjectName,IndexName,index_id,Writes,Total Reads\nt,i1,2,5,0\nt,i2,2,5,1\nt,,1,5,0\nt,i3,3,0,0\nt,i4,3,9,\n",
    f"I1/H$S-DQ-4-Hardware Info-{NEW}.csv": "SQL Server Up Time (hrs)\n77\n88\n",
    f"I1/H$S-DQ-5-Top Waits-{OLD}.csv": "WaitType,Wait_Sec,Wait Count\nA,1.5,2\nB,9,9\nA,1,1\n",
    f"I1/H$S-DQ-5-Top Waits-{MID}.csv": "WaitType,Wait_Sec,Wait Count\nA,4.75,3\nC,1,1\n",
    f"I1/H$S-DQ-5-Top Waits-{NEW}.csv": "WaitType,Wait_Sec,Wait Count\nA,0.5,2\nB,10,11\n",
    f"I1/H$S-a-DQ-6-File Sizes and Space-{OLD}.csv": "Total Size in MB,Available Space In MB\n10,4\n5,x\n",
    f"I1/H$S-a-DQ-6-File Sizes and Space-{MID}.csv": "Total Size in MB,Available Space In MB\n",
    f"I1/H$S-a-DQ-6-File Sizes and Space-{NEW}.csv": "Available Space In MB,Total Size in MB\n1,35\n",
}


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    folder = tmp_path_factory.mktemp("trends")
    landed = pa.array([dt.datetime(2026, 2, 7)] * len(FILES), pa.timestamp("us"))
    rows = {"file_id": list(range(len(FILES))), "path": list(FILES), "content": [text.encode() for text in FILES.values()]}
    pq.write_table(pa.table(rows | {"arrived_at": landed}), folder / "export_files.parquet")
    spec = {"spec_set": "standard", "spec_no": 0, "placeholder": "<waits>", "kind": "table", "section": "Top Waits", "columns": [0], "max_rows": 2, "transpose": False, "title": None, "label_col": None, "value_col": None, "top_n": None}
    kinds = {"spec_no": pa.int32(), "columns": pa.list_(pa.int32()), "max_rows": pa.int32(), "transpose": pa.bool_(), "label_col": pa.int32(), "value_col": pa.int32(), "top_n": pa.int32()}
    pq.write_table(pa.Table.from_pylist([spec], pa.schema([(name, kinds.get(name, pa.string())) for name in spec])), folder / "report_specs.parquet")
    return str(folder)


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_settings(spark, fleet):
    assert _rows(jobs.config_drift(spark, fleet)) == [
        ("clr", "0", 2, ["I1", "I2"], True, 0), ("mem", "4", 1, ["I1"], False, 1), ("mem", "8", 2, ["I2", "I3"], True, 1),
    ]


def test_slow_queries(spark, fleet):
    assert _rows(jobs.slow_queries(spark, fleet)) == [("I1", "a", "q2", "t", 1, 90, 1, 1), ("I1", "a", "q3", "t", 3, 7, 1, 1), ("I1", "a", "q\n1", "t", 2, 80, 6, 2)]


def test_unused_indexes(spark, fleet):
    assert _rows(jobs.unused_indexes(spark, fleet)) == [("I1", "a", "t", "i1", 5, 77), ("I1", "a", "t", "i4", 9, 77)]


def test_waits(spark, fleet):
    old, mid, new = dt.datetime(2026, 1, 4), dt.datetime(2026, 1, 6), dt.datetime(2026, 2, 1)
    assert _rows(jobs.wait_history(spark, fleet)) == [("I1", "A", old, mid, 2.25, 0, None), ("I1", "A", mid, new, 0.5, 2, 0.25), ("I1", "B", old, new, 1.0, 2, 0.5)]


def test_growth(spark, fleet):
    old, mid, new = dt.datetime(2026, 1, 4), dt.datetime(2026, 1, 6), dt.datetime(2026, 2, 1)
    assert _rows(jobs.database_growth(spark, fleet)) == [("I1", "a", old, 2, 15.0, 6.0, None), ("I1", "a", mid, 0, None, None, None), ("I1", "a", new, 1, 35.0, 34.0, 1.0)]


def test_gaps(spark, fleet):
    found = [row for row in _rows(jobs.collection_gaps(spark, fleet)) if row[3] == "Configuration Values"]
    assert found == [("I1", MID, None, "Configuration Values", "absent", True)]


def test_monthly_reports(spark, fleet):
    cells = {(row.instance, row.period, row.row_no, row.text) for row in jobs.monthly_reports(spark, fleet).collect()}
    assert cells == {("I1", "01.2026", 0, "A"), ("I1", "01.2026", 1, "C"), ("I1", "02.2026", 0, "A"), ("I1", "02.2026", 1, "B")}
