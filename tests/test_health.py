"""Fleet health jobs on a small made-up fleet; every expected value is worked out by hand."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetmerge import jobs

OLD, NEW = "202601040000000000", "202601060000000000"
FILES = {
    f"I1/H$S-DQ-1-Last Backup By Database-{OLD}.csv": "Database,Last Full Backup,Last Log Backup\na,1/3/2026 12:00:00 AM,soon\nb,,\n,1/3/2026 12:00:00 AM,\n",
    f"I1/H$S-a-DQ-2-Recent Full Backups-{NEW}.csv": "Backup Finish Date,Database Name\n1/5/2026 12:30:00 PM,a\n13/5/2026 1:00:00 AM,a\n",
    f"I1/H$S-DQ-3-Volume Info-{OLD}.csv": "volume_mount_point,Available Size (GB),Space Free %\nC:,10,50\nD:,5,40\nE:,x,1\n",
    f"I1/H$S-DQ-3-Volume Info-{NEW}.csv": "Space Free %,Available Size (GB),volume_mount_point\n30,6,C:\n7.5,8,\n",
    f"I1/H$S-DQ-4-CPU Utilization History-{OLD}.csv": "Event Time,SQL Server Process CPU Utilization,System Idle Process,Other Process CPU Utilization\n1/4/2026 1:05:00 AM,10,80,10\n1/4/2026 1:06:00 AM,,80,x\nnever,1,1,1\n",
    f"I1/H$S-DQ-4-CPU Utilization History-{NEW}.csv": "Event Time,SQL Server Process CPU Utilization,System Idle Process,Other Process CPU Utilization\n1/4/2026 1:05:00 AM,10.0,80,10\n1/4/2026 1:06:00 AM,,80,\n1/4/2026 1:07:00 AM,30,60,20\n",
    f"I1/H$S-a-DQ-5-Missing Indexes-{OLD}.csv": "index_advantage,Database.Schema.Table\n999,gone\n",
    f"I1/H$S-a-DQ-5-Missing Indexes-{NEW}.csv": "index_advantage,Database.Schema.Table,user_seeks,equality_columns\n9,t1,3,c\n10,t2,1.5,c\nx,t3,1,c\n9,t1,3,\n",
    f"I1/H$S-DQ-6-Hardware Info-{NEW}.csv": "Logical CPU Count,Physical Memory (MB)\n8,much\n16,1\n",
    f"I1/H$S-DQ-7-Database Properties-{NEW}.csv": "Database Name\na\nb\na\n",
    f"I1/H$S-DQ-8-Top Waits-{NEW}.csv": "WaitType,Wait Percentage\nz,40\ny,40\nx,9\n,99\n",
    f"I2/H$S-DQ-7-Database Properties-{NEW}.csv": "Database Name\n",
    f"I3/H$S-DQ-7-Database Properties-{NEW}.csv": 'Database Name\n"open\n',
}


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    folder = tmp_path_factory.mktemp("health")
    rows = {"file_id": list(range(len(FILES))), "path": list(FILES), "content": [text.encode() for text in FILES.values()]}
    landed = pa.array([dt.datetime(2026, 1, 7)] * len(FILES), pa.timestamp("us"))
    pq.write_table(pa.table(rows | {"arrived_at": landed}), folder / "export_files.parquet")
    return str(folder)


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_backups(spark, fleet):
    old, new = dt.datetime(2026, 1, 4), dt.datetime(2026, 1, 6)
    assert _rows(jobs.backup_audit(spark, fleet)) == [("I1", "a", dt.datetime(2026, 1, 5, 12, 30), None, new, 11.5, None), ("I1", "b", None, None, old, None, None)]


def test_volumes(spark, fleet):
    old, new = dt.datetime(2026, 1, 4), dt.datetime(2026, 1, 6)
    first, second = _rows(jobs.volume_forecast(spark, fleet))
    assert first[:5] == ("I1", "C:", 2, new, 6.0) and first[5:] == pytest.approx((-2.0, 3.0))
    assert second == ("I1", "D:", 1, old, 5.0, None, None)


def test_overlapping_cpu_samples_count_once(spark, fleet):
    assert _rows(jobs.cpu_by_hour(spark, fleet)) == [("I1", dt.datetime(2026, 1, 4, 1), 3, 20.0, 30.0, 15.0)]


def test_missing_indexes(spark, fleet):
    best = [("I1", 1, 10.0, "t2", "c", None, None, None), ("I1", 2, 9.0, "t1", None, None, None, 3), ("I1", 3, 9.0, "t1", "c", None, None, 3)]
    assert _rows(jobs.best_missing_indexes(spark, fleet)) == best
    assert _rows(jobs.best_missing_indexes(spark, fleet, top=1)) == best[:1]


def test_changes(spark, fleet):
    changes = [row for row in jobs.collection_changes(spark, fleet).collect() if row.section == "Volume Info"]
    names = ["Available Size (GB)", "Space Free %", "volume_mount_point"]
    found = {(row.change, tuple(row.column_names), tuple(row["values"]), row.n_records) for row in changes}
    assert found == {
        ("removed", tuple(names), ("10", "50", "C:"), 1), ("removed", tuple(names), ("5", "40", "D:"), 1), ("removed", tuple(names), ("x", "1", "E:"), 1),
        ("added", tuple(names), ("6", "30", "C:"), 1), ("added", tuple(names[:2]), ("8", "7.5"), 1),
    }
    assert {(row.previous_file, row.file_name) for row in changes} == {(f"H$S-DQ-3-Volume Info-{OLD}.csv", f"H$S-DQ-3-Volume Info-{NEW}.csv")}


def test_scorecard(spark, fleet):
    new = dt.datetime(2026, 1, 6)
    assert _rows(jobs.fleet_scorecard(spark, fleet)) == [("I1", new, 8, None, 2, 7.5, 20.0, "y", 1), ("I2", new, None, None, 0, None, None, None, None)]
