"""Sinks: the merged-section store and the report store.

The merged store keeps every cell of every section of every instance, partitioned by section, with
the column names and inferred types beside the rows. Each write goes to a new run folder
``<store>/run=<UTC time>-<id>`` and readers take the newest run, so a write replaces earlier
output for every reader without deleting anything the job did not make itself. Section names are
read back as text whatever they look like (``34``, ``1.5``), because the store is always read
with its declared schema.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_dir

CELLS_SCHEMA = T.StructType(
    [
        T.StructField("instance", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("section", T.StringType()),
    ]
)
COLUMNS_SCHEMA = T.StructType(
    [
        T.StructField("instance", T.StringType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("section", T.StringType()),
    ]
)
COMPLETE = "_COMPLETE"
CELL_COLUMNS = ["instance", "section", "row_no", "col_no", "column_name", "file_name", "value"]


def default_folder(spark: SparkSession, name: str) -> str:
    """``<checkpoint dir>/fleetmerge/<name>``: the shared folder used when no path is given."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/fleetmerge/{name}"


def new_run(store: str) -> str:
    """A fresh run folder under ``store``; run names sort in write order."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{store.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def hadoop_path(spark: SparkSession, name: str):
    """A Hadoop path and the file system it is in."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finish_run(spark: SparkSession, run: str) -> None:
    """Mark a run as complete; until then no reader takes it."""
    path, fs = hadoop_path(spark, f"{run}/{COMPLETE}")
    fs.create(path, True).close()


def latest_run(spark: SparkSession, store: str) -> str:
    """The newest complete run of ``store``; runs that failed or are still being written are passed over."""
    path, fs = hadoop_path(spark, store)
    found = [status.getPath() for status in fs.listStatus(path)] if fs.exists(path) else []
    runs = sorted(run.getName() for run in found if run.getName().startswith("run=") and fs.exists(hadoop_path(spark, f"{run}/{COMPLETE}")[0]))
    if not runs:
        raise FileNotFoundError(f"no complete run in {store}")
    return f"{store.rstrip('/')}/{runs[-1]}"


def write_sections(cells: DataFrame, column_types: DataFrame, files: DataFrame, sections: DataFrame, store: str) -> str:
    """Write merged cells and their column types, partitioned by section, as a new run.

    Beside them go ``files`` (each export's status, the reason if it was left out, its header and
    rows) and ``sections`` (files, rows and columns of each merged section).

    Range partitioning on (section, instance, row_no) keeps each task's output to a few section
    folders of sorted rows while a very large section is still split over many tasks. Returns
    the run folder written.
    """
    run = new_run(store)
    (
        cells.select(*[f.name for f in CELLS_SCHEMA.fields])
        .repartitionByRange("section", "instance", "row_no", "col_no")
        .sortWithinPartitions("section", "instance", "row_no", "col_no")
        .write.mode("errorifexists")
        .partitionBy("section")
        .parquet(f"{run}/cells")
    )
    (
        column_types.select(*[f.name for f in COLUMNS_SCHEMA.fields])
        .repartitionByRange("section", "instance", "col_no")
        .write.mode("errorifexists")
        .partitionBy("section")
        .parquet(f"{run}/columns")
    )
    files.select("instance", "section", "file_name", "status", "error", "header", "n_rows").write.parquet(f"{run}/files")
    sections.select("instance", "section", "n_files", "n_rows", "n_cols").write.parquet(f"{run}/sections")
    finish_run(cells.sparkSession, run)
    return run


def read_cells(spark: SparkSession, store: str, run: str | None = None) -> DataFrame:
    """Cells of one run (default: the newest) of a section store."""
    folder = run or latest_run(spark, store)
    return spark.read.schema(CELLS_SCHEMA).parquet(f"{folder}/cells").select(*CELL_COLUMNS)


def read_columns(spark: SparkSession, store: str, run: str | None = None) -> DataFrame:
    folder = run or latest_run(spark, store)
    return spark.read.schema(COLUMNS_SCHEMA).parquet(f"{folder}/columns")


def write_report_parts(parts: dict[str, DataFrame], folder: str) -> str:
    """Write each part of the finished reports (cells, slices, text, status) partitioned by
    template file name, as a new run of ``folder``; returns the run folder. A template's rows are
    range-partitioned by all other columns too, so an uncapped table is split over several tasks."""
    run = new_run(folder)
    for name, df in parts.items():
        df.repartitionByRange("file_name", *(c for c in df.columns if c != "file_name")).write.mode("errorifexists").partitionBy("file_name").parquet(f"{run}/{name}")
        finished = df.sparkSession
    finish_run(finished, run)
    return run


def read_report_part(spark: SparkSession, folder: str, name: str, schema: T.StructType, run: str | None = None) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{run or latest_run(spark, folder)}/{name}")
