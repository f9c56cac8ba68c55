"""Inputs: the delivered-files table, a landing folder, template listings and report specs.

A fleet's data lives in a folder of Parquet tables (``export_files``, ``template_files``,
``template_runs``, ``report_specs``). ``read_landing_folder`` gives the same shape as
``export_files`` straight from a landing folder tree of CSV files, so every job can run on either.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import hadoop_path

EXPORT_FILES = "export_files"
TEMPLATE_FILES = "template_files"
TEMPLATE_RUNS = "template_runs"
REPORT_SPECS = "report_specs"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def export_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EXPORT_FILES)


def template_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TEMPLATE_FILES)


def template_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TEMPLATE_RUNS)


def report_specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REPORT_SPECS)


def read_landing_folder(spark: SparkSession, landing: str, since: dt.datetime | None = None) -> DataFrame:
    """Delivered files of a landing folder tree as ``file_id, path, content, arrived_at``.

    ``path`` is relative to the landing folder with ``/`` separators; ``file_id`` is a hash of the
    path (a path never names two different files) and ``arrived_at`` the file's modification
    time. Spark's binary file source skips empty files and names starting with ``_`` or ``.``.

    With ``since``, only files that landed from then on come back, however old the collection is. A file
    that lands changes the time of its instance's folder, so older folders are not listed again;
    stores that keep no times of folders have all of them listed. Times are UTC if they have no zone.
    """
    root = landing.rstrip("/")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    folders = [root]
    if since is not None:
        start = since if since.tzinfo else since.replace(tzinfo=dt.timezone.utc)
        path, fs = hadoop_path(spark, root)
        found = [(entry.getPath().toString(), entry.getModificationTime()) for entry in fs.listStatus(path)]
        folders = [name for name, changed in found if not changed or changed >= int(start.timestamp()) * 1000]
        # The option takes whole seconds and leaves out its own.
        before = start.astimezone(dt.timezone.utc) - dt.timedelta(seconds=1)
        reader = reader.option("modifiedAfter", before.strftime("%Y-%m-%dT%H:%M:%S")).option("timeZone", "UTC")
    raw = reader.load(folders) if folders else spark.createDataFrame([], "path string, modificationTime timestamp, length bigint, content binary")
    prefix_len = F.length(F.regexp_extract(F.col("path"), r"^(.*?" + _escape(root.split("://")[-1]) + "/)", 1))
    rel = F.substr("path", prefix_len + 1)
    return raw.select(
        F.xxhash64(rel).alias("file_id"),
        rel.alias("path"),
        "content",
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
    )


def _escape(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in text)
