"""Tables that grow by batches and are never rewritten.

A batch writes one folder per table, ``<folder>/<table>/batch=<number>-<id>``, and then a marker under
``<folder>/complete``. Readers take batches with a marker only, so a job that fails leaves nothing
half-written in view, and running it again adds a batch of its own. One job writes at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import hadoop_path


class BatchLog:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def complete(self) -> list[str]:
        """The complete batches, oldest first; names sort in the order of writing."""
        path, fs = hadoop_path(self.spark, f"{self.folder}/complete")
        return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []

    def append(self, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> str:
        """Write ``tables`` as the next batch. Those with partition columns get folders by them, of even files."""
        held = self.complete()
        name = f"{int(held[-1].split('-')[0]) + 1 if held else 1:09d}-{uuid.uuid4().hex[:8]}"
        for table, df in tables.items():
            columns = (partition_by or {}).get(table)
            writer = df.hint("rebalance", *columns).write.partitionBy(*columns) if columns else df.write
            writer.mode("errorifexists").option("compression", "zstd").parquet(f"{self.folder}/{table}/batch={name}")
        path, fs = hadoop_path(self.spark, f"{self.folder}/complete/{name}")
        fs.create(path, False).close()
        return name

    def read(self, table: str, schema: str) -> DataFrame:
        """All complete batches of ``table`` (columns as in SQL), with the name of each row's batch in ``batch``."""
        known = T.StructType.fromDDL(f"{schema}, batch string")
        batches = self.complete()
        if not batches:
            return self.spark.createDataFrame([], known)
        # Read with its schema, so that partition values such as a section named 34 stay text.
        return self.spark.read.schema(known).parquet(f"{self.folder}/{table}").where(F.col("batch").isin(batches)).select(*known.names)
