"""Session helpers: a local session for tests and tools, and the shared staging folder.

Intermediate tables that are read more than once (the parsed exports, range slices used by the
running offsets) are written as Parquet under the folder the cluster names in
``spark.checkpoint.dir``. Writing them cuts the lineage, so a lost executor recomputes only from
the staged table, and it keeps every later read deterministic.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "fleetmerge") -> SparkSession:
    """A local session configured the way the library expects (ANSI on, AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for staged tables: what ``spark.checkpoint.dir`` names, which all executors share.

    A session on this machine alone that names none gets a new temporary folder. On a cluster that
    would put each executor's files where no other one sees them, so there it is an error.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if configured:
        return configured
    if not (context.master == "local" or context.master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fleetmerge-"))
    return context.getCheckpointDir()


def new_stage_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one staged table of this run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/fleetmerge-{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str, partition_by: list[str] | None = None, cluster_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once to the shared staging folder and return the table read back.

    ``partition_by`` writes one folder per value, so later filters and joins on those columns
    read only the folders they need; ``cluster_by`` range-partitions the rows first, so each task
    writes few folders while a large value is still split over several tasks. The table is read
    back with its own schema, so partition values keep their type (a section named ``34`` stays
    text).
    """
    spark = df.sparkSession
    folder = new_stage_folder(spark, name)
    out = df.repartitionByRange(*cluster_by) if cluster_by else df
    writer = out.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder).select(*df.columns)
