"""What the exports say about a fleet's health: backups, disk space, CPU load, indexes, changes.

Each function reads ``parsed``, the readable exports of the sections it needs with their records,
and finds columns by exact name, whatever their position. Figures come from grouped aggregates with
map-side partial results, so an instance that has most of the records isn't gathered in one task.
Text that is no number or no time counts as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .charts import NUMBER_PATTERN
from .collections import collected_at, collection_stamp, database_name, latest_exports
from .types import INTEGER_PATTERN

BACKUPS, RECENT_BACKUPS = "Last Backup By Database", "Recent Full Backups"
HARDWARE, DATABASES, VOLUMES = "Hardware Info", "Database Properties", "Volume Info"
CPU_HISTORY, WAITS, MISSING_INDEXES = "CPU Utilization History", "Top Waits", "Missing Indexes"

#: Free space counts as shrinking from this many GB a day.
LEAST_DAILY_LOSS = 0.001

TIME_PATTERN = r"(?i)^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AP]M\z"


def records(parsed: DataFrame) -> DataFrame:
    """One row per record: ``instance, section, file_name, at, names, record_no, record``.

    ``at`` is the collection time in the file's name.
    """
    at = collected_at(collection_stamp(F.col("file_name")))
    return parsed.select("instance", "section", "file_name", at.alias("at"), "names", F.posexplode("records").alias("record_no", "record"))


def value(name: str) -> Column:
    """The record's text in the column called ``name``; null if the file has no such column."""
    place = F.array_position("names", F.lit(name)).cast("int")
    return F.when(place > 0, F.try_element_at("record", place))


def number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def exported_time(text: Column) -> Column:
    """A time written like ``12/31/2025 1:05:50 PM``, month first."""
    return F.try_to_timestamp(F.when(text.rlike(TIME_PATTERN), text), F.lit("M/d/yyyy h:mm:ss a")).cast("timestamp_ntz")


def hours_between(earlier: Column, later: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", earlier, later) / 3.6e9


def last_collected(files: DataFrame) -> DataFrame:
    """``instance, last_collected`` over the readable ones of ``files``."""
    at = collected_at(collection_stamp(F.col("file_name")))
    return files.where("status = 'ok'").groupBy("instance").agg(F.max(at).alias("last_collected"))


def backup_audit(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """When each database last had a full and a log backup, and how long before the newest
    collection of its instance. A database that was never backed up keeps its row."""
    summary = F.col("section") == BACKUPS
    named = records(parsed.where(F.col("section").isin(BACKUPS, RECENT_BACKUPS))).select(
        "instance",
        F.when(summary, value("Database")).otherwise(value("Database Name")).alias("database"),
        exported_time(F.when(summary, value("Last Full Backup")).otherwise(value("Backup Finish Date"))).alias("full"),
        exported_time(F.when(summary, value("Last Log Backup"))).alias("log"),
        "at",
    )
    found = named.where("database is not null").groupBy("instance", "database").agg(F.max("full").alias("last_full"), F.max("log").alias("last_log"), F.max("at").alias("last_seen"))
    return found.join(last_collected(files), "instance").select(
        "instance", "database", "last_full", "last_log", "last_seen",
        hours_between(F.col("last_full"), F.col("last_collected")).alias("full_age_hours"),
        hours_between(F.col("last_log"), F.col("last_collected")).alias("log_age_hours"),
    )


def volume_forecast(parsed: DataFrame) -> DataFrame:
    """When each volume runs full if its free space goes on changing as it did over all collections
    (the least-squares line through every measurement)."""
    points = records(parsed.where(F.col("section") == VOLUMES)).select("instance", value("volume_mount_point").alias("volume"), number(value("Available Size (GB)")).alias("free"), "at")
    days = hours_between(F.lit("2020-01-01 00:00:00").cast("timestamp_ntz"), F.col("at")) / 24
    lines = points.where("volume is not null and free is not null and at is not null").groupBy("instance", "volume").agg(
        F.count("*").alias("n_points"),
        F.max("at").alias("last_at"),
        F.max(F.struct("at", (-F.col("free")).alias("minus_free"))).alias("last"),
        F.when(F.min("at") < F.max("at"), F.regr_slope("free", days)).alias("gb_per_day"),
    )
    free = -F.col("last.minus_free")
    return lines.select(
        "instance", "volume", "n_points", "last_at", free.alias("free_gb"), "gb_per_day",
        F.when(F.col("gb_per_day") < -LEAST_DAILY_LOSS, free / -F.col("gb_per_day")).alias("days_left"),
    )


def cpu_by_hour(parsed: DataFrame) -> DataFrame:
    """CPU load of each instance by hour. Collections overlap; a sample that several of them hold
    counts once."""
    samples = records(parsed.where(F.col("section") == CPU_HISTORY)).select(
        "instance",
        exported_time(value("Event Time")).alias("at"),
        number(value("SQL Server Process CPU Utilization")).alias("server"),
        number(value("System Idle Process")).alias("idle"),
        number(value("Other Process CPU Utilization")).alias("other"),
    ).where("at is not null").distinct()
    return samples.groupBy("instance", F.date_trunc("hour", "at").cast("timestamp_ntz").alias("hour")).agg(
        F.count("*").alias("n_samples"), F.avg("server").alias("avg_server_cpu"), F.max("server").alias("max_server_cpu"), F.avg("other").alias("avg_other_cpu")
    )


def newest(parsed: DataFrame) -> DataFrame:
    """The exports that ``latest_exports`` names, with their database and records."""
    return parsed.join(latest_exports(parsed).select("instance", "file_name", "database"), ["instance", "file_name"])


def best_missing_indexes(parsed: DataFrame, top: int = 50) -> DataFrame:
    """Each instance's ``top`` index suggestions by advantage, over the newest export of every
    database. Equal suggestions each keep a rank."""
    texts = ["equality_columns", "inequality_columns", "included_columns"]
    suggested = records(newest(parsed.where(F.col("section") == MISSING_INDEXES))).select(
        "instance", number(value("index_advantage")).alias("index_advantage"), value("Database.Schema.Table").alias("table_name"),
        *(value(name).alias(name) for name in texts), whole_number(value("user_seeks")).alias("user_seeks"),
    )
    best = Window.partitionBy("instance").orderBy(F.desc("index_advantage"), "table_name", *texts, F.desc("user_seeks"))
    ranked = suggested.where("index_advantage is not null").withColumn("rank_no", F.row_number().over(best)).where(F.col("rank_no") <= top)
    return ranked.select("instance", F.col("rank_no").cast("bigint").alias("rank_no"), "index_advantage", "table_name", *texts, "user_seeks")


def collection_changes(parsed: DataFrame) -> DataFrame:
    """The records that each export has more or fewer copies of than the one before it.

    A record is its non-null values with their column names, so the order of columns doesn't
    matter. Each record counts for its own file and against the next one; what doesn't cancel out
    has changed.
    """
    files = parsed.select("instance", "section", "file_name", database_name(F.col("file_name")).alias("database"), collected_at(collection_stamp(F.col("file_name"))).alias("at"))
    in_order = Window.partitionBy("instance", "section", "database").orderBy("at", "file_name")
    linked = files.where("at is not null").select("*", F.lag("file_name").over(in_order).alias("previous_file"), F.lead("file_name").over(in_order).alias("next_file"))
    fields = F.filter(F.arrays_zip(F.col("names").alias("name"), F.transform("names", lambda _, i: F.replace(F.try_element_at("record", i + 1), F.lit("\r\n"), F.lit("\n"))).alias("value")), lambda field: field["value"].isNotNull())
    counted = (
        records(parsed).select("instance", "file_name", F.array_sort(fields).alias("fields"))
        .groupBy("instance", "file_name", "fields").agg(F.count("*").alias("n"))
        .join(linked.select("instance", "file_name", "previous_file", "next_file"), ["instance", "file_name"])
    )
    newer = counted.where("previous_file is not null").select("instance", "file_name", "fields", "n")
    older = counted.where("next_file is not null").select("instance", F.col("next_file").alias("file_name"), "fields", (-F.col("n")).alias("n"))
    changed = newer.unionByName(older).groupBy("instance", "file_name", "fields").agg(F.sum("n").alias("n")).where("n != 0")
    return changed.join(linked.select("instance", "section", "database", "previous_file", "file_name"), ["instance", "file_name"]).select(
        "instance", "section", "database", "previous_file", "file_name",
        F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"),
        F.col("fields.name").alias("column_names"), F.col("fields.value").alias("values"), F.abs("n").alias("n_records"),
    )


def fleet_scorecard(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per instance: its size, free disk space, CPU load, main wait and databases that were
    never backed up, each from the newest server-level export of its section. A figure without its
    section or column is null."""
    server = newest(parsed.where(F.col("section").isin(HARDWARE, DATABASES, VOLUMES, CPU_HISTORY, WAITS))).where("database is null")
    of = lambda section, figure: F.when(F.col("section") == section, figure)
    lists_names = F.max(of(DATABASES, F.array_contains("names", "Database Name")))
    first = F.col("record_no") == 0
    share = number(value("Wait Percentage"))
    wait = F.when(share.isNotNull() & value("WaitType").isNotNull(), F.struct((-share).alias("order"), value("WaitType").alias("name")))
    listed = server.select("instance", "section", "names", F.posexplode_outer("records").alias("record_no", "record"))
    figures = listed.groupBy("instance").agg(
        F.max(of(HARDWARE, F.when(first, number(value("Logical CPU Count"))))).try_cast("bigint").alias("logical_cpus"),
        F.max(of(HARDWARE, F.when(first, number(value("Physical Memory (MB)"))))).try_cast("bigint").alias("memory_mb"),
        F.when(lists_names, F.count_distinct(of(DATABASES, value("Database Name")))).alias("n_databases"),
        F.min(of(VOLUMES, number(value("Space Free %")))).alias("lowest_free_pct"),
        F.avg(of(CPU_HISTORY, number(value("SQL Server Process CPU Utilization")))).alias("avg_cpu_pct"),
        F.min(of(WAITS, wait))["name"].alias("top_wait"),
    )
    unsaved = backup_audit(files, parsed).groupBy("instance").agg(F.count_if(F.col("last_full").isNull()).alias("n_never_backed_up"))
    return last_collected(files).join(figures, "instance", "left").join(unsaved, "instance", "left")
