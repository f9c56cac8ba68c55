"""How a fleet develops and differs: settings, slow queries, unused indexes, waits, growth, missing exports.

As in ``health``, ``parsed`` has the readable exports of the sections that a function needs, columns are
found by exact name, and text that is no number counts as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .collections import collected_at, collection_stamp, database_name
from .health import HARDWARE, WAITS, hours_between, newest, number, records, value, whole_number

SETTINGS, SLOW_QUERIES, INDEX_WRITES, FILE_SIZES = "Configuration Values", "Top Avg Elapsed Time Queries", "Writes", "File Sizes and Space"


def _known_time(at: Column) -> Column:
    """``at``, or the oldest time there is if it is unknown."""
    return F.coalesce(at, F.lit("0001-01-01 00:00:00").cast("timestamp_ntz"))


def _with_place(parsed: DataFrame) -> DataFrame:
    """``parsed`` with the stamp, time and database that each file's name tells."""
    stamp = collection_stamp(F.col("file_name"))
    return parsed.withColumns({"stamp": stamp, "at": collected_at(stamp), "database": database_name(F.col("file_name"))})


def _last_of_equal(files: DataFrame, keys: list[str]) -> DataFrame:
    """Of files with equal ``keys``, the last by name."""
    return files.join(files.groupBy(*keys).agg(F.max("file_name").alias("file_name")), [*keys, "file_name"])


def config_drift(parsed: DataFrame) -> DataFrame:
    """Which instances have which value of each server setting, by their newest export.

    A value is usual if more instances have it than any other. It is pending on an instance whose configured
    value differs from the one in use.
    """
    server = newest(parsed.where(F.col("section") == SETTINGS)).where("database is null")
    listed = records(server).select("instance", value("name").alias("setting"), value("value_in_use").alias("value_in_use"), value("value").alias("configured"))
    each = listed.where("setting is not null").groupBy("setting", "value_in_use", "instance").agg(F.max(~F.col("configured").eqNullSafe(F.col("value_in_use"))).alias("pending"))
    found = each.groupBy("setting", "value_in_use").agg(
        F.count("*").alias("n_instances"), F.sort_array(F.collect_list("instance")).alias("instances"), F.count_if("pending").alias("n_pending")
    )
    setting = Window.partitionBy("setting")
    ranked = found.withColumn("_most", F.max("n_instances").over(setting)).withColumn("_with_most", F.count_if(F.col("n_instances") == F.col("_most")).over(setting))
    return ranked.select("setting", "value_in_use", "n_instances", "instances", ((F.col("n_instances") == F.col("_most")) & (F.col("_with_most") == 1)).alias("is_usual"), "n_pending")


def slow_queries(parsed: DataFrame) -> DataFrame:
    """Each instance's cached queries of its newest collection, ranked by average time.

    Every database exports the same server-wide list, moments apart. A query counts once, with the figures
    of the record that has seen most executions.
    """
    files = _with_place(parsed.where(F.col("section") == SLOW_QUERIES)).withColumn("at", _known_time(F.col("at")))
    last = files.join(files.groupBy("instance").agg(F.max("at").alias("at")), ["instance", "at"]).select(*parsed.columns)
    text = lambda name: F.replace(value(name), F.lit("\r\n"), F.lit("\n"))
    listed = records(last).select(
        "instance", "file_name", text("Database Name").alias("database_name"), text("Short Query Text").alias("query_text"), text("Creation Time").alias("created"),
        whole_number(value("Execution Count")).alias("execution_count"), whole_number(value("Avg Elapsed Time")).alias("avg_elapsed_time"),
    ).where("execution_count is not null and avg_elapsed_time is not null")
    queries = listed.groupBy("instance", "database_name", "query_text", "created").agg(
        F.max(F.struct("execution_count", "avg_elapsed_time")).alias("most"), F.count_distinct("file_name").alias("n_exports")
    )
    rank = F.rank().over(Window.partitionBy("instance").orderBy(F.desc("most.avg_elapsed_time")))
    return queries.select("instance", "database_name", "query_text", "created", rank.cast("bigint").alias("rank_no"), "most.avg_elapsed_time", "most.execution_count", "n_exports")


def unused_indexes(parsed: DataFrame) -> DataFrame:
    """Indexes that were written to and never read, by each database's newest export.

    The counters start with the server, so its uptime at the same collection says how much that means.
    Heaps and tables themselves (``index_id`` 0 and 1) are left out.
    """
    stamp = collection_stamp(F.col("file_name"))
    indexes = records(newest(parsed.where(F.col("section") == INDEX_WRITES)).where("database is not null")).select(
        "instance", database_name(F.col("file_name")).alias("database"), stamp.alias("stamp"), value("ObjectName").alias("table_name"), value("IndexName").alias("index_name"),
        whole_number(value("index_id")).alias("index_id"), whole_number(value("Writes")).alias("writes"), whole_number(value("Total Reads")).alias("reads"),
    ).where("index_id > 1 and writes > 0 and coalesce(reads, 0) = 0")
    hardware = _with_place(parsed.where(F.col("section") == HARDWARE)).where("database is null and stamp is not null").withColumn("record", F.try_element_at("records", F.lit(1)))
    uptime = hardware.groupBy("instance", "stamp").agg(F.max(F.struct("file_name", whole_number(value("SQL Server Up Time (hrs)")).alias("hours"))).alias("last"))
    return indexes.join(uptime, ["instance", "stamp"], "left").select("instance", "database", "table_name", "index_name", "writes", F.col("last.hours").alias("uptime_hours"))


def wait_history(parsed: DataFrame) -> DataFrame:
    """What each instance waited for from one collection to the next.

    The counters grow until the server restarts; where one fell, the newer figures are all there is.
    """
    files = _last_of_equal(_with_place(parsed.where(F.col("section") == WAITS)).where("database is null and at is not null"), ["instance", "at"])
    counted = records(files).select("instance", "at", value("WaitType").alias("wait_type"), number(value("Wait_Sec")).alias("sec"), whole_number(value("Wait Count")).alias("n"))
    totals = counted.where("wait_type is not null and sec is not null and n is not null").groupBy("instance", "wait_type", "at").agg(F.round(F.sum("sec"), 2).alias("sec"), F.sum("n").alias("n"))
    before = lambda name: F.lag(name).over(Window.partitionBy("instance", "wait_type").orderBy("at"))
    pairs = totals.withColumns({"from_at": before("at"), "old_sec": before("sec"), "old_n": before("n")}).where("from_at is not null")
    restarted = (F.col("sec") < F.col("old_sec")) | (F.col("n") < F.col("old_n"))
    waited = pairs.select(
        "instance", "wait_type", "from_at", F.col("at").alias("to_at"),
        F.when(restarted, F.col("sec")).otherwise(F.round(F.col("sec") - F.col("old_sec"), 2)).alias("wait_sec"),
        F.when(restarted, F.col("n")).otherwise(F.col("n") - F.col("old_n")).alias("wait_count"),
    )
    return waited.withColumn("avg_wait_sec", F.when(F.col("wait_count") != 0, F.col("wait_sec") / F.col("wait_count")))


def database_growth(parsed: DataFrame) -> DataFrame:
    """The size of every database at each collection, and how fast its data grew since the last known size."""
    files = _last_of_equal(_with_place(parsed.where(F.col("section") == FILE_SIZES)).where("database is not null and at is not null"), ["instance", "database", "at"])
    listed = files.select("instance", "database", "at", "names", F.explode_outer("records").alias("record"))
    total, free = number(value("Total Size in MB")), number(value("Available Space In MB"))
    sizes = listed.groupBy("instance", "database", F.col("at").alias("collected_at")).agg(
        F.count("record").alias("n_files"), F.round(F.sum(total), 2).alias("total_mb"), F.round(F.sum(total - free), 2).alias("used_mb")
    )
    earlier = Window.partitionBy("instance", "database").orderBy("collected_at").rowsBetween(Window.unboundedPreceding, -1)
    known = F.last(F.when(F.col("used_mb").isNotNull(), F.struct("used_mb", "collected_at")), ignorenulls=True).over(earlier)
    days = hours_between(F.col("_known.collected_at"), F.col("collected_at")) / 24
    return sizes.withColumn("_known", known).withColumn("used_mb_per_day", (F.col("used_mb") - F.col("_known.used_mb")) / days).drop("_known")


def collection_gaps(files: DataFrame) -> DataFrame:
    """What each collection failed to deliver for a server or database, and whether a later one made up for it.

    A section is expected of servers, or of databases, if more than half of their collections have it.
    ``files`` has every classified export with its ``status``.
    """
    named = _with_place(files).where("stamp is not null").withColumns({"of": F.coalesce(F.concat(F.lit("="), "database"), F.lit("")), "per_server": F.col("database").isNull()})
    unit = ["instance", "stamp", "of"]
    held = named.groupBy(*unit, "per_server", "section").agg(F.max(F.col("status") == "ok").alias("readable"))
    units = named.select(*unit, "per_server").distinct()
    totals = units.groupBy("per_server").agg(F.count("*").alias("n_units"))
    expected = held.groupBy("per_server", "section").agg(F.count("*").alias("n")).join(totals, "per_server").where("2 * n > n_units").select("per_server", "section")
    absent = units.join(expected, "per_server").join(held, [*unit, "section"], "left_anti").select(*unit, "section", F.lit("absent").alias("reason"))
    gaps = absent.unionByName(held.where("not readable").select(*unit, "section", F.lit("unreadable").alias("reason")))
    last = named.where("status = 'ok'").groupBy("instance", "of", "section").agg(F.max(_known_time(F.col("at"))).alias("last"))
    later = F.coalesce(F.col("last") > _known_time(collected_at(F.col("stamp"))), F.lit(False))
    database = F.when(F.col("of") != "", F.substr("of", F.lit(2)))
    return gaps.join(last, ["instance", "of", "section"], "left").select("instance", "stamp", database.alias("database"), "section", "reason", later.alias("recovered"))
