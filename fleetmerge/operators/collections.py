"""Collections: the exports that one run of the health check left for an instance.

All exports of a run end in the same stamp, ``yyyyMMddHHmmss`` and four more digits; exports of one
database also name it, between the service and the query number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.naming import base_name, strip_ws


def collection_stamp(file_name: Column) -> Column:
    """The digits that end an export's name, null if it ends in something else."""
    parts = F.filter(F.transform(F.split(base_name(file_name), "-", -1), strip_ws), lambda part: part != "")
    last = F.try_element_at(parts, F.lit(-1))
    return F.when(last.rlike(r"^[0-9]{6,}\z"), last)


def collected_at(stamp: Column) -> Column:
    """The time a stamp begins with; null if it is too short or names no real time."""
    return F.when(F.length(stamp) >= 14, F.try_to_timestamp(F.substring(stamp, 1, 14), F.lit("yyyyMMddHHmmss"))).cast("timestamp_ntz")


def database_name(file_name: Column) -> Column:
    """The database an export is about, null for a server-level one.

    It stands after the first hyphen between the service's ``$`` and the query number's ``-DQ-``.
    """
    return F.nullif(F.regexp_extract(file_name, r"(?s)^[^$]*\$((?:(?!-DQ-)[^-])*)-(?!DQ-)(.*?)-DQ-", 2), F.lit(""))


def collection_timeline(exports: DataFrame) -> DataFrame:
    """Per instance and stamp: when it was, how many files it left, and what they cover.

    ``exports`` is the listing with sections; readable or not, each file counts once. Files without
    a stamp share one row.
    """
    known = exports.select("instance", "section", collection_stamp(F.col("file_name")).alias("stamp"), database_name(F.col("file_name")).alias("database"))
    return known.groupBy("instance", "stamp").agg(
        F.count("*").alias("n_files"), F.sort_array(F.collect_set("section")).alias("sections"), F.sort_array(F.collect_set("database")).alias("databases")
    ).select("instance", "stamp", collected_at(F.col("stamp")).alias("collected_at"), "n_files", "sections", "databases")


def latest_exports(files: DataFrame) -> DataFrame:
    """The newest readable export of every section and database of each instance.

    The newest has the latest collection time in its name, whenever it landed; of equal ones it is
    the last by name.
    """
    readable = files.where(F.col("status") == "ok").select("instance", "section", "file_name", database_name(F.col("file_name")).alias("database"), collected_at(collection_stamp(F.col("file_name"))).alias("at"))
    newest = readable.groupBy("instance", "section", "database").agg(
        F.max(F.struct(F.coalesce(F.col("at"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")).alias("order"), "file_name", "at")).alias("last"), F.count("*").alias("n_files")
    )
    return newest.select("instance", "section", "database", "last.file_name", F.col("last.at").alias("collected_at"), "n_files")


def newest_of_month(files: DataFrame) -> DataFrame:
    """Readable ``files`` with the latest collection time of their month, for each section and database.

    ``instance`` gets the month before it, as ``MM.yyyy`` and a space. Files without a time take no part.
    """
    at = collected_at(collection_stamp(F.col("file_name")))
    named = files.where("status = 'ok'").withColumns({"_at": at, "_of": F.coalesce(F.concat(F.lit("="), database_name(F.col("file_name"))), F.lit(""))}).where("_at is not null")
    monthly = named.withColumn("instance", F.concat_ws(" ", F.date_format("_at", "MM.yyyy"), "instance"))
    keys = ["instance", "section", "_of"]
    last = monthly.groupBy(*keys).agg(F.max("_at").alias("_at"))
    return monthly.join(last, [*keys, "_at"]).select(*files.columns)
