"""Every section as one wide, typed table over the whole fleet, ready for SQL.

A table has the columns that any instance's section has, each typed by its values on all instances.
Tables and columns get plain SQL names; the catalog beside them has the names as exported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import types
from ..operators.charts import NUMBER_PATTERN
from ..operators.ingest import Merged
from ..session import stage
from ..sources import store as stores

ROW_COLUMNS = ["instance", "file_name", "row_no"]
CATALOG_SCHEMA = (
    "section string, column_name string, type string, n_instances bigint, n_rows bigint, n_values bigint, n_distinct bigint, "
    "table_name string, stored_name string"
)
WRITERS = 8  # tables written at the same time
LONG_TEXT = 64  # longer texts are compared by their SHA-256


def sql_names(names: Iterable[str], taken: Iterable[str] = ()) -> dict[str, str]:
    """A name of small letters, digits and underscores for each of ``names``; equal ones get a number."""
    used, out = set(taken), {}
    for name in names:
        plain = re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_") or "unnamed"
        out[name] = next(free for free in chain([plain], (f"{plain}_{n}" for n in count(2))) if free not in used)
        used.add(out[name])
    return out


def fleet_columns(merged: Merged) -> DataFrame:
    """``section, column_name, type, n_instances, place`` over all instances.

    Types follow from what each file's parse noted about its columns, so no value is read.
    """
    each = merged.files.where("status = 'ok'").select("instance", "section", F.posexplode(F.arrays_zip("names", "traits")).alias("place", "c"))
    joined = each.groupBy("section", F.col("c.names").alias("column_name")).agg(
        F.bit_or("c.traits").alias("traits"), F.count_distinct("instance").alias("n_instances"), F.min("place").alias("place")
    )
    return joined.select("section", "column_name", types.type_of(F.col("traits")).alias("type"), "n_instances", "place")


def typed(value: Column, kind: str) -> Column:
    """A stored text as a value of its column's type."""
    if kind == "boolean":
        return F.lower(value) == "true"
    return value if kind == "string" else value.try_cast(kind)


def column_values(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """``section, column_name, n_values, n_distinct``; values are distinct as typed, CRLF counts as LF.

    Equal texts are counted first, so a column that repeats few values sends few rows on.
    """
    cells = rows.select("section", F.explode(F.arrays_zip("names", "values")).alias("c")).where("c.values is not null")
    text = F.replace(F.col("c.values"), F.lit("\r\n"), F.lit("\n"))
    short = F.when((F.length(text) > LONG_TEXT) & ~text.rlike(NUMBER_PATTERN), F.sha2(text, 256)).otherwise(text)
    texts = cells.groupBy("section", F.col("c.names").alias("column_name"), short.alias("text")).agg(F.count("*").alias("n"))
    value = (
        F.when(F.col("type") == "bigint", F.col("text").try_cast("long").cast("string"))
        .when(F.col("type") == "double", (F.col("text").try_cast("double") + 0.0).cast("string"))  # -0.0 is 0.0
        .when(F.col("type") == "boolean", F.lower("text"))
        .otherwise(F.col("text"))
    )
    return texts.join(columns.select("section", "column_name", "type"), ["section", "column_name"]).groupBy("section", "column_name").agg(
        F.sum("n").alias("n_values"), F.count_distinct(value).alias("n_distinct")
    )


def publish_sections(spark: SparkSession, merged: Merged, folder: str) -> str:
    """Write one table per section and the catalog of all columns as a new run; returns its folder.

    ``merged`` must be stored by section (``plans.kept.KeptExports``), so that each table reads its own
    exports only. Sections and their columns are as many as the diagnostic queries have, whatever the
    size of the fleet, so their names go through the driver; no data does.
    """
    columns = stage(fleet_columns(merged), "fleet-columns")
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("place", "column_name"))), lambda c: c["column_name"])
    layouts = columns.groupBy("section").agg(ordered.alias("columns")).withColumn("needed", F.lit(None).cast("long"))
    rows = merged.first_rows(layouts)
    sizes = merged.sections.groupBy("section").agg(F.sum("n_rows").alias("n_rows"))
    described = columns.join(column_values(rows, columns), ["section", "column_name"], "left").join(sizes, "section").orderBy("section", "place", "column_name").collect()

    tables: dict[str, list] = {}
    for column in described:
        tables.setdefault(column.section, []).append(column)
    table_names = sql_names(tables)
    stored_names = {section: sql_names((c.column_name for c in found), ROW_COLUMNS) for section, found in tables.items()}
    run = stores.new_run(folder)

    def write(section: str) -> None:
        values = (typed(F.get("values", F.lit(at)), c.type).alias(stored_names[section][c.column_name]) for at, c in enumerate(tables[section]))
        rows.where(F.col("section") == section).select(*ROW_COLUMNS, *values).write.option("compression", "zstd").parquet(f"{run}/tables/{table_names[section]}")

    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(write, tables))
    catalog = [
        (c.section, c.column_name, c.type, c.n_instances, c.n_rows, c.n_values or 0, c.n_distinct or 0, table_names[c.section], stored_names[c.section][c.column_name])
        for c in described
    ]
    spark.createDataFrame(catalog, CATALOG_SCHEMA).coalesce(1).write.parquet(f"{run}/catalog")
    stores.finish_run(spark, run)
    return run


def read_catalog(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Every published column: its section, names, type and what it holds."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(f"{run or stores.latest_run(spark, folder)}/catalog")


def open_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Make the newest published tables temporary views of the session; returns each section's view."""
    run = stores.latest_run(spark, folder)
    names = {row.section: row.table_name for row in read_catalog(spark, folder, run).select("section", "table_name").distinct().collect()}
    for name in names.values():
        spark.read.parquet(f"{run}/tables/{name}").createOrReplaceTempView(name)
    return names
