"""Runnable jobs: each takes a SparkSession and the folder holding the fleet's tables and returns
a DataFrame. They are thin compositions of the operators and plans; see the README for what each
one answers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .functions.naming import section_name
from .operators import charts, collections, documents, health, ingest, shape, templates, trends, types
from .plans import publish, report
from .plans.fleet import Fleet
from .plans.kept import KeptDocuments, KeptExports, KeptReports
from .session import new_stage_folder, stage
from .sources import store as stores

SECTION_KEYS = ["instance", "section"]
DEFAULT_POSITIONS = [2, 0, -1, 9, 0]


def _as_of(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


# ---------------------------------------------------------------- listing and classification


def list_exports(spark: SparkSession, root: str) -> DataFrame:
    """CSV exports lying directly inside each instance folder."""
    return ingest.list_exports(Fleet(spark, root).files)


def classify_exports(spark: SparkSession, root: str) -> DataFrame:
    """Section of every listed export by the naming rules; unnamed files dropped."""
    listed = ingest.list_exports(Fleet(spark, root).files)
    return ingest.classify_exports(listed).select("instance", "file_name", "section")


def quarantine_exports(spark: SparkSession, root: str) -> DataFrame:
    """Each classified export with 'ok' or 'quarantined' and the first failing check."""
    return Fleet(spark, root).merged.files.select("instance", "file_name", "status", "error")


def export_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Audit of every delivered path: taking part or not, section, header, status, rows."""
    fleet = Fleet(spark, root)
    instance, file_name, takes_part = ingest.export_parts(F.col("path"))
    paths = fleet.files.select("path").distinct().select(
        "path",
        F.when(takes_part, instance).alias("instance"),
        F.when(takes_part, file_name).alias("file_name"),
        takes_part.alias("_part"),
    )
    paths = paths.withColumn("_section", F.when(F.col("_part"), section_name(F.col("file_name"))))
    meta = fleet.merged.files.select("path", F.col("status").alias("_status"), F.col("error").alias("_error"), "header", "n_rows")
    joined = paths.join(meta, "path", "left")
    status = (
        F.when(~F.col("_part"), F.lit("ignored"))
        .when(F.col("_section") == "", F.lit("unclassified"))
        .otherwise(F.col("_status"))
    )
    error = (
        F.when(~F.col("_part"), F.lit("not <instance>/<name>.csv"))
        .when(F.col("_section") == "", F.lit("file name gives no section"))
        .otherwise(F.col("_error"))
    )
    return joined.select(
        "path",
        "instance",
        "file_name",
        F.when(F.col("_section") != "", F.col("_section")).alias("section"),
        status.alias("status"),
        F.when(status == "ok", F.col("header")).alias("header"),
        F.when(status == "ok", F.col("n_rows")).cast("long").alias("n_rows"),
        error.alias("error"),
    )


# Collection stamp in an export name: yyyyMMddHHmmss plus four more digits, before ".csv".
STAMP_PATTERN = r"-([0-9]{14})[0-9]{4}\.csv$"


def late_exports(spark: SparkSession, root: str, late_after_hours: float = 24.0) -> DataFrame:
    """Arrival audit: each classified export with the collection time in its name, when it landed,
    the delay in hours and whether it came later than ``late_after_hours``. Names without a stamp,
    or with one that is no real time, give a null collection time and are never late."""
    files = Fleet(spark, root).files.select("file_id", "path", "arrived_at").dropDuplicates(["file_id"])
    listed = ingest.classify_exports(ingest.list_exports(files)).join(files, "path")
    stamp = F.regexp_extract(F.col("file_name"), STAMP_PATTERN, 1)
    collected = F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit("yyyyMMddHHmmss")).cast("timestamp_ntz")
    delay = (F.unix_timestamp("arrived_at") - F.unix_timestamp(collected)) / 3600.0
    return listed.select(
        "instance", "file_name", "section", collected.alias("collected_at"), "arrived_at",
        delay.alias("delay_hours"), F.coalesce(delay > late_after_hours, F.lit(False)).alias("late"),
    )


def collection_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every collection of each instance, with the sections and databases it covers."""
    return collections.collection_timeline(ingest.classify_exports(ingest.list_exports(Fleet(spark, root).files)))


def latest_exports(spark: SparkSession, root: str) -> DataFrame:
    """The newest readable export of every section and database of each instance."""
    return collections.latest_exports(Fleet(spark, root).merged.files)


# ---------------------------------------------------------------- fleet health


def backup_audit(spark: SparkSession, root: str) -> DataFrame:
    """When every database last had a full and a log backup, and how old these were."""
    sections = (health.BACKUPS, health.RECENT_BACKUPS)
    fleet = Fleet(spark, root, rows_for=sections)
    return health.backup_audit(fleet.merged.files, fleet.readable(*sections))


def volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """When each disk volume runs full, from its free space over all collections."""
    return health.volume_forecast(Fleet(spark, root).readable(health.VOLUMES))


def cpu_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly CPU history of each instance, joined from the samples of all collections."""
    return health.cpu_by_hour(Fleet(spark, root).readable(health.CPU_HISTORY))


def best_missing_indexes(spark: SparkSession, root: str, top: int = 50) -> DataFrame:
    """The index suggestions with the greatest advantage on each instance."""
    return health.best_missing_indexes(Fleet(spark, root).readable(health.MISSING_INDEXES), top)


def collection_changes(spark: SparkSession, root: str) -> DataFrame:
    """Records added to and removed from every export since the collection before."""
    return health.collection_changes(Fleet(spark, root).merged.parsed.where(F.col("status") == "ok"))


def fleet_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The current health of every instance in one row."""
    sections = (health.HARDWARE, health.DATABASES, health.VOLUMES, health.CPU_HISTORY, health.WAITS, health.BACKUPS, health.RECENT_BACKUPS)
    fleet = Fleet(spark, root, rows_for=sections)
    return health.fleet_scorecard(fleet.merged.files, fleet.readable(*sections))


def config_drift(spark: SparkSession, root: str) -> DataFrame:
    """Which instances have which value of each server setting."""
    return trends.config_drift(Fleet(spark, root).readable(trends.SETTINGS))


def slow_queries(spark: SparkSession, root: str) -> DataFrame:
    """Each instance's slowest cached queries, every query once."""
    return trends.slow_queries(Fleet(spark, root).readable(trends.SLOW_QUERIES))


def unused_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Indexes that cost writes but were never read."""
    return trends.unused_indexes(Fleet(spark, root).readable(trends.INDEX_WRITES, health.HARDWARE))


def wait_history(spark: SparkSession, root: str) -> DataFrame:
    """What each instance waited for between collections."""
    return trends.wait_history(Fleet(spark, root).readable(health.WAITS))


def database_growth(spark: SparkSession, root: str) -> DataFrame:
    """The size of every database over all collections."""
    return trends.database_growth(Fleet(spark, root).readable(trends.FILE_SIZES))


def collection_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Exports that a collection failed to deliver."""
    return trends.collection_gaps(Fleet(spark, root).merged.files)


# ---------------------------------------------------------------- merge


def read_exports(spark: SparkSession, root: str) -> DataFrame:
    """Every record and field of every readable export, in the file's own header layout."""
    merged = Fleet(spark, root).merged
    return ingest.read_exports(merged.parsed.where(F.col("status") == "ok"))


def group_sections(spark: SparkSession, root: str) -> DataFrame:
    """Readable exports grouped by (instance, section), files in name order, sections numbered
    by their first file name."""
    ok = Fleet(spark, root).merged.files.where(F.col("status") == "ok")
    grouped = ok.groupBy(*SECTION_KEYS).agg(
        F.sort_array(F.collect_list("file_name")).alias("file_names"),
        F.count(F.lit(1)).alias("n_files"),
        F.min("file_name").alias("_first"),
    )
    w = Window.partitionBy("instance").orderBy("_first")
    return grouped.select(*SECTION_KEYS, "file_names", "n_files", (F.row_number().over(w) - 1).cast("int").alias("section_no"))


def union_sections(spark: SparkSession, root: str) -> DataFrame:
    """The aligned column layout of every section with how many files and rows carry each column."""
    layout = Fleet(spark, root).merged.layout
    return layout.select(*SECTION_KEYS, "col_no", "column_name", F.col("n_files").cast("long"), F.col("missing_rows").cast("long"))


def number_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored position of every record: files in name order, then records in file order."""
    rows = Fleet(spark, root).merged.rows
    return rows.select(*SECTION_KEYS, "file_name", "record_no", "row_no")


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Data rows per readable file and per merged section."""
    merged = Fleet(spark, root).merged
    per_file = merged.files.where(F.col("status") == "ok").select(
        F.lit("file").alias("level"), *SECTION_KEYS, "file_name", F.col("n_rows").cast("long")
    )
    per_section = merged.sections.select(
        F.lit("section").alias("level"), *SECTION_KEYS, F.lit(None).cast("string").alias("file_name"), F.col("n_rows").cast("long")
    )
    return per_file.unionByName(per_section)


def keep_exports(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Parse the exports that ``store`` does not hold yet and keep them there; returns how many files each batch brought.

    Jobs that take a ``store`` then read its sections and parse nothing.
    """
    kept = KeptExports(spark, store)
    kept.take(Fleet(spark, root).files)
    return kept.table.groupBy("batch").agg(F.count("*").alias("n_files"))


def _typed_merge(spark: SparkSession, root: str, store: str | None = None, section: str | None = None) -> ingest.Merged:
    """The merge of all sections, or of one, with what the columns' types follow from."""
    wanted = None if section is None else spark.range(1).select(F.lit(section).alias("section"))
    if store is not None:
        return KeptExports(spark, store).merged(wanted)
    merged = ingest.merge(Fleet(spark, root).files, wanted, with_traits=True)
    merged.parsed  # stored first, so that all parts come from one parse
    return merged


def merge_exports(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge every instance's exports into ordered sections, write the section store (cells,
    column types, read status of every file, sizes of files and sections) as its newest run and return that run's cells read back."""
    folder = store or stores.default_folder(spark, "sections")
    merged = _typed_merge(spark, root)
    run = stores.write_sections(merged.cells(), merged.types, merged.files, merged.sections, folder)
    return stores.read_cells(spark, folder, run)


def write_sections(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write the merged store as a new run (which readers then take instead of earlier ones) and
    read it back."""
    return merge_exports(spark, root, store)


def _kept_exports(spark: SparkSession, root: str, store: str | None) -> KeptExports:
    """The exports kept in ``store``; without one, all of them, parsed into the staging folder."""
    if store is not None:
        return KeptExports(spark, store)
    kept = KeptExports(spark, new_stage_folder(spark, "exports"))
    kept.take(Fleet(spark, root).files)
    return kept


def publish_sections(spark: SparkSession, root: str, store: str | None = None, output: str | None = None) -> DataFrame:
    """Publish every section as one typed table over the whole fleet, and describe each column.

    The tables are a new run under ``output``; ``plans.publish.open_tables`` makes the newest ones views for SQL.
    """
    folder = output or stores.default_folder(spark, "published")
    run = publish.publish_sections(spark, _kept_exports(spark, root, store).merged(), folder)
    return publish.read_catalog(spark, folder, run).drop("table_name", "stored_name")


def infer_types(spark: SparkSession, root: str) -> DataFrame:
    """One type per column of every merged section."""
    return ingest.merge(Fleet(spark, root).files, with_traits=True).types


def read_section(spark: SparkSession, root: str, name: str = "Missing Indexes", store: str | None = None) -> DataFrame:
    """One merged section by exact name for the whole fleet, each value typed by its column.

    Given a ``store`` of kept exports, only that section's folders are read and nothing is parsed.
    """
    merged = _typed_merge(spark, root, store, name)
    picked = merged.cells().join(merged.types.select(*SECTION_KEYS, "col_no", "type"), [*SECTION_KEYS, "col_no"])
    typed = types.typed_values(picked)
    return typed.select(
        "instance", "row_no", "col_no", "column_name", "type", F.col("value").alias("value_text"),
        "value_long", "value_double", "value_bool",
    )


def section_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-wide catalog of sections: instances, files, rows and widest layout."""
    sections = Fleet(spark, root).merged.sections
    return sections.groupBy("section").agg(
        F.count(F.lit(1)).alias("n_instances"),
        F.sum("n_files").cast("long").alias("n_files"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.max("n_cols").cast("int").alias("max_columns"),
    )


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Distinct header layouts per section with the files and instances carrying each."""
    ok = Fleet(spark, root).merged.files.where(F.col("status") == "ok")
    layouts = ok.groupBy("section", "header").agg(
        F.count(F.lit(1)).alias("n_files"), F.countDistinct("instance").alias("n_instances")
    )
    variants = layouts.groupBy("section").agg(F.count(F.lit(1)).alias("n_variants"))
    return layouts.join(variants, "section").select(
        "section", "header", F.col("n_files").cast("long"), F.col("n_instances").cast("long"), F.col("n_variants").cast("long")
    )


# ---------------------------------------------------------------- section shaping


def _section_rows(fleet: Fleet) -> DataFrame:
    return fleet.merged.rows


def select_positions(spark: SparkSession, root: str, positions: Sequence[int] | None = tuple(DEFAULT_POSITIONS)) -> DataFrame:
    """Columns of every merged section kept by position, in list order."""
    rows = _section_rows(Fleet(spark, root))
    pos = shape.as_positions(list(positions) if positions is not None else None)
    picked = shape.select_positions(rows, pos, F.col("n_cols"))
    return picked.select(
        *SECTION_KEYS, "row_no",
        F.posexplode(F.arrays_zip(F.col("src_cols").alias("s"), F.col("names").alias("n"), F.col("values").alias("v"))).alias("out_col", "_c"),
    ).select(
        *SECTION_KEYS, "row_no", F.col("out_col").cast("int"), F.col("_c.s").cast("int").alias("src_col"),
        F.col("_c.n").alias("column_name"), F.col("_c.v").alias("value"),
    )


def head_rows(spark: SparkSession, root: str, cap: int | None = 50) -> DataFrame:
    """Every merged section capped to its first rows in stored order."""
    rows = _section_rows(Fleet(spark, root))
    cap_col = F.lit(cap).cast("long")
    return rows.where(shape.head_keep(F.col("row_no"), F.col("section_rows"), cap_col)).select(
        *SECTION_KEYS, "row_no", F.col("section_rows").cast("long").alias("n_rows")
    )


def head_points(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    """The first rows of every merged section as a chart would take them."""
    rows = _section_rows(Fleet(spark, root))
    return rows.where(shape.points_keep(F.col("row_no"), F.col("section_rows"), F.lit(top_n))).select(*SECTION_KEYS, "row_no")


def to_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every merged section as printable cells, null printed as nan."""
    rows = Fleet(spark, root).merged.rows
    return shape.to_cells(rows, SECTION_KEYS)


def transpose_section(spark: SparkSession, root: str) -> DataFrame:
    """Every merged section transposed: first-column values become headers."""
    rows = Fleet(spark, root).merged.rows
    return shape.transpose_cells(rows, SECTION_KEYS).drop("n_rows")


def drop_unnamed_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which would-be headers of a transposed section survive (no blanks, nothing holding nan)."""
    rows = Fleet(spark, root).merged.rows
    key = F.coalesce(F.try_element_at(F.col("values"), F.lit(1)), F.lit(shape.NULL_TEXT))
    return rows.select(*SECTION_KEYS, "row_no", key.alias("key")).withColumn("kept", shape.header_kept(F.col("key")))


def chart_points(spark: SparkSession, root: str, label_col: int = 1, value_col: int = 3) -> DataFrame:
    """Label and numeric value read by position from every section wide enough."""
    rows = _section_rows(Fleet(spark, root)).where(F.col("n_cols") > max(label_col, value_col))
    return charts.chart_points(rows, F.lit(label_col), F.lit(value_col)).select(*SECTION_KEYS, "row_no", "label", "value")


def valid_slices(spark: SparkSession, root: str, label_col: int = 1, value_col: int = 3) -> DataFrame:
    """Chart points marked by whether they may become pie slices."""
    points = chart_points(spark, root, label_col, value_col)
    return points.withColumn("kept", charts.valid_slice(F.col("label"), F.col("value")))


def slice_shares(spark: SparkSession, root: str, label_col: int = 1, value_col: int = 3, top_n: int = 10) -> DataFrame:
    """Shares of the kept slices of every section charted by label 1 and value 3."""
    rows = _section_rows(Fleet(spark, root)).where(F.col("n_cols") > max(label_col, value_col))
    head = rows.where(shape.points_keep(F.col("row_no"), F.col("section_rows"), F.lit(top_n)))
    points = charts.chart_points(head, F.lit(label_col), F.lit(value_col)).select(*SECTION_KEYS, "row_no", "label", "value")
    return charts.slices_with_shares(points, SECTION_KEYS).select(*SECTION_KEYS, "slice_no", "label", "value", "share")


# ---------------------------------------------------------------- reports


def report_tables(spark: SparkSession, root: str, spec_set: str = "standard", store: str | None = None, output: str | None = None) -> DataFrame:
    """Cells of every table spec of a set for every instance.

    Tables, charts and a status for each instance and spec are recorded together under ``output``
    (``plans.kept.KeptReports`` reads them). With a ``store`` of kept exports, a later run renews only the
    tables whose section got new files.
    """
    fleet = Fleet(spark, root, store=store, rows_for=spec_set)
    reports = KeptReports(spark, output or new_stage_folder(spark, "reports"), fleet.specs, spec_set)
    if store is None:
        reports.write(fleet.merged, fleet.specs)
    else:
        reports.refresh(KeptExports(spark, store))
    return reports.cells()


def monthly_reports(spark: SparkSession, root: str, spec_set: str = "standard", output: str | None = None) -> DataFrame:
    """The report tables of every instance for every month, from that month's newest exports.

    A month of an instance is merged and reported as an instance of its own. Its sections' exports are kept
    in the staging folder, and tables and statuses are recorded under ``output``.
    """
    fleet = Fleet(spark, root)
    monthly = stage(collections.newest_of_month(ingest.merge(fleet.files, records_of=fleet.sections_of(spec_set)).parsed), "monthly-exports")
    reports = KeptReports(spark, output or new_stage_folder(spark, "monthly-reports"), fleet.specs, spec_set)
    reports.write(ingest.Merged(monthly, stored=True), fleet.specs)
    month = F.substr("instance", F.lit(1), F.lit(7))
    return reports.cells().select(F.substr("instance", F.lit(9)).alias("instance"), month.alias("period"), "placeholder", "row_no", "col_no", "header", "text")


def chart_series(spark: SparkSession, root: str, spec_set: str = "standard", store: str | None = None) -> DataFrame:
    """Slices of every chart spec of a set for every instance."""
    return Fleet(spark, root, store=store).charts(spec_set)


def resolve_specs(spark: SparkSession, root: str, spec_set: str = "standard", store: str | None = None) -> DataFrame:
    """Status of every spec for every instance."""
    return Fleet(spark, root, store=store, rows_for=spec_set).status(spec_set)


def edge_spec_report(spark: SparkSession, root: str) -> DataFrame:
    """Report tables of the 'edge' spec set."""
    return Fleet(spark, root).tables("edge")


def standard_table(spark: SparkSession, root: str, placeholder: str) -> DataFrame:
    """Cells of one standard table for every instance."""
    cells = Fleet(spark, root, placeholder=placeholder).tables("standard")
    return cells.select("instance", "row_no", "col_no", "header", "text")


def standard_chart(spark: SparkSession, root: str, placeholder: str) -> DataFrame:
    """Slices of one standard chart for every instance."""
    slices = Fleet(spark, root, placeholder=placeholder).charts("standard")
    return slices.select("instance", "title", "slice_no", "label", "value", "share")


def volume_info_table(spark: SparkSession, root: str) -> DataFrame:
    """Disk volumes, one column per volume."""
    return standard_table(spark, root, "<volume_info>")


def file_size_table(spark: SparkSession, root: str) -> DataFrame:
    """Database file sizes and free space."""
    return standard_table(spark, root, "<file_size>")


def fileio_table(spark: SparkSession, root: str) -> DataFrame:
    """Per-file I/O statistics."""
    return standard_table(spark, root, "<fileio>")


def conn_count_table(spark: SparkSession, root: str) -> DataFrame:
    """Client connection counts."""
    return standard_table(spark, root, "<conn_count>")


def cpu_usage_table(spark: SparkSession, root: str) -> DataFrame:
    """CPU use per database."""
    return standard_table(spark, root, "<cpu_usage>")


def io_usage_table(spark: SparkSession, root: str) -> DataFrame:
    """I/O use per database."""
    return standard_table(spark, root, "<io_usage>")


def buffer_usage_table(spark: SparkSession, root: str) -> DataFrame:
    """Buffer pool use per database."""
    return standard_table(spark, root, "<buffer_usage>")


def top_worker_table(spark: SparkSession, root: str) -> DataFrame:
    """Most CPU-expensive cached queries."""
    return standard_table(spark, root, "<top_worker>")


def missing_index_table(spark: SparkSession, root: str) -> DataFrame:
    """Suggested missing indexes, first rows in stored order."""
    return standard_table(spark, root, "<missing_index>")


def agent_job_table(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled agent jobs."""
    return standard_table(spark, root, "<agent_job>")


def recent_bk_table(spark: SparkSession, root: str) -> DataFrame:
    """Recent full backups."""
    return standard_table(spark, root, "<recent_bk>")


def cpu_usage_chart(spark: SparkSession, root: str) -> DataFrame:
    """Top ten databases by CPU as stored, as pie slices."""
    return standard_chart(spark, root, "<cpu_usage_chart>")


def io_usage_chart(spark: SparkSession, root: str) -> DataFrame:
    """Top ten databases by I/O as stored, as pie slices."""
    return standard_chart(spark, root, "<io_usage_chart>")


def buffer_usage_chart(spark: SparkSession, root: str) -> DataFrame:
    """Top ten databases by buffer pool use as stored, as pie slices."""
    return standard_chart(spark, root, "<buffer_usage_chart>")


# ---------------------------------------------------------------- templates


def filter_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Word templates of the template folder."""
    return Fleet(spark, root).catalog


def instance_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each template's instance key."""
    return templates.instance_keys(Fleet(spark, root).catalog)


def match_templates(spark: SparkSession, root: str) -> DataFrame:
    """Each template paired with the instance whose data it reports on."""
    return Fleet(spark, root).matches


def substitute_text(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Template runs with the period token filled in body, table and footer text."""
    fleet = Fleet(spark, root)
    return templates.substitute_text(fleet.runs(), _as_of(as_of)).select("file_name", "block_no", "run_no", "region", "text")


def stamp_period(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Each template's period and the number of period tokens it fills."""
    fleet = Fleet(spark, root)
    return templates.stamp_period(fleet.catalog, fleet.runs(), _as_of(as_of))


def bind_placeholders(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Where each table and chart lands in each matched template."""
    return Fleet(spark, root, store=store, rows_for="standard").bindings("standard")


def resolved_template_text(spark: SparkSession, root: str, as_of: dt.date | str | None = None, store: str | None = None) -> DataFrame:
    """Template text left after the standard report fills each matched template."""
    return Fleet(spark, root, reuse=True, store=store, rows_for="standard").resolved_text(_as_of(as_of))


def _template_cells(fleet: Fleet) -> DataFrame:
    return fleet.matched().join(fleet.tables("standard"), "instance").select(
        "file_name", "instance", "placeholder", "row_no", "col_no", "header", "text"
    )


def _template_slices(fleet: Fleet) -> DataFrame:
    return fleet.matched().join(fleet.charts("standard"), "instance").select(
        "file_name", "instance", "placeholder", "title", "slice_no", "label", "value", "share"
    )


def _template_status(fleet: Fleet) -> DataFrame:
    per_file = fleet.matches.select(
        "file_name", F.lit(None).cast("string").alias("placeholder"), "instance", "status", F.lit(None).cast("long").alias("n_rows")
    )
    per_spec = fleet.matched().join(fleet.status("standard"), "instance").select(
        "file_name", "placeholder", "instance", "status", "n_rows"
    )
    return per_file.unionByName(per_spec)


def template_report_cells(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Table cells of every fleet report, keyed by template."""
    return _template_cells(Fleet(spark, root, store=store, rows_for="standard"))


def template_chart_slices(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Chart slices of every fleet report, keyed by template."""
    return _template_slices(Fleet(spark, root, store=store, rows_for="standard"))


def template_status(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Status of every template and of every placeholder of the matched ones."""
    return _template_status(Fleet(spark, root, store=store, rows_for="standard"))


def tables_only_report(
    spark: SparkSession, root: str, instance: str | None = None, template: str | None = None, output: str | None = None
) -> DataFrame:
    """One template filled for one instance with the ten standard tables (no charts, no date).

    The filled report is written under ``output``: the tables' cells and the template's layout, which
    says after which block each table lands. Specs whose section is missing or that fail leave
    their placeholder. Without an instance or template, the first matched template (binary order)
    is used.
    """
    fleet = Fleet(spark, root, rows_for="tables_only")
    if instance is None or template is None:
        first = fleet.matched().orderBy("file_name").limit(1).collect()
        if first:
            template = template or first[0]["file_name"]
            instance = instance or first[0]["instance"]
    cells = fleet.tables("tables_only").where(F.col("instance") == F.lit(instance))
    filled = _with_table(fleet).where(F.col("instance") == F.lit(instance)).select(F.lit(template).alias("file_name"), "spec_no", "placeholder")
    layout = templates.tables_after_blocks(fleet.runs().where(F.col("file_name") == F.lit(template)), filled)
    run = stores.new_run(output or stores.default_folder(spark, "tables_only_report"))
    cells.write.parquet(f"{run}/cells")
    layout.write.parquet(f"{run}/layout")
    stores.finish_run(spark, run)
    return spark.read.parquet(f"{run}/cells").select("instance", "placeholder", "row_no", "col_no", "header", "text")


def _with_table(fleet: Fleet) -> DataFrame:
    """The 'tables_only' specs that give each instance a table, if only an empty one."""
    return fleet.status("tables_only").where((F.col("kind") == "table") & F.col("status").isin("ok", "empty"))


LAYOUT_SCHEMA = "block_no int, item_no int, region string, kind string, content string, file_name string"


def tables_only_layout(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every matched template as the tables-only report fills it: the text left in each block and
    the tables after it, stored under the template's name."""
    fleet = Fleet(spark, root, rows_for="tables_only")
    filled = fleet.matched().join(_with_table(fleet), "instance").select("file_name", "spec_no", "placeholder")
    runs = fleet.runs().join(fleet.matched().select("file_name"), "file_name", "left_semi")
    folder = output or stores.default_folder(spark, "tables_only_layouts")
    run = stores.write_report_parts({"layout": templates.tables_after_blocks(runs, filled)}, folder)
    return stores.read_report_part(spark, folder, "layout", LAYOUT_SCHEMA, run).select("file_name", "block_no", "item_no", "region", "kind", "content")


def tables_dated_report(spark: SparkSession, root: str, instance: str | None = None) -> DataFrame:
    """Per-placeholder status of the 'tables_dated' set for one instance; its date spec has no
    handler there and fails."""
    fleet = Fleet(spark, root, rows_for="tables_dated")
    status = fleet.status("tables_dated")
    if instance is not None:
        status = status.where(F.col("instance") == F.lit(instance))
    return status.select(
        "instance",
        "spec_no",
        "placeholder",
        F.when(F.col("kind") == "date", F.lit("failed")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("kind") == "date", F.lit(None)).otherwise(F.col("n_rows")).cast("long").alias("n_rows"),
    )


REPORT_STATUS_SCHEMA = "file_name string, placeholder string, instance string, status string, n_rows bigint"


def fleet_reports(spark: SparkSession, root: str, as_of: dt.date | str | None = None, store: str | None = None) -> DataFrame:
    """One row per catalog template summarising its report: match, tables, charts, date, status."""
    fleet = Fleet(spark, root, reuse=True, store=store, rows_for="standard")
    when = _as_of(as_of)
    status = _template_status(fleet)
    per_spec = status.where(F.col("placeholder").isNotNull()).groupBy("file_name").agg(
        F.sum(F.when(F.col("status") == "ok", 1).otherwise(0)).alias("n_ok"),
        F.sum(F.when(F.col("status").isin("missing", "failed", "empty"), 1).otherwise(0)).alias("n_not_filled"),
    )
    cells = _template_cells(fleet).groupBy("file_name").agg(
        F.countDistinct("placeholder").alias("n_tables"), F.count(F.lit(1)).alias("n_cells")
    )
    slices = _template_slices(fleet).groupBy("file_name").agg(
        F.countDistinct("placeholder").alias("n_charts"), F.count(F.lit(1)).alias("n_slices")
    )
    stamped = templates.stamp_period(fleet.catalog, fleet.runs(), when)
    return (
        fleet.matches.join(stamped, "file_name", "left")
        .join(per_spec, "file_name", "left")
        .join(cells, "file_name", "left")
        .join(slices, "file_name", "left")
        .select(
            "file_name", "instance", "status", "period",
            F.coalesce("replaced", F.lit(0)).cast("long").alias("period_tokens"),
            F.coalesce("n_tables", F.lit(0)).cast("long").alias("n_tables"),
            F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"),
            F.coalesce("n_charts", F.lit(0)).cast("long").alias("n_charts"),
            F.coalesce("n_slices", F.lit(0)).cast("long").alias("n_slices"),
            F.coalesce("n_ok", F.lit(0)).cast("long").alias("n_placeholders_ok"),
            F.coalesce("n_not_filled", F.lit(0)).cast("long").alias("n_placeholders_not_filled"),
        )
    )


def write_report(spark: SparkSession, root: str, output: str | None = None, as_of: dt.date | str | None = None, store: str | None = None) -> DataFrame:
    """Store each finished report's cells, slices, resolved text and status under its template's
    name, and return the status part read back. Reports that have not changed since the last run
    stay as they are."""
    fleet = Fleet(spark, root, reuse=True, store=store, rows_for="standard")
    folder = output or stores.default_folder(spark, "reports")
    reports = KeptDocuments(spark, folder)
    reports.write(
        {
            "cells": _template_cells(fleet),
            "slices": _template_slices(fleet),
            "text": stage(fleet.resolved_text(_as_of(as_of)), "report-text"),
            "status": _template_status(fleet),
        }
    )
    return reports.read("status", REPORT_STATUS_SCHEMA)


DOCUMENTS_SCHEMA = "file_name string, instance string, n_tables bigint, n_charts bigint, document string"


def report_documents(spark: SparkSession, root: str, as_of: dt.date | str | None = None, store: str | None = None, output: str | None = None) -> DataFrame:
    """Every matched template's standard report as one HTML document, tables and charts in place.

    Exports are merged once into stored sections, from which all reports are built. Documents are stored
    under their template's name with a status for each placeholder; unchanged ones aren't written again.
    """
    exports = _kept_exports(spark, root, store)
    fleet = Fleet(spark, root, reuse=True, store=exports.log.folder, rows_for="standard")
    order = report.spec_set(fleet.specs, "standard").groupBy("placeholder").agg(F.max("spec_no").alias("spec_no"))
    rendered = documents.html_documents(
        fleet.matched(),
        templates.block_texts(fleet.resolved_text(_as_of(as_of)), region=None),
        fleet.bindings().join(order, "placeholder"),
        documents.html_tables(fleet.tables()),
        documents.html_charts(fleet.charts()),
    )
    reports = KeptDocuments(spark, output or stores.default_folder(spark, "documents"))
    reports.write({"documents": stage(rendered, "documents"), "status": _template_status(fleet)})
    return reports.read("documents", DOCUMENTS_SCHEMA)
