"""From delivered files to merged sections.

Input is a table of delivered files ``(file_id, path, content, arrived_at)``: the ``export_files``
table, or ``sources.landing.read_landing_folder`` over a folder tree. Every step is a DataFrame
transformation; per-file work (classification, CSV parsing, quarantine checks) runs inside the
tasks that hold the file, and only small per-file and per-section tables (headers, counts,
offsets, column layouts) are aggregated and joined back by ``file_id``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import csv
from ..functions.naming import section_name
from ..session import stage
from .ordering import running_offsets
from .types import column_traits, infer_types

# Quarantine reasons, in the order the checks run.
EMPTY_FILE = "empty file"
INVALID_UTF8 = "not valid UTF-8"
OPEN_QUOTE = "quoted field not closed before the end of the file"
LONG_RECORD = "a record has more fields than the header"


def export_parts(path: Column) -> tuple[Column, Column, Column]:
    """(instance, file_name, takes_part) of a delivered path.

    A path takes part when it is ``<instance>/<file_name>`` with a non-empty instance folder and a
    file name ending in ``.csv``; loose files, deeper folders and other extensions do not.
    """
    parts = F.split(path, "/", -1)
    instance = F.try_element_at(parts, F.lit(1))
    file_name = F.try_element_at(parts, F.lit(2))
    takes_part = (F.size(parts) == 2) & (instance != "") & file_name.endswith(".csv")
    return instance, file_name, takes_part


def list_exports(files: DataFrame) -> DataFrame:
    """CSV exports lying directly inside an instance folder: ``instance, file_name, path``."""
    instance, file_name, takes_part = export_parts(F.col("path"))
    return (
        files.select("path").where(takes_part).distinct()
        .select(instance.alias("instance"), file_name.alias("file_name"), "path")
    )


def classify_exports(exports: DataFrame) -> DataFrame:
    """Section of each listed export; files whose section comes out empty are dropped."""
    return exports.withColumn("section", section_name(F.col("file_name"))).where(F.col("section") != "")


def delivered_exports(files: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """One row per classified export file, repeated deliveries once (content still raw bytes).

    ``wanted`` (``section``) keeps only exports of these sections; a file's section follows from
    its path, so the others are dropped before anything looks at their content.
    """
    instance, file_name, takes_part = export_parts(F.col("path"))
    picked = (
        files.select("file_id", "path", "content", "arrived_at")
        .where(takes_part)
        .withColumn("instance", instance)
        .withColumn("file_name", file_name)
        .withColumn("section", section_name(F.col("file_name")))
        .where(F.col("section") != "")
    )
    if wanted is not None:
        picked = picked.join(wanted.select("section").distinct(), "section", "left_semi")
    return picked.dropDuplicates(["file_id"])


def parse_exports(exports: DataFrame, records_of: DataFrame | None = None, with_traits: bool = False) -> DataFrame:
    """Parse each export's bytes and decide whether it can be read safely.

    Adds ``status`` ('ok' or 'quarantined'), ``error``, ``header`` (field names as written),
    ``names`` (renamed header), ``records`` (data records, null tokens mapped to null; null when
    quarantined) and ``n_rows``; drops ``content``. Given ``records_of`` (``section``), files of other
    sections come without their records. ``with_traits`` adds what each column's type depends on.
    """
    kept = F.lit(True)
    if records_of is not None:
        exports = exports.join(records_of.select("section").distinct().withColumn("_kept", F.lit(True)), "section", "left")
        kept = F.col("_kept").isNotNull()
    text = F.col("content").cast("string")
    step1 = exports.withColumn("_n_bytes", F.length("content")).withColumn(
        "_valid", F.is_valid_utf8(text)
    )
    readable = F.when((F.col("_n_bytes") > 0) & F.col("_valid"), text)
    step2 = csv.with_raw_records(step1, readable, "_raw").drop("content")
    nonblank = F.filter("_raw", lambda r: ~csv.is_blank_record(r))
    step3 = step2.withColumn("_open", csv.has_open_quote(F.col("_raw"))).withColumn("_recs", nonblank).drop("_raw")
    first = F.try_element_at(F.col("_recs"), F.lit(1))
    header = F.transform(F.coalesce(first, F.array().cast("array<string>")), csv.unquote)
    body = F.slice(F.col("_recs"), F.lit(2), F.greatest(F.size("_recs") - 1, F.lit(0)))
    step4 = step3.withColumn("header", F.when(F.col("_recs").isNotNull(), header)).withColumn("_body", body).drop("_recs")
    too_long = F.exists("_body", lambda r: F.size(r) > F.size("header"))
    error = (
        F.when(F.col("_n_bytes") == 0, F.lit(EMPTY_FILE))
        .when(~F.col("_valid"), F.lit(INVALID_UTF8))
        .when(F.col("_open"), F.lit(OPEN_QUOTE))
        .when(too_long, F.lit(LONG_RECORD))
    )
    step5 = step4.withColumn("error", error).withColumn(
        "status", F.when(F.col("error").isNull(), F.lit("ok")).otherwise(F.lit("quarantined"))
    )
    ok = F.col("status") == "ok"
    parsed = step5.select(
        *[c for c in exports.columns if c not in ("content", "_kept")],
        "status",
        "error",
        F.when(ok, F.col("header")).alias("header"),
        F.when(ok, csv.header_names(F.col("header"))).alias("names"),
        F.when(ok & kept, F.transform("_body", lambda r: F.transform(r, csv.to_value))).alias("records"),
        F.when(ok, F.size("_body").cast("long")).alias("n_rows"),
    )
    return parsed.withColumn("traits", column_traits(F.col("records"), F.col("names"))) if with_traits else parsed


def column_layout(ok_files: DataFrame) -> DataFrame:
    """Union of the header names of each section's files, in first-seen order.

    Files are visited in binary order of file name; a name's position is where it is first seen.
    """
    named = ok_files.select(
        "instance", "section", "file_name", "n_rows", F.posexplode("names").alias("pos", "column_name")
    )
    firsts = named.groupBy("instance", "section", "column_name").agg(
        F.min(F.struct("file_name", "pos")).alias("_first"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_rows").alias("_rows_with"),
    )
    w = Window.partitionBy("instance", "section").orderBy("_first")
    return firsts.withColumn("col_no", (F.row_number().over(w) - 1).cast("int")).drop("_first")


def merge(files: DataFrame, wanted: DataFrame | None = None, records_of: DataFrame | None = None, with_traits: bool = False) -> "Merged":
    """Merge every instance's exports, or those of the ``wanted`` sections (see ``Merged``).

    ``records_of`` keeps all files and section sizes, but rows of these sections only.
    """
    return Merged(parse_exports(delivered_exports(files, wanted), records_of, with_traits))


class Merged:
    """The merge of a fleet's exports.

    ``files``: one row per classified export (status, header, names, n_rows), no record data.
    ``layout``: one row per (instance, section, col_no) with the column's name and counts.
    ``sections``: one row per (instance, section): ordered ``names``, ``n_cols``, ``n_rows``, ``n_files``.
    ``rows``: one row per merged record: ``values`` aligned to the section's ``names``, with the
    section's ``n_cols`` and ``section_rows``.
    ``parsed``: the parse, one row per classified export with its ``records``.

    Everything is built on first use. Audits of files and sections store no records; ask for
    ``parsed`` or ``rows`` first where both are needed, and the exports are parsed once. Rows are not
    stored: a record's position is its file's offset and its place in the file, so another file
    changes offsets and no rows.
    """

    def __init__(self, exports: DataFrame, stored: bool = False):
        """``stored``: ``exports`` is a stored parse with one row per file."""
        self._exports = exports
        if stored:
            self.parsed = exports

    @cached_property
    def parsed(self) -> DataFrame:
        return stage(self._exports, "parsed")

    @cached_property
    def files(self) -> DataFrame:
        meta_cols = [c for c in self._exports.columns if c != "records"]
        if "parsed" in self.__dict__:
            return self.parsed.select(*meta_cols)
        return stage(self._exports.select(*meta_cols), "files")

    @cached_property
    def _ok_files(self) -> DataFrame:
        return self.files.where(F.col("status") == "ok")

    @cached_property
    def _sizes(self) -> DataFrame:
        return self._ok_files.groupBy("instance", "section").agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_files"))

    @cached_property
    def sections(self) -> DataFrame:
        names = column_layout(self._ok_files).groupBy("instance", "section").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("col_no", "column_name"))), lambda s: s["column_name"]).alias("names")
        )
        sections = self._sizes.join(names, ["instance", "section"], "left").select(
            "instance",
            "section",
            F.coalesce("names", F.array().cast("array<string>")).alias("names"),
            F.coalesce(F.size("names"), F.lit(0)).cast("int").alias("n_cols"),
            "n_rows",
            "n_files",
        )
        return stage(sections, "sections")  # small, and part of most plans

    @cached_property
    def layout(self) -> DataFrame:
        return column_layout(self._ok_files).join(
            self._sizes.select("instance", "section", F.col("n_rows").alias("_section_rows")), ["instance", "section"]
        ).select(
            "instance", "section", "col_no", "column_name", "n_files",
            (F.col("_section_rows") - F.col("_rows_with")).alias("missing_rows"),
        )

    @cached_property
    def types(self) -> DataFrame:
        """One type per merged column; the parse must have been made with traits."""
        return infer_types(self._ok_files, self.layout)

    @cached_property
    def _places(self) -> DataFrame:
        """Where each readable file's records and columns stand in its section."""
        parsed = self.parsed  # so that files come from the same parse
        offsets = running_offsets(
            parsed.where(F.col("status") == "ok").select("file_id", "instance", "section", "file_name", "names", "n_rows"),
            ["instance", "section"], ["file_name"], "n_rows", "row_offset",
        )
        sized = self.sections.select("instance", "section", F.col("names").alias("layout"), "n_cols", F.col("n_rows").alias("section_rows"))
        places = offsets.join(sized, ["instance", "section"]).select(
            "file_id", "instance", "section", "row_offset", "n_cols", "section_rows", "layout",
            F.transform("layout", lambda n: F.array_position(F.col("names"), n).cast("int")).alias("source"),
        )
        return stage(places, "places")

    @cached_property
    def rows(self) -> DataFrame:
        return self.first_rows(None)

    def first_rows(self, limits: DataFrame | None) -> DataFrame:
        """The rows of the sections in ``limits`` (``section``, also ``instance`` if it has it), as far as ``needed``.

        A null ``needed`` takes all rows. Files that start later are not read, and of the others only as
        many records as are asked for. If ``limits`` has ``columns``, values are aligned to these names.
        """
        places, taken = self._places, F.col("records")
        if limits is not None:
            places = places.join(limits, [key for key in ("instance", "section") if key in limits.columns])
            left = F.col("needed") - F.col("row_offset")
            places = places.where(F.col("needed").isNull() | (left > 0))
            taken = F.when(F.col("needed").isNull(), taken).otherwise(F.slice(taken, F.lit(1), F.greatest(left, F.lit(0)).cast("int")))
            if "columns" in limits.columns:
                source = F.transform("columns", lambda name: F.get("source", F.array_position("layout", name).cast("int") - 1))
                places = places.withColumn("source", source).withColumn("layout", F.col("columns")).withColumn("n_cols", F.size("columns"))
        data = self.parsed.where(F.col("status") == "ok").select("file_id", "section", "file_name", "records")
        return (
            data.join(places.withColumnRenamed("section", "_section"), "file_id")
            .select("instance", "section", "file_name", "layout", "source", "row_offset", "n_cols", "section_rows", F.posexplode(taken).alias("record_no", "_record"))
            .select(
                "instance",
                "section",
                "file_name",
                F.col("record_no").cast("long").alias("record_no"),
                (F.col("row_offset") + F.col("record_no")).alias("row_no"),
                F.col("layout").alias("names"),
                F.transform("source", lambda i: F.when(i > 0, F.try_element_at(F.col("_record"), i))).alias("values"),
                "n_cols",
                "section_rows",
            )
        )

    def cells(self) -> DataFrame:
        """One row per (instance, section, row_no, col_no) of every merged section."""
        return cells_of(self.rows)


def cells_of(rows: DataFrame) -> DataFrame:
    """Explode aligned section rows into one row per cell."""
    return rows.select(
        "instance", "section", "row_no", "file_name",
        F.posexplode(F.arrays_zip(F.col("names").alias("n"), F.col("values").alias("v"))).alias("col_no", "_cell"),
    ).select(
        "instance",
        "section",
        "row_no",
        F.col("col_no").cast("int").alias("col_no"),
        F.col("_cell.n").alias("column_name"),
        "file_name",
        F.col("_cell.v").alias("value"),
    )


def read_exports(parsed_ok: DataFrame) -> DataFrame:
    """Records and fields of readable exports, each file in its own header layout."""
    return parsed_ok.select(
        "instance", "file_name", "names", F.posexplode("records").alias("record_no", "_rec")
    ).select(
        "instance",
        "file_name",
        F.col("record_no").cast("long").alias("record_no"),
        F.posexplode(F.arrays_zip(F.col("names").alias("n"), F.transform("names", lambda _n, i: F.try_element_at(F.col("_rec"), i + 1)).alias("v"))).alias("col_no", "_cell"),
    ).select(
        "instance", "file_name", "record_no", F.col("col_no").cast("int").alias("col_no"),
        F.col("_cell.n").alias("column_name"), F.col("_cell.v").alias("value"),
    )


def quarantine_report(files_meta: DataFrame) -> DataFrame:
    return files_meta.select("instance", "file_name", "status", "error")
