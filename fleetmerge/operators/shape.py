"""Row-level reshaping of merged sections: projection by position, row caps, transpose, cells.

These operators work on "table rows": one row per table row with ``row_no`` (stored order),
``names`` and ``values`` (arrays aligned by position) and ``n_rows`` (the table's row count),
plus whatever key columns identify the table (``instance, section`` or ``instance, placeholder``).
Parameters such as positions and caps are columns, so one plan evaluates a different spec per
table (after a join with the specs) without looping over tables in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import row_positions

NULL_TEXT = "nan"


def as_positions(positions: Sequence[int] | None) -> Column:
    if positions is None:
        return F.lit(None).cast("array<int>")
    return F.array(*[F.lit(int(p)) for p in positions]).cast("array<int>")


def positions_fail(positions: Column, n_cols: Column) -> Column:
    """True when a position lies before the first column (below ``-n``)."""
    return F.coalesce(F.exists(positions, lambda p: p < -n_cols), F.lit(False))


def resolve_positions(positions: Column, n_cols: Column) -> Column:
    """0-based source columns picked by ``positions`` for a table of ``n_cols`` columns.

    Absent or empty list: every column in order. Otherwise positions at or past the end are
    dropped, negative ones count from the end, repeats repeat. (Check ``positions_fail`` first.)
    """
    every = F.when(n_cols > 0, F.sequence(F.lit(0), n_cols - 1)).otherwise(F.array().cast("array<int>"))
    picked = F.transform(F.filter(positions, lambda p: p < n_cols), lambda p: F.when(p < 0, p + n_cols).otherwise(p))
    return F.when(positions.isNull() | (F.size(positions) == 0), every).otherwise(picked)


def select_positions(rows: DataFrame, positions: Column, n_cols: Column | None = None) -> DataFrame:
    """Keep columns by position in every table; tables whose positions fail give no rows.

    Adds ``src_cols`` (the chosen source positions) and replaces ``names`` and ``values``.
    """
    n = n_cols if n_cols is not None else F.size("names")
    picked = rows.where(~positions_fail(positions, n)).withColumn("src_cols", resolve_positions(positions, n))
    return picked.withColumn("names", F.transform("src_cols", lambda i: F.try_element_at(F.col("names"), i + 1))).withColumn(
        "values", F.transform("src_cols", lambda i: F.try_element_at(F.col("values"), i + 1))
    )


def head_keep(row_no: Column, n_rows: Column, cap: Column) -> Column:
    """Row cap of a table: null or 0 keeps all, n > 0 the first n rows, -n drops the last n."""
    return (
        F.when(cap.isNull() | (cap == 0), F.lit(True))
        .when(cap > 0, row_no < cap)
        .otherwise(row_no < n_rows + cap)
    )


def head_kept_count(n_rows: Column, cap: Column) -> Column:
    """Number of rows ``head_keep`` keeps."""
    return (
        F.when(cap.isNull() | (cap == 0), n_rows)
        .when(cap > 0, F.least(n_rows, cap.cast("long")))
        .otherwise(F.greatest(n_rows + cap, F.lit(0)))
    ).cast("long")


def points_keep(row_no: Column, n_rows: Column, top_n: Column) -> Column:
    """Rows taken for a chart: the first ``top_n`` (0 takes none, -n drops the last n)."""
    return F.when(top_n >= 0, row_no < top_n).otherwise(row_no < n_rows + top_n)


def header_kept(header: Column) -> Column:
    """A would-be header survives when it has a non-blank character and holds no ``nan`` in any case."""
    return F.coalesce(header.rlike(r"(?U)\S") & ~F.lower(header).contains("nan"), F.lit(False))


def to_cells(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One printable cell per (row, column): header, and the stored text with null as ``nan``."""
    return rows.select(
        *keys,
        "row_no",
        F.posexplode(F.arrays_zip(F.col("names").alias("h"), F.col("values").alias("v"))).alias("col_no", "_c"),
    ).select(
        *keys,
        F.col("row_no").cast("long").alias("row_no"),
        F.col("col_no").cast("int").alias("col_no"),
        F.coalesce(F.col("_c.h"), F.lit(NULL_TEXT)).alias("header"),
        F.coalesce(F.col("_c.v"), F.lit(NULL_TEXT)).alias("text"),
    )


def transpose_cells(rows: DataFrame, keys: Sequence[str], drop_unnamed: bool = False) -> DataFrame:
    """Transpose every table into cells ``(*keys, row_no, col_no, header, text, n_rows)``.

    Column 0 keeps the first column's name as header and lists the other columns' names; source
    row r becomes column r + 1, headed by its first value. Source column j becomes row j - 1.
    With ``drop_unnamed`` every column whose header fails ``header_kept`` (the first included)
    is dropped and the rest renumbered in order. ``n_rows`` is the transposed row count.
    Tables without rows give nothing.
    """
    base = rows.withColumn("_m", F.size("names")).withColumn("_key", F.coalesce(F.try_element_at(F.col("values"), F.lit(1)), F.lit(NULL_TEXT)))
    if drop_unnamed:
        base = base.withColumn("_first_kept", header_kept(F.try_element_at(F.col("names"), F.lit(1))))
        base = row_positions(base, keys, "row_no", header_kept(F.col("_key")), "_kept_before")
        base = base.where(header_kept(F.col("_key"))).withColumn(
            "_col", F.col("_kept_before") + F.when(F.col("_first_kept"), 1).otherwise(0)
        )
    else:
        base = base.withColumn("_col", F.col("row_no") + 1).withColumn("_first_kept", F.lit(True))
    body = base.select(
        *keys,
        "_m",
        F.col("_col").cast("int").alias("col_no"),
        F.col("_key").alias("header"),
        F.posexplode(F.slice(F.col("values"), F.lit(2), F.greatest(F.col("_m") - 1, F.lit(0)))).alias("row_no", "_v"),
    ).select(*keys, "_m", "row_no", "col_no", "header", F.coalesce("_v", F.lit(NULL_TEXT)).alias("text"))
    first_rows = rows.where(F.col("row_no") == 0).withColumn("_m", F.size("names"))
    if drop_unnamed:
        first_rows = first_rows.where(header_kept(F.try_element_at(F.col("names"), F.lit(1))))
    corner = first_rows.select(
        *keys,
        "_m",
        F.lit(0).alias("col_no"),
        F.coalesce(F.try_element_at(F.col("names"), F.lit(1)), F.lit(NULL_TEXT)).alias("header"),
        F.posexplode(F.slice(F.col("names"), F.lit(2), F.greatest(F.col("_m") - 1, F.lit(0)))).alias("row_no", "_n"),
    ).select(*keys, "_m", "row_no", "col_no", "header", F.coalesce("_n", F.lit(NULL_TEXT)).alias("text"))
    return corner.unionByName(body).select(
        *keys,
        F.col("row_no").cast("long").alias("row_no"),
        F.col("col_no").cast("int").alias("col_no"),
        "header",
        "text",
        (F.col("_m") - 1).cast("long").alias("n_rows"),
    )
