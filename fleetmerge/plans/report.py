"""Declared report specs evaluated for every instance of the fleet at once.

A spec set is a small table (``report_specs``): one row per placeholder with its kind (table,
chart or date), section, positions, caps and chart settings. Specs are joined to the merged rows
by section name, and Spark chooses how by the size of the set. Positions and caps apply to each instance's
own section layout, because they are read from that instance's ``names`` and ``n_rows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import shape
from ..operators.charts import chart_points, points_in_range, slices_with_shares
from ..operators.ingest import Merged

TABLE_KEYS = ["instance", "placeholder"]


def spec_set(specs: DataFrame, name: str) -> DataFrame:
    """The specs of one set, one row per spec (repeated deliveries of a spec row collapse).

    Specs with an ``instance`` are for that instance only, so there is one row for each.
    """
    return specs.where(F.col("spec_set") == name).dropDuplicates(["spec_set", "spec_no", *_own(specs)])


def _own(specs: DataFrame) -> list[str]:
    return [c for c in specs.columns if c == "instance"]


def _spec_rows(merged: Merged, specs: DataFrame, needed: Column) -> DataFrame:
    """Merged rows of every (instance, spec) whose section exists, with the section's size.

    ``needed`` is how many rows a spec takes from the start, null for all.
    """
    keys = [*_own(specs), "section"]
    most = F.when(F.count(needed) == F.count(F.lit(1)), F.max(needed)).cast("long")
    return merged.first_rows(specs.groupBy(*keys).agg(most.alias("needed"))).join(specs, keys)


def report_tables(merged: Merged, specs: DataFrame, name: str = "standard") -> DataFrame:
    """Cells of every table spec of a set for every instance:
    ``instance, placeholder, row_no, col_no, header, text``."""
    tables = spec_set(specs, name).where(F.col("kind") == "table").select(
        *_own(specs), "spec_no", "placeholder", "section", "columns", "max_rows", F.coalesce("transpose", F.lit(False)).alias("transpose")
    )

    def picked(which: Column, needed: Column) -> DataFrame:
        return shape.select_positions(_spec_rows(merged, tables.where(which), needed), F.col("columns"), F.col("n_cols"))

    capped = F.when(F.col("max_rows") > 0, F.col("max_rows"))
    plain = picked(~F.col("transpose"), capped).where(
        shape.head_keep(F.col("row_no"), F.col("section_rows"), F.col("max_rows"))
    )
    plain_cells = shape.to_cells(plain, TABLE_KEYS)

    # A null cap means no cap, like 0; 0 keeps the cap usable as a grouping key.
    flipped = picked(F.col("transpose"), F.lit(None).cast("int")).select(
        *TABLE_KEYS, "row_no", "names", "values", F.coalesce("max_rows", F.lit(0)).alias("max_rows")
    )
    flipped_cells = shape.transpose_cells(flipped, TABLE_KEYS + ["max_rows"], drop_unnamed=True)
    flipped_cells = flipped_cells.where(
        shape.head_keep(F.col("row_no"), F.col("n_rows"), F.col("max_rows"))
    ).select(*TABLE_KEYS, "row_no", "col_no", "header", "text")
    return plain_cells.unionByName(flipped_cells)


def chart_series(merged: Merged, specs: DataFrame, name: str = "standard") -> DataFrame:
    """Slices of every chart spec of a set for every instance:
    ``instance, placeholder, title, slice_no, label, value, share``."""
    charts = spec_set(specs, name).where(F.col("kind") == "chart").select(
        *_own(specs), "spec_no", "placeholder", "section", "title", "label_col", "value_col",
        F.coalesce("top_n", F.lit(10)).alias("top_n"),
    )
    rows = _spec_rows(merged, charts, F.when(F.col("top_n") >= 0, F.col("top_n"))).where(points_in_range(F.col("label_col"), F.col("value_col"), F.col("n_cols")))
    head = rows.where(shape.points_keep(F.col("row_no"), F.col("section_rows"), F.col("top_n")))
    points = chart_points(head, F.col("label_col"), F.col("value_col")).select(
        *TABLE_KEYS, "section", "title", "row_no", "label", "value"
    )
    slices = slices_with_shares(points, TABLE_KEYS)
    return slices.select(
        "instance", "placeholder", F.coalesce("title", "section").alias("title"), "slice_no", "label", "value", "share"
    )


def resolve_specs(merged: Merged, specs: DataFrame, slices: DataFrame, name: str = "standard") -> DataFrame:
    """Status of every (instance, spec) of a set:
    ``instance, spec_no, placeholder, kind, status, n_rows, section_rows``.

    ``date`` for date specs, ``missing`` when the section does not exist for the instance,
    ``failed`` for a table position below the first column or a chart position outside the
    section, ``empty`` when the result has no row or no column, else ``ok`` with the row or slice
    count. Only the sizes of ``merged``'s sections are read; ``slices`` are the set's charts.
    """
    chosen = spec_set(specs, name)
    instances = merged.sections.select("instance").distinct()
    # One status for each pair is what is asked for.
    pairs = chosen.join(instances, "instance", "left_semi") if _own(specs) else instances.crossJoin(chosen)
    with_section = pairs.join(
        merged.sections.select("instance", "section", "n_cols", F.col("n_rows").alias("section_rows")),
        ["instance", "section"],
        "left",
    )
    slice_counts = slices.groupBy("instance", "placeholder").agg(F.count(F.lit(1)).alias("_slices"))
    cols = F.col("n_cols")
    n = F.col("section_rows")
    table_rows = F.when(
        F.coalesce(F.col("transpose"), F.lit(False)),
        F.when(n > 0, shape.head_kept_count(F.greatest(F.size(shape.resolve_positions(F.col("columns"), cols)) - 1, F.lit(0)).cast("long"), F.col("max_rows"))).otherwise(F.lit(0)),
    ).otherwise(F.when(F.size(shape.resolve_positions(F.col("columns"), cols)) > 0, shape.head_kept_count(n, F.col("max_rows"))).otherwise(F.lit(0)))
    table_fail = shape.positions_fail(F.col("columns"), cols)
    chart_fail = ~points_in_range(F.col("label_col"), F.col("value_col"), cols)
    out = with_section.join(slice_counts, ["instance", "placeholder"], "left").withColumn(
        "_count",
        F.when(F.col("kind") == "table", table_rows).when(F.col("kind") == "chart", F.coalesce("_slices", F.lit(0))),
    )
    status = (
        F.when(F.col("kind") == "date", F.lit("date"))
        .when(F.col("n_cols").isNull(), F.lit("missing"))
        .when((F.col("kind") == "table") & table_fail, F.lit("failed"))
        .when((F.col("kind") == "chart") & chart_fail, F.lit("failed"))
        .when(F.col("_count") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    out = out.withColumn("status", status)
    return out.select(
        "instance",
        F.col("spec_no").cast("int").alias("spec_no"),
        "placeholder",
        "kind",
        "status",
        F.when(F.col("status") == "ok", F.col("_count")).when(F.col("status") == "empty", F.lit(0)).cast("long").alias("n_rows"),
        F.when(F.col("status").isin("date", "missing"), F.lit(None)).otherwise(F.col("section_rows")).cast("long").alias("section_rows"),
    )
