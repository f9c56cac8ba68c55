"""Pie-chart series from merged sections: points by position, valid slices and their shares.

A chart takes the first rows of a section as stored (never sorted by value), reads a label and a
value column by position, keeps positive values with a real label and gives each kept slice its
share of the chart. Shares come from a grouped sum joined back, so no chart is ever gathered into
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import row_positions
from .shape import NULL_TEXT

# A number as written in an export: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def to_number(text: Column) -> Column:
    """The number a text holds, 0.0 when it is null or not a number."""
    parsed = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.coalesce(parsed, F.lit(0.0))


def points_in_range(label_col: Column, value_col: Column, n_cols: Column) -> Column:
    return (label_col >= 0) & (label_col < n_cols) & (value_col >= 0) & (value_col < n_cols)


def chart_points(rows: DataFrame, label_col: Column, value_col: Column) -> DataFrame:
    """Add ``label`` (text, ``nan`` when null) and ``value`` (number, 0 when unparsable)."""
    return rows.withColumn(
        "label", F.coalesce(F.try_element_at(F.col("values"), label_col + 1), F.lit(NULL_TEXT))
    ).withColumn("value", to_number(F.try_element_at(F.col("values"), value_col + 1)))


def valid_slice(label: Column, value: Column) -> Column:
    """Positive value and a label with a non-blank character that is not ``nan``/``none`` (any case)."""
    return (value > 0) & label.rlike(r"(?U)\S") & ~F.lower(label).isin("nan", "none")


def slices_with_shares(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep valid points, number them from 0 in row order and add each one's share of its chart."""
    kept = points.where(valid_slice(F.col("label"), F.col("value")))
    numbered = row_positions(kept, keys, "row_no", F.lit(True), "slice_no")
    totals = kept.groupBy(*keys).agg(F.sum("value").alias("_total"))
    return numbered.join(totals, list(keys)).withColumn("share", F.col("value") / F.col("_total")).withColumn(
        "slice_no", F.col("slice_no").cast("int")
    ).drop("_total")

