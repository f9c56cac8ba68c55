"""Order-preserving numbering that stays distributed when one group is very large.

Row order carries meaning in merged sections (files in name order, then records in file order),
so positions must be stored as data. A plain ``row_number`` or running ``sum`` over
``Window.partitionBy(group)`` puts each whole group into one task; one instance may hold a large
share of all files, so these helpers use a two-level prefix sum instead:

1. range-partition the rows on ``(group, order)``; a hot group is split over many slices,
2. inside each slice take the running sum of its part of every group,
3. sum each ``(slice, group)`` part (one row per part, at most slices x groups rows) and take the
   running sum of those part totals per group, ordered by slice,
4. add the part's starting offset to every row of it.

The slice assignment is written to the staging folder before it is read twice, so both reads see
the same slices even if a task is retried.

When the order is a stored integer position (``row_no``), ``block_offsets`` gets the same effect
without sampling or staging: fixed blocks of positions are the slices, which is deterministic and
bounds every window partition by the block size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage


def running_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    size: Column | str,
    out_col: str = "offset",
    slices: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the sum of ``size`` over earlier rows of the same group (exclusive).

    ``order_cols`` must order the rows of a group totally. Groups are always split over range
    slices (by default as many as the session has shuffle partitions), however large they are.
    """
    size_col = F.col(size) if isinstance(size, str) else size
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_size", size_col.cast("long"))
    staged = stage(keyed.repartitionByRange(n, *group_cols, *order_cols).withColumn("_slice", F.spark_partition_id()), "slices")
    w_local = Window.partitionBy("_slice", *group_cols).orderBy(*order_cols)
    local = staged.withColumn(
        "_local", F.coalesce(F.sum("_size").over(w_local.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    parts = staged.groupBy("_slice", *group_cols).agg(F.sum("_size").alias("_part"))
    w_parts = Window.partitionBy(*group_cols).orderBy("_slice")
    starts = parts.withColumn(
        "_start", F.coalesce(F.sum("_part").over(w_parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_part")
    out = local.join(starts, ["_slice", *group_cols]).withColumn(out_col, F.col("_start") + F.col("_local"))
    return out.drop("_slice", "_size", "_local", "_start")


# Rows per block of stored positions in ``block_offsets``.
BLOCK_ROWS = 1 << 16


def block_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    position: str,
    size: Column | str,
    out_col: str = "offset",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``out_col``: the sum of ``size`` over rows of the same group with a smaller ``position``.

    ``position`` is an integer unique within each group (such as ``row_no``).
    """
    size_col = F.col(size) if isinstance(size, str) else size
    keyed = df.withColumn("_size", size_col.cast("long")).withColumn("_blk", F.floor(F.col(position) / block_rows))
    w_in = Window.partitionBy(*group_cols, "_blk").orderBy(position)
    local = keyed.withColumn(
        "_local", F.coalesce(F.sum("_size").over(w_in.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    parts = keyed.groupBy(*group_cols, "_blk").agg(F.sum("_size").alias("_part"))
    w_blocks = Window.partitionBy(*group_cols).orderBy("_blk")
    starts = parts.withColumn(
        "_start", F.coalesce(F.sum("_part").over(w_blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_part")
    out = local.join(starts, [*group_cols, "_blk"]).withColumn(out_col, F.col("_start") + F.col("_local"))
    return out.drop("_blk", "_size", "_local", "_start")


def row_positions(df: DataFrame, group_cols: Sequence[str], position: str, keep: Column | str, out_col: str) -> DataFrame:
    """Add ``out_col``: the 0-based rank of each kept row among kept rows of its group, by ``position``."""
    keep_col = F.col(keep) if isinstance(keep, str) else keep
    return block_offsets(df, group_cols, position, F.when(keep_col, 1).otherwise(0), out_col)


def dense_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    keep: Column | str,
    out_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the 0-based position of each kept row among the kept rows of its group."""
    keep_col = F.col(keep) if isinstance(keep, str) else keep
    return running_offsets(df, group_cols, order_cols, F.when(keep_col, 1).otherwise(0), out_col, slices)
