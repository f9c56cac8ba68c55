"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmerge.session import stage

SPARK_TYPES = {pa.int64(): "bigint", pa.int32(): "int", pa.float64(): "double", pa.string(): "string", pa.bool_(): "boolean", pa.binary(): "binary", pa.list_(pa.int64()): "array<bigint>", pa.list_(pa.string()): "array<string>"}


def map_batches(df: DataFrame, rows: Callable[[pa.RecordBatch], dict[str, list]], schema: dict[str, pa.DataType]) -> DataFrame:
    """Apply ``rows`` to each Arrow batch of ``df``; it returns one list per column of ``schema``."""
    out = pa.schema(list(schema.items()))

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(rows(batch), schema=out)

    return df.mapInArrow(run, ", ".join(f"`{name}` {SPARK_TYPES[kind]}" for name, kind in schema.items()))


#: Rows of a few numbers each that may be sent to every task: tens of megabytes.
BROADCAST_ROWS = 500_000


def for_join(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored, to be joined with a table of whole texts.

    Up to ``BROADCAST_ROWS`` rows go to every task and the texts stay where they are; Spark joins a
    larger table by shuffling both.
    """
    stored = stage(df, name)
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored
