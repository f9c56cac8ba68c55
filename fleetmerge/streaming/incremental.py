"""Keep the merged sections and the standard report current while exports keep landing.

A Structured Streaming query reads delivered files (``file_id, path, content, arrived_at``) and
handles each micro-batch in ``foreachBatch``: the files not seen before are parsed and kept, and, given
report specs, the tables are renewed that depend on a section with new files (``plans.kept``). A late file
takes the place that its name gives it, as positions follow from the kept files when they are read.

Progress lives in the query's checkpoint. A batch that is run again finds its files held, and renews
only what had not been renewed, so stopping and restarting at any point gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.kept import KeptExports, KeptReports


def exports(spark: SparkSession, state: str) -> KeptExports:
    return KeptExports(spark, f"{state}/exports")


def reports(spark: SparkSession, state: str, specs: DataFrame, spec_set: str = "standard") -> KeptReports:
    return KeptReports(spark, f"{state}/reports", specs, spec_set)


def process_batch(batch: DataFrame, state: str, specs: DataFrame | None = None, spec_set: str = "standard") -> None:
    """Fold one micro-batch of delivered files into what is kept under ``state``."""
    spark = batch.sparkSession
    kept = exports(spark, state)
    kept.take(batch)
    if specs is not None:
        reports(spark, state, specs, spec_set).refresh(kept)


def start(
    stream: DataFrame,
    state: str,
    specs: DataFrame | None = None,
    spec_set: str = "standard",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental merge over a streaming DataFrame of delivered files."""
    writer = stream.writeStream.option("checkpointLocation", f"{state}/checkpoint").foreachBatch(
        lambda df, _batch_id: process_batch(df, state, specs, spec_set)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_cells(spark: SparkSession, state: str) -> DataFrame:
    """The merged cells of all files that the stream has brought."""
    return exports(spark, state).merged().cells()
