"""The incremental fold: batches in arrival order, a replayed batch and late files give the
same merged cells and report tables as one batch merge."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetmerge.plans import report
from fleetmerge.plans.fleet import Fleet
from fleetmerge.sources import tables
from fleetmerge.streaming import incremental

from .conftest import data_dir


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_batches_replay_and_late_files(spark, tmp_path):
    folder = data_dir("odd")
    files = tables.export_files(spark, folder)
    specs = tables.report_specs(spark, folder)
    ordered = files.withColumn("_rank", F.percent_rank().over(Window.orderBy("arrived_at", "file_id")))
    batches = [
        ordered.where(F.col("_rank") < 0.3).drop("_rank"),
        ordered.where((F.col("_rank") >= 0.3) & (F.col("_rank") < 0.7)).drop("_rank"),
        ordered.where(F.col("_rank") >= 0.7).drop("_rank"),
    ]
    state = str(tmp_path / "state")
    for b in batches:
        incremental.process_batch(b, state, specs)
    # A restart replays the last batch; the stores must not change.
    incremental.process_batch(batches[2], state, specs)
    fleet = Fleet(spark, folder)
    assert _set(incremental.read_cells(spark, state)) == _set(fleet.merged.cells())
    assert _set(incremental.reports(spark, state, specs).cells()) == _set(fleet.tables("standard"))
