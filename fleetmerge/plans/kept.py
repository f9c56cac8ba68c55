"""Exports and reports kept from run to run, so that a run only does what new files ask for.

``KeptExports`` parses each export once. Merged sections are read from it: a late file moves the offsets
of the files after it, and no stored record changes. ``KeptReports`` has the tables, charts and statuses
of a spec set, and renews those whose section got new files on an instance. ``KeptDocuments`` has the
content of finished reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest
from ..operators.ingest import Merged
from ..session import stage
from ..sources.batches import BatchLog
from . import report

EXPORTS_SCHEMA = (
    "file_id bigint, path string, arrived_at timestamp_ntz, instance string, file_name string, section string, status string, error string, "
    "header array<string>, names array<string>, records array<array<string>>, n_rows bigint, traits array<int>"
)
DIGESTS_SCHEMA = "file_name string, digest string"
CELLS_SCHEMA = "instance string, placeholder string, row_no bigint, col_no int, header string, text string"
SLICES_SCHEMA = "instance string, placeholder string, title string, slice_no int, label string, value double, share double"
STATUS_SCHEMA = "instance string, spec_no int, placeholder string, kind string, status string, n_rows bigint, section_rows bigint, exports_until string"


class KeptExports:
    """Every delivered export, parsed when it was first seen, in folders by section."""

    def __init__(self, spark: SparkSession, folder: str):
        self.log = BatchLog(spark, folder)

    @property
    def table(self) -> DataFrame:
        """One row per file, with the ``batch`` that brought it."""
        return self.log.read("exports", EXPORTS_SCHEMA)

    def take(self, files: DataFrame) -> str:
        """Parse and keep those of ``files`` that are not held yet, as one batch; returns its name.

        Files are known by ``file_id``, so a repeated delivery or a batch that is run again adds nothing.
        """
        new = files.join(self.table.select("file_id"), "file_id", "left_anti")
        parsed = ingest.parse_exports(ingest.delivered_exports(new), with_traits=True)
        return self.log.append({"exports": parsed}, {"exports": ["section"]})

    def merged(self, sections: DataFrame | None = None) -> Merged:
        """The merge of all kept exports, or of some ``sections`` (``section``), without parsing any."""
        table = self.table.drop("batch")
        return Merged(table if sections is None else table.join(F.broadcast(sections.select("section").distinct()), "section", "left_semi"), stored=True)


class KeptReports:
    """The report tables, charts and statuses of one spec set for every instance.

    Each refresh adds what it renewed, and readers take the newest of each spec and instance. Other specs
    under the same name are a set of their own.
    """

    def __init__(self, spark: SparkSession, folder: str, specs: DataFrame, spec_set: str = "standard"):
        self.name, self.specs = spec_set, report.spec_set(specs, spec_set)
        content = self.specs.agg(F.sum(F.xxhash64(F.to_json(F.struct(*sorted(self.specs.columns)))).cast("decimal(38,0)"))).first()[0]
        self.log = BatchLog(spark, f"{folder.rstrip('/')}/{spec_set}-{int(content or 0):x}")

    def write(self, merged: Merged, specs: DataFrame, until: str = "") -> None:
        """Evaluate ``specs`` and record their tables, charts and statuses together."""
        slices = stage(report.chart_series(merged, specs, self.name), "slices")
        status = report.resolve_specs(merged, specs, slices, self.name).withColumn("exports_until", F.lit(until))
        self.log.append({"cells": report.report_tables(merged, specs, self.name), "slices": slices, "status": status})

    def refresh(self, exports: KeptExports) -> None:
        """Renew what depends on exports that came since the last refresh.

        A spec depends on its section, by instance. An instance without a report yet gets all of it.
        """
        held = exports.log.complete()
        recorded = self.log.read("status", STATUS_SCHEMA)
        until = recorded.agg(F.max("exports_until")).first()[0] or ""
        if not held or held[-1] == until:
            return
        came = exports.table.where(F.col("batch") > until).select("instance", "section").distinct()
        touched = came.join(self.specs, "section")
        fresh = came.select("instance").distinct().join(recorded.select("instance"), "instance", "left_anti").crossJoin(self.specs)
        due = stage(touched.unionByName(fresh).dropDuplicates(["instance", "spec_no"]), "due-specs")
        # An instance with nothing readable yet has no report, and stays new.
        self.write(exports.merged(due), due, held[-1])

    def _newest(self) -> DataFrame:
        status = self.log.read("status", STATUS_SCHEMA)
        return status.groupBy("instance", "spec_no").agg(F.max_by(F.struct(*status.columns), "batch").alias("s")).select("s.*")

    def status(self) -> DataFrame:
        """One row per instance and spec: whether it has content, failed or lacks its section."""
        return self._newest().drop("exports_until", "batch")

    def _current(self, table: str, schema: str) -> DataFrame:
        newest = self._newest().where("status = 'ok'").select("instance", "placeholder", "batch")
        held = self.log.read(table, schema)
        return held.join(newest, ["instance", "placeholder", "batch"]).select(*(c for c in held.columns if c != "batch"))

    def cells(self) -> DataFrame:
        return self._current("cells", CELLS_SCHEMA)

    def slices(self) -> DataFrame:
        return self._current("slices", SLICES_SCHEMA)


class KeptDocuments:
    """The content of finished reports, by template; a report is written again only if it has changed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.log = BatchLog(spark, folder)

    def _digests(self) -> DataFrame:
        held = self.log.read("digests", DIGESTS_SCHEMA)
        return held.groupBy("file_name").agg(F.max_by(F.struct("digest", "batch"), "batch").alias("d")).select("file_name", "d.*")

    def write(self, parts: dict[str, DataFrame]) -> None:
        """Store the templates whose rows in any of ``parts`` (each with ``file_name``) differ from what is held.

        Parts are read twice, so they should be stored tables. A template without rows now has no report.
        """
        rows = [df.select("file_name", F.xxhash64(F.lit(name), F.to_json(F.struct(*df.columns))).alias("row")) for name, df in parts.items()]
        every = rows[0]
        for more in rows[1:]:
            every = every.unionByName(more)
        now = every.groupBy("file_name").agg(F.concat_ws(":", F.count("*"), F.sum(F.col("row").cast("decimal(38,0)")), F.bit_xor("row")).alias("digest"))
        both = now.join(self._digests().select("file_name", F.col("digest").alias("held")), "file_name", "full")
        changed = stage(both.where(~F.col("digest").eqNullSafe(F.col("held"))).select("file_name", "digest"), "changed-reports")
        if not changed.limit(1).count():
            return
        names = changed.select("file_name")
        self.log.append({name: df.join(names, "file_name", "left_semi") for name, df in parts.items()} | {"digests": changed}, {name: ["file_name"] for name in parts})

    def read(self, part: str, schema: str) -> DataFrame:
        held = self.log.read(part, schema)
        return held.join(self._digests().where("digest is not null").select("file_name", "batch"), ["file_name", "batch"]).select(*(c for c in held.columns if c != "batch"))
