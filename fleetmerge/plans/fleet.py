"""The fleet's merged data and reports, built once per job from one folder of tables.

``Fleet`` reads the input tables of one folder and builds the merge lazily, so each job that
needs merged sections parses the exports once (the parse is staged, see ``session.stage``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest, templates
from ..operators.ingest import Merged
from ..session import stage
from ..sources import tables
from . import report
from .kept import KeptExports


class Fleet:
    """Input tables of one folder plus the merge and report results derived from them."""

    def __init__(
        self, spark: SparkSession, root: str, files: DataFrame | None = None, reuse: bool = False, placeholder: str | None = None,
        store: str | None = None, rows_for: str | Sequence[str] | None = None,
    ):
        """``placeholder``: take only the specs of this one, so only its section is merged.
        ``store``: a folder of kept exports (``jobs.keep_exports``) to read in place of ``export_files``;
        nothing is parsed then.
        ``rows_for``: the spec set, or the sections, whose rows are needed beside the sizes of all
        sections. One parse then gives both.
        ``reuse``: stage report tables, charts and statuses on first use, for jobs that read
        them in several outputs (each output would otherwise recompute them)."""
        self.spark = spark
        self.root = root
        self._files = files
        self._reuse = reuse
        self._placeholder = placeholder
        self._store = store
        self._rows_for = rows_for
        self._memo: dict[tuple[str, str], DataFrame] = {}
        self._merges: dict[str, Merged] = {}

    def _kept(self, kind: str, spec_set: str, build) -> DataFrame:
        if not self._reuse:
            return build()
        key = (kind, spec_set)
        if key not in self._memo:
            self._memo[key] = stage(build(), f"{kind}-{spec_set}")
        return self._memo[key]

    @cached_property
    def files(self) -> DataFrame:
        return self._files if self._files is not None else tables.export_files(self.spark, self.root)

    @cached_property
    def specs(self) -> DataFrame:
        specs = tables.report_specs(self.spark, self.root)
        return specs if self._placeholder is None else specs.where(F.col("placeholder") == self._placeholder)

    @cached_property
    def template_files(self) -> DataFrame:
        return tables.template_files(self.spark, self.root)

    @cached_property
    def template_runs(self) -> DataFrame:
        return tables.template_runs(self.spark, self.root)

    @cached_property
    def merged(self) -> Merged:
        if self._store is not None:
            return KeptExports(self.spark, self._store).merged()
        if self._rows_for is None:
            return ingest.merge(self.files)
        merged = ingest.merge(self.files, records_of=self.sections_of(self._rows_for))
        merged.parsed  # the files' sizes come from the parse that has the rows
        return merged

    def sections_of(self, wanted: str | Sequence[str]) -> DataFrame:
        """The sections that a spec set names, or those listed."""
        if isinstance(wanted, str):
            return report.spec_set(self.specs, wanted).where("section is not null").select("section")
        return self.spark.range(1).select(F.explode(F.array(*map(F.lit, wanted))).alias("section"))

    @cached_property
    def catalog(self) -> DataFrame:
        return templates.filter_catalog(self.template_files)

    @cached_property
    def matches(self) -> DataFrame:
        keys = templates.instance_keys(self.catalog)
        return templates.match_templates(keys, self.merged.sections.select("instance"))

    def runs(self) -> DataFrame:
        return templates.template_runs_of(self.catalog, self.template_runs)

    def reported(self, name: str) -> Merged:
        """The merge of just the sections that the specs of a set name."""
        if self._store is not None or self._rows_for == name:
            return self.merged
        if name not in self._merges:
            self._merges[name] = ingest.merge(self.files, self.sections_of(name))
        return self._merges[name]

    def readable(self, *sections: str) -> DataFrame:
        """The readable exports of some sections with their records; no other record is stored."""
        wanted = self.sections_of(sections)
        parsed = self.merged.parsed if self._store is not None or self._rows_for is not None else ingest.merge(self.files, wanted).parsed
        return parsed.where((F.col("status") == "ok") & F.col("section").isin(*sections))

    def tables(self, spec_set: str = "standard") -> DataFrame:
        return self._kept("tables", spec_set, lambda: report.report_tables(self.reported(spec_set), self.specs, spec_set))

    def charts(self, spec_set: str = "standard") -> DataFrame:
        return self._kept("charts", spec_set, lambda: report.chart_series(self.reported(spec_set), self.specs, spec_set))

    def status(self, spec_set: str = "standard") -> DataFrame:
        return self._kept(
            "status", spec_set, lambda: report.resolve_specs(self.merged, self.specs, self.charts(spec_set), spec_set)
        )

    def matched(self) -> DataFrame:
        return self.matches.where(F.col("status") == "matched").select("file_name", "instance")

    def bindings(self, spec_set: str = "standard") -> DataFrame:
        """Placeholder bindings of every matched template."""
        return self._kept("bindings", spec_set, lambda: self._bind(spec_set))

    def _bind(self, spec_set: str) -> DataFrame:
        status = self.status(spec_set)
        eligible = status.where(
            ((F.col("kind") == "table") & F.col("status").isin("ok", "empty"))
            | ((F.col("kind") == "chart") & (F.col("status") == "ok"))
        ).select("instance", "spec_no", "placeholder", "kind")
        bindable = self.matched().join(eligible, "instance").drop("instance")
        blocks = templates.block_texts(self.runs().join(self.matched().select("file_name"), "file_name", "left_semi"))
        return templates.bind_placeholders(blocks, bindable)

    def resolved_text(self, as_of, spec_set: str = "standard") -> DataFrame:
        runs = self.runs().join(self.matched().select("file_name"), "file_name", "left_semi")
        stamped = templates.substitute_text(runs, as_of)
        # The bindings (a small table) are read by two branches of the text plan; staging them
        # keeps the whole report evaluation from running twice.
        bindings = self.bindings(spec_set)
        return templates.resolved_text(stamped, bindings if self._reuse else stage(bindings, "bindings"))
