"""Report templates as tables: catalog filter, instance keys, matching, placeholder binding and
text substitution.

A template is a list of runs ``(file_name, block_no, run_no, region, text)``; a block is a
paragraph or table cell, and its text is its runs joined in run order. Placeholders look like
``<cpu_usage>``. Everything here is joins and grouped aggregates over those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.naming import instance_key, is_word_template

# The token filled with the report period, and the regions where it is filled.
PERIOD_TOKEN = "<collect_date>"
FILLED_REGIONS = ["body", "table", "footer"]
# A placeholder token as it appears in template text.
TOKEN_PATTERN = r"<[^<>]*>"
# Suffix that turns an instance into the name of its merged dataset.
DATASET_SUFFIX = "_healthcheck_info.xlsx"


def filter_catalog(template_files: DataFrame) -> DataFrame:
    """Word templates of the template folder (``.docx`` in any case, no ``~$`` lock files)."""
    return template_files.where(is_word_template(F.col("file_name"))).select("file_name").distinct()


def instance_keys(catalog: DataFrame) -> DataFrame:
    """``file_name, key``: the template's instance key, null when it has none."""
    return catalog.select("file_name", instance_key(F.col("file_name")).alias("key"))


def _key_candidates(datasets: DataFrame) -> DataFrame:
    """Every substring of a dataset name that starts with ``INS``, with the least dataset name
    containing it. Keys always start with ``INS``, so these are all the keys a dataset can match.
    """
    name = F.col("dataset")
    n = F.length(name)
    starts = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.substring(name, i, 3) == "INS")
    spans = F.flatten(
        F.transform(starts, lambda i: F.transform(F.sequence(i + 3, n + 1), lambda j: F.substring(name, i, j - i)))
    )
    return (
        datasets.select("instance", "dataset", F.explode(F.array_distinct(spans)).alias("key"))
        .groupBy("key")
        .agg(F.min(F.struct("dataset", "instance")).alias("_m"))
        .select("key", F.col("_m.instance").alias("instance"))
    )


def match_templates(keys: DataFrame, instances: DataFrame) -> DataFrame:
    """Pair each template with the first dataset (binary order) whose name contains its key.

    ``file_name, key, instance, status`` with status ``matched``, ``no_key`` or ``no_dataset``.
    The substring test becomes an equi-join: each dataset lists the substrings a key could be,
    each substring keeps its least dataset (a partial aggregate, so a very common key stays
    one row), and templates join on the key.
    """
    datasets = instances.select("instance").distinct().withColumn("dataset", F.concat("instance", F.lit(DATASET_SUFFIX)))
    candidates = _key_candidates(datasets)
    joined = keys.join(candidates, "key", "left")
    status = (
        F.when(F.col("key").isNull(), F.lit("no_key"))
        .when(F.col("instance").isNull(), F.lit("no_dataset"))
        .otherwise(F.lit("matched"))
    )
    return joined.select("file_name", "key", "instance", status.alias("status"))


def period_text(as_of: Column) -> Column:
    """The report period of a date: two-digit month, dot, four-digit year."""
    return F.date_format(as_of, "MM.yyyy")


def template_runs_of(catalog: DataFrame, runs: DataFrame) -> DataFrame:
    return runs.dropDuplicates(["file_name", "block_no", "run_no"]).join(catalog, "file_name", "left_semi")


def substitute_text(runs: DataFrame, as_of: Column, token: str = PERIOD_TOKEN) -> DataFrame:
    """Fill ``token`` with the period inside single runs of body, table and footer text."""
    filled = F.when(F.col("region").isin(FILLED_REGIONS), F.replace(F.col("text"), F.lit(token), period_text(as_of))).otherwise(
        F.col("text")
    )
    return runs.withColumn("text", filled)


def count_occurrences(text: Column, token: str) -> Column:
    return ((F.length(text) - F.length(F.replace(text, F.lit(token), F.lit("")))) / len(token)).cast("long")


def stamp_period(catalog: DataFrame, runs: DataFrame, as_of: Column, token: str = PERIOD_TOKEN) -> DataFrame:
    """``file_name, period, replaced``: the period and how many whole-run tokens it fills."""
    filled = runs.where(F.col("region").isin(FILLED_REGIONS)).groupBy("file_name").agg(
        F.sum(count_occurrences(F.col("text"), token)).alias("replaced")
    )
    return catalog.join(filled, "file_name", "left").select(
        "file_name", period_text(as_of).alias("period"), F.coalesce("replaced", F.lit(0)).cast("long").alias("replaced")
    )


def block_texts(runs: DataFrame, region: str | None = "body") -> DataFrame:
    """``file_name, block_no, text``: each block's runs joined in run order."""
    chosen = runs if region is None else runs.where(F.col("region") == region)
    return chosen.groupBy("file_name", "block_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("run_no", "text"))), lambda r: r["text"]), "").alias("text")
    )


def bind_placeholders(blocks: DataFrame, bindable: DataFrame) -> DataFrame:
    """Where each table and chart lands: ``file_name, placeholder, block_no, kind``.

    ``bindable``: ``file_name, spec_no, placeholder, kind`` of the specs that produced content for
    the template's instance (tables that are ok or empty, charts with slices). Tables bind, in
    spec order, every body block holding their placeholder that no earlier table displaced;
    charts bind the first block (block order) holding theirs among blocks no table displaced.
    """
    # Placeholders are <token>s: every token a block holds is one candidate, so finding the
    # blocks of a placeholder is an equi-join on (file_name, placeholder), not a pairing of
    # every block with every spec.
    tokens = blocks.select(
        "file_name", "block_no", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0))).alias("placeholder")
    )
    hits = tokens.join(bindable, ["file_name", "placeholder"])
    tables = hits.where(F.col("kind") == "table").groupBy("file_name", "block_no").agg(
        F.min(F.struct("spec_no", "placeholder")).alias("_t")
    ).select("file_name", "block_no", F.col("_t.placeholder").alias("placeholder"), F.lit("table").alias("kind"))
    free = hits.where(F.col("kind") == "chart").join(tables.select("file_name", "block_no"), ["file_name", "block_no"], "left_anti")
    charts = free.groupBy("file_name", "placeholder").agg(F.min("block_no").alias("block_no")).select(
        "file_name", "placeholder", "block_no", F.lit("chart").alias("kind")
    )
    return tables.unionByName(charts)


def resolved_text(stamped_runs: DataFrame, bindings: DataFrame) -> DataFrame:
    """Template runs after placing content: table blocks go, a chart block becomes one run with
    its placeholders removed, every other run stays as it is."""
    table_blocks = bindings.where(F.col("kind") == "table").select("file_name", "block_no").distinct()
    chart_blocks = bindings.where(F.col("kind") == "chart").groupBy("file_name", "block_no").agg(
        F.collect_set("placeholder").alias("_tokens")
    )
    kept = stamped_runs.join(table_blocks, ["file_name", "block_no"], "left_anti")
    untouched = kept.join(chart_blocks, ["file_name", "block_no"], "left_anti").select(
        "file_name", "block_no", "run_no", "region", "text"
    )
    charted = (
        kept.join(chart_blocks, ["file_name", "block_no"])
        .groupBy("file_name", "block_no", "_tokens")
        .agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("run_no", "text"))), lambda r: r["text"]), "").alias("_joined"),
            F.min("region").alias("region"),
        )
        .select(
            "file_name",
            "block_no",
            F.lit(0).alias("run_no"),
            "region",
            F.aggregate("_tokens", F.col("_joined"), lambda acc, t: F.replace(acc, t, F.lit(""))).alias("text"),
        )
    )
    return untouched.unionByName(charted)


def tables_after_blocks(runs: DataFrame, specs: DataFrame) -> DataFrame:
    """A template laid out with its tables: ``file_name, block_no, item_no, region, kind, content``.

    ``specs`` (``file_name``, ``spec_no``, ``placeholder``) are those that have a table. In spec
    order, each takes its placeholder out of every body block whose text has it, even across runs,
    and puts its table right after the block. Item 0 is the text left in a block; the tables after
    it follow as items 1, 2, ... with their placeholders as content. Other blocks stay as they are.
    """
    blocks = runs.groupBy("file_name", "block_no").agg(F.array_sort(F.collect_list(F.struct("run_no", "text", "region"))).alias("_runs")).select(
        "file_name", "block_no", F.col("_runs")[0]["region"].alias("region"), F.array_join(F.col("_runs.text"), "").alias("text")
    )
    wanted = specs.groupBy("file_name").agg(F.array_sort(F.collect_set(F.struct("spec_no", "placeholder"))).alias("_specs"))
    start = F.struct(F.col("text").alias("text"), F.array().cast("array<string>").alias("tables"))

    def place(done: Column, spec: Column) -> Column:
        token = spec["placeholder"]
        left = F.struct(F.replace(done["text"], token, F.lit("")).alias("text"), F.concat(F.array(token), done["tables"]).alias("tables"))
        return F.when(F.contains(done["text"], token), left).otherwise(done)

    filled = F.when((F.col("region") == "body") & F.col("_specs").isNotNull(), F.aggregate("_specs", start, place)).otherwise(start)
    laid = blocks.join(wanted, "file_name", "left").withColumn("_filled", filled)
    items = F.concat(F.array(F.col("_filled.text")), F.col("_filled.tables"))
    return laid.select("file_name", "block_no", "region", F.posexplode(items).alias("item_no", "content")).select(
        "file_name", "block_no", "item_no", "region", F.when(F.col("item_no") == 0, "text").otherwise("table").alias("kind"), "content"
    )
