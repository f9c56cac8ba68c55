"""Finished reports as HTML: tables, charts and template text put together in document order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTENT_KEYS = ["instance", "placeholder"]


def escape(text: Column) -> Column:
    """Text as HTML shows it; white space stays."""
    for plain, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(plain), F.lit(entity))
    return text


def element(tag: str, *content: Column) -> Column:
    return F.concat(F.lit(f"<{tag}>"), *content, F.lit(f"</{tag}>"))


def _joined(order: str, part: str) -> Column:
    """The texts of a group put together by ``order``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, part))), lambda item: item[part]), "")


def html_tables(cells: DataFrame) -> DataFrame:
    """Each report table as one ``<table>`` (``html``): a row of headers, then its rows.

    Rows are put together first, so a long table is gathered as one text a row.
    """
    marked = cells.select(*CONTENT_KEYS, "row_no", "col_no", element("th", escape(F.col("header"))).alias("th"), element("td", escape(F.col("text"))).alias("td"))
    rows = marked.groupBy(*CONTENT_KEYS, "row_no").agg(
        element("tr", _joined("col_no", "td")).alias("tr"), element("tr", _joined("col_no", "th")).alias("head")
    )
    heads = F.when(F.col("row_no") == 0, F.col("head"))
    return rows.groupBy(*CONTENT_KEYS).agg(element("table", F.max(heads), _joined("row_no", "tr")).alias("html"))


def html_charts(slices: DataFrame) -> DataFrame:
    """Each chart as one ``<ul>`` (``html``): its title, then every slice with its share in percent.

    Shares are rounded by their exact binary value, as chart labels usually are; Spark's own formatting
    rounds the shortest decimal form, which differs where that ends in 5.
    """
    share = F.pandas_udf(lambda shares: shares.map("{:.2%}".format).astype(object), "string")("share")
    items = slices.select(*CONTENT_KEYS, "title", "slice_no", element("li", escape(F.col("label")), F.lit(": "), share).alias("li"))
    return items.groupBy(*CONTENT_KEYS).agg(element("ul", element("li", escape(F.max("title"))), _joined("slice_no", "li")).alias("html"))


def html_documents(matched: DataFrame, texts: DataFrame, bindings: DataFrame, tables: DataFrame, charts: DataFrame) -> DataFrame:
    """One document per template of ``matched`` (``file_name, instance``), its blocks in order.

    ``texts`` has the text left in each block, ``bindings`` (with ``spec_no``) where tables and charts
    go. A table takes the place of its block; a chart follows its block's text, and of several in one
    block the last by spec order shows. Templates without text give an empty document.
    """
    placed = bindings.join(matched, "file_name")
    blocks = ["file_name", "block_no"]
    as_tables = placed.where("kind = 'table'").join(tables, CONTENT_KEYS, "left").select(
        *blocks, F.coalesce("html", F.lit("<table></table>")).alias("html"), F.lit(1).alias("table"), F.lit(0).alias("chart")
    )
    last = placed.where("kind = 'chart'").groupBy(*blocks, "instance").agg(F.max_by("placeholder", "spec_no").alias("placeholder"))
    shown = last.join(charts, CONTENT_KEYS).select(*blocks, "html")
    as_text = texts.join(shown, blocks, "left").select(
        *blocks, F.concat(element("p", escape(F.col("text"))), F.coalesce("html", F.lit(""))).alias("html"),
        F.lit(0).alias("table"), F.col("html").isNotNull().cast("int").alias("chart"),
    )
    whole = as_tables.unionByName(as_text).groupBy("file_name").agg(
        F.sum("table").alias("n_tables"), F.sum("chart").alias("n_charts"), _joined("block_no", "html").alias("document")
    )
    return matched.join(whole, "file_name", "left").select(
        "file_name", "instance", F.coalesce("n_tables", F.lit(0)).cast("long").alias("n_tables"),
        F.coalesce("n_charts", F.lit(0)).cast("long").alias("n_charts"), F.coalesce("document", F.lit("")).alias("document"),
    )
