"""Prepares a document corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, root)``: the documents that the stage before kept, and the folder
with the ``labels`` and ``benchmark`` tables. All stages but the last return the columns of
``documents``; the last packs the remaining documents into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmerge.llm.decontamination import without_contaminated
from fleetmerge.llm.packing import pack_documents
from fleetmerge.llm.secret_scan import redact
from fleetmerge.llm.simhash import first_of_each_group
from fleetmerge.llm.token_counts import tokenizer_path
from fleetmerge.llm.toxicity import without_toxic
from fleetmerge.session import stage
from fleetmerge.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove toxic documents, by a severity model fitted on the labelled ones."""
    return without_toxic(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return first_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that hold passages of benchmark items."""
    return without_contaminated(docs, read_table(spark, root, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace keys, tokens and passwords in the texts; every document stays."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in a training sequence."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table in ``root``; each result is stored before the next."""
    docs = read_table(spark, root, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, root), name)
    return docs
