"""Token counts: how many tokens each text is to a given tokenizer."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmerge.llm.batches import map_batches
from fleetmerge.llm.token_pieces import encoder
from fleetmerge.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Tokens are those of the tokenizer file's own library without added begin or end tokens;
    only lengths leave the Python tasks. A null or empty text has no bytes and no tokens, a
    repeated row is counted again, and other columns of ``docs`` are ignored.
    """

    def count(batch: pa.RecordBatch) -> dict[str, list]:
        texts = [text or "" for text in batch.column(1).to_pylist()]
        sizes = [0] * len(texts)
        for index, ids in encoder(tokenizer).encode(texts):
            sizes[index] += len(ids)
        return {"id": batch.column(0), "n_bytes": batch.column(2), "n_tokens": sizes}

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("n_bytes"))
    counted = map_batches(texts, count, {"id": pa.int64(), "n_bytes": pa.int64(), "n_tokens": pa.int64()})
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, and whether it is longer than 512 tokens."""
    return token_counts(read_table(spark, root, "documents"), tokenizer_path())
