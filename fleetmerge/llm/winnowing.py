"""Document fingerprints by winnowing, in Spark's own functions only.

A word is one chunk. In scripts without spaces, and in runs longer than a word such as minified
code, a chunk of up to eight characters starts at every character, so that chunks depend on the
text around them only and not on where the run began. Every run of
``GRAM`` chunks gets a rolling polynomial hash, and of each ``WINDOW`` neighbouring hashes the
smallest is kept, the rightmost if equal, with its position. Two texts that share
``GRAM + WINDOW - 1`` chunks in a row therefore share a kept hash, wherever the run stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetmerge.session import stage
from fleetmerge.sources.tables import read_table

GRAM = 4
WINDOW = 6
#: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han characters.
UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
WORD = rf"(?<!\S)[^\s{UNSPACED}]{{1,24}}+(?!\S)"
CHUNK = rf"(?=({WORD}|\S{{1,8}}))(?:{WORD}|\S)"
NOT_ONLY_WORDS = rf"(?<!\S)\S{{25}}|[{UNSPACED}]"
PRIME = 2**31 - 1
BASE = 65_599
CHUNK_BITS = 2**28 - 1
LAST_POSITION = 2**32 - 1
BLOCK_IDS = 1024
MOST_BLOCKS = 100_000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def winnow(text: Column) -> Column:
    """The kept hashes with their positions, packed into longs; a text without chunks keeps none.

    The hash is in the upper half. The lower half counts down from the start of the text, so that
    of equal hashes the rightmost is the smallest.
    """
    powers = [pow(BASE, GRAM - 1 - at, PRIME) for at in range(GRAM)]

    def grams(chunks: Column) -> Column:
        def packed(i: Column) -> Column:
            terms = [F.coalesce(F.get(chunks, i + at), F.lit(0)) * F.lit(power) for at, power in enumerate(powers)]
            return (sum(terms[1:], terms[0]) % PRIME) * F.lit(2**32) + (F.lit(LAST_POSITION) - i)

        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(chunks) - GRAM, F.lit(0))), packed)

    def smallest(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - WINDOW, F.lit(0)))
        return F.array_distinct(F.transform(starts, lambda i: F.least(*(F.get(hashes, i + at) for at in range(WINDOW)))))

    lowered = F.lower(text)
    found = F.when(lowered.rlike(NOT_ONLY_WORDS), F.regexp_extract_all(lowered, F.lit(CHUNK), F.lit(1))).otherwise(F.regexp_extract_all(lowered, F.lit(r"\S+"), F.lit(0)))
    chunks = F.transform(found, lambda chunk: F.xxhash64(chunk).bitwiseAND(F.lit(CHUNK_BITS)))
    kept = _let(chunks, lambda found: F.when(F.size(found) > 0, _let(grams(found), smallest)))
    return F.coalesce(kept, F.array().cast("array<bigint>"))


def fingerprint_text(kept: Column) -> Column:
    """Kept hashes as ``hash@position``, in order of the text and separated by spaces."""
    return F.array_join(F.transform(kept, lambda v: F.concat(F.lower(F.hex(F.shiftright(v, 32))), F.lit("@"), F.lit(LAST_POSITION) - v.bitwiseAND(F.lit(LAST_POSITION)))), " ")


def likeness(one: Column, other: Column) -> Column:
    """Shared hashes of two fingerprints among all of theirs; 1 if both are empty."""
    hashes = lambda kept: F.array_distinct(F.transform(kept, lambda v: F.shiftright(v, 32)))
    pair = _let(F.struct(hashes(one).alias("a"), hashes(other).alias("b")), lambda p: _let(F.size(F.array_intersect(p["a"], p["b"])), lambda both: both / (F.size(p["a"]) + F.size(p["b"]) - both)))
    return F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0).when((F.size(one) == 0) | (F.size(other) == 0), 0.0).otherwise(pair)


def _blocks(docs: DataFrame) -> tuple[int, DataFrame]:
    """The ids per block, and ``block, head``: each block with its largest id, ``MOST_BLOCKS`` at most."""
    width = BLOCK_IDS
    group = lambda name: F.floor(F.col(name) / width).alias("block")
    blocks = stage(docs.groupBy(group("doc_id")).agg(F.max("doc_id").alias("head")), "blocks")
    while blocks.count() > MOST_BLOCKS:
        width *= 4
        blocks = stage(blocks.groupBy(group("head")).agg(F.max("head").alias("head")), "blocks")
    return width, blocks


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the next document by falling ``doc_id``; the first follows the last.

    Documents are dealt into blocks of neighbouring ids, and each block also gets the first
    document of the one below, so no step sorts or numbers the whole table in one task. The list
    of these first documents has ``MOST_BLOCKS`` rows at most and is sent to every task.
    """
    width, blocks = _blocks(docs)
    block = F.floor(F.col("doc_id") / width)
    down = Window.orderBy(F.desc("block"))
    above = F.coalesce(F.lag("block").over(down), F.min("block").over(down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    guests = F.broadcast(blocks.select(F.col("head").alias("doc_id"), above.alias("_above")))
    own = F.array(F.struct(block.alias("block"), F.lit(False).alias("guest")))
    placed = docs.join(guests, "doc_id", "left").withColumn(
        "_at", F.explode(F.when(F.col("_above").isNull(), own).otherwise(F.concat(own, F.array(F.struct(F.col("_above").alias("block"), F.lit(True).alias("guest"))))))
    )
    following = Window.partitionBy("_at.block").orderBy("_at.guest", F.desc("doc_id"))
    found = placed.select("*", *(F.lead(name).over(following).alias(f"next_{name}") for name in columns))
    return found.where("not _at.guest").drop("_at", "_above")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited one, and their likeness.

    The edited text has its last third replaced by the start of the next document (by falling
    ``doc_id``, which should be unique). A null text counts as empty; equal texts have equal
    fingerprints. Other columns of ``docs`` are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next_document(texts.withColumn("kept", winnow(F.col("text"))), ["text", "kept"])
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring("next_text", F.lit(1), third))
    both = pairs.select("doc_id", size.cast("bigint").alias("n_chars"), edited.alias("edited"), "kept", "next_kept").withColumn("edited_kept", winnow(F.col("edited")))
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("kept")).alias("fingerprint"),
        fingerprint_text(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        likeness(F.col("kept"), F.col("next_kept")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document, and how it holds against an edited text and another one."""
    return fingerprint_documents(read_table(spark, root, "documents"))
