"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Documents with the same fingerprint are one node. Random fingerprints lie about as far apart as can be, so
a tree over all of them could rule out little. The distinct ones are therefore dealt to shards first: two
that differ in few bits are equal in some block of bits, and meet in the shard of its value. In each shard a
vantage-point tree splits them by their distance from a chosen one, and a fingerprint visits each
branch that the triangle inequality doesn't rule out, so no pair is missed. Shards return the links that
join their groups, not every pair in a group, and the groups of all shards are then joined.
"""

from __future__ import annotations

from itertools import accumulate, combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetmerge.llm.batches import map_batches
from fleetmerge.llm.components import connected_components
from fleetmerge.session import stage
from fleetmerge.sources.tables import read_table

SHINGLE_WORDS = 4
MOST_BITS = 4
SHARD_ROWS = 4096
MOST_ROWS = 1 << 16
MIX = np.uint64(0x9E3779B97F4A7C15)
LEAF_ROWS = 1024
BLOCK_ROWS = 256
SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's shingles of ``size`` words; 0 for a text without words.

    ASCII letters are lower-cased, words are what ASCII white space separates. A bit is set if more
    than half of the shingles' hashes have it. A shorter text is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + at for at, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends[:-1])]
    size = min(size, len(words))
    ones, count = np.zeros(64, dtype=np.int64), len(words) - size + 1
    for first in range(0, count, SHINGLES_AT_ONCE):
        last = min(count, first + SHINGLES_AT_ONCE)
        shingles = map(joined.__getitem__, map(slice, starts[first:last], ends[first + size - 1 : last + size - 1]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, last - first)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count, bitorder="little").tobytes(), "little", signed=True)


def distances(prints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ point)


class Groups:
    """Groups of rows that links join; only links between different groups are looked at."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        found = self.parent[rows]
        while (up := self.parent[found]).tobytes() != found.tobytes():
            found = up
        self.parent[rows] = found
        return found

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            a, b = self.roots(left), self.roots(right)
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            high, low = np.maximum(a, b), np.minimum(a, b)
            one, at = np.unique(high, return_index=True)  # one link up for each group at a time
            self.parent[one] = low[at]


def link_close(prints: np.ndarray, homes: np.ndarray, visitors: np.ndarray, most_bits: int, groups: Groups) -> None:
    """Join each of ``visitors`` with the ``homes`` within ``most_bits`` of it (both: row numbers)."""
    if len(homes) > LEAF_ROWS:
        point = prints[homes[len(homes) // 2]]
        near, seen = distances(prints[homes], point).astype(np.int64), distances(prints[visitors], point).astype(np.int64)
        radius = int(np.median(near))
        if 0 < (near <= radius).sum() < len(homes):
            link_close(prints, homes[near <= radius], visitors[seen - most_bits <= radius], most_bits, groups)
            link_close(prints, homes[near > radius], visitors[seen + most_bits > radius], most_bits, groups)
            return
    for first in range(0, len(visitors), BLOCK_ROWS):
        block = visitors[first : first + BLOCK_ROWS]
        for start in range(0, len(homes), 4 * LEAF_ROWS):
            part = homes[start : start + 4 * LEAF_ROWS]
            left, right = np.nonzero(np.bitwise_count(prints[block][:, None] ^ prints[part][None, :]) <= most_bits)
            groups.join(block[left], part[right])


def shared_bits(most_bits: int, blocks: int) -> list[int]:
    """Masks such that any two fingerprints within ``most_bits`` bits are equal under at least one.

    Of ``blocks`` blocks of bits, differences reach ``most_bits`` at most, so all the others are equal.
    """
    edges = [64 * at // blocks for at in range(blocks + 1)]
    of_block = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(of_block, blocks - most_bits)]


def shards_of(prints: np.ndarray, masks: list[int], bits: int) -> np.ndarray:
    """For each mask, the shard of each print: ``bits`` bits that follow from what the mask leaves of it."""
    left = prints.view(np.uint64)[None, :] & np.array(masks, dtype=np.uint64)[:, None]
    mixed = (left * MIX) >> np.uint64(32) >> np.uint64(32 - bits)
    return mixed.astype(np.int64) * len(masks) + np.arange(len(masks))[:, None]


def near_fingerprints(nodes: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a, b`` that join all ``nodes`` (``node``, ``print``: long) within ``most_bits`` bits.

    ``nodes`` has each fingerprint once and is read more than once. Links need not be direct: two
    near nodes may be joined through others near to both. More nodes are dealt by more bits, so that
    shards keep their size. A shard that still has too many, as a family of near copies may, is cut into parts,
    and each task compares two of them.
    """
    total = nodes.count()
    bits = max(0, (total // SHARD_ROWS).bit_length())
    masks = shared_bits(most_bits, most_bits + (1 if bits <= 64 // (most_bits + 1) else 2))

    def deal(batch: pa.RecordBatch) -> dict[str, list]:
        ids, prints = (batch.column(name).to_numpy().astype(np.int64) for name in ("node", "print"))
        return {"shard": shards_of(prints, masks, bits).ravel(), "node": np.tile(ids, len(masks)), "print": np.tile(prints, len(masks))}

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        ids, prints = cell["node"].to_numpy(), cell["print"].to_numpy().view(np.uint64)
        groups = Groups(len(ids))
        link_close(prints, np.flatnonzero(cell["home"]), np.flatnonzero(cell["visits"]), most_bits, groups)
        roots = groups.roots(np.arange(len(ids)))
        joined = roots != np.arange(len(ids))
        return pd.DataFrame({"a": ids[joined], "b": ids[roots[joined]]})

    dealt = map_batches(nodes, deal, {"shard": pa.int64(), "node": pa.int64(), "print": pa.int64()})
    sizes = dealt.groupBy("shard").agg(F.ceil(F.count("*") / MOST_ROWS).cast("int").alias("parts")).where("parts > 1")
    parted = dealt.join(sizes, "shard", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    # Each pair of parts meets once: the home is the one with the lower number.
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least(i, F.col("own")).alias("i"), F.greatest(i, F.col("own")).alias("j")))
    placed = parted.withColumn("own", own).withColumn("cell", F.explode(cells))
    rows = placed.select("shard", "cell.i", "cell.j", "node", "print", (F.col("own") == F.col("cell.i")).alias("home"), (F.col("own") == F.col("cell.j")).alias("visits"))
    tasks = max(int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // SHARD_ROWS)
    return rows.repartition(tasks, "shard", "i", "j").groupBy("shard", "i", "j").applyInPandas(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Fingerprints that differ in at most ``most_bits`` bits are linked; a component's id is the
    smallest ``doc_id`` that links reach from a document, its own included. Texts without words,
    null ones too, share the fingerprint 0 and are linked like any other. Repeated rows are kept.
    Rows without an id come back too, and don't name a component.
    """

    def prints(batch: pa.RecordBatch) -> dict[str, list]:
        return {"doc_id": batch.column(0), "print": [fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()]}

    found = stage(map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), prints, {"doc_id": pa.int64(), "print": pa.int64()}), "fingerprints")
    nodes = stage(found.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node")), "nodes")
    component = nodes.join(connected_components(near_fingerprints(nodes, most_bits)), "node", "left")
    named = component.select("print", F.coalesce("component", "node").alias("component_id"))
    text = F.lpad(F.lower(F.hex("print")), 16, "0")
    return found.join(named, "print", "left").select("doc_id", text.alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest ``doc_id``.

    Repeated rows of one ``doc_id`` become one; rows without an id all stay.
    """
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    first = docs.join(kept, "doc_id", "left_semi").withColumn("_number", number).where("_number = 1").select(*docs.columns)
    return first.unionByName(docs.where("doc_id is null"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return near_duplicates(read_table(spark, root, "documents"))
