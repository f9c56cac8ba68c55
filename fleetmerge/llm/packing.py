"""Best-fit packing: tokenized documents are put into as few fixed-length sequences as possible.

Only lengths decide where a piece goes, and there are at most ``capacity`` of them, so the plan is
made from the number of pieces of each length: how many sequences hold which combination of
lengths. Combinations that fill a sequence exactly come first: a length's gap is looked up among
single lengths, sums of two and sums of three. What is left is packed best fit. The plan has a few
thousand rows however many pieces there are; Spark numbers the pieces of each length and each
piece takes the place that the plan has for its number.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetmerge.llm.batches import map_batches
from fleetmerge.llm.token_counts import tokenizer_path
from fleetmerge.llm.token_pieces import encoder
from fleetmerge.session import stage
from fleetmerge.sources.tables import read_table

CAPACITY = 1024
END_ID = 2
ROWS_PER_SHARD = 250_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's tokens cut to the capacity.

    A document is its token ids followed by ``end_id``, so a null or empty text is one token.
    Only longer documents are cut: every piece is full but the first, which takes the remainder.
    """

    def cut(batch: pa.RecordBatch) -> dict[str, list]:
        texts = [text or "" for text in batch.column(1).to_pylist()]
        out = {"doc_id": [], "piece": [], "start": [], "length": [], "ids_crc32": []}

        def close(index: int, ids: bytes) -> None:
            ids += end_id.to_bytes(4, "little")
            size = len(ids) // 4
            bounds = [0, *range(size % capacity or capacity, size + 1, capacity)] if size > capacity else [0, size]
            for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                for name, value in zip(out, (ids_of[index], piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end]))):
                    out[name].append(value)

        ids_of, at, held = batch.column(0).to_pylist(), 0, []
        for index, ids in encoder(tokenizer).encode(texts):
            if index != at:
                close(at, b"".join(held))
                at, held = index, []
            held.append(ids.tobytes())
        close(at, b"".join(held))
        return out

    schema = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), cut, schema)


Plan = list[tuple[tuple[int, ...], int]]


def fill_exactly(left: Counter[int], capacity: int, most: int) -> Plan:
    """Sequences that are full to the last token, taken out of ``left``.

    All lengths are completed by one other first, then by two and so on to ``most``, so that the short
    pieces that many gaps need are not used up in threes.
    """
    plan: Plan = []

    def sums(total: int, parts: int, longest: int):
        """Combinations of ``parts`` available lengths, in falling order, that sum to ``total``."""
        if parts == 1:
            if total <= longest and left[total] > 0:
                yield (total,)
            return
        for first in range(min(total - parts + 1, longest), -(-total // parts) - 1, -1):
            if left[first] > 0:
                for rest in sums(total - first, parts - 1, first):
                    yield (first, *rest)

    for parts in range(most + 1):
        for length in sorted((length for length, n in left.items() if n > 0), reverse=True):
            gap = capacity - length
            for rest in [()] if not gap and not parts else sums(gap, parts, min(gap, length)) if gap and parts else ():
                need = Counter((length, *rest))
                times = min(left[part] // n for part, n in need.items())
                if times:
                    plan.append(((length, *rest), times))
                    for part, n in need.items():
                        left[part] -= n * times
                if left[length] <= 0:
                    break
    return plan


def fit_best(left: Counter[int], capacity: int) -> Plan:
    """Best-fit decreasing: each piece, longest first, goes where it leaves the smallest gap."""
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {capacity: []}
    for length in sorted((length for length, n in left.items() if n > 0), reverse=True):
        n = left[length]
        for gap in sorted(gap for gap in open_ if gap >= length and gap < capacity):
            each, groups = gap // length, open_.pop(gap)
            while groups and n:
                held, times = groups.pop()
                full = min(times, n // each)
                parts = [(each, full), (n - full * each, 1 if full < times and n > full * each else 0)]
                for more, sequences in parts:
                    if sequences:
                        open_.setdefault(gap - more * length, []).append(((*held, *[length] * more), sequences))
                        n -= more * sequences
                        times -= sequences
                if times:
                    groups.append((held, times))
            if groups:
                open_.setdefault(gap, []).extend(groups)
            if not n:
                break
        each = capacity // length
        for more, sequences in ((each, n // each), (n % each, 1)):
            if more and sequences:
                open_.setdefault(capacity - more * length, []).append(((length,) * more, sequences))
    return [group for groups in open_.values() for group in groups]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Which lengths share a sequence, and in how many sequences: ``[(lengths, times), ...]``.

    Gaps are filled exactly by up to three pieces and the rest is packed best fit. Exact fills can
    leave a rest that packs badly; then fewer kinds of them are made, so a plan never has more
    sequences than best fit alone.
    """
    plans = []
    for most in (3, 2, 1, 0):
        left = Counter({length: n for length, n in counts.items() if n > 0})
        exact = fill_exactly(left, capacity, most) if most else []
        plans.append(exact + fit_best(left, capacity))
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in its sequence.

    ``pieces`` needs a column ``length`` from 1 to ``capacity`` and is read more than once, so it
    should be a stored table. Equal rows get places of their own; an empty table stays empty. A
    length that most pieces share is numbered in shards, whose counts give where each starts.
    """
    by_length = Window.partitionBy("length")
    shards = 64 + pieces.count() // ROWS_PER_SHARD
    dealt = pieces.withColumn("_shard", F.pmod(F.xxhash64(*pieces.columns), F.lit(shards)))
    counts = stage(dealt.groupBy("length", "_shard").agg(F.count("*").alias("_n")), "length-counts")
    before = F.sum("_n").over(by_length.orderBy("_shard")) - F.col("_n")
    firsts = counts.select("length", "_shard", before.alias("_before"))
    totals = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}

    slots, sequence = [], 0
    numbered: Counter[int] = Counter()
    for lengths, times in plan_sequences(totals, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, numbered[length], sequence, offset))
            numbered[length] += times
            offset += length
        sequence += times
    slots.sort()
    table = np.array(slots or [(0, 0, 0, 0)], dtype=np.int64)
    keys = (table[:, 0] << 48) + table[:, 1]
    order = pieces.columns

    def place(batch: pa.RecordBatch) -> dict[str, list]:
        number = batch.column("_number").to_numpy()
        at = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + number, side="right") - 1
        return {name: batch.column(name) for name in order} | {"sequence_id": table[at, 2] + number - table[at, 1], "offset": table[at, 3]}

    rank = F.row_number().over(Window.partitionBy("length", "_shard").orderBy(*pieces.columns)) - 1
    numbers = dealt.withColumn("_rank", rank).join(firsts, ["length", "_shard"]).select(*order, (F.col("_before") + F.col("_rank")).alias("_number"))
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(), "binary": pa.binary()}
    schema = {name: kinds[kind] for name, kind in pieces.dtypes} | {"sequence_id": pa.int64(), "offset": pa.int64()}
    return map_batches(numbers, place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``docs``, cut them to the capacity and give every piece its place."""
    return pack(stage(token_pieces(docs, tokenizer, capacity), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, one row per piece."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_path())
