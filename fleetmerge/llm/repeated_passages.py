"""Removal of passages that stand in the corpus more than once, by a depth-limited radix sort.

Every byte position starts a suffix. Suffixes are put in order only through their first ``length``
bytes, the window; windows that stay equal are exactly the repeated ones. The digits of a pass:

1. The anchor, a short gram that the window's own bytes choose. Neighbouring suffixes mostly have
   the same one, so a run of them is dealt as one row.
2. The bytes that a run spans. Runs that stay equal are repeated whole, all but the earliest. A run
   whose anchor also stands between other bytes goes on, as only some of its windows may be repeated.
3. Each window of those runs.

Passes one and two sort rows of four numbers; the third also moves the bytes around such anchors.
A passage that a large part of the corpus shares is spread over many tasks in each pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetmerge.operators.ordering import running_offsets
from fleetmerge.session import stage
from fleetmerge.sources.tables import read_table

LENGTH = 100
CHUNK_BYTES = 1 << 18
ROWS_PER_TASK = 1 << 20
#: Unsettled runs of one anchor that one task compares: some megabytes of text.
RUNS_TOGETHER = 1 << 16
#: Runs or spans, of a few numbers each, that may be sent to every task: tens of megabytes.
LISTED = 2_000_000
_MASK = np.uint64((1 << 24) - 1)
_BYTE_CODES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash of two, in order."""
    both = left * np.uint64(0x9E3779B97F4A7C15) + right
    return both ^ (both >> np.uint64(32))


def _hashes(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``length`` and of the ``gram`` bytes from every position; ``gram`` is a power of two."""
    found, size = _BYTE_CODES[data], 1
    grams = found
    while 2 * size <= length:
        found, size = _mixed(found[:-size], found[size:]), 2 * size
        grams = found if size == gram else grams
    rest = length - size
    return _mixed(found[: len(found) - rest], found[rest:]), grams


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``start, size, anchor, content`` of every run of windows with the same anchor.

    ``data`` holds texts one after another, ``ends`` where each ends; no window crosses an end. The
    anchor is the window's smallest gram, the rightmost if equal, so equal windows have equal anchors
    at equal distances, and no two windows of a run are equal.
    """
    gram = 1 << max(0, (length // 3).bit_length() - 1)
    span = length - gram + 1
    for begin in range(0, len(data) - length + 1, CHUNK_BYTES):
        windows, grams = _hashes(data[begin : begin + CHUNK_BYTES + length - 1], length, gram)
        grams = grams * np.uint64(0xD6E8FEB86659FD93)
        least, size = (grams & ~_MASK) | (_MASK - np.arange(len(grams), dtype=np.uint64)), 1
        while 2 * size <= span:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        least = np.minimum(least[: len(windows)], least[span - size : span - size + len(windows)])
        at = (_MASK - (least & _MASK)).astype(np.int64)
        inside = np.ones(len(at) + 2, dtype=bool)
        inside[[0, -1]] = False
        for end in ends[np.searchsorted(ends, begin, "right") : np.searchsorted(ends, begin + len(at) + length)] - begin:
            inside[max(0, end - length + 1) + 1 : max(0, end) + 1] = False
        moved = np.concatenate([[True], at[1:] != at[:-1], [True]])
        first = np.flatnonzero(inside[1:-1] & (moved[:-1] | ~inside[:-2]))
        last = np.flatnonzero(inside[1:-1] & (moved[1:] | ~inside[2:]))
        sizes = last - first + 1
        content = _mixed(_mixed(windows[first], windows[last]), sizes.astype(np.uint64))
        yield begin + first, sizes, grams[at[first]].view(np.int64), content.view(np.int64)


def _together(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    held = [batch for batch in batches if batch.num_rows]
    return pa.Table.from_batches(held).combine_chunks() if held else None


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column one after another, and the bounds of its values."""
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8))[bounds[0] : bounds[-1]], bounds - bounds[0]


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """``anchor, content, doc, start, size``: the runs of all ``texts`` (``doc``, ``text``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, (data, bounds) = batch.column(0).to_numpy(), _bytes_of(batch.column(1))
            for start, size, anchor, content in anchored_runs(data, bounds[1:], length):
                of = np.searchsorted(bounds, start, "right") - 1
                yield pa.RecordBatch.from_pydict({"anchor": anchor, "content": content, "doc": docs[of], "start": start - bounds[of], "size": size})

    return texts.mapInArrow(cut, "anchor bigint, content bigint, doc bigint, start bigint, size bigint")


def _sort_runs(runs: DataFrame) -> DataFrame:
    """The runs that are repeated whole, and those whose windows need a look of their own.

    A task knows its range of the sorted order only. The anchors at both ends of a range may go on
    in the next one, so the earliest of each of their runs counts as unsettled.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _together(batches)
        if table is None:
            return
        anchor, content, doc, start, size = (table.column(name).to_numpy() for name in ("anchor", "content", "doc", "start", "size"))
        order = np.argsort(anchor)
        ranked = anchor[order]
        same = np.concatenate([[False], ranked[1:] == ranked[:-1], [False]])
        rows = order[same[1:] | same[:-1] | (ranked == ranked[0]) | (ranked == ranked[-1])]  # the others are unique
        rows = rows[np.lexsort((start[rows], doc[rows], content[rows], anchor[rows]))]
        key, bytes_ = anchor[rows], content[rows]
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        new_run = new_key | np.concatenate([[True], bytes_[1:] != bytes_[:-1]])
        kinds = np.bincount(np.cumsum(new_key) - 1, weights=new_run)[np.cumsum(new_key) - 1]
        open_end = (key == ranked[0]) | (key == ranked[-1])
        for whole, picked in ((True, rows[~new_run]), (False, rows[new_run & ((kinds > 1) | open_end)])):
            yield pa.RecordBatch.from_pydict({"doc": doc[picked], "start": start[picked], "size": size[picked], "anchor": anchor[picked], "whole": np.full(len(picked), whole)})

    tasks = _tasks(runs, runs.count())
    ranges = runs.repartitionByRange(tasks, "anchor", "content", "doc", "start")
    return ranges.mapInArrow(compare, "doc bigint, start bigint, size bigint, anchor bigint, whole boolean")


def _listed(lists: DataFrame, column: str) -> DataFrame:
    """``lists`` stored, to be joined with the texts: sent to every task if short, else Spark shuffles both."""
    stored = stage(lists, column)
    return F.broadcast(stored) if (stored.agg(F.sum(F.size(column))).first()[0] or 0) <= LISTED else stored


def _tasks(df: DataFrame, rows: int) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def _sort_windows(texts: DataFrame, unsettled: DataFrame, length: int) -> DataFrame:
    """``doc, start, end`` of the repeated windows in the ``unsettled`` runs.

    An anchor with more than ``RUNS_TOGETHER`` runs is dealt to several tasks. Each names the first of
    its equal windows, and these are compared once more.
    """
    crowded = unsettled.groupBy("anchor").agg(F.ceil(F.count("*") / RUNS_TOGETHER).alias("parts")).where("parts > 1")
    lists = unsettled.groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "size")).alias("runs"))
    cut = lambda text: F.transform("runs", lambda r: F.struct(r["anchor"].alias("anchor"), r["start"].alias("start"), r["size"].alias("size"), F.substring(text, (r["start"] + 1).cast("int"), (r["size"] + length - 1).cast("int")).alias("bytes")))
    around = texts.join(_listed(lists, "runs"), "doc").select("doc", F.explode(F.transform(F.array(F.col("text").cast("binary")), cut)[0]).alias("run")).select("doc", "run.*")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _together(batches)
        if table is None:
            return
        doc, anchor, start, size, parts = (table.column(name).to_numpy() for name in ("doc", "anchor", "start", "size", "parts"))
        data, bounds = _bytes_of(table.column("bytes").chunk(0))
        hashes = np.concatenate([_hashes(data[at : at + CHUNK_BYTES + length - 1], length, 1)[0] for at in range(0, len(data) - length + 1, CHUNK_BYTES)])
        row = np.repeat(np.arange(len(doc)), size)
        step = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        window, begin = hashes[bounds[row] + step].view(np.int64), start[row] + step
        key = _mixed(anchor[row].view(np.uint64), window.view(np.uint64))
        order = np.lexsort((begin, doc[row], key))
        first = np.concatenate([[True], key[order][1:] != key[order][:-1]])
        repeated = np.zeros(len(row) + 2, dtype=bool)
        repeated[order[~first] + 1] = True
        breaks = np.concatenate([[True], row[1:] != row[:-1], [True]])
        left = np.flatnonzero(repeated[1:-1] & (breaks[:-1] | ~repeated[:-2]))
        right = np.flatnonzero(repeated[1:-1] & (breaks[1:] | ~repeated[2:]))
        yield pa.RecordBatch.from_pydict({"doc": doc[row[left]], "start": begin[left], "end": begin[right] + length, "anchor": np.zeros(len(left), np.int64), "window": np.zeros(len(left), np.int64), "open": np.zeros(len(left), bool)})
        mine = order[first]
        mine = mine[parts[row[mine]] > 1]
        yield pa.RecordBatch.from_pydict({"doc": doc[row[mine]], "start": begin[mine], "end": begin[mine] + length, "anchor": anchor[row[mine]], "window": window[mine], "open": np.ones(len(mine), bool)})

    windows = unsettled.agg(F.sum("size")).first()[0] or 0
    parted = around.join(F.broadcast(crowded), "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = parted.repartition(_tasks(around, windows // 4), "anchor", F.pmod(F.xxhash64("doc"), F.col("parts")))
    found = stage(dealt.mapInArrow(compare, "doc bigint, start bigint, end bigint, anchor bigint, window bigint, open boolean"), "repeated-windows")
    earlier = F.row_number().over(Window.partitionBy("anchor", "window").orderBy("doc", "start"))  # a row of each part at most
    late = found.where("open").withColumn("_n", earlier).where("_n > 1")
    return found.where("not open").unionByName(late.drop("_n")).select("doc", "start", "end")


def _merged(spans: DataFrame) -> DataFrame:
    """``doc, spans``: overlapping and touching spans of each text as one."""
    placed = Window.partitionBy("doc").orderBy("start", "end")
    reached = F.max("end").over(placed.rowsBetween(Window.unboundedPreceding, -1))
    parted = spans.withColumn("_new", F.when(F.col("start") <= reached, 0).otherwise(1)).withColumn("_part", F.sum("_new").over(placed))
    parts = parted.groupBy("doc", "_part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return parts.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``doc``, a number of its own for each row, in order of ``doc_id``."""
    ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if ids[0] == ids[1]:
        return docs.withColumn("doc", F.col("doc_id").cast("bigint"))
    order = [F.col("doc_id").isNotNull(), F.coalesce("doc_id", F.lit(0)), F.coalesce("text", F.lit(""))]
    keyed = docs.withColumns({f"_by{at}": value for at, value in enumerate(order)} | {"_all": F.lit(0)})
    return stage(running_offsets(keyed, ["_all"], ["_by0", "_by1", "_by2"], F.lit(1), "doc").select(*docs.columns, "doc"), "numbered")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, spans, kept``: each text's repeated byte spans, and its bytes without them.

    A byte is repeated if some ``length`` bytes that it is in also start earlier: in a text with a
    smaller ``doc_id``, or further up in the same one. ``kept`` is binary, as a span may end inside
    a character. Null texts count as empty. Rows with equal ``doc_id`` stand in order of their texts,
    those without one come first; of equal rows, the second is a repeat of the first. Columns other than
    ``doc_id`` and ``text`` are ignored, and an empty table gives an empty one.
    """
    texts = _numbered(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    found = stage(_sort_runs(stage(_runs(texts.select("doc", "text"), length), "runs")), "repeated-runs")
    whole = found.where("whole").select("doc", "start", (F.col("start") + F.col("size") + length - 1).alias("end"))
    spans = _merged(whole.unionByName(_sort_windows(texts, found.where("not whole"), length)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = _bytes_of(batch.column(1))
            kept, sizes = [], np.diff(bounds)
            for begin, end, spans_ in zip(bounds[:-1], bounds[1:], batch.column(2).to_pylist()):
                text, at, parts = data[begin:end], 0, []
                for span in spans_ or ():
                    parts.append(text[at : span["start"]])
                    at = span["end"]
                kept.append(np.concatenate([*parts, text[at:]]).tobytes() if parts else text.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), batch.column(2), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    marked = texts.join(_listed(spans, "spans"), "doc", "left")
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return marked.select("doc_id", "text", F.coalesce("spans", empty).alias("spans")).mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and a digest of what is left."""
    left = without_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
