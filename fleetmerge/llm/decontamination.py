"""Benchmark decontamination: find passages of test items in a corpus with a positional index.

The corpus is indexed by document: every Arrow batch is one shard of the index, which has, for each
word that test items use, the sorted positions where it occurs. The postings are stored in the
shared folder and searched there; a filter searches each shard as it is made. A phrase is found in a shard
by taking the positions of its rarest word there, moved back by the word's offset, and keeping
those that the other words' positions confirm, from rare to frequent. Shards need no shuffle and
no common state, so they follow the corpus whatever its size and however often a passage occurs.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmerge.llm.batches import map_batches
from fleetmerge.session import stage
from fleetmerge.sources.tables import read_table

WINDOW = 10

#: Upper-case ASCII letters to lower case, every other ASCII byte that is no digit or letter to a
#: space; bytes of other characters stay, so they count as letters.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-cased runs of digits, ASCII letters and non-ASCII characters, in UTF-8."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class Phrases:
    """The distinct windows of the test items, by length, as numbers of a shared vocabulary."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            ids = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words(text)]
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                owners[tuple(ids[start : start + window])].add(str(item))
        by_size: dict[int, list[tuple[int, ...]]] = defaultdict(list)
        for phrase in owners:
            by_size[len(phrase)].append(phrase)
        self.phrases = {size: np.array(found) for size, found in by_size.items()}
        self.owners = {size: [owners[phrase] for phrase in found] for size, found in by_size.items()}


class Shard:
    """The positional index of some texts: for each term of a vocabulary, where it occurs.

    ``sizes`` has each text's words, ``frequency`` each term's, ``positions`` all terms' sorted
    positions one after the other. ``gap`` unused positions follow each text, so that no phrase
    goes on from one text to the next: two neighbouring words may both be moved, towards each other, so
    it takes more than twice the slack.
    """

    def __init__(self, sizes: np.ndarray, frequency: np.ndarray, positions: np.ndarray, gap: int):
        self.sizes, self.frequency, self.positions = sizes, frequency, positions
        ends = np.cumsum(sizes + gap)
        self.starts = ends - sizes - gap
        self.length = int(ends[-1])
        self.ends = np.cumsum(frequency)

    @classmethod
    def of(cls, texts: list[str | None], numbers: dict[bytes, int], gap: int) -> Shard:
        parts, sizes, between = [], [], np.zeros(gap, dtype=np.int32)
        for text in texts:
            found = words(text)
            parts += [np.fromiter(map(numbers.get, found, repeat(0)), np.int32, len(found)), between]
            sizes.append(len(found))
        terms = np.concatenate(parts)
        known = np.flatnonzero(terms)
        positions = known[np.argsort(terms[known], kind="stable")]
        return cls(np.array(sizes), np.bincount(terms[known], minlength=len(numbers) + 1), positions, gap)

    def postings(self, term: int) -> np.ndarray:
        return self.positions[self.ends[term] - self.frequency[term] : self.ends[term]]

    def find(self, phrase: np.ndarray, slack: int = 0) -> np.ndarray:
        """Where the phrase starts; with slack, each word may stand that far from its place."""
        order = np.argsort(self.frequency[phrase], kind="stable")
        starts = self.postings(phrase[order[0]]) - order[0]
        for offset in order[1:]:
            if not len(starts):
                break
            listed = self.postings(phrase[offset])
            wanted = starts + offset
            at = np.searchsorted(listed, wanted - slack)
            at[at == len(listed)] = len(listed) - 1
            starts = starts[(listed[at] >= wanted - slack) & (listed[at] <= wanted + slack)]
        return starts


def load_phrases(items: DataFrame, window: int = WINDOW) -> Broadcast[Phrases]:
    """The phrases of ``items`` (``item_id``, ``text``), sent to every task.

    Items are the stated query set: tasks hold all of them and only a batch of documents. Items
    without an id are ignored and repeated ones count once.
    """
    listed = items.where("item_id is not null").select("item_id", "text").distinct()
    return items.sparkSession.sparkContext.broadcast(Phrases([(row["item_id"], row["text"]) for row in listed.toLocalIterator()], window))


def passages(found: dict[str, list[tuple[int, int]]]) -> list[str]:
    """``item:start:end`` of every passage, by item; windows that overlap or touch are one passage."""
    out = []
    for item, windows in sorted(found.items()):
        windows.sort()
        start, end = windows[0]
        for a, b in windows:
            if a > end:
                out.append(f"{item}:{start}:{end}")
                start = a
            end = max(end, b)
        out.append(f"{item}:{start}:{end}")
    return out


def search(shard: Shard, queries: Phrases, slack: int) -> dict[str, list]:
    """Per text: words inside passages, and the places of exact and of near windows by item."""
    covered = np.zeros(shard.length + 1, dtype=np.int64)
    exact, near = [{} for _ in shard.sizes], [{} for _ in shard.sizes]
    for size, phrases in queries.phrases.items():
        for number in np.flatnonzero(shard.frequency[phrases].min(axis=1)):
            owners = queries.owners[size][number]
            found = shard.find(phrases[number])
            np.add.at(covered, found, 1)
            np.add.at(covered, found + size, -1)
            close = shard.find(phrases[number], slack) if slack else found
            for places, holders in ((found, exact), (close, near)):
                texts = np.searchsorted(shard.starts - slack, places, side="right") - 1  # a moved word may put the start before its text
                starts = places - shard.starts[texts]
                ends = np.minimum(starts + size, shard.sizes[texts])
                for text, start, end in zip(texts.tolist(), np.maximum(starts, 0).tolist(), ends.tolist()):
                    for item in owners:
                        holders[text].setdefault(item, []).append((start, end))
    hit = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    return {"n_hit": (hit[shard.starts + shard.sizes] - hit[shard.starts]).tolist(), "exact": exact, "near": near}


def positional_index(docs: DataFrame, shared: Broadcast[Phrases], gap: int) -> DataFrame:
    """The stored index of ``docs``: one row per shard, with its documents and postings."""

    def index(batch: pa.RecordBatch) -> dict[str, list]:
        shard = Shard.of(batch.column(1).to_pylist(), shared.value.numbers, gap)
        return {"doc_ids": [batch.column(0).to_pylist()], "sizes": [shard.sizes], "frequency": [shard.frequency], "positions": [shard.positions]}

    columns = ("doc_ids", "sizes", "frequency", "positions")
    return stage(map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), index, dict.fromkeys(columns, pa.list_(pa.int64()))), "postings")


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 2) -> DataFrame:
    """Per document: its words, those inside passages of test items, and the items found.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. A passage is a run
    of ``window`` words of an item, or a whole shorter item. Returns ``doc_id, n_words, n_hit,
    n_items, item_ids`` (sorted, exact passages), ``items_sha256``, ``n_near_items`` (items of
    which a passage occurs with each word at most ``slack`` words from its place), and where these stand:
    ``passages`` and ``near_passages`` list ``item:start:end`` in words, ``end`` exclusive. Null texts and
    texts without words have no passages; repeated documents are each reported.
    """
    shared = load_phrases(items, window)

    def report(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {name: [] for name in schema}
        for row in range(batch.num_rows):
            sizes, frequency, positions = (batch.column(at)[row].values.to_numpy() for at in (1, 2, 3))
            found = search(Shard(sizes, frequency, positions, 2 * slack + 1), shared.value, slack)
            listed = [",".join(sorted(items)) for items in found["exact"]]
            out["doc_id"] += batch.column(0)[row].as_py()
            out["n_words"] += sizes.tolist()
            out["n_hit"] += found["n_hit"]
            out["n_items"] += map(len, found["exact"])
            out["item_ids"] += listed
            out["items_sha256"] += [hashlib.sha256(ids.encode()).hexdigest() for ids in listed]
            out["n_near_items"] += map(len, found["near"])
            out["passages"] += map(passages, found["exact"])
            out["near_passages"] += map(passages, found["near"])
        return out

    schema = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_hit": pa.int64(), "n_items": pa.int64(), "item_ids": pa.string(), "items_sha256": pa.string(), "n_near_items": pa.int64(), "passages": pa.list_(pa.string()), "near_passages": pa.list_(pa.string())}
    return map_batches(positional_index(docs, shared, 2 * slack + 1), report, schema)


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of a test item; all columns stay."""
    shared = load_phrases(items)
    hits = F.pandas_udf(lambda texts: pd.Series(search(Shard.of(texts.tolist(), shared.value.numbers, 1), shared.value, 0)["n_hit"], dtype="int64"), "bigint")
    return docs.where(hits("text") == 0)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document consists of passages of the benchmark's items."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", (F.col("n_hit") > 0).alias("contaminated"), "item_ids", "n_near_items", "passages", "near_passages")
