"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language's texts in order of frequency. A document
is given the language whose profile differs least from its own: the difference is the sum, over the
document's n-grams, of how many places each is away from its place in the profile.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetmerge.llm.batches import for_join, map_batches
from fleetmerge.sources.tables import read_table

SAMPLE_DOCS = 2000
PROFILE_SIZE = 300
SEGMENT_CHARS = 1 << 20
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def is_letter() -> np.ndarray:
    """For every code point, whether it is a letter; made once per Python worker."""
    if not _letters:
        _letters.append(np.fromiter((chr(point).isalpha() for point in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1))
    return _letters[0]


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three letters, packed into integers, and how often each occurs.

    Anything between two words is one space. The n-grams of a long text are counted segment by
    segment, by where they start, so memory doesn't grow with the text.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    lowered = text.lower()
    for start in range(0, len(lowered), SEGMENT_CHARS):
        ahead = lowered[start : start + SEGMENT_CHARS + 2]
        points = np.frombuffer(ahead.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64)
        points[~is_letter()[points]] = 32
        firsts = np.arange(len(points)) < SEGMENT_CHARS
        keep = (points != 32) | (np.concatenate([[0], points[:-1]]) != 32)
        points, firsts = points[keep], firsts[keep]
        two = (points[:-1] << 21) | points[1:]
        three = (two[:-1] << 21) | points[2:]
        grams = np.concatenate([points[firsts], two[firsts[:-1]], three[firsts[:-2]]])
        found.append(np.unique(grams[grams != 32], return_counts=True))
    if len(found) == 1:
        return found[0]
    grams, where = np.unique(np.concatenate([g for g, _ in found] or [np.array([], np.int64)]), return_inverse=True)
    return grams, np.bincount(where, weights=np.concatenate([n for _, n in found] or [np.array([])]), minlength=len(grams)).astype(np.int64)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The n-grams in order of falling frequency, equal ones by their own order."""
    return grams[np.lexsort((grams, -counts))[:size]]


def learn_profiles(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each language's profile, from about ``sample_docs`` documents of it or all if it has fewer.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows without a language are ignored. Which
    documents are taken depends on a hash of ``doc_id`` alone.
    """
    known = docs.where("lang is not null and text is not null")
    share = known.groupBy("lang").agg((F.lit(float(sample_docs)) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    sample = known.join(for_join(share, "language-shares"), "lang").where(place < F.col("share")).select("lang", "text")

    def count(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {"lang": [], "gram": [], "n": []}
        langs = np.array(batch.column(0).to_pylist(), dtype=object)
        texts = batch.column(1).to_pylist()
        for lang in sorted(set(langs)):
            grams, counts = ngram_counts("\n".join(texts[i] for i in np.flatnonzero(langs == lang)))
            out["lang"] += [lang] * len(grams)
            out["gram"] += grams.tolist()
            out["n"] += counts.tolist()
        return out

    counted = map_batches(sample, count, {"lang": pa.string(), "gram": pa.int64(), "n": pa.int64()}).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = counted.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(ranked.collect(), key=lambda row: (row["lang"], row["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def predict_language(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns in ``keep`` (long), ``lang_pred`` and ``score`` for every row.

    ``score`` is 1 for the same profile and 0 for one without a common n-gram. A null text, one
    without letters, or any text when no profile is given, is ``und`` with score 0.
    """
    tables = []
    for lang, profile in sorted(profiles.items()):
        grams = np.array(profile, dtype=np.int64)
        order = np.argsort(grams)
        tables.append((lang, grams[order], order))

    def predict(batch: pa.RecordBatch) -> dict[str, list]:
        langs, scores = [], []
        for text in batch.column(batch.num_columns - 1).to_pylist():
            own = most_frequent(*ngram_counts(text or ""), size)
            best, score = UNKNOWN, 0.0
            if len(own):
                places = np.arange(len(own))
                for lang, grams, ranks in tables:
                    at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
                    away = np.where(grams[at] == own, np.abs(ranks[at] - places), size)
                    likeness = 1 - float(np.minimum(away, size).sum()) / (size * len(own))
                    if best == UNKNOWN or likeness > score:
                        best, score = lang, likeness
            langs.append(best)
            scores.append(score)
        return {name: batch.column(name) for name in ("doc_id", *keep)} | {"lang_pred": langs, "score": scores}

    schema = {"doc_id": pa.int64()} | {name: pa.int64() for name in keep} | {"lang_pred": pa.string(), "score": pa.float64()}
    return map_batches(docs.select(F.col("doc_id").cast("bigint"), *(F.col(name).cast("bigint") for name in keep), "text"), predict, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of the id, that no profile learns from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by profiles that the documents not held out define."""
    docs = read_table(spark, root, "documents").withColumn("held_out", F.coalesce(held_out(), F.lit(False)))
    found = predict_language(docs, learn_profiles(docs.where("not held_out")), keep=("held_out",))
    return found.select("doc_id", F.col("held_out").cast("boolean").alias("held_out"), "lang_pred", "score")
