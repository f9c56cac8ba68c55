"""Toxicity grading by cumulative-link ordinal regression on sparse word features.

Grades are ordered: 0 clean, 1 toxic, 2 severely toxic. One weight vector is shared by all
thresholds: P(grade > k) = sigmoid(w.x - t_k), with t_0 < t_1. The expected severity is the sum of
these probabilities. Features are words and word beginnings, so inflected and compound forms of an
insult count as one.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmerge.llm.batches import map_batches
from fleetmerge.session import stage
from fleetmerge.sources.tables import read_table

SAMPLE_DOCS = 8000
LEAST_SUPPORT = 5
LEAST_SHARE = 0.01
LEAST_LIFT = 8.0
KNOWN_WORDS = 500_000
TOXIC_CHANCE = 0.2  # of the way from the chance without any evidence to certainty; one insult is enough

_WORD = re.compile(r"[^\W\d_]+")
_PREFIXES = (4, 5, 6)


def word_features(word: str) -> list[int]:
    """Hashes of the word and of its beginnings."""
    return [zlib.crc32(f"{word}$".encode()), *(zlib.crc32(word[:n].encode()) for n in _PREFIXES if len(word) >= n)]


def text_features(text: str | None, distinct: bool = True) -> set[int] | list[int]:
    """The features of a text's distinct words; one that several words share comes once or often."""
    found = [h for word in set(_WORD.findall((text or "").lower())) for h in word_features(word)]
    return set(found) if distinct else found


@dataclass
class SeverityModel:
    """Feature hash to weight, and the rising thresholds between grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def exceeds(self, evidence: np.ndarray) -> np.ndarray:
        """P(grade > k) for each threshold k, one row per document."""
        return 1 / (1 + np.exp(-np.clip(np.asarray(evidence)[:, None] - self.thresholds, -50, 50)))

    @property
    def toxic_from(self) -> float:
        """The chance of being toxic from which a document counts as toxic.

        Labels that no word explains raise the chance of every document. It lies above that of a document
        without evidence, so such a document never counts as toxic.
        """
        unexplained = float(self.exceeds(np.zeros(1))[0, 0])
        return unexplained + TOXIC_CHANCE * (1 - unexplained)


def fit_ordinal(rows: np.ndarray, marks: np.ndarray, features: int, grades: np.ndarray, steps: int = 400, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximize the cumulative-link likelihood, by Adam.

    Document ``rows[i]`` has feature ``marks[i]``, once for each time that the pair comes.
    The thresholds are the first one and positive steps from it, so they stay in order.
    """
    levels = max(1, int(grades.max(initial=0)))
    params = np.zeros(features + levels)
    params[features] = 2.0
    first, second = np.zeros_like(params), np.zeros_like(params)
    above, documents = np.arange(levels), np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, cuts = params[:features], params[features:]
        thresholds = cuts[0] + np.concatenate([[0.0], np.cumsum(np.exp(cuts[1:]))])
        p = 1 / (1 + np.exp(-np.clip(np.bincount(rows, weights[marks], len(grades))[:, None] - thresholds, -30, 30)))
        p = np.hstack([np.ones((len(grades), 1)), p, np.zeros((len(grades), 1))])  # P(grade >= k)
        high, low = p[documents, grades], p[documents, grades + 1]
        slope = p * (1 - p) / np.maximum(high - low, 1e-9)[:, None]  # of the log likelihood, by threshold
        signs = np.zeros_like(p)
        signs[documents, grades] += slope[documents, grades]
        signs[documents, grades + 1] -= slope[documents, grades + 1]
        by_cut = -signs[:, 1:-1].mean(axis=0)
        gradient = np.concatenate([np.bincount(marks, signs.sum(axis=1)[rows], features) / len(grades) - decay * weights, [by_cut.sum()], np.exp(cuts[1:]) * (by_cut[None, :] * (above[None, :] >= above[1:, None])).sum(axis=1)])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        params = params + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    cuts = params[features:]
    return params[:features], cuts[0] + np.concatenate([[0.0], np.cumsum(np.exp(cuts[1:]))])


def fit_severity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> SeverityModel:
    """Fit the grades on at most ``sample_docs`` labelled documents, chosen by a hash of their id.

    Half of them are toxic if there are enough of both, so that insults are learned from rare labels too. The
    thresholds are then moved to where they stand for the true share of toxic labels.
    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). It doesn't say how toxic a document is, so the
    toxic ones are graded by how many of the words they have that mark toxic documents: the half
    with more is severe.
    Without toxic or without clean labelled documents, the model finds nothing toxic.
    """
    known = stage(labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels")
    is_toxic = F.col("toxic") > 0
    all_labels = {row["is_toxic"]: row["count"] for row in known.groupBy(is_toxic.alias("is_toxic")).count().collect()}
    if len(all_labels) < 2:
        return SeverityModel({}, np.array([50.0, 51.0]))
    taken = {True: min(all_labels[True], max(sample_docs // 2, sample_docs - all_labels[False]))}
    taken[False] = min(all_labels[False], sample_docs - taken[True])
    first = lambda rows, n: rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    sample = first(known.where(is_toxic), taken[True]).union(first(known.where(~is_toxic), taken[False]))

    labelled = stage(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("toxic").cast("bigint"), "text"), "labelled")
    counts = {row["is_toxic"]: row["count"] for row in labelled.groupBy(is_toxic.alias("is_toxic")).count().collect()}
    if len(counts) < 2:
        return SeverityModel({}, np.array([50.0, 51.0]))

    def count(batch: pa.RecordBatch) -> dict[str, list]:
        seen: dict[bool, Counter[int]] = {True: Counter(), False: Counter()}
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen[toxic > 0].update(text_features(text))
        features = list(seen[True] | seen[False])
        return {"feature": features, "in_toxic": [seen[True][h] for h in features], "in_clean": [seen[False][h] for h in features]}

    counted = map_batches(labelled, count, {"feature": pa.int64(), "in_toxic": pa.int64(), "in_clean": pa.int64()})
    totals = counted.groupBy("feature").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
    lift = (F.col("in_toxic") / counts[True]) / ((F.col("in_clean") + 1) / counts[False])
    marking = totals.where((F.col("in_toxic") >= max(LEAST_SUPPORT, LEAST_SHARE * counts[True])) & (lift >= LEAST_LIFT))
    marks = sorted(row["feature"] for row in marking.collect())  # each is in a hundredth of a bounded sample at least
    column = {feature: at for at, feature in enumerate(marks)}

    def mark(batch: pa.RecordBatch) -> dict[str, list]:
        texts = batch.column(1).to_pylist()
        return {"toxic": batch.column(0), "marks": [[column[h] for h in text_features(text, distinct=False) if h in column] for text in texts]}

    rows = map_batches(labelled, mark, {"toxic": pa.int64(), "marks": pa.list_(pa.int64())}).collect()
    toxic = np.array([row["toxic"] > 0 for row in rows])
    marked = np.array([len(row["marks"]) for row in rows])
    grades = toxic.astype(int) + (toxic & (marked > np.median(marked[toxic])))
    of_row = np.repeat(np.arange(len(rows)), marked)
    weights, thresholds = fit_ordinal(of_row, np.array([at for row in rows for at in row["marks"]], dtype=int), len(marks), grades)
    more_toxic = np.log(taken[True] / all_labels[True]) - np.log(taken[False] / all_labels[False])
    return SeverityModel(dict(zip(marks, weights.tolist())), thresholds + more_toxic)


def severity(text: Column, model: SeverityModel) -> Column:
    """``(expected, p_toxic)`` of a text: its expected grade, and the chance that it isn't clean.

    Null texts and texts without a letter have no evidence, so they never count as toxic.
    """

    def grade(texts: pd.Series) -> pd.DataFrame:
        weight_of: dict[str, float] = {}
        evidence = []
        for value in texts:
            words = set(_WORD.findall((value or "").lower()))
            if len(weight_of) > KNOWN_WORDS:
                weight_of.clear()
            for word in words.difference(weight_of):
                weight_of[word] = sum(model.weights.get(h, 0.0) for h in word_features(word))
            evidence.append(sum(map(weight_of.__getitem__, words)))
        p = model.exceeds(np.array(evidence, dtype=float))
        return pd.DataFrame({"expected": p.sum(axis=1), "p_toxic": p[:, 0]})

    return F.pandas_udf(grade, "expected double, p_toxic double")(text)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that are probably toxic; all columns stay."""
    model = fit_severity(docs, labels)
    return docs.where(severity(F.col("text"), model)["p_toxic"] < model.toxic_from)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document, from 0 to 2, and whether it counts as toxic."""
    docs = read_table(spark, root, "documents")
    model = fit_severity(docs, read_table(spark, root, "labels"))
    graded = docs.select("doc_id", severity(F.col("text"), model).alias("s"))
    return graded.select("doc_id", F.col("s.expected").alias("severity"), F.col("s.p_toxic").alias("p_toxic"), (F.col("s.p_toxic") >= model.toxic_from).alias("toxic"))
