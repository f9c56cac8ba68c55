"""Spelling variants in a corpus: words one letter apart, grouped under their usual form.

Neighbours are found in full-text (FM) indexes over the vocabulary. One edit leaves one half of a
word as it is. That half is matched exactly, and the match is then extended over the other half with
one error: to the left in an index of the words, to the right in one of the words spelled backwards.
A match is an interval of suffix ranks; a delimiter at both ends makes it a whole word.

Words are dealt to tasks by their first and by their last letters, as neighbours share either.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmerge.llm.batches import map_batches
from fleetmerge.session import stage

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
TIMES_COMMONER = 10
SHARD_WORDS = 100_000
QUERIES_AT_ONCE = 4096
FEW_ROWS = 64


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word, n``: how often each word of at least ``least_letters`` letters stands in ``text``.

    A word is an unbroken run of ``LETTERS``, with A to Z made small. Null and empty texts have none.
    """
    word = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def count(batch: pa.RecordBatch) -> dict[str, list]:
        found: Counter[str] = Counter()
        for text in batch.column(0).to_pylist():
            if text:
                found.update(word.findall(text.encode().lower().decode()))  # bytes have only ASCII capitals
        return {"word": list(found), "n": list(found.values())}

    return map_batches(docs.select("text"), count, {"word": pa.string(), "n": pa.int64()}).groupBy("word").agg(F.sum("n").alias("n"))


class WordIndex:
    """An FM index over distinct words in rising order; the rows of delimiters come first, one per word.

    ``before`` is the letter before each suffix in rank order, and ``up`` the rank of the suffix
    that is longer by this letter.
    """

    def __init__(self, letters: np.ndarray, sizes: np.ndarray):
        """``letters``: codes from 1 of all words, one word after another."""
        self.words = len(sizes)
        starts = np.cumsum(sizes + 1) - sizes - 1
        size = len(letters) + self.words
        is_letter = np.ones(size, dtype=bool)
        is_letter[starts] = False  # a delimiter stands before each word, and the first also after the last
        text = np.zeros(size, dtype=np.int64)
        text[is_letter] = letters
        rank = np.where(is_letter, self.words + text, 0)
        rank[starts] = np.arange(self.words)
        step = 1
        while True:
            key = rank * (size + self.words + text.max(initial=0) + 1) + np.roll(rank, -step)
            order = np.argsort(key, kind="stable")
            rank[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
            if rank[order[-1]] == size - 1:
                break
            step *= 2
        self.before = np.roll(text, 1)[order]
        self.size = size
        by_letter = np.argsort(self.before, kind="stable")
        self.keys = self.before[by_letter] * size + by_letter
        self.up = np.empty(size, dtype=np.int64)
        self.up[by_letter] = np.arange(size)

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of ``letter`` followed by what the intervals ``low`` to ``high`` match; may be empty."""
        one = high - low == 1
        new_low = np.where(one, self.up[np.minimum(low, self.size - 1)], 0)
        new_high = new_low + (one & (self.before[np.minimum(low, self.size - 1)] == letter))
        wide = np.flatnonzero(~one)
        new_low[wide] = np.searchsorted(self.keys, letter[wide] * self.size + low[wide])
        new_high[wide] = np.searchsorted(self.keys, letter[wide] * self.size + high[wide])
        return new_low, new_high

    def longer(self, low: np.ndarray, high: np.ndarray, alphabet: int) -> tuple[np.ndarray, ...]:
        """``state, letter, low, high`` of all intervals with one more letter before the given ones."""
        width = high - low
        few = np.flatnonzero(width <= FEW_ROWS)
        row = np.repeat(low[few], width[few]) + np.arange(width[few].sum()) - np.repeat(np.cumsum(width[few]) - width[few], width[few])
        many = np.flatnonzero(width > FEW_ROWS)
        letters = np.tile(np.arange(1, alphabet), len(many))
        state = np.repeat(many, alphabet - 1)
        below, above = self.extend(letters, low[state], high[state])
        found = (np.concatenate([np.repeat(few, width[few]), state]), np.concatenate([self.before[row], letters]), np.concatenate([self.up[row], below]), np.concatenate([self.up[row] + 1, above]))
        real = (found[3] > found[2]) & (found[1] > 0)
        return tuple(part[real] for part in found)


def one_error(index: WordIndex, letters: np.ndarray, ends: np.ndarray, sizes: np.ndarray, exact: np.ndarray, alphabet: int) -> tuple[np.ndarray, np.ndarray]:
    """``query, word`` for all words that end in a query's last ``exact`` letters and differ by one edit before them.

    A query is the ``sizes`` letters before ``ends`` in ``letters``.
    """
    query, low, high = np.arange(len(ends)), np.zeros(len(ends), np.int64), np.full(len(ends), index.words)
    for step in range(int(exact.max(initial=0))):
        on = np.flatnonzero(exact[query] > step)
        low[on], high[on] = index.extend(letters[ends[query[on]] - 1 - step], low[on], high[on])
        alive = high > low
        query, low, high = query[alive], low[alive], high[alive]

    left = (sizes - exact)[query]  # letters of the other half that are still to be matched
    erred = []
    while len(query):
        state, letter, below, above = index.longer(low, high, alphabet)
        erred.append((query[state], left[state], below, above))  # the word has one letter more
        more = left > 0
        wanted = letters[ends[query] - sizes[query] + np.maximum(left, 1) - 1]
        other = more[state] & (letter != wanted[state])
        erred.append((query[state][other], left[state][other] - 1, below[other], above[other]))  # another letter
        erred.append((query[more], left[more] - 1, low[more], high[more]))  # one letter less
        low, high = index.extend(wanted[more], low[more], high[more])
        query, left = query[more], left[more] - 1
        alive = high > low
        query, left, low, high = query[alive], left[alive], low[alive], high[alive]

    query, left, low, high = (np.concatenate(parts) for parts in zip(*erred)) if erred else (query, query, low, high)
    found = []
    while len(query):
        done = left == 0
        first, last = index.extend(np.zeros(done.sum(), np.int64), low[done], high[done])  # the delimiter
        width = np.maximum(last - first, 0)
        found.append((np.repeat(query[done], width), np.repeat(first, width) + np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)))
        query, left, low, high = query[~done], left[~done], low[~done], high[~done]
        low, high = index.extend(letters[ends[query] - sizes[query] + left - 1], low, high)
        alive = high > low
        query, left, low, high = query[alive], left[alive] - 1, low[alive], high[alive]
    if not found:
        return query, query
    pairs = np.unique(np.concatenate([q * index.words + w for q, w in found]))
    return pairs // index.words, pairs % index.words


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32), np.array([len(word) for word in words], dtype=np.int64)


def _neighbours(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
    """``word, n_near, best_n, best`` over the indexed words of one shard, for its searched words."""
    backwards = key[0] == 0
    turn = (lambda word: word[::-1]) if backwards else (lambda word: word)
    none = pd.DataFrame({"word": pd.Series(dtype=str), "n_near": pd.Series(dtype="int64"), "best_n": pd.Series(dtype="int64"), "best": pd.Series(dtype=str)})
    indexed = shard[shard["indexed"]].assign(turned=lambda rows: rows["word"].map(turn)).sort_values("turned")
    searched = shard[shard["searched"]]["word"].tolist()
    if not len(indexed) or not searched:
        return none
    words, counts = indexed["word"].to_numpy(), indexed["n"].to_numpy()
    in_order = np.argsort(np.argsort(words))
    own, own_sizes = _codes(indexed["turned"].tolist())
    asked, sizes = _codes([turn(word) for word in searched])
    known = np.unique(np.concatenate([np.unique(own), np.unique(asked)]))
    own, asked = np.searchsorted(known, own) + 1, np.searchsorted(known, asked) + 1
    index, own_starts, ends = WordIndex(own, own_sizes), np.cumsum(own_sizes) - own_sizes, np.cumsum(sizes)
    exact = sizes // 2 if backwards else sizes - sizes // 2
    out = []
    for first in range(0, len(searched), QUERIES_AT_ONCE):
        part = slice(first, first + QUERIES_AT_ONCE)
        query, word = one_error(index, asked, ends[part], sizes[part], exact[part], len(known) + 1)
        query = query + first
        if not backwards:  # words that share the first half too were found in the other search
            half, same = sizes[query] // 2, own_sizes[word] >= sizes[query] // 2
            for at in range(int(half.max(initial=0))):
                near = np.flatnonzero(same & (half > at))
                same[near] = own[own_starts[word[near]] + at] == asked[ends[query[near]] - sizes[query[near]] + at]
            query, word = query[~same], word[~same]
        order = np.lexsort((in_order[word], -counts[word], query))
        asked_once, at, n_near = np.unique(query[order], return_index=True, return_counts=True)
        best = word[order][at]
        out.append(pd.DataFrame({"word": [searched[q] for q in asked_once], "n_near": n_near, "best_n": counts[best], "best": words[best]}))
    return pd.concat([none, *out])


def near_words(vocabulary: DataFrame, least_letters: int = LEAST_LETTERS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``word, n_near, best_n, best`` for each word that has others one inserted, deleted or replaced letter away.

    ``vocabulary`` has distinct words of at least ``least_letters`` letters and their counts ``n``, and is
    read more than once. ``best`` is the commonest neighbour, the first in code-point order if equal.
    Letters that many words begin or end with are split: a shard searches one part of these words in
    the index of one part.
    """
    edge = least_letters // 2
    total = vocabulary.count()
    buckets = max(int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * total // shard_words)
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.substring("word", 1, edge).alias("edge")), F.struct(F.lit(1).alias("side"), F.substring("word", -edge, edge).alias("edge"))))
    dealt = vocabulary.select("word", "n", sides.alias("at")).select("word", "n", "at.side", F.pmod(F.xxhash64("at.edge"), F.lit(buckets)).alias("bucket"))
    parts = dealt.groupBy("side", "bucket").agg(F.ceil(F.count("*") / shard_words).cast("int").alias("parts")).where("parts > 1")
    split = dealt.join(parts, ["side", "bucket"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word", F.lit("part")), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    cells = F.array_distinct(F.concat(F.transform(every, lambda i: F.struct(F.col("own").alias("i"), i.alias("j"))), F.transform(every, lambda i: F.struct(i.alias("i"), F.col("own").alias("j")))))
    placed = split.withColumn("own", own).withColumn("cell", F.explode(cells))
    shards = placed.select("word", "n", "side", "bucket", "cell.i", "cell.j", (F.col("cell.i") == F.col("own")).alias("indexed"), (F.col("cell.j") == F.col("own")).alias("searched"))
    keys = ["side", "bucket", "i", "j"]
    # A number of its own keeps small but slow shards apart.
    found = shards.repartition(buckets, *keys).groupBy(*keys).applyInPandas(_neighbours, "word string, n_near bigint, best_n bigint, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("minus"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select("word", "n_near", (-F.col("b.minus")).alias("best_n"), F.col("b.word").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from each word of ``forms`` (``word``, ``form``) ends.

    Each form is many times commoner than its word, so there are no cycles and few steps. A form has a
    bounded number of words one letter away, so no join has a hot key.
    """
    current = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(current.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        current = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            return current


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = TIMES_COMMONER) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word with ``least_letters`` letters that stands ``least_count`` times in ``docs``.

    ``form`` is the commonest word one letter away, if it is ``times`` as common, else null. ``root`` is
    where following the forms ends, the word itself if it has none. Columns of ``docs`` other than
    ``text`` are ignored, repeated rows count each time, and texts without words give no rows.
    """
    vocabulary = stage(count_words(docs, least_letters).where(F.col("n") >= least_count), "vocabulary")
    near = vocabulary.join(near_words(vocabulary, least_letters), "word", "left")
    is_form = F.col("best_n") >= times * F.col("n")
    formed = stage(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n")), "forms")
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
