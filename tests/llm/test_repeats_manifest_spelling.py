"""Repeated passages, the Merkle manifest and spelling variants against brute force.

All texts and words here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetmerge.llm import manifest, repeated_passages, spelling

DOCS = "doc_id bigint, text string, start string, source string, lang string, n_chars bigint"


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + i, text, "a column of the same name", f"s{i % 3}" if i % 4 else None, None, i) for i, text in enumerate(texts)], DOCS)


# ---------------------------------------------------------------- repeated passages


def repeats_by_hand(texts, length):
    """Per text in order: its bytes, the removed bytes and runs, and the bytes that stay."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        removed = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at : at + length]
            if window in seen:
                removed[at : at + length] = b"\1" * length
            seen.add(window)
        runs = sum(1 for at, gone in enumerate(removed) if gone and not (at and removed[at - 1]))
        out.append((len(data), sum(removed), runs, bytes(b for b, gone in zip(data, removed) if not gone)))
    return out


def patched_texts(rng, count):
    shared = "".join(rng.choices("abé ", k=3000))
    for _ in range(count):
        parts = []
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(2500)
            parts.append(rng.choice([shared[at : at + rng.randint(10, 300)], "-" * rng.randint(1, 300), "".join(rng.choices("xyz ", k=60))]))
        yield "".join(parts)


@pytest.mark.parametrize(("length", "together"), [(100, 1 << 16), (100, 2), (21, 1 << 16)])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, length, together):
    monkeypatch.setattr(repeated_passages, "RUNS_TOGETHER", together)  # 2: common passages are split over tasks
    texts = [*patched_texts(random.Random(length), 150), None, "", "x" * 99, "x" * 100, "x" * 700, "日本語のテキスト" * 60]
    rows = repeated_passages.without_repeats(documents(spark, texts), length).orderBy("doc_id").collect()
    found = [(r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept)) for r in rows]
    assert found == repeats_by_hand(texts, length)


def test_repeated_passages_in_rows_with_equal_or_no_ids(spark):
    passage = "".join(random.Random(4).choices("abcdefgh ", k=400))
    rows = [(1, passage), (1, passage), (None, passage), (2, f"new {passage}")]
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in found) == [(0, passage), (1, ""), (1, ""), (2, "new ")]


def test_repeated_passages_over_long_texts_and_none(spark):
    long = "".join(random.Random(5).choices("abcdefgh ", k=3 * repeated_passages.CHUNK_BYTES // 2))
    rows = repeated_passages.without_repeats(documents(spark, [long, f"{long[5:]}!"])).orderBy("doc_id").collect()
    assert [bytes(r.kept).decode() for r in rows] == [long, "!"]
    assert repeated_passages.without_repeats(documents(spark, [])).count() == 0


# ---------------------------------------------------------------- manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree_by_hand(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][at : at + 16])) for at in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels, at):
    for level in levels[:-1]:
        run = at // 16 * 16
        yield level[run:at], level[at + 1 : run + 16]
        at //= 16


def manifest_by_hand(leaves):
    """``leaves``: (source, doc_id, leaf, changed or None)."""
    sources = sorted({row[0] for row in leaves}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((row[1:] for row in leaves if row[0] == s), key=lambda row: row[0]) for s in sources}
    trees = {s: tree_by_hand([leaf for _, leaf, _ in own[s]]) for s in sources}
    over = tree_by_hand([trees[s][-1][0] for s in sources])
    for place, s in enumerate(sources):
        for at, (doc_id, leaf, changed) in enumerate(own[s]):
            path = [*siblings(trees[s], at), *siblings(over, place)]
            node = changed or leaf
            for left, right in path:
                node = sha("".join([*left, node, *right]))
            yield doc_id, leaf, trees[s][-1][0], over[-1][0], sha("".join("".join([*left, *right]) for left, right in path)), node


@pytest.mark.parametrize("sizes", [[1], [3, 1], [16, 17, 256, 257], [4096, 4097, 1], [1] * 40])
def test_manifest_equals_a_plain_tree(spark, sizes):
    names = [None, "", "é", "a", *(f"s{i}" for i in range(40))]
    leaves, number = [], 0
    for name, size in zip(names, sizes):
        for _ in range(size):
            number += 1
            leaves.append((name, number * 7919 % 100_003, sha(f"{number}"), sha("changed") if number % 5 == 0 else None))
    built = manifest.build_manifest(spark.createDataFrame(leaves, "source string, doc_id bigint, leaf string, changed string"))
    found = {(*row[:5], row.version[-1]) for row in built.collect()}
    assert found == set(manifest_by_hand(leaves))


def test_manifest_finds_changed_rows_only(spark):
    texts = ["One", None, "", "two", "Three", "x" * 100_000]
    docs = documents(spark, texts).withColumn("delivered", F.when(F.col("doc_id") == 4, "three").otherwise(F.col("text")))
    rows = manifest.check_delivery(docs, "delivered").collect()
    assert {row.doc_id: row.verified for row in rows} == {0: True, 1: True, 2: True, 3: True, 4: False, 5: True}
    first = next(row for row in rows if row.doc_id == 1)
    assert first.leaf == sha("1:12:s1-1:1-")  # a null text is a dash
    assert manifest.check_delivery(docs.limit(0), "delivered").count() == 0


def test_manifest_takes_repeated_rows(spark):
    docs = documents(spark, ["same"]).unionByName(documents(spark, ["same"])).withColumn("delivered", F.col("text"))
    assert [row.verified for row in manifest.check_delivery(docs, "delivered").collect()] == [True, True]


# ---------------------------------------------------------------- spelling variants


def variants_by_hand(counts):
    letters = sorted(set("".join(counts)))
    near = {}
    for word in counts:
        edits = {word[:at] + x + word[at:] for at in range(len(word) + 1) for x in letters}
        edits |= {word[:at] + x + word[at + 1 :] for at in range(len(word)) for x in [*letters, ""]}
        near[word] = (edits - {word}) & set(counts)
    best = {word: min(others, key=lambda w: (-counts[w], w), default=None) for word, others in near.items()}
    form = {word: other if other and counts[other] >= 10 * counts[word] else None for word, other in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(word, form[word], root(word), counts[word], len(near[word]), counts[form[word]] if form[word] else None) for word in counts}


@pytest.mark.parametrize("shard_words", [100_000, 40])
def test_variants_equal_brute_force(spark, monkeypatch, shard_words):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (spelling.LEAST_LETTERS, shard_words))  # 40: common beginnings are split
    rng = random.Random(6)
    words = ["".join(rng.choices("abé", k=rng.randint(7, 9))) for _ in range(400)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "ÀÀÀÀÀÀÀ"]
    texts = [", ".join(words + [words[0]] * 500 + rng.choices(words[:30], k=600)), None, "", "short words 123 only", "AAAAAAA aaaaaaa\n" * 30]
    counts = Counter(word for text in texts for word in (text or "").encode().lower().decode().replace(",", "").split() if len(word) >= 7 and word.isalpha())
    counts = {word: n for word, n in counts.items() if n >= 2}
    found = {tuple(row) for row in spelling.spelling_variants(documents(spark, texts)).collect()}
    assert found == variants_by_hand(counts)


def test_variants_of_nothing(spark):
    assert spelling.spelling_variants(documents(spark, [None, "", "a b c"])).count() == 0
