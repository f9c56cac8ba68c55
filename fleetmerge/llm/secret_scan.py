"""Secret scanning: known key formats, and strings that nothing around them explains.

Known formats are found by pattern. Other candidates are strings close to a word such as "token" or
"credential", on either side and on any line, and the bodies of private keys. Each is compressed
after its surrounding text, with zstandard primed by the identifiers that the corpus uses in such
places: a name, a path or a repeated phrase adds next to nothing, a random string adds almost its own
length and is reported. Strings without a digit are compressed after prose instead, where the usual
letters are short, so that a rare long word is not taken for a key.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmerge.llm.batches import map_batches
from fleetmerge.sources.tables import read_table

IDENTIFIERS = 4096
CONTEXT_CHARS = 200
REACH_CHARS = 60
LEAST_NOVELTY = 0.6
LEAST_LETTER_NOVELTY = 0.75  # in prose, long words add about 0.6 of their length, letters of mixed case 0.95
VOCABULARY_CHARS = 2000
PROSE = (
    "To use the service you need a name and a key, which the people who run it give to every member of the project. "
    "The guide says where these are kept and how long they last, and whom to ask when one was lost or has expired. "
)

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SENSITIVE_WORDS = (*_ASSIGN_WORDS, "passphrase", "pwd", "private key", "private_key", "credential", "bearer", "authorization")
_SENSITIVE = re.compile("(?ai)" + "|".join(_SENSITIVE_WORDS))
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~][A-Za-z0-9+/_.=~-]{10,}[A-Za-z0-9+/_=~]")
_DIGIT = re.compile(r"[0-9]")
_RUN = re.compile(r"\S+")
_KEY_HEADER = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----")
_KEY_LINES = re.compile(r"(?:\s*[A-Za-z0-9+/=]{40,})+(?:\s+[A-Za-z0-9+/]+=+)?")
_IDENTIFIER = re.compile(r"[A-Za-z_]{3,24}")

Span = tuple[int, int, int]


def known_secrets(text: str, lowered: str) -> list[Span]:
    """``(start, kind, end)`` of every string in a known format, in order."""
    spans = []
    if any(word in lowered for word in _ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def key_bodies(text: str) -> Iterator[tuple[int, int]]:
    """``(start, end)`` of what stands between the header of a private key and its END line.

    If the text breaks off before that line, the lines that look like a key are its body.
    """
    for header in _KEY_HEADER.finditer(text):
        end = text.find("-----", header.end())
        if end < 0 or not text.startswith("-----END", end):
            lines = _KEY_LINES.match(text, header.end())
            end = lines.end() if lines else header.end()
        body = text[header.end() : end]
        if body.strip():
            yield header.end() + len(body) - len(body.lstrip()), header.end() + len(body.rstrip())


def candidates(text: str, lowered: str) -> Iterator[tuple[int, int]]:
    """``(start, end)`` of strings close to a sensitive word, before or after it, on any line."""
    if not any(word in lowered for word in _SENSITIVE_WORDS):
        return
    bodies = list(key_bodies(text))
    yield from bodies
    words = (word.span() for word in _SENSITIVE.finditer(text))
    after = -REACH_CHARS
    for before, end in [*sorted([*words, *bodies]), (len(text) + REACH_CHARS, 0)]:
        ahead = _CANDIDATE.search(text, max(after, 0), before)
        while ahead:
            if ahead.start() < after + REACH_CHARS or ahead.end() > before - REACH_CHARS:
                yield ahead.span()
            ahead = _CANDIDATE.search(text, ahead.end(), before)
        after = max(after, end)


def novelty(compressor: zstandard.ZstdCompressor, context: str, string: str) -> float:
    """Compressed bytes that ``string`` adds after ``context``, per byte of its own."""
    before = context.replace(string, " ").encode()
    own = string.encode()
    return (len(compressor.compress(before + own)) - len(compressor.compress(before))) / len(own)


def sensitive_identifiers(docs: DataFrame, most: int = IDENTIFIERS, text_col: str = "text") -> list[str]:
    """The identifiers found near sensitive words in the most documents, over all of ``docs``."""

    def count(batch: pa.RecordBatch) -> dict[str, list]:
        found: Counter[str] = Counter()
        for text in batch.column(0).to_pylist():
            near: set[str] = set()
            for start, _ in candidates(text, text.lower()):
                near.update(_IDENTIFIER.findall(text, max(0, start - CONTEXT_CHARS), start))
            found.update(near)
        return {"word": list(found), "n": list(found.values())}

    counted = map_batches(docs.where(F.col(text_col).isNotNull()).select(text_col), count, {"word": pa.string(), "n": pa.int64()})
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return [row["word"] for row in top.collect()]


def secret_spans(text: Column, identifiers: list[str], least_novelty: float = LEAST_NOVELTY) -> Column:
    """The secrets of a text as ``kind:start:end``, comma-joined in order; empty if there are none.

    Positions count characters and ``end`` is exclusive. A string in a known format is not
    reported as novel again. A null text has no secrets.
    """
    primer = " ".join(reversed(identifiers)).encode()  # the nearest matches are the cheapest
    prose = PROSE + " ".join(identifiers)[:VOCABULARY_CHARS]

    def find(texts: pd.Series) -> pd.Series:
        primed = zstandard.ZstdCompressionDict(primer, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if primer else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)
        unprimed = zstandard.ZstdCompressor(level=3, write_content_size=False)

        def is_novel(context: str, string: str) -> bool:
            if _DIGIT.search(string):
                return novelty(compressor, context, string) >= least_novelty
            words = " ".join(run for run in _RUN.findall(context) if not _DIGIT.search(run))
            return novelty(unprimed, f"{prose} {words} ", string) >= max(least_novelty, LEAST_LETTER_NOVELTY)

        out = []
        for value in texts:
            value = value or ""
            lowered = value.lower()
            spans = known_secrets(value, lowered)
            starts = [start for start, _, _ in spans]
            reach = [0, *accumulate((end for _, _, end in spans), max)]  # how far the secrets up to each one go
            for start, end in candidates(value, lowered):
                context = value[max(0, start - CONTEXT_CHARS) : start] + value[end : end + CONTEXT_CHARS]
                if end > reach[bisect_right(starts, start)] and is_novel(context, value[start:end]):
                    spans.append((start, 3, end))
            out.append(",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans)))
        return pd.Series(out, dtype=object)

    return F.pandas_udf(find, "string")(text)


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; no document is lost.

    All columns stay, and ``n_chars``, if there is one, is the new text's length. Spans that
    overlap are replaced together. Null texts stay null.
    """

    def replace(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, found):
            if spans:
                parts, done = [], 0
                for start, end in sorted(tuple(map(int, span.split(":")[1:])) for span in spans.split(",")):
                    if start >= done:
                        parts += [text[done:start], mark]
                    done = max(done, end)
                text = "".join(parts) + text[done:]
            out.append(text)
        return pd.Series(out, dtype=object)

    clean = F.pandas_udf(replace, "string")(F.col("text"), secret_spans(F.col("text"), sensitive_identifiers(docs)))
    out = docs.withColumn("text", clean)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document: counts by known format, a checksum of these, and all spans."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", secret_spans(F.col("text"), sensitive_identifiers(docs)).alias("spans"))
    listed = F.filter(F.split("spans", ","), lambda span: span != "")
    of_kind = lambda kind: F.size(F.filter(listed, lambda span: span.startswith(kind + ":"))).cast("bigint")
    known = F.array_join(F.filter(listed, lambda span: ~span.startswith("novel:")), ",")
    return found.select("doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in KINDS[:3]), F.sha2(known, 256).alias("base_sha256"), "spans", of_kind("novel").alias("n_novel"))
