"""Fast exact tokenization with the vocabulary and merges of a ``tokenizers`` JSON file.

Most byte-level BPE files say the same as a list of byte strings by rank, which ``tiktoken`` encodes
several times faster. Other files, and texts with characters that the two libraries' Unicode tables may
class differently, go to ``tokenizers`` itself. Long texts are encoded in segments, which are cut before
white space only, where no token can cross.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np

# Unicode white space as the tokenizer's pattern sees it (Python's \s has four more characters).
_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CUT = re.compile(f"[^{_SPACE}](?=[{_SPACE}])")
#: Characters that every Unicode table has long classed the same: Latin, Greek, Cyrillic, punctuation and symbols, kana, common Han characters and Hangul.
_COMMON = r"\x00-\u024f\u0384-\u0481\u2000-\u206f\u20a0-\u20bf\u2190-\u23ff\u3000-\u3020\u3041-\u3096\u30a1-\u30fa\u30fc\u4e00-\u9fa5\uac00-\ud7a3"
_RARE = re.compile(f"[^{_COMMON}]")
# How a byte-level tokenizer splits a text before merging, and a run that its white space rule takes long over.
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONG_RUN = re.compile(f"[{_SPACE}]{{1000}}|[^{_SPACE}]{{10000}}")

SEGMENT_CHARS = 1 << 20

_encoders: dict[str, Encoder] = {}


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """The text in segments of about ``size`` characters, cut only where no token can cross."""
    start = 0
    while len(text) - start > size:
        found = _CUT.search(text, start + size - 1)
        if not found:
            break
        yield text[start : found.end()]
        start = found.end()
    yield text[start:] if start else text


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + at): byte for at, byte in enumerate(others)}


def ranked_encoding(path: str):
    """The file's tokenizer for ``tiktoken``, or None if ranks can't say all that the file does."""
    with open(path, encoding="utf-8") as file:
        said = json.load(file)
    model, split = said["model"], said.get("pre_tokenizer") or {}
    plain = model.get("type") == "BPE" and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
    as_bytes = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    added = said.get("added_tokens") or []
    if not plain or not as_bytes or said.get("normalizer") or any(t.get(k) for t in added for k in ("single_word", "lstrip", "rstrip")):
        return None
    special = {token["content"]: token["id"] for token in added}
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    merged = [model["vocab"]["".join(pair)] for pair in pairs]
    if merged != sorted(set(merged)):
        return None  # a lower id must mean an earlier merge
    try:
        import tiktoken
    except ImportError:
        return None
    byte_of = _byte_of_character()
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in model["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Token ids of texts, as little-endian 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ranked = ranked_encoding(path)

    def encode(self, texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
        """For each segment of each text, in order: the text's index and the segment's token ids."""
        for index, text in enumerate(texts):
            for segment in segments(text):
                if self.ranked and not _RARE.search(segment) and not _LONG_RUN.search(segment):
                    ids = self.ranked.encode_to_numpy(segment, allowed_special="all")
                else:
                    ids = np.array(self.tokenizer.encode(segment, add_special_tokens=False).ids)
                yield index, ids.astype("<u4", copy=False)


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file; a Python worker keeps it from task to task."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
