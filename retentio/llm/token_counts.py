"""Count the tokens of texts under a BPE vocabulary with word ends, without building token lists.

A batch of texts becomes one array of symbols, cut into pre-tokens (runs of letters, single
digits, runs of other signs). In every step each pre-token merges all places of its own
lowest-ranked pair, and all pre-tokens do so at once; those without a pair left are done.
What is left of each pre-token is counted, not read out. Equal pre-tokens of a batch are
merged once.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from retentio.llm.columns import add_columns
from retentio.llm.units import Words, within, word_units

VOCABULARY = "word_bpe_49k.json"
#: Characters that one step works on; longer texts are cut at white space.
PIECE_CHARS = 4 << 20

_SPACE, _LETTER, _NUMBER, _OTHER, _UNKNOWN = range(5)
_BLANK = re.compile(r"[ \t\n\r]")
_NONE = np.int32(2**31 - 1)
#: After a lone apostrophe these letters belong to its pre-token.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def _kind(code: int) -> int:
    category = unicodedata.category(chr(code))
    if category[0] == "Z" or 9 <= code <= 13 or code == 0x85:
        return _SPACE
    return _UNKNOWN if category == "Cn" else {"L": _LETTER, "N": _NUMBER}.get(category[0], _OTHER)


@lru_cache(1)
def _low_kinds() -> np.ndarray:
    return np.array([_kind(c) for c in range(0x10000)], np.uint8)


def kinds(codes: np.ndarray) -> np.ndarray:
    """Whether each character is white space, a letter, a number, something else, or unknown to this Python's tables."""
    out = _low_kinds()[np.minimum(codes, 0xFFFF)]
    high = np.flatnonzero(codes > 0xFFFF)
    if len(high):
        some, at = np.unique(codes[high], return_inverse=True)
        out[high] = np.array([_kind(c) for c in some.tolist()], np.uint8)[at]
    return out


def normal(text: str) -> str:
    """Composed and lower-cased character by character, so that a final sigma is no exception."""
    return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def pre_tokens(codes: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character of each pre-token, and the one after its last."""
    change = np.ones(len(kind) + 1, bool)
    change[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == _NUMBER)
    quotes = np.flatnonzero((codes == ord("'")) & change[:-1] & change[1:])
    for ending in _ENDINGS:
        after = quotes[quotes + len(ending) < len(codes)]
        for i, letter in enumerate(ending, 1):
            after = after[codes[after + i] == ord(letter)]
        # no two endings fit one place, so each quote is taken once
        change[after + 1] = False
        change[after + len(ending) + 1] = True
    edges = np.flatnonzero(change)
    start, end = edges[:-1], edges[1:]
    text = kind[start] != _SPACE
    return start[text], end[text]


class Merges:
    """The merge table of a vocabulary file, as arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        ids = described["model"]["vocab"]
        self.specials = [t["content"] for t in described["added_tokens"]]
        self.inner, self.last = (np.array([ids[c + suffix] for c in _byte_letters()], np.int64) for suffix in ("", "</w>"))
        pairs = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
        left, right, merged = (np.array([ids[t] for t in part], np.int64) for part in (*zip(*pairs), [a + b for a, b in pairs]))
        self.size = len(ids)
        keys = left * self.size + right
        self.rank = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys, self.merged = keys[self.rank], merged
        # a pair whose result joins a pair of lower rank must be merged one place at a time
        earliest = np.full(self.size, len(pairs))
        np.minimum.at(earliest, left, np.arange(len(pairs)))
        np.minimum.at(earliest, right, np.arange(len(pairs)))
        self.hasty = earliest[merged] < np.arange(len(pairs))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], _NONE)

    def count(self, data: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Symbols left of each pre-token; ``data`` holds their bytes on end, ``size`` how many each has (1 at least)."""
        left = np.ones(len(size), np.int64)
        owner = np.repeat(np.arange(len(size)), size)
        symbol = self.inner[data]
        last = np.cumsum(size) - 1
        symbol[last] = self.last[data[last]]
        rank = np.full(len(symbol), _NONE)
        rank[:-1] = self.ranks(symbol[:-1], symbol[1:])
        rank[last] = _NONE
        while len(owner):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            size = np.diff(np.r_[first, len(owner)])
            lowest = np.minimum.reduceat(rank, first)
            left[owner[first]] = size
            goes_on = np.repeat(lowest != _NONE, size)
            owner, symbol, rank, lowest = owner[goes_on], symbol[goes_on], rank[goes_on], np.repeat(lowest, size)[goes_on]
            chosen = np.flatnonzero(rank == lowest)
            if not len(chosen):
                break
            run = np.r_[True, (chosen[1:] != chosen[:-1] + 1)]  # "aaa" holds the pair twice, but only one fits
            chosen = chosen[within(np.diff(np.r_[np.flatnonzero(run), len(chosen)])) % 2 == 0]
            hasty = self.hasty[rank[chosen]]
            if hasty.any():
                chosen = chosen[~hasty | np.r_[True, owner[chosen[1:]] != owner[chosen[:-1]]]]
            symbol[chosen] = self.merged[rank[chosen]]
            rank[chosen] = rank[chosen + 1]
            stays = np.ones(len(owner), bool)
            stays[chosen + 1] = False
            at = chosen - np.arange(len(chosen))
            owner, symbol, rank = owner[stays], symbol[stays], rank[stays]
            for pair in (at, at[at > 0] - 1):
                pair = pair[pair + 1 < len(owner)]
                pair = pair[owner[pair] == owner[pair + 1]]
                rank[pair] = self.ranks(symbol[pair], symbol[pair + 1])
            ends = at[np.r_[owner[1:] != owner[:-1], True][at]]
            rank[ends] = _NONE
        return left


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary: itself, or else the next one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


@lru_cache(2)
def _merges(path: str) -> Merges:
    return Merges(path)


def count_texts(texts: list[str], path: str) -> np.ndarray:
    """Tokens of each text. Special tokens written out in a text count as one each."""
    merges = _merges(path)
    total = np.zeros(len(texts), np.int64)
    joined, sizes = [], np.zeros(len(texts) + 1, np.int64)
    for i, text in enumerate(texts):
        for special in merges.specials:
            if special in text:
                total[i] += text.count(special)
                text = text.replace(special, " ")
        joined.append(normal(text))
        sizes[i + 1] = len(joined[-1]) + 1
    whole = "\n".join([*joined, ""])
    codes = np.frombuffer(whole.encode("utf-32-le"), "<u4")
    kind = kinds(codes)
    start, end = pre_tokens(codes, kind)
    texts_at = np.cumsum(sizes)
    if len(start):
        data = np.frombuffer(whole.encode(), np.uint8)
        byte = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
        found = Words(byte[start], np.r_[byte, len(data)][end], np.zeros(1, np.int64))
        _, one, same = np.unique(word_units(data, found), return_index=True, return_inverse=True)
        size = found.end[one] - found.start[one]
        tokens = merges.count(data[np.repeat(found.start[one], size) + within(size)], size)
        summed = np.r_[0, np.cumsum(tokens[same])]
        total += np.diff(summed[np.searchsorted(start, texts_at)])
    for i in np.unique(np.searchsorted(texts_at, np.flatnonzero(kind == _UNKNOWN), "right") - 1).tolist():
        total[i] = len(_library(path).encode(texts[i], add_special_tokens=False).ids)  # characters newer than this Python
    return total


@lru_cache(1)
def _library(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def pieces(text: str, size: int) -> Iterator[str]:
    """``text`` cut at white space into parts of about ``size`` characters."""
    at = 0
    while len(text) - at > size and (blank := _BLANK.search(text, at + size)):
        yield text[at : blank.start()]
        at = blank.start()
    yield text[at:]


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None, text_col: str = "text", limit: int = 2048, vocabulary: str = VOCABULARY) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to ``docs``.

    A null or empty text has none. Columns of ``docs`` that bear one of these names are
    replaced. ``tokenizer_dir`` holds the vocabulary file and defaults to the environment
    variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary)

    def compute(column: pa.Array) -> list[pa.Array]:
        texts = [t or "" for t in column.to_pylist()]
        long = [i for i, t in enumerate(texts) if len(t) > PIECE_CHARS]
        counts = count_texts(["" if len(t) > PIECE_CHARS else t for t in texts], path)
        for i in long:
            counts[i] = sum(int(count_texts([piece], path)[0]) for piece in pieces(texts[i], PIECE_CHARS))
        size = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
        return [size, pa.array(counts), pa.array(counts > limit)]

    return add_columns(docs, text_col, "n_bytes long, n_tokens long, over_limit boolean", compute)
