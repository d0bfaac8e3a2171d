"""Line up the tokens that two vocabularies make of the same texts, and count which of them meet.

A byte-level BPE (A) and a piece vocabulary with byte fallback (B) cut a text differently.
Where tokens of both end at the same byte, a group ends; every A token of a group is linked
with every B token of it. The first pass notes in how many documents each pair of ids is
linked. The distinct pairs get numbers without gaps from a perfect hash, so that counts are
plain vectors, summed over the tasks in a tree. The second pass lines the documents up again
and looks its pairs up; a pair is compared with the one that bears its number.

No token of either vocabulary reaches across a single space, so each distinct stretch
between single spaces is aligned once per batch.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.columns import add_columns
from retentio.llm.groups import whole_groups
from retentio.llm.storage import written
from retentio.llm.tokens import Tokens
from retentio.llm.units import mix, slices, within

PIECES = "piece_bpe_32k.model"
#: A pair of ids is one number: the A id above these bits, the B id in them.
B_BITS = 16
#: Distinct pairs hashed in one task, and those looked up (some 13 bytes each) in one pass over the documents.
PART_PAIRS = 1 << 16
BLOCK_PARTS = 64
#: Pairs that a task holds before it hands them on.
HELD_PAIRS = 1 << 22
#: Counts that travel together when vectors are summed.
SEGMENT = 1 << 16
#: Tasks whose vectors meet in one step of the tree, as a share of all: one in so many.
BRANCHES = 16

_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_WIDE_SPACE = re.compile(r"^ | \s|\s | $")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


class Encoders:
    """Both vocabularies with the bytes that each id stands for."""

    def __init__(self, folder: str):
        import sentencepiece

        self.first = Tokens(folder).encoding
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        pieces = [self.second.id_to_piece(i) for i in range(len(self.second))]
        self.bytes = [bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.a_size = np.array([len(self.first.decode_single_token_bytes(i)) for i in range(self.first.n_vocab)])
        self.b_size = np.array([len(b) for b in self.bytes])
        self.spelled = [f"{i}{mark}" for i in range(max(len(self.a_size), len(self.b_size))) for mark in ",|;"]

    def first_ids(self, stretches: list[str]) -> list[int]:
        """Ids of the first vocabulary for all stretches on end, each after a space."""
        out, at = [], 0
        # white space at an edge would be read together with the space between two stretches
        for odd in [*(i for i, s in enumerate(stretches) if not s or s[0].isspace() or s[-1].isspace()), len(stretches)]:
            for part in (stretches[at:odd], stretches[odd : odd + 1]):
                if part:
                    out += self.first.encode_ordinary(f" {' '.join(part)}")
            at = odd + 1
        return out


@lru_cache(1)
def _encoders(folder: str) -> Encoders:
    return Encoders(folder)


class Alignment(NamedTuple):
    """The distinct stretches of some texts: how many tokens, groups and links each has, and its linked pairs."""

    doc: np.ndarray  # document and stretch of every stretch in the texts, in order
    stretch: np.ndarray
    sound: np.ndarray  # whether both vocabularies give back a document's bytes
    a: np.ndarray
    b: np.ndarray
    groups: np.ndarray
    links: np.ndarray
    pair: np.ndarray  # pairs of ids, by stretch
    times: np.ndarray  # how often each is linked in one occurrence of the stretch
    first: np.ndarray  # where each stretch's pairs begin
    spelled: list[str]  # ids group by group, if wanted

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """The sum of a value of the stretches over each document."""
        total = np.zeros(len(self.sound), np.int64)
        np.add.at(total, self.doc, values[self.stretch])
        return np.where(self.sound, total, 0)


def align(texts: list[str], folder: str, spell: bool = False) -> Alignment:
    """Tokenise ``texts`` with both vocabularies and group the tokens. Empty texts have none."""
    encoders = _encoders(folder)
    numbers: dict[str, int] = {}
    codes = [[numbers.setdefault(s, len(numbers)) for s in (_SINGLE_SPACE.split(t) if _WIDE_SPACE.search(t) else t.split(" "))] if t else [] for t in texts]
    stretch = np.array([c for own in codes for c in own], np.int64)
    doc = np.repeat(np.arange(len(texts)), [len(own) for own in codes])
    stretches = list(numbers)
    size = len(stretches)
    b_ids = encoders.second.encode(stretches, num_threads=1) if stretches else []
    kept = np.ones(size, bool)
    given_back = lambda ids: b"".join(map(encoders.bytes.__getitem__, ids))
    if given_back(chain.from_iterable(b_ids)) != "".join([f" {s}" for s in stretches]).encode():
        kept = np.array([given_back(own) == f" {s}".encode() for s, own in zip(stretches, b_ids)])
        b_ids = [own if k else [] for own, k in zip(b_ids, kept)]
    sound = np.array([bool(own) for own in codes], bool)
    sound[doc[~kept[stretch]]] = False

    b_count, b = np.array([*map(len, b_ids)], np.int64), np.array([*chain.from_iterable(b_ids)], np.int64)
    a = np.array(encoders.first_ids([s for s, k in zip(stretches, kept.tolist()) if k]), np.int64)
    a_end, b_end = np.cumsum(encoders.a_size[a]), np.cumsum(encoders.b_size[b])  # both run over the same bytes
    a_count = np.diff(np.searchsorted(a_end, np.r_[0, np.r_[0, b_end][np.cumsum(b_count)]], "right"))
    ends = np.intersect1d(a_end, b_end, assume_unique=True)
    a_group, b_group = np.searchsorted(ends, a_end), np.searchsorted(ends, b_end)
    owner = np.zeros(len(ends), np.int64)
    owner[a_group] = np.repeat(np.arange(size), a_count)
    links = np.bincount(a_group, minlength=len(ends)) * np.bincount(b_group, minlength=len(ends))

    # ids that repeat in a group are linked once, with a count
    (a_key, a_times), (b_key, b_times) = (np.unique(g << 32 | i, return_counts=True) for g, i in ((a_group, a), (b_group, b)))
    b_first = np.searchsorted(b_key, np.arange(len(ends) + 1) << 32)
    width = np.diff(b_first)[a_key >> 32]
    partner = np.repeat(b_first[a_key >> 32], width) + within(width)
    a_key, a_times = np.repeat(a_key, width), np.repeat(a_times, width)
    pair = (a_key & 0xFFFFFFFF) << B_BITS | b_key[partner] & 0xFFFFFFFF
    first = np.searchsorted(owner[a_key >> 32], np.arange(size + 1))
    groups, per_stretch = np.bincount(owner, minlength=size), np.zeros(size, np.int64)
    np.add.at(per_stretch, owner, links)
    spelled = _spelled(encoders.spelled, a, a_group, b, b_group, np.cumsum(a_count + b_count)) if spell else []
    return Alignment(doc, stretch, sound, a_count, b_count, groups, per_stretch, pair, a_times * b_times[partner], first, spelled)


def _spelled(names: list[str], a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray, ends: np.ndarray) -> list[str]:
    """The ids of each stretch as ``a1,a2|b1;a3|b2;``."""
    group, side = np.r_[a_group, b_group], np.r_[np.zeros(len(a), np.int64), np.ones(len(b), np.int64)]
    order = np.argsort(group << 1 | side, kind="stable")
    group, side, ids = group[order], side[order], np.r_[a, b][order]
    mark = np.zeros(len(ids), np.int64)
    if len(ids):
        mark[:-1] = np.where(group[1:] != group[:-1], 2, side[1:] != side[:-1])
        mark[-1] = 2
    text = [*map(names.__getitem__, (3 * ids + mark).tolist())]
    return ["".join(text[s:e]) for s, e in zip([0, *ends[:-1].tolist()], ends.tolist())]


class PairNumbers:
    """A minimal perfect hash: each key's number is that of the set bits before its own.

    Keys are dealt to parts by :func:`part_of`. A part has a row of bit fields; a key takes its
    bit in the first field where no other key of the part falls on the same one.
    """

    def __init__(self, sizes: list[list[int]], bits: list[np.ndarray], keys: np.ndarray):
        self.keys = keys  # by number
        self.size = np.zeros((len(sizes), max(map(len, sizes), default=0)), np.int64)
        for part, own in enumerate(sizes):
            self.size[part, : len(own)] = own
        self.start = (np.cumsum(self.size) - self.size.ravel()).reshape(self.size.shape)
        whole = np.packbits(np.concatenate(bits), bitorder="little")
        self.words = np.frombuffer(whole.tobytes() + bytes(-len(whole) % 8 + 8), "<u8")
        self.before = np.cumsum(np.r_[0, np.bitwise_count(self.words)[:-1]], dtype=np.int64)

    @staticmethod
    def field(keys: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64((level + 1) << 40)) % np.asarray(size, np.uint64)).astype(np.int64)

    @classmethod
    def fields(cls, keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Sizes and bits of the fields for one part, and its keys by number."""
        sizes, bits, ordered, left = [], [np.zeros(0, bool)], [keys[:0]], keys
        while len(left):
            size = 2 * len(left)
            at = cls.field(left, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            took = alone[at]
            ordered.append(left[took][np.argsort(at[took])])
            sizes.append(size)
            bits.append(alone)
            left = left[~took]
        return sizes, np.concatenate(bits), np.concatenate(ordered)

    def find(self, keys: np.ndarray, part: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for those that have none."""
        out = np.full(len(keys), -1)
        left = np.flatnonzero((part >= 0) & (part < len(self.size)))
        for level in range(self.size.shape[1]):
            left = left[self.size[part[left], level] > 0]
            at = self.start[part[left], level] + self.field(keys[left], level, self.size[part[left], level])
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (self.before[at >> 6] + below)[hit]
            left = left[~hit]
        known = np.flatnonzero(out >= 0)
        out[known[self.keys[out[known]] != keys[known]]] = -1
        return out


def part_of(pairs: np.ndarray, parts: int) -> np.ndarray:
    return (mix(pairs.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _document_pairs(folder: str):
    """In how many of a task's documents each pair is linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            pair, at = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
            total = np.zeros(len(pair), np.int64)
            np.add.at(total, at, np.concatenate([h[1] for h in held]))
            return pair, total

        for batch in slices(batches, "text"):
            found = align([t or "" for t in batch.column("text").to_pylist()], folder)
            some = found.sound[found.doc]
            own = np.unique(found.doc[some] * max(len(found.a), 1) + found.stretch[some])
            doc, stretch = np.divmod(own, max(len(found.a), 1))
            width = np.diff(found.first)[stretch]
            pair = found.pair[np.repeat(found.first[stretch], width) + within(width)]
            held.append(np.unique(np.unique(np.repeat(doc, width) << 32 | pair) & 0xFFFFFFFF, return_counts=True))
            size += len(held[-1][0])
            if size > HELD_PAIRS:
                held = [merged()]
                size = len(held[0][0])
                if size > HELD_PAIRS // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], names=["pair", "docs"])
                    size = 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], names=["pair", "docs"])

    return run


def _number_parts(parts: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(part_of(np.asarray(batch.column("pair")), parts)), batch.column("pair")], names=["part", "pair"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["part"]):
            sizes, bits, keys = PairNumbers.fields(np.asarray(group["pair"]))
            yield pa.RecordBatch.from_pylist([{"part": group["part"][0].as_py(), "sizes": sizes, "bits": np.packbits(bits).tobytes(), "keys": keys.astype("<u4").tobytes()}], schema=_PART)

    return deal, number


_PART = pa.schema([("part", pa.int64()), ("sizes", pa.list_(pa.int64())), ("bits", pa.binary()), ("keys", pa.binary())])
_VECTOR = pa.schema([("segment", pa.int64()), ("branch", pa.int64()), ("counts", pa.binary())])


def _read_numbers(rows: list, parts: range) -> PairNumbers:
    by_part = {r.part: r for r in rows}
    sizes = [list(by_part[p].sizes) if p in by_part else [] for p in parts]
    bits = [np.unpackbits(np.frombuffer(by_part[p].bits, np.uint8), count=sum(s)).astype(bool) if s else np.zeros(0, bool) for p, s in zip(parts, sizes)]
    keys = [np.frombuffer(by_part[p].keys, "<u4") for p in parts if p in by_part]
    return PairNumbers(sizes, bits, np.concatenate([np.zeros(0, "<u4"), *keys]))


def _summed(vectors: DataFrame) -> DataFrame:
    """One vector per segment and branch of ``vectors``: the sum of all."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, None
        for batch in batches:
            for segment, branch, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if last != (segment, branch):
                    if last:
                        yield pa.RecordBatch.from_arrays([[last[0]], [last[1]], [total.tobytes()]], schema=_VECTOR)
                    last, total = (segment, branch), np.zeros(len(counts) // 8, np.int64)
                total += np.frombuffer(counts, np.int64)
        if last:
            yield pa.RecordBatch.from_arrays([[last[0]], [last[1]], [total.tobytes()]], schema=_VECTOR)

    return vectors.repartition("segment", "branch").sortWithinPartitions("segment", "branch").mapInArrow(add, vectors.schema)


def _counts(seen: DataFrame, numbers: PairNumbers, first_part: int, parts: int) -> np.ndarray:
    """Documents per pair, by the pairs' numbers."""
    shared = seen.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        total = np.zeros(len(numbers.keys), np.int64)
        for batch in batches:
            pair = np.asarray(batch.column("pair"))
            at = numbers.find(pair, part_of(pair, parts) - first_part)
            np.add.at(total, at[at >= 0], np.asarray(batch.column("docs"))[at >= 0])
        branch = TaskContext.get().partitionId() % BRANCHES
        for segment in range(0, len(total), SEGMENT):
            if (some := total[segment : segment + SEGMENT]).any():
                yield pa.RecordBatch.from_arrays([[segment // SEGMENT], [branch], [some.tobytes()]], schema=_VECTOR)

    vectors = seen.mapInArrow(count, "segment long, branch long, counts binary")
    summed = _summed(_summed(vectors).withColumn("branch", F.lit(0).cast("long")))
    out = np.zeros(len(numbers.keys), np.int64)
    for row in summed.collect():
        counts = np.frombuffer(row.counts, np.int64)
        out[row.segment * SEGMENT :][: len(counts)] = counts
    shared.destroy()
    return out


def link_tokens(docs: DataFrame, tokenizer_dir: str | None = None, text_col: str = "text") -> DataFrame:
    """Add to ``docs`` how the tokens of both vocabularies meet in each text.

    ``n_a`` and ``n_b`` are its tokens, ``n_groups`` the groups and ``n_links`` the linked pairs of
    token occurrences. ``count_sum`` adds up, over the links, how many documents link the same
    ids, and ``n_best`` is the number of links for which no other partner of the A id has a
    higher count. ``groups`` is a SHA-256 of all groups, written ``a1,a2|b1;a3|b2,b3``.

    A null or empty text has no tokens, nor has one whose bytes a vocabulary doesn't give back:
    all numbers are 0 and ``groups`` is empty. Every row of ``docs`` counts as a document.
    Columns of ``docs`` with these names are replaced. ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    context = docs.sparkSession.sparkContext
    seen = written(docs.select(F.col(text_col).alias("text")).mapInArrow(_document_pairs(folder), "pair long, docs long"), "linked-pairs")
    pairs = written(seen.select("pair").distinct(), "distinct-pairs")
    parts = max(1, -(-pairs.count() // PART_PAIRS))
    deal, number = _number_parts(parts)
    dealt = pairs.mapInArrow(deal, "part long, pair long").repartition("part").sortWithinPartitions("part", "pair")
    numbered = written(dealt.mapInArrow(number, "part long, sizes array<long>, bits binary, keys binary"), "pair-numbers")

    blocks, best = [], np.zeros(1 << 17, np.int64)
    for low in range(0, parts, BLOCK_PARTS):
        some = range(low, min(parts, low + BLOCK_PARTS))
        numbers = _read_numbers(numbered.where(F.col("part").between(some[0], some[-1])).collect(), some)
        counts = _counts(seen, numbers, low, parts)
        np.maximum.at(best, numbers.keys >> B_BITS, counts)
        blocks.append((low, context.broadcast((numbers, counts))))
    highest = context.broadcast(best)

    def look_up(low: int, table):
        def compute(texts: pa.Array) -> list[pa.Array]:
            found = align([t or "" for t in texts.to_pylist()], folder, spell=low == 0)
            numbers, counts = table.value
            pair, at = np.unique(found.pair, return_inverse=True)
            slot = numbers.find(pair, part_of(pair, parts) - low)
            count = np.where(slot >= 0, counts[slot], 0)[at] if len(counts) else np.zeros(len(at), np.int64)
            leads = (count > 0) & (count == highest.value[found.pair >> B_BITS])
            sums = [np.diff(np.r_[0, np.cumsum(found.times * x)][found.first]) for x in (leads, count)]
            out = [pa.array(found.per_document(x)) for x in sums]
            if low:
                return out
            words = np.searchsorted(found.doc, np.arange(len(texts) + 1))
            text = lambda i: "".join([found.spelled[s] for s in found.stretch[words[i] : words[i + 1]].tolist()])[:-1]
            digests = [hashlib.sha256(text(i).encode()).hexdigest() if ok else "" for i, ok in enumerate(found.sound.tolist())]
            return out + [pa.array(found.per_document(x)) for x in (found.a, found.b, found.groups, found.links)] + [pa.array(digests)]

        return compute

    for i, (low, table) in enumerate(blocks):
        more = ", n_a long, n_b long, n_groups long, n_links long, groups string" if not low else ""
        docs = add_columns(docs if not i else written(docs, "looked-up"), text_col, f"_best{i} long, _sum{i} long{more}", look_up(low, table))
    total = lambda name: sum((F.col(f"{name}{i}") for i in range(1, len(blocks))), F.col(f"{name}0"))
    kept = [c for c in docs.columns if c not in ("n_best", "count_sum") and not c.startswith(("_best", "_sum"))]
    return docs.select(*kept, total("_best").alias("n_best"), total("_sum").alias("count_sum"))
