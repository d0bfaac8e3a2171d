"""Pack tokenised documents into training sequences of several lengths with next to no padding.

Whole windows are cut off long documents. What remains of each document is routed to the
shortest context size (tier) that holds it. Tiers are packed from the longest down: the
gap beside each remainder is filled with the largest remainders of shorter tiers that
fit, and at last with a piece cut off one of them, so that windows come out full. Only
the end of a partition leaves a part of a window; it is cut into full shorter sequences.
Sequences of a tier are dealt to step groups of equal tokens and similar attention cost.

Every partition of the input packs its own documents as they stream by: nothing is
shuffled, and a task holds a few megabytes of text.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.tokens import Tokens
from retentio.llm.units import slices

#: Context sizes in tokens; powers of two, longest first.
TIERS = (2048, 1024, 512, 256)
#: Windows of the longest tier in one optimiser step.
STEP_WINDOWS = 16

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, sequence_length long, step_id long"

Piece = tuple[int, int, int]  # tokens, document (index among those in hand), first token


def fill(pieces: list[Piece], tiers: tuple[int, ...] = TIERS) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full windows made of ``pieces`` (none longer than the longest tier), and the pieces of at most one unfilled window."""
    windows, rest = [], sorted(pieces)
    for size, floor in zip(tiers, (*tiers[1:], 0)):
        own = bisect_right(rest, (floor, float("inf"), 0)) if floor else 0
        rest, long = rest[:own], rest[own:]
        while long:
            window = [long.pop()]
            gap = size - window[0][0]
            while gap and (rest or long):
                pool = rest or long
                at = bisect_right(pool, (gap, float("inf"), 0))
                if at:
                    piece = pool.pop(at - 1)
                else:
                    length, doc, start = pool.pop(0)
                    piece = (gap, doc, start)
                    insort(rest if length - gap <= floor else long, (length - gap, doc, start + gap))
                window.append(piece)
                gap -= piece[0]
            if gap:
                return windows, window
            windows.append((size, window))
    return windows, []


def cut_up(pieces: list[Piece], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[Piece]]]:
    """The last, unfilled window as full sequences of shorter tiers; under the shortest tier it is padded to the longest."""
    out, left = [], sum(p[0] for p in pieces)
    for size in (*tiers, 0):
        while left >= size and left:
            want, part = size or left, []
            while want:
                length, doc, start = pieces.pop(0)
                part.append((min(length, want), doc, start))
                if length > want:
                    pieces.insert(0, (length - want, doc, start + want))
                want -= part[-1][0]
            left -= size or left
            out.append((size or tiers[0], part))
    return out


def _steps(windows: list[tuple[int, list[Piece]]], first: int) -> list[int]:
    """Step group of each window: equal tokens in a group, windows dealt to and fro by attention cost."""
    group, steps = np.zeros(len(windows), np.int64), 0
    size = np.array([w[0] for w in windows])
    cost = np.array([sum(p[0] ** 2 for p in w[1]) for w in windows])
    for tier in np.unique(size):
        own = np.flatnonzero(size == tier)
        own = own[np.argsort(-cost[own], kind="stable")]
        groups = -(-len(own) * int(tier) // (STEP_WINDOWS * TIERS[0]))
        turn, seat = np.divmod(np.arange(len(own)), groups)
        group[own] = first + steps + np.where(turn % 2, groups - 1 - seat, seat)
        steps += groups
    return group.tolist()


def pack(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1) -> DataFrame:
    """Pack every document, its tokens followed by ``end_id``, into sequences of the lengths in TIERS.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``sequence_length`` (tokens
    after padding) and ``step_id``. A null or empty text is the end id alone.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(folder)
        first_id = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 36
        sequence = step = first_id
        left: list[Piece] = []
        hand: list[tuple[int, bytes]] = []  # documents in hand: id and token bytes

        def rows(windows: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
            nonlocal sequence, step
            out, groups = [], _steps(windows, step)
            for (size, window), group in zip(windows, groups):
                offset = 0
                for length, doc, start in window:
                    key, ids = hand[doc]
                    out.append((key, start, length, zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)]), len(ids) // 4, sequence, offset, size, group))
                    offset += length
                sequence += 1
            step = max(groups, default=step - 1) + 1
            names = [f.split()[0] for f in _PIECE.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * len(names))], names=names)

        for batch in slices(batches, "text"):
            kept = sorted({p[1] for p in left})
            hand = [hand[i] for i in kept]
            left = [(n, kept.index(d), s) for n, d, s in left]
            whole, short = [], left
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                ids = tokens.encode(text or "") + end
                count, doc = len(ids) // 4, len(hand)
                hand.append((key, ids))
                cut = count - count % TIERS[0]
                whole.extend((TIERS[0], [(TIERS[0], doc, s)]) for s in range(0, cut, TIERS[0]))
                if count > cut:
                    short.append((count - cut, doc, cut))
            full, left = fill(short)
            yield rows(list(chain(whole, full)))
        if left:
            yield rows(cut_up(left))

    return docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text")).mapInArrow(run, _PIECE).withColumnRenamed("doc_id", id_col)
