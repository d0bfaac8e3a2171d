"""Find benchmark passages in training documents and take them out.

Texts are compared as lower-case words of digits, Latin letters and characters beyond
ASCII. A benchmark item gives one window per ``window`` consecutive words, or a single
one if it is shorter. The fingerprints of all windows are broadcast and every document's
word windows are looked up in them; each hit is then verified on the words themselves.

The broadcast is bounded: a benchmark with more than ``MAX_WINDOWS`` windows is split by
fingerprint, and the documents are scanned once per part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.columns import add_columns
from retentio.llm.ngrams import LOWER
from retentio.llm.repeats import covered, listed, text_column
from retentio.llm.units import Running, Words, mix, slices, text_bytes, within, word_units, words

#: Windows that are broadcast at once: with their words about 100 MB.
MAX_WINDOWS = 500_000

WORD_BYTES = np.array([0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])


def _read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words, Running]:
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    found = words(data, offsets, WORD_BYTES)
    return data, offsets, found, Running(word_units(data, found))


def _spell(data: np.ndarray, found: Words, first: int, count: int) -> bytes:
    return b" ".join(data[s:e].tobytes() for s, e in zip(found.start[first : first + count], found.end[first : first + count]))


def item_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """Every distinct window of the benchmark: item, length (words), print, words (joined by spaces). Items without words give none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, _, found, running = _read(batch.column("text"))
            n_words = np.diff(found.first)
            count = np.where(n_words > 0, np.maximum(n_words - window + 1, 1), 0)
            row = np.repeat(np.arange(len(count)), count)
            first, length = found.first[row] + within(count), np.minimum(n_words, window)[row]
            spelled = [_spell(data, found, i, n) for i, n in zip(first, length)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(row)), pa.array(length), pa.array(mix(running.of(first, first + length)).view(np.int64)), pa.array(spelled, pa.binary())],
                names=["item", "length", "print", "words"],
            )

    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return items.mapInArrow(cut, "item string, length long, print long, words binary").distinct()


def mark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 13) -> DataFrame:
    """Add to ``docs`` how far each document is contaminated by ``benchmark``.

    ``n_words``; ``hits``: word ranges [start, end) where a window occurs; ``n_hit``: words
    inside any of them; ``items``: ids (as strings, sorted) of the items found; and
    ``contaminated``: true when hit words are 5 % of the words or more. A null or empty
    document has no words and is clean; an empty benchmark leaves all clean. Items with
    equal windows are all named.
    """
    windows = item_windows(benchmark, item_col, item_text_col, window).cache()
    parts = max(1, -(-windows.count() // MAX_WINDOWS))
    marked = docs.withColumns({"hits": F.expr("array()").cast("array<struct<start:bigint,end:bigint>>"), "items": F.expr("array()").cast("array<string>")})
    for part in range(parts):
        found = _scan(marked, text_col, windows.where(F.pmod("print", F.lit(parts)) == part))
        marked = found.withColumns({
            "hits": F.concat("hits", F.arrays_zip(F.col("hit_start").alias("start"), F.col("hit_end").alias("end"))),
            "items": F.array_union("items", "hit_items"),
        }).drop("hit_start", "hit_end", "hit_items")
    windows.unpersist()
    # ranges in order: each adds the words beyond the furthest end so far
    n_hit = F.expr("""aggregate(array_sort(hits), named_struct('n', 0L, 'end', 0L),
        (a, h) -> named_struct('n', a.n + greatest(0L, h.end - greatest(a.end, h.start)), 'end', greatest(a.end, h.end)), a -> a.n)""")
    return (
        marked.withColumn("n_hit", n_hit).withColumn("items", F.array_sort("items"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )


def _scan(docs: DataFrame, text_col: str, windows: DataFrame) -> DataFrame:
    """Look up every word window of ``docs`` among ``windows``, which are few enough to broadcast."""
    table = windows.toArrow()
    order = np.argsort(np.asarray(table["print"]), kind="stable")
    prints, lengths = np.asarray(table["print"])[order], np.asarray(table["length"])[order]
    items, spelled = (np.array(table[c].to_pylist(), object)[order] for c in ("item", "words"))
    shared = docs.sparkSession.sparkContext.broadcast((prints, lengths, items, spelled))

    def compute(texts: pa.Array) -> list[pa.Array]:
        prints, lengths, items, spelled = shared.value
        data, _, found, running = _read(texts)
        n_words = np.diff(found.first)
        rows = [([], [], set()) for _ in range(len(texts))]
        for length in np.unique(lengths):
            if len(found.start) < length:
                continue
            known = np.unique(prints[lengths == length])
            seen = mix(running.every(int(length))).view(np.int64)
            spot = np.minimum(np.searchsorted(known, seen), len(known) - 1)
            first = np.flatnonzero(known[spot] == seen)
            row = np.searchsorted(found.first, first, "right") - 1
            fits = first + length <= found.first[row + 1]
            for i, r in zip(first[fits], row[fits]):
                text = _spell(data, found, i, length)
                same = range(np.searchsorted(prints, seen[i], "left"), np.searchsorted(prints, seen[i], "right"))
                named = {items[j] for j in same if spelled[j] == text}
                if named:
                    start = int(i - found.first[r])
                    rows[r][0].append(start)
                    rows[r][1].append(start + int(length))
                    rows[r][2].update(x for x in named if x is not None)
        return [pa.array(n_words), *(pa.array([r[k] for r in rows], pa.list_(pa.int64())) for k in (0, 1)), pa.array([sorted(r[2]) for r in rows], pa.list_(pa.string()))]

    return add_columns(docs, text_col, "n_words long, hit_start array<long>, hit_end array<long>, hit_items array<string>", compute)


def cut_hits(marked: DataFrame, text_col: str = "text") -> DataFrame:
    """Take the hit words out of documents that ``mark`` has judged, instead of dropping these documents.

    Returns all columns of ``marked``, with the remaining text in ``text_col``.
    """
    names, schema = marked.columns, marked.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts = batch.column(text_col)
            data, offsets = text_bytes(texts)
            found = words(LOWER[data], offsets, WORD_BYTES)
            row, hits = listed(batch.column("hits"))
            gone = covered(len(found.start), hits["start"] + found.first[row], hits["end"] + found.first[row])
            kept = text_column(data, ~covered(len(data), found.start[gone], found.end[gone]), offsets, pa.string())
            kept = pa.array([t if v else None for t, v in zip(kept.to_pylist(), texts.is_valid().to_pylist())], pa.string()) if texts.null_count else kept
            yield pa.RecordBatch.from_arrays([kept if n == text_col else batch.column(n) for n in names], names=names)

    return marked.mapInArrow(cut, schema)
