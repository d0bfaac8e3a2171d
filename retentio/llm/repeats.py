"""Stretches of text that can repeat elsewhere, described by few rows.

Comparing every window of ``length`` units would shuffle one row per unit of text.
Instead each window names one *sample* inside it: the stretch of ``seed`` units with
the least fingerprint. Equal windows name equal samples, so windows need comparing
only under a sample that occurs twice. Neighbouring windows mostly name the same
sample and become one row: a run of windows, with a fingerprint of all the text
under it. Equal runs are equal windows throughout; only runs at the edge of a
repeated passage are opened into single windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.units import BLOCK_UNITS, Running, mix, slices, text_bytes

#: Turns a column's bytes and text offsets into units and the places where each text's units begin.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def window_runs(units: np.ndarray, bounds: np.ndarray, length: int, seed: int) -> dict[str, np.ndarray]:
    """Runs of windows that share a sample.

    ``bounds`` says where each text begins in ``units`` (and the end). Returns arrays
    ``text`` (index), ``start`` (first window, from the text's beginning), ``windows``
    (how many), ``sample`` and ``content`` (fingerprints of the sample and of the
    whole stretch that the run covers). Texts shorter than a window give none. Long
    texts are worked off in blocks; a run cut by a block's end stays right, as two.
    """
    parts = []
    width = length - seed + 1
    total = len(units)
    sizes = np.diff(bounds)
    for low in range(0, max(total - length + 1, 0), BLOCK_UNITS):
        count = min(BLOCK_UNITS, total - length + 1 - low)
        running = Running(units[low : low + count + length - 1])
        seeds = mix(running.every(seed))
        bits = np.uint64(int(len(seeds)).bit_length())
        # least fingerprint first, then the earlier place: alike for equal windows
        least = ((seeds >> bits) << bits) | np.arange(len(seeds), dtype=np.uint64)
        span = 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[: span - width], least[width - span :])
        place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        inside_first = int(np.searchsorted(bounds, low, "right")) - 1
        inside_last = int(np.searchsorted(bounds, low + count - 1, "right"))
        spread = sizes[inside_first:inside_last].copy()
        ends = bounds[inside_first + 1 : inside_last + 1]
        spread[0] = ends[0] - low
        spread[-1] -= max(0, ends[-1] - (low + count)) if len(spread) > 1 else max(0, ends[0] - (low + count))
        fits = np.arange(low, low + count) + length <= np.repeat(ends, spread)
        change = np.flatnonzero((place[1:] != place[:-1]) | (fits[1:] != fits[:-1])) + 1
        first = np.concatenate(([0], change))
        last = np.concatenate((change, [count]))
        keep = fits[first]
        first, last = first[keep], last[keep]
        text = np.searchsorted(bounds, first + low, "right") - 1
        under = place[first]
        shape = ((under - first) << 32 | (last - first)).astype(np.uint64)
        parts.append({
            "text": text,
            "start": first + low - bounds[text],
            "windows": last - first,
            "sample": seeds[under].view(np.int64),
            "content": mix(running.of(first, last - 1 + length) ^ mix(shape)).view(np.int64),
        })
    if not parts:
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "windows", "sample", "content")}
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}


def windows_of_runs(units: np.ndarray, start: np.ndarray, windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of the given runs: index of its run, place, and fingerprint."""
    runs, places, prints = [], [], []
    at = 0
    while at < len(start):
        base = start[at]
        end = max(at + 1, int(np.searchsorted(start, base + BLOCK_UNITS, "right")))
        count = windows[at:end]
        place = np.repeat(start[at:end] - count.cumsum() + count, count) + np.arange(count.sum())
        running = Running(units[base : place.max() + length])
        runs.append(np.repeat(np.arange(at, end), count))
        places.append(place)
        prints.append(mix(running.of(place - base, place - base + length)).view(np.int64))
        at = end
    if not runs:
        return (np.zeros(0, np.int64),) * 3
    return np.concatenate(runs), np.concatenate(places), np.concatenate(prints)


def covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Booleans, true where any [start, end) lies."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, end, -1)
    return np.cumsum(edge[:-1]) > 0


def scan_runs(texts: DataFrame, units: Units, length: int, seed: int, first_stays: bool) -> DataFrame:
    """``window_runs`` of every row of ``texts`` (columns ``key``, ``text``): key, start, windows, sample, content, known.

    Equal runs are combined before they are shuffled, so that a line repeated all over the
    corpus doesn't meet in one task: of those read together only the first keeps its sample.
    The others are marked ``known`` to repeat and spread by a sample of their own; so is the
    first itself, unless ``first_stays``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = window_runs(*units(*text_bytes(batch.column("text"))), length, seed)
            if not len(found["text"]):
                continue
            key, start = np.asarray(batch.column("key"))[found["text"]], found["start"]
            sample = found["sample"].view(np.uint64)
            name = mix(sample ^ mix(found["content"].view(np.uint64)))
            order = np.lexsort((start, key, name))
            key, start, windows, sample, content, name = key[order], start[order], found["windows"][order], sample[order], found["content"][order], name[order]
            head = np.concatenate(([True], name[1:] != name[:-1]))
            first = np.flatnonzero(head)
            leader = np.repeat(first, np.diff(np.append(first, len(name))))
            known = (key != key[leader]) | (start != start[leader])
            if not first_stays:
                known[first] = np.logical_or.reduceat(known, first)
            sample = np.where(head, sample, mix(name ^ mix(key.view(np.uint64)) ^ start.astype(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (key, start, windows, sample.view(np.int64), content, known))], names=["key", "start", "windows", "sample", "content", "known"]
            )

    return texts.select("key", "text").mapInArrow(scan, "key long, start long, windows long, sample long, content long, known boolean")


def beside_texts(texts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Each text with the list of its runs; a text's list is bounded by the text's own length."""
    columns = [c for c in runs.columns if c != "key"]
    return texts.join(runs.groupBy("key").agg(F.collect_list(F.struct(*columns)).alias("runs")), "key", how)


def listed(runs: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """A column of run lists as flat arrays, and for each run the row that it belongs to."""
    counts = np.asarray(pc.fill_null(pc.list_value_length(runs), 0), dtype=np.int64)
    flat = runs.flatten()
    return np.repeat(np.arange(len(runs)), counts), {f.name: np.asarray(flat.field(f.name)) for f in flat.type}


def text_column(data: np.ndarray, keep: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The kept bytes of every text as an Arrow column."""
    sums = np.concatenate(([0], np.cumsum(keep)))[offsets]
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(sums.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data[keep]))])
