"""Link documents whose sets of word n-grams are alike (Jaccard similarity), with MinHash banding.

1. Documents with the same n-gram set form a class and go on as one, so groups of copies
   cost one row.
2. A class is sketched by the minima of many hash functions. Bands of a few minima are the
   shuffle keys; their number follows from the wanted recall (``bands_for``).
3. Classes that share a band are compared by their sketches, which leaves small clusters
   of candidates.
4. In each cluster the full n-gram sets are compared, all pairs, and only links of at
   least the wanted similarity count.

Groups of any size are compared in blocks (``groups.in_blocks``). Tasks return link counts
and one edge per member, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.decontamination import WORD_BYTES
from retentio.llm.groups import connected, in_blocks, stars, whole_groups
from retentio.llm.ngrams import LOWER
from retentio.llm.storage import written
from retentio.llm.units import Running, mix, slices, text_bytes, within, word_units, words

ROWS = 5
BLOCK = 512


def bands_for(similarity: float, recall: float, rows: int = ROWS) -> int:
    """Bands of ``rows`` minima so that a pair of just this similarity shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text's lower-case words, sorted, and where each text's begin. A shorter text is one n-gram, one without words none."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    found = words(data, offsets, WORD_BYTES)
    running = Running(word_units(data, found))
    n_words = np.diff(found.first)
    count = np.where(n_words > 0, np.maximum(n_words - n + 1, 1), 0)
    row = np.repeat(np.arange(len(count)), count)
    first = found.first[row] + within(count)
    prints = mix(running.of(first, first + np.minimum(n_words, n)[row]))
    order = np.lexsort((prints, row))
    row, prints = row[order], prints[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (prints[1:] != prints[:-1])
    row, prints = row[fresh], prints[fresh]
    return prints, np.searchsorted(row, np.arange(len(texts) + 1))


def _sketches(n: int, hashes: int):
    factors = np.random.default_rng(7).integers(1, 2**63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints, first = shingles(batch.column("text"), n)
            some = np.flatnonzero(np.diff(first))
            if not len(some):
                continue
            at = first[some]
            minima = np.empty((len(some), hashes), "<u4")
            for i, factor in enumerate(factors):
                minima[:, i] = np.minimum.reduceat((prints * factor) >> np.uint64(32), at)
            names = [np.add.reduceat(x, at).view(np.int64) for x in (prints, mix(prints ^ factors[0]))]
            size = 4 * hashes
            sketched = pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(np.arange(0, size * len(some) + 1, size, dtype=np.int32)), pa.py_buffer(minima)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(some)), *map(pa.array, names), sketched], names=["key", "set_a", "set_b", "sketch"]
            )

    return sketch


def _read_sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(len(column), -1)


def _bands(bands: int):
    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "sketch"):
            minima = _read_sketches(batch.column("sketch")).astype(np.uint64).reshape(batch.num_rows, bands, ROWS)
            name = np.arange(bands, dtype=np.uint64)[None, :] + np.zeros((batch.num_rows, 1), np.uint64)
            for i in range(ROWS):
                name = mix(name ^ minima[:, :, i])
            yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64).ravel()), pa.array(np.repeat(np.asarray(batch.column("key")), bands))], names=["band", "key"])

    return band


def _alike_sketches(least: float):
    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["band", "low", "high"]):
            key, minima = np.asarray(group["key"]), _read_sketches(group["sketch"])
            pairs = [np.zeros((2, 0), np.int64)]
            for i in range(len(key) - 1):
                near = np.flatnonzero((minima[i + 1 :] == minima[i]).mean(1) >= least)
                pairs.append(np.stack((np.full(len(near), i), near + i + 1)))
            root = stars(*np.concatenate(pairs, 1), len(key))
            hung = np.flatnonzero(root != np.arange(len(key)))
            yield pa.RecordBatch.from_arrays([pa.array(key[hung]), pa.array(key[root[hung]])], names=["a", "b"])

    return alike


def shared_counts(prints: np.ndarray, row: np.ndarray, size: int) -> np.ndarray:
    """How many values every two of ``size`` sets have in common; ``row`` names the set of each value."""
    _, column, times = np.unique(prints, return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    several = times[column] > 1
    row, column = row[several], number[column[several]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((size, size), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        member = np.zeros((size, min(4096, int(column[b - 1]) - low + 1)), np.float32)
        member[row[a:b], column[a:b] - low] = 1
        total += member @ member.T
    return total


def _linked_sets(similarity: float):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["cluster", "low", "high"]):
            key, weight, part = (np.asarray(group[c]) for c in ("key", "copies", "part"))
            lists = group["shingles"].combine_chunks()
            lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
            sizes = np.asarray(lists.value_lengths(), dtype=np.int64)
            shared = shared_counts(np.asarray(lists.flatten()), np.repeat(np.arange(len(key)), sizes), len(key)).astype(np.float64)
            # shared / (a + b - shared) >= similarity, without a division
            alike = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
            np.fill_diagonal(alike, False)
            if group["low"][0] != group["high"][0]:
                alike &= part[:, None] != part[None, :]
            root = stars(*np.nonzero(alike), len(key))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(key[root]), pa.array((alike @ weight.astype(np.float64)).astype(np.int64))], names=["a", "b", "links"])

    return linked


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Documents linked by a Jaccard similarity of at least ``similarity`` between their sets of word ``n``-grams.

    Words are runs of digits, letters and characters beyond ASCII, lower-cased; the whole
    text counts. Returns one row per row of ``docs``: ``id_col``, ``class_id`` (the lowest id
    reachable by links, its own if it has none) and ``n_links`` (other documents linked
    directly, copies included). Texts without words, null and empty ones among them, link
    with nothing. Ids are integers; a pair of just ``similarity`` is found with probability
    ``recall``, closer ones more surely.
    """
    bands = bands_for(similarity, recall)
    texts = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text")).where("key is not null")
    sketched = written(texts.mapInArrow(_sketches(n, bands * ROWS), "key long, set_a long, set_b long, sketch binary"), "sketches")
    classes = written(sketched.groupBy("set_a", "set_b").agg(F.min("key").alias("key"), F.count("*").alias("copies"), F.first("sketch").alias("sketch")), "classes")

    shared = in_blocks(classes.select("key", "sketch").mapInArrow(_bands(bands), "band long, key long"), ["band"], "key", 2 * BLOCK)
    compared = shared.join(classes.select("key", "sketch"), "key").repartition("band", "low", "high").sortWithinPartitions("band", "low", "high", "key")
    # four standard errors of the estimate below the wanted similarity
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / (bands * ROWS))
    near = compared.select("band", "low", "high", "key", "sketch").mapInArrow(_alike_sketches(least), "a long, b long")
    clusters = connected(near, "clusters")
    members = clusters.unionByName(clusters.select(F.col("component").alias("key"), "component").distinct()).withColumnRenamed("component", "cluster")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints, first = shingles(batch.column("text"), n)
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(prints.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("cluster"), batch.column("key"), batch.column("copies"), lists], names=["cluster", "key", "copies", "shingles"])

    chosen = members.join(classes.select("key", "copies"), "key")
    full = texts.join(chosen, "key").dropDuplicates(["key"]).select("cluster", "key", "copies", "text").mapInArrow(sets, "cluster long, key long, copies long, shingles array<long>")
    linked = written(
        in_blocks(full, ["cluster"], "key", BLOCK).select("cluster", "low", "high", "part", "key", "copies", "shingles").mapInArrow(_linked_sets(similarity), "a long, b long, links long"),
        "links",
    )
    found = (
        classes.select("set_a", "set_b", "key", "copies")
        .join(linked.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links")), "key", "left")
        .join(connected(linked.select("a", "b"), "components"), "key", "left")
        .select("set_a", "set_b", F.coalesce("component", "key").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    judged = sketched.select("key", "set_a", "set_b").join(found, ["set_a", "set_b"]).select("key", "class_id", "n_links")
    return (
        docs.select(F.col(id_col).cast("long").alias(id_col)).join(judged.withColumnRenamed("key", id_col).dropDuplicates([id_col]), id_col, "left")
        .select(id_col, F.coalesce("class_id", id_col).alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    )
