"""Link vectors of nearly the same direction by counting collisions on one-dimensional projections.

Two vectors collide on a projection if one lies in a window around the other in the sorted
projected values. Close vectors collide on most of many random projections, others on few,
so pairs are counted and only those that reach a calibrated count are verified by their
cosine. Width, number of projections and count follow from the wanted similarity and recall.

Equal vectors are compared as one, whose copies count as links. Counting works on one bit a
pair, but still takes a step per pair, so large labels are first split: signs of further
projections form cells, drawn anew several times, so that a close pair shares a cell in at
least one drawing. Cells are compared in blocks and return link counts and one edge per
vector, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.groups import connected, in_blocks, stars, whole_groups
from retentio.llm.storage import written

PROJECTIONS = 32
BLOCK = 2048
#: Vectors that a cell holds on average, at most, before a label is split further.
CELL = 8192


def least_count(projections: int, chance: float, recall: float) -> int:
    """The highest count that a pair colliding with probability ``chance`` on each projection reaches with probability ``recall``."""
    missed = 0.0
    for count in range(projections + 1):
        missed += math.comb(projections, count) * chance**count * (1 - chance) ** (projections - count)
        if missed > 1 - recall:
            return count
    return projections


def _normals(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).normal(size=(size, count))


def link(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", similarity: float = 0.93, recall: float = 0.9995, cell: int = CELL) -> DataFrame:
    """Vectors of the same label linked by a cosine of at least ``similarity``.

    Returns one row per row of ``vectors``: ``id_col``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the lowest id reachable, its own if it has no link) and
    ``kept`` (true for the lowest of a component). Vectors without a label, null or zero
    vectors and those with null or non-finite parts link with nothing; so do vectors of
    different lengths. A row stored several times is one vector. No link is below
    ``similarity``; one at the limit is found with a probability of about ``recall``.
    """
    stored = vectors.schema[vector_col].dataType.simpleString()
    kind = stored if stored == "array<float>" else "array<double>"
    value = F.col("vector")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("key"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast(kind).alias("vector"))
    same = ["label", "length", "hash", "check"]
    rows = rows.select("*", F.size("vector").cast("long").alias("length"), *(F.when(sound, F.xxhash64(F.lit(seed), "vector")).alias(n) for seed, n in ((1, "hash"), (2, "check"))))
    classes = written(
        rows.where("key is not null and label is not null and hash is not null").groupBy(same)
        .agg(F.min("key").alias("key"), F.count_distinct("key").alias("copies"), F.first("vector").alias("vector")),
        "vector-classes",
    )
    plans = classes.groupBy("label", "length").count()
    signs = F.greatest(F.lit(0), F.ceil(F.log2(F.col("count") / cell))).cast("int")
    together = F.pow(F.lit(1 - math.acos(similarity) / math.pi), signs)
    drawings = F.when(signs == 0, 1).otherwise(F.ceil(F.log(F.lit(1 - recall)) / F.log(1 - together))).cast("int")
    planned = classes.join(plans.select("label", "length", signs.alias("signs"), drawings.alias("drawings")), ["label", "length"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per drawing, with the cells of all drawings up to it."""
        for batch in batches:
            names = ["key", "copies", "cell", "drawing", "cells", "vector"]
            for length, signs, drawings in {*zip(*(batch.column(c).to_pylist() for c in ("length", "signs", "drawings")))}:
                same = [pc.equal(batch.column(c), x) for c, x in (("length", length), ("signs", signs), ("drawings", drawings))]
                part = batch.filter(pc.and_(pc.and_(same[0], same[1]), same[2]))
                matrix = np.asarray(part.column("vector").flatten()).reshape(-1, length)
                bits = (matrix @ _normals(length, max(signs, 1) * drawings, 1) > 0).reshape(len(matrix), drawings, -1)[:, :, :signs]
                cells = bits @ (1 << np.arange(signs, dtype=np.int64))
                for drawing in range(drawings):
                    seen = np.ascontiguousarray(cells[:, : drawing + 1])
                    lists = pa.ListArray.from_arrays(np.arange(0, seen.size + 1, drawing + 1, dtype=np.int32), seen.ravel())
                    group = [f"{x} {length} {drawing} {c}" for x, c in zip(part.column("label").to_pylist(), cells[:, drawing])]
                    yield pa.RecordBatch.from_arrays([part.column("key"), part.column("copies"), pa.array(group), pa.array(np.full(len(matrix), drawing)), lists, part.column("vector")], names=names)

    dealt = planned.select("key", "copies", "label", "length", "signs", "drawings", "vector").mapInArrow(deal, f"key long, copies long, cell string, drawing long, cells array<long>, vector {kind}")
    group = F.xxhash64("cell")
    blocks = in_blocks(dealt.withColumn("group", group), ["group", "cell"], "key", BLOCK)
    linked = written(blocks.select("group", "low", "high", "part", "key", "copies", "cell", "cells", "vector").mapInArrow(_compare(similarity, recall), "a long, b long, links long"), "vector-links")
    counts = linked.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    components = connected(linked.select("a", "b"), "vector-components")
    found = classes.join(counts, "key", "left").join(components, "key", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "key").alias("component_id")
    )
    return (
        rows.drop("vector").join(found, same, "left")
        .select(F.col("key").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "key").alias("component_id"))
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )


def colliding(low: np.ndarray, high: np.ndarray, width: float, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``low`` and ``high`` that lie within ``width`` of each other on at least ``least`` projections.

    On each projection, the members of ``high`` up to any rank are a set of bits, so the
    window around a member of ``low`` is the difference of two such sets. The counts of all
    pairs are kept in binary, one set for each digit; they start so that ``least`` more
    collisions reach the highest digit.
    """
    top = low.shape[1].bit_length()
    size = -(-len(high) // 64) * 64
    digits = [np.full((len(low), size // 64), -((2**top - least) >> d & 1), np.int64) for d in range(top + 1)]
    ranks = np.full(size, size, np.int32)
    upto = np.arange(len(high) + 1, dtype=np.int32)[:, None]
    for j in range(low.shape[1]):
        order = np.argsort(high[:, j], kind="stable")
        ranked = high[order, j]
        ranks[order] = upto[:-1, 0]
        sets = np.packbits(ranks < upto, axis=1).view(np.int64)
        carry = sets[np.searchsorted(ranked, low[:, j] + width, "right")] ^ sets[np.searchsorted(ranked, low[:, j] - width, "left")]
        for digit in digits:
            both = digit & carry
            digit ^= carry
            carry = both
    i, word = np.nonzero(digits[top])
    pair, bit = np.nonzero(np.unpackbits(digits[top][i, word].view(np.uint8).reshape(-1, 8), axis=1))
    return i[pair], word[pair] * 64 + bit


def _compare(similarity: float, recall: float):
    width = math.sqrt(2 - 2 * similarity)
    # a pair at the limit differs by this width times a standard normal number
    count = least_count(PROJECTIONS, math.erf(1 / math.sqrt(2)), recall)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["group", "low", "high"]):
            group = group.sort_by("key")
            key, part, copies = (np.asarray(group[c]) for c in ("key", "part", "copies"))
            matrix = np.asarray(pc.list_flatten(group["vector"])).astype(float).reshape(len(key), -1)
            matrix /= np.abs(matrix).max(1, keepdims=True)
            matrix /= np.sqrt((matrix * matrix).sum(1, keepdims=True))
            cells = np.asarray(pc.list_flatten(group["cells"])).reshape(len(key), -1)
            projected = matrix @ _normals(matrix.shape[1], PROJECTIONS, 2)
            across = group["low"][0] != group["high"][0]
            first = np.flatnonzero(part == group["low"][0].as_py())
            second = np.flatnonzero(part == group["high"][0].as_py())
            i, j = colliding(projected[first], projected[second], width, count)
            i, j = first[i], second[j]
            if not across:
                i, j = i[i < j], j[i < j]
            near = np.empty(len(i), bool)
            for low in range(0, len(i), 1 << 16):
                some = slice(low, low + (1 << 16))
                # a pair that shared a cell in an earlier drawing was counted there
                near[some] = (np.einsum("ij,ij->i", matrix[i[some]], matrix[j[some]]) >= similarity) & ~(cells[i[some], :-1] == cells[j[some], :-1]).any(1)
            i, j = i[near], j[near]
            links = (np.bincount(i, copies[j], len(key)) + np.bincount(j, copies[i], len(key))).astype(np.int64)
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(key[some]), pa.array(key[stars(i, j, len(key))[some]]), pa.array(links[some])], names=["a", "b", "links"])

    return compare
