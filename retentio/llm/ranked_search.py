"""Find the best-matching documents for each of many query texts.

Documents and terms span a grid whose cells hold a term's impact on a document's score.
Each task keeps the grid of its documents as a compressed quadtree, of which every node
knows the highest impact below it. A query goes down the rows of all its terms at once:
the weighted highest impacts of a range of documents bound their scores, so ranges are
opened best first, many at a time, until none can hold a better document than those found.

Only terms that some query holds get a row. Queries are taken in blocks of a bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.llm.ngrams import LOWER
from retentio.llm.storage import written
from retentio.llm.units import slices, text_bytes, within, word_units, words

#: Bytes of query text whose terms and weights are broadcast at once.
QUERY_BYTES = 8 << 20
#: Documents in one tree, at most, and ranges opened in one step.
TREE_DOCUMENTS = 1 << 15
STEP = 1024
#: Nodes held for ranges that wait; beyond it the narrowest ranges are opened first, which frees nodes soonest.
WAITING_NODES = 1 << 22

_IS_TERM = np.zeros(256, bool)
for _low, _high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    _IS_TERM[_low:_high] = True

#: For a node's four-bit set of children and the wanted one: its place among them, or -1.
_CHILD = np.array([[bin(held & ((1 << q) - 1)).count("1") if held >> q & 1 else -1 for q in range(4)] for held in range(16)])


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for every term (digits, letters and all beyond ASCII, A to Z lower-cased), and where each text's terms begin."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    found = words(data, offsets, _IS_TERM)
    return word_units(data, found), found.first


class ImpactTree:
    """Cells (row, column) with their impacts as a quadtree of highest impacts over ``height`` rows; node 0 is empty, the last one the root."""

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray, height: int):
        self.depth = max(height - 1, int(column.max()), 1).bit_length()
        code = np.zeros(len(row), np.int64)
        for bit in range(self.depth):
            code |= ((row >> bit & 1) << 1 | (column >> bit & 1)) << 2 * bit
        order = np.argsort(code, kind="stable")
        code, top = code[order], impact[order]
        tops, held, below, nodes = [np.zeros(1, np.int64), top], [np.zeros(1 + len(top), np.int64)], [np.zeros(1 + len(top), np.int64)], 1
        for _ in range(self.depth):
            first = np.flatnonzero(np.r_[True, code[1:] >> 2 != code[:-1] >> 2])
            below.append(nodes + first)
            held.append(np.bitwise_or.reduceat(1 << (code & 3), first))
            nodes += len(code)
            code, top = code[first] >> 2, np.maximum.reduceat(top, first)
            tops.append(top)
        self.top, self.held, self.below = map(np.concatenate, (tops, held, below))

    def best(self, rows: np.ndarray, weights: np.ndarray, turn: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of the ``count`` highest sums of weighted impacts over ``rows``, none below ``least`` or 1.

        Of equal sums the columns with the lower ``turn`` come first.
        """
        step = max(1, min(STEP, WAITING_NODES // (8 * max(len(rows), 1))))
        bits = rows[None, :] >> np.arange(self.depth)[::-1, None] & 1  # by level from the root
        nodes = np.full((1, len(rows)), len(self.top) - 1)
        bound, level, column = nodes[:, 0], np.zeros(1, np.int64), np.zeros(1, np.int64)
        best_column = best_score = np.zeros(0, np.int64)
        least = max(least, 1)
        while len(bound):
            if len(bound) > step:
                cut = np.argpartition(level if nodes.size > WAITING_NODES else bound, -step)
                now, later = cut[-step:], cut[:-step]
            else:
                now, later = slice(None), slice(0)
            held, below = self.held[nodes[now]], self.below[nodes[now]]
            quadrant = bits[level[now]] << 1
            opened = []
            for half in (0, 1):
                place = _CHILD[held, quadrant | half]
                opened.append(np.where(place < 0, 0, below + place))
            child = np.concatenate(opened)
            score = self.top[child] @ weights
            deeper = np.tile(level[now] + 1, 2)
            where = np.concatenate([column[now] << 1, column[now] << 1 | 1])
            leaf = (deeper == self.depth) & (score >= least)
            if leaf.any():
                best_column, best_score = np.r_[best_column, where[leaf]], np.r_[best_score, score[leaf]]
                order = np.lexsort((turn[best_column], -best_score))[:count]
                best_column, best_score = best_column[order], best_score[order]
                if len(order) == count:
                    least = max(least, int(best_score[-1]))
            inner = (deeper < self.depth) & (score >= least)
            waits = bound[later] >= least
            nodes = np.concatenate([nodes[later][waits], child[inner]])
            level, column = np.r_[level[later][waits], deeper[inner]], np.r_[column[later][waits], where[inner]]
            bound = np.r_[bound[later][waits], score[inner]]
        return best_column, best_score


def search(docs: DataFrame, items: DataFrame, count: int = 50, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``count`` highest-scoring documents for each item: ``item_col``, ``rank`` from 1, ``id_col`` and ``score``.

    A document's score sums, over the item's distinct terms, the term's rarity times a share
    that grows with its occurrences and shrinks with the document's length; only scores above
    0 count, and of equal ones the lower id comes first. Items and documents without a term,
    null texts among them, are not in the result. Items of equal id are one item with the terms
    of all. Every row of ``docs`` is a document: one stored twice is found twice.
    """
    rows, size = items.agg(F.count("*"), F.sum(F.octet_length(item_text_col))).first()
    blocks = max(1, math.ceil(((size or 0) + 16 * rows) / QUERY_BYTES))
    part = F.pmod(F.xxhash64(item_col), F.lit(blocks))
    chosen = items.select(F.col(item_col), F.col(item_text_col).alias("text")).where(F.col(item_col).isNotNull())
    found = None
    for block in range(blocks):
        one = _search(docs.select(F.col(id_col), F.col(text_col).alias("text")), chosen.where(part == block).toArrow(), count, items.schema[item_col], docs.schema[id_col])
        found = one if found is None else found.unionByName(one)
    best_first = [F.desc("score"), F.asc(id_col)]
    # two steps, so that no task gets an item's candidates from all tasks
    found = found.withColumn("_part", F.pmod(F.xxhash64(id_col), F.lit(64)))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy(item_col, "_part").orderBy(*best_first))).where(F.col("rank") <= count)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy(item_col).orderBy(*best_first))).where(F.col("rank") <= count)
    return found.select(item_col, "rank", id_col, "score")


def _search(docs: DataFrame, items: pa.Table, count: int, item_field: T.StructField, id_field: T.StructField) -> DataFrame:
    """Candidates for one block of items: from every tree at most ``count`` documents for each item."""
    spark = docs.sparkSession
    items = items.combine_chunks()
    ids = items.column(0).unique()
    hashes, first = terms(items.column(1).combine_chunks() if len(items) else pa.array([], pa.string()))
    item = np.repeat(np.asarray(items.column(0).combine_chunks().dictionary_encode().indices) if len(items) else np.zeros(0, np.int64), np.diff(first))
    vocabulary, term = np.unique(hashes, return_inverse=True)
    pairs = np.unique(np.stack([item, term], 1), axis=0) if len(item) else np.zeros((0, 2), np.int64)
    known = spark.sparkContext.broadcast(vocabulary)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's number of terms, and how often it holds the known ones."""
        vocabulary = known.value
        maybe = np.zeros(1 << 20, bool)
        maybe[vocabulary & np.uint64((1 << 20) - 1)] = True
        for batch in slices(batches, "text"):
            hashes, first = terms(batch.column("text"))
            some = np.flatnonzero(maybe[hashes & np.uint64((1 << 20) - 1)])
            at = np.searchsorted(vocabulary, hashes[some])
            hit = vocabulary[np.minimum(at, len(vocabulary) - 1)] == hashes[some] if len(vocabulary) else np.zeros(0, bool)
            doc = np.searchsorted(first, some[hit], "right") - 1
            key, times = np.unique(doc * max(len(vocabulary), 1) + at[hit], return_counts=True)
            doc, term = np.divmod(key, max(len(vocabulary), 1))
            offsets = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int64))) for x in (term, times)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(first)), *lists], names=["id", "n", "terms", "times"])

    schema = T.StructType([T.StructField("id", id_field.dataType), *T._parse_datatype_string("n long, terms array<long>, times array<long>").fields])
    counted = written(docs.select(F.col(docs.columns[0]).alias("id"), "text").mapInArrow(count_terms, schema), "term-counts")
    documents, length = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    held = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row per known term
        held[row.term] = row["count"]
    height = len(vocabulary)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in held.tolist()], np.int64)
    queries = spark.sparkContext.broadcast((ids, [(i, own, weight[own]) for i, own in enumerate(np.split(pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(1, len(ids))))) if len(own)]))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, items = queries.value
        least = np.zeros(len(ids), np.int64)  # what a document must reach, given those this task has seen
        for table in _gathered(batches, TREE_DOCUMENTS):
            # documents of like length stand together: their terms weigh alike, so the bounds are close
            table = table.take(pc.sort_indices(table, [("n", "ascending")])).combine_chunks()
            turn = np.argsort(np.asarray(pc.sort_indices(table, [("id", "ascending")], null_placement="at_start")))
            column = lambda name: table.column(name).chunk(0)
            times, term = (np.asarray(column(c).flatten()) for c in ("times", "terms"))
            if not len(term):
                continue
            doc = np.repeat(np.arange(len(table)), np.asarray(pc.list_value_length(column("terms"))))
            share = 50 + 50 * np.asarray(column("n")) * documents // length
            tree = ImpactTree(term, doc, 1_000_000_000 * times // (1000 * times + 20 * share[doc]), height)
            for item, rows, weights in items:
                where, score = tree.best(rows, weights, turn, count, least[item])
                if len(where) == count:
                    least[item] = max(least[item], score[-1])
                if len(where):
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.full(len(where), item))), column("id").take(pa.array(where)), pa.array(score)], names=out.names)

    out = T.StructType([T.StructField(item_field.name, item_field.dataType), T.StructField(id_field.name, id_field.dataType), T.StructField("score", T.LongType())])
    return counted.where("size(terms) > 0").mapInArrow(rank, out)


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)
