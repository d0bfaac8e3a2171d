"""Find and cut word passages that occur more than once in a corpus.

As in suffix trees that are partitioned by prefix, suffixes are split by longer and longer
prefixes until those that stay together share a whole window. No tree is built: each level is
a grouping by fingerprints of a prefix.

1. Only suffixes at sampled words are kept (``repeats.window_runs``); every window of
   ``window`` words holds a sampled word, and equal windows hold the same one. They are
   partitioned by a short prefix. A prefix that occurs once has no branch below it and
   is dropped, which leaves a small part of the corpus.
2. Below each short prefix, a longer one, as long as the text under all windows that
   share the sample, splits the group on. Suffixes that agree on it meet in an
   internal node deeper than a window: all their windows are repeats.
3. Where the longer prefixes branch, a repeat may end inside. Only there the single
   windows become the nodes, one each.

Spark's own grouping makes the levels; no task holds a whole subtree and no pair of suffixes is ever listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.llm.repeats import beside_texts, covered, listed, scan_runs, text_column, windows_of_runs
from retentio.llm.storage import written
from retentio.llm.units import slices, text_bytes, word_units, words

#: Bytes that belong to words: all but space and the ASCII control characters that are white space.
WORD_BYTES = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _word_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = words(data, offsets, WORD_BYTES)
    return word_units(data, found), found.first


def repeated_windows(texts: DataFrame, window: int = 35, prefix: int = 12) -> DataFrame:
    """Windows of ``window`` words that start in more than one place of ``texts`` (key, text, rest).

    Returns runs of such windows: key, start (word index), windows (how many in a row).
    """
    place = F.struct("key", "start")
    node, group = Window.partitionBy("sample", "content"), Window.partitionBy("sample")
    nodes = written(
        scan_runs(texts, _word_units, window, prefix, first_stays=False)
        .withColumn("first", F.min(place).over(node))
        .withColumn("repeats", F.col("known") | (F.col("first") != F.max(place).over(node)))
        .withColumn("opens", (F.col("first") == place) & (F.min("content").over(group) != F.max("content").over(group)))
        .where("repeats or opens")
        .select("key", "start", "windows", "sample", "repeats", "opens"),
        "passages",
    )

    def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            units, bounds = _word_units(*text_bytes(batch.column("text")))
            row, runs = listed(batch.column("runs"))
            order = np.lexsort((runs["start"], row))
            row, runs = row[order], {k: v[order] for k, v in runs.items()}
            run, at, window_print = windows_of_runs(units, runs["start"] + bounds[row], runs["windows"], window)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row[run])), pa.array(at - bounds[row[run]]), pa.array(runs["sample"][run]), pa.array(window_print)],
                names=["key", "start", "sample", "window"],
            )

    opened = beside_texts(texts, nodes.where("opens").select("key", "start", "windows", "sample"), "inner")
    leaf = Window.partitionBy("sample", "window")
    single = (
        opened.select("key", "text", "rest", "runs").mapInArrow(open_windows, "key long, start long, sample long, window long")
        .withColumn("repeats", F.min(place).over(leaf) != F.max(place).over(leaf))
        .where("repeats")
        .select("key", "start", F.lit(1).cast("long").alias("windows"))
    )
    return nodes.where("repeats").select("key", "start", "windows").unionByName(single)


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, plain: bool = False) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words occurring more than once in the corpus.

    All occurrences go, the first included. Returns the columns of ``docs`` with what is left
    in ``text_col``, in its own layout, or with ``plain`` as words joined by one space; and
    ``n_words`` and ``n_removed``, which replace columns of that name. A null text has no words and stays null (with ``plain``: empty), shorter
    texts than a window stay as they are. ``id_col`` is an integer that names a document:
    fully equal rows are one document and not each other's copies; rows without an id are
    judged as one document too.
    """
    others = [c for c in docs.columns if c not in (id_col, text_col, "n_words", "n_removed")]
    # key is never null and both joins below use all columns, so that they read one shuffled copy of the texts
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("key"),
        F.col(text_col).alias("text"),
        F.struct(*(F.col(c).alias(f"_{i}") for i, c in enumerate(others)), F.lit(0).alias("_")).alias("rest"),
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            column = batch.column("text")
            data, offsets = text_bytes(column)
            found = words(data, offsets, WORD_BYTES)
            row, runs = listed(batch.column("runs"))
            n_words = np.diff(found.first)
            start = np.minimum(runs["start"], n_words[row]) + found.first[row]
            end = np.minimum(start + runs["windows"] + window - 1, found.first[row + 1])
            gone = covered(len(found.start), start, end)
            removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[found.first])
            if plain:
                keep, data = _joined_words(data, offsets, found, gone)
            else:
                after = np.append(found.start[1:], len(data)) if len(found.start) else found.start
                last = found.first[1:][n_words > 0] - 1
                after[last] = offsets[1:][n_words > 0]
                keep = ~covered(len(data), found.start[gone], after[gone])
            kept = text_column(data, keep, offsets, pa.string())
            if not plain and column.null_count:
                kept = pc.if_else(column.is_valid(), kept, pa.scalar(None, pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), kept, batch.column("rest"), pa.array(n_words), pa.array(removed)], names=schema.names)

    schema = texts.schema.add("n_words", "long").add("n_removed", "long")
    done = beside_texts(texts, repeated_windows(texts, window), "left").select("key", "text", "rest", "runs").mapInArrow(cut, schema)
    named = {id_col: F.when(F.col("key") != -(2**63), F.col("key")), text_col: F.col("text"), **{c: F.col(f"rest._{i}") for i, c in enumerate(others)}}
    return done.select(*(named[c].alias(c) for c in docs.columns if c in named), "n_words", "n_removed")


def _joined_words(data: np.ndarray, offsets: np.ndarray, found, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes to keep so that each text's remaining words stand one space apart."""
    start, end = found.start[~gone], found.end[~gone]
    keep = covered(len(data), start, end)
    text = np.searchsorted(offsets, start, "right")
    gap = end[:-1][text[1:] == text[:-1]]
    data = data.copy()
    data[gap] = 0x20
    keep[gap] = True
    return keep, data
