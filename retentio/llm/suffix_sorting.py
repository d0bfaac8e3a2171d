"""Find and cut byte strings that already occurred earlier in a corpus.

As in induced sorting of suffixes, a sample of the suffixes is dealt with first and the rest
follows from it. But suffixes are not put in order: equal ones meet by fingerprints of 64 bits.

1. *Sample.* Each string of ``length`` bytes names one suffix inside it by its content
   alone (``repeats.window_runs``), so equal strings name equally starting suffixes.
   About one suffix in forty is kept.
2. *Group the sample.* Fingerprints of a suffix's first bytes and of the text around it go
   through Spark's spilling sort with the suffix's place. Equal ones stand together, the
   earliest place first; all later ones are repeats.
3. *The rest.* Where members of a group agree only in part, the bytes around the sampled
   suffix go through a second sort, and the strings that start between two samples are
   looked up among those that started earlier.

Sorted tuples are read as a stream, so a task holds one batch and never a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.llm.repeats import beside_texts, covered, listed, scan_runs, text_column, windows_of_runs
from retentio.llm.storage import written
from retentio.llm.units import byte_units, mix, slices, text_bytes, within

#: Above so many partly equal neighbours under one sampled suffix, their strings are sorted one by one.
WIDE_GROUP = 20_000

_RUN = "key long, start long, windows long"


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return byte_units(data), offsets


def earlier_strings(texts: DataFrame, length: int = 100, seed: int = 24) -> DataFrame:
    """Places in ``texts`` (key, text) where a string of ``length`` bytes starts that also starts at a lower (key, start).

    Returns them as runs: key, start, windows (how many in a row).
    """
    place = F.struct("key", "start")
    same, near = Window.partitionBy("sample", "content"), Window.partitionBy("sample")
    tuples = written(
        scan_runs(texts, _units, length, seed, first_stays=True)
        .withColumn("repeats", F.col("known") | (F.min(place).over(same) < place))
        .withColumn("opens", ~F.col("repeats") & (F.min("content").over(near) != F.max("content").over(near)))
        .where("repeats or opens")
        .select("key", "start", "windows", "sample", "repeats", "opens"),
        "suffixes",
    )
    opened = tuples.where("opens").select("key", "start", "windows", "sample", (F.count("*").over(near) > WIDE_GROUP).alias("wide"))
    around = (
        beside_texts(texts, opened, "inner").select("key", "text", "runs")
        .mapInArrow(_surroundings(length), "sample long, key long, start long, windows long, bytes binary")
        .repartition("sample").sortWithinPartitions("sample", "key", "start")
    )
    induced = around.mapInArrow(_seen_before(length), _RUN)
    return tuples.where("repeats").select("key", "start", "windows").unionByName(induced)


def _surroundings(length: int):
    """The bytes under each run of strings; in wide groups under each string, filed by its own content."""

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            row, runs = listed(batch.column("runs"))
            order = np.lexsort((runs["start"], row))
            row, start, windows, sample, wide = row[order], *(runs[k][order] for k in ("start", "windows", "sample", "wide"))
            if wide.any():
                run, at, print_ = windows_of_runs(byte_units(data), (start + offsets[row])[wide], windows[wide], length)
                single = np.flatnonzero(wide)[run]
                start = np.concatenate((start[~wide], at - offsets[row[single]]))
                sample = np.concatenate((sample[~wide], mix((print_ ^ sample[single]).view(np.uint64)).view(np.int64)))
                windows = np.concatenate((windows[~wide], np.ones(len(run), np.int64)))
                row = np.concatenate((row[~wide], row[single]))
            size = windows + length - 1
            for low in range(0, len(row), 8192):
                some = slice(low, low + 8192)
                place = np.repeat((start + offsets[row])[some], size[some]) + within(size[some])
                ends = np.concatenate(([0], np.cumsum(size[some]))).astype(np.int32)
                text = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data[place])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sample[some]), batch.column("key").take(pa.array(row[some])), pa.array(start[some]), pa.array(windows[some]), text],
                    names=["sample", "key", "start", "windows", "bytes"],
                )

    return surroundings


def _seen_before(length: int):
    """Reads surroundings sorted by (sample, key, start) and gives the strings that stood in an earlier one of the same sample."""

    def seen_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, last, seen = None, None, np.zeros(0, np.uint64)
        for batch in slices(batches, "bytes"):
            if not batch.num_rows:
                continue
            sample, key, start, windows = (np.asarray(batch.column(k)) for k in ("sample", "key", "start", "windows"))
            data, offsets = text_bytes(batch.column("bytes"))
            run, at, print_ = windows_of_runs(byte_units(data), offsets[:-1], windows, length)
            # rows of a document that is stored twice are one place
            place = np.stack((sample, key, start), 1)
            again = np.all(place == np.concatenate((place[:1] - 1 if last is None else last[None], place[:-1])), 1)[run]
            name = mix(print_.view(np.uint64) ^ sample[run].view(np.uint64))
            _, first = np.unique(name, return_index=True)
            known = np.ones(len(name), bool)
            known[first] = False
            if group == sample[0]:
                known |= np.isin(name, seen) & (sample[run] == group)
            hit = known & ~again
            fresh = name[(sample[run] == sample[-1]) & ~known]
            seen = np.concatenate((seen, fresh)) if group == sample[-1] else fresh
            group, last = sample[-1], place[-1]
            run, at = run[hit], (at - offsets[run])[hit]
            if len(run):
                head = np.concatenate(([True], (run[1:] != run[:-1]) | (at[1:] != at[:-1] + 1)))
                count = np.diff(np.append(np.flatnonzero(head), len(run)))
                run, at = run[head], at[head]
                yield pa.RecordBatch.from_arrays([pa.array(key[run]), pa.array(start[run] + at), pa.array(count)], names=["key", "start", "windows"])

    return seen_before


def cut_earlier_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts earlier in the corpus.

    Earlier is in a document with a smaller id, or further ahead in the same one; the
    first occurrence stays. Texts are taken as UTF-8, a null text as empty, and no string
    crosses documents. Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    stretches) and ``kept``, the remaining bytes as binary (a cut may fall inside a
    character). ``id_col`` is an integer that names a document: fully equal rows are one
    document and not each other's copies; rows without an id are judged as the first one.
    """
    # never null, so that both joins read one and the same shuffled copy of the texts
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("key"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            row, runs = listed(batch.column("runs"))
            start = np.minimum(runs["start"] + offsets[row], offsets[row + 1])
            gone = covered(len(data), start, np.minimum(start + runs["windows"] + length - 1, offsets[row + 1]))
            head = gone.copy()
            head[1:] &= ~gone[:-1]
            begins = offsets[:-1][offsets[:-1] < offsets[1:]]
            head[begins] = gone[begins]
            sums = [np.diff(np.concatenate(([0], np.cumsum(x)))[offsets]) for x in (gone, head)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.diff(offsets)), pa.array(sums[0]), pa.array(sums[1]), text_column(data, ~gone, offsets, pa.binary())],
                names=["key", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    judged = beside_texts(texts, earlier_strings(texts, length), "left").select("key", "text", "runs")
    return judged.mapInArrow(cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary").select(
        F.when(F.col("key") != -(2**63), F.col("key")).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept"
    )
