"""Comparing the members of a group with one another, in blocks, and joining what is linked."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.llm.storage import written


def in_blocks(members: DataFrame, group: list[str], key: str, block: int) -> DataFrame:
    """Deal the members of each group so that every pair of them meets in one task, and no task gets a large group whole.

    A group of up to ``block`` members stays together. A larger one is split into blocks
    by a hash of ``key``, and each pair of blocks (``low``, ``high``) becomes a group of its
    own; ``part`` is a member's own block. Rows come sorted by group, low, high.
    Groups of one member are left out.
    """
    sized = members.withColumn("_size", F.count("*").over(Window.partitionBy(*group))).where("_size > 1")
    blocks = F.ceil(F.col("_size") / block)
    dealt = (
        sized.withColumn("part", F.pmod(F.xxhash64(key), blocks).cast("long"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), (blocks - 1).cast("long"))))
        .withColumn("low", F.least("part", "_other")).withColumn("high", F.greatest("part", "_other"))
        .drop("_size", "_other")
    )
    return dealt.repartition(*group, "low", "high").sortWithinPartitions(*group, "low", "high", key)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of a stream that is sorted by ``keys``, each as one table."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(batch.column(k)) for k in keys]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], 0)) + 1
        table = pa.Table.from_batches([batch])
        for start, end in zip([0, *change], [*change, batch.num_rows]):
            name = tuple(c[start] for c in columns)
            if held and name != last:
                yield pa.concat_tables(held).combine_chunks()
                held = []
            held.append(table.slice(start, end - start))
            last = name
    if held:
        yield pa.concat_tables(held).combine_chunks()


def stars(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For members 0 to ``size`` - 1 and links between them: the lowest member that each can reach."""
    root = np.arange(size)
    while True:
        before = root.copy()
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def connected(links: DataFrame, name: str) -> DataFrame:
    """Connected components of links (``a``, ``b``): ``key`` and ``component``, the lowest key reachable.

    Only keys that are not the lowest of their component are returned. Each round hangs
    every key's neighbours on the lowest of them, first the higher, then the lower ones;
    the number of rounds grows with the logarithm of the longest path.
    """
    def oriented(df: DataFrame) -> DataFrame:
        return df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    links, state = written(oriented(links), name), None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("a").alias("key"), F.col("b").alias("component"))
        state = found
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        higher = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        lowest = higher.groupBy("a").agg(F.min("b").alias("root"))
        lower = higher.join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = written(oriented(lower.unionByName(lowest.select("a", F.col("root").alias("b")))), name)
