"""Merge-by-key into a stored Parquet table.

A merged table is a folder of versions plus a small commit log (JSON lines of
``version``, ``path`` and optional note). A merge writes a complete new
version - the rows of the current version whose key is not in the update,
plus the update - and only then appends its log entry, so a failed merge
leaves the previous version current and a repeated merge yields the same rows.
Readers always take the highest committed version.

This is the plain-Parquet stand-in for ``MERGE INTO`` of a table format; with
Delta Lake or Iceberg on the classpath the same call maps to one MERGE.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)


def _log_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/_commits"


def committed_versions(spark: SparkSession, table_path: str) -> DataFrame:
    """The commit log of a merged table (empty when the table does not exist yet)."""
    try:
        return spark.read.schema(_LOG_SCHEMA).json(_log_path(table_path))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG_SCHEMA)


def current_version(spark: SparkSession, table_path: str) -> tuple[int, str | None, str | None]:
    row = committed_versions(spark, table_path).orderBy(F.col("version").desc()).limit(1).collect()
    if not row:
        return -1, None, None
    return int(row[0]["version"]), row[0]["path"], row[0]["note"]


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows of the latest committed version."""
    _, path, _ = current_version(spark, table_path)
    if path is None:
        raise FileNotFoundError(f"no committed version in {table_path}")
    return spark.read.parquet(path)


def merge_by_key(
    spark: SparkSession,
    updates: DataFrame,
    table_path: str,
    keys: list[str],
    note: str | None = None,
    partition_by: list[str] | None = None,
    newest_by: list[str] | None = None,
    removed: DataFrame | None = None,
) -> str:
    """Upsert ``updates`` into the table at ``table_path`` by ``keys``; returns the new version's path.

    Existing rows with a key present in ``updates`` are replaced, new keys are
    inserted. ``updates`` must hold one row per key. With ``newest_by`` the row that is
    higher in these columns stays, stored or new, so the order of merges doesn't matter.
    Stored rows whose key is in ``removed`` leave the table, unless ``updates`` brings them again.
    """
    version, path, _ = current_version(spark, table_path)
    if path is None:
        merged = updates
    else:
        current = spark.read.parquet(path)
        if newest_by:
            both = current.unionByName(updates.select(*current.columns))
            newest = both.groupBy(*keys).agg(F.max_by(F.struct(*current.columns), F.struct(*newest_by)).alias("_row"))
            merged = newest.select("_row.*")
        else:
            replaced = updates.select(*keys)
            if removed is not None:
                replaced = replaced.unionByName(removed.select(*keys))
            kept = current.join(replaced, keys, "left_anti")
            merged = kept.unionByName(updates.select(*current.columns))
    new_version = version + 1
    # a name of its own: no merge ever overwrites a version, even if the log is lost
    new_path = f"{table_path.rstrip('/')}/v{new_version:06d}-{uuid.uuid4().hex[:8]}"
    writer = merged.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(new_path)
    return commit(spark, table_path, new_path, note)


def commit(spark: SparkSession, table_path: str, path: str, note: str | None = None) -> str:
    """Make the rows under ``path`` the table's current version."""
    version, _, _ = current_version(spark, table_path)
    entry = spark.createDataFrame([(version + 1, path, note)], _LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").json(_log_path(table_path))
    return path


#: Keys are told apart by a number below this; 64 of them share a row of the table sent to every executor.
KEY_SLOTS = 2**27


def key_slot(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(KEY_SLOTS)).cast("int")


def slot_bits(slot: str) -> Column:
    """Aggregate the slots of one group (``slot`` shifted right by 6) into a long."""
    return F.expr(f"bit_or(shiftleft(1L, {slot} & 63))")


def possible_matches(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose key may be in ``keys``: all that are, and a few others.

    Keys go to every executor as bits, at most 2 million rows however many there are, so ``rows``
    stay where they are. An exact join afterwards then moves only what is left of them.
    """
    bits = keys.select(key_slot(*on).alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("_word")).agg(slot_bits("_slot").alias("_bits"))
    marked = rows.withColumn("_slot", key_slot(*on)).withColumn("_word", F.shiftright("_slot", 6)).join(F.broadcast(bits), "_word")
    return marked.where(F.getbit("_bits", F.col("_slot").bitwiseAND(63)) == 1).select(*rows.columns)
