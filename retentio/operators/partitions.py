"""A large stored table of which only some partitions are written again.

The table is a folder of immutable partition folders. Each change commits a manifest: which
folder holds each partition from now on. Other partitions keep their files, and a change that
broke off leaves the last manifest as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_MANIFEST = "version long, partition string, path string"
_PART = "_partition"


def partition_folders(spark: SparkSession, table_path: str) -> tuple[int, dict[str, str]]:
    """The latest committed version (-1 without one) and the folder of each of its partitions."""
    try:
        log = spark.read.schema(_MANIFEST).json(f"{table_path}/_manifest")
        latest = log.agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1, {}
    return latest, {r.partition: r.path for r in log.where((F.col("version") == latest) & F.col("path").isNotNull()).collect()}


def read_partitions(spark: SparkSession, table_path: str, schema: T.StructType | str, only: set[str] | None = None) -> DataFrame | None:
    """The table's current rows (of the partitions ``only``, if given), or None if nothing was ever committed."""
    version, folders = partition_folders(spark, table_path)
    if version < 0:
        return None
    return _read(spark, [path for name, path in sorted(folders.items()) if only is None or name in only], schema)


def _read(spark: SparkSession, paths: list[str], schema: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def partition_name(column: str):
    return F.coalesce(F.col(column).cast("string"), F.lit("none"))


def write_partitions(rows: DataFrame, table_path: str, partition_by: str) -> str:
    """Write new folders for the partitions of ``rows`` and return where; they don't count before ``commit_partitions``.

    ``partition_by`` is a column with few values, and rows with the same one should be close together.
    """
    path = f"{table_path}/{uuid.uuid4().hex[:12]}"
    rows.withColumn(_PART, partition_name(partition_by)).write.partitionBy(_PART).parquet(path)
    return path


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows of ``write_partitions``."""
    return spark.read.schema(schema).parquet(path)


def commit_partitions(spark: SparkSession, table_path: str, path: str, replaced: set[str]) -> None:
    """Let the partitions under ``path`` take the place of those named in ``replaced``; the others stay."""
    version, folders = partition_folders(spark, table_path)
    new = {r[0] for r in spark.read.schema(f"{_PART} string").parquet(path).distinct().collect()}
    entries = {name: old for name, old in folders.items() if name not in replaced} | {name: f"{path}/{_PART}={name}" for name in new}
    rows = [(version + 1, None, None), *((version + 1, name, folder) for name, folder in sorted(entries.items()))]
    spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("append").json(f"{table_path}/_manifest")
