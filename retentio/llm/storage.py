"""Intermediate tables of multi-step jobs, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from retentio.sources.workspace import output_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it again: later steps start from the files, also after a lost executor."""
    spark = df.sparkSession
    path = output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
