"""Reading saved tables and writing result tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from retentio.sources.extracts import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table of a data folder: Parquet if present, else CSV with a header."""
    try:
        return spark.read.parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.read.option("header", True).option("inferSchema", True).csv(f"{data_dir.rstrip('/')}/{name}.csv")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating column."""
    cols = {f.name: F.when(~F.isnan(F.col(f.name)), F.col(f.name)) for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    return df.withColumns(cols) if cols else df


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep, per ``key``, the row with the highest ``order_col``.

    Written as an aggregate of ``max_by`` over the whole row, so a key with very
    many rows is reduced map-side instead of landing in one window task.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c) for c in others])
    return (
        df.groupBy(key)
        .agg(F.max_by(packed, F.col(order_col)).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in others])
    )


def score_snapshot(spark: SparkSession, data_dir: str, snapshot: str = "2010-12-09") -> DataFrame:
    """Saved customer scores of one snapshot, the latest rerun (highest score_id) per customer."""
    scores = read_table(spark, data_dir, "customer_scores").where(F.col("snapshot_date") == F.lit(snapshot).cast("date"))
    return latest_per_key(scores, "customer_id", "score_id").drop("snapshot_date")


def model_params(spark: SparkSession, data_dir: str, cutoff: str = "2010-12-09") -> DataFrame:
    """Model parameters of the latest fit at ``cutoff``: columns model, param, value, penalizer, n_customers."""
    columns = ["model", "param", "value", "penalizer", "n_customers"]
    fits = read_table(spark, data_dir, "model_params").where(F.col("cutoff_date") == F.lit(cutoff).cast("date"))
    latest = fits.groupBy("model", "param").agg(F.max_by(F.struct(*columns), F.struct("fitted_at", "param_id")).alias("_row"))
    return latest.select("_row.*")


def params_row(params: DataFrame, model: str, names: list[str]) -> DataFrame:
    """One-row frame with one column per parameter of ``model`` (for a broadcast cross join)."""
    sub = params.where(F.col("model") == model)
    return sub.agg(*[F.max(F.when(F.col("param") == n, F.col("value"))).alias(n) for n in names])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, csv: bool = False, mode: str = "error", gathered: bool = False) -> str:
    """Write a result table as Parquet (optionally partitioned) and optionally also as CSV with a header.

    Fails if there is a table at ``path`` already, unless ``mode`` is append or ignore.
    ``gathered`` says that rows of one folder are close together already, as annotated lines are by month.
    """
    if partition_by and gathered:
        df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    elif partition_by:  # few large files in each folder, and no task with all of a large one
        df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)
    if csv:
        df.write.mode(mode).option("header", True).csv(path + "_csv")
    return path


def write_csv(df: DataFrame, path: str, mode: str = "error") -> str:
    """Write a table as CSV with a header."""
    df.write.mode(mode).option("header", True).csv(path)
    return path


def write_report(df: DataFrame, path: str, mode: str = "error") -> str:
    """Write a (small) metrics frame as JSON lines."""
    df.coalesce(1).write.mode(mode).json(path)
    return path
