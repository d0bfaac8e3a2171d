"""Incremental validation of arriving extract files and running customer totals.

Both jobs are Structured Streaming queries whose micro-batches are handled in
``foreachBatch``. Every batch writes only into folders named after its batch
id (overwriting them), so a batch replayed after a restart rewrites the same
files: together with the query checkpoint this gives exactly-once output.

Validation state is the set of line contents already seen (with the first
line that carried each), kept as a table of per-batch folders; a line is a
duplicate when its content was seen in an earlier batch or on an earlier line
of its own batch. Lines must arrive in input order (the first extract before
the second, line numbers ascending), which holds when extract files are
dropped in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from retentio.operators import cleaning
from retentio.operators.cleaning import DEFAULT_RULES, DUPLICATE_KEYS, CleaningRules
from retentio.operators.merge import current_version, merge_by_key, read_current
from retentio.sources.extracts import DEFAULT_EXTRACTS, SOURCE_INDEX, TYPED_COLUMNS, Extract, typed_extract

CLEAN_COLUMNS = TYPED_COLUMNS + ["revenue", "invoice_month"]
#: Batch folders are numbered by extract, then by the extract's own batches.
BATCHES_PER_EXTRACT = 1_000_000_000
#: Stands for the line number of contents seen earlier; lines are numbered from 0.
_BEFORE_ALL = -1


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _annotate_batch(batch: DataFrame, seen: DataFrame | None, rules: CleaningRules) -> DataFrame:
    """Flags for one batch; duplicates look back over every earlier batch through ``seen``.

    Contents seen earlier go along as lines before the first one, so lines are dealt out once and nothing is joined.
    """
    if seen is None:
        return cleaning.annotate_lines(batch, rules)
    contents = [F.col(f"_dk_{k}").alias(k) for k in DUPLICATE_KEYS]
    earlier = seen.select(*contents, F.lit(_BEFORE_ALL).cast("long").alias("line_no"), F.lit(0).alias(SOURCE_INDEX))
    annotated = cleaning.annotate_lines(batch.unionByName(earlier, allowMissingColumns=True), rules)
    return annotated.where(~F.col("line_no").eqNullSafe(F.lit(_BEFORE_ALL)))


def _process_validation_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_dir: str, rules: CleaningRules) -> None:
    seen_all = _read_or_none(spark, f"{table_dir}/_seen")
    seen = None if seen_all is None else seen_all.where(F.col("batch") != batch_id)
    annotated = _annotate_batch(batch, seen, rules).persist()
    try:
        new_keys = annotated.where(~F.col("is_duplicate")).select(*[F.col(k).alias(f"_dk_{k}") for k in DUPLICATE_KEYS])
        new_keys.write.mode("overwrite").parquet(f"{table_dir}/_seen/batch={batch_id}")
        clean = cleaning.clean_transactions(annotated, rules).select(*CLEAN_COLUMNS)
        clean.write.mode("overwrite").partitionBy("invoice_month").parquet(f"{table_dir}/clean/batch={batch_id}")
        audit = cleaning.cleaning_audit(annotated, rules)
        audit.coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/_audit/batch={batch_id}")
    finally:
        annotated.unpersist()


def validate_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    extracts: Sequence[Extract] = DEFAULT_EXTRACTS,
    rules: CleaningRules = DEFAULT_RULES,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start validating extract files dropped under ``landing_dir/<extract table>/``.

    Extracts are worked off one after the other, in the order given, because a line is a
    duplicate of those in earlier extracts; the query of the last one is returned. It runs
    until the files present are processed (available-now trigger); a later start with the
    same ``checkpoint_dir`` resumes after the last committed batch.
    """
    query = None
    for index, ex in enumerate(extracts):
        if query is not None:
            query.awaitTermination()
        raw = spark.readStream.schema(ex.schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(f"{landing_dir}/{ex.table}")

        def handle(batch: DataFrame, batch_id: int, index: int = index) -> None:
            _process_validation_batch(spark, batch, index * BATCHES_PER_EXTRACT + batch_id, table_dir, rules)

        query = (
            typed_extract(raw, ex.label, index)
            .writeStream.foreachBatch(handle)
            .option("checkpointLocation", f"{checkpoint_dir}/validate/{ex.table}")
            .trigger(availableNow=True)
            .start()
        )
    return query


def validated_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """All clean lines appended by the validation stream so far."""
    return spark.read.parquet(f"{table_dir}/clean").select(*CLEAN_COLUMNS)


def current_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaning audit over every line seen so far: per-batch counts summed by rule.

    ``remaining_rows`` and ``rows_removed`` add up across batches because every
    rule is decided per line once its duplicate flag is known.
    """
    audit = spark.read.parquet(f"{table_dir}/_audit")
    return audit.groupBy("step_order", "step").agg(
        F.sum("rows_affected").alias("rows_affected"), F.sum("remaining_rows").alias("remaining_rows"), F.sum("rows_removed").alias("rows_removed")
    )


def _process_totals_batch(spark: SparkSession, batch: DataFrame, batch_id: int, totals_dir: str) -> None:
    version, _, note = current_version(spark, f"{totals_dir}/totals")
    if note is not None and int(note) >= batch_id:
        return
    # a validation batch replayed after a crash has new files, but its lines are counted already
    merged_all = _read_or_none(spark, f"{totals_dir}/_merged")
    if merged_all is not None:
        batch = batch.join(merged_all.where(F.col("batch") < batch_id).select("validation_batch"), "validation_batch", "left_anti")
    batch.select("validation_batch").distinct().write.mode("overwrite").parquet(f"{totals_dir}/_merged/batch={batch_id}")
    pairs_all = _read_or_none(spark, f"{totals_dir}/_orders")
    earlier = None if pairs_all is None else pairs_all.where(F.col("batch") < batch_id).select("customer_id", "invoice_id")
    pairs = batch.select("customer_id", "invoice_id").distinct()
    new_pairs = pairs if earlier is None else pairs.join(earlier, ["customer_id", "invoice_id"], "left_anti")
    new_pairs.write.mode("overwrite").parquet(f"{totals_dir}/_orders/batch={batch_id}")
    new_orders = spark.read.parquet(f"{totals_dir}/_orders/batch={batch_id}").groupBy("customer_id").agg(F.count(F.lit(1)).alias("d_orders"))
    inc = batch.groupBy("customer_id").agg(
        F.sum("revenue").alias("d_revenue"),
        F.min("transaction_date").alias("d_first"),
        F.max("transaction_date").alias("d_last"),
        F.count(F.lit(1)).alias("d_lines"),
    ).join(new_orders, "customer_id", "left")
    if version < 0:
        old = spark.createDataFrame(
            [], "customer_id string, total_orders long, total_revenue decimal(28,4), first_purchase_date timestamp_ntz, last_purchase_date timestamp_ntz, lines long"
        )
    else:
        old = read_current(spark, f"{totals_dir}/totals")
    touched = old.join(inc, "customer_id", "right")
    updated = touched.select(
        "customer_id",
        (F.coalesce(F.col("total_orders"), F.lit(0)) + F.coalesce(F.col("d_orders"), F.lit(0))).cast("long").alias("total_orders"),
        (F.coalesce(F.col("total_revenue"), F.lit(0)) + F.col("d_revenue")).cast("decimal(28,4)").alias("total_revenue"),
        F.least(F.col("first_purchase_date"), F.col("d_first")).alias("first_purchase_date"),
        F.greatest(F.col("last_purchase_date"), F.col("d_last")).alias("last_purchase_date"),
        (F.coalesce(F.col("lines"), F.lit(0)) + F.col("d_lines")).cast("long").alias("lines"),
    )
    merge_by_key(spark, updated, f"{totals_dir}/totals", ["customer_id"], note=str(batch_id))


def totals_stream(spark: SparkSession, table_dir: str, totals_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Start keeping per-customer totals current from the clean lines appended under ``table_dir``.

    Distinct (customer, invoice) pairs are the state that keeps order counts exact across
    batches. Each validation batch counts once, by its number: one that validation has
    replayed, and a totals batch already merged, are skipped. All files present are taken
    together, so that no validation batch is split.
    """
    schema = validated_lines(spark, table_dir).schema.add("batch", "long")
    stream = spark.readStream.schema(schema).option("basePath", f"{table_dir}/clean").parquet(f"{table_dir}/clean/batch=*/invoice_month=*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _process_totals_batch(spark, batch, batch_id, totals_dir)

    return (
        stream.withColumnRenamed("batch", "validation_batch").writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{checkpoint_dir}/totals")
        .trigger(availableNow=True)
        .start()
    )


def customer_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The current per-customer totals table."""
    return read_current(spark, f"{totals_dir}/totals")
