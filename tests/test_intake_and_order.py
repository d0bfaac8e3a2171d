"""Extracts with other headers or missing, customer ids that look like numbers, merges out of order. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from retentio.functions.text import normalize_customer_id
from retentio.operators.cleaning import DEFAULT_RULES
from retentio.operators.merge import merge_by_key, read_current
from retentio.sources.extracts import DEFAULT_EXTRACTS, table_path, typed_extract, union_sources
from retentio.streaming.extracts import _annotate_batch, customer_totals, totals_stream, validate_stream, validated_lines


def test_accepted_header_spelling_reads_the_same(spark, data_root, out_dir):
    source = os.path.join(data_root, "sf0.001")
    for extract in DEFAULT_EXTRACTS:
        spark.read.parquet(table_path(source, extract.table)).withColumnRenamed("customer_id", "Customer ID").write.parquet(table_path(out_dir, extract.table))
    count = F.count("customer_id")
    assert union_sources(spark, out_dir).agg(count).first() == union_sources(spark, source).agg(count).first()


def test_missing_extract_fails_unless_skipped(spark, data_root, out_dir):
    first = DEFAULT_EXTRACTS[0]
    spark.read.parquet(table_path(os.path.join(data_root, "sf0.001"), first.table)).write.parquet(table_path(out_dir, first.table))
    with pytest.raises(AnalysisException):
        union_sources(spark, out_dir)
    assert union_sources(spark, out_dir, skip_missing=True).select("sheet_source").distinct().count() == 1


def test_only_numbers_lose_their_decimals(spark):
    ids = {"20417D": "20417D", "12f": "12f", " 20417.0 ": "20417", "20417": "20417", "nan": None, "": None}
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", normalize_customer_id(F.col("id"), False).alias("out")).collect()
    assert {r.id: r.out for r in rows} == ids


def test_newest_row_stays_whatever_the_order_of_merges(spark, out_dir):
    new, old = (spark.createDataFrame([(1, day, day)], "id long, day long, value long") for day in (9, 3))
    for rows in (new, old, new):
        merge_by_key(spark, rows, out_dir, ["id"], newest_by=["day"])
    assert [tuple(r) for r in read_current(spark, out_dir).collect()] == [(1, 9, 9)]


def test_streams_with_all_files_landed_first_and_a_replayed_batch(spark, data_root, out_dir):
    from retentio.plans.cleaning import validate_extracts

    source = os.path.join(data_root, "sf0.001")
    for extract in DEFAULT_EXTRACTS:
        raw = spark.read.schema(extract.schema).parquet(table_path(source, extract.table))
        for part in (F.col("line_no") < 1000, F.col("line_no") >= 1000):
            raw.where(part).coalesce(1).write.mode("append").parquet(f"{out_dir}/landing/{extract.table}")
    validate_stream(spark, f"{out_dir}/landing", f"{out_dir}/table", f"{out_dir}/state").awaitTermination()
    streamed, batch = validated_lines(spark, f"{out_dir}/table"), validate_extracts(spark, source, write=False)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0

    def total():
        totals_stream(spark, f"{out_dir}/table", f"{out_dir}/totals", f"{out_dir}/state").awaitTermination()
        return customer_totals(spark, f"{out_dir}/totals").agg(F.sum("lines"), F.sum("total_revenue")).first()

    before = total()
    again = spark.read.parquet(f"{out_dir}/table/clean/batch=0").checkpoint()
    again.write.mode("overwrite").partitionBy("invoice_month").parquet(f"{out_dir}/table/clean/batch=0")
    assert total() == before


def test_lines_of_a_batch_are_dealt_out_once(spark, out_dir):
    first = DEFAULT_EXTRACTS[0]
    rows = [(n, invoice, "85048", "LIGHT", 1, "2009-12-01 07:45:00", 2.5, None, "France") for n, invoice in enumerate(["A", "B", "B", "C"], 5)]
    spark.createDataFrame(rows, first.schema).write.parquet(f"{out_dir}/raw")
    batch = typed_extract(spark.read.parquet(f"{out_dir}/raw"), first.label, 0)
    seen = batch.where("invoice_id = 'C'").selectExpr(*[f"{c} as _dk_{c}" for c in ("invoice_id", "stock_code", "customer_id", "transaction_date", "quantity", "unit_price")])
    judged = _annotate_batch(batch, seen, DEFAULT_RULES)
    assert {r.line_no: r.is_duplicate for r in judged.collect()} == {5: False, 6: False, 7: True, 8: True}
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("RepartitionByExpression") == 1
