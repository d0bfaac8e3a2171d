"""Cleaning rules on hand-made dirty invoice lines."""

import datetime as dt
import os

from pyspark.sql import functions as F

from retentio.operators import cleaning
from retentio.plans import cleaning as jobs
from retentio.plans.cleaning import validate_extracts
from retentio.sources.extracts import SHEET_2009_2010_SCHEMA, SHEET_2010_2011_SCHEMA, typed_extract
from retentio.sources.tables import write_table


def _raw(spark):
    rows = [
        (1, "489434", "85048", "LIGHT", 12, "2009-12-01 07:45:00", 6.95, 13085.0, "United Kingdom"),
        (2, "489434", "79323P", "LIGHT", 6, "2009-12-01 07:45:00", 6.75, 13085.0, "United Kingdom"),
        (3, "C489435", "22386", "BAG", -1, "2009-12-01 09:24:00", 4.25, 13085.0, "United Kingdom"),
        (4, "489436", "48187", "MAT", 4, "2009-12-01 10:15:00", 5.95, None, "United Kingdom"),
        (5, "489437", "84997C", "SET", -5, "2009-12-01 11:30:00", 2.55, 14527.0, "United Kingdom"),
        (6, "489438", "21508", "CARD", 10, "2009-12-01 12:00:00", 0.0, 15311.0, "United Kingdom"),
        (7, "489439", "21508", "CARD", 2, "2009-12-01 13:00:00", 3.5, 16000.0, "United Kingdom"),
        (8, "489439", "21508", "CARD", 2, "2009-12-01 13:00:00", 3.5, 16000.0, "United Kingdom"),
        (9, "489440", "21508", "CARD", 1, "2029-01-01 00:00:00", 4.0, 17000.0, "United Kingdom"),
        (10, "489441", "21508", "CARD", 999999, "2009-12-01 14:00:00", 1.0, 18000.0, "United Kingdom"),
    ]
    return typed_extract(spark.createDataFrame(rows, SHEET_2009_2010_SCHEMA), "Year 2009-2010", 0)


def test_clean_lines_and_revenue(spark):
    annotated = cleaning.annotate_lines(_raw(spark))
    clean = cleaning.clean_transactions(annotated).orderBy("line_no").collect()
    assert [r["line_no"] for r in clean] == [1, 2, 7]
    assert sorted({r["customer_id"] for r in clean}) == ["13085", "16000"]
    assert [float(r["revenue"]) for r in clean] == [83.4, 40.5, 7.0]
    assert clean[0]["invoice_month"] == "2009-12"


def test_audit_counts(spark):
    audit = cleaning.cleaning_audit(cleaning.annotate_lines(_raw(spark))).orderBy("step_order").collect()
    assert [r["rows_affected"] for r in audit] == [1, 1, 2, 1, 1, 1, 1]
    assert [r["remaining_rows"] for r in audit] == [9, 8, 7, 6, 5, 4, 3]
    assert [r["rows_removed"] for r in audit] == [1, 1, 1, 1, 1, 1, 1]


def test_quality_summary(spark):
    s = cleaning.quality_summary(cleaning.annotate_lines(_raw(spark))).collect()[0]
    assert s["initial_row_count"] == 10 and s["final_clean_row_count"] == 3
    assert s["retention_rate_pct"] == 30.0
    assert s["missing_customer_rows"] == 1 and s["cancelled_rows"] == 1
    assert s["return_rows"] == 2 and s["duplicate_rows"] == 1
    assert s["total_clean_revenue"] == 130.9


def test_typing_edge_cases(spark):
    # Made-up raw lines with blank, textual and malformed values.
    rows = [
        (1, " 5001 ", "abc ", None, 3, dt.datetime(2010, 12, 1, 8, 0), float("nan"), " 20417.0 ", None),
        (2, "5002", "ABC", "x", 1, None, 1.0, "nan", " Spain "),
        (3, "c5003", "ABC", "x", 1, dt.datetime(2010, 12, 1, 8, 0), 1.0, "   ", "Spain"),
        (4, "5004", "ABC", "x", 1, dt.datetime(2010, 12, 1, 8, 0), 1.0, "TEST-7", "Spain"),
    ]
    typed = typed_extract(spark.createDataFrame(rows, SHEET_2010_2011_SCHEMA), "Year 2010-2011", 1)
    out = cleaning.quality_flags(typed).orderBy("line_no").collect()
    assert out[0]["invoice_id"] == "5001" and out[0]["stock_code"] == "abc"
    assert out[0]["description"] == "" and out[0]["country"] == "Unknown"
    assert out[0]["unit_price"] is None and out[0]["customer_id"] == "20417"
    assert out[1]["customer_id"] is None and out[1]["country"] == "Spain" and not out[1]["is_valid_date"]
    assert out[2]["customer_id"] is None and not out[2]["is_cancelled"]
    assert out[3]["customer_id"] == "TEST-7"


def test_text_times(spark):
    rows = [(i, "1", "A", "d", 1, t, 1.0, 1.0, "UK") for i, t in enumerate(
        ["2010-02-28 10:00:00", "2010-02-30 10:00:00", "N/A", "", None, "31/12/2010 25:61", " 2010-03-01 00:00:00 "])]
    typed = typed_extract(spark.createDataFrame(rows, SHEET_2009_2010_SCHEMA), "Year 2009-2010", 0)
    got = [r["transaction_date"] for r in typed.orderBy("line_no").collect()]
    assert got == [dt.datetime(2010, 2, 28, 10), None, None, None, None, None, dt.datetime(2010, 3, 1)]


def test_duplicates_follow_input_order_across_extracts(spark):
    a = typed_extract(
        spark.createDataFrame([(5, "1", "A", "d", 1, "2010-12-01 08:00:00", 1.0, 7.0, "UK")], SHEET_2009_2010_SCHEMA), "Year 2009-2010", 0
    )
    b = typed_extract(
        spark.createDataFrame([(1, "1", "A", "d", 1, dt.datetime(2010, 12, 1, 8), 1.0, "7", "UK")], SHEET_2010_2011_SCHEMA), "Year 2010-2011", 1
    )
    flags = cleaning.flag_duplicates(a.unionByName(b)).select("sheet_source", "is_duplicate").collect()
    assert {r["sheet_source"]: r["is_duplicate"] for r in flags} == {"Year 2009-2010": False, "Year 2010-2011": True}


def test_pseudonyms_in_first_appearance_order(spark):
    rows = [(i + 1, "9", "A", "d", 1, "2010-01-01 00:00:00", 1.0, float(c), "UK") for i, c in enumerate([30, 10, 30, 20])]
    clean = cleaning.clean_transactions(cleaning.annotate_lines(typed_extract(spark.createDataFrame(rows, SHEET_2009_2010_SCHEMA), "s", 0)))
    got = {r["customer_id"]: r["pseudonym"] for r in cleaning.pseudonymize_customers(clean).collect()}
    assert got == {"30": "CUST_000001", "10": "CUST_000002", "20": "CUST_000003"}


def test_lines_are_dealt_out_once_and_only_clean_ones_where_others_are_not_asked_for(spark, data_root, capsys):
    validate_extracts(spark, os.path.join(data_root, "sf0.001"), write=False).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.rindex("Filter")


def test_conditions_do_not_type_values_again(spark, out_dir):
    # made-up line
    row = (1, " 489434 ", "85048", "LIGHT", 12, "2009-12-01 07:45:00", 6.95, 13085.0, "United Kingdom")
    spark.createDataFrame([row], SHEET_2009_2010_SCHEMA).write.parquet(f"{out_dir}/raw")
    typed = typed_extract(spark.read.parquet(f"{out_dir}/raw"), "Year 2009-2010", 0)
    clean = typed.where("customer_id = '13085' and invoice_id = '489434' and transaction_date > timestamp_ntz'2009-12-01 00:00:00'")
    assert clean.count() == 1
    filters = [line.lower() for line in clean._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("trim(" in f or "cast(" in f for f in filters)


def test_pseudonymized_lines_stay_where_they_are(spark, data_root, monkeypatch):
    plans = []

    def write(df, path, **options):
        plans.append((df._jdf.queryExecution().executedPlan().toString(), options.get("gathered", False)))
        return write_table(df, path, **options)

    monkeypatch.setattr(jobs, "write_table", write)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the pseudonyms were many
    try:
        sent = jobs.pseudonymized_clean_lines(spark, os.path.join(data_root, "sf0.001"))
        assert "SortMergeJoin" not in plans[-1][0] and plans[-1][1]
        monkeypatch.setattr(jobs, "MAX_NAMES_SENT", 1)
        joined = jobs.pseudonymized_clean_lines(spark, os.path.join(data_root, "sf0.001"))
        assert "SortMergeJoin" in plans[-1][0] and not plans[-1][1]
        assert sent.count() > 0 and sent.exceptAll(joined).count() == 0 and joined.exceptAll(sent).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
