"""Merge-by-key jobs: repeated loads change nothing and rolled-forward tables equal a rebuild."""

import os

from pyspark.sql import functions as F

from retentio.operators.merge import merge_by_key, possible_matches, read_current
from retentio.operators.partitions import partition_folders
from retentio.plans import cleaning, features, scoring


def test_merge_by_key_is_idempotent(spark, out_dir):
    table = os.path.join(out_dir, "t")
    a = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    b = spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string")
    merge_by_key(spark, a, table, ["k"])
    merge_by_key(spark, b, table, ["k"])
    merge_by_key(spark, b, table, ["k"])
    assert sorted(tuple(r) for r in read_current(spark, table).collect()) == [(1, "a"), (2, "B"), (3, "c")]


def test_merge_clean_lines_equals_validation(spark, data_root, out_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    merged = cleaning.merge_clean_lines(spark, data_dir, table_dir=out_dir)
    batch = cleaning.validate_extracts(spark, data_dir, write=False)
    assert merged.exceptAll(batch).count() == 0 and batch.exceptAll(merged).count() == 0


def test_upsert_features_equals_rebuild(spark, data_root, out_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    rolled = features.upsert_customer_features(spark, data_dir, table_dir=out_dir)
    again = features.upsert_customer_features(spark, data_dir, table_dir=out_dir)
    rebuilt = features.features_at(spark, data_dir, features.LATER_CUTOFF)
    assert rolled.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(rolled).count() == 0
    assert again.exceptAll(rolled).count() == 0 and rolled.exceptAll(again).count() == 0


def test_latest_scores_table(spark, data_root, out_dir):
    data_dir = os.path.join(data_root, "odd")
    current = scoring.upsert_latest_scores(spark, data_dir, table_dir=out_dir)
    scores = spark.read.parquet(os.path.join(data_dir, "customer_scores.parquet"))
    expected = scores.groupBy("customer_id").agg(F.max(F.struct("snapshot_date", "score_id")).alias("m")).select("customer_id", "m.score_id")
    got = current.select("customer_id", "score_id")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert current.count() == current.select("customer_id").distinct().count()


def test_rolling_forward_reads_no_older_line(spark, data_root, out_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    clean = cleaning.validated_clean_lines(spark, data_dir, out_dir)
    features.feature_table(spark, out_dir, "2010-12-09", clean)
    newer = clean.where("transaction_date > timestamp_ntz'2010-12-09 00:00:00'")
    rolled = features.feature_table(spark, out_dir, "2011-03-09", newer)
    rebuilt = features.features_at(spark, data_dir, "2011-03-09", clean)
    assert rolled.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(rolled).count() == 0


# Invoice lines made up for these tests.
def _lines(spark, *rows):
    schema = (
        "sheet_source string, line_no long, invoice_id string, stock_code string, description string, quantity long, "
        "unit_price double, transaction_date string, customer_id string, country string, source_index int"
    )
    filled = [("Year 2010-2011", no, "500", code, "", qty, price, "2011-01-05 10:00:00", "7", "France", 1) for no, code, qty, price in rows]
    return spark.createDataFrame(filled, schema).withColumn("transaction_date", F.col("transaction_date").cast("timestamp_ntz"))


def test_delivery_corrects_and_withdraws_lines(spark, out_dir):
    def numbers(table):
        return sorted(r["line_no"] for r in table.collect())

    # 2 repeats 1, and 4 has no price yet
    first = _lines(spark, (1, "10001", 2, 1.5), (2, "10001", 2, 1.5), (3, "10002", 1, 4.0), (4, "10003", 1, None))
    assert numbers(cleaning.load_lines(spark, out_dir, first)) == [1, 3]
    # 3 becomes a return and leaves, 4 gets a price and enters, 1 is withdrawn, so 2 is no longer a repeat
    second = _lines(spark, (3, "10002", -1, 4.0), (4, "10003", 1, 2.0))
    gone = first.where("line_no = 1")
    assert numbers(cleaning.load_lines(spark, out_dir, second, gone)) == [2, 4]
    assert numbers(cleaning.load_lines(spark, out_dir, second, gone)) == [2, 4]


def test_saved_clean_table_is_not_validated_again(spark, data_root, out_dir):
    validated = cleaning.validate_extracts(spark, os.path.join(data_root, "sf0.001"), out_dir=out_dir)
    # the folder holds no extracts, so this can only come from the saved table
    saved = cleaning.clean_lines(spark, out_dir).select(*cleaning.CLEAN_COLUMNS)
    assert saved.exceptAll(validated).count() == 0 and validated.exceptAll(saved).count() == 0
    assert features.customer_spend(spark, out_dir).count() == 24


def test_a_delivery_leaves_the_files_of_other_months_alone(spark, data_root, out_dir):
    lines = cleaning.typed_lines(spark, os.path.join(data_root, "sf0.001"))
    cleaning.load_lines(spark, out_dir, lines)
    _, before = partition_folders(spark, f"{out_dir}/clean_transactions")
    one = cleaning.saved_clean_lines(spark, out_dir).where("invoice_month = '2011-03'").limit(1).select(*cleaning.LINE_KEY)
    table = cleaning.load_lines(spark, out_dir, lines.join(one, cleaning.LINE_KEY, "left_semi").withColumn("unit_price", F.lit(7.25)))
    _, after = partition_folders(spark, f"{out_dir}/clean_transactions")
    assert before.keys() == after.keys() and {m for m in after if after[m] != before[m]} == {"2011-03"}
    assert table.join(one, cleaning.LINE_KEY).first().unit_price == 7.25
    # other jobs read the merged table
    assert cleaning.clean_lines(spark, out_dir).count() == table.count()


def test_a_repeated_delivery_writes_nothing(spark, out_dir):
    lines = _lines(spark, (1, "10001", 2, 1.5), (2, "10001", 2, 1.5), (3, "10002", 1, None))
    cleaning.load_lines(spark, out_dir, lines)
    stored = [partition_folders(spark, f"{out_dir}/{table}") for table in ("lines", "clean_transactions")]
    assert cleaning.load_lines(spark, out_dir, lines).count() == 1
    assert [partition_folders(spark, f"{out_dir}/{table}") for table in ("lines", "clean_transactions")] == stored


def test_only_lines_like_a_changed_one_are_judged_again(spark, out_dir, monkeypatch):
    # 2 repeats 1, and 5 repeats 4
    first = _lines(spark, (1, "10001", 2, 1.5), (2, "10001", 2, 1.5), (3, "10002", 1, 4.0), (4, "10003", 1, 3.0), (5, "10003", 1, 3.0), (6, "10004", 1, 2.0))
    cleaning.load_lines(spark, out_dir, first)
    judged, flag = [], cleaning.ops.flag_duplicates
    monkeypatch.setattr(cleaning.ops, "flag_duplicates", lambda lines: judged.append(lines) or flag(lines))
    # 1 gets the content of 3, which so repeats it, and 2 no longer repeats a line
    table = cleaning.load_lines(spark, out_dir, _lines(spark, (1, "10002", 1, 4.0)))
    assert sorted(r.line_no for r in table.collect()) == [1, 2, 4, 6]
    assert sorted(r.line_no for r in judged[-1].collect()) == [1, 2, 3]


def test_rows_with_given_keys_are_found_without_moving_the_others(spark):
    rows = spark.range(5000).select(F.concat(F.lit("k"), F.col("id") % 50).alias("name"), F.col("id").alias("no"))
    keys = rows.where("no % 1000 = 3")
    found = possible_matches(rows, keys, ["name", "no"])
    # the only shuffle is that of the keys
    assert found._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1
    assert {3, 1003, 2003, 3003, 4003} <= {r.no for r in found.collect()} and found.count() < 10
    assert possible_matches(rows, keys.limit(0), ["name", "no"]).count() == 0


def test_a_delivery_moves_only_the_stored_lines_it_can_replace(spark, out_dir, monkeypatch):
    first = _lines(spark, *[(n, str(10000 + n), 1, 2.0) for n in range(200)]).withColumn("month", F.lit("2011-01"))
    moved, join = [], type(first).join
    monkeypatch.setattr(type(first), "join", lambda self, other, *a, **k: moved.append(other) or join(self, other, *a, **k))
    changes = cleaning._changes(first, first.where("line_no = 7").withColumn("unit_price", F.lit(3.0)), None)
    assert [r.changed for r in changes.collect()].count(True) >= 1
    assert "old_state" in moved[-1].columns and moved[-1].count() < 5


def test_customers_are_worked_out_from_lines_without_texts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    lines = cleaning.purchase_lines(spark, data_dir)
    whole = cleaning.clean_lines(spark, data_dir).select(*lines.columns)
    assert "description" not in lines.columns
    assert lines.exceptAll(whole).count() == 0 and whole.exceptAll(lines).count() == 0
