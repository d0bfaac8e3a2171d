"""Stored tables as inputs of later jobs, and the jobs that bring them up to date."""

import csv
import io
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from retentio.operators import cleaning as cleaning_ops
from retentio.operators import features as feature_ops
from retentio.plans import cleaning, features, models, monitoring, reports, scoring
from retentio.sources.csv_records import FIELDS, parse_records
from retentio.sources.tables import model_params


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def clean_of(lines):
    return cleaning_ops.clean_transactions(cleaning_ops.annotate_lines(lines))


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_reports_and_monitoring_run_on_what_scoring_left(spark, data_dir, out_dir):
    cleaning.load_lines(spark, out_dir, cleaning.typed_lines(spark, data_dir))
    fitted = {(r.model, r.param): r.value for r in models.fit_models(spark, out_dir, out_dir=out_dir).collect()}
    assert {(r.model, r.param): r.value for r in model_params(spark, out_dir).collect()} == fitted
    for table in ("contact_channels", "campaign_scenarios"):
        spark.read.parquet(f"{data_dir}/{table}.parquet").write.parquet(f"{out_dir}/{table}.parquet")
    first = scoring.score_customers_at(spark, out_dir, "2010-12-09", store_dir=out_dir).toPandas().set_index("customer_id")
    later = scoring.score_customers_at(spark, out_dir, "2011-12-09", store_dir=out_dir)
    best = reports.top_customers(spark, out_dir, k=5).toPandas()
    assert best.clv_expected_90d.tolist() == first.clv_expected_90d.nlargest(5).tolist()
    alive = scoring.p_alive(spark, out_dir).toPandas().set_index("customer_id").p_alive
    assert (alive - first.p_alive).abs().max() < 1e-3
    drift = {r.metric: r.psi for r in monitoring.drift_report(spark, out_dir, out_dir=f"{out_dir}/drift").collect()}
    assert drift["overall"] == max(drift.values()) > 0
    assert reports.portfolio_kpis(spark, out_dir, "2011-12-09").first().customers == later.count()


def test_new_lines_reach_later_scorings(spark, data_dir, out_dir):
    for table in ("sheet_2009_2010", "sheet_2010_2011", "contact_channels"):
        spark.read.parquet(f"{data_dir}/{table}.parquet").where("line_no % 2 = 0" if "sheet" in table else "true").write.parquet(f"{out_dir}/in/{table}.parquet")
    half = scoring.score_customers_at(spark, f"{out_dir}/in", "2010-12-09", store_dir=f"{out_dir}/store").agg(F.sum("total_revenue")).first()[0]
    for table in ("sheet_2009_2010", "sheet_2010_2011"):
        spark.read.parquet(f"{data_dir}/{table}.parquet").where("line_no % 2 = 1").write.mode("append").parquet(f"{out_dir}/in/{table}.parquet")
    whole = scoring.score_customers_at(spark, f"{out_dir}/in", "2010-12-09", store_dir=f"{out_dir}/store").agg(F.sum("total_revenue")).first()[0]
    built = features.features_at(spark, data_dir, "2010-12-09").agg(F.sum("total_revenue")).first()[0]
    assert half < whole == pytest.approx(built)


def test_restated_features_equal_those_of_corrected_extracts(spark, data_dir, out_dir):
    got = features.restate_customer_features(spark, data_dir, store_dir=out_dir).toPandas().set_index("customer_id").sort_index()
    deliveries = spark.read.parquet(f"{data_dir}/redelivery_2010_2011.parquet")
    latest = deliveries.toPandas().sort_values("delivery_no").drop_duplicates("line_no", keep="last")
    old = spark.read.parquet(f"{data_dir}/sheet_2010_2011.parquet")
    new = deliveries.where(F.col("delivery_no").isin(latest.delivery_no[~latest.withdrawn].tolist())).select(*old.columns)
    old.where(~F.col("line_no").isin(latest.line_no.tolist())).unionByName(new).write.parquet(f"{out_dir}/in/sheet_2010_2011.parquet")
    spark.read.parquet(f"{data_dir}/sheet_2009_2010.parquet").write.parquet(f"{out_dir}/in/sheet_2009_2010.parquet")
    before, after = (features.features_at(spark, d, "2011-12-09").toPandas().set_index("customer_id").sort_index() for d in (data_dir, f"{out_dir}/in"))
    pd.testing.assert_frame_equal(got.loc[after.index, after.columns], after, check_dtype=False)
    rows = lambda t: {i: tuple(map(str, r)) for i, r in zip(t.index, t.itertuples(index=False))}
    b, a = rows(before), rows(after)
    want = {c: "new" if c not in b else "gone" if c not in a else "same" if a[c] == b[c] else "changed" for c in a.keys() | b.keys()}
    assert got.change.to_dict() == want and "changed" in want.values()

    again = features.restate_customer_features(spark, data_dir, store_dir=out_dir).toPandas()
    assert set(again.change) == {"same"}
    current = features.current_features(spark, out_dir)
    assert current.count() == len(after) == current.select("customer_id").distinct().count()


def test_portfolio_report_follows_from_its_stored_snapshots(spark, data_dir, out_dir):
    cutoffs = ("2010-12-09", "2011-06-09")
    got = {str(r.cutoff_date): r for r in monitoring.quarterly_portfolio_report(spark, data_dir, cutoffs, out_dir=out_dir).collect()}
    clean = clean_of(cleaning.typed_lines(spark, data_dir)).toPandas()
    scores = spark.read.parquet(f"{out_dir}/customer_scores.parquet").toPandas()
    for cutoff in cutoffs:
        lines = clean[clean.transaction_date <= cutoff]
        own = scores[scores.snapshot_date.astype(str) == cutoff]
        row = got[cutoff]
        assert (row.clean_transactions, row.total_revenue, row.customers) == (len(lines), lines.revenue.sum(), lines.customer_id.nunique())
        assert len(own) == row.customers and row.high_risk_customers == (own.inactivity_prob_90d >= 0.6).sum()
        assert row.mean_p_alive == pytest.approx(own.p_alive.mean()) and row.mean_clv_90d == pytest.approx(own.clv_expected_90d.mean())
    assert got[cutoffs[0]].max_feature_psi is None and got[cutoffs[1]].max_feature_psi > 0
    frozen = scoring.score_with_frozen_models(spark, data_dir, cutoffs[1], out_dir=f"{out_dir}/frozen", params_dir=out_dir)
    assert frozen.agg(F.avg("clv_expected_90d")).first()[0] == pytest.approx(got[cutoffs[1]].mean_clv_90d)


# Records made up for the test.
RECORDS = {
    "1,a,plain,2,2011-12-10 10:00:00,1.5,20017,France": None,
    '2,"a","with, comma and ""quotes""",-3,,.5,,': None,
    '3,a,6" wide, 4 ,x, 12. ,1,': None,
    "4,a,b,2,c,1.5,d": "not 8 fields",
    "5,a,b,2,c,1.5,d,e,f": "not 8 fields",
    "": "not 8 fields",
    '6,a,"open,2,c,1.5,d,e': "a quote stays open",
    '7,a,"' + "long ""text"" " * 3000 + '",1,c,1,d,e': None,
    "8,a,b,2.5,c,1.5,d,e": "quantity is no whole number",
    '9,a,b,2,c,"2,55",d,e': "price is no number",
}


def test_records_are_read_like_any_csv(spark):
    table = spark.createDataFrame([*enumerate(RECORDS), (99, ",".join(FIELDS))], "record_no long, record string")
    got = {r.record_no: r for r in parse_records(table).collect()}
    assert len(got) == len(RECORDS)
    for number, (record, reason) in enumerate(RECORDS.items()):
        fields = [None] * 8 if reason else [f or None for f in next(csv.reader(io.StringIO(record)))]
        assert got[number].reason == reason and [got[number][name] for name in FIELDS] == fields


def test_csv_extract_is_cleaned_with_the_earlier_ones(spark, data_dir, out_dir):
    result = cleaning.load_csv_extract(spark, data_dir, store_dir=out_dir)
    # the text is parsed once, not again for each step that uses the fields
    assert "regexp_extract_all" not in result._jdf.queryExecution().optimizedPlan().toString()
    got = result.toPandas().set_index("record_no")
    table = cleaning.clean_lines(spark, out_dir).select(*cleaning.CLEAN_COLUMNS)
    parsed = parse_records(spark.read.parquet(f"{data_dir}/sheet_2011_12_csv.parquet"))
    typed = cleaning.typed_extract(parsed.where("reason is null").withColumnRenamed("record_no", "line_no"), "December 2011", 2)
    want = clean_of(cleaning.typed_lines(spark, data_dir).unionByName(typed)).select(*cleaning.CLEAN_COLUMNS)
    assert same_rows(table, want)
    own = want.where("sheet_source = 'December 2011'").toPandas().set_index("line_no")
    assert set(got.index[got.status == "clean"]) == set(own.index) and got.revenue.dropna().to_dict() == own.revenue.to_dict()
    assert set(got.index[got.status == "rejected"]) == {r.record_no for r in parsed.where("reason is not null").collect()}
    cleaning.load_csv_extract(spark, data_dir, store_dir=out_dir)
    assert same_rows(cleaning.clean_lines(spark, out_dir).select(*cleaning.CLEAN_COLUMNS), want)
