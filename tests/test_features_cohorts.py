"""Customer features and cohorts on small hand-made histories."""

import datetime as dt

from pyspark.sql import functions as F

from retentio.operators import cohorts, features
from retentio.operators.cleaning import line_revenue


def _lines(spark, rows):
    schema = "customer_id string, invoice_id string, transaction_date timestamp_ntz, stock_code string, quantity long, unit_price double"
    df = spark.createDataFrame(rows, schema)
    return line_revenue(df).withColumns(
        {"source_index": F.lit(0), "line_no": F.monotonically_increasing_id(), "country": F.lit("UK"), "sheet_source": F.lit("s")}
    )


def test_features_at_cutoff(spark):
    d = dt.datetime
    rows = [
        ("C1", "INV1", d(2010, 1, 15), "P1", 2, 10.0),
        ("C1", "INV2", d(2010, 3, 20), "P2", 1, 20.0),
        ("C1", "INV3", d(2011, 2, 10), "P3", 3, 15.0),
        ("C2", "INV4", d(2010, 5, 10), "P4", 5, 4.0),
        ("C2", "INV5", d(2010, 5, 10), "P5", 2, 5.0),
        ("C3", "INV6", d(2011, 5, 15), "P6", 1, 50.0),
    ]
    clean = _lines(spark, rows)
    train, hold = features.temporal_split(clean, "2010-12-09")
    assert train.count() == 4 and hold.count() == 2
    feats = {r["customer_id"]: r for r in features.customer_features(clean, "2010-12-09").collect()}
    assert set(feats) == {"C1", "C2"}
    c1, c2 = feats["C1"], feats["C2"]
    assert (c1["total_orders"], c1["frequency"], c1["total_revenue"]) == (2, 1, 40.0)
    assert (c2["total_orders"], c2["frequency"], c2["total_revenue"]) == (2, 0, 30.0)
    assert (c1["customer_tenure_days"], c1["recency_days"], c1["monetary_value"]) == (328.0, 64.0, 20.0)
    assert c2["monetary_value"] == 0.0
    for r in feats.values():
        assert r["frequency"] <= r["total_orders"] - 1 and r["recency_days"] <= r["customer_tenure_days"]


def test_cohort_retention(spark):
    d = dt.datetime
    visits = {"C1": [d(2010, 1, 10), d(2010, 2, 12), d(2010, 3, 14)], "C2": [d(2010, 1, 20), d(2010, 2, 18)],
              "C3": [d(2010, 1, 25)], "C4": [d(2010, 2, 5), d(2010, 3, 22)], "C5": [d(2010, 2, 28)]}
    rows = [(c, f"{c}-{i}", t, "P", 1, 100.0) for c, ts in visits.items() for i, t in enumerate(ts)]
    summary = {(r["cohort_month"], r["cohort_period"]): r for r in cohorts.cohort_summary(_lines(spark, rows)).collect()}
    assert [summary[("2010-01", p)]["retention_rate"] for p in range(3)] == [1.0, 0.6667, 0.3333]
    assert [summary[("2010-02", p)]["retention_rate"] for p in range(2)] == [1.0, 0.5]
    assert summary[("2010-01", 0)]["cohort_size"] == 3 and summary[("2010-02", 0)]["cohort_size"] == 2
    stab = cohorts.cohort_stability(cohorts.cohort_summary(_lines(spark, rows))).collect()[0]
    assert stab["total_cohorts"] == 2 and abs(stab["avg_period_1_retention"] - 0.58335) < 1e-4
    matrix = cohorts.retention_matrix(cohorts.cohort_summary(_lines(spark, rows))).where("cohort_month = '2010-02'").collect()[0]
    assert matrix["period_1"] == 0.5 and matrix["period_2"] is None
