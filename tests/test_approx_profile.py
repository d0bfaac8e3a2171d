"""Approximate jobs stay within their stated error; the column profile matches pandas."""

import os

import numpy as np
import pandas as pd

from retentio.plans import cleaning, decisions
from retentio.sources.tables import score_snapshot


def test_approx_quality_summary_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    approx = cleaning.approx_quality_summary(spark, data_dir).collect()[0]
    exact = cleaning.quality_summary(spark, data_dir).collect()[0]
    assert approx["final_clean_row_count"] == exact["final_clean_row_count"]
    assert approx["total_clean_revenue"] == exact["total_clean_revenue"]
    for a, e in (("approx_customers", "unique_customers"), ("approx_invoices", "unique_invoices"), ("approx_products", "unique_products")):
        assert abs(approx[a] - exact[e]) <= 0.05 * exact[e]


def test_approx_thresholds_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = decisions.approx_segment_thresholds(spark, data_dir).collect()[0]
    snap = score_snapshot(spark, data_dir).toPandas()
    for col, q, name in (("clv_expected_90d", 0.75, "high_clv_threshold"), ("clv_expected_90d", 0.25, "low_clv_threshold"), ("total_revenue", 0.5, "median_revenue")):
        values = np.sort(snap[col].dropna().to_numpy())
        n = len(values)
        assert got[name] in set(values)
        lo = np.searchsorted(values, got[name], side="left")
        hi = np.searchsorted(values, got[name], side="right")
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    assert got["low_clv_threshold"] <= got["high_clv_threshold"]


def test_profile_matches_pandas(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    typed = cleaning.typed_lines(spark, data_dir).select("quantity", "unit_price", "customer_id").toPandas()
    prof = {r["column_name"]: r for r in cleaning.profile_columns(spark, data_dir).collect()}
    for col in ("quantity", "unit_price"):
        s = pd.to_numeric(typed[col]).dropna().astype(float)
        r = prof[col]
        assert r["non_null"] == len(s)
        assert np.isclose(r["mean"], s.mean()) and np.isclose(r["stddev"], s.std())
        assert [r["min"], r["p25"], r["p50"], r["p75"], r["max"]] == list(s.quantile([0.0, 0.25, 0.5, 0.75, 1.0]))
    assert prof["customer_id"]["non_null"] == typed["customer_id"].notna().sum()
    assert prof["customer_id"]["mean"] is None
