"""Jobs against values worked out by hand or in plain Python."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from retentio.operators import cohorts, decisions, features, inactivity, purchase, reports, spend
from retentio.plans import scoring
from retentio.sources.tables import model_params

CUTOFF = dt.date(2010, 12, 9)


def test_rfm_segments_of_all_score_combinations(spark):
    def label(r, f, m):
        if r >= 4 and f >= 4 and m >= 4:
            return "Champions"
        if r >= 3:
            return "Loyal Customers" if f >= 3 else "Recent / New Customers" if r >= 4 else "Promising / Potential"
        if f >= 3 and m >= 3:
            return "Can't Lose Them"
        return "At Risk" if f >= 2 else "Hibernating" if m >= 3 else "Lost / Dormant"

    combos = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    got = features.rfm_segments(spark.createDataFrame(combos, "r_score int, f_score int, m_score int")).collect()
    assert {tuple(r)[:3]: r.rfm_segment for r in got} == {c: label(*c) for c in combos}


def test_spend_independence_matches_pandas(spark):
    rng = np.random.default_rng(8)
    table = pd.DataFrame({"frequency": rng.integers(0, 6, 60), "monetary_value": rng.gamma(2, 30, 60).round(0)})
    got = spend.spend_independence(spark.createDataFrame(table)).first()
    kept = table[(table.frequency > 0) & (table.monetary_value > 0)]
    n = len(kept)
    pearson = kept.frequency.corr(kept.monetary_value)
    spearman = kept.frequency.rank().corr(kept.monetary_value.rank())

    def p_value(r):  # both tails of the t distribution, by the trapezoidal rule
        x = np.linspace(0, abs(r) * math.sqrt((n - 2) / (1 - r * r)), 200_001)
        density = np.exp(math.lgamma((n - 1) / 2) - math.lgamma((n - 2) / 2)) / math.sqrt((n - 2) * math.pi) * (1 + x * x / (n - 2)) ** (-(n - 1) / 2)
        return 1 - 2 * np.trapezoid(density, x)

    assert (got.num_repeat_customers, got.pearson_r, got.spearman_r) == (n, round(pearson, 4), round(spearman, 4))
    assert got.pearson_p_value == pytest.approx(p_value(pearson), abs=1e-4) and got.spearman_p_value == pytest.approx(p_value(spearman), abs=1e-4)
    assert got.assumption_holds == (abs(pearson) < 0.2)


def test_survival_curve_steps(spark):
    steps = [(0.5, 0.95), (1.0, 0.9), (90.0, 0.6), (90.5, 0.55), (364.9, 0.2), (400.0, 0.1)]
    got = inactivity.survival_curve(spark.createDataFrame(steps, "duration double, survival double"), {"lambda": 200.0, "rho": 1.3}).collect()
    days = np.linspace(1, 365, 100)
    assert [r.timeline_days for r in got] == pytest.approx(days.tolist())
    assert [r.kaplan_meier_survival for r in got] == [min(s for d, s in steps if d <= day) for day in days]
    assert [r.weibull_survival for r in got] == pytest.approx(np.exp(-((days / 200) ** 1.3)).tolist(), abs=5.1e-5)


def test_segment_mix_and_revenue_matrix(spark):
    rows = spark.createDataFrame([("Dormant",), ("Dormant",), ("Growing Customer",)], "action_segment string")
    mix = {r.action_segment: (r.customers, r.share, r.default_action, r.priority) for r in decisions.segment_mix(rows).collect()}
    assert mix == {"Dormant": (2, 0.6667, "NO_ACTION", "LOW"), "Growing Customer": (1, 0.3333, "UPSELL", "MEDIUM")}
    summary = spark.createDataFrame([("2010-01", 0, 10.5), ("2010-01", 3, 4.0), ("2010-02", 24, 1.0)], "cohort_month string, cohort_period int, total_revenue double")
    matrix = {r[0]: list(r)[1:] for r in cohorts.revenue_matrix(summary).collect()}
    assert matrix == {"2010-01": [10.5, 0.0, 0.0, 4.0] + [0.0] * 21, "2010-02": [0.0] * 24 + [1.0]}


def test_action_queue_order_and_filters(spark):
    rows = [("a", "LOW", 90.0, "X"), ("b", "HIGH", None, "X"), ("c", "HIGH", 5.0, "Y"), ("d", "MEDIUM", 7.0, "X"), ("e", "HIGH", 5.0, "X"), ("f", "MEDIUM", 8.0, "Y")]
    actions = spark.createDataFrame(
        [(c, "S", action, p, "email", 1.0, v, 0.05) for c, p, v, action in rows],
        "customer_id string, action_segment string, nba_recommended_action string, nba_priority string, nba_channel string, clv_expected_90d double, "
        "nba_expected_incremental_value double, nba_estimated_cost double",
    )
    order = lambda **options: [(r.position, r.customer_id) for r in reports.action_queue(actions, **options).orderBy("position").collect()]
    assert order() == list(enumerate("cebfda", 1))
    assert order(n=2) == [(1, "c"), (2, "e")]
    assert order(priorities=["HIGH", "LOW"], action_types=["X"]) == [(1, "e"), (2, "b"), (3, "a")]


def test_profile_view_keeps_customers_without_lines(spark):
    found = spark.createDataFrame([("a", "S", "LOW", 1.0), ("b", "T", "HIGH", 2.0)], "customer_id string, action_segment string, risk_label string, clv_expected_90d double")
    actions = spark.createDataFrame([("a", "X", "sms"), ("b", "Y", "email"), ("z", "Y", "email")], "customer_id string, nba_recommended_action string, nba_channel string")
    recent = spark.createDataFrame([("a", 1, "i2", "p", 3.0), ("a", 2, "i1", "q", 4.0)], "customer_id string, rank int, invoice_id string, stock_code string, revenue double")
    view = reports.customer_profile_view(found, actions, recent.selectExpr("*", "timestamp_ntz'2010-01-01' as transaction_date"))
    got = sorted(tuple(view.select("customer_id", "nba_channel", "rank", "invoice_id", "revenue").toPandas().astype(object).where(lambda t: t.notna(), None).itertuples(index=False, name=None)), key=str)
    assert got == [("a", "sms", 1, "i2", 3.0), ("a", "sms", 2, "i1", 4.0), ("b", "email", None, None, None)]


class Scorer:
    """The scores of one customer, straight from the formulas."""

    def __init__(self, params: pd.DataFrame, mean_basket: float):
        self.of = {m: dict(zip(rows.param, rows.value)) for m, rows in params.groupby("model")}
        self.mean_basket = mean_basket

    def odds(self, c) -> float:
        r, alpha, a, b = (self.of["bgnbd"][k] for k in ("r", "alpha", "a", "b"))
        x, total = c.frequency, c.customer_tenure_days
        return a / (b + x - 1) * ((alpha + total) / (alpha + c.recency_days)) ** (r + x) if x > 0 else 0.0

    def purchases(self, c, days: float) -> float:
        r, alpha, a, b = (self.of["bgnbd"][k] for k in ("r", "alpha", "a", "b"))
        x, total = c.frequency, c.customer_tenure_days
        z = days / (alpha + total + days)
        term = series = 1.0
        for k in range(100_000):
            term *= (a + b - 1 - r + k) * (a - 1 + k) / ((a + b + x - 1 + k) * (k + 1)) * z
            series += term
            if abs(term) < 1e-17:
                break
        return (a + b + x - 1) / (a - 1) * (1 - (1 - z) ** (a - 1) * series) / (1 + self.odds(c))

    def basket(self, c) -> float:
        p, q, v = (self.of["gamma_gamma"][k] for k in "pqv")
        if c.frequency > 0 and c.monetary_value > 0:
            return max(1.0, p * (v + c.frequency * c.monetary_value) / (p * c.frequency + q - 1))
        observed = self.mean_basket if pd.isna(c.average_order_value) else c.average_order_value
        return max(1.0, 0.7 * observed + 0.3 * self.mean_basket)

    def risk(self, c, days: float) -> float:
        scale, shape = self.of["weibull"]["lambda"], self.of["weibull"]["rho"]
        survival = lambda t: math.exp(-((t / scale) ** shape))
        age = max(0.1, c.customer_tenure_days)
        return 1.0 if c.days_since_last_purchase >= 90 else 1 - min(1.0, survival(age + days) / max(survival(age), 1e-8))

    def check(self, c, got) -> None:
        assert got.p_alive == pytest.approx(1 / (1 + self.odds(c)), abs=5.1e-5)
        assert got.exp_purchases_90d == pytest.approx(self.purchases(c, 90), abs=5.1e-4)
        assert got.exp_avg_monetary == pytest.approx(self.basket(c), abs=5.1e-3)
        assert got.clv_expected_90d == pytest.approx(max(0.0, got.exp_purchases_90d) * got.exp_avg_monetary * 1.01**-1.5, abs=5.1e-3)
        assert got.inactivity_prob_90d == pytest.approx(self.risk(c, 90), abs=5.1e-5)


def mean_basket(customers: pd.DataFrame) -> float:
    return customers.monetary_value[(customers.frequency > 0) & (customers.monetary_value > 0)].mean()


def saved_snapshot(data_dir) -> pd.DataFrame:
    scores = pd.read_parquet(f"{data_dir}/customer_scores.parquet")
    scores = scores[pd.to_datetime(scores.snapshot_date).dt.date == CUTOFF]
    return scores.sort_values("score_id").drop_duplicates("customer_id", keep="last").set_index("customer_id", drop=False)


def test_expected_values_follow_the_formulas(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    saved = saved_snapshot(data_dir)
    scorer = Scorer(model_params(spark, data_dir, str(CUTOFF)).toPandas(), mean_basket(saved))
    got = scoring.clv_expected(spark, data_dir).toPandas()
    assert set(got.customer_id) == set(saved.index)
    for row in got.itertuples():
        c = saved.loc[row.customer_id]
        for days in (30, 90, 180, 365):
            value = max(0.0, round(scorer.purchases(c, days), 3)) * round(scorer.basket(c), 2) * 1.01 ** (-days / 60)
            # a last digit of the purchases may round the other way
            assert getattr(row, f"clv_expected_{days}d") == pytest.approx(value, abs=0.001 * scorer.basket(c) + 0.01)


def test_edited_customers_are_scored_as_if_saved_so(spark, data_root, out_dir):
    data_dir = f"{data_root}/sf0.001"
    customers = saved_snapshot(data_dir)
    edits = pd.read_parquet(f"{data_dir}/customer_overrides.parquet").sort_values(["requested_at", "override_id"]).drop_duplicates("customer_id", keep="last")
    edits = edits[edits.customer_id.isin(customers.index)].set_index("customer_id")
    for field in scoring.OVERRIDE_FIELDS:
        given = edits[field].dropna()
        customers.loc[given.index, field] = given.astype(customers[field].dtype)
    customers["customer_tenure_days"] = pd.concat([customers.customer_tenure_days, customers.recency_days, customers.days_since_last_purchase + 1], axis=1).max(axis=1)
    scorer = Scorer(model_params(spark, data_dir, str(CUTOFF)).toPandas(), mean_basket(customers))
    got = scoring.rescore_customers(spark, data_dir, out_dir=out_dir).toPandas()
    assert set(got.customer_id) == set(customers.index) and set(got.customer_id[got.edited]) == set(edits.index)
    for row in got.itertuples():
        scorer.check(customers.loc[row.customer_id], row)


def test_scores_from_raw_extracts_follow_the_fitted_parameters(spark, data_root, out_dir):
    got = scoring.score_customers(spark, f"{data_root}/sf0.001", out_dir=out_dir).toPandas()
    params = spark.read.parquet(f"{out_dir}/model_params.parquet").toPandas()
    scorer = Scorer(params, mean_basket(got))
    for row in got.itertuples():
        scorer.check(row, row)
    assert (got.clv_lower_80pct <= got.clv_upper_80pct).all()
    value, bought = got.clv_expected_90d, got.frequency
    top = value >= np.quantile(value, 0.75)
    fresh = (got.customer_tenure_days <= 60) & (bought <= 1)
    risky = (got.inactivity_prob_90d >= 0.6) | (got.p_alive < 0.5)
    assert (got.action_segment[fresh] == "New Customer").all()
    assert (got.action_segment[top & ~fresh & risky] == "High Value At Risk").all()
    assert (got.action_segment[top & ~fresh & ~risky] == "Champions / High Value Active").all()


def test_later_scores_use_the_earlier_parameters(spark, data_root, out_dir):
    from retentio.plans.features import features_at

    data_dir = f"{data_root}/sf0.001"
    customers = features_at(spark, data_dir, "2011-12-09").toPandas().set_index("customer_id", drop=False)
    scorer = Scorer(model_params(spark, data_dir, str(CUTOFF)).toPandas(), mean_basket(customers))
    got = scoring.score_with_frozen_models(spark, data_dir, out_dir=out_dir).toPandas()
    assert set(got.customer_id) == set(customers.index)
    for row in got.itertuples():
        scorer.check(customers.loc[row.customer_id], row)


def test_customers_of_one_file_are_scored_on_all_cores(spark):
    customers = spark.range(400).select(F.lit(2).alias("frequency"), F.lit(30.0).alias("recency_days"), (F.col("id") + 40.0).alias("customer_tenure_days")).coalesce(1)
    scored = purchase.expected_purchases(customers, {"r": 0.5, "alpha": 30.0, "a": 0.6, "b": 2.0}, horizons=(90,))
    assert scored.select(F.spark_partition_id()).distinct().count() == spark.sparkContext.defaultParallelism
    assert scored.where("exp_purchases_90d > 0").count() == 400
