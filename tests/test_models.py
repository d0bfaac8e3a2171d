"""Model fits: the returned parameters minimise a direct NumPy version of each objective."""

import math

import numpy as np
import pandas as pd
import pytest

from retentio.operators import inactivity, purchase, spend


def _bgnbd_sample(n, r, alpha, a, b, horizon, seed):
    rng = np.random.default_rng(seed)
    lam = rng.gamma(r, 1.0 / alpha, n)
    p = rng.beta(a, b, n)
    tenure = rng.uniform(horizon * 0.3, horizon, n)
    rows = []
    for i in range(n):
        t, x, last = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1.0 / lam[i])
            if t > tenure[i]:
                break
            x += 1
            last = t
            if rng.random() < p[i]:
                break
        rows.append((f"c{i}", x, last if x > 0 else 0.0, float(tenure[i])))
    return pd.DataFrame(rows, columns=["customer_id", "frequency", "recency_days", "customer_tenure_days"])


def _bgnbd_objective(df, theta, c, s):
    r, al, a, b = theta
    x = df["frequency"].to_numpy(float)
    t = df["recency_days"].to_numpy(float) * s
    tt = df["customer_tenure_days"].to_numpy(float) * s
    lg = np.vectorize(math.lgamma)
    ll = lg(r + x) - math.lgamma(r) + lg(b + x) - math.lgamma(b) - lg(a + b + x) + math.lgamma(a + b) + r * math.log(al) - (r + x) * np.log(al + tt)
    with np.errstate(divide="ignore"):
        odds = np.where(x > 0, a / np.maximum(b + x - 1, 1e-300) * ((al + tt) / (al + t)) ** (r + x), 0.0)
    ll = ll + np.log1p(odds)
    return -ll.mean() + c * float(np.dot(theta, theta))


def _numeric_grad(f, x, h=1e-6):
    g = np.zeros_like(x)
    for i in range(len(x)):
        e = np.zeros_like(x)
        e[i] = h
        g[i] = (f(x + e) - f(x - e)) / (2 * h)
    return g


def test_bgnbd_fit_minimises_objective(spark):
    df = _bgnbd_sample(400, 0.8, 40.0, 0.6, 2.5, 300.0, 11)
    params = {r["param"]: r["value"] for r in purchase.fit_bgnbd(spark.createDataFrame(df)).collect()}
    s = 10.0 / df["customer_tenure_days"].max()
    theta = np.array([params["r"], params["alpha"] * s, params["a"], params["b"]])
    grad = _numeric_grad(lambda u: _bgnbd_objective(df, np.exp(u), 0.05, s), np.log(theta))
    assert np.max(np.abs(grad)) < 1e-5
    p_alive = purchase.p_alive(spark.createDataFrame(df), params).toPandas()
    assert ((p_alive["p_alive"] > 0) & (p_alive["p_alive"] <= 1)).all()
    assert (p_alive.loc[p_alive["frequency"] == 0, "p_alive"] == 1.0).all()


def test_expected_purchases_monotone_and_series_exact(spark):
    df = _bgnbd_sample(60, 0.8, 40.0, 0.6, 2.5, 300.0, 5)
    params = {"r": 0.8, "alpha": 40.0, "a": 0.6, "b": 2.5}
    out = purchase.expected_purchases(spark.createDataFrame(df), params).toPandas()
    cols = [f"exp_purchases_{h}d" for h in (30, 90, 180, 365)]
    assert (out[cols].diff(axis=1).iloc[:, 1:] >= -1e-3).all().all()
    assert (out[cols] >= -1e-3).all().all()
    # Direct form of the expectation with an independently summed 2F1.
    r, al, a, b = 0.8, 40.0, 0.6, 2.5
    row = out.iloc[0]
    x, t, tt, h = row["frequency"], row["recency_days"], row["customer_tenure_days"], 90.0
    z = h / (al + tt + h)
    term, total, k = 1.0, 1.0, 0
    while abs(term) > 1e-17 and k < 100000:
        term *= (r + x + k) * (b + x + k) / ((a + b + x - 1 + k) * (k + 1)) * z
        total += term
        k += 1
    odds = a / (b + x - 1) * ((al + tt) / (al + t)) ** (r + x) if x > 0 else 0.0
    direct = (a + b + x - 1) / (a - 1) * (1 - ((al + tt) / (al + tt + h)) ** (r + x) * total) / (1 + odds)
    assert row["exp_purchases_90d"] == pytest.approx(round(direct, 3), abs=1.5e-3)


def test_gamma_gamma_fit_minimises_objective(spark):
    rng = np.random.default_rng(2)
    n = 300
    x = rng.poisson(3, n) + 1
    nu = rng.gamma(6.0, 1.0 / 15.0, n)
    m = np.array([rng.gamma(2.0 * xi, 1.0 / (nu[i] * xi)) for i, xi in enumerate(x)]) * 2.0
    df = pd.DataFrame({"customer_id": [f"c{i}" for i in range(n)], "frequency": x, "monetary_value": m})
    params = {r["param"]: r["value"] for r in spend.fit_gamma_gamma(spark.createDataFrame(df)).collect()}
    lg = np.vectorize(math.lgamma)

    def obj(u):
        p, q, v = np.exp(u)
        ll = lg(p * x + q) - lg(p * x) - math.lgamma(q) + q * math.log(v) + (p * x - 1) * np.log(m) + p * x * np.log(x) - (p * x + q) * np.log(v + x * m)
        return -ll.mean() + 0.01 * (p * p + q * q + v * v)

    u = np.log([params["p"], params["q"], params["v"]])
    assert np.max(np.abs(_numeric_grad(obj, u))) < 1e-5
    assert params["population_avg_monetary"] == pytest.approx(m.mean())


def test_weibull_fit_solves_score_equation(spark):
    rng = np.random.default_rng(4)
    t = 300.0 * rng.weibull(1.4, 500)
    cens = rng.uniform(50, 600, 500)
    dur = np.maximum(np.minimum(t, cens), 1.0)
    ev = (t <= cens).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"customer_id": [str(i) for i in range(500)], "duration": dur, "event": ev}))
    params = {r["param"]: r["value"] for r in inactivity.fit_weibull(df).collect()}
    lam, rho = params["lambda"], params["rho"]

    def negll(u):
        lm, rh = np.exp(u)
        z = dur / lm
        return -np.sum(ev * (math.log(rh) - math.log(lm) + (rh - 1) * np.log(z)) - z**rh)

    assert np.max(np.abs(_numeric_grad(negll, np.log([lam, rho]), 1e-7))) < 1e-3
    assert rho == pytest.approx(1.4, rel=0.15)


def test_kaplan_meier_matches_product_limit(spark):
    dur = [1.0, 2.0, 2.0, 3.0, 4.0, 4.0, 5.0]
    ev = [1, 1, 0, 1, 0, 1, 0]
    df = spark.createDataFrame([(str(i), d, e) for i, (d, e) in enumerate(zip(dur, ev))], "customer_id string, duration double, event int")
    km = {r["duration"]: r for r in inactivity.kaplan_meier(df).collect()}
    s, expected = 1.0, {}
    for t in sorted(set(dur)):
        n = sum(d >= t for d in dur)
        d_ = sum(1 for d, e in zip(dur, ev) if d == t and e == 1)
        s *= 1 - d_ / n
        expected[t] = (n, d_, s)
    for t, (n, d_, s) in expected.items():
        assert km[t]["at_risk"] == n and km[t]["events"] == d_ and km[t]["survival"] == pytest.approx(s)


def test_spells_first_long_gap(spark):
    import datetime as dt

    d = dt.datetime
    lines = spark.createDataFrame(
        [("A", d(2010, 1, 1)), ("A", d(2010, 1, 20)), ("A", d(2010, 6, 1)), ("A", d(2010, 12, 1)),
         ("B", d(2010, 1, 1)), ("B", d(2010, 2, 1)), ("C", d(2010, 11, 30))],
        "customer_id string, transaction_date timestamp_ntz",
    )
    customers = spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "customer_id string")
    got = {r["customer_id"]: (r["duration"], r["event"]) for r in inactivity.inactivity_spells(customers, lines, "2010-12-09", 90.0).collect()}
    assert got["A"] == (pytest.approx(19.0 + 90.0), 1)
    assert got["B"] == (pytest.approx((dt.datetime(2010, 12, 9) - d(2010, 1, 1)).days), 0)
    assert got["C"] == (pytest.approx(9.0), 0)
    assert got["D"] == (1.0, 0)


def test_trailing_gap_counts_as_inactivity(spark):
    # made-up purchase times: one customer stopped in January, one has a long gap in between, one bought lately
    rows = [("a", "2010-01-01"), ("a", "2010-01-11"), ("b", "2010-01-01"), ("b", "2010-08-01"), ("c", "2010-11-01")]
    lines = spark.createDataFrame(rows, "customer_id string, t string").selectExpr("customer_id", "cast(t as timestamp_ntz) as transaction_date")
    customers = lines.select("customer_id").distinct()

    def spells(trailing):
        return {r[0]: tuple(r[1:]) for r in inactivity.inactivity_spells(customers, lines, "2010-12-01", 90.0, trailing).collect()}

    assert spells(False) == {"a": (334.0, 0), "b": (90.0, 1), "c": (30.0, 0)}
    assert spells(True) == {"a": (100.0, 1), "b": (90.0, 1), "c": (30.0, 0)}
