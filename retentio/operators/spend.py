"""Gamma-Gamma spend model and its independence check.

Repeat customers (frequency x > 0, mean repeat order value m > 0) carry the
likelihood (Fader, Hardie and Lee, 2005)

    ln G(px+q) - ln G(px) - ln G(q) + q ln v + (px-1) ln m + px ln x - (px+q) ln(v + x m);

the fit minimises minus its mean plus ``penalizer * (p^2 + q^2 + v^2)``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.ranking import mid_ranks
from retentio.functions.rounding import round_half_even
from retentio.functions.special import digamma_array, digamma_scalar, lgamma_array, lgamma_scalar
from retentio.operators.optimize import minimize
from retentio.operators.purchase import candidate_sums, frequency_histogram
from retentio.sources.workspace import ensure_checkpoint_dir

PENALTIES = (0.01, 0.05, 0.10, 0.20)
PARAMS = ("p", "q", "v")


def repeaters(customers: DataFrame) -> DataFrame:
    return customers.where((F.col("frequency") > 0) & (F.col("monetary_value") > 0))


# Customer-level part of the log-likelihood and its gradient (p, q, v), as SQL over
# the inputs (x, m) and the candidate parameters (p, q, v).
_PRELUDE = [("lvxm", "ln(v + x * m)")]
_SUMS = [
    "(p * x - 1D) * ln(m) - (p * x + q) * lvxm",
    "x * ln(m) - x * lvxm",
    "-lvxm",
    "-(p * x + q) / (v + x * m)",
]


def _count_terms(xs: np.ndarray, ns: np.ndarray, theta: np.ndarray) -> tuple[float, np.ndarray]:
    """Frequency-only part: ln G(px+q) - ln G(px) - ln G(q) + q ln v + px ln x, from the histogram."""
    p, q, v = theta
    n = float(ns.sum())
    px = p * xs
    ll = float(np.sum(ns * (lgamma_array(px + q) - lgamma_array(px) + px * np.log(xs)))) + n * (q * math.log(v) - lgamma_scalar(q))
    dg = digamma_array(px + q)
    d_p = float(np.sum(ns * xs * (dg - digamma_array(px) + np.log(xs))))
    d_q = float(np.sum(ns * dg)) + n * (math.log(v) - digamma_scalar(q))
    d_v = n * q / v
    return ll, np.array([d_p, d_q, d_v])


def fit_gamma_gamma(customers: DataFrame, penalties=PENALTIES) -> DataFrame:
    """Fit Gamma-Gamma on repeat customers; rows p, q, v and population_avg_monetary."""
    spark = customers.sparkSession
    ensure_checkpoint_dir(spark)
    data = (
        repeaters(customers)
        .groupBy(F.col("frequency").cast("double").alias("x"), F.col("monetary_value").cast("double").alias("m"))
        .agg(F.count("*").alias("w"))  # customers with equal values
        .checkpoint(eager=True)
    )
    stats = data.agg(F.sum("w").alias("n"), (F.sum(F.col("m") * F.col("w")) / F.sum("w")).alias("mean_m")).collect()[0]
    n = int(stats["n"] or 0)
    if n == 0:
        raise ValueError("no repeat customers to fit the spend model on")
    xs, ns = frequency_histogram(data)
    result = None
    used = None
    for c in penalties:

        def evaluate(points, c=c):
            thetas = [np.exp(u) for u in points]
            sums = candidate_sums(data, thetas, PARAMS, [_PRELUDE], _SUMS)
            out = []
            for theta, cust in zip(thetas, sums):
                if not np.all(np.isfinite(theta)):
                    out.append((float("nan"), np.full(3, np.nan)))
                    continue
                ll_x, g_x = _count_terms(xs, ns, theta)
                f = -(cust[0] + ll_x) / n + c * float(theta @ theta)
                g = (-(cust[1:] + g_x) / n + 2.0 * c * theta) * theta
                out.append((f, g))
            return out

        res = minimize(evaluate, np.zeros(3))
        if res.converged and np.isfinite(res.fun):
            result, used = res, c
            break
    if result is None:
        raise RuntimeError("Gamma-Gamma fit found no finite minimum for any penalty")
    p, q, v = np.exp(result.x)
    rows = [
        ("gamma_gamma", "p", float(p), float(used), n),
        ("gamma_gamma", "q", float(q), float(used), n),
        ("gamma_gamma", "v", float(v), float(used), n),
        ("gamma_gamma", "population_avg_monetary", float(stats["mean_m"]), float(used), n),
    ]
    return spark.createDataFrame(rows, "model string, param string, value double, penalizer double, n_customers long")


def population_mean_monetary(customers: DataFrame) -> float | None:
    row = repeaters(customers).agg(F.avg(F.col("monetary_value").cast("double")).alias("m")).collect()[0]
    return None if row["m"] is None else float(row["m"])


def expected_spend(customers: DataFrame, params: dict, population_mean: float | None) -> DataFrame:
    """Add ``exp_avg_monetary``: posterior mean for repeaters, shrunk order value for others; at least 1, 2 decimals."""
    p, q, v = params["p"], params["q"], params["v"]
    x = F.col("frequency").cast("double")
    m = F.col("monetary_value").cast("double")
    mean = F.lit(population_mean).cast("double")
    posterior = F.lit(p) * (F.lit(v) + x * m) / (F.lit(p) * x + F.lit(q - 1.0))
    aov = F.when(~F.isnan(F.col("average_order_value")), F.col("average_order_value").cast("double"))
    other = F.lit(0.7) * F.coalesce(aov, mean) + F.lit(0.3) * mean
    spend = F.when((x > 0) & (m > 0), posterior).otherwise(other)
    return customers.withColumn("exp_avg_monetary", round_half_even(F.greatest(F.lit(1.0), spend), 2))


def _t_test_p_value(r: float, n: int) -> float | None:
    """Two-sided p-value of a correlation under the t distribution with n - 2 degrees of freedom."""
    df = n - 2
    if df <= 0 or r is None:
        return None
    if abs(r) >= 1.0:
        return 0.0
    t = abs(r) * math.sqrt(df / (1.0 - r * r))
    x = df / (df + t * t)
    return _betainc_reg(df / 2.0, 0.5, x)


def _betainc_reg(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) by its continued fraction."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - _betainc_reg(b, a, 1.0 - x)
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        num = m * (b - m) * x / ((a + m2 - 1.0) * (a + m2))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        num = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1.0))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(ln_front) * h / a


def spend_independence(customers: DataFrame) -> DataFrame:
    """Pearson and Spearman correlation of frequency and monetary value among repeat customers.

    The correlations are aggregates (Spearman on distributed mid-ranks); only
    the one-row result is post-processed on the driver for the p-values.
    """
    spark = customers.sparkSession
    rep = repeaters(customers).select(F.col("frequency").cast("double").alias("fx"), F.col("monetary_value").cast("double").alias("mx"))
    ranked = mid_ranks(mid_ranks(rep, "fx", "rx"), "mx", "rm")

    def pearson(a: str, b: str) -> Column:
        return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))

    row = ranked.agg(F.count(F.lit(1)).alias("n"), pearson("fx", "mx").alias("pr"), pearson("rx", "rm").alias("sr")).collect()[0]
    n = int(row["n"])
    pr = row["pr"] if n >= 3 else None
    sr = row["sr"] if n >= 3 else None
    pr = None if pr is None or math.isnan(pr) else max(-1.0, min(1.0, float(pr)))
    sr = None if sr is None or math.isnan(sr) else max(-1.0, min(1.0, float(sr)))
    result = [
        (
            n,
            None if pr is None else round(pr, 4),
            None if pr is None else _t_test_p_value(pr, n),
            None if sr is None else round(sr, 4),
            None if sr is None else _t_test_p_value(sr, n),
            bool(pr is not None and abs(pr) < 0.20),
        )
    ]
    schema = "num_repeat_customers long, pearson_r double, pearson_p_value double, spearman_r double, spearman_p_value double, assumption_holds boolean"
    return spark.createDataFrame(result, schema)
