"""BG/NBD repeat-purchase model: fitting, probability alive, expected purchases.

Notation per customer: x = repeat purchase days (frequency), t = recency in
days (0 when x = 0), T = tenure in days. With odds = a / (b + x - 1) *
((alpha + T) / (alpha + t))^(r + x) for x > 0 (0 otherwise) the log-likelihood
is (Fader, Hardie and Lee, 2005)

    ln G(r+x) - ln G(r) + ln G(b+x) - ln G(b) - ln G(a+b+x) + ln G(a+b)
    + r ln alpha - (r + x) ln(alpha + T) + ln(1 + odds).

The fit minimises minus its mean plus ``penalizer * (r^2 + alpha'^2 + a^2 + b^2)``
with times scaled by s = 10 / max T (alpha' = alpha * s); every objective and
gradient evaluation is one aggregate over the customer table.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.rounding import round_half_even
from retentio.functions.special import digamma_array, digamma_scalar, hyp2f1, lgamma_array
from retentio.operators.optimize import minimize
from retentio.sources.workspace import ensure_checkpoint_dir

PENALTIES = (0.05, 0.10, 0.20, 0.50)
PARAMS = ("r", "alpha", "a", "b")
HORIZONS = (30, 90, 180, 365)


def purchase_inputs(customers: DataFrame) -> DataFrame:
    """(x, rec = t, age = T) per customer, with recency forced to 0 when there are no repeats."""
    x = F.col("frequency").cast("double")
    return customers.select(
        x.alias("x"),
        F.when(x > 0, F.col("recency_days").cast("double")).otherwise(F.lit(0.0)).alias("rec"),
        F.col("customer_tenure_days").cast("double").alias("age"),
    )


# Customer-level part of the log-likelihood and its gradient (r, alpha, a, b), as SQL
# over the inputs (x, rec, age) and the candidate parameters (r, al, a, b).
_PRELUDE = [
    ("lo", "CASE WHEN x > 0 THEN ln(a) - ln(b + x - 1D) + (r + x) * (ln(al + age) - ln(al + rec)) END"),
]
_PRELUDE_2 = [("sig", "CASE WHEN x > 0 THEN 1D / (1D + exp(-lo)) ELSE 0D END")]
_SUMS = [
    "r * ln(al) - (r + x) * ln(al + age) + CASE WHEN x > 0 THEN greatest(lo, 0D) + ln(1D + exp(-abs(lo))) ELSE 0D END",
    "ln(al) - ln(al + age) + sig * (ln(al + age) - ln(al + rec))",
    "r / al - (r + x) / (al + age) + sig * (r + x) * (1D / (al + age) - 1D / (al + rec))",
    "sig / a",
    "CASE WHEN x > 0 THEN -sig / (b + x - 1D) ELSE 0D END",
]
_SQL_NAMES = ("r", "al", "a", "b")


def _count_terms(xs: np.ndarray, ns: np.ndarray, theta: np.ndarray) -> tuple[float, np.ndarray]:
    """Frequency-only part: sum over j < x of ln((r+j)(b+j)/(a+b+j)), from the frequency histogram."""
    r, _, a, b = theta
    ll = float(np.sum(ns * (lgamma_array(r + xs) - lgamma_array(np.full_like(xs, r)) + lgamma_array(b + xs) - lgamma_array(np.full_like(xs, b))
                            - lgamma_array(a + b + xs) + lgamma_array(np.full_like(xs, a + b)))))
    d_ab = digamma_array(a + b + xs) - digamma_scalar(a + b)
    d_r = float(np.sum(ns * (digamma_array(r + xs) - digamma_scalar(r))))
    d_a = float(np.sum(ns * -d_ab))
    d_b = float(np.sum(ns * (digamma_array(b + xs) - digamma_scalar(b) - d_ab)))
    return ll, np.array([d_r, 0.0, d_a, d_b])


#: Distinct purchase counts that may come to the driver: ten times the days of a century.
MAX_COUNTS = 365_000


def frequency_histogram(data: DataFrame, column: str = "x") -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of an integral count column with the customers they stand for (``w``).

    Repeat-purchase days are bounded by the days in the observed span, so this
    table stays small however many customers there are; more than MAX_COUNTS are refused.
    """
    rows = data.groupBy(column).agg(F.sum("w").alias("n")).limit(MAX_COUNTS + 1).collect()
    if len(rows) > MAX_COUNTS:
        raise ValueError(f"more than {MAX_COUNTS} distinct purchase counts")
    return np.array([float(r[column]) for r in rows]), np.array([float(r["n"]) for r in rows])


def candidate_sums(data: DataFrame, thetas: list[np.ndarray], names, preludes, sums) -> list[np.ndarray]:
    """Sums of the ``sums`` expressions over ``data`` for every candidate parameter vector, in one job.

    Candidates are the rows of a small broadcast table (one per line-search
    step), so the plan has the same shape at every step and the per-customer
    expressions are written once; ``preludes`` are lists of (name, expression)
    computed in order before the sums. A row of ``data`` stands for ``w`` customers.
    """
    spark = data.sparkSession
    schema = ", ".join(["_k int"] + [f"{n} double" for n in names])
    params = spark.createDataFrame([(k, *[float(v) for v in theta]) for k, theta in enumerate(thetas)], schema)
    joined = data.crossJoin(F.broadcast(params))
    for stage in preludes:
        joined = joined.selectExpr("*", *[f"{expr} AS {alias}" for alias, expr in stage])
    rows = joined.groupBy("_k").agg(*[F.expr(f"sum(w * ({e}))").alias(f"s{j}") for j, e in enumerate(sums)]).collect()
    by_k = {int(r["_k"]): np.array([float("nan") if r[f"s{j}"] is None else float(r[f"s{j}"]) for j in range(len(sums))]) for r in rows}
    return [by_k.get(k, np.full(len(sums), np.nan)) for k in range(len(thetas))]


def fit_bgnbd(customers: DataFrame, penalties=PENALTIES, scale_to: float = 10.0) -> DataFrame:
    """Fit BG/NBD by penalised maximum likelihood; one row per parameter.

    Tries each penalty in turn until a finite minimum is found. Customers with equal frequency,
    recency and age count as one row with a weight, so a step reads far fewer rows than customers.
    """
    spark = customers.sparkSession
    ensure_checkpoint_dir(spark)
    raw = purchase_inputs(customers)
    stats = raw.agg(F.max("age").alias("max_t"), F.count(F.lit(1)).alias("n")).collect()[0]
    n_customers = int(stats["n"])
    if n_customers == 0:
        raise ValueError("no customers to fit the purchase model on")
    s = scale_to / float(stats["max_t"])
    counted = raw.groupBy("x", "rec", "age").agg(F.count("*").alias("w"))
    data = counted.select("x", (F.col("rec") * F.lit(s)).alias("rec"), (F.col("age") * F.lit(s)).alias("age"), "w").checkpoint(eager=True)
    xs, ns = frequency_histogram(data)
    result = None
    used = None
    for c in penalties:

        def evaluate(points, c=c):
            thetas = [np.exp(u) for u in points]
            sums = candidate_sums(data, thetas, _SQL_NAMES, [_PRELUDE, _PRELUDE_2], _SUMS)
            out = []
            for theta, cust in zip(thetas, sums):
                if not np.all(np.isfinite(theta)):
                    out.append((float("nan"), np.full(4, np.nan)))
                    continue
                ll_x, g_x = _count_terms(xs, ns, theta)
                ll = cust[0] + ll_x
                grad = cust[1:] + g_x
                f = -ll / n_customers + c * float(theta @ theta)
                g = (-grad / n_customers + 2.0 * c * theta) * theta
                out.append((f, g))
            return out

        res = minimize(evaluate, np.zeros(4))
        if res.converged and np.isfinite(res.fun):
            result, used = res, c
            break
    if result is None:
        raise RuntimeError("BG/NBD fit found no finite minimum for any penalty")
    r, al_scaled, a, b = np.exp(result.x)
    values = {"r": r, "alpha": al_scaled / s, "a": a, "b": b}
    rows = [("bgnbd", p, float(values[p]), float(used), n_customers) for p in PARAMS]
    return spark.createDataFrame(rows, "model string, param string, value double, penalizer double, n_customers long")


def _log_odds(p: dict) -> Column:
    x = F.col("frequency").cast("double")
    t = F.when(x > 0, F.col("recency_days").cast("double")).otherwise(F.lit(0.0))
    tt = F.col("customer_tenure_days").cast("double")
    r, al, a, b = p["r"], p["alpha"], p["a"], p["b"]
    return F.when(
        x > 0,
        F.lit(math.log(a)) - F.log(F.lit(b) + x - F.lit(1.0)) + (F.lit(r) + x) * (F.log(F.lit(al) + tt) - F.log(F.lit(al) + t)),
    )


def p_alive_raw(p: dict) -> Column:
    """Unrounded probability alive: 1 / (1 + odds), exactly 1 without repeats."""
    lo = _log_odds(p)
    return F.when(lo.isNull(), F.lit(1.0)).otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(lo)))


def p_alive(customers: DataFrame, params: dict) -> DataFrame:
    """Add ``p_alive`` rounded to 4 decimals."""
    return customers.withColumn("p_alive", round_half_even(p_alive_raw(params), 4))


def expected_purchases_raw(p: dict, horizon: float) -> Column:
    """Expected repeat purchases in the next ``horizon`` days (Euler-transformed series form)."""
    x = F.col("frequency").cast("double")
    tt = F.col("customer_tenure_days").cast("double")
    r, al, a, b = p["r"], p["alpha"], p["a"], p["b"]
    if abs(a - 1.0) < 1e-9:
        a = 1.0 + 1e-9
    z = F.lit(float(horizon)) / (F.lit(al) + tt + F.lit(float(horizon)))
    c = F.lit(a + b - 1.0) + x
    series = hyp2f1(F.lit(a + b - 1.0 - r), F.lit(a - 1.0), c, z)
    lead = c / F.lit(a - 1.0)
    return lead * (F.lit(1.0) - F.pow(F.lit(1.0) - z, F.lit(a - 1.0)) * series) * p_alive_raw(p)


def expected_purchases(customers: DataFrame, params: dict, horizons=HORIZONS) -> DataFrame:
    """Add ``exp_purchases_{h}d`` (3 decimals) for each horizon.

    The series takes many steps per customer, and a customer table is small enough to come in one
    file. So customers are dealt out to all cores first.
    """
    spread = customers.repartition(customers.sparkSession.sparkContext.defaultParallelism)
    return spread.withColumns({f"exp_purchases_{h}d": round_half_even(expected_purchases_raw(params, h), 3) for h in horizons})
