"""Time to inactivity: spells, Kaplan-Meier curve, Weibull fit and risk scores.

A spell ends (event) at the first gap of at least ``threshold`` days between
consecutive distinct purchase times; otherwise it is censored at the cutoff.

Finding the first long gap needs the next purchase after each purchase. Rather
than a per-customer window over every purchase (one task for a customer with a
huge history), purchase times are put in buckets ``threshold`` days wide: a
gap of at least ``threshold`` can only start at the last purchase of a bucket,
so only each bucket's first and last time matter. A customer has at most
(time span / threshold) + 1 non-empty buckets, whatever its size, and the
window over buckets is bounded by that.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.ranking import ORDER_COLUMNS, add_running_sums, ordered_rows
from retentio.functions.rounding import MICROS_PER_DAY, days_between, micros_between, round_half_even
from retentio.operators.features import cutoff_ts
from retentio.sources.workspace import ensure_checkpoint_dir

DEFAULT_THRESHOLD = 90.0
_ANCHOR = "1970-01-01 00:00:00"
RISK_HORIZONS = (30, 60, 90)


def inactivity_spells(
    customers: DataFrame, train: DataFrame, cutoff: str, threshold: float = DEFAULT_THRESHOLD, count_trailing_gap: bool = False
) -> DataFrame:
    """(customer_id, duration, event) per customer of ``customers`` from its lines in ``train``.

    With ``count_trailing_gap`` the time from the last purchase to the cutoff is a gap too, so a
    customer who stopped buying long ago counts as inactive and not as unknown.
    """
    width = int(round(threshold * MICROS_PER_DAY))
    since_anchor = micros_between(F.col("transaction_date"), F.lit(_ANCHOR).cast("timestamp_ntz"))
    times = train.select("customer_id", "transaction_date").where(F.col("transaction_date").isNotNull())
    buckets = times.groupBy("customer_id", F.floor(since_anchor / F.lit(width)).alias("bucket")).agg(
        F.min("transaction_date").alias("b_first"), F.max("transaction_date").alias("b_last")
    )
    nxt = Window.partitionBy("customer_id").orderBy("bucket")
    following = F.lead("b_first").over(nxt)
    gaps = buckets.withColumn("next_first", F.coalesce(following, cutoff_ts(cutoff)) if count_trailing_gap else following)
    thr = F.lit(float(threshold))
    per_customer = gaps.groupBy("customer_id").agg(
        F.min("b_first").alias("first_purchase"),
        F.min(F.when(days_between(F.col("next_first"), F.col("b_last")) >= thr, F.col("b_last"))).alias("gap_start"),
    )
    c = cutoff_ts(cutoff)
    event_duration = days_between(F.col("gap_start"), F.col("first_purchase")) + thr
    censored = days_between(c, F.col("first_purchase"))
    spells = per_customer.select(
        "customer_id",
        F.when(F.col("gap_start").isNotNull(), event_duration).otherwise(censored).alias("_d"),
        F.when(F.col("gap_start").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("_e"),
    )
    return customers.select("customer_id").join(spells, "customer_id", "left").select(
        "customer_id",
        F.greatest(F.coalesce(F.col("_d"), F.lit(1.0)), F.lit(1.0)).alias("duration"),
        F.coalesce(F.col("_e"), F.lit(0)).cast("int").alias("event"),
    )


def inactivity_spells_from_features(customers: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Spells from saved features only: event when days since last purchase >= threshold."""
    tenure = F.coalesce(F.col("customer_tenure_days").cast("double"), F.lit(1.0))
    gap = F.coalesce(F.col("days_since_last_purchase").cast("double"), F.lit(0.0))
    return customers.select(
        "customer_id",
        F.least(tenure, F.greatest(F.lit(1.0), gap + F.lit(1.0))).alias("duration"),
        F.when(gap >= F.lit(float(threshold)), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("event"),
    )


def kaplan_meier(spells: DataFrame) -> DataFrame:
    """Product-limit curve: one row per distinct duration with at-risk, events, censored, survival.

    Counts per duration come from an aggregate. The durations are sorted once; at-risk counts and
    the running product (a running sum of log factors) are carried along in that order.
    """
    per_t = spells.groupBy("duration").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("event")).cast("long").alias("events"),
    )
    total = spells.count()
    with_before = add_running_sums(ordered_rows(per_t, [F.col("duration")]), {"_before": "n"})
    at_risk = with_before.withColumn("at_risk", (F.lit(total) - F.col("_before")).cast("long"))
    factor = F.when(F.col("events") >= F.col("at_risk"), F.lit(None).cast("double")).otherwise(
        F.log1p(-F.col("events") / F.col("at_risk"))
    )
    logs = at_risk.withColumns({"_logf": F.coalesce(factor, F.lit(0.0)), "_zero": F.when(factor.isNull(), 1).otherwise(0)})
    summed = add_running_sums(logs, {"_cum_log": "_logf", "_cum_zero": "_zero"}, inclusive=True).drop(*ORDER_COLUMNS)
    return summed.select(
        "duration",
        "at_risk",
        "events",
        (F.col("n") - F.col("events")).cast("long").alias("censored"),
        F.when(F.col("_cum_zero") > 0, F.lit(0.0)).otherwise(F.exp(F.col("_cum_log"))).alias("survival"),
    )


class NoInactivityEvents(ValueError):
    """No customer had a gap that counts as inactivity, so there is nothing to fit."""


def fit_weibull(spells: DataFrame, max_iter: int = 100, tol: float = 1e-12) -> DataFrame:
    """Right-censored Weibull MLE, S(t) = exp(-(t / lambda)^rho); rows lambda and rho.

    rho solves 1/rho + mean_events(ln t) - sum(t^rho ln t) / sum(t^rho) = 0
    (a decreasing function of rho), found by safeguarded Newton steps, each
    one aggregate; times are divided by the largest one to avoid overflow.
    """
    spark = spells.sparkSession
    ensure_checkpoint_dir(spark)
    counted = spells.groupBy("duration", "event").agg(F.count("*").alias("w")).checkpoint(eager=True)
    base = counted.agg(F.sum("w").alias("n"), F.sum(F.col("event") * F.col("w")).alias("d"), F.max("duration").alias("tmax")).collect()[0]
    n, d = int(base["n"] or 0), int(base["d"] or 0)
    if d == 0:
        raise NoInactivityEvents("no inactivity events: the Weibull model cannot be fitted")
    tmax = float(base["tmax"])
    data = counted.select((F.log(F.col("duration")) - F.lit(math.log(tmax))).alias("u"), "event", "w")
    mean_event_u = float(data.agg(F.sum(F.when(F.col("event") == 1, F.col("u") * F.col("w")))).collect()[0][0]) / d

    def moments(rho: float) -> tuple[float, float, float]:
        w = F.col("w") * F.exp(F.lit(rho) * F.col("u"))
        row = data.agg(F.sum(w), F.sum(w * F.col("u")), F.sum(w * F.col("u") * F.col("u"))).collect()[0]
        return float(row[0]), float(row[1]), float(row[2])

    lo, hi = 0.0, math.inf
    rho = 1.0
    for _ in range(max_iter):
        b, a, c = moments(rho)
        g = 1.0 / rho + mean_event_u - a / b
        if g > 0:
            lo = rho
        else:
            hi = rho
        dg = -1.0 / rho**2 - (c * b - a * a) / (b * b)
        step = rho - g / dg
        if not (lo < step < hi) or not math.isfinite(step):
            step = (lo + hi) / 2.0 if math.isfinite(hi) else rho * 2.0
        if abs(step - rho) <= tol * rho:
            rho = step
            break
        rho = step
    b, _, _ = moments(rho)
    lam = tmax * (b / d) ** (1.0 / rho)
    rows = [("weibull", "lambda", float(lam), None, n), ("weibull", "rho", float(rho), None, n)]
    return spark.createDataFrame(rows, "model string, param string, value double, penalizer double, n_customers long")


def weibull_survival(t: Column, lam: float, rho: float) -> Column:
    return F.exp(-F.pow(t / F.lit(lam), F.lit(rho)))


def inactivity_risk(customers: DataFrame, params: dict, horizons=RISK_HORIZONS, inactive_after: float | None = None) -> DataFrame:
    """Add ``inactivity_prob_{h}d`` (4 decimals) and ``inactivity_risk_tier`` from a Weibull model.

    Risk is the conditional probability of reaching ``age + h`` without a
    purchase given ``age``; customers whose days since last purchase already
    reach the largest horizon get 1.
    """
    lam, rho = params["lambda"], params["rho"]
    limit = float(inactive_after if inactive_after is not None else max(horizons))
    age = F.greatest(F.coalesce(F.col("customer_tenure_days").cast("double"), F.lit(1.0)), F.lit(0.1))
    gap = F.coalesce(F.col("days_since_last_purchase").cast("double"), F.lit(0.0))
    s_age = F.greatest(weibull_survival(age, lam, rho), F.lit(1e-8))
    cols = {}
    for h in horizons:
        risk = F.lit(1.0) - F.least(F.lit(1.0), weibull_survival(age + F.lit(float(h)), lam, rho) / s_age)
        risk = F.when(gap >= F.lit(limit), F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), risk))
        cols[f"inactivity_prob_{h}d"] = round_half_even(risk, 4)
    out = customers.withColumns(cols)
    top = f"inactivity_prob_{max(horizons)}d"
    tier = F.when(F.col(top) <= 0.35, "LOW").when(F.col(top) <= 0.60, "MEDIUM").otherwise("HIGH")
    return out.withColumn("inactivity_risk_tier", tier)


def survival_grid(spark, points: int = 100, start: float = 1.0, end: float = 365.0) -> DataFrame:
    """Evenly spaced grid of days (the curve's x axis), a fixed 100-row table."""
    return spark.range(points).select(
        F.col("id").cast("int").alias("k"), (F.lit(start) + F.lit(end - start) * F.col("id") / F.lit(float(points - 1))).alias("timeline_days")
    )


def survival_curve(km: DataFrame, params: dict, points: int = 100, start: float = 1.0, end: float = 365.0) -> DataFrame:
    """Kaplan-Meier step value and Weibull survival on the day grid, 4 decimals.

    Each curve row is assigned to the first grid point at or after its
    duration (arithmetically, no join), the minimum survival per grid point is
    taken, and a running minimum over the 100 grid points gives the step value.
    """
    spark = km.sparkSession
    grid = survival_grid(spark, points, start, end)
    step = (end - start) / (points - 1)
    k_raw = F.ceil((F.col("duration") - F.lit(start)) / F.lit(step)).cast("int")
    k0 = F.greatest(k_raw, F.lit(0))

    def grid_at(k: Column) -> Column:
        return F.lit(start) + F.lit(end - start) * k / F.lit(float(points - 1))

    k_fixed = (
        F.when((k0 > 0) & (grid_at(k0 - 1) >= F.col("duration")), k0 - 1)
        .when(grid_at(k0) < F.col("duration"), k0 + 1)
        .otherwise(k0)
    )
    per_k = km.where(F.col("duration") <= F.lit(end)).groupBy(k_fixed.alias("k")).agg(F.min("survival").alias("s"))
    lam, rho = params["lambda"], params["rho"]
    upto = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    joined = grid.join(F.broadcast(per_k), "k", "left").withColumn("km", F.min("s").over(upto))
    return joined.select(
        "timeline_days",
        round_half_even(F.coalesce(F.col("km"), F.lit(1.0)), 4).alias("kaplan_meier_survival"),
        round_half_even(weibull_survival(F.col("timeline_days"), lam, rho), 4).alias("weibull_survival"),
    ).orderBy("timeline_days")
