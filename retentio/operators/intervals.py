"""Ranges for customers' future revenue, learned from what like customers went on to spend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.ranking import exact_quantiles, grouped_quantiles
from retentio.operators.features import cutoff_ts


def revenue_around(clean: DataFrame, cutoff: str, days_before: Sequence[int], horizon_days: int, recent_days: int) -> DataFrame:
    """Per customer and time (so many days before ``cutoff``): revenue of the ``recent_days`` up to it and of the ``horizon_days`` after it.

    Only customers known by then and lines up to ``cutoff`` count. All times come from one aggregate.
    """
    time, end = F.col("transaction_date"), cutoff_ts(cutoff)

    def total(start, days: int):
        inside = (time > start) & (time <= start + F.make_dt_interval(F.lit(days)))
        return F.coalesce(F.sum(F.when(inside, F.col("revenue"))), F.lit(0)).cast("double")

    times = [end - F.make_dt_interval(F.lit(d)) for d in days_before]
    views = [
        F.struct(F.lit(d).alias("days_before"), (F.min(time) <= t).alias("known"), total(t - F.make_dt_interval(F.lit(recent_days)), recent_days).alias("recent"), total(t, horizon_days).alias("later"))
        for d, t in zip(days_before, times)
    ]
    summed = clean.where(time <= end).groupBy("customer_id").agg(F.array(*views).alias("views"))
    return summed.select("customer_id", F.inline("views")).where("known").drop("known")


def value_ranges(
    clean: DataFrame, cutoff: str, horizon_days: int = 90, recent_days: int = 180, levels: int = 5, share: float = 0.8, past_days: Sequence[int] | None = None
) -> DataFrame:
    """``value_lower`` and ``value_upper`` for each customer's revenue in the ``horizon_days`` after ``cutoff``.

    Customers are grouped by recent revenue: none, or one of ``levels`` equal shares. A group's
    range held ``share`` of the outcomes of those who were in it at earlier times: one horizon
    ago and, for the season, a year ago (``past_days``). Without any past the range is 0 to 0.
    """
    past_days = [horizon_days, 365] if past_days is None else list(past_days)
    if min(past_days) < horizon_days:
        raise ValueError(f"outcomes are known from {horizon_days} days before the cutoff on")
    views = revenue_around(clean, cutoff, [0, *past_days], horizon_days, recent_days).checkpoint(eager=True)
    past = views.where("days_before > 0")
    edges = [e for e in exact_quantiles(past.where("recent > 0"), "recent", [i / levels for i in range(1, levels)]) if e is not None]
    level = F.when(F.col("recent") > 0, sum((F.when(F.col("recent") > e, 1).otherwise(0) for e in edges), F.lit(1))).otherwise(0)
    tails = [(1 - share) / 2, (1 + share) / 2]
    ranges = grouped_quantiles(past.withColumn("level", level), "level", "later", tails)
    lower, upper = (q or 0.0 for q in exact_quantiles(past, "later", tails))  # for levels without a past
    for known, (low, high) in ranges.items():
        lower, upper = (F.when(level == known, x).otherwise(y) for x, y in ((low, lower), (high, upper)))
    return views.where("days_before = 0").select("customer_id", F.lit(lower).cast("double").alias("value_lower"), F.lit(upper).cast("double").alias("value_upper"))
