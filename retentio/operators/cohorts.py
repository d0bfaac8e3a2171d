"""Monthly acquisition cohorts over clean lines.

Lines are first reduced to (customer, month, invoice) rows; each customer's
cohort month comes from an aggregate over those rows and is joined back, and
the cohort table is one aggregate per (cohort, months since acquisition). The
result has at most a few hundred rows, so the windows that add cohort size and
running values over it are cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.rounding import ratio_half_even, round_half_even

MAX_PERIOD = 24

SUMMARY_COLUMNS = [
    "cohort_month",
    "cohort_period",
    "active_customers",
    "total_orders",
    "total_revenue",
    "cohort_size",
    "retention_rate",
    "revenue_per_customer",
]


def _month_index(month_text) -> F.Column:
    return F.substring(month_text, 1, 4).cast("int") * 12 + F.substring(month_text, 6, 2).cast("int")


def cohort_assign(clean: DataFrame) -> DataFrame:
    """(customer, invoice_month, invoice) rows with revenue, cohort month and cohort period."""
    orders = clean.groupBy("customer_id", "invoice_month", "invoice_id").agg(F.sum("revenue").alias("revenue"))
    first = orders.groupBy("customer_id").agg(F.min("invoice_month").alias("cohort_month"))
    return orders.join(first, "customer_id").withColumn(
        "cohort_period", (_month_index(F.col("invoice_month")) - _month_index(F.col("cohort_month"))).cast("int")
    )


def cohort_summary(clean: DataFrame) -> DataFrame:
    """Per (cohort, period): actives, orders, revenue, size, retention and revenue per customer."""
    assigned = cohort_assign(clean)
    grid = assigned.groupBy("cohort_month", "cohort_period").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct("invoice_id").alias("total_orders"),
        F.sum("revenue").cast("decimal(28,4)").alias("total_revenue"),
    )
    by_cohort = Window.partitionBy("cohort_month")
    sized = grid.withColumn(
        "cohort_size", F.max(F.when(F.col("cohort_period") == 0, F.col("active_customers"))).over(by_cohort).cast("long")
    )
    return sized.select(
        "cohort_month",
        "cohort_period",
        F.col("active_customers").cast("long"),
        F.col("total_orders").cast("long"),
        "total_revenue",
        "cohort_size",
        ratio_half_even(F.col("active_customers"), F.col("cohort_size"), 4).alias("retention_rate"),
        ratio_half_even(F.col("total_revenue"), F.col("cohort_size"), 2).alias("revenue_per_customer"),
    )


def cohort_cumulative_value(summary: DataFrame, max_period: int | None = None) -> DataFrame:
    """Running revenue per cohort over its periods and realised value per acquired customer."""
    rows = summary if max_period is None else summary.where(F.col("cohort_period") <= max_period)
    running = Window.partitionBy("cohort_month").orderBy("cohort_period").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("cumulative_revenue", F.sum("total_revenue").over(running).cast("decimal(28,4)")).withColumn(
        "cumulative_clv", ratio_half_even(F.col("cumulative_revenue"), F.col("cohort_size"), 2)
    )


def _matrix(summary: DataFrame, value: F.Column, fill_zero: bool, max_period: int) -> DataFrame:
    periods = list(range(max_period + 1))
    pivoted = summary.groupBy("cohort_month").pivot("cohort_period", periods).agg(F.first(value))
    cols = []
    for p in periods:
        c = F.col(f"`{p}`").cast("double")
        cols.append((F.coalesce(c, F.lit(0.0)) if fill_zero else c).alias(f"period_{p}"))
    return pivoted.select("cohort_month", *cols)


def retention_matrix(summary: DataFrame, cohorts: Sequence[str] | None = None, max_period: int = MAX_PERIOD) -> DataFrame:
    """Cohort x period retention rates; periods without a row stay null."""
    rows = summary if cohorts is None else summary.where(F.col("cohort_month").isin(list(cohorts)))
    return _matrix(rows, F.col("retention_rate"), False, max_period)


def revenue_matrix(summary: DataFrame, max_period: int = MAX_PERIOD) -> DataFrame:
    """Cohort x period revenue; periods without a row are 0."""
    return _matrix(summary, F.col("total_revenue"), True, max_period)


def cohort_stability(summary: DataFrame) -> DataFrame:
    """One row: cohort count, size statistics and spread of period-1 retention.

    Every cohort has exactly one period-0 row (its first month), which carries
    its size, so one conditional aggregate over the summary gives everything.
    """
    first = F.col("cohort_period") == 0
    second = F.col("cohort_period") == 1
    size = F.when(first, F.col("cohort_size"))
    retention = F.when(second, F.col("retention_rate"))
    agg = summary.agg(
        F.count_if(first).alias("total_cohorts"),
        F.sum(size).alias("_size_sum"),
        F.min(size).cast("long").alias("min_cohort_size"),
        F.max(size).cast("long").alias("max_cohort_size"),
        F.avg(retention).alias("_avg"),
        F.stddev_samp(retention).alias("_sd"),
        F.min(retention).alias("_min"),
        F.max(retention).alias("_max"),
        F.count(retention).alias("_n"),
    )
    return agg.select(
        F.col("total_cohorts").cast("long"),
        F.when(F.col("total_cohorts") > 0, ratio_half_even(F.col("_size_sum"), F.col("total_cohorts"), 1))
        .otherwise(F.lit(0.0))
        .alias("avg_cohort_size"),
        "min_cohort_size",
        "max_cohort_size",
        F.coalesce(round_half_even(F.col("_avg"), 4), F.lit(0.0)).alias("avg_period_1_retention"),
        F.when(F.col("_n") >= 2, round_half_even(F.col("_sd"), 4)).otherwise(F.lit(0.0)).alias("std_period_1_retention"),
        F.coalesce(round_half_even(F.col("_min"), 4), F.lit(0.0)).alias("period_1_retention_min"),
        F.coalesce(round_half_even(F.col("_max"), 4), F.lit(0.0)).alias("period_1_retention_max"),
    )


def repeat_purchase_progression(clean: DataFrame) -> DataFrame:
    """Per cohort month and purchase number: customers who got there, shares, and median days since the purchase before.

    Purchases on one day count once, so a customer has at most one row per day of the data's
    time span, whatever its size. Medians come from counts per number of days, for the same reason.
    """
    days = clean.select("customer_id", F.to_date("transaction_date").alias("day")).distinct()
    of_customer = Window.partitionBy("customer_id").orderBy("day")
    steps = days.select(
        F.date_format(F.first("day").over(of_customer), "yyyy-MM").alias("cohort_month"),
        F.row_number().over(of_customer).alias("purchase_number"),
        F.date_diff("day", F.lag("day").over(of_customer)).alias("gap"),
    )
    counts = steps.groupBy("cohort_month", "purchase_number", "gap").agg(F.count(F.lit(1)).alias("n"))
    step = Window.partitionBy("cohort_month", "purchase_number")
    counts = counts.withColumns({"upto": F.sum("n").over(step.orderBy("gap")), "customers": F.sum("n").over(step)})
    lower = F.min(F.when(F.col("upto") * 2 >= F.col("customers"), F.col("gap")))
    upper = F.min(F.when(F.col("upto") * 2 > F.col("customers"), F.col("gap")))
    reached = counts.groupBy("cohort_month", "purchase_number", "customers").agg(((lower + upper) / F.lit(2.0)).alias("median_days"))
    of_cohort = Window.partitionBy("cohort_month").orderBy("purchase_number")
    size = F.first("customers").over(of_cohort)
    return reached.select(
        "cohort_month",
        "purchase_number",
        "customers",
        size.alias("cohort_size"),
        (F.col("customers") / size).alias("reached_rate"),
        (F.col("customers") / F.lag("customers").over(of_cohort)).alias("step_rate"),
        "median_days",
    )
