"""Reporting queries for dashboards: KPIs, summaries, searches, top-k lists and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.operators.decisions import value_order_key

PRIORITY_ORDER = {"HIGH": 0, "MEDIUM": 1, "LOW": 2}


def _mean_real(col: str) -> Column:
    c = F.col(col).cast("double")
    return F.avg(F.when(~F.isnan(c), c))


def portfolio_kpis(customers: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: customers, clean transactions, mean 90-day value, high-risk count, mean probability alive."""
    c = customers.agg(
        F.count(F.lit(1)).alias("customers"),
        _mean_real("clv_expected_90d").alias("mean_clv_90d"),
        F.count_if(F.col("inactivity_prob_90d") >= 0.60).alias("high_risk_customers"),
        _mean_real("p_alive").alias("mean_p_alive"),
    ).collect()[0]
    tx = clean.count()
    spark = customers.sparkSession
    return spark.createDataFrame(
        [(int(c["customers"]), int(tx), c["mean_clv_90d"], int(c["high_risk_customers"]), c["mean_p_alive"])],
        "customers long, clean_transactions long, mean_clv_90d double, high_risk_customers long, mean_p_alive double",
    )


def action_summary(actions: DataFrame) -> DataFrame:
    """Per recommended action: customers, incremental value, contact cost and net value."""
    agg = actions.groupBy("nba_recommended_action").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("nba_expected_incremental_value"), F.lit(0.0)).alias("expected_incremental_value"),
        F.coalesce(F.sum("nba_estimated_cost"), F.lit(0.0)).alias("contact_cost"),
    )
    return agg.select(
        "nba_recommended_action",
        F.col("customers").cast("long"),
        "expected_incremental_value",
        "contact_cost",
        (F.col("expected_incremental_value") - F.col("contact_cost")).alias("net_expected_value"),
    )


def segment_profile(segmented: DataFrame) -> DataFrame:
    """Per action segment: customers, mean value, risk and alive probability, total revenue."""
    return segmented.groupBy("action_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        _mean_real("clv_expected_90d").alias("mean_clv"),
        _mean_real("inactivity_prob_90d").alias("mean_risk"),
        _mean_real("p_alive").alias("mean_p_alive"),
        F.sum("total_revenue").cast("double").alias("total_revenue"),
    )


def risk_label(col: str = "inactivity_prob_90d") -> Column:
    r = F.col(col)
    return F.when(r >= 0.60, "High").when(r >= 0.30, "Medium").otherwise("Low")


def customer_search(segmented: DataFrame, segment: str | None = None, country: str | None = None, id_contains: str | None = None) -> DataFrame:
    """Filter by exact segment and country and a case-insensitive literal id fragment; add a risk label."""
    out = segmented
    if segment is not None:
        out = out.where(F.col("action_segment") == F.lit(segment))
    if country is not None:
        out = out.where(F.col("country") == F.lit(country))
    if id_contains is not None and id_contains.strip() != "":
        out = out.where(F.instr(F.lower(F.col("customer_id")), F.lit(id_contains.strip().lower())) > 0)
    return out.select(
        "customer_id",
        "action_segment",
        "country",
        "clv_expected_90d",
        "p_alive",
        "inactivity_prob_90d",
        "days_since_last_purchase",
        "total_revenue",
        risk_label().alias("risk_label"),
    )


def recent_transactions(clean: DataFrame, customers: DataFrame, n: int = 30) -> DataFrame:
    """Latest ``n`` clean lines per selected customer, newest first.

    Lines are ranked before customers are picked, so that Spark limits each group ahead of
    the shuffle: at most ``n`` rows per customer and map task travel, and a customer with a
    huge history costs no more than others.
    """
    newest = Window.partitionBy("customer_id").orderBy(
        F.col("transaction_date").desc_nulls_last(), F.col("sheet_source").desc(), F.col("line_no").desc()
    )
    latest = clean.withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= n)
    return (
        latest.join(customers.select("customer_id").distinct(), "customer_id")
        .select(
            "customer_id",
            F.col("rank").cast("int"),
            "invoice_id",
            "transaction_date",
            "stock_code",
            "description",
            "quantity",
            "unit_price",
            "revenue",
        )
    )


def top_customers(segmented: DataFrame, k: int = 100, segment: str | None = None) -> DataFrame:
    """The ``k`` highest 90-day values (top-k sort, then ranks over those k rows only)."""
    rows = segmented if segment is None else segmented.where(F.col("action_segment") == F.lit(segment))
    top = rows.orderBy(*value_order_key()).limit(k)
    # The window runs over at most k rows.
    order = Window.orderBy(*value_order_key())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "customer_id",
        "action_segment",
        "clv_expected_90d",
        "p_alive",
        "inactivity_prob_90d",
    )


def _priority_rank() -> Column:
    p = F.col("nba_priority")
    return F.when(p == "HIGH", 0).when(p == "MEDIUM", 1).when(p == "LOW", 2).otherwise(3)


def action_queue(actions: DataFrame, priorities: list[str] | None = None, action_types: list[str] | None = None, n: int = 50) -> DataFrame:
    """Most urgent, most valuable recommended actions first, limited to ``n``."""
    rows = actions
    if priorities is not None:
        rows = rows.where(F.col("nba_priority").isin(list(priorities)))
    if action_types is not None:
        rows = rows.where(F.col("nba_recommended_action").isin(list(action_types)))
    key = [_priority_rank().asc(), F.col("nba_expected_incremental_value").desc_nulls_last(), F.col("customer_id").asc()]
    top = rows.withColumn("_prio", _priority_rank()).orderBy(*key).limit(n)
    # The window runs over at most n rows.
    order = Window.orderBy(F.col("_prio").asc(), F.col("nba_expected_incremental_value").desc_nulls_last(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("position"),
        "customer_id",
        "action_segment",
        "nba_recommended_action",
        "nba_priority",
        "nba_channel",
        "clv_expected_90d",
        "nba_expected_incremental_value",
        "nba_estimated_cost",
    )


def customer_sample(segmented: DataFrame, n: int = 1800, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``min(n, N)`` customers: the ``n`` smallest seeded hashes of the id."""
    key = F.xxhash64(F.lit(int(seed)), F.col("customer_id"))
    return (
        segmented.orderBy(key, F.col("customer_id"))
        .limit(n)
        .select("customer_id", "inactivity_prob_90d", "clv_expected_90d", "action_segment", "p_alive", "frequency")
    )


def customer_profile_view(found: DataFrame, actions: DataFrame, recent: DataFrame) -> DataFrame:
    """Search hits with action columns and their latest lines; customers without lines keep one row."""
    prof = found.join(actions.select("customer_id", "nba_recommended_action", "nba_channel"), "customer_id", "left")
    lines = recent.select("customer_id", "rank", "invoice_id", "transaction_date", "stock_code", "revenue")
    return prof.join(lines, "customer_id", "left").select(
        "customer_id",
        "action_segment",
        "risk_label",
        "clv_expected_90d",
        "nba_recommended_action",
        "nba_channel",
        "rank",
        "invoice_id",
        "transaction_date",
        "stock_code",
        "revenue",
    )
