"""Point-in-time customer features.

Clean lines at or before a cutoff are rolled up three times, each step an
aggregate that combines map-side (so a customer holding a large share of the
lines never lands whole in one task):

lines -> orders (customer, invoice) -> purchase days (customer, day) -> customers.

Repeat-order spend is the total minus the first day's share, taken with
``min_by`` over days, so no per-customer window or join back is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.ranking import exact_quantiles, rank_bins, with_positions
from retentio.functions.rounding import MICROS_PER_DAY, hundredths_of_day, micros_between, money, ratio_half_even
from retentio.operators.cleaning import input_order
from retentio.sources.workspace import ensure_checkpoint_dir

DEFAULT_CUTOFF = "2010-12-09"


def cutoff_ts(cutoff: str) -> Column:
    """A cutoff as a ``timestamp_ntz`` literal; a bare date means midnight at its start."""
    return F.lit(cutoff).cast("timestamp_ntz")


def temporal_split(clean: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Training lines (time <= cutoff) and holdout lines (time > cutoff)."""
    c = cutoff_ts(cutoff)
    return clean.where(F.col("transaction_date") <= c), clean.where(F.col("transaction_date") > c)


def split_audit(clean: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """One row per side with line count and time span, both sides always present."""
    c = cutoff_ts(cutoff)
    ts = F.col("transaction_date")
    is_train = ts <= c
    is_hold = ts > c
    agg = clean.agg(
        F.count_if(is_train).alias("_tr_n"),
        F.min(F.when(is_train, ts)).alias("_tr_min"),
        F.max(F.when(is_train, ts)).alias("_tr_max"),
        F.count_if(is_hold).alias("_ho_n"),
        F.min(F.when(is_hold, ts)).alias("_ho_min"),
        F.max(F.when(is_hold, ts)).alias("_ho_max"),
    )
    sides = [
        F.struct(F.lit(name).alias("side"), F.col(f"{p}_n").cast("long").alias("rows"), F.col(f"{p}_min").alias("min_date"), F.col(f"{p}_max").alias("max_date"))
        for name, p in (("train", "_tr"), ("holdout", "_ho"))
    ]
    return agg.select(F.inline(F.array(*sides)))


def order_rollup(train: DataFrame) -> DataFrame:
    """One row per (customer, invoice): time, day, revenue, items, distinct products, first line's country."""
    return (
        train.groupBy("customer_id", "invoice_id")
        .agg(
            F.min("transaction_date").alias("order_date"),
            F.sum("revenue").alias("order_revenue"),
            F.sum("quantity").cast("long").alias("order_items"),
            F.count_distinct("stock_code").alias("order_unique_skus"),
            F.min_by("country", input_order()).alias("country"),
        )
        .withColumn("order_day", F.to_date("order_date"))
        .select("customer_id", "invoice_id", "order_date", "order_day", "order_revenue", "order_items", "order_unique_skus", "country")
    )


def customer_rollup(orders: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Lifetime and spend columns per customer, plus ``tenure_hundredths`` (tenure in 1/100 day).

    Exact money (``_revenue_exact``) is kept for later exact ratios.
    """
    daily = orders.groupBy("customer_id", "order_day").agg(
        F.sum("order_revenue").alias("day_revenue"),
        F.count(F.lit(1)).alias("day_orders"),
        F.min("order_date").alias("day_first"),
        F.max("order_date").alias("day_last"),
        F.max_by("country", F.struct("order_date", "invoice_id")).alias("day_country"),
        F.max(F.struct("order_date", "invoice_id")).alias("day_key"),
    )
    cust = daily.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_days"),
        F.sum("day_orders").alias("total_orders"),
        F.sum("day_revenue").alias("_revenue_exact"),
        F.min("day_first").alias("first_purchase_date"),
        F.max("day_last").alias("last_purchase_date"),
        F.min_by(F.struct("day_revenue", "day_orders"), "order_day").alias("_first_day"),
        F.max_by("day_country", "day_key").alias("country"),
    )
    c = cutoff_ts(cutoff)
    tenure_us = F.greatest(micros_between(c, F.col("first_purchase_date")), F.lit(MICROS_PER_DAY))
    since_us = F.greatest(micros_between(c, F.col("last_purchase_date")), F.lit(0))
    recency_us = micros_between(F.col("last_purchase_date"), F.col("first_purchase_date"))
    repeat_rev = F.col("_revenue_exact") - F.col("_first_day.day_revenue")
    repeat_orders = F.col("total_orders") - F.col("_first_day.day_orders")
    return cust.select(
        "customer_id",
        "first_purchase_date",
        "last_purchase_date",
        (F.col("_days") - 1).cast("long").alias("frequency"),
        (hundredths_of_day(tenure_us).cast("double") / 100.0).alias("customer_tenure_days"),
        (hundredths_of_day(recency_us).cast("double") / 100.0).alias("recency_days"),
        (hundredths_of_day(since_us).cast("double") / 100.0).alias("days_since_last_purchase"),
        F.date_format("first_purchase_date", "yyyy-MM").alias("cohort_month"),
        "country",
        F.col("total_orders").cast("long").alias("total_orders"),
        money(F.col("_revenue_exact")).alias("total_revenue"),
        ratio_half_even(F.col("_revenue_exact"), F.col("total_orders"), 2).alias("average_order_value"),
        F.when(F.col("_days") > 1, ratio_half_even(repeat_rev, repeat_orders, 2)).otherwise(F.lit(0.0)).alias("monetary_value"),
        hundredths_of_day(tenure_us).alias("tenure_hundredths"),
        "_revenue_exact",
    )


def order_state(lines: DataFrame) -> DataFrame:
    """What the features need to know of each order, so that later lines can be added (``merged_orders``)."""
    return lines.groupBy("customer_id", "invoice_id").agg(
        F.min("transaction_date").alias("order_date"),
        F.sum("revenue").cast("decimal(28,4)").alias("order_revenue"),
        F.min(F.struct(input_order().alias("line"), "country")).alias("first_line"),
    )


def merged_orders(states: DataFrame) -> DataFrame:
    """One row per order from several states: an order can have lines on both sides of a cutoff."""
    return states.groupBy("customer_id", "invoice_id").agg(
        F.min("order_date").alias("order_date"),
        F.sum("order_revenue").cast("decimal(28,4)").alias("order_revenue"),
        F.min("first_line").alias("first_line"),
    )


def features_from_state(orders: DataFrame, products: DataFrame, cutoff: str) -> DataFrame:
    """The full feature table from order states and the distinct (customer, product, month) rows."""
    ensure_checkpoint_dir(orders.sparkSession)
    orders = orders.withColumns({"order_day": F.to_date("order_date"), "country": F.col("first_line.country")})
    base = customer_activity(customer_rollup(orders, cutoff), line_activity(products)).checkpoint(eager=True)
    return rfm_segments(rfm_scores(base)).select(*FEATURE_COLUMNS)


LIFETIME_COLUMNS = [
    "customer_id",
    "first_purchase_date",
    "last_purchase_date",
    "frequency",
    "customer_tenure_days",
    "recency_days",
    "days_since_last_purchase",
    "cohort_month",
    "country",
]
SPEND_COLUMNS = ["customer_id", "total_orders", "total_revenue", "average_order_value", "monetary_value"]
ACTIVITY_COLUMNS = ["customer_id", "unique_products", "active_months", "purchase_frequency"]
RFM_COLUMNS = ["customer_id", "r_score", "f_score", "m_score", "rfm_composite"]

FEATURE_COLUMNS = (
    LIFETIME_COLUMNS
    + SPEND_COLUMNS[1:]
    + ACTIVITY_COLUMNS[1:]
    + RFM_COLUMNS[1:]
    + ["rfm_segment"]
)


def line_activity(train: DataFrame) -> DataFrame:
    """Distinct products and distinct active months per customer."""
    return train.groupBy("customer_id").agg(
        F.count_distinct("stock_code").alias("unique_products"),
        F.count_distinct("invoice_month").alias("active_months"),
    )


def customer_activity(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Join activity counts and add orders per 30 days of (rounded) tenure, to 3 decimals."""
    joined = customers.join(activity, "customer_id", "left")
    return joined.withColumn(
        "purchase_frequency",
        ratio_half_even(F.col("total_orders") * F.lit(3000), F.col("tenure_hundredths"), 3),
    )


def rfm_scores(features: DataFrame) -> DataFrame:
    """Add r_score, f_score, m_score (1..5) and rfm_composite.

    F and M are rank bins over frequency and total revenue (ties by customer id
    as text). R cuts days since last purchase at its exact quintiles, most recent
    quintile 5; when two edges coincide it falls back to reversed rank bins.
    Ranks come from the distributed ordering of just these columns; ``features`` should be
    checkpointed or cached, it is read several times.
    """
    n = features.count()
    values = features.select("customer_id", "frequency", "total_revenue", "days_since_last_purchase")
    ranked = with_positions(values, [F.col("frequency"), F.col("customer_id")], name="_fpos")
    ranked = ranked.withColumn("f_score", rank_bins(F.col("_fpos"), n))
    ranked = with_positions(ranked, [F.col("total_revenue"), F.col("customer_id")], name="_mpos")
    ranked = ranked.withColumn("m_score", rank_bins(F.col("_mpos"), n))
    edges = exact_quantiles(features, "days_since_last_purchase", [0.0, 0.2, 0.4, 0.6, 0.8, 1.0])
    distinct_edges = None not in edges and len(set(edges)) == len(edges)
    if distinct_edges:
        below = sum((F.col("days_since_last_purchase") > F.lit(e)).cast("int") for e in edges[1:5])
        ranked = ranked.withColumn("r_score", (F.lit(5) - below).cast("int"))
    else:
        ranked = with_positions(ranked, [F.col("days_since_last_purchase"), F.col("customer_id")], name="_rpos")
        ranked = ranked.withColumn("r_score", (F.lit(6) - rank_bins(F.col("_rpos"), n)).cast("int")).drop("_rpos")
    return features.join(ranked.select("customer_id", "r_score", "f_score", "m_score"), "customer_id").withColumn(
        "rfm_composite", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    )


def rfm_segments(scored: DataFrame) -> DataFrame:
    """Add ``rfm_segment``: eight rule-based labels, first match wins."""
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    seg = (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 3), "Loyal Customers")
        .when((r >= 4) & (f <= 2), "Recent / New Customers")
        .when((r <= 2) & (f >= 3) & (m >= 3), "Can't Lose Them")
        .when((r <= 2) & (f >= 2), "At Risk")
        .when((r >= 3) & (f <= 2), "Promising / Potential")
        .when((r <= 2) & (f <= 2) & (m >= 3), "Hibernating")
        .otherwise("Lost / Dormant")
    )
    return scored.withColumn("rfm_segment", seg)


def customer_base(clean: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Lifetimes, spend and activity per customer at ``cutoff`` (no RFM), with helper columns."""
    train, _ = temporal_split(clean, cutoff)
    customers = customer_rollup(order_rollup(train), cutoff)
    return customer_activity(customers, line_activity(train))


def customer_features(clean: DataFrame, cutoff: str = DEFAULT_CUTOFF, keep_helpers: bool = False) -> DataFrame:
    """The full point-in-time feature table: one row per customer with a line at or before ``cutoff``.

    The base table is checkpointed once (it feeds several rankings), then RFM
    scores and segments are added.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    base = customer_base(clean, cutoff).checkpoint(eager=True)
    feats = rfm_segments(rfm_scores(base))
    if keep_helpers:
        return feats
    return feats.select(*FEATURE_COLUMNS)
