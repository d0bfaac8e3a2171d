"""Value-and-risk action segments, next best action and campaign planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions.ranking import exact_quantiles, with_positions
from retentio.functions.rounding import ratio_half_even, round_half_even

DEFAULT_CONTACT_COST = 0.05

# Action segments in rule order with their policy: default action, priority,
# channel (before the value-dependent switches), uplift, description, objective.
SEGMENT_POLICY = [
    ("New Customer", "LOW_COST_ENGAGEMENT", "MEDIUM", "email", 0.15,
     "Recently acquired, at most one repeat purchase day", "Build the second purchase habit"),
    ("Champions / High Value Active", "LOYALTY_REWARD", "HIGH", "email", 0.08,
     "Top-quartile expected value, active and likely alive", "Keep and reward the best customers"),
    ("High Value At Risk", "RETENTION", "HIGH", "email", 0.18,
     "Top-quartile expected value but at risk of lapsing", "Win back value before it is lost"),
    ("Growing Customer", "UPSELL", "MEDIUM", "email", 0.12,
     "Mid value, repeat buyer, low inactivity risk", "Grow basket size and frequency"),
    ("Loyal Mid Value", "CROSS_SELL", "MEDIUM", "email", 0.10,
     "Mid value, has repeated, moderate risk", "Broaden the product mix"),
    ("Reactivation Candidate", "REACTIVATION", "MEDIUM", "email", 0.10,
     "Spent above the median before, now at risk but not long gone", "Bring a proven spender back"),
    ("Low Value Active", "LOW_COST_ENGAGEMENT", "LOW", "email", 0.05,
     "Bottom-quartile expected value, still active", "Stay present at minimal cost"),
    ("Dormant", "NO_ACTION", "LOW", "email", 0.0,
     "Low value and inactive", "Avoid spending on unlikely returns"),
]
SEGMENTS = [row[0] for row in SEGMENT_POLICY]

CAMPAIGN_DEFAULTS = {
    "base_response_rate": 0.12,
    "avg_incremental_aov": 45.0,
    "discount_pct": 0.10,
    "fixed_creative_cost": 250.0,
}

_LOOKUP_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = _LOOKUP_MAX_ROWS) -> DataFrame:
    """Broadcast a lookup table only after checking it is small; otherwise join it normally."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def policy_table(spark: SparkSession) -> DataFrame:
    schema = "action_segment string, default_action string, priority string, base_channel string, uplift double, description string, objective string"
    return spark.createDataFrame(SEGMENT_POLICY, schema)


def segment_thresholds(customers: DataFrame) -> tuple[float | None, float | None, float | None]:
    """(P75, P25) of 90-day value and the median revenue; exact, linear interpolation."""
    high, low = exact_quantiles(customers, "clv_expected_90d", [0.75, 0.25])
    (median,) = exact_quantiles(customers, "total_revenue", [0.5])
    return high, low, median


def thresholds_frame(spark: SparkSession, thresholds: tuple) -> DataFrame:
    return spark.createDataFrame([thresholds], "high_clv_threshold double, low_clv_threshold double, median_revenue double")


def _filled(name: str) -> Column:
    c = F.col(name).cast("double")
    return F.when(c.isNull() | F.isnan(c), F.lit(0.5)).otherwise(c)


def scoring_inputs(df: DataFrame) -> DataFrame:
    """Add helper columns ``_clv``, ``_risk``, ``_alive`` (0.5 when absent; a NaN value stays NaN)."""
    clv = F.col("clv_expected_90d").cast("double")
    cols = {
        "_clv": F.when(clv.isNull(), F.lit(0.5)).otherwise(clv),
        "_risk": _filled("inactivity_prob_90d") if "inactivity_prob_90d" in df.columns else F.lit(0.5),
        "_alive": _filled("p_alive") if "p_alive" in df.columns else F.lit(0.5),
    }
    return df.withColumns(cols)


def action_segments(customers: DataFrame, thresholds: tuple) -> DataFrame:
    """Add ``action_segment``: first matching rule of the eight value-and-risk segments."""
    high, low, median = (F.lit(t).cast("double") for t in thresholds)
    df = scoring_inputs(customers)
    clv, risk, alive = F.col("_clv"), F.col("_risk"), F.col("_alive")
    real = ~F.isnan(clv)
    top = real & (clv >= high)
    mid = real & (clv >= low) & (clv < high)
    bottom = real & (clv < low)
    tenure = F.col("customer_tenure_days")
    freq = F.col("frequency")
    seg = (
        F.when((tenure <= 60) & (freq <= 1), SEGMENTS[0])
        .when(top & (risk < 0.60) & (alive >= 0.50), SEGMENTS[1])
        .when(top & ((risk >= 0.60) | (alive < 0.50)), SEGMENTS[2])
        .when(mid & (freq >= 2) & (risk < 0.35), SEGMENTS[3])
        .when(mid & (freq >= 1) & (risk < 0.60), SEGMENTS[4])
        .when((F.col("total_revenue") >= median) & ((risk >= 0.60) | (alive < 0.35)) & (F.col("days_since_last_purchase") <= 300), SEGMENTS[5])
        .when(bottom & (risk < 0.60), SEGMENTS[6])
        .otherwise(SEGMENTS[7])
    )
    return df.withColumn("action_segment", seg)


def segment_mix(segmented: DataFrame) -> DataFrame:
    """Count and share per present segment with its default action, priority and texts."""
    spark = segmented.sparkSession
    total = segmented.count()
    counts = segmented.groupBy("action_segment").agg(F.count(F.lit(1)).alias("customers"))
    return counts.join(F.broadcast(policy_table(spark)), "action_segment", "left").select(
        "action_segment",
        F.col("customers").cast("long"),
        ratio_half_even(F.col("customers"), F.lit(total), 4).alias("share"),
        "default_action",
        "priority",
        "description",
        "objective",
    )


def next_best_action(segmented: DataFrame, channels: DataFrame) -> DataFrame:
    """Add the recommended action, priority, channel, offer, reason, cost, incremental value, risk and confidence."""
    spark = segmented.sparkSession
    pushable = channels.where(F.col("channel") == "push").limit(1).count() > 0
    joined = segmented.join(F.broadcast(policy_table(spark)), "action_segment", "left")
    clv = F.col("_clv")
    seg = F.col("action_segment")
    channel = (
        F.when(seg == SEGMENTS[1], F.when(clv > 500, "direct_mail").otherwise("email"))
        .when(seg == SEGMENTS[2], F.when(clv > 300, "sms").otherwise("email"))
        .when(seg == SEGMENTS[6], F.lit("push" if pushable else "email"))
        .otherwise(F.col("base_channel"))
    )
    with_channel = joined.withColumn("nba_channel", channel)
    costs = broadcast_if_small(channels.select(F.col("channel").alias("nba_channel"), F.col("cost_per_contact")))
    priced = with_channel.join(costs, "nba_channel", "left")
    spread = F.coalesce(F.col("clv_uncertainty_spread").cast("double"), F.lit(1.5)) if "clv_uncertainty_spread" in segmented.columns else F.lit(1.5)
    risk, alive = F.col("_risk"), F.col("_alive")
    return priced.withColumns(
        {
            "nba_recommended_action": F.col("default_action"),
            "nba_priority": F.col("priority"),
            "nba_offer": F.format_string("%s offer via %s", F.lower(F.regexp_replace(F.col("default_action"), "_", " ")), F.col("nba_channel")),
            "nba_reason": F.format_string("%s: %s", seg, F.col("objective")),
            "nba_estimated_cost": F.coalesce(F.col("cost_per_contact"), F.lit(DEFAULT_CONTACT_COST)),
            "nba_expected_incremental_value": F.when(~F.isnan(clv), round_half_even(clv * F.col("uplift"), 2)),
            "nba_risk_level": F.when((risk >= 0.60) | (alive < 0.40), "HIGH").when(risk >= 0.35, "MEDIUM").otherwise("LOW"),
            "nba_confidence": F.when(spread < 1, "HIGH").when(spread < 2.5, "MEDIUM").otherwise("LOW"),
        }
    ).drop("default_action", "priority", "base_channel", "uplift", "description", "objective", "cost_per_contact")


def value_order_key() -> list[Column]:
    """Highest 90-day value first (NaN and null last), ties by customer id."""
    clv = F.col("clv_expected_90d").cast("double")
    return [F.when(~F.isnan(clv), clv).desc_nulls_last(), F.col("customer_id").asc()]


def campaign_audience(segmented: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Top ``campaign_size`` customers by value of each scenario's target segment.

    Ranks within segment come from one distributed global ordering by
    (segment, value desc, id) minus each segment's first position (at most a few
    segments), never a per-segment window that would put a large segment in one
    task. Scenarios are a small planning table joined after a size check.
    """
    keyed = segmented.select("customer_id", "action_segment", "clv_expected_90d")
    ordered = with_positions(keyed, [F.col("action_segment").asc_nulls_last()] + value_order_key(), name="_pos")
    starts = ordered.groupBy("action_segment").agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_pool"))
    ranked = ordered.join(F.broadcast(starts), "action_segment").withColumn("rank", (F.col("_pos") - F.col("_start") + 1).cast("int"))
    plans = broadcast_if_small(scenarios.select("scenario_id", F.col("target_segment").alias("action_segment"), "campaign_size"))
    return ranked.join(plans, "action_segment").where(F.col("rank") <= F.col("campaign_size")).select(
        "scenario_id", "customer_id", "rank", "clv_expected_90d"
    )


def _num(name: str) -> Column:
    c = F.col(name).cast("double")
    return F.when(c.isNull() | F.isnan(c), F.lit(CAMPAIGN_DEFAULTS[name])).otherwise(c)


def campaign_roi(segmented: DataFrame, scenarios: DataFrame, channels: DataFrame) -> DataFrame:
    """Audience size, responders, revenue, cost, net return and ROI per scenario, all in one result."""
    audience = campaign_audience(segmented, scenarios)
    clv = F.col("clv_expected_90d").cast("double")
    per = audience.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("targeted_customers"),
        F.avg(F.when(~F.isnan(clv), clv)).alias("_avg_clv"),
    )
    pools = segmented.groupBy(F.col("action_segment").alias("target_segment")).agg(F.count(F.lit(1)).alias("available_customers"))
    costs = channels.select("channel", "cost_per_contact")
    base = scenarios.join(broadcast_if_small(pools), "target_segment", "left").join(per, "scenario_id", "left").join(
        broadcast_if_small(costs), "channel", "left"
    )
    targeted = F.coalesce(F.col("targeted_customers"), F.lit(0)).cast("long")
    responders = F.rint(targeted.cast("double") * _num("base_response_rate")).cast("long")
    gross = responders.cast("double") * _num("avg_incremental_aov")
    contact = F.coalesce(F.col("cost_per_contact"), F.lit(DEFAULT_CONTACT_COST))
    cost = _num("fixed_creative_cost") + targeted.cast("double") * contact + gross * _num("discount_pct")
    net = gross - cost
    return base.select(
        "scenario_id",
        "target_segment",
        "action",
        "channel",
        F.coalesce(F.col("available_customers"), F.lit(0)).cast("long").alias("available_customers"),
        targeted.alias("targeted_customers"),
        round_half_even(F.coalesce(F.col("_avg_clv"), F.lit(0.0)), 2).alias("avg_clv_targeted"),
        responders.alias("expected_responders"),
        round_half_even(gross, 2).alias("gross_revenue"),
        round_half_even(cost, 2).alias("total_cost"),
        round_half_even(net, 2).alias("net_return"),
        round_half_even(F.lit(100.0) * net / F.greatest(F.lit(1.0), cost), 2).alias("roi_pct"),
    )
