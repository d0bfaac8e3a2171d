"""Segments, campaigns, transitions and drift on small hand-made tables."""

from pyspark.sql import functions as F

from retentio.operators import decisions, reports


def _channels(spark):
    return spark.createDataFrame([("email", 0.05), ("sms", 0.20), ("direct_mail", 2.50), ("push", 0.02)], "channel string, cost_per_contact double")


def test_campaign_return(spark):
    rows = [(f"h{i}", "High Value At Risk", 500.0) for i in range(40)] + [(f"c{i}", "Champions / High Value Active", 800.0) for i in range(60)]
    seg = spark.createDataFrame(rows, "customer_id string, action_segment string, clv_expected_90d double")
    scen = spark.createDataFrame(
        [(1, "High Value At Risk", "RETENTION", 30, "sms", 0.20, 70.0, 0.10, 100.0), (2, "Nobody", "X", 10, "whatsapp", None, None, None, None)],
        "scenario_id long, target_segment string, action string, campaign_size long, channel string, base_response_rate double, "
        "avg_incremental_aov double, discount_pct double, fixed_creative_cost double",
    )
    roi = {r["scenario_id"]: r for r in decisions.campaign_roi(seg, scen, _channels(spark)).collect()}
    r1 = roi[1]
    assert (r1["available_customers"], r1["targeted_customers"], r1["expected_responders"]) == (40, 30, 6)
    assert (r1["gross_revenue"], r1["total_cost"], r1["net_return"], r1["roi_pct"]) == (420.0, 148.0, 272.0, 183.78)
    assert roi[2]["targeted_customers"] == 0 and roi[2]["total_cost"] == 250.0
    audience = decisions.campaign_audience(seg, scen).where("scenario_id = 1").orderBy("rank").collect()
    assert [r["rank"] for r in audience] == list(range(1, 31))
    assert [r["customer_id"] for r in audience[:3]] == ["h0", "h1", "h10"]


def test_action_segments_rules(spark):
    cols = "customer_id string, customer_tenure_days double, frequency long, clv_expected_90d double, inactivity_prob_90d double, p_alive double, total_revenue double, days_since_last_purchase double"
    rows = [
        ("new", 30.0, 1, 900.0, 0.1, 0.9, 10.0, 5.0),
        ("champ", 300.0, 5, 900.0, 0.1, 0.9, 10.0, 5.0),
        ("atrisk", 300.0, 5, 900.0, 0.7, 0.9, 10.0, 5.0),
        ("grow", 300.0, 3, 100.0, 0.2, 0.9, 10.0, 5.0),
        ("loyal", 300.0, 1, 100.0, 0.5, 0.9, 10.0, 5.0),
        ("react", 300.0, 0, 5.0, 0.9, 0.2, 5000.0, 100.0),
        ("low", 300.0, 0, 5.0, 0.1, 0.9, 10.0, 5.0),
        ("dorm", 300.0, 0, float("nan"), None, None, 10.0, 400.0),
    ]
    df = spark.createDataFrame(rows, cols)
    got = {r["customer_id"]: r["action_segment"] for r in decisions.action_segments(df, (500.0, 50.0, 100.0)).collect()}
    assert got == {
        "new": "New Customer", "champ": "Champions / High Value Active", "atrisk": "High Value At Risk", "grow": "Growing Customer",
        "loyal": "Loyal Mid Value", "react": "Reactivation Candidate", "low": "Low Value Active", "dorm": "Dormant",
    }
    acted = {r["customer_id"]: r for r in decisions.next_best_action(decisions.action_segments(df, (500.0, 50.0, 100.0)), _channels(spark)).collect()}
    assert acted["champ"]["nba_channel"] == "direct_mail" and acted["atrisk"]["nba_channel"] == "sms"
    assert acted["low"]["nba_channel"] == "push" and acted["dorm"]["nba_estimated_cost"] == 0.05
    assert acted["dorm"]["nba_expected_incremental_value"] is None
    assert acted["champ"]["nba_expected_incremental_value"] == 72.0


def test_top_k_and_queue(spark):
    rows = [(f"c{i}", "S" if i % 2 else "T", float(i % 7), 0.5, 0.5) for i in range(30)] + [("nan", "S", float("nan"), 0.5, 0.5)]
    seg = spark.createDataFrame(rows, "customer_id string, action_segment string, clv_expected_90d double, p_alive double, inactivity_prob_90d double")
    top = reports.top_customers(seg, 5).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5] and top[0]["clv_expected_90d"] == 6.0
    assert top[0]["customer_id"] == "c13"
    sample = reports.customer_sample(seg.withColumn("frequency", F.lit(1)), 10, 42).collect()
    again = reports.customer_sample(seg.withColumn("frequency", F.lit(1)).repartition(4), 10, 42).collect()
    assert len(sample) == 10 and {r["customer_id"] for r in sample} == {r["customer_id"] for r in again}
