"""Drift monitoring jobs between the two saved snapshots, and the full backtest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import drift as ops
from retentio.operators import evaluation
from retentio.operators.decisions import action_segments, next_best_action, segment_thresholds
from retentio.operators.features import DEFAULT_CUTOFF, cutoff_ts
from retentio.operators.scoring import params_dict, risk_scores, value_scores
from retentio.plans import reports
from retentio.plans.cleaning import purchase_lines, validated_clean_lines
from retentio.plans.decisions import segmented_snapshot
from retentio.plans.evaluation import model_comparison, with_baselines, write_holdout_reports
from retentio.plans.features import LATER_CUTOFF, feature_table
from retentio.plans.models import PARAM_COLUMNS, fit_features
from retentio.plans.scoring import frozen_scores
from retentio.sources.store import save_channels, save_params, save_scores
from retentio.sources.tables import model_params, read_table, score_snapshot, write_report, write_table
from retentio.sources.workspace import output_dir

DRIFT_METRICS = ["frequency", "customer_tenure_days", "total_revenue", "average_order_value", "clv_expected_90d", "inactivity_prob_90d"]


def segment_transitions(spark: SparkSession, data_dir: str, baseline: str = DEFAULT_CUTOFF, target: str = LATER_CUTOFF) -> DataFrame:
    """Segment moves of customers present in both saved snapshots."""
    return evaluation.segment_transitions(segmented_snapshot(spark, data_dir, baseline), segmented_snapshot(spark, data_dir, target))


def psi(spark: SparkSession, data_dir: str, column: str = "clv_expected_90d", baseline: str = DEFAULT_CUTOFF, target: str = LATER_CUTOFF) -> DataFrame:
    """Population stability index of one column between the snapshots."""
    return ops.psi(spark, score_snapshot(spark, data_dir, baseline), score_snapshot(spark, data_dir, target), column)


def segment_drift(spark: SparkSession, data_dir: str, baseline: str = DEFAULT_CUTOFF, target: str = LATER_CUTOFF) -> DataFrame:
    """Segment shares in both snapshots and their change in points."""
    return ops.segment_drift(segmented_snapshot(spark, data_dir, baseline), segmented_snapshot(spark, data_dir, target))


def drift_report(
    spark: SparkSession, data_dir: str, baseline: str = DEFAULT_CUTOFF, target: str = LATER_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """PSI and status per monitored column plus overall health; written as JSON with the segment drift."""
    b = score_snapshot(spark, data_dir, baseline).checkpoint(eager=True)
    t = score_snapshot(spark, data_dir, target)
    report = ops.drift_report(spark, b, t, DRIFT_METRICS)
    base = output_dir(spark, "drift_report", out_dir)
    write_report(report, f"{base}/drift_report")
    write_report(ops.segment_drift(segmented_snapshot(spark, data_dir, baseline), segmented_snapshot(spark, data_dir, target)), f"{base}/segment_drift")
    return report


def backtest_frame(feats: DataFrame, params: DataFrame, clean: DataFrame, cutoff: str, channels: DataFrame | None = None) -> DataFrame:
    """Customers scored at a cutoff with fitted parameters, baseline forecasts and what they did in the 90 days after.

    With ``channels`` each also gets its segment and next best action. Where no inactivity model
    could be fitted the probabilities are left out.
    """
    scored = value_scores(feats, params, params_dict(params, "gamma_gamma").get("population_avg_monetary"))
    if params.where("model = 'weibull'").count():
        scored = risk_scores(scored, params)
    if channels is not None:
        scored = scored.checkpoint(eager=True)
        scored = next_best_action(action_segments(scored, segment_thresholds(scored)), channels)
    return with_baselines(evaluation.with_outcomes(scored, clean, cutoff), feats).checkpoint(eager=True)


def backtest(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, later: str = LATER_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Score at a cutoff from raw extracts, compare with the holdout, rescore later with frozen models, report drift.

    Returns one metric table (section, metric, value): model errors and rank correlation on the
    90-day holdout, errors by depth of history, interval coverage, Brier score and calibration
    per probability bin, customers and value per recommended action, and the drift of the
    monitored columns between the two scorings.
    """
    base = output_dir(spark, "backtest", out_dir)
    clean = purchase_lines(spark, data_dir)
    channels = read_table(spark, data_dir, "contact_channels")
    feats = feature_table(spark, base, cutoff, clean)
    params = fit_features(feats, clean, cutoff)
    save_params(params, base)
    frame = backtest_frame(feats, params, clean, cutoff, channels)
    write_holdout_reports(frame, base)

    later_scored = risk_scores(value_scores(feature_table(spark, base, later, clean), params), params).checkpoint(eager=True)
    later_acted = next_best_action(action_segments(later_scored, segment_thresholds(later_scored)), channels)
    later_acted = spark.read.parquet(write_table(later_acted, f"{base}/later_scores"))
    drift = ops.drift_report(spark, frame, later_acted, DRIFT_METRICS)
    write_report(drift, f"{base}/drift_report")

    def rows(df: DataFrame, section: str, key: str | None, metrics: list[str]) -> DataFrame:
        label = F.lit(section) if key is None else F.concat(F.lit(section + ":"), F.col(key))
        stacked = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        return df.select(label.alias("section"), F.inline(stacked))

    outcomes = frame.select(
        "y", "frequency", F.col("clv_lower_80pct").alias("lower"), F.col("clv_upper_80pct").alias("upper"),
        F.col("inactivity_prob_90d").alias("p"), evaluation.clean_prediction(F.col("clv_expected_90d")).alias("pred"), "y_inactive",
    )
    inactive = outcomes.select("p", F.col("y_inactive").alias("y"))
    actions = frame.groupBy("nba_recommended_action").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("nba_expected_incremental_value").alias("expected_value"), F.sum("y").alias("actual_revenue")
    )
    out = (
        rows(model_comparison(frame), "holdout", "model", ["mae", "rmse", "weighted_mae", "bias_pct", "spearman"])
        .unionByName(rows(evaluation.history_depth_errors(outcomes), "history", "history_bucket", ["customers", "mean_actual", "mean_predicted", "mae", "rmse"]))
        .unionByName(rows(evaluation.interval_coverage(outcomes), "interval", None, ["coverage", "below", "above"]))
        .unionByName(rows(evaluation.brier_score(inactive), "inactivity", None, ["brier"]))
        .unionByName(rows(evaluation.reliability_bins(inactive), "calibration", "bin", ["count", "mean_predicted_prob", "observed_inactivity_rate"]))
        .unionByName(rows(actions, "action", "nba_recommended_action", ["customers", "expected_value", "actual_revenue"]))
        .unionByName(rows(drift, "drift", "metric", ["psi"]))
    )
    path = write_table(out, f"{base}/backtest_metrics")
    return spark.read.parquet(path)


QUARTERLY_CUTOFFS = ("2010-12-09", "2011-03-09", "2011-06-09", "2011-09-09")


def rolling_backtest(spark: SparkSession, data_dir: str, cutoffs: tuple[str, ...] = QUARTERLY_CUTOFFS, out_dir: str | None = None) -> DataFrame:
    """Repeat the backtest at several cutoffs, to show whether forecasts beat the baselines all year round.

    Lines are validated once, features roll forward from cutoff to cutoff, and the models are
    fitted anew at each. Calibration, coverage and errors by history depth are written per cutoff.
    """
    base = output_dir(spark, "rolling_backtest", out_dir)
    clean = purchase_lines(spark, data_dir)
    for cutoff in sorted(cutoffs):
        feats = feature_table(spark, base, cutoff, clean)
        params = fit_features(feats, clean, cutoff, need_inactivity=False)
        frame = backtest_frame(feats, params, clean, cutoff)
        write_holdout_reports(frame, f"{base}/reports/{cutoff}")
        table = model_comparison(frame).withColumn("cutoff_date", F.lit(cutoff).cast("date"))
        write_table(table, f"{base}/model_comparison", mode="append")
    return spark.read.parquet(f"{base}/model_comparison").select("cutoff_date", *[c for c in table.columns if c != "cutoff_date"])


REPORT_CUTOFFS = (*QUARTERLY_CUTOFFS, LATER_CUTOFF)
HIGH_RISK = 0.60
STABLE_FEATURES = ["frequency", "customer_tenure_days", "total_revenue", "average_order_value"]


def quarterly_portfolio_report(spark: SparkSession, data_dir: str, cutoffs: tuple[str, ...] = REPORT_CUTOFFS, out_dir: str | None = None) -> DataFrame:
    """How the customer portfolio develops from quarter to quarter under models fitted once, at the first cutoff.

    ``out_dir`` becomes a store: clean lines, features rolled forward from cutoff to cutoff, the
    fitted parameters, and a scored snapshot per cutoff, each with its segment profile and action
    summary. Scoring reads the parameters back from there.
    """
    base = output_dir(spark, "quarterly_portfolio_report", out_dir)
    first, *_ = cutoffs = sorted(cutoffs)
    clean = validated_clean_lines(spark, data_dir, base)
    save_channels(read_table(spark, data_dir, "contact_channels"), base)
    save_params(fit_features(feature_table(spark, base, first, clean), clean, first, need_inactivity=False), base)
    params = model_params(spark, base, first)
    known = params.where("model = 'weibull'").count() > 0
    upto = [F.col("transaction_date") <= cutoff_ts(c) for c in cutoffs]
    totals = clean.agg(*[F.count_if(u) for u in upto], *[F.sum(F.when(u, F.col("revenue"))) for u in upto]).first()
    rows, previous = [], None
    for i, cutoff in enumerate(cutoffs):
        feats = feature_table(spark, base, cutoff, clean)
        scored = frozen_scores(feats, params)
        save_scores(scored, base, cutoff)
        write_report(reports.segment_profile(spark, base, cutoff), f"{base}/segment_profile/{cutoff}")
        write_report(reports.action_summary(spark, base, cutoff), f"{base}/action_summary/{cutoff}")
        n, value, alive, risky = scored.agg(F.count("*"), F.avg("clv_expected_90d"), F.avg("p_alive"), F.count_if(F.col("inactivity_prob_90d") >= HIGH_RISK)).first()
        drift = max(v for v, _ in ops.psi_values(previous, feats, STABLE_FEATURES).values()) if previous is not None else None
        rows.append((dt.date.fromisoformat(cutoff), n, totals[i], totals[len(cutoffs) + i], value, alive, risky if known else None, drift))
        previous = feats
    report = spark.createDataFrame(
        rows,
        "cutoff_date date, customers long, clean_transactions long, total_revenue decimal(28,4), mean_clv_90d double, mean_p_alive double, "
        "high_risk_customers long, max_feature_psi double",
    )
    write_report(report, f"{base}/portfolio_report")
    return report


REFIT_PSI = 0.25


def refit_on_drift(
    spark: SparkSession, data_dir: str, fitted_at: str = DEFAULT_CUTOFF, cutoff: str = LATER_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Refit the models at ``cutoff`` if customers have drifted since ``fitted_at``; otherwise return the saved parameters.

    Both sides are scored with the saved parameters, so only the customers differ. The drift
    report is written, and refitted parameters go into a table of their own beside the saved one.
    """
    base = output_dir(spark, "refit_on_drift", out_dir)
    clean = purchase_lines(spark, data_dir)
    saved = model_params(spark, data_dir, fitted_at)
    before, after = (frozen_scores(feature_table(spark, base, day, clean), saved) for day in (fitted_at, cutoff))
    drift = ops.drift_report(spark, before, after, DRIFT_METRICS)
    write_report(drift, f"{base}/drift_report")
    worst = drift.where("metric = 'overall'").collect()[0]["psi"]
    refitted = worst >= REFIT_PSI
    if refitted:
        params = fit_features(feature_table(spark, base, cutoff, clean), clean, cutoff)
        save_params(params, base)
    else:
        params = saved.withColumn("cutoff_date", F.lit(fitted_at).cast("date"))
    return params.select("cutoff_date", *PARAM_COLUMNS, F.lit(refitted).alias("refitted"), F.lit(float(worst)).alias("max_psi"))
