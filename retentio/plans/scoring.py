"""Scoring jobs: saved scores with stored parameters, full scoring from raw extracts, what-if rescoring."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import decisions, inactivity, purchase, spend, value
from retentio.operators.features import DEFAULT_CUTOFF
from retentio.operators.intervals import value_ranges
from retentio.operators.merge import merge_by_key, read_current
from retentio.operators.scoring import full_scores, params_dict, risk_scores
from retentio.plans.cleaning import clean_lines, purchase_lines, saved_clean_lines, validated_clean_lines
from retentio.plans.features import LATER_CUTOFF, feature_table, features_at
from retentio.plans.models import fit_all, fit_features, kaplan_meier as km_job
from retentio.sources.extracts import delivered_rows
from retentio.sources.store import save_channels, save_params, save_scores
from retentio.sources.tables import latest_per_key, model_params, read_table, score_snapshot, write_table
from retentio.sources.workspace import ensure_checkpoint_dir, output_dir

SCORE_COLUMNS = [
    "customer_id",
    "frequency",
    "recency_days",
    "customer_tenure_days",
    "days_since_last_purchase",
    "total_revenue",
    "average_order_value",
    "monetary_value",
    "rfm_segment",
    "p_alive",
    "exp_purchases_90d",
    "exp_avg_monetary",
    "clv_expected_30d",
    "clv_expected_90d",
    "clv_expected_180d",
    "clv_expected_365d",
    "clv_lower_80pct",
    "clv_upper_80pct",
    "clv_uncertainty_spread",
    "inactivity_prob_30d",
    "inactivity_prob_60d",
    "inactivity_prob_90d",
    "inactivity_risk_tier",
    "action_segment",
    "nba_recommended_action",
    "nba_priority",
    "nba_channel",
    "nba_estimated_cost",
    "nba_expected_incremental_value",
    "nba_risk_level",
    "nba_confidence",
]


def _snapshot(spark: SparkSession, data_dir: str, snapshot: str) -> DataFrame:
    return score_snapshot(spark, data_dir, snapshot)


def _bg(spark, data_dir, snapshot):
    return params_dict(model_params(spark, data_dir, snapshot), "bgnbd")


def p_alive(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF, params_dir: str | None = None) -> DataFrame:
    """Probability alive per saved customer from the purchase model stored in ``params_dir``, by default the data folder."""
    return purchase.p_alive(_snapshot(spark, data_dir, snapshot).drop("p_alive"), _bg(spark, params_dir or data_dir, snapshot)).select("customer_id", "p_alive")


def expected_purchases(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF) -> DataFrame:
    """Expected repeat purchases in 30, 90, 180 and 365 days per saved customer."""
    out = purchase.expected_purchases(_snapshot(spark, data_dir, snapshot), _bg(spark, data_dir, snapshot))
    return out.select("customer_id", *[f"exp_purchases_{h}d" for h in purchase.HORIZONS])


def _spend(spark: SparkSession, data_dir: str, snapshot: str) -> DataFrame:
    snap = _snapshot(spark, data_dir, snapshot)
    gg = params_dict(model_params(spark, data_dir, snapshot), "gamma_gamma")
    return spend.expected_spend(snap, gg, spend.population_mean_monetary(snap))


def expected_spend(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF) -> DataFrame:
    """Expected average order value per saved customer."""
    return _spend(spark, data_dir, snapshot).select("customer_id", "exp_avg_monetary")


def inactivity_risk(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF) -> DataFrame:
    """30/60/90-day inactivity probabilities and tier per saved customer from the stored Weibull model."""
    snap = _snapshot(spark, data_dir, snapshot).drop("inactivity_prob_90d")
    out = risk_scores(snap, model_params(spark, data_dir, snapshot))
    return out.select("customer_id", "inactivity_prob_30d", "inactivity_prob_60d", "inactivity_prob_90d", "inactivity_risk_tier")


def survival_curve(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Kaplan-Meier and stored-Weibull survival on a 100-point day grid."""
    km = km_job(spark, data_dir, cutoff)
    wb = params_dict(model_params(spark, data_dir, cutoff), "weibull")
    return inactivity.survival_curve(km, wb)


def _expected_values(spark: SparkSession, data_dir: str, snapshot: str) -> DataFrame:
    snap = _snapshot(spark, data_dir, snapshot).drop("p_alive", "clv_expected_90d")
    params = model_params(spark, data_dir, snapshot)
    bg = params_dict(params, "bgnbd")
    gg = params_dict(params, "gamma_gamma")
    scored = purchase.expected_purchases(snap, bg)
    scored = spend.expected_spend(scored, gg, spend.population_mean_monetary(snap))
    return value.clv_expected(scored)


def clv_expected(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF) -> DataFrame:
    """Expected customer value over 30, 90, 180 and 365 days per saved customer."""
    return _expected_values(spark, data_dir, snapshot).select("customer_id", *[f"clv_expected_{h}d" for h in value.HORIZONS])


def spend_dispersion(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF) -> DataFrame:
    """Population Gamma shape of expected baskets."""
    return value.spend_dispersion(_spend(spark, data_dir, snapshot))


def clv_interval(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF, seed: int = 42, draws: int = 1000) -> DataFrame:
    """80% Monte Carlo interval of 90-day value and its relative spread per saved customer."""
    ensure_checkpoint_dir(spark)
    scored = _expected_values(spark, data_dir, snapshot).checkpoint(eager=True)
    shape = float(value.spend_dispersion(scored).collect()[0]["shape"])
    out = value.clv_interval(scored.drop("clv_lower_80pct", "clv_upper_80pct", "clv_uncertainty_spread"), shape, seed=seed, draws=draws)
    return out.select("customer_id", "clv_lower_80pct", "clv_upper_80pct", "clv_uncertainty_spread", "clv_interval_method")


def score_features(features: DataFrame, params: DataFrame, channels: DataFrame, population_mean: float | None = None, seed: int = 42) -> DataFrame:
    """All scores, segment and next best action for a feature table under given parameters."""
    return full_scores(features, params, channels, population_mean, seed)


def score_customers(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, out_dir: str | None = None, write: bool = True
) -> DataFrame:
    """The whole scoring job: raw extracts and a cutoff in, one scored row per customer out.

    Features are built and checkpointed once; the three models are fitted on
    them; scoring, segmentation and actions follow. With ``write`` the
    parameters, the scored table (with its cutoff), the cohort tables and the
    campaign comparison are written under ``out_dir``. Reports and monitoring jobs
    can take ``out_dir`` as their data folder: it holds clean lines, parameters,
    channels and all scorings made there.
    """
    base = output_dir(spark, "score_customers", out_dir)
    clean = saved_clean_lines(spark, base)
    if clean is None:
        clean = validated_clean_lines(spark, data_dir, base)
    params, feats, _ = fit_all(spark, data_dir, cutoff, clean=clean)
    gg_mean = params_dict(params, "gamma_gamma").get("population_avg_monetary")
    channels = read_table(spark, data_dir, "contact_channels")
    scored = full_scores(feats, params, channels, gg_mean)
    if not write:
        return scored.select(*SCORE_COLUMNS)
    from retentio.plans.cohorts import write_cohort_tables

    save_params(params, base)
    save_channels(channels, base)
    run = f"{cutoff}-{uuid.uuid4().hex[:8]}"
    scored = scored.select(*SCORE_COLUMNS, "country", "total_orders", F.lit(cutoff).cast("date").alias("score_cutoff"))
    stored = spark.read.parquet(write_table(scored, f"{base}/scored_customers/{run}"))
    save_scores(stored, base, cutoff)
    write_cohort_tables(clean, f"{base}/cohorts/{run}")
    scenarios = read_table(spark, data_dir, "campaign_scenarios")
    write_table(decisions.campaign_roi(stored, scenarios, channels), f"{base}/campaign_comparison/{run}", csv=True)
    return stored.select(*SCORE_COLUMNS)


def score_customers_at(spark: SparkSession, data_dir: str, cutoff: str = LATER_CUTOFF, store_dir: str | None = None) -> DataFrame:
    """Score every customer at any cutoff, with models fitted there, from the features in a store.

    ``store_dir`` keeps clean lines, features, parameters and scores of all cutoffs. What it lacks
    is made: extracts are validated only where no clean lines are saved, and features roll forward
    from the latest earlier cutoff. Each run adds its parameters and scores.

    A clean table that the caller keeps in ``store_dir`` (``load_lines``) counts as it is. Otherwise
    lines and features are kept by the number of lines delivered, so new lines are never missed.
    """
    base = lines = output_dir(spark, "score_customers_at", store_dir)
    clean = saved_clean_lines(spark, base)
    if clean is None:
        lines = f"{base}/delivered-{'-'.join(map(str, delivered_rows(spark, data_dir)))}"
        clean = saved_clean_lines(spark, lines)
    if clean is None:
        clean = validated_clean_lines(spark, data_dir, lines)
    feats = feature_table(spark, lines, cutoff, clean)
    params = fit_features(feats, clean, cutoff)
    run = f"{cutoff}-{uuid.uuid4().hex[:8]}"
    save_params(params, base)
    mean = params_dict(params, "gamma_gamma").get("population_avg_monetary")
    channels = read_table(spark, data_dir, "contact_channels")
    save_channels(channels, base)
    scored = full_scores(feats, params, channels, mean).select(*SCORE_COLUMNS, "country", "total_orders", F.lit(cutoff).cast("date").alias("score_cutoff"))
    stored = spark.read.parquet(write_table(scored, f"{base}/scored_customers/{run}"))
    save_scores(stored, base, cutoff)
    return stored.select(*SCORE_COLUMNS)


def frozen_scores(feats: DataFrame, params: DataFrame) -> DataFrame:
    """Value and inactivity risk over 90 days with parameters fitted earlier; checkpointed.

    The risk is null where no inactivity model could be fitted.
    """
    bg = params_dict(params, "bgnbd")
    gg = params_dict(params, "gamma_gamma")
    scored = purchase.p_alive(feats, bg)
    scored = purchase.expected_purchases(scored, bg, horizons=(90,))
    scored = spend.expected_spend(scored, gg, spend.population_mean_monetary(feats))
    scored = value.clv_expected(scored, horizons=(90,))
    ensure_checkpoint_dir(feats.sparkSession)
    if params.where("model = 'weibull'").count():
        scored = risk_scores(scored, params)
    else:
        scored = scored.withColumns({"inactivity_prob_90d": F.lit(None).cast("double"), "inactivity_risk_tier": F.lit(None).cast("string")})
    return scored.checkpoint(eager=True)


def score_with_frozen_models(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = LATER_CUTOFF,
    params_cutoff: str = DEFAULT_CUTOFF,
    out_dir: str | None = None,
    params_dir: str | None = None,
) -> DataFrame:
    """Rescore every customer at a later cutoff with the parameters stored at an earlier one (no refit).

    They come from ``params_dir``, the folder that ``fit_models`` wrote to, or else from the data folder.

    The spend population mean, segment thresholds and median are taken over
    the rescored population; inactivity risk is always computed.
    """
    ensure_checkpoint_dir(spark)
    feats = features_at(spark, data_dir, cutoff).checkpoint(eager=True)
    scored = frozen_scores(feats, model_params(spark, params_dir or data_dir, params_cutoff))
    segmented = decisions.action_segments(scored, decisions.segment_thresholds(scored))
    cols = ["customer_id", "p_alive", "exp_purchases_90d", "exp_avg_monetary", "clv_expected_90d", "inactivity_prob_90d", "inactivity_risk_tier", "action_segment"]
    base = output_dir(spark, "score_with_frozen_models", out_dir)
    path = write_table(segmented.select(*cols).withColumn("score_cutoff", F.lit(cutoff).cast("date")), f"{base}/scores")
    return spark.read.parquet(path).select(*cols)


OVERRIDE_FIELDS = [
    "frequency",
    "recency_days",
    "customer_tenure_days",
    "days_since_last_purchase",
    "monetary_value",
    "total_revenue",
    "average_order_value",
]


def apply_overrides(snapshot: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply each customer's latest override to its saved row; adds ``edited``.

    Identical repeated overrides count once; overrides of customers absent from
    the snapshot are dropped by the join. Tenure then covers recency and the
    days since last purchase.
    """
    distinct = overrides.dropDuplicates(["override_id"])
    latest = latest_per_key(distinct.withColumn("_order", F.struct("requested_at", "override_id")), "customer_id", "_order")
    o = latest.select("customer_id", *[F.col(c).alias(f"_o_{c}") for c in OVERRIDE_FIELDS], F.lit(True).alias("_edited"))
    joined = snapshot.join(o, "customer_id", "left")
    patched = joined.withColumns({c: F.coalesce(F.col(f"_o_{c}").cast(snapshot.schema[c].dataType), F.col(c)) for c in OVERRIDE_FIELDS})
    patched = patched.withColumn(
        "customer_tenure_days",
        F.greatest(F.col("customer_tenure_days"), F.col("recency_days"), F.col("days_since_last_purchase") + F.lit(1.0)),
    ).withColumn("edited", F.coalesce(F.col("_edited"), F.lit(False)))
    return patched.drop("_edited", *[f"_o_{c}" for c in OVERRIDE_FIELDS])


def rescore_customers(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """What-if rescoring: apply the latest feature edits, rescore with stored models, re-segment the edited population."""
    ensure_checkpoint_dir(spark)
    snap = _snapshot(spark, data_dir, snapshot)
    edited = apply_overrides(snap, read_table(spark, data_dir, "customer_overrides")).checkpoint(eager=True)
    params = model_params(spark, data_dir, snapshot)
    bg = params_dict(params, "bgnbd")
    gg = params_dict(params, "gamma_gamma")
    scored = purchase.p_alive(edited.drop("p_alive"), bg)
    scored = purchase.expected_purchases(scored, bg, horizons=(90,))
    scored = spend.expected_spend(scored, gg, spend.population_mean_monetary(edited))
    scored = value.clv_expected(scored.drop("clv_expected_90d"), horizons=(90,))
    scored = risk_scores(scored.drop("inactivity_prob_90d"), params).checkpoint(eager=True)
    segmented = decisions.action_segments(scored, decisions.segment_thresholds(scored))
    acted = decisions.next_best_action(segmented, read_table(spark, data_dir, "contact_channels"))
    cols = [
        "customer_id", "edited", "frequency", "recency_days", "customer_tenure_days", "days_since_last_purchase", "p_alive",
        "exp_purchases_90d", "exp_avg_monetary", "clv_expected_90d", "inactivity_prob_90d", "action_segment", "nba_recommended_action",
    ]
    base = output_dir(spark, "rescore_customers", out_dir)
    path = write_table(acted.select(*cols), f"{base}/rescored_customers")
    return spark.read.parquet(path).select(*cols)


def upsert_latest_scores(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every saved snapshot, in date order, into a current-scores table keyed by customer.

    Each snapshot is reduced to its latest rerun per customer (highest score_id)
    and merged by key, so reruns and repeated merges leave the same table.
    """
    scores = read_table(spark, data_dir, "customer_scores")
    base = output_dir(spark, "current_scores", table_dir)
    table_path = f"{base}/current_scores"
    dates = sorted(r[0] for r in scores.select("snapshot_date").distinct().collect())
    cols = [
        "customer_id", "score_id", "snapshot_date", "country", "frequency", "total_orders", "recency_days", "customer_tenure_days",
        "days_since_last_purchase", "monetary_value", "total_revenue", "average_order_value", "p_alive", "inactivity_prob_90d",
        "clv_expected_90d", "clv_lower_80pct", "clv_upper_80pct", "clv_uncertainty_spread",
    ]
    for d in dates:
        snap = latest_per_key(scores.where(F.col("snapshot_date") == F.lit(d)), "customer_id", "score_id").select(*cols)
        merge_by_key(spark, snap, table_path, ["customer_id"], note=str(d), newest_by=["snapshot_date", "score_id"])
    return read_current(spark, table_path).select(*cols)


def forecast_customer_value(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Forecast each training customer's revenue in the 90 days after the cutoff: the fitted model's expected value.

    Only lines up to the cutoff are used (features, fits and scores).
    """
    params, feats, _ = fit_all(spark, data_dir, cutoff)
    bg = params_dict(params, "bgnbd")
    gg = params_dict(params, "gamma_gamma")
    scored = purchase.expected_purchases(feats, bg, horizons=(90,))
    scored = spend.expected_spend(scored, gg, gg.get("population_avg_monetary"))
    scored = value.clv_expected(scored, horizons=(90,))
    clv = F.col("clv_expected_90d")
    return scored.select("customer_id", F.when(clv.isNull() | F.isnan(clv), F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), clv)).alias("predicted_value_90d"))


INACTIVITY_FEATURES = ["days_since_last_purchase", "frequency", "customer_tenure_days", "recency_days", "total_orders", "monetary_value"]


def inactivity_design(features: DataFrame) -> DataFrame:
    """Model inputs for the inactivity classifier (log-scaled counts and spans)."""
    cols = [F.log1p(F.greatest(F.lit(0.0), F.col(c).cast("double"))).alias(f"_f_{c}") for c in INACTIVITY_FEATURES]
    ratio = (F.col("recency_days") / F.greatest(F.lit(1.0), F.col("customer_tenure_days"))).alias("_f_recency_share")
    return features.select("customer_id", *cols, ratio)


def predict_inactivity(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, window_days: int = 90) -> DataFrame:
    """Probability of no purchase in the ``window_days`` after the cutoff.

    A logistic regression (Spark ML) is trained on the customers known one
    window before the cutoff, labelled by whether they bought in the window
    that ends at the cutoff; all of it lies at or before the cutoff, so nothing
    from the holdout leaks. The model is then applied to the features at the
    cutoff.
    """
    import datetime as dt

    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from retentio.operators.evaluation import inactivity_labels

    clean = purchase_lines(spark, data_dir)
    earlier = (dt.date.fromisoformat(cutoff[:10]) - dt.timedelta(days=window_days)).isoformat()
    past = features_at(spark, data_dir, earlier, clean).checkpoint(eager=True)
    labels = inactivity_labels(past, clean, earlier, window_days)
    design = inactivity_design(past).join(labels, "customer_id")
    inputs = [c for c in design.columns if c.startswith("_f_")]
    assembler = VectorAssembler(inputCols=inputs, outputCol="_x", handleInvalid="keep")
    model = LogisticRegression(featuresCol="_x", labelCol="is_actually_inactive", regParam=0.01, maxIter=100).fit(
        assembler.transform(design.withColumn("is_actually_inactive", F.col("is_actually_inactive").cast("double")))
    )
    current = features_at(spark, data_dir, cutoff, clean)
    scored = model.transform(assembler.transform(inactivity_design(current)))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("customer_id", F.coalesce(F.nanvl(p, F.lit(0.5)), F.lit(0.5)).alias("p_inactive"))


def calibrated_value_intervals(spark: SparkSession, data_dir: str, cutoff: str = "2011-09-09", horizon_days: int = 90) -> DataFrame:
    """A range for each customer's revenue in the ``horizon_days`` after the cutoff, from outcomes seen before it."""
    ensure_checkpoint_dir(spark)
    return value_ranges(clean_lines(spark, data_dir), cutoff, horizon_days)
