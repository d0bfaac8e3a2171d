"""Model fitting jobs at the training cutoff, and baselines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions.rounding import round_half_even
from retentio.operators import baselines, inactivity, purchase, spend
from retentio.operators.evaluation import inactivity_labels
from retentio.operators.features import DEFAULT_CUTOFF, temporal_split
from retentio.plans.cleaning import clean_lines, purchase_lines
from retentio.plans.features import features_at
from retentio.sources.store import save_params
from retentio.sources.tables import score_snapshot, write_report
from retentio.sources.workspace import ensure_checkpoint_dir, output_dir

PARAM_COLUMNS = ["model", "param", "value", "penalizer", "n_customers"]


def training_features(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, clean: DataFrame | None = None) -> DataFrame:
    """Feature table at the cutoff, checkpointed for the several passes of fitting."""
    ensure_checkpoint_dir(spark)
    return features_at(spark, data_dir, cutoff, clean).checkpoint(eager=True)


def run_rate_baseline(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, horizon_days: float = 90) -> DataFrame:
    """Per customer: own daily spend rate shrunk toward the population rate, times 90 days."""
    return baselines.run_rate_baseline(training_features(spark, data_dir, cutoff), horizon_days)


def rfm_baseline(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, horizon_days: float = 90) -> DataFrame:
    """Per customer: mean revenue of its RFM segment scaled to 90 days."""
    return baselines.rfm_baseline(training_features(spark, data_dir, cutoff), horizon_days)


def fit_purchase_model(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """BG/NBD parameters r, alpha, a, b fitted on the training customers."""
    return purchase.fit_bgnbd(training_features(spark, data_dir, cutoff))


def fit_spend_model(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Gamma-Gamma parameters p, q, v and the mean repeat basket of repeat customers."""
    return spend.fit_gamma_gamma(training_features(spark, data_dir, cutoff))


def spend_independence(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Correlation of frequency and repeat basket among repeat customers (advisory check)."""
    return spend.spend_independence(training_features(spark, data_dir, cutoff))


def _spells(spark: SparkSession, data_dir: str, cutoff: str, threshold: float) -> DataFrame:
    ensure_checkpoint_dir(spark)
    train, _ = temporal_split(clean_lines(spark, data_dir), cutoff)
    # the lines of an order have one time, and nothing else of them counts here
    purchases = train.select("customer_id", "transaction_date").distinct().checkpoint(eager=True)
    return inactivity.inactivity_spells(purchases.select("customer_id").distinct(), purchases, cutoff, threshold)


def inactivity_spells(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, threshold: float = 90.0) -> DataFrame:
    """Per training customer: time to the first purchase gap of 90 days or more, or censored time."""
    return _spells(spark, data_dir, cutoff, threshold)


def inactivity_spells_from_features(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF, threshold: float = 90.0) -> DataFrame:
    """Inactivity observations from saved customer features only."""
    return inactivity.inactivity_spells_from_features(score_snapshot(spark, data_dir, snapshot), threshold)


def kaplan_meier(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, threshold: float = 90.0) -> DataFrame:
    """Product-limit survival curve over the training customers' spells."""
    spells = _spells(spark, data_dir, cutoff, threshold).checkpoint(eager=True)
    return inactivity.kaplan_meier(spells)


def fit_inactivity_model(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, threshold: float = 90.0) -> DataFrame:
    """Weibull time-to-inactivity parameters lambda and rho."""
    return inactivity.fit_weibull(_spells(spark, data_dir, cutoff, threshold))


def fit_all(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, threshold: float = 90.0, clean: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit all three models from one checkpointed feature table; returns (params, features, independence report).

    ``clean`` reuses already validated lines; otherwise the extracts are validated once here.
    """
    if clean is None:
        clean = purchase_lines(spark, data_dir)
    feats = training_features(spark, data_dir, cutoff, clean)
    return fit_features(feats, clean, cutoff, threshold), feats, spend.spend_independence(feats)


def fit_features(feats: DataFrame, clean: DataFrame, cutoff: str, threshold: float = 90.0, need_inactivity: bool = True) -> DataFrame:
    """Parameters of the three models for a stored or checkpointed feature table at ``cutoff``.

    Without inactivity events the job fails, or with ``need_inactivity`` off leaves that model out.
    """
    params = purchase.fit_bgnbd(feats).unionByName(spend.fit_gamma_gamma(feats))
    train, _ = temporal_split(clean, cutoff)
    try:
        params = params.unionByName(inactivity.fit_weibull(inactivity.inactivity_spells(feats, train, cutoff, threshold)))
    except inactivity.NoInactivityEvents:
        if need_inactivity:
            raise
    params = params.withColumn("cutoff_date", F.lit(cutoff).cast("date"))
    return feats.sparkSession.createDataFrame(params.collect(), params.schema)


INACTIVITY_DEFINITIONS = {"between_purchases": False, "with_trailing_gap": True}


def compare_inactivity_definitions(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, threshold: float = 90.0) -> DataFrame:
    """Fit the inactivity model with and without the time since the last purchase as a gap, and judge both on the holdout."""
    clean = purchase_lines(spark, data_dir)
    feats = training_features(spark, data_dir, cutoff, clean)
    train, _ = temporal_split(clean, cutoff)
    labelled = feats.join(inactivity_labels(feats, clean, cutoff), "customer_id").checkpoint(eager=True)
    y = F.col("is_actually_inactive").cast("double")
    rows = []
    for definition, trailing in INACTIVITY_DEFINITIONS.items():
        spells = inactivity.inactivity_spells(feats, train, cutoff, threshold, trailing).checkpoint(eager=True)
        n, events = spells.agg(F.count(F.lit(1)), F.coalesce(F.sum("event"), F.lit(0))).collect()[0]
        fitted = {"lambda": None, "rho": None}
        judged = labelled.withColumn("risk", F.lit(None).cast("double"))
        if events:
            fitted = {r["param"]: r["value"] for r in inactivity.fit_weibull(spells).collect()}
            judged = inactivity.inactivity_risk(labelled, fitted).withColumn("risk", F.col("inactivity_prob_90d"))
        error = F.col("risk") - y
        means = judged.agg(*[round_half_even(F.avg(c), 4) for c in (F.col("risk"), error * error, y)]).collect()[0]
        rows.append((definition, n, events, fitted["lambda"], fitted["rho"], *means))
    return spark.createDataFrame(
        rows, "definition string, n_customers long, events long, lambda double, rho double, mean_risk double, brier double, observed_rate double"
    )


def fit_models(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Validate, build training features once, fit all models and write the parameter table and the independence report.

    Jobs that score with stored parameters read them from ``out_dir``.
    """
    base = output_dir(spark, "fit_models", out_dir)
    params, _, report = fit_all(spark, data_dir, cutoff)
    save_params(params, base)
    write_report(report, f"{base}/spend_independence/{cutoff}-{uuid.uuid4().hex[:8]}")
    return params.select("cutoff_date", *PARAM_COLUMNS)
