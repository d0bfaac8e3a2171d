"""Scoring customers from fitted parameters: value, interval, risk, segment and action.

``params`` is the parameter table (model, param, value, ...); it has a handful
of rows and is read once into plain numbers that become literals in the
scoring expressions, so scoring is a narrow projection over the customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.operators import decisions, inactivity, purchase, spend, value
from retentio.sources.workspace import ensure_checkpoint_dir


def params_dict(params: DataFrame, model: str) -> dict:
    """Parameter values of one model as a dict (a few rows collected)."""
    rows = params.where(F.col("model") == model).select("param", "value").collect()
    out = {r["param"]: float(r["value"]) for r in rows}
    if not out:
        raise ValueError(f"no parameters for model {model}")
    return out


def value_scores(customers: DataFrame, params: DataFrame, population_mean: float | None = None, seed: int = 42, draws: int = 1000) -> DataFrame:
    """p_alive, expected purchases and spend, expected value per horizon and the 80% interval.

    The spend population mean defaults to the mean repeat basket of ``customers``.
    The expected values are checkpointed once before the dispersion aggregate
    and the interval draws, which both read them.
    """
    ensure_checkpoint_dir(customers.sparkSession)
    bg = params_dict(params, "bgnbd")
    gg = params_dict(params, "gamma_gamma")
    mean = population_mean if population_mean is not None else spend.population_mean_monetary(customers)
    scored = purchase.p_alive(customers, bg)
    scored = purchase.expected_purchases(scored, bg)
    scored = spend.expected_spend(scored, gg, mean)
    scored = value.clv_expected(scored).checkpoint(eager=True)
    shape = float(value.spend_dispersion(scored).collect()[0]["shape"])
    return value.clv_interval(scored, shape, seed=seed, draws=draws)


def risk_scores(customers: DataFrame, params: DataFrame) -> DataFrame:
    return inactivity.inactivity_risk(customers, params_dict(params, "weibull"))


def full_scores(customers: DataFrame, params: DataFrame, channels: DataFrame, population_mean: float | None = None, seed: int = 42) -> DataFrame:
    """Value, interval, risk, action segment and next best action for every customer."""
    scored = risk_scores(value_scores(customers, params, population_mean, seed), params).checkpoint(eager=True)
    thresholds = decisions.segment_thresholds(scored)
    segmented = decisions.action_segments(scored, thresholds)
    return decisions.next_best_action(segmented, channels)
