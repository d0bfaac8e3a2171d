"""Toxicity scores from a linear classifier over character n-grams.

A text is described by how often each of its hashed byte 3-, 4- and 5-grams occurs: some
toxic terms never stand in other texts, others only less often. A feature counts with its
naive Bayes log-count ratio between toxic and other texts, and a logistic regression with
a quadratic penalty is fitted on the scaled features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.columns import add_columns
from retentio.llm.ngrams import hashed_ngrams
from retentio.llm.sampling import bounded_sample
from retentio.llm.storage import written

BUCKETS = 1 << 18
ORDERS = (3, 4, 5)
#: Strengths are whole hundredths, so that their sums are the same in any order.
UNIT = 100


@dataclass
class ToxicityModel:
    grams: np.ndarray  # the n-grams that count
    weights: np.ndarray  # theirs, already scaled by the log-count ratio
    bias: float


def _strength(times: np.ndarray) -> np.ndarray:
    """How much an n-gram counts that a text has ``times`` times."""
    return np.rint(UNIT * np.log1p(times)).astype(np.int32)


def _features(texts: pa.Array) -> list[pa.Array]:
    found = [np.unique(grams, return_counts=True) for grams in hashed_ngrams(texts, ORDERS, BUCKETS)]
    offsets = np.concatenate(([0], np.cumsum([len(grams) for grams, _ in found]))).astype(np.int32)
    grams, strengths = (np.concatenate([np.zeros(0, np.int32), *x]) for x in ([g for g, _ in found], [_strength(n) for _, n in found]))
    return [pa.ListArray.from_arrays(offsets, grams), pa.ListArray.from_arrays(offsets, strengths)]


def train(examples: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = 6000, features: int = 1024, penalty: float = 1.0, steps: int = 150) -> ToxicityModel:
    """Fit a model on about ``max_rows`` labelled rows (label 1: toxic); rows without a label are left out, a null text is empty.

    Of the n-grams that three texts or more have, the ``features`` that tell the two classes
    apart most surely are kept; only these reach the driver.
    """
    labelled = examples.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    described = add_columns(bounded_sample(labelled, "id", max_rows), "text", "grams array<int>, strengths array<int>", _features)
    rows = written(described.select(F.monotonically_increasing_id().alias("row"), "id", "label", "grams", "strengths"), "labelled-ngrams")
    total, positive = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if positive in (0, total):
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), 10.0 if positive else -10.0)

    shown = rows.select("row", "label", F.inline(F.arrays_zip(F.col("grams").alias("gram"), F.col("strengths").alias("strength"))))
    sums = shown.groupBy("gram").agg(
        F.count("*").alias("texts"), F.sum("strength").alias("everywhere"), F.sum(F.col("strength") * F.col("label")).alias("toxic"),
        F.sum(F.col("strength").cast("long") * F.col("strength")).alias("squares"),
    )
    # what toxic texts have beyond their share, in standard errors; half a text is added to keep rare ones down
    share = positive / total
    variance = F.col("squares") / total - F.pow(F.col("everywhere") / total, 2)
    surprise = F.abs(F.col("toxic") - share * F.col("everywhere")) / F.sqrt(positive * (1 - share) * variance + UNIT**2 / 2)
    best = sums.where("texts >= 3").orderBy(surprise.desc(), "gram").limit(features).select("gram", "everywhere", "toxic").toArrow().sort_by("gram")
    chosen, everywhere, toxic = (np.asarray(best[c]) for c in ("gram", "everywhere", "toxic"))
    ratio = np.log((1 + toxic / UNIT) / (positive + 1)) - np.log((1 + (everywhere - toxic) / UNIT) / (total - positive + 1))

    texts = rows.select("row", "id", "label").toArrow().sort_by([("id", "ascending"), ("row", "ascending")])
    names, label = np.asarray(texts["row"]), np.asarray(texts["label"], dtype=np.float64)
    wanted = F.broadcast(rows.sparkSession.createDataFrame([(int(g),) for g in chosen], "gram int"))
    seen = shown.join(wanted, "gram").select("row", "gram", "strength").toArrow()
    by_name = np.argsort(names)
    text = by_name[np.searchsorted(names, np.asarray(seen["row"]), sorter=by_name)]
    feature = np.searchsorted(chosen, np.asarray(seen["gram"]))
    order = np.lexsort((feature, text))
    text, feature = text[order], feature[order]
    value = np.asarray(seen["strength"])[order] / UNIT * ratio[feature]

    weight, bias = np.zeros(len(chosen)), float(np.log(share / (1 - share)))
    mean, square = np.zeros(len(chosen)), np.zeros(len(chosen))
    for step in range(1, steps + 1):
        score = np.bincount(text, weight[feature] * value, len(label)) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label) / len(label)
        slope = np.bincount(feature, error[text] * value, len(chosen)) + penalty * weight / len(label)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weight -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        bias -= 0.5 * error.sum()
    return ToxicityModel(chosen, weight * ratio, bias)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (1 from ``threshold`` on) to ``docs``.

    The whole text counts; a null or empty text gets the score of a text without features.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        place = np.zeros(BUCKETS, np.int32)  # 0 is for n-grams that don't count
        place[model.grams] = np.arange(1, len(model.grams) + 1)
        times = [np.bincount(place[grams], minlength=len(model.grams) + 1)[1:] for grams in hashed_ngrams(texts, ORDERS, BUCKETS)]
        total = np.array([_strength(n) @ model.weights / UNIT for n in times]) + model.bias
        return [pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))]

    return add_columns(docs, text_col, "score double", compute).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
