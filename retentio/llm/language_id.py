"""Language identification with averaged hashed subword embeddings.

A text is the mean of the embeddings of its byte 3-grams and 4-grams, hashed into a
fixed number of rows; a linear softmax turns the mean into languages. Embeddings and
softmax are trained together by stochastic gradient descent. As everything after the
lookup is linear, a prediction needs one small table of scores per subword.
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

BUCKETS = 1 << 15
ORDERS = (3, 4)
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # (BUCKETS, languages): embeddings times softmax weights
    bias: np.ndarray
    temperature: float
    least_score: float  # below it a prediction is not trusted


def _counts(texts: pa.Array) -> list[pa.Array]:
    """Distinct subwords of each text and how often they occur: at most BUCKETS entries, however long the text."""
    found, times = [], []
    for grams in hashed_ngrams(texts, ORDERS, BUCKETS):
        bucket, count = np.unique(grams, return_counts=True)
        found.append(bucket)
        times.append(count)
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
    return [pa.ListArray.from_arrays(offsets, np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int32)) for x in (found, times)]


def train(examples: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_rows: int = 4000, size: int = 16, epochs: int = 6, trusted: float = 0.99) -> LanguageModel:
    """Fit a model on about ``max_rows`` labelled rows; rows without text or language are left out.

    A fifth of them is kept apart to set the temperature of the softmax and the score
    from which predictions are right in a share ``trusted`` of the cases. Without any
    labelled text the model knows no language and calls every text ``und``.
    """
    labelled = examples.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    rows = add_columns(bounded_sample(labelled, "id", max_rows), "text", "bucket array<int>, times array<int>", _counts)
    sample = rows.select(F.xxhash64("id").alias("order"), "lang", "bucket", "times").toArrow().sort_by("order")
    given = sample["lang"].to_pylist()
    languages = sorted(set(given))
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32), 1.0, 1.0)
    rows = [(languages.index(lang), np.asarray(bucket.values), np.asarray(times.values, dtype=np.float32)) for lang, bucket, times in zip(given, sample["bucket"], sample["times"]) if len(bucket)]
    apart, rows = rows[::5], [r for i, r in enumerate(rows) if i % 5]
    random = np.random.default_rng(0)
    embedding = random.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    weights, bias = np.zeros((size, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = 1.0 * (1 - epoch / epochs)
        for i in random.permutation(len(rows)):
            lang, bucket, times = rows[i]
            share = times / times.sum()
            mean = share @ embedding[bucket]
            error = _softmax(mean @ weights + bias)
            error[lang] -= 1
            step = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            embedding[bucket] -= rate * len(bucket) ** 0.5 * share[:, None] * step
    scores = embedding @ weights
    logits = np.array([times / times.sum() @ scores[bucket] + bias for _, bucket, times in apart]).reshape(-1, len(languages))
    truth = np.array([lang for lang, _, _ in apart], int)
    temperature = min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-9).sum())
    sure = _softmax(logits / temperature)
    best = np.argsort(-sure.max(1))
    right = np.cumsum(sure.argmax(1)[best] == truth[best]) / np.arange(1, len(best) + 1)
    reached = np.flatnonzero(right >= trusted)
    least = float(sure.max(1)[best[reached[-1]]]) if len(reached) else 1.0
    return LanguageModel(languages, scores, bias, float(temperature), least)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (calibrated probability) and ``trusted`` (score high enough) to ``docs``.

    A text that is null or holds no letter is ``und`` with score 0. The whole text counts.
    """
    names = np.array(model.languages, object)

    def compute(texts: pa.Array) -> list[pa.Array]:
        logits = np.array([model.scores[grams].mean(0) if len(grams) else np.zeros(len(names)) for grams in hashed_ngrams(texts, ORDERS, BUCKETS)])
        sure = _softmax((logits + model.bias) / model.temperature)
        return [pa.array(names[sure.argmax(1)], pa.string()), pa.array(sure.max(1).astype(float))]

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)) & F.lit(model.languages != [UNDETERMINED])
    return (
        add_columns(docs, text_col, "lang_pred string, score double", compute)
        .withColumn("score", F.when(lettered, F.col("score")).otherwise(0.0))
        .withColumn("lang_pred", F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED))
        .withColumn("trusted", lettered & (F.col("score") >= model.least_score))
    )
