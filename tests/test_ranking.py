"""Distributed ordering helpers against direct computations."""

import random

import numpy as np
import pandas as pd

from retentio.functions.ranking import exact_quantiles, mid_ranks, rank_bins, with_positions
from pyspark.sql import functions as F


def test_positions_match_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([0, 0, 0, 1, 2, 3])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(7)
    got = {r["id"]: r["position"] for r in with_positions(df, [F.col("v"), F.col("id")]).collect()}
    expected = {row[0]: k for k, row in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected


def test_exact_quantiles_match_numpy(spark):
    rnd = np.random.default_rng(3)
    values = np.concatenate([rnd.normal(size=300), np.zeros(200)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "v double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, "v", qs)
    assert np.allclose(got, np.quantile(values, qs), rtol=0, atol=1e-12)


def test_mid_ranks_match_pandas(spark):
    vals = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "id long, v double")
    got = {r["id"]: r["rk"] for r in mid_ranks(df, "v", "rk").collect()}
    assert [got[i] for i in range(len(vals))] == list(pd.Series(vals).rank(method="average"))


def test_rank_bins_equal_pandas_cut(spark):
    for n in [1, 2, 3, 7, 10, 33]:
        df = spark.range(n).select(F.col("id").alias("pos"))
        got = [r["b"] for r in df.select(rank_bins(F.col("pos"), n).alias("b")).orderBy("pos").collect()]
        if n == 1:
            assert got == [3]
            continue
        expected = list(pd.cut(pd.Series(range(1, n + 1)), bins=5, labels=[1, 2, 3, 4, 5]).astype(int))
        assert got == expected
