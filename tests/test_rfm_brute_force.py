"""RFM scores and segments against a direct pandas computation on real feature tables."""

import math
import os

import numpy as np
import pytest

from retentio.plans import features


def _rank_bins(values, ids):
    order = sorted(range(len(values)), key=lambda i: (values[i], ids[i]))
    n = len(values)
    out = [0] * n
    for k, i in enumerate(order, start=1):
        out[i] = 3 if n == 1 else max(1, math.ceil(5 * (k - 1) / (n - 1)))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rfm_matches_pandas(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    feats = features.features_at(spark, data_dir).toPandas().sort_values("customer_id").reset_index(drop=True)
    ids = list(feats["customer_id"])
    f = _rank_bins(list(feats["frequency"]), ids)
    m = _rank_bins(list(feats["total_revenue"]), ids)
    days = feats["days_since_last_purchase"].to_numpy()
    edges = np.quantile(days, [0, 0.2, 0.4, 0.6, 0.8, 1.0])
    if len(set(edges)) == 6:
        r = [5 - int(np.sum(d > edges[1:5])) for d in days]
    else:
        r = [6 - b for b in _rank_bins(list(days), ids)]
    assert list(feats["f_score"]) == f
    assert list(feats["m_score"]) == m
    assert list(feats["r_score"]) == r
    assert list(feats["rfm_composite"]) == [f"{a}{b}{c}" for a, b, c in zip(r, f, m)]
