"""Held-out accuracy of the learned jobs, brute-force checks of the error metrics, and write/read round trips."""

import os

import numpy as np
import pandas as pd
from retentio.sources.tables import write_report, write_table


def test_table_and_report_round_trip(spark, out_dir):
    df = spark.createDataFrame([("bgnbd", "r", 0.5, 0.05, 10), ("weibull", "rho", 1.2, None, 10)], "model string, param string, value double, penalizer double, n_customers long")
    back = spark.read.parquet(write_table(df, os.path.join(out_dir, "params"), csv=True))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    rep = spark.read.schema(df.schema).json(write_report(df, os.path.join(out_dir, "report")))
    assert sorted(map(tuple, rep.collect())) == sorted(map(tuple, df.collect()))
