"""Learned ranges for future revenue, judged on what customers then spent."""

import datetime as dt
import os

import numpy as np
import pytest
from retentio.operators.intervals import value_ranges
from retentio.plans.cleaning import validated_clean_lines
from retentio.plans.scoring import calibrated_value_intervals

CUTOFF = "2011-09-09"
SCHEMA = "customer_id string, transaction_date timestamp_ntz, revenue double"


def test_groups_get_the_quantiles_of_their_own_past(spark):
    # the first ten buy for 100 each month, the others bought once, long ago
    start = dt.datetime(2010, 1, 15)
    rows = [(str(i), start + dt.timedelta(days=30 * m), 100.0) for i in range(10) for m in range(21)] + [(str(i), start, 100.0) for i in range(10, 30)]
    later = [("0", dt.datetime(2011, 9, 20), 9999.0), ("new", dt.datetime(2011, 9, 20), 5.0)]
    got = {r[0]: tuple(r[1:]) for r in value_ranges(spark.createDataFrame(rows + later, SCHEMA), CUTOFF).collect()}
    assert got == {str(i): (300.0, 300.0) if i < 10 else (0.0, 0.0) for i in range(30)}


def test_without_a_past(spark):
    one = spark.createDataFrame([("a", dt.datetime(2011, 9, 1), 5.0)], SCHEMA)
    assert [tuple(r) for r in value_ranges(one, CUTOFF).collect()] == [("a", 0.0, 0.0)]
    assert value_ranges(one.limit(0), CUTOFF).count() == 0
    with pytest.raises(ValueError):
        value_ranges(one, CUTOFF, past_days=[30])
