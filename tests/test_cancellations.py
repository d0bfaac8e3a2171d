"""Cancelled units against taking them off purchases one by one."""

import datetime as dt
import random
from collections import defaultdict

from retentio.operators import cancellations

SCHEMA = "sheet_source string, line_no long, customer_id string, stock_code string, transaction_date timestamp_ntz, quantity long, unit_price double, input_order long"


def one_by_one(rows):
    held, matched = defaultdict(list), {}
    for _, line, customer, code, _, quantity, _, _ in sorted(rows, key=lambda r: (r[4], r[5] < 0, r[7])):
        stack = held[customer, code.upper()]
        if quantity > 0:
            stack.append(line)
            matched[line] = 0
            continue
        wanted = -quantity
        for purchase in reversed(stack):
            units = min(wanted, rows[purchase][5] - matched[purchase])
            matched[purchase] += units
            wanted -= units
        matched[line] = -quantity - wanted
    return matched


def test_cancelled_units_come_from_the_latest_purchases(spark):
    rng = random.Random(4)
    rows = []
    for line in range(1500):
        time = dt.datetime(2011, 1, 1) + dt.timedelta(hours=6 * rng.randrange(40))
        quantity = rng.choice([1, 2, 5, 12, -1, -3, -9])
        rows.append(("a", line, rng.choice(["1", "2", "2", "3"]), rng.choice(["10000a", "10000A", "20000"]), time, quantity, 2.5, line))
    matched = cancellations.match_cancellations(spark.createDataFrame(rows, SCHEMA)).cache()
    expected = one_by_one(rows)
    assert {r.line_no: r.matched_quantity for r in matched.collect()} == expected
    for r in cancellations.net_purchases(matched).collect():
        assert 0 <= r.cancelled_quantity <= r.quantity and float(r.net_revenue) == 2.5 * (r.quantity - r.cancelled_quantity)
    missing = {r.line_no: r.unmatched_quantity for r in cancellations.unmatched_credits(matched).collect()}
    assert missing and missing == {r[1]: -r[5] - expected[r[1]] for r in rows if r[5] < 0 and -r[5] > expected[r[1]]}


def test_no_lines(spark):
    assert cancellations.match_cancellations(spark.createDataFrame([], SCHEMA)).count() == 0
