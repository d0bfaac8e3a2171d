"""Products to offer with others."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from retentio.operators import products


def test_offers_equal_counting_all_pairs_and_baskets_need_few_of_them(spark, monkeypatch):
    monkeypatch.setattr(products, "BLOCK", 2)
    rng = random.Random(5)
    # Orders made up for the test: 30 customers, some products far more popular than others.
    orders = {n: (f"c{n % 30}", {f"{10000 + int(40 * rng.random() ** 2)}" for _ in range(rng.randint(1, 9))}) for n in range(400)}
    rows = [(c, str(1000 + n), code, n) for n, (c, codes) in orders.items() for code in codes] + [("c1", "1001", "POST", 1)]
    lines = spark.createDataFrame(rows, "customer_id string, invoice_id string, stock_code string, n int")
    lines = lines.withColumn("transaction_date", F.timestamp_seconds("n").cast("timestamp_ntz"))
    customers = spark.createDataFrame([(f"c{i}",) for i in range(0, 30, 2)], "customer_id string")
    got = {(r.customer_id, r.rank): (r.stock_code, r.confidence) for r in products.cross_sell_products(lines, customers).collect()}

    sold, shared, bought, last = Counter(), Counter(), defaultdict(set), {}
    for n, (c, codes) in orders.items():
        sold.update(codes)
        shared.update((i, j) for i in codes for j in codes if i != j)
        bought[c] |= codes
        last[c] = codes
    want = {}
    for c in (f"c{i}" for i in range(0, 30, 2)):
        confidence = {j: max(shared[i, j] / sold[i] for i in last[c] if shared[i, j] >= 5) for j in sold.keys() - bought[c] if any(shared[i, j] >= 5 for i in last[c])}
        best = sorted(confidence, key=lambda j: (-confidence[j], -sold[j], j))[:3]
        want |= {(c, rank): (j, confidence[j]) for rank, j in enumerate(best, 1)}
    assert got == want and len(want) > 20


def test_a_pair_of_products_is_counted_once_an_order(spark):
    orders = spark.createDataFrame([([3, 1, 2],), ([2, 1],), ([4],)], "items array<int>")
    plan = products.orders_together(orders)
    got = {(r.with_product, r.product): r.shared for r in plan.collect()}
    assert got == {(1, 2): 2, (2, 1): 2, (1, 3): 1, (3, 1): 1, (2, 3): 1, (3, 2): 1}
