"""Products that sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.ranking import with_positions
from retentio.sources.workspace import ensure_checkpoint_dir

#: Products that go with another one are looked up in blocks of this many, best first.
BLOCK = 64


def orders_together(orders: DataFrame, min_orders: int = 1) -> DataFrame:
    """How many orders hold both of two products: product, with_product, shared; both ways round.

    ``orders`` has one row per order with its distinct products as the array ``items``. A pair is
    counted once, as two numbers, and summed before the shuffle.
    """
    first = orders.select(F.array_sort("items").alias("items")).select("items", F.posexplode("items").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= min_orders)
    ways = [F.struct(F.col(x).alias("with_product"), F.col(y).alias("product")) for x, y in (("a", "b"), ("b", "a"))]
    return counted.select(F.inline(F.array(*ways)), "shared")


def cross_sell_products(clean: DataFrame, customers: DataFrame, top: int = 3, min_orders: int = 5) -> DataFrame:
    """Up to ``top`` products for each customer of ``customers``: never bought, and often ordered with what it bought last.

    A product counts if it shares at least ``min_orders`` orders with one from the customer's
    latest order; the share of that product's orders decides the rank. Codes that don't start
    with five digits are services, not products.

    Products are numbered by code, and the lines packed into one row per order. Of what goes with
    a product, a customer needs only the best: as many as it has bought, which may all be
    among them, and ``top`` more.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    goods = clean.where(F.col("stock_code").rlike("^[0-9]{5}")).withColumn("stock_code", F.upper("stock_code"))
    codes = with_positions(goods.select("stock_code").distinct(), ["stock_code"], name="product").withColumn("product", F.col("product").cast("int"))
    orders = (
        goods.join(F.broadcast(codes), "stock_code")
        .groupBy("customer_id", "invoice_id")
        .agg(F.max("transaction_date").alias("ordered_at"), F.collect_set("product").alias("items"))
        .checkpoint(eager=True)
    )
    whole = orders.groupBy("invoice_id").agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    popularity = whole.select(F.explode("items").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders")).checkpoint(eager=True)
    best = Window.partitionBy("with_product").orderBy(F.desc("shared"), F.desc("orders"), "product")
    together = (
        orders_together(whole, min_orders)
        .join(popularity, "product")
        .join(popularity.select(F.col("product").alias("with_product"), F.col("orders").alias("with_orders")), "with_product")
        .withColumn("block", F.floor((F.row_number().over(best) - 1) / BLOCK))
    )

    own = orders.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    bought = own.select("customer_id", F.explode("items").alias("product")).distinct()
    needed = bought.groupBy("customer_id").agg(F.floor((F.count(F.lit(1)) + top - 1) / BLOCK).alias("last_block"))
    latest = own.groupBy("customer_id").agg(F.max(F.struct("ordered_at", "invoice_id", "items")).alias("_last"))
    basket = latest.join(needed, "customer_id").select("customer_id", "last_block", F.explode("_last.items").alias("with_product"))
    candidates = (
        basket.select("customer_id", "with_product", F.explode(F.sequence(F.lit(0).cast("long"), "last_block")).alias("block"))
        .join(together, ["with_product", "block"])
        .groupBy("customer_id", "product")
        .agg(F.max(F.col("shared") / F.col("with_orders")).alias("confidence"), F.first("orders").alias("orders"))
        .join(bought, ["customer_id", "product"], "left_anti")
    )
    ranks = Window.partitionBy("customer_id").orderBy(F.desc("confidence"), F.desc("orders"), "product")
    ranked = candidates.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(codes), "product").select("customer_id", "rank", "stock_code", "confidence")
