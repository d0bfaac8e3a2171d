"""Which purchases cancelled units come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.rounding import round_half_even
from retentio.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_condition, input_order

LINE_COLUMNS = ["sheet_source", "line_no", "customer_id", "stock_code", "transaction_date", "quantity"]


def purchases_and_credits(annotated: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean purchases, and the cancellation lines of known customers that give units back, with their ``input_order``."""
    credit = F.expr("is_cancelled and has_valid_customer and is_valid_date and coalesce(quantity < 0, false) and not is_duplicate")
    return annotated.where(credit | (clean_condition(rules) & (F.col("quantity") > 0))).select(*LINE_COLUMNS, "unit_price", input_order().alias("input_order"))


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Add ``matched_quantity``: how many units of a purchase were cancelled, or of a credit found a purchase.

    Within a customer and product, each credit takes its units from the latest purchase up to
    its own time that has any left. Units held thus form a stack, and a purchase keeps those
    that the stack never falls below again. The stack's height is a running sum that stops
    at zero. It is first summed up per day, so that only days, not lines, of one
    customer and product have to meet in a task.
    """
    keys = ["customer_id", "_product", "_day"]
    dated = lines.withColumns({"_product": F.upper(F.coalesce("stock_code", F.lit(""))), "_day": F.to_date("transaction_date")})
    inside = Window.partitionBy(*keys).orderBy("transaction_date", F.col("quantity") < 0, "input_order")
    upto, onward = inside.rowsBetween(Window.unboundedPreceding, 0), inside.rowsBetween(0, Window.unboundedFollowing)
    walk = dated.withColumn("_sum", F.sum("quantity").over(upto)).withColumn("_low", F.min("_sum").over(upto))

    days = Window.partitionBy("customer_id", "_product").orderBy("_day")
    heights = (
        walk.groupBy(*keys).agg(F.sum("quantity").alias("total"), F.min("_sum").alias("low"))
        .withColumn("before", F.sum("total").over(days.rowsBetween(Window.unboundedPreceding, 0)) - F.col("total"))
        .withColumn("lowest", F.min(F.col("before") + F.col("low")).over(days.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("end", F.col("before") + F.col("total") - F.least(F.lit(0), "lowest"))
        .withColumn("_start", F.lag("end", 1, 0).over(days))
        .withColumn("_later", F.min(F.greatest(F.lit(0), F.col("_start") + F.col("low"))).over(days.rowsBetween(1, Window.unboundedFollowing)))
        .select(*keys, "_start", "_later")
    )
    height = F.col("_height")
    kept = F.least(F.min(height).over(onward), "_later") - (height - F.col("quantity"))  # least() passes over nulls
    taken = F.lag(height).over(inside)
    return (
        walk.join(heights, keys)
        .withColumn("_height", F.greatest(F.col("_sum") + F.col("_start"), F.col("_sum") - F.col("_low")))
        .withColumn("matched_quantity", F.when(F.col("quantity") > 0, F.col("quantity") - F.greatest(F.lit(0), kept)).otherwise(F.coalesce(taken, "_start") - height))
        .select(*lines.columns, "matched_quantity")
    )


def net_purchases(matched: DataFrame) -> DataFrame:
    """Purchases with their cancelled units and the revenue of the others."""
    left = (F.col("quantity") - F.col("matched_quantity")).cast("double") * F.col("unit_price")
    return matched.where("quantity > 0").select(
        *LINE_COLUMNS, F.col("matched_quantity").alias("cancelled_quantity"), round_half_even(left, 4).cast("decimal(18,4)").alias("net_revenue")
    )


def unmatched_credits(matched: DataFrame) -> DataFrame:
    """Credits of which some units found no purchase, with those units."""
    missing = -F.col("quantity") - F.col("matched_quantity")
    return matched.where("quantity < 0").select(*LINE_COLUMNS, missing.alias("unmatched_quantity")).where("unmatched_quantity > 0")
