"""Cleaning and audit of typed invoice lines.

``annotate_lines`` adds seven never-null quality flags to every typed line;
``clean_transactions`` applies the cleaning rules and adds line revenue and
month; ``cleaning_audit``, ``quality_summary``, ``approx_quality_summary`` and
``profile_columns`` report on the run; ``pseudonymize_customers`` replaces
customer numbers by stable pseudonyms.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.ranking import exact_quantiles, with_positions
from retentio.functions.rounding import money, ratio_half_even, round_half_even
from retentio.sources.extracts import SOURCE_INDEX, VALID_FROM, VALID_TO

DUPLICATE_KEYS = ["invoice_id", "stock_code", "customer_id", "transaction_date", "quantity", "unit_price"]

FLAG_COLUMNS = [
    "is_cancelled",
    "is_return",
    "has_valid_customer",
    "has_positive_price",
    "has_positive_quantity",
    "is_valid_date",
    "is_duplicate",
]


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning settings; bounds are inclusive."""

    drop_missing_customer: bool = True
    exclude_cancellations: bool = True
    min_quantity: int = 1
    min_price: float = 0.001
    max_quantity: int = 50_000
    max_price: float = 50_000.0
    valid_from: str = VALID_FROM
    valid_to: str = VALID_TO
    deduplicate: bool = True


DEFAULT_RULES = CleaningRules()


ORDER_SHIFT = 44


def input_order() -> Column:
    """The input-order key of a line as one long: extract position, then line number.

    Line numbers must lie in [0, 2**44); a single long keeps first-line
    aggregates on the hash-based path instead of sorting.
    """
    return F.shiftleft(F.col(SOURCE_INDEX).cast("long"), ORDER_SHIFT) + F.col("line_no")


def quality_flags(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add the six row-level flags; a comparison with a null is false."""
    ts = F.col("transaction_date")
    cancelled = F.coalesce(F.col("invoice_id").startswith("C"), F.lit(False))
    return df.withColumns(
        {
            "is_cancelled": cancelled,
            "is_return": F.coalesce(F.col("quantity") < 0, F.lit(False)) | cancelled,
            "has_valid_customer": F.col("customer_id").isNotNull(),
            "has_positive_price": F.coalesce(F.col("unit_price") > 0, F.lit(False)),
            "has_positive_quantity": F.coalesce(F.col("quantity") > 0, F.lit(False)),
            "is_valid_date": F.coalesce(
                ts.between(F.lit(rules.valid_from).cast("timestamp_ntz"), F.lit(rules.valid_to).cast("timestamp_ntz")),
                F.lit(False),
            ),
        }
    )


#: The invoices of a month are dealt out in so many parts.
MONTH_PARTS = 32


def flag_duplicates(df: DataFrame) -> DataFrame:
    """Add ``is_duplicate``: an earlier line in input order has the same content.

    Content is (invoice, stock code, customer, time, quantity, price) with nulls equal. Lines
    are dealt out once, by month and part of its invoices: equal ones meet, and an order's lines
    stay together, so they take little room and can be written by month as they are.
    """
    time = F.col("transaction_date")
    dealt = {"_month": F.year(time) * 12 + F.month(time), "_part": F.pmod(F.hash("invoice_id"), F.lit(MONTH_PARTS))}
    same = Window.partitionBy(*dealt, *DUPLICATE_KEYS).orderBy(input_order())
    return df.withColumns(dealt).repartition(*dealt).withColumn("is_duplicate", F.rank().over(same) > 1).drop(*dealt)


def annotate_lines(typed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every typed line with the seven quality flags.

    The other flags follow from the content, so a job that keeps clean lines only compares just
    the lines that pass the other rules.
    """
    return quality_flags(flag_duplicates(typed), rules)


def rule_checks(rules: CleaningRules = DEFAULT_RULES) -> list[tuple[int, str, Column, Column, bool]]:
    """The seven ordered rules: (order, name, lines counted, lines passing, enabled).

    Counted lines are over the whole input and ignore the configured minimum
    bounds (quantity <= 0, price <= 0); a line above both maxima counts twice.
    """
    q, p = F.col("quantity"), F.col("unit_price")
    return [
        (1, "drop_missing_customer_id", ~F.col("has_valid_customer"), F.col("has_valid_customer"), rules.drop_missing_customer),
        (2, "exclude_cancellations", F.col("is_cancelled"), ~F.col("is_cancelled"), rules.exclude_cancellations),
        (3, "filter_non_positive_quantity", F.coalesce(q <= 0, F.lit(False)), F.coalesce(q >= rules.min_quantity, F.lit(False)), True),
        (4, "filter_non_positive_price", F.coalesce(p <= 0, F.lit(False)), F.coalesce(p >= rules.min_price, F.lit(False)), True),
        (
            5,
            "filter_extreme_outliers",
            None,
            F.coalesce((q <= rules.max_quantity) & (p <= rules.max_price), F.lit(False)),
            True,
        ),
        (6, "filter_invalid_dates", ~F.col("is_valid_date"), F.col("is_valid_date"), True),
        (7, "deduplicate_records", F.col("is_duplicate"), ~F.col("is_duplicate"), rules.deduplicate),
    ]


def clean_condition(rules: CleaningRules = DEFAULT_RULES) -> Column:
    cond = F.lit(True)
    for _, _, _, passing, enabled in rule_checks(rules):
        if enabled:
            cond = cond & passing
    return cond


def line_revenue(df: DataFrame) -> DataFrame:
    """Add ``revenue`` = quantity x unit_price to 4 decimals (exact decimal) and ``invoice_month``."""
    raw = F.col("quantity").cast("double") * F.col("unit_price")
    return df.withColumns(
        {
            "revenue": round_half_even(raw, 4).cast("decimal(18,4)"),
            "invoice_month": F.date_format(F.col("transaction_date"), "yyyy-MM"),
        }
    )


def clean_transactions(annotated: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Keep the lines passing every enabled rule, with revenue and month."""
    return line_revenue(annotated.where(clean_condition(rules)))


def cleaning_audit(annotated: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """One row per enabled rule: lines it concerns and lines left after the rules so far."""
    q, p = F.col("quantity"), F.col("unit_price")
    aggs = [F.count(F.lit(1)).alias("_all")]
    passing_so_far = F.lit(True)
    steps = []
    for order, name, counted, passing, enabled in rule_checks(rules):
        if not enabled:
            continue
        passing_so_far = passing_so_far & passing
        if order == 5:
            affected = F.count_if(F.coalesce(q > rules.max_quantity, F.lit(False))) + F.count_if(
                F.coalesce(p > rules.max_price, F.lit(False))
            )
        else:
            affected = F.count_if(counted)
        aggs += [affected.alias(f"_a{order}"), F.count_if(passing_so_far).alias(f"_r{order}")]
        steps.append((order, name))
    totals = annotated.agg(*aggs)
    rows = []
    previous = "_all"
    for order, name in steps:
        rows.append(
            F.struct(
                F.lit(order).cast("int").alias("step_order"),
                F.lit(name).alias("step"),
                F.col(f"_a{order}").cast("long").alias("rows_affected"),
                F.col(f"_r{order}").cast("long").alias("remaining_rows"),
                (F.col(previous) - F.col(f"_r{order}")).cast("long").alias("rows_removed"),
            )
        )
        previous = f"_r{order}"
    return totals.select(F.inline(F.array(*rows)))


def quality_summary(annotated: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """One-row quality summary, computed in a single pass over the annotated lines."""
    clean = clean_condition(rules)
    revenue = round_half_even(F.col("quantity").cast("double") * F.col("unit_price"), 4).cast("decimal(18,4)")

    def when_clean(c: Column) -> Column:
        return F.when(clean, c)

    agg = annotated.agg(
        F.count(F.lit(1)).alias("initial_row_count"),
        F.count_if(clean).alias("final_clean_row_count"),
        F.sum(when_clean(revenue)).alias("_revenue"),
        F.count_distinct(when_clean(F.col("customer_id"))).alias("unique_customers"),
        F.count_distinct(when_clean(F.col("invoice_id"))).alias("unique_invoices"),
        F.count_distinct(when_clean(F.col("stock_code"))).alias("unique_products"),
        F.min(when_clean(F.col("transaction_date"))).alias("_min_ts"),
        F.max(when_clean(F.col("transaction_date"))).alias("_max_ts"),
        F.count_if(~F.col("has_valid_customer")).alias("missing_customer_rows"),
        F.count_if(F.col("is_cancelled")).alias("cancelled_rows"),
        F.count_if(F.coalesce(F.col("quantity") <= 0, F.lit(False))).alias("return_rows"),
        F.count_if(F.coalesce(F.col("unit_price") <= 0, F.lit(False))).alias("zero_price_rows"),
        F.count_if(F.col("is_duplicate")).alias("duplicate_rows"),
    )
    return agg.select(
        F.col("initial_row_count").cast("long"),
        F.col("final_clean_row_count").cast("long"),
        F.when(F.col("initial_row_count") > 0, ratio_half_even(F.col("final_clean_row_count") * 100, F.col("initial_row_count"), 2))
        .otherwise(F.lit(0.0))
        .alias("retention_rate_pct"),
        F.coalesce(money(F.col("_revenue")), F.lit(0.0)).alias("total_clean_revenue"),
        F.col("unique_customers").cast("long"),
        F.col("unique_invoices").cast("long"),
        F.col("unique_products").cast("long"),
        F.date_format("_min_ts", "yyyy-MM-dd").alias("min_transaction_date"),
        F.date_format("_max_ts", "yyyy-MM-dd").alias("max_transaction_date"),
        F.col("missing_customer_rows").cast("long"),
        F.col("cancelled_rows").cast("long"),
        F.col("return_rows").cast("long"),
        F.col("zero_price_rows").cast("long"),
        F.col("duplicate_rows").cast("long"),
    )


def approx_quality_summary(clean: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Fast one-row summary: exact row count and revenue, HyperLogLog++ distinct counts.

    The sketches merge map-side and have a fixed size, so the cost does not grow
    with the number of distinct values; repeated lines never inflate them.
    """
    agg = clean.agg(
        F.count(F.lit(1)).alias("final_clean_row_count"),
        F.sum("revenue").alias("_revenue"),
        F.approx_count_distinct("customer_id", relative_error).alias("approx_customers"),
        F.approx_count_distinct("invoice_id", relative_error).alias("approx_invoices"),
        F.approx_count_distinct("stock_code", relative_error).alias("approx_products"),
    )
    return agg.select(
        F.col("final_clean_row_count").cast("long"),
        F.coalesce(money(F.col("_revenue")), F.lit(0.0)).alias("total_clean_revenue"),
        F.col("approx_customers").cast("long"),
        F.col("approx_invoices").cast("long"),
        F.col("approx_products").cast("long"),
    )


PROFILED_COLUMNS = [
    "invoice_id",
    "stock_code",
    "description",
    "quantity",
    "unit_price",
    "transaction_date",
    "customer_id",
    "country",
]
NUMERIC_PROFILED = ["quantity", "unit_price"]


def profile_columns(lines: DataFrame) -> DataFrame:
    """Non-null counts of every typed column and summaries of quantity and unit price.

    Percentiles are exact (linear interpolation) from value counts ranked with
    a distributed sort; everything else comes from one aggregate.
    """
    aggs = [F.count(F.col(c)).alias(f"_nn_{c}") for c in PROFILED_COLUMNS]
    for c in NUMERIC_PROFILED:
        x = F.col(c).cast("double")
        aggs += [
            F.avg(x).alias(f"_mean_{c}"),
            F.stddev_samp(x).alias(f"_sd_{c}"),
            F.min(x).alias(f"_min_{c}"),
            F.max(x).alias(f"_max_{c}"),
        ]
    stats = lines.agg(*aggs)
    pct = {c: exact_quantiles(lines, c, [0.25, 0.5, 0.75]) for c in NUMERIC_PROFILED}
    null = F.lit(None).cast("double")
    rows = []
    for c in PROFILED_COLUMNS:
        if c in NUMERIC_PROFILED:
            p25, p50, p75 = (F.lit(v).cast("double") for v in pct[c])
            fields = [F.col(f"_mean_{c}"), F.col(f"_sd_{c}"), F.col(f"_min_{c}"), p25, p50, p75, F.col(f"_max_{c}")]
        else:
            fields = [null] * 7
        names = ["mean", "stddev", "min", "p25", "p50", "p75", "max"]
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_nn_{c}").cast("long").alias("non_null"),
                *[f.cast("double").alias(n) for f, n in zip(fields, names)],
            )
        )
    return stats.select(F.inline(F.array(*rows)))


def pseudonymize_customers(clean: DataFrame) -> DataFrame:
    """Map each customer to ``CUST_000001`` onward in order of its first clean line.

    The first line per customer comes from an aggregate; numbering uses the
    distributed global ordering, never a single-task window.
    """
    firsts = clean.groupBy("customer_id").agg(F.min(input_order()).alias("_first"))
    ranked = with_positions(firsts, [F.col("_first")], name="_pos")
    return ranked.select("customer_id", F.format_string("CUST_%06d", F.col("_pos") + 1).alias("pseudonym"))


def apply_pseudonyms(clean: DataFrame, pseudonyms: DataFrame) -> DataFrame:
    """Replace ``customer_id`` by its pseudonym."""
    return clean.join(pseudonyms, "customer_id", "left").withColumn("customer_id", F.col("pseudonym")).drop("pseudonym")
