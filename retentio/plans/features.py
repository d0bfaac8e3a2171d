"""Customer feature jobs over the clean lines of a data folder."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from retentio.operators import features as ops
from retentio.operators.features import DEFAULT_CUTOFF, FEATURE_COLUMNS, cutoff_ts
from retentio.operators.merge import commit, current_version, possible_matches, read_current
from retentio.plans.cleaning import LINE_KEY, clean_lines, load_lines, purchase_lines, redelivered_lines, saved_clean_lines, typed_lines
from retentio.sources.tables import write_table
from retentio.sources.workspace import output_dir

LATER_CUTOFF = "2011-12-09"


def training_lines(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return ops.temporal_split(clean_lines(spark, data_dir), cutoff)[0]


def order_rollup(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """One row per customer and invoice among the training lines at ``cutoff``."""
    return ops.order_rollup(training_lines(spark, data_dir, cutoff))


def _customers(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    return ops.customer_rollup(ops.order_rollup(training_lines(spark, data_dir, cutoff)), cutoff)


def customer_lifetimes(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """First and last purchase, frequency, tenure, recency, days since last purchase, cohort, country."""
    return _customers(spark, data_dir, cutoff).select(*ops.LIFETIME_COLUMNS)


def customer_spend(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Orders, revenue, average order value and mean repeat-order value per customer."""
    return _customers(spark, data_dir, cutoff).select(*ops.SPEND_COLUMNS)


def customer_activity(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Distinct products, active months and orders per 30 days of tenure."""
    return ops.customer_base(purchase_lines(spark, data_dir), cutoff).select(*ops.ACTIVITY_COLUMNS)


def features_at(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, clean: DataFrame | None = None) -> DataFrame:
    """The full feature table at ``cutoff`` as a DataFrame (not written); ``clean`` reuses validated lines."""
    return ops.customer_features(clean if clean is not None else purchase_lines(spark, data_dir), cutoff)


def rfm_scores(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """R, F, M scores and composite code per customer."""
    return features_at(spark, data_dir, cutoff).select(*ops.RFM_COLUMNS)


def rfm_segments(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """One of eight RFM segment labels per customer."""
    return features_at(spark, data_dir, cutoff).select("customer_id", "rfm_segment")


def feature_table(spark: SparkSession, store: str, cutoff: str, clean: DataFrame) -> DataFrame:
    """The customer features for ``cutoff``, a day, as stored under ``store``.

    If they aren't there yet, the latest earlier ones are rolled forward: the orders and products
    kept with them take up the clean lines since then, and no older line is read. Without earlier
    ones they are built from all lines. Tables of other cutoffs stay. A store goes with one clean
    table; after corrections of old lines, start a new one.
    """
    day = dt.date.fromisoformat(cutoff)
    path = f"{store}/feature_history"
    found = None
    try:
        known = spark.read.parquet(path).where(F.col("feature_cutoff") <= F.lit(day))
        found = known.agg(F.max(F.struct("feature_cutoff", "state")).alias("m")).select("m.*").collect()[0]
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    earlier, state = found if found is not None else (None, None)
    if earlier != day:
        lines = clean.where(F.col("transaction_date") <= cutoff_ts(cutoff))
        if earlier is not None:
            # the month lets Spark skip whole folders of the saved clean table
            lines = lines.where((F.col("transaction_date") > cutoff_ts(str(earlier))) & (F.col("invoice_month") >= f"{earlier:%Y-%m}"))
        orders = ops.order_state(lines)
        products = lines.select("customer_id", "stock_code", "invoice_month").distinct()
        if earlier is not None:
            orders = ops.merged_orders(orders.unionByName(spark.read.parquet(f"{store}/orders/{state}")))
            products = products.unionByName(spark.read.parquet(f"{store}/products/{state}")).distinct()
        state = f"{cutoff}-{uuid.uuid4().hex[:8]}"
        orders = spark.read.schema(orders.schema).parquet(write_table(orders, f"{store}/orders/{state}"))
        products = spark.read.schema(products.schema).parquet(write_table(products, f"{store}/products/{state}"))
        built = ops.features_from_state(orders, products, cutoff).withColumns({"state": F.lit(state), "feature_cutoff": F.lit(day)})
        write_table(built, path, partition_by=["feature_cutoff"], mode="append")
        return spark.read.schema(built.schema).parquet(path).where(F.col("feature_cutoff") == F.lit(day)).select(*FEATURE_COLUMNS)
    return spark.read.parquet(path).where(F.col("feature_cutoff") == F.lit(day)).select(*FEATURE_COLUMNS)


def current_features(spark: SparkSession, store: str) -> DataFrame:
    """The feature table of a store as last brought up to date: one row per customer."""
    return read_current(spark, f"{store}/customer_features").select(*FEATURE_COLUMNS)


def _publish(spark: SparkSession, store: str, cutoff: str, path: str | None = None) -> None:
    """Make the features for ``cutoff`` the store's current table. Every customer's row changes with the cutoff, so none is merged."""
    path = path or f"{store}/feature_history/feature_cutoff={cutoff}"
    if current_version(spark, f"{store}/customer_features")[1] != path:
        commit(spark, f"{store}/customer_features", path, note=cutoff)


def build_customer_features(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Validate the extracts, build the feature table at ``cutoff`` and store it, to be used by fitting and scoring."""
    base = output_dir(spark, "build_customer_features", out_dir)
    built = feature_table(spark, base, cutoff, purchase_lines(spark, data_dir))
    _publish(spark, base, cutoff)
    return built


def upsert_customer_features(
    spark: SparkSession,
    data_dir: str,
    old_cutoff: str = DEFAULT_CUTOFF,
    new_cutoff: str = LATER_CUTOFF,
    table_dir: str | None = None,
) -> DataFrame:
    """Roll the feature table stored under ``table_dir`` forward to ``new_cutoff``.

    Every customer's tenure moves with the cutoff, so all rows are new and take the place of the
    old ones in the current table (:func:`current_features`); the history keeps those of the old
    cutoff. Without a stored table, the one at ``old_cutoff`` is built first.
    """
    base = output_dir(spark, "customer_features_table", table_dir)
    clean = purchase_lines(spark, data_dir)
    feature_table(spark, base, old_cutoff, clean)
    rolled = feature_table(spark, base, new_cutoff, clean)
    _publish(spark, base, new_cutoff)
    return rolled


def restate_customer_features(spark: SparkSession, data_dir: str, cutoff: str = LATER_CUTOFF, store_dir: str | None = None) -> DataFrame:
    """Carry corrected and withdrawn lines through to the customer features and show whose features change.

    The clean table under ``store_dir`` takes up the delivery. Only customers with a changed line
    are computed anew; the RFM scores are, as everywhere, relative to all customers. Each customer
    with features before or after comes with those after and a ``change``: new, gone, changed or same.
    """
    base = output_dir(spark, "restate_customer_features", store_dir)
    if saved_clean_lines(spark, base) is None:
        load_lines(spark, base, typed_lines(spark, data_dir))
    clean = saved_clean_lines(spark, base)
    corrected, withdrawn = redelivered_lines(spark, data_dir)
    keys = corrected.select(*LINE_KEY).unionByName(withdrawn)
    # lines with equal contents are one customer's, so a repeat that now counts is found here too
    replaced = possible_matches(clean, keys, LINE_KEY).join(keys, LINE_KEY, "left_semi")
    touched = corrected.select("customer_id").unionByName(replaced.select("customer_id")).distinct().checkpoint(eager=True)
    customers = ops.customer_base(clean, cutoff).checkpoint(eager=True)
    before = _scored(customers)

    load_lines(spark, base, corrected, withdrawn)
    # lines are joined as customers, once they are summed up
    again = ops.customer_base(possible_matches(saved_clean_lines(spark, base), touched, ["customer_id"]), cutoff).join(touched, "customer_id", "left_semi")
    restated = customers.join(touched, "customer_id", "left_anti").unionByName(again).checkpoint(eager=True)
    path = write_table(_scored(restated), f"{base}/restated_features/{cutoff}-{uuid.uuid4().hex[:8]}")
    _publish(spark, base, cutoff, path)

    after = current_features(spark, base)
    row = F.struct(*FEATURE_COLUMNS)
    both = after.select("customer_id", row.alias("after")).join(before.select("customer_id", row.alias("before")), "customer_id", "full")
    change = (
        F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "gone")
        .when(F.col("before").eqNullSafe(F.col("after")), "same").otherwise("changed")
    )
    return both.select("customer_id", *[F.col(f"after.{c}").alias(c) for c in FEATURE_COLUMNS if c != "customer_id"], change.alias("change"))


def _scored(customers: DataFrame) -> DataFrame:
    return ops.rfm_segments(ops.rfm_scores(customers)).select(*FEATURE_COLUMNS)
