"""Segmentation, next-best-action and campaign jobs over saved customer scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import decisions as ops
from retentio.operators import products
from retentio.operators.features import DEFAULT_CUTOFF, temporal_split
from retentio.plans.cleaning import validated_clean_lines
from retentio.plans.reference_sql import ANNOTATED_LINES_CTE, NEXT_BEST_ACTION_SQL
from retentio.sources.tables import read_table, score_snapshot, write_csv, write_table
from retentio.sources.workspace import output_dir

NBA_COLUMNS = [
    "customer_id",
    "action_segment",
    "nba_recommended_action",
    "nba_priority",
    "nba_channel",
    "nba_offer",
    "nba_reason",
    "nba_estimated_cost",
    "nba_expected_incremental_value",
    "nba_risk_level",
    "nba_confidence",
]


def segmented_snapshot(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF) -> DataFrame:
    """Saved customers of a snapshot with their action segment (thresholds over that snapshot)."""
    snap = score_snapshot(spark, data_dir, snapshot).checkpoint(eager=True)
    return ops.action_segments(snap, ops.segment_thresholds(snap))


def segment_thresholds(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF) -> DataFrame:
    """P75 and P25 of saved 90-day value and the median revenue."""
    snap = score_snapshot(spark, data_dir, snapshot)
    return ops.thresholds_frame(spark, ops.segment_thresholds(snap))


def approx_segment_thresholds(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF, relative_error: float = 0.001) -> DataFrame:
    """The same cut points from Greenwald-Khanna sketches (``percentile_approx``), one pass, bounded memory."""
    snap = score_snapshot(spark, data_dir, snapshot)
    accuracy = max(1, int(round(1.0 / relative_error)))
    clv = F.col("clv_expected_90d").cast("double")
    rev = F.col("total_revenue").cast("double")
    clean_clv = F.when(~F.isnan(clv), clv)
    clean_rev = F.when(~F.isnan(rev), rev)
    return snap.agg(
        F.percentile_approx(clean_clv, 0.75, accuracy).alias("high_clv_threshold"),
        F.percentile_approx(clean_clv, 0.25, accuracy).alias("low_clv_threshold"),
        F.percentile_approx(clean_rev, 0.5, accuracy).alias("median_revenue"),
    )


def action_segments(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF) -> DataFrame:
    """One of eight value-and-risk segments per saved customer."""
    return segmented_snapshot(spark, data_dir, snapshot).select("customer_id", "action_segment")


def segment_mix(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF) -> DataFrame:
    """Count and share per segment with its default action and priority."""
    return ops.segment_mix(segmented_snapshot(spark, data_dir, snapshot))


def actions(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF) -> DataFrame:
    """Saved customers with segment and next best action columns (all stored columns kept)."""
    return ops.next_best_action(segmented_snapshot(spark, data_dir, snapshot), read_table(spark, data_dir, "contact_channels"))


def next_best_action(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF) -> DataFrame:
    """One recommended marketing action per saved customer."""
    return actions(spark, data_dir, snapshot).select(*NBA_COLUMNS)


def campaign_audience(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF) -> DataFrame:
    """Highest-value customers of each planned campaign's target segment, up to the campaign size."""
    return ops.campaign_audience(segmented_snapshot(spark, data_dir, snapshot), read_table(spark, data_dir, "campaign_scenarios"))


def campaign_roi(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Cost and return of every planned campaign in one result; written as a table and as CSV."""
    result = ops.campaign_roi(
        segmented_snapshot(spark, data_dir, snapshot),
        read_table(spark, data_dir, "campaign_scenarios"),
        read_table(spark, data_dir, "contact_channels"),
    )
    base = output_dir(spark, "campaign_roi", out_dir)
    path = write_table(result, f"{base}/campaign_roi")
    write_csv(spark.read.parquet(path), f"{base}/campaign_roi_csv")
    return spark.read.parquet(path)


def customer_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's stored 90-day value and action segment in every saved snapshot, interim ones included.

    The latest rerun counts per customer and snapshot. Segment thresholds come from each
    snapshot alone, so a further snapshot changes no earlier row.
    """
    saved = read_table(spark, data_dir, "customer_scores").withColumn("_final", F.lit(1))
    interim = read_table(spark, data_dir, "customer_scores_interim").withColumn("_final", F.lit(0))
    rows = saved.unionByName(interim)
    latest = rows.groupBy("customer_id", "snapshot_date").agg(F.max_by(F.struct(*rows.columns), F.struct("score_id", "_final")).alias("_row"))
    scores = latest.select("_row.*").checkpoint(eager=True)
    history = None
    for (date,) in sorted(scores.select("snapshot_date").distinct().collect()):
        snapshot = scores.where(F.col("snapshot_date") == F.lit(date))
        thresholds = ops.segment_thresholds(snapshot)
        # a missing value meets no value rule, as NaN does
        valued = snapshot.withColumn("clv_expected_90d", F.coalesce("clv_expected_90d", F.lit(float("nan"))))
        part = ops.action_segments(valued, thresholds).select(
            "customer_id", "snapshot_date", F.when(~F.isnan("clv_expected_90d"), F.col("clv_expected_90d")).alias("clv_expected_90d"), "action_segment"
        )
        history = part if history is None else history.unionByName(part)
    if history is None:
        return scores.select("customer_id", "snapshot_date", "clv_expected_90d", F.lit(None).cast("string").alias("action_segment"))
    return history


def cross_sell_products(spark: SparkSession, data_dir: str, snapshot: str = "2011-12-09") -> DataFrame:
    """Up to three products to offer to each customer whose recommended action is a cross-sell."""
    lines, _ = temporal_split(validated_clean_lines(spark, data_dir), snapshot)
    return products.cross_sell_products(lines, actions(spark, data_dir, snapshot).where("nba_recommended_action = 'CROSS_SELL'"))


CROSS_SELL_PRODUCTS_SQL = f"""WITH {ANNOTATED_LINES_CTE},
offered AS (SELECT customer_id FROM ({NEXT_BEST_ACTION_SQL.replace("2010-12-09", "2011-12-09")}) WHERE nba_recommended_action = 'CROSS_SELL'),
goods AS (
    SELECT customer_id, invoice_id, transaction_date, upper(stock_code) AS code FROM clean
    WHERE regexp_matches(stock_code, '^[0-9]{{5}}') AND transaction_date <= TIMESTAMP '2011-12-09'
),
items AS (SELECT DISTINCT invoice_id, code FROM goods),
sold AS (SELECT code, count(*) AS n FROM items GROUP BY code),
pairs AS (
    SELECT a.code AS i, b.code AS j, count(*) AS n FROM items a JOIN items b USING (invoice_id) GROUP BY ALL HAVING count(*) >= 5
),
latest AS (
    SELECT customer_id, invoice_id FROM goods JOIN offered USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC, invoice_id DESC) = 1
),
basket AS (SELECT DISTINCT customer_id, code FROM goods JOIN latest USING (customer_id, invoice_id)),
candidates AS (
    SELECT b.customer_id, p.j AS stock_code, max(p.n / s.n) AS confidence
    FROM basket b JOIN pairs p ON p.i = b.code JOIN sold s ON s.code = b.code
    WHERE NOT EXISTS (SELECT 1 FROM goods g WHERE g.customer_id = b.customer_id AND g.code = p.j)
    GROUP BY ALL
)
SELECT c.customer_id, CAST(row_number() OVER (PARTITION BY c.customer_id ORDER BY confidence DESC, s.n DESC, stock_code) AS INT) AS rank, stock_code, confidence
FROM candidates c JOIN sold s ON s.code = c.stock_code QUALIFY rank <= 3"""


CUSTOMER_VALUE_HISTORY_SQL = """
WITH latest AS (
    SELECT * FROM (SELECT *, 1 AS final FROM customer_scores UNION ALL BY NAME SELECT *, 0 AS final FROM customer_scores_interim)
    QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY score_id DESC, final DESC) = 1
), typed AS (
    SELECT *, CASE WHEN NOT isnan(clv_expected_90d) THEN clv_expected_90d END AS clv,
        CASE WHEN inactivity_prob_90d IS NULL OR isnan(inactivity_prob_90d) THEN 0.5 ELSE inactivity_prob_90d END AS risk,
        CASE WHEN p_alive IS NULL OR isnan(p_alive) THEN 0.5 ELSE p_alive END AS alive
    FROM latest
), cuts AS (
    SELECT snapshot_date, quantile_cont(clv, 0.75) AS high, quantile_cont(clv, 0.25) AS low, quantile_cont(total_revenue, 0.5) AS median
    FROM typed GROUP BY snapshot_date
)
SELECT customer_id, snapshot_date, clv AS clv_expected_90d, CASE
    WHEN customer_tenure_days <= 60 AND frequency <= 1 THEN '{0}'
    WHEN clv >= high AND risk < 0.60 AND alive >= 0.50 THEN '{1}'
    WHEN clv >= high THEN '{2}'
    WHEN clv >= low AND clv < high AND frequency >= 2 AND risk < 0.35 THEN '{3}'
    WHEN clv >= low AND clv < high AND frequency >= 1 AND risk < 0.60 THEN '{4}'
    WHEN total_revenue >= median AND (risk >= 0.60 OR alive < 0.35) AND days_since_last_purchase <= 300 THEN '{5}'
    WHEN clv < low AND risk < 0.60 THEN '{6}'
    ELSE '{7}' END AS action_segment
FROM typed JOIN cuts USING (snapshot_date)
""".format(*ops.SEGMENTS)
