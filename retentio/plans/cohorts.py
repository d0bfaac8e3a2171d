"""Cohort jobs over all clean lines of a data folder (no cutoff)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import cohorts as ops
from retentio.plans.cleaning import clean_lines, validated_clean_lines
from retentio.plans.reference_sql import ANNOTATED_LINES_CTE
from retentio.sources.tables import write_csv, write_report, write_table
from retentio.sources.workspace import ensure_checkpoint_dir, output_dir


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cohort_summary(clean_lines(spark, data_dir))


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort month and months since acquisition: actives, orders, revenue, size, retention."""
    return _summary(spark, data_dir)


def cohort_cumulative_value(spark: SparkSession, data_dir: str, max_period: int | None = None) -> DataFrame:
    """Running revenue and realised value per acquired customer per cohort."""
    return ops.cohort_cumulative_value(_summary(spark, data_dir), max_period).select(
        "cohort_month", "cohort_period", "cohort_size", "cumulative_revenue", "cumulative_clv"
    )


def retention_matrix(
    spark: SparkSession, data_dir: str, cohorts: Sequence[str] | None = None, max_period: int = ops.MAX_PERIOD
) -> DataFrame:
    """Cohort x period retention matrix, empty cells null."""
    return ops.retention_matrix(_summary(spark, data_dir), cohorts, max_period)


def revenue_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort x period revenue matrix, empty cells 0."""
    return ops.revenue_matrix(_summary(spark, data_dir))


def cohort_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row comparison of cohort sizes and period-1 retention."""
    return ops.cohort_stability(_summary(spark, data_dir))


def repeat_purchase_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each cohort gets from first to second, third and later purchases, and how long each step takes."""
    return ops.repeat_purchase_progression(clean_lines(spark, data_dir))


REPEAT_PURCHASE_PROGRESSION_SQL = f"""WITH {ANNOTATED_LINES_CTE},
days AS (SELECT DISTINCT customer_id, CAST(transaction_date AS DATE) AS day FROM clean),
steps AS (
    SELECT strftime(min(day) OVER (PARTITION BY customer_id), '%Y-%m') AS cohort_month,
        row_number() OVER (PARTITION BY customer_id ORDER BY day) AS purchase_number,
        day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM days
),
reached AS (
    SELECT cohort_month, purchase_number, count(*) AS customers, median(gap) AS median_days FROM steps GROUP BY ALL
)
SELECT cohort_month, CAST(purchase_number AS INT) AS purchase_number, customers,
    first(customers) OVER cohort AS cohort_size,
    customers / first(customers) OVER cohort AS reached_rate,
    customers / lag(customers) OVER cohort AS step_rate,
    median_days
FROM reached WINDOW cohort AS (PARTITION BY cohort_month ORDER BY purchase_number)"""


def build_cohort_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the extracts, build the cohort summary with cumulative value and write all cohort outputs.

    The summary is checkpointed once; the matrices (CSV with header) and the
    stability metrics (JSON) are derived from it.
    """
    return write_cohort_tables(validated_clean_lines(spark, data_dir), output_dir(spark, "build_cohort_tables", out_dir))


def write_cohort_tables(clean: DataFrame, base: str) -> DataFrame:
    """Write the cohort summary, matrices and stability metrics built from ``clean`` under ``base``."""
    ensure_checkpoint_dir(clean.sparkSession)
    summary = ops.cohort_summary(clean).checkpoint(eager=True)
    full = ops.cohort_cumulative_value(summary)
    write_table(full, f"{base}/cohort_summary")
    write_csv(ops.retention_matrix(summary), f"{base}/retention_matrix")
    write_csv(ops.revenue_matrix(summary), f"{base}/revenue_matrix")
    write_report(ops.cohort_stability(summary), f"{base}/cohort_stability")
    return full.select(*ops.SUMMARY_COLUMNS, "cumulative_revenue", "cumulative_clv")
