"""Dashboard reporting jobs over saved scores and clean lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import reports as ops
from retentio.operators.features import DEFAULT_CUTOFF
from retentio.plans.cleaning import clean_lines
from retentio.plans.decisions import actions, segmented_snapshot
from retentio.sources.tables import score_snapshot, write_csv
from retentio.sources.workspace import output_dir


def portfolio_kpis(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF) -> DataFrame:
    """Headline portfolio figures."""
    return ops.portfolio_kpis(score_snapshot(spark, data_dir, snapshot), clean_lines(spark, data_dir))


def action_summary(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF) -> DataFrame:
    """Customers, incremental value, contact cost and net value per recommended action."""
    return ops.action_summary(actions(spark, data_dir, snapshot))


def segment_profile(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_CUTOFF) -> DataFrame:
    """Customers, mean value, risk, alive probability and revenue per action segment."""
    return ops.segment_profile(segmented_snapshot(spark, data_dir, snapshot))


def customer_search(
    spark: SparkSession,
    data_dir: str,
    segment: str | None = None,
    country: str | None = None,
    id_contains: str | None = None,
    snapshot: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Saved customers matching optional segment, country and id fragment, with a risk label."""
    return ops.customer_search(segmented_snapshot(spark, data_dir, snapshot), segment, country, id_contains)


def recent_transactions(spark: SparkSession, data_dir: str, n: int = 30, snapshot: str = DEFAULT_CUTOFF) -> DataFrame:
    """Latest ``n`` clean lines of every customer of the saved snapshot."""
    return ops.recent_transactions(clean_lines(spark, data_dir), score_snapshot(spark, data_dir, snapshot), n)


def top_customers(spark: SparkSession, data_dir: str, k: int = 100, segment: str | None = None, snapshot: str = DEFAULT_CUTOFF) -> DataFrame:
    """The ``k`` customers with the highest expected 90-day value."""
    return ops.top_customers(segmented_snapshot(spark, data_dir, snapshot), k, segment)


def action_queue(
    spark: SparkSession,
    data_dir: str,
    priorities: list[str] | None = None,
    action_types: list[str] | None = None,
    n: int = 50,
    snapshot: str = DEFAULT_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Work queue of recommended actions; exported as CSV with a header."""
    queue = ops.action_queue(actions(spark, data_dir, snapshot), priorities, action_types, n)
    write_csv(queue, f"{output_dir(spark, 'action_queue', out_dir)}/action_queue")
    return queue


def customer_sample(spark: SparkSession, data_dir: str, n: int = 1800, seed: int = 42, snapshot: str = DEFAULT_CUTOFF) -> DataFrame:
    """Repeatable random sample of saved customers for value-versus-risk views."""
    return ops.customer_sample(segmented_snapshot(spark, data_dir, snapshot), n, seed)


def customer_profile_view(
    spark: SparkSession,
    data_dir: str,
    segment: str | None = None,
    country: str | None = None,
    id_contains: str | None = None,
    snapshot: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Profile, action and latest 30 clean lines for each customer matching a search."""
    acted = actions(spark, data_dir, snapshot).checkpoint(eager=True)
    found = ops.customer_search(acted, segment, country, id_contains)
    recent = ops.recent_transactions(clean_lines(spark, data_dir), found, 30)
    return ops.customer_profile_view(found, acted, recent)
