"""Distributed global ordering: positions, running sums, rank bins, exact quantiles, mid-ranks.

Spark's ``Window.orderBy`` without ``partitionBy`` moves every row into one
task, which does not survive large inputs. These helpers order rows with a
range-partitioned sort instead:

1. ``repartitionByRange`` on the ordering columns (ending in a unique key, so a
   hot value is still split across partitions), sort within partitions;
2. record each row's partition index and in-partition sequence number and cut
   the lineage with a reliable ``checkpoint`` so both stay fixed;
3. total rows (or values) per partition - a table with one row per partition -
   and turn those totals into offsets;
4. broadcast the offsets (bounded by the partition count) and add them.

Quantiles are read off the ranked rows by filtering the few positions needed.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.sources.workspace import ensure_checkpoint_dir

_PID = "_rt_pid"
_SEQ = "_rt_seq"
#: Helper columns of ordered_rows.
ORDER_COLUMNS = (_PID, _SEQ)


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def ordered_rows(df: DataFrame, order_cols: Sequence[Column | str], partitions: int | None = None) -> DataFrame:
    """``df`` sorted once over all partitions and checkpointed, with helper columns that keep the order."""
    ensure_checkpoint_dir(df.sparkSession)
    n = _partition_count(df, partitions)
    return (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def _offsets(totals: DataFrame, total_col: str) -> DataFrame:
    # One row per range partition: this single-task window is bounded by the partition count.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(_PID, F.coalesce(F.sum(total_col).over(before), F.lit(0)).alias("_rt_offset"))


def with_positions(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    name: str = "position",
    weight_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based global position of each row in ``order_cols`` order.

    With ``weight_col`` the position is the sum of the (integral) weights of all
    earlier rows, i.e. a cumulative count over pre-aggregated value counts. The
    ordering must be total (end with a unique key) for a deterministic result.
    """
    if weight_col is not None:
        out = running_sum(df, order_cols, weight_col, name, inclusive=False, partitions=partitions)
        return out.withColumn(name, F.col(name).cast("long"))
    ranged = ordered_rows(df, order_cols, partitions)
    within = F.col(_SEQ) - F.shiftleft(F.col(_PID).cast("long"), 33)
    sizes = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_rt_size"))
    return (
        ranged.join(F.broadcast(_offsets(sizes, "_rt_size")), _PID)
        .withColumn(name, (F.col("_rt_offset") + within).cast("long"))
        .drop(_PID, _SEQ, "_rt_offset")
    )


def running_sum(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    value_col: str,
    name: str,
    inclusive: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value_col`` over all rows before (or up to) each row in global order."""
    return add_running_sums(ordered_rows(df, order_cols, partitions), {name: value_col}, inclusive).drop(*ORDER_COLUMNS)


def add_running_sums(ordered: DataFrame, sums: dict[str, str], inclusive: bool = False) -> DataFrame:
    """Add the running sums ``{name: value column}`` to :func:`ordered_rows`.

    More can be added to the result, from columns made with these: nothing is sorted again.
    """
    in_part = Window.partitionBy(_PID).orderBy(_SEQ).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    # one row per range partition: this single-task window is bounded by the partition count
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy(_PID).agg(*[F.sum(value).alias(f"_rt_{name}") for name, value in sums.items()])
    offsets = totals.select(_PID, *[F.coalesce(F.sum(f"_rt_{name}").over(before), F.lit(0)).alias(f"_rt_{name}") for name in sums])
    within = {name: F.coalesce(F.sum(value).over(in_part), F.lit(0).cast(ordered.schema[value].dataType)) for name, value in sums.items()}
    joined = ordered.withColumns(within).join(F.broadcast(offsets), _PID)
    return joined.withColumns({name: F.col(name) + F.col(f"_rt_{name}") for name in sums}).drop(*[f"_rt_{name}" for name in sums])


def rank_bins(position: Column, n: Column | int, bins: int = 5) -> Column:
    """Equal-width bins over ranks: rank k of n gets ``max(1, ceil(bins (k-1) / (n-1)))``.

    ``position`` is 0-based (k - 1). A single row gets the middle bin.
    """
    n_col = n if isinstance(n, Column) else F.lit(n)
    numer = position * F.lit(bins) + n_col - F.lit(2)
    safe_den = F.when(n_col > 1, n_col - F.lit(1)).cast("long")
    bin_ = F.call_function("div", numer.cast("long"), safe_den)
    middle = (bins + 1) // 2
    return F.when(n_col <= 1, F.lit(middle)).otherwise(F.greatest(F.lit(1), bin_)).cast("int")


def grouped_quantiles(df: DataFrame, group_col: str, value_col: str, quantiles: Sequence[float]) -> dict[str, list[float]]:
    """Exact quantiles of every group, with linear interpolation between closest ranks, from one sort.

    Nulls and NaN are ignored; a group without values is absent. Rows are first reduced to value
    counts (so a value held by a third of all rows costs one row), ranked with ``with_positions``
    over all groups at once, and only the rows holding the needed ranks are collected. Groups
    must be few, such as the columns of a table.
    """
    values = df.select(F.col(group_col).alias("g"), F.col(value_col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan(F.col("v")))
    counts = values.groupBy("g", "v").agg(F.count(F.lit(1)).alias("w"))
    ranked = with_positions(counts, [F.col("g"), F.col("v")], name="pos", weight_col="w")
    places = {}
    for r in ranked.groupBy("g").agg(F.min("pos").alias("first"), F.sum("w").alias("n")).collect():
        for q in quantiles:
            rank = q * (r["n"] - 1)
            low = math.floor(rank)
            places.setdefault(r["g"], []).append((r["first"] + low, r["first"] + min(low + 1, r["n"] - 1), rank - low))
    if not places:
        return {}
    wanted = sorted({k for own in places.values() for low, high, _ in own for k in (low, high)})
    held = F.exists(F.lit(wanted), lambda k: (F.col("pos") <= k) & (k < F.col("pos") + F.col("w")))
    rows = sorted((r["pos"], r["v"]) for r in ranked.where(held).select("pos", "v").collect())

    def value_at(k: int) -> float:
        return rows[bisect_right(rows, (k, math.inf)) - 1][1]

    return {g: [value_at(low) + (value_at(high) - value_at(low)) * part if part else value_at(low) for low, high, part in own] for g, own in places.items()}


def exact_quantiles(df: DataFrame, value_col: str, quantiles: Sequence[float]) -> list[float | None]:
    """``grouped_quantiles`` of a whole column; ``None`` for every quantile when it has no values."""
    found = grouped_quantiles(df.select(F.lit("").alias("g"), F.col(value_col).alias("v")), "g", "v", quantiles)
    return found.get("", [None for _ in quantiles])


def mid_ranks(df: DataFrame, value_col: str, name: str) -> DataFrame:
    """Add ``name``: the 1-based average rank of ``value_col`` (ties share the mean rank).

    Values are reduced to counts first, ranked, and joined back on the value;
    the value table is small when values repeat, and adaptive execution splits
    a hot value on the join rather than leaving it to one task.
    """
    counts = df.groupBy(F.col(value_col).alias("_rt_v")).agg(F.count(F.lit(1)).alias("_rt_w"))
    ranked = with_positions(counts, [F.col("_rt_v")], name="_rt_pos", weight_col="_rt_w").select(
        "_rt_v", (F.col("_rt_pos") + (F.col("_rt_w") + F.lit(1)) / F.lit(2.0)).alias(name)
    )
    return df.join(ranked, F.col(value_col).eqNullSafe(F.col("_rt_v")), "left").drop("_rt_v")
