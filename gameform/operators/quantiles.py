"""Exact interpolated quantiles with bounded memory, by counting values.

The quantile p of n values is the linear interpolation between the order statistics at ranks floor(h) and floor(h) + 1
(0-based), with h = p * (n - 1). Equal values are counted first, so a column of few values is a table of few rows. The
counts are then sorted over all tasks by group and value, each task adds up its own part, and one row per group and task
gives the parts' offsets. A group of any size is therefore spread over as many tasks as its distinct values need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gameform.session import checkpoint


def value_counts(df: DataFrame, value: str, groups: Sequence[str]) -> DataFrame:
    """Count of every distinct non-null value per group, tagged with its part ``_part`` of the sort by group and value."""
    counts = df.select(*groups, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counts = counts.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    # Written once, so that all later reads see the same parts.
    return checkpoint(counts.repartitionByRange(*groups, "_v").withColumn("_part", F.spark_partition_id()))


def exact_quantiles(df: DataFrame, value: str, groups: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Per group with values: ``n`` (non-null values) and ``q``, the array of exact quantiles.

    ``groups`` must name at least one column; groups without a non-null value are absent (callers join from their own
    label grid).
    """
    groups = list(groups)
    if not groups:
        raise ValueError("exact_quantiles needs at least one group column")
    counts = value_counts(df, value, groups)
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy(*groups, "_part").agg(F.sum("_c").alias("_rows"))
    parts = parts.withColumns(
        {"_before": F.coalesce(F.sum("_rows").over(earlier), F.lit(0)), "n": F.sum("_rows").over(Window.partitionBy(*groups))}
    )
    within = Window.partitionBy(*groups, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_upto", F.sum("_c").over(within)).join(parts.drop("_rows"), [*groups, "_part"])
    last = F.col("_before") + F.col("_upto")

    def at(rank):
        """The value at a 0-based rank."""
        return F.max(F.when((last > rank) & (last - F.col("_c") <= rank), F.col("_v")))

    heights = [F.lit(float(p)) * (F.col("n") - 1).cast("double") for p in probs]
    found = ranked.groupBy(*groups, "n").agg(
        *[at(F.floor(h)).alias(f"_a{i}") for i, h in enumerate(heights)],
        *[at(F.least(F.floor(h) + 1, F.col("n") - 1)).alias(f"_b{i}") for i, h in enumerate(heights)],
    )
    values = [F.col(f"_a{i}") + (h - F.floor(h)) * (F.col(f"_b{i}") - F.col(f"_a{i}")) for i, h in enumerate(heights)]
    return found.select(*groups, F.col("n").cast("bigint").alias("n"), F.array(*values).alias("q"))
