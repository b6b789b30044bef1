"""How well a single value separates wins from losses.

The share of all pairs of a won and a lost row in which the won one has the larger value is counted without forming pairs:
equal values are counted once, the counts are sorted over all tasks, and each value meets the losses below it as a number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gameform.session import checkpoint


def indicator_strength(rows: DataFrame, indicators: Sequence[str], label: str = "win", places: int = 9) -> DataFrame:
    """Per indicator: ``wins``, ``losses`` and ``auc``, over the rows where it and the label are present.

    Values are rounded to ``places`` decimals; equal ones count half. ``auc`` is null without wins or losses.
    """
    pairs = [F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), places).alias("value")) for c in indicators]
    values = rows.where(F.col(label).isNotNull()).select(F.col(label).alias("label"), F.inline(F.array(*pairs))).where("value is not null")
    counts = values.groupBy("feature", "value").agg(F.count_if(F.col("label") == 1).alias("wins"), F.count_if(F.col("label") == 0).alias("losses"))
    # Written once, so that all later reads see the same parts.
    counts = checkpoint(counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("feature", "part").agg(F.sum("losses").alias("losses"))
    parts = parts.select("feature", "part", F.coalesce(F.sum("losses").over(before), F.lit(0)).alias("carried"))
    below = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("below", F.coalesce(F.sum("losses").over(below), F.lit(0))).join(parts, ["feature", "part"])
    larger = F.col("wins") * (F.col("carried") + F.col("below") + F.col("losses") / 2)
    totals = ranked.groupBy("feature").agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"), F.sum(larger).alias("larger"))
    named = rows.sparkSession.createDataFrame([(c,) for c in indicators], "feature string")
    none = F.lit(0).cast("bigint")
    auc = F.try_divide(F.col("larger"), F.col("wins").cast("double") * F.col("losses"))
    return named.join(totals, "feature", "left").select("feature", F.coalesce("wins", none).alias("wins"), F.coalesce("losses", none).alias("losses"), auc.alias("auc"))
