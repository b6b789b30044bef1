"""Global row numbers in a sort order, without a single-task window.

A ``row_number()`` over an unpartitioned window sorts everything in one task.
Here the rows are sorted globally (Spark range-partitions the sort, so even a
key holding a large share of the rows is split across tasks), each row is
tagged with its sorted partition and its position inside it, and the tagged
rows are materialised once so the tags are stable. A running sum over the
per-partition counts (one row per partition) gives each partition's offset:
row number = offset + position + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gameform.session import checkpoint

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the position inside the partition in the lower 33 bits.
POSITION_BITS = 33


def numbered(df: DataFrame, order: Sequence[str], name: str = "row_number") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (ascending, nulls first)."""
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    tagged = checkpoint(
        ordered.withColumns({"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()})
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"))
    position = F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), POSITION_BITS)
    joined = tagged.join(F.broadcast(offsets), "_part")
    return joined.withColumn(name, (F.col("_offset") + position + 1).cast("bigint")).drop("_part", "_id", "_offset")
