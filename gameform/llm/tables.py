"""Shared steps of the corpus operators: reading input tables, picking rows by key, and finding connected groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.session import checkpoint
from gameform.sources.raw import table_path


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The whole table ``name`` of a data folder."""
    return spark.read.parquet(table_path(source_dir, name))


#: Bits of the table that keys are marked in: 8 MB, whatever the number of keys.
MARKS = 1 << 26


def _mark(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(MARKS)) + 1


def possible(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows with ``marked``: false only where ``key`` is surely not among ``keys`` (a column of that name).

    The keys are marked by hash in a bit table of fixed size, which every task gets. So no row is shuffled, and the wide
    ones that a later join cannot need drop out before it.
    """
    table = keys.select(_mark(F.col(key)).alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("bucket"))
    table = table.agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    bit = F.bitmap_bit_position(_mark(F.col(key)))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce((byte / F.pow(F.lit(2), bit % 8)).cast("int") % 2 == 1, F.lit(False))
    found = rows.withColumn("bucket", F.bitmap_bucket_number(_mark(F.col(key)))).join(F.broadcast(checkpoint(table)), "bucket", "left")
    return found.withColumn("marked", marked).drop("bucket", "bits")


def without(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is not in the stored table ``dropped``; keys are unique and not null.

    Rows without a mark stay at once. Of the others only the keys are compared, and only the few rows that share their
    mark with a dropped one by chance are joined as a whole.
    """
    by_chance = checkpoint(possible(rows.select(key), key, dropped).where("marked").join(dropped, key, "left_anti").select(key))
    marked = possible(rows, key, dropped)
    kept = marked.where("not marked").drop("marked")
    if by_chance.isEmpty():
        return kept
    doubtful = possible(marked.where("marked").drop("marked"), key, by_chance).where("marked").drop("marked")
    return kept.union(doubtful.join(by_chance, key, "left_semi").select(kept.columns))


def connected_groups(links: DataFrame) -> DataFrame:
    """Smallest reachable key of every key in the undirected ``links`` (a, b), as (key, root).

    Every key points to the smallest key it has seen. Each round moves pointers to the smallest pointer among
    linked keys and then follows pointers once more, so chains shorten by half and more. Every round writes its small
    table to the shared folder: a lost executor repeats one round at most.
    """
    both = links.select(F.col("a").alias("key"), F.col("b").alias("other"))
    both = checkpoint(both.union(both.select(F.col("other"), F.col("key"))).where("key != other").distinct())
    roots = checkpoint(both.groupBy("key").agg(F.least(F.min("other"), F.col("key")).alias("root")))
    while True:
        around = both.join(roots.select(F.col("key").alias("other"), "root"), "other").groupBy("key").agg(F.min("root").alias("seen"))
        nearer = checkpoint(
            roots.join(around, "key").select("key", F.col("root").alias("old"), F.least("root", "seen").alias("root"))
        )
        further = nearer.select(F.col("key").alias("root"), F.col("root").alias("next"))
        roots = checkpoint(nearer.join(further, "root").select("key", "old", F.col("next").alias("root")))
        if roots.where("root != old").isEmpty():
            return roots.select("key", "root")
