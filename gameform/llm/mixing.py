"""Mixing sources to target weights with a cap on repetitions.

Sources share a budget of words by weight. A source whose share exceeds its allowed number of epochs is clamped there,
and the excess is shared again among the others until no source is above its cap. Each source is then repeated whole
as often as its target allows, and a seeded sample of its documents makes up the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gameform.llm.tables import read_table
from gameform.session import checkpoint

SLOTS = 4096


def capped_shares(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (size, weight): shares of ``budget`` by weight, none above ``max_epochs`` times its size.

    Every round clamps the sources whose share at the present rate of words per weight reaches their cap. Three sums
    per round reach the driver; the sources themselves stay distributed.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    rate = 0.0
    while True:
        full = F.col("weight") * F.lit(rate) >= cap
        row = sources.agg(
            F.sum(F.when(full, cap)).alias("used"), F.sum(F.when(~full, F.col("weight"))).alias("weight")
        ).first()
        if not row.weight:
            return sources.withColumn("target", cap.cast("double"))
        next_rate = max(budget - (row.used or 0.0), 0.0) / row.weight
        if next_rate <= rate:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(rate), cap).cast("double"))
        rate = next_rate


def code_point_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight`` to ``sources``: the given weights in turn over the sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place + 1))


def mix(docs: DataFrame, size: Column, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, seed: int = 17, drawn_by: str = "doc_id") -> DataFrame:
    """Add to every row of ``docs`` (doc_id, source) how often the mix takes it.

    ``size`` measures a row. New columns: ``size``, ``source_size``, ``target`` (words of the row's source in the mix)
    and ``copies``. A source's words come within half a document of its target. The sample depends on the seed and the
    column ``drawn_by`` alone: rows equal in it may swap places, other reruns agree. Null sources are one source; rows of size 0 are
    taken like others but add no words; an empty table gives an empty result.

    The sample orders each source by a seeded hash in ``SLOTS`` slots. Only the slot in which the running sum crosses
    the target is sorted, so no task holds more than that part of a source.
    """
    draw = F.xxhash64(F.lit(seed), drawn_by)
    rows = docs.select(
        "doc_id", F.struct("source").alias("origin"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        draw.alias("draw"), F.pmod(draw, F.lit(SLOTS)).cast("int").alias("slot"),
    )
    rows = checkpoint(rows)
    slots = checkpoint(rows.groupBy("origin", "slot").agg(F.sum("size").alias("slot_size")))
    sources = slots.groupBy("origin").agg(F.sum("slot_size").alias("size")).withColumn("source", F.col("origin.source"))
    sources = checkpoint(code_point_weights(sources, weights))
    total = sources.agg(F.sum("size")).first()[0] or 0
    shares = capped_shares(sources, share * total, max_epochs).select("origin", F.col("size").alias("source_size"), "target")

    before = Window.partitionBy("origin").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (
        slots.join(shares, "origin").withColumn("whole", epochs.cast("int"))
        .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("before", F.coalesce(F.sum("slot_size").over(before), F.lit(0)))
    )
    rows = rows.join(checkpoint(plan), ["origin", "slot"])
    crossed = (F.col("before") < F.col("extra")) & (F.col("before") + F.col("slot_size") > F.col("extra"))
    within = Window.partitionBy("origin", "slot").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    sampled = rows.where(crossed).withColumn("more", (at <= F.col("extra")).cast("int"))
    settled = rows.where(~crossed).withColumn("more", (F.col("before") < F.col("extra")).cast("int"))
    return settled.union(sampled).select(
        "doc_id", F.col("origin.source").alias("source"), "size", "source_size", "target", (F.col("whole") + F.col("more")).alias("copies")
    )


def word_count(text: Column) -> Column:
    """Number of words parted by ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    mixed = mix(read_table(spark, source_dir, "documents"), word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
