"""Merkle manifest of a dataset: one digest for all rows, and a short proof for every single row.

Rows are leaves of one hash tree per group; the groups' roots are leaves of one tree above them. Only every ``STRIDE``-th
level of a tree is stored. A proof needs the levels between as well: they are computed again from the stored nodes below,
one aligned subtree at a time, and dropped once the siblings on each path are read off.

A tree halves its nodes level by level. Two neighbours become the digest of their joined digests; a last node without a
neighbour becomes the digest of its own. The one node that remains is the root, so a lone leaf is its own root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.llm.tables import read_table
from gameform.operators.ordering import numbered
from gameform.session import checkpoint

#: Levels between two stored ones: an aligned subtree has at most 2**STRIDE stored nodes.
STRIDE = 6
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record, its fields told apart by length: ``-`` for null, else byte count, colon and value."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


@dataclass
class HashTrees:
    """Stored levels of one hash tree per ``tree``, lowest first: (tree, place, digest, height).

    ``height`` counts the levels from a node up to its tree's root; trees that have reached it are absent above.
    ``leaves`` has the columns given to :func:`hash_trees` beside ``place`` and ``height``.
    """

    leaves: DataFrame
    stored: list[DataFrame]

    def roots(self) -> DataFrame:
        """Root of every tree, as (tree, digest)."""
        found = self.stored[0].where("height = 0")
        for level in self.stored[1:]:
            found = found.union(level.where("height = 0"))
        return found.select("tree", "digest")


def _subtrees(nodes: DataFrame, *payload: str) -> DataFrame:
    """Aligned subtrees of stored ``nodes`` with all the levels between recomputed.

    One row per subtree: ``tree``, ``place`` of its top among the next stored nodes, ``height`` of its nodes, ``members``
    in order, and ``levels``, the digests of each level from the nodes up to the top.
    """
    above = nodes.where("height > 0").groupBy("tree", F.floor(F.col("place") / 2**STRIDE).alias("subtree"))
    grouped = above.agg(F.first("height").alias("height"), F.array_sort(F.collect_list(F.struct("place", "digest", *payload))).alias("members"))
    levels = F.expr(
        f"""reduce(sequence(1, least(height, {STRIDE})), array(members.digest), (levels, n) -> concat(levels, array(
            transform(sequence(0, shiftright(size(element_at(levels, -1)) - 1, 1)), i ->
                sha2(cast(concat(element_at(levels, -1)[2 * i], coalesce(get(element_at(levels, -1), 2 * i + 1), '')) as binary), 256)))))"""
    )
    return grouped.select("tree", F.col("subtree").alias("place"), "height", "members", levels.alias("levels"))


def hash_trees(leaves: DataFrame, order: list[str]) -> HashTrees:
    """Hash trees over ``leaves`` (tree, digest and any other columns), one per ``tree``, leaves in ``order``, nulls first.

    ``tree`` must not be null (a struct that holds a null will do). No task holds more than a part of one tree.
    """
    placed = numbered(leaves, ["tree", *order])
    trees = placed.groupBy("tree").agg(F.min("row_number").alias("start"), F.count("*").alias("n"))
    # Smallest h with 2**h >= n: the binary length of n - 1.
    height = F.when(F.col("n") == 1, 0).otherwise(F.length(F.bin(F.col("n") - 1))).cast("int")
    placed = placed.join(trees, "tree").withColumns({"place": F.col("row_number") - F.col("start"), "height": height})
    placed = checkpoint(placed.drop("row_number", "start", "n"))
    stored = [placed.select("tree", "place", "digest", "height")]
    while not stored[-1].where("height > 0").isEmpty():
        tops = _subtrees(stored[-1]).select(
            "tree", "place", F.element_at("levels", -1)[0].alias("digest"), F.greatest(F.col("height") - STRIDE, F.lit(0)).alias("height")
        )
        stored.append(checkpoint(tops))
    return HashTrees(placed, stored)


def _siblings(above: Column) -> Column:
    """Steps from a member up through its subtree, then those of ``above``.

    A step holds the sibling's digest, null where a node has none, and whether it stands left of the path.
    """
    within = F.expr(
        f"""transform(sequence(0, size(levels) - 2), l -> struct(
            get(levels[l], cast(shiftright(member.place % {2**STRIDE}, l) ^ 1 as int)) as sibling,
            (shiftright(member.place, l) & 1) = 1 as on_left))"""
    )
    return F.concat(within, above)


def proofs(trees: HashTrees, above: DataFrame | None = None, *payload: str) -> DataFrame:
    """Proof of every leaf: ``tree``, ``digest``, the ``payload`` columns and ``path``, the steps up to the root.

    ``above`` (tree, path) continues the paths beyond the trees' roots.
    """
    none = F.expr("cast(array() as array<struct<sibling: string, on_left: boolean>>)")
    found = None
    for i in reversed(range(len(trees.stored))):
        nodes, kept = (trees.stored[i], []) if i else (trees.leaves, list(payload))
        tops = nodes.where("height = 0").select("tree", "place", "digest", *kept)
        tops = tops.join(above, "tree", "left") if above is not None else tops.withColumn("path", none)
        if found is None:
            found = tops
            continue
        inner = _subtrees(nodes, *kept).join(found.select("tree", "place", "path"), ["tree", "place"])
        inner = inner.select("tree", "levels", "path", F.explode("members").alias("member"))
        inner = inner.select("tree", "member.place", "member.digest", *[f"member.{c}" for c in kept], _siblings(F.col("path")).alias("path"))
        found = inner.unionByName(tops)
    return found.drop("place")


def folded(leaf: Column, path: Column) -> Column:
    """Root that follows from a leaf's digest and its proof."""
    def step(node: Column, at: Column) -> Column:
        other = F.coalesce(at["sibling"], F.lit(""))
        return F.sha2(F.when(at["on_left"], F.concat(other, node)).otherwise(F.concat(node, other)).cast("binary"), 256)

    return F.reduce(path, leaf, step)


def manifest(rows: DataFrame, group: str, order: list[str], *payload: str) -> DataFrame:
    """Every row's proof in the tree of its group and the tree above all groups.

    ``rows`` has the columns ``digest``, ``group``, ``order`` and ``payload``. Returns one row per input row: the
    payload, ``leaf``, ``subroot``, ``root`` and ``path``. Null groups are one group, the first; rows follow each other by
    ``order``, nulls first, and then by digest, so that repeated rows are leaves of their own in a defined order. An
    empty table has no root and gives no rows.
    """
    trees = hash_trees(checkpoint(rows.select(F.struct(F.col(group).alias("group")).alias("tree"), "digest", *{*order, *payload})), [*order, "digest"])
    subroots = trees.roots().withColumnRenamed("tree", "group")
    top = hash_trees(subroots.withColumn("tree", F.lit(0)), ["group"])
    upper = checkpoint(
        proofs(top, None, "group").join(top.roots().select("tree", F.col("digest").alias("root")), "tree")
        .select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    )
    found = proofs(trees, upper.select("tree", "path"), *payload).join(upper.drop("path"), "tree")
    return found.select(*payload, F.col("digest").alias("leaf"), "subroot", "root", "path")


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's proof, checked against a copy in which some documents' ``n_chars`` is one too large."""
    docs = read_table(spark, source_dir, "documents")
    fields = {c: F.col(c) for c in FIELDS}
    changed = record_digest(*(fields | {"n_chars": F.col("n_chars") + 1}).values())
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    original = record_digest(*fields.values())
    leaves = docs.select(
        "doc_id", "lang", original.alias("digest"),
        F.when(tampered & F.col("n_chars").isNotNull(), changed).alias("presented"),
    )
    found = manifest(leaves, "lang", ["doc_id"], "doc_id", "presented")
    siblings = F.array_join(F.transform("path", lambda s: F.coalesce(s["sibling"], F.lit(""))), "")
    back = folded(F.coalesce("presented", "leaf"), F.col("path"))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), back.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
