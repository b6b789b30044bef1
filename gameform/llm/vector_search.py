"""Approximate nearest neighbours over balanced posting lists.

A sample of the vectors is halved again and again into equally large cells, whose centres head the posting lists. Every
vector joins the list of its nearest centre, and vectors near a border join the lists beyond it too. A query walks a
neighbour graph of the centres, which each task holds in memory, and visits the lists whose centres are hardly further
than the nearest one. The data set how much further: a sample of the queries is first answered by comparison with all
vectors, and the ratio of distances that meets enough of these answers holds for all. So queries in a dense cluster visit
one list or a few, and those among scattered vectors many. Inner products are compared as distances after one more
component has given all vectors the same length.

Equal vectors are one entry, and long lists are cut into blocks, so a vector that a third of the rows share loads no
single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from gameform.llm.tables import read_table
from gameform.session import checkpoint

#: Vectors that the driver splits into cells, at most; all vectors are indexed.
SAMPLE = 50_000
#: Vectors of a list that are aimed at, and sampled ones from which its centre is found.
LIST_SIZE, MIN_SAMPLED = 100, 8
#: Lists that a vector joins at most, and how much further than the nearest centre they may be.
COPIES, COPY_RATIO = 4, 1.15
#: Queries that are answered exactly to set which lists are visited, and the share of their answers to be found.
PROBES, RECALL = 500, 0.95
#: Rows of a list, and queries, that meet in one task at once.
BLOCK = 4096


def balanced_centres(sample: np.ndarray, depth: int) -> np.ndarray:
    """Means of ``2**depth`` cells of equal size, each split at the median along its direction of largest spread."""
    cells = [sample]
    for _ in range(depth):
        halves = []
        for cell in cells:
            centred = cell - cell.mean(0)
            direction = centred[np.argmax((centred**2).sum(1))]
            for _ in range(4):
                direction = centred.T @ (centred @ direction)
                direction /= np.linalg.norm(direction) or 1.0
            order = np.argsort(centred @ direction, kind="stable")
            halves += [cell[order[: len(cell) // 2]], cell[order[len(cell) // 2 :]]]
        cells = halves
    return np.stack([c.mean(0) for c in cells])


class CentreGraph:
    """Neighbour graph of the centres, searched best first for many vectors at once."""

    def __init__(self, centres: np.ndarray, degree: int = 24):
        self.centres = centres
        self.norms = (centres**2).sum(1)
        nearest = []
        for start in range(0, len(centres), 1024):
            distance = self.norms - 2 * centres[start : start + 1024] @ centres.T
            nearest.append(np.argsort(distance, 1, kind="stable")[:, 1 : degree + 1])
        self.edges = np.concatenate(nearest)
        # Evenly drawn entry points lead into every region.
        self.entries = np.arange(0, len(centres), max(1, int(len(centres) ** 0.5)))

    def search(self, vectors: np.ndarray, found: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``found`` nearest centres of each vector, nearest first, and their squared distances."""
        n, width = len(vectors), max(found, 16)
        rows = np.arange(n)[:, None]
        if found * 4 >= len(self.centres):
            distances = (vectors**2).sum(1)[:, None] + self.norms - 2 * vectors @ self.centres.T
            order = np.argsort(distances, 1, kind="stable")[:, :found]
            return order, distances[rows, order]
        own = (vectors**2).sum(1)[:, None]

        def distance(ids: np.ndarray) -> np.ndarray:
            return own + self.norms[ids] - 2 * np.einsum("nd,nkd->nk", vectors, self.centres[ids])

        ids = np.broadcast_to(self.entries, (n, len(self.entries)))
        seen = np.zeros((n, len(self.centres)), bool)
        seen[rows, ids] = True
        distances = own + self.norms[self.entries] - 2 * vectors @ self.centres[self.entries].T
        open_ = np.ones(ids.shape, bool)
        while True:
            order = np.argsort(distances, 1, kind="stable")[:, :width]
            ids, distances, open_ = ids[rows, order], distances[rows, order], open_[rows, order]
            # Follow each vector's four nearest centres whose neighbours have not been looked at.
            step = np.argsort(~open_, 1, kind="stable")[:, :4]
            active = open_[rows, step] & np.isfinite(distances[rows, step])
            if not active.any():
                return ids[:, :found], distances[:, :found]
            open_[rows, step] = False
            more = self.edges[ids[rows, step]].reshape(n, -1)
            new = ~seen[rows, more] & np.repeat(active, self.edges.shape[1], 1)
            order = np.argsort(more, 1, kind="stable")
            again = np.zeros_like(new)
            again[rows, order[:, 1:]] = more[rows, order][:, 1:] == more[rows, order][:, :-1]
            new &= ~again
            np.logical_or.at(seen, (np.broadcast_to(rows, more.shape)[new], more[new]), True)
            ids = np.concatenate([ids, more], 1)
            distances = np.concatenate([distances, np.where(new, distance(more), np.inf)], 1)
            open_ = np.concatenate([open_, new], 1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column of equal lengths, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _components(vectors: DataFrame, column: str) -> Column:
    """The vectors with one kind of zero. Single precision stays as it is, which halves what is stored and shuffled."""
    kind = "float" if vectors.schema[column].dataType.elementType == FloatType() else "double"
    return F.transform(column, lambda x: x.cast(kind) + F.lit(0.0).cast(kind))


def _entries(vectors: DataFrame, id_col: str, vector_col: str, keep: int) -> DataFrame:
    """One row per distinct usable vector: ``node`` (its smallest id), ``vector`` and its ``keep`` smallest ids."""
    rows = vectors.select(F.col(id_col).alias("id"), _components(vectors, vector_col).alias("vector")).where("id is not null and size(vector) > 0")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    first = Window.partitionBy("vector").orderBy("id")
    rows = rows.where(usable).withColumn("place", F.dense_rank().over(first)).where(F.col("place") <= keep)
    return rows.groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")).select(F.col("ids")[0].alias("node"), "vector", "ids")


def _exact(entries: DataFrame, probes: pa.Table, k: int) -> DataFrame:
    """The ``k`` best other entries of each probe (node, vector), as ``asked`` and ``node``, by comparison with all."""
    asked, q = probes["node"].to_numpy(), _matrix(probes["vector"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, scores = np.zeros((len(q), 0), np.int64), np.zeros((len(q), 0))
        for batch in batches:
            more = batch.column(0).to_numpy()
            nodes = np.concatenate([nodes, np.broadcast_to(more, (len(q), len(more)))], 1)
            scores = np.concatenate([scores, q @ _matrix(batch.column(1)).T], 1)
            scores[nodes == asked[:, None]] = -np.inf
            top = np.argsort(-scores, 1, kind="stable")[:, :k]
            nodes, scores = np.take_along_axis(nodes, top, 1), np.take_along_axis(scores, top, 1)
        found = np.isfinite(scores)
        of = np.broadcast_to(asked[:, None], nodes.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (of, nodes, scores)], ["asked", "node", "score"])

    place = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "node"))
    found = entries.select("node", "vector").mapInArrow(compared, "asked long, node long, score double")
    return found.withColumn("place", place).where(F.col("place") <= k).select("asked", "node")


def _selection(graph: CentreGraph, x: np.ndarray, nodes: np.ndarray, answers: pa.Table) -> tuple[int, float]:
    """Which lists meet the share ``RECALL`` of the probes' answers (asked, node, list).

    Returns how many of the nearest lists to look at, and how much further than the nearest centre theirs may be. The
    number is set to miss a quarter of what may be missed, and the ratio then drops lists until the rest is missed.
    """
    order = np.argsort(nodes)
    row = order[np.searchsorted(nodes, answers["asked"].to_numpy(), sorter=order)]
    pairs, pair = np.unique(np.column_stack([row, answers["node"].to_numpy()]), axis=0, return_inverse=True)
    most = 1
    while len(pairs):
        lists, distances = graph.search(x, most)
        further = np.full((len(x), len(graph.centres)), np.inf, np.float32)
        np.put_along_axis(further, lists, _further(distances), 1)
        needed = np.full(len(pairs), np.inf)
        np.minimum.at(needed, pair, further[row, answers["list"].to_numpy()])
        if most == len(graph.centres) or np.isfinite(needed).mean() >= (3 + RECALL) / 4:
            return most, float(np.sort(needed)[int(np.ceil(RECALL * len(pairs))) - 1]) + 1e-6
        most = min(len(graph.centres), most + 1 + most // 8)
    return 1, 1.0


def _further(distances: np.ndarray) -> np.ndarray:
    """Distances as multiples of each row's first, from squared ones."""
    distances = np.maximum(distances, 1e-12)
    return np.sqrt(distances / distances[:, :1])


def _centres(entries: DataFrame, n: int, levelled: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Centres of the lists for ``n`` vectors.

    There are at most as many as the square root of ``n``: a billion vectors have 16,384, or 9 MB of 64 components. Every
    visited list hands on its best vectors, so more lists would mean more rows to merge for each query.

    The driver splits a sample of bounded size. Where that is too small for all lists, each of its cells is split further
    in a task of its own, which gets that cell's part of a larger sample.
    """
    depth = max(0, int(np.log2(max(1, min(n / LIST_SIZE, n**0.5)))))
    points = levelled(_matrix(entries.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toArrow()["vector"]))
    first = min(depth, int(np.log2(max(1, len(points) / MIN_SAMPLED))))
    centres = balanced_centres(points, first)
    if first == depth:
        return centres
    graph = entries.sparkSession.sparkContext.broadcast(CentreGraph(centres))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                nearest, _ = graph.value.search(levelled(_matrix(part.column(0))), 1)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(nearest[:, 0].astype(np.int32))], ["vector", "cell"])

    def split(cell: pa.Table) -> pa.Table:
        x = levelled(_matrix(cell["vector"]))
        return pa.table({"centre": list(balanced_centres(x, min(depth - first, int(np.log2(len(x))))))})

    parts = int(max(1, n // (MIN_SAMPLED << depth)))
    sample = entries.where(F.pmod(F.xxhash64("node"), F.lit(parts)) == 0).select("vector")
    kind = entries.schema["vector"].dataType.simpleString()
    found = sample.mapInArrow(cells, f"vector {kind}, cell int").groupBy("cell").applyInArrow(split, "centre array<double>")
    return _matrix(found.toArrow()["centre"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row that ``is_query`` selects.

    ``is_query`` is a condition on the id column. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    inner product in double precision; ties go to the smaller id. A query's own row is no answer. Vectors that are null,
    empty, zero, or hold nulls or infinite components take no part, nor do those of another length than most. Repeated
    rows of an id count once.
    """
    entries = checkpoint(_entries(vectors, id_col, vector_col, k + 1))
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    lengths = entries.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
    size = lengths.orderBy(F.desc("n"), "length").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], schema)
    entries = entries.where(F.size("vector") == size.length)
    longest = size.longest

    def levelled(x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(longest - (x**2).sum(1), 0))])

    graph = vectors.sparkSession.sparkContext.broadcast(CentreGraph(_centres(entries, size.n, levelled)))

    def lengthened(x: np.ndarray) -> np.ndarray:
        """A query has no length to level: its nearest centres are those of the largest inner product."""
        return np.column_stack([x * (longest / (x**2).sum(1, keepdims=True)) ** 0.5, np.zeros(len(x))])

    def listed(place: Callable[[np.ndarray], np.ndarray], most: int, ratio: float):
        """Adds each vector's nearest lists, at most ``most`` and none ``ratio`` times further than the first."""

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 512):
                    part = batch.slice(start, 512)
                    lists, distances = graph.value.search(place(_matrix(part.column(1))), min(most, len(graph.value.centres)))
                    near = _further(distances) <= ratio
                    bounds = pa.array(np.concatenate([[0], np.cumsum(near.sum(1))]), pa.int32())
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(bounds, pa.array(lists[near].astype(np.int32)))], ["node", "vector", "lists"])

        return assign

    ddl = f"node long, vector {entries.schema['vector'].dataType.simpleString()}, lists array<int>"
    members = checkpoint(entries.select("node", "vector").mapInArrow(listed(levelled, COPIES, COPY_RATIO), ddl).select("node", "vector", F.explode("lists").alias("list")))
    asked = vectors.where(is_query).select(F.col(id_col).alias("query_id"), _components(vectors, vector_col).alias("vector")).distinct()
    asked = checkpoint(asked.join(entries.select("vector", "node"), "vector").select("query_id", "node"))
    asking = entries.join(asked.select("node").distinct(), "node", "left_semi").select("node", "vector")

    probes = asking.orderBy(F.xxhash64("node")).limit(PROBES).toArrow()
    most, ratio = 1, 1.0
    if len(probes):
        answers = _exact(entries, probes, k).join(members.select("node", "list"), "node").toArrow()
        most, ratio = _selection(graph.value, lengthened(_matrix(probes["vector"])), probes["node"].to_numpy(), answers)
    asking = checkpoint(asking.mapInArrow(listed(lengthened, most, ratio), ddl).select("node", "vector", F.explode("lists").alias("list")))

    # Both sides of a list are dealt out in blocks; each block of one side meets each of the other.
    blocks = lambda rows, name: rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    counts = checkpoint(blocks(members, "member_blocks").join(blocks(asking, "query_blocks"), "list"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        rows = rows.join(counts, "list").withColumn(own, F.pmod(F.xxhash64("node"), F.col(own)).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select("list", "member_blocks", "query_blocks", "node", "vector")

    def best(members: pa.Table, queries: pa.Table) -> pa.Table:
        nodes, x = members["node"].to_numpy(), _matrix(members["vector"])
        asked_nodes, q = queries["node"].to_numpy(), _matrix(queries["vector"])
        out = []
        if len(nodes) and len(asked_nodes):
            order = np.argsort(nodes)
            nodes, x = nodes[order], x[order]
            for start in range(0, len(q), 256):
                scores = q[start : start + 256] @ x.T
                top = np.argsort(-scores, 1, kind="stable")[:, : k + 1]
                ids = np.repeat(asked_nodes[start : start + 256], top.shape[1])
                out.append(pa.table({"asked": ids, "node": nodes[top.ravel()], "score": np.take_along_axis(scores, top, 1).ravel()}))
        return pa.concat_tables(out) if out else pa.table({"asked": pa.array([], pa.int64()), "node": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    key = ["list", "member_blocks", "query_blocks"]
    met = (
        dealt(members, "member_blocks", "query_blocks").groupBy(*key).cogroup(dealt(asking, "query_blocks", "member_blocks").groupBy(*key))
        .applyInArrow(best, "asked long, node long, score double")
    )
    order = Window.partitionBy("asked").orderBy(F.desc("score"), "node")
    met = met.groupBy("asked", "node").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    answers = met.join(entries.select("node", "ids"), "node").select("asked", "score", F.explode("ids").alias("vec_id"))
    # Queries with the same vector share their answers, except for their own row.
    place = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    answers = checkpoint(answers.withColumn("place", F.row_number().over(place)).where(F.col("place") <= k + 1))
    each = asked.join(answers, asked.node == answers.asked).where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_sampled_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty nearest vectors of every vector whose id is divisible by 20."""
    return nearest(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)
