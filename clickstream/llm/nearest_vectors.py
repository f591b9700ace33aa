"""Exact search for the vectors of largest inner product, with two cover trees.

Queries and data are both indexed. A node of a cover tree has one of its own
vectors as center and holds vectors within the reach of its level. Each level
reaches less far by ``SCALE``; the centers of a node's children lie further
apart than their own reach, and the node's center is one of them. The search
walks both trees at once. For a pair of nodes the centers and covering radii
bound every inner product between them, and the pair is dropped if that bound
is below the worst k-th score that any query of the group has so far.

Spark deals data and queries out in blocks and indexes each once. Every group
of queries first meets one block, which gives it k-th scores to start from,
and then all blocks; the blocks' best rows are merged.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstream.sources.tables import read_table

SCALE = 1.3
LEAF = 64
QUERY_LEAF = 16
BLOCK_ROWS = 16_384
QUERY_ROWS = 4096
SCORED_ROWS = 1024


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between every row of ``a`` and every row of ``b``."""
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def separated(vectors: np.ndarray, reach: float, most: int) -> list[int] | None:
    """Rows more than ``reach`` apart that have every row within ``reach``, the first row among them.

    None if there are more than ``most``.
    """
    centers, open_rows = [0], np.flatnonzero(distances(vectors, vectors[:1])[:, 0] > reach)
    while len(open_rows):
        some = open_rows[:LEAF]
        apart, chosen = distances(vectors[some], vectors[some]) > reach, []
        for i in range(len(some)):
            if apart[i, chosen].all():
                chosen.append(i)
        centers.extend(some[chosen].tolist())
        if len(centers) > most:
            return None
        open_rows = open_rows[(distances(vectors[open_rows], vectors[some[chosen]]) > reach).all(axis=1)]
        open_rows = open_rows[~np.isin(open_rows, some)]
    return centers


@dataclass
class Node:
    """The vectors ``rows`` of a cover tree, all within ``radius`` of the vector in row ``rows[0]``."""

    rows: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray, leaf: int = LEAF, level: int | None = None) -> Node:
    """The tree over ``rows`` below ``level``, whose reach is ``SCALE ** level``.

    Levels at which a node would be its own only child are passed over. A
    node stays a leaf if it is small, or if its vectors lie so far apart that
    its children would hold fewer than ``leaf`` vectors each on average.
    """
    node = Node(rows, float(distances(vectors[rows], vectors[rows[:1]]).max()) * (1 + 1e-9))
    if len(rows) <= leaf or node.radius == 0:
        return node
    farthest = int(np.ceil(np.log(node.radius) / np.log(SCALE)))
    level = farthest if level is None else min(level, farthest)
    centers: list[int] | None = [0]
    while centers is not None and len(centers) == 1:
        level -= 1
        centers = separated(vectors[rows], SCALE ** level, len(rows) // leaf)
    if centers is not None:
        owner = distances(vectors[rows], vectors[rows[centers]]).argmin(axis=1)
        owner[centers] = np.arange(len(centers))
        for k, center in enumerate(centers):
            others = np.flatnonzero(owner == k)
            node.children.append(cover_tree(vectors, rows[np.r_[center, others[others != center]]], leaf, level))
    return node


class Index:
    """Vectors with their ids, a cover tree over them, and a score that each one's matches must reach."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        self.ids, self.vectors, self.floor = ids, vectors, np.full(len(ids), -np.inf)
        self.tree = cover_tree(vectors, np.arange(len(ids)), leaf)


class Search:
    """The best ``k`` rows of ``data`` for each row of ``queries``; equal ids are never matched."""

    def __init__(self, queries: Index, data: Index, k: int):
        width = max(queries.vectors.shape[1], data.vectors.shape[1])
        self.queries, self.data = (np.pad(side.vectors, ((0, 0), (0, width - side.vectors.shape[1]))) for side in (queries, data))
        self.query_ids, self.data_ids, self.k, self.floor = queries.ids, data.ids, k, queries.floor.copy()
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.full((len(queries.ids), k), np.iinfo(np.int64).max)
        self.scored = 0
        self.run(queries.tree, data.tree)

    def bounds(self, a: list[Node], b: list[Node]) -> np.ndarray:
        """For every pair of nodes, what no inner product between their rows exceeds."""
        p, q = self.queries[[n.rows[0] for n in a]], self.data[[n.rows[0] for n in b]]
        r, s = np.array([n.radius for n in a])[:, None], np.array([n.radius for n in b])
        most = p @ q.T + np.linalg.norm(p, axis=1)[:, None] * s + r * np.linalg.norm(q, axis=1) + r * s
        return most + 1e-9 * np.abs(most) + 1e-6

    def leaves(self, a: Node, b: Node) -> None:
        """Score the rows of two leaves, some data rows at a time, and keep each query's best."""
        for start in range(0, len(b.rows), SCORED_ROWS):
            rows, held = a.rows, b.rows[start:start + SCORED_ROWS]
            scores = self.queries[rows] @ self.data[held].T
            self.scored += scores.size
            scores[self.query_ids[rows][:, None] == self.data_ids[held]] = -np.inf
            near = scores.max(axis=1) >= self.floor[rows]
            rows, scores = rows[near], scores[near]
            ids = np.concatenate([self.ids[rows], np.broadcast_to(self.data_ids[held], scores.shape)], axis=1)
            scores = np.concatenate([self.scores[rows], scores], axis=1)
            least = np.partition(scores, -self.k, axis=1)[:, -self.k]
            at, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            scores, ids = scores[at, column], ids[at, column]
            order = np.lexsort((ids, -scores, at))
            at, scores, ids = at[order], scores[order], ids[order]
            place = np.arange(len(at)) - np.searchsorted(at, at)
            best = place < self.k
            self.scores[rows[at[best]], place[best]], self.ids[rows[at[best]], place[best]] = scores[best], ids[best]
            self.floor[rows] = np.maximum(self.floor[rows], self.scores[rows, -1])

    def run(self, a: Node, b: Node) -> None:
        """Search below a pair of nodes, most promising pairs of children first."""
        if not a.children and not b.children:
            return self.leaves(a, b)
        below_a, below_b = a.children or [a], b.children or [b]
        bounds = self.bounds(below_a, below_b)
        for pair in np.argsort(-bounds, axis=None, kind="stable"):
            i, j = divmod(int(pair), len(below_b))
            if bounds[i, j] >= self.floor[below_a[i].rows].min():
                self.run(below_a[i], below_b[j])


def indexed(rows: DataFrame, size: int, seed: int, leaf: int) -> tuple[DataFrame, int]:
    """``rows`` dealt out in groups of about ``size``, as ``part`` and its pickled ``Index``, and the number of groups."""
    parts = -(-rows.count() // size) or 1
    dealt = rows.groupBy(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).alias("part"))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, held in zip(batch.column("part").to_pylist(), batch.column("held")):
                sizes = held.values.field("vector").value_lengths().to_numpy()
                vectors = np.zeros((len(sizes), max(sizes.max(), 1)))
                vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = held.values.field("vector").flatten().to_numpy()
                index = Index(held.values.field("vec_id").to_numpy(), vectors, leaf)
                yield pa.RecordBatch.from_pydict({"part": [part], "index": [pickle.dumps(index)]})

    return dealt.agg(F.collect_list(F.struct("vec_id", "vector")).alias("held")).mapInArrow(build, "part long, index binary"), parts


def met(groups: DataFrame, blocks: DataFrame, parts: int) -> DataFrame:
    """Each of ``blocks`` followed by the query ``groups`` that name it in ``block``, in one task."""
    held = blocks.select(F.col("part").alias("block"), F.lit(-1).cast("long").alias("part"), "index")
    return (held.unionByName(groups.select("block", "part", "index")).repartitionById(parts, F.col("block").cast("int"))
            .sortWithinPartitions("block", "part"))


def searches(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[tuple[int, Index, Search | None]]:
    """Every search that the rows of ``met`` ask for, or None where the named block holds nothing."""
    block, data = None, None
    for batch in batches:
        for row in range(batch.num_rows):
            at, part = batch.column("block")[row].as_py(), batch.column("part")[row].as_py()
            index = pickle.loads(batch.column("index")[row].as_buffer())
            if part < 0:
                block, data = at, index
            else:
                yield part, index, Search(index, data, k) if at == block else None


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` for rows of ``vec_id, vector`` with whole-number components.

    Ties go to the smaller ``vec_id``; a query never finds its own id. Rows
    that share an id count once, with the smallest of their vectors; rows
    without an id or a vector take no part. Shorter vectors are taken as
    filled up with zeros. Sums must stay below 2^53.
    """
    once = lambda rows: rows.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks, parts = indexed(once(vectors), BLOCK_ROWS, 1, LEAF)
    groups, _ = indexed(once(queries), QUERY_ROWS, 2, QUERY_LEAF)

    def start(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, index, found in searches(batches, k):
            index.floor = found.floor if found else index.floor
            yield pa.RecordBatch.from_pydict({"part": [part], "index": [pickle.dumps(index)]})

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, index, found in filter(lambda search: search[2], searches(batches, k)):
            row, place = np.nonzero(found.scores > -np.inf)
            yield pa.RecordBatch.from_arrays([
                pa.array(index.ids[row]), pa.array(found.ids[row, place]),
                pa.array(found.scores[row, place].astype(np.int64))], names=["query_id", "vec_id", "score"])

    one_each = met(groups.withColumn("block", F.col("part") % parts), blocks, parts)
    started = one_each.mapInArrow(start, "part long, index binary")
    everywhere = met(started.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))), blocks, parts)
    best = everywhere.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, root: str, every: int = 50) -> DataFrame:
    """The five stored embeddings closest to each one whose id is divisible by ``every``.

    Components are turned into whole numbers, 256 to the unit. Vectors that
    are null or hold a null or non-finite component take no part.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vectors = (read_table(spark, root, "embeddings").where(F.forall("embedding", finite))
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector")))
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0))
