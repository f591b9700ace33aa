"""Connected components of a large undirected graph, as DataFrame rounds.

The alternating large-star / small-star algorithm (Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", SoCC 2014) rewires edges toward the smallest node of each
neighbourhood until every component is a star around its smallest node. It
needs a logarithmic number of rounds, each a few shuffles, and never builds
the pairs of neighbours of a node. Edges are kept oriented larger -> smaller
as columns ``a`` and ``b``.

Lineage is cut with ``DataFrame.checkpoint`` into the session's checkpoint
folder every round, so a lost executor replays at most one round. Salts
are hashes of the (unique) edge ends, so a retried task reproduces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.operators.joins import join_salted
from clickstream.sources.storage import ensure_checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _attach_smallest(n: DataFrame, smallest: DataFrame, hot_share: float,
                     min_hot_rows: int, rows_bound: int) -> DataFrame:
    """Each neighbour row ``(u, v)`` with ``m``, the smallest node around ``u``.

    A star's center gathers an edge to every member of its component, so
    the join is salted on nodes that hold a large share of the rows.
    """
    right = smallest.select(F.col("u").alias("_u"), "m")
    return join_salted(n, right, "u", "_u", hot_share=hot_share, min_hot_rows=min_hot_rows,
                       salt_columns=["u", "v"], rows_bound=rows_bound).drop("_u")


def _large_star(edges: DataFrame, hot_share: float, min_hot_rows: int,
                edge_count: int) -> DataFrame:
    n = _both_ways(edges)
    smallest = n.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    larger = n.where(F.col("v") > F.col("u"))
    return (_attach_smallest(larger, smallest, hot_share, min_hot_rows, 2 * edge_count)
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame, hot_share: float, min_hot_rows: int,
                edge_count: int) -> DataFrame:
    n = _both_ways(edges).where(F.col("v") < F.col("u"))
    smallest = n.groupBy("u").agg(F.min("v").alias("m"))
    rewired = (_attach_smallest(n, smallest, hot_share, min_hot_rows, 2 * edge_count)
               .where(F.col("v") != F.col("m"))
               .select(F.col("v").alias("a"), F.col("m").alias("b")))
    to_center = smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return rewired.union(to_center).distinct()


def _settle_check(edges: DataFrame) -> tuple[int, int]:
    """Nodes that keep the graph from being a forest of stars around minimal nodes, and the edge count.

    In such a forest every node is either a leaf with exactly one edge to
    its center or a center that is never a leaf; one aggregation per node
    checks both, and its leaf roles add up to the number of edges.
    """
    roles = edges.select(F.col("a").alias("node"), F.lit(1).alias("_leaf"), F.lit(0).alias("_center")) \
        .union(edges.select(F.col("b").alias("node"), F.lit(0), F.lit(1)))
    per_node = roles.groupBy("node").agg(F.sum("_leaf").alias("_leaf"), F.max("_center").alias("_center"))
    bad = (F.col("_leaf") > 1) | ((F.col("_leaf") == 1) & (F.col("_center") == 1))
    row = per_node.agg(F.count_if(bad).alias("bad"), F.sum("_leaf").alias("edges")).first()
    return int(row["bad"]), int(row["edges"] or 0)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 100, hot_share: float = 0.001,
                         min_hot_rows: int = 1_000_000) -> DataFrame:
    """Map every node of the edge list to the smallest node of its component.

    Returns ``node`` and ``component``. Node ids are compared in their
    natural order (byte order for strings). Nodes with at least ``hot_share``
    of the edges (and ``min_hot_rows``) are salted in the star joins.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    given = edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).distinct().checkpoint()
    loops = given.where(F.col("a") == F.col("b")).select(F.col("a").alias("node"))
    current = given.where(F.col("a") != F.col("b"))
    edge_count = current.count()
    for _ in range(max_rounds):
        rewired = _small_star(current, hot_share, min_hot_rows, edge_count)
        # Small-star keeps the number of edges or lowers it, so the bound holds.
        current = _large_star(rewired, hot_share, min_hot_rows, edge_count).checkpoint()
        unsettled, edge_count = _settle_check(current)
        if unsettled == 0:
            break
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centers = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    alone = loops.join(members.union(centers), "node", "left_anti").select(
        "node", F.col("node").alias("component"))
    return members.union(centers).union(alone).distinct()
