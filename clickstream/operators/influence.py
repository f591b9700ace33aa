"""Mutual influence of the two sides of a weighted link graph.

A right node's score is the sum of its left nodes' scores, each dealt out over
that node's links; a left node gets its right nodes' scores back in the same
way, damped, and an equal share of the rest. So links count by how selective
their left node is, and a node with very many links has no more to give.

Seen per link, the round trip from left to left is a symmetric average, so the
scores are found with conjugate gradients. They start from scores in proportion
to links, which solve the equations of an undamped trip, and end as soon as
what is left of the equations proves every score accurate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.sources.storage import ensure_checkpoint_dir

DAMPING = 0.85
#: Each round at least halves the error, so this many pass the precision of doubles.
MOST_ROUNDS = 100
LINKS_PER_TASK = 500_000


def mutual_influence(links: DataFrame, damping: float = DAMPING, accuracy: float = 1e-5) -> DataFrame:
    """``side, name, links, score`` for both sides of ``left, right, links`` (distinct pairs, positive weights).

    ``accuracy`` is the error allowed relative to each score.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    links = links.checkpoint()
    left, right = (links.groupBy(F.col(side).alias("name")).agg(F.sum("links").alias("total"))
                   .withColumn(side, F.monotonically_increasing_id()).checkpoint() for side in ("left", "right"))
    numbered = (links.select(F.col("left").alias("name"), F.col("right").alias("other"), "links").join(left.drop("total"), "name")
                .select("left", F.col("other").alias("name"), "links").join(right, "name")
                .select("left", "right", "links", (F.col("links") / F.col("total")).alias("share")))
    # Every round joins the links on both sides; kept in the layout of these joins, they are not moved again.
    parts = max(spark.sparkContext.defaultParallelism, links.count() // LINKS_PER_TASK)
    by_left = numbered.repartition(parts, "left").sortWithinPartitions("left").persist()
    by_right = by_left.select("left", "right", "share").repartition(parts, "right").sortWithinPartitions("right").persist()

    def dealt(scores: DataFrame, score: str) -> DataFrame:
        each = scores.select("left", F.col(score).alias("each")).repartition(parts, "left")
        return (by_left.join(each, "left").select("right", (F.col("links") * F.col("each")).alias("part"))
                .repartition(parts, "right").groupBy("right").agg(F.sum("part").alias("score")))

    def returned(scores: DataFrame, score: str) -> DataFrame:
        return (by_right.join(dealt(scores, score), "right").select("left", (F.col("share") * F.col("score")).alias("part"))
                .repartition(parts, "left").groupBy("left").agg(F.sum("part").alias("back")))

    size, weight = left.agg(F.count(F.lit(1)), F.sum("total")).first()
    least = (1 - damping) / max(1, size)
    # All columns hold scores per link: the score, what its equation still lacks, and the direction of the next change.
    lack = F.lit(least) / F.col("total") - F.lit((1 - damping) / (weight or 1))
    state = left.select("left", "total", F.lit(1 / (weight or 1)).alias("score"), lack.alias("lack"), lack.alias("way"))

    def lacking(state: DataFrame) -> tuple[float, float]:
        row = state.agg(F.sum(F.col("total") * F.col("lack") ** 2), F.max(F.abs("lack") * F.col("total"))).first()
        return row[0] or 0.0, row[1] or 0.0

    square, most = lacking(state)
    for _ in range(MOST_ROUNDS):
        # An equation that lacks at most this share of its constant part puts no score off by a larger share.
        if most <= accuracy * least:
            break
        moved = F.col("way") - F.lit(damping) * F.col("back") / F.col("total")
        state = state.join(returned(state, "way"), "left").select("left", "total", "score", "lack", "way", moved.alias("moved")).checkpoint()
        step = F.lit(square / state.agg(F.sum(F.col("total") * F.col("way") * F.col("moved"))).first()[0])
        state = state.select("left", "total", (F.col("score") + step * F.col("way")).alias("score"),
                             (F.col("lack") - step * F.col("moved")).alias("lack"), "way")
        before, (square, most) = square, lacking(state)
        state = state.withColumn("way", F.col("lack") + F.lit(square / before) * F.col("way"))
    rights = right.join(dealt(state, "score"), "right").select(F.lit("right").alias("side"), "name", F.col("total").alias("links"), "score")
    lefts = left.join(state.select("left", "score"), "left").select(
        F.lit("left").alias("side"), "name", F.col("total").alias("links"), (F.col("score") * F.col("total")).alias("score"))
    found = lefts.unionByName(rights).checkpoint()
    by_right.unpersist()
    by_left.unpersist()
    return found
