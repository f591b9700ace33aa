"""Approximate summaries and sampling of page views.

The table's distinct count uses Spark's HyperLogLog++ sketch (``approx_count_distinct``)
and percentiles its quantile summary (``percentile_approx``); both merge
per-partition sketches, so memory stays fixed however large the input.
Distinct users per term are counted exactly in two stages: most terms have
few users, for which a sketch is both larger and less accurate.
Frequent terms are found with an exact distributed count (combined
map-side), which meets any error bound, compared with a threshold taken
from a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.functions.text import nullable_double
from clickstream.operators.aggregates import group_count_distinct
from clickstream.sources import tables

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_viewers(views: DataFrame, rsd: float = DISTINCT_RSD / 2) -> DataFrame:
    """Estimated number of distinct user names over the whole table."""
    return views.agg(F.approx_count_distinct("user_name", rsd).cast("double").alias("distinct_users"))


def approx_distinct_users_per_term(views: DataFrame) -> DataFrame:
    """Per query term, the number of distinct users."""
    counted = group_count_distinct(views, ["query_term"], "user_name", "distinct_users")
    return counted.withColumn("distinct_users", F.col("distinct_users").cast("double"))


def approx_revenue_percentiles(views: DataFrame,
                               accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the stated revenues (blanks left out)."""
    stated = views.where(F.col("estimated_revenue") != F.lit("")).select(
        nullable_double("estimated_revenue").alias("rev"))
    q = F.percentile_approx("rev", [0.5, 0.9, 0.99], accuracy)
    return stated.agg(q.alias("q")).select(F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                                           F.col("q")[2].alias("p99"))


def approx_top_terms(views: DataFrame, share: float = 0.01) -> DataFrame:
    """Non-blank terms drawing at least ``share`` of the views with a term, with their view counts."""
    with_term = views.where(F.col("query_term") != F.lit(""))
    total = with_term.agg(F.count(F.lit(1))).scalar()
    counts = with_term.groupBy("query_term").agg(F.count(F.lit(1)).alias("views"))
    return counts.where(F.col("views") >= total * F.lit(share))


def sample_page_views(raw_views: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each stored row kept independently with probability ``fraction``.

    The draw is a hash of the row's place in its Parquet file, so one seed
    gives the same rows however the files are split over tasks. Partition
    folders count as part of a file's name, which may repeat between them.
    """
    file = F.regexp_extract("_metadata.file_path", "([^/=]+=[^/]*/)*[^/]+$", 0)
    draw = F.xxhash64(file, "_metadata.row_index", F.lit(seed))
    return raw_views.where(F.shiftrightunsigned(draw, 32) < int(fraction * 2**32))


# Dataset-level jobs.

def approx_distinct_viewers_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct page-view users."""
    return approx_distinct_viewers(tables.page_views(spark, root))


def approx_distinct_users_per_term_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per search term."""
    return approx_distinct_users_per_term(tables.page_views(spark, root))


def approx_revenue_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate revenue percentiles."""
    return approx_revenue_percentiles(tables.page_views(spark, root))


def approx_top_terms_job(spark: SparkSession, root: str) -> DataFrame:
    """Search terms with at least one percent of the views."""
    return approx_top_terms(tables.page_views(spark, root))


def sample_page_views_job(spark: SparkSession, root: str) -> DataFrame:
    """A one percent sample of the stored page views."""
    return sample_page_views(tables.read_table(spark, root, "page_views"))
