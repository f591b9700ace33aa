"""Song-rating jobs: ratings joined to the track catalogue.

Ratings are far larger than the catalogue and a few hit tracks take a
large share of them. Every job that aggregates first reduces the ratings
to one row per track (count of rows, mean of non-NULL ratings, combined
map-side), so the join with the catalogue sees one row per track. The
row-level join salts hit tracks across tasks instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstream.operators.joins import join_salted
from clickstream.plans.jobs import finish
from clickstream.sources import tables


def ratings_per_track(ratings: DataFrame) -> DataFrame:
    """One row per rated track: ``rating_count`` (all rows) and ``avg_rating`` (non-NULL ratings)."""
    return ratings.groupBy("track_id").agg(F.count(F.lit(1)).alias("rating_count"),
                                           F.avg("rating").alias("avg_rating"))


def ratings_join_count(ratings: DataFrame, tracks: DataFrame) -> DataFrame:
    """Number of (rating, track) pairs with equal track id."""
    catalogued = ratings_per_track(ratings).join(tracks.select("track_id"), "track_id", "left_semi")
    return catalogued.agg(F.coalesce(F.sum("rating_count"), F.lit(0)).cast("long").alias("row_count"))


def ratings_join_rows(ratings: DataFrame, tracks: DataFrame, hot_share: float = 0.001,
                      min_hot_rows: int = 1_000_000) -> DataFrame:
    """Every rating paired with its catalogued track's title; hit tracks are salted."""
    catalogue = tracks.select(F.col("track_id").alias("_track_id"), "title")
    pairs = join_salted(ratings.select("track_id", "rating"), catalogue, "track_id", "_track_id",
                        hot_share=hot_share, min_hot_rows=min_hot_rows)
    return pairs.select("track_id", "rating", "title")


def ratings_average_sorted(ratings: DataFrame, tracks: DataFrame) -> DataFrame:
    """Mean rating per catalogued track with its title, highest first, NULL means last."""
    per_track = ratings_per_track(ratings).join(tracks.select("track_id", "title"), "track_id")
    return (per_track.select("track_id", "title", "avg_rating")
            .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("track_id").asc()))


def orphan_ratings(ratings: DataFrame, tracks: DataFrame) -> DataFrame:
    """Rated track ids missing from the catalogue, with their rating counts and means."""
    return ratings_per_track(ratings).join(tracks.select("track_id"), "track_id", "left_anti")


def top_tracks_by_ratings(ratings: DataFrame, tracks: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` catalogued tracks with the most ratings, ranked 1..k (ties by track id)."""
    per_track = ratings_per_track(ratings).join(tracks.select("track_id", "title"), "track_id")
    order = [F.col("rating_count").desc(), F.col("track_id").asc()]
    top = per_track.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "track_id", "title", "rating_count", "avg_rating")


# Dataset-level jobs.

def ratings_join_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Ratings whose track is catalogued."""
    return ratings_join_count(tables.ratings(spark, root), tables.tracks(spark, root))


def ratings_join_rows_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Ratings paired with track titles, written to ``output`` when given."""
    return finish(ratings_join_rows(tables.ratings(spark, root), tables.tracks(spark, root)), output)


def ratings_average_sorted_job(spark: SparkSession, root: str,
                               output: str | None = None) -> DataFrame:
    """Sorted mean rating per catalogued track, written in order to ``output`` when given."""
    return finish(ratings_average_sorted(tables.ratings(spark, root), tables.tracks(spark, root)),
                  output, ordered=True)


def orphan_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    """Ratings of tracks missing from the catalogue."""
    return orphan_ratings(tables.ratings(spark, root), tables.tracks(spark, root))


def top_tracks_by_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most-rated catalogued tracks."""
    return top_tracks_by_ratings(tables.ratings(spark, root), tables.tracks(spark, root))
