"""Streaming jobs: continuous loading and running totals over page views and ratings.

Each ``start_*`` function takes a streaming DataFrame (plus any static
table), an output folder and a checkpoint folder, and returns the running
``StreamingQuery``. The dataset-level functions stream a stored table to
its end (``availableNow``) into fresh folders and return the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstream import schemas
from clickstream.functions.nested import bag_size
from clickstream.functions.text import nullable_int
from clickstream.plans.loading import read_loaded, read_quarantined, view_line_outcomes
from clickstream.plans.reports import revenue
from clickstream.sources import storage, tables
from clickstream.streaming import sources
from clickstream.streaming.sinks import (AVAILABLE_NOW, Trigger, running_totals, start_changelog,
                                         start_file_sink)


#: How long after an hour's end its views may still be on their way.
LATE_SECONDS = 7200

#: Tasks that a busy user name's streamed views are spread over.
NAME_PARTS = 32


def start_view_line_load(lines: DataFrame, output: str, checkpoint: str,
                         trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Check and load streamed log lines into ``output``, partitioned by outcome.

    Accepted lines land typed under ``outcome=loaded``, rejected lines with
    their reason under ``outcome=quarantined`` -- in one file-sink commit
    per batch, so a line is stored once, in one of the two.
    """
    return start_file_sink(view_line_outcomes(lines), output, checkpoint, ["outcome"], trigger)


def start_links_per_user(views: DataFrame, output: str, checkpoint: str,
                         trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Running number of links per user; users with no links yet are not written."""
    totals = views.groupBy("user_name").agg(F.sum(bag_size("page_links")).cast("long").alias("link_count"))
    return start_changelog(totals, output, checkpoint, ["user_name"],
                           finalize=lambda b: b.where(F.col("link_count") > 0), trigger=trigger)


def start_daypart_counts(views: DataFrame, output: str, checkpoint: str,
                         trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Running morning and afternoon view counts per user; late rows count like any other."""
    second = nullable_int("day_second")
    totals = views.groupBy("user_name").agg(
        F.count_if(second < F.lit(schemas.NOON_SECOND)).alias("morning"),
        F.count_if(second >= F.lit(schemas.NOON_SECOND)).alias("afternoon"))
    return start_changelog(totals, output, checkpoint, ["user_name"], trigger=trigger)


def start_hourly_traffic(views: DataFrame, output: str, checkpoint: str,
                         trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Running views and revenue per hour of the day; views without a second are left out.

    An hour closes once a view at least ``LATE_SECONDS`` after its end has
    arrived. Later views still count: each batch writes all hours anew, of
    which a day has 24.
    """
    second = nullable_int("day_second")
    totals = views.where(second.isNotNull()).groupBy(F.floor(second / F.lit(3600)).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("views"), F.sum(revenue()).alias("revenue"), F.max(second).alias("_latest"))

    def finalize(batch: DataFrame) -> DataFrame:
        latest = batch.agg(F.max("_latest").alias("_now"))
        closed = F.col("_now") >= (F.col("hour") + 1) * F.lit(3600) + F.lit(LATE_SECONDS)
        return batch.join(F.broadcast(latest)).select("hour", "views", "revenue", closed.alias("closed"))

    return start_changelog(totals, output, checkpoint, ["hour"], finalize=finalize, trigger=trigger, all_keys=True)


def start_revenue_per_user(views: DataFrame, users: DataFrame, output: str, checkpoint: str,
                           trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Running revenue per registered user over (view, record) pairs of the same name.

    The stream keeps one running revenue per user; after each batch the
    changed users are joined with the number of records per name, counted
    from one column of the static table, so only registered users are
    written and a name with two records counts twice.
    """
    records = users.groupBy("name").agg(F.count(F.lit(1)).alias("_records"))
    totals = views.groupBy("user_name").agg(F.sum(revenue()).alias("_revenue"))

    def finalize(batch: DataFrame) -> DataFrame:
        joined = batch.join(records, F.col("user_name") == F.col("name"))
        return joined.select("user_name", (F.col("_revenue") * F.col("_records")).alias("revenue"))

    return start_changelog(totals, output, checkpoint, ["user_name"], finalize=finalize, trigger=trigger)


def start_unregistered_users(views: DataFrame, users: DataFrame, output: str, checkpoint: str,
                             trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Append each page-view user name without a record the first time it is seen.

    Names already seen are remembered in the stream's state, which the
    checkpoint carries across restarts. A name's views are first reduced in
    ``NAME_PARTS`` parts, so a busy name is spread over as many tasks, and
    one row per new name meets the records.
    """
    part = F.pmod(F.xxhash64("ip_addr", "day_second", "query_term"), F.lit(NAME_PARTS))
    seen = (views.select("user_name", part.alias("_part")).dropDuplicates(["user_name", "_part"])
            .select("user_name").dropDuplicates(["user_name"]))
    names = users.select(F.col("name").alias("_name"))
    unregistered = seen.join(names, F.col("user_name") == F.col("_name"), "left_anti")
    return start_file_sink(unregistered, output, checkpoint, trigger=trigger)


def start_ratings_average(ratings: DataFrame, tracks: DataFrame, output: str, checkpoint: str,
                          trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Running rating count and mean per catalogued track, with its title.

    State is one row per rated track; after each batch the changed tracks
    are joined with the catalogue, so uncatalogued tracks are not written.
    """
    totals = ratings.groupBy("track_id").agg(F.count(F.lit(1)).alias("rating_count"),
                                             F.avg("rating").alias("avg_rating"))
    catalogue = tracks.select("track_id", "title")

    def finalize(batch: DataFrame) -> DataFrame:
        return batch.join(catalogue, "track_id").select("track_id", "title", "rating_count",
                                                        "avg_rating")

    return start_changelog(totals, output, checkpoint, ["track_id"], finalize=finalize, trigger=trigger)


def links_per_user_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current result of ``start_links_per_user``."""
    return running_totals(spark, output, ["user_name"], ["link_count"])


def daypart_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current result of ``start_daypart_counts``."""
    return running_totals(spark, output, ["user_name"], ["morning", "afternoon"])


def hourly_traffic_totals(spark: SparkSession, output: str, ended: bool = False) -> DataFrame:
    """Closed hours of ``start_hourly_traffic``, or all of them once the input has ``ended``."""
    hours = running_totals(spark, output, ["hour"], ["views", "revenue", "closed"])
    return hours.where(F.col("closed") | F.lit(ended)).drop("closed")


def revenue_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current result of ``start_revenue_per_user``."""
    return running_totals(spark, output, ["user_name"], ["revenue"])


def ratings_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current result of ``start_ratings_average``."""
    return running_totals(spark, output, ["track_id"], ["title", "rating_count", "avg_rating"])


# Dataset-level jobs: stream a stored table to its end and return the result.

def run_folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = storage.new_folder(spark, purpose)
    return f"{base}/output", f"{base}/checkpoint"


def page_views_of(spark: SparkSession, root: str) -> DataFrame:
    raw = sources.table_stream(spark, root, schemas.PAGE_VIEWS, sources.PAGE_VIEW_SCHEMA)
    return sources.page_view_stream(raw)


def stream_load_view_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw lines of a dataset through the loader; return the loaded rows."""
    output, checkpoint = run_folders(spark, "stream-view-lines")
    lines = sources.table_stream(spark, root, schemas.PAGE_VIEW_LINES, sources.LINE_SCHEMA)
    start_view_line_load(lines, output, checkpoint).awaitTermination()
    return read_loaded(spark, output)


def stream_quarantined_view_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw lines of a dataset through the loader; return the quarantined lines."""
    output, checkpoint = run_folders(spark, "stream-view-lines")
    lines = sources.table_stream(spark, root, schemas.PAGE_VIEW_LINES, sources.LINE_SCHEMA)
    start_view_line_load(lines, output, checkpoint).awaitTermination()
    return read_quarantined(spark, output)


def stream_links_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Running links per user over the streamed page views, after the last row."""
    output, checkpoint = run_folders(spark, "stream-links-per-user")
    start_links_per_user(page_views_of(spark, root), output, checkpoint).awaitTermination()
    return links_per_user_totals(spark, output)


def stream_daypart_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running day-part counts per user over the streamed page views."""
    output, checkpoint = run_folders(spark, "stream-daypart-counts")
    start_daypart_counts(page_views_of(spark, root), output, checkpoint).awaitTermination()
    return daypart_totals(spark, output)


def stream_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Views and revenue per hour of the day over the streamed page views, after the last row."""
    output, checkpoint = run_folders(spark, "stream-hourly-traffic")
    start_hourly_traffic(page_views_of(spark, root), output, checkpoint).awaitTermination()
    return hourly_traffic_totals(spark, output, ended=True)


def stream_revenue_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Running revenue per registered user over the streamed page views."""
    output, checkpoint = run_folders(spark, "stream-revenue-per-user")
    start_revenue_per_user(page_views_of(spark, root), tables.users(spark, root), output,
                           checkpoint).awaitTermination()
    return revenue_totals(spark, output)


def stream_unregistered_users(spark: SparkSession, root: str) -> DataFrame:
    """Unregistered names emitted once each over the streamed page views."""
    output, checkpoint = run_folders(spark, "stream-unregistered-users")
    start_unregistered_users(page_views_of(spark, root), tables.users(spark, root), output,
                             checkpoint).awaitTermination()
    return spark.read.parquet(output)


def stream_ratings_average(spark: SparkSession, root: str) -> DataFrame:
    """Running rating count and mean per catalogued track over the streamed ratings."""
    output, checkpoint = run_folders(spark, "stream-ratings-average")
    ratings = sources.table_stream(spark, root, schemas.RATINGS, sources.RATING_SCHEMA)
    start_ratings_average(ratings, tables.tracks(spark, root), output, checkpoint).awaitTermination()
    return ratings_totals(spark, output)
