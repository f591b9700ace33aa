"""Sessions and search follow-ups over page views that arrive as a stream, in any order.

The stream keeps running counts of each user's views per second, which late
views simply add to. After every batch, both results are derived from all
counts so far and replace the published tables as a whole: what is sure enough
appears, and what a late view has changed is corrected. When the input ends,
``publish_visits`` is called once more to publish what is still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstream.functions.text import nullable_int
from clickstream.operators.sessions import sessionize
from clickstream.plans.analytics import SESSION_GAP_SECONDS
from clickstream.plans.reports import revenue
from clickstream.streaming.jobs import LATE_SECONDS, page_views_of, run_folders
from clickstream.streaming.sinks import AVAILABLE_NOW, Trigger, publish, published, running_totals, start_changelog

KEYS = ["user_name", "ip_addr", "query_term", "second"]
#: Nothing changes any more, but for late views, once a view so much later has arrived.
SETTLED_SECONDS = SESSION_GAP_SECONDS + LATE_SECONDS


def sessions_so_far(counts: DataFrame) -> DataFrame:
    """Sessions over the ``counts`` of ``start_visits``; ``settled_at`` is the second that closes one."""
    measures = {"views": F.sum("views"), "revenue": F.sum("revenue")}
    sessions = sessionize(counts, ["user_name", "ip_addr"], "second", measures, SESSION_GAP_SECONDS)
    return sessions.select("user_name", "ip_addr", "session_start", "session_end", "views", "revenue",
                           (F.col("session_end") + SETTLED_SECONDS).alias("settled_at"))


def follow_ups_so_far(counts: DataFrame) -> DataFrame:
    """Each search with the second of the same user's next view, if that comes within the session gap.

    A search with a next view is settled at once.
    """
    seconds = counts.groupBy("user_name", "second").agg(
        F.collect_list(F.when(F.col("query_term") != F.lit(""), F.struct("query_term", "views"))).alias("searches"))
    following = F.lead("second").over(Window.partitionBy("user_name").orderBy("second"))
    near = F.when(following - F.col("second") <= F.lit(SESSION_GAP_SECONDS), following)
    searches = seconds.withColumn("next_second", near).withColumn("search", F.explode("searches"))
    settled_at = F.when(F.col("next_second").isNull(), F.col("second") + SETTLED_SECONDS).otherwise(F.lit(0))
    each = F.explode(F.sequence(F.lit(1), F.col("search.views")))
    return searches.select("user_name", "search.query_term", F.col("second").alias("day_second"), "next_second",
                           settled_at.alias("settled_at"), each.alias("_copy")).drop("_copy")


RESULTS = {"sessions": sessions_so_far, "follow_ups": follow_ups_so_far}


def publish_visits(spark: SparkSession, output: str, result: str, ended: bool = False) -> None:
    """Publish the settled rows of ``result`` (a key of ``RESULTS``), or all rows once the input has ``ended``."""
    counts = running_totals(spark, output, KEYS, ["views", "revenue"])
    rows = RESULTS[result](counts)
    if not ended:
        latest = counts.agg(F.max("second").alias("_latest"))  # one row
        rows = rows.join(F.broadcast(latest), F.col("settled_at") <= F.col("_latest")).drop("_latest")
    publish(rows.drop("settled_at"), f"{output}/_published/{result}")


def start_visits(views: DataFrame, output: str, checkpoint: str, result: str, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Count known users' streamed views per second and publish ``result`` after every batch.

    A restart goes on from the checkpoint. A batch that is run again stores the
    same counts, so no view is lost or counted twice.
    """
    timed = views.where((F.col("user_name") != F.lit("")) & (F.col("day_second") != F.lit("")))
    counts = timed.withColumn("second", nullable_int("day_second")).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("views"), F.sum(revenue()).alias("revenue"))
    return start_changelog(counts, output, checkpoint, KEYS, trigger=trigger,
                           after_batch=lambda: publish_visits(views.sparkSession, output, result))


def published_visits(spark: SparkSession, output: str, result: str) -> DataFrame:
    """The rows of ``result`` that are published so far."""
    return published(spark, f"{output}/_published/{result}")


# Dataset-level jobs: stream the stored page views to their end and return the result.

def _visits(spark: SparkSession, root: str, result: str) -> DataFrame:
    output, checkpoint = run_folders(spark, f"stream-{result}")
    start_visits(page_views_of(spark, root), output, checkpoint, result).awaitTermination()
    publish_visits(spark, output, result, ended=True)
    return published_visits(spark, output, result)


def stream_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of known users over the streamed page views."""
    return _visits(spark, root, "sessions")


def stream_search_follow_ups(spark: SparkSession, root: str) -> DataFrame:
    """Searches over the streamed page views, each with the user's next view or none."""
    return _visits(spark, root, "follow_ups")
