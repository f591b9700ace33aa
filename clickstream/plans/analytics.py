"""Analytics over page views and user records beyond the workload reports.

Where a report counts distinct values next to other measures it groups
twice: first by ``(key, value)``, combining the other measures there, and
then by ``key``, where the number of rows is the distinct count. Both
stages combine map-side, and the first shuffle spreads a hot key over as
many tasks as it has distinct values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstream import schemas
from clickstream.functions.nested import bag_maps, map_text_lookup
from clickstream.functions.text import nullable_int
from clickstream.operators.aggregates import group_collect, group_collect_chunked, sort_within_group
from clickstream.operators.graph import connected_components
from clickstream.operators.joins import cogroup, cogroup_chunks, join_replicated, join_salted
from clickstream.operators.relational import subtract_rows
from clickstream.operators.sessions import sessionize
from clickstream.plans.reports import revenue, timespent
from clickstream.sources import tables
from clickstream.sources.storage import ensure_checkpoint_dir

SESSION_GAP_SECONDS = 1800
#: Shortened spellings that one task sorts, about 300 bytes of memory each.
SPELLINGS_PER_TASK = 500_000


def _second() -> Column:
    return nullable_int("day_second")


def user_engagement_summary(views: DataFrame, users: DataFrame) -> DataFrame:
    """Per user: views, distinct terms, time, revenue, morning/afternoon views, registration."""
    second = _second()
    per_term = views.groupBy("user_name", "query_term").agg(
        F.count(F.lit(1)).alias("_views"),
        F.sum(timespent()).alias("_time"),
        F.sum(revenue()).alias("_revenue"),
        F.count_if(second < F.lit(schemas.NOON_SECOND)).alias("_morning"),
        F.count_if(second >= F.lit(schemas.NOON_SECOND)).alias("_afternoon"),
    )
    per_user = per_term.groupBy("user_name").agg(
        F.sum("_views").alias("views"),
        F.count_if(F.col("query_term") != F.lit("")).alias("distinct_terms"),
        F.sum("_time").cast("long").alias("total_time"),
        F.sum("_revenue").alias("total_revenue"),
        F.sum("_morning").alias("morning_views"),
        F.sum("_afternoon").alias("afternoon_views"),
    )
    registered = users.select(F.col("name").alias("_name")).distinct()
    joined = per_user.join(registered, F.col("user_name") == F.col("_name"), "left")
    return joined.select("user_name", "views", "distinct_terms", "total_time", "total_revenue",
                         "morning_views", "afternoon_views",
                         F.col("_name").isNotNull().alias("registered"))


def term_revenue_report(views: DataFrame) -> DataFrame:
    """Per query term: views, distinct users, total, mean and highest revenue."""
    per_user = views.groupBy("query_term", "user_name").agg(
        F.count(F.lit(1)).alias("_views"),
        F.sum(revenue()).alias("_revenue"),
        F.max(revenue()).alias("_max"),
    )
    per_term = per_user.groupBy("query_term").agg(
        F.sum("_views").alias("views"),
        F.count(F.lit(1)).alias("distinct_users"),
        F.sum("_revenue").alias("total_revenue"),
        F.max("_max").alias("max_revenue"),
    )
    return per_term.select("query_term", "views", "distinct_users", "total_revenue",
                           (F.col("total_revenue") / F.col("views")).alias("avg_revenue"),
                           "max_revenue")


def top_terms_by_revenue(views: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` non-blank terms with the highest total revenue, ranked 1..k (ties by term)."""
    per_term = (views.where(F.col("query_term") != F.lit(""))
                .groupBy("query_term").agg(F.sum(revenue()).alias("total_revenue"),
                                           F.count(F.lit(1)).alias("views")))
    order = [F.col("total_revenue").desc(), F.col("query_term").asc()]
    top = per_term.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "query_term", "total_revenue", "views")


def revenue_by_city(views: DataFrame, users: DataFrame) -> DataFrame:
    """Matched (view, record) pairs and their revenue per state and city of the records.

    Views are reduced to one row per user before the join, so the join sees
    one row per name on each side of a pair of records.
    """
    per_user = views.groupBy("user_name").agg(F.count(F.lit(1)).alias("_views"),
                                              F.sum(revenue()).alias("_revenue"))
    records = users.select("name", "state", "city")
    joined = per_user.join(records, F.col("user_name") == F.col("name"))
    return joined.groupBy("state", "city").agg(F.sum("_views").alias("pairs"),
                                               F.sum("_revenue").alias("revenue"))


def term_daypart_counts(views: DataFrame) -> DataFrame:
    """Per query term, morning and afternoon views; views with a blank second count in neither."""
    second = _second()
    return views.groupBy("query_term").agg(
        F.count_if(second < F.lit(schemas.NOON_SECOND)).alias("morning"),
        F.count_if(second >= F.lit(schemas.NOON_SECOND)).alias("afternoon"),
    )


def power_user_activity(views: DataFrame, power_users: DataFrame) -> DataFrame:
    """Views, time and revenue of each power-user record's name (zero when it has no views).

    Page views are reduced to one row per user and then to the power-user
    names (a semi join against the small, size-checked record list), so the
    final join pairs two small tables.
    """
    records = power_users.select("name", "phone")
    per_user = views.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("views"),
        F.sum(timespent()).cast("long").alias("total_time"),
        F.sum(revenue()).alias("total_revenue"))
    names = records.select(F.col("name").alias("_name")).distinct()
    active = join_replicated(per_user, names, F.col("user_name") == F.col("_name"), how="left_semi")
    joined = records.join(active, F.col("name") == F.col("user_name"), "left")
    return joined.select("name", "phone",
                         F.coalesce("views", F.lit(0)).alias("views"),
                         F.coalesce("total_time", F.lit(0)).cast("long").alias("total_time"),
                         F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"))


def link_targets(views: DataFrame) -> DataFrame:
    """One row per link map with key ``b``: the viewing user and the target.

    Each map's ``b`` is read straight from its text (``map_text_lookup``)
    rather than by building the map; page-view nested text is well formed,
    and malformed lines are quarantined when raw logs are loaded.
    """
    links = views.select("user_name", F.explode(bag_maps("page_links")).alias("link"))
    return (links.select("user_name", map_text_lookup("link", "b").alias("target"))
            .where(F.col("target").isNotNull()))


def link_target_counts(views: DataFrame) -> DataFrame:
    """Per link target: appearances on viewed pages and distinct viewing users."""
    per_user = link_targets(views).groupBy("target", "user_name").agg(
        F.count(F.lit(1)).alias("_links"))
    return per_user.groupBy("target").agg(F.sum("_links").alias("link_count"),
                                          F.count(F.lit(1)).alias("distinct_users"))


def ip_activity(views: DataFrame) -> DataFrame:
    """Per client address: views, distinct users and total time."""
    per_user = views.groupBy("ip_addr", "user_name").agg(F.count(F.lit(1)).alias("_views"),
                                                         F.sum(timespent()).alias("_time"))
    return per_user.groupBy("ip_addr").agg(F.sum("_views").alias("views"),
                                           F.count(F.lit(1)).alias("distinct_users"),
                                           F.sum("_time").cast("long").alias("total_time"))


def hourly_traffic(views: DataFrame) -> DataFrame:
    """Per hour of the day: views, distinct users and revenue; blank seconds left out."""
    hour = F.floor(_second() / F.lit(3600)).cast("int")
    timed = views.where(F.col("day_second") != F.lit("")).select(
        hour.alias("hour"), "user_name", revenue().alias("_rev"))
    per_user = timed.groupBy("hour", "user_name").agg(F.count(F.lit(1)).alias("_views"),
                                                      F.sum("_rev").alias("_revenue"))
    return per_user.groupBy("hour").agg(F.sum("_views").alias("views"),
                                        F.count(F.lit(1)).alias("distinct_users"),
                                        F.sum("_revenue").alias("revenue"))


def unregistered_user_activity(views: DataFrame, users: DataFrame) -> DataFrame:
    """Views, time and revenue of each page-view user without a user record."""
    per_user = views.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("views"),
        F.sum(timespent()).cast("long").alias("total_time"),
        F.sum(revenue()).alias("total_revenue"),
    )
    names = users.select(F.col("name").alias("_name"))
    return per_user.join(names, F.col("user_name") == F.col("_name"), "left_anti")


def user_sessions(views: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each known user's views from one address, split by more than ``gap`` idle seconds."""
    timed = views.where((F.col("user_name") != F.lit("")) & (F.col("day_second") != F.lit("")))
    events = timed.select("user_name", "ip_addr", _second().alias("second"),
                          revenue().alias("_rev"))
    sessions = sessionize(events, ["user_name", "ip_addr"], "second",
                          {"revenue": F.sum("_rev")}, gap)
    return sessions.select("user_name", "ip_addr", "session_start", "session_end",
                           F.col("events").alias("views"), "revenue")


def user_ip_components(views: DataFrame) -> DataFrame:
    """Cluster known users linked through shared client addresses.

    Each user gets the smallest user name of its connected part of the
    user-address graph and the number of users in that part. An address
    links its users to the smallest of them; addresses with one user link
    nobody and are left out before the graph is built.
    """
    ensure_checkpoint_dir(views.sparkSession)
    pairs = (views.where((F.col("user_name") != F.lit("")) & (F.col("ip_addr") != F.lit("")))
             .select("user_name", "ip_addr").distinct().checkpoint())
    shared = (pairs.groupBy(F.col("ip_addr").alias("_ip"))
              .agg(F.min("user_name").alias("first"), F.max("user_name").alias("_last"))
              .where(F.col("first") != F.col("_last")).select("_ip", "first"))
    links = (join_salted(pairs, shared, "ip_addr", "_ip", salt_columns=["user_name", "ip_addr"])
             .where(F.col("user_name") != F.col("first")).select("user_name", "first"))
    linked = connected_components(links, "user_name", "first")
    sizes = linked.groupBy(F.col("component").alias("_cluster")).agg(F.count(F.lit(1)).alias("size"))
    clusters = join_salted(linked, sizes, "component", "_cluster", salt_columns=["node"])
    users = pairs.select("user_name").distinct()
    return users.join(clusters, F.col("user_name") == F.col("node"), "left").select(
        "user_name", F.coalesce("component", "user_name").alias("cluster"),
        F.coalesce("size", F.lit(1)).cast("long").alias("size"))


def term_revenue_attribution(views: DataFrame) -> DataFrame:
    """Views and revenue credited to the search term that led to them.

    A view without a term counts for the latest term its user searched
    earlier that day or in the same second (the smallest, if several).
    Views that no term led to are direct views of the blank term. Each
    user's views are reduced to one row per second before they are put in
    order, so a window holds at most a day's seconds.
    """
    second, has_term = _second(), F.col("query_term") != F.lit("")
    can_carry = ~has_term & (F.col("user_name") != F.lit("")) & second.isNotNull()
    own = (views.where(~can_carry).groupBy("query_term")
           .agg(F.count(F.lit(1)).alias("direct_views"), F.sum(revenue()).alias("revenue"))
           .withColumn("carried_views", F.lit(0).cast("long")))
    per_second = (views.where((F.col("user_name") != F.lit("")) & second.isNotNull())
                  .groupBy("user_name", second.alias("second"))
                  .agg(F.min(F.when(has_term, F.col("query_term"))).alias("_term"),
                       F.count_if(~has_term).alias("_views"),
                       F.sum(F.when(has_term, F.lit(0.0)).otherwise(revenue())).alias("_revenue")))
    so_far = Window.partitionBy("user_name").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    led = (per_second.withColumn("query_term", F.coalesce(F.last("_term", ignorenulls=True).over(so_far), F.lit("")))
           .where(F.col("_views") > 0))
    blank_term = F.col("query_term") == F.lit("")
    carried = led.groupBy("query_term").agg(
        F.sum(F.when(blank_term, F.col("_views")).otherwise(F.lit(0))).alias("direct_views"),
        F.sum("_revenue").alias("revenue"),
        F.sum(F.when(blank_term, F.lit(0)).otherwise(F.col("_views"))).alias("carried_views"))
    return own.unionByName(carried).groupBy("query_term").agg(
        F.sum("direct_views").alias("direct_views"), F.sum("carried_views").alias("carried_views"),
        F.sum("revenue").alias("revenue"))


def unified_user_activity(views: DataFrame, users: DataFrame) -> DataFrame:
    """Activity per visitor, uniting names that differ only in case or surrounding spaces."""
    def handle(name: str) -> Column:
        return F.lower(F.trim(name)).alias("handle")

    per_name = views.groupBy("user_name").agg(F.count(F.lit(1)).alias("_views"), F.sum(revenue()).alias("_revenue"))
    per_handle = per_name.groupBy(handle("user_name")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("_views").alias("views"), F.sum("_revenue").alias("revenue"))
    registered = users.select(handle("name")).distinct().withColumn("_registered", F.lit(True))
    return per_handle.join(registered, "handle", "left").select(
        "handle", "spellings", "views", "revenue", F.coalesce("_registered", F.lit(False)).alias("registered"))


def term_spelling_suggestions(views: DataFrame, rows_per_task: int = SPELLINGS_PER_TASK) -> DataFrame:
    """For each search term, the most viewed term that is one typing error away, if viewed more often.

    Terms that differ in one character are equal once that character is
    left out, and a missing character makes a term equal to what is left of
    the longer one. So every term is sent out once per character, without
    it, and each such group is reduced to its most viewed member instead of
    being paired up. Only 128-bit hashes of the texts are sent. Terms are
    numbered in the order of their texts, which settles ties, and the texts
    are fetched again for the suggestions found.
    """
    ensure_checkpoint_dir(views.sparkSession)
    terms = (views.where(F.col("query_term") != F.lit("")).groupBy("query_term")
             .agg(F.count(F.lit(1)).alias("views")).orderBy("query_term")
             .withColumn("number", F.monotonically_increasing_id()).checkpoint())
    # The smallest rank is the most viewed term, ties going to the smallest text.
    ranked = terms.select("query_term", F.struct((-F.col("views")).alias("order"), "number").alias("rank"))
    at, text_hash = F.col("at"), lambda text: F.unhex(F.md5(text)).alias("rest")
    without = F.concat(F.expr("substring(query_term, 1, at - 1)"), F.expr("substring(query_term, at + 1)"))
    shortened = (ranked.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("query_term"))))
                 .select("rank", "at", text_hash(without)))
    whole = ranked.select("rank", F.lit(0).alias("at"), text_hash(F.col("query_term")))
    # Terms are few bytes but many rows once sent out, so the number of tasks goes by the rows.
    sent = terms.agg(F.sum(F.length("query_term") + 1)).first()[0] or 0
    tasks = max(views.sparkSession.sparkContext.defaultParallelism, math.ceil(sent / rows_per_task))
    # Sorted by place too, each task's rows serve both windows with one sort.
    same_rest, same_place = Window.partitionBy("rest"), Window.partitionBy("rest", "at")
    found = (shortened.union(whole).repartition(tasks, "rest")
             .withColumn("_replaced", F.min("rank").over(same_place))
             .withColumn("_whole", F.min(F.when(at == 0, F.col("rank"))).over(same_rest))
             .withColumn("_longer", F.min(F.when(at > 0, F.col("rank"))).over(same_rest)))
    best = F.when(at == 0, F.col("_longer")).otherwise(F.least("_whole", "_replaced"))
    better = (found.groupBy("rank").agg(F.min(best).alias("_best")).where(F.col("_best.order") < F.col("rank.order"))
              .select(F.col("rank.number").alias("number"), F.col("_best.number").alias("_other")))
    others = terms.select(F.col("number").alias("_other"), F.col("query_term").alias("suggestion"),
                          F.col("views").alias("suggestion_views"))
    return (better.join(terms, "number").join(others, "_other")
            .select("query_term", "views", "suggestion", "suggestion_views"))


_VIEW_FIELDS = ["action", "timespent", "query_term", "ip_addr", "day_second", "estimated_revenue"]
_COGROUPED_VIEW = ["action", "timespent", "query_term", "estimated_revenue"]
_COGROUPED_RECORD = ["phone", "address", "city", "state", "zip"]


def user_view_bags(views: DataFrame) -> DataFrame:
    """Each user's views gathered into one bag, with its size; elements sorted, so runs agree."""
    bags = group_collect(views, ["user_name"], _VIEW_FIELDS, "views")
    return bags.select("user_name", F.size("views").cast("long").alias("view_count"),
                       F.array_sort("views").alias("views"))


def user_view_bag_chunks(views: DataFrame, chunk_rows: int = 100_000) -> DataFrame:
    """Each user's views as bags of at most ``chunk_rows`` views.

    The scalable form of ``user_view_bags``: the union of a user's chunks is
    that user's bag, and ``view_count`` counts the chunk's elements.
    """
    chunks = group_collect_chunked(views, "user_name", _VIEW_FIELDS, "views", chunk_rows)
    return chunks.select("user_name", "chunk", F.size("views").cast("long").alias("view_count"),
                         F.array_sort("views").alias("views"))


def user_view_cogroup(views: DataFrame, users: DataFrame) -> DataFrame:
    """For each name in views or records: the bag of its views and the bag of its records (sorted)."""
    bags = cogroup(views, users, "user_name", "name", _COGROUPED_VIEW, _COGROUPED_RECORD,
                   "views", "records", "user_name")
    return bags.select("user_name", F.array_sort("views").alias("views"),
                       F.array_sort("records").alias("records"))


def user_view_cogroup_chunks(views: DataFrame, users: DataFrame, chunk_rows: int = 100_000) -> DataFrame:
    """The bags of ``user_view_cogroup`` in chunks of at most ``chunk_rows`` views and as many records.

    Each view meets each record of its name in exactly one row, so work on
    (view, record) pairs needs no more than one row at a time.
    """
    bags = cogroup_chunks(views, users, "user_name", "name", _COGROUPED_VIEW, _COGROUPED_RECORD,
                          "views", "records", "user_name", chunk_rows)
    return bags.select("user_name", "chunk", "other_chunk", F.array_sort("views").alias("views"),
                       F.array_sort("records").alias("records"))


def sorted_revenues_per_user(views: DataFrame) -> DataFrame:
    """Each user's view revenues as an ascending array, repeats kept."""
    return sort_within_group(views, ["user_name"], revenue(), "revenues")


def revenue_counts_per_user(views: DataFrame) -> DataFrame:
    """Each user's distinct view revenues with their number of copies.

    The scalable form of ``sorted_revenues_per_user``: a row per value instead
    of an array per user, combined before the shuffle.
    """
    return views.groupBy("user_name", revenue().alias("revenue")).agg(F.count(F.lit(1)).alias("copies"))


def views_missing_from_extract(views: DataFrame, extract: DataFrame) -> DataFrame:
    """Views whose exact row the extract does not hold, repeats kept; shows what an extract left out."""
    return subtract_rows(views.select(*schemas.PAGE_VIEW_COLUMNS), extract.select(*schemas.PAGE_VIEW_COLUMNS))


# Dataset-level jobs.

def views_missing_from_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Page views that the sorted extract lacks."""
    return views_missing_from_extract(tables.page_views(spark, root), tables.page_views_sorted(spark, root))


def user_engagement_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Engagement summary per page-view user."""
    return user_engagement_summary(tables.page_views(spark, root), tables.users(spark, root))


def term_revenue_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue statistics per search term."""
    return term_revenue_report(tables.page_views(spark, root))


def top_terms_by_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """The twenty highest-revenue search terms."""
    return top_terms_by_revenue(tables.page_views(spark, root))


def revenue_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    """Matched views and revenue per state and city."""
    return revenue_by_city(tables.page_views(spark, root), tables.users(spark, root))


def term_daypart_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Morning and afternoon views per search term."""
    return term_daypart_counts(tables.page_views(spark, root))


def power_user_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Activity of each power-user record's name."""
    return power_user_activity(tables.page_views(spark, root),
                               tables.users(spark, root, schemas.POWER_USERS))


def link_target_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Link-target appearance counts and distinct users."""
    return link_target_counts(tables.page_views(spark, root))


def ip_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Activity per client address."""
    return ip_activity(tables.page_views(spark, root))


def hourly_traffic_job(spark: SparkSession, root: str) -> DataFrame:
    """Traffic per hour of the day."""
    return hourly_traffic(tables.page_views(spark, root))


def unregistered_user_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Activity of users without a record."""
    return unregistered_user_activity(tables.page_views(spark, root), tables.users(spark, root))


def user_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Idle-gap sessions per known user and address."""
    return user_sessions(tables.page_views(spark, root))


def user_ip_components_job(spark: SparkSession, root: str) -> DataFrame:
    """User clusters linked by shared addresses."""
    return user_ip_components(tables.page_views(spark, root))


def term_revenue_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue credited to the search terms that led to it."""
    return term_revenue_attribution(tables.page_views(spark, root))


def unified_user_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Activity per visitor over all spellings of its name."""
    return unified_user_activity(tables.page_views(spark, root), tables.users(spark, root))


def term_spelling_suggestions_job(spark: SparkSession, root: str) -> DataFrame:
    """More common spellings of search terms."""
    return term_spelling_suggestions(tables.page_views(spark, root))


def user_view_bags_job(spark: SparkSession, root: str) -> DataFrame:
    """Bag of views per user."""
    return user_view_bags(tables.page_views(spark, root))


def user_view_bag_chunks_job(spark: SparkSession, root: str) -> DataFrame:
    """Bounded bags of views per user."""
    return user_view_bag_chunks(tables.page_views(spark, root))


def user_view_cogroup_job(spark: SparkSession, root: str) -> DataFrame:
    """Views and records gathered per name."""
    return user_view_cogroup(tables.page_views(spark, root), tables.users(spark, root))


def user_view_cogroup_chunks_job(spark: SparkSession, root: str) -> DataFrame:
    """Views and records per name in bounded chunks."""
    return user_view_cogroup_chunks(tables.page_views(spark, root), tables.users(spark, root))


def revenue_counts_per_user_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct revenues per user with their number of copies."""
    return revenue_counts_per_user(tables.page_views(spark, root))


def sorted_revenues_per_user_job(spark: SparkSession, root: str) -> DataFrame:
    """Ascending revenue list per user."""
    return sorted_revenues_per_user(tables.page_views(spark, root))
