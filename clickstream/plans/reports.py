"""The clickstream workload reports.

Each report is a function from loaded DataFrames (text columns with NULL
read as blank, see ``clickstream.sources.tables``) to a result DataFrame.
Numbers are converted where a report needs them: a blank number is 0 and
other text is parsed strictly. Sums of integers are 64-bit and never wrap.

Plans are shaped for large inputs:

* aggregates are algebraic, so Spark combines them before each shuffle and
  hot keys (such as the anonymous user ``""``) stay cheap;
* joins whose result is aggregated are pre-aggregated on both sides first,
  so the join sees one row per key rather than one per view;
* distinct counts run in two stages (see ``operators.aggregates``);
* small sides are broadcast only after their size is checked;
* sorts split ties so no range holds more than its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstream import schemas
from clickstream.functions.nested import bag_maps, bag_size, map_text_lookup
from clickstream.functions.text import (bucket_by_threshold, cast_double_column, cast_int_column,
                                        conditional_column, nullable_double, nullable_int)
from clickstream.operators.aggregates import avg_nonzero, group_count_distinct, group_histogram
from clickstream.operators.joins import join_anti, join_replicated, join_salted
from clickstream.operators.sorts import sort_rows

MORNING = "morning"
AFTERNOON = "afternoon"


def revenue() -> Column:
    """Estimated revenue as a double, blank as 0.0."""
    return cast_double_column("estimated_revenue")


def timespent() -> Column:
    """Seconds on page as an integer, blank as 0."""
    return cast_int_column("timespent")


def daypart() -> Column:
    """``morning`` before second 43200 of the day, else ``afternoon``; blank is second 0."""
    return bucket_by_threshold(cast_int_column("day_second"), schemas.NOON_SECOND, MORNING, AFTERNOON)


def link_headers(views: DataFrame) -> DataFrame:
    """One row per link map of each view: the page header for action ``"1"``, else the link's target.

    ``header`` is ``page_info["a"]`` when the action text is exactly ``"1"``
    and the link's ``"b"`` otherwise; NULL when the key is absent. Keys are
    read straight from the well-formed map text, without building maps, and
    the page header once per view.
    """
    pages = views.select("user_name", "action", map_text_lookup("page_info", "a").alias("_page"), "page_links")
    links = pages.select("user_name", "action", "_page", F.explode(bag_maps("page_links")).alias("link"))
    header = conditional_column(F.col("action") == F.lit("1"), F.col("_page"), map_text_lookup("link", "b"))
    return links.select("user_name", "action", header.alias("header"))


def links_per_user(views: DataFrame) -> DataFrame:
    """Number of links on the pages each user viewed; users with none are left out.

    Each view contributes one item per map of its link bag. Since the count
    per user does not depend on the per-link header, the bag is measured
    from its separators instead of being decoded and flattened, and the
    counts are summed map-side before the shuffle.
    """
    return (views.groupBy("user_name")
            .agg(F.sum(bag_size("page_links")).cast("long").alias("link_count"))
            .where(F.col("link_count") > 0))


def power_user_views(views: DataFrame, power_users: DataFrame) -> DataFrame:
    """Every pair of a view and a power-user record with the same name; revenue kept as text."""
    names = power_users.select("name")
    pairs = join_replicated(views.select("user_name", "estimated_revenue"), names,
                            F.col("user_name") == F.col("name"))
    return pairs.select("user_name", "estimated_revenue", "name")


def revenue_per_user(views: DataFrame, users: DataFrame) -> DataFrame:
    """Sum of view revenue over all (view, user record) pairs of the same name.

    Equal to joining every view with every record and summing, but computed
    as (revenue per user) x (records per name): both sides are aggregated to
    one row per name before the join, so a name with many views or records
    never multiplies rows.
    """
    per_user = views.groupBy("user_name").agg(F.sum(revenue()).alias("_revenue"))
    per_name = users.groupBy("name").agg(F.count(F.lit(1)).alias("_records"))
    joined = per_user.join(per_name, F.col("user_name") == F.col("name"))
    return joined.select("user_name", (F.col("_revenue") * F.col("_records")).alias("revenue"))


def actions_per_user(views: DataFrame) -> DataFrame:
    """Number of distinct action texts per user; blank is a value, ``"01"`` differs from ``"1"``."""
    return group_count_distinct(views, ["user_name"], "action", "action_count")


def unregistered_users(views: DataFrame, users: DataFrame) -> DataFrame:
    """Each page-view user name that equals no user record's name, once."""
    return join_anti(views, users, "user_name", "name")


def time_per_visit(views: DataFrame) -> DataFrame:
    """Total time spent per (user, term, address, second of day) text key."""
    return (views.groupBy("user_name", "query_term", "ip_addr", "day_second")
            .agg(F.sum(timespent()).cast("long").alias("total_time")))


def daypart_counts(views: DataFrame) -> DataFrame:
    """Per user, a map from ``morning`` / ``afternoon`` to view counts; absent labels have no entry."""
    return group_histogram(views, "user_name", daypart(), "counts")


def daypart_columns(views: DataFrame) -> DataFrame:
    """Per user, morning and afternoon view counts as columns; blank times count in neither."""
    second = nullable_int("day_second")
    return views.groupBy("user_name").agg(
        F.count_if(second < F.lit(schemas.NOON_SECOND)).alias("morning"),
        F.count_if(second >= F.lit(schemas.NOON_SECOND)).alias("afternoon"),
    )


def global_totals(views: DataFrame) -> DataFrame:
    """Total time spent and mean revenue of views with non-zero revenue, in one pass."""
    return views.agg(
        F.sum(timespent()).cast("long").alias("total_time"),
        avg_nonzero(revenue()).alias("avg_revenue"),
    )


def plain_average(views: DataFrame) -> DataFrame:
    """Total time spent and the plain mean revenue over views that state a revenue."""
    return views.agg(
        F.sum(timespent()).cast("long").alias("total_time"),
        F.avg(nullable_double("estimated_revenue")).alias("avg_revenue"),
    )


def views_by_term(views: DataFrame) -> DataFrame:
    """Every view, in ascending query-term order (UTF-8 byte order, blank first)."""
    return sort_rows(views.select(*schemas.PAGE_VIEW_COLUMNS), F.col("query_term").asc())


def views_by_term_revenue(views: DataFrame) -> DataFrame:
    """Every view ordered by term, numeric revenue, then time spent compared as text."""
    typed = views.select(*[revenue().alias(c) if c == "estimated_revenue" else F.col(c)
                           for c in schemas.PAGE_VIEW_COLUMNS])
    return sort_rows(typed, F.col("query_term").asc(), F.col("estimated_revenue").asc(),
                     F.col("timespent").asc())


def revenue_descending(views: DataFrame) -> DataFrame:
    """Every view ordered by term, revenue highest first, then time spent as a number.

    Blank numbers are NULL here: revenue NULLs sort last, time NULLs first.
    """
    def typed(c: str) -> Column:
        if c == "estimated_revenue":
            return nullable_double(c).alias(c)
        if c == "timespent":
            return nullable_int(c).alias(c)
        return F.col(c)

    rows = views.select(*[typed(c) for c in schemas.PAGE_VIEW_COLUMNS])
    return sort_rows(rows, F.col("query_term").asc(), F.col("estimated_revenue").desc_nulls_last(),
                     F.col("timespent").asc_nulls_first())


def all_name_occurrences(views: DataFrame, wide_names: DataFrame) -> DataFrame:
    """Every page-view user name and every wide-row first field, repeats kept."""
    return views.select("user_name").union(wide_names.select(F.col("name").alias("user_name")))


def all_user_names(views: DataFrame, wide_names: DataFrame) -> DataFrame:
    """Distinct names seen as page-view users or as wide-row first fields, in one shuffle."""
    return all_name_occurrences(views, wide_names).distinct()


# The three branches of the split report. Every view falls in exactly one:
# a blank user goes to the term report; a known user goes to the user
# report when it has a term and to the action report when it has none.
SPLIT_BY_USER = "highest_value_page_per_user"
SPLIT_BY_TERM = "total_timespent_per_term"
SPLIT_BY_ACTION = "queries_per_action"


def known_user_with_term() -> Column:
    """Whether a view belongs to the branch ``SPLIT_BY_USER``."""
    return (F.col("user_name") != F.lit("")) & (F.col("query_term") != F.lit(""))


def highest_value_page_per_user(views: DataFrame) -> DataFrame:
    """Largest revenue per user over views with both a user and a query term."""
    return (views.where(known_user_with_term())
            .groupBy("user_name").agg(F.max(revenue()).alias("max_revenue")))


def total_timespent_per_term(views: DataFrame) -> DataFrame:
    """Total time per query term over anonymous (blank-user) views, blank term included."""
    return (views.where(F.col("user_name") == F.lit(""))
            .groupBy("query_term").agg(F.sum(timespent()).cast("long").alias("total_time")))


def queries_per_action(views: DataFrame) -> DataFrame:
    """Views per action text by known users without a query term."""
    kept = views.where((F.col("user_name") != F.lit("")) & (F.col("query_term") == F.lit("")))
    return kept.groupBy("action").agg(F.count(F.lit(1)).alias("view_count"))


def split_aggregates(views: DataFrame) -> DataFrame:
    """All three split reports in one scan and one shuffle.

    Each view is routed to its branch, and a single aggregation keyed by
    ``(branch, key)`` computes the branch's measure. The result has one row
    per output row of the three reports; ``split_report`` selects one.
    """
    branch = (F.when(F.col("user_name") == F.lit(""), F.lit(SPLIT_BY_TERM))
              .when(F.col("query_term") == F.lit(""), F.lit(SPLIT_BY_ACTION))
              .otherwise(F.lit(SPLIT_BY_USER)))
    key = (F.when(branch == F.lit(SPLIT_BY_TERM), F.col("query_term"))
           .when(branch == F.lit(SPLIT_BY_ACTION), F.col("action"))
           .otherwise(F.col("user_name")))
    tagged = views.select(branch.alias("branch"), key.alias("key"),
                          revenue().alias("_revenue"), timespent().alias("_time"))
    return tagged.groupBy("branch", "key").agg(
        F.max("_revenue").alias("max_revenue"),
        F.sum("_time").cast("long").alias("total_time"),
        F.count(F.lit(1)).alias("view_count"),
    )


def split_report(aggregates: DataFrame, report: str) -> DataFrame:
    """One of the three reports from ``split_aggregates``."""
    rows = aggregates.where(F.col("branch") == F.lit(report))
    if report == SPLIT_BY_USER:
        return rows.select(F.col("key").alias("user_name"), "max_revenue")
    if report == SPLIT_BY_TERM:
        return rows.select(F.col("key").alias("query_term"), "total_time")
    if report == SPLIT_BY_ACTION:
        return rows.select(F.col("key").alias("action"), "view_count")
    raise ValueError(f"unknown split report {report!r}")


def views_with_phone(views: DataFrame, samples: DataFrame) -> DataFrame:
    """Every view with the phone of each sampled record of its name, or one row with NULL phone."""
    records = samples.select(F.col("name").alias("_name"), "phone")
    pairs = join_replicated(views.select("user_name", "estimated_revenue"), records,
                            F.col("user_name") == F.col("_name"), how="left")
    return pairs.select("user_name", "estimated_revenue", "phone")


def sorted_user_views(views_sorted: DataFrame, users_sorted: DataFrame,
                      hot_share: float = 0.001, min_hot_rows: int = 1_000_000) -> DataFrame:
    """Every pair of a stored-sorted view and a sorted user record with the same name.

    Both sides are large, so this is a shuffle join; user names that hold a
    large share of the views are salted across tasks (``join_salted``).
    """
    pairs = join_salted(views_sorted.select("user_name", "estimated_revenue"),
                        users_sorted.select("name"), "user_name", "name",
                        hot_share=hot_share, min_hot_rows=min_hot_rows)
    return pairs.select("user_name", "estimated_revenue", "name")


def distinct_stats(views: DataFrame) -> DataFrame:
    """Per user: distinct actions, sum of distinct revenues, truncated mean of distinct times.

    Spark plans several distinct aggregates with one ``Expand``: rows are
    first made distinct per (user, measure, value), shuffled on all three,
    then combined per user, so a hot user is spread over many tasks.
    """
    t = timespent().cast("long")
    stats = views.groupBy("user_name").agg(
        F.count_distinct("action").alias("action_count"),
        F.sum_distinct(revenue()).alias("distinct_revenue"),
        F.sum_distinct(t).alias("_time_sum"),
        F.count_distinct(t).alias("_time_count"),
    )
    return stats.select("user_name", "action_count", "distinct_revenue",
                        F.expr("_time_sum div _time_count").alias("avg_distinct_time"))


def ordered_revenue(views: DataFrame) -> DataFrame:
    """Per user, the total of all view revenues.

    Adding a user's values in ascending order changes only floating-point
    rounding, so the sum is computed as an ordinary distributed sum instead
    of gathering each user's values into one task to sort them.
    """
    return views.groupBy("user_name").agg(F.sum(revenue()).alias("revenue"))


def wide_key_totals(wide: DataFrame) -> DataFrame:
    """Group wide rows by the fourteen scalar fields; sum both times, average both revenues."""
    return wide.groupBy(*schemas.WIDE_KEY_COLUMNS).agg(
        F.sum("timespent").alias("total_time"),
        F.sum("timespent_1").alias("total_time_1"),
        F.avg("estimated_revenue").alias("avg_revenue"),
        F.avg("estimated_revenue_1").alias("avg_revenue_1"),
    )


def wide_measures_only(wide: DataFrame) -> DataFrame:
    """The four measures of ``wide_key_totals`` without the group keys."""
    return wide_key_totals(wide).select("total_time", "total_time_1", "avg_revenue", "avg_revenue_1")


# Reports keyed by user, computed together for runs of many reports.

ROLLUP_REPORTS = ("links_per_user", "revenue_per_user", "actions_per_user",
                  "unregistered_users", "daypart_counts", "highest_value_page_per_user",
                  "global_totals", "all_user_names")


def user_actions(views: DataFrame) -> DataFrame:
    """One row per user and action text with every measure that ``user_totals`` needs."""
    morning = cast_int_column("day_second") < F.lit(schemas.NOON_SECOND)
    return views.groupBy("user_name", "action").agg(
        F.sum(bag_size("page_links")).alias("_links"),
        F.sum(revenue()).alias("_revenue"),
        F.count_if(morning).alias("_morning"),
        F.count_if(~morning).alias("_afternoon"),
        F.max(F.when(known_user_with_term(), revenue())).alias("_max_term_revenue"),
        F.sum(timespent()).alias("_time"),
        F.count_if(revenue() != F.lit(0)).alias("_nonzero"),
    )


def user_rollup(views: DataFrame) -> DataFrame:
    """One row per page-view user with the measures of the reports in ``ROLLUP_REPORTS``.

    Rows are grouped first by ``(user_name, action)``, combining every other
    measure there, then by ``user_name``, where the number of rows is the
    number of distinct actions. One scan and two map-side-combined shuffles
    replace a scan and an aggregation per report; the first shuffle also
    spreads a hot user over its distinct actions.
    """
    return user_totals(user_actions(views))


def user_totals(per_action: DataFrame) -> DataFrame:
    """``user_rollup`` from the rows of ``user_actions``."""
    return per_action.groupBy("user_name").agg(
        F.sum("_links").cast("long").alias("link_count"),
        F.count(F.lit(1)).alias("action_count"),
        F.sum("_revenue").alias("revenue"),
        F.sum("_morning").alias("morning"),
        F.sum("_afternoon").alias("afternoon"),
        F.max("_max_term_revenue").alias("max_term_revenue"),
        F.sum("_time").cast("long").alias("total_time"),
        F.sum("_nonzero").alias("nonzero_revenue_views"),
    )


def from_user_rollup(rollup: DataFrame, report: str, users: DataFrame | None = None,
                     wide_names: DataFrame | None = None) -> DataFrame:
    """One of ``ROLLUP_REPORTS`` from ``user_rollup``.

    ``users`` (user records) is needed by the two reports that join them and
    ``wide_names`` (wide-row first fields) by ``all_user_names``.
    """
    if report == "global_totals":
        return rollup.agg(F.sum("total_time").cast("long").alias("total_time"),
                          F.try_divide(F.sum("revenue"), F.sum("nonzero_revenue_views"))
                          .alias("avg_revenue"))
    if report == "all_user_names":
        if wide_names is None:
            raise ValueError("all_user_names needs the wide-row names")
        return all_user_names(rollup.select("user_name"), wide_names)
    if report == "links_per_user":
        return rollup.where(F.col("link_count") > 0).select("user_name", "link_count")
    if report == "actions_per_user":
        return rollup.select("user_name", "action_count")
    if report == "daypart_counts":
        entries = F.filter(
            F.array(F.struct(F.lit(AFTERNOON).alias("_label"), F.col("afternoon").alias("_n")),
                    F.struct(F.lit(MORNING).alias("_label"), F.col("morning").alias("_n"))),
            lambda e: e["_n"] > 0)
        return rollup.select("user_name", F.map_from_entries(entries).alias("counts"))
    if report == "highest_value_page_per_user":
        return (rollup.where(F.col("max_term_revenue").isNotNull())
                .select("user_name", F.col("max_term_revenue").alias("max_revenue")))
    if users is None:
        raise ValueError(f"{report} needs the user records")
    if report == "revenue_per_user":
        per_name = users.groupBy("name").agg(F.count(F.lit(1)).alias("_records"))
        joined = rollup.join(per_name, F.col("user_name") == F.col("name"))
        return joined.select("user_name", (F.col("revenue") * F.col("_records")).alias("revenue"))
    if report == "unregistered_users":
        names = users.select(F.col("name").alias("_anti_key"))
        return rollup.select("user_name").join(names, F.col("user_name") == F.col("_anti_key"),
                                               "left_anti")
    raise ValueError(f"unknown rollup report {report!r}")
