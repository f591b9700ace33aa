"""Dataset-level jobs: read a dataset root, run one report, optionally write it.

Every job takes ``(spark, root)`` and returns the result DataFrame. With
``output`` it also writes the result there as Parquet (sorted reports in
their order, part files in sequence) and returns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstream import schemas
from clickstream.plans import reports
from clickstream.sources import delimited, tables
from clickstream.sources.sinks import write_table


def finish(df: DataFrame, output: str | None, ordered: bool = False) -> DataFrame:
    """Write ``df`` to ``output`` when given; return the result.

    Unordered results are returned as read back from the written table, so
    later actions do not recompute the report; ordered results are returned
    as the sorted plan, since reading files back does not keep their order.
    """
    if output is None:
        return df
    write_table(df, output)
    if ordered:
        return df
    return df.sparkSession.read.parquet(output)


def links_per_user(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Links on the pages each user viewed."""
    return finish(reports.links_per_user(tables.page_views(spark, root)), output)


def link_headers(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Per-link header values of every view."""
    return finish(reports.link_headers(tables.page_views(spark, root)), output)


def power_user_views(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Views paired with power-user records of the same name."""
    return finish(reports.power_user_views(tables.page_views(spark, root),
                                           tables.users(spark, root, schemas.POWER_USERS)), output)


def revenue_per_user(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Total revenue per registered user over the view/record join."""
    return finish(reports.revenue_per_user(tables.page_views(spark, root),
                                           tables.users(spark, root)), output)


def actions_per_user(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Distinct action codes per user."""
    return finish(reports.actions_per_user(tables.page_views(spark, root)), output)


def unregistered_users(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Page-view user names without a user record."""
    return finish(reports.unregistered_users(tables.page_views(spark, root),
                                             tables.users(spark, root)), output)


def time_per_visit(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Total time per (user, term, address, second) visit key."""
    return finish(reports.time_per_visit(tables.page_views(spark, root)), output)


def daypart_counts(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Sparse morning/afternoon view-count map per user."""
    return finish(reports.daypart_counts(tables.page_views(spark, root)), output)


def daypart_columns(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Morning and afternoon view counts per user as columns."""
    return finish(reports.daypart_columns(tables.page_views(spark, root)), output)


def global_totals(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Total time and mean non-zero revenue."""
    return finish(reports.global_totals(tables.page_views(spark, root)), output)


def plain_average(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Total time and plain mean of stated revenue."""
    return finish(reports.plain_average(tables.page_views(spark, root)), output)


def views_by_term(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """All views sorted by query term."""
    return finish(reports.views_by_term(tables.page_views(spark, root)), output, ordered=True)


def views_by_term_revenue(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """All views sorted by term, revenue and time-as-text."""
    return finish(reports.views_by_term_revenue(tables.page_views(spark, root)), output,
                  ordered=True)


def revenue_descending(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """All views sorted by term, revenue descending and time as a number."""
    return finish(reports.revenue_descending(tables.page_views(spark, root)), output, ordered=True)


def all_user_names(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Distinct names of page-view users and wide-row first fields."""
    return finish(reports.all_user_names(tables.page_views(spark, root),
                                         tables.widerow_names(spark, root)), output)


def all_name_occurrences(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every name occurrence in page views and wide rows."""
    return finish(reports.all_name_occurrences(tables.page_views(spark, root),
                                               tables.widerow_names(spark, root)), output)


def highest_value_page_per_user(spark: SparkSession, root: str,
                                output: str | None = None) -> DataFrame:
    """Largest revenue per known user over views with a term."""
    return finish(reports.highest_value_page_per_user(tables.page_views(spark, root)), output)


def total_timespent_per_term(spark: SparkSession, root: str,
                             output: str | None = None) -> DataFrame:
    """Total time per term over anonymous views."""
    return finish(reports.total_timespent_per_term(tables.page_views(spark, root)), output)


def queries_per_action(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Views per action by known users without a term."""
    return finish(reports.queries_per_action(tables.page_views(spark, root)), output)


def views_with_phone(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Views left-joined to sampled power-user phones."""
    return finish(reports.views_with_phone(tables.page_views(spark, root),
                                           tables.users(spark, root, schemas.POWER_USERS_SAMPLES)),
                  output)


def sorted_user_views(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Stored-sorted views paired with sorted user records."""
    return finish(reports.sorted_user_views(tables.page_views_sorted(spark, root),
                                            tables.users(spark, root, schemas.USERS_SORTED)),
                  output)


def distinct_stats(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Distinct-value statistics per user over the stored-sorted views."""
    return finish(reports.distinct_stats(tables.page_views_sorted(spark, root)), output)


def ordered_revenue(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Total revenue per user over the stored-sorted views."""
    return finish(reports.ordered_revenue(tables.page_views_sorted(spark, root)), output)


def wide_key_totals(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Wide-row totals and means per fourteen-field key."""
    return finish(reports.wide_key_totals(tables.wide_page_views(spark, root)), output)


def wide_measures_only(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The wide-row measures without their keys."""
    return finish(reports.wide_measures_only(tables.wide_page_views(spark, root)), output)


def page_view_totals(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The wide-row totals over the stored-sorted single page views."""
    views = delimited.load_wide_page_views(tables.page_views_sorted(spark, root))
    return finish(reports.wide_key_totals(views), output)
