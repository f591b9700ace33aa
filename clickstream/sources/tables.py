"""Readers for the stored tables of a dataset root.

A dataset root holds one Parquet table per name, ``<root>/<name>.parquet``.
Readers return the columns of the log format with SQL NULL read as blank
text, which is how the page-view log represents a missing value. The
normalisation is a plain projection, so Catalyst still prunes unread columns
at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstream import schemas
from clickstream.functions.text import blank
from clickstream.sources import delimited


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a dataset root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` exactly as stored."""
    return spark.read.parquet(table_path(root, name))


def blank_text_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` with NULL replaced by ``""``."""
    return df.select(*[blank(c).alias(c) for c in columns])


def page_views(spark: SparkSession, root: str, name: str = schemas.PAGE_VIEWS) -> DataFrame:
    """Page views (or their stored-sorted copy) as nine text columns, NULL as blank."""
    return blank_text_columns(read_table(spark, root, name), schemas.PAGE_VIEW_COLUMNS)


def page_views_sorted(spark: SparkSession, root: str) -> DataFrame:
    """The stored-sorted page views; the stored order is not relied on."""
    return page_views(spark, root, schemas.PAGE_VIEWS_SORTED)


def users(spark: SparkSession, root: str, name: str = schemas.USERS) -> DataFrame:
    """Any of the four user tables as six text columns, NULL as blank."""
    return delimited.load_users(read_table(spark, root, name))


def view_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw page-view log lines, one ``value`` per line."""
    return read_table(spark, root, schemas.PAGE_VIEW_LINES).select("value")


def widerow_names(spark: SparkSession, root: str) -> DataFrame:
    """Field 0 of every wide-table line, as column ``name``."""
    return delimited.load_first_column(read_table(spark, root, schemas.WIDEROW))


def wide_page_views(spark: SparkSession, root: str) -> DataFrame:
    """The eighteen wide fields with the four time and revenue fields as doubles."""
    return delimited.load_wide_page_views(read_table(spark, root, schemas.WIDEGROUPBYDATA))


def tracks(spark: SparkSession, root: str) -> DataFrame:
    """The track catalogue: ``track_id`` (unique) and ``title``."""
    return read_table(spark, root, schemas.TRACKS).select("track_id", "title")


def ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating events: ``track_id`` and ``rating``, one row per event."""
    return read_table(spark, root, schemas.RATINGS).select("track_id", "rating")
