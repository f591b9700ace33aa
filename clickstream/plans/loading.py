"""Loading, typing, validation and clean-up of the stored page-view data.

``load_view_lines`` checks and splits every raw log line once and writes
one table partitioned by outcome: accepted lines as typed rows under
``outcome=loaded`` and rejected lines with their reason under
``outcome=quarantined``. Because both come from a single write of a single
pass, every line lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickstream import schemas
from clickstream.functions.nested import decode_bag, decode_map
from clickstream.functions.text import cast_double_column, cast_int_column
from clickstream.sources import delimited, storage, tables
from clickstream.sources.sinks import encode_lines, write_table

LOADED = "loaded"
QUARANTINED = "quarantined"


def view_line_outcomes(lines: DataFrame, column: str = "value", decoded: bool = True) -> DataFrame:
    """Every line classified once: ``outcome``, the raw line and reason for rejects, typed fields for accepted lines.

    Without ``decoded``, the map and the bag of accepted lines stay text, as reports read them.
    """
    classified = delimited.classify_view_lines(lines, column)
    accepted = F.col("reason").isNull()
    typed = delimited.typed_view_columns(classified) if decoded else map(F.col, schemas.PAGE_VIEW_COLUMNS)
    return classified.select(
        F.when(accepted, F.lit(LOADED)).otherwise(F.lit(QUARANTINED)).alias("outcome"),
        F.when(~accepted, F.col("value")).alias("value"),
        "reason",
        *[F.when(accepted, c).alias(name) for c, name in zip(typed, schemas.PAGE_VIEW_COLUMNS)],
    )


def write_view_line_outcomes(lines: DataFrame, output: str, decoded: bool = True) -> int:
    """Write the loaded and quarantined lines of ``lines`` under ``output`` in one job."""
    observation = Observation()
    (view_line_outcomes(lines, decoded=decoded).observe(observation, F.count(F.lit(1)).alias("rows"))
     .write.mode("errorifexists").partitionBy("outcome").parquet(output))
    return int(observation.get["rows"])


def _written_outcomes(spark: SparkSession, output: str, decoded: bool = True) -> DataFrame:
    """A written load, with its schema given, so that a load of no lines reads back too."""
    schema = view_line_outcomes(spark.createDataFrame([], "value string"), decoded=decoded).schema
    return spark.read.schema(schema).parquet(output)


def read_loaded(spark: SparkSession, output: str, decoded: bool = True) -> DataFrame:
    """The typed page views of a written load."""
    return (_written_outcomes(spark, output, decoded).where(F.col("outcome") == F.lit(LOADED))
            .select(*schemas.PAGE_VIEW_COLUMNS))


def read_quarantined(spark: SparkSession, output: str) -> DataFrame:
    """The rejected lines, with reasons, of a written load."""
    return (_written_outcomes(spark, output).where(F.col("outcome") == F.lit(QUARANTINED))
            .select("value", "reason"))


def decode_page_info(views: DataFrame) -> DataFrame:
    """Page views with ``page_info`` decoded to a map; other columns as text."""
    return views.select(*[decode_map(c).alias(c) if c == "page_info" else F.col(c)
                          for c in schemas.PAGE_VIEW_COLUMNS])


def decode_page_links(views: DataFrame) -> DataFrame:
    """Page views with ``page_links`` decoded to an ordered array of maps."""
    return views.select(*[decode_bag(c).alias(c) if c == "page_links" else F.col(c)
                          for c in schemas.PAGE_VIEW_COLUMNS])


def cast_view_numbers(views: DataFrame) -> DataFrame:
    """The scalar fields typed: action, time and second as ints, revenue as a double (blank 0)."""
    return views.select(
        "user_name",
        cast_int_column("action").alias("action"),
        cast_int_column("timespent").alias("timespent"),
        "query_term",
        "ip_addr",
        cast_int_column("day_second").alias("day_second"),
        cast_double_column("estimated_revenue").alias("estimated_revenue"),
    )


def dedup_page_views(views: DataFrame) -> DataFrame:
    """One row per distinct combination of the nine stored columns; copies merge map-side."""
    return views.select(*schemas.PAGE_VIEW_COLUMNS).distinct()


def duplicate_view_counts(views: DataFrame) -> DataFrame:
    """Rows that occur more than once, with their number of copies."""
    counted = views.groupBy(*schemas.PAGE_VIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


# Dataset-level jobs.

def scan_delimited_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw page-view lines split into nine positional text fields."""
    return delimited.scan_delimited(tables.view_lines(spark, root))


def load_view_lines(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Load raw page-view lines into typed rows, writing loaded and quarantined lines.

    Returns the loaded rows as read back from the written table.
    """
    target = output or storage.new_folder(spark, "view-line-load")
    write_view_line_outcomes(tables.view_lines(spark, root), target)
    return read_loaded(spark, target)


def scan_text_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the raw page-view lines as a text log and read it back as lines.

    The text log is what upstream systems deliver; ``scan_text`` is how a
    job reads one.
    """
    target = output or storage.new_folder(spark, "view-line-text")
    write_table(tables.view_lines(spark, root).select(
        F.when(F.col("value").rlike("[\r\n]"),
               F.raise_error(F.lit("log line holds a line break"))).otherwise(F.col("value"))
        .alias("value")), target, fmt="text")
    return delimited.scan_text(spark, target)


def quarantine_view_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines that fail validation, with the first failing field."""
    return delimited.quarantine_view_lines(tables.view_lines(spark, root))


def load_users_job(spark: SparkSession, root: str) -> DataFrame:
    """User records as six blank-for-missing text columns."""
    return tables.users(spark, root)


def load_first_column_job(spark: SparkSession, root: str) -> DataFrame:
    """Field 0 of every wide-table line."""
    return tables.widerow_names(spark, root)


def load_wide_page_views_job(spark: SparkSession, root: str) -> DataFrame:
    """The eighteen wide fields with four of them as doubles."""
    return tables.wide_page_views(spark, root)


def sink_text_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write page views as delimited text lines and return the written lines."""
    target = output or storage.new_folder(spark, "page-view-text")
    write_table(encode_lines(tables.page_views(spark, root)), target, fmt="text")
    return spark.read.text(target)


def decode_page_info_job(spark: SparkSession, root: str) -> DataFrame:
    """Page views with decoded page_info maps."""
    return decode_page_info(tables.page_views(spark, root))


def decode_page_links_job(spark: SparkSession, root: str) -> DataFrame:
    """Page views with decoded page_links bags."""
    return decode_page_links(tables.page_views(spark, root))


def cast_view_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    """Page views with typed numeric fields."""
    return cast_view_numbers(tables.page_views(spark, root))


def dedup_page_views_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct page-view rows."""
    return dedup_page_views(tables.page_views(spark, root))


def duplicate_view_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated page-view rows with their copy counts."""
    return duplicate_view_counts(tables.page_views(spark, root))


def quarantine_reason_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """Number of rejected raw lines per reason: a data-quality summary of a log."""
    rejected = delimited.quarantine_view_lines(lines, column)
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def quarantine_reason_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rejected raw page-view lines per reason."""
    return quarantine_reason_counts(tables.view_lines(spark, root))
