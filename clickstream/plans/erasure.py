"""Remove all rows about listed people from the stored clickstream tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream import schemas
from clickstream.functions.text import blank
from clickstream.operators.joins import join_replicated
from clickstream.sources import storage, tables


def handle(name: str | Column) -> Column:
    """A name without surrounding spaces, in lower case; blank for no name."""
    return F.lower(F.trim(blank(name)))


def _first_field(line: str) -> Column:
    return F.substring_index(blank(line), schemas.FIELD_SEP, 1)


#: The names that each table's rows are about.
NAMES = {
    schemas.PAGE_VIEWS: ["user_name"],
    schemas.PAGE_VIEWS_SORTED: ["user_name"],
    schemas.PAGE_VIEW_LINES: [_first_field],
    schemas.USERS: ["name"],
    schemas.USERS_SORTED: ["name"],
    schemas.POWER_USERS: ["name"],
    schemas.WIDEROW: [_first_field],
    schemas.WIDEGROUPBYDATA: ["user_name", "user_name_1"],
}


def rows_about_others(rows: DataFrame, names: list, people: DataFrame) -> DataFrame:
    """The ``rows`` none of whose ``names`` has a handle in ``people`` (column ``handle``)."""
    for name in names:
        of_row = handle(name("value") if callable(name) else name)
        rows = join_replicated(rows, people, of_row == F.col("handle"), "left_anti")
    return rows


def erase_people(spark: SparkSession, root: str, people: DataFrame, output: str) -> DataFrame:
    """Write every table of ``root`` without rows about ``people`` (column ``name``) below ``output``.

    Returns ``table_name, removed, kept``, which is also stored as
    ``<output>/erased`` once all tables are written: without it, the tables in
    ``output`` are not complete and must not replace the old ones. Blank names
    erase nothing, and other rows stay as they are.
    """
    listed = people.select(handle("name").alias("handle")).where("handle <> ''").distinct()
    counts = []
    for table, names in NAMES.items():
        rows = tables.read_table(spark, root, table)
        rows_about_others(rows, names, listed).write.parquet(tables.table_path(output, table))
        kept = tables.read_table(spark, output, table).count()
        counts.append((table, rows.count() - kept, kept))
    spark.createDataFrame(counts, "table_name string, removed long, kept long").coalesce(1).write.parquet(f"{output}/erased")
    return spark.read.parquet(f"{output}/erased")


def erase_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Erase the people of the power-user sample from all tables."""
    people = tables.read_table(spark, root, schemas.POWER_USERS_SAMPLES)
    return erase_people(spark, root, people, storage.new_folder(spark, "erased"))
