"""Streaming readers over folders of Parquet or text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstream import schemas
from clickstream.sources.tables import blank_text_columns, table_path

PAGE_VIEW_SCHEMA = ", ".join(f"{c} string" for c in schemas.PAGE_VIEW_COLUMNS)
USER_SCHEMA = ", ".join(f"{c} string" for c in schemas.USER_COLUMNS)
LINE_SCHEMA = "value string"
RATING_SCHEMA = "track_id bigint, rating double"


def folder_stream(spark: SparkSession, folder: str, schema: str,
                  max_files_per_trigger: int = 1000, glob: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Files arriving in ``folder`` as a stream of rows.

    A batch takes at most ``max_files_per_trigger`` files, so a backlog is worked off in several batches.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """True when the Parquet table at ``path`` is a folder of files rather than one file."""
    files = spark.read.parquet(path).inputFiles()
    return not (len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/")))


def table_stream(spark: SparkSession, root: str, name: str, schema: str,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """Stored table ``name`` of a dataset root read as a stream.

    A table stored as a folder is streamed as that folder; a table stored
    as one file is streamed from the dataset folder, filtered to its name.
    """
    path = table_path(root, name)
    if _is_folder(spark, path):
        return folder_stream(spark, path, schema, max_files_per_trigger)
    return folder_stream(spark, root.rstrip("/"), schema, max_files_per_trigger,
                         glob=f"{name}.parquet")


def page_view_stream(raw: DataFrame) -> DataFrame:
    """A stream of stored page views with NULL read as blank."""
    return blank_text_columns(raw, schemas.PAGE_VIEW_COLUMNS)
