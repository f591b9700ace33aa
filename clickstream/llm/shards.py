"""Binary files written by Spark tasks into a shared folder and read back by Spark.

A task writes each file under a name of its own and reports it in a row.
The rows are stored as a manifest through Spark's own commit protocol, so a
task that was lost or run twice leaves files that no manifest row names, and
readers skip them. Files are written with pyarrow's file systems, which reach
local folders, HDFS and object stores by URI, and read with Spark's
``binaryFile`` source, one file per row, so writers keep files small.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE_BYTES = 16 * 1024 * 1024


def write_file(folder: str, suffix: str, data: bytes) -> str:
    """Write ``data`` under a new name in ``folder``, which is made if missing; returns the name."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(data)
    return name


def store_manifest(written: DataFrame, folder: str) -> DataFrame:
    """Run the writing tasks of ``written`` (a row per file, column ``file``) and keep their rows."""
    written.write.parquet(f"{folder}/manifest")
    return written.sparkSession.read.schema(written.schema).parquet(f"{folder}/manifest")


def read_files(manifest: DataFrame, folder: str) -> DataFrame:
    """The files that ``manifest`` names: its columns and ``content``."""
    if manifest.isEmpty():
        return manifest.withColumn("content", F.lit(None).cast("binary"))
    files = manifest.sparkSession.read.format("binaryFile").load(f"{folder}/files")
    named = files.select(F.substring_index("path", "/", -1).alias("file"), "content")
    return named.join(F.broadcast(manifest), "file") if manifest.count() <= 100_000 else named.join(manifest, "file")
