"""Sinks: Parquet tables, delimited text lines and multi-result runs.

Row counts of written results come from ``DataFrame.observe``, gathered
while the write itself runs, so no result is read or computed twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstream import schemas
from clickstream.functions.nested import encode_bag, encode_map

# Characters that cannot appear inside a field of a text line: the field
# separator and line breaks.
_UNWRITABLE = ["\x01", "\r", "\n"]

MANIFEST_SCHEMA = "report string, row_count bigint, path string, run string"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> int:
    """Write ``df`` to ``path`` and return the number of rows written.

    Row order within and across part files follows the order of ``df``, so
    a sorted result is written in order (part files in ascending sequence).
    Parquet is compressed with Zstandard, since reports with a row per view
    fill most of a store.
    """
    observation = Observation()
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode(mode).format(fmt)
    (writer.option("compression", "zstd") if fmt == "parquet" else writer).save(path)
    return int(observation.get["rows"])


def field_text(c: str, dtype: T.DataType) -> Column:
    """One column as the text of a log field; NULL becomes ``""``."""
    if isinstance(dtype, T.MapType):
        text = encode_map(c)
    elif isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.MapType):
        text = encode_bag(c)
    elif isinstance(dtype, T.StringType):
        text = F.col(c)
    else:
        text = F.col(c).cast("string")
    return F.coalesce(text, F.lit(""))


def encode_lines(df: DataFrame, check: bool = True) -> DataFrame:
    """Each row as one U+0001-delimited line in column ``value``.

    Map columns are written as map text and arrays of maps as bag text. With
    ``check``, a value holding U+0001 or a line break fails the job, since
    the line could not be read back.
    """
    fields = [field_text(f.name, f.dataType) for f in df.schema.fields]
    line = F.concat_ws(schemas.FIELD_SEP, *fields)
    if check and fields:
        bad = reduce(lambda a, b: a | b, [f.contains(ch) for f in fields for ch in _UNWRITABLE])
        line = F.when(bad, F.raise_error(F.concat(F.lit("value not writable as a text field: "),
                                                  F.to_json(F.struct(*fields))))).otherwise(line)
    return df.select(line.alias("value"))


def sink_text(df: DataFrame, path: str, mode: str = "errorifexists") -> int:
    """Write ``df`` as headerless delimited text lines; returns the number of lines."""
    return write_table(encode_lines(df), path, fmt="text", mode=mode)


def write_manifest(spark: SparkSession, run_folder: str, run: str,
                   counts: dict[str, tuple[int, str]]) -> DataFrame:
    """Record a finished run: one row per written result. Written last, it marks the run complete."""
    rows = [(name, n, p, run) for name, (n, p) in counts.items()]
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{run_folder}/_manifest")
    return manifest


def read_manifests(spark: SparkSession, output_root: str) -> DataFrame:
    """Manifests of every complete run under ``output_root``; partial runs have none."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{output_root.rstrip('/')}/run-*/_manifest")


def latest_complete_run(spark: SparkSession, output_root: str) -> DataFrame:
    """The manifest rows of the newest complete run under ``output_root``."""
    manifests = read_manifests(spark, output_root)
    newest = manifests.agg(F.max("run")).scalar()
    return manifests.where(F.col("run") == newest)
