"""Grouped and global aggregates.

Distinct counts are computed in two stages -- first the distinct
``(key, value)`` pairs, shuffled on both columns, then a count per key --
so a key with very many distinct values is spread over many tasks rather
than gathered into one. Every other aggregate here is algebraic, and Spark
combines it map-side before the shuffle, which keeps hot keys cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Keys = list[str | Column]


def group_count_distinct(df: DataFrame, keys: list[str], value: Column | str,
                         alias: str) -> DataFrame:
    """Exact number of distinct ``value`` per key, in two skew-safe stages."""
    pairs = df.select(*keys, (F.col(value) if isinstance(value, str) else value).alias("_v"))
    return pairs.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def group_histogram(df: DataFrame, key: str, label: Column | str, alias: str) -> DataFrame:
    """Per key, a map from label to its row count; unseen labels are absent.

    Rows are first counted per ``(key, label)`` so each key gathers one entry
    per distinct label, never its rows.
    """
    label_col = F.col(label) if isinstance(label, str) else label
    counts = df.groupBy(key, label_col.alias("_label")).agg(F.count(F.lit(1)).alias("_n"))
    entries = F.array_sort(F.collect_list(F.struct("_label", "_n")))
    return counts.groupBy(key).agg(F.map_from_entries(entries).alias(alias))


def group_collect(df: DataFrame, keys: Keys, fields: list[str], alias: str) -> DataFrame:
    """Per key, the bag of its rows as an array of structs.

    A group's bag is one value, so its size is bounded only by the group:
    use it for reports whose result is the bag itself.
    """
    return df.groupBy(*keys).agg(F.collect_list(F.struct(*fields)).alias(alias))


def group_collect_chunked(df: DataFrame, key: str, fields: list[str], alias: str,
                          chunk_rows: int = 100_000) -> DataFrame:
    """Per key, its rows as bags (``chunk``, ``alias``) of at most ``chunk_rows`` rows.

    A key's rows are numbered within each input partition and cut every
    ``chunk_rows`` rows, so bags are bounded and spread over tasks at any
    table size, however skewed the keys. ``chunk`` tells a key's bags apart.
    """
    numbered = df.withColumn("_row", F.monotonically_increasing_id())
    numbered = numbered.withColumn("_part", F.shiftright("_row", 33))
    place = F.row_number().over(Window.partitionBy(key, "_part").orderBy("_row"))
    cut = F.floor((place - 1) / chunk_rows)
    tagged = numbered.withColumn("_cut", cut)
    bags = tagged.groupBy(key, "_part", "_cut").agg(F.collect_list(F.struct(*fields)).alias(alias))
    return bags.select(key, (F.shiftleft("_part", 32) + F.col("_cut")).alias("chunk"), alias)


def number_chunks(df: DataFrame, key: str, chunk_rows: int, alias: str) -> DataFrame:
    """``df`` with its rows dealt to chunks 0, 1, ... of ``chunk_rows`` rows per key; only the last holds fewer.

    Rows are numbered within each input partition, after those of the key's
    earlier partitions, so a hot key's rows are spread over many tasks. A lost
    task reproduces its numbers if ``df`` is read in a fixed order, as stored files are.
    """
    rows = df.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33))
    before = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.groupBy(F.col(key).alias("_key"), F.col("_part").alias("_of")).agg(F.count(F.lit(1)).alias("_count"))
              .select("_key", "_of", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy(key, "_part").orderBy("_row")) - 1
    placed = rows.withColumn("_place", place).join(counts, (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_of")))
    chunk = F.floor((F.col("_before") + F.col("_place")) / F.lit(chunk_rows))
    return placed.withColumn(alias, chunk).drop("_row", "_part", "_place", "_key", "_of", "_before")


def sort_within_group(df: DataFrame, keys: Keys, value: Column | str, alias: str) -> DataFrame:
    """Per key, its values as an ascending array (repeats kept)."""
    return df.groupBy(*keys).agg(F.array_sort(F.collect_list(value)).alias(alias))


def avg_nonzero(value: Column) -> Column:
    """Sum divided by the number of non-zero values; NULL when none is non-zero."""
    return F.try_divide(F.sum(value), F.count_if(value != F.lit(0)))
