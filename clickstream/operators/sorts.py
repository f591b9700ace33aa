"""Total orders over whole tables.

``orderBy`` range-partitions on the sort keys, so a single hot key value
would land in one range and one task. Rows that tie on every key may come
in any order, so ``sort_rows`` adds a unique row id as a final key: ties are
then split across ranges and no task receives more than its share, however
many rows share a key value.

The row id comes from each row's position in its input partition, so a
retried task gives a row the same id when the input is read in a fixed
order, as a scan of stored files is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """``df`` in ascending order of ``keys`` (pass ``F.desc(...)`` etc. for others)."""
    tie = "_sort_tie"
    return df.withColumn(tie, F.monotonically_increasing_id()).orderBy(*keys, tie).drop(tie)
