"""Set operations that keep repeated rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def subtract_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows equal to no right row (NULLs compare equal); surviving repeats stay.

    Unlike ``DataFrame.subtract`` this keeps duplicates of surviving rows,
    and unlike ``exceptAll`` it removes every copy of a matched row. A hash of
    the row is the first join key, so sorting mostly compares one number.
    """
    theirs = [f"_r{i}" for i in range(len(right.columns))]
    renamed = right.toDF(*theirs).withColumn("_right_hash", F.xxhash64(*theirs))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(r)) for c, r in zip(left.columns, theirs)])
    hashed = left.withColumn("_left_hash", F.xxhash64(*left.columns))
    return hashed.join(renamed, (F.col("_left_hash") == F.col("_right_hash")) & same, "left_anti").drop("_left_hash")
