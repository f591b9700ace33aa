"""Equi-joins on one key, with broadcasts only behind a size check.

* ``join_replicated`` broadcasts the small side only after measuring it
  (rows and bytes, read through a ``limit`` so a large input is never read
  in full); beyond the limits it falls back to a shuffle join.
* ``join_salted`` spreads hot keys of the large side over several tasks:
  keys holding at least a set share of the rows (so there are at most
  ``1 / hot_share`` of them, a bounded literal map) get a salt, and the
  other side's rows for those keys are replicated once per salt.
* ``cogroup`` gathers both sides per key; ``join_anti`` returns distinct
  keys of one side missing from the other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstream.operators.aggregates import number_chunks

# Largest side that join_replicated will broadcast.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                   max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and about ``max_bytes`` of data.

    Only ``max_rows + 1`` rows are read, so the check stays cheap on a large input.
    """
    sizes = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
    row_bytes = sum(sizes[1:], sizes[0]) + F.lit(16) if sizes else F.lit(16)
    probe = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("b"))
    row = probe.first()
    return row["n"] <= max_rows and (row["b"] or 0) <= max_bytes


def join_replicated(big: DataFrame, small: DataFrame, on: Column | str | list[str],
                    how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS,
                    max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join to a small side, broadcast when it measures within the limits."""
    if fits_broadcast(small, max_rows, max_bytes):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def join_anti(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Distinct values of ``left_key`` that equal no ``right_key``."""
    keys = left.select(left_key).distinct()
    return keys.join(right.select(F.col(right_key).alias("_anti_key")),
                     F.col(left_key) == F.col("_anti_key"), "left_anti")


def hot_key_salts(df: DataFrame, key: str, hot_share: float = 0.001,
                  min_hot_rows: int = 1_000_000, rows_bound: int | None = None) -> dict:
    """Keys of ``df`` holding at least ``hot_share`` of its rows (and ``min_hot_rows``).

    Returns each hot key with the number of splits that brings it down to
    about one share. At most ``1 / hot_share`` keys qualify, so the result is
    small by construction; when the table is smaller than the threshold no
    key can qualify and only the row count is computed -- or nothing at all
    when a known ``rows_bound`` on the row count is already below it.
    """
    if rows_bound is not None and rows_bound < min_hot_rows:
        return {}
    total = df.count()
    threshold = max(float(min_hot_rows), total * hot_share)
    if total < threshold:
        return {}
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.where(F.col("_rows") >= F.lit(threshold)).collect()
    return {r[key]: int(math.ceil(r["_rows"] / threshold)) for r in hot}


def salt_map(salts: dict, key_type: str) -> Column:
    """The hot-key table as a literal map column from key (of ``key_type``) to number of salts."""
    entries = [c for k, n in salts.items() for c in (F.lit(k).cast(key_type), F.lit(n))]
    return F.create_map(*entries)


def join_salted(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                how: str = "inner", hot_share: float = 0.001,
                min_hot_rows: int = 1_000_000, seed: int = 7,
                salt_columns: list[str] | None = None,
                rows_bound: int | None = None) -> DataFrame:
    """Equi-join whose hot left keys are split over several tasks.

    ``how`` is ``inner`` or ``left``. Each hot left row gets one salt in
    ``[0, salts)`` and each right row of a hot key is repeated for every
    salt, so every left row still meets every matching right row exactly
    once. Without hot keys this is a plain join.

    The salt is drawn from a generator seeded per input partition, so a
    retried task reproduces it as long as the left side is read in a fixed
    order, as a scan of stored files (optionally filtered or projected) is.
    When the left rows are unique on ``salt_columns`` (such as the two ends
    of distinct edges), pass them: the salt is then a hash of those columns,
    reproducible whatever the input order.
    """
    if how not in ("inner", "left"):
        raise ValueError("join_salted supports inner and left joins")
    salts = hot_key_salts(left, left_key, hot_share, min_hot_rows, rows_bound)
    if not salts:
        return left.join(right, F.col(left_key) == F.col(right_key), how)
    key_type = left.schema[left_key].dataType.simpleString()
    splits = F.try_element_at(salt_map(salts, key_type), F.col(left_key))
    if salt_columns:
        salt = F.pmod(F.xxhash64(*salt_columns, F.lit(seed)), splits).cast("int")
    else:
        salt = F.floor(F.rand(seed) * splits).cast("int")
    salted_left = left.withColumn("_salt", F.when(splits.isNull(), F.lit(0)).otherwise(salt))
    right_splits = F.try_element_at(salt_map(salts, key_type), F.col(right_key).cast(key_type))
    salted_right = right.withColumn(
        "_rsalt", F.explode(F.when(right_splits.isNull(), F.array(F.lit(0)))
                            .otherwise(F.sequence(F.lit(0), right_splits - 1))))
    cond = (F.col(left_key) == F.col(right_key)) & (F.col("_salt") == F.col("_rsalt"))
    return salted_left.join(salted_right, cond, how).drop("_salt", "_rsalt")


def cogroup(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
            left_fields: list[str], right_fields: list[str],
            left_bag: str, right_bag: str, key_alias: str) -> DataFrame:
    """One row per key of either side, with the bag of each side's rows (possibly empty)."""
    lbags = left.groupBy(F.col(left_key).alias(key_alias)).agg(
        F.collect_list(F.struct(*left_fields)).alias(left_bag))
    rbags = right.groupBy(F.col(right_key).alias(key_alias)).agg(
        F.collect_list(F.struct(*right_fields)).alias(right_bag))
    joined = lbags.join(rbags, key_alias, "full")
    ltype = lbags.schema[left_bag].dataType.simpleString()
    rtype = rbags.schema[right_bag].dataType.simpleString()
    return joined.select(
        key_alias,
        F.coalesce(left_bag, F.array().cast(ltype)).alias(left_bag),
        F.coalesce(right_bag, F.array().cast(rtype)).alias(right_bag),
    )


def cogroup_chunks(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                   left_fields: list[str], right_fields: list[str],
                   left_bag: str, right_bag: str, key_alias: str, chunk_rows: int) -> DataFrame:
    """``cogroup`` with at most ``chunk_rows`` rows in a bag: a row per key and pair of chunks.

    Each row of one side meets each row of the other side's key in exactly one
    result row (``chunk`` and ``other_chunk`` tell them apart). Rows of a key
    that the other side lacks come with an empty bag.
    """
    sides = []
    for df, key, fields, chunk in ((left, left_key, left_fields, "chunk"), (right, right_key, right_fields, "other_chunk")):
        rows = df.select(F.col(key).alias(key_alias), F.struct(*fields).alias("_row_fields"))
        sides.append(number_chunks(rows, key_alias, chunk_rows, chunk))
    chunks = [rows.select(key_alias, chunk).distinct() for rows, chunk in zip(sides, ("chunk", "other_chunk"))]
    # Chunks are few per key, so meeting by key alone is cheap; rows then meet by key and chunk.
    pairs = chunks[0].join(chunks[1], key_alias, "full").na.fill(0, ["chunk", "other_chunk"])
    place, bags = [key_alias, "chunk", "other_chunk"], []
    for rows, chunk, bag in zip(sides, ("chunk", "other_chunk"), (left_bag, right_bag)):
        bags.append(rows.join(pairs, [key_alias, chunk]).groupBy(*place).agg(F.collect_list("_row_fields").alias(bag)))
    joined = bags[0].join(bags[1], place, "full")
    return joined.select(*place, *[F.coalesce(bag, F.array().cast(joined.schema[bag].dataType)).alias(bag)
                                   for bag in (left_bag, right_bag)])
