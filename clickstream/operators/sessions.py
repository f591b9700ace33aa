"""Sessionization of timed events by an idle gap.

Events are first aggregated to one row per (group, second), so a window
partition holds at most one row per distinct second of its group however
many events the group has. The window then marks each second whose previous
second lies more than ``gap`` before it, and a running sum of those marks
numbers the sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, keys: list[str], time: str, measures: dict[str, Column],
               gap: int) -> DataFrame:
    """Sessions per group: ``keys``, ``session_start``, ``session_end``, ``events`` and ``measures``.

    ``measures`` maps an output name to an algebraic aggregate over event
    rows (e.g. ``F.sum("revenue")``); it is applied per second and then
    re-summed per session, so it must be a sum or count.
    """
    per_second = events.groupBy(*keys, time).agg(
        F.count(F.lit(1)).alias("_events"),
        *[m.alias(name) for name, m in measures.items()],
    )
    w = Window.partitionBy(*keys).orderBy(time)
    previous = F.lag(time).over(w)
    starts = per_second.withColumn(
        "_new", F.when(previous.isNull() | (F.col(time) - previous > F.lit(gap)), 1).otherwise(0))
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min(time).alias("session_start"),
        F.max(time).alias("session_end"),
        F.sum("_events").alias("events"),
        *[F.sum(name).alias(name) for name in measures],
    ).drop("_session")
