"""Sinks for streaming results."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

Trigger = dict[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}


#: Batches between two snapshots of a changelog.
SNAPSHOT_EVERY = 100
_SNAPSHOTS = "batch_id long, folder string"


def start_changelog(totals: DataFrame, output: str, checkpoint: str, keys: list[str],
                    finalize: Callable[[DataFrame], DataFrame] | None = None,
                    trigger: Trigger = AVAILABLE_NOW, name: str | None = None,
                    all_keys: bool = False, snapshot_every: int = SNAPSHOT_EVERY,
                    after_batch: Callable[[], None] | None = None) -> StreamingQuery:
    """Run a streaming aggregation, writing each batch's changed keys under ``output``.

    With ``all_keys`` every batch writes all keys, for aggregations that have only a few.

    ``finalize`` turns the changed rows of a batch into the rows to store
    (for example, joining them with a static table). Each attempt at a batch
    writes a new folder, ``batch_id=<n>/attempt=<id>``; a batch replayed
    after a restart carries the same totals, so extra attempts change
    nothing in ``running_totals`` and no earlier output is ever removed.
    Every ``snapshot_every`` batches the latest values of all ``keys`` are
    written as a snapshot, and readers take only later changes beside it.
    ``after_batch`` runs once a batch's changes are stored.
    """
    folder = output.rstrip("/")
    _list_snapshot(totals.sparkSession, folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = finalize(batch) if finalize else batch
        attempt = uuid.uuid4().hex
        rows.write.mode("errorifexists").parquet(
            f"{folder}/batch_id={batch_id}/attempt={attempt}")
        if (batch_id + 1) % snapshot_every == 0:
            spark, name = batch.sparkSession, f"{batch_id}-{attempt}"
            running_totals(spark, folder, keys, [c for c in rows.columns if c not in keys]).write.parquet(
                f"{folder}/_snapshots/{name}")
            # Readers look for this row, so they never see half a snapshot.
            _list_snapshot(spark, folder, batch_id, name)
        if after_batch:
            after_batch()

    writer = (totals.writeStream.outputMode("complete" if all_keys else "update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def latest_snapshot(spark: SparkSession, output: str) -> Row | None:
    """``batch_id`` and ``folder`` of a changelog's newest complete snapshot, if it has one."""
    complete = spark.read.schema(_SNAPSHOTS).parquet(f"{output.rstrip('/')}/_complete")
    return complete.where("folder is not null").orderBy(F.desc("batch_id"), "folder").first()


def _list_snapshot(spark: SparkSession, output: str, batch_id: int | None = None, folder: str | None = None) -> None:
    """Add a complete snapshot to a changelog's list; without one, only make sure that the list exists."""
    row = spark.createDataFrame([(batch_id, folder)], _SNAPSHOTS)
    row.coalesce(1).write.mode("append").parquet(f"{output}/_complete")


def running_totals(spark: SparkSession, output: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest value of every key in a changelog written by ``start_changelog``."""
    changes = spark.read.parquet(output).select(*keys, *values, "batch_id")
    snapshot = latest_snapshot(spark, output)
    if snapshot:
        then = spark.read.parquet(f"{output.rstrip('/')}/_snapshots/{snapshot.folder}")
        changes = (changes.where(F.col("batch_id") > F.lit(snapshot.batch_id))
                   .unionByName(then.withColumn("batch_id", F.lit(snapshot.batch_id))))
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def publish(rows: DataFrame, table: str) -> None:
    """Replace the result table ``table``; readers see its former rows until all new ones are written."""
    number = time.time_ns()
    name = f"{number}-{uuid.uuid4().hex}"
    rows.write.parquet(f"{table}/_snapshots/{name}")
    _list_snapshot(rows.sparkSession, table, number, name)


def published(spark: SparkSession, table: str) -> DataFrame:
    """The rows that ``publish`` wrote last."""
    return spark.read.parquet(f"{table}/_snapshots/{latest_snapshot(spark, table).folder}")


def start_file_sink(rows: DataFrame, output: str, checkpoint: str, partition_by: list[str] | None = None,
                    trigger: Trigger = AVAILABLE_NOW, name: str | None = None) -> StreamingQuery:
    """Append a stream of rows to a Parquet folder, each batch committed exactly once."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", output).trigger(**trigger))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start()
