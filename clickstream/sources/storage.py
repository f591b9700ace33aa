"""Shared storage locations for job outputs, checkpoints and stream state.

Jobs that need a working folder (stream checkpoints, lineage cuts, outputs
of dataset-level entry points when the caller names none) take it from the
session's ``spark.checkpoint.dir``, the folder a cluster shares between
executors. A fresh sub-folder is made per run, so reruns never reuse or
clear a previous run's files.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder (``spark.checkpoint.dir``).

    In local mode, where driver and executors share one machine, a new
    temporary folder is used when the setting is absent; on a cluster the
    setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="clickstream-")
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def run_id() -> str:
    """A sortable, unique name for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for ``purpose`` under the shared folder."""
    return f"{shared_dir(spark)}/clickstream/{purpose}/{run_id()}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, pointing it at the shared folder if unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/clickstream/lineage")
