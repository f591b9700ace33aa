"""Working folders come from the session's shared checkpoint folder; tables are written compressed."""

from pathlib import Path

import pyarrow.parquet as pq

from clickstream.sources import storage
from clickstream.sources.sinks import write_table


def test_new_folders_live_under_the_shared_folder_and_never_repeat(spark):
    shared = spark.conf.get("spark.checkpoint.dir")
    first, second = storage.new_folder(spark, "job"), storage.new_folder(spark, "job")
    assert first.startswith(shared.rstrip("/") + "/clickstream/job/")
    assert first != second


def test_checkpoint_dir_follows_the_session_setting(spark):
    storage.ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir() is not None
    assert storage.shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_tables_are_written_with_zstandard(spark, scratch):
    assert write_table(spark.range(100), f"{scratch}/out") == 100
    part = next(Path(scratch).glob("out/*.parquet"))
    assert pq.ParquetFile(part).metadata.row_group(0).column(0).compression == "ZSTD"
