"""Loads of no lines give no rows, with their usual columns."""

from clickstream import schemas
from clickstream.plans import loading


def test_loading_no_lines(spark, scratch):
    spark.createDataFrame([], "value string").write.parquet(f"{scratch}/page_view_lines.parquet")
    loaded = loading.load_view_lines(spark, scratch, f"{scratch}/out")
    assert loaded.columns == schemas.PAGE_VIEW_COLUMNS and loaded.count() == 0
    assert loading.read_quarantined(spark, f"{scratch}/out").count() == 0
