"""Reports over folders of delimited text give the results of the stored tables."""

import pytest

from clickstream import schemas
from clickstream.plans import runs
from clickstream.sources import tables
from clickstream.sources.sinks import latest_complete_run, sink_text
from tests.compare import same_rows, spark_rows


@pytest.fixture()
def text_root(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    sink_text(tables.page_views(spark, root), f"{scratch}/logs/page_views")
    for name in (schemas.PAGE_VIEWS_SORTED, schemas.USERS, schemas.USERS_SORTED, schemas.POWER_USERS,
                 schemas.POWER_USERS_SAMPLES, schemas.WIDEGROUPBYDATA):
        sink_text(tables.read_table(spark, root, name), f"{scratch}/logs/{name}")
    tables.read_table(spark, root, schemas.WIDEROW).select("value").write.text(f"{scratch}/logs/{schemas.WIDEROW}")
    return f"{scratch}/logs"


def test_text_tables_give_the_same_reports(spark, data_dir, scratch, text_root):
    # One made-up line has letters for its time spent, so it must not reach a report.
    spark.createDataFrame([("who\x011\x01soon",)], "value string").write.mode("append").text(f"{text_root}/page_views")
    runs.run_reports(spark, f"{data_dir}/sf0.001", f"{scratch}/stored")
    runs.run_reports_on_text(spark, text_root, f"{scratch}/text")
    rejected = spark.read.parquet(f"{scratch}/text/page-view-lines/*/outcome=quarantined")
    assert [r.reason for r in rejected.collect()] == ["bad_timespent"]
    stored = {r.report: r for r in latest_complete_run(spark, f"{scratch}/stored").collect()}
    text = {r.report: r for r in latest_complete_run(spark, f"{scratch}/text").collect()}
    assert len(text) == 19 and text.keys() == stored.keys()
    for name in text:
        assert text[name].row_count == stored[name].row_count, name
    for name in ("q01_links_per_user", "q03_revenue_per_user", "q15_distinct_stats", "q17_wide_key_totals"):
        ok, why = same_rows(spark_rows(spark.read.parquet(text[name].path)), spark_rows(spark.read.parquet(stored[name].path)))
        assert ok, f"{name}: {why}"
