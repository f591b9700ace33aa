"""Refreshed reports equal a full run over the changed tables, however the log is dealt out and however often it comes."""

import os

import pytest
from pyspark.sql import functions as F

from clickstream import schemas
from clickstream.plans import refresh, runs
from clickstream.sources import delimited, tables
from clickstream.sources.sinks import latest_complete_run
from tests.compare import same_rows, spark_rows

ACTIONS = refresh.Correction("action = '01'", {"action": "'1'"})


def full_run(spark, source, root, lines, correct):
    """Reports of a copy of ``source`` whose page views are changed directly."""
    os.makedirs(root)
    for name in os.listdir(source):
        if name != "page_views.parquet":
            os.symlink(os.path.join(source, name), os.path.join(root, name))
    accepted = delimited.classify_view_lines(lines).where("reason is null").select(*schemas.PAGE_VIEW_COLUMNS)
    correct(tables.page_views(spark, source).unionByName(accepted)).write.parquet(f"{root}/page_views.parquet")
    runs.run_reports(spark, root, f"{root}/reports")
    return {r.report: r for r in latest_complete_run(spark, f"{root}/reports").collect()}


def assert_same(spark, store, expected):
    held = {r.report: r for r in latest_complete_run(spark, store).collect()}
    for name, row in expected.items():
        ok, why = same_rows(spark_rows(spark.read.parquet(held[name].path)), spark_rows(spark.read.parquet(row.path)))
        assert ok and held[name].row_count == row.row_count, f"{name}: {why}"


def test_refresh_in_parts_equals_a_full_run(spark, odd, scratch):
    store, lines = f"{scratch}/store", tables.view_lines(spark, odd)
    refresh.store_reports(spark, odd, store)
    before = {r.report: r.row_count for r in latest_complete_run(spark, store).collect()}
    half = F.pmod(F.xxhash64("value"), F.lit(2))
    refresh.refresh_reports(spark, odd, store, "second", lines.where(half == 1), ACTIONS)
    first = refresh.refresh_reports(spark, odd, store, "first", lines.where(half == 0), ACTIONS).collect()
    again = refresh.refresh_reports(spark, odd, store, "second", lines.where(half == 1), ACTIONS).collect()
    expected = full_run(spark, odd, f"{scratch}/changed", lines, lambda views: views.replace("01", "1", subset=["action"]))
    assert_same(spark, store, expected)
    assert len(first) == 19 and {r.report: r.row_count for r in first} == {n: r.row_count for n, r in expected.items()}
    assert {r.report: r.rows_before for r in again} == {name: before[name] for name in expected}
    rejected = delimited.quarantine_view_lines(lines.where(half == 0))
    assert sorted(refresh.rejected_lines(spark, store, "first").collect()) == sorted(rejected.collect())


def test_highest_values_and_names_can_be_taken_back(spark, odd, scratch):
    store, none = f"{scratch}/store", tables.view_lines(spark, odd).limit(0)
    refresh.store_reports(spark, odd, store)
    priced = "user_name <> '' and query_term <> '' and try_cast(estimated_revenue as double) > 1"
    top = tables.page_views(spark, odd).where(priced)
    user = top.groupBy("user_name").count().orderBy(F.desc("count"), "user_name").first().user_name
    change = refresh.Correction(f"{priced} and user_name = '{user}'", {"user_name": "'someone else'", "estimated_revenue": "'0.5'"})
    refresh.refresh_reports(spark, odd, store, "corrected", none, change)
    assert_same(spark, store, full_run(spark, odd, f"{scratch}/changed", none, change.apply))


def test_a_stopped_refresh_leaves_the_old_set(spark, odd, scratch, monkeypatch):
    store, lines = f"{scratch}/store", tables.view_lines(spark, odd)
    refresh.store_reports(spark, odd, store)
    before = latest_complete_run(spark, store).collect()

    def stopped(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh.runs, "write_results", stopped)
        with pytest.raises(RuntimeError):
            refresh.refresh_reports(spark, odd, store, "log", lines, ACTIONS)
    assert latest_complete_run(spark, store).collect() == before
    refresh.refresh_reports(spark, odd, store, "log", lines, ACTIONS)
    assert_same(spark, store, full_run(spark, odd, f"{scratch}/changed", lines, ACTIONS.apply))
