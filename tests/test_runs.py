"""Report runs write every result with its row count, in order where sorted, and mark completion."""

import glob
import os

import pyarrow.parquet as pq

from clickstream.plans import jobs, runs
from clickstream.sources import delimited
from clickstream.sources.sinks import latest_complete_run, read_manifests


def test_run_reports_writes_all_results(spark, sf001, scratch):
    out = os.path.join(scratch, "reports")
    result = {r.report: r.row_count for r in runs.run_reports(spark, sf001, out).collect()}
    assert len(result) == 19
    manifest = {r.report: r for r in latest_complete_run(spark, out).collect()}
    assert set(manifest) == set(result)
    for name, row in manifest.items():
        assert spark.read.parquet(row.path).count() == row.row_count == result[name]
    assert result["q01_links_per_user"] == jobs.links_per_user(spark, sf001).count()
    assert result["q12b_total_timespent_per_term"] == jobs.total_timespent_per_term(spark, sf001).count()


def test_sorted_reports_are_written_in_order(spark, sf001, scratch):
    out = os.path.join(scratch, "sorted")
    jobs.views_by_term(spark, sf001, output=out)
    terms = []
    for part in sorted(glob.glob(os.path.join(out, "part-*.parquet"))):
        terms.extend(pq.read_table(part, columns=["query_term"]).column(0).to_pylist())
    assert len(terms) == spark.read.parquet(out).count()
    assert terms == sorted(terms, key=lambda t: t.encode())


def test_incomplete_runs_are_not_read_as_done(spark, sf001, scratch):
    out = os.path.join(scratch, "runs")
    runs.split_reports(spark, sf001, out)
    os.makedirs(os.path.join(out, "run-99999999T000000-unfinished", "queries_per_action"))
    manifests = read_manifests(spark, out).collect()
    assert {r.report for r in manifests} == {"highest_value_page_per_user",
                                             "total_timespent_per_term", "queries_per_action"}
    runs.split_reports(spark, sf001, out)
    latest = latest_complete_run(spark, out).collect()
    assert len({r.run for r in latest}) == 1 and len(latest) == 3
    assert len({r.run for r in read_manifests(spark, out).collect()}) == 2


def test_text_run_reads_back_with_the_loaders(spark, sf001, scratch):
    out = os.path.join(scratch, "text")
    result = {r.report: r.row_count for r in runs.run_reports_text(spark, sf001, out).collect()}
    manifest = {r.report: r.path for r in latest_complete_run(spark, out).collect()}
    phones = delimited.scan_delimited(spark.read.text(manifest["q13_views_with_phone"]),
                                      ["user_name", "estimated_revenue", "phone"])
    assert phones.count() == result["q13_views_with_phone"]
    counts = delimited.scan_delimited(spark.read.text(manifest["q07_daypart_counts"]),
                                      ["user_name", "counts"])
    from clickstream.functions import decode_map
    decoded = {r.user_name: r.m for r in counts.select("user_name", decode_map("counts").alias("m")).collect()}
    expected = {r.user_name: {k: str(v) for k, v in r.counts.items()}
                for r in jobs.daypart_counts(spark, sf001).collect()}
    assert decoded == expected


def test_run_results_equal_the_standalone_reports(spark, sf001, scratch):
    from tests.compare import same_rows, spark_rows

    standalone = {
        "q01_links_per_user": jobs.links_per_user, "q02_power_user_views": jobs.power_user_views,
        "q03_revenue_per_user": jobs.revenue_per_user, "q04_actions_per_user": jobs.actions_per_user,
        "q05_unregistered_users": jobs.unregistered_users, "q06_time_per_visit": jobs.time_per_visit,
        "q07_daypart_counts": jobs.daypart_counts, "q08_global_totals": jobs.global_totals,
        "q09_views_by_term": jobs.views_by_term, "q10_views_by_term_revenue": jobs.views_by_term_revenue,
        "q11_all_user_names": jobs.all_user_names,
        "q12a_highest_value_page_per_user": jobs.highest_value_page_per_user,
        "q12b_total_timespent_per_term": jobs.total_timespent_per_term,
        "q12c_queries_per_action": jobs.queries_per_action, "q13_views_with_phone": jobs.views_with_phone,
        "q14_sorted_user_views": jobs.sorted_user_views, "q15_distinct_stats": jobs.distinct_stats,
        "q16_ordered_revenue": jobs.ordered_revenue, "q17_wide_key_totals": jobs.wide_key_totals,
    }
    out = os.path.join(scratch, "compare")
    runs.run_reports(spark, sf001, out)
    manifest = {r.report: r.path for r in latest_complete_run(spark, out).collect()}
    assert set(manifest) == set(standalone)
    for name, job in standalone.items():
        written = spark.read.parquet(manifest[name])
        expected = job(spark, sf001)
        assert written.columns == expected.columns, name
        ok, why = same_rows(spark_rows(written), spark_rows(expected))
        assert ok, f"{name}: {why}"


def test_failed_run_leaves_no_manifest(spark, data_dir, scratch):
    import shutil

    import pytest
    from pyspark.sql import functions as F

    source = os.path.join(data_dir, "sf0.001")
    root = os.path.join(scratch, "dataset")
    os.makedirs(root)
    for name in os.listdir(source):
        if name != "page_views.parquet":
            shutil.copy(os.path.join(source, name), os.path.join(root, name))
    views = spark.read.parquet(os.path.join(source, "page_views.parquet"))
    # Made-up corruption: one revenue value that is not a number.
    first = views.limit(1).withColumn("estimated_revenue", F.lit("not-a-number"))
    first.union(views).write.parquet(os.path.join(root, "page_views.parquet"))
    out = os.path.join(scratch, "reports")
    with pytest.raises(Exception):
        runs.run_reports(spark, root, out)
    assert glob.glob(os.path.join(out, "run-*", "_manifest")) == []
