"""Physical plans: checked broadcasts, sort-merge for big joins, pruned scans, no Python UDFs."""

import pytest

from clickstream.plans import analytics, approximate, jobs, loading, ratings


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_power_user_join_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(jobs.power_user_views(spark, sf001))
    assert "BroadcastHashJoin" in plan(jobs.views_with_phone(spark, sf001))


def test_large_pair_join_is_sort_merge_when_not_small(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" in plan(jobs.sorted_user_views(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scans_read_only_needed_columns(spark, sf001):
    df = jobs.total_timespent_per_term(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_name:string,timespent:string,query_term:string>" in text or \
        "user_name:string,timespent:string,query_term:string" in text
    assert "page_links" not in text and "page_info" not in text


def test_pre_aggregation_before_join(spark, sf001):
    text = plan(jobs.revenue_per_user(spark, sf001))
    join_at = text.find("Join")
    assert "HashAggregate" in text[join_at:], "both join inputs should be aggregated first"


def test_rejected_lines_are_checked_once(spark, sf001):
    optimized = loading.quarantine_view_lines(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in optimized.splitlines() if "Filter" in line]
    assert filters and not any("split(" in line or "RLIKE" in line for line in filters)


def test_page_header_is_read_before_links_are_exploded(spark, sf001):
    optimized = jobs.link_headers(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    above, below = optimized.split("Generate explode", 1)
    assert "page_info" not in above and "page_info" in below


def dataset_jobs():
    """Every read-only dataset-level job of the plan modules."""
    found = []
    for module in (jobs, loading, analytics, ratings, approximate):
        for name in sorted(dir(module)):
            fn = getattr(module, name)
            if not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            if module is jobs and name != "finish" or name.endswith("_job"):
                found.append(pytest.param(fn, id=f"{module.__name__.rsplit('.', 1)[1]}.{name}"))
    return found


@pytest.mark.parametrize("build", dataset_jobs())
def test_no_python_udf(spark, sf001, build):
    df = build(spark, sf001)
    text = plan(df)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                   "MapInPandas"):
        assert marker not in text
