"""Reports on the small hand-checked dataset, with answers worked out by hand."""

import pytest

from clickstream.plans import reports
from tests import golden


@pytest.fixture(scope="module")
def g(spark):
    return {"views": golden.views(spark), "users": golden.users(spark),
            "names": golden.wide_names(spark), "wide": golden.wide(spark)}


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_links_per_user(g):
    assert as_set(reports.links_per_user(g["views"])) == [("", 1), ("ann", 4), ("bob", 3)]


def test_link_headers_count_matches(g):
    headers = reports.link_headers(g["views"])
    assert headers.count() == 8
    ann = sorted((r.header or "") for r in headers.collect() if r.user_name == "ann")
    assert ann == ["", "x", "x", "x"]


def test_power_user_views(g):
    rows = as_set(reports.power_user_views(g["views"], g["users"]))
    assert rows == sorted([("ann", "2.5", "ann")] * 4 + [("ann", "2.50", "ann")] * 2
                          + [("", "4", ""), ("cy", "10", "cy")])


def test_revenue_per_user(g):
    assert as_set(reports.revenue_per_user(g["views"], g["users"])) == [
        ("", 4.0), ("ann", 15.0), ("cy", 10.0)]


def test_actions_per_user(g):
    assert as_set(reports.actions_per_user(g["views"])) == [("", 1), ("ann", 2), ("bob", 2), ("cy", 1)]


def test_unregistered_users(g):
    assert as_set(reports.unregistered_users(g["views"], g["users"])) == [("bob",)]


def test_time_per_visit(g):
    assert as_set(reports.time_per_visit(g["views"])) == sorted([
        ("ann", "cat", "ip1", "100", 20), ("ann", "cat", "ip1", "43200", 9),
        ("bob", "", "ip2", "", 0), ("bob", "dog", "ip2", "43199", 5),
        ("", "dog", "ip3", "50000", 7), ("cy", "cat", "ip4", "86399", 3)])


def test_daypart_counts(g):
    got = {r.user_name: r.counts for r in reports.daypart_counts(g["views"]).collect()}
    assert got == {"ann": {"morning": 2, "afternoon": 1}, "bob": {"morning": 3},
                   "": {"afternoon": 1}, "cy": {"afternoon": 1}}


def test_daypart_columns(g):
    assert as_set(reports.daypart_columns(g["views"])) == [
        ("", 0, 1), ("ann", 2, 1), ("bob", 1, 0), ("cy", 0, 1)]


def test_global_totals(g):
    row = reports.global_totals(g["views"]).first()
    assert row.total_time == 44 and row.avg_revenue == pytest.approx(4.3)


def test_plain_average(g):
    row = reports.plain_average(g["views"]).first()
    assert row.total_time == 44 and row.avg_revenue == pytest.approx(21.5 / 6)


def test_views_by_term_order(g):
    rows = reports.views_by_term(g["views"]).collect()
    terms = [r.query_term for r in rows]
    assert terms == ["", "", "cat", "cat", "cat", "cat", "dog", "dog"]
    assert sorted(tuple(r) for r in rows) == sorted(tuple(r) for r in g["views"].collect())


def test_views_by_term_revenue_order(g):
    rows = [(r.query_term, r.estimated_revenue, r.timespent)
            for r in reports.views_by_term_revenue(g["views"]).collect()]
    assert rows == [("", 0.0, ""), ("", 0.0, ""), ("cat", 2.5, "10"), ("cat", 2.5, "10"),
                    ("cat", 2.5, "9"), ("cat", 10.0, "3"), ("dog", 0.0, "5"), ("dog", 4.0, "7")]


def test_revenue_descending_order(g):
    rows = [(r.query_term, r.estimated_revenue, r.timespent)
            for r in reports.revenue_descending(g["views"]).collect()]
    assert rows == [("", None, None), ("", None, None), ("cat", 10.0, 3), ("cat", 2.5, 9),
                    ("cat", 2.5, 10), ("cat", 2.5, 10), ("dog", 4.0, 7), ("dog", 0.0, 5)]


def test_all_user_names(g):
    assert as_set(reports.all_user_names(g["views"], g["names"])) == [
        ("",), ("ann",), ("bob",), ("cy",), ("eve",)]


def test_split_reports(g):
    assert as_set(reports.highest_value_page_per_user(g["views"])) == [
        ("ann", 2.5), ("bob", 0.0), ("cy", 10.0)]
    assert as_set(reports.total_timespent_per_term(g["views"])) == [("dog", 7)]
    assert as_set(reports.queries_per_action(g["views"])) == [("2", 2)]


def test_split_aggregates_match_separate_reports(g):
    agg = reports.split_aggregates(g["views"])
    for name, single in [(reports.SPLIT_BY_USER, reports.highest_value_page_per_user),
                         (reports.SPLIT_BY_TERM, reports.total_timespent_per_term),
                         (reports.SPLIT_BY_ACTION, reports.queries_per_action)]:
        assert as_set(reports.split_report(agg, name)) == as_set(single(g["views"]))


def test_views_with_phone(g):
    rows = as_set(reports.views_with_phone(g["views"], g["users"]))
    assert len(rows) == 11
    assert rows.count(("bob", "", None)) == 2 and ("bob", "0", None) in rows
    assert ("", "4", "333") in rows and ("cy", "10", "") in rows
    assert sorted(r[2] for r in rows if r[0] == "ann") == ["111"] * 3 + ["222"] * 3


def test_sorted_user_views_with_salting(g):
    plain = as_set(reports.sorted_user_views(g["views"], g["users"]))
    salted = as_set(reports.sorted_user_views(g["views"], g["users"], hot_share=0.2, min_hot_rows=1))
    assert plain == salted == as_set(reports.power_user_views(g["views"], g["users"]))


def test_distinct_stats(g):
    assert as_set(reports.distinct_stats(g["views"])) == [
        ("", 1, 4.0, 7), ("ann", 2, 2.5, 9), ("bob", 2, 0.0, 2), ("cy", 1, 10.0, 3)]


def test_ordered_revenue(g):
    assert as_set(reports.ordered_revenue(g["views"])) == [
        ("", 4.0), ("ann", 7.5), ("bob", 0.0), ("cy", 10.0)]


def test_wide_key_totals(g):
    got = sorted((r.total_time, r.avg_revenue, r.total_time_1, r.avg_revenue_1)
                 for r in reports.wide_key_totals(g["wide"]).collect())
    assert got == sorted([(20.0, 2.5, 0.0, 0.0), (9.0, 2.5, 0.0, 0.0), (0.0, 0.0, 0.0, 0.0),
                          (5.0, 0.0, 0.0, 0.0), (7.0, 4.0, 0.0, 0.0), (3.0, 10.0, 0.0, 0.0)])
    assert reports.wide_measures_only(g["wide"]).count() == 6


def test_user_rollup_matches_separate_reports(g, spark, sf001):
    from clickstream.sources import tables

    for views, users in [(g["views"], g["users"]),
                         (tables.page_views(spark, sf001), tables.users(spark, sf001))]:
        rollup = reports.user_rollup(views)
        names = golden.wide_names(spark)
        for name in reports.ROLLUP_REPORTS:
            single = getattr(reports, name)
            if name in ("revenue_per_user", "unregistered_users"):
                expected = single(views, users)
            elif name == "all_user_names":
                expected = single(views, names)
            else:
                expected = single(views)
            got = reports.from_user_rollup(rollup, name, users, names)
            norm = lambda df: sorted(tuple(sorted(x.items()) if isinstance(x, dict) else
                                           (round(x, 6) if isinstance(x, float) else x) for x in r)
                                     for r in df.collect())
            assert norm(got) == norm(expected), name
