"""Approximate summaries meet their error bounds; the sample is a seeded Bernoulli sample."""

import os

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickstream.plans import approximate
from clickstream.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def views(request, spark, data_dir):
    return tables.page_views(spark, f"{data_dir}/{request.param}")


def test_distinct_viewers_within_two_percent(views):
    est = approximate.approx_distinct_viewers(views).first().distinct_users
    exact = views.select("user_name").distinct().count()
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_users_per_term_within_five_percent(views):
    est = {r.query_term: r.distinct_users for r in approximate.approx_distinct_users_per_term(views).collect()}
    exact = {r.query_term: r.n for r in views.groupBy("query_term")
             .agg(F.count_distinct("user_name").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[t] - exact[t]) <= 0.05 * exact[t] for t in exact)


def test_revenue_percentiles_within_rank_bounds(views):
    row = approximate.approx_revenue_percentiles(views).first()
    values = sorted(float(r.estimated_revenue) for r in
                    views.where(F.col("estimated_revenue") != "").select("estimated_revenue").collect())
    n = len(values)
    for q, got in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), q
    assert row.p50 <= row.p90 <= row.p99


def test_top_terms_thresholds(views):
    got = {r.query_term: r.views for r in approximate.approx_top_terms(views).collect()}
    counts = Counter(r.query_term for r in views.where(F.col("query_term") != "").collect())
    n = sum(counts.values())
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[t] >= 0.005 * n and abs(v - counts[t]) <= 0.005 * n for t, v in got.items())


def test_sample_is_bounded_repeatable_and_a_sub_multiset(spark, data_dir):
    raw = tables.read_table(spark, f"{data_dir}/sf0.01", "page_views")
    n = raw.count()
    first = approximate.sample_page_views(raw, 0.01, seed=5)
    k = first.count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(0.01 * 0.99 * n)
    rows = Counter(tuple(r) for r in first.collect())
    assert rows == Counter(tuple(r) for r in approximate.sample_page_views(raw, 0.01, seed=5).collect())
    source = Counter(tuple(r) for r in raw.collect())
    assert all(source[r] >= c for r, c in rows.items())


def test_sample_does_not_depend_on_how_files_are_split(spark, data_dir):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    try:
        for size in ("64k", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            raw = tables.read_table(spark, f"{data_dir}/sf0.01", "page_views")
            samples.append(Counter(tuple(r) for r in approximate.sample_page_views(raw, 0.05).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] == samples[1] and samples[0]


def test_terms_with_few_users_are_counted_exactly(spark):
    # Made-up views: term k has 5 to 19 users.
    views = spark.range(3000).selectExpr("cast(id as string) query_term", "explode(sequence(1, 5 + int(id % 15))) u") \
        .selectExpr("query_term", "concat('user', query_term, '-', u) user_name")
    got = approximate.approx_distinct_users_per_term(views).collect()
    assert all(r.distinct_users == 5 + int(r.query_term) % 15 for r in got) and len(got) == 3000


def test_files_of_equal_names_are_drawn_independently(spark, scratch):
    for day in (1, 2):
        spark.range(20_000).coalesce(1).write.parquet(f"{scratch}/new-{day}")
        written = next(n for n in os.listdir(f"{scratch}/new-{day}") if n.endswith(".parquet"))
        os.makedirs(f"{scratch}/views/day={day}")
        os.link(f"{scratch}/new-{day}/{written}", f"{scratch}/views/day={day}/part-0.parquet")
    drawn = approximate.sample_page_views(spark.read.parquet(f"{scratch}/views"), 0.1).collect()
    first, second = ({r.id for r in drawn if r.day == day} for day in (1, 2))
    assert 1700 < len(first) < 2300 and 1700 < len(second) < 2300
    assert 100 < len(first & second) < 300
