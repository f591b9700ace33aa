"""Relational operators: set semantics, join strategies, skew handling and partition independence."""

from pyspark.sql import functions as F

from clickstream.operators import aggregates, joins, relational, sorts
from clickstream.plans import reports
from clickstream.sources import tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_subtract_keeps_surviving_repeats(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "x int")
    right = spark.createDataFrame([(2,), (None,)], "x int")
    assert rows(relational.subtract_rows(left, right)) == [(1,), (1,)]


def test_join_strategies_agree(spark, sf001):
    views = tables.page_views(spark, sf001).select("user_name", "estimated_revenue")
    users = tables.users(spark, sf001, "power_users").select("name")
    on = F.col("user_name") == F.col("name")
    broadcast = joins.join_replicated(views, users, on)
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()
    expected = rows(broadcast)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = joins.join_replicated(views, users, on, max_rows=0)
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
        merged = views.join(users.hint("merge"), on)
        salted = joins.join_salted(views, users, "user_name", "name", hot_share=0.01,
                                   min_hot_rows=10)
        assert rows(shuffled) == expected and rows(merged) == expected
        assert rows(salted) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_salted_left_join_keeps_unmatched_rows_once(spark):
    # Made-up rows: one hot key with many copies, one unmatched key.
    left = spark.createDataFrame([("hot", i) for i in range(200)] + [("cold", 1), ("none", 2)],
                                 "k string, v int")
    right = spark.createDataFrame([("hot", "h1"), ("hot", "h2"), ("cold", "c")], "rk string, w string")
    salted = joins.join_salted(left, right, "k", "rk", how="left", hot_share=0.1, min_hot_rows=5)
    plain = left.join(right, F.col("k") == F.col("rk"), "left")
    assert rows(salted) == rows(plain)
    hot = joins.hot_key_salts(left, "k", hot_share=0.1, min_hot_rows=5)
    assert list(hot) == ["hot"] and hot["hot"] >= 2
    assert joins.hot_key_salts(left, "k", hot_share=0.1, min_hot_rows=10_000) == {}


def test_fits_broadcast_reads_a_bounded_prefix(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("s"))
    assert joins.fits_broadcast(df, max_rows=1000)
    assert not joins.fits_broadcast(df, max_rows=999)
    assert not joins.fits_broadcast(df, max_rows=1000, max_bytes=100)


def test_two_stage_distinct_count(spark, sf001):
    views = tables.page_views(spark, sf001)
    two_stage = aggregates.group_count_distinct(views, ["query_term"], "user_name", "n")
    direct = views.groupBy("query_term").agg(F.count_distinct("user_name").alias("n"))
    assert rows(two_stage) == rows(direct)


def test_histogram_and_group_collect(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), ("b", "y")], "k string, l string")
    got = {r.k: r.h for r in aggregates.group_histogram(df, "k", "l", "h").collect()}
    assert got == {"a": {"x": 2, "y": 1}, "b": {"y": 1}}
    bags = {r.k: sorted(tuple(x) for x in r.bag)
            for r in aggregates.group_collect(df, ["k"], ["l"], "bag").collect()}
    assert bags == {"a": [("x",), ("x",), ("y",)], "b": [("y",)]}


def test_sort_splits_a_hot_key_over_ranges(spark):
    # Made-up data: one value holds most rows.
    df = spark.range(20000).select(F.when(F.col("id") % 10 < 8, F.lit("hot"))
                                   .otherwise(F.col("id").cast("string")).alias("k"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = sorts.sort_rows(df.repartition(8), "k")
        keys = [r.k for r in ordered.collect()]
        assert keys == sorted(keys)
        sizes = ordered.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert max(r["count"] for r in sizes) < 16000 * 0.75
        plain = df.repartition(8).orderBy("k")
        plain_sizes = plain.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert max(r["count"] for r in plain_sizes) >= 16000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_reports_do_not_depend_on_partitioning(spark, sf001):
    views = tables.page_views(spark, sf001)
    users = tables.users(spark, sf001)
    for build in (lambda v: reports.revenue_per_user(v, users), reports.distinct_stats,
                  reports.daypart_counts, reports.links_per_user):
        one = rows(build(views.coalesce(1)))
        many = rows(build(views.repartition(7)))
        assert [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in one] == \
               [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in many]


def test_chunked_bags_split_hot_keys_and_keep_every_row(spark):
    from clickstream.plans import analytics

    # Made-up views: one user with most rows.
    rows_in = [("hot", str(i % 3), "1", "t", "ip", "5", "0.5") for i in range(3000)]
    rows_in += [("u1", "1", "2", "t", "ip", "6", "1.0"), ("u2", "", "", "", "ip", "", "")]
    df = spark.createDataFrame(rows_in, "user_name string, action string, timespent string, "
                               "query_term string, ip_addr string, day_second string, "
                               "estimated_revenue string")
    chunks = analytics.user_view_bag_chunks(df, chunk_rows=200).collect()
    per_user = {}
    for r in chunks:
        per_user.setdefault(r.user_name, []).append(r)
        assert r.view_count == len(r.views) <= 200
    assert len(per_user["hot"]) > 1 and len(per_user["u1"]) == 1
    whole = {r.user_name: sorted(tuple(v) for v in r.views)
             for r in analytics.user_view_bags(df).collect()}
    for user, parts in per_user.items():
        assert sorted(tuple(v) for p in parts for v in p.views) == whole[user]


def test_salted_join_spreads_a_hot_key_over_tasks(spark):
    # Made-up rows: one key holds 90% of the left side.
    left = spark.range(20000).select(
        F.when(F.col("id") % 10 < 9, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"),
        "id")
    right = spark.createDataFrame([("hot", "h")] + [(str(i), "c") for i in range(9, 20000, 10)],
                                  "rk string, w string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = joins.join_salted(left, right, "k", "rk", hot_share=0.01, min_hot_rows=100)
        sizes = [r["count"] for r in salted.groupBy(F.spark_partition_id().alias("p")).count().collect()]
        plain = left.join(right, F.col("k") == F.col("rk"))
        plain_sizes = [r["count"] for r in plain.groupBy(F.spark_partition_id().alias("p")).count().collect()]
        assert sum(sizes) == sum(plain_sizes) == 18000 + 2000
        assert max(plain_sizes) >= 18000 and max(sizes) < 18000 / 2
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_salted_rating_join_matches_plain_join(spark, sf001):
    from clickstream.plans import ratings

    r, t = tables.ratings(spark, sf001), tables.tracks(spark, sf001)
    salted = ratings.ratings_join_rows(r, t, hot_share=0.01, min_hot_rows=10)
    plain = r.join(t, "track_id").select("track_id", "rating", "title")
    from tests.compare import same_rows, spark_rows

    ok, why = same_rows(spark_rows(salted), spark_rows(plain))
    assert ok, why
