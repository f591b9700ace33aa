"""Streams in several batches, stopped and restarted, end with the batch results."""

import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from clickstream import schemas
from clickstream.plans import loading, ratings, reports
from clickstream.plans import sql as reference
from clickstream.sources import tables
from clickstream.streaming import jobs, sources, visits
from clickstream.streaming.sinks import latest_snapshot, running_totals, start_changelog
from tests.compare import duck, duck_rows, same_rows, spark_rows


def rows(df):
    return sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect())


def land_in_parts(df, folder, parts):
    """Write ``df`` as ``parts`` separate files, returning their folders in arrival order."""
    chunks = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns, F.monotonically_increasing_id()),
                                           F.lit(parts)))
    out = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}")
        chunks.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def run_in_two_sessions(spark, landing, staged, start, make_input, scratch):
    """Process the first files, stop, land the rest, restart on the same checkpoint, rerun once more."""
    output, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    half = len(staged) // 2
    for i, path in enumerate(staged):
        if i == half:
            start(make_input(), output, checkpoint).awaitTermination()
        os.rename(path, os.path.join(landing, os.path.basename(path)))
    start(make_input(), output, checkpoint).awaitTermination()
    start(make_input(), output, checkpoint).awaitTermination()
    return output


@pytest.fixture()
def landed_views(spark, sf001, scratch):
    staging, landing = os.path.join(scratch, "staging"), os.path.join(scratch, "landing")
    os.makedirs(landing)
    raw = tables.read_table(spark, sf001, schemas.PAGE_VIEWS)
    staged = land_in_parts(raw, staging, 6)
    flat = []
    for path in staged:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(staging, os.path.basename(path) + ".parquet")
                os.rename(os.path.join(path, name), target)
                flat.append(target)
    return landing, flat


def views_stream(spark, landing):
    raw = sources.folder_stream(spark, landing, sources.PAGE_VIEW_SCHEMA, max_files_per_trigger=2)
    return sources.page_view_stream(raw)


def test_links_per_user_stream(spark, sf001, scratch, landed_views):
    landing, staged = landed_views
    out = run_in_two_sessions(spark, landing, staged, jobs.start_links_per_user,
                              lambda: views_stream(spark, landing), scratch)
    expected = reports.links_per_user(tables.page_views(spark, sf001))
    assert rows(jobs.links_per_user_totals(spark, out)) == rows(expected)


def test_totals_read_from_a_snapshot_and_later_changes(spark, sf001, scratch, landed_views):
    landing, staged = landed_views
    for path in staged:
        os.rename(path, os.path.join(landing, os.path.basename(path)))
    counts = views_stream(spark, landing).groupBy("user_name").count()
    output = os.path.join(scratch, "counts")
    start_changelog(counts, output, os.path.join(scratch, "ck"), ["user_name"], snapshot_every=2).awaitTermination()
    assert latest_snapshot(spark, output).batch_id == 1
    got = running_totals(spark, output, ["user_name"], ["count"])
    assert rows(got) == rows(tables.page_views(spark, sf001).groupBy("user_name").count())


def test_revenue_and_daypart_streams(spark, sf001, scratch, landed_views):
    landing, staged = landed_views
    users = tables.users(spark, sf001)
    out = run_in_two_sessions(
        spark, landing, staged,
        lambda s, o, c: jobs.start_revenue_per_user(s, users, o, c),
        lambda: views_stream(spark, landing), os.path.join(scratch, "rev"))
    expected = reports.revenue_per_user(tables.page_views(spark, sf001), users)
    assert rows(jobs.revenue_totals(spark, out)) == rows(expected)
    daypart = jobs.start_daypart_counts(views_stream(spark, landing), os.path.join(scratch, "dp"),
                                        os.path.join(scratch, "dp-ck"))
    daypart.awaitTermination()
    assert rows(jobs.daypart_totals(spark, os.path.join(scratch, "dp"))) == \
        rows(reports.daypart_columns(tables.page_views(spark, sf001)))


def test_unregistered_names_emitted_once(spark, sf001, scratch, landed_views):
    landing, staged = landed_views
    users = tables.users(spark, sf001)
    out = run_in_two_sessions(
        spark, landing, staged,
        lambda s, o, c: jobs.start_unregistered_users(s, users, o, c),
        lambda: views_stream(spark, landing), scratch)
    emitted = spark.read.parquet(out)
    assert emitted.count() == emitted.distinct().count()
    assert rows(emitted) == rows(reports.unregistered_users(tables.page_views(spark, sf001), users))


def test_view_line_stream_loads_each_line_once(spark, sf001, scratch):
    staging, landing = os.path.join(scratch, "staging"), os.path.join(scratch, "landing")
    os.makedirs(landing)
    lines = tables.view_lines(spark, sf001)
    staged = land_in_parts(lines, staging, 4)
    out = run_in_two_sessions(
        spark, landing, staged, jobs.start_view_line_load,
        lambda: sources.folder_stream(spark, landing + "/*", sources.LINE_SCHEMA,
                                      max_files_per_trigger=1), scratch)
    loaded = loading.read_loaded(spark, out)
    quarantined = loading.read_quarantined(spark, out)
    assert loaded.count() + quarantined.count() == lines.count()
    batch = loading.view_line_outcomes(lines)
    assert rows(quarantined) == rows(batch.where(F.col("outcome") == "quarantined").select("value", "reason"))
    key = [F.col(c) for c in schemas.PAGE_VIEW_SCALARS] + [F.map_entries("page_info").cast("string"),
                                                          F.col("page_links").cast("string")]
    assert rows(loaded.select(*key)) == rows(
        batch.where(F.col("outcome") == "loaded").select(*key))


def test_ratings_stream(spark, sf001, scratch):
    staging, landing = os.path.join(scratch, "staging"), os.path.join(scratch, "landing")
    os.makedirs(landing)
    raw = tables.ratings(spark, sf001)
    staged = land_in_parts(raw, staging, 4)
    track_table = tables.tracks(spark, sf001)
    out = run_in_two_sessions(
        spark, landing, staged,
        lambda s, o, c: jobs.start_ratings_average(s, track_table, o, c),
        lambda: sources.folder_stream(spark, landing + "/*", sources.RATING_SCHEMA,
                                      max_files_per_trigger=1), scratch)
    got = jobs.ratings_totals(spark, out).select("track_id", "title", "avg_rating")
    assert rows(got) == rows(ratings.ratings_average_sorted(raw, track_table))


def test_hours_close_two_hours_after_their_end_and_take_late_views(spark, scratch):
    # Made-up views arriving in three parts, with a stop after each; the last part is late for hour 0.
    schema = sources.PAGE_VIEW_SCHEMA
    folder, output, checkpoint = (f"{scratch}/{n}" for n in ("in", "out", "ck"))

    def arrive(*views):
        rows = [("u", "1", "1", "", "", second, money, "", "") for second, money in views]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        stream = sources.page_view_stream(sources.folder_stream(spark, folder, schema))
        jobs.start_hourly_traffic(stream, output, checkpoint).awaitTermination()
        return sorted(tuple(r) for r in jobs.hourly_traffic_totals(spark, output).collect())

    assert arrive(("10", "1.5"), ("3599", "")) == []
    assert arrive(("10799", "1"), (None, "9")) == []
    assert arrive(("10800", "2"), ("", "4")) == [(0, 2, 1.5)]
    assert arrive(("11", "3")) == [(0, 3, 4.5)]
    everything = jobs.hourly_traffic_totals(spark, output, ended=True).collect()
    assert sorted(tuple(r) for r in everything) == [(0, 3, 4.5), (2, 1, 1.0), (3, 1, 2.0)]


@pytest.mark.parametrize("result, expected", [("sessions", "idle_gap_sessions"), ("follow_ups", "next_views_after_searches")])
def test_visits_survive_restarts_and_late_views(spark, sf001, landed_views, scratch, result, expected):
    landing, staged = landed_views

    def start(views, output, checkpoint):
        return visits.start_visits(views, output, checkpoint, result)

    output = run_in_two_sessions(spark, landing, staged, start, lambda: views_stream(spark, landing), scratch)
    open_now = visits.published_visits(spark, output, result).count()
    visits.publish_visits(spark, output, result, ended=True)
    final = visits.published_visits(spark, output, result)
    ok, why = same_rows(spark_rows(final), duck_rows(duck(sf001), reference.load(expected)))
    assert ok, why
    assert 0 < open_now < final.count()


def test_visits_are_published_once_settled(spark):
    counts = spark.createDataFrame([("a", "x", "", 0, 1, 0.0), ("a", "x", "t", 100, 2, 1.5), ("a", "y", "t", 5000, 1, 0.0)],
                                   "user_name string, ip_addr string, query_term string, second int, views long, revenue double")
    assert rows(visits.sessions_so_far(counts)) == [("a", "x", 0, 100, 3, 1.5, 9100), ("a", "y", 5000, 5000, 1, 0.0, 14000)]
    found = visits.follow_ups_so_far(counts.union(counts.limit(1).selectExpr("user_name", "ip_addr", "'u'", "second", "views", "revenue")))
    assert sorted(map(str, found.drop("settled_at").collect())) == sorted(map(str, [
        Row(user_name="a", query_term="u", day_second=0, next_second=100), *[Row(user_name="a", query_term="t", day_second=100, next_second=None)] * 2,
        Row(user_name="a", query_term="t", day_second=5000, next_second=None)]))
