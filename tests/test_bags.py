"""Bag reports hold exactly each user's rows, checked against plain Python grouping."""

from collections import defaultdict

from clickstream.plans import analytics
from clickstream.sources import tables

VIEW_FIELDS = ["action", "timespent", "query_term", "ip_addr", "day_second", "estimated_revenue"]


def test_user_view_bags(spark, odd):
    views = tables.page_views(spark, odd)
    expected = defaultdict(list)
    for r in views.collect():
        expected[r.user_name].append(tuple(r[f] for f in VIEW_FIELDS))
    got = analytics.user_view_bags(views).collect()
    assert {r.user_name for r in got} == set(expected)
    for r in got:
        bag = [tuple(v) for v in r.views]
        assert bag == sorted(bag) and r.view_count == len(bag)
        assert bag == sorted(expected[r.user_name])


def test_user_view_cogroup(spark, odd):
    views, users = tables.page_views(spark, odd), tables.users(spark, odd)
    seen, records = defaultdict(list), defaultdict(list)
    for r in views.collect():
        seen[r.user_name].append((r.action, r.timespent, r.query_term, r.estimated_revenue))
    for r in users.collect():
        records[r.name].append((r.phone, r.address, r.city, r.state, r.zip))
    got = {r.user_name: r for r in analytics.user_view_cogroup(views, users).collect()}
    assert set(got) == set(seen) | set(records)
    for name, r in got.items():
        assert [tuple(v) for v in r.views] == sorted(seen.get(name, []))
        assert [tuple(v) for v in r.records] == sorted(records.get(name, []))
        assert r.views or r.records


def test_cogroup_chunks_pair_all_rows_of_a_name(spark, odd):
    views, users = tables.page_views(spark, odd), tables.users(spark, odd)
    pieces = defaultdict(lambda: ({}, {}, set()))
    for r in analytics.user_view_cogroup_chunks(views, users, chunk_rows=2).collect():
        assert len(r["views"]) <= 2 and len(r["records"]) <= 2 and r["views"] + r["records"]
        seen, records, pairs = pieces[r.user_name]
        assert seen.setdefault(r.chunk, r["views"]) == r["views"]
        assert records.setdefault(r.other_chunk, r["records"]) == r["records"]
        assert (r.chunk, r.other_chunk) not in pairs
        pairs.add((r.chunk, r.other_chunk))
    whole = analytics.user_view_cogroup(views, users).collect()
    assert any(len(r["views"]) > 2 and len(r["records"]) > 1 for r in whole) and len(pieces) == len(whole)
    for r in whole:
        seen, records, pairs = pieces[r.user_name]
        assert sorted(sum(seen.values(), [])) == r["views"] and sorted(sum(records.values(), [])) == r["records"]
        assert len(pairs) == len(seen) * len(records)


def test_revenue_counts_spell_out_the_sorted_revenues(spark, odd):
    views = tables.page_views(spark, odd)
    spelled = defaultdict(list)
    for r in analytics.revenue_counts_per_user(views).collect():
        spelled[r.user_name] += [r.revenue] * r.copies
    assert {u: sorted(v) for u, v in spelled.items()} == \
        {r.user_name: r.revenues for r in analytics.sorted_revenues_per_user(views).collect()}
