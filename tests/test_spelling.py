"""Spelling suggestions against a comparison of all pairs of terms."""

import random
from collections import Counter

from clickstream.plans import analytics


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_suggestions_match_all_pairs(spark):
    # Made-up terms over few letters, some outside the basic plane, so that many are neighbours and tie.
    pick = random.Random(5)
    rows = ["".join(pick.choices("ab\U0001F600é", k=pick.randint(0, 5))) for _ in range(1500)] + ["long" * 200, "long" * 200 + "s"] * 2
    rows += ["long" * 200]
    counts = Counter(r for r in rows if r)
    expected = set()
    for term, n in counts.items():
        near = [(-m, other.encode(), other) for other, m in counts.items() if m > n and one_edit(term, other)]
        if near:
            expected.add((term, n, min(near)[2], -min(near)[0]))
    df = spark.createDataFrame([(r,) for r in rows], "query_term string")
    assert {tuple(r) for r in analytics.term_spelling_suggestions(df).collect()} == expected
    assert len(expected) > 100


def test_tasks_grow_with_spellings(spark, monkeypatch):
    views, tasks = spark.createDataFrame([(f"term{i}",) for i in range(100, 400)] + [("term100",)], "query_term string"), []
    deal = type(views).repartition
    monkeypatch.setattr(type(views), "repartition", lambda df, n, *by: tasks.append(n) or deal(df, n, *by))
    found = {r.query_term for r in analytics.term_spelling_suggestions(views, rows_per_task=100).collect()}
    assert found == {f"term{i}" for i in range(101, 400) if one_edit(f"{i}", "100")}
    assert tasks == [300 * 8 // 100]
