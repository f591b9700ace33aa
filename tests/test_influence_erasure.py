"""Influence scores against a direct solution, and erasure against plain Python."""

import numpy as np

from clickstream import schemas
from clickstream.operators.influence import mutual_influence
from clickstream.plans import erasure
from clickstream.sources import tables


def test_influence_solves_its_equations(spark):
    random = np.random.default_rng(4)
    weights = random.integers(0, 4, (12, 9)) * (random.random((12, 9)) < 0.4)
    weights[:, 0] += 1
    weights[3] *= 1000
    pairs = [(f"u{i}", f"t{k}", int(weights[i, k])) for i, k in zip(*np.nonzero(weights))]
    got = {(r.side, r.name): (r.links, r.score) for r in mutual_influence(
        spark.createDataFrame(pairs, "left string, right string, links long")).collect()}
    given, returned = weights / weights.sum(axis=1, keepdims=True), weights / np.maximum(weights.sum(axis=0), 1)
    users = np.linalg.solve(np.eye(12) - 0.85 * returned @ given.T, np.full(12, 0.15 / 12))
    for side, name, scores, links in (("left", "u", users, weights.sum(axis=1)), ("right", "t", users @ given, weights.sum(axis=0))):
        for i in np.flatnonzero(links):
            assert got[side, f"{name}{i}"][0] == links[i] and abs(got[side, f"{name}{i}"][1] / scores[i] - 1) < 1e-5
    assert len(got) == 12 + (weights.sum(axis=0) > 0).sum()


def test_influence_ends_once_scores_are_accurate(spark, monkeypatch):
    # Two rounds solve two kinds of users; each round saves its state once, besides the links, both sides and the result.
    pairs = [(f"u{i}", target, 1) for i in range(40) for target in ("all", f"t{i}")[:1 + i % 2]]
    links, saved = spark.createDataFrame(pairs, "left string, right string, links long"), []
    save = type(links).checkpoint
    monkeypatch.setattr(type(links), "checkpoint", lambda df, *args: saved.append(df) or save(df, *args))
    scores = [r.score for r in mutual_influence(links).collect() if r.side == "left"]
    assert abs(sum(scores) - 1) < 1e-9 and len(saved) < 10


def test_no_links_have_no_influence(spark):
    assert mutual_influence(spark.createDataFrame([], "left string, right string, links long")).count() == 0


def test_erased_people_are_in_no_table(spark, odd, scratch):
    people = spark.createDataFrame([(" KALO7",), ("",), (None,), (tables.users(spark, odd).first().name.upper(),)], "name string")
    listed = {(r.name or "").strip(" ").lower() for r in people.collect()} - {""}
    found = {r.table_name: r for r in erasure.erase_people(spark, odd, people, f"{scratch}/out").collect()}
    assert set(found) == set(erasure.NAMES) and found[schemas.USERS].removed > 0

    def about_listed(table, row):
        names = [(row["value"] or "").split("\x01")[0]] if "value" in row else [row[n] or "" for n in erasure.NAMES[table]]
        return any(name.strip(" ").lower() in listed for name in names)

    for table, counts in found.items():
        before, after = ([r.asDict() for r in tables.read_table(spark, place, table).collect()] for place in (odd, f"{scratch}/out"))
        assert sorted(map(str, after)) == sorted(str(r) for r in before if not about_listed(table, r))
        assert (counts.removed, counts.kept) == (len(before) - len(after), len(after))
