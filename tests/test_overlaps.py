"""Common reviewers and followed friends compared with plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reviewkit.operators import overlaps as O
from tests.test_plans import _plan

SCHEMA = "user_id string, business_id string, review_date timestamp"


@pytest.fixture(scope="module")
def reviews() -> list[tuple]:
    pick = random.Random(3)
    rows = []
    for user, n in [("all", 60), ("most", 45), ("many", 30), *((f"u{i}", pick.randrange(1, 7)) for i in range(60))]:
        for b in pick.sample(range(60), n):
            day = pick.choice([None, dt.datetime(2015, 1, 1) + dt.timedelta(days=pick.randrange(40))])
            rows += [(user, f"b{b:02}", day)] * pick.choice([1, 1, 2])
    return rows


@pytest.mark.parametrize(("least", "block"), [(2, 1000), (2, 7), (3, 2)])
def test_overlap_of_reviewers(spark, reviews, least, block):
    members = defaultdict(set)
    for user, business, _ in reviews:
        members[business].add(user)
    expected = {(a, b): (n, n / len(members[a] | members[b])) for a, b in combinations(sorted(members), 2)
                if (n := len(members[a] & members[b])) >= least}
    found = O.reviewer_overlap(spark.createDataFrame(reviews, SCHEMA), least, block).collect()
    assert {(r[0], r[1]): (r[2], pytest.approx(r[3])) for r in found} == expected
    assert len(found) == len(expected)


def test_overlap_is_the_same_over_many_tasks(spark, reviews, monkeypatch):
    frame = spark.createDataFrame([*reviews, (None, "b01", None), ("u1", None, None), (None, None, None)], SCHEMA)
    whole = {tuple(r) for r in O.reviewer_overlap(frame).collect()}
    monkeypatch.setattr(O, "PAIRS", 500)
    found = O.reviewer_overlap(frame)
    tasks = {int(n) for n in re.findall(r"hashpartitioning\(user#\d+L, i#\d+L, j#\d+L, (\d+)\), REPARTITION_BY_NUM", _plan(found))}
    assert len(tasks) == 1 and min(tasks) > 1
    assert {tuple(r) for r in found.collect()} == whole != set()
    assert O.reviewer_overlap(frame.limit(0)).collect() == []


def test_pairs_of_businesses_are_numbers_until_named(spark, reviews):
    plan = _plan(O.reviewer_overlap(spark.createDataFrame(reviews, SCHEMA)))
    assert sum("business_id" in line for line in plan.splitlines() if "ReadSchema" in line) == 2


def test_influence_on_friends(spark, reviews):
    pick = random.Random(4)
    users = sorted({r[0] for r in reviews}) + ["silent"]
    edges = [(pick.choice(users), pick.choice(users)) for _ in range(600)] + [("all", u) for u in users]
    first: dict = {}
    for user, business, day in reviews:
        if day and day < first.get((user, business), dt.datetime.max):
            first[user, business] = day
    follows = Counter((dst, src) for src, dst in set(edges) if src != dst for (user, business), day in first.items()
                      if user == dst and day < first.get((src, business), dt.datetime.min))
    expected = {dst: (sum(n for (d, _), n in follows.items() if d == dst), sum(d == dst for d, _ in follows))
                for dst, _ in follows}
    found = O.friend_influence(spark.createDataFrame(edges, "src string, dst string"), spark.createDataFrame(reviews, SCHEMA))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == expected != {}


@pytest.mark.parametrize("least", [2, 3])
def test_users_who_meet(spark, least):
    pick = random.Random(8)
    start = dt.datetime(1969, 12, 20)
    rows = [(f"u{pick.randrange(40):02}", f"b{int(12 * pick.random() ** 2):02}",
             pick.choice([None, *(start + dt.timedelta(hours=12 * pick.randrange(160)) for _ in range(9))])) for _ in range(500)]
    rows += [("x", "b1", start), ("y", "b1", start + dt.timedelta(days=7)), ("x", "b2", start),
             ("y", "b2", start - dt.timedelta(days=7)), ("x", "b3", start), ("y", "b3", start + dt.timedelta(days=7, microseconds=1))]
    at = defaultdict(lambda: defaultdict(list))
    for user, business, day in rows:
        if day:
            at[user][business].append(day)
    expected = {}
    for a, b in combinations(sorted(at), 2):
        common = at[a].keys() & at[b].keys()
        met = sum(any(abs(x - y) <= dt.timedelta(days=7) for x in at[a][c] for y in at[b][c]) for c in common)
        if met >= least:
            expected[a, b] = (met, len(common))
    found = O.coordinated_reviewers(spark.createDataFrame(rows + rows[:50], SCHEMA), least_met=least).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == expected != {}
    assert len(found) == len(expected)


def test_users_who_meet_once_are_not_stored(spark, monkeypatch):
    stored, written = [], O.written
    monkeypatch.setattr(O, "written", lambda df, name: stored.append(written(df, name)) or stored[-1])
    start = dt.datetime(2015, 1, 1)
    # All meet at the two most popular places, half of them at either; only neighbours meet again.
    rows = [(f"u{u:03}", b, start) for u in range(120) for b in (f"p{u % 2}", "q", f"r{u // 2}")]
    rows += [(f"u{u:03}", f"r{u // 2 + 100}", start) for u in range(120)]
    found = O.coordinated_reviewers(spark.createDataFrame(rows, SCHEMA), least_met=3).collect()
    assert {tuple(r) for r in found} == {(f"u{u:03}", f"u{u + 1:03}", 3, 3) for u in range(0, 120, 2)}
    assert max(df.count() for df in stored) <= len(rows)


@pytest.mark.parametrize("block", [60, 200])
def test_users_of_different_blocks_meet(spark, reviews, block):
    frame = spark.createDataFrame(reviews, SCHEMA)
    whole = {tuple(r) for r in O.coordinated_reviewers(frame).collect()}
    parts = O.coordinated_reviewers(frame, block=block).collect()
    assert {tuple(r) for r in parts} == whole != set()
    assert len(parts) == len(whole)
