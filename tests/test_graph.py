"""Connected groups and distances against plain searches."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from cairn.operators.graph import connected_groups, link_distances
from cairn.plans import actors, visits
from cairn.sources import read_table


def plain_distances(pairs, start):
    groups, members = defaultdict(set), defaultdict(set)
    for m, g in pairs:
        groups[m].add(g)
        members[g].add(m)
    out, last = dict.fromkeys(groups), {start} & set(groups)
    step = 0
    while last:
        out.update(dict.fromkeys(last, step))
        last = {m for a in last for g in groups[a] for m in members[g] if out[m] is None}
        step += 1
    return out


def plain_components(pairs):
    out = {}
    for m in sorted({m for m, _ in pairs}):
        if m not in out:
            out.update({k: m for k, d in plain_distances(pairs, m).items() if d is not None})
    return out


# A long chain, a crowded group, two members in one group twice, and a member alone.
PAIRS = ([(i, i // 2 + 1000) for i in range(41)] + [(i, i // 2 + (i % 2) + 2000) for i in range(41)]
         + [(100 + i, 1) for i in range(50)] + [(200, 2), (199, 2), (200, 2), (300, 3)])


def test_groups_and_distances_match_a_plain_search(spark):
    members = spark.createDataFrame(PAIRS, "m long, g long")
    assert dict(map(tuple, connected_groups(members, "m", "g").collect())) == plain_components(PAIRS)
    assert dict(map(tuple, link_distances(members, "m", "g", 7).collect())) == plain_distances(PAIRS, 7)
    none = members.limit(0)
    assert connected_groups(none, "m", "g").count() == link_distances(none, "m", "g", 7).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_groups_and_collaboration(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    known = read_table(spark, root, "web_events").where("user_id IS NOT NULL AND device_id IS NOT NULL")
    events = {tuple(r) for r in known.select("user_id", "device_id").collect()}
    group, users, devices = plain_components(events), defaultdict(set), defaultdict(set)
    for u, d in events:
        users[group[u]].add(u)
        devices[group[u]].add(d)
    assert {tuple(r) for r in visits.user_identity_groups(spark, root).collect()} == {
        (u, g, len(users[g]), len(devices[g])) for u, g in group.items()}

    films = {tuple(r) for r in read_table(spark, root, "actor_films").select("actorid", "filmid").collect()}
    credits = defaultdict(int)
    for actor, _ in films:
        credits[actor] += 1
    start = min(credits, key=lambda a: (-credits[a], a))
    assert dict(map(tuple, actors.actor_collaboration_distance(spark, root).collect())) == plain_distances(films, start)


def test_one_month_equals_its_part_of_all(spark, data_dir):
    root, month = os.path.join(data_dir, "odd"), dt.date(2023, 2, 1)
    one = visits.user_device_monthly_activity(spark, root, month)
    every = visits.user_device_monthly_activity(spark, root).where("month_date = '2023-02-01'")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, every.collect())) and one.count()
