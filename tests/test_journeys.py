"""Diaries, next places and released tracks."""

import datetime as dt
import os
from collections import Counter, defaultdict

import numpy as np

from geotrail.operators import next_place, release, stays
from geotrail.plans import places
from geotrail.sources.tables import read_table
from tests.conftest import data_root


def distance_m(a, b):
    return float(stays._haversine_m(np.array([a.latitude]), np.array([a.longitude]), np.array([b.latitude]), np.array([b.longitude]))[0])


def test_diary_equals_a_walk_through_each_log(spark, sf0001):
    logs, points = (read_table(spark, sf0001, n).collect() for n in ("day_logs", "day_log_points"))
    of_log = defaultdict(list)
    for p in points:
        if None not in (p.latitude, p.longitude, p.date_time):
            of_log[p.log_id].append(p)
    found = defaultdict(list)
    for r in places.travel_diary(spark, sf0001).orderBy("log_id", "episode_no").collect():
        found[r.log_id].append(r)
    assert set(found) == {log.id for log in logs if of_log[log.id]}
    for log in logs[:40]:
        ps = sorted(of_log[log.id], key=lambda p: (p.date_time, p.id))
        want, i, at = [], 0, 0
        while i < len(ps):
            j = next((k for k in range(i + 1, len(ps)) if distance_m(ps[i], ps[k]) > 200), len(ps))
            if j - 1 > i and (ps[j - 1].date_time - ps[i].date_time).total_seconds() >= 1200:
                want += [("move", at, i)] * (i > at) + [("stay", i, j - 1)]
                at, i = j - 1, j
            else:
                i += 1
        if ps and (at < len(ps) - 1 or not want):
            want.append(("move", at, len(ps) - 1))
        got = found[log.id]
        assert [(r.kind, r.start_time, r.end_time) for r in got] == [(k, ps[a].date_time, ps[b].date_time) for k, a, b in want]
        assert [r.episode_no for r in got] == list(range(1, len(got) + 1)) and {r.user_id for r in got} <= {log.user_id}
        for r, (_, a, b) in zip(got, want):
            assert abs(r.distance_km - sum(distance_m(x, y) for x, y in zip(ps[a:b], ps[a + 1 : b + 1])) / 1000) < 1e-6
            assert (r.latitude is None) == (r.kind == "move")


def test_next_places_beat_the_most_frequent_one(spark):
    folder = os.path.join(data_root(), "sf0.1")
    rows = places.predict_next_place(spark, folder).collect()
    users = {r.id: r.user_id for r in read_table(spark, folder, "day_logs").collect()}
    held = [r for r in rows if r.split == "holdout"]
    assert len(held) >= 100 and all((r.log_id % 5 == 0) == (r.split == "holdout") for r in rows)
    assert len({(r.log_id, r.arrive) for r in rows}) == len(rows) and None not in {r.predicted_log_id for r in rows} | {r.predicted_arrive for r in rows}
    seen = defaultdict(Counter)
    for r in rows:
        seen[users[r.log_id]][r.next_log_id, r.next_arrive, r.log_id] += 1

    def usual(r):
        count = Counter()
        for (log, arrive, own), n in seen[users[r.log_id]].items():
            if own != r.log_id:
                count[log, arrive] += n
        return count.most_common(1)[0][0] if count else None

    right = sum((r.predicted_log_id, r.predicted_arrive) == (r.next_log_id, r.next_arrive) for r in held)
    assert right > sum(usual(r) == (r.next_log_id, r.next_arrive) for r in held)


def test_held_out_targets_and_own_log_teach_nothing(spark):
    # made-up stays of one user at places 1 to 3
    place = lambda k: (k, dt.datetime(2009, 1, k))
    rows = [(log, dt.datetime(2010, 1, 1 + k), log % 5, "u", place(k % 3 + 1), None, 2, place((k + 1 + (log == 7)) % 3 + 1)) for log in range(1, 12) for k in range(6)]
    kind = "struct<place_activity_id:long,place_arrive:timestamp_ntz>"
    schema = f"activity_id long, arrive timestamp_ntz, fold int, user_id string, place {kind}, before {kind}, hours long, next {kind}"
    predict = lambda rows: {(r.activity_id, r.arrive): r.predicted for r in next_place.predict_next_place(spark.createDataFrame(rows, schema)).collect()}
    first = predict(rows)
    changed = predict([(*r[:7], place(9)) if r[2] == 0 else r for r in rows])
    assert first == changed and len(first) == len(rows)
    # the log that goes the other way round is predicted like the others
    assert all(first[7, r[1]] == first[1, r[1]] for r in rows)
    alone = predict(rows[:6])
    assert all(alone[r[0], r[1]] == r[4] for r in rows[:6])


def test_released_tracks_hide_users_and_homes(spark, sf001, monkeypatch):
    homes = {r.user_id: r for r in places.user_home_place(spark, sf001).collect()}
    users = {r.id: r.user_id for r in read_table(spark, sf001, "activities").collect()}
    want = {
        p.id: tuple(p)
        for p in read_table(spark, sf001, "trackpoints").collect()
        if None not in (p.latitude, p.longitude, p.date_time) and users.get(p.activity_id) in homes and distance_m(p, homes[users[p.activity_id]]) > 500
    }
    out = places.publish_tracks(spark, sf001, key=b"made up for this test")
    rows = out.collect()
    assert len(rows) == len(want) > 0 and all((r.id, r.activity_id, r.latitude, r.longitude, r.altitude, r.date_time) == want[r.id] for r in rows)
    names = {(users[r.activity_id], r.person) for r in rows}
    assert len(names) == len({u for u, _ in names}) == len({p for _, p in names}) and "user_id" not in out.columns
    wider = places.publish_tracks(spark, sf001, radius_m=2000)
    assert {r.id for r in wider.collect()} <= set(want) and not {r.person for r in wider.collect()} & {p for _, p in names}


def test_the_plan_does_not_show_the_key(spark, capsys):
    acts, homes = spark.createDataFrame([(1, "u")], "id long, user_id string"), spark.createDataFrame([("u", 1.0, 1.0)], "user_id string, latitude double, longitude double")
    points = spark.createDataFrame([(1, 1, 5.0, 5.0, 3, dt.datetime(2010, 1, 1))], "id long, activity_id long, latitude double, longitude double, altitude int, date_time timestamp_ntz")
    out = release.publish_tracks(acts, points, homes, b"hidden-key-made-up")
    out.explain("extended")
    assert "hidden-key" not in capsys.readouterr().out and out.count() == 1
