"""Stay points, places and communities against plain-Python versions of their rules."""

import math
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geotrail.operators import spatial as SP
from geotrail.operators import stays as ST
from geotrail.operators.graph import connected_components
from geotrail.plans import places as P
from geotrail.session import cut_lineage
from geotrail.sources.tables import read_table


def hav_m(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    x = math.sin(math.radians(b[0] - a[0]) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    x = min(max(x, 0.0), 1.0)
    return 6371.0 * (2 * math.atan2(math.sqrt(x), math.sqrt(1 - x))) * 1000


def brute_stays(points, dist_m=200.0, min_s=1200):
    by = {}
    for r in points:
        if None in (r["activity_id"], r["latitude"], r["longitude"], r["date_time"]):
            continue
        by.setdefault(r["activity_id"], []).append(r)
    out = []
    for aid, ps in by.items():
        ps.sort(key=lambda r: (r["date_time"], r["id"]))
        n, i = len(ps), 0
        while i < n:
            j = next((k for k in range(i + 1, n) if hav_m((ps[i]["latitude"], ps[i]["longitude"]), (ps[k]["latitude"], ps[k]["longitude"])) > dist_m), n)
            if j - 1 > i and (ps[j - 1]["date_time"] - ps[i]["date_time"]).total_seconds() >= min_s:
                seg = ps[i:j]
                out.append((aid, seg[0]["date_time"], seg[-1]["date_time"], sum(p["latitude"] for p in seg) / len(seg), sum(p["longitude"] for p in seg) / len(seg), len(seg)))
                i = j
            else:
                i += 1
    return sorted(out)


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stays_and_places(spark, request, folder):
    d = request.getfixturevalue(folder)
    pts = pq.read_table(os.path.join(d, "trackpoints.parquet")).to_pylist()
    want = brute_stays(pts)
    got = sorted(tuple(r) for r in P.stay_points(spark, d).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and g[5] == w[5]
        assert g[3] == pytest.approx(w[3], abs=1e-9) and g[4] == pytest.approx(w[4], abs=1e-9)
    # Places: all pairs within 100 m, then components; named by the smallest (activity_id, arrive).
    keys = [(w[0], w[1]) for w in want]
    loc = {(w[0], w[1]): (w[3], w[4]) for w in want}
    edges = [(a, b) for i, a in enumerate(keys) for b in keys[i + 1 :] if hav_m(loc[a], loc[b]) <= 100.0]
    comp = union_find(keys, edges)
    size = {}
    for k, c in comp.items():
        size[c] = size.get(c, 0) + 1
    want_places = sorted((k[0], k[1], comp[k][0], comp[k][1], size[comp[k]]) for k in keys)
    got_places = sorted(tuple(r) for r in P.place_clusters(spark, d).collect())
    assert got_places == want_places


def test_place_clusters_chain(spark):
    # Made-up stays: a chain of points 80 m apart links into one place; a far point stays alone.
    import datetime as dt

    step = 80.0 / 111195.0
    rows = [(i + 1, dt.datetime(2008, 1, 1, i), 39.9 + i * step, 116.4, 3) for i in range(5)]
    rows.append((9, dt.datetime(2008, 1, 2), 40.5, 116.4, 3))
    stays = spark.createDataFrame(
        [(a, t, t, la, lo, n) for a, t, la, lo, n in rows], ST.STAY_SCHEMA
    )
    got = sorted((r.activity_id, r.place_activity_id, r.place_size) for r in ST.place_clusters(stays).collect())
    assert got == [(1, 1, 5), (2, 1, 5), (3, 1, 5), (4, 1, 5), (5, 1, 5), (9, 9, 1)]


def test_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    nodes = {x for e in edges for x in e}
    assert got == union_find(nodes, edges)


def test_co_location_components(spark, sf001):
    acts, pts = read_table(spark, sf001, "activities"), read_table(spark, sf001, "trackpoints")
    pairs = [(r.user_a, r.user_b) for r in SP.co_location_pairs(acts, pts).collect()]
    nodes = {x for e in pairs for x in e}
    comp = union_find(nodes, pairs)
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    want = sorted((n, comp[n], size[comp[n]]) for n in nodes)
    got = sorted(tuple(r) for r in P.co_location_components(spark, sf001).collect())
    assert got == want


def test_place_clusters_dense_random(spark):
    import datetime as dt
    import random

    # Made-up stays: 300 points scattered within a few hundred metres of three centres.
    rnd = random.Random(5)
    centres = [(39.90, 116.40), (39.905, 116.41), (40.2, 116.0)]
    rows = []
    for i in range(300):
        la, lo = centres[i % 3]
        rows.append((i + 1, dt.datetime(2008, 1, 1) + dt.timedelta(minutes=i), la + rnd.uniform(-0.002, 0.002), lo + rnd.uniform(-0.002, 0.002), 3))
    stays = spark.createDataFrame([(a, t, t, la, lo, n) for a, t, la, lo, n in rows], ST.STAY_SCHEMA)
    keys = [(a, t) for a, t, _, _, _ in rows]
    loc = {(a, t): (la, lo) for a, t, la, lo, _ in rows}
    edges = [(a, b) for i, a in enumerate(keys) for b in keys[i + 1 :] if hav_m(loc[a], loc[b]) <= 100.0]
    comp = union_find(keys, edges)
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    want = sorted((k[0], k[1], comp[k][0], comp[k][1], size[comp[k]]) for k in keys)
    got = sorted(tuple(r) for r in ST.place_clusters(stays).collect())
    assert got == want


@pytest.mark.parametrize("apart_m", [99, 101])
def test_crowded_cubes_are_not_compared_pairwise(spark, monkeypatch, apart_m):
    # made-up stays: two crowds of 900 spots each, nearest to each other at `apart_m`
    degree, side = 111194.92664, np.linspace(0, 20, 30)
    north, east = (x.ravel() for x in np.meshgrid(side, side))
    crowd = lambda shift: np.column_stack((40 + (shift + north) / degree, 116 + east / degree))
    table = pd.DataFrame(np.concatenate((crowd(0), crowd(20 + apart_m))), columns=["latitude", "longitude"])
    table.insert(0, "activity_id", np.arange(len(table)))
    stays = spark.createDataFrame(table).withColumn("arrive", F.lit("2008-01-01").cast("timestamp_ntz"))
    measured = []
    monkeypatch.setattr(ST, "DIRECT_PAIRS", 0)
    monkeypatch.setattr(ST, "cut_lineage", lambda df: measured.append((out := cut_lineage(df)).count()) or out)
    sizes = {tuple(r) for r in ST.place_clusters(stays).select("place_activity_id", "place_size").distinct().collect()}
    assert sizes == ({(0, 1800)} if apart_m < 100 else {(0, 900), (900, 900)})
    assert max(measured) < 20_000  # of 810,000 pairs


def test_stays_equal_a_search_from_every_fix():
    # made-up walks with rests, returns and repeated times
    def plain(lat, lon, seconds, dist_m, min_s):
        i, out = 0, []
        while i < len(lat):
            far = np.flatnonzero(ST._haversine_m(lat[i], lon[i], lat[i + 1 :], lon[i + 1 :]) > dist_m)
            j = i + 1 + int(far[0]) if len(far) else len(lat)
            stay = j - 1 > i and seconds[j - 1] - seconds[i] >= min_s
            out += [(i, j)] * int(stay)
            i = j if stay else i + 1
        return out

    rng, total = np.random.default_rng(3), 0
    for _ in range(200):
        n = int(rng.integers(1, 120))
        steps = rng.normal(0, 0.001, (2, n)) * (rng.random(n) < 0.4)
        lat, lon = 40 + steps[0].cumsum(), 116 + steps[1].cumsum()
        seconds = rng.integers(0, 300, n).cumsum()
        for min_s in (0, 600, 1200):
            found = ST.find_stays(lat, lon, seconds, 200.0, min_s)
            total += len(found)
            assert found == plain(lat, lon, seconds, 200.0, min_s)
    assert total > 500


def test_activities_may_span_batches():
    rows = pa.RecordBatch.from_pydict({"activity_id": [1, 1, 2, 3, 3, 3, 3, 3, 4]})
    for size in range(1, 10):
        parts = [t.column(0).to_pylist() for t in ST._whole_activities(rows.slice(k, size) for k in range(0, 9, size))]
        assert sum(parts, []) == rows.column(0).to_pylist()
        assert all(a[-1] < b[0] for a, b in zip(parts, parts[1:]))


def test_home_is_the_place_of_most_nights(spark):
    # made-up logs: two nights at one place, one at another, and long days at work
    from datetime import datetime, timedelta

    places = {"home": (40.0, 116.0), "friend": (40.1, 116.1), "work": (40.2, 116.2)}
    stays = [("home", 1, 23, 4), ("work", 2, 9, 8), ("friend", 2, 21, 3), ("home", 3, 5, 1), ("work", 4, 9, 8), ("work", 5, 9, 8)]
    rows = [
        (100 * k + m, 1, *places[place], datetime(2008, 5, day, hour) + timedelta(minutes=10 * m))
        for k, (place, day, hour, hours) in enumerate(stays)
        for m in range(6 * hours + 1)
    ]
    rows += [(9000 + m, 2, *places["work"], datetime(2008, 5, 1, 9) + timedelta(minutes=10 * m)) for m in range(20)]
    points = spark.createDataFrame(rows, "id long, activity_id long, latitude double, longitude double, date_time timestamp_ntz")
    logs = spark.createDataFrame([(1, "007"), (2, "008"), (3, None)], "id long, user_id string")
    (home,) = ST.user_home_place(logs, points).collect()
    assert (home.user_id, home.place_activity_id, home.place_arrive, home.night_stays) == ("007", 1, datetime(2008, 5, 1, 23), 2)
    assert abs(home.latitude - 40.0) < 1e-9 and abs(home.longitude - 116.0) < 1e-9
