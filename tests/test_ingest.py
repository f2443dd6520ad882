"""The Spark ingest must equal a plain-Python restatement of its rules."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from geotrail.plans import ingest as P
from geotrail.schemas import LANDING
from tests import brute_ingest as B


def _rows(table_dir, name):
    t = pq.read_table(os.path.join(table_dir, f"{name}.parquet")).to_pylist()
    return [(r["path"], r["body"], r["modified_at"]) for r in t]


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_ingest_matches_plain_python(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    acts, pts, rej = B.ingest(_rows(table_dir, "trajectory_files"), _rows(table_dir, "label_files"))
    got_acts = [tuple(r) for r in P.ingest_dataset(spark, table_dir).orderBy("id").collect()]
    assert got_acts == acts
    got_pts = [tuple(r) for r in P.ingest_trackpoints(spark, table_dir).orderBy("id").collect()]
    assert got_pts == pts
    key = lambda r: (r[0], r[1] is None, r[1] or 0, r[2])
    got_rej = sorted((tuple(r) for r in P.ingest_rejects(spark, table_dir).collect()), key=key)
    assert got_rej == sorted(rej, key=key)


# The file bodies below are made up for the test.
HEADER = "h1\nh2\nh3\nh4\nh5\nh6\n"
GOOD = HEADER + "39.00,116.0,0,10,0,2008-06-01,09:00:00\n39.01,116.0,0,-777,0,2008-06-01,09:05:59\n39.02,116.0,0,30.9,0,2008-06-01,09:11:59\n"
LABELS = "Start Time\tEnd Time\tTransportation Mode\n2008/06/01 09:00:00\t2008/06/01 09:11:59\twalk\n"


def _landing(spark, files):
    import datetime as dt

    t = dt.datetime(2012, 9, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([Row(path=p, body=b, modified_at=t) for p, b in files], LANDING)


CASES = [
    ("plain", GOOD, {}, [3], []),
    ("crlf", GOOD.replace("\n", "\r\n"), {}, [3], []),
    ("no final newline", GOOD.rstrip("\n"), {}, [3], []),
    ("unpadded first line", GOOD.replace("2008-06-01,09:00:00", "2008-6-1,9:0:0"), {}, [3], []),
    ("header only", HEADER, {}, [], [(0, "bad_bounds")]),
    ("trailing blank line", GOOD + "\n", {}, [], [(0, "bad_bounds")]),
    ("bad first date", GOOD.replace("2008-06-01,09:00:00", "2008-13-45,09:00:00"), {}, [], [(0, "bad_bounds")]),
    ("label one second late", GOOD, {"label": LABELS.replace("09:11:59\twalk", "09:12:00\twalk")}, [], [(0, "no_label")]),
    ("unknown user", GOOD, {"user": "999"}, [], [(0, "unknown_user")]),
    ("too long", GOOD, {"max_points": 2}, [], [(0, "too_long")]),
    ("bad middle date", GOOD.replace("2008-06-01,09:05:59", "2009-02-30,09:05:59"), {}, [2], [(2, "bad_timestamp")]),
    ("bad middle date and number", GOOD.replace("39.01,116.0,0,-777,0,2008-06-01,09:05:59", "39.9.1,116.0,0,-777,0,2008-06-01,25:61:00"), {}, [2], [(2, "bad_timestamp")]),
    ("eight fields", GOOD.replace("0,2008-06-01,09:05:59", "0,x,2008-06-01,09:05:59"), {}, [0], [(2, "bad_field_count")]),
    ("blank middle line", GOOD.replace("39.01,116.0,0,-777,0,2008-06-01,09:05:59", ""), {}, [0], [(2, "bad_field_count")]),
    ("bad latitude", GOOD.replace("39.01,", "abc,"), {}, [0], [(2, "bad_number")]),
    ("second label loses", GOOD, {"label": LABELS + "2008/06/01 09:00:00\t2008/06/01 09:11:59\tbus\n"}, [3], []),
]


def brute_point_cloud(rows, user):
    pat = B.re.compile(r"^[^/]+/Data/" + user + r"/Trajectory/[^/]+\.plt$")
    out = []
    for path, body in B.current(rows).items():
        if not pat.match(path):
            continue
        for no, line in enumerate(B.lines_of(body)[6:], 1):
            f = line.strip(B.WS).split(",")
            if len(f) < 4:
                continue
            a, b, c = (x.strip(B.WS) for x in (f[0], f[1], f[3]))
            if all(B.NUM.match(x) for x in (a, b, c)):
                out.append((path, no, float(b), float(a), float(c)))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_point_cloud_and_grid_match_plain_python(spark, request, folder):
    import math

    from geotrail.operators import landing_views as L

    table_dir = request.getfixturevalue(folder)
    rows = _rows(table_dir, "trajectory_files")
    users = sorted({B.TRAJ.match(p).group(2) for p, _, _ in rows if B.TRAJ.match(p)})
    for user in ["128", users[0]]:
        want = brute_point_cloud(rows, user)
        got = sorted(tuple(r) for r in P.user_point_cloud(spark, table_dir, user).collect())
        assert got == want
        cells = {}
        for _, _, lon, lat, alt in want:
            k = (math.floor(lon / 0.01), math.floor(lat / 0.01))
            n, s, c = cells.get(k, (0, 0.0, 0))
            cells[k] = (n + 1, s + (alt if alt > -777 else 0.0), c + (1 if alt > -777 else 0))
        grid = {(r.cell_x, r.cell_y): (r.points, r.avg_alt) for r in L.altitude_grid(P.user_point_cloud(spark, table_dir, user)).collect()}
        assert grid.keys() == cells.keys()
        for k, (n, s, c) in cells.items():
            assert grid[k][0] == n
            assert (grid[k][1] is None) if c == 0 else grid[k][1] == pytest.approx(s / c)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_summary_by_delivery_matches_plain_python(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    rows = _rows(table_dir, "trajectory_files")
    acts, _, rej = B.ingest(rows, _rows(table_dir, "label_files"))
    want = {}
    for path, _, _ in rows:
        d = path.split("/")[0]
        want.setdefault(d, {"landings": 0, "files": set()})
        want[d]["landings"] += 1
        want[d]["files"].add(path)
    got = {r.delivery: r for r in P.ingest_summary_by_delivery(spark, table_dir).collect()}
    assert set(got) == set(want)
    for d, w in want.items():
        g = got[d]
        assert (g.landings, g.files) == (w["landings"], len(w["files"]))
        scanned = {p for p in w["files"] if B.TRAJ.match(p)}
        assert g.scanned == len(scanned)
        mine = [a for a in acts if a[2].split("/")[0] == d]
        assert g.loaded == len(mine)
        assert g.files_without_points == sum(1 for a in mine if a[6] == 0)
        for reason in ("too_long", "bad_bounds", "no_label", "unknown_user"):
            assert getattr(g, reason) == sum(1 for p, n, r in rej if r == reason and n is None and p.split("/")[0] == d)


def test_append_new_deliveries_matches_plain_python(spark, sf001):
    from geotrail.plans import maintenance as PM

    acts, pts, _ = B.ingest(_rows(sf001, "trajectory_files"), _rows(sf001, "label_files"))
    stored = pq.read_table(os.path.join(sf001, "activities.parquet")).to_pylist()
    stored_pts = pq.read_table(os.path.join(sf001, "trackpoints.parquet")).to_pylist()
    keys = {(a["user_id"], a["start_date_time"], a["end_date_time"]) for a in stored}
    fresh = {}
    for a in acts:  # already in (user, path) order
        k = (a[1], a[4], a[5])
        if k not in keys and (k not in fresh or a[2] < fresh[k][2]):
            fresh[k] = a
    chosen = sorted(fresh.values(), key=lambda a: (a[1], a[2]))
    next_id = max(a["id"] for a in stored) + 1
    want = sorted((a["id"], a["user_id"], a["transportation_mode"], a["start_date_time"], a["end_date_time"]) for a in stored)
    counts = {}
    for p in stored_pts:
        counts[p["activity_id"]] = counts.get(p["activity_id"], 0) + 1
    want = [w + (counts.get(w[0], 0),) for w in want]
    for i, a in enumerate(chosen):
        want.append((next_id + i, a[1], a[3], a[4], a[5], a[6]))
    got = sorted(tuple(r) for r in PM.append_new_deliveries(spark, sf001).collect())
    assert got == sorted(want)
