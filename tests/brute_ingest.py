"""A plain-Python restatement of the ingest rules, used to check the Spark job.

It walks every landed body row by row, exactly as the rules read, with no
Spark involved. Only suitable for small tables.
"""

from __future__ import annotations

import datetime as dt
import math
import re

TRAJ = re.compile(r"^([^/]+)/Data/([^/]+)/Trajectory/[^/]+\.plt$")
LABEL = re.compile(r"^([^/]+)/Data/([^/]+)/labels\.txt$")
KNOWN = re.compile(r"^(0[0-9]{2}|1[0-7][0-9]|18[01])$")
NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
FIX_TIME = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})$")
LABEL_TIME = re.compile(r"^(\d{4})/(\d{1,2})/(\d{1,2})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})$")
WS = " \t\n\r\x0b\x0c"


def current(rows):
    best = {}
    for path, body, mod in rows:
        key = (mod, body)
        if path not in best or key > best[path]:
            best[path] = key
    return {p: b for p, (m, b) in best.items()}


def lines_of(body):
    body = re.sub(r"(\r\n|\r|\n)\Z", "", body, count=1)
    return re.split(r"\r\n|\r|\n", body)


def parse_time(text, pat):
    m = pat.match(text or "")
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def fix_time(fields):
    if len(fields) < 7:
        return None
    return parse_time(fields[5].strip(WS) + " " + fields[6].strip(WS), FIX_TIME)


def number_ok(t):
    t = t.strip(WS)
    if not NUM.match(t):
        return False
    v = float(t)
    return math.isfinite(v)


def ingest(trajectory_rows, label_rows, max_points=2500):
    labels = {}
    for path, body in sorted(current(label_rows).items()):
        m = LABEL.match(path)
        if not m:
            continue
        ls = lines_of(body)[1:]
        for no, line in enumerate(ls, 1):
            parts = line.strip(WS).split("\t")
            assert len(parts) == 3
            s, e = parse_time(parts[0], LABEL_TIME), parse_time(parts[1], LABEL_TIME)
            assert s is not None and e is not None
            labels.setdefault((m.group(1), m.group(2), s, e), parts[2].strip(WS))
    kept, rejects = [], []
    for path, body in current(trajectory_rows).items():
        m = TRAJ.match(path)
        if not m:
            continue
        d, u = m.groups()
        data = lines_of(body)[6:]
        start = fix_time(data[0].strip(WS).split(",")) if data else None
        end = fix_time(data[-1].strip(WS).split(",")) if data else None
        if len(data) > max_points:
            rejects.append((path, None, "too_long"))
            continue
        if start is None or end is None:
            rejects.append((path, None, "bad_bounds"))
            continue
        mode = labels.get((d, u, start, end))
        if mode is None:
            rejects.append((path, None, "no_label"))
            continue
        if not KNOWN.match(u):
            rejects.append((path, None, "unknown_user"))
            continue
        fields = [line.strip(WS).split(",") for line in data]
        bad_fc = next((i for i, f in enumerate(fields, 1) if len(f) != 7), None)
        pts = []
        if bad_fc is not None:
            rejects.append((path, bad_fc, "bad_field_count"))
        else:
            skipped = [i for i, f in enumerate(fields, 1) if fix_time(f) is None]
            for i in skipped:
                rejects.append((path, i, "bad_timestamp"))
            bad_num = None
            for i, f in enumerate(fields, 1):
                t = fix_time(f)
                if t is None:
                    continue
                ok = number_ok(f[0]) and number_ok(f[1]) and number_ok(f[3])
                if ok:
                    alt = float(f[3].strip(WS))
                    ok = -(2**31) - 1 < alt < 2**31
                if not ok:
                    bad_num = i
                    break
                pts.append((float(f[0].strip(WS)), float(f[1].strip(WS)), int(alt), t))
            if bad_num is not None:
                pts = []
                rejects.append((path, bad_num, "bad_number"))
        kept.append((u, path, mode, start, end, pts))
    kept.sort(key=lambda r: (r[0], r[1]))
    activities, points = [], []
    pid = 1
    for aid, (u, path, mode, s, e, pts) in enumerate(kept, 1):
        activities.append((aid, u, path, mode, s, e, len(pts)))
        for lat, lon, alt, t in pts:
            points.append((pid, aid, lat, lon, alt, t))
            pid += 1
    return activities, points, rejects
