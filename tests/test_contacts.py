"""Contact tracing against a plain walk through all windows in order of time."""

import math
import os
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from geotrail.operators.contacts import trace_contacts
from geotrail.plans import places as P

EPOCH = datetime(1970, 1, 1)
KIND = "cx long, cy long, win long, user_id string"


def walk(presence, start, since=None):
    """{user: (window, exposed by)} for rows of (cell x, cell y, window, user)."""
    meetings = {}
    for x, y, win, user in presence:
        if since is None or EPOCH + timedelta(seconds=600 * win) >= since:
            meetings.setdefault(win, {}).setdefault((x, y), set()).add(user)
    exposed, found = {start}, {}
    for win in sorted(meetings):
        new = {}
        for users in meetings[win].values():
            by = min(users & exposed, default=None)
            for user in users - exposed if by is not None else ():
                new[user] = min(by, new.get(user, by))
        exposed |= new.keys()
        found |= {user: (win, by) for user, by in new.items()}
    return found


def as_found(df, window_s=600):
    return {r.user_id: ((r.exposed_at - EPOCH) // timedelta(seconds=window_s), r.exposed_by) for r in df.collect()}


def stored_presence(folder, cell, window_s):
    read = lambda name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    for owners, points, key in (("activities", "trackpoints", "activity_id"), ("day_logs", "day_log_points", "log_id")):
        user = {r["id"]: r["user_id"] for r in read(owners)}
        for r in read(points):
            if None not in (r["latitude"], r["longitude"], r["date_time"], user.get(r[key])):
                yield math.floor(r["longitude"] / cell), math.floor(r["latitude"] / cell), (r["date_time"] - EPOCH) // timedelta(seconds=window_s), user[r[key]]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exposures_of_stored_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    # few travellers of the small tables come close to each other, so cells and windows are wide
    presence = set(stored_presence(path, 0.1, 86400))
    reach, start = max((len(walk(presence, user)), user) for user in {user for *_, user in presence})
    assert reach > 1
    assert as_found(P.trace_contacts(spark, path, start, cell=0.1, window_s=86400), 86400) == walk(presence, start)


def test_exposures_travel_forward_only(spark):
    # made-up meetings of 40 users in few cells, so that chains are long and windows crowded
    rnd = random.Random(4)
    rows = [(rnd.randrange(12), 0, rnd.randrange(25), f"{rnd.randrange(40):03}") for _ in range(260)]
    df = spark.createDataFrame(rows + rows[:9], KIND)
    for since in (None, EPOCH + timedelta(minutes=55)):
        want = walk(rows, "007", since)
        assert as_found(trace_contacts(df, "007", since)) == want
        assert len({by for _, by in want.values()}) > 3


def test_nobody_is_exposed_within_one_window(spark):
    rows = [(0, 0, 5, "a"), (0, 0, 5, "b"), (1, 0, 5, "b"), (1, 0, 5, "c"), (2, 0, 4, "b"), (2, 0, 4, "d")]
    df = spark.createDataFrame(rows, KIND)
    assert as_found(trace_contacts(df, "a")) == {"b": (5, "a")}
    assert trace_contacts(df, "unknown").count() == 0
    assert trace_contacts(df.limit(0), "a").count() == 0
