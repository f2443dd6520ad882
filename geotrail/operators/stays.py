"""Stay points within activities, and places formed by nearby stay points.

Stay detection scans an activity's fixes in order and jumps past each stay
found, a sequential rule that no window expresses; it runs on numpy arrays,
one activity after another in partitions ordered by activity. Activities are
single trips, so each is small. Places link stay points at most `link_m` apart; linking uses a 3-D
grid of cubes so that only neighbouring cubes are compared, and stay points
in one cube (all within `link_m` of each other) collapse to one node first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.functions.geo import EARTH_RADIUS_KM, haversine_km
from geotrail.operators.graph import connected_components
from geotrail.session import cut_lineage

AXES = ("ux", "uy", "uz")
DIRECT_PAIRS = 1_000_000
DEEPEST = 12  # cells of some micrometres

STAY_SCHEMA = (
    "activity_id long, arrive timestamp_ntz, leave timestamp_ntz, latitude double, longitude double, points long"
)


def _haversine_m(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin(np.radians(lat2 - lat1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    a = np.clip(a, 0.0, 1.0)
    return EARTH_RADIUS_KM * (2 * np.arctan2(np.sqrt(a), np.sqrt(1 - a))) * 1000.0


def find_stays(lat: np.ndarray, lon: np.ndarray, seconds: np.ndarray, dist_m: float, min_s: float) -> list[tuple[int, int]]:
    """(first, behind the last) of each stay in a sequence of fixes.

    `seconds` never decreases. A stay can begin only at a fix from which the traveller is still, or
    again, near after `min_s`; from there, the search for the first fix that is too far away goes
    forward in growing blocks.
    """
    n, i, out = len(lat), 0, []
    later = np.maximum(np.searchsorted(seconds, seconds + min_s), np.arange(1, n + 1))
    starts = np.flatnonzero(later < n)
    back = later[starts]
    # a little more than dist_m, since the exact test below may round otherwise
    starts = starts[~(_haversine_m(lat[starts], lon[starts], lat[back], lon[back]) > dist_m + 0.001)]
    for start in starts.tolist():
        if start < i:
            continue
        i = start
        j, size = i + 1, 16
        while j < n:
            far = np.flatnonzero(_haversine_m(lat[i], lon[i], lat[j : j + size], lon[j : j + size]) > dist_m)
            if len(far):
                j += int(far[0])
                break
            j, size = min(n, j + size), size * 2
        if j - 1 > i and seconds[j - 1] - seconds[i] >= min_s:
            out.append((i, j))
            i = j
    return out


def _in_order(pdf: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """Fixes by time and id, with latitudes, longitudes and seconds."""
    pdf = pdf.sort_values(["date_time", "id"], kind="mergesort")
    return pdf, pdf["latitude"].to_numpy(float), pdf["longitude"].to_numpy(float), pdf["date_time"].to_numpy("datetime64[s]").astype("int64")


def _whole_activities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of complete activities from batches that are ordered by activity."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("activity_id").to_numpy()
        if held and ids[-1] == last:
            held.append(batch)
            continue
        begin, last = int(np.searchsorted(ids, ids[-1])), ids[-1]
        if held or begin:
            yield pa.Table.from_batches([*held, batch.slice(0, begin)])
        held = [batch.slice(begin)]
    if held:
        yield pa.Table.from_batches(held)


def _stays(dist_m: float, min_s: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fixes in _whole_activities(batches):
            ids, times = (fixes.column(c).to_numpy() for c in ("activity_id", "date_time"))
            lat, lon = (fixes.column(c).to_numpy().astype(float) for c in ("latitude", "longitude"))
            seconds = times.astype("datetime64[s]").astype("int64")
            bounds = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
            found = [(k + a, k + b) for k, end in zip(bounds, bounds[1:]) for a, b in find_stays(lat[k:end], lon[k:end], seconds[k:end], dist_m, min_s)]
            first, behind = np.array(found, np.int64).reshape(-1, 2).T
            centre = [pa.array([float(x[a:b].mean()) for a, b in found], pa.float64()) for x in (lat, lon)]
            columns = [pa.array(ids[first].astype(np.int64)), pa.array(times[first]), pa.array(times[behind - 1]), *centre, pa.array(behind - first)]
            yield pa.RecordBatch.from_arrays(columns, ["activity_id", "arrive", "leave", "latitude", "longitude", "points"])

    return run


def _usable(points: DataFrame) -> DataFrame:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in ("activity_id", "latitude", "longitude", "date_time"))
    return points.filter(complete).select("id", "activity_id", "latitude", "longitude", "date_time")


def stay_points(trackpoints: DataFrame, dist_m: float = 200.0, min_s: int = 1200) -> DataFrame:
    """Places where a traveller stayed within `dist_m` metres for at least `min_s` seconds."""
    ordered = _usable(trackpoints).repartition("activity_id").sortWithinPartitions("activity_id", "date_time", "id")
    return ordered.mapInArrow(_stays(dist_m, min_s), STAY_SCHEMA)


DIARY_SCHEMA = (
    "activity_id long, episode_no int, kind string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "distance_km double, latitude double, longitude double"
)


def _episodes(pdf: pd.DataFrame, dist_m: float, min_s: float) -> pd.DataFrame:
    pdf, lat, lon, seconds = _in_order(pdf)
    times, last = pdf["date_time"].to_numpy(), len(pdf) - 1
    path = np.concatenate(([0.0], np.cumsum(_haversine_m(lat[:-1], lon[:-1], lat[1:], lon[1:]) / 1000.0)))
    episodes, at = [], 0
    for a, b in find_stays(lat, lon, seconds, dist_m, min_s):
        if a > at:
            episodes.append(("move", at, a, None, None))
        episodes.append(("stay", a, b - 1, float(lat[a:b].mean()), float(lon[a:b].mean())))
        at = b - 1
    if at < last or not episodes:
        episodes.append(("move", at, last, None, None))
    rows = [
        (int(pdf["activity_id"].iloc[0]), no, kind, times[a], times[b], float(path[b] - path[a]), y, x)
        for no, (kind, a, b, y, x) in enumerate(episodes, 1)
    ]
    return pd.DataFrame(rows, columns=["activity_id", "episode_no", "kind", "start_time", "end_time", "distance_km", "latitude", "longitude"])


def travel_diary(logs: DataFrame, points: DataFrame, dist_m: float = 200.0, min_s: int = 1200) -> DataFrame:
    """The alternating stays and moves of each log, without gaps: an episode starts where the last one ended.

    `logs` has id and user_id, `points` the fixes with their log as activity_id. A log whose fixes
    hold no stay is one move; a log without usable fixes has no row.
    """
    episodes = _usable(points).groupBy("activity_id").applyInPandas(lambda pdf: _episodes(pdf, dist_m, min_s), DIARY_SCHEMA)
    return episodes.join(logs.select(F.col("id").alias("activity_id"), "user_id"), "activity_id").select(
        "activity_id", "episode_no", "user_id", "kind", "start_time", "end_time", "distance_km", "latitude", "longitude"
    )


def _unit_xyz(lat, lon):
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def _apart2(a: str, b: str):
    """Squared distance between the bounding boxes of two cells, in cube sides."""
    gap = lambda u: F.greatest(F.lit(0.0), F.col(f"{b}.low_{u}") - F.col(f"{a}.high_{u}"), F.col(f"{a}.low_{u}") - F.col(f"{b}.high_{u}"))
    return sum(gap(u) * gap(u) for u in AXES)


def _cell(level: int):
    """The cell of a spot when each side of a cube is cut into 4**level parts."""
    return F.struct(*(F.floor(F.col(u) * float(4**level)).alias(u) for u in AXES))


def _within_m(a: str, b: str, link_m: float):
    return haversine_km(f"{a}.latitude", f"{a}.longitude", f"{b}.latitude", f"{b}.longitude") * 1000.0 <= F.lit(link_m)


def linked_cubes(spots: DataFrame, link_m: float, side_km: float) -> DataFrame:
    """(src, dst): pairs of cubes that hold two spots at most `link_m` apart.

    `spots` has latitude, longitude and the coordinates AXES in cube sides. Two crowded cubes
    aren't compared spot by spot: one spot of each decides most pairs, and bounding boxes rule out
    others. Cubes still undecided are cut into smaller cells, and only cells that may hold a link go
    on, until few enough pairs of spots are left to measure them all.
    """
    reach2 = (link_m / 1000.0 / side_km) ** 2 * (1 + 1e-6)  # chords are never longer than arcs
    most, level = max(DIRECT_PAIRS, spots.count()), 0

    def cells():
        bounds = [f(u).alias(f"{name}_{u}") for u in AXES for f, name in ((F.min, "low"), (F.max, "high"))]
        spot = F.min(F.struct("latitude", "longitude")).alias("spot")
        found = spots.groupBy(_cell(level).alias("cell")).agg(*bounds, spot, F.count("*").cast("double").alias("n"))
        return found.select(F.struct("*").alias("c"))

    def judged(pairs: DataFrame) -> DataFrame:
        linked = _within_m("a.spot", "b.spot", link_m)
        return cut_lineage(
            pairs.filter(_apart2("a", "b") <= reach2)
            .select("src", "dst", F.col("a.cell").alias("a"), F.col("b.cell").alias("b"), (F.col("a.n") * F.col("b.n")).alias("pairs"), linked.alias("linked"))
            .filter("linked OR pairs > 1")
        )

    offsets = [(a, b, c) for a in range(-2, 3) for b in range(-2, 3) for c in range(-2, 3) if (a, b, c) > (0, 0, 0)]
    ahead = F.explode(F.array(*(F.struct(*((F.col(f"c.cell.{u}") + k).alias(u) for u, k in zip(AXES, o))) for o in offsets)))
    near = cells().select(F.col("c").alias("a"), ahead.alias("dst")).join(cells().select(F.col("c").alias("b"), F.col("c.cell").alias("dst")), "dst")
    pairs = judged(near.select(F.col("a.cell").alias("src"), "dst", "a", "b"))
    links = pairs.filter("linked").select("src", "dst")
    while True:
        undecided = pairs.filter("NOT linked").join(pairs.filter("linked").select("src", "dst").distinct(), ["src", "dst"], "left_anti")
        if (undecided.agg(F.sum("pairs")).first()[0] or 0) <= most or level == DEEPEST:
            break
        level += 1
        whole = F.struct(*(F.shiftright(F.col(f"c.cell.{u}"), 2).alias(u) for u in AXES))
        parts = lambda side: cells().select(whole.alias(f"in_{side}"), F.col("c").alias(side))
        pairs = judged(
            undecided.select("src", "dst", F.col("a").alias("in_a"), F.col("b").alias("in_b")).join(parts("a"), "in_a").join(parts("b"), "in_b")
        )
        links = links.unionByName(pairs.filter("linked").select("src", "dst"))
    each = lambda side: spots.select(_cell(level).alias(side), F.struct("latitude", "longitude").alias(f"at_{side}"))
    measured = undecided.join(each("a"), "a").join(each("b"), "b").filter(_within_m("at_a", "at_b", link_m))
    return links.unionByName(measured.select("src", "dst")).distinct()


def place_clusters(stays: DataFrame, link_m: float = 100.0) -> DataFrame:
    """Connected groups of stay points linked by chains of distances of at most `link_m`.

    Stay points go into cubes of side link_m/sqrt(3) on the sphere's 3-D
    chord space: two points in one cube are always within `link_m`, so each
    cube is one node. Chord length never exceeds arc length, so any linked
    pair lies at most two cubes apart on each axis; only those cube pairs are
    tested, with the exact great-circle distance. `stays` is read several times.
    """
    side_km = link_m / 1000.0 / math.sqrt(3.0) * 0.999
    r = F.lit(EARTH_RADIUS_KM / side_km)
    # Coordinates in units of the cube side: cube (x, y, z) spans [x, x + 1) on each axis.
    units = [(c * r).alias(u) for u, c in zip(AXES, _unit_xyz(F.col("latitude"), F.col("longitude")))]
    spots = cut_lineage(stays.select("latitude", "longitude").distinct().select("*", *units))
    s = stays.select("activity_id", "arrive", *units).select("activity_id", "arrive", F.concat_ws(":", *(F.floor(u) for u in AXES)).alias("cube"))
    cubes = cut_lineage(s.groupBy("cube").agg(F.min(F.struct("activity_id", "arrive")).alias("first"), F.count("*").alias("stays")))
    links = linked_cubes(spots, link_m, side_km).select(*(F.concat_ws(":", *(f"{c}.{u}" for u in AXES)).alias(c) for c in ("src", "dst")))
    comp = connected_components(links.unionByName(cubes.select(F.col("cube").alias("src"), F.col("cube").alias("dst"))))
    placed = cut_lineage(cubes.join(comp.withColumnRenamed("node", "cube"), "cube"))
    named = placed.groupBy("component").agg(F.min("first").alias("first"), F.sum("stays").alias("place_size"))
    return s.join(placed.select("cube", "component").join(named, "component"), "cube").select(
        "activity_id",
        "arrive",
        F.col("first.activity_id").alias("place_activity_id"),
        F.col("first.arrive").alias("place_arrive"),
        "place_size",
    )


def user_home_place(logs: DataFrame, points: DataFrame) -> DataFrame:
    """Each user's home: the place with most of their stays at night (22:00 to 06:00).

    `logs` has id and user_id, `points` the fixes with their log as activity_id. Places are
    formed from the stays of all users and named by their first stay; ties go to the smaller
    name. Users without a stay at night have no row.
    """
    stays = cut_lineage(stay_points(points))
    by_day = F.hour("arrive").between(6, 21) & F.hour("leave").between(6, 21) & (F.to_date("arrive") == F.to_date("leave"))
    nights = stays.filter(~by_day).join(
        logs.filter(F.col("user_id").isNotNull()).select(F.col("id").alias("activity_id"), "user_id"), "activity_id"
    )
    places = place_clusters(stays).select("activity_id", "arrive", "place_activity_id", "place_arrive")
    counts = (
        nights.join(places, ["activity_id", "arrive"])
        .groupBy("user_id", "place_activity_id", "place_arrive")
        .agg(F.count(F.lit(1)).alias("night_stays"), F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    )
    row = F.struct("place_activity_id", "place_arrive", "night_stays", "latitude", "longitude")
    best = F.min_by(row, F.struct(-F.col("night_stays"), "place_activity_id", "place_arrive"))
    return counts.groupBy("user_id").agg(best.alias("home")).select("user_id", "home.*")
