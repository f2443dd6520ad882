"""Labels that meet single fixes, and the audit of labels, against plain Python."""

import pytest

from geotrail.functions.timecols import parse_wall_clock, wall_clock_from_text
from geotrail.operators import labels as LB
from geotrail.plans import ingest
from geotrail.sources.tables import read_table
from tests import brute_ingest as B


def landed(spark, table_dir):
    rows = lambda name: [(r.path, r.body, r.modified_at) for r in read_table(spark, table_dir, name).collect()]
    return rows("trajectory_files"), rows("label_files")


def label_lines(rows):
    """(path, delivery, user, number, start, end, mode) of every label line; times are None if it is malformed."""
    for path, body in sorted(B.current(rows).items()):
        if match := B.LABEL.match(path):
            for no, line in enumerate(B.lines_of(body)[1:], 1):
                parts = line.strip(B.WS).split("\t")
                start, end = (B.parse_time(p, B.LABEL_TIME) for p in parts[:2]) if len(parts) == 3 else (None, None)
                yield path, *match.groups(), no, *((start, end) if start and end else (None, None)), parts[-1].strip(B.WS)


def trajectories(rows):
    for path, body in B.current(rows).items():
        if match := B.TRAJ.match(path):
            yield path, *match.groups(), [line.strip(B.WS).split(",") for line in B.lines_of(body)[6:]]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_segments_equal_plain_python(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    files, labels = landed(spark, table_dir)
    labels = list(label_lines(labels))
    want = {}
    for path, delivery, user, lines in trajectories(files):
        own = [x for x in labels if x[1:3] == (delivery, user)]
        for fields in lines if B.KNOWN.match(user) else ():
            time = B.fix_time(fields)
            if time and len(fields) == 7 and all(B.number_ok(fields[k]) for k in (0, 1, 3)):
                label = next((x for x in own if x[4] and x[4] <= time <= x[5]), None)
                if label:
                    want.setdefault((path, label[3], user, label[6]), []).append(time)
    found = {tuple(r) for r in ingest.labeled_segments(spark, table_dir).collect()}
    assert found == {(*k, min(t), max(t), len(t)) for k, t in want.items()} and found


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_audit_equals_all_files_compared(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    assert_audit(spark, *landed(spark, table_dir), ingest.label_audit(spark, table_dir))


def assert_audit(spark, files, labels, result):
    bounds = []
    for path, delivery, user, lines in trajectories(files):
        ends = [B.fix_time(lines[k]) for k in (0, -1)] if lines else [None]
        if all(ends):
            bounds.append((delivery, user, path, *ends))
    want, seen = set(), set()
    for path, delivery, user, no, start, end, _ in label_lines(labels):
        if not start:
            want.add((path, no, "malformed", None, None))
            continue
        off = lambda b: int(abs((b[3] - start).total_seconds()) + abs((b[4] - end).total_seconds()))
        best = min(((off(b), b[2]) for b in bounds if b[:2] == (delivery, user)), default=(None, None))
        status = "repeated" if (path, start, end) in seen else "exact" if best[0] == 0 else "unmatched"
        seen.add((path, start, end))
        want.add((path, no, status, best[1], best[0]))
    assert {tuple(r) for r in result.collect()} == want


def test_without_files_labels_have_no_nearest_one(spark, sf0001):
    files, labels = (read_table(spark, sf0001, n) for n in ("trajectory_files", "label_files"))
    assert LB.label_audit(files.limit(0), labels).filter("trajectory_path IS NOT NULL OR status = 'exact'").count() == 0
    assert LB.label_audit(files, labels.limit(0)).count() == 0


def test_times_of_fixes_need_valid_parts(spark):
    texts = ["2008-1-2 3:4:5", "2008-02-30 10:00:00", "2008-02-29 23:59:59", "2008-01-01 10:00:60", "2008-01-01 24:00:00", "0000-01-01 00:00:00", "2008-01-01 10:00", "2008-01-01T10:00:00", "12008-01-01 10:00:00", "2008-01-01 10:00:00.5", "x", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select(wall_clock_from_text("t").cast("string").alias("a"), parse_wall_clock("t").cast("string").alias("b")).collect()
    assert [r.a for r in found] == [r.b for r in found] and sum(r.a is not None for r in found) == 3
