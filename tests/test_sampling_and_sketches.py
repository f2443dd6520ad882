"""Reproducible sampling, approximate aggregates and the mode model's quality."""

import math

from pyspark.sql import functions as F
from geotrail.plans import models as M
from geotrail.plans import trajectories as TR
from geotrail.sources.tables import read_table


def test_approx_distinct_users_per_cell(spark, sf001):
    approx = {(r.cell_x, r.cell_y): (r.points, r.users_approx) for r in TR.approx_distinct_users_per_cell(spark, sf001).collect()}
    exact = {(r.cell_x, r.cell_y): (r.points, r.users) for r in TR.grid_visit_counts(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    good = 0
    for k, (p, u) in exact.items():
        ap, au = approx[k]
        assert ap == p
        assert abs(au - u) <= max(0.15 * u, 1)
        good += abs(au - u) <= (1 if u < 20 else 0.05 * u)
    assert good >= 0.95 * len(exact)


def _rank_ok(values, q, got, tol):
    values = sorted(values)
    n = len(values)
    target = q * n
    lo = sum(v < got for v in values)
    hi = sum(v <= got for v in values)
    return lo - tol * n - 1 <= target <= hi + tol * n + 1


def test_approx_duration_quantiles(spark, sf001):
    acts = read_table(spark, sf001, "activities").filter(
        F.col("start_date_time").isNotNull() & F.col("end_date_time").isNotNull() & F.col("transportation_mode").isNotNull()
    )
    per = {}
    for r in acts.select(F.lower("transportation_mode").alias("m"), F.timestamp_diff("SECOND", "start_date_time", "end_date_time").alias("s")).collect():
        per.setdefault(r.m, []).append(r.s)
    for r in TR.approx_duration_quantiles(spark, sf001).collect():
        vals = per[r.transportation_mode]
        assert r.activities == len(vals)
        for q, v in ((0.25, r.q25_s), (0.5, r.q50_s), (0.75, r.q75_s)):
            assert _rank_ok(vals, q, v, 0.01)


def test_mode_model_quality_on_holdout(spark, sf001):
    pred = M.predict_activity_mode(spark, sf001)
    acts = read_table(spark, sf001, "activities").select(F.col("id").alias("activity_id"), F.lower("transportation_mode").alias("label"))
    rows = pred.join(acts, "activity_id").collect()
    assert all(r.predicted_mode is not None for r in rows)
    assert {r.split for r in rows if r.label is None} <= {"unlabeled"}
    hold = [r for r in rows if r.split == "holdout"]
    assert hold and all(r.activity_id % 5 == 0 for r in hold)
    acc = sum(r.predicted_mode == r.label for r in hold) / len(hold)
    counts = {}
    for r in hold:
        counts[r.label] = counts.get(r.label, 0) + 1
    majority = max(counts.values()) / len(hold)
    assert acc >= 0.60 and acc >= majority + 0.2
