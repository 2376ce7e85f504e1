"""Sketch-based reports against exact answers."""

import math

from pyspark.sql import functions as F

from viewlog.plans import jobs

from .conftest import data_dir


def test_approx_distinct_people_within_two_percent(spark):
    d = data_dir("sf0.01")
    cl = jobs.crewlist(spark, d).where(F.col("crew_id").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in cl.groupBy("crew_type", "type")
             .agg(F.countDistinct("crew_id")).collect()}
    got = {(r.crew_type, r.type): r.people for r in jobs.approx_distinct_people(spark, d).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.02 * v


def test_approx_runtime_quantiles_rank_error(spark):
    d = data_dir("sf0.01")
    wl = jobs.watchlist(spark, d).where(F.col("runtime").isNotNull())
    values = {}
    for r in wl.select("type", "runtime").collect():
        values.setdefault(r.type, []).append(r.runtime)
    got = {r.type: r for r in jobs.approx_runtime_quantiles(spark, d).collect()}
    for t, vs in values.items():
        vs.sort()
        n = len(vs)
        for p, q in ((0.25, got[t].q25), (0.5, got[t].q50), (0.75, got[t].q75)):
            target = math.ceil(p * n)
            lo = vs.index(q) + 1
            hi = n - vs[::-1].index(q)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
