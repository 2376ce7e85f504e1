"""Reports without a SQL statement, against direct computations."""

import collections
import datetime

from viewlog.plans import jobs

from .conftest import data_dir


def test_companion_counts_by_hand(spark):
    d = data_dir("odd")
    i = jobs.Inputs(spark, d)
    want = collections.defaultdict(lambda: [0, 0, None, None])

    def add(names, kind, day):
        for n in {p.strip() for p in names.split(",")} - {""}:
            w = want[n]
            w[kind] += 1
            if day is not None:
                w[2] = day if w[2] is None else min(w[2], day)
                w[3] = day if w[3] is None else max(w[3], day)

    for r in i.raw("film_log").collect():
        if r.watched_with is not None:
            day = None
            if r.watch_date is not None:
                day = r.watch_date.astimezone(datetime.timezone.utc).date()
            add(r.watched_with, 0, day)
    for r in i.raw("series_log").collect():
        if r.watched_with is not None:
            add(r.watched_with, 1, r.start_date)
    got = {r.companion: [r.films, r.seasons, r.first_day, r.last_day]
           for r in jobs.companion_counts(spark, d).collect()}
    assert got == dict(want)


def test_new_faces_sum_to_people_seen(spark):
    d = data_dir("sf0.001")
    seen = jobs.people_first_seen(spark, d).where("first_seen IS NOT NULL").count()
    months = jobs.new_faces_by_month(spark, d).collect()
    assert sum(r.new_people for r in months) == seen
    assert all(r.month.day == 1 for r in months)
