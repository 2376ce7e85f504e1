"""Streamed tables equal the batch tables once every log row has arrived."""

import os
import tempfile

from viewlog import streaming
from viewlog.plans import jobs

from .conftest import bag, data_dir


def _split_logs(spark, src):
    """A copy of ``src`` whose logs are folders of several appended parts."""
    d = tempfile.mkdtemp(prefix="viewlog-stream-in-")
    for f in os.listdir(src):
        if f.endswith(".parquet") and f not in ("film_log.parquet", "series_log.parquet"):
            os.symlink(os.path.join(src, f), os.path.join(d, f))
    for name in ("film_log", "series_log"):
        spark.read.parquet(os.path.join(src, name + ".parquet")).repartition(3).write.parquet(
            os.path.join(d, name + ".parquet"))
    return d


def test_watchlist_stream_equals_batch(spark):
    src = data_dir("odd")
    d = _split_logs(spark, src)
    out = tempfile.mkdtemp(prefix="viewlog-stream-out-")
    got = streaming.watchlist_stream(spark, d, out)
    assert bag(got.collect()) == bag(jobs.watchlist(spark, src).collect())
    again = streaming.watchlist_stream(spark, d, out)
    assert again.count() == got.count()


def test_daily_minutes_stream_equals_batch(spark):
    src = data_dir("odd")
    out = tempfile.mkdtemp(prefix="viewlog-stream-out-")
    got = {r.watch_date: (r.films, r.minutes) for r in streaming.daily_minutes_stream(spark, src, out).collect()}
    films = jobs.enrich_films(spark, src)
    i = jobs.Inputs(spark, src)
    want = {}
    for r in i.films.collect():
        if r.watch_date is not None:
            f, m = want.get(r.watch_date, (0, 0))
            want[r.watch_date] = (f + 1, m)
    for r in films.collect():
        if r.watch_date is not None and r.runtime is not None:
            f, m = want[r.watch_date]
            want[r.watch_date] = (f, m + r.runtime)
    assert got == want


def test_crewlist_stream_equals_batch(spark):
    src = data_dir("odd")
    d = _split_logs(spark, src)
    out = tempfile.mkdtemp(prefix="viewlog-stream-out-")
    got = streaming.crewlist_stream(spark, d, out)
    assert bag(got.collect()) == bag(jobs.crewlist(spark, src).collect())


def test_stream_with_no_rows_yet(spark):
    src = data_dir("odd")
    d = tempfile.mkdtemp(prefix="viewlog-stream-empty-")
    for f in os.listdir(src):
        if f.endswith(".parquet") and f not in ("film_log.parquet", "series_log.parquet"):
            os.symlink(os.path.join(src, f), os.path.join(d, f))
    for name in ("film_log", "series_log"):
        spark.read.parquet(os.path.join(src, name + ".parquet")).limit(0).write.parquet(
            os.path.join(d, name + ".parquet"))
    out = tempfile.mkdtemp(prefix="viewlog-stream-out-")
    assert streaming.watchlist_stream(spark, d, out).count() == 0
