"""Publishing jobs write whole tables and replace them on a rerun."""

import tempfile

from viewlog.plans import jobs, pipeline

from .conftest import bag, data_dir


def test_refresh_publishes_both_tables_and_reruns_cleanly(spark):
    d = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="viewlog-pub-")
    first = dict(pipeline.refresh_watch_tables(spark, d, out).collect())
    again = dict(pipeline.refresh_watch_tables(spark, d, out).collect())
    assert first == again
    assert first["watchlist"] == jobs.watchlist(spark, d).count()
    assert first["crewlist"] == jobs.crewlist(spark, d).count()
    assert bag(spark.read.parquet(out + "/watchlist").collect()) == bag(jobs.Inputs(spark, d).watchlist().collect())
    assert bag(spark.read.parquet(out + "/crewlist").collect()) == bag(jobs.crewlist(spark, d).collect())


def test_a_result_survives_the_next_publication(spark):
    earlier = jobs.watchlist(spark, data_dir("sf0.001"))
    n = earlier.count()
    jobs.watchlist(spark, data_dir("odd"))
    assert earlier.count() == n


def test_catalog_staging_counts_match_cleaned_tables(spark):
    d = data_dir("odd")
    out = tempfile.mkdtemp(prefix="viewlog-stage-")
    counts = dict(pipeline.catalog_staging(spark, d, out).collect())
    i = jobs.Inputs(spark, d)
    assert counts == {"titles": i.titles.count(), "episodes": i.episodes.count(),
                      "ratings": i.ratings.count(), "crew": i.crew.count(), "cast": i.cast.count(),
                      "people": i.people.count()}


def test_quarantine_table_holds_failing_rows(spark):
    d = data_dir("odd")
    out = tempfile.mkdtemp(prefix="viewlog-q-")
    q = pipeline.log_quarantine(spark, d, out)
    assert q.count() > 0
    assert all(r.reasons == sorted(set(r.reasons)) and r.reasons for r in q.collect())


def test_staged_catalog_gives_the_same_watchlist(spark):
    d = data_dir("odd")
    out = tempfile.mkdtemp(prefix="viewlog-stage-")
    pipeline.catalog_staging(spark, d, out)
    staged = jobs.Inputs(spark, d, staged_dir=out + "/catalog")
    assert bag(staged.watchlist().collect()) == bag(jobs.watchlist(spark, d).collect())
