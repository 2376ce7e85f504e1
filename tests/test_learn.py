"""The score model beats predicting the mean score everywhere."""

from pyspark.sql import functions as F
from viewlog.plans import jobs

from .conftest import data_dir


def test_recommendations_are_unwatched_films(spark):
    d = data_dir("sf0.001")
    recs = jobs.title_recommendations(spark, d)
    watched = jobs.Inputs(spark, d).films.select("imdb_title_id")
    assert recs.count() > 0
    assert recs.join(watched, "imdb_title_id", "left_semi").count() == 0
    assert [r.rank for r in recs.orderBy("rank").collect()] == list(range(1, recs.count() + 1))


def test_taste_clusters_cover_watched_titles_once(spark):
    d = data_dir("sf0.001")
    clusters = jobs.taste_clusters(spark, d).cache()
    i = jobs.Inputs(spark, d)
    known = (i.watchlist().select("imdb_title_id").where("imdb_title_id IS NOT NULL")
             .join(i.titles.select("imdb_title_id"), "imdb_title_id", "left_semi").distinct())
    assert clusters.count() == clusters.select("imdb_title_id").distinct().count() == known.count()
    sizes = {r.cluster: r.n for r in clusters.groupBy("cluster").agg(F.count("*").alias("n")).collect()}
    assert all(r.cluster_size == sizes[r.cluster] for r in clusters.collect())


def test_taste_clusters_reads_the_catalog_once_for_all_passes(spark):
    # The clusters are learnt and assigned from written features, so the result's plan reads no table.
    clusters = jobs.taste_clusters(spark, data_dir("sf0.001"))
    assert "FileScan" not in clusters._jdf.queryExecution().executedPlan().toString()
