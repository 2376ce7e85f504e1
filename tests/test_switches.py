"""The opt-in corrections change only what they say."""

import datetime

from pyspark.sql import functions as F

from viewlog.operators import credits, watch

START = datetime.date(2020, 1, 1)


def _series(spark, rows):
    return spark.createDataFrame(rows, "type string, watched_season_id bigint, start_date date, end_date date, "
                                       "watch_duration_days int, name string, season int, latest_episode int, "
                                       "imdb_title_id string")


def _episodes(spark, rows):
    return spark.createDataFrame(rows, "imdb_episode_id string, imdb_title_id string, imdb_season int, "
                                       "imdb_episode_number int")


def test_skip_nulls_and_single_item(spark):
    series = _series(spark, [("Series", 1, START, START, 0, "s", 1, None, "tt1"),
                             ("Series", 2, START, datetime.date(2020, 1, 9), 8, "s", 2, 1, "tt1")])
    eps = _episodes(spark, [("e1", "tt1", 1, 1), ("e2", "tt1", 1, None), ("e3", "tt1", 2, 1), ("e4", "tt1", 2, 2)])
    strict = {r.imdb_episode_id: r.season_length for r in watch.expand_seasons(series, eps).collect()}
    loose = {r.imdb_episode_id: r.season_length for r in watch.expand_seasons(series, eps, skip_nulls=True).collect()}
    assert strict == {"e1": None, "e2": None, "e3": 1}
    assert loose == {"e1": 1, "e2": 1, "e3": 1}
    dates = {r.imdb_episode_id: r.watch_date for r in watch.episode_watch_dates(series, eps).collect()}
    start = {r.imdb_episode_id: r.watch_date
             for r in watch.episode_watch_dates(series, eps, single_item="start").collect()}
    assert dates["e3"] is None and start["e3"] == START


def test_floor_rounding(spark):
    series = _series(spark, [("Series", 1, START, datetime.date(2020, 1, 6), 5, "s", 1, None, "tt1")])
    eps = _episodes(spark, [(f"e{i}", "tt1", 1, i) for i in range(1, 5)])
    half = {r.imdb_episode_id: r.watch_date for r in watch.episode_watch_dates(series, eps).collect()}
    floor = {r.imdb_episode_id: r.watch_date
             for r in watch.episode_watch_dates(series, eps, rounding="floor").collect()}
    # Offsets 5/3 = 1.67 and 10/3 = 3.33: half-even gives 2 and 3, floor gives 1 and 3.
    assert half["e2"] == datetime.date(2020, 1, 3) and floor["e2"] == datetime.date(2020, 1, 2)
    assert half["e3"] == floor["e3"] == datetime.date(2020, 1, 4)


def test_drop_unknown_fill_director_and_null_url(spark):
    crew = spark.createDataFrame([("tt1", "\\N", "nm1,nm2,"), ("tt2", None, "nm3")],
                                 "imdb_id string, director_ids string, writer_ids string")
    people = spark.createDataFrame([("nm1", "One")], "crew_id string, crew_name string")
    films = spark.createDataFrame(
        [("Film", START, "a", 3, True, False, 2000, 90, "Drama", 7.0, "tt1"),
         ("Film", START, "b", 3, True, False, 2000, 90, "Drama", 7.0, "tt2"),
         ("Film", START, "c", 3, True, False, 2000, 90, "Drama", 7.0, None)],
        "type string, watch_date date, name string, my_rating int, cinema_flag boolean, first_watch_flag boolean, "
        "release_year int, runtime int, genres string, imdb_rating double, imdb_title_id string")
    empty = films.limit(0).select("type", "watch_date", "name", "release_year", "runtime", "genres", "imdb_rating",
                                  F.lit(None).cast("int").alias("season"),
                                  F.lit(None).cast("int").alias("episode_number"), "imdb_title_id",
                                  F.lit(None).cast("string").alias("imdb_episode_id"))
    wl = watch.watchlist(films, empty)
    assert {r.imdb_title_url for r in wl.collect()} >= {"https://www.imdb.com/title/NA"}
    assert None in {r.imdb_title_url for r in watch.watchlist(films, empty, null_url=None).collect()}
    kept = credits.director_credits(crew, wl, people).collect()
    assert sorted((r.imdb_title_id, r.crew_id) for r in kept) == [("tt1", "\\N"), ("tt2", None)]
    assert all(r.imdb_id is None for r in kept)
    dropped = credits.director_credits(crew, wl, people, drop_unknown=True).collect()
    assert dropped == []
    filled = credits.director_credits(crew, wl, people, fill_director_id=True).collect()
    assert sorted(r.imdb_id for r in filled) == ["tt1", "tt2"]
    writers = credits.writer_credits(crew, wl, people).collect()
    assert sorted((r.crew_id, r.crew_name) for r in writers) == [("nm1", "One"), ("nm2", None), ("nm3", None)]
