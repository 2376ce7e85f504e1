"""Properties that hold for any input of the right shape."""

import collections
import datetime

from hypothesis import given, settings as hsettings, strategies as st
from pyspark.sql import functions as F

from viewlog.operators import watch
from viewlog.plans import jobs

from .conftest import bag, data_dir

seasons = st.lists(st.tuples(st.integers(2, 30), st.integers(0, 400), st.integers(0, 4000)),
                   min_size=1, max_size=25)


@hsettings(max_examples=6, deadline=None)
@given(seasons)
def test_spread_dates_never_decrease_and_hit_both_ends(spark, cases):
    start0 = datetime.date(2000, 1, 1)
    series, episodes = [], []
    for k, (n, days, shift) in enumerate(cases):
        start = start0 + datetime.timedelta(days=shift)
        end = start + datetime.timedelta(days=days)
        series.append(("Series", k, start, end, days, "s", 1, None, f"tt{k}"))
        episodes += [(f"tt{k}e{e}", f"tt{k}", 1, e) for e in range(1, n + 1)]
    s = spark.createDataFrame(series, "type string, watched_season_id bigint, start_date date, end_date date, "
                                      "watch_duration_days int, name string, season int, latest_episode int, "
                                      "imdb_title_id string")
    e = spark.createDataFrame(episodes, "imdb_episode_id string, imdb_title_id string, imdb_season int, "
                                        "imdb_episode_number int")
    rows = watch.episode_watch_dates(s, e).join(e.select("imdb_episode_id", "imdb_episode_number"),
                                                "imdb_episode_id").collect()
    by_view = collections.defaultdict(list)
    for r in rows:
        by_view[r.watched_season_id].append((r.imdb_episode_number, r.watch_date))
    for k, (n, days, shift) in enumerate(cases):
        dates = [d for _, d in sorted(by_view[k])]
        start = start0 + datetime.timedelta(days=shift)
        assert len(dates) == n
        assert dates == sorted(dates)
        assert dates[0] == start and dates[-1] == start + datetime.timedelta(days=days)


def test_film_rows_follow_catalog_copies(spark):
    d = data_dir("sf0.01")
    i = jobs.Inputs(spark, d)
    copies = i.titles.groupBy("imdb_title_id").agg(F.count("*").alias("c"))
    expected = (i.films.join(copies, "imdb_title_id", "left")
                .agg(F.sum(F.coalesce(F.col("c"), F.lit(1)))).first()[0])
    assert jobs.enrich_films(spark, d).count() == expected


def test_crewlist_is_the_sum_of_its_roles(spark):
    d = data_dir("odd")
    total = jobs.crewlist(spark, d).count()
    parts = sum(getattr(jobs, f"{r}_credits")(spark, d).count() for r in ("director", "writer", "cast"))
    assert total == parts


def test_repartitioned_inputs_give_the_same_watchlist(spark):
    d = data_dir("odd")
    i = jobs.Inputs(spark, d)
    shuffled = watch.watchlist(
        watch.enrich_films(i.films.repartition(7), i.titles.repartition(5), i.ratings.repartition(3)),
        watch.enrich_episodes(i.series.repartition(6), i.episodes.repartition(4), i.titles, i.ratings, i.as_of))
    assert bag(shuffled.collect()) == bag(i.watchlist().collect())


def test_salted_fan_out_equals_plain(spark):
    from viewlog.operators import credits

    d = data_dir("odd")
    i = jobs.Inputs(spark, d)
    wl = i.watchlist()
    plain = credits.crewlist(i.crew, i.cast, wl, i.people)
    salted = credits.crewlist(i.crew, i.cast, wl, i.people, rows_per_task=3)
    assert watch.hot_keys(wl, "imdb_id", 3).count() > 0
    assert bag(salted.collect()) == bag(plain.collect())


def test_salted_film_lookup_equals_plain(spark):
    d = data_dir("odd")
    i = jobs.Inputs(spark, d)
    plain = watch.enrich_films(i.films, i.titles, i.ratings)
    salted = watch.enrich_films(i.films, i.titles, i.ratings, rows_per_task=2)
    assert watch.hot_keys(i.films, "imdb_title_id", 2).count() > 0
    assert bag(salted.collect()) == bag(plain.collect())


def test_salted_expansion_equals_plain(spark):
    d = data_dir("odd")
    i = jobs.Inputs(spark, d)
    cols = ["watched_season_id", "imdb_title_id", "season", "imdb_episode_id", "imdb_episode_number",
            "season_length", "start_date"]
    plain = watch._expand(i.series, i.episodes).select(*cols)
    salted = watch._expand(i.series, i.episodes, rows_per_task=1).select(*cols)
    assert bag(salted.collect()) == bag(plain.collect())


def test_viewings_of_one_season_are_not_sorted(spark):
    i = jobs.Inputs(spark, data_dir("sf0.001"))
    plan = watch.expand_seasons(i.series, i.episodes)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan


def test_season_length_follows_progress(spark):
    # Made-up viewings: all of a season, its first two episodes, and a season with an unnumbered episode.
    series = spark.createDataFrame([(1, "tt1", 1, None), (2, "tt1", 1, 2), (3, "tt1", None, None), (4, "tt2", 1, None)],
                                   "watched_season_id long, imdb_title_id string, season int, latest_episode int")
    episodes = spark.createDataFrame([("tt1", "e1", 1, 1), ("tt1", "e2", 1, 2), ("tt1", "e3", 1, 3), ("tt1", "e4", None, 1),
                                      ("tt1", "e5", None, None)],
                                     "imdb_title_id string, imdb_episode_id string, imdb_season int, imdb_episode_number int")
    rows = watch.expand_seasons(series, episodes).collect()
    assert sorted((r.watched_season_id, r.imdb_episode_id or "", r.season_length) for r in rows) == [
        (1, "e1", 3), (1, "e2", 3), (1, "e3", 3), (2, "e1", 2), (2, "e2", 2), (3, "e4", None), (3, "e5", None), (4, "", None)]


def test_equal_viewings_meet_credits_once(spark):
    from viewlog.operators import credits

    # Made-up watchlist: one film seen 25,000 times.
    row = {"type": "'Film'", "imdb_id": "'tt1'", "imdb_title_id": "'tt1'"}
    seen = spark.range(25_000).selectExpr(*[f"{row.get(c, 'cast(null as int)')} as {c}" for c in credits.VIEWING_COLUMNS])
    assert [r.times for r in credits.viewings(seen).collect()] == [25_000]
    named = spark.createDataFrame([("tt1", "Cast", "nm1", "A"), ("tt1", "Cast", "nm2", "B")],
                                  "imdb_id string, crew_type string, crew_id string, crew_name string")
    for rows_per_task in (1_000_000, 7_000):
        found = credits.attach_viewings(named, seen, rows_per_task=rows_per_task).groupBy("crew_id").count().collect()
        assert {r.crew_id: r["count"] for r in found} == {"nm1": 25_000, "nm2": 25_000}
