"""The Spark jobs against plain SQL statements of their results, run in DuckDB."""

import os

import duckdb
import pytest

from viewlog.operators import sql_statements
from viewlog.plans import jobs

from .conftest import bag, data_dir

CASES = ["clean_titles", "clean_episodes", "clean_ratings", "clean_crew", "clean_cast", "clean_people",
         "clean_film_log", "clean_series_log", "series_lengths", "expand_seasons", "enrich_films",
         "enrich_episodes", "watchlist", "director_credits", "writer_credits", "cast_credits", "crewlist",
         "year_in_review", "monthly_minutes", "daily_activity", "weekday_profile", "decade_profile",
         "genre_breakdown", "release_age_profile", "rating_gap", "rewatches", "binge_days", "top_series",
         "season_ratings", "person_leaderboard", "favorite_people_by_rating", "people_across_films_and_series",
         "orphan_episodes", "series_structure", "title_credit_profile", "season_not_in_catalog", "season_pace",
         "first_watch_conflicts", "date_anomalies", "title_id_audit", "number_series_viewings",
         "logged_series_episodes", "season_lengths", "episode_watch_dates", "season_release_years",
         "episode_runtimes", "crew_credits_flat", "dangling_credits", "duplicate_catalog_rows",
         "unmatched_log_ids", "type_mismatches", "duplicate_log_rows", "series_progress", "unfinished_seasons",
         "watch_streaks", "top_people_by_role", "people_first_seen", "costar_pairs", "log_quarantine", "catalog_parse_report", "person_timeline",
         "title_id_lookup", "log_id_repair", "estimate_errors", "missing_estimates", "series_backlog",
         "filmography_coverage", "familiar_faces"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, folder, name):
    d = data_dir(folder)
    got = bag(getattr(jobs, name)(spark, d).collect())
    want = bag(duck(d).execute(getattr(sql_statements, name.upper())).fetchall())
    assert got == want
