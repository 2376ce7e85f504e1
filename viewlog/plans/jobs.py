"""Ready-to-run jobs: each reads the inputs under a folder and returns a result.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the two logs and
the six catalog tables by name (see :mod:`viewlog.sources`). Optional keyword
arguments expose the operators' switches; ``as_of`` defaults as described in
:mod:`viewlog.settings`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog import settings
from viewlog.operators import audits, catalog, credits, estimates, logs, lookup, network, people, reports, watch
from viewlog.sources import publish, read_checked_log, read_table


class Inputs:
    """Lazily read and cleaned inputs of one run, sharing one as-of date."""

    def __init__(self, spark: SparkSession, base_dir: str, as_of=None, staged_dir: str | None = None,
                 tables: dict[str, DataFrame] | None = None):
        """``tables`` holds raw tables by name that take the place of those in ``base_dir``."""
        self.spark = spark
        self.tables = tables or {}
        self.base_dir = base_dir
        self.as_of = settings.resolve_as_of(spark, as_of)
        self.staged_dir = staged_dir

    def _cleaned(self, staged_name: str, build) -> DataFrame:
        """A cleaned catalog table: read from the staging folder written by
        ``catalog_staging`` when one is given, else parsed from the raw table."""
        if self.staged_dir:
            return self.spark.read.parquet(f"{self.staged_dir.rstrip('/')}/{staged_name}")
        return build()

    def raw(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else read_table(self.spark, self.base_dir, name)

    @property
    def films(self) -> DataFrame:
        return logs.clean_film_log(self.raw("film_log"))

    @property
    def series(self) -> DataFrame:
        return logs.clean_series_log(self.raw("series_log"), self.as_of)

    @property
    def titles(self) -> DataFrame:
        return self._cleaned("titles", lambda: catalog.clean_titles(self.raw("titles")))

    @property
    def episodes(self) -> DataFrame:
        return self._cleaned("episodes", lambda: catalog.clean_episodes(self.raw("episodes")))

    @property
    def ratings(self) -> DataFrame:
        return self._cleaned("ratings", lambda: catalog.clean_ratings(self.raw("ratings")))

    @property
    def crew(self) -> DataFrame:
        return self._cleaned("crew", lambda: catalog.clean_crew(self.raw("crew")))

    @property
    def cast(self) -> DataFrame:
        return self._cleaned("cast", lambda: catalog.clean_cast(self.raw("principals")))

    @property
    def people(self) -> DataFrame:
        return self._cleaned("people", lambda: catalog.clean_people(self.raw("people")))

    def enriched_films(self) -> DataFrame:
        return watch.enrich_films(self.films, self.titles, self.ratings)

    def enriched_episodes(self, **opts) -> DataFrame:
        return watch.enrich_episodes(self.series, self.episodes, self.titles, self.ratings, self.as_of, **opts)

    def watchlist(self, **opts) -> DataFrame:
        null_url = opts.pop("null_url", "NA")
        return watch.watchlist(self.enriched_films(), self.enriched_episodes(**opts), null_url)

    def watched_titles(self) -> DataFrame:
        """The distinct ``imdb_title_id`` values of the watchlist, found without its other columns."""
        shown = watch.expand_seasons(self.series, self.episodes)
        return (self.films.select("imdb_title_id").union(shown.select("imdb_title_id"))
                .where(F.col("imdb_title_id").isNotNull()).distinct())

    def watched_ids(self) -> DataFrame:
        """The distinct ``imdb_id`` values of the watchlist, found without its other columns."""
        shown = watch.expand_seasons(self.series, self.episodes)
        return (self.films.select(F.col("imdb_title_id").alias("imdb_id"))
                .union(shown.select(F.coalesce("imdb_episode_id", "imdb_title_id")))
                .where(F.col("imdb_id").isNotNull()).distinct())

    def viewings(self) -> DataFrame:
        """What credits need of the watchlist (see :func:`credits.viewings`), written once to the shared checkpoint folder."""
        settings.ensure_checkpoint_dir(self.spark)
        return credits.viewings(self.watchlist()).checkpoint(eager=True)

    def watched(self) -> DataFrame:
        """The watchlist written once to the shared checkpoint folder.

        Credit jobs read the watchlist three times (two key cuts and the
        fan-out join); reading it back from storage computes it once and
        leaves a lost executor only that file to re-read.
        """
        settings.ensure_checkpoint_dir(self.spark)
        return self.watchlist().checkpoint(eager=True)


# Catalog cleaning ------------------------------------------------------------

def clean_titles(spark, base_dir):
    """One typed row per title row: id, name, years, runtime, genres and type."""
    return Inputs(spark, base_dir).titles


def clean_episodes(spark, base_dir):
    """Episode id, series id and integer season and episode numbers."""
    return Inputs(spark, base_dir).episodes


def clean_ratings(spark, base_dir):
    """Title or episode id with its average public rating."""
    return Inputs(spark, base_dir).ratings


def clean_crew(spark, base_dir):
    """Each title's director and writer id lists, still unsplit."""
    return Inputs(spark, base_dir).crew


def clean_cast(spark, base_dir):
    """Acting credits (actor or actress) as title and person pairs."""
    return Inputs(spark, base_dir).cast


def clean_people(spark, base_dir):
    """Person id and primary name."""
    return Inputs(spark, base_dir).people


def crew_credits_flat(spark, base_dir):
    """The whole catalog's director and writer lists, one row per title, role and listed person."""
    i = Inputs(spark, base_dir)
    return credits.crew_credits_flat(i.crew, i.people)


# Log cleaning ----------------------------------------------------------------

def clean_film_log(spark, base_dir):
    """The film log typed: UTC date, whole-number score, yes-flags as booleans, a Film tag."""
    return Inputs(spark, base_dir).films


def clean_series_log(spark, base_dir, as_of=None):
    """The series log typed: viewing id, season, progress and days spent, a Series tag."""
    return Inputs(spark, base_dir, as_of).series


def text_log_import(spark, base_dir):
    """Both hand-kept logs as typed rows, each with the headers of its unreadable cells."""
    return logs.imported_logs(read_checked_log(spark, base_dir, "film_log"),
                              read_checked_log(spark, base_dir, "series_log"))


def number_series_viewings(spark, base_dir):
    """A dense 1-based position for every series-log row, in log_seq order."""
    return logs.number_series_viewings(Inputs(spark, base_dir).raw("series_log"))


def title_id_audit(spark, base_dir, as_of=None):
    """Each logged name beside the catalog name of its id, with a match status."""
    i = Inputs(spark, base_dir, as_of)
    return logs.title_id_audit(i.films, i.series, i.titles)


def title_id_lookup(spark, base_dir):
    """For each logged name, the catalog id that it most likely means."""
    i = Inputs(spark, base_dir)
    names = lookup.logged_names(i.raw("film_log"), i.raw("series_log"))
    return lookup.title_id_lookup(names, i.titles, lookup.vote_counts(i.raw("ratings")))


def log_id_repair(spark, base_dir, out_dir=None):
    """Publish both logs with repaired title ids, and report what was repaired."""
    from viewlog.plans import pipeline
    return pipeline.log_id_repair(spark, base_dir, out_dir)


# Series expansion and estimates ---------------------------------------------

def logged_series_episodes(spark, base_dir):
    """Catalog episodes of the series that appear in the series log."""
    i = Inputs(spark, base_dir)
    return watch.logged_series_episodes(i.episodes, i.series)


def series_lengths(spark, base_dir):
    """Highest catalog season number of each logged series."""
    i = Inputs(spark, base_dir)
    return watch.series_lengths(i.episodes, i.series)


def expand_seasons(spark, base_dir):
    """Each season viewing as the catalog episodes it covers, with its season length."""
    i = Inputs(spark, base_dir)
    return watch.expand_seasons(i.series, i.episodes)


def season_lengths(spark, base_dir):
    """The last covered episode number of each season viewing."""
    i = Inputs(spark, base_dir)
    return watch.season_lengths(i.series, i.episodes)


def episode_watch_dates(spark, base_dir, as_of=None):
    """Estimated day each episode was watched."""
    i = Inputs(spark, base_dir, as_of)
    return watch.episode_watch_dates(i.series, i.episodes)


def season_release_years(spark, base_dir, as_of=None):
    """Estimated release year of each logged series and season."""
    i = Inputs(spark, base_dir, as_of)
    return watch.season_release_years(i.series, i.episodes, i.titles, i.as_of)


def episode_runtimes(spark, base_dir):
    """Per-episode runtime of each season viewing."""
    i = Inputs(spark, base_dir)
    return watch.episode_runtimes(i.series, i.episodes, i.titles)


def estimate_errors(spark, base_dir, as_of=None):
    """How far estimated years and runtimes lie from the catalog's own, per season watched."""
    i = Inputs(spark, base_dir, as_of)
    return estimates.estimate_errors(i.enriched_episodes(), i.titles)


def missing_estimates(spark, base_dir, as_of=None):
    """Why season viewings lack a watch date, release year or runtime."""
    i = Inputs(spark, base_dir, as_of)
    return estimates.missing_estimates(i.series, i.episodes, i.titles, i.as_of)


def series_backlog(spark, base_dir):
    """What is left to watch of every logged series."""
    i = Inputs(spark, base_dir)
    return estimates.series_backlog(i.series, i.episodes, i.titles)


def enrich_films(spark, base_dir):
    """One row per film viewing with catalog facts and public rating."""
    return Inputs(spark, base_dir).enriched_films()


def enrich_episodes(spark, base_dir, as_of=None):
    """One row per episode viewed with estimated date, year and runtime."""
    return Inputs(spark, base_dir, as_of).enriched_episodes()


def watchlist(spark, base_dir, as_of=None):
    """The watchlist: every film viewing and episode watched, with links.

    Replaces the published watchlist and returns it.
    """
    return _published(spark, Inputs(spark, base_dir, as_of).watchlist(), "watchlist")


def _published(spark, df, name):
    """Publish ``df`` and return its rows, which stay readable when the table is replaced."""
    settings.ensure_checkpoint_dir(spark)
    rows = df.checkpoint()
    publish(rows, f"{settings.output_dir(spark)}/{name}")
    return rows


# Credits ---------------------------------------------------------------------

def director_credits(spark, base_dir, as_of=None):
    """One named row per viewing and credited director."""
    i = Inputs(spark, base_dir, as_of)
    return credits.director_credits(i.crew, i.viewings(), i.people)


def writer_credits(spark, base_dir, as_of=None):
    """One named row per viewing and credited writer."""
    i = Inputs(spark, base_dir, as_of)
    return credits.writer_credits(i.crew, i.viewings(), i.people)


def cast_credits(spark, base_dir, as_of=None):
    """One named row per viewing and acting credit."""
    i = Inputs(spark, base_dir, as_of)
    return credits.cast_credits(i.cast, i.viewings(), i.people)


def crewlist(spark, base_dir, as_of=None):
    """The crewlist: directors, writers and cast of every viewing.

    Replaces the published crewlist and returns it.
    """
    return _published(spark, _crewlist(spark, base_dir, as_of), "crewlist")


def _crewlist(spark, base_dir, as_of):
    i = Inputs(spark, base_dir, as_of)
    return credits.crewlist(i.crew, i.cast, i.viewings(), i.people)


def _watched_credits(i: Inputs, dated: bool = True) -> tuple[DataFrame, DataFrame]:
    """The watchlist, or its viewings if dates don't matter, and the credits of every role on its titles."""
    watched = i.watched() if dated else i.viewings()
    return watched, credits.watched_credits(watched, ["Director", "Writer", credits.CAST_ROLE], i.crew, i.cast)


# Reports on viewing ------------------------------------------------------------

def year_in_review(spark, base_dir, as_of=None):
    """Per calendar year: films, episodes, series, minutes, own score, cinema trips, first watches."""
    return reports.year_in_review(Inputs(spark, base_dir, as_of).watchlist())


def monthly_minutes(spark, base_dir, as_of=None):
    """Minutes watched per month, films and series apart."""
    return reports.monthly_minutes(Inputs(spark, base_dir, as_of).watchlist())


def daily_activity(spark, base_dir, as_of=None):
    """Films, episodes and minutes per day."""
    return reports.daily_activity(Inputs(spark, base_dir, as_of).watchlist())


def weekday_profile(spark, base_dir, as_of=None):
    """Viewing per day of the week."""
    return reports.weekday_profile(Inputs(spark, base_dir, as_of).watchlist())


def decade_profile(spark, base_dir, as_of=None):
    """Viewings, titles and minutes per release decade and type."""
    return reports.decade_profile(Inputs(spark, base_dir, as_of).watchlist())


def genre_breakdown(spark, base_dir, as_of=None):
    """Viewing per genre."""
    return reports.genre_breakdown(Inputs(spark, base_dir, as_of).watchlist())


def release_age_profile(spark, base_dir, as_of=None):
    """How old titles were when watched, per year and type."""
    return reports.release_age_profile(Inputs(spark, base_dir, as_of).watchlist())


def rating_gap(spark, base_dir):
    """Own film scores against the public rating, per film."""
    i = Inputs(spark, base_dir)
    return reports.rating_gap(i.enriched_films())


def rewatches(spark, base_dir):
    """Films logged more than once, with first and last dates."""
    i = Inputs(spark, base_dir)
    return reports.rewatches(i.films, i.titles)


def watch_streaks(spark, base_dir, as_of=None):
    """Runs of consecutive days with a viewing."""
    return reports.watch_streaks(Inputs(spark, base_dir, as_of).watchlist())


def binge_days(spark, base_dir, as_of=None):
    """Days with three or more distinct episodes of one series."""
    return reports.binge_days(Inputs(spark, base_dir, as_of).watchlist())


def top_series(spark, base_dir, as_of=None):
    """The twenty series with most episodes watched."""
    return reports.top_series(Inputs(spark, base_dir, as_of).watchlist())


def season_ratings(spark, base_dir, as_of=None):
    """Public rating of the episodes watched, per series and season."""
    return reports.season_ratings(Inputs(spark, base_dir, as_of).watchlist())


# Reports on people ---------------------------------------------------------------

def person_leaderboard(spark, base_dir, as_of=None):
    """Viewings and distinct watched titles per person and role."""
    i = Inputs(spark, base_dir, as_of)
    return reports.person_leaderboard(*_watched_credits(i, dated=False), i.people)


def top_people_by_role(spark, base_dir, as_of=None):
    """The ten directors, writers and cast members most present in what was watched."""
    return reports.top_people_by_role(person_leaderboard(spark, base_dir, as_of))


def favorite_people_by_rating(spark, base_dir, as_of=None):
    """People ranked by the viewer's mean score of their films (three films or more)."""
    i = Inputs(spark, base_dir, as_of)
    return reports.favorite_people_by_rating(*_watched_credits(i), i.people)


def people_across_films_and_series(spark, base_dir, as_of=None):
    """People credited in both watched films and watched series."""
    i = Inputs(spark, base_dir, as_of)
    return reports.people_across_films_and_series(*_watched_credits(i, dated=False), i.people)


def people_first_seen(spark, base_dir, as_of=None):
    """First and last viewing date of every credited person, with roles."""
    return reports.people_first_seen(*_watched_credits(Inputs(spark, base_dir, as_of)))


def person_timeline(spark, base_dir, as_of=None):
    """Viewings and distinct titles per person, role and year."""
    i = Inputs(spark, base_dir, as_of)
    return reports.person_timeline(*_watched_credits(i), i.people)


def new_faces_by_month(spark, base_dir, as_of=None):
    """Credited people seen for the first time, per month."""
    return reports.new_faces_by_month(people_first_seen(spark, base_dir, as_of))


def filmography_coverage(spark, base_dir):
    """How much of each seen person's filmography was watched, and their best film still to see."""
    i = Inputs(spark, base_dir)
    return people.filmography_coverage(i.films, i.titles, i.ratings, i.crew, i.cast, i.people)


def familiar_faces(spark, base_dir, as_of=None):
    """Actors of each watched title who were known from earlier viewings."""
    i = Inputs(spark, base_dir, as_of)
    return people.familiar_faces(i.watched(), i.titles, i.cast, i.people)


def companion_counts(spark, base_dir):
    """Who the viewer watched with, and how often."""
    i = Inputs(spark, base_dir)
    return reports.companion_counts(i.raw("film_log"), i.raw("series_log"))


# Catalog and log checks ------------------------------------------------------------

def _raw_catalog(i: Inputs) -> dict:
    return {name: i.raw(name) for name in ("titles", "episodes", "ratings", "crew", "principals", "people")}


def orphan_episodes(spark, base_dir):
    """Catalog episodes whose series is not in the title catalog."""
    i = Inputs(spark, base_dir)
    return audits.orphan_episodes(i.episodes, i.titles)


def dangling_credits(spark, base_dir):
    """Credits pointing at people missing from the people table, per person id."""
    i = Inputs(spark, base_dir)
    return audits.dangling_credits(credits.listed_credits(i.crew, list(credits.LIST_ROLES)), i.raw("principals"),
                                   i.raw("people"))


def duplicate_catalog_rows(spark, base_dir):
    """Catalog keys found on more than one row, per table."""
    return audits.duplicate_catalog_rows(_raw_catalog(Inputs(spark, base_dir)))


def catalog_parse_report(spark, base_dir):
    """Per catalog column: fields read as missing and numbers that fail to parse."""
    return audits.catalog_parse_report(_raw_catalog(Inputs(spark, base_dir)))


def series_structure(spark, base_dir):
    """Every catalog series: episodes, seasons and numbering gaps."""
    i = Inputs(spark, base_dir)
    return audits.series_structure(i.episodes, i.titles)


def title_credit_profile(spark, base_dir):
    """Principal credits per title and category: rows and distinct people."""
    return audits.title_credit_profile(Inputs(spark, base_dir).raw("principals"))


def first_watch_conflicts(spark, base_dir):
    """First-watch viewings of films already logged on an earlier day."""
    return audits.first_watch_conflicts(Inputs(spark, base_dir).films)


def unmatched_log_ids(spark, base_dir):
    """Log rows with a missing or unknown id, with a suggested fix."""
    i = Inputs(spark, base_dir)
    return audits.unmatched_log_ids(i.raw("film_log"), i.raw("series_log"), i.raw("titles"))


def type_mismatches(spark, base_dir):
    """Log rows whose id is the wrong kind of title for the log."""
    i = Inputs(spark, base_dir)
    return audits.type_mismatches(i.raw("film_log"), i.raw("series_log"), i.raw("titles"))


def duplicate_log_rows(spark, base_dir):
    """Double entries in the logs."""
    i = Inputs(spark, base_dir)
    return audits.duplicate_log_rows(i.raw("film_log"), i.raw("series_log"))


def date_anomalies(spark, base_dir, as_of=None):
    """Missing dates, dates after the run date, seasons ending before they start."""
    i = Inputs(spark, base_dir, as_of)
    return audits.date_anomalies(i.raw("film_log"), i.raw("series_log"), i.as_of)


def season_not_in_catalog(spark, base_dir):
    """Season viewings whose season the catalog lacks."""
    i = Inputs(spark, base_dir)
    return audits.season_not_in_catalog(i.series, i.episodes, watch.series_lengths(i.episodes, i.series))


def season_pace(spark, base_dir, as_of=None):
    """Episodes, days and episodes per day of each season viewing."""
    i = Inputs(spark, base_dir, as_of)
    return audits.season_pace(watch.expand_seasons(i.series, i.episodes), i.series)


def season_pace_outliers(spark, base_dir, as_of=None):
    """Season viewings much faster or slower than usual for their series."""
    return audits.season_pace_outliers(season_pace(spark, base_dir, as_of))


def unfinished_seasons(spark, base_dir, as_of=None):
    """Seasons still being watched, with progress and episodes left."""
    i = Inputs(spark, base_dir, as_of)
    return audits.unfinished_seasons(i.series, i.episodes, i.titles, i.as_of)


def series_progress(spark, base_dir):
    """Each logged series: viewings, seasons seen, catalog length, all seasons finished."""
    i = Inputs(spark, base_dir)
    return audits.series_progress(i.series, watch.series_lengths(i.episodes, i.series), i.titles)


# Sketches ------------------------------------------------------------------------------

def approx_distinct_people(spark, base_dir, as_of=None):
    """Estimated distinct people per role and viewing type (HyperLogLog++)."""
    return reports.approx_distinct_people(*_watched_credits(Inputs(spark, base_dir, as_of), dated=False))


def approx_runtime_quantiles(spark, base_dir, as_of=None):
    """Estimated runtime quartiles per viewing type."""
    return reports.approx_runtime_quantiles(Inputs(spark, base_dir, as_of).watchlist())


# The co-star network -------------------------------------------------------------------

# Person whose collaboration distances are reported by default.
DISTANCE_SOURCE = "nm0000011"


def _watched_cast(i: Inputs) -> DataFrame:
    m = network.memberships(i.cast, i.watched_ids())
    return m.where(F.col("crew_id") != network.UNKNOWN_ID)


def costar_pairs(spark, base_dir, as_of=None):
    """Pairs of actors who appear together in two or more watched titles."""
    i = Inputs(spark, base_dir, as_of)
    return network.costar_pairs(network.memberships(i.cast, i.watched_ids()), i.people)


def costar_components(spark, base_dir, as_of=None):
    """Clusters of actors of watched titles connected through shared appearances."""
    return network.components(_watched_cast(Inputs(spark, base_dir, as_of)))


def person_centrality(spark, base_dir, as_of=None):
    """PageRank of actors in the shared-appearance graph of watched titles."""
    return network.pagerank(_watched_cast(Inputs(spark, base_dir, as_of)))


def collaboration_distance(spark, base_dir, source=DISTANCE_SOURCE):
    """Shared-credit steps from one person to every actor in the catalog."""
    return network.distances(network.memberships(Inputs(spark, base_dir).cast), source)


# Publishing ------------------------------------------------------------------------------

def refresh_watch_tables(spark, base_dir, out_dir=None, as_of=None):
    """Publish the watchlist and crewlist; returns the rows written to each."""
    from viewlog.plans import pipeline
    return pipeline.refresh_watch_tables(spark, base_dir, out_dir, as_of)


def catalog_staging(spark, base_dir, out_dir=None):
    """Stage the six cleaned catalog tables as typed Parquet; returns row counts."""
    from viewlog.plans import pipeline
    return pipeline.catalog_staging(spark, base_dir, out_dir)


def log_quarantine(spark, base_dir, out_dir=None):
    """Write log rows that break basic rules, with reasons, to a quarantine table."""
    from viewlog.plans import pipeline
    return pipeline.log_quarantine(spark, base_dir, out_dir)


# Streams --------------------------------------------------------------------------------

def watchlist_stream(spark, base_dir, out_dir=None, as_of=None):
    """The watchlist kept current from streamed logs."""
    from viewlog import streaming
    return streaming.watchlist_stream(spark, base_dir, out_dir, as_of)


def crewlist_stream(spark, base_dir, out_dir=None, as_of=None):
    """The crewlist kept current from streamed logs."""
    from viewlog import streaming
    return streaming.crewlist_stream(spark, base_dir, out_dir, as_of)


def daily_minutes_stream(spark, base_dir, out_dir=None):
    """Films and minutes per day, kept current from the streamed film log."""
    from viewlog import streaming
    return streaming.daily_minutes_stream(spark, base_dir, out_dir)


# Learning the viewer's taste --------------------------------------------------------------

def rating_prediction(spark, base_dir):
    """Predicted own score of every film watched, from catalog facts."""
    from viewlog.operators import learn
    i = Inputs(spark, base_dir)
    return learn.rating_prediction(i.films, i.titles, i.ratings, i.crew, i.cast)


def taste_clusters(spark, base_dir, as_of=None):
    """Watched titles grouped into taste clusters."""
    from viewlog.operators import learn
    i = Inputs(spark, base_dir, as_of)
    return learn.taste_clusters(i.watched_titles(), i.titles, i.ratings, i.crew, i.cast, i.films)


def title_recommendations(spark, base_dir):
    """Unwatched catalog films with the highest predicted own score."""
    from viewlog.operators import learn
    i = Inputs(spark, base_dir)
    return learn.title_recommendations(i.films, i.titles, i.ratings, i.crew, i.cast)
