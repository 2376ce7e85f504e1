"""Judging the estimated dates, years and runtimes of season viewings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.functions import as_date_literal, interpolate_year, per_item_runtime, spread_date
from viewlog.operators import watch


def _facts(titles: DataFrame, rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row of catalog facts for each title that ``rows`` names in ``key``."""
    return (watch.cut_to_keys(titles, "imdb_title_id", rows, key).dropDuplicates(["imdb_title_id"])
            .select("imdb_title_id", *columns))


def estimate_errors(episode_rows: DataFrame, titles: DataFrame) -> DataFrame:
    """How far the estimated year and runtime of each season lie from those of its episodes.

    ``episode_rows`` are rows of :func:`watch.enrich_episodes`. Errors are means
    over the episodes watched, positive where the estimate is too high; an
    episode watched twice counts twice. Rows are counted per episode before they
    meet the catalog.
    """
    watched = (episode_rows.where(F.col("imdb_episode_id").isNotNull())
               .groupBy("imdb_title_id", "season", "imdb_episode_id", "release_year", "runtime")
               .agg(F.count(F.lit(1)).alias("n")))
    own = _facts(titles, watched, "imdb_episode_id", "title_start_year", F.col("runtime").alias("own_runtime"))
    rows = watched.join(own.withColumnRenamed("imdb_title_id", "imdb_episode_id"), "imdb_episode_id", "left")

    def mean(error):
        return F.try_divide(F.sum(error * F.col("n")), F.sum(F.when(error.isNotNull(), F.col("n"))))

    return rows.groupBy("imdb_title_id", "season").agg(
        F.count_distinct("imdb_episode_id").alias("episodes"), F.max("release_year").alias("release_year"),
        mean(F.col("release_year") - F.col("title_start_year")).alias("year_error"),
        mean(F.col("runtime") - F.col("own_runtime")).alias("runtime_error"))


def missing_estimates(series: DataFrame, episodes: DataFrame, titles: DataFrame, as_of,
                      exempt_ids=watch.RUNTIME_EXEMPT_IDS) -> DataFrame:
    """Each season viewing and field without an estimate, with every cause that applies.

    ``field`` is ``watch_date``, ``release_year`` or ``runtime``. An estimate is
    the same for all episodes of a viewing or missing for all of them, so one
    episode stands for the others.
    """
    per = (watch.expand_seasons(series, episodes).groupBy("watched_season_id")
           .agg(F.first("season_length").alias("season_length"), F.min("episode_number").alias("first_number"),
                F.count("imdb_episode_id").alias("episodes"),
                F.count(F.when(F.col("imdb_episode_id").isNotNull() & F.col("episode_number").isNull(), 1)).alias("unnumbered")))
    viewings = series.select("watched_season_id", "imdb_title_id", "season", "start_date", "watch_duration_days")
    facts = _facts(titles, series, "imdb_title_id", "title_start_year", "title_end_year", "runtime", "title_type",
                   F.lit(True).alias("known"))
    rows = (viewings.join(per, "watched_season_id").join(facts, "imdb_title_id", "left")
            .join(watch.series_lengths(episodes, series), "imdb_title_id", "left"))
    c = F.col
    known, length = F.coalesce("known", F.lit(False)), c("season_length")
    divided = (c("title_type") == "tvMiniSeries") & ~c("imdb_title_id").isin(*exempt_ids)
    fields = {
        "watch_date": (spread_date(c("start_date"), c("first_number"), c("watch_duration_days"), length), {
            "no_start_date": c("start_date").isNull(), "no_episode": c("episodes") == 0,
            "unnumbered_episode": c("unnumbered") > 0, "single_episode": length == 1}),
        "release_year": (interpolate_year(c("title_start_year"), c("title_end_year"), c("season"), c("series_length"),
                                          F.year(as_date_literal(as_of))), {
            "unknown_title": ~known, "no_start_year": known & c("title_start_year").isNull(),
            "no_season": c("season").isNull(), "no_series_length": c("series_length").isNull()}),
        "runtime": (per_item_runtime(c("imdb_title_id"), c("title_type"), c("runtime"), length, exempt_ids), {
            "unknown_title": ~known, "no_runtime": known & c("runtime").isNull(),
            "no_season_length": divided & (length.isNull() | (length == 0))}),
    }
    found = [F.when(estimate.isNull(), F.struct(F.lit(field).alias("field"), F.array_compact(F.array(
        *[F.when(causes[cause], F.lit(cause)) for cause in sorted(causes)])).alias("causes")))
        for field, (estimate, causes) in fields.items()]
    return (rows.withColumn("found", F.explode(F.array_compact(F.array(*found))))
            .select(c("watched_season_id").alias("log_seq"), "imdb_title_id", "season", "found.field", "found.causes"))


def series_backlog(series: DataFrame, episodes: DataFrame, titles: DataFrame,
                   exempt_ids=watch.RUNTIME_EXEMPT_IDS) -> DataFrame:
    """Seasons of logged series with episodes left to watch, and the minutes these would take.

    A null season is a season of its own; seasons never logged are included.
    """
    logged = watch.logged_series_episodes(episodes, series)
    seen = (watch.expand_seasons(series, episodes).select("imdb_episode_id").distinct()
            .withColumn("seen", F.lit(True)))
    seasons = (logged.join(seen, "imdb_episode_id", "left").groupBy("imdb_title_id", F.col("imdb_season").alias("season"))
               .agg(F.count(F.lit(1)).alias("episodes"), F.count(F.when(F.col("seen").isNull(), 1)).alias("unwatched"),
                    watch.strict_max("imdb_episode_number").alias("length"))
               .where("unwatched > 0"))
    facts = _facts(titles, seasons, "imdb_title_id", "imdb_name", "title_type", "runtime")
    runtime = per_item_runtime(F.col("imdb_title_id"), F.col("title_type"), F.col("runtime"), F.col("length"), exempt_ids)
    return seasons.join(facts, "imdb_title_id", "left").select(
        "imdb_title_id", "season", F.col("imdb_name").alias("name"), "episodes", "unwatched",
        (F.col("unwatched") * runtime).cast("bigint").alias("minutes_left"))
