"""The watchlist: one row per film viewing or episode watched.

Films take their catalog name, start year, runtime, genres and rating. Each
season viewing is expanded into the catalog episodes it covers; each episode
then gets an estimated watch date (spread evenly over the days the season took),
a release year (interpolated across the series' run) and a runtime (a
miniseries' total divided among its episodes).

Plan shape: catalog tables are first cut to the ids that occur in the logs with
a semi join, so a small log broadcasts and a large catalog is never shuffled
whole against it. Lookups that share a key are merged before they meet the
viewing rows, and the episode rating is attached to the (deduplicated) episode
catalog before the expansion instead of to every expanded viewing row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.functions import (
    as_date_literal,
    interpolate_year,
    per_item_runtime,
    spread_date,
    strict_max,
    title_url,
)

TITLE_URL_PREFIX = "https://www.imdb.com/title/"

# The one title whose runtime is a per-episode figure although it is listed as
# a miniseries, so it is never divided.
RUNTIME_EXEMPT_IDS = ("tt0397150",)

WATCHLIST_COLUMNS = [
    "type", "watch_date", "name", "my_rating", "cinema_flag", "first_watch_flag", "release_year",
    "runtime", "genres", "imdb_rating", "imdb_title_id", "season", "episode_number",
    "imdb_episode_id", "imdb_title_url", "imdb_id",
]


def dealt_anew(df: DataFrame, key: str) -> DataFrame:
    """``df`` as it is, but so that a join on its text column ``key`` shuffles it once more.

    Spark splits a frequent key of one join input only if both inputs come
    straight from a shuffle. A side that was grouped or joined on the same key
    would keep its partitions and so rule that out; with the key written as an
    expression, Spark deals it out again. Small sides are still broadcast.
    """
    return df.withColumn(key, F.concat(F.col(key), F.lit("")))


def cut_to_keys(dim: DataFrame, dim_key: str, rows: DataFrame, row_key: str) -> DataFrame:
    """Rows of ``dim`` whose ``dim_key`` occurs as ``row_key`` in ``rows``.

    Neither a key frequent in ``dim`` nor, in a later join, one frequent in
    ``rows`` has to stay in one task.
    """
    keys = dealt_anew(rows.select(F.col(row_key).alias(dim_key)).distinct(), dim_key)
    return dealt_anew(dim.join(keys, dim_key, "left_semi").select(*dim.columns), dim_key)


def hot_keys(big: DataFrame, key, rows_per_task: int, times: str | None = None) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows in ``big``, with the number of
    salt buckets to spread them over. At most (rows / ``rows_per_task``) keys
    can qualify, which bounds the table's size, so it is safe to broadcast.
    The column ``times``, if named, says how many rows each row stands for."""
    keys = [key] if isinstance(key, str) else list(key)
    per = big.groupBy(*keys).agg((F.sum(times) if times else F.count(F.lit(1))).alias("_v"))
    return (per.where(F.col("_v") > rows_per_task)
            .select(*keys, F.ceil(F.col("_v") / F.lit(rows_per_task)).cast("int").alias("_buckets")))


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                rows_per_task: int = 1_000_000, times: str | None = None) -> DataFrame:
    """``big.join(small, key, how)`` that spreads very frequent keys of ``big``.

    Rows of a key found more than ``rows_per_task`` times in ``big`` get a salt
    bucket by a hash of the whole row, so a task that runs again deals them out
    alike; the rows of ``small`` with that key are repeated once
    per bucket. Every other key uses bucket 0, so the result is the plain
    join's, with no task holding much more than ``rows_per_task`` rows of one
    key. For ``times`` see :func:`hot_keys`.
    """
    hot = F.broadcast(hot_keys(big, key, rows_per_task, times))
    b = (big.join(hot, key, "left")
         .withColumn("_salt", F.when(F.col("_buckets").isNull(), F.lit(0))
                     .otherwise(F.pmod(F.xxhash64(*big.columns), F.col("_buckets")).cast("int")))
         .drop("_buckets"))
    s = (small.join(hot, key, "left")
         .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)))
         .drop("_buckets"))
    return b.join(s, [key, "_salt"], how).drop("_salt")


def logged_series_episodes(episodes: DataFrame, series: DataFrame) -> DataFrame:
    """Catalog episodes of the series that appear in the cleaned series log."""
    return cut_to_keys(episodes, "imdb_title_id", series, "imdb_title_id")


def series_lengths(episodes: DataFrame, series: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Highest catalog season number of each logged series, watched or not.

    NULL when any episode of the series has no season, unless ``skip_nulls``.
    The map-side partial aggregate keeps a series with many episodes cheap.
    """
    return _lengths_of(logged_series_episodes(episodes, series), skip_nulls)


def _lengths_of(logged_eps: DataFrame, skip_nulls: bool = False) -> DataFrame:
    agg = F.max("imdb_season") if skip_nulls else strict_max("imdb_season")
    return logged_eps.groupBy("imdb_title_id").agg(agg.cast("int").alias("series_length"))


def _season(season: str) -> dict[str, Column]:
    """Join keys that match a NULL season with a NULL season: its value and a marker."""
    return {"_sk": F.coalesce(F.col(season), F.lit(0)), "_sn": F.col(season).isNull()}


def _expand(series: DataFrame, episodes: DataFrame, skip_nulls: bool = False, logged: DataFrame | None = None,
            facts: DataFrame | None = None, rows_per_task: int = 1_000_000) -> DataFrame:
    """Season viewings joined to their episodes, progress filter applied and
    ``season_length`` set.

    ``logged`` holds the episodes of logged series with further columns, which
    pass through, and ``facts`` what else to look up by ``imdb_title_id``. The
    rows made here can outnumber all inputs by far, so nothing gathers or sorts
    them: lengths are worked out once per season and progress, and viewings
    meet the facts first. A season that makes more than ``rows_per_task`` rows
    is salted by a hash of the viewing id, and its episodes are repeated once
    per bucket. Viewings without a series id match no episode and are spread by
    their own ids.
    """
    keys, progress = ["imdb_title_id", "_sk", "_sn"], ["_pk", "_pn"]
    log = series.withColumns(_season("season") | {"_pk": F.coalesce(F.col("latest_episode"), F.lit(0)),
                                                  "_pn": F.col("latest_episode").isNull()})
    numbers = episodes.withColumns(_season("imdb_season")).select(*keys, "imdb_episode_number")
    length = F.max("imdb_episode_number") if skip_nulls else strict_max("imdb_episode_number")
    seasons = (log.groupBy(*keys, *progress).agg(F.count(F.lit(1)).alias("_v")).join(numbers, keys)
               .where(F.col("_pn") | (F.col("imdb_episode_number") <= F.col("_pk")))
               .groupBy(*keys, *progress).agg(length.cast("int").alias("season_length"), F.sum("_v").alias("_rows")))
    hot = F.broadcast(seasons.groupBy(*keys).agg(F.sum("_rows").alias("_rows")).where(F.col("_rows") > rows_per_task)
                      .select(*keys, F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias("_buckets")))
    log = (log.join(seasons.drop("_rows"), [*keys, *progress], "left").join(hot, keys, "left")
           .withColumn("_salt", F.when(F.col("imdb_title_id").isNull(),
                                       F.pmod(F.xxhash64("watched_season_id"), F.lit(1 << 20)).cast("int"))
                       .when(F.col("_buckets").isNull(), F.lit(0))
                       .otherwise(F.pmod(F.xxhash64("watched_season_id"), F.col("_buckets")).cast("int")))
           .drop("_buckets", *progress))
    if facts is not None:
        log = log.join(dealt_anew(facts, "imdb_title_id"), "imdb_title_id", "left")
    ep = logged_series_episodes(episodes, series) if logged is None else logged
    ep = (ep.withColumns(_season("imdb_season")).drop("imdb_season").join(hot, keys, "left")
          .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)))
          .drop("_buckets"))
    return (log.join(ep, [*keys, "_salt"], "left")
            .where(F.col("latest_episode").isNull() | (F.col("imdb_episode_number") <= F.col("latest_episode")))
            .drop("_sk", "_sn", "_salt"))


def expand_seasons(series: DataFrame, episodes: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Each season viewing as the catalog episodes it covers.

    A viewing with no matching episode keeps one row with NULL episode columns,
    unless it has a progress bound, when it is removed with the episodes past
    that bound. ``season_length`` is the highest remaining episode number.
    """
    return _expand(series, episodes, skip_nulls).select(
        "watched_season_id", "imdb_title_id", "season", "imdb_episode_id",
        F.col("imdb_episode_number").alias("episode_number"), "season_length")


def season_lengths(series: DataFrame, episodes: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Length of each season viewing: its last covered episode number."""
    return (expand_seasons(series, episodes, skip_nulls)
            .groupBy("watched_season_id").agg(F.first("season_length").alias("season_length")))


def episode_watch_dates(series: DataFrame, episodes: DataFrame, rounding: str = "half_even",
                        single_item: str = "null") -> DataFrame:
    """Estimated day each episode was watched, spread over the season's days."""
    ex = _expand(series, episodes)
    return ex.select(
        "watched_season_id", "imdb_episode_id",
        spread_date(F.col("start_date"), F.col("imdb_episode_number"), F.col("watch_duration_days"),
                    F.col("season_length"), rounding, single_item).alias("watch_date"))


def season_release_years(series: DataFrame, episodes: DataFrame, titles: DataFrame, as_of) -> DataFrame:
    """Estimated release year of each logged (series, season)."""
    seasons = (series.where(F.col("imdb_title_id").isNotNull())
               .select("imdb_title_id", "season").dropDuplicates())
    facts = (cut_to_keys(titles, "imdb_title_id", seasons, "imdb_title_id")
             .dropDuplicates(["imdb_title_id"])
             .select("imdb_title_id", "title_start_year", "title_end_year"))
    lengths = series_lengths(episodes, series)
    out = seasons.join(facts, "imdb_title_id", "left").join(lengths, "imdb_title_id", "left")
    return out.select(
        "imdb_title_id", "season",
        interpolate_year(F.col("title_start_year"), F.col("title_end_year"), F.col("season"),
                         F.col("series_length"), F.year(as_date_literal(as_of))).alias("release_year"))


def episode_runtimes(series: DataFrame, episodes: DataFrame, titles: DataFrame,
                     exempt_ids=RUNTIME_EXEMPT_IDS) -> DataFrame:
    """Per-episode runtime of each season viewing."""
    lengths = (expand_seasons(series, episodes)
               .groupBy("watched_season_id", "imdb_title_id")
               .agg(F.first("season_length").alias("season_length")))
    facts = (cut_to_keys(titles, "imdb_title_id", lengths, "imdb_title_id")
             .dropDuplicates(["imdb_title_id"])
             .select("imdb_title_id", "title_type", "runtime"))
    out = lengths.join(facts, "imdb_title_id", "left")
    return out.select(
        "watched_season_id",
        per_item_runtime(F.col("imdb_title_id"), F.col("title_type"), F.col("runtime"),
                         F.col("season_length"), exempt_ids).alias("runtime"))


def _title_and_rating(titles: DataFrame, ratings: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Catalog facts and public rating per id of ``rows``, as one lookup.

    A full join keeps ids known to only one of the two tables, so a single
    left join against it equals two separate left lookups.
    """
    t = cut_to_keys(titles, "imdb_title_id", rows, key)
    r = cut_to_keys(ratings.withColumnRenamed("imdb_id", "imdb_title_id"), "imdb_title_id", rows, key)
    return t.join(r, "imdb_title_id", "full")


def enrich_films(films: DataFrame, titles: DataFrame, ratings: DataFrame,
                 rows_per_task: int = 1_000_000) -> DataFrame:
    """One row per film viewing with catalog name, year, runtime, genres and rating.

    Unknown ids keep their row with NULL catalog fields; an id listed twice in
    the catalog gives two rows, as the catalog says. A film logged very often
    is salted across tasks in the lookup (see :func:`salted_join`).
    """
    facts = _title_and_rating(titles, ratings, films, "imdb_title_id")
    return salted_join(films, facts, "imdb_title_id", "left", rows_per_task).select(
        "type", "watch_date", F.col("imdb_name").alias("name"), "my_rating", "cinema_flag",
        "first_watch_flag", F.col("title_start_year").alias("release_year"), "runtime", "genres",
        "imdb_rating", "imdb_title_id")


def enrich_episodes(series: DataFrame, episodes: DataFrame, titles: DataFrame, ratings: DataFrame,
                    as_of, skip_nulls: bool = False, rounding: str = "half_even",
                    single_item: str = "null", exempt_ids=RUNTIME_EXEMPT_IDS, keep=()) -> DataFrame:
    """One row per episode viewed, with estimated date, year and runtime.

    Name, genres, years and runtime are the series'; the public rating is the
    episode's own. ``keep`` names further columns of the viewing to carry, such
    as ``watched_season_id``.
    """
    series_ids = series.select("imdb_title_id").where(F.col("imdb_title_id").isNotNull()).distinct()
    logged_eps = cut_to_keys(episodes, "imdb_title_id", series_ids, "imdb_title_id")
    rated = logged_eps.join(
        cut_to_keys(ratings, "imdb_id", logged_eps, "imdb_episode_id")
        .withColumnRenamed("imdb_id", "imdb_episode_id"),
        "imdb_episode_id", "left")
    lengths = _lengths_of(logged_eps, skip_nulls)
    facts = (cut_to_keys(titles, "imdb_title_id", series_ids, "imdb_title_id")
             .join(lengths, "imdb_title_id", "full"))
    rows = _expand(series, episodes, skip_nulls, rated, facts)
    return rows.select(
        "type",
        spread_date(F.col("start_date"), F.col("imdb_episode_number"), F.col("watch_duration_days"),
                    F.col("season_length"), rounding, single_item).alias("watch_date"),
        F.col("imdb_name").alias("name"),
        interpolate_year(F.col("title_start_year"), F.col("title_end_year"), F.col("season"),
                         F.col("series_length"), F.year(as_date_literal(as_of))).alias("release_year"),
        per_item_runtime(F.col("imdb_title_id"), F.col("title_type"), F.col("runtime"),
                         F.col("season_length"), exempt_ids).alias("runtime"),
        "genres", "imdb_rating", "season",
        F.col("imdb_episode_number").alias("episode_number"), "imdb_title_id", "imdb_episode_id", *keep)


def watchlist(films: DataFrame, episodes: DataFrame, null_url: str | None = "NA") -> DataFrame:
    """Film and episode rows together, with the title URL and a lookup id.

    ``imdb_id`` is the episode id when there is one, else the title id, so
    credits of films, series and episodes can all be found by it.
    """
    both = films.unionByName(episodes, allowMissingColumns=True)
    return both.withColumns({
        "imdb_title_url": title_url(TITLE_URL_PREFIX, "imdb_title_id", null_url),
        "imdb_id": F.coalesce(F.col("imdb_episode_id"), F.col("imdb_title_id")),
    }).select(*WATCHLIST_COLUMNS)
