"""Data-quality checks on the logs and the catalog, and series bookkeeping.

The logs are typed by hand and the catalog is a raw export, so ids dangle,
rows repeat and numbers fail to parse. These checks say where, without
changing the published tables. Lookups against the catalog use its distinct
ids, so a repeated catalog row never multiplies a log row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog.functions import (
    PLAIN_NULL_TOKENS,
    TITLE_NULL_TOKENS,
    as_date_literal,
    null_if_token,
    trim_space,
    utc_date,
)
from viewlog.operators.changes import CATALOG_KEYS, row_digest
from viewlog.sources import CATALOG_COLUMNS

_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Catalog columns that hold numbers, and the pattern their text must match.
NUMERIC_COLUMNS = {
    "startYear": _INT_TEXT, "endYear": _INT_TEXT, "runtimeMinutes": _INT_TEXT, "isAdult": _INT_TEXT,
    "seasonNumber": _INT_TEXT, "episodeNumber": _INT_TEXT, "numVotes": _INT_TEXT,
    "ordering": _INT_TEXT, "birthYear": _INT_TEXT, "deathYear": _INT_TEXT,
    "averageRating": _DECIMAL_TEXT,
}

# Title types that belong in each log.
SERIES_TYPES = ("tvSeries", "tvMiniSeries")
FILM_LOG_WRONG_TYPES = ("tvSeries", "tvMiniSeries", "tvEpisode")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _title_ids(titles: DataFrame) -> DataFrame:
    return titles.select("imdb_title_id").where(F.col("imdb_title_id").isNotNull()).distinct()


# Catalog checks ----------------------------------------------------------------

def orphan_episodes(episodes: DataFrame, titles: DataFrame) -> DataFrame:
    """Episodes whose series id is missing or has no row in the title catalog."""
    return episodes.join(_title_ids(titles), "imdb_title_id", "left_anti").select(
        "imdb_episode_id", "imdb_title_id", "imdb_season", "imdb_episode_number")


def duplicate_catalog_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Catalog keys found on two or more rows, per raw table, and whether
    those rows are identical copies. Only keys and row digests are shuffled."""
    parts = []
    for name, keys in CATALOG_KEYS.items():
        df = tables[name]
        key = F.col(keys[0]) if len(keys) == 1 else F.concat_ws("|", *[F.coalesce(F.col(k), F.lit("")) for k in keys])
        whole = row_digest(CATALOG_COLUMNS[name])
        parts.append(df.groupBy(key.alias("key_value")).agg(
            F.count(F.lit(1)).alias("copies"),
            (F.min(whole) == F.max(whole)).alias("identical"))
            .where(F.col("copies") >= 2)
            .select(F.lit(name).alias("table_name"), "key_value", "copies", "identical"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def catalog_parse_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per catalog column: rows, fields read as missing, and numeric fields
    whose text is not a number of the column's kind."""
    parts = []
    for name, columns in CATALOG_COLUMNS.items():
        df = tables[name]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in columns:
            if name == "titles":
                field = F.col(c)
                is_null = field.isNull() | field.isin(*TITLE_NULL_TOKENS)
            else:
                field = trim_space(c)
                is_null = field.isNull() | field.isin(*PLAIN_NULL_TOKENS)
            aggs.append(_count_if(is_null).alias(f"n_{c}"))
            if c in NUMERIC_COLUMNS:
                aggs.append(_count_if(~is_null & ~field.rlike(NUMERIC_COLUMNS[c])).alias(f"u_{c}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"u_{c}"))
        row = df.agg(*aggs)
        stacked = row.select("rows", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_tokens"),
                     F.col(f"u_{c}").cast("bigint").alias("unparsable")) for c in columns])).alias("s"))
        parts.append(stacked.select(F.lit(name).alias("table_name"), "s.column_name", "rows",
                                    "s.null_tokens", "s.unparsable"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def series_structure(episodes: DataFrame, titles: DataFrame) -> DataFrame:
    """Every catalog series: episodes, seasons, highest season and gaps."""
    per = episodes.groupBy("imdb_title_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.countDistinct("imdb_season").alias("seasons"),
        F.max("imdb_season").cast("int").alias("max_season"),
        _count_if(F.col("imdb_episode_number").isNull()).alias("unnumbered"),
        _count_if(F.col("imdb_season").isNull()).alias("no_season"))
    types = (titles.join(per.select("imdb_title_id").distinct(), "imdb_title_id", "left_semi")
             .groupBy("imdb_title_id").agg(F.first("title_type", ignorenulls=True).alias("title_type")))
    return per.join(types, "imdb_title_id", "left")


def title_credit_profile(principals: DataFrame, rows_per_task: int = 250_000) -> DataFrame:
    """Principal credits per title and exact category: rows and distinct people.

    The distinct count is planned as a two-level aggregate keyed by title,
    category and person, so one title with a large share of all credits is
    still spread over many tasks. Few credits share all three, so they are dealt
    out before they are grouped, to as many tasks as keep each at about
    ``rows_per_task`` rows in memory.
    """
    tasks = principals.count() // rows_per_task + 1
    rows = principals.select(trim_space("tconst").alias("imdb_id"),
                             trim_space("category").alias("category"),
                             trim_space("nconst").alias("nconst"))
    per_person = (rows.repartition(tasks, "imdb_id", "category", "nconst")
                  .groupBy("imdb_id", "category", "nconst").agg(F.count(F.lit(1)).alias("credits")))
    return per_person.groupBy("imdb_id", "category").agg(
        F.sum("credits").alias("credits"), F.count("nconst").alias("people"))


def dangling_credits(listed: DataFrame, principals: DataFrame, people: DataFrame) -> DataFrame:
    """Per person id absent from the people table: credits from crew lists,
    credits from principals, and distinct titles over both.

    ``listed`` has one row per title and id in its crew lists. ``people`` is the
    raw people table: an id counts as known only when it equals a listed
    ``nconst`` exactly.
    """
    crew_part = (listed.where(F.col("crew_id").isNotNull())
                 .select("crew_id", "imdb_id", F.lit(1).alias("c"), F.lit(0).alias("p")))
    prin_part = principals.select(trim_space("nconst").alias("crew_id"),
                                  trim_space("tconst").alias("imdb_id"),
                                  F.lit(0).alias("c"), F.lit(1).alias("p"))
    credits = crew_part.unionByName(prin_part).where(F.col("crew_id").isNotNull())
    known = people.select(F.col("nconst").alias("crew_id")).where(F.col("crew_id").isNotNull())
    dangling = credits.join(known, "crew_id", "left_anti")
    return dangling.groupBy("crew_id").agg(
        F.sum("c").cast("bigint").alias("crew_credits"),
        F.sum("p").cast("bigint").alias("principal_credits"),
        F.countDistinct("imdb_id").alias("titles"))


# Log checks --------------------------------------------------------------------

def _film_rows(film_log: DataFrame) -> DataFrame:
    return film_log.select(F.lit("film").alias("log"), F.lit(None).cast("bigint").alias("log_seq"), "*")


def log_quarantine(film_log: DataFrame, series_log: DataFrame, titles: DataFrame) -> DataFrame:
    """Log rows that break a basic rule, with the sorted names of the rules.

    Film rules: ``missing_id``, ``unknown_id``, ``no_date``, ``bad_rating``
    (set but not a whole number 1 to 5) and ``bad_flag`` (a flag that is
    neither blank nor exactly ``Yes``). Series rules: ``missing_id``,
    ``unknown_id``, ``no_season``, ``end_before_start`` and
    ``progress_on_finished`` (an end date and a latest episode both set).
    """
    ids = _title_ids(titles).select(F.col("imdb_title_id").alias("imdb"), F.lit(True).alias("_known"))

    def checks(df, rules):
        joined = df.join(ids, "imdb", "left")
        reasons = F.array_sort(F.array_distinct(F.filter(
            F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())))
        return (joined.select("log", "log_seq", "imdb", reasons.alias("reasons"))
                .where(F.size("reasons") > 0))

    missing = F.col("imdb").isNull()
    unknown = F.col("imdb").isNotNull() & F.col("_known").isNull()
    rating = F.col("rating")
    film_rules = [
        ("missing_id", missing), ("unknown_id", unknown), ("no_date", F.col("watch_date").isNull()),
        ("bad_rating", rating.isNotNull() & ~((rating == F.floor(rating)) & rating.between(1, 5))),
        ("bad_flag", (F.col("cinema").isNotNull() & (F.col("cinema") != "Yes"))
         | (F.col("first_watch").isNotNull() & (F.col("first_watch") != "Yes"))),
    ]
    series_rules = [
        ("missing_id", missing), ("unknown_id", unknown), ("no_season", F.col("season").isNull()),
        ("end_before_start", F.col("end_date") < F.col("start_date")),
        ("progress_on_finished", F.col("end_date").isNotNull() & F.col("latest_episode").isNotNull()),
    ]
    films = checks(_film_rows(film_log), film_rules)
    series = checks(series_log.select(F.lit("series").alias("log"), "*"), series_rules)
    return films.unionByName(series)


def first_watch_conflicts(films: DataFrame) -> DataFrame:
    """First-watch viewings of a film already logged on an earlier day.

    Rows are reduced to one per film and day before the window, so a film
    logged very often costs one row per distinct day, not per viewing.
    """
    dated = films.where(F.col("imdb_title_id").isNotNull() & F.col("watch_date").isNotNull())
    days = dated.groupBy("imdb_title_id", "watch_date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("imdb_title_id").orderBy("watch_date")
    history = days.select(
        "imdb_title_id", "watch_date",
        F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .cast("bigint").alias("earlier_views"),
        F.lag("watch_date").over(w).alias("last_earlier"))
    firsts = dated.where(F.col("first_watch_flag") == F.lit(True)).select("imdb_title_id", "watch_date")
    return (firsts.join(history, ["imdb_title_id", "watch_date"], "inner")
            .where(F.col("earlier_views") > 0))


def unmatched_log_ids(film_log: DataFrame, series_log: DataFrame, titles_raw: DataFrame) -> DataFrame:
    """Log rows whose id is missing or unknown, with a suggested catalog id
    when the id only differs by surrounding spaces or letter case."""
    tconst = null_if_token("tconst")
    ids = titles_raw.select(tconst.alias("imdb")).where(F.col("imdb").isNotNull()).distinct()
    logged = (_film_rows(film_log).select("log", "log_seq", "imdb", "name")
              .unionByName(series_log.select(F.lit("series").alias("log"), "log_seq", "imdb",
                                             F.col("show_name").alias("name"))))
    unmatched = logged.join(ids, "imdb", "left_anti")
    fixes = ids.select(F.col("imdb").alias("suggestion"), F.col("imdb").alias("_norm"))
    norm = F.lower(F.regexp_replace(F.col("imdb"), r"^\s+|\s+$", ""))
    out = unmatched.withColumn("_norm", norm).join(fixes, "_norm", "left")
    return out.select("log", "log_seq", "imdb", "name",
                      F.when(F.col("imdb").isNull(), "missing").otherwise("unknown").alias("reason"),
                      "suggestion")


def type_mismatches(film_log: DataFrame, series_log: DataFrame, titles_raw: DataFrame) -> DataFrame:
    """Log rows whose id is a title of the wrong kind for the log."""
    kinds = titles_raw.select(null_if_token("tconst").alias("imdb"),
                              null_if_token("titleType").alias("title_type")).distinct()
    films = (_film_rows(film_log).select("log", "log_seq", "imdb").join(kinds, "imdb", "inner")
             .where(F.col("title_type").isin(*FILM_LOG_WRONG_TYPES)))
    series = (series_log.select(F.lit("series").alias("log"), "log_seq", "imdb").join(kinds, "imdb", "inner")
              .where(F.col("title_type").isNull() | ~F.col("title_type").isin(*SERIES_TYPES)))
    return films.unionByName(series).select("log", "log_seq", "imdb", "title_type")


def duplicate_log_rows(film_log: DataFrame, series_log: DataFrame) -> DataFrame:
    """Groups of log rows equal in every field (the series row id aside)."""
    films = (film_log.groupBy(*film_log.columns).agg(F.count(F.lit(1)).alias("copies"))
             .where(F.col("copies") >= 2)
             .select(F.lit("film").alias("log"), "imdb", utc_date("watch_date").alias("day"), "copies",
                     F.array().cast("array<bigint>").alias("log_seqs")))
    cols = [c for c in series_log.columns if c != "log_seq"]
    # Ids are gathered only for rows that have a twin.
    twins = series_log.groupBy(F.xxhash64(*cols).alias("_row")).count().where("count > 1").select("_row")
    repeated = series_log.withColumn("_row", F.xxhash64(*cols)).join(twins, "_row", "left_semi")
    series = (repeated.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"),
                                            F.array_sort(F.collect_list("log_seq")).alias("log_seqs"))
              .where(F.col("copies") >= 2)
              .select(F.lit("series").alias("log"), "imdb", F.col("start_date").alias("day"), "copies",
                      "log_seqs"))
    return films.unionByName(series)


def date_anomalies(film_log: DataFrame, series_log: DataFrame, as_of) -> DataFrame:
    """Missing dates, dates after the run date, and seasons ending before they start."""
    as_of = as_date_literal(as_of)

    def issues(rules):
        return F.explode(F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in rules]), lambda x: x.isNotNull()))

    day = utc_date("watch_date")
    films = _film_rows(film_log).select(
        "log", "log_seq", "imdb", day.alias("day"),
        issues([("no_date", F.col("watch_date").isNull()), ("after_as_of", day > as_of)]).alias("issue"))
    start, end = F.col("start_date"), F.col("end_date")
    series = series_log.select(
        F.lit("series").alias("log"), "log_seq", "imdb", start.alias("day"),
        issues([("no_date", start.isNull()), ("after_as_of", (start > as_of) | (end > as_of)),
                ("end_before_start", end < start)]).alias("issue"))
    return films.unionByName(series)


def season_not_in_catalog(series: DataFrame, episodes: DataFrame, lengths: DataFrame) -> DataFrame:
    """Season viewings of a catalogued series whose season the catalog lacks."""
    parents = episodes.select("imdb_title_id").where(F.col("imdb_title_id").isNotNull()).distinct()
    seasons = (episodes.where(F.col("imdb_season").isNotNull())
               .select("imdb_title_id", F.col("imdb_season").alias("season")).distinct())
    rows = (series.where(F.col("season").isNotNull())
            .join(parents, "imdb_title_id", "left_semi")
            .join(seasons, ["imdb_title_id", "season"], "left_anti"))
    return rows.join(lengths, "imdb_title_id", "left").select(
        F.col("watched_season_id").alias("log_seq"), "imdb_title_id", "season", "series_length",
        "latest_episode")


# Series bookkeeping ------------------------------------------------------------

def season_pace(expanded: DataFrame, series: DataFrame) -> DataFrame:
    """Episodes covered, days taken and episodes per day of each season viewing."""
    per = expanded.groupBy("watched_season_id").agg(
        F.first("imdb_title_id").alias("imdb_title_id"),
        F.first("season").alias("season"),
        F.count("imdb_episode_id").alias("episodes"))
    days = series.select("watched_season_id", "watch_duration_days")
    out = per.join(days, "watched_season_id", "left")
    return out.select(
        F.col("watched_season_id").alias("log_seq"), "imdb_title_id", "season", "episodes",
        "watch_duration_days",
        F.when(F.col("watch_duration_days") + 1 > 0,
               F.col("episodes") / (F.col("watch_duration_days") + 1)).alias("episodes_per_day"))


def season_pace_outliers(pace: DataFrame) -> DataFrame:
    """Season viewings over twice as fast, or less than half as fast, as the viewer usually is with the series.

    The usual pace is the median over all viewings of the series that have a
    pace and an episode.
    """
    rated = pace.where(F.col("imdb_title_id").isNotNull() & F.col("episodes_per_day").isNotNull()
                       & (F.col("episodes") > 0))
    usual = rated.groupBy("imdb_title_id").agg(F.median("episodes_per_day").alias("usual_pace"))
    ratio = F.col("episodes_per_day") / F.col("usual_pace")
    kind = F.when(ratio > 2 + 1e-9, "fast").when(ratio < 0.5 - 1e-9, "slow")
    return (rated.join(usual, "imdb_title_id").withColumn("pace", kind).where(F.col("pace").isNotNull())
            .select("log_seq", "imdb_title_id", "season", "episodes_per_day", "usual_pace", "pace"))


def _title_names(titles: DataFrame, rows: DataFrame) -> DataFrame:
    return (titles.join(rows.select("imdb_title_id").distinct(), "imdb_title_id", "left_semi")
            .groupBy("imdb_title_id").agg(F.first("imdb_name", ignorenulls=True).alias("title_name")))


def unfinished_seasons(series: DataFrame, episodes: DataFrame, titles: DataFrame, as_of) -> DataFrame:
    """Seasons still being watched: days open, progress and episodes left."""
    open_rows = series.where(F.col("end_date").isNull())
    counts = (episodes.join(open_rows.select("imdb_title_id").distinct(), "imdb_title_id", "left_semi")
              .where(F.col("imdb_episode_number").isNotNull())
              .groupBy("imdb_title_id", F.col("imdb_season").alias("season"))
              .agg(F.countDistinct("imdb_episode_id").alias("season_episodes")))
    out = (open_rows.join(counts, ["imdb_title_id", "season"], "left")
           .join(_title_names(titles, open_rows), "imdb_title_id", "left"))
    n = F.coalesce(F.col("season_episodes"), F.lit(0)).cast("bigint")
    return out.select(
        F.col("watched_season_id").alias("log_seq"), "imdb_title_id", F.col("title_name").alias("name"),
        "season", "start_date", F.datediff(as_date_literal(as_of), F.col("start_date")).alias("days_open"),
        "latest_episode", n.alias("season_episodes"),
        (n - F.col("latest_episode")).cast("bigint").alias("remaining"))


def series_progress(series: DataFrame, lengths: DataFrame, titles: DataFrame) -> DataFrame:
    """Each logged series: viewings, seasons seen, catalog length and whether
    every season from 1 to that length has a finished viewing."""
    logged = series.where(F.col("imdb_title_id").isNotNull())
    per = logged.groupBy("imdb_title_id").agg(
        F.count(F.lit(1)).alias("viewings"),
        F.countDistinct("season").alias("seasons_watched"),
        F.max("start_date").alias("last_start"))
    with_len = per.join(lengths, "imdb_title_id", "left")
    finished = (logged.where(F.col("end_date").isNotNull() & F.col("season").isNotNull())
                .select("imdb_title_id", "season").distinct()
                .join(lengths, "imdb_title_id", "inner")
                .where(F.col("season").between(F.lit(1), F.col("series_length")))
                .groupBy("imdb_title_id").agg(F.count(F.lit(1)).alias("_done")))
    out = (with_len.join(finished, "imdb_title_id", "left")
           .join(_title_names(titles, per), "imdb_title_id", "left"))
    done = F.coalesce(F.col("_done"), F.lit(0))
    complete = F.col("series_length").isNotNull() & (done == F.greatest(F.col("series_length"), F.lit(0)))
    return out.select("imdb_title_id", F.col("title_name").alias("name"), "viewings", "seasons_watched",
                      "series_length", "last_start", complete.alias("all_seasons"))
