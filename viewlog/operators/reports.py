"""Reports over the published watchlist and crewlist.

Each report is a grouping of the watchlist or crewlist: Spark aggregates it
partially on every partition before the shuffle, so even a title or person that
holds a large share of the rows costs one small partial row per partition.
Top-k reports rank per group with a window over the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog.functions import utc_date

UNKNOWN_ID = "\\N"


def _minutes() -> F.Column:
    return F.coalesce(F.sum("runtime"), F.lit(0)).cast("bigint")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _dated(wl: DataFrame) -> DataFrame:
    return wl.where(F.col("watch_date").isNotNull())


def year_in_review(wl: DataFrame) -> DataFrame:
    """Per calendar year: films, episodes, series, minutes, own score, cinema
    trips and first watches. Repeated viewings all count."""
    film = F.col("type") == "Film"
    series = F.col("type") == "Series"
    return (_dated(wl).groupBy(F.year("watch_date").alias("watch_year")).agg(
        _count_if(film).alias("films"),
        _count_if(series).alias("episodes"),
        F.countDistinct(F.when(series, F.col("imdb_title_id"))).alias("series"),
        _minutes().alias("minutes"),
        F.avg(F.when(film, F.col("my_rating"))).alias("mean_my_rating"),
        _count_if(film & (F.col("cinema_flag") == F.lit(True))).alias("cinema_visits"),
        _count_if(film & (F.col("first_watch_flag") == F.lit(True))).alias("first_watches"),
    ))


def monthly_minutes(wl: DataFrame) -> DataFrame:
    """Minutes per calendar month, films and series apart."""
    return (_dated(wl).groupBy(F.trunc("watch_date", "month").alias("month")).agg(
        F.coalesce(F.sum(F.when(F.col("type") == "Film", F.col("runtime"))), F.lit(0)).cast("bigint")
        .alias("film_minutes"),
        F.coalesce(F.sum(F.when(F.col("type") == "Series", F.col("runtime"))), F.lit(0)).cast("bigint")
        .alias("series_minutes"),
        F.count(F.lit(1)).alias("viewings"),
    ))


def daily_activity(wl: DataFrame) -> DataFrame:
    """Films, episodes and minutes per day."""
    return (_dated(wl).groupBy("watch_date").agg(
        _count_if(F.col("type") == "Film").alias("films"),
        _count_if(F.col("type") == "Series").alias("episodes"),
        _minutes().alias("minutes"),
    ))


def weekday_profile(wl: DataFrame) -> DataFrame:
    """Viewing per day of the week, 1 = Monday to 7 = Sunday."""
    out = (_dated(wl).groupBy(F.weekday("watch_date").alias("wd")).agg(
        F.count(F.lit(1)).alias("viewings"),
        _minutes().alias("minutes"),
        F.countDistinct("watch_date").alias("days"),
    ))
    return out.select((F.col("wd") + 1).cast("int").alias("weekday"), "viewings", "minutes", "days",
                      (F.col("minutes") / F.col("days")).alias("minutes_per_day"))


def decade_profile(wl: DataFrame) -> DataFrame:
    """Viewings, distinct titles and minutes per release decade and type."""
    decade = (F.floor(F.col("release_year") / 10) * 10).cast("int")
    return wl.groupBy(decade.alias("decade"), "type").agg(
        F.count(F.lit(1)).alias("viewings"),
        F.countDistinct("imdb_title_id").alias("titles"),
        _minutes().alias("minutes"),
    )


def genre_breakdown(wl: DataFrame) -> DataFrame:
    """Viewing per genre; a row counts once for each distinct genre it lists."""
    genres = F.array_distinct(F.filter(F.split(F.col("genres"), ","), lambda g: g != ""))
    rows = (wl.where(F.col("genres").isNotNull())
            .select("type", "runtime", "my_rating", F.explode(genres).alias("genre")))
    film = F.col("type") == "Film"
    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("viewings"),
        _count_if(film).alias("films"),
        _count_if(F.col("type") == "Series").alias("episodes"),
        _minutes().alias("minutes"),
        F.avg(F.when(film, F.col("my_rating"))).alias("mean_my_rating"),
    )


def release_age_profile(wl: DataFrame) -> DataFrame:
    """How old titles were when watched, per watch year and type."""
    age = F.year("watch_date") - F.col("release_year")
    return (wl.where(F.col("watch_date").isNotNull() & F.col("release_year").isNotNull())
            .groupBy(F.year("watch_date").alias("watch_year"), "type").agg(
                F.count(F.lit(1)).alias("rows"),
                F.avg(age).alias("mean_age"),
                F.max(age).cast("int").alias("max_age")))


def rating_gap(wl: DataFrame) -> DataFrame:
    """Own film score against the public rating, per film (10-point scale)."""
    rows = wl.where((F.col("type") == "Film") & F.col("imdb_title_id").isNotNull()
                    & F.col("imdb_rating").isNotNull() & F.col("my_rating").between(1, 5))
    out = rows.groupBy("imdb_title_id").agg(
        F.first("name", ignorenulls=True).alias("name"),
        F.count(F.lit(1)).alias("viewings"),
        F.avg("my_rating").alias("mean_my_rating"),
        F.max("imdb_rating").alias("imdb_rating"))
    return out.withColumn("gap", 2 * F.col("mean_my_rating") - F.col("imdb_rating"))


def rewatches(films: DataFrame, titles: DataFrame) -> DataFrame:
    """Films logged at least twice, with first and last viewing dates."""
    per_id = (films.where(F.col("imdb_title_id").isNotNull()).groupBy("imdb_title_id").agg(
        F.count(F.lit(1)).alias("viewings"),
        F.min("watch_date").alias("first_date"),
        F.max("watch_date").alias("last_date"),
        F.countDistinct("watch_date").alias("distinct_days"))
        .where(F.col("viewings") >= 2))
    names = _names(titles, per_id)
    return per_id.join(names, "imdb_title_id", "left").select(
        "imdb_title_id", "name", "viewings", "first_date", "last_date", "distinct_days")


def _names(titles: DataFrame, rows: DataFrame) -> DataFrame:
    """One catalog name per id of ``rows``; repeated catalog rows are copies."""
    return (titles.join(rows.select("imdb_title_id").distinct(), "imdb_title_id", "left_semi")
            .groupBy("imdb_title_id").agg(F.first("imdb_name", ignorenulls=True).alias("name")))


def watch_streaks(wl: DataFrame) -> DataFrame:
    """Maximal runs of consecutive viewing days.

    Days are first reduced to one row each with its viewing count. Consecutive
    days share ``day - dense position``; the position is computed per year and
    shifted by the days of earlier years, so no step gathers all days at once
    except a count per year.
    """
    days = _dated(wl).groupBy("watch_date").agg(F.count(F.lit(1)).alias("n"))
    days = days.withColumn("yr", F.year("watch_date"))
    per_year = days.groupBy("yr").agg(F.count(F.lit(1)).alias("k"))
    before = per_year.select(
        "yr", F.coalesce(F.sum("k").over(Window.orderBy("yr").rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0)).alias("before"))
    ranked = (days.join(F.broadcast(before), "yr")
              .withColumn("pos", F.col("before") + F.row_number().over(
                  Window.partitionBy("yr").orderBy("watch_date"))))
    grouped = ranked.withColumn("grp", F.date_sub(F.col("watch_date"), F.col("pos").cast("int")))
    return grouped.groupBy("grp").agg(
        F.min("watch_date").alias("start_day"),
        F.max("watch_date").alias("end_day"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("n").cast("bigint").alias("viewings")).drop("grp")


def binge_days(wl: DataFrame) -> DataFrame:
    """Days with at least three distinct episodes of one series."""
    rows = wl.where((F.col("type") == "Series") & F.col("watch_date").isNotNull()
                    & F.col("imdb_episode_id").isNotNull())
    return (rows.groupBy("watch_date", "imdb_title_id").agg(
        F.first("name", ignorenulls=True).alias("name"),
        F.countDistinct("imdb_episode_id").alias("episodes"))
        .where(F.col("episodes") >= 3))


def top_series(wl: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` series with most episodes watched."""
    per = (wl.where((F.col("type") == "Series") & F.col("imdb_episode_id").isNotNull())
           .groupBy("imdb_title_id").agg(
               F.first("name", ignorenulls=True).alias("name"),
               F.count(F.lit(1)).alias("episodes"),
               _minutes().alias("minutes")))
    return ranked_top(per, [F.desc("episodes"), F.desc("minutes"), F.asc("imdb_title_id")], k).select(
        "rank", "imdb_title_id", "name", "episodes", "minutes")


def ranked_top(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so no task ever sees the whole input; only
    the final ``k`` rows are numbered together.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def season_ratings(wl: DataFrame) -> DataFrame:
    """Public rating of the episodes watched, per series and season; each
    episode counts once however often it was watched."""
    eps = (wl.where((F.col("type") == "Series") & F.col("imdb_episode_id").isNotNull()
                    & F.col("imdb_rating").isNotNull())
           .groupBy("imdb_title_id", "season", "imdb_episode_id").agg(
               F.first("name", ignorenulls=True).alias("name"),
               F.max("imdb_rating").alias("imdb_rating")))
    return eps.groupBy("imdb_title_id", "season").agg(
        F.first("name", ignorenulls=True).alias("name"),
        F.count(F.lit(1)).alias("episodes"),
        F.avg("imdb_rating").alias("mean_rating"),
        F.min("imdb_rating").alias("min_rating"),
        F.max("imdb_rating").alias("max_rating"))


# Reports on people -------------------------------------------------------------

# These reports count viewings per watched item before the items meet their
# credits, so a rewatch adds no rows to that join, and look names up last.

def _known(credited: DataFrame) -> DataFrame:
    return credited.where(F.col("crew_id").isNotNull() & (F.col("crew_id") != UNKNOWN_ID))


def _items(watch: DataFrame, *totals, by=()) -> DataFrame:
    """Each watched item once (per ``by``), with its ``viewings`` and the given ``totals``."""
    number = F.sum("times") if "times" in watch.columns else F.count(F.lit(1))
    return (watch.groupBy("imdb_id", "type", "imdb_title_id", "imdb_episode_id", *by)
            .agg(number.alias("viewings"), *totals))


def _with_names(board: DataFrame, people: DataFrame) -> DataFrame:
    """``board`` with ``crew_name``, and ``listed``, the person's number of rows in ``people`` but at least 1."""
    names = people.groupBy("crew_id").agg(F.first("crew_name", ignorenulls=True).alias("crew_name"),
                                          F.count(F.lit(1)).alias("listed"))
    return board.join(names, "crew_id", "left").withColumn("listed", F.coalesce("listed", F.lit(1)))


def person_leaderboard(watch: DataFrame, credited: DataFrame, people: DataFrame) -> DataFrame:
    """Viewings and distinct watched items, films and series per person and role.

    A person listed twice in ``people`` counts twice.
    """
    item = F.coalesce(F.col("imdb_episode_id"), F.col("imdb_title_id"))
    board = (_items(watch).join(credited.where(F.col("crew_id").isNotNull()), "imdb_id")
             .groupBy("crew_type", "crew_id").agg(
                 F.sum("viewings").alias("viewings"),
                 F.countDistinct(item).alias("titles"),
                 F.countDistinct(F.when(F.col("type") == "Film", F.col("imdb_title_id"))).alias("films"),
                 F.countDistinct(F.when(F.col("type") == "Series", F.col("imdb_title_id"))).alias("series")))
    return _with_names(board, people).select(
        "crew_type", "crew_id", "crew_name", (F.col("viewings") * F.col("listed")).alias("viewings"),
        "titles", "films", "series")


def top_people_by_role(board: DataFrame, k: int = 10, roles=("Director", "Writer", "Cast")) -> DataFrame:
    """The ``k`` people per role credited on most watched titles.

    Spark cuts each role to its first ``k`` in every partition before the rows
    of a role come together.
    """
    by_role = Window.partitionBy("crew_type").orderBy(F.desc("titles"), F.desc("viewings"), F.asc("crew_id"))
    known = board.where((F.col("crew_id") != UNKNOWN_ID) & F.col("crew_type").isin(*roles))
    return (known.withColumn("rank", F.row_number().over(by_role)).where(F.col("rank") <= k)
            .select("crew_type", "rank", "crew_id", "crew_name", "titles", "viewings"))


def favorite_people_by_rating(watch: DataFrame, credited: DataFrame, people: DataFrame,
                              min_films: int = 3) -> DataFrame:
    """Mean own score of the films each person worked on, for people with at
    least ``min_films`` distinct films."""
    scored = watch.where((F.col("type") == "Film") & F.col("my_rating").between(1, 5))
    board = (_items(scored, F.sum("my_rating").alias("score")).join(_known(credited), "imdb_id")
             .groupBy("crew_type", "crew_id").agg(
                 F.countDistinct("imdb_title_id").alias("films"),
                 (F.sum("score") / F.sum("viewings")).alias("mean_rating"))
             .where(F.col("films") >= min_films))
    return _with_names(board, people).select("crew_type", "crew_id", "crew_name", "films", "mean_rating")


def people_across_films_and_series(watch: DataFrame, credited: DataFrame, people: DataFrame) -> DataFrame:
    """People credited on both watched films and watched series."""
    board = _items(watch).join(_known(credited), "imdb_id").groupBy("crew_id").agg(
        F.countDistinct(F.when(F.col("type") == "Film", F.col("imdb_title_id"))).alias("film_titles"),
        F.countDistinct(F.when(F.col("type") == "Series", F.col("imdb_title_id"))).alias("series_titles"),
        _count_if(F.col("type") == "Film").alias("_f"),
        _count_if(F.col("type") == "Series").alias("_s")).where((F.col("_f") > 0) & (F.col("_s") > 0))
    return _with_names(board, people).select("crew_id", "crew_name", "film_titles", "series_titles")


def people_first_seen(watch: DataFrame, credited: DataFrame) -> DataFrame:
    """First and last viewing date of every credited person, with roles."""
    dated = _items(watch, F.min("watch_date").alias("first_day"), F.max("watch_date").alias("last_day"))
    return dated.join(_known(credited), "imdb_id").groupBy("crew_id").agg(
        F.min("first_day").alias("first_seen"),
        F.max("last_day").alias("last_seen"),
        F.array_sort(F.collect_set("crew_type")).alias("roles"))


# Sketches ---------------------------------------------------------------------------

def approx_distinct_people(watch: DataFrame, credited: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Estimated distinct people per role and viewing type (HyperLogLog++).

    Each partition keeps a fixed-size sketch, so the cost does not grow with
    the number of distinct people; ``rsd`` is the relative standard deviation.
    """
    return (watch.select("imdb_id", "type").distinct().join(credited.where(F.col("crew_id").isNotNull()), "imdb_id")
            .groupBy("crew_type", "type").agg(F.approx_count_distinct("crew_id", rsd).cast("double").alias("people")))


def approx_runtime_quantiles(wl: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Runtime quartiles per viewing type from mergeable quantile sketches.

    The rank error is at most n / ``accuracy``; no full sort takes place.
    """
    q = F.percentile_approx("runtime", [0.25, 0.5, 0.75], accuracy)
    return (wl.where(F.col("runtime").isNotNull()).groupBy("type").agg(q.alias("q"))
            .select("type", F.col("q")[0].cast("int").alias("q25"), F.col("q")[1].cast("int").alias("q50"),
                    F.col("q")[2].cast("int").alias("q75")))


# Companions and new faces -------------------------------------------------------------

def companion_counts(film_log: DataFrame, series_log: DataFrame) -> DataFrame:
    """Who the viewer watched with: per companion name, film viewings and
    season viewings shared, and the first and last day seen together.

    The companions field is a comma-separated list of first names; pieces are
    trimmed and empty pieces dropped, and a name listed twice on one row counts
    once for that row.
    """
    def names(col):
        pieces = F.transform(F.split(F.col(col), ","), lambda x: F.trim(x))
        return F.array_distinct(F.filter(pieces, lambda x: x != ""))

    films = film_log.where(F.col("watched_with").isNotNull()).select(
        F.explode(names("watched_with")).alias("companion"), F.lit(1).alias("f"), F.lit(0).alias("s"),
        utc_date("watch_date").alias("day"))
    series = series_log.where(F.col("watched_with").isNotNull()).select(
        F.explode(names("watched_with")).alias("companion"), F.lit(0).alias("f"), F.lit(1).alias("s"),
        F.col("start_date").alias("day"))
    return films.unionByName(series).groupBy("companion").agg(
        F.sum("f").cast("bigint").alias("films"),
        F.sum("s").cast("bigint").alias("seasons"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"))


def new_faces_by_month(first_seen: DataFrame) -> DataFrame:
    """How many credited people were seen for the first time in each month."""
    return (first_seen.where(F.col("first_seen").isNotNull())
            .groupBy(F.trunc("first_seen", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_people")))


def person_timeline(watch: DataFrame, credited: DataFrame, people: DataFrame) -> DataFrame:
    """Per person, role and calendar year of viewing: viewings and distinct
    watched items crediting them, to follow how taste moves over time."""
    item = F.coalesce(F.col("imdb_episode_id"), F.col("imdb_title_id"))
    by_year = _items(_dated(watch).withColumn("watch_year", F.year("watch_date")), by=["watch_year"])
    board = by_year.join(_known(credited), "imdb_id").groupBy("crew_id", "crew_type", "watch_year").agg(
        F.sum("viewings").alias("viewings"), F.countDistinct(item).alias("titles"))
    return _with_names(board, people).select("crew_id", "crew_type", "watch_year", "crew_name",
                                             (F.col("viewings") * F.col("listed")).alias("viewings"), "titles")
