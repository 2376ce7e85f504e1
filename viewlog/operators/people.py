"""How the people of the catalog and the titles watched meet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog.operators import credits
from viewlog.operators.lookup import log_of
from viewlog.operators.watch import cut_to_keys

UNKNOWN_ID = "\\N"


def _identified(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("crew_id").isNotNull() & ~F.col("crew_id").isin("", UNKNOWN_ID))


def filmography_coverage(films: DataFrame, titles: DataFrame, ratings: DataFrame, crew: DataFrame, cast: DataFrame,
                         people: DataFrame) -> DataFrame:
    """For everyone credited on a watched film: how many of their films were watched, and the best one left.

    Films are titles other than series and episodes, and count once for each person and
    role. ``next_film`` is the unwatched film with the highest public rating,
    of equal ones the smallest id. One aggregate over the whole catalog finds
    all of it.
    """
    seen = films.select("imdb_title_id").distinct().withColumn("seen", F.lit(True))
    public = ratings.groupBy(F.col("imdb_id").alias("imdb_title_id")).agg(F.max("imdb_rating").alias("imdb_rating"))
    known = (titles.where((log_of("title_type") == "film") & F.col("imdb_title_id").isNotNull())
             .select("imdb_title_id").distinct().join(seen, "imdb_title_id", "left").join(public, "imdb_title_id", "left")
             .select(F.col("imdb_title_id").alias("imdb_id"), F.col("seen").isNotNull().alias("seen"), "imdb_rating"))
    credited = _identified(credits.listed_credits(crew, list(credits.LIST_ROLES)).unionByName(credits.cast_pairs(cast))).distinct()
    best = F.min(F.when(~F.col("seen") & F.col("imdb_rating").isNotNull(),
                        F.struct((-F.col("imdb_rating")).alias("order"), "imdb_id")))
    counted = (credited.join(known, "imdb_id").groupBy("crew_type", "crew_id")
               .agg(F.count(F.lit(1)).alias("films"), F.count(F.when(F.col("seen"), 1)).alias("watched"), best.alias("best"))
               .where("watched > 0"))
    names = people.groupBy("crew_id").agg(F.first("crew_name").alias("crew_name"))
    return credits.named(counted, names).select(
        "crew_type", "crew_id", "crew_name", "films", "watched", (F.col("watched") / F.col("films")).alias("share"),
        F.col("best.imdb_id").alias("next_film"))


def familiar_faces(watched: DataFrame, titles: DataFrame, cast: DataFrame, people: DataFrame) -> DataFrame:
    """Actors of each watched title whom an earlier title had already shown.

    ``first_day`` is the actor's first day in the title, ``known_from`` the title of their latest sighting
    before it, and ``earlier_titles`` how many titles showed them by then. The
    windows run over an actor's days and titles, not over viewings.
    """
    days = (watched.where(F.col("watch_date").isNotNull() & F.col("imdb_title_id").isNotNull())
            .select("imdb_id", "imdb_title_id", "watch_date").distinct())
    acting = _identified(credits.cast_pairs(cut_to_keys(cast, "imdb_id", days, "imdb_id"))).select("imdb_id", "crew_id").distinct()
    seen = days.join(acting, "imdb_id").groupBy("crew_id", "imdb_title_id", "watch_date").agg(F.lit(1).alias("one"))
    by_day = Window.partitionBy("crew_id").orderBy("watch_date")
    before = (seen.groupBy("crew_id", "watch_date").agg(F.min("imdb_title_id").alias("title"))
              .select("crew_id", F.col("watch_date").alias("first_day"), F.lag("title").over(by_day).alias("known_from"),
                      F.lag("watch_date").over(by_day).alias("known_day")))
    firsts = (seen.groupBy("crew_id", "imdb_title_id").agg(F.min("watch_date").alias("first_day"))
              .withColumn("earlier_titles", (F.rank().over(Window.partitionBy("crew_id").orderBy("first_day")) - 1).cast("bigint")))
    known = firsts.join(before.where(F.col("known_from").isNotNull()), ["crew_id", "first_day"])
    title_names = (cut_to_keys(titles, "imdb_title_id", days, "imdb_title_id").groupBy("imdb_title_id")
                   .agg(F.first("imdb_name").alias("name")))
    names = people.groupBy("crew_id").agg(F.first("crew_name").alias("crew_name"))
    return (credits.named(known, names).join(title_names, "imdb_title_id", "left")
            .join(title_names.select(F.col("imdb_title_id").alias("known_from"), F.col("name").alias("known_from_name")),
                  "known_from", "left")
            .select("imdb_title_id", F.col("crew_id").alias("cast_id"), "name", F.col("crew_name").alias("cast_name"),
                    "first_day", "known_from", "known_from_name", "known_day", "earlier_titles"))
