"""Finding catalog ids by name, and repairing the ids of the logs.

A logged name is often a catalog name cut short after a word. Catalog names
are therefore cut into beginnings of whole words, but only where a logged name
has the same first word, and only to lengths that such names have. Beginnings
are counted before they meet the logged names, so a name that thousands of
titles begin with is one row by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.functions import PLAIN_NULL_TOKENS, col_of, strict_int, trim_space, trimmed_field, utc_date

SERIES_TYPES = ("tvSeries", "tvMiniSeries")
EPISODE_TYPE = "tvEpisode"


def plain_name(c: str | Column) -> Column:
    """The name in lower case, without spaces around it or repeated ones inside."""
    return F.trim(F.regexp_replace(F.lower(col_of(c)), " +", " "))


def log_of(title_type: str | Column) -> Column:
    """The log in which titles of a type are kept, ``series`` or ``film``; NULL for episodes."""
    kind = col_of(title_type)
    return F.when(kind.isin(*SERIES_TYPES), "series").when(kind.isNull() | (kind != EPISODE_TYPE), "film")


def vote_counts(ratings: DataFrame, null_tokens=PLAIN_NULL_TOKENS) -> DataFrame:
    """Title or episode id and how many votes its public rating has, from the raw table."""
    return ratings.select(trimmed_field("tconst", null_tokens).alias("imdb_title_id"),
                          strict_int(trimmed_field("numVotes", null_tokens)).alias("votes"))


def logged_names(film_log: DataFrame, series_log: DataFrame) -> DataFrame:
    """The distinct names of each log, as :func:`plain_name` gives them; empty ones are left out."""
    names = (film_log.select(F.lit("film").alias("log"), plain_name("name").alias("name"))
             .unionByName(series_log.select(F.lit("series").alias("log"), plain_name("show_name").alias("name"))))
    return names.where(F.col("name") != "").distinct()


def title_id_lookup(names: DataFrame, titles: DataFrame, votes: DataFrame) -> DataFrame:
    """For each row of ``names`` (``log``, ``name``) the catalog titles it can mean.

    A title counts if it is kept in that log and its name equals the logged one
    or begins with its words. ``suggestion`` is an equal one before others,
    then the one with the most votes, then the smallest id; ``candidates``
    tells how many there are.
    """
    words = F.split("name", " ")
    heads = (names.select("log", words[0].alias("head"), F.size(words).alias("n")).groupBy("log", "head")
             .agg(F.collect_set("n").alias("sizes")))
    found = (titles.select(log_of("title_type").alias("log"), "imdb_title_id", "imdb_name",
                           F.split(plain_name("imdb_name"), " ").alias("words"))
             .where(F.col("imdb_title_id").isNotNull()).withColumn("head", F.col("words")[0])
             .join(heads, ["log", "head"]).dropDuplicates(["imdb_title_id"])
             .join(votes.dropDuplicates(["imdb_title_id"]), "imdb_title_id", "left"))
    size = F.col("size")
    begins = (found.withColumn("size", F.explode("sizes")).where(size <= F.size("words"))
              .select("log", F.array_join(F.slice("words", 1, size), " ").alias("name"), F.struct(
                  (F.size("words") > size).alias("longer"), (-F.coalesce("votes", F.lit(-1))).alias("order"),
                  "imdb_title_id", "imdb_name").alias("title")))
    best = begins.groupBy("log", "name").agg(F.min("title").alias("best"), F.count(F.lit(1)).alias("candidates"))
    return names.join(best, ["log", "name"], "left").select(
        "log", "name", F.col("best.imdb_title_id").alias("suggestion"), F.col("best.imdb_name").alias("catalog_name"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"))


def repair_ids(log: DataFrame, kind: str, titles: DataFrame, episodes: DataFrame, lookup: DataFrame) -> DataFrame:
    """``log`` (``film`` or ``series`` as ``kind``) with ``repaired_imdb`` and ``repair``, how it was found.

    An id fits if the catalog has it as a title of that log. In this order,
    the first that fits is taken: the id itself (``kept``), the id without white space and in lower case
    (``spelling``), in the series log the series of the episode with that id
    (``episode``), the one fitting id that other rows have under the same name
    (``log``), and the only title that the name can mean (``catalog``, from
    ``lookup``). Otherwise the id stays and ``repair`` is ``none``.
    """
    name = "show_name" if kind == "series" else "name"
    fitting = (titles.where((log_of("title_type") == kind) & F.col("imdb_title_id").isNotNull())
               .select(F.col("imdb_title_id").alias("id")).distinct())

    def fits(rows: DataFrame, column: str) -> DataFrame:
        """``rows`` with ``column`` set to NULL where it does not fit."""
        known = fitting.join(rows.select(F.col(column).alias("id")).distinct(), "id", "left_semi").select(
            F.col("id").alias(column), F.lit(True).alias("_fits"))
        return rows.join(known, column, "left").withColumn(column, F.when(F.col("_fits"), F.col(column))).drop("_fits")

    rows = fits(log.withColumn("_own", F.col("imdb")), "_own")
    evidence = (rows.where(F.col("_own").isNotNull() & F.col(name).isNotNull()).groupBy(F.col(name).alias("_name"))
                .agg(F.min("_own").alias("_least"), F.max("_own").alias("_most"))
                .where("_least = _most").select("_name", F.col("_least").alias("_logged")))
    # Only rows without a fitting id need the other ways.
    broken = fits(rows.where(F.col("_own").isNull()).withColumn("_respelled", F.lower(trim_space("imdb")))
                  .withColumn("_spelled", F.col("_respelled")), "_spelled")
    parents = episodes.select(F.col("imdb_episode_id").alias("_respelled"), F.col("imdb_title_id").alias("_series"))
    if kind == "series":
        broken = fits(broken.join(parents.dropDuplicates(["_respelled"]), "_respelled", "left"), "_series")
    else:
        broken = broken.withColumn("_series", F.lit(None).cast("string"))
    only = lookup.where((F.col("log") == kind) & (F.col("candidates") == 1)).select(
        F.col("name").alias("_plain"), F.col("suggestion").alias("_found"))
    broken = (broken.withColumn("_name", F.col(name)).join(evidence, "_name", "left")
              .withColumn("_plain", plain_name(name)).join(only, "_plain", "left"))
    ways = [("kept", "_own"), ("spelling", "_spelled"), ("episode", "_series"), ("log", "_logged"), ("catalog", "_found")]
    columns = [F.col(f"`{c}`") for c in log.columns]
    repair = F.coalesce(*[F.when(F.col(c).isNotNull(), way) for way, c in ways[1:]], F.lit("none"))
    return (rows.where(F.col("_own").isNotNull())
            .select(*columns, F.col("_own").alias("repaired_imdb"), F.lit("kept").alias("repair"))
            .unionByName(broken.select(*columns, F.coalesce(*[c for _, c in ways[1:]], "imdb").alias("repaired_imdb"),
                                       repair.alias("repair"))))


def repair_report(films: DataFrame, series: DataFrame) -> DataFrame:
    """Both repaired logs as one table of ids before and after."""
    return (films.select(F.lit("film").alias("log"), F.lit(None).cast("bigint").alias("log_seq"),
                         utc_date("watch_date").alias("day"), "name", "imdb", "repaired_imdb", "repair")
            .unionByName(series.select(F.lit("series").alias("log"), "log_seq", F.col("start_date").cast("date").alias("day"),
                                       F.col("show_name").alias("name"), "imdb", "repaired_imdb", "repair")))
