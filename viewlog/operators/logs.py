"""Cleaning the two hand-kept viewing logs, and checking their ids.

A film row is one viewing. A series row is one viewing of one season; its
``log_seq`` is the row's unique, increasing position in the log and serves as
the viewing id. Nothing is deduplicated: equal rows are separate viewings.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog.functions import as_date_literal, utc_date, whole_number, yes_flag
from viewlog.operators.watch import cut_to_keys


def clean_film_log(film_log: DataFrame) -> DataFrame:
    """Typed date and rating, yes-flags as booleans and a ``Film`` tag.

    A flag is true for exactly ``Yes``, false when blank and NULL for any
    other text. The id is kept exactly as entered.
    """
    return film_log.select(
        F.lit("Film").alias("type"),
        utc_date("watch_date").alias("watch_date"),
        F.col("name"),
        whole_number("rating").alias("my_rating"),
        yes_flag("cinema").alias("cinema_flag"),
        yes_flag("first_watch").alias("first_watch_flag"),
        F.col("imdb").alias("imdb_title_id"),
    )


def clean_series_log(series_log: DataFrame, as_of) -> DataFrame:
    """Viewing id, typed season and progress, days spent and a ``Series`` tag.

    ``watch_duration_days`` runs from the start date to the end date, or to
    ``as_of`` while the season is unfinished; ``end_date`` itself stays NULL.
    """
    start = F.col("start_date").cast("date")
    end = F.col("end_date").cast("date")
    return series_log.select(
        F.lit("Series").alias("type"),
        F.col("log_seq").cast("bigint").alias("watched_season_id"),
        start.alias("start_date"),
        end.alias("end_date"),
        F.datediff(F.coalesce(end, as_date_literal(as_of)), start).alias("watch_duration_days"),
        F.col("show_name").alias("name"),
        whole_number("season").alias("season"),
        whole_number("latest_episode").alias("latest_episode"),
        F.col("imdb").alias("imdb_title_id"),
    )


def imported_logs(film_log: DataFrame, series_log: DataFrame) -> DataFrame:
    """Both logs, read with their ``bad_cells``, as one table; columns that a log lacks are NULL."""
    films = film_log.select(
        F.lit("film").alias("log"), utc_date("watch_date").alias("day"), "name", "imdb", "watched_with", "rating", "cinema",
        "first_watch", "bad_cells")
    series = series_log.select(
        F.lit("series").alias("log"), "log_seq", F.col("start_date").alias("day"), F.col("end_date").alias("end_day"),
        F.col("show_name").alias("name"), "imdb", "watched_with", "season", "latest_episode", "bad_cells")
    return films.unionByName(series, allowMissingColumns=True).select(
        "log", "log_seq", "day", "end_day", "name", "imdb", "watched_with", "rating", "cinema", "first_watch", "season",
        "latest_episode", "bad_cells")


def number_series_viewings(series_log: DataFrame, range_rows: int = 1_000_000) -> DataFrame:
    """Dense 1-based position of each row when ordered by ``log_seq``.

    A single global ``row_number`` would pull every row into one task. Rows
    are instead numbered within ranges of about ``range_rows`` rows each, however
    the values of ``log_seq`` are spread. Each range then adds the row count of
    all ranges before it. Only one count per range is ever gathered.
    """
    ranged = log_ranges(series_log, range_rows)
    local = ranged.withColumn(
        "local_no", F.row_number().over(Window.partitionBy("range_id").orderBy("log_seq")))
    counts = ranged.groupBy("range_id").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select(
        "range_id",
        (F.sum("n").over(Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("before"))
    return (local.join(offsets, "range_id")
            .select("log_seq",
                    (F.coalesce(F.col("before"), F.lit(0)) + F.col("local_no")).cast("bigint")
                    .alias("watched_season_id")))


def log_ranges(series_log: DataFrame, range_rows: int) -> DataFrame:
    """``log_seq`` with ``range_id``, which rises with it and changes about every ``range_rows`` rows."""
    parts = -(-series_log.count() // range_rows)
    # Estimated quantiles suffice as bounds: they decide how even the ranges are, not which row comes first.
    bounds = series_log.approxQuantile("log_seq", [k / parts for k in range(1, parts)], 1 / (4 * parts)) if parts > 1 else []
    splits = [float("-inf"), *sorted(set(bounds)), float("inf")]
    place = F.lit(0.0)
    rows = series_log.select("log_seq", F.col("log_seq").cast("double").alias("_at"))
    if len(splits) > 2:
        rows = Bucketizer(splits=splits, inputCol="_at", outputCol="_range").transform(rows)
        place = F.col("_range")
    return rows.select("log_seq", place.cast("bigint").alias("range_id"))


def title_id_audit(films: DataFrame, series: DataFrame, titles: DataFrame) -> DataFrame:
    """Each logged name beside the catalog name of its id, with a status.

    ``films`` and ``series`` are the cleaned logs and ``titles`` the cleaned
    catalog. Status is ``not_found`` for a missing or unknown id, ``match``
    when the names are equal exactly and ``differs`` otherwise. Names in the
    logs are shorthand, so ``differs`` is a prompt to look, not an error.
    """
    logged = (films.select(F.lit("film").alias("log"), F.lit(None).cast("bigint").alias("log_seq"),
                           "name", F.col("imdb_title_id").alias("imdb"))
              .unionByName(series.select(F.lit("series").alias("log"),
                                         F.col("watched_season_id").alias("log_seq"),
                                         "name", F.col("imdb_title_id").alias("imdb"))))
    catalog = (cut_to_keys(titles, "imdb_title_id", logged, "imdb")
               .select(F.col("imdb_title_id").alias("imdb"), F.col("imdb_name").alias("catalog_name"),
                       F.lit(True).alias("_found")))
    joined = logged.join(catalog, "imdb", "left")
    status = (F.when(F.col("_found").isNull(), "not_found")
              .when(F.col("name") == F.col("catalog_name"), "match")
              .otherwise("differs"))
    return joined.select("log", "log_seq", "name", "imdb", "catalog_name", status.alias("status"))
