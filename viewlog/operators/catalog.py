"""Typed lookup tables from the raw title catalog.

Each function takes the raw text table and returns a narrow typed table. They
are pure projections and filters: no shuffle, and Catalyst prunes the unused
columns down into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.functions import (
    PLAIN_NULL_TOKENS,
    TITLE_NULL_TOKENS,
    decimal_number,
    lenient_int,
    null_if_token,
    strict_int,
    trimmed_field,
)

# Principal credit categories that count as acting.
ACTING_CATEGORIES = ("actor", "actress")


def clean_titles(titles: DataFrame, null_tokens=TITLE_NULL_TOKENS) -> DataFrame:
    """One typed row per title row: id, name, years, runtime, genres and type.

    The title table reads ``\\N``, ``NA``, the empty string and a single space
    as missing, with no trimming. Years and runtime must be plain integers;
    text such as ``90 min`` or ``45.5`` is missing. Repeated rows stay.
    """
    f = {c: null_if_token(c, null_tokens) for c in
         ("tconst", "titleType", "primaryTitle", "startYear", "endYear", "runtimeMinutes", "genres")}
    return titles.select(
        f["tconst"].alias("imdb_title_id"),
        f["primaryTitle"].alias("imdb_name"),
        strict_int(f["startYear"]).alias("title_start_year"),
        strict_int(f["endYear"]).alias("title_end_year"),
        strict_int(f["runtimeMinutes"]).alias("runtime"),
        f["genres"].alias("genres"),
        f["titleType"].alias("title_type"),
    )


def clean_episodes(episodes: DataFrame, null_tokens=PLAIN_NULL_TOKENS) -> DataFrame:
    """Episode id, series id and integer season and episode numbers."""
    return episodes.select(
        trimmed_field("tconst", null_tokens).alias("imdb_episode_id"),
        trimmed_field("parentTconst", null_tokens).alias("imdb_title_id"),
        lenient_int(trimmed_field("seasonNumber", null_tokens)).alias("imdb_season"),
        lenient_int(trimmed_field("episodeNumber", null_tokens)).alias("imdb_episode_number"),
    )


def clean_ratings(ratings: DataFrame, null_tokens=PLAIN_NULL_TOKENS) -> DataFrame:
    """Title or episode id and its average public rating as a double."""
    return ratings.select(
        trimmed_field("tconst", null_tokens).alias("imdb_id"),
        decimal_number(trimmed_field("averageRating", null_tokens)).alias("imdb_rating"),
    )


def clean_crew(crew: DataFrame, null_tokens=PLAIN_NULL_TOKENS) -> DataFrame:
    """Id with its director and writer lists, still unsplit text."""
    return crew.select(
        trimmed_field("tconst", null_tokens).alias("imdb_id"),
        trimmed_field("directors", null_tokens).alias("director_ids"),
        trimmed_field("writers", null_tokens).alias("writer_ids"),
    )


def clean_cast(principals: DataFrame, categories=ACTING_CATEGORIES,
               null_tokens=PLAIN_NULL_TOKENS) -> DataFrame:
    """Acting credits as (title, person) pairs; repeated credits stay."""
    category = trimmed_field("category", null_tokens)
    return (principals
            .where(category.isin(*categories))
            .select(trimmed_field("tconst", null_tokens).alias("imdb_id"),
                    trimmed_field("nconst", null_tokens).alias("cast_id")))


def clean_people(people: DataFrame, null_tokens=PLAIN_NULL_TOKENS) -> DataFrame:
    """Person id and primary name."""
    return people.select(
        trimmed_field("nconst", null_tokens).alias("crew_id"),
        trimmed_field("primaryName", null_tokens).alias("crew_name"),
    )


def principal_credits(principals: DataFrame, null_tokens=PLAIN_NULL_TOKENS) -> DataFrame:
    """Every principal credit typed: title, ordering, person and category."""
    return principals.select(
        trimmed_field("tconst", null_tokens).alias("imdb_id"),
        lenient_int(trimmed_field("ordering", null_tokens)).alias("ordering"),
        trimmed_field("nconst", null_tokens).alias("crew_id"),
        trimmed_field("category", null_tokens).alias("category"),
    )


def title_facts(titles: DataFrame) -> DataFrame:
    """Distinct facts per title id, for reports that need one row per title.

    Exact repeated rows of the catalog collapse; this is for reporting only and
    is never used on the published tables, which keep the catalog's repeats.
    """
    return clean_titles(titles).dropDuplicates(["imdb_title_id"]).where(F.col("imdb_title_id").isNotNull())
