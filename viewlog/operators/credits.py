"""The crewlist: one row per viewing and director, writer or cast credit.

Credits are found through the watchlist's ``imdb_id``: the episode for an
episode row, else the film or series. Director and writer lists are split on
commas without trimming; the text ``\\N`` is kept as an id that has no name.
Nothing is deduplicated: a rewatch or a credit listed twice gives identical
rows.

Plan shape: the catalog's credit tables are cut to watched ids first, so only
watched titles' lists are split. Names are looked up once on the credit side,
before the fan-out to viewings, and the three roles share one name lookup and
one join to the viewings. Viewings that differ only in their dates meet the
credits as one row with their number and are repeated last, so the fan-out is
never shuffled. A title with very many viewings is salted across several tasks
(see ``attach_viewings``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.functions import split_list
from viewlog.operators.watch import cut_to_keys, salted_join

CREWLIST_COLUMNS = [
    "type", "crew_type", "crew_name", "crew_id", "name", "my_rating", "cinema_flag",
    "first_watch_flag", "runtime", "season", "episode_number", "imdb_title_id", "imdb_episode_id",
    "imdb_title_url", "imdb_id",
]

# What a crewlist row takes from the viewing.
VIEWING_COLUMNS = ["type", "name", "my_rating", "cinema_flag", "first_watch_flag", "runtime", "season", "episode_number",
                   "imdb_title_id", "imdb_episode_id", "imdb_title_url", "imdb_id"]

# Role tags of the crewlist, and the crew list that each listed role reads.
LIST_ROLES = {"Director": "director_ids", "Writer": "writer_ids"}
CAST_ROLE = "Cast"


def listed_credits(crew: DataFrame, role: str | list, drop_unknown: bool = False) -> DataFrame:
    """One row per title and id listed in the crew lists of ``role`` (one role
    or several, read in one pass over the crew table).

    A NULL list still gives one row, with a NULL id. With ``drop_unknown``,
    the ``\\N`` placeholder and NULL lists give no row.
    """
    roles = [role] if isinstance(role, str) else list(role)
    lists = F.array(*[F.struct(F.lit(r).alias("crew_type"), F.col(LIST_ROLES[r]).alias("ids")) for r in roles])
    per_role = crew.select("imdb_id", F.inline(lists))
    ids = split_list("ids")
    gen = F.explode(ids) if drop_unknown else F.explode_outer(ids)
    out = per_role.select("imdb_id", "crew_type", gen.alias("crew_id"))
    if drop_unknown:
        out = out.where(F.col("crew_id") != "\\N")
    return out


def cast_pairs(cast: DataFrame) -> DataFrame:
    return cast.select("imdb_id", F.lit(CAST_ROLE).alias("crew_type"), F.col("cast_id").alias("crew_id"))


def named(credits: DataFrame, people: DataFrame) -> DataFrame:
    """Credits with the person's name, NULL when the id is unknown."""
    names = cut_to_keys(people, "crew_id", credits, "crew_id")
    return credits.join(names, "crew_id", "left")


def viewings(watch: DataFrame) -> DataFrame:
    """Watchlist rows without their dates, equal ones once with their number in ``times``."""
    return watch.groupBy(*VIEWING_COLUMNS).agg(F.count(F.lit(1)).alias("times"))


def repeated(rows: DataFrame) -> DataFrame:
    """Each row as often as its column ``times`` says."""
    return rows.withColumn("_n", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times")))).drop("_n", "times")


def attach_viewings(credits: DataFrame, watch: DataFrame, fill_director_id: bool = False,
                    rows_per_task: int = 1_000_000, counted: bool = False) -> DataFrame:
    """Every pair of a named credit and a viewing of its title.

    Director rows carry a NULL ``imdb_id`` unless ``fill_director_id``. With
    ``counted``, viewings that differ only in their dates share a row, which has
    their number in ``times``; :func:`repeated` gives every pair its own.

    A title viewed more than ``rows_per_task`` times would put all its pairs
    in one task. Its viewings are spread over salt buckets at random and its
    credits are repeated once per bucket, so each (title, bucket) key holds at
    most about ``rows_per_task`` viewings. Other titles use bucket 0.
    ``watch`` is a watchlist or its :func:`viewings`.
    """
    w = watch if "times" in watch.columns else viewings(watch)
    # A row that stands for very many is cut into parts, which buckets can share.
    part = min(rows_per_task, 10_000)
    w = (w.withColumn("_first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("times") - 1, F.lit(part).cast("long"))))
         .withColumn("times", F.least(F.col("times") - F.col("_first"), F.lit(part).cast("long"))))
    joined = salted_join(w, credits, "imdb_id", "inner", rows_per_task, "times")
    imdb_id = F.col("imdb_id")
    if not fill_director_id:
        imdb_id = F.when(F.col("crew_type") != "Director", imdb_id)
    pairs = joined.withColumn("imdb_id", imdb_id).select(*CREWLIST_COLUMNS, "times")
    return pairs if counted else repeated(pairs)


def watched_credits(watch: DataFrame, roles, crew: DataFrame | None = None, cast: DataFrame | None = None,
                    drop_unknown: bool = False) -> DataFrame:
    """Credits of the given roles on the titles in ``watch``, before names and viewings are attached."""
    parts = []
    listed = [r for r in roles if r in LIST_ROLES]
    if listed:
        crew_cut = cut_to_keys(crew, "imdb_id", watch, "imdb_id")
        parts.append(listed_credits(crew_cut, listed, drop_unknown))
    if CAST_ROLE in roles:
        parts.append(cast_pairs(cut_to_keys(cast, "imdb_id", watch, "imdb_id")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def role_credits(watch: DataFrame, people: DataFrame, roles, crew: DataFrame | None = None,
                 cast: DataFrame | None = None, drop_unknown: bool = False,
                 fill_director_id: bool = False, rows_per_task: int = 1_000_000, counted: bool = False) -> DataFrame:
    """Crewlist rows of the given roles (``Director``, ``Writer``, ``Cast``)."""
    credits = watched_credits(watch, roles, crew, cast, drop_unknown)
    return attach_viewings(named(credits, people), watch, fill_director_id, rows_per_task, counted)


def director_credits(crew: DataFrame, watch: DataFrame, people: DataFrame,
                     drop_unknown: bool = False, fill_director_id: bool = False) -> DataFrame:
    """One named row per viewing and credited director."""
    return role_credits(watch, people, ["Director"], crew=crew, drop_unknown=drop_unknown,
                        fill_director_id=fill_director_id)


def writer_credits(crew: DataFrame, watch: DataFrame, people: DataFrame,
                   drop_unknown: bool = False) -> DataFrame:
    """One named row per viewing and credited writer."""
    return role_credits(watch, people, ["Writer"], crew=crew, drop_unknown=drop_unknown)


def cast_credits(cast: DataFrame, watch: DataFrame, people: DataFrame) -> DataFrame:
    """One named row per viewing and acting credit."""
    return role_credits(watch, people, [CAST_ROLE], cast=cast)


def crewlist(crew: DataFrame, cast: DataFrame, watch: DataFrame, people: DataFrame,
             drop_unknown: bool = False, fill_director_id: bool = False,
             rows_per_task: int = 1_000_000, counted: bool = False) -> DataFrame:
    """Directors, writers and cast of every viewing, duplicates kept; for ``counted`` see :func:`attach_viewings`."""
    return role_credits(watch, people, ["Director", "Writer", CAST_ROLE], crew=crew, cast=cast,
                        drop_unknown=drop_unknown, fill_director_id=fill_director_id,
                        rows_per_task=rows_per_task, counted=counted)


def crew_credits_flat(crew: DataFrame, people: DataFrame) -> DataFrame:
    """The whole catalog's director and writer lists: one row per title, role
    and listed person, with its 1-based place in the list and the name.

    Pieces are split as in the crewlist; a NULL list gives one row with a NULL
    id and position.
    """
    parts = []
    for role, column in LIST_ROLES.items():
        parts.append(crew.select(
            "imdb_id", F.lit(role).alias("crew_type"),
            F.posexplode_outer(split_list(column)).alias("pos", "crew_id")))
    credits = reduce(lambda a, b: a.unionByName(b), parts)
    return named(credits, people).select(
        "imdb_id", "crew_type", (F.col("pos") + 1).cast("int").alias("position"), "crew_id", "crew_name")
