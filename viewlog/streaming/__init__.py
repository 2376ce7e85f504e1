"""Keeping the published tables current while the logs grow, as streams.

The two logs are read as Structured Streaming sources of appended Parquet
files; the catalog tables are static. Every watchlist and crewlist row depends
only on its own log row and the catalog, so each micro-batch is enriched on its
own with the batch operators and appended. Season lengths are right in a
micro-batch because each depends only on its own log row and the catalog.

Exactly once: each micro-batch is written to its own folder, named by batch
id, with overwrite. A batch replayed after a stop replaces its own folder, and
the checkpoint records which files have been read, so nothing is lost or
doubled. The daily totals are a streaming aggregation with no watermark: late
rows always update their day, and the state (one row per day) lives in the
checkpoint.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog import __version__, settings
from viewlog.functions import utc_date
from viewlog.operators import catalog, credits, logs, watch
from viewlog.sources import file_status, locate, read_table, stream_log

BATCH_COLUMN = "batch_id"

WATCHLIST_SCHEMA = (
    "type string, watch_date date, name string, my_rating int, cinema_flag boolean, first_watch_flag boolean, "
    "release_year int, runtime int, genres string, imdb_rating double, imdb_title_id string, season int, "
    "episode_number int, imdb_episode_id string, imdb_title_url string, imdb_id string")
CREWLIST_SCHEMA = (
    "type string, crew_type string, crew_name string, crew_id string, name string, my_rating int, "
    "cinema_flag boolean, first_watch_flag boolean, runtime int, season int, episode_number int, "
    "imdb_title_id string, imdb_episode_id string, imdb_title_url string, imdb_id string")


def _run_dir(spark: SparkSession, name: str, base_dir: str, out_dir: str | None, as_of=None) -> str:
    """Folder of a stream's output and checkpoint.

    There is one per input folder, as-of date and library version, so no run
    resumes state that other settings made. A log kept as a single file is not
    appended to but written anew; each version of it then has state of its own.
    """
    state = [base_dir, str(as_of), __version__]
    for log in ("film_log", "series_log"):
        found = file_status(spark, locate(spark, base_dir, log))
        if not found.isDirectory():
            state += [log, str(found.getLen()), str(found.getModificationTime())]
    tag = hashlib.sha1("|".join(state).encode()).hexdigest()[:12]
    return f"{out_dir.rstrip('/') if out_dir else settings.output_dir(spark) + '/streams'}/{name}-{tag}"


class _Catalog:
    """Static cleaned catalog tables shared by every micro-batch."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.base_dir = spark, base_dir
        self.titles = catalog.clean_titles(self._raw("titles"))
        self.episodes = catalog.clean_episodes(self._raw("episodes"))
        self.ratings = catalog.clean_ratings(self._raw("ratings"))

    def _raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def crew(self):
        return catalog.clean_crew(self._raw("crew"))

    @property
    def cast(self):
        return catalog.clean_cast(self._raw("principals"))

    @property
    def people(self):
        return catalog.clean_people(self._raw("people"))


def _batch_writer(path: str, build):
    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
    return write


def _run(stream: DataFrame, out: str, ck: str, write) -> None:
    q = (stream.writeStream.foreachBatch(write).option("checkpointLocation", ck)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batch folders under ``path``; empty before the first batch."""
    if file_status(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*[c.strip().split(" ")[0] for c in schema.split(",")])


def _film_rows(cat: _Catalog):
    def build(batch: DataFrame) -> DataFrame:
        films = watch.enrich_films(logs.clean_film_log(batch), cat.titles, cat.ratings)
        return watch.watchlist(films, _empty_episodes(batch.sparkSession))
    return build


def _series_rows(cat: _Catalog, as_of):
    def build(batch: DataFrame) -> DataFrame:
        series = logs.clean_series_log(batch, as_of)
        eps = watch.enrich_episodes(series, cat.episodes, cat.titles, cat.ratings, as_of)
        return watch.watchlist(_empty_films(batch.sparkSession), eps)
    return build


def _empty_films(spark):
    return spark.createDataFrame([], "type string, watch_date date, name string, my_rating int, "
                                     "cinema_flag boolean, first_watch_flag boolean, release_year int, "
                                     "runtime int, genres string, imdb_rating double, imdb_title_id string")


def _empty_episodes(spark):
    return spark.createDataFrame([], "type string, watch_date date, name string, release_year int, "
                                     "runtime int, genres string, imdb_rating double, season int, "
                                     "episode_number int, imdb_title_id string, imdb_episode_id string")


def _stream_watch_rows(spark, base_dir, out, as_of, wrap):
    cat = _Catalog(spark, base_dir)
    build_f, build_s = _film_rows(cat), _series_rows(cat, as_of)
    _run(stream_log(spark, base_dir, "film_log"), out, f"{out}/_checkpoint/film",
         _batch_writer(f"{out}/film", lambda b: wrap(build_f(b), cat)))
    _run(stream_log(spark, base_dir, "series_log"), out, f"{out}/_checkpoint/series",
         _batch_writer(f"{out}/series", lambda b: wrap(build_s(b), cat)))


def watchlist_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Append watchlist rows for newly logged viewings; returns the table."""
    as_of = settings.resolve_as_of(spark, as_of)
    out = _run_dir(spark, "watchlist", base_dir, out_dir, as_of)
    _stream_watch_rows(spark, base_dir, out, as_of, wrap=lambda df, cat: df)
    return (_read_batches(spark, f"{out}/film", WATCHLIST_SCHEMA)
            .unionByName(_read_batches(spark, f"{out}/series", WATCHLIST_SCHEMA)))


def crewlist_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Append crewlist rows for newly logged viewings; returns the table."""
    as_of = settings.resolve_as_of(spark, as_of)
    out = _run_dir(spark, "crewlist", base_dir, out_dir, as_of)
    settings.ensure_checkpoint_dir(spark)

    def to_credits(wl: DataFrame, cat: _Catalog) -> DataFrame:
        # The batch's viewings are used several times, so they are computed once.
        return credits.crewlist(cat.crew, cat.cast, credits.viewings(wl).checkpoint(), cat.people)

    _stream_watch_rows(spark, base_dir, out, as_of, wrap=to_credits)
    return (_read_batches(spark, f"{out}/film", CREWLIST_SCHEMA)
            .unionByName(_read_batches(spark, f"{out}/series", CREWLIST_SCHEMA)))


def daily_minutes_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Films and minutes per UTC day, updated as film log rows arrive.

    Minutes of a viewing are the runtimes of all catalog rows of its id, so a
    title listed twice counts twice, as in the watchlist. That sum is taken per
    id on the static catalog first, so the stream joins one row per id.
    """
    out = _run_dir(spark, "daily_minutes", base_dir, out_dir)
    titles = catalog.clean_titles(read_table(spark, base_dir, "titles"))
    per_id = (titles.where(F.col("imdb_title_id").isNotNull()).groupBy("imdb_title_id")
              .agg(F.sum("runtime").alias("title_minutes")))
    films = stream_log(spark, base_dir, "film_log").where(F.col("watch_date").isNotNull())
    rows = films.select(utc_date("watch_date").alias("watch_date"), F.col("imdb").alias("imdb_title_id"))
    totals = (rows.join(per_id, "imdb_title_id", "left")
              .groupBy("watch_date")
              .agg(F.count(F.lit(1)).alias("films"),
                   F.coalesce(F.sum("title_minutes"), F.lit(0)).cast("bigint").alias("minutes")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/table")

    q = (totals.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{out}/table").select("watch_date", "films", "minutes")
