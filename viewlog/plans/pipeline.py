"""Jobs that publish tables: the full refresh, catalog staging and quarantine.

Each published table is replaced whole on every run. The crewlist is built
from the watchlist as it was written, not from its plan, so the second stage
starts from storage: lost executors recompute only from the written table,
and the two tables agree even when the clock or inputs move between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlog import settings
from viewlog.operators import audits, credits, lookup
from viewlog.plans.jobs import Inputs
from viewlog.sources import publish

_COUNTS = T.StructType([T.StructField("table_name", T.StringType()),
                        T.StructField("row_count", T.LongType())])


def _counts(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, _COUNTS)


def _publish_and_count(spark: SparkSession, df: DataFrame, path: str) -> int:
    publish(df, path)
    return spark.read.parquet(path).count()


def refresh_watch_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         as_of=None) -> DataFrame:
    """Publish the watchlist and the crewlist from the logs and the catalog.

    Returns the number of rows written to each table.
    """
    i = Inputs(spark, base_dir, as_of)
    out = settings.output_dir(spark, out_dir)
    wl_path, cl_path = f"{out}/watchlist", f"{out}/crewlist"
    n_watch = _publish_and_count(spark, i.watchlist(), wl_path)
    published = spark.read.parquet(wl_path)
    n_crew = _publish_and_count(spark, credits.crewlist(i.crew, i.cast, published, i.people), cl_path)
    return _counts(spark, [("watchlist", n_watch), ("crewlist", n_crew)])


def catalog_staging(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the six cleaned catalog tables as typed Parquet for later runs."""
    i = Inputs(spark, base_dir)
    out = settings.output_dir(spark, out_dir) + "/catalog"
    staged = {"titles": i.titles, "episodes": i.episodes, "ratings": i.ratings, "crew": i.crew,
              "cast": i.cast, "people": i.people}
    rows = [(name, _publish_and_count(spark, df, f"{out}/{name}")) for name, df in staged.items()]
    return _counts(spark, rows)


def log_id_repair(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish copies of both logs whose ``imdb`` is repaired, under ``repaired/``, and report every row's repair."""
    i = Inputs(spark, base_dir)
    logs = {"film": i.raw("film_log"), "series": i.raw("series_log")}
    found = lookup.title_id_lookup(lookup.logged_names(*logs.values()), i.titles, lookup.vote_counts(i.raw("ratings")))
    settings.ensure_checkpoint_dir(spark)
    repaired = {kind: lookup.repair_ids(log, kind, i.titles, i.episodes, found).checkpoint() for kind, log in logs.items()}
    out = settings.output_dir(spark, out_dir) + "/repaired"
    for kind, log in repaired.items():
        publish(log.withColumn("imdb", F.col("repaired_imdb")).select(*logs[kind].columns), f"{out}/{kind}_log")
    return lookup.repair_report(repaired["film"], repaired["series"])


def log_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write log rows that break basic rules, with reasons, to a quarantine
    table and return that table."""
    i = Inputs(spark, base_dir)
    path = settings.output_dir(spark, out_dir) + "/quarantine"
    publish(audits.log_quarantine(i.raw("film_log"), i.raw("series_log"), i.titles), path)
    return spark.read.parquet(path)
