"""Plan shape of the published tables: no Python in the plan, no nested loops."""

import pytest

from pyspark.sql import functions as F

from viewlog.operators import audits, credits, logs
from viewlog.plans import jobs

from .conftest import data_dir


@pytest.mark.parametrize("build", [lambda i: i.watchlist(), lambda i: credits.crewlist(i.crew, i.cast, i.watchlist(), i.people),
                                   lambda i: logs.title_id_audit(i.films, i.series, i.titles)])
def test_plan_stays_in_the_jvm(spark, build):
    df = build(jobs.Inputs(spark, data_dir("sf0.001")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_watchlist_scan_prunes_columns(spark):
    df = jobs.Inputs(spark, data_dir("sf0.001")).watchlist()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "primaryTitle" in plan and "originalTitle" not in plan and "watched_with" not in plan


def test_a_key_with_most_rows_is_split(spark):
    # Made-up viewings, four in five of one title, looked up without broadcasting.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        title = F.concat(F.lit("tt"), F.when(F.col("id") % 5 > 0, 1).otherwise(F.col("id")))
        rows = spark.range(0, 300_000, 1, 8).select(title.alias("crew_id"), F.xxhash64("id").alias("text"))
        people = spark.range(1000).select(F.concat(F.lit("tt"), "id").alias("crew_id"), F.lit("x").alias("crew_name"))
        found = (credits.named(rows, people).groupBy(F.spark_partition_id())
                 .agg(F.count(F.lit(1)).alias("count"), F.max("text")).collect())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert sum(r["count"] for r in found) == 300_000
    assert max(r["count"] for r in found) < 100_000


def test_credits_are_dealt_out_before_they_are_grouped(spark):
    # Made-up credits, half of them of one title.
    rows = spark.range(100).selectExpr("concat('tt', if(id % 2 = 0, 0, id)) AS tconst", "'actor' AS category",
                                       "if(id = 2, null, concat('nm', id % 10)) AS nconst")
    found = audits.title_credit_profile(rows, rows_per_task=10)
    lowest = found._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]
    assert "Aggregate" not in lowest and ", 11)" in lowest.splitlines()[0]
    assert {(r.imdb_id, r.credits, r.people) for r in found.collect()} == {("tt0", 50, 5), *((f"tt{n}", 1, 1) for n in range(1, 100, 2))}
