"""A refresh after a catalog change rewrites only what the change touches."""

import os
import tempfile

from viewlog.operators import credits
from viewlog.plans.jobs import Inputs

from .conftest import bag


def _files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_further_viewings_add_no_credits_to_store(spark):
    # Made-up viewings: one film seen 300 times.
    row = {"type": "'Film'", "imdb_id": "'tt1'", "imdb_title_id": "'tt1'"}
    seen = spark.range(300).selectExpr(*[f"{row.get(c, 'cast(null as int)')} as {c}" for c in credits.VIEWING_COLUMNS])
    named = spark.createDataFrame([("tt1", "Cast", "nm1", "A")], "imdb_id string, crew_type string, crew_id string, crew_name string")
    stored = credits.attach_viewings(named, seen, counted=True)
    assert [r.times for r in stored.collect()] == [300]
    assert bag(credits.repeated(stored).collect()) == bag(credits.attach_viewings(named, seen).collect())
