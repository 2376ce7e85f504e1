"""A merged series watchlist equals one built from scratch."""

import datetime
import tempfile

import pytest
from viewlog.plans.jobs import Inputs


def test_pace_outliers(spark):
    from viewlog.operators import audits

    rows = [(1, "tt1", 1, 3, 2, 1.0), (2, "tt1", 2, 3, 0, 3.0), (3, "tt1", 3, 3, 2, 1.0), (4, "tt1", 4, 3, 8, 0.4),
            (5, "tt2", 1, 3, 2, 9.0), (6, "tt1", 5, 3, 2, 2.0), (7, None, 1, 3, 2, 9.0)]
    pace = spark.createDataFrame(rows, "log_seq long, imdb_title_id string, season int, episodes long, "
                                       "watch_duration_days int, episodes_per_day double")
    found = {r.log_seq: (r.usual_pace, r.pace) for r in audits.season_pace_outliers(pace).collect()}
    assert found == {2: (1.0, "fast"), 4: (1.0, "slow")}
