import collections
import datetime
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from viewlog import settings

AS_OF = datetime.date(2024, 3, 1)


def data_dir(name: str) -> str:
    """A table folder under $TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="viewlog-test-")
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", scratch + "/checkpoint")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.conf.set(settings.AS_OF_CONF, AS_OF.isoformat())
    s.conf.set(settings.OUTPUT_CONF, scratch + "/published")
    yield s


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    """Rows as a multiset of normalised tuples."""
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)
