"""Run-wide settings: the as-of date and the shared folder for written state.

A run reads the clock once. ``as_of`` closes open date ranges (an unfinished
season runs to it) and gives the current year to series still running. It is
resolved in this order: an explicit argument, the session setting
``viewlog.as_of``, a default fixed with :func:`configure`, and finally the
session's current date, read once.
"""

from __future__ import annotations

import datetime as _dt
import tempfile

from pyspark.sql import SparkSession

AS_OF_CONF = "viewlog.as_of"
OUTPUT_CONF = "viewlog.output.dir"

_defaults: dict = {"as_of": None}


def configure(as_of=None) -> None:
    """Fix the as-of date for every later run in this process."""
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    _defaults["as_of"] = as_of


def resolve_as_of(spark: SparkSession, as_of=None) -> _dt.date:
    if as_of is not None:
        return _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    conf = spark.conf.get(AS_OF_CONF, None)
    if conf:
        return _dt.date.fromisoformat(conf)
    if _defaults["as_of"] is not None:
        return _defaults["as_of"]
    return spark.sql("SELECT current_date() AS d").first()["d"]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written state (``spark.checkpoint.dir``).

    On a cluster the setting is required. A single-machine session without it
    gets a fresh private folder under the system temporary folder, used for
    this process only.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        if "local_dir" not in _defaults:
            _defaults["local_dir"] = tempfile.mkdtemp(prefix="viewlog-")
        d = _defaults["local_dir"]
        spark.conf.set("spark.checkpoint.dir", d)
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder, if not yet set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Where published tables go: the argument, ``viewlog.output.dir``, or a
    ``published`` folder beside the shared checkpoint folder."""
    if out_dir:
        return out_dir.rstrip("/")
    conf = spark.conf.get(OUTPUT_CONF, None)
    if conf:
        return conf.rstrip("/")
    return shared_dir(spark) + "/published"
