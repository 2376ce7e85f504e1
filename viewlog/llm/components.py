"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog import settings
from viewlog.llm.columns import dealt_anew

_PART_LINKS = 250_000


def _state(links: DataFrame) -> tuple[int, int]:
    """Number and checksum of the links."""
    return tuple(links.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("node", "other")), F.lit(0))).first())


def _hang_on_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node, itself included, to the smallest of them.

    ``links`` points from nodes to neighbours. With ``larger_only``, just the
    neighbours above the node move; the smallest then keeps the node itself.
    """
    smallest = links.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select(dealt_anew("node"), F.least("node", "least").alias("least"))
    moved = links.where("other > node") if larger_only else links
    moved = moved.join(smallest, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    if not larger_only:
        moved = moved.unionByName(smallest.select("node", F.col("least").alias("other")))
    return moved.where("node <> other").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each node of ``links`` (long columns ``a`` and ``b``) as ``node`` with its ``component``, the smallest node.

    Alternates between hanging every node's larger and smaller neighbours on
    the smallest, which leaves each component a star after few rounds. No task
    needs a node's neighbours together. Links with a null end are ignored; a
    node linked only to itself has no row.
    """
    settings.ensure_checkpoint_dir(links.sparkSession)
    ends = F.greatest(a, b).alias("node"), F.least(a, b).alias("other")
    links = links.where(F.col(a) != F.col(b)).select(*ends).distinct().checkpoint()
    state = _state(links)
    while state[0]:
        # A small table in few parts keeps the rounds from writing thousands of tiny files.
        parts = -(-state[0] // _PART_LINKS)
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        spread = _hang_on_smallest(both.coalesce(parts), larger_only=True)
        links = _hang_on_smallest(spread.coalesce(parts), larger_only=False).coalesce(parts).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    return (links.select("node", F.col("other").alias("component"))
            .unionByName(links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()))
