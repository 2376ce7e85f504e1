"""What a new catalog download changed.

Both versions of a table are reduced to keys and a 64-bit digest of each other
field, which is all that the comparison shuffles, and only once. Digests are
compared only between rows of the same key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.sources import CATALOG_COLUMNS

# The columns that identify a row of each catalog table.
CATALOG_KEYS = {"titles": ["tconst"], "episodes": ["tconst"], "ratings": ["tconst"], "crew": ["tconst"],
                "principals": ["tconst", "ordering"], "people": ["nconst"]}


def row_digest(columns: list[str]) -> F.Column:
    """A 128-bit digest of the values of ``columns``."""
    # Hashing passes over NULLs, so the digest takes in where they are.
    values = [*columns, *[F.col(c).isNull() for c in columns]]
    return F.struct(F.xxhash64(*values), F.xxhash64(F.lit(1), *values))


def table_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose rows differ between two versions of a table of text columns.

    Returns ``keys``, ``change`` (``added``, ``removed`` or ``changed``) and
    ``changed_columns``, sorted, which is empty unless the row changed. Rows
    that repeat count once; where a key has several different rows, the least and
    greatest digests of each version are compared. NULL equals only NULL.
    """
    columns = sorted(c for c in after.columns if c not in keys)
    digests = [F.xxhash64(c).alias(c) for c in columns]  # of NULL: the seed
    both = (before.select(*keys, F.lit(False).alias("_new"), *digests)
            .unionByName(after.select(*keys, F.lit(True).alias("_new"), *digests)))

    def bound(column: str, new: bool, least: bool):
        own = F.when(F.col("_new") == new, F.col(column))
        return (F.min(own) if least else F.max(own)).alias(f"_{new:d}{least:d}{column}")

    # Few keys repeat, so rows are dealt out before they are grouped.
    bounds = both.repartition(*keys).withColumn("_row", F.xxhash64(*columns)).groupBy(*keys).agg(
        F.min("_new").alias("_only_new"), F.max("_new").alias("_any_new"),
        *[bound(c, new, least) for c in [*columns, "_row"] for new in (False, True) for least in (False, True)])

    def differs(c: str):
        return (F.col(f"_00{c}") != F.col(f"_10{c}")) | (F.col(f"_01{c}") != F.col(f"_11{c}"))

    change = F.when(F.col("_only_new"), "added").when(~F.col("_any_new"), "removed").otherwise("changed")
    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in columns]))
    return (bounds.where((change != "changed") | differs("_row"))
            .select(*keys, change.alias("change"), F.when(change == "changed", changed)
                    .otherwise(F.array().cast("array<string>")).alias("changed_columns")))


def catalog_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """The changes of all catalog tables between two downloads, raw tables by name.

    ``key_value`` is the key, its parts joined by ``|``.
    """
    parts = []
    for name, keys in CATALOG_KEYS.items():
        columns = CATALOG_COLUMNS[name]
        found = table_changes(before[name].select(columns), after[name].select(columns), keys)
        parts.append(found.select(F.lit(name).alias("table_name"), F.concat_ws("|", *keys).alias("key_value"), "change",
                                  "changed_columns"))
    return reduce(lambda a, b: a.unionByName(b), parts)
