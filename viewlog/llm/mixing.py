"""Mixing sources to target weights.

Each source is one stream of words, cut into blocks of a fixed number of
words. Every output shard draws how many of its slots each source fills. The
slots of a source are numbered through all shards, and a pseudorandom
permutation of its block numbers says which block a slot takes; after the last
block the source starts over with another permutation. Blocks and slots meet in
a join on the block number. Everything depends on hashes of the data alone, so
reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog import settings
from viewlog.llm.columns import dealt_anew, others, quoted

_SPACE = r"\x20\x09-\x0D"
# Steps of the permutations: primes, of which at least one does not divide the number of blocks.
_STEPS = (8388593, 8388587)
_MOST_LISTING_TASKS = 4096


def source_targets(sizes: DataFrame, weights=(5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """``source_no``, ``source_size`` and ``target`` of each ``source`` of ``sizes``.

    Sources in code point order, null last, take ``weights`` in turn and share
    the size of everything. A target stops at ``most_repeats`` times the size
    of its source; the others share the rest by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    numbered = totals.select("source", "source_size", number.alias("source_no"), weight.alias("weight"),
                             (F.col("source_size") * most_repeats).alias("most"))
    # In the order in which rising water reaches their limits, sources are at the limit up to the first that is not.
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = numbered.withColumn(
        "level", (F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0)))
        / F.sum("weight").over(onward))
    free = F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level"))
    level = F.first(free, ignorenulls=True).over(everyone)
    return levels.select("source", "source_no", "source_size", F.least(
        F.col("most").cast("double"), F.coalesce(level * F.col("weight"), F.col("most").cast("double"))).alias("target"))


def _draw_slots(sources: DataFrame, slots: int, shard_slots: int) -> DataFrame:
    """How many slots of each shard each source fills (``drawn``).

    ``wanted`` is the number of slots that a source needs in all. It gets the
    whole part of its expected number in a shard; the slots left over are drawn
    with the remaining fractions as their chances.
    """
    shards = -(-slots // shard_slots)
    expected = (sources.withColumn("share", F.col("wanted") / slots)
                .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
                .withColumn("room", F.least(F.lit(shard_slots), F.lit(slots) - F.col("shard") * shard_slots))
                .withColumn("whole", F.floor(F.col("share") * F.col("room") + 1e-9))
                .withColumn("part", F.greatest(F.lit(0.0), F.col("share") * F.col("room") - F.col("whole"))))
    by_shard = Window.partitionBy("shard")
    up_to = by_shard.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edges = expected.select("shard", "source_no", "whole", "room", "part",
                            (F.sum("part").over(up_to) - F.col("part")).alias("at"))
    left = edges.groupBy("shard").agg((F.max("room") - F.sum("whole")).alias("left"), F.sum("part").alias("parts"))
    draws = (left.where("left > 0").withColumn("draw", F.explode(F.sequence(F.lit(1), F.col("left"))))
             .select("shard", (F.pmod(F.xxhash64("shard", "draw"), F.lit(1 << 30)) / float(1 << 30)
                               * F.col("parts")).alias("at")))
    marks = (edges.where("part > 0").select("shard", "at", "source_no")
             .unionByName(draws.withColumn("source_no", F.lit(None).cast("int"))))
    hit = F.last("source_no", ignorenulls=True).over(by_shard.orderBy("at", F.col("source_no").asc_nulls_last()))
    drawn = (marks.select("shard", F.col("source_no").alias("mark"), hit.alias("source_no")).where("mark IS NULL")
             .select("shard", "source_no", F.lit(1).cast("long").alias("drawn")))
    return (edges.select("shard", "source_no", F.col("whole").alias("drawn")).unionByName(drawn)
            .groupBy("shard", "source_no").agg(F.sum("drawn").alias("drawn")))


def plan(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", weights=(5, 2, 1),
         most_repeats: int = 3, block_words: int = 64, shard_slots: int = 65_536, spread: int = 1024) -> DataFrame:
    """What the mix takes of each document, block by block.

    Returns ``key``, ``source``, ``copy`` (numbers rows of equal key, text and source), ``size``
    (words of the text), ``source_size``, ``target``, and for each block that the document
    reaches into: ``first_word``, ``words`` and ``times`` (0 to
    ``most_repeats``). A document without words has one row with no words. Rows
    of a source are dealt to ``spread`` groups, so no task handles a large
    source alone. The columns hold for null sources and keys too.
    """
    settings.ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(quoted(key).alias("key"), quoted(source).cast("string").alias("source"),
                       F.xxhash64(quoted(text)).alias("text_hash"),
                       F.coalesce(F.regexp_count(quoted(text), F.lit(f"[^{_SPACE}]+")), F.lit(0)).cast("long").alias("size"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("key", "text_hash"), F.lit(spread))).checkpoint()
    sources = source_targets(rows, weights, most_repeats).checkpoint()
    # The last block of a source is short, so its slots are counted by the mean size of its blocks.
    blocks = F.ceil(F.col("source_size") / block_words)
    needs = sources.select("source_no", (F.col("target") * blocks / F.greatest("source_size", F.lit(1))).alias("wanted"))
    n_sources, wanted = needs.agg(F.count(F.lit(1)), F.sum("wanted")).first()
    slots = max(1, math.ceil(round(wanted or 0, 3)))

    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0))).alias("p")
             .join(sources.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source")))
             .select("p.source", "part", "part_start", "source_no", "source_size", "target"))
    within = Window.partitionBy("source_no", "part").orderBy("text_hash", "key", "size")
    start = F.col("part_start") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (rows.alias("r").join(parts.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source"))
                                   & (F.col("r.part") == F.col("p.part")))
              .select("key", "text_hash", "r.source", "size", "p.part", "part_start", "source_no", "source_size", "target")
              .withColumn("start", start)
              .withColumn("copy", F.row_number().over(Window.partitionBy("source_no", "part", "text_hash", "key")
                                                      .orderBy("size"))))
    last = F.greatest(F.col("start"), F.col("start") + F.col("size") - 1)
    pieces = (placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words),
                                                              F.floor(last / block_words))))
              .withColumn("from", F.greatest(F.col("start"), F.col("block") * block_words))
              .withColumn("words", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
                          - F.col("from")))

    shard_slots = max(shard_slots, 16 * n_sources)
    drawn = _draw_slots(needs, slots, shard_slots)
    # Numbering the slots brings the shards of a source together; before the slots are listed they part again.
    tasks = min(-(-slots // shard_slots), _MOST_LISTING_TASKS)
    shards_before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    taken = (drawn.withColumn("slot", F.coalesce(F.sum("drawn").over(shards_before), F.lit(0)))
             .where("drawn > 0").join(sources.select("source_no", blocks.alias("blocks")), "source_no")
             .where("blocks > 0").repartition(tasks, "source_no", "shard")
             .withColumn("slot", F.explode(F.sequence(F.col("slot"), F.col("slot") + F.col("drawn") - 1)))
             .where(F.col("slot") < F.col("blocks") * most_repeats)
             .withColumn("turn", F.floor(F.col("slot") / F.col("blocks"))))
    step = F.when(F.col("blocks") % _STEPS[0] != 0, F.lit(_STEPS[0])).otherwise(F.lit(_STEPS[1]))
    shift = F.pmod(F.xxhash64("source_no", "turn"), F.col("blocks"))
    taken = (taken.select("source_no", ((F.col("slot") % F.col("blocks") * step + shift) % F.col("blocks")).alias("block"))
             .groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("times")))
    # Spark sees only the few sources that the slots are listed from, and would send all blocks to every task.
    taken = taken.select("source_no", dealt_anew("block"), "times").hint("merge")
    return (pieces.join(taken, ["source_no", "block"], "left")
            .select("key", "text_hash", "source", "copy", "size", "source_size", "target",
                    (F.col("from") - F.col("start")).alias("first_word"), "words",
                    F.coalesce("times", F.lit(0)).alias("times")))


def words_taken(docs: DataFrame, **settings_) -> DataFrame:
    """Per document ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, the words the mix takes of it.

    Takes the arguments of :func:`plan`. Repeated rows are separate documents;
    a document without words gives none.
    """
    return (plan(docs, **settings_)
            .groupBy("key", "text_hash", "copy", "size", "source_size", "target")
            .agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
            .select(F.col("key").alias(settings_.get("key", "doc_id")), "size", "source_size", "target", "taken"))


def mix(docs: DataFrame, text: str = "text", key: str = "doc_id", **settings_) -> DataFrame:
    """The mixed documents: for each time a document is used, a row for each unbroken run of words used that time.

    A text used whole stays as it is; of others, every run of adjoining drawn
    blocks is a text of its own, so no text joins words that were apart. Takes
    the arguments of :func:`plan`; the columns are those of ``docs``.
    """
    def row(key, text_hash, source):
        # NULL fields are equal inside a struct, so the join is by plain equality.
        return F.struct(key.alias("key"), text_hash.alias("text_hash"), source.alias("source"))

    # What is used of all copies of a row comes as one array, so both sides are dealt by the row alone. Numbering the
    # copies and joining then moves each text once.
    piece = F.struct("first_word", "words", "times")
    used = (plan(docs, text=text, key=key, **settings_).where("words > 0")
            .select(row(*map(F.col, ("key", "text_hash", "source"))).alias("__used_row"), F.col("copy").alias("__used_copy"),
                    piece.alias("piece"))
            .repartition("__used_row").groupBy("__used_row", "__used_copy")
            .agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
            .groupBy("__used_row").agg(F.sort_array(F.collect_list(F.struct("__used_copy", "pieces"))).alias("__copies")))
    source = quoted(settings_.get("source", "source")).cast("string")
    rows = (docs.withColumn("__row", row(quoted(key), F.xxhash64(quoted(text)), source))
            .withColumn("__copy", F.row_number().over(Window.partitionBy("__row").orderBy(F.lit(1)))))
    most = F.array_max(F.transform("__pieces", lambda p: p["times"]))
    joined = (rows.join(used, F.col("__row") == F.col("__used_row"))
              .withColumn("__pieces", F.get("__copies", F.col("__copy") - 1)["pieces"]).drop("__copies")
              .withColumn("__most", most).where("__most > 0")
              .withColumn("__turn", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__most")))))

    def edges(step: int):
        """Drawn pieces whose neighbour in the direction of ``step`` is not drawn or not there."""
        return F.filter("__pieces", lambda p, k: (p["times"] >= F.col("__turn")) & (
            F.coalesce(F.get("__pieces", k + step)["times"], F.lit(0)) < F.col("__turn")))

    def runs(words):
        return F.zip_with(edges(-1), edges(1), lambda a, b: F.array_join(F.slice(
            words, (a["first_word"] + 1).cast("int"), (b["first_word"] + b["words"] - a["first_word"]).cast("int")), ""))

    words = F.regexp_extract_all(quoted(text), F.lit(f"[{_SPACE}]*[^{_SPACE}]+"), F.lit(0))
    whole = F.forall("__pieces", lambda p: p["times"] >= F.col("__turn"))
    # The array of one element has each text split once, not once a run.
    texts = F.when(whole, F.array(quoted(text))).otherwise(F.flatten(F.transform(F.array(words), runs)))
    return joined.withColumn(text, F.explode(texts)).select(*map(quoted, others(docs, [])))
