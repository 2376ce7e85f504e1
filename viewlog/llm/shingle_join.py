"""Documents that share most of their word shingles, found with signature trees.

A document's set holds its distinct runs of five words, A-Z read as a-z. Two
documents link when their Jaccard similarity reaches the threshold.

A signature tree holds documents as leaves. Each node has a bitmap that joins
the token bitmaps below it, and the range of their set sizes. Two trees, or one
with itself, are walked together from the top: a pair of nodes is dropped when
the bits they share, or their sizes, rule out that any two documents below them
overlap enough. Pairs of leaves that remain are compared exactly.

Trees hold a bounded number of documents, so documents must first meet in the
same tree. Sets are cut into slices by hash; similar sets have equal slices.
Documents with a slice in common form a neighbourhood, and neighbourhoods are
planted in trees. A neighbourhood too large for a tree is first divided by the
rarest shingles of its documents. Documents with equal sets count as one from
the start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog import settings
from viewlog.llm.columns import add_text_columns, dealt_anew, quoted
from viewlog.llm.components import connected_components
from viewlog.llm.text_arrays import Texts, grams, mix, slices

SHINGLE_WORDS = 5
_FAN_OUT = 8
_BITMAP_WORDS = 64  # of 64 bits
_SLICES = 48
_MARKS = 1 << 26  # bits
_HELD_KEYS = 1 << 21
_SMALL = 40  # sets below this size meet by single shingles
_COUNTERS = 1 << 24


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """The ascending distinct shingle hashes of each text; fewer than five words make one shingle."""
    starts, ends = texts.words()
    words = texts.hashes(starts, ends, fold_case=True)
    shingles = grams(words, SHINGLE_WORDS)
    bounds = np.searchsorted(starts, texts.offsets)
    sets = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= SHINGLE_WORDS:
            own = np.sort(shingles[a:b - SHINGLE_WORDS + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(grams(words[a:b], b - a) + np.uint64(b - a) if b > a else words[:0])
    return sets


def _level(size: int) -> int:
    return 0 if size < _SMALL else (size // _SMALL).bit_length()


def _slices_at(hashes: np.ndarray, level: int) -> np.ndarray:
    """Keys by which similar sets of a level from 1 up meet.

    The hash range is cut into slices of about two to four shingles, and each
    of the first 48 gives a key of its whole content, if it has any. At a
    similarity of 80% a slice is equal with a chance of about one half, and all
    48 differ with a chance below 1e-10.
    """
    least = _SMALL << (level - 1)
    count = 36 if level == 1 else max(_SLICES, least // 2)
    places = ((hashes >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    used = int(np.searchsorted(places, _SLICES))
    places = places[:used]
    firsts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]])) if used else np.zeros(0, int)
    sums = np.add.reduceat(mix(hashes[:used]), firsts) if used else hashes[:0]
    return mix(sums + places[firsts] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level))


def meeting_keys(hashes: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """Keys of a set, at its own level of size and at that of the smallest set it may link with.

    Where at least 30% of the shingles are not ``frequent``, the keys come from
    those, so a passage that many documents quote brings none together. Where
    at most half are not, as in a large group of copies, they come from all.
    A share between the two gives both, since similar sets differ in it a
    little.
    """
    if not len(hashes):
        return hashes
    rare = hashes[~_in_sorted(hashes, frequent)] if len(frequent) else hashes
    levels = sorted({_level(len(hashes)), _level(-(-len(hashes) * percent // 100))})
    keys = []
    for level in levels:
        if 10 * len(rare) >= 3 * len(hashes):
            keys.append(_slices_at(rare, level) if level else _lowest(rare, len(hashes), percent))
        if 2 * len(rare) <= len(hashes):
            keys.append(_slices_at(hashes, level) if level else _lowest(hashes, len(hashes), percent))
    return np.concatenate(keys)


def _in_sorted(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _lowest(hashes: np.ndarray, size: int, percent: int) -> np.ndarray:
    """As many of the lowest hashes as cannot all be missing from a set similar to one of ``size``."""
    return mix(hashes[:size - -(-size * percent // 100) + 1])


def frequent_shingles(docs: DataFrame, text: str, least: int = 100, most: int = 1 << 18) -> np.ndarray:
    """Ascending hashes of the shingles that occur in very many documents, at most ``most`` of them.

    A shingle counts if it is in at least ``least`` documents and makes up at
    least one in ``most`` of all occurrences. Every part of the table reports
    what is frequent in it, so rare shingles never leave their task.
    """
    rows = docs.select(quoted(text).cast("string").alias("text"))

    def count(batches):
        held, size, documents = [], 0, 0

        def report():
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= max(2, size // (2 * most), min(least // 4, documents // 1000))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.append(found[often].view(np.int64), 0)), pa.array(np.append(counts[often], 0)),
                 pa.array(np.append(np.zeros(often.sum(), np.int64), size))], names=["shingle", "n", "total"])

        for batch in slices(batches, "text"):
            sets = shingle_sets(Texts(batch.column(0)))
            held += sets
            size += sum(map(len, sets))
            documents += len(sets)
            if size > 1 << 22:
                yield report()
                held, size, documents = [], 0, 0
        if held:
            yield report()

    found = (rows.mapInArrow(count, "shingle long, n long, total long").groupBy("shingle")
             .agg(F.sum("n").alias("n"), F.sum("total").alias("total")).checkpoint())
    total = found.agg(F.sum("total")).first()[0] or 0
    kept = found.where(F.col("n") >= max(least, total / most)).select("shingle").toArrow()
    return np.sort(kept.column(0).to_numpy().view(np.uint64))


class SignatureTree:
    """Bitmaps and size ranges of a list of sets, joined eight by eight up to a single root."""

    def __init__(self, sets: list[np.ndarray]):
        bitmaps = np.zeros((len(sets), _BITMAP_WORDS), np.uint64)
        for row, own in enumerate(sets):
            bits = own & np.uint64(64 * _BITMAP_WORDS - 1)
            np.bitwise_or.at(bitmaps[row], (bits >> np.uint64(6)).astype(np.int64),
                             np.uint64(1) << (bits & np.uint64(63)))
        sizes = np.array([len(s) for s in sets], np.int64)
        hidden = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)  # shingles beyond one to a bit
        self.levels = [(bitmaps, sizes, sizes, hidden)]
        while len(self.levels[-1][1]) > 1:
            bitmaps, least, most, hidden = self.levels[-1]
            firsts = np.arange(0, len(least), _FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(bitmaps, firsts), np.minimum.reduceat(least, firsts),
                                np.maximum.reduceat(most, firsts), np.maximum.reduceat(hidden, firsts)))

    def _may_link(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether the largest possible overlap below two nodes is enough for the smallest sets below them."""
        bitmaps, least, most, hidden = self.levels[level]
        keep = (100 * most[a] >= percent * least[b]) & (100 * most[b] >= percent * least[a])
        at = np.flatnonzero(keep)
        for k in range(0, len(at), 4096):
            part = at[k:k + 4096]
            x, y = a[part], b[part]
            shared = np.bitwise_count(bitmaps[x] & bitmaps[y]).sum(axis=1, dtype=np.int64)
            overlap = np.minimum(shared + np.minimum(hidden[x], hidden[y]), np.minimum(most[x], most[y]))
            keep[part] = (100 + percent) * overlap >= percent * (least[x] + least[y])
        return keep

    def pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of sets that the walk of the tree with itself cannot rule out."""
        a = b = np.zeros(1 if len(self.levels[0][1]) else 0, np.int64)
        for level in reversed(range(len(self.levels))):
            if level < len(self.levels) - 1:
                count = len(self.levels[level][1])
                steps = np.arange(_FAN_OUT)
                shape = (len(a), _FAN_OUT, _FAN_OUT)
                a = np.broadcast_to((a * _FAN_OUT)[:, None, None] + steps[:, None], shape).ravel()
                b = np.broadcast_to((b * _FAN_OUT)[:, None, None] + steps, shape).ravel()
                real = (a <= b) & (b < count) if level else (a < b) & (b < count)
                a, b = a[real], b[real]
            keep = self._may_link(level, a, b, percent)
            a, b = a[keep], b[keep]
        return (a, b) if len(self.levels) > 1 else (a[:0], b[:0])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two ascending sets have at least ``percent`` of their union in common."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    shared = int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def link_sets(sets: list[np.ndarray], percent: int, asked: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect whatever similar sets connect; pairs connected already are not compared.

    With ``asked``, only pairs with an asked set count.
    """
    a, b = SignatureTree(sets).pairs(percent)
    if asked is not None:
        open_ = asked[a] | asked[b]
        a, b = a[open_], b[open_]
    parent = np.arange(len(sets))
    links = []
    while len(a):
        # One comparison for each later set, then pairs inside one component drop out.
        first = np.unique(b, return_index=True)[1]
        for x, y in zip(a[first], b[first]):
            roots = []
            for node in (x, y):
                while parent[node] != node:
                    parent[node] = parent[parent[node]]
                    node = parent[node]
                roots.append(node)
            if roots[0] != roots[1] and similar(sets[x], sets[y], percent):
                links.append((int(x), int(y)))
                parent[max(roots)] = min(roots)
        while (parent[parent] != parent).any():
            parent = parent[parent]
        left = parent[a] != parent[b]
        left[first] = False
        a, b = a[left], b[left]
    return links


def _tree_links(rows: DataFrame, unit: list[str], percent: int) -> DataFrame:
    """Links found in the tree of each ``unit`` of ``rows`` (``id``, ``asks``, ``place``, ``shingles``)."""

    def walk(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("id", "ascending")])
        ids, asked = table.column("id").to_numpy(), table.column("asks").to_numpy().astype(bool)
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        found = link_sets(sets, percent, None if asked.all() else asked)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return rows.groupBy(*unit).applyInArrow(walk, "a long, b long")


def find_similar(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = 80,
                 tree_size: int = 2000) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    A null or empty text, or one of white space, has no shingles and links with
    nothing. Documents with equal sets are in one component; rows that repeat
    an id count as linked. No text or group is cut: a neighbourhood of more
    than ``tree_size`` documents is spread over several trees that share a few
    documents, and what these leave apart is then compared with all the others.
    The keys by which documents meet suit a ``percent`` of 80 or more; others
    are refused.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    settings.ensure_checkpoint_dir(docs.sparkSession)

    rows = docs.select(quoted(key).cast("long").alias("doc_id"), quoted(text).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(rows, "text"))

    def start():
        def compute(column):
            sets = shingle_sets(Texts(column))
            keys = [meeting_keys(own, percent, frequent.value) for own in sets]
            with np.errstate(over="ignore"):
                whole = [mix(own + np.uint64(7)).sum() ^ mix(own).sum() if len(own) else 0 for own in sets]
            bounds = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            return [pa.array([len(own) for own in sets], pa.int64()), pa.array(np.array(whole, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(keys).view(np.int64)))]
        return compute

    sets = add_text_columns(rows, "text", "n_shingles long, same long, meets array<long>", start, ["doc_id"]).checkpoint()

    filled = sets.where("n_shingles > 0")
    classes = filled.groupBy("n_shingles", "same").agg(F.min("doc_id").alias("id"), F.first("meets").alias("meets"))
    near = _meetings(classes.where("id IS NOT NULL").select("id", "meets"))
    places = _divide_large(rows, _places(near).checkpoint(), percent, tree_size)
    links = _links_in_trees(rows, places, percent, tree_size)
    found = connected_components(links, "a", "b")

    own = (filled.groupBy("n_shingles", "same").agg(F.min("doc_id").alias("node")).join(found, "node", "left")
           .select("n_shingles", "same", F.coalesce("component", "node").alias("component")))
    return (sets.drop("meets").join(own, ["n_shingles", "same"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _meetings(rows: DataFrame) -> DataFrame:
    """Pairs (``id``, ``pivot``) that connect all documents of ``rows`` with a key in common (``id``, array ``meets``).

    Each task links the documents that it holds and sends on one for each key,
    so a key of very many documents arrives in few rows. A link found early
    travels as a key that only its two documents have.
    """

    def combine(held: list) -> pa.RecordBatch:
        ids, keys = (np.concatenate(part) for part in zip(*held))
        order = np.lexsort((ids, keys))
        ids, keys = ids[order], keys[order]
        first = np.concatenate([[True], keys[1:] != keys[:-1]])
        pivots = ids[first][np.cumsum(first) - 1]
        pairs = np.unique(np.stack([ids, pivots], axis=1)[ids != pivots], axis=0)
        own = mix(mix(pairs[:, 0].view(np.uint64)) + pairs[:, 1].view(np.uint64)).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([keys[first], own, own])),
             pa.array(np.concatenate([ids[first], pairs[:, 0], pairs[:, 1]]))], names=["meets", "id"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            keys = batch.column(1)
            held.append((np.repeat(batch.column(0).to_numpy(), keys.value_lengths().to_numpy()),
                         keys.flatten().to_numpy()))
            size += len(held[-1][0])
            if size > _HELD_KEYS:
                yield combine(held)
                held, size = [], 0
        if size:
            yield combine(held)

    pivot = F.min("id").over(Window.partitionBy("meets"))
    return rows.mapInArrow(run, "meets long, id long").withColumn("pivot", pivot).where("id <> pivot").select("id", "pivot")


def _sets_of(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` of the documents in ``wanted``, and of few others.

    A bitmap of fixed size marks the wanted ids by hash, so most other texts
    stay where they are read. The more ids there are, the more others pass; the
    join that follows drops them.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(_MARKS))
    marked = (wanted.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, CAST(slot % 64 AS INT))")).alias("bits")).toArrow())
    marks = np.zeros(_MARKS // 64, np.int64)
    marks[marked.column("word").to_numpy()] = marked.column("bits").to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(marks)

    def run(batches):
        for batch in slices(batches, "text"):
            slots = batch.column(1).to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array((shared.value[slots >> 6] >> (slots & 63) & 1).astype(bool)))
            sets = [own.tobytes() for own in shingle_sets(Texts(batch.column(2)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    named = rows.where("doc_id IS NOT NULL").withColumnRenamed("doc_id", "id")
    return (named.select("id", slot.alias("slot"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "id long, shingles binary").where(F.length("shingles") > 0))


def _places(near: DataFrame) -> DataFrame:
    """The place of each ``id`` in ``near``, named by its smallest document."""
    return connected_components(near, "id", "pivot").select(F.col("node").alias("id"), F.col("component").alias("place"))


def _divide_large(rows: DataFrame, places: DataFrame, percent: int, tree_size: int) -> DataFrame:
    """``places`` (``id``, ``place``), those of more than ``tree_size`` documents divided where no documents can link.

    Short documents with a passage in common meet in chains that grow longer
    with the number of documents, though few are similar. Similar sets also
    share one of their rarest shingles: of a set that may lack some of its
    shingles in the other, one more than these. That holds for any order of
    all shingles, so a table of fixed size may hold the counts, where shingles
    of one counter count together.
    """
    large = places.groupBy("place").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > tree_size)
    large = large.select(dealt_anew("place")).checkpoint()
    if large.isEmpty():
        return places
    members = places.join(large, "place", "left_semi").select("id").checkpoint()
    sets = _sets_of(rows, members).checkpoint()

    def count(batches):
        for batch in batches:
            own = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64)
            found, counts = np.unique(own & np.uint64(_COUNTERS - 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts)], names=["counter", "n"])

    often = (sets.mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).where("n > 1")
             .select("counter", F.least("n", F.lit(30_000)).cast("short").alias("n")).toArrow())
    counts = np.ones(_COUNTERS, np.int16)
    counts[often.column("counter").to_numpy()] = often.column("n").to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches):
        for batch in batches:
            keys = [rarest_shingles(np.frombuffer(x, np.uint64), percent, shared.value) for x in batch.column(1).to_pylist()]
            bounds = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(
                pa.array(bounds), pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)))], names=["id", "meets"])

    near = _meetings(sets.mapInArrow(rarest, "id long, meets array<long>").join(members, "id", "left_semi"))
    return places.join(large, "place", "left_anti").select("id", "place").unionByName(_places(near)).checkpoint()


def rarest_shingles(hashes: np.ndarray, percent: int, counts: np.ndarray) -> np.ndarray:
    """As many of the rarest ``hashes`` as cannot all be missing from a similar set."""
    order = np.argsort(counts[hashes & np.uint64(len(counts) - 1)], kind="stable")
    return hashes[order[:len(hashes) - -(-len(hashes) * percent // 100) + 1]]


def _links_in_trees(rows: DataFrame, places: DataFrame, percent: int, tree_size: int) -> DataFrame:
    """Links between documents of one place (``id``, ``place``), found in trees of about ``tree_size`` documents."""
    trees = -(-max(1, places.count()) // tree_size)
    large = (places.groupBy("place").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > tree_size)
             .select(dealt_anew("place"), F.ceil(F.col("size") / tree_size).alias("parts")).checkpoint())

    # The smallest document of a place stands in each of its trees and joins what they connect.
    parts = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    dealt = places.join(large, "place", "left").select(
        "id", "place", F.coalesce("parts", F.lit(1).cast("long")).alias("parts"),
        F.when(F.col("parts").isNotNull(), F.col("place"))
        .otherwise(-1 - F.pmod(F.xxhash64("place"), F.lit(trees))).alias("unit"))
    first = _tree_links(
        _sets_of(rows, places).join(dealt, "id").select(
            "id", "place", "shingles", "unit", F.lit(True).alias("asks"),
            F.explode(F.when(F.col("id") == F.col("place"), parts).otherwise(F.array(_share("parts")))).alias("part")),
        ["unit", "part"], percent)
    if large.isEmpty():
        return first

    # What the shared document does not reach is compared with its whole place, block against block.
    first = first.checkpoint()
    reached = connected_components(first, "a", "b").select(F.col("node").alias("id"), "component")
    home = places.where("id = place").join(reached, "id", "left").select(
        "place", F.coalesce("component", "id").alias("home"))
    left = (places.join(large, "place").join(reached, "id", "left").join(home, "place")
            .where(F.coalesce("component", "id") != F.col("home")).select("id", "place").checkpoint())
    if left.isEmpty():
        return first
    asking = left.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / tree_size).alias("turns"))
    members = (places.join(large.join(asking, "place").select(dealt_anew("place"), "parts", "turns"), "place")
               .join(left.select("id", F.lit(True).alias("asks")), "id", "left").checkpoint())
    stands = F.transform(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1), lambda turn: F.struct(
        _share("parts").alias("part"), turn.alias("turn"), F.lit(False).alias("asks")))
    asks = F.transform(parts, lambda part: F.struct(
        part.alias("part"), _share("turns").alias("turn"), F.lit(True).alias("asks")))
    blocks = _sets_of(rows, members).join(members, "id").select(
        "id", "place", "shingles", F.inline(F.when(F.col("asks"), F.concat(stands, asks)).otherwise(stands)))
    return first.unionByName(_tree_links(blocks, ["place", "part", "turn"], percent))


def _share(count: str) -> F.Column:
    """Which of ``count`` equal shares a document is in."""
    return F.pmod(F.xxhash64("id"), F.col(count))
