"""How the wording of each source differs from the other sources of its language.

Terms travel as fixed-width digests. Tasks count the terms of their documents
and write them down; what is shuffled and added up are digests and numbers. The
text of a term is read back only for terms that are frequent enough to count:
where the smallest and the largest text of a digest differ, two terms share it,
and the digest is split by text. Only the terms of the result get their text
joined to them.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog import settings
from viewlog.llm.columns import quoted

# Runs of ASCII letters and other characters' bytes, in UTF-8 text whose A-Z are lower-cased.
_terms = re.compile(rb"[a-z\x80-\xff]+").findall
_between = re.compile(rb"[^a-z\x80-\xff]").search
_PART_BYTES = 1 << 20
_HELD_TERMS = 400_000
_SENT_TERMS = 1_000_000  # of about 30 bytes each

# Entries of the table of terms and sources that are compared at once; more if there are many sources.
_CELLS = 1 << 16


def term_parts(text: str):
    """The terms of ``text`` as UTF-8, in lists of limited length."""
    data, at = text.encode().lower(), 0
    while at < len(data):
        found = _between(data, at + _PART_BYTES) if len(data) - at > _PART_BYTES else None
        end = found.start() if found else len(data)
        yield _terms(data[at:end])
        at = end


_COUNTED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("count", pa.int64()),
                      ("docs", pa.int64())])


def _count(batches):
    """Occurrences and documents of each term by language and source, added up until many terms are held."""
    groups: dict[tuple, tuple[Counter, Counter]] = {}

    def rows():
        for (lang, source), (counts, docs) in groups.items():
            n = len(counts)
            terms = pa.array(list(counts), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), terms,
                 pa.array(list(counts.values()), pa.int64()), pa.array([docs[t] for t in counts], pa.int64())],
                schema=_COUNTED)
        groups.clear()

    for batch in batches:
        for k in range(len(batch)):
            lang, source, text = (column[k].as_py() for column in batch.columns)
            counts, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            seen = set()
            for part in term_parts(text):
                counts.update(part)
                seen.update(part)
            docs.update(seen)
            if sum(len(counts) for counts, _ in groups.values()) > _HELD_TERMS:
                yield from rows()
    yield from rows()


def _known(keys: DataFrame) -> DataFrame:
    """``keys`` (``lang`` and ``digest``), to be sent to all tasks if they are few enough, else shuffled by Spark."""
    return F.broadcast(keys) if keys.count() <= _SENT_TERMS else keys


def _frequent_terms(docs: DataFrame, least_docs: int, digest) -> tuple[DataFrame, DataFrame]:
    """Terms in at least ``least_docs`` documents of a language, counted by source, and the texts of their digests.

    A term is its ``digest`` and, where other terms share that, its ``spelling``.
    """
    spark = docs.sparkSession
    path = f"{settings.shared_dir(spark)}/terms-{uuid.uuid4().hex}"
    docs.mapInArrow(_count, "lang string, source string, term string, count long, docs long").write.option(
        "compression", "zstd").parquet(path)
    counted = spark.read.parquet(path).withColumn("digest", digest("term"))

    def frequent(rows: DataFrame, spelling) -> DataFrame:
        # Dealt by digest, all sources of a term are at hand, so one shuffle serves both sums.
        everywhere = Window.partitionBy("lang", "digest", "spelling")
        return (rows.select("lang", "source", "digest", spelling.cast("string").alias("spelling"), "count", "docs")
                .repartition("lang", "digest").groupBy("lang", "source", "digest", "spelling")
                .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
                .withColumns({"lang_docs": F.sum("docs").over(everywhere), "lang_count": F.sum("count").over(everywhere)})
                .where(F.col("lang_docs") >= least_docs).drop("docs", "lang_docs"))

    key = ["lang", "digest"]
    terms = frequent(counted, F.lit(None)).checkpoint()
    texts = (counted.join(_known(terms.select(key).distinct()), key).select(*key, "term").distinct()
             .groupBy(key).agg(F.min("term").alias("first"), F.max("term").alias("last"))).checkpoint()
    shared = texts.where("first <> last").select(key)
    if not shared.isEmpty():
        split = frequent(counted.join(_known(shared), key, "left_semi"), F.col("term"))
        terms = terms.join(shared, key, "left_anti").unionByName(split).checkpoint()
    return terms, texts


def _share(count: str, total: str) -> F.Column:
    """Billionths of the smoothed share of ``count`` in ``total``, plus one, without rounding errors."""
    return F.expr(f"1 + coalesce((cast({count} + 5 as decimal(20, 0)) * 1000000000)"
                  f" div nullif(cast({total} + 5 * terms as decimal(20, 0)), 0), 0)")


def _distances(table: pa.Table) -> pa.Table:
    """Sums of the differences between all sources over one block of terms."""
    term, source, share = (table[c].to_numpy() for c in ("term", "source_no", "share"))
    base = term == 0  # the share of a term that a source lacks
    shares = np.zeros(base.sum(), np.int64)
    shares[source[base]] = share[base]
    shares = np.repeat(shares[:, None], term.max(initial=0), axis=1)
    shares[source[~base], term[~base] - 1] = share[~base]
    n = len(shares)
    sums = [np.abs(shares - own).sum(axis=1) for own in shares]
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * (n * n), pa.string()),
                     "source_no": np.repeat(np.arange(n), n), "other_no": np.tile(np.arange(n), n),
                     "value": np.concatenate(sums)})


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The distance between each two sources of a language over all its terms."""
    cells = F.greatest(F.lit(_CELLS), 4 * F.col("sources") * F.col("sources"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("sources") / cells)).cast("int")
    lacking = (groups.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select("lang", "block", "source_no", F.lit(0).alias("term"), _share("0", "total").alias("share")))
    number = F.dense_rank().over(Window.partitionBy("lang", "block").orderBy("digest", "spelling"))
    found = (terms.join(groups, ["lang", "source"]).withColumn("block", F.pmod(F.xxhash64("digest"), blocks).cast("int"))
             .select("lang", "block", "source_no", number.alias("term"), _share("count", "total").alias("share")))
    summed = (lacking.unionByName(found).groupBy("lang", "block")
              .applyInArrow(_distances, "lang string, source_no long, other_no long, value long")
              .where("source_no <> other_no").groupBy("lang", "source_no", "other_no").agg(F.sum("value").alias("value")))
    return (summed.join(groups.select("lang", "source_no", "source"), ["lang", "source_no"])
            .join(groups.select("lang", F.col("source_no").alias("other_no"), F.col("source").alias("item")),
                  ["lang", "other_no"])
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))


def compare_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                    least_docs: int = 30, top_terms: int = 50, digest=F.xxhash64) -> DataFrame:
    """For each ``source`` of each ``lang``: its distance from the other sources and the terms it prefers.

    Terms are runs of characters other than ASCII non-letters, A-Z read as a-z;
    those in ``least_docs`` documents of the language count. A term's share in
    a source is ``1 + floor(10**9 * (count + 5) / (total + 5 * terms))``, in
    whole numbers. Rows of ``part`` ``pair`` have another source as ``item`` and
    as ``value`` the differences of all shares added up. Rows of ``part``
    ``term`` have up to ``top_terms`` terms of the source whose share exceeds
    that in the whole language, and by how much. ``rank`` goes by value, equal
    ones by item. Null texts, languages and sources read as empty; a source
    without terms is compared like any other.
    """
    settings.ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(*[F.coalesce(quoted(c).cast("string"), F.lit("")).alias(name)
                         for name, c in (("lang", lang), ("source", source), ("text", text))])
    terms, texts = _frequent_terms(docs, least_docs, digest)
    by_lang = (terms.groupBy("lang", "digest", "spelling").agg(F.first("lang_count").alias("n"))
               .groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total")))
    of_lang = Window.partitionBy("lang")
    groups = (docs.select("lang", "source").distinct()
              .join(terms.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
              .join(by_lang, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
              .withColumns({"source_no": F.row_number().over(of_lang.orderBy("source")) - 1,
                            "sources": F.count(F.lit(1)).over(of_lang)})).checkpoint()

    of_source = Window.partitionBy("lang", "source")
    excess = _share("count", "total") - _share("lang_count", "lang_total")
    preferred = (terms.join(groups, ["lang", "source"]).withColumn("value", excess).where("value > 0")
                 .withColumn("place", F.rank().over(of_source.orderBy(F.desc("value")))).where(F.col("place") <= top_terms)
                 .join(texts, ["lang", "digest"])
                 .select("lang", "source", F.lit("term").alias("part"), F.coalesce("spelling", "first").alias("item"), "value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (_pairs(terms, groups).unionByName(preferred).withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= top_terms)))
