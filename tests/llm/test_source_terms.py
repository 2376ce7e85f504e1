"""The comparison of sources against plain loops."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from viewlog.llm import source_terms

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain_comparison(docs, least_docs, top_terms):
    counts, docs_with = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = [t.translate(UPPER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs_with[lang or ""].update(set(terms))
    out = []
    for lang in docs_with:
        kept = [t for t, n in docs_with[lang].items() if n >= least_docs]
        sources = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole, own = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for source, count in sources.items():
            pairs = [(-sum(abs(own[source][t] - own[other][t]) for t in kept), other) for other in sources if other != source]
            terms = [(whole[t] - own[source][t], t) for t in kept if count[t] and own[source][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                out += [(lang, source, part, item, -value, k) for k, (value, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: few words with many ties, other scripts, upper case, nulls and a source without words.
    pick, words = random.Random(4), [*"ABCDEFGHIJKLMNOP", "don't", "É", "é", "日本", "ab", "aB", "x1y"]
    made = [(" ".join(pick.choices(words, k=pick.randrange(15))), pick.choice(["en", "de", None, ""]),
             pick.choice(["a", "b", "c", "ü", None])) for _ in range(400)]
    return [*made, made[0], (None, "en", "silent"), ("", "fr", "only"), ("12 !", "fr", "digits"), ("rare", "it", "x")]


@pytest.mark.parametrize("digest", [F.xxhash64, lambda term: F.pmod(F.xxhash64(term), F.lit(7))], ids=["wide", "colliding"])
def test_equals_plain_loops(spark, rows, digest):
    docs = spark.createDataFrame([(*r, 5) for r in rows], "text string, lang string, source string, rank int")
    found = source_terms.compare_sources(docs, least_docs=8, top_terms=6, digest=digest).collect()
    assert sorted(map(tuple, found)) == plain_comparison(rows, 8, 6)


def test_several_blocks_of_terms(spark, rows, monkeypatch):
    monkeypatch.setattr(source_terms, "_CELLS", 20)
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    found = source_terms.compare_sources(docs, least_docs=8, top_terms=6).collect()
    assert sorted(map(tuple, found)) == plain_comparison(rows, 8, 6)
    assert source_terms.compare_sources(docs.where(F.lit(False))).count() == 0


def test_parts_of_a_long_text_end_between_terms(monkeypatch):
    text = "Ab é-日本 x " * 400
    whole = [t for part in source_terms.term_parts(text) for t in part]
    monkeypatch.setattr(source_terms, "_PART_BYTES", 7)
    assert [t for part in source_terms.term_parts(text) for t in part] == whole
