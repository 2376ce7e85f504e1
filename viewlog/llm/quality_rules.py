"""Rule-based quality filter, run as a short-circuit cascade.

A document passes when no rule rejects it, so the order of the rules changes
the work but never the verdict. A sample shows what each rule costs and how
many documents it rejects; rules then run in order of rejections per second,
each on the documents that every earlier rule let through.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.llm.columns import add_text_columns
from viewlog.llm.text_arrays import SPACES, Texts, grams, mix, slices

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True
_WINDOW = 8

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """``hashes`` made distinct between texts."""
    return mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def repeated_lines(texts: Texts) -> np.ndarray:
    """Per text, its lines that hold a word and equal an earlier line."""
    line = np.ones(256, np.uint8)
    line[10] = 0
    starts, ends = texts.runs(line)
    filled = np.concatenate([[0], np.cumsum(~SPACES[texts.data])])
    real = filled[ends] > filled[starts]
    starts, ends = starts[real], ends[real]
    owner = np.searchsorted(texts.offsets, starts, "right") - 1
    first = np.unique(_in_text(texts.hashes(starts, ends), owner), return_index=True)[1]
    n = len(texts)
    return np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n)


def repeated_words(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per text, the words inside an eight-word window that occurs in it more than once."""
    owner = np.searchsorted(texts.offsets, starts, "right") - 1
    keys = grams(texts.hashes(starts, ends), _WINDOW)
    whole = np.flatnonzero(owner[:len(keys)] == owner[_WINDOW - 1:][:len(keys)])
    keys = _in_text(keys[whole], owner[whole])
    order = np.argsort(keys)
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    twice = np.zeros(len(keys), bool)
    twice[1:] |= same
    twice[:-1] |= same
    at = whole[order[twice]]
    edges = np.bincount(at, minlength=len(starts) + _WINDOW) - np.bincount(at + _WINDOW, minlength=len(starts) + _WINDOW)
    covered = np.cumsum(edges)[:len(starts)] > 0
    return np.bincount(owner[covered], minlength=len(texts))


def statistics(texts: Texts) -> dict[str, np.ndarray]:
    """The counts named in ``STATISTICS`` for each text; words are runs of other than white space."""
    starts, ends = texts.words()
    return {
        "n_words": texts.counts_of(starts),
        "word_chars": texts.sums_of(~SPACES[texts.data] & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": texts.sums_of(_SYMBOLS[texts.data]),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeated_words(texts, starts, ends),
    }


def _shouting(texts: Texts) -> np.ndarray:
    upper = texts.sums_of((texts.data >= 65) & (texts.data <= 90))
    return 2 * upper > texts.sums_of(_LETTERS[texts.data])


def _symbol_heavy(texts: Texts) -> np.ndarray:
    return 10 * texts.sums_of(_SYMBOLS[texts.data]) > texts.counts_of(texts.words()[0])


def _few_letters(texts: Texts) -> np.ndarray:
    starts, ends = texts.words()
    letters = np.concatenate([[0], np.cumsum(_LETTERS[texts.data])])
    lettered = starts[letters[ends] > letters[starts]]
    return 10 * texts.counts_of(lettered) < 8 * texts.counts_of(starts)


def _same_lines(texts: Texts) -> np.ndarray:
    repeated = repeated_lines(texts)
    return (repeated > 3) & (10 * repeated > 3 * (1 + texts.sums_of(texts.data == 10)))


def _few_distinct_words(texts: Texts) -> np.ndarray:
    starts, ends = texts.words()
    owner = np.searchsorted(texts.offsets, starts, "right") - 1
    first = np.unique(_in_text(texts.hashes(starts, ends), owner), return_index=True)[1]
    distinct, total = (np.bincount(x, minlength=len(texts)) for x in (owner[first], owner))
    return (total >= 50) & (distinct * distinct < 2 * total)


@dataclass(frozen=True)
class Rule:
    """``rejects`` maps texts to a truth value for each."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


RULES = (
    Rule("more than half of the letters are capitals", _shouting),
    Rule("more than one symbol to ten words", _symbol_heavy),
    Rule("under 80% of the words have a letter", _few_letters),
    Rule("more than three lines, and over 30% of all, repeat an earlier one", _same_lines),
    Rule("very few distinct words", _few_distinct_words),
)


def _survivors(column: pa.Array, alive: np.ndarray, rules: Sequence[Rule]) -> np.ndarray:
    """``alive`` less the texts that a rule rejects; a rule sees only what is still alive."""
    alive = alive.copy()
    for rule in rules:
        left = np.flatnonzero(alive)
        if not len(left):
            break
        texts = Texts(column if len(left) == len(alive) else column.take(pa.array(left)))
        alive[left[np.asarray(rule.rejects(texts), bool)]] = False
    return alive


def order_rules(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES,
                sample_rows: int = 2000) -> list[Rule]:
    """``rules`` by rejections per second of work, measured on about ``sample_rows`` rows of ``docs``."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    rows = docs.select(F.col(text).cast("string").alias("text"))
    rows = rows.sample(share, seed=7) if share < 1 else rows

    def measure(batches):
        for batch in slices(batches, "text"):
            texts = Texts(batch.column(0))
            for k, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = int(np.sum(rule.rejects(texts)))
                yield pa.RecordBatch.from_pydict({"rule": [k], "rejected": [rejected],
                                                  "seconds": [time.perf_counter() - began]})

    found = (rows.mapInArrow(measure, "rule long, rejected long, seconds double")
             .groupBy("rule").agg(F.sum("rejected"), F.sum("seconds")).collect())
    rate = {k: rejected / max(seconds, 1e-9) for k, rejected, seconds in found}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -rate.get(k, 0.0))]


def judge(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, min_words: int = 20,
          max_repeat_percent: int = 30, sample_rows: int = 2000, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the text statistics, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts with fewer than ``min_words`` words, or with
    more than ``max_repeat_percent`` percent of them in repeated windows. The
    cascade runs on the others, and ``kept`` is true where no rule rejects. A
    null or empty text has zero counts and fails. Columns of these names are
    replaced; repeated rows are judged alike.
    """
    ordered = order_rules(docs, text, rules, sample_rows)

    def start():
        def compute(column):
            found = statistics(Texts(column))
            failed = (found["n_words"] < min_words) \
                | (100 * found["n_repeat_words"] > max_repeat_percent * found["n_words"])
            kept = _survivors(column, ~failed, ordered)
            return [*(pa.array(x.astype(np.int64)) for x in found.values()), pa.array(failed), pa.array(kept)]
        return compute

    return add_text_columns(docs, text, STATISTICS + ", base_failed boolean, kept boolean", start, keep)
