"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes. A byte that
was seen after the longest known context costs its code length there;
otherwise an escape is paid and the next shorter context is asked, down to a
uniform code over all bytes. The statistics are frozen after training, so the
cost of a byte depends only on it and the three bytes before it. The language
whose tree codes the whole text in the fewest bits wins.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.llm.columns import add_text_columns
from viewlog.llm.text_arrays import Texts, slices

UNDETERMINED = "und"
_ORDER = 3  # bytes of context; with the coded byte they fill a 32-bit key
_SLOT_BITS = 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _keys(texts: Texts) -> np.ndarray:
    """For each byte, it and the three bytes before it in its text, as one number; A-Z count as a-z."""
    data = _LOWER[texts.data].astype(np.uint32)
    keys = data.copy()
    starts = texts.offsets[:-1]
    for back in range(1, _ORDER + 1):
        before = np.zeros(len(data), np.uint32)
        before[back:] = data[:-back] if back < len(data) else 0
        for k in range(back):
            at = starts + k
            before[at[at < texts.offsets[1:]]] = 0
        keys |= before << np.uint32(8 * back)
    return keys


def _has_letter(texts: Texts) -> np.ndarray:
    lower = _LOWER[texts.data]
    found = texts.sums_of((lower >= 97) & (lower <= 122)) > 0
    for k in np.flatnonzero(~found & (texts.sums_of(texts.data >= 128) > 0)):
        found[k] = any(map(str.isalpha, texts.column[int(k)].as_py()))
    return found


@dataclass
class _Level:
    """Contexts of one length: what an escape costs, and the cost of each byte seen after them."""

    contexts: np.ndarray
    escapes: np.ndarray  # (context, language)
    symbols: np.ndarray
    costs: np.ndarray  # (context and byte, language), shorter contexts included


def _rows(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in the sorted ``table`` and whether each is there."""
    if not len(table):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


@dataclass
class LanguageModel:
    """Frozen context trees of all languages, with a direct table for the longest contexts."""

    languages: list[str]
    levels: list[_Level] = field(default_factory=list)

    @classmethod
    def fit(cls, languages: list[str], language: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> LanguageModel:
        """Build the trees from how often each four-byte key occurs in each language."""
        model = cls(languages)
        width = len(languages)
        for order in range(_ORDER + 1):
            part = keys & np.uint32((1 << (8 * (order + 1))) - 1)
            symbols, at = np.unique(part, return_inverse=True)
            seen = np.zeros((len(symbols), width))
            np.add.at(seen, (at, language), counts)
            contexts, of = np.unique(symbols >> np.uint32(8), return_inverse=True)
            total, distinct = np.zeros((2, len(contexts), width))
            np.add.at(total, of, seen)
            np.add.at(distinct, of, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escapes = np.where(total > 0, np.log2(total + distinct) - np.log2(distinct), 0.0)
                own = np.log2(total + distinct)[of] - np.log2(seen)
            costs = np.where(seen > 0, own, escapes[of] + model._price(symbols))
            model.levels.append(_Level(contexts, escapes.astype(np.float32), symbols, costs.astype(np.float32)))
        return model

    def _price(self, keys: np.ndarray) -> np.ndarray:
        """Bits that each language pays for each key, from the longest contexts of the levels so far."""
        bits = np.zeros((len(keys), len(self.languages)), np.float32)
        left = np.arange(len(keys))
        for order in reversed(range(len(self.levels))):
            level = self.levels[order]
            part = keys[left] & np.uint32((1 << (8 * (order + 1))) - 1)
            at, known = _rows(level.symbols, part)
            bits[left[known]] += level.costs[at[known]]
            left, part = left[~known], part[~known]
            at, known = _rows(level.contexts, part >> np.uint32(8))
            bits[left[known]] += level.escapes[at[known]]
        bits[left] += 8
        return bits

    def index(self) -> None:
        """Fill the direct table that answers most keys with one look-up."""
        top = self.levels[-1]
        slots = (top.symbols * np.uint32(2654435761)) >> np.uint32(32 - _SLOT_BITS)
        self._slot = np.zeros(1 << _SLOT_BITS, np.int32)
        self._slot[slots] = np.arange(len(top.symbols))

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Bits that each language's tree needs for each whole text."""
        out = np.zeros((len(texts), len(self.languages)))
        keys = _keys(texts)
        if not len(keys):
            return out
        top = self.levels[-1]
        at = self._slot[(keys * np.uint32(2654435761)) >> np.uint32(32 - _SLOT_BITS)]
        bits = top.costs[at]
        missed = np.flatnonzero(top.symbols[at] != keys)
        distinct, which = np.unique(keys[missed], return_inverse=True)
        bits[missed] = self._price(distinct)[which]
        filled = np.flatnonzero(np.diff(texts.offsets))
        out[filled] = np.add.reduceat(bits, texts.offsets[filled], axis=0, dtype=np.float64)
        return out


def train(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
          where: Column | None = None, docs_per_language: int = 1000) -> LanguageModel | None:
    """Fit the context trees on about ``docs_per_language`` whole texts of each language.

    Texts are chosen by a hash of ``key``, so a rerun learns the same. Rows
    without a text or a language, or for which ``where`` is not true, are left
    out. Returns None when nothing is left.
    """
    rows = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    rows = rows.where(where) if where is not None else rows
    rows = rows.select(F.col(key).alias("k"), F.col(language).cast("string").alias("language"),
                       F.col(text).cast("string").alias("text"))
    sizes = {r[0]: r[1] for r in rows.groupBy("language").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.element_at(F.create_map(*[F.lit(x) for name in languages
                                        for x in (name, min(1.0, docs_per_language / sizes[name]))]), F.col("language"))
    chosen = rows.where((F.pmod(F.xxhash64("k"), F.lit(1_000_003)) / 1_000_003.0) < share).select("language", "text")

    def count(batches):
        for batch in slices(batches, "text"):
            names = np.asarray(batch.column(0).to_pylist(), object)
            for name in set(names):
                own = batch.filter(pa.array(names == name))
                keys, counts = np.unique(_keys(Texts(own.column(1))), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([languages.index(name)] * len(keys), pa.int32()), pa.array(keys.astype(np.int64)),
                     pa.array(counts.astype(np.int64))], names=["language", "bytes", "n"])

    found = (chosen.mapInArrow(count, "language int, bytes long, n long")
             .groupBy("language", "bytes").agg(F.sum("n").alias("n")).toArrow())
    if not found.num_rows:
        return None
    return LanguageModel.fit(languages, *(found.column(c).to_numpy().astype(kind) for c, kind in
                                          (("language", np.int64), ("bytes", np.uint32), ("n", np.float64))))


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share that the best language has of all likelihoods.

    A null text, one without a letter, and any text when ``model`` is None is
    ``und`` with score 0. Of languages that code a text equally well, the first
    by name wins. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        if model is not None:
            model.index()

        def compute(column):
            texts = Texts(column)
            names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            if model is not None:
                bits = model.code_lengths(texts)
                best = np.argmin(bits, axis=1)
                known = _has_letter(texts)
                names[known] = np.asarray(model.languages, object)[best[known]]
                excess = bits - bits.min(axis=1, keepdims=True)
                scores = np.where(known, 1 / np.sum(np.exp2(-np.minimum(excess, 1000)), axis=1), 0.0)
            return [pa.array(names, pa.string()), pa.array(scores)]
        return compute

    return add_text_columns(docs, text, "lang_pred string, score double", start, keep)
