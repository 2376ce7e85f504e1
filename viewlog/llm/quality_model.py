"""Quality classifier: logistic regression on hashed word n-grams.

Features are single words and pairs of neighbouring words, hashed into a fixed
number of weights; all pairs of twice the same word are one feature. A run of letters and digits is a word, and so is a run of
punctuation. A feature's value is its count over the root of the number of
features, so long and short texts score on one scale. Training takes one
labelled text at a time and updates the weights by the follow-the-regularised-
leader rule with a learning rate per weight; a score is one sparse dot product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.llm.columns import add_text_columns
from viewlog.llm.text_arrays import SPACES, Texts, grams, slices

_KINDS = np.ones(256, np.uint8)
_KINDS[SPACES] = 0
_KINDS[[b for b in range(128) if not SPACES[b] and not chr(b).isalnum()]] = 2
_AGAIN = np.uint64(0xA0761D6478BD642F)  # stands for every pair of twice the same word


def features(texts: Texts, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts in one array, and where each text's begin."""
    words = texts.hashes(*(spans := texts.runs(_KINDS)))
    owner = np.searchsorted(texts.offsets, spans[0], "right") - 1
    pairs = np.flatnonzero(owner[1:] == owner[:-1])
    joined = np.where(words[1:] == words[:-1], _AGAIN, grams(words, 2))[pairs] if len(pairs) else words[:0]
    both = np.concatenate([words, joined]) >> np.uint64(64 - bits)
    owners = np.concatenate([owner, owner[pairs]])
    order = np.argsort(owners, kind="stable")
    return both[order].astype(np.int64), np.searchsorted(owners[order], np.arange(len(texts) + 1))


@dataclass
class FollowTheLeader:
    """Regularised-leader updates for a logistic model over ``2 ** bits`` weights and a constant."""

    bits: int = 18
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.02

    def __post_init__(self):
        self.pulls, self.squares = np.zeros((2, (1 << self.bits) + 1))

    def weights(self, at=slice(None)) -> np.ndarray:
        pull = self.pulls[at]
        rate = (self.beta + np.sqrt(self.squares[at])) / self.alpha + self.l2
        return np.where(np.abs(pull) <= self.l1, 0.0, (np.sign(pull) * self.l1 - pull) / rate)

    def example(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct features of one text and their values, with the constant."""
        at, counts = np.unique(found, return_counts=True)
        return (np.append(at, 1 << self.bits).astype(np.int32),
                np.append(counts / np.sqrt(max(1, len(found))), 1.0).astype(np.float32))

    def learn(self, at: np.ndarray, value: np.ndarray, label: float) -> None:
        weight = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(weight @ value, -35, 35))) - label) * value
        step = (np.sqrt(self.squares[at] + slope * slope) - np.sqrt(self.squares[at])) / self.alpha
        self.pulls[at] += slope - step * weight
        self.squares[at] += slope * slope


def train(docs: DataFrame, labels: DataFrame, label: str, text: str = "text", key: str = "doc_id",
          where: Column | None = None, max_rows: int = 3_000, passes: int = 2, bits: int = 18) -> np.ndarray:
    """Weights learned from at most ``max_rows`` labelled texts, the constant last.

    The rows are chosen by a hash of ``key``, so a rerun learns the same. Rows
    without a key, text or label, or for which ``where`` (on ``labels``) is not
    true, are left out. With nothing to learn from, every weight is 0.
    """
    rows = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    rows = rows.where(where) if where is not None else rows
    chosen = (rows.select(F.col(key).alias("k"), F.col(label).cast("double").alias("y"))
              .orderBy(F.xxhash64("k"), "k", "y").limit(max_rows))
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("k"), F.col(text).cast("string").alias("text"))
    known = texts.join(F.broadcast(chosen), "k").select("k", "y", "text").repartition(1).sortWithinPartitions(F.xxhash64("k"), "y", "text")

    def learn(batches):
        model, seen = FollowTheLeader(bits), []
        for batch in slices(batches, "text"):
            found, bounds = features(Texts(batch.column(2)), bits)
            seen += [(*model.example(found[a:b]), y) for a, b, y
                     in zip(bounds, bounds[1:], batch.column(1).to_pylist())]
        for _ in range(passes):
            for example in seen:
                model.learn(*example)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights().astype(np.float32).tobytes()]})

    found = known.mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(bytes(found[0][0]), np.float32) if found else np.zeros((1 << bits) + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", threshold: float = 0.7, keep=None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` up).

    A null or empty text scores by the model's constant alone. Columns of
    these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    bits = (len(weights) - 1).bit_length() - 1

    def start():
        weights = shared.value

        def compute(column):
            found, bounds = features(Texts(column), bits)
            sums = np.concatenate([[0.0], np.cumsum(weights[found], dtype=np.float64)])
            dots = np.diff(sums[bounds]) / np.sqrt(np.maximum(1, np.diff(bounds)))
            scores = 1 / (1 + np.exp(-np.clip(dots + weights[-1], -35, 35)))
            return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]
        return compute

    return add_text_columns(docs, text, "score double, predicted int", start, keep)
