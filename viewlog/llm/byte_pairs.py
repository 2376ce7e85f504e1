"""Byte-level byte-pair encoding and decoding of Arrow text columns.

The tokenizers library merges the pieces of each text; a piece seen before is
answered from memory. Ids decode through the vocabulary's byte table. Tokens
may end inside a character, so decoding joins bytes first and reads characters
afterwards.
"""

from __future__ import annotations

import hashlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import models

from viewlog.llm.columns import add_text_columns, others, quoted
from viewlog.llm.pretokens import Remembered, as_letters, pieces, read_ranks


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def build_model(ranks: dict[bytes, int]) -> models.BPE:
    """A model that joins any neighbours whose bytes are a token, the lowest id first.

    A token can arise from several pairs, so every split of a token into two
    tokens is a merge, listed by the id of the result.
    """
    merges = []
    for token, _ in sorted(ranks.items(), key=lambda item: item[1]):
        merges += [(as_letters(token[:k]), as_letters(token[k:])) for k in range(1, len(token))
                   if token[:k] in ranks and token[k:] in ranks]
    vocabulary = {as_letters(token): rank for token, rank in ranks.items()}
    return models.BPE(vocabulary, merges, cache_capacity=0)


class Strings:
    """A table of byte strings by id, joined for whole arrays of ids at once."""

    def __init__(self, strings: list[bytes]):
        self.lengths = np.array([len(s) for s in strings] or [0], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strings of ``ids`` end to end, and where each begins, closed by the total."""
        lengths = self.lengths[ids]
        bounds = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(lengths, out=bounds[1:])
        at = np.repeat(self.starts[ids] - bounds[:-1], lengths)
        at += np.arange(bounds[-1])
        return self.data[at], bounds


class Codec:
    """Encodes and decodes by the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        model = build_model(ranks)

        def encode(piece: str) -> bytes:
            data = piece.encode()
            whole = ranks.get(data)
            ids = [whole] if whole is not None else [t.id for t in model.tokenize(as_letters(data))]
            return array("i", ids).tobytes()

        self._encoded = Remembered(encode, limit=100_000, longest=100)
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = Strings(tokens)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's begin, closed by the total."""
        known = self._encoded.__getitem__
        parts = [b"".join(map(known, pieces(text))) for text in column.fill_null("").to_pylist()]
        bounds = np.cumsum([0, *map(len, parts)]) // 4
        return np.frombuffer(b"".join(parts), np.int32), bounds

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The bytes of each text."""
        data, starts = self.tokens.join(ids)
        data, starts = data.tobytes(), starts[bounds]
        return [data[a:b] for a, b in zip(starts, starts[1:])]

    def offsets(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last character (exclusive) of its text that each token touches.

        A split character counts for all its tokens.
        """
        data, starts = self.tokens.join(ids)
        begun = np.zeros(len(data) + 1, np.int64)  # characters begun before each byte
        np.cumsum((data & 0xC0) != 0x80, out=begun[1:])
        before = np.repeat(begun[starts[bounds[:-1]]], np.diff(bounds))
        return begun[starts[:-1] + 1] - 1 - before, begun[starts[1:]] - before


@lru_cache(maxsize=1)
def codec(content: bytes) -> Codec:
    """The codec of a rank file, built once in each process."""
    return Codec(read_ranks(content))


def encode(docs: DataFrame, ranks_path: str, text: str = "text", keep=None, offsets: bool = False,
           check: bool = False) -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids``; null and empty texts have none.

    Strings that look like special tokens are ordinary text. With ``offsets``,
    a column of that name has the first and last character (exclusive) that
    each token touches. With ``check``, the ids are decoded again at once, and
    ``decodes`` tells whether they give the text. Columns of these names are
    replaced.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_file(ranks_path))
    schema = ["ids array<int>", *["offsets array<struct<start:int,end:int>>"] * offsets, *["decodes boolean"] * check]

    def start():
        def compute(column):
            own = codec(content.value)
            ids, bounds = own.encode(column)
            lists = pa.array(bounds.astype(np.int32))
            new = [pa.ListArray.from_arrays(lists, pa.array(ids))]
            if offsets:
                places = [pa.array(x.astype(np.int32)) for x in own.offsets(ids, bounds)]
                new.append(pa.ListArray.from_arrays(lists, pa.StructArray.from_arrays(places, ["start", "end"])))
            if check:
                texts = column.cast(pa.binary()).fill_null(b"").to_pylist()
                new.append(pa.array([a == b for a, b in zip(texts, own.decode(ids, bounds))], pa.bool_()))
            return new
        return compute

    return add_text_columns(docs, text, ", ".join(schema), start, keep)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for; null ids decode to nothing.

    The bytes stay bytes, since ids cut from the middle of a text may begin or
    end inside a character; cast the column to string to read whole texts.
    """
    content = encoded.sparkSession.sparkContext.broadcast(read_file(ranks_path))
    kept = others(encoded, ["decoded"])
    rows = encoded.select(*map(quoted, kept))
    at = [c.lower() for c in kept].index("ids")

    def run(batches):
        tokens = [b""] * (1 + max((ranks := read_ranks(content.value)).values(), default=-1))
        for token, rank in ranks.items():
            tokens[rank] = token
        table = Strings(tokens)
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                lists = [np.asarray(x, np.int64) for x in part.column(at).fill_null([]).to_numpy(zero_copy_only=False)]
                texts = [table.join(ids)[0].tobytes() for ids in lists]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 names=[*part.schema.names, "decoded"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("decoded", T.BinaryType())]))


def round_trip_digests(docs: DataFrame, ranks_path: str, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``n_tokens`` and SHA-256 digests of the ids and of the decoded bytes of each whole text.

    The ids are digested as decimal numbers joined by commas. Encoding and
    decoding share a pass, so the ids never leave it.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_file(ranks_path))

    def start():
        own = codec(content.value)
        numbers = Strings([b"%d," % k for k in range(len(own.tokens.lengths))])

        def digests(parts):
            return pa.array([hashlib.sha256(part).hexdigest() for part in parts], pa.string())

        def compute(column):
            ids, bounds = own.encode(column)
            written, starts = numbers.join(ids)
            written, starts = written.tobytes(), starts[bounds]
            return [pa.array(np.diff(bounds)),
                    digests(written[a:max(a, b - 1)] for a, b in zip(starts, starts[1:])),
                    digests(own.decode(ids, bounds))]
        return compute

    return add_text_columns(docs, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", start, keep)
