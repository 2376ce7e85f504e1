"""SentencePiece encoding and decoding against the library."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from viewlog.llm import sentence_pieces

# Pieces of text made up for the tests: runs of spaces, several scripts, control strings, unusual characters.
PARTS = ["a", "the", " ", "  ", "    ", "\n", "\t", "é", "日本", "--", "12", "</s>", "<0x0A>", "▁", "-" * 7, "aaa", "_", "ing",
         "😀", "\0", "(((", " " * 17, "те", "ст", " ", "½"]


@pytest.fixture(scope="module")
def path(tokenizers):
    return os.path.join(tokenizers, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(11)
    made = ["".join(pick.choices(PARTS, k=pick.randrange(40))) for _ in range(2000)]
    return [None, "", " ", "word " * 30_000, "no_spaces" * 5000, " " * 5001 + "x", *made, made[0]]


def test_ids_and_texts_equal_the_library(spark, path, texts):
    library = SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(k, t, -1, b"clash") for k, t in enumerate(texts)],
                                 "doc_id long, text string, IDS int, decoded binary")
    found = sentence_pieces.decode(sentence_pieces.encode(docs, path), path).collect()
    assert len(found) == len(texts)
    for row in found:
        want = library.encode(row.text or "")
        assert row.ids == want and row.decoded == library.decode(want)


def test_digests_are_those_of_ids_and_text(spark, path, texts):
    library = SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(list(enumerate(texts[:200])), "doc_id long, text string")
    rows = sentence_pieces.round_trip_digests(docs, path, keep=["doc_id"]).collect()
    assert sorted(r.doc_id for r in rows) == list(range(200))
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_any_ids_decode_like_the_library(spark, path):
    library, pick = SentencePieceProcessor(model_file=path), random.Random(12)
    # Ids cut anywhere: single bytes, control ids and pieces that begin with spaces among them.
    lists = [[pick.choice([pick.randrange(259), pick.randrange(32_000), 28705]) for _ in range(pick.randrange(6))]
             for _ in range(3000)]
    rows = sentence_pieces.decode(spark.createDataFrame([(x,) for x in lists], "ids array<int>"), path).collect()
    assert [r.decoded for r in rows] == [library.decode(x) for x in lists]
    empty = spark.createDataFrame([(None,)], "ids array<int>")
    assert sentence_pieces.decode(empty, path).first().decoded == ""
    assert sentence_pieces.decode(empty.where(F.lit(False)), path).count() == 0


def test_merges_whose_order_matters():
    # Made-up pieces: in "xyxy", joining "xy" twice at once would miss "xyx", which has precedence once "xy" is there.
    pieces = {piece: k for k, piece in enumerate(["x", "y", "xy", "xyx"])}
    merges = sentence_pieces.Merges(pieces, {"x": 0.0, "y": 0.0, "xy": -5.0, "xyx": -1.0}, len(pieces))
    found, sizes = merges.merge(np.array([0, 1, 0, 1, 1, 0, 1]), np.array([4, 3]))
    assert found.tolist() == [3, 1, 1, 2] and sizes.tolist() == [2, 2]
