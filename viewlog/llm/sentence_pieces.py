"""SentencePiece encoding and decoding in vectorised merge rounds.

Texts fall into words between which no piece reaches. The words that are new in
a batch are merged together, as one flat array of symbols: each round finds the
best pair of every word, joins all its occurrences from the left at once and
closes the gaps, until no word has a pair left. Words seen before are answered
from memory.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from viewlog.llm.byte_pairs import Strings, read_file
from viewlog.llm.columns import add_text_columns, others, quoted

SPACE = "▁"  # stands for a space in pieces
_PART_CHARS = 1 << 20
_NO_PAIR = np.iinfo(np.int64).max

# Each byte that is no part of a character reads as one replacement character.
codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class Merges:
    """Joins neighbouring symbols whose strings together are a piece, the highest score first, then the leftmost."""

    def __init__(self, pieces: dict[str, int], scores: dict[str, float], n_symbols: int):
        self.n_symbols = n_symbols
        pairs = sorted((pieces[piece[:k]] * n_symbols + pieces[piece[k:]], whole) for piece, whole in pieces.items()
                       for k in range(1, len(piece)) if piece[:k] in pieces and piece[k:] in pieces)
        self.keys = np.array([key for key, _ in pairs] or [-1], np.int64)
        self.wholes = np.array([whole for _, whole in pairs] or [-1], np.int64)
        places = {score: k for k, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = np.full(n_symbols + 1, _NO_PAIR)  # the last entry is for no pair
        for piece, score in scores.items():
            self.ranks[pieces[piece]] = places[score]

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair makes, -1 for none."""
        keys = left * self.n_symbols + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.wholes[at], -1)

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols left of all words, and how many each word has.

        ``sizes`` tells how many of ``symbols`` each word has at first, at least one.
        """
        words = np.repeat(np.arange(len(sizes)), sizes)
        done, first, last = [], symbols, np.cumsum(sizes)  # ``done`` holds words and their symbols
        made = np.append(self.join(symbols[:-1], symbols[1:]), -1)
        made[last - 1] = -1
        while len(symbols):
            ranks = self.ranks[made]
            starts = np.flatnonzero(np.diff(words, prepend=-1))
            lengths = np.diff(starts, append=len(words))
            best = np.minimum.reduceat(ranks, starts)
            ended = best == _NO_PAIR
            over = np.repeat(ended, lengths)
            done.append((words[over], symbols[over]))
            hit = (ranks == np.repeat(best, lengths)) & (ranks < _NO_PAIR)
            # Of hits side by side, which overlap, every second one counts.
            places = np.arange(len(hit))
            taken = hit & ((places - np.maximum.accumulate(np.where(hit, -1, places))) % 2 == 1)
            at = np.flatnonzero(taken)
            merged = symbols.copy()
            merged[at] = made[at]
            # One at a time, a merge could bring up a pair that precedes the next one: such a word is merged in order.
            following = at[:-1][np.diff(at) == 2]
            between = np.where(words[following] == words[following + 2],
                               self.join(merged[following], symbols[following + 2]), -1)
            early = [words[following[self.ranks[between] <= ranks[following]]]]

            keep = ~over
            keep[at + 1] = False
            spot = np.cumsum(keep) - 1
            before, rank_before = spot[at], ranks[at]
            symbols, words, made = merged[keep], words[keep], made[keep]
            for left in (before - 1, before):
                fits = (left >= 0) & (left + 1 < len(words))
                left, rank = left[fits], rank_before[fits]
                same = words[left] == words[left + 1]
                made[left] = np.where(same, self.join(symbols[left], symbols[left + 1]), -1)
                early.append(words[left[self.ranks[made[left]] <= rank]])
            made[before[before + 1 == len(words)]] = -1
            if len(early := np.unique(np.concatenate(early))):
                for word in early:
                    whole = self.merge_in_order(first[last[word] - sizes[word]:last[word]])
                    done.append((np.full(len(whole), word), whole))
                keep = ~np.isin(words, early)
                symbols, words, made = symbols[keep], words[keep], made[keep]
        words, symbols = (np.concatenate(parts) for parts in zip(*done))
        return symbols[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(sizes))

    def merge_in_order(self, symbols: np.ndarray) -> np.ndarray:
        """What :meth:`merge` gives for one word, pair by pair."""
        own, size = symbols.tolist(), len(symbols)
        following, preceding = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [(int(self.ranks[whole]), k, int(whole), k + 1, (own[k], own[k + 1]))
                   for k, whole in enumerate(self.join(symbols[:-1], symbols[1:])) if whole >= 0]
        heapify(waiting)
        while waiting:
            _, a, whole, b, pair = heappop(waiting)
            if own[a] is None or following[a] != b or (own[a], own[b]) != pair:
                continue
            own[a], own[b] = whole, None
            following[a] = after = following[b]
            if after < size:
                preceding[after] = a
            for left, right in ((preceding[a], a), (a, after)):
                if left >= 0 and right < size:
                    joined = int(self.join(np.array([own[left]]), np.array([own[right]]))[0])
                    if joined >= 0:
                        heappush(waiting, (int(self.ranks[joined]), left, joined, right, (own[left], own[right])))
        return np.array([symbol for symbol in own if symbol is not None], np.int64)


class Codec:
    """Encodes and decodes as the sentencepiece library does with the model in ``content``, a pair-merging one
    that spells unknown characters as bytes."""

    def __init__(self, content: bytes, most_words: int = 100_000):
        library = SentencePieceProcessor(model_proto=content)
        n = library.get_piece_size()
        byte_ids = [k for k in range(n) if library.is_byte(k)]
        if len(byte_ids) != 256:
            raise ValueError("the model has no pieces for single bytes")
        pieces = {library.id_to_piece(k): k for k in range(n)
                  if not (library.is_byte(k) or library.is_control(k) or library.is_unknown(k) or library.is_unused(k))}
        self.merges = Merges(pieces, {piece: library.get_score(k) for piece, k in pieces.items()}, n)
        self.normalize, self.most_words = library.normalize, most_words
        self.byte_ids = np.array(byte_ids)
        self.letters = np.full(0x110000, -1, np.int32)
        for piece, k in pieces.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = k
        joining = "".join(map(re.escape, sorted({c for piece in pieces if len(piece) > 1 for c in piece} - {SPACE})))
        inner = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces)
        joined = f"[{SPACE}{joining}]+" if inner else f"{SPACE}*[{joining}]+|{SPACE}+"
        self.words = re.compile(f"{joined}|[^{SPACE}{joining}]+" if joining else f"{SPACE}+|[^{SPACE}]+").findall
        self.cut = re.compile(f"(?<=[^{SPACE}]){SPACE}" if not inner else r"(?!)").search
        self.known: dict[str, bytes] = {}

        strings = [b""] * n
        for piece, k in pieces.items():
            strings[k] = piece.replace(SPACE, " ").encode()
        for value, k in enumerate(byte_ids):
            strings[k] = bytes([value])
        strings[library.unk_id()] = " ⁇ ".encode()
        self.strings = Strings(strings)
        self.spaced = np.zeros(n, bool)
        self.spaced[[k for piece, k in pieces.items() if piece.startswith(SPACE)]] = True

    def _learn(self, words: set[str]) -> None:
        """Merge ``words`` and remember their ids."""
        ordered = list(words)
        points = np.frombuffer("".join(ordered).encode("utf-32-le"), np.uint32)
        symbols = self.letters[points].astype(np.int64)
        sizes = np.fromiter(map(len, ordered), np.int64, len(ordered))
        unknown = symbols < 0
        if unknown.any():
            spelled = np.where(unknown, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF), 1)
            sizes = np.add.reduceat(spelled, np.cumsum(sizes) - sizes)
            data = points[unknown].tobytes().decode("utf-32-le").encode()
            symbols, unknown = np.repeat(symbols, spelled), np.repeat(unknown, spelled)
            symbols[unknown] = self.byte_ids[np.frombuffer(data, np.uint8)]
        merged, sizes = self.merges.merge(symbols, sizes)
        data, ends = merged.astype(np.int32).tobytes(), (4 * np.cumsum(sizes)).tolist()
        self.known.update((word, data[a:b]) for word, a, b in zip(ordered, [0, *ends], ends))

    def _parts(self, text: str):
        """``text`` in parts that end between words."""
        at = 0
        while at < len(text):
            found = self.cut(text, at + _PART_CHARS) if len(text) - at > _PART_CHARS else None
            end = found.start() if found else len(text)
            yield text[at:end]
            at = end

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's begin, closed by the total."""
        parts, bounds = [], [0]
        for text in column.fill_null("").to_pylist():
            parts += map(self.words, self._parts(self.normalize(text)))
            bounds.append(len(parts))
        words = set().union(*parts)
        new = words - self.known.keys()
        if len(self.known) + len(new) > self.most_words:
            self.known.clear()
            new = words
        if new:
            self._learn(new)
        parts = [b"".join(map(self.known.__getitem__, part)) for part in parts]
        return np.frombuffer(b"".join(parts), np.int32), np.cumsum([0, *map(len, parts)])[bounds] // 4

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The text of each run of ids, in UTF-8."""
        data, starts = self.strings.join(ids)
        data, texts = data.tobytes(), []
        for a, b in zip(bounds, bounds[1:]):
            begin, end = starts[a], starts[b]
            if begin < end:
                first = ids[np.searchsorted(starts[a:b + 1], begin, "right") - 1 + a]
                begin += self.spaced[first]  # the space that encoding puts before a text
            text = data[begin:end]
            texts.append(text.decode("utf-8", "each_byte").encode())
        return texts


@lru_cache(maxsize=1)
def codec(content: bytes) -> Codec:
    """The codec of a model file, built once in each process."""
    return Codec(content)


def encode(docs: DataFrame, model_path: str, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with the piece ids of each whole text in ``ids``; null and empty texts have none.

    No begin or end ids are added, and strings that look like control pieces
    are ordinary text. A column named ``ids`` is replaced.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_file(model_path))

    def start():
        def compute(column):
            ids, bounds = codec(content.value).encode(column)
            return [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))]
        return compute

    return add_text_columns(docs, text, "ids array<int>", start, keep)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``ids``; null ids decode to an empty text.

    Bytes that make no character, as where ids were cut inside one, read as
    U+FFFD. A column named ``decoded`` is replaced.
    """
    content = encoded.sparkSession.sparkContext.broadcast(read_file(model_path))
    kept = others(encoded, ["decoded"])
    rows = encoded.select(*map(quoted, kept))
    at = [c.lower() for c in kept].index("ids")

    def run(batches):
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                lists = [np.asarray(x, np.int64) for x in part.column(at).fill_null([]).to_numpy(zero_copy_only=False)]
                bounds = np.cumsum([0, *map(len, lists)])
                texts = codec(content.value).decode(np.concatenate(lists), bounds)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary()).cast(pa.string())],
                                                 names=[*part.schema.names, "decoded"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("decoded", T.StringType())]))


def round_trip_digests(docs: DataFrame, model_path: str, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``n_tokens`` and SHA-256 digests of the ids and of the decoded text of each whole text.

    The ids are digested as decimal numbers joined by commas. Encoding and
    decoding share a pass, so the ids never leave it.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_file(model_path))

    def start():
        own = codec(content.value)
        numbers = Strings([b"%d," % k for k in range(own.merges.n_symbols)])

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
