"""Splitting texts into the pieces that byte-level tokenizers encode one by one."""

from __future__ import annotations

import base64
import re

import regex

# Contractions, words, numbers and punctuation with the space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 up, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


_LETTERS = {ord(chr(b)): c for b, c in byte_letters().items()}


def as_letters(piece: bytes) -> str:
    """``piece`` in the alphabet of :func:`byte_letters`."""
    return piece.decode("latin-1").translate(_LETTERS)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: on each line a token in base64 and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class Remembered(dict):
    """Results of ``compute`` by key, emptied when it holds ``limit`` entries.

    Those of keys longer than ``longest`` are not kept.
    """

    def __init__(self, compute, limit: int = 300_000, longest: int | None = None):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key):
        value = self.compute(key)
        if self.longest is None or len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


_split = regex.compile(SPLIT_PATTERN).findall
# The same for texts in which every letter, digit and space is one to both regex libraries; it runs faster.
_split_plain = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+").findall
_not_plain = re.compile("[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe]|[^\x00-\u024f\u2010-\u2027]").search


def pieces(text: str) -> list[str]:
    """The pieces of ``text`` by :data:`SPLIT_PATTERN`."""
    return _split(text) if _not_plain(text) else _split_plain(text)
