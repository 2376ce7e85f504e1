"""Exact token counts of every prefix of a text, by dynamic programming.

A sequence of tokens is the encoding of its bytes exactly when each pair of
neighbours encodes to itself. So the encoding of a prefix is the encoding of a
shorter prefix and one more token, and that last token is unique. One pass over
a piece of text finds it for every prefix; the counts follow by addition and
are kept. They answer how many tokens a text has, how many any beginning of it
has, and where to cut for a budget, without encoding again.
"""

from __future__ import annotations

import json
from array import array
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewlog.llm.columns import add_text_columns, quoted
from viewlog.llm.pretokens import Remembered, as_letters, pieces

# Characters that Unicode versions class differently; texts with one are split by the tokenizer's own rules.
_UNSETTLED = regex.compile("[՘-֏࢏౜೜₏₝-₟꟎-꟱꭬꭭"
                           "\U00010780-\U0001f1ff\U0002b730-\U0010ffff]").search

_NEVER = 1 << 60


class PrefixCounts:
    """Counts the tokens of texts and of their prefixes as the tokenizer in ``content`` encodes them.

    ``content`` is the JSON file of a byte-level pair encoder of the tokenizers
    library. Its special tokens count as one token wherever their text occurs.
    """

    def __init__(self, content: bytes):
        settings = json.loads(content)
        self._ranks = {tuple(m.split(" ") if isinstance(m, str) else m): k
                       for k, m in enumerate(settings["model"]["merges"])}
        joined = {a + b for a, b in self._ranks}
        self._tokens = [t for t in settings["model"]["vocab"] if len(t) == 1 or t in joined]
        self._first_parts, self._last_parts = self._parts_at(0), self._parts_at(1)
        found = ahocorasick.Automaton()
        for k, token in enumerate(self._tokens):
            found.add_word(token, (k, len(token)))
        found.make_automaton()
        self._suffixes = found.iter  # every token that ends at each place
        specials = sorted((t["content"] for t in settings["added_tokens"]), key=len, reverse=True)
        self._specials = regex.compile("|".join(map(regex.escape, specials))) if specials else None
        self._splitter = Tokenizer.from_str(content.decode()).pre_tokenizer
        self._neighbours = Remembered(self._stay_apart)
        self._tables = Remembered(self._table)
        self._totals = Remembered(lambda piece: self._tables[piece][-1])

    def _stay_apart(self, pair: int) -> bool:
        """Whether two neighbouring tokens encode to themselves.

        While the left token grew, its last part was one of a chain of tokens;
        so was the first part of the right one. They join if a part of each
        makes a token before either part is used up. Of equal ranks the
        leftmost pair joins first.
        """
        for left, left_used in self._last_parts[pair >> 20]:
            for right, right_used in self._first_parts[pair & 0xFFFFF]:
                rank = self._ranks.get((left, right), _NEVER)
                if rank < left_used and rank <= right_used and rank != _NEVER:
                    return False
        return True

    def _parts_at(self, side: int) -> list[list[tuple[str, int]]]:
        """Per token, what stands at its left (0) or right (1) end while it is put together, and when that is used up."""
        made = {a + b: ((a, b), rank) for (a, b), rank in self._ranks.items()}
        chains = []
        for token in self._tokens:
            chain = [(token, _NEVER)]
            while chain[-1][0] in made:
                parts, rank = made[chain[-1][0]]
                chain.append((parts[side], rank))
            chains.append(chain)
        return chains

    def _table(self, piece: str) -> array:
        """Tokens of each beginning of ``piece``, by its number of characters."""
        data = piece.encode()
        neighbours = self._neighbours
        counts, last = [0] * (len(data) + 1), [-1] * (len(data) + 1)
        for end, (token, length) in self._suffixes(as_letters(data)):
            if last[end + 1] < 0:
                start = end + 1 - length
                if not start or (last[start] >= 0 and neighbours[last[start] << 20 | token]):
                    counts[end + 1], last[end + 1] = counts[start] + 1, token
        if len(piece) < len(data):
            counts = [n for k, n in enumerate(counts) if k == len(data) or data[k] & 0xC0 != 0x80]
        return array("i", counts)

    def _pieces(self, text: str) -> list[str]:
        if _UNSETTLED(text):
            return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]
        return pieces(text)

    def _parts(self, text: str) -> list[tuple[str, bool]]:
        """The text cut at special tokens, each part with whether it is one."""
        if self._specials is None:
            return [(text, False)]
        out, at = [], 0
        for found in self._specials.finditer(text):
            out += [(text[at:found.start()], False), (found[0], True)]
            at = found.end()
        return [*out, (text[at:], False)]

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        total = self._totals.__getitem__
        return sum(1 if special else sum(map(total, self._pieces(part))) for part, special in self._parts(text))

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of ``text[:k]`` for each k from 0 to the text's length."""
        counts, before = [np.zeros(1, np.int32)], 0
        for part, special in self._parts(text):
            if special:  # what is typed of it so far is ordinary text, read with the text before it
                at = sum(map(len, counts)) - 1
                begun = [self.count(text[:at + k]) for k in range(1, len(part))]
                counts.append(np.array([*begun, before + 1], np.int32))
                before += 1
                continue
            found = self._pieces(part)
            for piece, previous in zip(found, ["", *found]):
                own = before + np.array(self._tables[piece][1:])
                if previous and previous.isspace() and piece[0].isspace():  # all the space so far is one piece
                    own[0] = before - self._totals[previous] + self._totals[previous + piece[0]]
                if piece in ("'re", "'ve", "'ll"):  # an apostrophe and one letter are two pieces
                    own[1] = before + 2
                counts.append(own)
                before += int(self._totals[piece])
        return np.concatenate(counts)

    def longest_within(self, text: str, budget: int) -> int:
        """Characters in the longest beginning of ``text`` that has at most ``budget`` tokens."""
        return int(np.flatnonzero(self.prefixes(text) <= budget)[-1])


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", limit: int = 512,
                 store_prefixes: bool = False, keep=None) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` of each whole text.

    With ``store_prefixes``, ``prefix_tokens[k]`` is the count of the first k
    characters (see :func:`tokens_of_prefix` and :func:`cut_to_budget`). A null
    text counts as empty: no bytes, no tokens. Columns of these names are
    replaced.
    """
    with open(tokenizer_path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        counter = PrefixCounts(content.value)

        def compute(column):
            texts = column.fill_null("").to_pylist()
            sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
            if store_prefixes:
                tables = [counter.prefixes(t) for t in texts]
                totals = np.array([t[-1] for t in tables], np.int64)
                stored = [pa.ListArray.from_arrays(pa.array([0, *accumulate(map(len, tables))], pa.int32()),
                                                   pa.array(np.concatenate(tables)))]
            else:
                totals, stored = np.array([counter.count(t) for t in texts], np.int64), []
            return [sizes, pa.array(totals), pa.array(totals > limit), *stored]
        return compute

    schema = "n_bytes long, n_tokens long, over_limit boolean" + ", prefix_tokens array<int>" * store_prefixes
    return add_text_columns(docs, text, schema, start, keep)


def tokens_of_prefix(length: int | Column, prefixes: str = "prefix_tokens") -> Column:
    """Tokens of the first ``length`` characters of each text, from its stored counts; of a shorter text, all of them."""
    counts = quoted(prefixes)
    return F.get(counts, F.least(F.greatest(F.lit(length), F.lit(0)), F.size(counts) - 1).cast("int"))


def cut_to_budget(budget: int | Column, text: str = "text", prefixes: str = "prefix_tokens") -> Column:
    """The longest beginning of each text that has at most ``budget`` tokens, from its stored counts.

    One more character can lower the count, so the last count within the budget decides.
    """
    counts, most = quoted(prefixes), F.greatest(F.lit(budget), F.lit(0))
    from_end = F.array_position(F.reverse(F.transform(counts, lambda n: n <= most)), True)
    return F.substring(quoted(text), F.lit(1), (F.size(counts) - from_end).cast("int"))
