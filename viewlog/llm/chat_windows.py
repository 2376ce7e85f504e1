"""Conversations as training windows with a token budget and a loss mask.

Prefix sums of the turns' token counts choose where a window starts and ends,
always between turns. Each window repeats the system turn and as many of the
latest turns as the history limit allows; what is repeated is masked, so every
assistant text counts for the loss exactly once.

The template marks turns with control strings. Where a text holds one of them,
a backslash goes in after its first character, which reading takes out again.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog.llm.columns import quoted, record_batches
from viewlog.llm.token_counts import PrefixCounts

# <s> opens a window, </s> ends what is not a user or system turn; the others enclose a text or a role.
_CONTROL = r"([<\[])(\\*)(/?s>|/?(?:INST|SYS|ROLE)\])"
_escape = regex.compile(_CONTROL)
_unescape = regex.compile(_CONTROL.replace(r"(\\*)", r"\\(\\*)"))
_TURN = regex.compile(r"\[INST\](?<user>.*?)\[/INST\]|\[SYS\](?<system>.*?)\[/SYS\]"
                      r"|\[ROLE\](?<role>.*?)\[/ROLE\](?<other>.*?)</s>|(?<assistant>.*?)</s>", regex.DOTALL)

WINDOW_SCHEMA = ("conv_id long, segment long, window int, text string, n_tokens long, n_repeated int, "
                 "loss array<struct<start:int,end:int>>")


def escape(text: str) -> str:
    return _escape.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _unescape.sub(r"\1\2\3", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before, for and after a turn's text."""
    if role == "user":
        return "[INST]", escape(text), "[/INST]"
    if role == "system":
        return "[SYS]", escape(text), "[/SYS]"
    return ("" if role == "assistant" else f"[ROLE]{escape(role)}[/ROLE]"), escape(text), "</s>"


def read_turns(window: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a rendered window."""
    turns, at = [], len("<s>")
    while at < len(window):
        found = _TURN.match(window, at)
        for role in ("user", "system", "assistant"):
            if found[role] is not None:
                turns.append((role, unescape(found[role])))
        if found["role"] is not None:
            turns.append((unescape(found["role"]), unescape(found["other"])))
        at = found.end()
    return turns


def choose_spans(tokens: list[int], budget: int, history: int, start: int = 0) -> Iterator[tuple[int, int, int]]:
    """First repeated, first new and last turn (exclusive) of each window; turns before ``start`` are only repeated.

    A window holds ``budget`` tokens at most, of which up to ``history`` are
    repeated. A turn that doesn't fit beside its history goes without it; one
    over the budget by itself gets a window of its own.
    """
    sums = [0, *accumulate(tokens)]
    while start < len(tokens):
        repeated = bisect_left(sums, sums[start] - history)
        end = bisect_right(sums, sums[repeated] + budget) - 1
        if end <= start:
            repeated, end = start, bisect_right(sums, sums[start] + budget) - 1
        end = max(end, start + 1)
        yield repeated, start, end
        start = end


def render_windows(turns: list[tuple[str, str]], system: str | None, count, budget: int, history: int,
                   start: int = 0) -> Iterator[tuple[str, int, int, list[dict]]]:
    """Text, tokens, number of repeated turns and loss spans of each window of ``turns``.

    ``system`` is a system turn from before ``turns``; without it, the first
    one among them is kept. Turns before ``start`` were in earlier windows.
    """
    parts = [render_turn(*turn) for turn in turns]
    tokens = [count("".join(part)) for part in parts]
    first = next((k for k, (role, _) in enumerate(turns) if role == "system"), None) if system is None else -1
    kept = parts[first] if first is not None and first >= 0 else render_turn("system", system or "")
    reserve = count("".join(kept)) if first is not None else 0
    for repeated, start, end in choose_spans(tokens, max(1, budget - reserve), history, start):
        head = first is not None and first < repeated
        shown = [*([kept] if head else []), *parts[repeated:end]]
        new = len(shown) - (end - start)
        pieces, at, loss = ["<s>"], len("<s>"), []
        for k, (before, text, after) in enumerate(shown):
            if k >= new and turns[start + k - new][0] == "assistant":
                loss.append({"start": at + len(before), "end": at + len(before) + len(text)})
            pieces += [before, text, after]
            at += len(before) + len(text) + len(after)
        yield "".join(pieces), sum(tokens[repeated:end]) + reserve * head, new, loss


def format_windows(turns: DataFrame, tokenizer_path: str, budget: int = 2048, history: int = 512,
                   segment_turns: int = 256) -> DataFrame:
    """The windows of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, nulls first, equal ones by role and text;
    repeated rows are separate turns. A null text is empty, a null role is the
    empty role. Tokens are those of the tokenizer file at ``tokenizer_path``.
    Long conversations are cut into segments of ``segment_turns`` turn numbers
    that are formatted apart, so no task needs a whole one; a segment is handed
    the system turn and the latest turns before it, back to another system turn
    at most. ``n_repeated`` turns at the head of a window are repeats, and
    ``loss`` has the character spans to learn.
    """
    with open(tokenizer_path, "rb") as file:
        content = turns.sparkSession.sparkContext.broadcast(file.read())
    rows = turns.select(
        quoted("conv_id").cast("long").alias("conv_id"), quoted("turn").cast("long").alias("turn"),
        F.coalesce(quoted("role"), F.lit("")).alias("role"), F.coalesce(quoted("text"), F.lit("")).alias("text"))
    rows = rows.withColumn("segment", F.coalesce(F.floor(F.col("turn") / segment_turns), F.lit(-1 << 40)))
    systems = (rows.where("role = 'system'").groupBy("conv_id")
               .agg(F.min(F.struct("segment", "turn", "text")).alias("first")))
    later = rows.where(F.col("turn") >= segment_turns).select("conv_id", "segment").distinct()
    repeated = (later.alias("l").join(systems.alias("s"), F.col("l.conv_id").eqNullSafe(F.col("s.conv_id")))
                .where(F.col("l.segment") > F.col("first.segment"))
                .select("l.conv_id", "l.segment", F.lit(None).cast("long").alias("turn"), F.lit("system").alias("role"),
                        F.col("first.text").alias("text"), F.lit(0).alias("own")))
    # A rendered turn has two tokens at least, so no more turns than this fit the history.
    most_history = history // 2
    segments = Window.partitionBy("conv_id").orderBy("segment")
    long = rows.where((F.col("turn") >= segment_turns) | F.col("turn").isNull()).select("conv_id").distinct()
    following = (rows.join(long, "conv_id", "left_semi").select("conv_id", "segment").distinct()
                 .withColumn("next", F.lead("segment").over(segments)).where("next IS NOT NULL"))
    latest = Window.partitionBy("conv_id", "segment").orderBy(F.desc("turn"), F.desc("role"), F.desc("text"))
    handed = (rows.join(following, ["conv_id", "segment"]).withColumn("place", F.row_number().over(latest))
              .where(F.col("place") <= most_history)
              .select("conv_id", F.col("next").alias("segment"), "turn", "role", "text", F.lit(1).alias("own")))
    ordered = (rows.withColumn("own", F.lit(2)).unionByName(repeated).unionByName(handed).repartition("conv_id", "segment")
               .sortWithinPartitions("conv_id", "segment", "own", "turn", "role", "text")
               .select("conv_id", "segment", "own", "role", "text"))

    def run(batches):
        count = PrefixCounts(content.value).count
        for at, part, own, start, system in _segments(batches, segment_turns, most_history):
            for text, n, repeated_turns, loss in render_windows(own, system, count, budget, history, start):
                part[0] += 1
                yield {"conv_id": at[0], "segment": at[1], "window": part[0], "text": text, "n_tokens": n,
                       "n_repeated": repeated_turns, "loss": loss}

    return ordered.mapInArrow(lambda batches: record_batches(run(batches), _ARROW), WINDOW_SCHEMA)


_ARROW = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("window", pa.int32()), ("text", pa.string()),
                    ("n_tokens", pa.int64()), ("n_repeated", pa.int32()),
                    ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def _after_system(turns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The turns after the last system turn among ``turns``."""
    return turns[max((k + 1 for k, (role, _) in enumerate(turns) if role == "system"), default=0):]


def _segments(batches, most_turns: int, most_history: int):
    """Runs of ordered rows of one segment, at most ``most_turns`` new turns at a time.

    Before the new turns come those handed on from earlier; how many, and the
    repeated system text, are given too.
    """
    at, part, turns, start, system = None, [0], [], 0, None
    for batch in batches:
        for conv, segment, own, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if at != (conv, segment):
                if turns:
                    yield at, part, turns, start, system
                at, part, turns, start, system = (conv, segment), [0], [], 0, None
            elif len(turns) - start == most_turns:
                yield at, part, turns, start, system
                system = next((t for r, t in turns if r == "system"), None) if system is None else system
                turns = _after_system(turns[-most_history:]) if most_history else []
                start = len(turns)
            if own == 0:
                system = text
                continue
            turns.append((role, text))
            if own == 1:
                turns = _after_system(turns)
                start = len(turns)
    if turns:
        yield at, part, turns, start, system


def digest_windows(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say, read back from their text.

    Per ``conv_id``: ``n_turns``, ``turns_sha256`` (of role, line feed, text and
    line feed of each turn), ``loss_chars`` and ``loss_sha256`` (of all text
    under the mask) and ``formatted_chars``. A digest reads a conversation in
    order, so its windows pass through one task, a batch at a time.
    """
    ordered = (windows.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "window")
               .select("conv_id", "text", "n_repeated", "loss"))

    def run(batches):
        at, state = None, None
        for batch in batches:
            for conv, text, repeated, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != at:
                    if state:
                        yield state.row(at)
                    at, state = conv, _Digest()
                state.add(text, repeated, loss)
        if state:
            yield state.row(at)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return ordered.mapInArrow(
        lambda batches: record_batches(run(batches), schema),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


class _Digest:
    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, text: str, repeated: int, loss: list[dict]) -> None:
        self.chars += len(text)
        for role, own in read_turns(text)[repeated:]:
            self.turns.update(f"{role}\n{own}\n".encode())
            self.n_turns += 1
        for span in loss:
            own = unescape(text[span["start"]:span["end"]])
            self.loss.update(own.encode())
            self.loss_chars += len(own)

    def row(self, conv) -> dict:
        return {"conv_id": conv, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars}
