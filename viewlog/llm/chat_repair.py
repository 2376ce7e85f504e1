"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty or one optional system turn and exchanges of a
user and an assistant turn. Edits take the turns in order:

- ``D`` deletes a turn, for 2; blank and repeated turns must go
- ``I`` inserts a user or assistant turn without text, for 5
- ``K`` keeps a turn as it is, for nothing
- ``R`` gives a turn the role of user or assistant, for 1

A truncated turn that stays costs 5 more. Iterative-deepening A* finds the
edits: it goes depth first, trying edits in the order above, and gives up where
the cost so far and a lower bound of the rest exceed a limit, which rises until
a path is through. A table keeps what each failed state needs at least. The
first path through is the cheapest, and the first in alphabet among the cheapest.
"""

from __future__ import annotations

import hashlib
import io
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.llm.columns import quoted, record_batches

_SPACE = r"\x20\x09-\x0D"
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {(BEGIN, "s"): SYSTEM, (BEGIN, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}

# Turns as letters: the initial of the role, x for other roles, in upper case if truncated, and - if the turn must go.
_LETTERS = ("", *"suaxSUAX-")


def _edits(letter: str, state: int) -> list[tuple[str, int, int, int]]:
    """Edits possible at a turn (none at the end): name, turns taken, state after it, cost."""
    wanted = ASSISTANT if state == USER else USER
    edits = [("D", 1, state, DELETE)] if letter else []
    edits.append(("I", 0, wanted, INSERT))
    if letter and letter != "-":
        more = TRUNCATED * letter.isupper()
        after = _AFTER.get((state, letter.lower()))
        if after is not None:
            edits.append(("K", 1, after, more))
        if after != wanted:
            edits.append(("R", 1, wanted, REROLE + more))
    return edits


_EDITS = {(letter, state): _edits(letter, state) for letter in _LETTERS for state in range(4)}


def _lower_bounds(letters: str) -> list[int]:
    """What the turns from each place on cost at least, by turns and by pairs of neighbours that can't both stay."""
    least = [0] * (len(letters) + 2)
    for k in range(len(letters) - 1, -1, -1):
        letter, pair = letters[k], letters[k:k + 2]
        least[k] = least[k + 1] + (DELETE if letter in "-SUAX" else letter == "x")
        if len(pair) == 2 and pair.islower() and pair not in ("su", "ua", "au"):
            least[k] = max(least[k], least[k + 2] + 1)
    return least


@lru_cache(maxsize=20_000)
def cheapest_edits(letters: str, state: int = BEGIN, goals: tuple = (BEGIN, ASSISTANT)) -> tuple[int, str]:
    """Cost and names of the edits that lead from ``state`` over all turns to a state in ``goals``."""
    least, needed = _lower_bounds(letters), {}
    limit = least[0]
    while True:
        # For each state on the path: place, state, cost left, edits tried, and what it needs as far as known.
        path = [[0, state, limit, 0, 1 << 60]]
        while path:
            place, at, left, tried, _ = top = path[-1]
            if place == len(letters) and at in goals:
                return limit, "".join(_EDITS[letters[k:k + 1], s][n - 1][0] for k, s, _, n, _ in path[:-1])
            edits = _EDITS[letters[place:place + 1], at]
            if tried < len(edits):
                top[3] += 1
                _, taken, after, cost = edits[tried]
                need = cost + max(least[place + taken], needed.get((place + taken, after), 0))
                if need > left:
                    top[4] = min(top[4], need)
                else:
                    path.append([place + taken, after, left - cost, 0, 1 << 60])
            else:
                needed[place, at] = top[4]
                path.pop()
                if path:
                    above = path[-1]
                    above[4] = min(above[4], top[4] + _EDITS[letters[above[0]:above[0] + 1], above[1]][above[3] - 1][3])
        limit = needed[0, state]


# In the middle of so many sound exchanges, every cheapest path has just kept an assistant turn: leaving their rhythm
# costs more there than coming back to it.
_SOUND = re.compile("(?:ua){4}(?=(?:ua){4})")


def add_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` of ``turns`` with ``fault`` and ``again``.

    ``fault`` is the first that applies: ``blank`` (nothing but white space),
    ``duplicate`` (role and text stood in an earlier turn), ``truncated`` (the
    last character is no full stop, exclamation or question mark), else null.
    ``again`` marks equal rows, which are duplicates but for the first: it is
    the same for all rows of one turn, role and text. Null texts and roles
    count as one space; turns without a number come first.
    """
    rows = turns.select(
        quoted("conv_id").cast("long").alias("conv_id"), quoted("turn").cast("long").alias("turn"),
        F.coalesce(quoted("role"), F.lit(" ")).alias("role"), F.coalesce(quoted("text"), F.lit(" ")).alias("text"))
    rows = rows.withColumns({"again": F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256),
                             "at": F.coalesce("turn", F.lit(-1 << 63))})
    # Grouping by a structure makes Spark shuffle the groups once more, so the join can split a text said very often.
    firsts = (rows.groupBy(F.struct("again").alias("said")).agg(F.min("at").alias("first"))
              .select(F.col("said.again").alias("again"), "first"))
    last = F.regexp_extract("text", f"([^{_SPACE}])[{_SPACE}]*$", 1)
    fault = (F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank").when(F.col("at") > F.col("first"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return rows.join(firsts, "again").select("conv_id", "turn", "role", "text", fault.alias("fault"), "again")


SCHEMA = ("conv_id long, step long, edit string, turn long, role string, text string, fault string, "
          "illegal boolean, cost int")
_ARROW = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
                    ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()), ("illegal", pa.bool_()),
                    ("cost", pa.int32())])


class _Conversation:
    """One conversation read in order; turns are given out as soon as their edits are certain."""

    def __init__(self, conv_id):
        self.conv_id, self.step, self.state = conv_id, 0, BEGIN
        self.turns, self.letters, self.before, self.initial = [], [], None, None

    def add(self, turn, role, text, fault, again):
        if fault != "blank" and (turn, again) == self.before:
            fault = "duplicate"
        self.before, initial = (turn, again), role[:1]
        illegal = self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        letter = "-" if fault in ("blank", "duplicate") else initial if initial in ("s", "u", "a") else "x"
        self.letters.append(letter.upper() if fault == "truncated" else letter)
        self.turns.append((turn, role, None if letter == "-" else text, fault, illegal))
        if letter == "a" and len(self.letters) % 64 == 0:
            found = None
            for found in _SOUND.finditer("".join(self.letters)):
                pass
            if found:
                yield from self._edited(found.end(), (ASSISTANT,))

    def end(self):
        yield from self._edited(len(self.letters), (BEGIN, ASSISTANT))

    def _edited(self, size: int, goals: tuple):
        _, edits = cheapest_edits("".join(self.letters[:size]), self.state, goals)
        state, k = self.state, 0
        for name in edits:
            letter = "" if name == "I" else self.letters[k]
            _, taken, state, cost = next(e for e in _EDITS[letter, state] if e[0] == name)
            turn, role, text, fault, illegal = self.turns[k] if taken else (None, None, "", None, False)
            if name in "IR":
                role = "user" if state == USER else "assistant"
            k += taken
            self.step += 1
            yield {"conv_id": self.conv_id, "step": self.step, "edit": name, "turn": turn, "role": role,
                   "text": None if name == "D" else text, "fault": fault, "illegal": illegal, "cost": cost}
        self.state = state
        del self.turns[:size], self.letters[:size]


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), a row each.

    ``step`` numbers the edits of a conversation. ``role`` and ``text`` are
    those after the edit, text null for a deleted turn. ``fault`` and
    ``illegal`` (its role can't follow that of the turn before it) describe the
    turn before the edit. Turns are taken by ``turn``, nulls first, equal ones by role
    and text; null roles and texts count as one space. A conversation is read
    in order by one task, which holds its turns up to the next eight sound exchanges.
    """
    ordered = (add_faults(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def run(batches):
        now = None
        for batch in batches:
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or conv_id != now.conv_id:
                    if now:
                        yield from now.end()
                    now = _Conversation(conv_id)
                yield from now.add(*turn)
        if now:
            yield from now.end()

    return ordered.mapInArrow(lambda batches: record_batches(run(batches), _ARROW), SCHEMA)


def summarize(edits: DataFrame) -> DataFrame:
    """A row for each conversation in ``edits``, a result of :func:`repair`.

    Counts of ``blank``, ``duplicate``, ``truncated`` and ``illegal`` turns, the
    ``cost``, the edits as one string in ``audit``, and ``repaired_sha256`` of
    the repaired turns, written ``role:text`` and joined by line feeds.
    """
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "step").select(
        "conv_id", "edit", "role", "text", "fault", "illegal", "cost")

    def run(batches):
        now = None
        for batch in batches:
            for conv_id, edit, role, text, fault, illegal, cost in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or conv_id != now["conv_id"]:
                    if now:
                        yield now | {"audit": now["audit"].getvalue(), "repaired_sha256": digest.hexdigest()}
                    now = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
                    now |= {"conv_id": conv_id, "audit": io.StringIO()}
                    digest, between = hashlib.sha256(), ""
                now["audit"].write(edit)
                now["cost"] += cost
                now["illegal"] += illegal
                if fault:
                    now[fault] += 1
                if edit != "D":
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
        if now:
            yield now | {"audit": now["audit"].getvalue(), "repaired_sha256": digest.hexdigest()}

    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in counts], ("audit", pa.string()),
                        ("repaired_sha256", pa.string())])
    return ordered.mapInArrow(lambda batches: record_batches(run(batches), schema),
                              f"conv_id long, {', '.join(c + ' long' for c in counts)}, audit string, "
                              "repaired_sha256 string")


def turn_gaps(turns: DataFrame) -> DataFrame:
    """How many turn numbers each conversation lacks between its first and last (``gaps``); 0 if it has none."""
    span: Column = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return turns.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
