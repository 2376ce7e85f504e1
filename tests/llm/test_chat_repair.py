"""Conversation repair against dynamic programming over all edits."""

import hashlib
import random

from pyspark.sql import functions as F

from viewlog.llm import chat_repair, queries

SPACE = "\x20\t\n\v\f\r"


def cheapest(letters, begin=0, goals=(0, 3)):
    """Cost and names of the best edits; states are nothing yet, system, user and assistant said last."""
    follows, worst = {0: "su", 1: "u", 2: "a", 3: "u"}, (1 << 60, "")
    rest = None
    for k in range(len(letters), -1, -1):
        best = [(0, "") if k == len(letters) and s in goals else worst for s in range(4)]
        for _ in range(4):  # insertions stay at the turn
            for s in range(4):
                inserted = best[3 if s == 2 else 2]
                options = [best[s], (inserted[0] + 5, "I" + inserted[1])]
                if k < len(letters):
                    options.append((rest[s][0] + 2, "D" + rest[s][1]))
                    for after, role in enumerate("sua", 1):
                        if letters[k] != "-" and role in follows[s]:
                            more = 5 * letters[k].isupper()
                            if letters[k].lower() == role:
                                options.append((rest[after][0] + more, "K" + rest[after][1]))
                            if role != "s":
                                options.append((rest[after][0] + more + 1, "R" + rest[after][1]))
                best[s] = min(options)
        rest = best
    return rest[begin]


def plain_report(turns):
    """Faults, audit and digest of one conversation's (turn, role, text) rows, by plain loops."""
    turns = sorted([(t is not None, t or 0, r if r is not None else " ", x if x is not None else " ")
                    for t, r, x in turns])
    letters, faults, seen = "", [], set()
    for _, _, role, text in turns:
        end = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters += "-" if faults[-1] in ("blank", "duplicate") else letter.upper() if faults[-1] else letter
    roles = [r[:1] for _, _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, audit = cheapest(letters)
    kept, k = [], 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else turns[k][2:]
        k += edit != "I"
        if edit in "IR":
            role = "assistant" if kept and kept[-1].startswith("u") else "user"
        if edit != "D":
            kept.append(f"{role}:{text}")
    numbers = {t for has, t, *_ in turns if has}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(kept).encode()).hexdigest())


def test_search_finds_the_first_of_the_cheapest_paths():
    pick = random.Random(3)
    for _ in range(5000):
        letters = "".join(pick.choices("suaxSUAX-", weights=[2, 9, 9, 1, 1, 2, 2, 1, 2], k=pick.randrange(12)))
        assert chat_repair.cheapest_edits(letters) == cheapest(letters)


def test_reports_equal_plain_loops(spark):
    # Made-up chats: odd roles, missing and repeated turns, blank and broken texts, nulls, and one long conversation.
    pick, rows = random.Random(8), []
    for conv in range(300):
        for turn in range(pick.randrange(12) if conv else 900):
            role = ("user", "assistant")[turn % 2] if pick.random() < .85 else pick.choice(["system", "tool", "", None, "user"])
            text = pick.choice(["Yes.", "cut", " ", None, "", "Why? \n"]) if pick.random() < .2 else f"Line {turn}."
            number = None if pick.random() < .03 else turn * 2 if conv % 7 == 0 else turn
            rows += [(conv, number, role, text, "clash")] * pick.choice([0, *[1] * 15, 2])
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    everyone = spark.range(301).withColumnRenamed("id", "conv_id")
    found = {r[0]: tuple(r)[1:] for r in queries.repair_report(turns, everyone).collect()}
    assert found.keys() == set(range(301))
    for conv, report in found.items():
        assert report == plain_report([r[1:4] for r in rows if r[0] == conv]), conv


def test_edits_carry_the_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "user", "There?"), (2, 0, "assistant", "Lost.")]
    edits = chat_repair.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.conv_id, r.step, r.edit, r.role, r.text, r.fault) for r in edits.collect()) == [
        (1, 1, "K", "user", "Hi.", None), (1, 2, "D", "user", None, "duplicate"), (1, 3, "R", "assistant", "There?", None),
        (2, 1, "D", "assistant", None, None)]
    assert chat_repair.summarize(edits.where(F.lit(False))).count() == 0
