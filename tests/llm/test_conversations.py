"""Repair of conversations against trying every edit; all lines are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from ripplestat.llm import conversations

PRICE = {"D": 2, "I": 5, "K": 0, "R": 1}


def sound(rows, letters):
    """Cost and lines that the edits give, or None if they are not allowed or do not mend the conversation."""
    cost, out, left, seen = 0, [], list(rows), set()
    for letter in letters:
        cost += PRICE[letter]
        if letter == "I":
            out.append((None, ""))
            continue
        role, text = left.pop(0)
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        if letter != "D":
            if not last or (role, text) in seen:
                return None
            cost += 5 * (last[0] not in ".!?")
            out.append((role if letter == "K" else None, text))
        seen.add((role, text))
    system = len(out) % 2
    speakers = ["s"] * system + ["u", "a"] * (len(out) // 2)
    if len(out) == 1 or (out and system and (out[0][0] or "u")[0] != "s"):
        return None
    if any(role is not None and role[:1] != s for (role, _), s in zip(out, speakers)):
        return None
    names = {"u": "user", "a": "assistant"}
    return cost, [f"{names[s] if role is None else role}:{text}" for (role, text), s in zip(out, speakers)]


def cheapest(rows):
    """Of all edits with up to three insertions, the cheapest and then the first."""
    best = None
    for inserted in range(4):
        for places in itertools.combinations_with_replacement(range(len(rows) + 1), inserted):
            for kept in itertools.product("DKR", repeat=len(rows)):
                letters = "".join("I" * places.count(i) + x for i, x in enumerate([*kept, ""]))
                if found := sound(rows, letters):
                    best = min(best or (99, ""), (found[0], letters))
    return *best, sound(rows, best[1])[1]


def repaired(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    report, solved = conversations.plan_repairs(table)
    lines = conversations.repaired_lines(table, solved)
    texts = {}
    for r in sorted(lines.collect(), key=lambda r: (r.conv_id, r.part, r.place)):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.line_digests(lines).collect()}
    assert digests == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}
    return {r.conv_id: r for r in report.collect()}, texts


def test_repairs_equal_trying_every_edit(spark):
    rng = random.Random(6)
    talks = {c: [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rng.choice(["A.", "B!", "C?", "D", " ", "E. "]))
                 for _ in range(rng.randint(1, 5))] for c in range(150)}
    rows = [(c, t, role, text, "x") for c, lines in talks.items() for t, (role, text) in enumerate(lines)]
    report, texts = repaired(spark, rows)
    for c, lines in talks.items():
        cost, audit, want = cheapest(lines)
        assert (report[c].cost, report[c].audit, texts.get(c, [])) == (cost, audit, want), lines


def test_long_conversations_are_repaired_in_segments():
    rng = random.Random(7)
    marks = "".join(rng.choice("suax") + rng.choice("...btd") for _ in range(3_000))
    cuts = [0, 2, 900, 3_000, 6_000]
    parts = [marks[a:b] for a, b in itertools.pairwise(cuts)]
    whole, (start, end) = conversations.crossings([conversations.cost_table(marks)])
    cost, states = conversations.crossings([conversations.cost_table(p) for p in parts])
    letters = "".join(conversations.edits(p, a, b) for p, (a, b) in zip(parts, itertools.pairwise(states)))
    assert (cost, states[-1]) == (whole, end)
    assert letters == conversations.edits(marks, start, end)


def test_missing_values_repeats_and_empty_tables(spark):
    rows = [(1, None, None, None, None), (1, 3, "user", "Hi.", None), (1, 3, "user", "Hi.", None), (1, 9, "assistant", "Yes.", None),
            (None, 1, "user", "Hi.", None), (2, None, "user", " \n", None), (3, 0, "user", "Hi. " * 50_000, None), (3, 1, "assistant", "Ok.", None)]
    report, texts = repaired(spark, rows)
    one = report[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (5, 1, 1, 0, 2, 4, "DKDK")
    assert texts == {1: ["user:Hi.", "assistant:Yes."], 3: ["user:" + "Hi. " * 50_000, "assistant:Ok."]}
    assert (report[2].gaps, report[2].cost, report[2].audit) == (0, 2, "D")
    assert repaired(spark, [])[0] == {}


def test_one_conversation_with_most_lines(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], "Same." if t % 3 else f"Line {t}.", None) for t in range(4_000)]
    report, texts = repaired(spark, rows)
    assert report[1].duplicate == sum(t % 3 > 0 for t in range(4_000)) - 2
    assert len(report[1].audit.replace("I", "")) == 4_000 and [t.split(":")[0] for t in texts[1]] == ["user", "assistant"] * (len(texts[1]) // 2)
