"""Repair of conversations whose lines were lost, repeated, cut off or given to the wrong speaker.

A sound conversation is empty, or an optional system line followed by pairs of a user
and an assistant line. The cheapest edits that lead there are found by Hirschberg's
divide and conquer: costs from the front and costs from the back, one for each of four
states, meet in the middle of a stretch of lines; the state where they meet is fixed,
and both halves are solved in the same way. That needs memory in proportion to the
lines, and works across machines too: a long conversation is held in several segments,
each summed up by a table of costs, and a segment is solved once its edges are fixed.
Texts take part only as digests until the repaired lines are put together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplestat.llm.components import stored

WHITE = " \t\n\x0b\x0c\r"
DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5
#: What a conversation holds so far: nothing, a system line, or at last a user's or an assistant's line.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after one more line of the speaker whose turn it is.
FOLLOWING = (USER, USER, ASSISTANT, USER)
#: Letters that complete a conversation from each state.
CLOSING = ("", "II", "I", "")
_FITS = {"s": (START,), "u": (START, SYSTEM, ASSISTANT), "a": (USER,), "x": ()}
_BECOMES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_SHORT = 64
_NONE = 1 << 40


@cache
def steps(mark: str) -> list[dict[int, tuple[int, str]]]:
    """For each state before a line, the states after it with the least cost and its first letters.

    A mark is the role's initial (``x`` for any other than s, u and a) and the fault: ``b``
    blank, ``d`` duplicate, ``t`` cut off, ``.`` none. Letters: Delete, Insert, Keep, Rerole.
    """
    role, fault = mark
    extra, table = CUT_OFF if fault == "t" else 0, []
    for state in range(4):
        found, letters, cost = {}, "", 0
        for _ in range(3):  # up to two lines inserted before this one
            options = [(cost + DELETE, letters + "D", state)]
            if fault not in "bd":
                options.append((cost + REROLE + extra, letters + "R", FOLLOWING[state]))
                if state in _FITS[role]:
                    options.append((cost + extra, letters + "K", _BECOMES[role]))
            for price, spelled, after in options:
                found[after] = min(found.get(after, (_NONE, "")), (price, spelled))
            state, letters, cost = FOLLOWING[state], letters + "I", cost + INSERT
        table.append(found)
    return table


def from_front(marks: str, start: int) -> dict[int, tuple[int, int]]:
    """Least cost of each state that can be reached behind the lines, and the rank of its first letters.

    Letters determine the state, and each line ends them with one letter that is no
    insertion, so no state's letters begin with another's: ranks order them fully.
    """
    now = {start: (0, 0)}
    for i in range(0, len(marks), 2):
        best: dict[int, tuple[int, int, str]] = {}
        table = steps(marks[i:i + 2])
        for state, (cost, rank) in now.items():
            for after, (price, letters) in table[state].items():
                found = cost + price, rank, letters
                if after not in best or found < best[after]:
                    best[after] = found
        order = sorted(found[1:] for found in best.values())
        now = {state: (found[0], order.index(found[1:])) for state, found in best.items()}
    return now


def from_back(marks: str, end: int) -> list[int]:
    """Least cost from each state before the lines to one state behind them."""
    now = [_NONE] * 4
    now[end] = 0
    for i in range(len(marks) - 2, -1, -2):
        now = [min(price + now[after] for after, (price, _) in found.items()) for found in steps(marks[i:i + 2])]
    return now


def edits(marks: str, start: int, end: int) -> str:
    """The cheapest edits that lead from one state to another, of these the first in ASCII order."""
    if len(marks) == 2:
        return steps(marks)[start][end][1]
    half = len(marks) // 4 * 2
    left, right = from_front(marks[:half], start), from_back(marks[half:], end)
    state = min(left, key=lambda s: (left[s][0] + right[s], left[s][1]))
    return edits(marks[:half], start, state) + edits(marks[half:], state, end)


@lru_cache(maxsize=50_000)
def _known_edits(marks: str, start: int, end: int) -> str:
    return edits(marks, start, end)


def cost_table(marks: str) -> list[int]:
    """Cost and rank for every state before and after a segment, in one list; -1 where there is no way."""
    table = [-1] * 32
    for start in range(4):
        for end, found in from_front(marks, start).items():
            table[8 * start + 2 * end:8 * start + 2 * end + 2] = found
    return table


_known_cost_table = lru_cache(maxsize=50_000)(cost_table)


def crossings(tables: list[list[int]]) -> tuple[int, list[int]]:
    """Cost of repairing a conversation held in segments, and the states at their edges."""
    behind = [[INSERT * len(x) for x in CLOSING]]
    for table in reversed(tables):
        behind.append([min((table[8 * s + 2 * e] + behind[-1][e] for e in range(4) if table[8 * s + 2 * e] >= 0), default=_NONE)
                       for s in range(4)])
    behind.reverse()
    states = [START]
    for table, after in zip(tables, behind[1:]):
        ways = [(table[at] + after[e], table[at + 1], e) for e in range(4) if table[at := 8 * states[-1] + 2 * e] >= 0]
        states.append(min(ways)[2])
    return behind[0][START], states


def _by_row(df: DataFrame, function: Callable[[dict], dict], added: str) -> DataFrame:
    """Add fields that a Python function computes from each row."""
    names = [part.split()[0] for part in added.split(";")]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema] + added.split(";"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(f.dataType) for f in target.fields[-len(names):]]
        for batch in batches:
            found = [function(row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array([x[n] for x in found], k) for n, k in zip(names, kinds))],
                                             names=[*batch.schema.names, *names])

    from pyspark.sql.types import _parse_datatype_string

    target = _parse_datatype_string(schema)
    return df.mapInArrow(run, target)


def _lines(rows: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    return rows.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.sha2(text, 256).alias("digest"), text.alias("text"))


def segments(rows: DataFrame) -> DataFrame:
    """The lines of each conversation in order, without their texts, in segments that fit a task."""
    bare = F.rtrim(F.col("text"), F.lit(WHITE))
    fault = F.when(bare == "", "b").when(F.right(bare, F.lit(1)).isin(".", "!", "?"), ".").otherwise("t")
    # Equal lines are counted before they are shuffled, so that a line repeated very often stays one row.
    lines = stored(_lines(rows).withColumn("fault", fault).groupBy("conv_id", "turn", "role", "digest")
                   .agg(F.min("fault").alias("fault"), F.count("*").alias("copies")), "lines")
    # A line is new at the first turn that has it. The turn is part of the join's key, so no line is a hot key.
    first = lines.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first")) \
        .select(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"), F.col("first.turn").alias("t"))
    same = [F.col("conv_id") == F.col("c"), F.col("role") == F.col("r"), F.col("digest") == F.col("d"), F.col("turn").eqNullSafe(F.col("t"))]
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    again = F.when(F.col("fault") == "b", "b").otherwise("d")
    mark = F.concat(initial, F.when(F.col("c").isNull(), again).otherwise(F.col("fault")),
                    F.repeat(F.concat(initial, again), (F.col("copies") - 1).cast("int")))
    ordered = lines.join(first, same, "left").select("conv_id", "turn", "role", "digest", "copies", mark.alias("marks")) \
        .repartitionByRange("conv_id", "turn", "role", "digest").withColumn("part", F.spark_partition_id())
    found = ordered.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "digest", "copies", "marks"))).alias("lines"))
    return found.select("conv_id", "part", F.array_join("lines.marks", "").alias("marks"),
                        F.transform("lines", lambda x: F.struct(x["turn"], x["role"], x["digest"], x["copies"])).alias("lines"))


def _sum_up(row: dict) -> dict:
    marks = row["marks"]
    return {"table": (_known_cost_table if len(marks) <= _SHORT else cost_table)(marks),
            "roles": marks[0] + marks[-2],
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(marks[::2]))}


def _join_up(row: dict) -> dict:
    parts = sorted(row["parts"], key=lambda p: p["part"])
    cost, states = crossings([p["table"] for p in parts])
    turns = [p for p in parts if p["low"] is not None]
    return {"cost": cost,
            "illegal": sum(p["illegal"] for p in parts)
            + sum(a["roles"][1] + b["roles"][0] not in ("su", "ua", "au") for a, b in pairwise(parts)),
            "gaps": turns[-1]["high"] - turns[0]["low"] + 1 - sum(p["turns"] for p in turns)
            + sum(a["high"] == b["low"] for a, b in pairwise(turns)) if turns else 0,
            "edges": [{"part": p["part"], "entry": a, "leave": b, "last": p is parts[-1]} for p, (a, b) in zip(parts, pairwise(states))]}


def _solve(row: dict) -> dict:
    """Edits of a segment, and the lines that stay or are added: their place, line and new role."""
    letters = (_known_edits if len(row["marks"]) <= _SHORT else edits)(row["marks"], row["entry"], row["leave"])
    letters += CLOSING[row["leave"]] if row["last"] else ""
    lines = (i for i, copies in enumerate(row["copies"]) for _ in range(copies))
    kept, state = [], row["entry"]
    for place, letter in enumerate(letters):
        line = None if letter == "I" else next(lines)
        if letter == "D":
            continue
        state = SYSTEM if letter == "K" and row["roles"][line].startswith("s") else FOLLOWING[state]
        role = row["roles"][line] if letter == "K" else {USER: "user", ASSISTANT: "assistant"}[state]
        kept.append({"place": place, "edit": letter, "line": line, "role": role})
    return {"audit": letters, "kept": kept}


def plan_repairs(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest edits for every conversation: its report, and its segments with their edits.

    ``rows`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Lines are taken by turn, those without one first, then by role. Rows without
    ``conv_id`` take no part, and a missing role or text counts as one space. An empty
    table gives empty ones.

    The report has ``conv_id``; ``gaps``, the turns missing between the lowest and the
    highest; the lines that are ``blank``, else ``duplicate`` (role and text seen earlier),
    else ``truncated`` (not ended by ``.``, ``!`` or ``?``); ``illegal``, the neighbours that
    may not follow each other; the ``cost`` of the repair and its ``audit``, one letter for
    each edit: Delete 2, Insert 5, Keep 0, Rerole 1, and 5 more for a truncated line that
    stays. Of equally cheap repairs the one whose audit comes first is taken.
    """
    held = stored(segments(rows), "segments")
    turns = F.filter("lines.turn", lambda t: t.isNotNull())
    summed = _by_row(held.select("conv_id", "part", "marks", F.array_min(turns).alias("low"), F.array_max(turns).alias("high"),
                                 F.size(F.array_distinct(turns)).alias("turns")), _sum_up, "table array<int>;roles string;illegal long")
    counts = [F.sum(F.length("marks") - F.length(F.replace("marks", F.lit(letter), F.lit("")))).alias(name)
              for name, letter in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))]
    joined = summed.groupBy("conv_id").agg(*counts, F.collect_list(F.struct(
        "part", "table", "roles", F.col("illegal"), "low", "high", "turns")).alias("parts"))
    joined = stored(_by_row(joined, _join_up, "cost long;illegal long;gaps long;edges array<struct<part:int,entry:int,leave:int,last:boolean>>")
                    .drop("parts"), "crossings")
    edges = joined.select("conv_id", F.inline("edges"))
    solved = _by_row(held.join(edges, ["conv_id", "part"]).select(
        "conv_id", "part", "marks", "entry", "leave", "last", "lines", F.col("lines.copies").alias("copies"), F.col("lines.role").alias("roles")),
        _solve, "audit string;kept array<struct<place:int,edit:string,line:int,role:string>>")
    solved = stored(solved.select("conv_id", "part", "audit", "kept", "lines"), "edits")
    audits = solved.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "audit"))).alias("parts")) \
        .select("conv_id", F.array_join("parts.audit", "").alias("audit"))
    report = joined.join(audits, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return report, solved


def repaired_lines(rows: DataFrame, solved: DataFrame) -> DataFrame:
    """The lines of all repaired conversations: ``conv_id``, ``part`` and ``place`` for their order, ``edit``, ``turn``, ``role``, ``text``.

    ``solved`` is what ``plan_repairs`` found for the same rows. Inserted lines have no turn and an empty text.
    """
    kept = solved.select("conv_id", "part", "lines", F.inline("kept")).select(
        "conv_id", "part", "place", "edit", "role", F.get("lines", F.col("line")).alias("of")) \
        .select("conv_id", "part", "place", "edit", "role", "of.turn", F.col("of.digest").alias("digest"))
    texts = _lines(rows).groupBy(F.col("conv_id").alias("c"), F.col("digest").alias("d")).agg(F.first("text").alias("text"))
    return kept.join(texts, (F.col("conv_id") == F.col("c")) & (F.col("digest") == F.col("d")), "left") \
        .select("conv_id", "part", "place", "edit", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))


def line_digests(lines: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the sum over each conversation's ``role:text`` joined by line breaks.

    Sorted lines stream through the sum, so no conversation has to fit into memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = None, sha256()
        for batch in batches:
            done = []
            for conversation, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conversation != now:
                    if now is not None:
                        done.append((now, total.hexdigest()))
                    now, total = conversation, sha256()
                else:
                    total.update(b"\n")
                total.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], k) for i, k in ((0, pa.int64()), (1, pa.string()))], names=names)
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([total.hexdigest()])], names=names)

    names = ["conv_id", "repaired_sha256"]
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place").select("conv_id", "role", "text") \
        .mapInArrow(run, "conv_id long, repaired_sha256 string")
