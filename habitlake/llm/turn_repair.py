"""Repair of conversations with the fewest edits, also of those that are too long for one task.

A repaired conversation has at most one system turn, at its start, and then user and assistant turns by turns. Which edits
are cheapest is a shortest path through four states, solved backwards: each turn maps the costs of what follows it, one for
each state, to the costs from it on. Rows are dealt in order, so a long conversation lies in several chunks. All chunks are
solved at once, each from a guess at the costs behind it. Costs that differ by a constant choose the same edits, and after
a few turns the guess seldom matters; chunks for which it does run again, until all of them fit. Then the edits are traced
forwards. Only a few numbers for each chunk pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from habitlake.session import checkpoint_root

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
FAULTS = [None, "blank", "duplicate", "truncated"]
#: States: nothing said yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
#: The role that an inserted or changed turn gets in each state, and the state after it.
NEXT = [("u", 2), ("u", 2), ("a", 3), ("u", 2)]
#: The state after a kept turn, by state and role.
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The costs and the edits that complete a conversation from each state.
END, ENDING = (0, 4, 2, 0), ["", "II", "I", ""]
ROLES = {"u": "user", "a": "assistant"}
WORDS, STOPPED = r"[^\x20\x09-\x0D]", r"[.!?][\x20\x09-\x0D]*\z"

Costs = tuple[int, ...]


@lru_cache(100_000)
def solved(sign: int, after: Costs) -> tuple[Costs, list[tuple[str, str, int]]]:
    """The costs from a turn on, less their minimum, and its edits from each state: (edits, their new roles, next state).

    ``sign`` is the place of the turn's role in " sua" plus four times that of its fault in FAULTS. Of equally cheap edits
    the least in ASCII order are taken.
    """
    role, fault = " sua"[sign % 4], sign // 4
    extra, stays = TRUNCATED * (fault == 3), fault in (0, 3)
    options = []
    for q in STATES:
        one = {"D": (DELETE + after[q], "-", q)}
        if stays and (q, role) in KEPT:
            one["K"] = (KEEP + extra + after[KEPT[q, role]], "-", KEPT[q, role])
        if stays:
            one["R"] = (REROLE + extra + after[NEXT[q][1]], *NEXT[q])
        options.append(one)
    costs = [min(x[0] for x in one.values()) for one in options]
    for _ in STATES:
        costs = [min(costs[q], INSERT + costs[NEXT[q][1]]) for q in STATES]
    edits = []
    for start in STATES:
        q, done, roles = start, "", ""
        while not done or done[-1] == "I":
            choices = {e: x for e, x in options[q].items() if x[0] == costs[q]}
            if INSERT + costs[NEXT[q][1]] == costs[q]:
                choices["I"] = (0, *NEXT[q])
            edit = min(choices)
            done, roles, q = done + edit, roles + choices[edit][1], choices[edit][2]
        edits.append((done, roles, q))
    return tuple(c - min(costs) for c in costs), edits


def in_order(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) by conversation and turn, in chunks that keep their rows from now on.

    ``conv`` and ``same`` are hashes: neighbours with equal ones belong to one conversation, or are copies of one turn.
    """
    checkpoint_root(turns.sparkSession)
    spoken = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]).withColumn(
        "said", F.md5("text"))
    known = ["conv_id", "role", "said"]
    repeated = spoken.groupBy(*known).agg(F.count("*").alias("n"), F.min(F.struct("turn")).alias("first")).filter("n > 1")
    left, right = spoken.alias("l"), repeated.alias("r")
    both = left.join(right, [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in known], "left")
    fault = (F.when(~F.col("text").rlike(WORDS), 1).when(F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)), 2)
             .when(~F.col("text").rlike(STOPPED), 3).otherwise(0))
    role = F.greatest(F.lit(1), F.instr(F.lit(" sua"), F.substring("role", 1, 1))) - 1
    order = [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role", "said")]
    return (both.select("l.*", "first").withColumn("sign", (role + 4 * fault).cast("int"))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .select("conv_id", "turn", "role", "text", "sign", F.xxhash64("conv_id").alias("conv"),
                    F.xxhash64("conv_id", "turn", "role", "said").alias("same")).checkpoint())


def _signs(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """The signs of a chunk's turns, copies of the turn before marked as duplicates, and where conversations begin."""
    conv, same, sign = (np.concatenate([b.column(c).to_numpy() for b in batches]) for c in ("conv", "same", "sign"))
    copy = np.append(False, same[1:] == same[:-1]) & (sign // 4 != 1)
    return np.where(copy, sign % 4 + 8, sign), np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))


def _backwards(signs: list[int], after: Costs) -> tuple[Costs, list[list]]:
    """The costs at the first of ``signs``, and for each of them its edits from every state."""
    edits = []
    for sign in reversed(signs):
        after, own = solved(sign, after)
        edits.append(own)
    return after, edits[::-1]


class Chunk:
    """What other chunks need to know of one: its first and last conversation and the costs at its start."""

    def __init__(self, row):
        self.part, self.first, self.last, self.whole, self.last_role = row.part, row.first, row.last, row.whole, row.last_role
        self.start, self.end = tuple(row.start), END
        self.entry, self.before, self.goes_on = 0, None, False


def solve(ordered: DataFrame) -> dict[int, Chunk]:
    """For each chunk with rows, the costs behind its last conversation and the state in which its first one arrives."""
    columns = ordered.select("conv", "same", "sign")

    def guessed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            signs, begins = _signs(held)
            start, _ = _backwards(signs[:begins[1] if len(begins) > 1 else None].tolist(), END)
            yield pa.RecordBatch.from_pylist([{
                "part": TaskContext.get().partitionId(), "first": held[0].column("conv")[0].as_py(),
                "last": held[-1].column("conv")[-1].as_py(), "whole": len(begins) == 1, "last_role": int(signs[-1] % 4),
                "start": list(start)}], pa.schema([("part", pa.int32()), ("first", pa.int64()), ("last", pa.int64()),
                                                   ("whole", pa.bool_()), ("last_role", pa.int32()), ("start", pa.list_(pa.int32()))]))

    found = columns.mapInArrow(guessed, "part int, first long, last long, whole boolean, last_role int, start array<int>")
    chunks = sorted((Chunk(r) for r in found.collect()), key=lambda c: c.part)  # one row for each chunk
    pairs = list(zip(chunks, chunks[1:]))
    for one, following in pairs:
        one.goes_on = one.last == following.first
        if one.goes_on:
            following.before = one.last_role
    while True:
        stale = {}
        for one, following in reversed(pairs):
            if one.goes_on and one.end != following.start:
                if one.whole:
                    stale[one.part] = (one.end, following.start, one.start)
                one.end = following.start
        if not stale:
            break

        def corrected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = TaskContext.get().partitionId()
            if part in stale and (held := [b for b in batches if b.num_rows]):
                old, new, start = stale[part]
                for sign in _signs(held)[0][::-1].tolist():
                    old, new = solved(sign, old)[0], solved(sign, new)[0]
                    if old == new:  # from here on the first guess was right
                        break
                else:
                    start = new
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([list(start)], pa.list_(pa.int32()))],
                                                 ["part", "start"])

        rerun = columns.filter(F.spark_partition_id().isin(*stale)).mapInArrow(corrected, "part int, start array<int>")
        starts = {r.part: tuple(r.start) for r in rerun.collect()}
        for one in chunks:
            one.start = starts.get(one.part, one.start)
    going = {c.part: c.end for c in chunks if c.goes_on}
    if going:
        def left_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = TaskContext.get().partitionId()
            if part in going and (held := [b for b in batches if b.num_rows]):
                signs, begins = _signs(held)
                states = list(STATES)
                for edits in _backwards(signs[begins[-1]:].tolist(), going[part])[1]:
                    states = [edits[q][2] for q in states]
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([states], pa.list_(pa.int32()))],
                                                 ["part", "states"])

        rows = columns.filter(F.spark_partition_id().isin(*going)).mapInArrow(left_in, "part int, states array<int>").collect()
        states = {r.part: r.states for r in rows}
        for one, following in pairs:
            if one.goes_on:
                following.entry = states[one.part][one.entry if one.whole else 0]
    return {c.part: c for c in chunks}


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn and what becomes of it: (conv_id, turn, place, step, edit, role, text, fault, illegal, cost).

    In order of ``place`` and ``step``, the rows of a conversation whose ``edit`` isn't D are the repaired one. The edits
    are K (keep), R (give it the other role), D (delete) and I (a new turn without text, which has no fault). A turn's
    ``fault`` is the first that holds of blank, duplicate (role and text were there before) and truncated (no full stop,
    question or exclamation mark at the end); blank and duplicate turns are deleted. ``illegal`` marks a turn whose role
    can't follow that of the turn before.

    A null role or text counts as one space. Turns without a number come first, and equal numbers are ordered by role and
    text. Turns without a ``conv_id`` are one conversation. Other columns are left out.
    """
    ordered = in_order(turns)
    chunks = solve(ordered)
    kinds = {f.name: f.dataType.simpleString() for f in ordered.schema}

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        own = chunks[TaskContext.get().partitionId()]
        signs, begins = _signs(held)
        done: list[tuple[str, str]] = []
        for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(signs)], strict=True):
            last = b == len(signs)
            state = own.entry if a == 0 else 0
            for edits in _backwards(signs[a:b].tolist(), own.end if last else END)[1]:
                edit, roles, state = edits[state]
                done.append((edit, roles))
            if not (last and own.goes_on):
                for _ in ENDING[state]:
                    done[-1], state = (done[-1][0] + "I", done[-1][1] + NEXT[state][0]), NEXT[state][1]
        role = signs % 4
        before = np.append(own.before or 0, role[:-1])
        before_known = np.ones(len(signs), bool)
        before_known[begins] = False
        before_known[0] = own.before is not None
        illegal = before_known & ~np.isin(before * 4 + role, [1 * 4 + 2, 2 * 4 + 3, 3 * 4 + 2])
        at = 0
        for batch in held:
            mine = done[at:at + batch.num_rows]
            size = np.array([len(e) for e, _ in mine])
            row = np.repeat(np.arange(len(mine)), size)
            step = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            edit = np.frombuffer("".join(e for e, _ in mine).encode(), "S1").astype("U1")
            given = "".join(r for _, r in mine)
            new, fault = edit == "I", signs[at + row] // 4
            cost = np.select([edit == "R", edit == "D", new], [REROLE, DELETE, INSERT], KEEP) + TRUNCATED * (
                (fault == 3) & ((edit == "K") | (edit == "R")))
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([
                taken.column("conv_id"), taken.column("turn"), pa.array(own.part * (1 << 33) + at + row), pa.array(step.astype(np.int32)),
                pa.array(edit), pc.coalesce(pa.array([ROLES.get(r) for r in given], pa.string()), taken.column("role")),
                pc.if_else(pa.array(new), "", taken.column("text")),
                pa.array([None if n else FAULTS[f] for n, f in zip(new, fault)], pa.string()),
                pa.array(illegal[at + row] & ~new), pa.array(cost.astype(np.int64))],
                ["conv_id", "turn", "place", "step", "edit", "role", "text", "fault", "illegal", "cost"])
            at += batch.num_rows

    return ordered.mapInArrow(edited, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, place long, step int, edit string, "
                                      "role string, text string, fault string, illegal boolean, cost long")


class _Report:
    """One conversation's figures, gathered while its rows pass by."""

    def __init__(self, conv_id):
        self.row = {"conv_id": conv_id, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0}
        self.audit, self.digest, self.any = [], sha256(), False
        self.low = self.high = None
        self.turns = 0

    def add(self, turn, edit, role, text, fault, illegal, cost):
        if edit != "I" and turn is not None and turn != self.high:
            self.low, self.high, self.turns = turn if self.low is None else self.low, turn, self.turns + 1
        if fault:
            self.row[fault] += 1
        self.row["illegal"] += illegal
        self.row["cost"] += cost
        self.audit.append(edit)
        if edit != "D":
            self.digest.update(f"{chr(10) if self.any else ''}{role}:{text}".encode())
            self.any = True

    def done(self) -> dict:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return self.row | {"gaps": gaps, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: its faults, the cheapest repair and a digest of the result.

    ``gaps`` counts the missing turn numbers between the first and the last, ``blank``, ``duplicate``, ``truncated`` and
    ``illegal`` the turns so marked by ``repaired_turns``. ``audit`` is the string of edits, and ``repaired_sha256`` the hash
    of all repaired turns as "role:text" lines. One task reads a conversation's rows in order, without holding them.
    """
    edits = repaired_turns(turns)
    schema = (f"conv_id {edits.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, truncated long, "
              "illegal long, cost long, audit string, repaired_sha256 string")

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            out = []
            for conv_id, *values in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "turn", "edit", "role", "text", "fault", "illegal", "cost")), strict=True):
                if report is None or report.row["conv_id"] != conv_id:
                    out += [] if report is None else [report.done()]
                    report = _Report(conv_id)
                report.add(*values)
            if out:
                yield pa.RecordBatch.from_pylist(out, arrow)
        if report is not None:
            yield pa.RecordBatch.from_pylist([report.done()], arrow)

    return (edits.repartition("conv_id").sortWithinPartitions(F.asc_nulls_first("conv_id"), "place", "step")
            .mapInArrow(reported, schema))
