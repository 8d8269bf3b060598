"""Conversation repair against a search through all edits. All chat turns are made up here."""

import hashlib
import heapq
import random
import re

import pytest

from habitlake.llm import turn_repair

DRAW = random.Random(5)
SAID = ["Fine.", "Why?", "no end", " ", "", "Fine.", "Stop! ", "End. ", None]
NAMES = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def plain_report(conv_id, rows):
    """The report by a search for the cheapest, then least string of edits, one edit at a time."""
    rows = [(t, r or " ", " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip("\x20\t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, out = heapq.heappop(heap)
        state = (i, roles[-1:], )
        if state in done:
            continue
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        # a dearer or greater string of edits that leads to the same point can't become the best
        done.add(state)
        step = lambda c, e, k, role, text: heapq.heappush(heap, (cost + c, audit + e, k, roles + role[:1] if role else roles,
                                                                 (*out, f"{role}:{text}") if role else out))
        fits = lambda role: re.fullmatch("s?(ua)*u?", roles + role[:1]) is not None
        for role in ("user", "assistant"):
            if fits(role):
                step(2, "I", i, role, "")
        if i < len(rows):
            _, role, text = rows[i]
            step(3, "D", i + 1, "", "")
            if faults[i] not in ("blank", "duplicate"):
                more = faults[i] == "truncated"
                if fits(role):
                    step(more, "K", i + 1, role, text)
                for new in ("user", "assistant"):
                    if fits(new):
                        step(2 + more, "R", i + 1, new, text)
    turns = {t for t, _, _ in rows if t is not None}
    count = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (conv_id, max(turns) - min(turns) + 1 - len(turns) if turns else 0, *count, illegal, cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def made(length):
    return [(DRAW.choice([None, *range(length)]), DRAW.choice(["system", "user", "user", "assistant", "assistant", None]),
             DRAW.choice([*SAID, *(f"{k}." for k in range(30))])) for _ in range(length)]


@pytest.mark.parametrize("chunks", [1, 7, 40])
def test_repairs_are_the_cheapest_however_rows_are_dealt(spark, chunks):
    talks = {i: made(DRAW.randrange(1, 9)) for i in range(60)} | {None: made(5), 900: made(150), 901: made(90)}
    rows = [(c, *r, "extra") for c, talk in talks.items() for r in talk]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", chunks)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = {r.conv_id: tuple(r) for r in turn_repair.repair_report(table).select(*NAMES).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found) == len(talks)
    for conv_id, talk in talks.items():
        assert found[conv_id] == plain_report(conv_id, talk), talk


def test_no_turns_give_no_report(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repair_report(table).collect() == []
