"""Repeated passages against a count of every string of 200 bytes. All texts are made up here."""

import random
from collections import Counter

import numpy as np
import pytest

from habitlake.llm import repeat_tree

DRAW = random.Random(7)
WINDOW = repeat_tree.WINDOW
letters = lambda n, draw=DRAW, of="abcdé fgh": "".join(draw.choice(of) for _ in range(n))


def plain_removal(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + WINDOW] for d in data for i in range(len(d) - WINDOW + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - WINDOW + 1):
            if seen[d[i:i + WINDOW]] > 1:
                gone[i:i + WINDOW] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
        out.append((len(d), [tuple(e) for e in edges.tolist()], bytes(np.frombuffer(d, np.uint8)[~gone])))
    return out


def texts():
    shared = [letters(n) for n in (150, 199, 200, 201, 260, 400, 900)]
    out = [None, "", "é", "q" * 900, "ab" * 300, letters(5000), "x" * 199, "x" * 199, "y" * 199 + "é", "y" * 199 + "é"]
    for _ in range(120):
        parts = []
        for _ in range(DRAW.randrange(1, 5)):
            one = DRAW.choice(shared)
            a = DRAW.randrange(len(one)) if DRAW.random() < 0.5 else 0
            parts += [letters(DRAW.randrange(120)), one[a:a + DRAW.randrange(100, 900)]]
        out.append("".join(parts))
    changed = list(out[-1] + letters(700))
    for _ in range(40):  # many near copies
        changed[DRAW.randrange(len(changed))] = "Z"
        out.append("".join(changed))
    return out


@pytest.mark.parametrize("most", [50_000, 3])
def test_removal_matches_a_count_of_all_strings(spark, monkeypatch, most):
    monkeypatch.setattr(repeat_tree, "MOST", most)
    given = texts()
    docs = spark.createDataFrame([(i if i != 40 else None, t, "extra") for i, t in enumerate(given)],
                                 "doc_id long, text string, key string").repartition(5)
    rows = {r.doc_id: r for r in repeat_tree.without_repeats(docs).collect()}
    assert len(rows) == len(given)
    for i, expected in enumerate(plain_removal(given)):
        r = rows[i if i != 40 else None]
        assert (r.n_bytes, [tuple(x) for x in r.removed], bytes(r.kept)) == expected, i


def test_anchors_do_not_depend_on_how_texts_are_read(monkeypatch):
    data = np.frombuffer(letters(9000).encode(), np.uint8)
    bounds = np.array([0, 100, 4000, 4000, len(data)])
    whole = repeat_tree.anchors(data, bounds)
    monkeypatch.setattr(repeat_tree, "STEP", 700)
    for a, b in zip(whole, repeat_tree.anchors(data, bounds), strict=True):
        assert a.tolist() == b.tolist()


def test_repeated_rows_and_empty_tables(spark):
    text = letters(500)
    docs = spark.createDataFrame([(1, text), (1, text), (2, letters(500))], "doc_id long, text string")
    assert sorted(len(r.kept) for r in repeat_tree.without_repeats(docs).collect())[:2] == [0, 0]
    assert repeat_tree.without_repeats(docs.limit(0)).collect() == []
