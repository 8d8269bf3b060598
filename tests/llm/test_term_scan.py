"""Ranked search against a plain count of every text. All texts are made up here."""

import math
import random
import re
from collections import Counter

from habitlake.llm import term_scan

DRAW = random.Random(3)
WORDS = ["Ba", "ke", "lo9", "é", "mi", "Éa", "su", "x", "日本", "ten"]
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " \n", "--", "ba", "BA", "ba-ba_ba", "x" * 3000, "a\x00b", "é É", "same one", "same one"]


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, top):
    held = [(i, Counter(terms_of(t))) for i, t in docs]
    n, words = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        rows = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * n // words if words else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms_of(text) if c[t])
            if score > 0:
                rows.append((-score, i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def made(spark, rows, name):
    return spark.createDataFrame([(*r, "extra") for r in rows], f"{name} long, text string, score string")


def test_ranking_matches_a_plain_count(spark, monkeypatch):
    texts = ODD + [DRAW.choice([" ", "-", "\n"]).join(DRAW.choices(WORDS, k=DRAW.randrange(60))) for _ in range(150)]
    docs, items = list(enumerate(texts)), list(enumerate(ODD + [" ".join(DRAW.choices(WORDS, k=6)) for _ in range(9)]))
    monkeypatch.setattr(term_scan, "SCORES", 400)
    for limit in (4_000_000, 2000):  # all items in one group, then in many
        monkeypatch.setattr(term_scan, "GROUP_BYTES", limit)
        rows = term_scan.ranked_documents(made(spark, docs, "doc_id").repartition(5), made(spark, items + items[:3], "item_id"), top=7)
        assert rows.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(tuple(r) for r in rows.collect()) == plain_ranking(docs, items, 7)


def test_empty_tables_give_no_rows(spark):
    docs, items = made(spark, [(1, "ba ke")], "doc_id"), made(spark, [(1, "ba")], "item_id")
    for d, i in ((docs.limit(0), items), (docs, items.limit(0)), (docs, made(spark, [(None, None)], "item_id"))):
        assert term_scan.ranked_documents(d, i).collect() == []
