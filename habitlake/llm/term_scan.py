"""Ranked search that needs no index: every text is scanned once for the terms of all items at the same time.

The terms of a group of items go into one Aho-Corasick automaton, each with a space on either side, so that it matches
whole terms only. Texts are reduced to terms and single spaces and run through it. A first scan gives the corpus figures,
a second one scores each document as it is read and keeps the best of each task. What is broadcast depends on the items
alone: they are handled in groups of about ``GROUP_BYTES``, with two scans for each group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitlake.llm.staging import read_table

GROUP_BYTES = 4_000_000
#: So many scores are held at once.
SCORES = 2_000_000
#: The best documents of so many sets of tasks are chosen first, then the best of all.
SETS = 256
#: Digits, letters and all bytes of characters beyond ASCII make up terms, in lower case from A to Z.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
DOCUMENTS, WORDS = -1, -2


class Terms:
    """The terms of a group of items, the automaton that finds them, and the items that each one belongs to."""

    def __init__(self, texts: list[str | None]):
        held = [Counter((t or "").encode().translate(TERM_BYTES).decode().split(" ")) for t in texts]
        places: dict[str, list[tuple[int, int]]] = {}
        for item, terms in enumerate(held):
            for term, times in terms.items():
                if term:
                    places.setdefault(term, []).append((item, times))
        self.automaton = ahocorasick.Automaton()
        for k, term in enumerate(places):
            self.automaton.add_word(f" {term} ", k)
        if places:
            self.automaton.make_automaton()
        self.sizes = np.array([len(x) for x in places.values()], np.int64)
        self.items, self.times = np.array([x for at in places.values() for x in at], np.int64).reshape(-1, 2).T
        self.first = np.cumsum(self.sizes) - self.sizes

    def __len__(self) -> int:
        return len(self.sizes)

    def counted(self, text: str) -> Counter:
        """How often each term occurs in a text of terms and spaces."""
        return Counter(map(itemgetter(1), self.automaton.iter(f" {text} ")))


def reduced(texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Texts with a space for every character outside a term, and the number of terms in each."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    clean = (data.to_pybytes() if data else b"").translate(TERM_BYTES)
    inside = np.frombuffer(clean, np.uint8) != 32
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[heads] = inside[heads]
    before = np.concatenate([[0], np.cumsum(begins)])
    return ([clean[a:b].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)],
            before[bounds[1:]] - before[bounds[:-1]])


def corpus_figures(docs: DataFrame, terms) -> dict[int, int]:
    """How many documents hold each term, how many have any term (DOCUMENTS), and how many terms they have (WORDS)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = terms.value
        holding, documents, words = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            texts, sizes = reduced(batch.column("text"))
            documents, words = documents + int((sizes > 0).sum()), words + int(sizes.sum())
            for text in texts:
                holding[list(known.counted(text))] += 1
        used = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, [DOCUMENTS, WORDS])),
                                          pa.array(np.append(holding[used], [documents, words]))], ["term", "n"])

    rows = docs.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term: r.n for r in rows.collect()}  # bounded by the group's terms


def _best(rows: pa.Table, top: int) -> pa.Table:
    """The ``top`` rows of each item: highest score first, equal ones by ascending id."""
    rows = rows.take(pc.sort_indices(rows, [("item", "ascending"), ("score", "descending"), ("id", "ascending")],
                                     null_placement="at_start"))
    item = rows["item"].to_numpy()
    start = np.flatnonzero(np.diff(item, prepend=-1))
    rank = np.arange(len(item)) - np.repeat(start, np.diff(np.append(start, len(item))))
    return rows.filter(pa.array(rank < top))


def _scores(known: Terms, weights: np.ndarray, lengths: np.ndarray, found: list[Counter], items: int) -> np.ndarray:
    """The score of each document for each item. ``lengths`` are the documents' sizes relative to the mean, in percent."""
    doc = np.repeat(np.arange(len(found)), [len(x) for x in found])
    term = np.fromiter((t for x in found for t in x), np.int64, len(doc))
    times = np.fromiter((n for x in found for n in x.values()), np.int64, len(doc))
    gain = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * lengths[doc]))
    each = known.sizes[term]
    ends = np.cumsum(each)
    at = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - each - known.first[term], each)
    out = np.zeros((len(found), items), np.int64)
    np.add.at(out, (np.repeat(doc, each), known.items[at]), np.repeat(gain, each) * known.times[at])
    return out


def best_documents(docs: DataFrame, terms, figures: dict[int, int], items: int, top: int) -> DataFrame:
    """(item, rank, id, score): the best documents (id, text) for each of the ``items`` numbered items."""
    n, words = figures.get(DOCUMENTS, 0), figures.get(WORDS, 0)
    weights = {t: floor(1000 * log((2 * n + 2) / (2 * df + 1))) for t, df in figures.items() if t >= 0}
    kept = pa.schema([("item", pa.int64()), ("score", pa.int64())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, best, room = terms.value, None, max(1, SCORES // max(1, items))
        weight, floor_ = np.zeros(len(known), np.int64), np.ones(items, np.int64)
        weight[list(weights)] = list(weights.values())
        for whole in batches:
            for k in range(0, whole.num_rows, room):
                batch = whole.slice(k, room)
                texts, sizes = reduced(batch.column("text"))
                lengths = 75 + 25 * sizes * n // max(1, words)
                scores = _scores(known, weight, lengths, [known.counted(t) for t in texts], items)
                doc, item = np.nonzero(scores >= floor_)
                if not len(doc):
                    continue
                new = pa.Table.from_arrays([pa.array(item), pa.array(scores[doc, item]), batch.column("id").take(pa.array(doc))],
                                           [*kept.names, "id"])
                best = _best(new if best is None else pa.concat_tables([best, new]), top)
                full, last = np.unique(best["item"].to_numpy()[::-1], return_index=True)
                many = np.bincount(best["item"].to_numpy(), minlength=items)[full] == top
                floor_[full[many]] = best["score"].to_numpy()[::-1][last[many]]
        if best is not None:
            part = pa.array(np.full(len(best), TaskContext.get().partitionId() % SETS, np.int64))
            yield from best.append_column("part", part).to_batches()

    kind = docs.schema["id"].dataType.simpleString()
    rows = docs.mapInArrow(scored, f"item long, score long, id {kind}, part long")
    for within in (["item", "part"], ["item"]):
        order = Window.partitionBy(*within).orderBy(F.desc("score"), F.asc_nulls_first("id"))
        rows = rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return rows.select("item", "rank", "id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 20, doc_id: str = "doc_id", item_id: str = "item_id",
                     text_col: str = "text") -> DataFrame:
    """(item id, rank, document id, score): the ``top`` documents with a score above 0 for each item, best first.

    A document's score rises with the times that it holds an item's terms, with their rarity, and with its shortness. Each
    different pair of id and text is one item. Items and documents that are null, empty or without terms give no rows; an
    empty table gives none either. Documents that repeat an id are ranked one by one.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_id).alias("id"), F.col(text_col).alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    parts = []
    for k in range(groups):
        rows = asked.filter(F.pmod(F.xxhash64("id", "text"), F.lit(groups)) == k).collect()  # about GROUP_BYTES
        terms = docs.sparkSession.sparkContext.broadcast(Terms([r.text for r in rows]))
        if not len(terms.value):
            continue
        best = best_documents(docs, terms, corpus_figures(docs, terms), len(rows), top)
        names = docs.sparkSession.createDataFrame([(i, r.id) for i, r in enumerate(rows)],
                                                  f"item long, {item_id} {asked.schema['id'].dataType.simpleString()}")
        parts.append(best.join(F.broadcast(names), "item"))
    if not parts:
        kinds = [f.dataType.simpleString() for f in (asked.schema["id"], docs.schema["id"])]
        return docs.sparkSession.createDataFrame([], f"{item_id} {kinds[0]}, rank int, {doc_id} {kinds[1]}, score long")
    return reduce(DataFrame.unionByName, parts).select(item_id, "rank", F.col("id").alias(doc_id), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty stored documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
