"""Passages that occur more than once, found with sorted suffixes and removed from every text that holds them.

Any ``WINDOW`` bytes of text have an anchor: of all pieces of ``PIECE`` bytes in them, the one with the smallest hash. Equal
strings have their anchor at the same place, so only suffixes that begin at equal anchors need comparing, and these are dealt
out by the anchor's hash. What surrounds an anchor as far as a window reaches is its context. The contexts of one anchor are
sorted by what follows it. A scan with a stack walks the tree of their common prefixes from the leaves up; at each node the
members that come together are compared by what stands before the anchor, which shows how far the repeat goes to the left.
Each context so learns the longest repeats on both sides, and with it every place that has this context.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.llm.shingles import BASE, BASE_INVERSE, mixed
from habitlake.llm.staging import read_table, stage

WINDOW, PIECE = 200, 50
BEFORE = WINDOW - PIECE
#: Anchors with more contexts than this aren't sorted by one task: their strings of ``WINDOW`` bytes are counted instead.
MOST = 50_000
#: So many windows are looked at in one go; their places fit ``PLACE`` bits.
STEP, PLACE = 1 << 20, np.uint64(21)
CODES = np.random.default_rng(12).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(2)
def _powers(base: int) -> np.ndarray:
    out = np.full(STEP + 4 * WINDOW, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Strings:
    """Hashes of any part of some bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.append(np.uint64(0), np.cumsum(CODES[data] * _powers(int(BASE))[:len(data)]))

    def hashed(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * _powers(int(BASE_INVERSE))[start])


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors' places in ``data``, their hashes and those of their contexts. Texts lie between neighbouring ``bounds``."""
    found = []
    for at in range(0, max(0, len(data) - WINDOW + 1), STEP):
        low, high = max(0, at - BEFORE), min(len(data), at + STEP + 2 * WINDOW)
        strings = Strings(data[low:high])
        begins = np.arange(at - low, min(at + STEP, len(data) - WINDOW + 1) - low)
        pieces = np.arange(begins[0], begins[-1] + BEFORE + 1)
        hashes = strings.hashed(pieces, pieces + PIECE)
        order = hashes >> PLACE << PLACE | np.arange(len(pieces), dtype=np.uint64)  # of equal pieces the first
        width = BEFORE + 1
        rows = np.append(order, np.full(-len(order) % width, ~np.uint64(0))).reshape(-1, width)
        to_end = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()[:len(begins)]
        from_start = np.minimum.accumulate(rows, 1).ravel()[BEFORE:BEFORE + len(begins)]
        chosen = (np.minimum(to_end, from_start) & np.uint64((1 << int(PLACE)) - 1)).astype(np.int64)
        text = np.searchsorted(bounds, begins + low, "right")
        inside = begins + low + WINDOW <= bounds[np.minimum(text, len(bounds) - 1)]
        chosen, text = chosen[inside], text[inside]
        new = np.append(True, chosen[1:] != chosen[:-1])[:len(chosen)]
        chosen, text = chosen[new], text[new]
        place = pieces[chosen]
        left = np.maximum(place - BEFORE, bounds[text - 1] - low)
        context = strings.hashed(left, np.minimum(place + WINDOW, bounds[text] - low)) ^ mixed((place - left).astype(np.uint64))
        found.append((place + low, hashes[chosen], context))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    place, anchor, context = (np.concatenate(x) for x in zip(*found))
    place, first = np.unique(place, return_index=True)  # neighbouring steps can share one
    return place, anchor[first], context[first]


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each one begins and the last ends. Null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.empty(0, np.uint8), bounds - bounds[0]


def anchored(docs: DataFrame) -> DataFrame:
    """(key, anchor, context) for every anchor of ``docs`` (key, text)."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = _bytes(batch.column("text"))
            place, anchor, context = anchors(data, bounds)
            key = batch.column("key").to_numpy()[np.searchsorted(bounds, place, "right") - 1]
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64))],
                                             ["key", "anchor", "context"])

    return docs.select("key", "text").mapInArrow(marked, "key long, anchor long, context long")


def common_start(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    return n - -(-(int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() // 8)


def repeats(before: list[bytes], after: list[bytes]) -> list[tuple[int, int]]:
    """For each context how far the repeats of ``WINDOW`` bytes or more around its anchor reach: (to the left, to the right).

    ``before`` has what stands in front of the anchors, backwards.
    """
    reach = [(0, 0)] * len(after)
    order = sorted(range(len(after)), key=after.__getitem__)

    def joined(one: list, other: list, depth: int) -> list:
        """Both groups of (before, context) in one, in order. Contexts of different groups share ``depth`` bytes to the right."""
        if len(one) < len(other):
            one, other = other, one
        for new in other:
            at = bisect_left(one, new)
            for near in one[max(0, at - 1):at + 1]:
                left = common_start(near[0], new[0])
                if left + depth >= WINDOW:
                    for k in (near[1], new[1]):
                        reach[k] = max(reach[k][0], left), max(reach[k][1], depth)
            one.insert(at, new)
        return one

    open_: list[tuple[int, list]] = []  # nodes from the root down: shared bytes, members so far
    for k, following in zip(order, [*order[1:], None]):
        group = [(before[k], k)]
        shared = -1 if following is None else common_start(after[k], after[following])
        while open_ and open_[-1][0] >= shared:
            depth, members = open_.pop()
            group = joined(members, group, depth)
        open_.append((shared, group))
    return reach


def reached(contexts: DataFrame) -> DataFrame:
    """(anchor, context, before, after): the reach of repeats in ``contexts``, which hold the bytes on both sides."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held = ["anchor", "context", "before", "after"], []

        def done() -> pa.RecordBatch:
            found = repeats([r[2] for r in held], [r[3] for r in held])
            rows = [(r[0], r[1], *x) for r, x in zip(held, found, strict=True) if x[1]]
            return [*rows]

        for batch in batches:
            out = []
            for row in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
                if held and held[0][0] != row[0]:
                    out += done()
                    held = []
                held.append(row)
            yield _rows(out, names)
        yield _rows(done(), names)

    return contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        scanned, "anchor long, context long, before int, after int")


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)


def counted(contexts: DataFrame) -> DataFrame:
    """The same as ``reached`` for any number of contexts: by counting all strings of ``WINDOW`` bytes around the anchors."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, context, before, after in zip(*(batch.column(c).to_pylist() for c in (
                    "anchor", "context", "before", "after")), strict=True):
                text = np.frombuffer(before[::-1] + after, np.uint8)
                begins = np.arange(max(0, len(before) - BEFORE), min(len(before), len(text) - WINDOW) + 1)
                hashes = Strings(text).hashed(begins, begins + WINDOW).view(np.int64)
                left = (len(before) - begins).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(left), anchor)), pa.array(np.full(len(left), context)),
                                                  pa.array(left), pa.array(hashes)], ["anchor", "context", "before", "string"])

    every = contexts.mapInArrow(strings, "anchor long, context long, before int, string long")
    often = every.groupBy("anchor", "string").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    return every.join(often, ["anchor", "string"]).groupBy("anchor", "context").agg(
        F.max("before").alias("before"), (WINDOW - F.min("before")).cast("int").alias("after"))


def with_contexts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (key, anchor, context, wide) with the bytes around the anchors, read from ``docs`` (key, text)."""
    asked = wanted.groupBy("key").agg(F.collect_list(F.struct("context", "wide")).alias("asked"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = _bytes(batch.column("text"))
            place, anchor, context = anchors(data, bounds)
            text = np.searchsorted(bounds, place, "right") - 1
            first = np.searchsorted(text, np.arange(batch.num_rows + 1))
            out = []
            for k, own in enumerate(batch.column("asked").to_pylist()):
                wide = {x["context"]: x["wide"] for x in own}
                for i in range(first[k], first[k + 1]):
                    name = int(context[i].view(np.int64))
                    if name in wide:
                        p, low, high = int(place[i]), int(bounds[k]), int(bounds[k + 1])
                        out.append((int(anchor[i].view(np.int64)), name, data[max(low, p - BEFORE):p].tobytes()[::-1],
                                    data[p:min(high, p + WINDOW)].tobytes(), wide.pop(name)))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(
                [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.bool_()])], ["anchor", "context", "before", "after", "wide"])

    return docs.join(asked, "key").select("text", "asked").mapInArrow(
        cut, "anchor long, context long, before binary, after binary, wide boolean")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, removed, kept) for each row of ``docs``: its UTF-8 bytes without those that lie in a repeated passage.

    A passage is ``WINDOW`` bytes or longer and begins at another place too, in any text, its own included. All of its
    occurrences are removed, whether they overlap or not. ``removed`` lists them as (start, stop), joined where they touch.
    ``kept`` is binary, as a passage can begin or end within a character. A null text is empty. A row that is there twice
    repeats its own text, and ids play no part but in the result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("key", F.xxhash64("id", "text"))
    every = anchored(docs)
    often = every.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    places = stage(every.join(often, "anchor", "left_semi"), "repeated-anchors")
    kinds = stage(places.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min("key").alias("key")), "contexts")
    many = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    wanted = kinds.join(many, "anchor").select("key", "anchor", "context", (F.col("kinds") > MOST).alias("wide"))
    contexts = stage(with_contexts(docs, wanted), "context-bytes")
    # a context that is there twice is a repeat from end to end
    reach = kinds.filter("n > 1").select("anchor", "context", F.lit(BEFORE).alias("before"), F.lit(WINDOW).alias("after")).unionByName(
        reached(contexts.filter("not wide").drop("wide"))).unionByName(counted(contexts.filter("wide").drop("wide")))
    longest = reach.groupBy("anchor", "context").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    found = places.distinct().join(longest, ["anchor", "context"]).groupBy("key").agg(
        F.collect_list(F.struct("context", "before", "after")).alias("found"))
    kind = docs.schema["id"].dataType.simpleString()

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for k, found in enumerate(batch.column("found")):
                data, bounds = _bytes(batch.column("text").slice(k, 1))
                gone = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    place, _, context = anchors(data, bounds)
                    order = np.argsort(context.view(np.int64))
                    names, before, after = (found.values.field(c).to_numpy() for c in ("context", "before", "after"))
                    low = np.searchsorted(context.view(np.int64)[order], names, "left")
                    high = np.searchsorted(context.view(np.int64)[order], names, "right")
                    reps = high - low
                    at = np.repeat(low - np.cumsum(reps) + reps, reps) + np.arange(reps.sum())
                    p = place[order[at]]
                    np.add.at(gone, np.maximum(p - np.repeat(before, reps), 0), 1)
                    np.add.at(gone, np.minimum(p + np.repeat(after, reps), len(data)), -1)
                inside = np.cumsum(gone)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]))).reshape(-1, 2)
                removed.append([{"start": a, "stop": b} for a, b in edges.tolist()])
                kept.append(data[~inside].tobytes())
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([sum(x["stop"] - x["start"] for x in r) + len(t) for r, t in zip(removed, kept)], pa.int64()),
                pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "removed", "kept"])

    return docs.join(found, "key", "left").select("id", "text", "found").mapInArrow(
        cleaned, f"id {kind}, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary").withColumnRenamed("id", id_col)


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each stored document without repeated passages, as sizes and a digest."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"])
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
