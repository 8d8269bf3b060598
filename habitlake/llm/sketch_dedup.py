"""Near-duplicate documents by bottom-k sketches.

One hash function orders all word shingles, and a document's sketch is its k smallest hashes. Documents whose shingle
sets are equal count as one text. Each text puts only the rarest of its retained hashes on inverted lists: two similar
texts share so many hashes that they must meet on one of those, while a passage that thousands of texts share seldom
gets on a list. Texts that meet are compared by the union of their sketches, and what looks similar is confirmed on full
shingle sets.

Only the groups of linked documents are wanted, so a list of n similar texts isn't turned into all its pairs: each
list's texts are first compared with its most typical one, which joins most into one group. After a few rounds, whatever is
on one list but still in different groups is compared in full: pair by pair on short lists, in blocks on long ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.llm.components import components
from habitlake.llm.shingles import shingle_sets
from habitlake.llm.staging import read_table, stage

RETAINED = 32
ROUNDS = 2
#: Lists with more texts than this are compared in blocks of so many texts.
LONG_LIST = 64
BLOCK = 1024


def least_shared(threshold_pct: int, retained: int = RETAINED) -> int:
    """How many of ``retained`` hashes two texts at the threshold share at least, but for one pair in a million."""
    t = threshold_pct / 100
    return max(1, int(retained * t - 5 * sqrt(retained * t * (1 - t))))


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, print, sketch) for each row of ``docs`` (id, text).

    ``print`` is a 128-bit checksum of the whole shingle set. A null, empty or blank text has no shingles. The hashes'
    top bits are flipped, so that as signed numbers they keep the order in which the sketch was cut.
    """
    schema = f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, print binary, sketch array<long>"

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, kept = [], [], []
            for one in shingle_sets(batch.column("text"), width):
                sizes.append(len(one))
                prints.append(np.array([one.sum(), np.bitwise_xor.reduce(one * (one | np.uint64(1)))], "<u8").tobytes())
                kept.append((one[:RETAINED] ^ np.uint64(1 << 63)).view(np.int64))
            ends = np.cumsum([0, *map(len, kept)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *kept])))],
                ["id", "n_shingles", "print", "sketch"])

    return docs.select("id", "text").mapInArrow(sketched, schema)


def inverted_lists(texts: DataFrame, threshold_pct: int) -> DataFrame:
    """(value, id, n_shingles, odd): the rarest retained hashes of each text, if other texts retain them too.

    ``odd`` orders the texts: the more often others retain a text's hashes, the smaller it is.
    With s hashes retained, of which two similar texts share c, their first common one in order of frequency is among
    the s - c + 1 rarest of either. Hashes that no other text retains are the rarest and need no list.
    """
    each = texts.select("id", "n_shingles", F.size("sketch").alias("s"), F.explode("sketch").alias("value"))
    shared = each.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1")
    least = F.greatest(F.lit(1), F.floor(F.col("s") * least_shared(threshold_pct) / RETAINED)).cast("int")
    return (each.join(shared, "value").groupBy("id", "n_shingles", "s")
            .agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("common"))
            .select("id", "n_shingles", F.aggregate("common", F.lit(0).cast("long"), lambda t, x: t - x["n"]).alias("odd"),
                    F.explode(F.slice("common", F.lit(1), F.greatest(
                F.lit(0), F.size("common") - least + 1))).alias("at"))
            .select("at.value", "id", "n_shingles", "odd"))


def _alike(a: np.ndarray, b: np.ndarray, threshold_pct: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= threshold_pct * (len(a) + len(b) - both)


def promising(pairs: DataFrame, texts: DataFrame, threshold_pct: int) -> DataFrame:
    """The distinct (a, b) of ``pairs`` whose sketches don't differ too much.

    Among the smallest hashes of both texts together, the share that both retain estimates the similarity.
    """
    side = lambda name: texts.select(F.col("id").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    seen = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, RETAINED)
    return stage(pairs.select("a", "b").distinct().join(side("a"), "a").join(side("b"), "b").filter(
        F.size(F.array_intersect(seen, F.array_intersect("sketch_a", "sketch_b"))) * RETAINED
        >= least_shared(threshold_pct) * F.size(seen)).select("a", "b"), "sketch-pairs")


def confirmed(near: DataFrame, docs: DataFrame, width: int, threshold_pct: int) -> DataFrame:
    """The (a, b) of ``near`` whose full shingle sets are similar enough."""
    text = lambda name: docs.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    both = near.hint("merge").join(text("b"), "b").hint("merge").join(text("a"), "a")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None  # the rows come in order of a, so its set is mostly the one of the row before
        for batch in batches:
            keep = []
            for k in range(batch.num_rows):
                a = batch.column("a")[k].as_py()
                if a != last or known is None:
                    last, known = a, next(shingle_sets(batch.column("text_a").slice(k, 1), width))
                other = next(shingle_sets(batch.column("text_b").slice(k, 1), width))
                keep.append(_alike(known, other, threshold_pct))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compared, near.schema)


def _common_counts(a: list[np.ndarray], b: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many shingles each set of ``a`` shares with each set of ``b``."""
    values, at = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    owner = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in (*a, *b)])
    shared = np.flatnonzero(np.bincount(at) > 1)
    place = np.full(len(values), -1)
    place[shared] = np.arange(len(shared))
    out = np.zeros((len(a), len(b)), np.float32)
    for k in range(0, len(shared), width):
        has = np.zeros((len(a) + len(b), width), np.float32)
        here = (place[at] >= k) & (place[at] < k + width)
        has[owner[here], place[at][here] - k] = 1
        out += has[:len(a)] @ has[len(a):].T
    return out


def compared_in_blocks(rest: DataFrame, docs: DataFrame, width: int, threshold_pct: int) -> DataFrame:
    """Links (a, b) between texts that share a long list but lie in different groups.

    ``rest`` has (value, n, id, group, main). Texts outside a list's main group meet all texts of the list. Both are
    dealt into blocks, and each pair of blocks is compared on full shingle sets by one step of one task. A text gets one
    link to each other group of a block at most.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    every = F.explode(F.sequence(F.lit(0), blocks - 1))
    sides = rest.filter("group != main").select("value", own.alias("x"), every.alias("y"), F.lit(True).alias("asks"), "id", "group"
        ).unionByName(rest.select("value", every.alias("x"), own.alias("y"), F.lit(False).alias("asks"), "id", "group"))
    kind = rest.schema["id"].dataType.simpleString()

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(
                [one.tobytes() for one in shingle_sets(batch.column("text"), width)], pa.binary())], ["id", "shingles"])

    sets = docs.select("id", "text").join(rest.select("id").distinct(), "id", "left_semi").mapInArrow(
        as_sets, f"id {kind}, shingles binary")

    def linked(key: tuple, block: pa.Table) -> pa.Table:
        asks = block["asks"].to_numpy()
        sets = [np.frombuffer(x, "<u8") for x in block["shingles"].to_pylist()]
        ids, groups = block["id"].to_numpy(), block["group"].to_numpy()
        a, b = np.flatnonzero(asks), np.flatnonzero(~asks)
        out: list[tuple] = []
        if len(a) and len(b):
            both = _common_counts([sets[i] for i in a], [sets[i] for i in b])
            sizes = np.array([len(x) for x in sets])
            near = (100 * both >= threshold_pct * (sizes[a][:, None] + sizes[b] - both)) & (groups[a][:, None] != groups[b])
            for k in np.flatnonzero(near.any(1)):
                hits = b[near[k]]
                out += [(ids[a[k]], ids[i]) for i in hits[np.unique(groups[hits], return_index=True)[1]]]
        return pa.table({"a": pa.array([x for x, _ in out], block["id"].type), "b": pa.array([y for _, y in out], block["id"].type)})

    return sides.join(sets, "id").groupBy("value", "x", "y").applyInArrow(linked, f"a {kind}, b {kind}")


def links(texts: DataFrame, docs: DataFrame, width: int, threshold_pct: int) -> DataFrame:
    """(a, b): enough links between similar texts to join every group of them."""
    lists = stage(inverted_lists(texts, threshold_pct), "sketch-lists")
    # only texts on a list are ever compared: they are picked out once, as all others would move with them in each round
    docs = stage(docs.join(lists.select("id").distinct().hint("merge"), "id", "left_semi"), "listed-texts")
    fits = lambda x, y: 100 * F.least(x, y) >= threshold_pct * F.greatest(x, y)
    found, compared, group = None, None, lists.withColumn("group", F.col("id"))
    for k in range(ROUNDS + 1):
        order = F.struct(F.lit(0) if k else F.col("odd"), F.xxhash64("id", F.lit(k)), "id", "n_shingles", "group")
        split = group.groupBy("value").agg(
            F.min(order).alias("f"), F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n")
        ).filter("low < high").select("value", "f", "n")
        if k < ROUNDS:
            pairs = group.join(split, "value").filter(F.col("group") != F.col("f.group")).select(
                F.col("f.id").alias("a"), F.col("id").alias("b"), F.col("f.n_shingles").alias("m"), "n_shingles")
        else:
            rest = stage(group.join(split, "value").select("value", "n", "id", "n_shingles", "group",
                                                           F.col("f.group").alias("main")), "sketch-rest")
            short = rest.filter(F.col("n") <= LONG_LIST)
            pairs = short.select("value", F.col("id").alias("a"), F.col("group").alias("g"), F.col("n_shingles").alias("m")
                                 ).join(short, "value").filter((F.col("group") != F.col("g")) & (F.col("a") < F.col("id"))
                                                               ).select("a", F.col("id").alias("b"), "m", "n_shingles")
        pairs = pairs.filter(fits(F.col("m"), F.col("n_shingles"))).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        near = promising(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), texts, threshold_pct)
        compared = near if compared is None else compared.unionByName(near)
        new = confirmed(near, docs, width, threshold_pct)
        if k == ROUNDS:
            new = new.unionByName(compared_in_blocks(rest.filter(F.col("n") > LONG_LIST), docs, width, threshold_pct))
        found = stage(new if found is None else found.unionByName(new), "sketch-links")
        if k < ROUNDS:
            group = lists.join(components(found).withColumnRenamed("node", "id"), "id", "left").select(
                "value", "id", "n_shingles", "odd", F.coalesce("component", "id").alias("group"))
    return found


def near_duplicates(docs: DataFrame, width: int = 5, threshold_pct: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for each row of ``docs``.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of ``threshold_pct``
    percent or more. ``component_id`` is the smallest id that links reach, and ``kept`` marks the row that has it.
    Documents without words are linked with nothing. A row without an id is linked with nothing, has no component and
    is kept. Rows that repeat an id are kept or dropped together.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    each = stage(sketches(docs, width), "sketches")
    usable = each.filter("id is not null and n_shingles > 0")
    same = usable.groupBy("n_shingles", "print").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    equal = usable.join(same.filter("first < last"), ["n_shingles", "print"]).filter("id > first").select(
        F.col("first").alias("a"), F.col("id").alias("b"))
    equal = stage(equal, "equal-texts")
    texts = usable.join(equal.select(F.col("b").alias("id")), "id", "left_anti").dropDuplicates(["id"])
    found = components(links(stage(texts, "different-texts"), docs, width, threshold_pct).unionByName(equal))
    return each.join(found, each["id"] == found["node"], "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that stay when each group of near duplicates keeps one, with their own columns only."""
    gone = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each stored document belongs to, by shingles of three words at 85 percent."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, threshold_pct=85)
