"""Near-duplicate embeddings, found by searching a robustly pruned neighbour graph.

Vectors with equal labels are dealt to their nearest regions, to so many that all links of an audited sample lie within
one. Within a region, overlapping shards around a few centres and shards drawn at random each get a neighbour graph
whose lists keep only edges that no shorter detour replaces, and a few far ones; the lists of all shards are joined. Every vector is then searched for: greedily from the shards' medoids to its surroundings, and from there outwards
through all vectors in range. What the search finds is verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.llm.components import components
from habitlake.llm.staging import read_table, stage

#: A label with more vectors has several regions of about this size; each vector lies in its nearest ``OVERLAP`` at least.
REGION = 6_000
SHARD = 800
OVERLAP = 3
DEGREE = 24
#: Neighbours drawn from beyond the nearest ones, so that tight groups near each other are linked.
FAR = 8
DETOUR = 1.2
SLACK = 0.12
BLOCK = 512
#: Numbers held at once when vectors are compared with centres. More centres than that are taken in several passes.
HELD = 4_000_000
#: So many vectors' links are audited to set the number of regions for each vector.
AUDITED = 2_000


def shards_of(unit: np.ndarray, size: int, overlap: int = OVERLAP) -> list[np.ndarray]:
    """Overlapping groups of rows: every row joins its nearest ``overlap`` of evenly drawn centres, and a random group."""
    count = max(1, -(-len(unit) * 2 // size))
    centres = unit[np.linspace(0, len(unit) - 1, count).astype(int)]
    near = np.argsort(-(unit @ centres.T), 1)[:, :min(overlap, count)]
    mixed = np.array_split(np.random.default_rng(0).permutation(len(unit)), -(-len(unit) // size)) if count > overlap else []
    return [np.flatnonzero((near == k).any(1)) for k in range(count)] + mixed


def pruned_neighbours(unit: np.ndarray, degree: int = DEGREE, detour: float = DETOUR) -> np.ndarray:
    """For each row up to ``degree`` neighbours, nearest first, and ``FAR`` from beyond these, padded with -1.

    A near neighbour is left out if an earlier one is nearer to it, by the factor ``detour``, than the row itself is.
    The far ones are drawn evenly over the logarithm of their rank.
    """
    n, out, draw = len(unit), np.full((len(unit), degree + FAR), -1), np.random.default_rng(0)
    for k in range(0, n, BLOCK):
        far = 2 - 2 * (unit[k:k + BLOCK] @ unit.T)
        far[np.arange(len(far)), np.arange(k, k + len(far))] = np.inf
        order = np.argsort(far, 1)[:, :n - 1]
        near = order[:, :4 * degree]
        if n - 1 > 4 * degree:
            ranks = 4 * degree * ((n - 1) / (4 * degree)) ** draw.random((len(far), FAR))
            out[k:k + len(far), degree:] = np.take_along_axis(order, np.minimum(ranks.astype(int), n - 2), 1)
        open_, gap = np.ones(near.shape, bool), np.take_along_axis(far, near, 1)
        for slot in range(degree):
            left = open_.any(1)
            if not left.any():
                break
            first = open_.argmax(1)
            chosen = near[np.arange(len(near)), first]
            out[k:k + len(near), slot] = np.where(left, chosen, -1)
            between = 2 - 2 * np.einsum("ijk,ik->ij", unit[near], unit[chosen])
            open_ &= (between * detour > gap) | ~left[:, None]
            open_[np.arange(len(near)), first] = False
    return out


def joined_graph(unit: np.ndarray, size: int = SHARD) -> tuple[np.ndarray, np.ndarray]:
    """The union of the shards' neighbour lists, both ways, padded with -1, and each shard's medoid."""
    pairs, medoids = [], []
    for rows in shards_of(unit, size):
        if not len(rows):
            continue
        near = pruned_neighbours(unit[rows])
        a, slot = np.nonzero(near >= 0)
        pairs.append(np.column_stack([rows[a], rows[near[a, slot]]]))
        medoids.append(rows[np.argmax(unit[rows] @ unit[rows].mean(0))])
    edges = np.concatenate(pairs)
    edges = np.unique(np.concatenate([edges, edges[:, ::-1]]), axis=0)
    counts = np.bincount(edges[:, 0], minlength=len(unit))
    graph = np.full((len(unit), max(1, counts.max(initial=0))), -1)
    graph[edges[:, 0], np.arange(len(edges)) - np.repeat(np.cumsum(counts) - counts, counts)] = edges[:, 1]
    return graph, np.unique(medoids)


def in_range(unit: np.ndarray, graph: np.ndarray, medoids: np.ndarray, asked: np.ndarray, least: float) -> np.ndarray:
    """(query, row) pairs with a cosine of ``least`` or more that the graph search finds for the rows ``asked``."""
    query = unit[asked]
    at = medoids[np.argmax(query @ unit[medoids].T, 1)]
    best = np.einsum("ij,ij->i", query, unit[at])
    moving = np.arange(len(asked))
    while len(moving):  # greedy: step to the neighbour nearest to the query while that is nearer
        near = graph[at[moving]]
        close = np.where(near >= 0, np.einsum("ijk,ik->ij", unit[near], query[moving]), -2)
        step = close.argmax(1)
        value = close[np.arange(len(moving)), step]
        better = value > best[moving] + 1e-12
        at[moving[better]], best[moving[better]] = near[np.arange(len(moving)), step][better], value[better]
        moving = moving[better]
    seen = np.zeros((len(asked), len(unit)), bool)
    who, where = np.concatenate([np.arange(len(asked))] * 2), np.concatenate([at, asked])  # its own place is an entry too
    seen[who, where] = True
    found = [np.column_stack([who, where])]
    while len(who):  # outwards through all that lies in the widened range
        fresh = []
        for k in range(0, len(who), 16384):
            near = graph[where[k:k + 16384]]
            a, slot = np.nonzero(near >= 0)
            new = who[k + a] * len(unit) + near[a, slot]
            fresh.append(np.unique(new[~seen.reshape(-1)[new]]))
            seen.reshape(-1)[fresh[-1]] = True
        who, where = np.divmod(np.concatenate(fresh), len(unit))
        wide = np.concatenate([np.einsum("ij,ij->i", query[who[k:k + 65536]], unit[where[k:k + 65536]])
                               for k in range(0, len(who), 65536)] or [np.empty(0)]) >= least - SLACK
        who, where = who[wide], where[wide]
        found.append(np.column_stack([who, where]))
    pairs = np.unique(np.concatenate(found), axis=0)
    close = np.einsum("ij,ij->i", query[pairs[:, 0]], unit[pairs[:, 1]])
    return pairs[close >= least]


def hang_together(root: np.ndarray, pairs: np.ndarray) -> None:
    """Join the groups that ``pairs`` of rows link; ``root`` has the smallest row of each row's group."""
    while True:
        a, b = root[pairs[:, 0]], root[pairs[:, 1]]
        if (a == b).all():
            break
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def unit_rows(rows: list | pa.ListArray) -> np.ndarray:
    exact = np.array(rows.flatten() if isinstance(rows, pa.ListArray) else rows, float).reshape(len(rows), -1)
    exact /= np.abs(exact).max(1, keepdims=True)
    return exact / np.linalg.norm(exact, axis=1, keepdims=True)


def rows_by_kind(batch: pa.RecordBatch) -> dict[tuple, np.ndarray]:
    """Row numbers of a batch for each (label, width)."""
    kinds: dict[tuple, list] = {}
    for i, key in enumerate(zip(batch.column("label").to_pylist(), batch.column("width").to_pylist(), strict=True)):
        kinds.setdefault(key, []).append(i)
    return {key: np.array(rows) for key, rows in kinds.items()}


def nearest_regions(placed: DataFrame, centres: DataFrame, needs: DataFrame, held: int = HELD) -> DataFrame:
    """(label, width, first, n, v, regions): each vector with the ``need`` regions of its label whose centres are nearest.

    Vectors stay where they are. The centres go to them as matrices, in as many passes as keep each within ``held`` numbers.
    """
    size = centres.agg(F.sum("width")).first()[0]
    passes = -(-size // held)
    needs = needs.join(centres.select("label", "width").distinct(), ["label", "width"])
    wide = {(r.label, r.width): r.need for r in needs.collect()}  # one row for each label that has several regions
    out = "label string, width int, first long, n long, v array<double>, near array<struct<d: double, region: long>>"

    def compared(part: int) -> DataFrame:
        middles: dict[tuple, list] = {}
        for r in centres.where(F.pmod(F.xxhash64("label", "region"), F.lit(passes)) == part).collect():
            middles.setdefault((r.label, r.width), []).append((r.region, r.c))
        known = {key: (np.array([x[0] for x in rows]), unit_rows([x[1] for x in rows])) for key, rows in middles.items()}

        def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key, rows in rows_by_kind(batch).items():
                    if key not in known:
                        continue
                    region, middle = known[key]
                    step, most = max(1, held // len(region)), min(wide[key], len(region))
                    for k in range(0, len(rows), step):
                        some = batch.take(pa.array(rows[k:k + step]))
                        far = -(unit_rows(some.column("v")) @ middle.T)
                        best = np.argpartition(far, most - 1, 1)[:, :most]
                        pairs = pa.StructArray.from_arrays([pa.array(np.take_along_axis(far, best, 1).ravel()), pa.array(region[best].ravel())], ["d", "region"])
                        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * most), pairs)
                        yield pa.RecordBatch.from_arrays([*some.columns, lists], [*some.schema.names, "near"])

        return placed.select("label", "width", F.col("first").cast("long").alias("first"), "n", "v").mapInArrow(near, out)

    found = compared(0)
    for part in range(1, passes):
        found = found.unionByName(compared(part))
    if passes > 1:
        found = found.groupBy("label", "width", "first", "n").agg(F.first("v").alias("v"), F.flatten(F.collect_list("near")).alias("near"))
    return found.join(F.broadcast(needs), ["label", "width"]).select(
        "label", "width", "first", "n", "v", F.slice(F.array_sort("near"), F.lit(1), F.col("need"))["region"].alias("regions"))


def regions_needed(placed: DataFrame, centres: DataFrame, least: float) -> DataFrame:
    """(label, width, need): in how many of its nearest regions each vector must lie so that no audited link is lost.

    Audited are all links of ``AUDITED`` vectors, drawn from all regions of all labels that have several.
    """
    def ranks(unit: np.ndarray, middle: np.ndarray) -> np.ndarray:
        return np.argsort(np.argsort(-(unit @ middle.T), 1, kind="stable"), 1).astype(np.int32)

    asked: dict[tuple, list] = {}
    for r in placed.orderBy(F.xxhash64("first", F.lit(2))).limit(AUDITED).select("label", "width", "v").collect():
        asked.setdefault((r.label, r.width), []).append(r.v)
    middles: dict[tuple, list] = {}
    for r in centres.orderBy("region").collect():
        if (r.label, r.width) in asked:
            middles.setdefault((r.label, r.width), []).append(r.c)
    known = {}
    for key, rows in asked.items():
        query, middle = unit_rows(rows), unit_rows(middles[key])
        known[key] = query, middle, ranks(query, middle)

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        need = dict.fromkeys(known, 1)
        for batch in batches:
            for key, rows in rows_by_kind(batch).items():
                if key not in known:
                    continue
                query, middle, own = known[key]
                unit = unit_rows(batch.column("v").take(pa.array(rows)))
                close = unit @ query.T >= least
                linked = np.flatnonzero(close.any(1))  # only these need comparing with the centres
                others, close = ranks(unit[linked], middle), close[linked]
                for k in np.flatnonzero(close.any(0)):
                    need[key] = max(need[key], 1 + int(np.maximum(others[close[:, k]], own[k]).min(1).max()))
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in need], pa.string()), pa.array([k[1] for k in need], pa.int32()),
                                          pa.array(need.values(), pa.int32())], ["label", "width", "need"])

    return placed.select("label", "width", "v").mapInArrow(audited, "label string, width int, need int").groupBy(
        "label", "width").agg(F.max("need").alias("need"))


def regions_before(regions: pa.ListArray, region: int) -> np.ndarray:
    """One row of bits for each list: which of the regions smaller than ``region`` it holds."""
    values = regions.flatten().to_numpy()
    row = np.repeat(np.arange(len(regions)), np.diff(regions.offsets.to_numpy()))
    before = values < region
    names, code = np.unique(values[before], return_inverse=True)
    bits = np.zeros((len(regions), len(names)), bool)
    bits[row[before], code] = True
    return np.packbits(bits, axis=1)


def similar_vectors(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) for each row of ``vectors``.

    Vectors are linked if their labels are equal and their cosine is ``least`` or more. ``component_id`` is the smallest
    id that links reach; ``kept`` marks the row that has it. Vectors without a label, and those that are null, zero or
    hold a null, NaN or infinite number, are linked with nothing. Equal vectors are searched for once, and count as links
    of each other. Rows that repeat an id count as other vectors.
    """
    numbers = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    every = vectors.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"), numbers.alias("v"))
    comparable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("v", sound) & F.exists(
        "v", lambda x: x != 0), F.lit(False))
    usable = every.filter(comparable)
    alike = stage(usable.groupBy("label", "v").agg(F.min("id").alias("first"), F.count("*").alias("n")), "vectors")
    sizes = alike.groupBy("label", F.size("v").alias("width")).agg(F.ceil(F.count("*") * OVERLAP / REGION).alias("k"))
    several = sizes.withColumn("k", F.when(F.col("k") <= OVERLAP, 1).otherwise(F.col("k")))
    placed = alike.withColumn("width", F.size("v")).join(F.broadcast(several), ["label", "width"])
    centres = placed.filter("k > 1").withColumn("r", F.pmod(F.xxhash64("first"), F.lit(1 << 40)) * F.col("k")).groupBy(
        "label", "width", F.floor(F.pmod(F.xxhash64("first", F.lit(1)), F.col("k"))).alias("region")).agg(F.min_by("v", "r").alias("c"))
    centres = stage(centres, "vector-centres")
    needs = sizes.select("label", "width", F.lit(OVERLAP).alias("need"))
    if not centres.isEmpty():
        audit = stage(regions_needed(placed.filter("k > 1"), centres, least), "vector-audit")
        needs = needs.drop("need").join(audit, ["label", "width"], "left").withColumn("need", F.greatest(F.lit(OVERLAP), "need"))
    regions = placed.filter("k = 1").select("label", "width", "first", "n", "v", F.array(F.lit(0).cast("long")).alias("regions"))
    if not centres.isEmpty():
        regions = regions.unionByName(nearest_regions(placed.filter("k > 1"), centres, needs))
    kind = every.schema["id"].dataType.simpleString()

    def searched(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("first")
        ids, many = rows["first"].to_numpy(), rows["n"].to_numpy()
        exact = np.array(rows["v"].combine_chunks().flatten().to_numpy()).reshape(len(rows), -1)
        unit = exact / np.abs(exact).max(1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        earlier = regions_before(rows["regions"].combine_chunks(), key[2].as_py())
        graph, medoids = joined_graph(unit)
        links, reached = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for k in range(0, len(rows), BLOCK):
            pairs = in_range(unit, graph, medoids, np.arange(k, min(k + BLOCK, len(rows))), least)
            pairs[:, 0] += k
            pairs = np.concatenate([pairs, pairs[:, ::-1]])
            pairs = pairs[pairs[:, 0] != pairs[:, 1]]
            hang_together(reached, pairs)
            if earlier.size:  # two vectors that share regions count in the first of them
                pairs = np.concatenate([some[~(earlier[some[:, 0]] & earlier[some[:, 1]]).any(1)]
                                        for some in np.array_split(pairs, -(-len(pairs) * earlier.shape[1] // HELD) or 1)])
            own = np.unique(pairs[(pairs[:, 0] >= k) & (pairs[:, 0] < k + BLOCK)], axis=0)
            np.add.at(links, own[:, 0], many[own[:, 1]])
        return pa.table({"a": ids, "b": ids[reached], "n_links": links}).cast(schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n_links", pa.int64())])
    found = stage(regions.withColumn("region", F.explode("regions")).groupBy("label", "width", "region").applyInArrow(
        searched, "a long, b long, n_links long"), "vector-links")
    linked = components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("n_links").alias("others"))
    of = usable.join(alike.select("label", "v", "first", "n"), ["label", "v"]).select("id", "first", "n").join(
        counts, F.col("first") == F.col("a")).join(linked, F.col("first") == F.col("node"), "left").select(
        "id", (F.col("others") + F.col("n") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    alone = every.filter(~comparable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return of.unionByName(alone).select(F.col("id").cast(kind).alias(id_col), "n_links", "component_id").withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def audited_recall(unit: np.ndarray, least: float = 0.93, step: int = 10) -> float:
    """The share of all pairs in range of every ``step``-th vector that the graph search finds; 1 if there are none."""
    asked = np.arange(0, len(unit), step)
    true = int((unit[asked] @ unit.T >= least).sum())
    return len(in_range(unit, *joined_graph(unit), asked, least)) / true if true else 1.0


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near copies each stored embedding has, and the group that it belongs to."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
