"""Token ids on disk: blocks of whole documents, coded by one canonical Huffman code for the whole corpus.

The code comes from the counts of all ids and no word of it is longer than 16 bits, so one table of 65,536 entries
decodes any id. An archive has two Parquet tables. ``code`` holds the length of each id's word, from which the words
follow. ``blocks`` holds documents in ascending order of their ids: their sizes, their bits, and the bit at which every
``SPAN``-th id begins, so that a block decodes by itself and in many places at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.llm.staging import read_table
from habitlake.llm.token_ids import encoder, vocabulary_path
from habitlake.session import scratch_path

LONGEST = 16
SPAN = 256
BLOCK_IDS = 500_000


def word_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of the best prefix code with words of at most ``longest`` bits; 0 for ids that never occur.

    Repeatedly pairs the cheapest items and merges the pairs with the single ids; an id's length is how often it is
    among the chosen ones.
    """
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids don't fit words of {longest} bits")
    if len(used) < 2:
        out[used] = 1
        return out
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    items, single = weights, [np.ones(len(order), bool)]
    for _ in range(longest - 1):
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        place = np.argsort(both, kind="stable")
        items = both[place]
        single.append(place < len(weights))
    need = 2 * len(order) - 2
    for flags in reversed(single):
        ids = int(flags[:need].sum())
        out[order[:ids]] += 1
        need = 2 * (need - ids)
    return out


def code_words(lengths: np.ndarray) -> np.ndarray:
    """The canonical words: ascending by length, then by id."""
    words, order = np.zeros(len(lengths), np.uint32), np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        room = np.uint64(1) << (LONGEST - lengths[order].astype(np.uint64))
        words[order] = ((np.cumsum(room) - room) >> (LONGEST - lengths[order].astype(np.uint64))).astype(np.uint32)
    return words


def encode(ids: np.ndarray, lengths: np.ndarray, words: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' bits, and the bit at which every ``SPAN``-th id begins."""
    size = lengths[ids].astype(np.int64)
    end = np.cumsum(size)
    at = end - size
    total = int(end[-1]) if len(end) else 0
    shifted = words[ids].astype(np.uint64) << (64 - size - (at & 31)).astype(np.uint64)
    cell = at >> 5
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    out = np.zeros((total >> 5) + 2, np.uint64)
    if len(first):
        out[cell[first]] = np.add.reduceat(shifted >> np.uint64(32), first)
        out[cell[first] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
    return out.astype(">u4").tobytes()[:-(-total // 8)], at[::SPAN].astype(np.uint32 if total < 1 << 32 else np.uint64)


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value of the next ``LONGEST`` bits, the id they begin with and its length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    room = 1 << (LONGEST - lengths[order].astype(np.int64))
    ids, size = np.zeros(1 << LONGEST, np.uint32), np.ones(1 << LONGEST, np.int64)
    ids[:room.sum()], size[:room.sum()] = np.repeat(order, room), np.repeat(lengths[order], room)
    return ids, size


def decode(bits: bytes, starts: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``n`` ids of a block, one from each span in every step."""
    ids, size = table
    data = np.frombuffer(bits + bytes(4), np.uint8).astype(np.uint32)
    ahead = (data[:-3] << 16 | data[1:-2] << 8 | data[2:-1])
    out, at = np.zeros((SPAN, len(starts)), np.uint32), starts.astype(np.int64)
    for k in range(min(SPAN, n)):
        if k == n - (len(starts) - 1) * SPAN:  # the last span is over
            at = at[:-1]
        seen = ahead[at >> 3] >> (8 - (at & 7)).astype(np.uint32) & 0xFFFF
        out[k, :len(at)] = ids[seen]
        at = at + size[seen]
    return out.T.reshape(-1)[:n]


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)],
                                      schema=schema)


def write_archive(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Encode ``docs`` (doc_id, text) and write them in ascending order of doc_id below ``path``.

    Each document ends with the end id; a null or empty text is that id alone. Rows that repeat an id all stay, side by
    side, and rows without one come first.
    """
    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text").repartitionByRange(F.asc_nulls_first("doc_id")).sortWithinPartitions(
        F.asc_nulls_first("doc_id"))
    held = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                      ("sizes", pa.list_(pa.int64())), ("ids", pa.binary())])

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encode_text, block, names, ids = TaskContext.get().partitionId(), encoder(vocabulary), 0, [], []
        total = 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                names.append(doc)
                ids.append(encode_text(text.as_py()))
                total += len(ids[-1])
                if total >= BLOCK_IDS:
                    yield _table([(part, block, names, list(map(len, ids)), _narrow(ids))], held)
                    block, names, ids, total = block + 1, [], [], 0
        if names:
            yield _table([(part, block, names, list(map(len, ids)), _narrow(ids))], held)

    staged = f"{path}/ids"
    ordered.mapInArrow(tokenised, "part int, block long, doc_ids array<long>, sizes array<long>, ids binary").write.option(
        "compression", "zstd").parquet(staged)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                new = np.bincount(np.frombuffer(ids.as_buffer(), "<u2"), minlength=len(counts))
                new[:len(counts)] += counts
                counts = new
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    blocks = spark.read.parquet(staged)
    found = blocks.select("ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(max(found["id"].to_pylist(), default=0) + 1, np.int64)
    counts[found["id"].to_numpy()] = found["n"].to_numpy()
    lengths = word_lengths(counts)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")
    coded = pa.schema([*list(held)[:4], ("starts", pa.binary()), ("bits", pa.binary())])

    def squeezed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = code_words(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                bits, starts = encode(np.frombuffer(row["ids"], "<u2"), lengths, words)
                yield _table([(row["part"], row["block"], row["doc_ids"], row["sizes"], starts.astype("<u8").tobytes(), bits)],
                             coded)

    blocks.mapInArrow(squeezed, "part int, block long, doc_ids array<long>, sizes array<long>, starts binary, bits binary"
                      ).write.option("compression", "none").parquet(f"{path}/blocks")


def _narrow(ids: list) -> bytes:
    return b"".join(np.frombuffer(x, np.uint32).astype("<u2").tobytes() for x in ids)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, ``start`` (ids of all documents before it) and ``ids`` (unsigned 32-bit)."""
    blocks = spark.read.parquet(f"{path}/blocks")
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first()["lengths"], np.uint8)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda t, x: t + x)
    sizes = blocks.select("part", "block", size.alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()  # a row for each part
    before = np.cumsum([0, *(r["n"] for r in parts)]).tolist()
    if not parts:
        return spark.createDataFrame([], "doc_id long, start long, ids binary")
    from pyspark.sql import Window

    offset = F.create_map(*[F.lit(x) for r, b in zip(parts, before, strict=False) for x in (r["part"], b)])
    starts = sizes.select("part", "block", (F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")
                                            + offset[F.col("part")]).alias("start"))
    out = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum([0, *row["sizes"]]).tolist()
                ids = decode(row["bits"], np.frombuffer(row["starts"], "<u8"), ends[-1], table).astype("<u4")
                yield _table([(doc, row["start"] + a, ids[a:b].tobytes()) for doc, a, b in zip(
                    row["doc_ids"], ends[:-1], ends[1:], strict=True)], out)

    return blocks.join(F.broadcast(starts) if len(parts) < 10_000 else starts, ["part", "block"]).mapInArrow(
        decoded, "doc_id long, start long, ids binary")


def archived_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of every stored document to an archive in the shared folder and describe what it reads back."""
    path = scratch_path(spark, "token-archive")
    write_archive(read_table(spark, data_dir, "documents"), path, vocabulary_path())
    return read_archive(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                            F.crc32("ids").alias("ids_crc32"))
