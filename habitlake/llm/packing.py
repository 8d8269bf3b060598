"""Packing documents into token sequences of one length, by harmonic packing.

A piece of r tokens belongs to the class of the bins that hold ``capacity // r`` such pieces. Every task fills bins of
each class with exactly that many pieces, so it needs no knowledge of other tasks, keeps one open bin for each class
and never moves data. Documents are cut so that their pieces nearly fill the places of their class.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.llm.staging import read_table
from habitlake.llm.token_ids import encoder, vocabulary_path

CAPACITY = 1024
#: Shorter pieces aren't cut.
WHOLE_BELOW = 128
#: Up to this share of a bin may stay empty rather than cut a piece.
SPARE = 1 / 32
#: Sequence numbers of a task start at its partition's number times this.
TASK_SPAN = 1 << 40


def cut(n_tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces, in order, into which a document of ``n_tokens`` is cut."""
    whole, rest = divmod(n_tokens, capacity)
    out = [capacity] * whole
    while rest:
        count = capacity // rest
        if rest >= WHOLE_BELOW and capacity - count * rest > SPARE * capacity:
            out.append(capacity // (count + 1))
        else:
            out.append(rest)
        rest -= out[-1]
    return out


class Bins:
    """The open bins of one task. ``add`` and ``close`` yield (piece, sequence, offset) once a bin's content is fixed."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY):
        self.sequence, self.capacity, self.open = first_sequence, capacity, {}

    def add(self, piece: tuple, length: int) -> Iterator[tuple[tuple, int, int]]:
        count = self.capacity // length
        held = self.open.setdefault(count, [])
        held.append((piece, length))
        if len(held) == count:
            yield from self._number(self.open.pop(count))

    def _number(self, held: list) -> Iterator[tuple[tuple, int, int]]:
        offset = 0
        for piece, length in held:
            yield piece, self.sequence, offset
            offset += length
        self.sequence += 1

    def close(self) -> Iterator[tuple[tuple, int, int]]:
        """Share bins among the classes for what is left, which is less than one bin for each class."""
        left, used = [], 0
        for piece, length in sorted((x for held in self.open.values() for x in held), key=lambda x: -x[1]):
            doc, start, ids = piece
            while length:
                part = min(length, self.capacity - used)
                left.append(((doc, start, ids[4 * (len(ids) // 4 - length):][:4 * part]), part))
                start, length, used = start + part, length - part, used + part
                if used == self.capacity:
                    yield from self._number(left)
                    left, used = [], 0
        if left:
            yield from self._number(left)
        self.open = {}


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents; one row per piece.

    Columns: the id; ``start``, how many of the document's ids come before the piece; ``ids``, its token ids as
    little-endian unsigned 32-bit integers; ``doc_tokens``, the document's length with its end id; ``sequence_id``;
    ``offset`` in the sequence, without gaps from 0. A null or empty text is its end id alone. Repeated rows are
    packed once each, and a null id is kept. At most one sequence of each task has more than a few free places.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    names = ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, bins, id_type = encoder(vocabulary), Bins(TaskContext.get().partitionId() * TASK_SPAN, capacity), None

        def batch(done: list) -> pa.RecordBatch:
            columns = list(zip(*((doc, start, ids, n, sequence, offset) for ((doc, n), start, ids), sequence, offset in done),
                               strict=True))
            return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), pa.array(columns[1], pa.int64()), pa.array(
                columns[2], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[3:])], names)

        done, size = [], 0
        for each in batches:
            id_type = each.column("id").type
            for doc, text in zip(each.column("id").to_pylist(), each.column("text"), strict=True):
                ids = encode(text.as_py())
                held, start = memoryview(ids).cast("B"), 0
                for length in cut(len(ids), capacity):
                    piece = ((doc, len(ids)), start, held[4 * start:4 * (start + length)].tobytes())
                    done.extend(bins.add(piece, length))
                    start += length
                size += len(held)
                if size > 8_000_000 and done:
                    yield batch(done)
                    done, size = [], 0
        done.extend(bins.close())
        if done:
            yield batch(done)

    return rows.mapInArrow(packed, schema).withColumnRenamed("id", id_col)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The given documents packed into training sequences, ids included."""
    return pack(docs, vocabulary_path())


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every stored document lies, and a checksum of its ids."""
    return pack(read_table(spark, data_dir, "documents"), vocabulary_path()).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
