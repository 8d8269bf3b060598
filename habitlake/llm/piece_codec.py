"""SentencePiece BPE encoding and decoding by a table of each prefix's last piece.

The BPE pieces of a text's prefix end in exactly one piece. It is the one that an automaton finds at the prefix's end and
that is compatible with the last piece of what stands before it: merging the two together gives just these two. With
that table, the ids of the whole text are read off from its end. Pieces never join a letter to a later space, so words
are encoded alone and frequent ones once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.llm.staging import read_table

MODEL = "piece_bpe_32k.model"
#: How SentencePiece writes a space.
MARK = "▁"
REMEMBERED = 800_000
SLICE_BYTES = 8_000_000


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


class PieceCodec:
    """Encodes and decodes with the pieces of a SentencePiece BPE model with byte fallback and a leading space."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)  # only its table of pieces is used
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if any(re.search(f"[^{MARK}]{MARK}", self.pieces[i]) for i in plain):
            raise ValueError("this model has pieces that span words")
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: model.get_score(i) for i in plain}
        self.bytes = [self.ids.get(f"<0x{b:02X}>", model.piece_to_id(f"<0x{b:02X}>")) for b in range(256)]
        self.spelled = [self.pieces[i].replace(MARK, " ").encode() for i in range(size)]
        for value, i in enumerate(self.bytes):
            self.spelled[i] = bytes([value])
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:  # else no text has it
                self.automaton.add_word(piece, (len(piece), piece))
        self.automaton.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Plain BPE on a few letters: join the best-scored neighbours, the leftmost first, until none is a piece."""
        parts = list(text)
        while len(parts) > 1:
            best, at = max(((self.scores.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:]))))
            if best == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def compatible(self, key: tuple[str, str]) -> bool:
        """Whether BPE leaves both pieces of a pair whole when they stand side by side."""
        if len(self.fits) > 2_000_000:
            self.fits.clear()
        known = self.fits[key] = self.merged(key[0] + key[1]) == list(key)
        return known

    def word(self, text: str) -> bytes:
        """The ids of one word with its marks, as 32-bit integers."""
        last: list[str | None] = [None] * (len(text) + 1)
        known = self.fits.get
        for end, (length, piece) in self.automaton.iter(text):  # the longest piece of each end comes first
            if last[end + 1] is None:
                start = end + 1 - length
                if start:
                    key = (last[start] or text[start - 1], piece)  # a letter that is no piece stands for itself
                    if not (self.compatible(key) if (fits := known(key)) is None else fits):
                        continue
                last[end + 1] = piece
        out, end = [], len(text)
        while end:
            out.append(piece := last[end] or text[end - 1])
            end -= len(piece)
        out.reverse()
        try:
            return array("i", map(self.ids.__getitem__, out)).tobytes()
        except KeyError:
            return array("i", (i for piece in out for i in (
                [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]))).tobytes()

    def words(self, texts: list[str]) -> list[bytes]:
        found = list(map(self.known.get, texts))
        new = [k for k, ids in enumerate(found) if ids is None]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
        for k in new:
            found[k] = self.known[texts[k]] = self.word(texts[k])
        return found

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each of the non-null ``texts``. An empty text has none."""
        hard = pc.match_substring_regex(texts, f"^ |  |{MARK}")
        if pc.any(hard).as_py():  # runs of spaces belong to the word after them
            return pa.array([np.frombuffer(b"".join(self.words(re.findall(f"{MARK}+[^{MARK}]*", MARK + t.replace(" ", MARK))))
                                           if t else b"", np.int32) for t in texts.to_pylist()], pa.list_(pa.int32()))
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        ids = self.words([MARK + w for w in words.dictionary.to_pylist()])
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, starts = np.frombuffer(b"".join(ids), np.int32), np.cumsum(sizes) - sizes
        at = words.indices.to_numpy()
        long = sizes[at]
        first = split.offsets.to_numpy() - split.offsets[0].as_py()
        for k in np.flatnonzero(pc.binary_length(texts).to_numpy() == 0):
            long[first[k]:first[k + 1]] = 0
        ends = np.cumsum(np.append(0, long))
        out = flat[np.repeat(starts[at] - ends[:-1], long) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(pa.array(ends[first].astype(np.int32)), pa.array(out))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the leading space that encoding adds."""
        text = b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(2)
def codec(path: str) -> PieceCodec:
    """One codec per file and Python worker, so that later tasks know its words."""
    return PieceCodec(path)


def round_trip(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, decoded) for each row of ``docs``: the text's piece ids, and the text that they decode to.

    A null or empty text has no ids and decodes to an empty text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = codec(model)
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
            start = 0
            while start < len(ends):
                stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + SLICE_BYTES, "right")))
                ids = codes.encode(batch.column("text")[start:stop])
                flat, at = ids.values.to_numpy(), ids.offsets.to_numpy()
                yield pa.RecordBatch.from_arrays([batch.column("id")[start:stop], ids, pa.array(
                    [codes.decode(flat[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.string())],
                    ["id", "ids", "decoded"])
                start = stop

    return rows.mapInArrow(coded, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, decoded string"
                           ).withColumnRenamed("id", id_col)


def coded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every stored document's piece ids and of the text decoded from them."""
    return round_trip(read_table(spark, data_dir, "documents"), model_path()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
