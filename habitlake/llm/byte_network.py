"""Quality classifier: a small byte-level convolutional network in numpy.

A text is read as UTF-8 bytes in overlapping chunks that cover all of it. Learned filters slide over each chunk
and are max-pooled; a hidden layer reads the pooled values, its activations are max-pooled over the chunks, and one
logistic unit turns them into the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.llm.staging import read_table

CHUNK = 512
STRIDE = 4
REACH = 8
STEP = CHUNK - REACH
EMBEDDING = 8
FILTERS = 32
HIDDEN = 12
TRAINING_ROWS = 6_000
EPOCHS = 8
KEEP_AT = 0.7
BLOCK = 128

#: Fixed random codes of the 256 byte values; 0 pads and is silent.
CODES = np.random.default_rng(7).normal(0, 1, (256, EMBEDDING)).astype(np.float32)
CODES[0] = 0


@dataclass
class Network:
    """Filters over ``REACH`` bytes, the hidden layer and the output unit."""

    filters: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 11) -> Network:
        draw = np.random.default_rng(seed)
        scaled = lambda *shape: (draw.normal(0, 1, shape) / np.sqrt(shape[0])).astype(np.float32)
        return cls(scaled(REACH * EMBEDDING, FILTERS), np.zeros(FILTERS, np.float32), scaled(FILTERS + 1, HIDDEN),
                   np.zeros(HIDDEN, np.float32), scaled(HIDDEN), np.zeros(1, np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.hidden, self.hidden_bias, self.out, self.out_bias]

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Filter responses (chunk, place, filter) of byte chunks (chunk, CHUNK), before the bias."""
        groups = CODES[chunks].reshape(len(chunks), CHUNK // STRIDE, STRIDE * EMBEDDING)
        first, second = np.split(self.filters, 2)
        return (groups @ first)[:, :-1] + (groups @ second)[:, 1:]

    def summary(self, chunks: np.ndarray, most: np.ndarray) -> np.ndarray:
        """What the hidden layer reads: each filter's pooled response, and how much of the chunk is text."""
        return np.column_stack([np.maximum(most + self.bias, 0), (chunks != 0).mean(1, dtype=np.float32) * 4])

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        """The hidden activations of each chunk, computed in blocks that stay in the cache."""
        out = np.empty((len(chunks), HIDDEN), np.float32)
        for k in range(0, len(chunks), BLOCK):
            best = self.summary(chunks[k:k + BLOCK], self.responses(chunks[k:k + BLOCK]).max(1))
            out[k:k + BLOCK] = np.maximum(best @ self.hidden + self.hidden_bias, 0)
        return out

    def scores(self, chunks: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One probability per text; ``first`` has the position of each text's first chunk."""
        if not len(first):
            return np.empty(0)
        best = np.maximum.reduceat(self.pooled(chunks), first, axis=0)
        return 1 / (1 + np.exp(-np.clip((best @ self.out + self.out_bias).astype(np.float64), -30, 30)))


def chunked(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks that cover every byte of every text, and where each text's chunks begin.

    Neighbouring chunks share ``REACH`` bytes, so no filter misses a place. An empty text is one silent chunk.
    """
    counts = np.array([max(1, -(-(len(t) - REACH) // STEP)) for t in texts], np.int64)
    first = np.concatenate([[0], np.cumsum(counts)])
    chunks = np.zeros((first[-1], CHUNK), np.uint8)
    for text, n, at in zip(texts, counts, first, strict=False):
        padded = np.zeros(n * STEP + REACH, np.uint8)
        padded[:len(text)] = np.frombuffer(text, np.uint8)
        chunks[at:at + n] = np.lib.stride_tricks.as_strided(padded, (n, CHUNK), (STEP, 1))
    return chunks, first[:-1]


def _winners(net: Network, chunks: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chunks that have the largest activation of some hidden unit in their text, and where each text's begin.

    Only they get a gradient, so a text of any length is learned from whole at the cost of a few chunks.
    """
    hidden = net.pooled(chunks)
    owner = np.repeat(np.arange(len(first)), np.diff([*first, len(chunks)]))
    won = ((hidden == np.maximum.reduceat(hidden, first, axis=0)[owner]) & (hidden > 0)).any(1)
    won[first] = True
    return chunks[won], np.searchsorted(owner[won], np.arange(len(first)))


def _gradients(net: Network, chunks: np.ndarray, first: np.ndarray, good: np.ndarray, weight: np.ndarray
               ) -> list[np.ndarray]:
    """Gradients of the weighted logistic loss; only the places that won a maximum get one."""
    places = net.responses(chunks)
    won = places.argmax(1)
    best = net.summary(chunks, np.take_along_axis(places, won[:, None], 1)[:, 0])
    hidden_raw = best @ net.hidden + net.hidden_bias
    hidden = np.maximum(hidden_raw, 0)
    owner = np.repeat(np.arange(len(first)), np.diff([*first, len(chunks)]))
    top = np.maximum.reduceat(hidden, first, axis=0)
    off = (1 / (1 + np.exp(-np.clip(top @ net.out + net.out_bias, -30, 30))) - good) * weight
    winner = (hidden == top[owner]) & (hidden_raw > 0)
    d_hidden = winner * (off[:, None] * net.out)[owner]
    d_best = ((d_hidden @ net.hidden.T) * (best > 0))[:, :FILTERS]
    bytes_at = (won * STRIDE)[:, :, None] + np.arange(REACH)
    seen = CODES[chunks[np.arange(len(chunks))[:, None, None], bytes_at]].reshape(len(chunks), FILTERS, -1)
    return [np.einsum("cf,cfk->kf", d_best, seen), d_best.sum(0), best.T @ d_hidden, d_hidden.sum(0), top.T @ off,
            off.sum(keepdims=True)]


def train(texts: list[bytes], good: np.ndarray, epochs: int = EPOCHS, seed: int = 3) -> Network:
    """Fit the network with Adam on small batches. Losing a good text weighs twice as much as keeping a bad one."""
    net, draw = Network.fresh(), np.random.default_rng(seed)
    if not len(texts):
        return net
    good = np.asarray(good, np.float32)
    share = good.mean()
    weight = np.where(good == 1, 1 / max(share, 1e-3), 0.5 / max(1 - share, 1e-3)).astype(np.float32)
    means = [[np.zeros_like(p), np.zeros_like(p)] for p in net.parts()]
    steps = max(epochs, -(-1500 // -(-len(texts) // 32)))
    total, t = steps * -(-len(texts) // 32), 0
    for _ in range(steps):
        order = draw.permutation(len(texts))
        for k in range(0, len(order), 32):
            some = order[k:k + 32]
            t += 1
            rate = 0.004 * (1 - t / (total + 1))
            for p, g, m in zip(net.parts(), _gradients(net, *_winners(net, *chunked([texts[i] for i in some])), good[some], weight[some]),
                               means, strict=True):
                g = g / len(some)
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.01 * (g * g - m[1])
                p -= (rate * (m[0] / (1 - 0.9**t)) / (np.sqrt(m[1] / (1 - 0.99**t)) + 1e-7)).astype(np.float32)
    return net


def held_out():
    """Whether a document's label is kept from training: the crc32 of its id as text, modulo 4, is 2."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learned_network(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Network:
    """Fit a network on at most ``max_rows`` labelled documents that are not held out.

    They are those with the smallest hashes of their ids: a random but repeatable choice. Half of the places, as
    far as there are enough, go to each label. The fit sees their whole texts.
    """
    known = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.max("quality").alias("quality")).withColumn("h", F.xxhash64("doc_id")))
    each = [known.filter(F.col("quality") == q).orderBy("h", "doc_id").limit(max_rows // 2) for q in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(each[0].unionByName(each[1])), "doc_id").select(
        "h", "doc_id", "quality", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text")).toArrow().sort_by([("h", "ascending"), ("doc_id", "ascending")])
    return train([bytes(t) for t in rows["text"].to_pylist()], rows["quality"].to_numpy())


def score(docs: DataFrame, net: Network, text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the input row as struct ``row``, and ``score``, the probability that it is good.

    Null texts count as empty; empty texts get the score of silence. No row is dropped.
    """
    rows = docs.select(F.struct("*").alias("row"), F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("text"))
    schema = rows.select("row", F.lit(0.0).alias("score")).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            out = np.empty(len(texts))
            start, sizes = 0, pa.compute.binary_length(texts).to_numpy()
            while start < len(texts):  # so many texts at once that their chunks take a few MB; one text at least
                stop = start + max(1, int(np.searchsorted(np.cumsum(sizes[start:]), 4_000_000)))
                out[start:stop] = net.scores(*chunked([t.as_buffer() for t in texts[start:stop]]))
                start = stop
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out)], ["row", "score"])

    return rows.mapInArrow(scored, schema)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that score ``KEEP_AT`` or more, with their own columns only."""
    net = learned_network(docs, read_table(spark, data_dir, "labels"))
    return score(docs, net).filter(F.col("score") >= KEEP_AT).select("row.*")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of every stored document, and whether its label was kept from training."""
    docs = read_table(spark, data_dir, "documents")
    net = learned_network(docs, read_table(spark, data_dir, "labels"))
    return score(docs.select("doc_id", "text"), net).select(
        "row.doc_id", "score").select("doc_id", held_out().alias("held_out"), "score",
                                      (F.col("score") >= KEEP_AT).cast("int").alias("predicted"))
