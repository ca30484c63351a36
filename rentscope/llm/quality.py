"""Quality classifier: a small convolutional network over the bytes of a text.

Learned filters slide over the text.  In each of many overlapping chunks,
which together cover the whole document, every filter keeps its strongest
response; the means of these over the chunks are weighed into one probability.
Network and training are plain numpy.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType

from rentscope.llm.corpus import read_table

EMBEDDING, WIDTH, STRIDE, FILTERS = 8, 8, 2, 32
# A chunk is two blocks; the next one starts a block later.
BLOCK = 512
BLOCKS_AT_ONCE = 256
CHUNK = 2 * BLOCK + WIDTH - STRIDE
# Training: documents per label, chunks of each that are sent to the driver and that one pass looks at, and passes.
SAMPLE_PER_LABEL = 1500
CHUNKS_SENT = 24
CHUNKS = 6
PASSES = 8
MINIBATCH = 32
RATE = 0.01


@dataclass
class Network:
    embedding: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> Network:
        normal = lambda scale, *shape: (scale * rng.standard_normal(shape)).astype(np.float32)
        return cls(normal(0.5, 256, EMBEDDING), normal(0.2, WIDTH * EMBEDDING, FILTERS), normal(0.1, FILTERS),
                   normal(0.1, FILTERS), np.zeros(1, np.float32))

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Responses of all filters, for rows of bytes: (rows, places, filters)."""
        windows = np.lib.stride_tricks.sliding_window_view(data, WIDTH, axis=1)[:, ::STRIDE]
        return self.embedding[windows].reshape(*windows.shape[:2], -1) @ self.filters + self.offsets

    def score(self, text: str | None) -> float:
        """Probability of good quality; that of a single empty chunk for null and empty texts."""
        data = np.frombuffer((text or "").encode(), np.uint8)
        blocks = max(2, -(-len(data) // BLOCK))
        padded = np.zeros(blocks * BLOCK + WIDTH, np.uint8)
        padded[:len(data)] = data
        rows = np.lib.stride_tricks.sliding_window_view(padded, BLOCK + WIDTH - STRIDE)[::BLOCK]
        peaks = np.concatenate([self.responses(rows[i:i + BLOCKS_AT_ONCE]).max(1)
                                for i in range(0, blocks, BLOCKS_AT_ONCE)])
        chunks = np.maximum(np.maximum(peaks[:-1], peaks[1:]), 0)
        return float(1 / (1 + np.exp(-(chunks.mean(0, dtype=np.float64) @ self.weights + self.bias[0]))))

    def gradients(self, data: np.ndarray, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the log loss, for (documents, chunks, bytes); ``chunks`` marks the chunks that each document has."""
        flat = data.reshape(-1, data.shape[-1])
        responses = self.responses(flat)
        places = responses.argmax(1)
        peaks = np.take_along_axis(responses, places[:, None], 1)[:, 0].reshape(*chunks.shape, -1)
        share = (chunks / chunks.sum(1, keepdims=True))[..., None].astype(np.float32)
        pooled = (np.maximum(peaks, 0) * share).sum(1)
        error = (1 / (1 + np.exp(-(pooled @ self.weights + self.bias))) - labels).astype(np.float32) / len(labels)
        # Only the strongest place of each filter in each chunk passes the error on.
        back = (error[:, None, None] * share * self.weights * (peaks > 0)).reshape(len(flat), -1)
        seen = flat[np.arange(len(flat))[:, None, None], (places * STRIDE)[..., None] + np.arange(WIDTH)]
        inputs = self.embedding[seen].reshape(*places.shape, -1)
        embedding = np.zeros_like(self.embedding)
        np.add.at(embedding, seen, (back[..., None] * self.filters.T).reshape(*seen.shape, EMBEDDING))
        return [embedding, np.einsum("cf,cfi->if", back, inputs), back.sum(0), error @ pooled, error.sum(keepdims=True)]

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.offsets, self.weights, self.bias]


def training_chunks(text: str) -> list[bytes]:
    """The chunks of a text, or ``CHUNKS_SENT`` of them picked by a hash of the text: so a long one takes no more room."""
    data = text.encode()
    starts = np.arange(max(1, -(-len(data) // BLOCK) - 1)) * BLOCK
    if len(starts) > CHUNKS_SENT:
        starts = np.random.default_rng(zlib.crc32(data)).choice(starts, CHUNKS_SENT, replace=False)
    return [data[i:i + CHUNK] for i in starts]


def _some_chunks(chunks: list[bytes], rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    picked = rng.permutation(len(chunks))[:CHUNKS]
    rows = np.zeros((CHUNKS, CHUNK), np.uint8)
    for row, i in zip(rows, picked):
        row[:len(chunks[i])] = np.frombuffer(chunks[i], np.uint8)
    return rows, np.arange(CHUNKS) < len(picked)


def train(documents: list[list[bytes]], labels: list[int], good_share: float, seed: int = 0) -> Network:
    """Fit a network to the documents' chunks by Adam.

    ``good_share`` is the share of label 1 among all documents, not in this sample.
    """
    rng = np.random.default_rng(seed)
    network, targets = Network.random(rng), np.array(labels, np.float32)
    means, squares = ([np.zeros_like(p) for p in network.parameters()] for _ in range(2))
    steps = 0
    for done in range(PASSES):
        order = rng.permutation(len(documents))
        for i in range(0, len(order), MINIBATCH):
            rows, chunks = map(np.stack, zip(*[_some_chunks(documents[k], rng) for k in order[i:i + MINIBATCH]]))
            steps += 1
            rate = RATE * (1 - done / PASSES) * np.sqrt(1 - 0.999 ** steps) / (1 - 0.9 ** steps)
            for p, m, s, g in zip(network.parameters(), means, squares,
                                  network.gradients(rows, chunks, targets[order[i:i + MINIBATCH]])):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= (rate * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
    # The sample has its own shares of the labels; move the odds to those of all documents.
    sampled = np.clip(targets.mean() if len(targets) else 0.5, 0.01, 0.99)
    good_share = min(max(good_share, 0.01), 0.99)
    network.bias += np.float32(np.log(good_share / (1 - good_share)) - np.log(sampled / (1 - sampled)))
    return network


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Network:
    """Train on at most ``per_label`` documents of either label, picked by a hash of their ids.

    Rows without an id, text or label are left out.  Without any labelled document every score is a half or more.
    """
    known = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").distinct()
    count = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    picked = [known.filter(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
              for label in (0, 1)]

    @F.arrow_udf(ArrayType(BinaryType()))
    def chunks(texts: pa.Array) -> pa.Array:
        return pa.array([training_chunks(t.as_py()) for t in texts], pa.list_(pa.binary()))

    rows = (docs.filter("text IS NOT NULL").select("doc_id", "text").join(picked[0].union(picked[1]), "doc_id")
            .select("doc_id", "quality", chunks("text").alias("chunks"))
            .dropDuplicates(["doc_id", "quality"]).orderBy("doc_id", "quality").collect())
    return train([r["chunks"] for r in rows], [r["quality"] for r in rows],
                 count.get(1, 0) / sum(count.values()) if count else 0.5)


def quality_score(text: Column, network: Network) -> Column:
    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([network.score(t.as_py()) for t in texts], pa.float64())

    return score(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the documents, by id, is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    network = learn_quality(docs, labels.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), network).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
