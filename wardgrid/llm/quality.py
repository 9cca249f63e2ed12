"""Quality scores from learned subword embeddings.

Every word, every pair of neighbouring words and every run of three and of
four characters (UTF-8 bytes) has a vector, found by hashing.  A document is
the mean of its vectors, and a softmax over it gives the classes.  Pairs hash
by the difference of their words, so any word that repeats itself falls into
one bucket: repetition is learnt even for words never seen before.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled import encoded_examples, held_out, training_rows
from .words import Words, map_batches, text_blocks

BITS = 17
RUNS = (3, 4)
RUN_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def buckets(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(buckets, first, end): for each kind of feature, its buckets and each text's range of them."""
    words = Words(data, offsets)
    shift, spread = np.uint64(64 - BITS), np.uint64(0x8EBC6AF09C88C6E3)
    rows = words.rows
    pairs = (words.hashes[1:] - words.hashes[:-1] + np.uint64(1)) * spread >> shift
    out = [((words.hashes * spread >> shift).astype(np.uint32), rows[:-1], rows[1:]),
           (pairs.astype(np.uint32), *np.minimum((rows[:-1], np.maximum(rows[1:] - 1, rows[:-1])), len(pairs)))]
    wide = data.astype(np.uint32)
    for n in RUNS:
        size = max(0, len(wide) - n + 1)
        h = np.full(size, n, np.uint32)
        for k in range(n):
            h += wide[k:k + size] * RUN_FACTORS[k]
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        h >>= np.uint32(32 - BITS)
        out.append((h, np.minimum(offsets[:-1], size), np.minimum(np.maximum(offsets[1:] - n + 1, offsets[:-1]), size)))
    return out


@dataclass
class SubwordModel:
    """Vectors of ``dim`` numbers for each bucket and a two-class softmax layer."""

    dim: int = 8
    rate: float = 0.5
    epochs: int = 5
    effect: np.ndarray = field(default_factory=lambda: np.zeros(1 << BITS, np.float32))
    bias: float = 0.0

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 11) -> SubwordModel:
        """Stochastic gradient descent over (buckets, shares of the document, label)."""
        order = np.random.default_rng(seed)
        vectors = order.uniform(-1 / self.dim, 1 / self.dim, (1 << BITS, self.dim)).astype(np.float32)
        layer, bias = np.zeros((2, self.dim), np.float32), np.zeros(2, np.float32)
        steps, done = max(1, self.epochs * len(examples)), 0
        for _ in range(self.epochs):
            for i in order.permutation(len(examples)):
                at, share, label = examples[i]
                rate = self.rate * (1 - done / steps)
                done += 1
                mean = share @ vectors[at]
                scores = layer @ mean + bias
                error = np.exp(scores - scores.max())
                error /= error.sum()
                error[label] -= 1
                back = error @ layer
                layer -= rate * np.outer(error, mean)
                bias -= rate * error
                # Shares are small; scaling by their largest keeps the step of each vector useful.
                vectors[at] -= (rate * share / share.max(initial=1e-9))[:, None] * back
        # Only the difference of the classes matters: one number a bucket.
        self.effect = (vectors @ (layer[1] - layer[0])).astype(np.float32)
        self.bias = float(bias[1] - bias[0])
        return self

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of class 1 for each text; a text without features gets the bias alone."""
        out = np.zeros(len(column))
        for first, stop, data, offsets in text_blocks(column):
            total, count = np.zeros(stop - first), np.zeros(stop - first)
            for at, begin, end in buckets(data, offsets):
                running = np.zeros(len(at) + 1)
                np.cumsum(self.effect[at], out=running[1:], dtype=np.float64)
                total += running[end] - running[begin]
                count += end - begin
            out[first:stop] = total / np.maximum(count, 1)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -35, 35)))


def train(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0,
          max_rows: int = 6_000, max_bytes: int = 160_000_000, **settings) -> SubwordModel:
    """Fit on at most ``max_rows`` labelled documents outside fold ``fold``.

    Tasks reduce each text to its buckets and their shares; only those reach
    the driver, and at most ``max_bytes`` of them.
    """
    def encode(batch: pa.RecordBatch) -> dict:
        ids, shares = [], []
        for first, stop, data, offsets in text_blocks(batch.column("text")):
            parts = buckets(data, offsets)
            for i in range(stop - first):
                at, count = np.unique(np.concatenate([b[x[i]:y[i]] for b, x, y in parts]), return_counts=True)
                ids.append(at.astype(np.uint32).tobytes())
                shares.append((count / max(1, count.sum())).astype(np.float32).tobytes())
        return {"ids": pa.array(ids, pa.binary()), "shares": pa.array(shares, pa.binary())}

    sample = training_rows(docs, labels, "quality", folds, fold, max_rows)
    examples = [(np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(s.as_buffer(), np.float32), y.as_py())
                for a, s, y in encoded_examples(sample, encode, ("ids", "shares"), max_bytes)]
    return SubwordModel(**settings).fit(examples)


def score_quality(docs: DataFrame, model: SubwordModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``, the probability that a whole text is of good quality."""
    at = docs.columns.index(text)
    return map_batches(docs, lambda batch: {score: pa.array(model.score(batch.column(at)))}, f"`{score}` double")


def quality_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                   folds: int = 5, fold: int = 0) -> DataFrame:
    """doc_id, held_out, score and predicted of every document; null and empty texts included."""
    model = train(docs, labels, folds, fold)
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
