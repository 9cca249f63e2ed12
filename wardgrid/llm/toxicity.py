"""Toxicity scores from FTRL-proximal logistic regression.

A document is the set of its hashed words, word pairs and pairs that skip one
word.  Training keeps one learning rate per coordinate, and the L1 term sets
most weights to exactly zero, so the model that tasks receive is small.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled import encoded_examples, held_out, training_rows
from .storage import free_name, quoted
from .words import Words, map_batches, text_blocks

BITS = 22
PAIR, SKIP = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * np.uint64(0x8EBC6AF09C88C6E3)) >> np.uint64(64 - BITS)).astype(np.uint32)


def features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """(text of each feature, bucket) for words, word pairs and skip pairs."""
    h, text = words.hashes, words.texts()
    out = [(text, _buckets(h))]
    for gap, salt in ((1, PAIR), (2, SKIP)):
        same = text[:-gap] == text[gap:]
        out.append((text[gap:][same], _buckets((h[:-gap] * salt + h[gap:])[same])))
    return out


@dataclass
class FtrlModel:
    """Sparse logistic weights; ``alpha``, ``beta``, ``l1`` and ``l2`` as in the FTRL-proximal update."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    bias: float = 0.0
    buckets: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))

    def fit(self, examples: list[tuple[np.ndarray, int]], epochs: int = 6, seed: int = 7) -> FtrlModel:
        """One pass of updates per epoch, in a seeded order.  No examples leave all weights zero."""
        z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
        bias_z = bias_n = 0.0
        order = np.random.default_rng(seed)
        for _ in range(epochs):
            for i in order.permutation(len(examples)):
                at, label = examples[i]
                zi, ni = z[at], n[at]
                root = np.sqrt(ni)
                w = np.where(np.abs(zi) <= self.l1, 0.0,
                             (np.sign(zi) * self.l1 - zi) / ((self.beta + root) / self.alpha + self.l2))
                bias = -bias_z / ((self.beta + bias_n ** 0.5) / self.alpha)
                g = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -35, 35))) - label
                z[at] = zi + g - (np.sqrt(ni + g * g) - root) / self.alpha * w
                n[at] = ni + g * g
                bias_z += g - ((bias_n + g * g) ** 0.5 - bias_n ** 0.5) / self.alpha * bias
                bias_n += g * g
        w = np.where(np.abs(z) <= self.l1, 0.0,
                     (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))
        self.buckets = np.flatnonzero(w).astype(np.uint32)
        self.weights = w[self.buckets].astype(np.float32)
        self.bias = float(-bias_z / ((self.beta + bias_n ** 0.5) / self.alpha))
        return self

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of toxicity of each text; every feature counts once per text."""
        used = np.zeros(1 << BITS, bool)
        used[self.buckets] = True
        out = np.full(len(column), self.bias)
        for first, _, data, offsets in text_blocks(column):
            found = [(text[keep], bucket[keep]) for text, bucket in features(Words(data, offsets))
                     for keep in [used[bucket]]]
            key = np.unique(np.concatenate([t.astype(np.int64) << BITS | b for t, b in found]))
            at = np.searchsorted(self.buckets, (key & ((1 << BITS) - 1)).astype(np.uint32))
            np.add.at(out, first + (key >> BITS), self.weights[at].astype(float) if len(at) else 0.0)
        return 1 / (1 + np.exp(-np.clip(out, -35, 35)))


def train(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1,
          max_rows: int = 12_000, max_bytes: int = 160_000_000, **settings) -> FtrlModel:
    """Fit on at most ``max_rows`` labelled documents outside fold ``fold``.

    Tasks reduce the texts to feature sets; only those sets reach the driver,
    and at most ``max_bytes`` of them.
    """
    def encode(batch: pa.RecordBatch) -> dict:
        sets = []
        for _, _, data, offsets in text_blocks(batch.column("text")):
            parts = features(Words(data, offsets))
            key = np.unique(np.concatenate([t.astype(np.int64) << BITS | b for t, b in parts]))
            cuts = np.searchsorted(key >> BITS, np.arange(1, len(offsets) - 1))
            sets += [x.tobytes() for x in np.split((key & ((1 << BITS) - 1)).astype(np.uint32), cuts)]
        return {"features": pa.array(sets, pa.binary())}

    sample = training_rows(docs, labels, "toxic", folds, fold, max_rows)
    examples = [(np.frombuffer(x.as_buffer(), np.uint32), y.as_py()) for x, y in encoded_examples(sample, encode, ("features",), max_bytes)]
    return FtrlModel(**settings).fit(examples)


def score_toxicity(docs: DataFrame, model: FtrlModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``; a null or empty text gets the model's base rate."""
    at = docs.columns.index(text)
    return map_batches(docs, lambda batch: {score: pa.array(model.score(batch.column(at)))}, f"`{score}` double")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
    score = free_name(docs, "toxicity")
    scored = score_toxicity(docs, train(docs, labels), score=score)
    return scored.where(quoted(score) < threshold).select(*[quoted(c) for c in docs.columns])


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.7,
                    folds: int = 3, fold: int = 1) -> DataFrame:
    """doc_id, held_out, score and predicted of every document."""
    model = train(docs, labels, folds, fold)
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
