"""Spelling variants of words: the frequent form each rare one most likely stands for.

Words one edit apart are found from the shorter or the earlier of two: every
edit of a word is tried against Bloom filters of the vocabulary, one for each
word length, which every task holds.  Only edits that pass are joined with the
vocabulary itself, which removes what the filters let through by mistake.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import bloom
from .storage import staged
from .words import BASE

LETTERS = [*range(ord("a"), ord("z") + 1), *range(ord("À"), ord("ÿ") + 1)]
RUN = re.compile("[A-Za-zÀ-ÿ]+")
HELD_WORDS = 200_000
EDITS_AT_ONCE = 1 << 21


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of all runs of letters in the whole texts, with A-Z lower-cased; nulls have none."""
    def run(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(RUN.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield listed(counts)
                    counts = Counter()
        yield listed(counts)

    def listed(counts):
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def weights(size: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(size, BASE, np.uint64))


def codes(words: list[str]) -> np.ndarray:
    """One row of code points for each of ``words``, which are equally long."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def marks(code: np.ndarray) -> np.ndarray:
    """A random-looking number for each code point; a word's hash sums them up, weighted by place."""
    return bloom.scrambled((code.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))


def by_length(words: list[str]) -> Iterator[tuple[int, list[str]]]:
    groups = defaultdict(list)
    for word in words:
        groups[len(word)].append(word)
    yield from groups.items()


def length_filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """A Bloom filter of the words of each length; together they are no larger than one may be."""
    count = {r["size"]: r["count"] for r in vocabulary.groupBy(F.length("word").alias("size")).count().collect()}
    share = min(1.0, bloom.MAX_BLOCKS * bloom.MEMBERS_PER_BLOCK / max(1, sum(count.values())))
    blocks = {size: max(1, int(n * share) // bloom.MEMBERS_PER_BLOCK) for size, n in count.items()}

    def run(batches):
        for batch in batches:
            for size, words in by_length(batch.column(0).to_pylist()):
                block, bits = bloom.slots((marks(codes(words)) * weights(size)).sum(1, dtype=np.uint64), blocks[size])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), size)), pa.array(block), pa.array(bits.view(np.int64))],
                                                 ["shard", "block", "bits"])

    return bloom.filled(vocabulary.select("word").mapInArrow(run, "shard bigint, block bigint, bits bigint"), blocks)


def possible_edits(words: list[str], filters: dict[int, np.ndarray]) -> Iterator[tuple[int, str]]:
    """(place in ``words``, edit) of each edit that the filters know; ``words`` are equally long.

    Edits leave out a letter or put a later one in its place, so of two words
    one edit apart just one finds the other.
    """
    code, size = codes(words), len(words[0])
    value, weight = marks(code), weights(size)
    parts = value * weight
    total = parts.sum(1, dtype=np.uint64)
    if size - 1 in filters:
        before = np.cumsum(parts, axis=1, dtype=np.uint64) - parts
        after = total[:, None] - before - parts
        hit = bloom.known(filters[size - 1], before + after * np.uint64(pow(BASE, -1, 1 << 64)))
        hit[:, 1:] &= code[:, 1:] != code[:, :-1]  # leaving out either of two equal neighbours is one edit
        for k, place in np.argwhere(hit).tolist():
            yield k, words[k][:place] + words[k][place + 1:]
    for letter in LETTERS:
        change = (marks(np.array([letter])) - value) * weight
        for k, place in np.argwhere(bloom.known(filters[size], total[:, None] + change) & (code < letter)).tolist():
            yield k, words[k][:place] + chr(letter) + words[k][place + 1:]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of ``vocabulary`` (word, n) one edit apart, each in both directions.

    An edit is one inserted, deleted or replaced letter.
    """
    filters = vocabulary.sparkSession.sparkContext.broadcast(length_filters(vocabulary))

    def run(batches):
        for batch in batches:
            counts = dict(zip(*(batch.column(c).to_pylist() for c in (0, 1))))
            for size, words in by_length(list(counts)):
                step = max(1, EDITS_AT_ONCE // size)
                for first in range(0, len(words), step):
                    some = words[first:first + step]
                    found = list(possible_edits(some, filters.value))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([some[k] for k, _ in found], pa.string()), pa.array([counts[some[k]] for k, _ in found], pa.int64()),
                         pa.array([edit for _, edit in found], pa.string())], ["word", "n", "near"])

    edits = vocabulary.select("word", "n").mapInArrow(run, "word string, n bigint, near string")
    pairs = staged(edits.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n"), "near-words")
    return pairs.unionByName(pairs.toDF("near", "near_n", "word", "n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """(word, root) of each row of ``forms`` (word, form): the word reached by following forms to the last.

    Each pass doubles the steps taken.  Forms must not run in circles.
    """
    steps = staged(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = staged(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        steps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return steps


def spelling_report(docs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word with enough letters and occurrences.

    ``form`` is the most frequent word one edit away (of equals the first in
    code-point order) if it occurs at least ``ratio`` times as often, else null.
    ``root`` follows forms to the last and is the word itself without a form.
    Null and empty texts have no words.
    """
    vocabulary = staged(word_counts(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = staged(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(-F.col("best.order") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.order")).alias("form_n"))).alias("to")), "near-counts")
    roots = with_roots(known.where("to is not null").select("word", "to.form"))
    return known.join(roots, "word", "left").select("word", "to.form", F.coalesce("root", "word").alias("root"), "n", "n_near", "to.form_n")
