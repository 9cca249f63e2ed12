"""Benchmark passages in training documents, found through suffix arrays.

Each task sorts the suffixes of its shard of documents, word by word, and
binary-searches every suffix of every test item in that order.  A suffix of
the shard can only take part in a match within a run of words that all occur
in the test items, so shorter runs are left out of the array before sorting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import free_name, quoted, staged
from .words import Words, map_batches, text_blocks


@dataclass
class TestItems:
    """Words of the test items as numbers from 1, with one 0 after each item."""

    ids: list[str | None]
    codes: np.ndarray
    item: np.ndarray  # the item of each position
    window: np.ndarray  # words a match needs from each position; 0 where no window starts
    hashes: np.ndarray  # of the vocabulary, sorted
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list, window: int) -> TestItems:
        data, offsets = _joined(texts)
        words = Words(data, offsets)
        hashes, first, code = np.unique(words.hashes, return_index=True, return_inverse=True)
        sizes = np.diff(words.rows)
        codes = np.zeros(len(words) + len(sizes), np.int64)
        item = np.repeat(np.arange(len(sizes)), sizes + 1)
        place = np.arange(len(words)) + words.texts()
        codes[place] = code + 1
        left = np.repeat(np.cumsum(sizes + 1), sizes + 1) - 1 - np.arange(len(codes))  # words to the item's end
        need = np.minimum(sizes, window)[item]
        return cls([None if i is None else str(i) for i in ids], codes, item,
                   np.where((left >= need) & (codes > 0), need, 0), hashes, words.starts[first], words.ends[first], data)


def _joined(texts: list) -> tuple[np.ndarray, np.ndarray]:
    blocks = list(text_blocks(pa.array(texts, pa.string()), 1 << 62))
    return (blocks[0][2], blocks[0][3]) if blocks else (np.zeros(0, np.uint8), np.zeros(1, np.int64))


def item_blocks(items: DataFrame, max_bytes: int, window: int) -> Iterator[TestItems]:
    """Test items in blocks of about ``max_bytes``; one empty block if there are none."""
    ids, texts, size, first = [], [], 0, True
    for row in items.select("item_id", "text").orderBy("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len((row.text or "").encode())
        if size >= max_bytes:
            yield TestItems.of(ids, texts, window)
            ids, texts, size, first = [], [], 0, False
    if ids or first:
        yield TestItems.of(ids, texts, window)


def same_words(words: Words, at: np.ndarray, items: TestItems, code: np.ndarray) -> np.ndarray:
    """Whether the words at ``at`` are, byte for byte, the vocabulary's words ``code``."""
    size = words.ends[at] - words.starts[at]
    same = size == items.ends[code] - items.starts[code]
    if len(at):
        shift = np.concatenate([[0], np.cumsum(size)[:-1]])
        step = np.arange(size.sum()) - np.repeat(shift, size)
        left = words.data[np.repeat(words.starts[at], size) + step]
        there = np.minimum(np.repeat(items.starts[code], size) + step, len(items.data) - 1)
        same &= np.logical_and.reduceat(left == items.data[there], shift)
    return same


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``depth`` codes or more, by prefix doubling."""
    rank, width = codes, 1
    while width < depth:
        ahead = np.zeros_like(rank)
        ahead[:-width] = rank[width:] + 1
        _, rank = np.unique(rank * (int(ahead.max(initial=0)) + 1) + ahead, return_inverse=True)
        width *= 2
    return np.argsort(rank, kind="stable")


def search(codes: np.ndarray, order: np.ndarray, items: TestItems) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Narrow every test suffix's range of ``order`` word by word: (depth, suffix, low, high)."""
    query = np.flatnonzero(items.codes)
    low, high = np.zeros(len(query), np.int64), np.full(len(query), len(order))
    padded, depth = np.append(codes, np.zeros(1, np.int64)), 0

    def bound(low, high, value, after: bool):
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            here = padded[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(codes))]
            right = open_ & ((here <= value) if after else (here < value))
            low = np.where(right, middle + 1, low)
            high = np.where(open_ & ~right, middle, high)
        return low

    while len(query):
        value = items.codes[np.minimum(query + depth, len(items.codes) - 1)]
        low, high = bound(low, high, value, False), bound(low, high, value, True)
        keep = (low < high) & (value > 0)
        query, low, high = query[keep], low[keep], high[keep]
        depth += 1
        yield depth, query, low, high


def find_in_block(words: Words, items: TestItems) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hit, text, item, longest): hit words, and each text's items with its longest verbatim match in words."""
    hit, none = np.zeros(len(words), bool), np.zeros(0, np.int64)
    windows = items.window[items.window > 0]
    if not len(words) or not len(windows):
        return hit, none, none, none
    code = np.minimum(np.searchsorted(items.hashes, words.hashes), len(items.hashes) - 1)
    known = items.hashes[code] == words.hashes
    at = np.flatnonzero(known)
    known[at] = same_words(words, at, items, code[at])
    text = words.texts()
    fresh = np.ones(len(words), bool)  # a run of known words starts here
    fresh[1:] = (text[1:] != text[:-1]) | ~known[:-1] | ~known[1:]
    run = np.cumsum(fresh) - 1
    at = np.flatnonzero(known & (np.bincount(run)[run] >= windows.min()))
    if not len(at):
        return hit, none, none, none
    place = np.arange(len(at)) + np.cumsum(fresh[at]) - 1  # one 0 between runs
    codes, word = np.zeros(place[-1] + 2, np.int64), np.zeros(place[-1] + 2, np.int64)
    codes[place], word[place] = code[at] + 1, at
    order = suffix_array(codes, int(np.bincount(items.item).max()))
    span, found = np.zeros(len(words) + 1, np.int64), []
    for depth, query, low, high in search(codes, order, items):
        need = items.window[query]
        for wanted, full in ((need == depth, True), ((need > 0) & (need < depth), False)):
            size = (high - low)[wanted]
            step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            start = word[order[np.repeat(low[wanted], size) + step]]
            if full:  # a whole window; longer matches are covered by their own windows
                np.add.at(span, start, 1)
                np.add.at(span, start + depth, -1)
            key = np.unique(text[start] * len(items.ids) + np.repeat(items.item[query[wanted]], size))
            found.append((key, np.full(len(key), depth)))
    key, depth = (np.concatenate(x) for x in zip(*found))
    keys, where = np.unique(key, return_inverse=True)
    longest = np.zeros(len(keys), np.int64)
    np.maximum.at(longest, where, depth)
    return np.cumsum(span[:-1]) > 0, keys // len(items.ids), keys % len(items.ids), longest


OVERLAP = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
    ("matches", pa.list_(pa.struct([("item_id", pa.string()), ("longest", pa.int64())])))])
OVERLAP_DDL = ("struct<n_words:bigint,spans:array<struct<first:bigint,end:bigint>>,"
               "matches:array<struct<item_id:string,longest:bigint>>>")


def overlaps(column: pa.Array, items: TestItems, before: pa.Array | None = None) -> pa.Array:
    """The overlap of each text with ``items``, joined with what an earlier pass found."""
    rows = []
    for first, stop, data, offsets in text_blocks(column):
        words = Words(data, offsets)
        hit, texts, item, longest = find_in_block(words, items)
        matches: dict[int, list] = {}
        for t, i, n in zip(texts.tolist(), item.tolist(), longest.tolist()):
            matches.setdefault(t, []).append({"item_id": items.ids[i], "longest": n})
        for i in range(stop - first):
            mine = hit[words.rows[i]:words.rows[i + 1]]
            found = matches.get(i, [])
            if before is not None:
                old = before[first + i].as_py()
                for span in old["spans"]:
                    mine[span["first"]:span["end"]] = True
                found = old["matches"] + found
            edge = np.flatnonzero(np.diff(mine.astype(np.int8), prepend=0, append=0)).tolist() if len(mine) else []
            rows.append({"n_words": len(mine), "matches": found,
                         "spans": [{"first": a, "end": b} for a, b in zip(edge[::2], edge[1::2])]})
    return pa.array(rows, OVERLAP)


def mark_overlaps(docs: DataFrame, items: DataFrame, into: str, window: int = 10, text: str = "text",
                  block_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` with a struct column ``into``: where its words repeat test items.

    ``n_words``; ``spans``, the hit words as ranges [first, end) of word
    numbers; ``matches``, each test item with the length of its longest
    verbatim match.  A word is hit if it lies in an occurrence of ``window``
    consecutive words of an item, or of a whole shorter item.  Null and empty
    texts have no words.  Test items beyond ``block_bytes`` take further
    passes over the documents, so no task holds more of them at once.
    """
    at, old = docs.columns.index(text), len(docs.columns)
    marked = docs
    for number, block in enumerate(item_blocks(items, block_bytes, window)):
        def run(batch: pa.RecordBatch, block=block, later=number > 0) -> dict:
            return {into: overlaps(batch.column(at), block, batch.column(old) if later else None)}

        if number:
            earlier = staged(marked, "overlaps")
            marked = earlier.withColumnRenamed(into, free_name(earlier, "earlier"))
        marked = map_batches(marked, run, f"`{into}` {OVERLAP_DDL}").select(*[quoted(c) for c in (*docs.columns, into)])
    return marked


def without_benchmark(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that repeat no window of a test item, with their columns unchanged."""
    into = free_name(docs, "overlap")
    marked = mark_overlaps(docs, items, into, window)
    return marked.where(F.size(quoted(into)["spans"]) == 0).select(*[quoted(c) for c in docs.columns])


def overlap_report(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: its words, hit words and the test items found in it.

    Test items that share an id count once; one without id still marks words
    but is not listed.  ``longest_match`` is the longest verbatim match in
    words, 0 if none reaches a window.
    """
    found = F.array_sort(F.array_distinct(F.filter("overlap.matches.item_id", lambda i: i.isNotNull())))
    words = F.aggregate("overlap.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return (mark_overlaps(docs.select("doc_id", "text"), items, "overlap", window)
            .select("doc_id", F.col("overlap.n_words").alias("n_words"), words.alias("n_hit"),
                    F.size(found).cast("long").alias("n_items"),
                    F.sha2(F.array_join(found, ",").cast("binary"), 256).alias("items_sha256"),
                    (words > 0).alias("contaminated"),
                    F.coalesce(F.array_max("overlap.matches.longest"), F.lit(0)).cast("long").alias("longest_match")))
