"""Passages that repeat themselves over and over, found on a grammar of the text.

A run is a longest stretch of words in which words one period apart are equal.
The words of many documents are numbered and compressed by Re-Pair: pairs of
symbols that occur most often become new symbols, round by round.  Each new
symbol stands for a phrase made of two parts; runs across the border of these
parts are computed once and copied to all places of the symbol.  What is left
of a document is joined in a balanced tree, so every run crosses some border.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import BASE, MIX

LEAST_WORDS = 6
LEAST_TIMES = 4
BLOCK_WORDS = 1 << 19
PAIR_CHUNK = 1 << 21
WORTHWHILE = 0.01
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1812433253)


class Prints:
    """Tells whether two stretches of numbers are equal, by hashes modulo two primes."""

    def __init__(self, numbers: np.ndarray):
        self.tables = []
        for prime, base in zip(PRIMES, BASES):
            power, size = np.ones(len(numbers) + 1, np.int64), 1
            while size < len(power):
                step = int(power[size - 1]) * base % prime
                power[size:2 * size] = power[:min(size, len(power) - size)] * step % prime
                size *= 2
            total = np.zeros(len(numbers) + 1, np.int64)
            np.cumsum((numbers + 1) * power[:-1] % prime, out=total[1:])
            self.tables.append((prime, power, total))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches from ``a`` and from ``b``, which comes later, agree."""
        same = np.ones(len(a), bool)
        for prime, power, total in self.tables:
            same &= (total[a + length] - total[a]) % prime * power[b - a] % prime == (total[b + length] - total[b]) % prime
        return same

    def common(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, ahead: bool) -> np.ndarray:
        """How many words from ``a`` and ``b`` on, or before them, are equal; ``limit`` at most."""
        known = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            step = 1 << bit
            fits = np.flatnonzero(known + step <= limit)
            shift = known[fits] if ahead else -known[fits] - step
            known[fits[self.equal(a[fits] + shift, b[fits] + shift, np.full(len(fits), step))]] += step
        return known


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item of groups of these sizes: its group and its place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def crossing_runs(numbers: np.ndarray, prints: Prints, start: np.ndarray, border: np.ndarray, stop: np.ndarray):
    """(phrase, start, stop, period) of runs across the borders of phrases, as far as they lie inside."""
    found = [np.zeros((4, 0), np.int64)]
    periods = (stop - start) // LEAST_TIMES
    begins = np.append(0, np.cumsum(periods))
    for chunk in range(0, int(begins[-1]), PAIR_CHUNK):
        flat = np.arange(chunk, min(chunk + PAIR_CHUNK, int(begins[-1])))
        phrase = np.searchsorted(begins, flat, "right") - 1
        q = flat - begins[phrase] + 1
        s, m, e = start[phrase], border[phrase], stop[phrase]
        half = np.maximum(-(-LEAST_WORDS // 2), LEAST_TIMES // 2 * q)  # one side of the border has as much of the run
        for side in (0, 1):
            first = np.where(side, m - half, m)
            fits = np.flatnonzero((first >= s) & (first + half <= e))
            fits = fits[numbers[first[fits]] == numbers[first[fits] + q[fits]]]
            fits = fits[prints.equal(first[fits], first[fits] + q[fits], half[fits] - q[fits])]
            a, p = first[fits], q[fits]
            low = a - prints.common(a, a + p, a - s[fits], False)
            high = a + p + prints.common(a, a + p, e[fits] - a - p, True)
            long_enough = high - low >= np.maximum(LEAST_WORDS, LEAST_TIMES * p)
            found.append(np.stack([phrase[fits], low, high, p])[:, long_enough])
    runs = np.concatenate(found, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    # A stretch is found with multiples of its period too; the smallest counts.
    return runs[:, np.append(True, (runs[:3, 1:] != runs[:3, :-1]).any(0))[:runs.shape[1]]]


def find_runs(numbers: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """(start, stop, period) rows of all runs, by start and period; text i is ``numbers[rows[i]:rows[i + 1]]``.

    Runs have at least ``LEAST_WORDS`` words and ``LEAST_TIMES`` periods.
    """
    prints = Prints(numbers)
    symbol, start = numbers.astype(np.int64), np.arange(len(numbers))
    stop, text = start + 1, np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    fresh, found = int(symbol.max(initial=0)) + 1, []

    def note(first, border, end, copies, places):
        """Runs of phrases at their first place, copied to ``copies`` places each."""
        large = np.flatnonzero(end - first >= LEAST_WORDS)
        phrase, low, high, period = crossing_runs(numbers, prints, first[large], border[large], end[large])
        phrase = large[phrase]
        run, copy = spread(copies[phrase])
        shift = places[(np.cumsum(copies) - copies)[phrase[run]] + copy] - first[phrase[run]]
        found.append(np.stack([low[run] + shift, high[run] + shift, period[run]]))

    while len(symbol) > 1:
        inside = text[1:] == text[:-1]
        pair = symbol[:-1] * fresh + symbol[1:]
        scrambled = pair.view(np.uint64) * np.uint64(BASE)
        bits = max(8, len(pair).bit_length())
        slot = (scrambled >> np.uint64(64 - bits)).view(np.int64)
        # A slot used once holds a pair that occurs once; only the others are counted exactly.
        often = np.flatnonzero(inside & (np.bincount(slot[inside], minlength=1 << bits)[slot] > 1))
        _, kind, count = np.unique(pair[often], return_inverse=True, return_counts=True)
        rank = np.zeros(len(pair) + 2, np.int64)  # of two pairs that overlap, the more frequent is replaced
        rank[often + 1] = np.where(count[kind] > 1, (count[kind] << 34) + ((scrambled[often] * MIX) >> np.uint64(30)).view(np.int64), 0)
        same = np.zeros(len(pair) + 1, bool)
        same[1:-1] = (pair[1:] == pair[:-1]) & inside[1:] & inside[:-1]
        at = np.arange(len(pair))
        offset = at - np.maximum.accumulate(np.where(same[:-1], 0, at))
        chosen = np.flatnonzero((rank[1:-1] > 0) & (offset % 2 == 0) & (same[:-1] | (rank[1:-1] > rank[:-2])) & (same[1:] | (rank[1:-1] > rank[2:])))
        _, kind, count = np.unique(pair[chosen], return_inverse=True, return_counts=True)
        chosen = chosen[count[kind] > 1]
        if len(chosen) <= WORTHWHILE * len(symbol):
            break
        _, first, kind, count = np.unique(pair[chosen], return_index=True, return_inverse=True, return_counts=True)
        one = chosen[first]
        note(start[one], start[one + 1], stop[one + 1], count, start[chosen[np.argsort(kind, kind="stable")]])
        symbol[chosen], stop[chosen] = fresh + kind, stop[chosen + 1]
        fresh += len(first)
        kept = np.ones(len(symbol), bool)
        kept[chosen + 1] = False
        symbol, start, stop, text = symbol[kept], start[kept], stop[kept], text[kept]
    while True:
        place = np.arange(len(text)) - np.searchsorted(text, text)
        left = np.flatnonzero((place[:-1] % 2 == 0) & (text[1:] == text[:-1]))
        if not len(left):
            break
        note(start[left], start[left + 1], stop[left + 1], np.ones(len(left), np.int64), start[left])
        stop[left] = stop[left + 1]
        kept = np.ones(len(text), bool)
        kept[left + 1] = False
        start, stop, text = start[kept], stop[kept], text[kept]
    low, high, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    order = np.lexsort((-high, low, period))
    low, high, period = low[order], high[order], period[order]
    # Parts of a longer run with the same period go.
    reach = high + np.searchsorted(period, period) * (len(numbers) + 1)
    whole = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])[:len(reach)]
    low, high, period = low[whole], high[whole], period[whole]
    return np.stack([low, high, period], axis=1)[np.lexsort((period, low))]


SCHEMA = ("doc_id {}, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
          "runs_sha256 string, collapsed_sha256 string, collapsed string")


def described(ids: list, split: list[list[bytes]], with_text: bool) -> pa.RecordBatch:
    """One row for each document of a block, given as lists of words."""
    rows = np.append(0, np.cumsum([len(words) for words in split])).astype(np.int64)
    index = defaultdict(int)
    index.default_factory = index.__len__
    numbers = np.fromiter(map(index.__getitem__, chain.from_iterable(split)), np.int64, int(rows[-1]))
    runs = find_runs(numbers, rows)
    again = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(again, runs[:, 0] + runs[:, 2], 1)
    np.add.at(again, runs[:, 1], -1)
    again = np.cumsum(again) > 0
    owner = np.searchsorted(runs[:, 0], rows)
    out = defaultdict(list)
    for k, words in enumerate(split):
        mine = runs[owner[k]:owner[k + 1]]
        kept, best, listed = words, (None,) * 4, b""
        if len(mine):
            first, length, period = mine[:, 0] - rows[k], mine[:, 1] - mine[:, 0], mine[:, 2]
            top = int(np.argmax(length / period))
            best = int(first[top]), int(length[top]), int(period[top]), int(1000 * length[top] // period[top])
            listed = "".join(f"{a},{b},{c}\n" for a, b, c in zip(first.tolist(), length.tolist(), period.tolist())).encode()
            kept = [w for w, drop in zip(words, again[rows[k]:rows[k + 1]].tolist()) if not drop]
        text = b" ".join(kept)
        values = (len(mine), *best, hashlib.sha256(listed).hexdigest(), hashlib.sha256(text).hexdigest(), text.decode() if with_text else None)
        for name, value in zip(("n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256", "collapsed"), values):
            out[name].append(value)
    kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.large_string()]
    return pa.RecordBatch.from_arrays([ids, *(pa.array(column, kind) for column, kind in zip(out.values(), kinds))], ["doc_id", *out])


def repeat_report(docs: DataFrame, block_words: int = BLOCK_WORDS, with_text: bool = False) -> DataFrame:
    """Runs of every document: their number, the one repeated most often, and digests.

    Words are separated by ASCII white space and numbered from 0.  ``start``,
    ``length``, ``period`` and ``exponent_milli`` (thousandths of length by
    period) describe the run with the greatest exponent, or are null.
    ``runs_sha256`` covers the lines ``start,length,period`` of all runs;
    ``collapsed_sha256`` the text without what runs repeat, words joined by one
    space, which ``with_text`` adds as column ``collapsed``.  Null and blank
    texts have no words and no runs.
    """
    def run(batches):
        for batch in batches:
            column, split, size, first = batch.column(1), [], 0, 0
            for row, text in enumerate(column):
                split.append((text.as_py() or "").encode().split())
                size += len(split[-1])
                if size >= block_words or row == len(column) - 1:
                    done = described(batch.column(0).slice(first, len(split)), split, with_text)
                    yield done if with_text else done.drop_columns("collapsed")
                    split, size, first = [], 0, row + 1

    schema = SCHEMA.format(docs.schema["doc_id"].dataType.simpleString())
    return docs.select("doc_id", "text").mapInArrow(run, schema if with_text else schema.removesuffix(", collapsed string"))
