"""Near-duplicate documents by SimHash, compared bit by bit in vertical planes.

Equal fingerprints are merged first.  Fingerprints within the radius agree on
at least ``PARTS - radius`` of ``PARTS`` parts of their bits, so they meet in a
group for some choice of those parts.  Within groups the bits are stored as
planes, one machine word holding one bit of 64 fingerprints; carry-save
counters add up the differing bits of many pairs at once, and a block of pairs
is left as soon as all of them exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .storage import free_name, quoted, staged, with_row
from .words import map_batches

SEED = 42
CHUNK = 1 << 16
SHORT_RUN = 64
SPLIT_ROWS = 1 << 15
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, size: int) -> int:
    """Majority bits of the hashes of all runs of ``size`` words; 0 without words."""
    words = text.lower().split()
    runs = len(words) - size + 1
    if runs < 1:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
        if runs > CHUNK:
            return _majority(_chunks(shingles))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
    return _majority([hashes])


def _chunks(shingles: Iterator[bytes]) -> Iterator[np.ndarray]:
    while True:
        hashes = [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, CHUNK)]
        if not hashes:
            return
        yield np.array(hashes, np.uint64)


def _majority(parts) -> int:
    ones, total = np.zeros(64, np.int64), 0
    for hashes in parts:
        ones += np.unpackbits(hashes.byteswap().view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def with_fingerprints(docs: DataFrame, into: str, size: int = 3, text: str = "text") -> DataFrame:
    """``docs`` with the SimHash of each whole text as a signed long; null and blank texts get 0."""
    at = docs.columns.index(text)

    def run(batch: pa.RecordBatch) -> dict:
        texts = batch.column(at).cast(pa.binary() if pa.types.is_string(batch.column(at).type) else pa.large_binary())
        return {into: pa.array(np.array([fingerprint(t.as_py() or b"", size) for t in texts], np.uint64).view(np.int64))}

    return map_batches(docs, run, f"`{into}` bigint")


def planes(values: np.ndarray) -> np.ndarray:
    """64 rows of words: row b holds bit b of all values, 64 of them in each word."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def within(differences: Iterator[np.ndarray], far: np.ndarray, radius: int) -> np.ndarray:
    """Lanes in which at most ``radius`` of the given bit planes are set; ``far`` marks lanes to leave out."""
    counters = [np.zeros_like(far) for _ in range((radius + 1).bit_length())]
    far = far.copy()
    for number, carry in enumerate(differences):
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        far |= carry
        exceeds, equal = np.zeros_like(far), np.full_like(far, ALL)
        for k in reversed(range(len(counters))):
            if radius + 1 >> k & 1:
                equal &= counters[k]
            else:
                exceeds |= equal & counters[k]
                equal &= ~counters[k]
        far |= exceeds | equal
        if number % 8 == 7 and (far == ALL).all():
            break
    return ~far


def _lanes(words: np.ndarray, size: int) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), axis=-1, bitorder="little")[..., :size].astype(bool)


def roots(size: int, a: np.ndarray, b: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """The smallest member of each member's component, after adding the links (a, b)."""
    root = np.arange(size) if root is None else root
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low < high
        if not open_.any():
            return root
        a, b = a[open_], b[open_]
        np.minimum.at(root, high[open_], low[open_])
        while (root != root[root]).any():
            root = root[root]


def group_links(values: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``radius`` in each group; ``group`` is sorted.

    One link for each fingerprint at most: the rest follow from these.
    """
    size = len(values)
    starts = np.flatnonzero(np.diff(group, prepend=group[:1] - 1))
    lengths = np.diff(np.append(starts, size))
    root = np.arange(size)
    short = np.repeat((lengths > 1) & (lengths <= SHORT_RUN), lengths)
    at, gap = np.flatnonzero(short), 1
    while len(at):
        # All pairs that lie ``gap`` apart, each plane shifted against itself.
        pair = np.zeros(-(-len(at) // 64) * 64, bool)
        pair[:len(at) - gap] = group[at[gap:]] == group[at[:-gap]]
        if not pair.any():
            break
        rows, s = planes(values[at]), np.uint64(gap)
        ahead = np.concatenate([rows[:, 1:], np.zeros((64, 1), np.uint64)], axis=1)
        shifted = (rows >> s) | (ahead << (np.uint64(64) - s))
        near = within(iter(rows ^ shifted), ~np.packbits(pair, bitorder="little").view(np.uint64), radius)
        found = np.flatnonzero(_lanes(near, len(at)))
        root = roots(size, at[found], at[found + gap], root)
        gap += 1
    for start, length in zip(starts[lengths > SHORT_RUN].tolist(), lengths[lengths > SHORT_RUN].tolist()):
        mine = values[start:start + length]
        rows = planes(mine)
        unused = ~np.packbits(np.arange(rows.shape[1] * 64) < length, bitorder="little").view(np.uint64)
        for first in range(0, length, 256):
            asked = mine[first:first + 256]
            full = (ALL * (asked >> np.uint64(b) & np.uint64(1))[:, None] for b in range(64))
            near = within((rows[b] ^ f for b, f in enumerate(full)), np.tile(unused, (len(asked), 1)), radius)
            a, b = np.nonzero(_lanes(near, length))
            root = roots(size, start + first + a, start + b, root)
    linked = np.flatnonzero(root != np.arange(size))
    return values[linked], values[root[linked]]


def part_masks(radius: int, parts: int) -> list[int]:
    """Masks of the bits in each choice of ``parts - radius`` parts of a fingerprint, as signed longs."""
    cuts = [64 * k // parts for k in range(parts + 1)]
    part = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(part, parts - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, radius: int = 3, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``print``) within ``radius`` bits.

    A group of more than ``split_rows`` fingerprints is cut into slices, and
    every two slices meet in a group of their own, so no task takes all of it.
    """
    masks = F.array(*[F.struct(F.lit(n).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("bits"))
                      for n, m in enumerate(part_masks(radius, radius + 2))])
    keyed = prints.select("print", F.explode(masks).alias("key")).select("print", "key.*")
    large = staged(keyed.groupBy("choice", "bits").count().where(F.col("count") > split_rows), "large-groups")
    keyed = keyed.withColumn("slices", F.lit("0"))
    if not large.isEmpty():
        count = F.ceil(F.col("count") / split_rows).cast("int")
        own = F.pmod(F.xxhash64("print"), count).cast("int")
        pairs = F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.concat_ws("-", F.least(k, own), F.greatest(k, own)))
        keyed = (keyed.drop("slices").join(large, ["choice", "bits"], "left")
                 .select("print", "choice", "bits", F.explode(F.when(F.col("count").isNull(), F.array(F.lit("0"))).otherwise(pairs)).alias("slices")))

    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            group = held["group"].to_numpy()
            last = int(np.searchsorted(group, group[-1:])[0]) if len(group) else 0  # the last group may go on
            if last >= CHUNK // 4:
                yield _linked(held.slice(0, last), radius)
                held = held.slice(last)
        if held is not None and len(held):
            yield _linked(held, radius)

    group = F.xxhash64("choice", "bits", "slices").alias("group")
    return (keyed.select("print", group).repartition("group").sortWithinPartitions("group")
            .mapInArrow(run, "a bigint, b bigint"))


def _linked(table: pa.Table, radius: int) -> pa.RecordBatch:
    a, b = group_links(table["print"].to_numpy().view(np.uint64), table["group"].to_numpy(), radius)
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def near_duplicates(prints: DataFrame, radius: int = 3) -> DataFrame:
    """(doc_id, print) rows with ``component_id``, the smallest doc_id that links of ``radius`` bits reach.

    A null doc_id is never the smallest unless a whole component has none.
    """
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("smallest"))
    named = staged(groups.join(components(near_links(groups.select("print"), radius)).withColumnRenamed("node", "print"), "print", "left")
                   .select("print", "smallest", F.coalesce("component", "print").alias("component")), "named-prints")
    least = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    by_print = staged(named.join(least, "component").select("print", "component_id"), "print-components")
    return prints.join(by_print, "print")


def simhash_report(docs: DataFrame, size: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document."""
    prints = staged(with_fingerprints(docs.select("doc_id", "text"), "print", size).select("doc_id", "print"), "prints")
    return near_duplicates(prints, radius).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, size: int = 3, radius: int = 3) -> DataFrame:
    """One row of each component of ``docs``: that with the smallest doc_id, its columns unchanged.

    Rows that share that doc_id are told apart by their place in the written table.
    """
    row = free_name(docs, "row_number")
    marked = with_row(docs, row)
    narrow = staged(with_fingerprints(marked.select("doc_id", "text", quoted(row).alias("row")), "print", size).drop("text"), "prints")
    # Nulls sort first in a struct, so they are put last by a flag.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    named = near_duplicates(narrow, radius)
    kept = named.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("print"))).agg(first.alias(row)).select(row)
    return marked.join(kept, row, "left_semi").select(*[quoted(c) for c in docs.columns])
