"""Blocked Bloom filters over 64-bit hashes, small enough for every task to hold.

A member sets four bits of one 64-bit block.  A filter has at most
``MAX_BLOCKS`` blocks; with more than ``MEMBERS_PER_BLOCK`` times as many members
it lets more through by mistake, but never leaves a member out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import MIX

MEMBERS_PER_BLOCK = 4
MAX_BLOCKS = 1 << 22


def scrambled(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(32))


def slots(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and its four bits there."""
    h = scrambled(hashes)
    bits = np.zeros_like(h)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (h >> np.uint64(shift) & np.uint64(63))
    return ((h >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).view(np.int64), bits


def known(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be a member."""
    block, bits = slots(hashes, len(filter_))
    return filter_[block] & bits == bits


def filled(places: DataFrame, sizes: dict[int, int]) -> dict[int, np.ndarray]:
    """The filters numbered in ``sizes`` (blocks of each) from rows (shard, block, bits)."""
    rows = places.groupBy("shard", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    shard, block, bits = (rows[c].to_numpy() for c in ("shard", "block", "bits"))
    filters = {n: np.zeros(b, np.uint64) for n, b in sizes.items()}
    for n, filter_ in filters.items():
        filter_[block[shard == n]] = bits[shard == n].view(np.uint64)
    return filters


def bloom_filter(hashes: DataFrame) -> np.ndarray:
    """A filter of the only column of ``hashes``, a long without nulls."""
    blocks = max(1, min(MAX_BLOCKS, hashes.count() // MEMBERS_PER_BLOCK))

    def run(batches):
        for batch in batches:
            block, bits = slots(batch.column(0).to_numpy().view(np.uint64), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(np.zeros_like(block)), pa.array(block), pa.array(bits.view(np.int64))], ["shard", "block", "bits"])

    return filled(hashes.mapInArrow(run, "shard bigint, block bigint, bits bigint"), {0: blocks})[0]
