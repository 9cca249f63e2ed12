"""Vectorised access to the words of an Arrow text column.

Texts stay UTF-8 bytes in one flat array.  Only ``A``-``Z`` are lower-cased.  A
word is a longest run of ASCII letters, digits and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[9:14] = NOT_BLANK[32] = False
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, lower-cased bytes, text offsets) of runs of about ``block_bytes``.

    Nulls are empty texts.  No text is cut: a longer one is a block of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        stop = min(stop, len(column))
        yield first, stop, LOWER[data[offsets[first]:offsets[stop]]], offsets[first:stop + 1] - offsets[first]
        first = stop


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Words:
    """Starts, ends and 64-bit hashes of a block's words, and each text's range of words.

    ``letters`` marks the bytes that words are made of.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = IN_WORD):
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = letters[data]
        edges = offsets[:-1][np.diff(offsets) > 0]  # the first byte of each text
        begins = inside[:-1].copy()
        begins[1:] &= ~inside[:-2]
        begins[edges] = inside[edges]
        closes = inside[:-1] & ~inside[1:]
        last = np.append(edges[1:], len(data))[:len(edges)] - 1
        closes[last] = inside[last]
        self.data = data
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(closes) + 1
        self.rows = np.searchsorted(self.starts, offsets)  # text i has words rows[i] to rows[i + 1]
        self.hashes = self._hash()

    def __len__(self) -> int:
        return len(self.starts)

    def _hash(self) -> np.ndarray:
        size = 1 << max(22, int(len(self.data)).bit_length())
        up, down = _powers(size)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[:len(self.data)], out=total[1:])
        h = (total[self.ends] - total[self.starts]) * down[self.starts]
        return (h ^ (h >> np.uint64(29))) * MIX

    def texts(self) -> np.ndarray:
        """The row, within the block, of each word."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def sums_by_text(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's range of positions; empty ranges give 0."""
    total = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=total[1:])
    return total[rows[1:]] - total[rows[:-1]]


def map_batches(df, function, added: str):
    """``df`` with the columns ``added`` that ``function`` makes from each Arrow batch."""
    from pyspark.sql.types import StructType

    schema = StructType(df.schema.fields + StructType.fromDDL(added).fields)
    names = df.columns

    def run(batches):
        for batch in batches:
            new = function(pa.RecordBatch.from_arrays(batch.columns, names))
            yield pa.RecordBatch.from_arrays([*batch.columns, *new.values()], [*names, *new])

    # Numbered names on the way in: names with dots can't be passed to the tasks.
    return df.toDF(*[f"c{i}" for i in range(len(names))]).mapInArrow(run, schema)
