"""Tokens of each document in flat token files.

A token file is a plain run of little-endian token ids in which a separator id
ends each document; there is no index.  Files are read in blocks.  Each task
finds the separators of its blocks; a scan over the blocks' last separators
then settles the documents that cross from one block to the next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import open_store, staged

BLOCK_TOKENS = 4 << 20


def document_tokens(files: DataFrame, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(path, document, first_token, n_tokens) of every document in ``files`` (path, bytes).

    Documents are numbered from 0 in each file.  Two separators in a row
    enclose an empty document.  Tokens after the last separator are a document
    too.  ``width`` is the number of bytes of a token id.
    """
    def scan(batches):
        for batch in batches:
            for path, start, count in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "count"))):
                store, inner = open_store(path)
                with store.open_input_file(inner) as file:
                    tokens = np.frombuffer(file.read_at(count * width, start * width), f"<u{width}")
                ends = np.flatnonzero(tokens == separator) + start
                firsts = np.append(start, ends + 1)[:len(ends)]  # the first document may have begun in an earlier block
                yield pa.RecordBatch.from_pylist([{"path": path, "start": start, "firsts": firsts, "ends": ends}], schema=kind)

    kind = pa.schema([("path", pa.string()), ("start", pa.int64()), ("firsts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))])
    tokens = F.floor(F.col("bytes") / width)
    blocks = (files.where(tokens > 0)
              .select("path", tokens.alias("tokens"), F.explode(F.sequence(F.lit(0).cast("long"), tokens - 1, F.lit(block_tokens).cast("long"))).alias("start"))
              .select("path", "start", F.least(F.lit(block_tokens), F.col("tokens") - F.col("start")).alias("count"))
              .repartition("path", "start"))
    scanned = staged(blocks.mapInArrow(scan, "path string, start bigint, firsts array<bigint>, ends array<bigint>"), "separators")
    sizes = files.select("path", tokens.alias("tokens"))
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stitched = (scanned.select("path", "start", F.size("ends").alias("found"), F.array_max("ends").alias("last"))
                .select("path", "start", F.coalesce(F.sum("found").over(before), F.lit(0)).alias("documents"),
                        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous")))
    inside = (scanned.join(stitched, ["path", "start"])
              .select("path", "documents", "previous", F.posexplode(F.arrays_zip("firsts", "ends")).alias("place", "document"))
              .select("path", (F.col("documents") + F.col("place")).alias("document"),
                      F.when(F.col("place") == 0, F.col("previous") + 1).otherwise(F.col("document.firsts")).alias("first_token"), F.col("document.ends").alias("end")))
    last = (scanned.groupBy("path").agg(F.sum(F.size("ends")).alias("document"), (F.coalesce(F.max(F.array_max("ends")), F.lit(-1)) + 1).alias("first_token"))
            .join(sizes, "path").where("first_token < tokens").select("path", "document", "first_token", F.col("tokens").alias("end")))
    return inside.unionByName(last).select("path", "document", "first_token", (F.col("end") - F.col("first_token")).alias("n_tokens"))
