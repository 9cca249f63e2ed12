"""Exact deduplication as a stream with state on disk.

Documents arrive in batches.  A streaming aggregation keeps one entry for each
digest for ever: how many texts had it, and the id and place of the one to
keep.  The entries live in RocksDB and in the shared folder, not in memory.
Where a digest has been seen before, the whole texts are compared as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .native_text import ascii_lower
from .storage import free_name, quoted, shared_path, staged, with_row

# Copies of a text beyond which its rows are compared in parts first.
COMMON = 1_000
PARTS = 256

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Room set aside for each store's log would take far more disk than the entries themselves.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def sha256(content: Column) -> Column:
    return F.sha2(content.cast("binary"), 256)


class DedupStore:
    """All documents ever added under one folder, and the state of their digests.

    ``add`` may be called again, also by a later session: only new documents
    are then read.  Texts are equal if they are the same after lower-casing
    A-Z; a null counts as empty.
    """

    def __init__(self, spark: SparkSession, folder: str, digest: Callable[[Column], Column] = sha256):
        self.spark, self.digest = spark, digest
        self.content, self.state = f"{folder}/content", f"{folder}/state"

    def add(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> None:
        content = ascii_lower(F.coalesce(quoted(text), F.lit("")))
        arrived = (docs.select(quoted(key).alias("key"), content.alias("content"))
                   .select("key", F.struct(F.monotonically_increasing_id().alias("row"), F.lit(uuid4().hex).alias("batch")).alias("place"),
                           self.digest(F.col("content")).alias("digest"), "content"))
        arrived.write.mode("append").option("compression", "zstd").parquet(self.content)
        self._update(arrived.schema)

    def _update(self, schema) -> None:
        with _settings(self.spark, STATE_STORE):
            seen = (self.spark.readStream.schema(schema).parquet(self.content)
                    .groupBy("digest").agg(F.max(F.struct("key", "place")).alias("keep"), F.count("*").alias("size")))
            (seen.writeStream.format("noop").outputMode("update").trigger(availableNow=True)
             .option("checkpointLocation", self.state).start().awaitTermination())

    def groups(self) -> DataFrame:
        """(digest, keep, size) of every digest in the state."""
        entry = self.spark.read.format("statestore").load(self.state)
        keep, size = (F.col("value")[f.name] for f in entry.schema["value"].dataType.fields)
        return staged(entry.select(F.col("key.digest").alias("digest"), keep.alias("keep"), size.alias("size")), "digests")

    def decisions(self) -> DataFrame:
        """(key, place, digest, keep, size) of every document; ``keep`` has the key and place of the one that stays.

        Of equal texts the largest key stays, and of equal keys the last place.
        """
        groups = self.groups()
        content = self.spark.read.parquet(self.content)
        narrow = content.select("key", "place", "digest")
        part = F.when(F.col("size") > COMMON, F.pmod(F.xxhash64("place"), F.lit(PARTS)))
        hits = narrow.join(groups.where("size > 1").select("digest", "size"), "digest").select("place", part.alias("part"))
        texts = content.select("place", "key", "digest", "content").join(hits, "place")
        # Equal first and last text of a digest: all are equal.  Each task sends two texts a digest and part at
        # most, and only the parts of common digests, or what differs already, are compared again.
        ends = F.min("content").alias("low"), F.max("content").alias("high")
        parts = texts.groupBy("digest", "part").agg(*ends).where("part is not null or low <> high")
        unequal = staged(parts.groupBy("digest").agg(F.min("low").alias("low"), F.max("high").alias("high"))
                         .where("low <> high").select("digest"), "unequal-texts")
        out = narrow.join(groups, "digest")
        if unequal.isEmpty():
            return out
        texts = texts.drop("part").join(unequal, "digest")
        apart = texts.groupBy("digest", "content").agg(F.max(F.struct("key", "place")).alias("keep"), F.count("*").alias("size"))
        return out.join(unequal, "digest", "left_anti").unionByName(texts.join(apart, ["digest", "content"]).drop("content"))


def dedup_report(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every document, dropped ones too."""
    store = DedupStore(docs.sparkSession, shared_path(docs.sparkSession, "exact-dedup"))
    store.add(docs)
    return store.decisions().select(
        F.col("key").alias("doc_id"), F.col("keep.key").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("place") == F.col("keep.place")).alias("kept"), F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, that with the largest doc_id, its columns unchanged."""
    row = free_name(docs, "row_number")
    numbered = with_row(docs, row)
    keyed = numbered.select(F.struct("doc_id", quoted(row).alias("row")).alias("key"), "text")
    store = DedupStore(docs.sparkSession, shared_path(docs.sparkSession, "exact-dedup"))
    store.add(keyed, key="key")
    kept = store.decisions().where("place = keep.place").select(F.col("key.row").alias(row))
    return numbered.join(kept, row, "left_semi").select(*[quoted(c) for c in docs.columns])
