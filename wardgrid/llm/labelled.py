"""Bounded, reproducible samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import staged
from .words import map_batches


def held_out(doc_id, folds: int, fold: int):
    """Whether a document belongs to the fold that is never learnt from.  A null id is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(True))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                  max_rows: int) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents outside the held-out fold.

    Each class gives at most half of them, chosen by a hash of the id, so a
    rare class is as well covered as the sample allows.  Rows without id or
    label are left out; of repeated labels of one id the largest counts, and of
    repeated documents the text with the smallest hash.
    """
    known = (labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
             .where("id is not null and label is not null").where(~held_out(F.col("id"), folds, fold))
             .groupBy("id").agg(F.max("label").alias("label")))
    order = (F.xxhash64("id"), F.col("id"))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(*order).limit(max_rows // 2)
        chosen = part if chosen is None else chosen.unionByName(part)
    # The chosen ids are bounded by max_rows, so they fit in every task.
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    # Copies of an id combine before the shuffle, however many rows have it.
    one = F.min_by("text", F.struct(F.col("text").isNull(), F.xxhash64("text")))
    return texts.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(one.alias("text")).select("id", "text", "label")


def encoded_examples(rows: DataFrame, encode: Callable[[pa.RecordBatch], dict], columns: tuple[str, ...],
                     max_bytes: int) -> list[tuple[pa.Scalar, ...]]:
    """(columns, label) of the training rows in order of id, turned into the binary ``columns`` by ``encode`` in tasks.

    The driver never holds more than ``max_bytes`` of them: each class may fill
    half, and where it would exceed that its largest rows are left out.
    """
    coded = map_batches(rows, encode, ", ".join(f"{c} binary" for c in columns)).select("id", "label", *columns)
    coded = staged(coded.withColumn("bytes", sum(F.octet_length(c) for c in columns).cast("long")), "examples")
    smaller = Window.partitionBy("label").orderBy("bytes", "id")  # over the sizes of the sampled rows alone
    fitting = coded.select("id", "label", F.sum("bytes").over(smaller).alias("total")).where(F.col("total") <= max_bytes // 2)
    table = coded.join(F.broadcast(fitting.select("id")), "id", "left_semi").select("id", "label", *columns).toArrow()
    parts = [table[c] for c in (*columns, "label")]
    return [tuple(p[i] for p in parts) for i in np.argsort(table["id"].to_numpy(), kind="stable")]
