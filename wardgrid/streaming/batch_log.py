"""What each micro-batch adds to a result, kept under its batch id.

A replayed batch overwrites its own folder, so nothing counts twice after a
restart.  Readers combine the batches; the stream itself keeps no state.  Every
``MERGE_EVERY`` batches are combined into one block, which readers take instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardgrid.sources.tables import path_exists


MERGE_EVERY = 50


def _block(output_dir: str, last: int) -> str:
    """Folder of the combined batches up to ``last``; the name holds the block size, so blocks of other sizes don't mix."""
    return f"{output_dir.rstrip('/')}-merged-{MERGE_EVERY}/upto={last}"


def start_log(rows: DataFrame, summarise: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame], output_dir: str, checkpoint: str,
              available_now: bool = True, then: Callable[[int], None] = lambda batch_id: None) -> StreamingQuery:
    """Write ``summarise(batch)`` of every micro-batch of ``rows``, call ``then`` with its id; progress goes to ``checkpoint``.

    ``merge`` combines the summaries of several batches into rows of the same columns.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        summary = summarise(batch)
        summary.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch={batch_id}")
        if (batch_id + 1) % MERGE_EVERY == 0:
            batches = batch.sparkSession.read.schema(summary.schema).parquet(output_dir).where(F.col("batch") > batch_id - MERGE_EVERY)
            merge(batches.drop("batch")).write.mode("overwrite").parquet(_block(output_dir, batch_id))
        then(batch_id)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_log(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """The summaries of all batches so far; no rows before the first one."""
    if not path_exists(spark, output_dir):
        return spark.createDataFrame([], schema)
    # A batch is merged before it counts as done, so blocks follow each other without gaps.
    last, blocks = -1, []
    while path_exists(spark, f"{_block(output_dir, last + MERGE_EVERY)}/_SUCCESS"):
        last += MERGE_EVERY
        blocks.append(_block(output_dir, last))
    rest = spark.read.schema(schema).parquet(output_dir).where(F.col("batch") > last).drop("batch")
    return rest.unionByName(spark.read.schema(schema).parquet(*blocks)) if blocks else rest
