"""Writing outputs: the hourly dataset and report tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid.session import checkpoint_dir


def default_output(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the cluster's shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("pass an output folder or set spark.checkpoint.dir")
    return f"{base.rstrip('/')}/wardgrid-{name}-{uuid.uuid4().hex[:12]}"


def write_panel(df: DataFrame, path: str, key: str, partition_by: str | None = None) -> None:
    """Write an hourly panel clustered by stay and ordered by hour within each file.

    Rows are clustered by the stay key (a rebalance, so adaptive execution
    can split oversized partitions and merge small ones into files of a sane
    size) and sorted by (stay, hour) inside each file, so a reader of one stay
    finds its hours together and in order; with ``partition_by`` (e.g. the
    split) folders prune.
    """
    folders = [partition_by] if partition_by else []
    out = df.hint("rebalance", key).sortWithinPartitions(*folders, key, "hours_in")
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_folders(parts: Mapping[str, DataFrame], path: str, column: str) -> None:
    """Write one table with a folder for each value of ``column``, in place of what was there.

    The folders are written one by one: dealing rows out to them would sort them all.
    """
    first = next(iter(parts.values()))
    write_table(first.sparkSession.createDataFrame([], first.schema).withColumn(column, F.lit("")), path, column)
    for value, df in parts.items():
        write_table(df, f"{path.rstrip('/')}/{column}={value}")


def write_report(df: DataFrame, path: str, fmt: str = "csv", one_file: bool = True) -> None:
    """A report as CSV (with header) or JSON lines; ``one_file`` suits small ones only."""
    out = (df.coalesce(1) if one_file else df).write.mode("overwrite")
    if fmt == "csv":
        # Spaces around values are part of them.
        out.options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(path)
    else:
        out.json(path)
