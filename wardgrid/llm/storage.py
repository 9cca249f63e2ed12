"""Tables and flat files in the folder that every executor shares.

Intermediate results are written there instead of being cached, so a lost
executor costs a re-read and not a recomputation of everything before it.
"""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid.session import ensure_checkpoint_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the cluster's checkpoint folder; a local one only where none is set."""
    root = ensure_checkpoint_dir(spark, tempfile.gettempdir() + f"/checkpoints-{uuid4().hex}")
    return f"{root.rstrip('/')}/{name}-{uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def quoted(name: str):
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_row(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a column that tells its rows apart, the same whenever they are read.

    Rows that come straight from files are known by their file and place in it;
    others are written to the shared folder first.
    """
    hidden = F.struct("_metadata.file_path", "_metadata.row_index").alias(name)
    if "_metadata" not in (c.lower() for c in df.columns):
        try:
            return df.select(*[quoted(c) for c in df.columns], hidden)
        except AnalysisException:
            pass  # not a plain read of files
    return staged(df.withColumn(name, F.monotonically_increasing_id()), "numbered")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or plain path, for range reads and writes inside tasks."""
    return fs.FileSystem.from_uri(path if ":" in path.split("/")[0] else f"file://{path}")
