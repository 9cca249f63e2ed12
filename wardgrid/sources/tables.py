"""Reading source tables.

Tables live as ``<root>/<name>.parquet`` (a file or a folder of parts).  Reads
are lazy: Catalyst prunes columns and pushes filters into the Parquet scan, so
callers simply select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Source tables of the timestamped (absolute time) source.
TIMESTAMPED_TABLES = (
    "icustay_detail", "admissions", "chartevents", "labevents", "inputevents",
    "ventilation", "vasoactive_agent", "microbiologyevents",
)
# Source tables of the offset (minutes from unit admission) source.
OFFSET_TABLES = ("patient", "lab", "nursecharting", "medication")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one named table; optionally keep only ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def _located(spark: SparkSession, path: str):
    """Spark's own file system for ``path`` and the path on it; without a scheme that is the default one."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _located(spark, path)
    return bool(fs.exists(hadoop_path))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return path_exists(spark, table_path(root, name))


def table_version(spark: SparkSession, root: str, name: str) -> tuple[int, int] | None:
    """Modification time and size of a table, which change when it is rewritten; None if absent."""
    fs, path = _located(spark, table_path(root, name))
    if not fs.exists(path):
        return None
    return fs.getFileStatus(path).getModificationTime(), fs.getContentSummary(path).getLength()


class SourceTables:
    """Named access to the tables under one root folder.

    Each table is read once per instance, so a job that uses a table in
    several places shares one scan definition (Spark reuses the exchange).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __call__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def exists(self, name: str) -> bool:
        return table_exists(self.spark, self.root, name)
