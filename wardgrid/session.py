"""Spark session helpers shared by the command line, the jobs and the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at any scale: adaptive execution re-plans joins from
# runtime sizes (a broadcast only when the measured side is under
# spark.sql.autoBroadcastJoinThreshold), splits skewed shuffle partitions and
# coalesces small ones.
ADAPTIVE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wardgrid",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the adaptive settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in ADAPTIVE_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback


def keep_small(df: DataFrame) -> DataFrame:
    """Keep a table with about one row per stay in memory, in one partition for each core.

    A kept table holds on to its number of shuffle partitions.  Every join with
    it would start that many tasks, most of them with a few rows.  The rows are
    shuffled into the new partitions: merely coalesced, one task would work
    through many of the old ones and hold the memory of all of them to its end.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism).persist()
