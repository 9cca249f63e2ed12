"""Newest valid revision of each offset-source lab result, kept current as
revisions stream in.

A batch adds the smallest and largest value of each revision it touched.  A
revision with two different values is void; of the others, those inside the
valid range compete and the newest wins (a NULL revision time ranks last).  A
later conflicting row can thus void the current winner, and the result falls
back to an older revision or disappears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardgrid.operators.readings import latest_revision
from wardgrid.plans.offsets import LAB_NAMES
from wardgrid.streaming.batch_log import read_log, start_log

KEYS = ("patientunitstayid", "labname", "labresultoffset")
REVISION = "labresultrevisedoffset"
LOG_SCHEMA = ("patientunitstayid long, labname string, labresultoffset long, labresultrevisedoffset long, "
              "least double, most double")
LOW, HIGH = 0.0, 9999.0


def revision_ranges(lab: DataFrame) -> DataFrame:
    return lab.groupBy(*KEYS, REVISION).agg(F.min("labresult").alias("least"), F.max("labresult").alias("most"))


def merge_ranges(log: DataFrame) -> DataFrame:
    """The value ranges of several batches as those of one."""
    return log.groupBy(*KEYS, REVISION).agg(F.min("least").alias("least"), F.max("most").alias("most"))


def start(lab: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the stream into ``output_dir``; progress goes to ``checkpoint``."""
    names = sorted({n for ns in LAB_NAMES.values() for n in ns})
    rows = lab.filter(F.col("labname").isin(names) & F.col("labresultoffset").isNotNull())
    return start_log(rows.select(*KEYS, REVISION, "labresult"), revision_ranges, merge_ranges, output_dir, checkpoint, available_now)


def current(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per result that has a valid revision, with the newest one."""
    ranges = merge_ranges(read_log(spark, output_dir, LOG_SCHEMA)).withColumnRenamed("least", "labresult")
    agreed = ranges.filter((F.col("labresult") == F.col("most")) & (F.col("most") > LOW) & (F.col("most") <= HIGH))
    return latest_revision(agreed, KEYS, REVISION, ["labresult"])
