"""Hourly vital means and counts kept current while chart events stream in.

Valid readings are derived with the same rules as the batch job.  A batch adds
the sum and number of valid values per stay, chart time and vital.  Nothing is
dropped as late: a reading charted days earlier still lands in its hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardgrid.functions.time import hour_bucket
from wardgrid.operators.readings import bucket_stats_long
from wardgrid.plans.timestamped import VITAL_RULES, _codes
from wardgrid.streaming.batch_log import read_log, start_log

TIME_KEYS = ("stay_id", "hours_in", "charttime", "variable")
LOG_SCHEMA = "stay_id long, hours_in long, charttime timestamp_ntz, variable string, total double, n long"


def valid_readings(events: DataFrame, stays: DataFrame, width_hours: int = 1) -> DataFrame:
    """(stay_id, hours_in, charttime, variable, value) of valid vital readings.

    ``stays`` is a static (stay_id, icu_intime, icu_outtime) table; ``events``
    may be a stream.  One chart row can feed several vitals.
    """
    codes = sorted({c for r in VITAL_RULES for c in _codes(r)})
    ce = events.filter(F.col("stay_id").isNotNull() & F.col("itemid").isin(codes))
    j = ce.join(stays, "stay_id").filter(F.col("charttime").between(F.col("icu_intime"), F.col("icu_outtime")))
    hits = F.array(*[F.when(r.valid(), F.struct(F.lit(r.variable).alias("variable"),
                                                r.output().cast("double").alias("value")))
                     for r in VITAL_RULES])
    return j.select("stay_id", hour_bucket("icu_intime", "charttime", width_hours).alias("hours_in"),
                    "charttime",
                    F.explode(F.array_compact(hits)).alias("r")).select(
        "stay_id", "hours_in", "charttime", "r.variable", "r.value")


def partial_sums(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*TIME_KEYS).agg(F.sum("value").alias("total"), F.count("value").alias("n"))


def merge_sums(log: DataFrame) -> DataFrame:
    """The partial sums of several batches as those of one."""
    return log.groupBy(*TIME_KEYS).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def start(events: DataFrame, stays: DataFrame, output_dir: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Run the stream into ``output_dir``; progress goes to ``checkpoint``."""
    return start_log(valid_readings(events, stays), partial_sums, merge_sums, output_dir, checkpoint, available_now)


def current(spark: SparkSession, output_dir: str) -> DataFrame:
    """The up-to-date hourly statistics: one row per stay, hour and vital."""
    return combine(read_log(spark, output_dir, LOG_SCHEMA))


def combine(log: DataFrame) -> DataFrame:
    """Hourly statistics of the partial sums of any number of batches."""
    sums = merge_sums(log)
    mean = F.col("total") / F.col("n")
    value = F.when(F.col("variable") == "temperature", F.round(mean, 2)).otherwise(mean)
    return bucket_stats_long(sums.withColumn("value", value), ["stay_id", "hours_in"])
