"""Hospital-mortality risk of every stay, kept current while bedside charting streams in.

The model, the scaling statistics, the stays and their treatments are fixed
when the stream first starts.  Each micro-batch then adds its readings to the
log of hourly statistics and scores again the stays that it touched, so a
dashboard that reads ``current`` is never more than one batch behind.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardgrid.operators import cleaning, grid, learning
from wardgrid.plans.benchmark import Benchmark, Fitted, build_sequences, join_features
from wardgrid.plans.timestamped import VITALS, TimestampedSource
from wardgrid.sources.tables import path_exists
from wardgrid.streaming import bucket_stats
from wardgrid.streaming.batch_log import read_log, start_log

TASK, WINDOW_HOURS = "mortality_24", 24
KEYS = ["stay_id", "hours_in"]


class RiskBoard:
    """Risks of the stays under ``root``, held in ``folder``.

    A stay counts if the mortality task has it.  Without any valid reading it
    has the risk that its treatments alone give, and no observed hours.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str):
        self.spark, self.root, self.folder = spark, root, folder.rstrip("/")

    def _fixed(self, name: str, make) -> DataFrame:
        """A table written when the stream first starts and read by every later start."""
        path = f"{self.folder}/{name}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            make().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def _benchmark(self) -> Benchmark:
        return Benchmark(self.spark, self.root, tasks=(TASK,))

    @cached_property
    def stays(self) -> DataFrame:
        b = self._benchmark
        window = b.src.stay_window.select("stay_id", "icu_intime", "icu_outtime", "max_hours")
        return self._fixed("stays", lambda: b.label_mortality(WINDOW_HOURS).select("stay_id").join(window, "stay_id"))

    @cached_property
    def treatments(self) -> DataFrame:
        return self._fixed("treatments", lambda: self._benchmark.src.intervention_matrix.where(F.col("hours_in") < WINDOW_HOURS)
                           .join(self.stays.select("stay_id"), "stay_id", "left_semi"))

    @cached_property
    def statistics(self) -> dict:
        return cleaning.collect_stats(self._fixed("scaler", self._benchmark.src.scaler))

    @cached_property
    def model(self) -> Fitted:
        return self._benchmark.saved_or_fitted(TASK, "lr")

    def score(self, hourly: DataFrame, stays: DataFrame) -> DataFrame:
        """(stay_id, hours_observed, risk) of ``stays`` from their hourly means and counts so far.

        Every batch makes these joins again, so they meet by shuffle: sent to all
        tasks, the tables of hours would pass through Spark's driver each time.
        """
        hours = stays.select("stay_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("max_hours").cast("long"))).alias("hours_in"))
        source = TimestampedSource(self.spark, self.root)
        source.use_stage("hourly_vital_grid", grid.align_to_grid(
            hours, grid.bucket_pivot(hourly, KEYS, "variable", VITALS).hint("merge"), KEYS, {f"{v}_count": 0 for v in VITALS}))
        masked = source.masked_vital_grid
        # Gaps are filled from the whole stay, so later hours count before the window is cut.
        filled = source.imputed_vital_grid(source.scaled_vital_grid(masked, self.statistics), masks=True).where(F.col("hours_in") < WINDOW_HOURS)
        features = join_features(filled, self.treatments.hint("merge"))
        vectors = (build_sequences(features, stays.selectExpr("stay_id", "'' split", "max_hours + 1 n_hours", "0 mort_hosp").hint("merge"))
                   .select(F.lit(TASK).alias("task"), "stay_id", "split", F.lit(0).alias("label"),
                           F.flatten("seq").cast("array<double>").alias("features"))
                   .select("task", "stay_id", "split", "label", learning.to_vector()))
        observed = filled.groupBy("stay_id").agg(F.sum(F.greatest(*[f"{v}_mask" for v in VITALS])).cast("int").alias("hours_observed"))
        return (self.model.score(vectors).join(observed.hint("merge"), "stay_id")
                .select("stay_id", "hours_observed", F.col("prob").alias("risk")))

    def _rescore(self, batch_id: int) -> None:
        """Score the stays of one batch again from all readings so far; a replayed batch replaces its scores."""
        log = read_log(self.spark, f"{self.folder}/readings", bucket_stats.LOG_SCHEMA)
        touched = self.spark.read.parquet(f"{self.folder}/readings/batch={batch_id}").select("stay_id").distinct()
        hourly = bucket_stats.combine(log.join(touched, "stay_id", "left_semi"))
        scores = self.score(hourly, self.stays.join(touched, "stay_id", "left_semi"))
        scores.write.mode("overwrite").parquet(f"{self.folder}/risks/batch={batch_id}")

    def start(self, events: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Score all stays without readings, then follow ``events``; progress goes to ``checkpoint``."""
        if not path_exists(self.spark, f"{self.folder}/risks/batch=-1/_SUCCESS"):
            nothing = self.spark.createDataFrame([], "stay_id long, hours_in long, variable string, mean double, count long")
            self.score(nothing, self.stays).write.mode("overwrite").parquet(f"{self.folder}/risks/batch=-1")
        readings = bucket_stats.valid_readings(events, self.stays.drop("max_hours"))
        return start_log(readings, bucket_stats.partial_sums, bucket_stats.merge_sums, f"{self.folder}/readings", checkpoint, available_now, self._rescore)

    def current(self) -> DataFrame:
        """One row per stay with its newest score."""
        scores = self.spark.read.schema("stay_id long, hours_observed int, risk double, batch long").parquet(f"{self.folder}/risks")
        return (scores.groupBy("stay_id").agg(F.max_by(F.struct("hours_observed", "risk"), "batch").alias("newest"))
                .select("stay_id", "newest.*"))
