"""Logistic regression by Newton steps, for many fits on few features.

First-order solvers pass over the rows hundreds of times, and each pass is a
Spark job.  Here every pass also sums up the curvature, so that about ten
passes reach the optimum.  Tasks sum up their own rows; the sums, whose size
depends on the number of features alone, meet in one task that finds the step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 200
CLOSE = 1e-8  # share of the objective that the last step may still promise
BLOCK = 1 << 20  # values weighted in one step
ROUNDS = 1000


@dataclass(frozen=True)
class Logistic:
    """Settings of a regression; ``fit`` learns ``label`` (0 or 1) from ``features_vec``.

    It minimises the weighted mean loss plus ``penalty`` times
    ``(1 - l1_ratio) / 2 |w|^2 + l1_ratio |w|_1``; the intercept is free.
    """

    weight: str
    penalty: float
    l1_ratio: float = 0.0

    def fit(self, rows: DataFrame) -> LogisticRegressionModel:
        data = rows.select(vector_to_array("features_vec").alias("x"), F.col("label").cast("double").alias("label"),
                           F.col(self.weight).cast("double").alias("weight"))
        # As many sums as cores, however many partitions the rows have.
        data = data.coalesce(rows.sparkSession.sparkContext.defaultParallelism).persist()
        try:
            at = self._minimum(data)
        finally:
            data.unpersist()
        return _model(rows, at)

    def _minimum(self, data: DataFrame) -> np.ndarray:
        """Coefficients and, last, the intercept."""
        at = step = None
        best, promised, share = np.inf, 0.0, 1.0
        for _ in range(MAX_PASSES):
            tried = None if at is None else at + share * step
            value, gain, found = self._pass(data, tried)
            if at is not None and value > best - 1e-4 * share * promised + 1e-12 * abs(best):
                share /= 2
                continue
            at, step = np.zeros(len(found)) if tried is None else tried, found
            best, promised, share = value, gain, 1.0
            if gain <= CLOSE * value:
                return at + step
        return at

    def _pass(self, data: DataFrame, at: np.ndarray | None) -> tuple[float, float, np.ndarray]:
        """The objective at a point (None: zero), what the next step promises to gain, and that step."""
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if not batch.num_rows:
                    continue
                values = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
                label, weight = (batch.column(c).to_numpy() for c in ("label", "weight"))
                size = values.shape[1] + 1
                point = np.zeros(size) if at is None else at
                if total is None:
                    total = [np.zeros(2), np.zeros(size), np.zeros((size, size))]
                rows = max(1, BLOCK // size)
                for i in range(0, len(values), rows):
                    x = np.column_stack([values[i:i + rows], np.ones(len(values[i:i + rows]))])
                    y, s = label[i:i + rows], weight[i:i + rows]
                    z = x @ point
                    p = np.exp(-np.logaddexp(0, -z))
                    total[0] += (s * (np.logaddexp(0, z) - y * z)).sum(), s.sum()
                    total[1] += x.T @ (s * (p - y))
                    half = x * np.sqrt(s * p * (1 - p))[:, None]
                    total[2] += half.T @ half
            if total:
                yield pa.record_batch({"sums": [np.concatenate([part.ravel() for part in total]).tobytes()]})

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(np.frombuffer(part.as_buffer()) for batch in batches for part in batch.column("sums"))
            size = int((len(total) - 1) ** 0.5)  # 2 + size + size ** 2 values
            loss, total = total[0] / total[1], total[2:] / total[1]
            point = np.zeros(size) if at is None else at
            ridge, lasso = self.penalty * (1 - self.l1_ratio), self.penalty * self.l1_ratio
            free = np.append(np.ones(size - 1), 0)
            slope, curve = total[:size] + ridge * free * point, total[size:].reshape(size, size) + np.diag(ridge * free)
            new = _lasso_step(curve, slope, point, lasso) if lasso else point - np.linalg.solve(curve, slope)
            size_1, new_1 = (lasso * np.abs(v[:-1]).sum() for v in (point, new))
            value = loss + ridge / 2 * (point[:-1] ** 2).sum() + size_1
            yield pa.record_batch({"value": [value], "gain": [size_1 - new_1 - slope @ (new - point)], "step": [new - point]})

        # Read to the end: Spark starts a new Python worker after one that was left early.
        found, = data.mapInArrow(sums, "sums binary").repartition(1).mapInArrow(
            find, "value double, gain double, step array<double>").collect()
        return found["value"], found["gain"], np.array(found["step"])


def _lasso_step(curve: np.ndarray, slope: np.ndarray, start: np.ndarray, lasso: float) -> np.ndarray:
    """Minimum of the quadratic model plus ``lasso`` times the size of all but the last coefficient.

    A round of coordinate descent tells which coefficients are not zero; a
    linear system then gives their values.  Those that would change their sign
    become zero.  The result is exact once none does and no other would leave zero.
    """
    at, last, diagonal = start.copy(), len(start) - 1, curve.diagonal().tolist()
    pull = slope.copy()
    for _ in range(ROUNDS):
        for j in range(last + 1):
            if diagonal[j] <= 0:
                continue
            old = float(at[j])
            new = old - float(pull[j]) / diagonal[j]
            if j != last:
                edge = lasso / diagonal[j]
                new = new - edge if new > edge else new + edge if new < -edge else 0.0
            if new != old:
                at[j] = new
                pull += curve[j] * (new - old)
        on = np.append(np.flatnonzero(at[:-1]), last)
        signs, system = np.append(np.sign(at[on[:-1]]), 0), curve[np.ix_(on, on)]
        # The small addition keeps copies of a feature from making the system singular.
        system[np.diag_indices(len(on))] *= 1 + 1e-12
        move = np.zeros(len(at))
        move[on] = -np.linalg.solve(system, pull[on] + lasso * signs)
        whole = True
        for share in 0.5 ** np.arange(30):
            jump = share * move
            crossed = on[signs * (at + jump)[on] < 0]
            jump[crossed] = -at[crossed]
            whole = share == 1 and not len(crossed)
            if whole or jump @ (pull + curve @ jump / 2) + lasso * (np.abs((at + jump)[:-1]).sum() - np.abs(at[:-1]).sum()) < 0:
                at += jump
                break
        pull = slope + curve @ (at - start)
        if whole and np.abs(np.delete(pull, on)).max(initial=0) <= lasso * (1 + 1e-9):
            break
    return at


def _model(rows: DataFrame, at: np.ndarray) -> LogisticRegressionModel:
    """Spark's own model with these coefficients, which scores and saves like any other."""
    context = rows.sparkSession.sparkContext
    made = context._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        f"LogisticRegression_{uuid4().hex[:12]}", _py2java(context, Vectors.dense(at[:-1])), float(at[-1]))
    return LogisticRegressionModel(made).setFeaturesCol("features_vec")
