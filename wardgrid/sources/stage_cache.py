"""Saved extraction stages keyed by the parameters that produced them.

A stage is written once to ``<root>/<name>/params=<fingerprint>`` and read
back on later runs with the same parameters, so a stopped extraction resumes
from what it already finished.  Other parameters give another path, so a
stale stage is never reused by mistake.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardgrid.sources.tables import path_exists


def fingerprint(params: dict) -> str:
    return hashlib.sha256(json.dumps(params, sort_keys=True, default=str).encode()).hexdigest()[:16]


class StageCache:
    """Compute-or-read of named stages under one folder."""

    def __init__(self, spark: SparkSession, root: str, force: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.force = force
        self.log: list[tuple[str, str, bool]] = []

    def path(self, name: str, params: dict) -> str:
        return f"{self.root}/{name}/params={fingerprint(params)}"

    def get(self, name: str, params: dict, build: Callable[[], DataFrame]) -> DataFrame:
        """The saved stage when its parameters match, else build, save and read it."""
        path = self.path(name, params)
        done = path_exists(self.spark, f"{path}/_SUCCESS")
        if done and not self.force:
            self.log.append((name, path, True))
            return self.spark.read.parquet(path)
        build().write.mode("overwrite").parquet(path)
        self.log.append((name, path, False))
        return self.spark.read.parquet(path)

    def report(self) -> DataFrame:
        return self.spark.createDataFrame(self.log, "stage string, path string, reused boolean")
