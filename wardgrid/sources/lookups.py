"""Small lookup inputs: ID lists and item maps from CSV or JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lookup(spark: SparkSession, path: str, schema: str, fmt: str = "csv") -> DataFrame:
    """Read a lookup file with a declared schema (never inferred)."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    return reader.json(path)


def read_ids(spark: SparkSession, path: str, column: str = "stay_id") -> DataFrame:
    """A user's list of stay ids (CSV with a header), de-duplicated."""
    return read_lookup(spark, path, f"{column} long").dropna().distinct()
