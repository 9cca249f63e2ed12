"""Each corpus operator over whole tables: functions of (spark, folder) that return a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardgrid.sources.tables import read_table

from .captures import archive_report
from .decontaminate import overlap_report
from .exact_dedup import dedup_report
from .license_scan import license_report
from .mixing import mixing_report
from .page_text import page_text_report
from .quality import quality_report
from .shingle_join import shingle_report
from .simhash import simhash_report
from .toxicity import toxicity_report


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names, and where."""
    return license_report(read_table(spark, folder, "documents"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the one of each that stays."""
    return dedup_report(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learnt from the labelled ones."""
    return quality_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat benchmark items."""
    return overlap_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt from the labelled ones."""
    return toxicity_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return page_text_report(read_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix by source weights takes, and when in training."""
    return mixing_report(read_table(spark, folder, "documents"))


def capture_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written to indexed archives and read back."""
    return archive_report(read_table(spark, folder, "pages"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash_report(read_table(spark, folder, "documents"))


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return shingle_report(read_table(spark, folder, "documents"))
