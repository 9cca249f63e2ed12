"""The whole corpus pipeline on a small folder of tables, and the fold that classifiers never learn from."""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import functions as F

import corpus_pipeline
from wardgrid.llm import decontaminate, simhash
from wardgrid.llm.labelled import held_out
from wardgrid.sources.tables import read_table


def test_pipeline_keeps_clean_documents_once(spark, sf_tiny):
    documents = {r.doc_id: r for r in read_table(spark, sf_tiny, "documents").collect()}
    mixed = corpus_pipeline.run(spark, sf_tiny)
    kept = mixed.select("doc_id", "text", "source").collect()
    assert 0 < len(kept) == len({r.doc_id for r in kept})
    assert all((documents[r.doc_id].text, documents[r.doc_id].source) == (r.text, r.source) for r in kept)
    assert len({(r.text or "").encode().lower() for r in kept}) == len(kept)
    groups = simhash.simhash_report(mixed)
    assert groups.select("component_id").distinct().count() == len(kept)
    assert decontaminate.overlap_report(mixed, read_table(spark, sf_tiny, "benchmark")).where("contaminated").isEmpty()


def test_held_out_follows_the_checksum_of_the_id(spark):
    ids = spark.range(-50, 500).select(F.col("id"), held_out(F.col("id"), 5, 0).alias("quality"), held_out(F.col("id"), 3, 1).alias("toxic"))
    for r in ids.collect():
        h = crc32(str(r.id).encode())
        assert (r.quality, r.toxic) == (h % 5 == 0, h % 3 == 1)
