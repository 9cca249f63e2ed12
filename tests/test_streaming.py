"""Streamed results: late rows, conflicts, repeated batches and restarts."""

from __future__ import annotations

from wardgrid.sources.tables import read_table
from wardgrid.streaming import batch_log, bucket_stats, lab_revisions, risk_scores

LAB = "patientunitstayid long, labname string, labresultoffset long, labresultrevisedoffset long, labresult double"


def test_a_later_conflict_voids_the_newest_revision(spark, scratch):
    feed, out, progress = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/progress"

    def arrive(*rows):  # made-up lab results
        spark.createDataFrame(rows, LAB).write.mode("append").parquet(feed)
        lab_revisions.start(spark.readStream.schema(LAB).parquet(feed), out, progress).awaitTermination()
        return {(r.labname, r.labresultrevisedoffset, r.labresult) for r in lab_revisions.current(spark, out).collect()}

    assert arrive((1, "sodium", 5, 10, 140.0), (1, "sodium", 5, 20, 141.0), (1, "BUN", 5, None, 9.0)) == {
        ("sodium", 20, 141.0), ("BUN", None, 9.0)}
    assert arrive((1, "sodium", 5, 20, 150.0), (1, "BUN", 5, None, 9.0)) == {("sodium", 10, 140.0), ("BUN", None, 9.0)}
    assert arrive((1, "BUN", 5, None, 8.0), (1, "unknown", 5, 1, 8.0)) == {("sodium", 10, 140.0)}


def test_readings_of_one_time_combine_across_batches(spark, scratch):
    schema = "stay_id long, hours_in long, charttime timestamp_ntz, variable string, value double"
    for batch, values in enumerate(((98.0, 99.0), (101.0,), (101.0,))):
        rows = spark.createDataFrame([(v,) for v in values], "value double").selectExpr(
            "1L stay_id", "0L hours_in", "timestamp_ntz'2130-01-01 00:05:00' charttime", "'heart_rate' variable", "value")
        assert rows.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
        # The third turn replays the second batch.
        bucket_stats.partial_sums(rows).write.mode("overwrite").parquet(f"{scratch}/log/batch={min(batch, 1)}")
    row = bucket_stats.current(spark, f"{scratch}/log").first()
    assert (row["mean"], row["count"]) == ((98.0 + 99.0 + 101.0) / 3, 1)


def test_finished_batches_are_read_as_merged_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(batch_log, "MERGE_EVERY", 2)
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    for batch in range(5):  # made-up lab results; the last one contradicts the newest revision
        value = 139.0 if batch == 4 else 140.0 + batch
        spark.createDataFrame([(1, "sodium", 5, min(batch, 3), value)], LAB).write.mode("append").parquet(feed)
        lab_revisions.start(spark.readStream.schema(LAB).parquet(feed), out, f"{scratch}/progress").awaitTermination()
    files = " ".join(batch_log.read_log(spark, out, lab_revisions.LOG_SCHEMA).inputFiles())
    assert "upto=1/" in files and "upto=3/" in files
    log = batch_log.read_log(spark, out, lab_revisions.LOG_SCHEMA)
    assert sorted((r.labresultrevisedoffset, r.most) for r in log.collect()) == [(0, 140.0), (1, 141.0), (2, 142.0), (3, 139.0), (3, 143.0)]
    assert [(r.labresultrevisedoffset, r.labresult) for r in lab_revisions.current(spark, out).collect()] == [(2, 142.0)]


def test_nothing_streamed_yet(spark, scratch):
    assert batch_log.read_log(spark, f"{scratch}/none", LAB).count() == 0
    assert bucket_stats.current(spark, f"{scratch}/none").count() == 0


def test_risks_follow_what_was_charted(spark, sf_tiny, scratch):
    table = read_table(spark, sf_tiny, "chartevents")
    feed = f"{scratch}/feed"

    def arrive(rows):
        rows.write.mode("append").parquet(feed)
        # A new board each time, as after a restart.
        board = risk_scores.RiskBoard(spark, sf_tiny, f"{scratch}/board")
        board.start(spark.readStream.schema(table.schema).parquet(feed), f"{scratch}/progress").awaitTermination()
        return {r.stay_id: r.hours_observed for r in board.current().collect()}

    before = arrive(table.limit(0))
    after = arrive(table)
    assert before and set(before.values()) == {0}
    assert after.keys() == before.keys() and max(after.values()) > 0


def test_scoring_sends_no_table_through_the_driver(spark, sf_tiny, scratch):
    board = risk_scores.RiskBoard(spark, sf_tiny, f"{scratch}/board")
    hourly = spark.createDataFrame([(1, 0, "heart_rate", 80.0, 1)], "stay_id long, hours_in long, variable string, mean double, count long")
    plan = board.score(hourly, board.stays)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert {r.task for r in board._benchmark.task_rows().select("task").distinct().collect()} == {"mortality_24"}
