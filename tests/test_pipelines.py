"""Source contract, extraction exit points, resume from saved stages and dataset compilation."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardgrid.config import ExtractConfig
from wardgrid.plans import bedside, extract
from wardgrid.plans.diagnoses import comorbidity_flags
from wardgrid.plans.offsets import OffsetSource
from wardgrid.plans.timestamped import TimestampedSource
from wardgrid.sources.contract import source_contract


def test_source_contract_statuses(spark, sf_small):
    rows = {(r["table_name"], r["column_name"]): (r["status"], r["sample_rows"])
            for r in source_contract(spark, sf_small).collect()}
    assert rows[("chartevents", "valuenum")] == ("ok", 10)
    assert rows[("icustays", "intime")] == ("no_table", 0)
    assert rows[("diagnoses_icd", "icd_code")] == ("ok", 10) and rows[("d_icd_diagnoses", "long_title")] == ("no_table", 0)
    assert rows[("icustay_detail", "unitadmitoffset")] == ("no_column", 0)
    assert rows[("patient", "patientunitstayid")][0] == "ok"
    df = source_contract(spark, sf_small)
    assert df.count() == df.select("table_name", "column_name").distinct().count()


@pytest.mark.parametrize("exit_point", ["Raw", "Outlier_removal", "Impute", "All"])
def test_exit_points_round_trip(spark, sf_small, scratch, exit_point):
    report = extract.extract_timestamped(spark, sf_small, f"{scratch}/out", ExtractConfig(exit_point=exit_point))
    tables = {r["table"]: r["path"] for r in report.collect()}
    src = TimestampedSource(spark, sf_small)
    vital = spark.read.parquet(tables["vital"])
    assert vital.count() == src.time_grid.count()
    if exit_point == "Raw":
        cols = src.hourly_vital_grid.columns
        assert vital.select(*cols).exceptAll(src.hourly_vital_grid).count() == 0
    if exit_point in ("Impute", "All"):
        assert "scaler" in tables
        assert vital.filter(F.col("heart_rate").isNull()).count() == 0
    if exit_point == "All":
        static = spark.read.parquet(tables["static"])
        assert set(r["split"] for r in static.select("split").distinct().collect()) <= {"train", "dev", "test"}
        assert spark.read.parquet(tables["inv"]).select("split").distinct().count() >= 1


def test_resume_reuses_stages(spark, sf_small, scratch):
    from wardgrid.sources.stage_cache import StageCache

    cache = f"{scratch}/stages"
    extract.extract_timestamped(spark, sf_small, f"{scratch}/a", ExtractConfig(exit_point="Raw"), cache)
    full = extract.extract_timestamped(spark, sf_small, f"{scratch}/b", ExtractConfig(), cache)
    fresh = extract.extract_timestamped(spark, sf_small, f"{scratch}/c", ExtractConfig(), f"{scratch}/s2")
    for a, b in zip(sorted(full.collect()), sorted(fresh.collect())):
        x, y = spark.read.parquet(a["path"]), spark.read.parquet(b["path"])
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
    reuse = StageCache(spark, cache)
    reuse.get("cohort", {"x": 1}, lambda: spark.range(3))
    reuse.get("cohort", {"x": 1}, lambda: spark.range(5))
    assert [r[2] for r in reuse.log] == [False, True]


def test_offset_dataset_takes_saved_or_own_statistics(spark, sf_tiny, scratch):
    cfg, stages = ExtractConfig(exit_point="Impute"), f"{scratch}/stages"
    extract.extract_offsets(spark, sf_tiny, f"{scratch}/own", cfg, cache_dir=stages, own_statistics=True)
    scaler = spark.read.parquet(f"{scratch}/own/feature_scaler")
    measured = OffsetSource(spark, sf_tiny).masked_vital_grid.agg(F.avg("heart_rate_mean"), F.stddev("heart_rate_mean")).first()
    fitted = {r.variable: (r["mean"], r["std"]) for r in scaler.collect()}
    assert fitted["heart_rate"] == pytest.approx(tuple(measured)) and len(fitted) == 83
    extract.extract_offsets(spark, sf_tiny, f"{scratch}/again", cfg, f"{scratch}/own/feature_scaler", stages)
    own, again = (spark.read.parquet(f"{scratch}/{name}/features") for name in ("own", "again"))
    assert own.count() > 0 and own.where("value is null").isEmpty() and own.exceptAll(again).isEmpty() and again.exceptAll(own).isEmpty()
    scaler.where("variable <> 'ph'").write.parquet(f"{scratch}/partial")
    with pytest.raises(extract.ScalerError, match="ph"):
        extract.extract_offsets(spark, sf_tiny, f"{scratch}/no", cfg, f"{scratch}/partial", stages)


def test_offsets_extraction(spark, sf_small, scratch):
    report = extract.extract_offsets(spark, sf_small, f"{scratch}/off")
    tables = {r["table"]: r["rows"] for r in report.collect()}
    assert tables["vital"] == tables["inv"] == tables["cultures"]
    flags = spark.read.parquet(f"{scratch}/off/inv")
    assert {"norepinephrine", "rbc_trans", "heparin_span", "split"} <= set(flags.columns)
    assert_static_has_comorbidities(spark, sf_small, f"{scratch}/off/static", "offset", "patientunitstayid")


def assert_static_has_comorbidities(spark, root, path, source, key):
    flags = comorbidity_flags(spark, root).where(F.col("source") == source).drop("source").withColumnRenamed("stay_id", key)
    static = spark.read.parquet(path).select(flags.columns)
    assert static.count() > 0 and static.exceptAll(flags).count() == 0


def test_static_table_has_comorbidities_and_changed_tables_give_new_stages(spark, sf_tiny, scratch):
    for name in os.listdir(sf_tiny):
        os.symlink(f"{sf_tiny}/{name}", f"{scratch}/{name}")
    raw, out = ExtractConfig(exit_point="Raw"), f"{scratch}/out"
    before = {r["table"]: r["rows"] for r in extract.extract_timestamped(spark, scratch, out, raw).collect()}
    assert_static_has_comorbidities(spark, scratch, f"{out}/static", "timestamped", "stay_id")
    fewer = spark.read.parquet(f"{sf_tiny}/icustay_detail.parquet").where("stay_id % 2 = 0")
    os.unlink(f"{scratch}/icustay_detail.parquet")  # the link made above
    fewer.write.parquet(f"{scratch}/icustay_detail.parquet")
    after = {r["table"]: r["rows"] for r in extract.extract_timestamped(spark, scratch, out, raw).collect()}
    assert after["static"] < before["static"]


@pytest.mark.parametrize("source, key", [(TimestampedSource, "stay_id"), (OffsetSource, "patientunitstayid")])
def test_a_file_of_ids_restricts_either_cohort(spark, sf_tiny, scratch, source, key):
    ids = sorted(r[0] for r in source(spark, sf_tiny).cohort.select(key).collect())[:2]
    with open(f"{scratch}/ids.csv", "w") as file:
        file.write("\n".join(["id", *map(str, ids), str(ids[0]), "", "-1"]))
    found = source(spark, sf_tiny, ExtractConfig(ids_file=f"{scratch}/ids.csv")).cohort.select(key).collect()
    assert sorted(r[0] for r in found) == ids


def test_coma_scores_follow_the_bucket_width(spark, sf_small):
    for source, scores in ((TimestampedSource, bedside.timestamped_coma_scores), (OffsetSource, bedside.offset_coma_scores)):
        src = source(spark, sf_small, ExtractConfig(width_hours=6))
        narrow = scores(source(spark, sf_small)).select("stay_id", F.floor(F.col("hours_in") / 6)).distinct()
        wide = scores(src).select("stay_id", "hours_in").distinct()
        narrow, wide = ({tuple(r) for r in df.collect()} for df in (narrow, wide))
        # Scores charted after discharge count as long as the stay's last bucket lasts.
        last = {tuple(r) for r in src.stay_window.select(src.stay_window.columns[0], "max_hours").collect()}
        assert narrow <= wide and wide - narrow <= last and max(h for _, h in wide) <= 40


def test_extraction_stops_on_missing_source(spark, scratch):
    from wardgrid.sources.contract import MissingSourceError

    spark.createDataFrame([(1,)], "stay_id long").write.parquet(f"{scratch}/src/icustay_detail.parquet")
    with pytest.raises(MissingSourceError):
        extract.extract_timestamped(spark, f"{scratch}/src", f"{scratch}/out")
