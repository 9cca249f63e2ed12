"""The same clinical story in both source shapes gives the same named hourly features."""

from __future__ import annotations

import datetime as dt

import pytest

from wardgrid.plans.offsets import OffsetSource
from wardgrid.plans.timestamped import TimestampedSource

# Made-up readings of one stay: (minutes after admission, vital, value).
STORY = [(10, "hr", 80.0), (70, "hr", 90.0), (75, "hr", 100.0), (20, "nsbp", 120.0), (80, "nsbp", 110.0),
         (25, "temp", 37.5), (130, "spo2", 97.0), (135, "rr", 18.0), (200, "hr", 70.0)]
CHART_ITEM = {"hr": 220045, "nsbp": 220179, "temp": 223762, "spo2": 220277, "rr": 220210}
NURSE_LABEL = {"hr": ("Heart Rate", "Heart Rate"), "nsbp": ("Non-Invasive BP", "Non-Invasive BP Systolic"),
               "temp": ("Temperature", "Temperature (C)"), "spo2": ("O2 Saturation", "O2 Saturation"),
               "rr": ("Respiratory Rate", "Respiratory Rate")}
SHARED = ("heart_rate", "sbp", "sbp_ni", "resp_rate", "temperature", "spo2")


@pytest.fixture()
def story_root(spark, scratch):
    t0 = dt.datetime(2130, 5, 1, 8, 0)
    end = t0 + dt.timedelta(hours=30)
    spark.createDataFrame(
        [(1, 1, 1, "M", "WHITE", 50.0, 1.25, 0, 1, 1, t0, end, t0, end)],
        "stay_id long, subject_id long, hadm_id long, gender string, race string, admission_age double, "
        "los_icu double, hospital_expire_flag int, hospstay_seq int, icustay_seq int, admittime timestamp_ntz, "
        "dischtime timestamp_ntz, icu_intime timestamp_ntz, icu_outtime timestamp_ntz",
    ).write.parquet(f"{scratch}/icustay_detail.parquet")
    spark.createDataFrame([(1, "EW EMER.", "Other", None, "HOME")],
                          "hadm_id long, admission_type string, insurance string, deathtime timestamp_ntz, "
                          "discharge_location string").write.parquet(f"{scratch}/admissions.parquet")
    spark.createDataFrame(
        [(1, t0 + dt.timedelta(minutes=m), CHART_ITEM[k], v, str(v)) for m, k, v in STORY],
        "stay_id long, charttime timestamp_ntz, itemid long, valuenum double, value string",
    ).write.parquet(f"{scratch}/chartevents.parquet")
    spark.createDataFrame(
        [(1, "Male", "50", "Caucasian", "Alive", 1800, -60, 2000, "Emergency", "Floor", "Alive", 2130, 1)],
        "patientunitstayid long, gender string, age string, ethnicity string, hospitaldischargestatus string, "
        "unitdischargeoffset long, hospitaladmitoffset long, hospitaldischargeoffset long, "
        "hospitaladmitsource string, unitdischargelocation string, unitdischargestatus string, "
        "hospitaldischargeyear long, hospitalid long",
    ).write.parquet(f"{scratch}/patient.parquet")
    spark.createDataFrame(
        [(i, 1, m, m, "Vital Signs", *NURSE_LABEL[k], repr(v)) for i, (m, k, v) in enumerate(STORY)],
        "nursingchartid long, patientunitstayid long, nursingchartoffset long, nursingchartentryoffset long, "
        "nursingchartcelltypecat string, nursingchartcelltypevallabel string, nursingchartcelltypevalname string, "
        "nursingchartvalue string",
    ).write.parquet(f"{scratch}/nursecharting.parquet")
    return scratch


def test_both_sources_give_the_same_hourly_vitals(spark, story_root):
    ts = TimestampedSource(spark, story_root).hourly_vital_grid
    off = OffsetSource(spark, story_root).hourly_vital_grid.withColumnRenamed("patientunitstayid", "stay_id")
    cols = [c for v in SHARED for c in (f"{v}_mean", f"{v}_count")]
    a = sorted(tuple(r) for r in ts.select("stay_id", "hours_in", *cols).collect())
    b = sorted(tuple(r) for r in off.select("stay_id", "hours_in", *cols).collect())
    assert len(a) == 31 and a == b
    first = {r["hours_in"]: r for r in ts.collect()}
    assert first[1]["heart_rate_mean"] == pytest.approx(95.0) and first[1]["heart_rate_count"] == 2
