"""Column helpers: code rules, unit conversions, bins and lenient parsing."""

from __future__ import annotations

import pytest

from wardgrid.catalog import CHARLSON_ICD9_RULES
from wardgrid.operators.codes import comorbidity_flags


def test_comorbidity_rules_on_made_up_codes(spark):
    # Made-up diagnosis rows for three stays.
    rows = [(1, "410.01"), (1, "425.5"), (2, "4471."), (2, "174.3"), (3, "V56.0"), (3, "042"), (4, None)]
    df = spark.createDataFrame(rows, "stay long, code string")
    got = {r["stay"]: r.asDict() for r in comorbidity_flags(df, "stay", "code", CHARLSON_ICD9_RULES).collect()}
    assert got[1]["myocardial_infarct"] == 1 and got[1]["congestive_heart_failure"] == 1
    assert got[2]["peripheral_vascular_disease"] == 1 and got[2]["malignant_cancer"] == 1
    assert got[3]["renal_disease"] == 1 and got[3]["aids"] == 1
    assert sum(v for k, v in got[4].items() if k != "stay") == 0
    assert len(CHARLSON_ICD9_RULES) == 17


def test_units(spark):
    from pyspark.sql import functions as F

    from wardgrid.functions.units import cvp_to_mmhg, fahrenheit_to_celsius, fio2_percent, litres_to_ml

    df = spark.createDataFrame([(98.6, 0.4, 2.5, "L", 10.0)], "f double, fio2 double, amt double, u string, cvp double")
    r = df.select(fahrenheit_to_celsius(F.col("f")).alias("c"), fio2_percent(F.col("fio2")).alias("p"),
                  litres_to_ml(F.col("amt"), F.col("u")).alias("ml"), cvp_to_mmhg(F.col("cvp")).alias("mm")).first()
    assert r["c"] == pytest.approx(37.0) and r["p"] == pytest.approx(40.0) and r["ml"] == 2500 and r["mm"] == 7


def test_bins_and_lenient_parse(spark):
    from pyspark.sql import functions as F

    from wardgrid.functions.bins import equal_width_bin, right_closed_band
    from wardgrid.functions.parse import age_from_text, parse_lenient

    df = spark.createDataFrame([(30.0, " 5.5 ", "> 89"), (30.01, "<0.01", "17"), (31.0, "NaN", "")],
                               "age double, t string, a string")
    out = df.select(right_closed_band(F.col("age"), (0, 30, 50), ("18-30", "31-50")).alias("b"),
                    equal_width_bin(F.col("age"), 0.0, 30.0, 20).alias("bin"),
                    parse_lenient("t").alias("v"), age_from_text("a").alias("y")).collect()
    assert [r["b"] for r in out] == ["18-30", "31-50", "31-50"]
    assert [r["bin"] for r in out] == [19, None, None]
    assert [r["v"] for r in out] == [5.5, None, None]
    assert [r["y"] for r in out] == [90.0, 17.0, None]
