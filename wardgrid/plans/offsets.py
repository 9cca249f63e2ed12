"""Adapter for the offset source (minutes from unit admission).

Times are whole minutes from unit admission and may be negative; buckets are
floor(minutes / 60w).  Methods cache their DataFrames on the instance, and
module-level functions taking ``(spark, root)`` are the runnable jobs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid import catalog
from wardgrid.config import DEFAULT, ExtractConfig
from wardgrid.functions.parse import parse_strict
from wardgrid.functions.recode import contains_any
from wardgrid.functions.time import minute_bucket
from wardgrid.operators import cleaning, grid, intervals, readings
from wardgrid.operators.readings import Rule
from wardgrid.plans import diagnoses
from wardgrid.session import keep_small
from wardgrid.sources.lookups import read_ids
from wardgrid.sources.tables import SourceTables

STAY = "patientunitstayid"
VITAL_CATEGORIES = ("Vital Signs", "Scores", "Other Vital Signs and Infusions")


class chart_label:
    """Predicate factory: nurse-chart row with this label and one of these names."""

    def __init__(self, label: str, *names: str):
        self.label = label
        self.names = names or (label,)

    def __call__(self) -> Column:
        return ((F.col("nursingchartcelltypevallabel") == self.label)
                & F.col("nursingchartcelltypevalname").isin(list(self.names)))


class either:
    """Predicate factory: any of several predicate factories."""

    def __init__(self, *parts):
        self.parts = parts

    def __call__(self) -> Column:
        cond = None
        for p in self.parts:
            cond = p() if cond is None else cond | p()
        return cond


# Nurse-charted vitals: variable, (label, name) and valid range.
VITAL_RULES = (
    Rule("heartrate", chart_label("Heart Rate"), 0, 9999, high_closed=True, raw="value_num"),
    Rule("respiratoryrate", chart_label("Respiratory Rate"), 0, 9999, True, True, raw="value_num"),
    Rule("spo2", chart_label("O2 Saturation"), 0, 100, True, True, raw="value_num"),
    Rule("nibp_systolic", chart_label("Non-Invasive BP", "Non-Invasive BP Systolic"), 0, 9999,
         high_closed=True, raw="value_num"),
    Rule("nibp_diastolic", chart_label("Non-Invasive BP", "Non-Invasive BP Diastolic"), 0, 9999,
         high_closed=True, raw="value_num"),
    Rule("nibp_mean", chart_label("Non-Invasive BP", "Non-Invasive BP Mean"), 0, 9999,
         high_closed=True, raw="value_num"),
    Rule("temperature", chart_label("Temperature", "Temperature (C)"), 14.2, 47, True, True, raw="value_num"),
    Rule("ibp_systolic", chart_label("Invasive BP", "Invasive BP Systolic"), 0, 9999,
         high_closed=True, raw="value_num"),
    Rule("ibp_diastolic", chart_label("Invasive BP", "Invasive BP Diastolic"), 0, 9999,
         high_closed=True, raw="value_num"),
    Rule("ibp_mean", either(chart_label("Invasive BP", "Invasive BP Mean"), chart_label("MAP (mmHg)", "Value")),
         0, 9999, high_closed=True, raw="value_num"),
)
VITAL_COLUMNS = ("heartrate", "respiratoryrate", "spo2", "nibp_systolic", "nibp_diastolic", "nibp_mean",
                 "temperature", "ibp_systolic", "ibp_diastolic", "ibp_mean")

# Labs kept from the lab table: output column and exact lab names.
LAB_NAMES = {
    "sodium": ("sodium",), "potassium": ("potassium",), "chloride": ("chloride",),
    "bicarbonate": ("bicarbonate",), "bun": ("BUN",), "creatinine": ("creatinine",), "calcium": ("calcium",),
    "hgb": ("Hgb",), "hct": ("Hct",), "wbc_x_1000": ("WBC x 1000",), "platelets_x_1000": ("platelets x 1000",),
    "lactate": ("lactate",), "albumin": ("albumin",), "total_bilirubin": ("total bilirubin",),
    "pt_inr": ("PT - INR",), "ptt": ("PTT",), "glucose": ("glucose", "bedside glucose"),
}
# Blood gases: output column, exact lab name and valid ranges (closed unless noted).
BLOOD_GAS_RULES = {
    "fio2": ("FiO2", ((0.2, 1.0), (20.0, 100.0))),
    "pao2": ("paO2", None),
    "paco2": ("paCO2", None),
    "ph": ("pH", ((6.3, 9999.0),)),
    "aniongap": ("anion gap", ((0.0, 9999.0),)),
    "baseexcess": ("Base Excess", ((-100.0, 100.0),)),
    "peep": ("PEEP", ((0.0, 9999.0),)),
    "basedeficit": ("Base Deficit", ()),
}
BLOOD_GAS_COLUMNS = ("fio2", "pao2", "paco2", "ph", "aniongap", "baseexcess", "peep")
HEPARIN_KEYWORD = "heparin"

# Canonical vital names of the offset grid, pooled from these sides.
CANONICAL_SIDES = {
    "heart_rate": ("heartrate",), "resp_rate": ("respiratoryrate",), "spo2": ("spo2",),
    "sbp": ("ibp_systolic", "nibp_systolic"), "dbp": ("ibp_diastolic", "nibp_diastolic"),
    "mbp": ("ibp_mean", "nibp_mean"), "sbp_ni": ("nibp_systolic",), "dbp_ni": ("nibp_diastolic",),
    "mbp_ni": ("nibp_mean",), "temperature": ("temperature",),
}
CANONICAL_VITALS = tuple(CANONICAL_SIDES)


def _mortality(c: str, first: str, second: str, first_value: int) -> Column:
    t = F.lower(F.col(c))
    return (F.when(t.contains(first), F.lit(first_value))
            .when(t.contains(second), F.lit(1 - first_value)).cast("int"))


class OffsetSource:
    """All stages of the offset-source extraction over one table root."""

    def __init__(self, spark: SparkSession, root: str, config: ExtractConfig = DEFAULT):
        self.spark = spark
        self.t = SourceTables(spark, root)
        self.cfg = config

    def use_stage(self, name: str, df: DataFrame) -> None:
        """Replace a stage (e.g. the cohort) with a saved copy; later stages build on it."""
        self.__dict__[name] = df

    @cached_property
    def cohort(self) -> DataFrame:
        """Unit stays of los_min..los_max rounded hours whose age text is not under age_min."""
        c = self.cfg
        p = self.t("patient")
        los = F.round(F.col("unitdischargeoffset") / F.lit(60.0), 0)
        young = [str(a) for a in range(0, int(c.age_min))]
        age_ok = F.coalesce(~F.col("age").isin(young), F.lit(True))
        kept = p.filter((los >= c.los_min) & (los <= c.los_max) & age_ok)
        if c.patient_group.lower() != "generic":
            ids = diagnoses.diagnosis_group_ids(diagnoses.offset_flags(self.t)).unionByName(diagnoses.offset_group_ids(self.t))
            kept = kept.join(ids.filter(F.col("patient_group") == c.patient_group.lower())
                             .select(F.col("stay_id").alias(STAY)), STAY, "left_semi")
        if c.custom_ids:
            ids = self.spark.createDataFrame([(int(i),) for i in c.custom_ids], f"{STAY} long")
            kept = kept.join(ids, STAY, "left_semi")
        if c.ids_file:
            kept = kept.join(read_ids(self.spark, c.ids_file, STAY), STAY, "left_semi")
        return keep_small(kept.select(
            STAY, "gender", "age", "ethnicity",
            _mortality("hospitaldischargestatus", "alive", "expired", 0).alias("hosp_mort"),
            los.cast("double").alias("icu_los_hours"), "hospitaladmitoffset", "hospitaldischargeoffset",
            F.lit(0).cast("long").alias("unitadmitoffset"), "unitdischargeoffset", "hospitaladmitsource",
            "unitdischargelocation", _mortality("unitdischargestatus", "alive", "expired", 0).alias("icu_mort"),
            "hospitaldischargeyear", "hospitalid"))

    @cached_property
    def stay_window(self) -> DataFrame:
        return self.cohort.select(STAY, "unitdischargeoffset",
                                  minute_bucket("unitdischargeoffset", self.cfg.width_hours).alias("max_hours"))

    @cached_property
    def time_grid(self) -> DataFrame:
        return grid.time_grid(self.stay_window, [STAY], "max_hours")

    @cached_property
    def stay_summary(self) -> DataFrame:
        """Every unit stay, unfiltered, with LOS in hours and two mortality flags."""
        p = self.t("patient")
        return p.select(
            STAY, "gender", "age", "ethnicity",
            F.round(F.col("unitdischargeoffset") / F.lit(60.0), 2).alias("icu_los_hours"),
            "hospitaldischargeyear", "hospitalid", "hospitaladmitsource",
            _mortality("hospitaldischargestatus", "expired", "alive", 1).alias("hospital_expire_flag"),
            _mortality("unitdischargestatus", "expired", "alive", 1).alias("death_in_icu"))

    # ---- nurse charting -------------------------------------------------------------
    def parsed_chart_text(self) -> DataFrame:
        nc = self.t("nursecharting")
        return nc.select("nursingchartid", parse_strict("nursingchartvalue").alias("value_num"))

    @cached_property
    def vitals(self) -> DataFrame:
        """Average valid vitals per stay, chart offset and entry offset."""
        nc = (self.t("nursecharting")
              .filter(F.col("nursingchartcelltypecat").isin(list(VITAL_CATEGORIES))
                      & (F.col("nursingchartoffset") >= 0))
              .withColumn("value_num", parse_strict("nursingchartvalue")))
        any_parsed = F.col("value_num").isNotNull() & readings.rule_predicate(VITAL_RULES)
        nc = nc.filter(any_parsed).join(self.cohort.select(STAY), STAY, "left_semi")
        out = readings.pivot_valid(
            nc.withColumnRenamed("nursingchartoffset", "chartoffset")
              .withColumnRenamed("nursingchartentryoffset", "entryoffset"),
            [STAY, "chartoffset", "entryoffset"], VITAL_RULES, "avg")
        return out.select(STAY, "chartoffset", "entryoffset", *VITAL_COLUMNS)

    # ---- labs ------------------------------------------------------------------------
    def clean_labs(self, names: list[str], valid: Column) -> DataFrame:
        """Conflicts dropped, validity applied, newest revision kept."""
        lab = (self.t("lab").filter(F.col("labname").isin(names))
               .select(STAY, "labname", "labresultoffset", "labresultrevisedoffset", "labresult")
               .join(self.cohort.select(STAY), STAY, "left_semi"))
        lab = readings.drop_conflicts(lab, [STAY, "labname", "labresultoffset", "labresultrevisedoffset"],
                                      "labresult").filter(valid)
        return readings.latest_revision(lab, [STAY, "labname", "labresultoffset"], "labresultrevisedoffset",
                                        ["labresult"])

    @cached_property
    def labs(self) -> DataFrame:
        names = sorted({n for ns in LAB_NAMES.values() for n in ns})
        kept = self.clean_labs(names, (F.col("labresult") > 0) & (F.col("labresult") <= 9999))
        kept = kept.filter(F.col("labresultoffset") >= 0).withColumnRenamed("labresultoffset", "chartoffset")
        cols = [F.max(F.when(F.col("labname").isin(list(ns)), F.col("labresult"))).alias(name)
                for name, ns in LAB_NAMES.items()]
        return kept.groupBy(STAY, "chartoffset").agg(*cols)

    @cached_property
    def blood_gases(self) -> DataFrame:
        r = F.col("labresult")
        valid = F.lit(False)
        for name, (labname, ranges) in BLOOD_GAS_RULES.items():
            this = F.col("labname") == labname
            if ranges is None:
                cond = (r > 0) & (r <= 9999)
            elif not ranges:
                continue
            else:
                cond = None
                for lo, hi in ranges:
                    part = (r >= lo) & (r <= hi)
                    cond = part if cond is None else cond | part
            valid = valid | (this & cond)
        names = [labname for labname, _ in BLOOD_GAS_RULES.values()]
        kept = self.clean_labs(names, F.coalesce(valid, F.lit(False)))
        kept = kept.filter(F.col("labresultoffset") >= 0).withColumnRenamed("labresultoffset", "chartoffset")
        cols = []
        for name in BLOOD_GAS_COLUMNS:
            labname = BLOOD_GAS_RULES[name][0]
            value = r
            if name == "fio2":
                value = F.when(r <= 1, r * 100).otherwise(r)
            cols.append(F.max(F.when(F.col("labname") == labname, value)).alias(name))
        return kept.groupBy(STAY, "chartoffset").agg(*cols)

    # ---- drug orders -----------------------------------------------------------------
    def _orders(self, name_test: Column) -> DataFrame:
        m = self.t("medication").filter(
            (F.col("drugordercancelled") == "No") & F.col("drugstartoffset").isNotNull()
            & F.col("drugstopoffset").isNotNull() & name_test)
        return m.join(self.stay_window.select(STAY, "unitdischargeoffset"), STAY)

    @cached_property
    def antibiotic_orders(self) -> DataFrame:
        """Uncancelled antibiotic orders of cohort stays, clamped and bucketed."""
        orders = self._orders(contains_any("drugname", catalog.ANTIBIOTIC_SUBSTRINGS))
        return intervals.clamp_offsets_to_buckets(orders, "drugstartoffset", "drugstopoffset",
                                                  "unitdischargeoffset", self.cfg.width_hours)

    def antibiotic_hours(self) -> DataFrame:
        covered = intervals.covered_buckets(self.antibiotic_orders.withColumn("treatment", F.lit("antibiotic")),
                                            [STAY], ["treatment"])
        return intervals.flags_on_grid(covered, self.time_grid, [STAY], "treatment", ["antibiotic"])

    def interval_attributes(self) -> DataFrame:
        """Drug name and route of the first order covering each covered bucket."""
        o = self.antibiotic_orders.filter(F.col("start_bucket") <= F.col("end_bucket"))
        covered = o.select(STAY, "drugname", "routeadmin", "drugstartoffset", "medicationid",
                           F.explode(F.sequence("start_bucket", "end_bucket")).alias("hours_in"))
        on_grid = covered.join(self.time_grid, [STAY, "hours_in"], "left_semi")
        return intervals.first_covering(on_grid, [STAY], "hours_in", ["drugname", "routeadmin"],
                                        ["drugstartoffset", "medicationid"])

    def order_span_hours(self, keyword: str = HEPARIN_KEYWORD) -> DataFrame:
        """Matching orders of a stay collapsed to one span, first start to last stop."""
        orders = self._orders(F.coalesce(F.lower(F.col("drugname")).contains(keyword), F.lit(False)))
        span = intervals.event_span(orders, [STAY, "unitdischargeoffset"], "drugstartoffset", "drugstopoffset")
        span = intervals.clamp_offsets_to_buckets(span, "drugstartoffset", "drugstopoffset",
                                                  "unitdischargeoffset", self.cfg.width_hours)
        flag = f"{keyword}_span"
        covered = intervals.covered_buckets(span.withColumn("treatment", F.lit(flag)), [STAY], ["treatment"])
        return intervals.flags_on_grid(covered, self.time_grid, [STAY], "treatment", [flag])

    # ---- hourly vital grid of canonical names ------------------------------------
    @cached_property
    def hourly_vital_grid(self) -> DataFrame:
        """Canonical-name hourly means and counts on the cohort grid (unmasked)."""
        v = self.vitals.withColumn("hours_in", minute_bucket("chartoffset", self.cfg.width_hours))
        stats = readings.bucket_stats_wide(v, [STAY, "hours_in"], VITAL_COLUMNS)
        wide = readings.pool_columns(stats, [STAY, "hours_in"], CANONICAL_SIDES)
        out = grid.align_to_grid(self.time_grid, wide, [STAY, "hours_in"],
                                 {f"{v_}_count": 0 for v_ in CANONICAL_VITALS})
        cols = [c for v_ in CANONICAL_VITALS for c in (f"{v_}_mean", f"{v_}_count")]
        return out.select(STAY, "hours_in", *[F.col(c).cast("long") if c.endswith("_count") else F.col(c)
                                              for c in cols])

    @cached_property
    def masked_vital_grid(self) -> DataFrame:
        if self.cfg.no_removal:
            return self.hourly_vital_grid
        high = {k: v for k, v in catalog.OUTLIER_HIGH_OFFSETS.items() if k in CANONICAL_VITALS}
        low = {k: v for k, v in catalog.OUTLIER_LOW_OFFSETS.items() if k in CANONICAL_VITALS}
        return cleaning.mask_outliers(self.hourly_vital_grid, high, low, CANONICAL_VITALS)

    def scaled_with(self, stats: dict) -> DataFrame:
        """Scale with statistics fitted on another source, matched by canonical name."""
        return cleaning.zscore(self.masked_vital_grid, stats, CANONICAL_VITALS)

    def imputed(self, scaled: DataFrame, masks: bool = False) -> DataFrame:
        return cleaning.impute(scaled, STAY, "hours_in", CANONICAL_VITALS, self.cfg.stay_mean_fill, masks=masks)


# ---- runnable jobs: (spark, root) -> DataFrame -----------------------------------

def cohort_offsets(spark: SparkSession, root: str, config: ExtractConfig = DEFAULT) -> DataFrame:
    """Offset-source cohort by rounded unit LOS and age text, with mortality flags."""
    return OffsetSource(spark, root, config).cohort


def stay_summary_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Every offset-source unit stay with LOS in hours and mortality flags."""
    return OffsetSource(spark, root).stay_summary


def parse_chart_text(spark: SparkSession, root: str) -> DataFrame:
    """Nurse-charted text strictly parsed into numbers."""
    return OffsetSource(spark, root).parsed_chart_text()


def vitals_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Average valid nurse-charted vitals per stay, chart and entry offset."""
    return OffsetSource(spark, root).vitals


def labs_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Labs with conflicts dropped, ranges applied, newest revision, one column per variable."""
    return OffsetSource(spark, root).labs


def blood_gas_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Blood gases with conflicts dropped, ranges applied, newest revision, FiO2 in percent."""
    return OffsetSource(spark, root).blood_gases


def antibiotic_hours_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Hourly antibiotic flag from uncancelled antibiotic orders."""
    return OffsetSource(spark, root).antibiotic_hours()


def order_span_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Hourly flag over the span from a stay's first to last heparin order."""
    return OffsetSource(spark, root).order_span_hours(HEPARIN_KEYWORD)


def interval_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Drug name and route of the first antibiotic order covering each hour."""
    return OffsetSource(spark, root).interval_attributes()


def zscore_transfer(spark: SparkSession, root: str) -> DataFrame:
    """Offset-source hourly vitals scaled with the timestamped source's fitted statistics."""
    from wardgrid.plans.timestamped import TimestampedSource

    stats = cleaning.collect_stats(TimestampedSource(spark, root).scaler())
    return OffsetSource(spark, root).scaled_with(stats)
