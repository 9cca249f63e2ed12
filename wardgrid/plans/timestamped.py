"""Adapter for the timestamped source (absolute times: ICU stays, admissions, charting, labs).

Each method builds one stage of the extraction as a lazy DataFrame; methods
cache their result on the instance, so a job that needs the cohort in five
places defines it once and Spark reuses the exchange.  Module-level
functions taking ``(spark, root)`` are the runnable jobs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardgrid import catalog
from wardgrid.config import DEFAULT, ExtractConfig
from wardgrid.functions.parse import parse_lenient
from wardgrid.functions.recode import map_value
from wardgrid.functions.time import MICROS_PER_HOUR, elapsed_micros, hour_bucket
from wardgrid.operators import cleaning, grid, intervals, readings
from wardgrid.operators.readings import Rule, items
from wardgrid.plans import diagnoses
from wardgrid.session import keep_small
from wardgrid.sources.lookups import read_ids
from wardgrid.sources.tables import SourceTables

# Bedside vital signs per chart time: variable, item codes and valid range
# (open bounds unless marked closed).
VITAL_RULES = (
    Rule("heart_rate", items(220045), 0, 9999),
    Rule("sbp", items(220179, 220050), 0, 9999),
    Rule("dbp", items(220180, 220051), 0, 9999),
    Rule("mbp", items(220052, 220181, 225312), 0, 9999),
    Rule("sbp_ni", items(220179), 0, 9999),
    Rule("dbp_ni", items(220180), 0, 9999),
    Rule("mbp_ni", items(220181), 0, 9999),
    Rule("resp_rate", items(220210, 224690), 0, 9999),
    Rule("temperature", items(223761), 70, 120, value=lambda v: (v - 32) / 1.8),
    Rule("temperature", items(223762), 10, 50),
    Rule("spo2", items(220277), 0, 100, high_closed=True),
    Rule("glucose", items(225664, 220621, 226537), 0, None),
)
TEMPERATURE_SITE_ITEM = 224642
VITALS = ("heart_rate", "sbp", "dbp", "mbp", "sbp_ni", "dbp_ni", "mbp_ni",
          "resp_rate", "temperature", "spo2", "glucose")
PER_TIME_COLUMNS = ("heart_rate", "sbp", "dbp", "mbp", "sbp_ni", "dbp_ni", "mbp_ni",
                    "resp_rate", "temperature", "temperature_site", "spo2", "glucose")

# Blood chemistry lab items, maximum per specimen.
CHEMISTRY_ITEMS = {
    "albumin": 50862, "globulin": 50930, "total_protein": 50976, "aniongap": 50868,
    "bicarbonate": 50882, "bun": 51006, "calcium": 50893, "chloride": 50902,
    "creatinine": 50912, "glucose": 50931, "sodium": 50983, "potassium": 50971,
}
# Blood count and coagulation lab items.
BLOOD_COUNT_ITEMS = {
    "hematocrit": 51221, "hemoglobin": 51222, "mch": 51248, "mchc": 51249, "mcv": 51250,
    "platelet": 51265, "rbc": 51279, "rdw": 51277, "wbc": 51301, "fibrinogen": 51214,
    "inr": 51237, "pt": 51274, "ptt": 51275,
}
# Pooled targets: (target, side, side variable).
POOL_SIDES = (
    ("glucose", "chemistry", "glucose"), ("glucose", "vitals", "glucose"),
    ("sodium", "chemistry", "sodium"), ("sodium", "extra", "Sodium"),
    ("chloride", "chemistry", "chloride"), ("chloride", "extra", "Chloride"),
    ("bicarbonate", "chemistry", "bicarbonate"), ("bicarbonate", "extra", "Bicarbonate"),
    ("creatinine", "chemistry", "creatinine"), ("creatinine", "extra", "Creatinine"),
    ("bun", "chemistry", "bun"), ("bun", "extra", "Blood urea nitrogen"),
    ("hemoglobin", "blood_count", "hemoglobin"), ("hemoglobin", "extra", "Hemoglobin"),
    ("platelet", "blood_count", "platelet"), ("platelet", "extra", "Platelets"),
    ("wbc", "blood_count", "wbc"), ("wbc", "extra", "White blood cell count"),
)

POOLED_LABS = tuple(dict.fromkeys(t for t, _, _ in POOL_SIDES))

VASOACTIVE_DRUGS = ("dopamine", "epinephrine", "norepinephrine", "phenylephrine",
                    "vasopressin", "dobutamine", "milrinone")
SHOCK_DRUGS = ("dopamine", "epinephrine", "norepinephrine", "phenylephrine", "vasopressin")
# Transfusion items by flag.
TRANSFUSION_ITEMS = {
    "rbc_trans": (225168, 226368, 227070),
    "platelets_trans": (225170, 226369, 227071),
    "ffp_trans": (220970, 226367, 227072),
}
HEPARIN_ITEMS = (225152, 225975, 229597, 230044)
COLLOID_ITEMS = (220864, 220862, 225174, 225795, 225796)
CRYSTALLOID_ITEMS = (225158, 225828, 225944, 225797, 225159, 225823, 225825, 225827, 225941, 226089)
INTERVENTIONS = ("vent", *VASOACTIVE_DRUGS, "heparin", "rbc_trans", "platelets_trans", "ffp_trans",
                 "colloid_bolus", "crystalloid_bolus")
CULTURE_FIELDS = ("positive", "screen", "has_sensitivity")
ARF_CHART_ITEMS = (224700, 220339)
ARF_LAB_ITEM = 50819
PEEP_VARIABLES = ("Positive end-expiratory pressure", "Positive end-expiratory pressure Set")
PEEP_UPPER = 30.0


def item_map(spark: SparkSession) -> DataFrame:
    """The fixed item map as a DataFrame (itemid, variable, label)."""
    rows = []
    for line in catalog.ITEM_MAP_CSV.strip().splitlines()[1:]:
        code, level2, level1 = line.split(",", 2)
        rows.append((int(code), level2, level1))
    return spark.createDataFrame(rows, "itemid long, variable string, label string")


def _in_window(t: str, start: str = "icu_intime", end: str = "icu_outtime"):
    return F.col(t).between(F.col(start), F.col(end))


def readmission_flags(icu: DataFrame, days: int = 30, slice_days: int = 30) -> DataFrame:
    """Per stay, the next stay of the same subject and a 30-day readmission flag.

    The next stay of d is, among the subject's stays c with c.intime >
    d.outtime, the one with the earliest outtime (then intime, then id).  This
    is an as-of lookup over stay ends (queries) and stay starts (candidates)
    in descending time, written without forming pairs of stays and without
    putting a whole subject in one task: the timeline is cut into
    ``slice_days`` slices; inside a (subject, slice) a window keeps the running
    minimum of the candidates seen so far, and a small window over the
    subject's per-slice minima supplies the best candidate of all later slices.
    """
    stays = icu.select("stay_id", "subject_id", "icu_intime", "icu_outtime")
    valid = stays.filter(F.col("icu_outtime").isNotNull() & F.col("icu_intime").isNotNull())
    cand_type = "struct<o:timestamp_ntz,i:timestamp_ntz,s:long>"
    queries = valid.select("subject_id", F.col("icu_outtime").alias("_t"), F.lit(0).alias("_kind"),
                           F.col("stay_id").alias("_query"), F.lit(None).cast(cand_type).alias("_cand"))
    cands = valid.select("subject_id", F.col("icu_intime").alias("_t"), F.lit(1).alias("_kind"),
                         F.lit(None).cast("long").alias("_query"),
                         F.struct(F.col("icu_outtime").alias("o"), F.col("icu_intime").alias("i"),
                                  F.col("stay_id").alias("s")).alias("_cand"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    events = queries.unionByName(cands).withColumn(
        "_slice", F.floor(F.timestamp_diff("DAY", epoch, F.col("_t")) / slice_days).cast("long"))
    local = (Window.partitionBy("subject_id", "_slice").orderBy(F.col("_t").desc(), F.col("_kind").asc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_slice = events.groupBy("subject_id", "_slice").agg(F.min("_cand").alias("_m"))
    later_w = (Window.partitionBy("subject_id").orderBy(F.col("_slice").desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    later = per_slice.select("subject_id", "_slice", F.min("_m").over(later_w).alias("_later"))
    nxt = (events.withColumn("_here", F.min("_cand").over(local))
           .filter(F.col("_kind") == 0)
           .join(later, ["subject_id", "_slice"], "left")
           .select(F.col("_query").alias("stay_id"), F.col("_t").alias("_out"),
                   F.least(F.col("_here"), F.col("_later")).alias("_next")))
    limit = F.lit(days * 24 * MICROS_PER_HOUR)
    out = stays.join(nxt, "stay_id", "left")
    flag = F.when(F.col("_next").isNotNull() & (elapsed_micros("_out", F.col("_next.i")) <= limit), 1).otherwise(0)
    return out.select("stay_id", "subject_id", F.col("_next.s").alias("next_stay_id"),
                      flag.cast("int").alias("readmission_30"))


class TimestampedSource:
    """All stages of the timestamped-source extraction over one table root."""

    def __init__(self, spark: SparkSession, root: str, config: ExtractConfig = DEFAULT):
        self.spark = spark
        self.t = SourceTables(spark, root)
        self.cfg = config

    def use_stage(self, name: str, df: DataFrame) -> None:
        """Replace a stage (e.g. the cohort) with a saved copy; later stages build on it."""
        self.__dict__[name] = df

    # ---- cohort -----------------------------------------------------------
    @cached_property
    def readmission(self) -> DataFrame:
        return readmission_flags(self.t("icustay_detail"))

    @cached_property
    def patient_group_ids(self) -> DataFrame:
        """(patient_group, stay_id) for the 'arf' and 'shock' groups."""
        ce = (self.t("chartevents").filter(F.col("itemid").isin(list(ARF_CHART_ITEMS))
                                            & F.col("stay_id").isNotNull())
              .select("stay_id"))
        icu = self.t("icustay_detail").select("stay_id", "subject_id", "icu_intime", "icu_outtime")
        lab = (self.t("labevents").filter(F.col("itemid") == ARF_LAB_ITEM)
               .select("subject_id", "charttime")
               .join(icu, "subject_id").filter(_in_window("charttime")).select("stay_id"))
        vent = self.t("ventilation").filter(F.col("stay_id").isNotNull()).select("stay_id")
        arf = ce.unionByName(lab).unionByName(vent).select(F.lit("arf").alias("patient_group"), "stay_id")
        cond = None
        for d in SHOCK_DRUGS:
            cond = F.col(d).isNotNull() if cond is None else cond | F.col(d).isNotNull()
        shock = (self.t("vasoactive_agent").filter(cond & F.col("stay_id").isNotNull())
                 .select(F.lit("shock").alias("patient_group"), "stay_id"))
        return arf.unionByName(shock).distinct()

    @cached_property
    def cohort(self) -> DataFrame:
        """First ICU stay of the first admission, adult, LOS within limits.

        One row per stay, so it is small next to the event tables; it is kept
        in memory because every stage joins to it.
        """
        c = self.cfg
        icu = self.t("icustay_detail")
        span = elapsed_micros("icu_intime", "icu_outtime")
        kept = icu.filter(
            F.col("hadm_id").isNotNull() & F.col("stay_id").isNotNull()
            & (F.col("hospstay_seq") == 1) & (F.col("icustay_seq") == 1)
            & (F.col("admission_age") >= F.lit(float(c.age_min)))
            & F.col("icu_outtime").isNotNull()
            & (span >= F.lit(c.los_min * MICROS_PER_HOUR)) & (span <= F.lit(c.los_max * MICROS_PER_HOUR)))
        adm = self.t("admissions").select("hadm_id", "admission_type", "insurance", "deathtime",
                                          "discharge_location")
        j = kept.join(adm, "hadm_id").join(self.readmission.select("stay_id", "readmission_30"), "stay_id", "left")
        if c.patient_group.lower() != "generic":
            group = c.patient_group.lower()
            ids = (diagnoses.diagnosis_group_ids(diagnoses.timestamped_flags(self.t)) if group in diagnoses.DIAGNOSIS_GROUPS
                   else self.patient_group_ids).filter(F.col("patient_group") == group)
            j = j.join(ids.select("stay_id"), "stay_id", "left_semi")
        if c.custom_ids:
            ids = self.spark.createDataFrame([(int(i),) for i in c.custom_ids], "stay_id long")
            j = j.join(ids, "stay_id", "left_semi")
        if c.ids_file:
            j = j.join(read_ids(self.spark, c.ids_file), "stay_id", "left_semi")
        mort_icu = F.when(F.col("deathtime").between(F.col("icu_intime"), F.col("icu_outtime")), 1).otherwise(0)
        mort_hosp = F.when(F.col("deathtime").between(F.col("admittime"), F.col("dischtime")), 1).otherwise(0)
        return keep_small(j.select(
            "subject_id", "hadm_id", "stay_id", "gender", F.col("admission_age").alias("age"), "race",
            "hospital_expire_flag", "hospstay_seq", "los_icu", "admittime", "dischtime", "icu_intime",
            "icu_outtime", "admission_type", "insurance", "deathtime", "discharge_location",
            mort_icu.cast("int").alias("mort_icu"), mort_hosp.cast("int").alias("mort_hosp"),
            F.coalesce(F.col("readmission_30"), F.lit(0)).cast("int").alias("readmission_30"),
        ).distinct())

    @cached_property
    def stay_window(self) -> DataFrame:
        """(stay_id, subject_id, hadm_id, icu_intime, icu_outtime, max_hours) of cohort stays."""
        return self.cohort.select(
            "stay_id", "subject_id", "hadm_id", "icu_intime", "icu_outtime",
            hour_bucket("icu_intime", "icu_outtime", self.cfg.width_hours).alias("max_hours"))

    @cached_property
    def time_grid(self) -> DataFrame:
        return grid.time_grid(self.stay_window, ["stay_id", "subject_id", "hadm_id"], "max_hours")

    @cached_property
    def static_table(self) -> DataFrame:
        """One row per cohort stay: demographics, admission attributes, outcomes, last bucket."""
        return self.cohort.join(self.stay_window.select("stay_id", "max_hours"), "stay_id").select(
            "stay_id", "subject_id", "hadm_id", "gender", "age", "race", "hospital_expire_flag",
            "los_icu", "admission_type", "insurance", "discharge_location", "mort_icu", "mort_hosp",
            "readmission_30", "max_hours")

    # ---- bedside vitals -----------------------------------------------------
    @cached_property
    def _vitals_with_start(self) -> DataFrame:
        codes = sorted({code for r in VITAL_RULES for code in _codes(r)} | {TEMPERATURE_SITE_ITEM})
        ce = (self.t("chartevents")
              .filter(F.col("stay_id").isNotNull() & F.col("itemid").isin(codes))
              .select("stay_id", "charttime", "itemid", "valuenum", "value"))
        win = self.stay_window.select("stay_id", "subject_id", "hadm_id", "icu_intime", "icu_outtime")
        j = ce.join(win, "stay_id").filter(_in_window("charttime"))
        site = F.max(F.when(F.col("itemid") == TEMPERATURE_SITE_ITEM, F.col("value"))).alias("temperature_site")
        return readings.pivot_valid(j, ["stay_id", "subject_id", "hadm_id", "icu_intime", "charttime"],
                                    VITAL_RULES, "avg", round_to={"temperature": 2}, extra=[site])

    @cached_property
    def vitals_per_charttime(self) -> DataFrame:
        return self._vitals_with_start.select("stay_id", "subject_id", "hadm_id", "charttime", *PER_TIME_COLUMNS)

    @cached_property
    def bucket_stats(self) -> DataFrame:
        """Long (stay_id, hours_in, variable, mean, count) from per-time vitals."""
        v = self._vitals_with_start.withColumn(
            "hours_in", hour_bucket("icu_intime", "charttime", self.cfg.width_hours))
        long = readings.unpivot_values(v.select("stay_id", "hours_in", *VITALS), ["stay_id", "hours_in"], VITALS)
        return readings.bucket_stats_long(long, ["stay_id", "hours_in"])

    @cached_property
    def hourly_vital_grid(self) -> DataFrame:
        """Every grid hour with ``<vital>_mean`` and ``<vital>_count``; empty hours count 0."""
        v = self._vitals_with_start.withColumn(
            "hours_in", hour_bucket("icu_intime", "charttime", self.cfg.width_hours))
        wide = readings.bucket_stats_wide(v, ["stay_id", "hours_in"], VITALS)
        cols = [c for v_ in VITALS for c in (f"{v_}_mean", f"{v_}_count")]
        out = grid.align_to_grid(self.time_grid.select("stay_id", "hours_in"), wide, ["stay_id", "hours_in"],
                                 {f"{v_}_count": 0 for v_ in VITALS})
        return out.select("stay_id", "hours_in", *[F.col(c).cast("long") if c.endswith("_count") else F.col(c)
                                                   for c in cols])

    # ---- cleaning of the vital grid -----------------------------------------
    @cached_property
    def masked_vital_grid(self) -> DataFrame:
        if self.cfg.no_removal:
            return self.hourly_vital_grid
        return cleaning.mask_outliers(self.hourly_vital_grid, catalog.OUTLIER_HIGH_TIMESTAMPED,
                                      catalog.OUTLIER_LOW_TIMESTAMPED, VITALS)

    def scaler(self, masked: DataFrame | None = None, stays: DataFrame | None = None) -> DataFrame:
        """Fitted (variable, n, mean, std); optionally over a subset of stays."""
        m = masked if masked is not None else self.masked_vital_grid
        if stays is not None:
            m = m.join(stays.select("stay_id"), "stay_id", "left_semi")
        return cleaning.fit_scaler(m, VITALS)

    def scaled_vital_grid(self, masked: DataFrame | None = None, stats: dict | None = None) -> DataFrame:
        m = masked if masked is not None else self.masked_vital_grid
        if stats is None:
            # Two passes over the masked grid (fit, then apply): keep it between them.
            m = m.persist()
            stats = cleaning.collect_stats(self.scaler(m))
        return cleaning.zscore(m, stats, VITALS)

    def imputed_vital_grid(self, scaled: DataFrame | None = None, masks: bool = False) -> DataFrame:
        z = scaled if scaled is not None else self.scaled_vital_grid()
        return cleaning.impute(z, "stay_id", "hours_in", VITALS, self.cfg.stay_mean_fill, masks=masks)

    def observation_mask(self, masked: DataFrame | None = None) -> DataFrame:
        m = masked if masked is not None else self.masked_vital_grid
        return cleaning.observation_mask(m, ["stay_id", "hours_in"], VITALS)

    # ---- labs -----------------------------------------------------------------
    @cached_property
    def chemistry_per_specimen(self) -> DataFrame:
        codes = list(CHEMISTRY_ITEMS.values())
        le = self.t("labevents").filter(
            F.col("itemid").isin(codes) & F.col("valuenum").isNotNull() & (F.col("valuenum") <= 9999)
            & ((F.col("valuenum") > 0) | (F.col("itemid") == CHEMISTRY_ITEMS["aniongap"]))).join(
            self.stay_window.select("subject_id"), "subject_id", "left_semi")
        spec = le.groupBy("specimen_id").agg(
            F.max("subject_id").alias("subject_id"), F.max("charttime").alias("charttime"),
            *[F.max(F.when(F.col("itemid") == code, F.col("valuenum"))).alias(name)
              for name, code in CHEMISTRY_ITEMS.items()])
        win = self.stay_window.select("stay_id", "subject_id", "icu_intime", "icu_outtime")
        return (spec.join(win, "subject_id").filter(_in_window("charttime"))
                .select("stay_id", "specimen_id", "subject_id", "charttime", *CHEMISTRY_ITEMS))

    @cached_property
    def blood_count_per_specimen(self) -> DataFrame:
        codes = list(BLOOD_COUNT_ITEMS.values())
        le = (self.t("labevents").filter(F.col("itemid").isin(codes) & F.col("specimen_id").isNotNull())
              .join(self.stay_window.select("subject_id"), "subject_id", "left_semi"))
        spec = le.groupBy("specimen_id").agg(
            F.max("subject_id").alias("subject_id"), F.max("charttime").alias("charttime"),
            *[F.max(F.when(F.col("itemid") == code, F.col("valuenum"))).alias(name)
              for name, code in BLOOD_COUNT_ITEMS.items()])
        win = self.stay_window.select("stay_id", "subject_id", "icu_intime", "icu_outtime")
        placed = spec.join(win, "subject_id").filter(_in_window("charttime"))
        return readings.unpivot_values(placed, ["stay_id", "specimen_id", "charttime"], list(BLOOD_COUNT_ITEMS)).select(
            "stay_id", "specimen_id", "variable", "charttime", "value")

    @cached_property
    def chart_lab_extra(self) -> DataFrame:
        return self.extra_values()

    def extra_values(self, variables: tuple[str, ...] = ()) -> DataFrame:
        """Mapped chart and lab items of cohort stays; only the items of ``variables`` are read when given."""
        imap = item_map(self.spark)
        if variables:
            imap = imap.filter(F.col("variable").isin(list(variables)))
        codes = _map_codes(variables)
        chart_codes = [r for r in codes if r >= 200000]
        lab_codes = [r for r in codes if r < 200000]
        win = self.stay_window.select("stay_id", "hadm_id", "icu_intime", "icu_outtime")
        chart = (self.t("chartevents")
                 .filter(F.col("itemid").isin(chart_codes) & F.col("valuenum").isNotNull()
                         & F.col("stay_id").isNotNull())
                 .select("stay_id", "charttime", "itemid", "value", "valueuom")
                 .join(win.drop("hadm_id"), "stay_id").filter(_in_window("charttime"))
                 .select("stay_id", "charttime", "itemid", "value", "valueuom"))
        lab = (self.t("labevents")
               .filter(F.col("itemid").isin(lab_codes) & (F.col("valuenum") > 0) & F.col("hadm_id").isNotNull())
               .select("hadm_id", "charttime", "itemid", "value", "valueuom")
               .join(win, "hadm_id").filter(_in_window("charttime"))
               .select("stay_id", "charttime", "itemid", "value", "valueuom").distinct())
        both = chart.unionByName(lab)
        return (both.join(F.broadcast(imap.select("itemid", "variable").distinct()), "itemid")
                .select("stay_id", "charttime", "itemid", "variable",
                        parse_lenient("value").alias("value_num"), "valueuom"))

    def item_lookup(self) -> DataFrame:
        """(source, itemid, variable, n_rows): mapped and unmapped item codes."""
        counts = (self.t("chartevents").groupBy("itemid").count().withColumn("source", F.lit("chart"))
                  .unionByName(self.t("labevents").groupBy("itemid").count().withColumn("source", F.lit("lab"))))
        imap = item_map(self.spark).select("itemid", "variable").distinct()
        return (counts.join(F.broadcast(imap), "itemid", "left")
                .select("source", "itemid", "variable", F.col("count").cast("long").alias("n_rows")))

    def _side_stats(self, side: str) -> DataFrame:
        """Hourly (stay_id, hours_in, variable, mean, count) of one pooling side."""
        starts = self.stay_window.select("stay_id", "icu_intime")
        w = self.cfg.width_hours
        if side == "vitals":
            long = readings.unpivot_values(self._vitals_with_start.select(
                "stay_id", "icu_intime", "charttime", "glucose"), ["stay_id", "icu_intime", "charttime"], ["glucose"])
        elif side == "chemistry":
            names = sorted({v for _, s, v in POOL_SIDES if s == "chemistry"})
            long = readings.unpivot_values(self.chemistry_per_specimen.select("stay_id", "specimen_id", "charttime",
                                                                               *names),
                                           ["stay_id", "specimen_id", "charttime"], names).join(starts, "stay_id")
        elif side == "blood_count":
            long = (self.blood_count_per_specimen.filter(F.col("value").isNotNull())
                    .select("stay_id", "charttime", "variable", "value").join(starts, "stay_id"))
        else:
            wanted = tuple(v for _, s, v in POOL_SIDES if s == "extra")
            long = (self.extra_values(wanted).select("stay_id", "charttime", "variable", F.col("value_num").alias("value"))
                    .join(starts, "stay_id"))
        long = long.withColumn("hours_in", hour_bucket("icu_intime", "charttime", w))
        stats = readings.bucket_stats_long(long, ["stay_id", "hours_in"])
        return stats.withColumn("variable", F.concat(F.lit(side + ":"), F.col("variable")))

    @cached_property
    def pooled_variables(self) -> DataFrame:
        mapping = self.spark.createDataFrame([(f"{s}:{v}", t) for t, s, v in POOL_SIDES],
                                             "variable string, target string")
        sides = None
        for side in ("vitals", "chemistry", "blood_count", "extra"):
            s = self._side_stats(side)
            sides = s if sides is None else sides.unionByName(s)
        return readings.pool_variables(sides, mapping, ["stay_id", "hours_in"])

    @cached_property
    def lab_grid(self) -> DataFrame:
        """Pooled lab variables on every grid hour: ``<lab>_mean`` and ``<lab>_count``,
        implausible hourly means blanked with the same bounds as the vitals."""
        labs = POOLED_LABS
        wide = grid.bucket_pivot(self.pooled_variables, ["stay_id", "hours_in"], "variable", labs)
        out = grid.align_to_grid(self.time_grid.select("stay_id", "hours_in"), wide, ["stay_id", "hours_in"],
                                 {f"{v}_count": 0 for v in labs})
        out = out.select("stay_id", "hours_in", *[F.col(f"{v}_{s}").cast("long" if s == "count" else "double")
                                                  .alias(f"{v}_{s}") for v in labs for s in ("mean", "count")])
        if self.cfg.no_removal:
            return out
        return cleaning.mask_outliers(out, catalog.OUTLIER_HIGH_TIMESTAMPED, catalog.OUTLIER_LOW_TIMESTAMPED, labs)

    # ---- cultures -------------------------------------------------------------
    @cached_property
    def culture_features(self) -> DataFrame:
        m = self.t("microbiologyevents").filter(F.col("charttime").isNotNull())
        win = self.stay_window.select("stay_id", "subject_id", "icu_intime", "icu_outtime")
        j = m.join(win, "subject_id").filter(_in_window("charttime"))
        def flag(cond):
            return F.when(cond, 1).otherwise(0).cast("int")

        return j.select(
            "microevent_id", "stay_id", "charttime",
            hour_bucket("icu_intime", "charttime", self.cfg.width_hours).alias("hours_in"),
            F.col("spec_type_desc").alias("specimen"),
            map_value("spec_type_desc", catalog.CULTURE_SITE_MAP).alias("culturesite"),
            flag(F.coalesce(F.col("test_name").contains("SCREEN"), F.lit(False))).alias("screen"),
            flag(F.col("org_name").isNotNull() & (F.col("org_name") != "NEGATIVE")).alias("positive"),
            flag(F.col("interpretation").isNotNull()).alias("has_sensitivity"))

    @cached_property
    def culture_grid(self) -> DataFrame:
        order = ["charttime", "microevent_id"]
        per_bucket = self.culture_features.groupBy("stay_id", "hours_in").agg(
            *[readings.last_non_null(f, order).alias(f"{f}_last") for f in CULTURE_FIELDS],
            readings.last_non_null("culturesite", order).alias("_site"))
        g = grid.align_to_grid(self.time_grid.select("stay_id", "hours_in"), per_bucket, ["stay_id", "hours_in"])
        cols = []
        for f in CULTURE_FIELDS:
            cols += [F.col(f"{f}_last").cast("int").alias(f"{f}_last"),
                     F.col(f"{f}_last").isNotNull().cast("int").alias(f"{f}_mask")]
        return g.select("stay_id", "hours_in", *cols, *cleaning.one_hot("_site", catalog.CULTURE_SITE_COLUMNS))

    # ---- interventions ---------------------------------------------------------
    def treatment_intervals(self, flags: tuple[str, ...] = INTERVENTIONS) -> DataFrame:
        """(stay_id, starttime, endtime, treatment) from every treatment source."""
        parts = []
        if "vent" in flags:
            parts.append(self.t("ventilation").select("stay_id", "starttime", "endtime",
                                                      F.lit("vent").alias("treatment")))
        drugs = [d for d in VASOACTIVE_DRUGS if d in flags]
        if drugs:
            va = self.t("vasoactive_agent").select("stay_id", "starttime", "endtime", *drugs)
            parts.append(va.unpivot(["stay_id", "starttime", "endtime"], drugs, "treatment", "_rate")
                         .filter(F.col("_rate").isNotNull()).drop("_rate"))
        inputs = [f for f in ("heparin", *TRANSFUSION_ITEMS, "colloid_bolus", "crystalloid_bolus") if f in flags]
        if inputs:
            parts.append(self._input_intervals(inputs))
        if not parts:
            return self.spark.createDataFrame([], "stay_id long, starttime timestamp_ntz, endtime timestamp_ntz, "
                                                  "treatment string")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _input_intervals(self, flags: list[str]) -> DataFrame:
        ie = self.t("inputevents")
        rate, ruom, amt, auom = F.col("rate"), F.col("rateuom"), F.col("amount"), F.col("amountuom")
        item = F.col("itemid")
        conds = {}
        for f, codes in TRANSFUSION_ITEMS.items():
            conds[f] = item.isin(list(codes)) & (amt > 0)
        conds["heparin"] = item.isin(list(HEPARIN_ITEMS)) & (amt > 0)
        status_ok = F.col("statusdescription").isNotNull() & (F.col("statusdescription") != "Rewritten")
        conds["colloid_bolus"] = status_ok & item.isin(list(COLLOID_ITEMS)) & (
            ((ruom == "mL/hour") & (rate > 100)) | ((ruom == "mL/min") & (rate > F.lit(100 / 60)))
            | ((ruom == "mL/kg/hour") & (rate * F.col("patientweight") > 100)))
        conds["crystalloid_bolus"] = status_ok & item.isin(list(CRYSTALLOID_ITEMS)) & (
            (rate.isNotNull() & (((ruom == "mL/hour") & (rate > 248)) | ((ruom == "mL/min") & (rate > F.lit(248 / 60)))))
            | (rate.isNull() & (((auom == "L") & (amt > 0.248)) | ((auom == "ml") & (amt > 248)))))
        tags = F.array(*[F.when(F.coalesce(conds[f], F.lit(False)), F.lit(f)) for f in flags])
        any_cond = None
        for f in flags:
            any_cond = conds[f] if any_cond is None else any_cond | conds[f]
        return (ie.filter(F.coalesce(any_cond, F.lit(False)))
                .select("stay_id", "starttime", "endtime", F.explode(F.array_compact(tags)).alias("treatment")))

    def intervention_hours(self, flags: tuple[str, ...] = INTERVENTIONS) -> DataFrame:
        """0/1 per flag on every grid row, from intervals clamped to the stay."""
        win = self.stay_window.select("stay_id", "icu_intime", "icu_outtime")
        iv = intervals.overlapping_stay(self.treatment_intervals(flags), win, "stay_id")
        iv = intervals.clamp_to_buckets(iv, width_hours=self.cfg.width_hours)
        covered = intervals.covered_buckets(iv, ["stay_id"], ["treatment"])
        return intervals.flags_on_grid(covered, self.time_grid, ["stay_id"], "treatment", list(flags))

    @cached_property
    def intervention_matrix(self) -> DataFrame:
        return self.intervention_hours(INTERVENTIONS)

    def stays_without_events(self) -> DataFrame:
        """(treatment, stay_id) for cohort stays with no record of the treatment."""
        stays = self.cohort.select("stay_id")
        sources = {
            "ventilation": self.t("ventilation").select("stay_id"),
            "vasoactive": self.t("vasoactive_agent").select("stay_id"),
            "transfusion": self.t("inputevents").filter(F.col("itemid").isin(
                [c for codes in TRANSFUSION_ITEMS.values() for c in codes])).select("stay_id"),
        }
        out = None
        for name, ids in sources.items():
            part = stays.join(ids, "stay_id", "left_anti").select(F.lit(name).alias("treatment"), "stay_id")
            out = part if out is None else out.unionByName(part)
        return out

    def key_set_check(self, vital: DataFrame | None = None, inv: DataFrame | None = None,
                      static: DataFrame | None = None) -> DataFrame:
        """Stays present in some but not all of the vital, intervention and static outputs."""
        sets = {"in_vital": vital if vital is not None else self.hourly_vital_grid,
                "in_inv": inv if inv is not None else self.intervention_matrix,
                "in_static": static if static is not None else self.static_table}
        tagged = None
        for name, df in sets.items():
            part = df.select("stay_id", F.lit(name).alias("_set"))
            tagged = part if tagged is None else tagged.unionByName(part)
        flags = tagged.groupBy("stay_id").agg(*[F.max(F.col("_set") == F.lit(n)).alias(n) for n in sets])
        return flags.filter(~(F.col("in_vital") & F.col("in_inv") & F.col("in_static")))


def _codes(rule: Rule) -> tuple[int, ...]:
    """Item codes a vital rule matches."""
    return rule.match.codes


def _map_codes(variables: tuple[str, ...] = ()) -> list[int]:
    """Item codes of the item map, or of some of its variables."""
    rows = (line.split(",", 2) for line in catalog.ITEM_MAP_CSV.strip().splitlines()[1:])
    return sorted({int(code) for code, variable, _ in rows if not variables or variable in variables})


# ---- runnable jobs: (spark, root) -> DataFrame -----------------------------------

def cohort_timestamped(spark: SparkSession, root: str, config: ExtractConfig = DEFAULT) -> DataFrame:
    """Cohort of first ICU stays of first admissions with outcomes and readmission."""
    return TimestampedSource(spark, root, config).cohort


def readmission_flag(spark: SparkSession, root: str) -> DataFrame:
    """Next ICU stay of the same patient and whether it began within 30 days."""
    return TimestampedSource(spark, root).readmission


def patient_group_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stay ids of the respiratory-failure ('arf') and shock ('shock') groups."""
    return TimestampedSource(spark, root).patient_group_ids


def time_grid(spark: SparkSession, root: str, config: ExtractConfig = DEFAULT) -> DataFrame:
    """Every (stay, hour) from 0 to the stay's last bucket."""
    return TimestampedSource(spark, root, config).time_grid


def static_table_timestamped(spark: SparkSession, root: str, config: ExtractConfig = DEFAULT) -> DataFrame:
    """One row per cohort stay with demographics, outcomes and the last bucket."""
    return TimestampedSource(spark, root, config).static_table


def vitals_per_charttime(spark: SparkSession, root: str) -> DataFrame:
    """Average valid vitals per stay and chart time, one column per vital."""
    return TimestampedSource(spark, root).vitals_per_charttime


def bucket_stats(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean and count per stay and vital, long form."""
    return TimestampedSource(spark, root).bucket_stats


def hourly_vital_grid(spark: SparkSession, root: str, config: ExtractConfig = DEFAULT) -> DataFrame:
    """Every hour of every cohort stay with each vital's mean and count."""
    return TimestampedSource(spark, root, config).hourly_vital_grid


def mask_outliers(spark: SparkSession, root: str, no_removal: bool = False) -> DataFrame:
    """The hourly vital grid with implausible hourly means blanked."""
    return TimestampedSource(spark, root, ExtractConfig(no_removal=no_removal)).masked_vital_grid


def fit_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample standard deviation of each vital's masked hourly means."""
    return TimestampedSource(spark, root).scaler()


def zscore(spark: SparkSession, root: str) -> DataFrame:
    """Masked hourly means standardised with the fitted statistics."""
    return TimestampedSource(spark, root).scaled_vital_grid()


def impute(spark: SparkSession, root: str) -> DataFrame:
    """Scaled hourly means with every gap filled (forward, stay mean, zero)."""
    return TimestampedSource(spark, root).imputed_vital_grid()


def observation_mask(spark: SparkSession, root: str) -> DataFrame:
    """1 where a vital was observed (after masking) in the hour, else 0."""
    return TimestampedSource(spark, root).observation_mask()


def chemistry_per_specimen(spark: SparkSession, root: str) -> DataFrame:
    """Maximum valid chemistry analytes per specimen, placed in its ICU stay."""
    return TimestampedSource(spark, root).chemistry_per_specimen


def blood_count_per_specimen(spark: SparkSession, root: str) -> DataFrame:
    """Blood count and coagulation analytes per specimen, long form."""
    return TimestampedSource(spark, root).blood_count_per_specimen


def chart_lab_extra(spark: SparkSession, root: str) -> DataFrame:
    """Extra mapped chart and lab items of cohort stays, values parsed from text."""
    return TimestampedSource(spark, root).chart_lab_extra


def item_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per item code with its mapped variable, NULL when unmapped."""
    return TimestampedSource(spark, root).item_lookup()


def pool_variables(spark: SparkSession, root: str) -> DataFrame:
    """Synonym measurements merged into one hourly mean and count per target."""
    return TimestampedSource(spark, root).pooled_variables


def culture_features(spark: SparkSession, root: str) -> DataFrame:
    """Cultures of cohort stays with site, positive, screen and sensitivity flags."""
    return TimestampedSource(spark, root).culture_features


def culture_grid(spark: SparkSession, root: str) -> DataFrame:
    """Last culture values per hour with masks and the site one-hot columns."""
    return TimestampedSource(spark, root).culture_grid


def ventilation_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly ventilation flag from respiratory-support episodes."""
    return TimestampedSource(spark, root).intervention_hours(("vent",))


def vasoactive_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly flag per vasoactive drug."""
    return TimestampedSource(spark, root).intervention_hours(VASOACTIVE_DRUGS)


def transfusion_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly red-cell, platelet and plasma transfusion flags."""
    return TimestampedSource(spark, root).intervention_hours(tuple(TRANSFUSION_ITEMS))


def heparin_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly heparin infusion flag."""
    return TimestampedSource(spark, root).intervention_hours(("heparin",))


def bolus_fluid_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly colloid and crystalloid bolus flags."""
    return TimestampedSource(spark, root).intervention_hours(("colloid_bolus", "crystalloid_bolus"))


def intervention_matrix(spark: SparkSession, root: str) -> DataFrame:
    """All fourteen intervention flags on the full cohort grid."""
    return TimestampedSource(spark, root).intervention_matrix


def stays_without_events(spark: SparkSession, root: str) -> DataFrame:
    """Cohort stays with no record of ventilation, vasoactives or transfusion."""
    return TimestampedSource(spark, root).stays_without_events()


def key_set_check(spark: SparkSession, root: str) -> DataFrame:
    """Stays missing from any of the vital, intervention and static outputs."""
    return TimestampedSource(spark, root).key_set_check()


def hourly_lab_grid(spark: SparkSession, root: str, config: ExtractConfig = DEFAULT) -> DataFrame:
    """Every hour of every cohort stay with the pooled lab variables' means and counts, outliers blanked."""
    return TimestampedSource(spark, root, config).lab_grid
