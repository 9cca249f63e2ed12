"""Panels beyond the basic ones: specimen values, coma scores, and the offset source's cultures and treatments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardgrid import catalog
from wardgrid.functions.parse import parse_strict
from wardgrid.functions.recode import contains_any, map_value
from wardgrid.functions.time import hour_bucket, minute_bucket
from wardgrid.operators import cleaning, grid, intervals, readings
from wardgrid.plans.diagnoses import drug_intervals
from wardgrid.plans.offsets import STAY, OffsetSource
from wardgrid.plans.timestamped import TimestampedSource

# Laboratory items of each panel variable.
SPECIMEN_ITEMS = {
    "so2": 50817, "po2": 50821, "pco2": 50818, "fio2": 50816, "ph": 50820, "baseexcess": 50802, "totalco2": 50804, "calcium": 50808,
    "lactate": 50813, "alt": 50861, "alp": 50863, "ast": 50878, "amylase": 50867, "bilirubin_total": 50885, "bilirubin_direct": 50883,
    "bilirubin_indirect": 50884, "ck_cpk": 50910, "ck_mb": 50911, "ggt": 50927, "ld_ldh": 50954, "troponin_t": 51003, "ntprobnp": 50963,
    "basophils": 51146, "eosinophils": 51200, "lymphocytes": 51244, "monocytes": 51254, "neutrophils": 51256, "atypical_lymphocytes": 51143,
    "bands": 51144, "immature_granulocytes": 52135, "metamyelocytes": 51251, "nrbc": 51257, "crp": 50889,
}
# Item and largest value of the three parts of the coma score.
COMA_ITEMS = {"eyes": (220739, 4), "verbal": (223900, 5), "motor": (223901, 6)}
OFFSET_CULTURE_SITES = {
    "Blood, Venipuncture": "cul_site0", "Urine, Catheter Specimen": "cul_site1", "Urine, Voided Specimen": "cul_site1",
    "Nasopharynx": "cul_site2", "Stool": "cul_site3", "Sputum, Tracheal Specimen": "cul_site4", "Sputum, Expectorated": "cul_site4",
    "CSF": "cul_site8", "Peritoneal Fluid": "cul_site9", "Bronchial Lavage": "cul_site11", "Rectal Swab": "cul_site12",
    "Other": "cul_site13", "Wound, Decubitus": "cul_site13", "Pleural Fluid": "cul_site13", "Bile": "cul_site13", "Skin": "cul_site13",
    "Wound, Surgical": "cul_site13", "Wound, Drainage Fluid": "cul_site13", "Blood, Central Line": "cul_site13", "Abscess": "cul_site13",
}
CULTURE_FIELDS = ("positive", "screen", "has_sensitivity")
OFFSET_DRUGS = ("dopamine", "epinephrine", "norepinephrine", "phenylephrine", "vasopressin", "dobutamine", "milrinone", "heparin")
# Words of the intake and output paths that mark a treatment.
CHARTED_TREATMENTS = {
    "crrt": ("crrt",), "rbc_trans": ("rbc", "red blood cell"), "platelets_trans": ("platelet",), "ffp_trans": ("plasma", "ffp"),
    "colloid_bolus": ("colloid",), "crystalloid_bolus": ("crystalloid",),
}


def specimen_panels(spark: SparkSession, root: str) -> DataFrame:
    """Blood gas, enzyme, cardiac, white-cell and inflammation values of each specimen drawn during a cohort stay."""
    return specimen_values(TimestampedSource(spark, root))


def specimen_values(src: TimestampedSource) -> DataFrame:
    """``specimen_panels`` for a source with its own options and saved stages.

    One pass: the specimens of cohort patients are pivoted in a single
    aggregate and turned back into rows, so repeated rows change nothing.
    """
    stays = src.stay_window.select("stay_id", "subject_id", "icu_intime", "icu_outtime")
    events = (src.t("labevents").where(F.col("itemid").isin(list(SPECIMEN_ITEMS.values())) & F.col("specimen_id").isNotNull())
              .join(stays.select("subject_id"), "subject_id", "left_semi"))
    wide = events.groupBy("subject_id", "specimen_id").agg(
        F.max("charttime").alias("charttime"),
        *[F.max(F.when(F.col("itemid") == item, F.col("valuenum"))).alias(name) for name, item in SPECIMEN_ITEMS.items()])
    placed = wide.join(stays, "subject_id").where(F.col("charttime").between(F.col("icu_intime"), F.col("icu_outtime")))
    return (placed.unpivot(["stay_id", "specimen_id", "charttime"], list(SPECIMEN_ITEMS), "variable", "value")
            .where("value is not null").select("stay_id", "specimen_id", "variable", "charttime", "value"))


def timestamped_coma_scores(src: TimestampedSource) -> DataFrame:
    """(stay_id, hours_in, score) at each time with a valid part, from the latest value of all three parts."""
    item, value = F.col("itemid"), F.col("valuenum")
    valid = F.lit(False)
    for code, most in COMA_ITEMS.values():
        valid = valid | ((item == code) & value.between(1, most))
    stays = src.stay_window.select("stay_id", "icu_intime", "icu_outtime")
    parts = (src.t("chartevents").where(valid).select("stay_id", "charttime", "itemid", "valuenum").join(stays, "stay_id")
             .where(F.col("charttime").between(F.col("icu_intime"), F.col("icu_outtime")))
             .groupBy("stay_id", "icu_intime", "charttime")
             .agg(*[F.max(F.when(item == code, value)).alias(name) for name, (code, _) in COMA_ITEMS.items()]))
    so_far = Window.partitionBy("stay_id").orderBy("charttime").rowsBetween(Window.unboundedPreceding, 0)
    total = sum((F.last(name, ignorenulls=True).over(so_far) for name in COMA_ITEMS), F.lit(0.0))
    return parts.select("stay_id", hour_bucket("icu_intime", "charttime", src.cfg.width_hours).alias("hours_in"), total.alias("score"))


def offset_coma_scores(src: OffsetSource) -> DataFrame:
    """(stay_id, hours_in, score) at each charted offset within the stay."""
    value = parse_strict("nursingchartvalue")
    charted = src.t("nursecharting").where(
        (F.col("nursingchartcelltypevallabel") == "Glasgow coma score") & (F.col("nursingchartcelltypevalname") == "GCS Total")
        & (F.col("nursingchartoffset") >= 0)).select(STAY, "nursingchartoffset", value.alias("value")).where(F.col("value").between(3, 15))
    scores = charted.groupBy(STAY, "nursingchartoffset").agg(F.avg("value").alias("score"))
    return (scores.join(src.stay_window.select(STAY, "max_hours"), STAY).withColumn("hours_in", minute_bucket("nursingchartoffset", src.cfg.width_hours))
            .where("hours_in <= max_hours").select(F.col(STAY).alias("stay_id"), "hours_in", "score"))


def coma_scores(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean and number of coma scores of the cohort stays of both sources."""
    both = timestamped_coma_scores(TimestampedSource(spark, root)).select(F.lit("timestamped").alias("source"), "*").unionByName(
        offset_coma_scores(OffsetSource(spark, root)).select(F.lit("offset").alias("source"), "*"))
    return (both.where("score is not null").groupBy("source", "stay_id", F.col("hours_in").cast("long").alias("hours_in"))
            .agg(F.avg("score").alias("gcs_mean"), F.count("score").alias("gcs_count")))


def culture_grid_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Last culture fields and culture site of each hour of the offset-source cohort."""
    return offset_cultures(OffsetSource(spark, root))


def offset_cultures(src: OffsetSource) -> DataFrame:
    """``culture_grid_offsets`` for a source with its own options and saved stages."""
    filled = lambda c: F.col(c).isNotNull() & (F.col(c) != "")
    rows = src.t("microlab").where("culturetakenoffset >= 0").select(
        STAY, "culturetakenoffset", "microlabid", minute_bucket("culturetakenoffset", src.cfg.width_hours).alias("hours_in"),
        F.when(F.col("organism") == "no growth", 0).when(filled("organism"), 1).alias("positive"),
        F.when(filled("antibiotic"), 1).alias("screen"),
        F.when(F.col("sensitivitylevel") == "Sensitive", 1).when(F.col("sensitivitylevel") == "Resistant", 0).alias("has_sensitivity"),
        map_value("culturesite", OFFSET_CULTURE_SITES).alias("site"))
    order = ["culturetakenoffset", "microlabid"]
    last = rows.groupBy(STAY, "hours_in").agg(*[readings.last_non_null(f, order).alias(f) for f in (*CULTURE_FIELDS, "site")])
    hours = grid.align_to_grid(src.time_grid.select(STAY, "hours_in"), last, [STAY, "hours_in"])
    columns = [c for f in CULTURE_FIELDS for c in (F.col(f).cast("int").alias(f"{f}_last"), F.col(f).isNotNull().cast("int").alias(f"{f}_mask"))]
    return hours.select(STAY, F.col("hours_in").cast("long").alias("hours_in"), *columns, *cleaning.one_hot("site", catalog.CULTURE_SITE_COLUMNS))


def intervention_matrix_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen treatment flags on each hour of the offset-source cohort, named as in the timestamped source."""
    return offset_treatments(OffsetSource(spark, root))


def offset_treatments(src: OffsetSource) -> DataFrame:
    """``intervention_matrix_offsets`` for a source with its own options and saved stages."""
    named = F.array_compact(F.array(*[F.when(contains_any("cellpath", words), F.lit(flag)) for flag, words in CHARTED_TREATMENTS.items()]))
    charted = (src.t("intakeoutput").where("intakeoutputoffset is not null").select(STAY, F.explode(named).alias("treatment"), "intakeoutputoffset")
               .groupBy(STAY, "treatment").agg(F.min("intakeoutputoffset").alias("first"), F.max("intakeoutputoffset").alias("last")))
    spans = drug_intervals(src.t, OFFSET_DRUGS).unionByName(charted).join(src.stay_window.select(STAY, "unitdischargeoffset"), STAY)
    covered = intervals.covered_buckets(intervals.clamp_offsets_to_buckets(spans, "first", "last", "unitdischargeoffset", src.cfg.width_hours), [STAY], ["treatment"])
    flags = [*OFFSET_DRUGS, *CHARTED_TREATMENTS]
    matrix = intervals.flags_on_grid(covered, src.time_grid, [STAY], "treatment", flags)
    return (src.antibiotic_hours().join(matrix, [STAY, "hours_in"])
            .select(STAY, F.col("hours_in").cast("long").alias("hours_in"), "antibiotic", *flags))
