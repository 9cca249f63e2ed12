"""Comorbidities from diagnosis codes, and the patient groups they and treatments define."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid import catalog
from wardgrid.functions.time import minute_bucket
from wardgrid.operators.codes import comorbidity_flags as flags_by_key
from wardgrid.sources.tables import SourceTables

FLAGS = tuple(name for name, _ in catalog.CHARLSON_ICD9_RULES)
DIAGNOSIS_GROUPS = {"chf": "congestive_heart_failure", "copd": "chronic_pulmonary_disease"}
VASOPRESSORS = ("dopamine", "epinephrine", "norepinephrine", "phenylephrine", "vasopressin")


def timestamped_flags(t: SourceTables) -> DataFrame:
    """(stay_id, flags) of every timestamped stay; NULL flags without any diagnosis.

    Version 9 codes are stored without their dot.  Version 10 codes stand for
    the version 9 codes listed with them.
    """
    code = F.col("icd_code")
    dotted = F.when(F.length(code) > 3, F.concat(F.substring(code, 1, 3), F.lit("."), code.substr(F.lit(4), F.length(code)))).otherwise(code)
    codes = F.when(F.col("icd_version") == 9, F.array(dotted)).when(F.col("icd_version") == 10, F.col("icd9_codes"))
    rows = t("diagnoses_icd").select("hadm_id", F.explode_outer(codes).alias("code"))
    flags = flags_by_key(rows, "hadm_id", "code", catalog.CHARLSON_ICD9_RULES)
    return t("icustay_detail").select("stay_id", "hadm_id").join(flags, "hadm_id", "left").select("stay_id", *FLAGS)


def offset_flags(t: SourceTables) -> DataFrame:
    """(stay_id, flags) of every offset-source stay; NULL flags without any diagnosis."""
    flags = flags_by_key(t("diagnosis").select("patientunitstayid", "icd9code"), "patientunitstayid", "icd9code", catalog.CHARLSON_ICD9_RULES)
    return t("patient").select("patientunitstayid").join(flags, "patientunitstayid", "left").select(
        F.col("patientunitstayid").alias("stay_id"), *FLAGS)


def named_drug(drug: str) -> Column:
    """Whether an order names ``drug``; the name inside a longer drug's name does not count."""
    name = F.lower("drugname")
    return (F.regexp_replace(name, "norepinephrine", "") if drug == "epinephrine" else name).contains(drug)


def drug_intervals(t: SourceTables, drugs: tuple[str, ...]) -> DataFrame:
    """(patientunitstayid, treatment, first, last) of every uncancelled order of ``drugs``, in minutes."""
    orders = t("medication").where((F.col("drugordercancelled") == "No") & F.col("drugorderoffset").isNotNull() & F.col("drugstopoffset").isNotNull())
    named = F.array_compact(F.array(*[F.when(named_drug(d), F.lit(d)) for d in drugs]))
    return orders.select("patientunitstayid", F.explode(named).alias("treatment"),
                         F.col("drugorderoffset").alias("first"), F.col("drugstopoffset").alias("last"))


def offset_group_ids(t: SourceTables) -> DataFrame:
    """(patient_group, stay_id) of the offset source's respiratory-failure and shock stays."""
    stays = t("patient").select("patientunitstayid", "unitdischargeoffset")
    arf = (t("lab").where((F.col("labname") == "PEEP") & F.col("labresult").between(0, 30)).select("patientunitstayid")
           .join(stays, "patientunitstayid", "left_semi").select(F.lit("arf").alias("patient_group"), "patientunitstayid"))
    start = minute_bucket(F.greatest("first", F.lit(0)))
    end = minute_bucket(F.when(F.col("unitdischargeoffset").isNotNull(), F.least("last", "unitdischargeoffset")))
    shock = (drug_intervals(t, VASOPRESSORS).join(stays, "patientunitstayid").where(end > start)
             .select(F.lit("shock").alias("patient_group"), "patientunitstayid"))
    return arf.unionByName(shock).select("patient_group", F.col("patientunitstayid").alias("stay_id")).distinct()


def diagnosis_group_ids(flags: DataFrame) -> DataFrame:
    """(patient_group, stay_id) of the groups that one comorbidity defines."""
    groups = F.array_compact(F.array(*[F.when(F.col(flag) == 1, F.lit(group)) for group, flag in DIAGNOSIS_GROUPS.items()]))
    return flags.select(F.explode(groups).alias("patient_group"), "stay_id").distinct()


def comorbidity_flags(spark: SparkSession, root: str) -> DataFrame:
    """Seventeen comorbidity flags of every stay of both sources."""
    t = SourceTables(spark, root)
    return (timestamped_flags(t).select(F.lit("timestamped").alias("source"), "*")
            .unionByName(offset_flags(t).select(F.lit("offset").alias("source"), "*")))


def patient_groups_both_sources(spark: SparkSession, root: str) -> DataFrame:
    """Stays of the diagnosis groups of both sources and of the treatment groups of the offset source."""
    t = SourceTables(spark, root)
    offsets = diagnosis_group_ids(offset_flags(t)).unionByName(offset_group_ids(t))
    return (diagnosis_group_ids(timestamped_flags(t)).select(F.lit("timestamped").alias("source"), "patient_group", "stay_id")
            .unionByName(offsets.select(F.lit("offset").alias("source"), "patient_group", "stay_id")))
