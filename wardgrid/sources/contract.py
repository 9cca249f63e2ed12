"""The source schema contract: which tables and columns the adapters read.

Checked before any job runs: one status row per (table, column), with the
number of rows a ten-row sample returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardgrid.sources.tables import read_table, table_exists

_CHARLSON = ("myocardial_infarct congestive_heart_failure peripheral_vascular_disease cerebrovascular_disease "
             "dementia chronic_pulmonary_disease rheumatic_disease peptic_ulcer_disease mild_liver_disease "
             "diabetes_without_cc diabetes_with_cc paraplegia renal_disease malignant_cancer severe_liver_disease "
             "metastatic_solid_tumor aids")

# Tables and columns of the timestamped source.
TIMESTAMPED_REQUIREMENTS = {
    "icustay_detail": "subject_id hadm_id stay_id gender race admission_age los_icu los_hospital "
                      "hospital_expire_flag hospstay_seq icustay_seq admittime dischtime icu_intime icu_outtime",
    "icustays": "subject_id hadm_id stay_id intime outtime",
    "admissions": "hadm_id admission_type insurance discharge_location deathtime",
    "patients": "subject_id anchor_year anchor_year_group",
    "chartevents": "subject_id stay_id itemid charttime value valueuom valuenum",
    "labevents": "subject_id hadm_id specimen_id itemid charttime value valueuom valuenum",
    "inputevents": "subject_id stay_id itemid starttime endtime amount rate patientweight amountuom rateuom "
                   "statusdescription",
    "microbiologyevents": "subject_id charttime spec_type_desc org_name test_name interpretation",
    "sepsis3": "stay_id",
    "gcs": "subject_id stay_id charttime gcs",
    "inflammation": "subject_id hadm_id charttime crp",
    "urine_output_rate": "stay_id charttime weight uo",
    "ventilation": "stay_id starttime endtime ventilation_status",
    "antibiotic": "stay_id starttime stoptime antibiotic route",
    "vasoactive_agent": "stay_id starttime endtime norepinephrine epinephrine dopamine vasopressin phenylephrine "
                        "dobutamine milrinone",
    "crrt": "stay_id charttime",
    "charlson": "subject_id hadm_id " + _CHARLSON,
    "diagnoses_icd": "hadm_id icd_code icd_version",
    "d_icd_diagnoses": "icd_code icd_version long_title",
}
# Tables and columns of the offset source; each also needs patientunitstayid.
OFFSET_REQUIREMENTS = {
    "patient": "gender age ethnicity hospitaldischargestatus unitdischargestatus hospitaladmitsource "
               "unitdischargelocation unitdischargeoffset hospitaladmitoffset hospitaldischargeoffset "
               "hospitaldischargeyear hospitalid",
    "icustay_detail": "unitadmitoffset unitdischargeoffset",
    "lab": "labname labresultoffset labresultrevisedoffset labresult",
    "nursecharting": "nursingchartoffset nursingchartentryoffset nursingchartcelltypecat "
                     "nursingchartcelltypevallabel nursingchartcelltypevalname nursingchartvalue",
    "microlab": "culturetakenoffset culturesite organism antibiotic sensitivitylevel",
    "respiratorycare": "priorventstartoffset priorventendoffset",
    "respiratorycharting": "respchartoffset respchartvaluelabel respchartvalue",
    "vitalperiodic": "observationoffset cvp",
    "medication": "drugname drugordercancelled drugstartoffset drugstopoffset",
    "intakeoutput": "intakeoutputoffset cellpath",
    "diagnosis": "icd9code",
    "pivoted_med": "drugorderoffset drugstopoffset dopamine norepinephrine epinephrine vasopressin phenylephrine "
                   "dobutamine milrinone heparin",
    "pivoted_gcs": "chartoffset gcs",
    "pivoted_uo": "chartoffset urineoutput",
    "pivoted_weight": "chartoffset weight",
}


def requirements() -> list[tuple[str, str]]:
    out: list[tuple[str, str]] = []
    for table, cols in TIMESTAMPED_REQUIREMENTS.items():
        out += [(table, c) for c in cols.split()]
    for table, cols in OFFSET_REQUIREMENTS.items():
        out += [(table, c) for c in ["patientunitstayid", *cols.split()]]
    seen, unique = set(), []
    for r in out:
        if r not in seen:
            seen.add(r)
            unique.append(r)
    return unique


def check_sources(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, column_name, status, sample_rows) for every requirement."""
    tables = sorted({t for t, _ in requirements()})
    info = {}
    for t in tables:
        if table_exists(spark, root, t):
            df = read_table(spark, root, t)
            info[t] = (set(df.columns), df.limit(10).count())
    rows = []
    for t, c in requirements():
        if t not in info:
            rows.append((t, c, "no_table", 0))
        elif c not in info[t][0]:
            rows.append((t, c, "no_column", 0))
        else:
            rows.append((t, c, "ok", int(info[t][1])))
    return spark.createDataFrame(rows, "table_name string, column_name string, status string, sample_rows int")


def source_contract(spark: SparkSession, root: str) -> DataFrame:
    """Status of every required source table and column."""
    return check_sources(spark, root)


# Tables each extraction reads.
JOB_TABLES = {
    "timestamped": ("icustay_detail", "admissions", "chartevents", "labevents", "ventilation", "vasoactive_agent",
                     "microbiologyevents", "inputevents", "diagnoses_icd"),
    "offsets": ("patient", "lab", "nursecharting", "medication", "microlab", "intakeoutput", "diagnosis"),
}


class MissingSourceError(RuntimeError):
    """A table or column an extraction reads is missing."""


def require_sources(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Check the tables and columns one extraction reads before it runs.

    Returns the status rows of those requirements; raises when a table or
    column is missing.
    """
    wanted = TIMESTAMPED_REQUIREMENTS if source == "timestamped" else OFFSET_REQUIREMENTS
    extra = [] if source == "timestamped" else ["patientunitstayid"]
    rows = []
    for table in JOB_TABLES[source]:
        cols = [*extra, *wanted[table].split()]
        if not table_exists(spark, root, table):
            rows += [(table, c, "no_table", 0) for c in cols]
            continue
        df = read_table(spark, root, table)
        sample = df.limit(10).count()
        rows += [(table, c, "ok" if c in df.columns else "no_column", sample if c in df.columns else 0)
                 for c in cols]
    bad = [(t, c, s) for t, c, s, _ in rows if s != "ok"]
    if bad:
        raise MissingSourceError(f"missing source tables or columns: {bad[:10]}")
    return spark.createDataFrame(rows, "table_name string, column_name string, status string, sample_rows int")
