"""Reference SQL (DuckDB dialect) for the offset-source jobs.

Plain statements of what each job returns, over the source tables registered
as views under their own names; the tests compare the Spark jobs with them.
"""

from wardgrid.catalog import ANTIBIOTIC_SUBSTRINGS

COHORT_CTE = """
cohort AS (
  SELECT patientunitstayid, gender, age, ethnicity,
    CASE WHEN lower(hospitaldischargestatus) LIKE '%alive%' THEN 0
         WHEN lower(hospitaldischargestatus) LIKE '%expired%' THEN 1 END AS hosp_mort,
    CAST(round(unitdischargeoffset / 60.0, 0) AS DOUBLE) AS icu_los_hours,
    hospitaladmitoffset, hospitaldischargeoffset, CAST(0 AS BIGINT) AS unitadmitoffset, unitdischargeoffset,
    hospitaladmitsource, unitdischargelocation,
    CASE WHEN lower(unitdischargestatus) LIKE '%alive%' THEN 0
         WHEN lower(unitdischargestatus) LIKE '%expired%' THEN 1 END AS icu_mort,
    hospitaldischargeyear, hospitalid
  FROM patient
  WHERE round(unitdischargeoffset / 60.0, 0) BETWEEN 24 AND 240
    AND (age IS NULL OR age NOT IN ('0', '1', '2', '3', '4', '5', '6', '7', '8', '9', '10', '11', '12', '13',
                                    '14', '15', '16', '17'))
),
grid AS (
  SELECT patientunitstayid, CAST(unnest(range(0, CAST(floor(unitdischargeoffset / 60.0) AS BIGINT) + 1)) AS BIGINT)
         AS hours_in
  FROM cohort WHERE unitdischargeoffset >= 0
)"""

COHORT_OFFSETS_SQL = f"WITH {COHORT_CTE} SELECT * FROM cohort"

STAY_SUMMARY_OFFSETS_SQL = """
SELECT patientunitstayid, gender, age, ethnicity, round(unitdischargeoffset / 60.0, 2) AS icu_los_hours,
  hospitaldischargeyear, hospitalid, hospitaladmitsource,
  CASE WHEN lower(hospitaldischargestatus) LIKE '%expired%' THEN 1
       WHEN lower(hospitaldischargestatus) LIKE '%alive%' THEN 0 END AS hospital_expire_flag,
  CASE WHEN lower(unitdischargestatus) LIKE '%expired%' THEN 1
       WHEN lower(unitdischargestatus) LIKE '%alive%' THEN 0 END AS death_in_icu
FROM patient"""

_PARSE = ("CASE WHEN regexp_full_match(nursingchartvalue, '-?[0-9]+\\.?[0-9]*') "
          "THEN CAST(nursingchartvalue AS DOUBLE) END")

PARSE_CHART_TEXT_SQL = f"SELECT nursingchartid, {_PARSE} AS value_num FROM nursecharting"


def _lab(label: str, *names: str) -> str:
    names = names or (label,)
    inlist = ", ".join(f"'{n}'" for n in names)
    return f"nursingchartcelltypevallabel = '{label}' AND nursingchartcelltypevalname IN ({inlist})"


_VITAL_MATCH = {
    "heartrate": _lab("Heart Rate"),
    "respiratoryrate": _lab("Respiratory Rate"),
    "spo2": _lab("O2 Saturation"),
    "nibp_systolic": _lab("Non-Invasive BP", "Non-Invasive BP Systolic"),
    "nibp_diastolic": _lab("Non-Invasive BP", "Non-Invasive BP Diastolic"),
    "nibp_mean": _lab("Non-Invasive BP", "Non-Invasive BP Mean"),
    "temperature": _lab("Temperature", "Temperature (C)"),
    "ibp_systolic": _lab("Invasive BP", "Invasive BP Systolic"),
    "ibp_diastolic": _lab("Invasive BP", "Invasive BP Diastolic"),
    "ibp_mean": f"({_lab('Invasive BP', 'Invasive BP Mean')}) OR ({_lab('MAP (mmHg)', 'Value')})",
}
_VITAL_RANGE = {
    "heartrate": "v > 0 AND v <= 9999", "respiratoryrate": "v >= 0 AND v <= 9999", "spo2": "v >= 0 AND v <= 100",
    "nibp_systolic": "v > 0 AND v <= 9999", "nibp_diastolic": "v > 0 AND v <= 9999",
    "nibp_mean": "v > 0 AND v <= 9999", "temperature": "v >= 14.2 AND v <= 47",
    "ibp_systolic": "v > 0 AND v <= 9999", "ibp_diastolic": "v > 0 AND v <= 9999", "ibp_mean": "v > 0 AND v <= 9999",
}

_PARSED = ",\n    ".join(f"CASE WHEN {m} THEN {_PARSE} END AS p_{k}" for k, m in _VITAL_MATCH.items())
_AVGS = ",\n  ".join(
    f"AVG(CASE WHEN {_VITAL_RANGE[k].replace('v ', f'p_{k} ')} THEN p_{k} END) AS {k}" for k in _VITAL_MATCH)

VITALS_CTE = COHORT_CTE + f""",
nc AS (
  SELECT patientunitstayid, nursingchartoffset, nursingchartentryoffset,
    {_PARSED}
  FROM nursecharting
  WHERE nursingchartcelltypecat IN ('Vital Signs', 'Scores', 'Other Vital Signs and Infusions')
    AND nursingchartoffset >= 0
    AND patientunitstayid IN (SELECT patientunitstayid FROM cohort)
),
vit AS (
  SELECT patientunitstayid, nursingchartoffset AS chartoffset, nursingchartentryoffset AS entryoffset,
  {_AVGS}
  FROM nc
  WHERE {" OR ".join(f"p_{k} IS NOT NULL" for k in _VITAL_MATCH)}
  GROUP BY patientunitstayid, nursingchartoffset, nursingchartentryoffset
)"""

VITALS_OFFSETS_SQL = f"WITH {VITALS_CTE} SELECT * FROM vit"


def _clean_labs(names: str, valid: str) -> str:
    return f"""
lab0 AS (
  SELECT patientunitstayid, labname, labresultoffset, labresultrevisedoffset, labresult FROM lab
  WHERE labname IN ({names}) AND patientunitstayid IN (SELECT patientunitstayid FROM cohort)
),
conflict AS (
  SELECT patientunitstayid, labname, labresultoffset, labresultrevisedoffset FROM lab0
  GROUP BY ALL HAVING COUNT(DISTINCT labresult) > 1
),
lab1 AS (
  SELECT l.* FROM lab0 l ANTI JOIN conflict c
    ON l.patientunitstayid = c.patientunitstayid AND l.labname = c.labname
   AND l.labresultoffset = c.labresultoffset
   AND l.labresultrevisedoffset IS NOT DISTINCT FROM c.labresultrevisedoffset
  WHERE {valid}
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY patientunitstayid, labname, labresultoffset
                         ORDER BY labresultrevisedoffset DESC NULLS LAST) AS rk
  FROM lab1
),
kept AS (SELECT * FROM ranked WHERE rk = 1 AND labresultoffset >= 0)"""


_LAB_NAMES = {
    "sodium": ("sodium",), "potassium": ("potassium",), "chloride": ("chloride",),
    "bicarbonate": ("bicarbonate",), "bun": ("BUN",), "creatinine": ("creatinine",), "calcium": ("calcium",),
    "hgb": ("Hgb",), "hct": ("Hct",), "wbc_x_1000": ("WBC x 1000",), "platelets_x_1000": ("platelets x 1000",),
    "lactate": ("lactate",), "albumin": ("albumin",), "total_bilirubin": ("total bilirubin",),
    "pt_inr": ("PT - INR",), "ptt": ("PTT",), "glucose": ("glucose", "bedside glucose"),
}
_ALL_LABS = ", ".join(f"'{n}'" for ns in _LAB_NAMES.values() for n in ns)

LABS_OFFSETS_SQL = f"""WITH {COHORT_CTE},{_clean_labs(_ALL_LABS, "labresult > 0 AND labresult <= 9999")}
SELECT patientunitstayid, labresultoffset AS chartoffset,
  {", ".join(f"MAX(CASE WHEN labname IN ({', '.join(repr(n) for n in ns)}) THEN labresult END) AS {k}"
             for k, ns in _LAB_NAMES.items())}
FROM kept GROUP BY patientunitstayid, labresultoffset"""

BLOOD_GAS_OFFSETS_SQL = f"""WITH {COHORT_CTE},{_clean_labs(
    "'FiO2', 'paO2', 'paCO2', 'pH', 'anion gap', 'Base Excess', 'PEEP', 'Base Deficit'",
    '''(labname IN ('paO2', 'paCO2') AND labresult > 0 AND labresult <= 9999)
    OR (labname = 'pH' AND labresult >= 6.3 AND labresult <= 9999)
    OR (labname = 'FiO2' AND ((labresult >= 0.2 AND labresult <= 1.0) OR (labresult >= 20 AND labresult <= 100)))
    OR (labname = 'anion gap' AND labresult >= 0 AND labresult <= 9999)
    OR (labname = 'Base Excess' AND labresult >= -100 AND labresult <= 100)
    OR (labname = 'PEEP' AND labresult >= 0 AND labresult <= 9999)''')}
SELECT patientunitstayid, labresultoffset AS chartoffset,
  MAX(CASE WHEN labname = 'FiO2' THEN CASE WHEN labresult <= 1 THEN labresult * 100 ELSE labresult END END) AS fio2,
  MAX(CASE WHEN labname = 'paO2' THEN labresult END) AS pao2,
  MAX(CASE WHEN labname = 'paCO2' THEN labresult END) AS paco2,
  MAX(CASE WHEN labname = 'pH' THEN labresult END) AS ph,
  MAX(CASE WHEN labname = 'anion gap' THEN labresult END) AS aniongap,
  MAX(CASE WHEN labname = 'Base Excess' THEN labresult END) AS baseexcess,
  MAX(CASE WHEN labname = 'PEEP' THEN labresult END) AS peep
FROM kept GROUP BY patientunitstayid, labresultoffset"""

_ABX = " OR ".join("contains(lower(drugname), '{}')".format(s.replace("'", "''"))
                   for s in dict.fromkeys(ANTIBIOTIC_SUBSTRINGS))

ANTIBIOTIC_ORDERS_CTE = COHORT_CTE + f""",
orders AS (
  SELECT m.patientunitstayid, m.drugname, m.routeadmin, m.drugstartoffset, m.medicationid,
    CAST(floor(greatest(m.drugstartoffset, 0) / 60.0) AS BIGINT) AS sb,
    CAST(floor(least(m.drugstopoffset, c.unitdischargeoffset) / 60.0) AS BIGINT) AS eb
  FROM medication m JOIN cohort c USING (patientunitstayid)
  WHERE m.drugordercancelled = 'No' AND m.drugstartoffset IS NOT NULL AND m.drugstopoffset IS NOT NULL
    AND ({_ABX})
),
covered AS (
  SELECT patientunitstayid, drugname, routeadmin, drugstartoffset, medicationid,
         CAST(unnest(range(sb, eb + 1)) AS BIGINT) AS hours_in
  FROM orders WHERE sb <= eb
)"""

ANTIBIOTIC_HOURS_OFFSETS_SQL = f"""WITH {ANTIBIOTIC_ORDERS_CTE}
SELECT g.patientunitstayid, g.hours_in,
  CASE WHEN EXISTS (SELECT 1 FROM covered c WHERE c.patientunitstayid = g.patientunitstayid
                    AND c.hours_in = g.hours_in) THEN 1 ELSE 0 END AS antibiotic
FROM grid g"""

INTERVAL_ATTRIBUTES_SQL = f"""WITH {ANTIBIOTIC_ORDERS_CTE},
on_grid AS (SELECT c.* FROM covered c SEMI JOIN grid g USING (patientunitstayid, hours_in)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patientunitstayid, hours_in
                               ORDER BY drugstartoffset, medicationid) AS rn FROM on_grid
)
SELECT patientunitstayid, hours_in, drugname, routeadmin FROM ranked WHERE rn = 1"""

ORDER_SPAN_OFFSETS_SQL = f"""WITH {COHORT_CTE},
span AS (
  SELECT m.patientunitstayid,
    CAST(floor(greatest(MIN(m.drugstartoffset), 0) / 60.0) AS BIGINT) AS sb,
    CAST(floor(least(MAX(m.drugstopoffset), MAX(c.unitdischargeoffset)) / 60.0) AS BIGINT) AS eb
  FROM medication m JOIN cohort c USING (patientunitstayid)
  WHERE m.drugordercancelled = 'No' AND contains(lower(m.drugname), 'heparin')
    AND m.drugstartoffset IS NOT NULL AND m.drugstopoffset IS NOT NULL
  GROUP BY m.patientunitstayid
)
SELECT g.patientunitstayid, g.hours_in,
  CASE WHEN s.sb IS NOT NULL AND g.hours_in BETWEEN s.sb AND s.eb THEN 1 ELSE 0 END AS heparin_span
FROM grid g LEFT JOIN span s USING (patientunitstayid)"""

# Canonical vital names of the offset grid and the nurse-charted columns pooled into each.
_CANON = (("heart_rate", ("heartrate",)), ("resp_rate", ("respiratoryrate",)), ("spo2", ("spo2",)),
          ("sbp", ("ibp_systolic", "nibp_systolic")), ("dbp", ("ibp_diastolic", "nibp_diastolic")),
          ("mbp", ("ibp_mean", "nibp_mean")), ("sbp_ni", ("nibp_systolic",)), ("dbp_ni", ("nibp_diastolic",)),
          ("mbp_ni", ("nibp_mean",)), ("temperature", ("temperature",)))
_OFF_HIGH = {"spo2": 100, "temperature": 47}
_OFF_LOW = {"temperature": 14.2}


def _zscore_transfer_sql() -> str:
    from wardgrid.plans.timestamped_sql import FIT_SCALER_SQL

    vals = " UNION ALL ".join(
        f"SELECT patientunitstayid, CAST(floor(chartoffset / 60.0) AS BIGINT) AS hours_in, '{canon}' AS variable, "
        f"{src} AS x FROM vit WHERE {src} IS NOT NULL" for canon, srcs in _CANON for src in srcs)
    cols = []
    for canon, _ in _CANON:
        tests = []
        if canon in _OFF_HIGH:
            tests.append(f"b.{canon}_m > {_OFF_HIGH[canon]}")
        if canon in _OFF_LOW:
            tests.append(f"b.{canon}_m < {_OFF_LOW[canon]}")
        bad = " OR ".join(tests) or "false"
        cols.append(f"CASE WHEN {bad} OR s.{canon}__s IS NULL OR s.{canon}__s = 0 THEN NULL "
                    f"ELSE (b.{canon}_m - s.{canon}__m) / s.{canon}__s END AS {canon}_mean, "
                    f"CASE WHEN {bad} THEN 0 ELSE COALESCE(b.{canon}_c, 0) END AS {canon}_count")
    wide = ", ".join(f"AVG(CASE WHEN variable = '{c}' THEN x END) AS {c}_m, "
                     f"COUNT(CASE WHEN variable = '{c}' THEN x END) AS {c}_c" for c, _ in _CANON)
    stats = ", ".join(f"MAX(CASE WHEN variable = '{c}' THEN mean END) AS {c}__m, "
                      f"MAX(CASE WHEN variable = '{c}' THEN std END) AS {c}__s" for c, _ in _CANON)
    return f"""WITH {VITALS_CTE},
vals AS ({vals}),
b AS (SELECT patientunitstayid, hours_in, {wide} FROM vals GROUP BY patientunitstayid, hours_in),
s AS (SELECT {stats} FROM ({FIT_SCALER_SQL}))
SELECT g.patientunitstayid, g.hours_in, {", ".join(cols)}
FROM grid g LEFT JOIN b USING (patientunitstayid, hours_in), s"""


ZSCORE_TRANSFER_SQL = _zscore_transfer_sql()
