"""Reference SQL (DuckDB dialect) for the timestamped-source jobs.

Each constant states, in plain SQL over the source tables registered as views
under their own names, what one job returns.  The tests run these through
DuckDB and compare with the Spark result.  They favour clarity over speed
(the readmission lookup here forms stay pairs, which the Spark job avoids).
"""

# Elapsed microseconds and hour buckets.
_US = "CAST(1000000 AS BIGINT)"
_HOUR_US = "3600000000.0"

READMISSION_CTE = f"""
cand AS (
  SELECT stay_id, subject_id, icu_intime AS t_in, icu_outtime AS t_out
  FROM icustay_detail WHERE icu_outtime IS NOT NULL AND icu_intime IS NOT NULL
),
pairs AS (
  SELECT d.stay_id, d.t_out AS d_out, c.stay_id AS next_id, c.t_in AS next_in,
         row_number() OVER (PARTITION BY d.stay_id ORDER BY c.t_out, c.t_in, c.stay_id) AS rn
  FROM cand d JOIN cand c ON c.subject_id = d.subject_id AND c.t_in > d.t_out
),
readm AS (
  SELECT i.stay_id, i.subject_id, p.next_id AS next_stay_id,
         CASE WHEN p.next_id IS NOT NULL
               AND epoch_us(p.next_in) - epoch_us(p.d_out) <= 30 * 86400 * {_US} THEN 1 ELSE 0 END AS readmission_30
  FROM icustay_detail i LEFT JOIN (SELECT * FROM pairs WHERE rn = 1) p ON p.stay_id = i.stay_id
)"""

COHORT_CTE = READMISSION_CTE + """,
cohort AS (
  SELECT DISTINCT i.subject_id, i.hadm_id, i.stay_id, i.gender, i.admission_age AS age, i.race,
         i.hospital_expire_flag, i.hospstay_seq, i.los_icu, i.admittime, i.dischtime, i.icu_intime,
         i.icu_outtime, a.admission_type, a.insurance, a.deathtime, a.discharge_location,
         CASE WHEN a.deathtime BETWEEN i.icu_intime AND i.icu_outtime THEN 1 ELSE 0 END AS mort_icu,
         CASE WHEN a.deathtime BETWEEN i.admittime AND i.dischtime THEN 1 ELSE 0 END AS mort_hosp,
         COALESCE(r.readmission_30, 0) AS readmission_30
  FROM icustay_detail i
  JOIN admissions a ON i.hadm_id = a.hadm_id
  LEFT JOIN readm r ON r.stay_id = i.stay_id
  WHERE i.hadm_id IS NOT NULL AND i.stay_id IS NOT NULL AND i.hospstay_seq = 1 AND i.icustay_seq = 1
    AND i.admission_age >= 18
    AND i.icu_outtime >= i.icu_intime + INTERVAL 24 HOUR
    AND i.icu_outtime <= i.icu_intime + INTERVAL 240 HOUR
),
win AS (
  SELECT stay_id, subject_id, hadm_id, icu_intime, icu_outtime,
         CAST(floor((epoch_us(icu_outtime) - epoch_us(icu_intime)) / 3600000000.0) AS BIGINT) AS max_hours
  FROM cohort
),
grid AS (
  SELECT stay_id, subject_id, hadm_id, CAST(unnest(range(0, max_hours + 1)) AS BIGINT) AS hours_in
  FROM win WHERE max_hours >= 0
)"""

READMISSION_FLAG_SQL = f"WITH {READMISSION_CTE} SELECT stay_id, subject_id, next_stay_id, readmission_30 FROM readm"

COHORT_TIMESTAMPED_SQL = f"WITH {COHORT_CTE} SELECT * FROM cohort"

TIME_GRID_SQL = f"WITH {COHORT_CTE} SELECT * FROM grid"

STATIC_TABLE_TIMESTAMPED_SQL = f"""WITH {COHORT_CTE}
SELECT c.stay_id, c.subject_id, c.hadm_id, c.gender, c.age, c.race, c.hospital_expire_flag, c.los_icu,
       c.admission_type, c.insurance, c.discharge_location, c.mort_icu, c.mort_hosp, c.readmission_30,
       w.max_hours
FROM cohort c JOIN win w USING (stay_id)"""

VITALS_CTE = COHORT_CTE + f""",
vit AS (
  SELECT ce.stay_id, w.subject_id, w.hadm_id, w.icu_intime, ce.charttime,
    AVG(CASE WHEN itemid = 220045 AND valuenum > 0 AND valuenum < 9999 THEN valuenum END) AS heart_rate,
    AVG(CASE WHEN itemid IN (220179, 220050) AND valuenum > 0 AND valuenum < 9999 THEN valuenum END) AS sbp,
    AVG(CASE WHEN itemid IN (220180, 220051) AND valuenum > 0 AND valuenum < 9999 THEN valuenum END) AS dbp,
    AVG(CASE WHEN itemid IN (220052, 220181, 225312) AND valuenum > 0 AND valuenum < 9999 THEN valuenum END) AS mbp,
    AVG(CASE WHEN itemid = 220179 AND valuenum > 0 AND valuenum < 9999 THEN valuenum END) AS sbp_ni,
    AVG(CASE WHEN itemid = 220180 AND valuenum > 0 AND valuenum < 9999 THEN valuenum END) AS dbp_ni,
    AVG(CASE WHEN itemid = 220181 AND valuenum > 0 AND valuenum < 9999 THEN valuenum END) AS mbp_ni,
    AVG(CASE WHEN itemid IN (220210, 224690) AND valuenum > 0 AND valuenum < 9999 THEN valuenum END) AS resp_rate,
    ROUND(AVG(CASE WHEN itemid = 223761 AND valuenum > 70 AND valuenum < 120 THEN (valuenum - 32) / 1.8
                   WHEN itemid = 223762 AND valuenum > 10 AND valuenum < 50 THEN valuenum END), 2) AS temperature,
    MAX(CASE WHEN itemid = 224642 THEN value END) AS temperature_site,
    AVG(CASE WHEN itemid = 220277 AND valuenum > 0 AND valuenum <= 100 THEN valuenum END) AS spo2,
    AVG(CASE WHEN itemid IN (225664, 220621, 226537) AND valuenum > 0 THEN valuenum END) AS glucose
  FROM chartevents ce JOIN win w ON ce.stay_id = w.stay_id
  WHERE ce.stay_id IS NOT NULL
    AND ce.itemid IN (220045, 225312, 220050, 220051, 220052, 220179, 220180, 220181, 220210, 224690,
                      220277, 225664, 220621, 226537, 223762, 223761, 224642)
    AND ce.charttime BETWEEN w.icu_intime AND w.icu_outtime
  GROUP BY ce.stay_id, w.subject_id, w.hadm_id, w.icu_intime, ce.charttime
),
vit_h AS (
  SELECT *, CAST(floor((epoch_us(charttime) - epoch_us(icu_intime)) / {_HOUR_US}) AS BIGINT) AS hours_in FROM vit
)"""

_VITALS = ("heart_rate", "sbp", "dbp", "mbp", "sbp_ni", "dbp_ni", "mbp_ni", "resp_rate", "temperature",
           "spo2", "glucose")

VITALS_PER_CHARTTIME_SQL = f"""WITH {VITALS_CTE}
SELECT stay_id, subject_id, hadm_id, charttime, heart_rate, sbp, dbp, mbp, sbp_ni, dbp_ni, mbp_ni, resp_rate,
       temperature, temperature_site, spo2, glucose FROM vit"""

BUCKET_STATS_SQL = f"""WITH {VITALS_CTE},
long AS (
  UNPIVOT (SELECT stay_id, hours_in, {", ".join(_VITALS)} FROM vit_h)
  ON {", ".join(_VITALS)} INTO NAME variable VALUE value
)
SELECT stay_id, hours_in, variable, AVG(value) AS mean, COUNT(value) AS count
FROM long WHERE value IS NOT NULL GROUP BY stay_id, hours_in, variable"""

_WIDE_AGGS = ",\n  ".join(f"AVG({v}) AS {v}_mean, COUNT({v}) AS {v}_count" for v in _VITALS)
_WIDE_COLS = ",\n  ".join(f"b.{v}_mean, COALESCE(b.{v}_count, 0) AS {v}_count" for v in _VITALS)

HOURLY_VITAL_GRID_SQL = f"""WITH {VITALS_CTE},
b AS (SELECT stay_id, hours_in, {_WIDE_AGGS} FROM vit_h GROUP BY stay_id, hours_in)
SELECT g.stay_id, g.hours_in, {_WIDE_COLS}
FROM grid g LEFT JOIN b ON b.stay_id = g.stay_id AND b.hours_in = g.hours_in"""

# Upper bounds of the eleven vitals' hourly means; temperature also has a lower bound.
_HIGH = {"heart_rate": 390, "sbp": 375, "dbp": 375, "mbp": 375, "sbp_ni": 375, "dbp_ni": 375, "mbp_ni": 375,
         "resp_rate": 330, "temperature": 47, "glucose": 2200}
_LOW = {"temperature": 14.2}


def _masked(v: str) -> str:
    cond = []
    if v in _HIGH:
        cond.append(f"{v}_mean > {_HIGH[v]}")
    if v in _LOW:
        cond.append(f"{v}_mean < {_LOW[v]}")
    if not cond:
        return f"{v}_mean, {v}_count"
    bad = " OR ".join(cond)
    return (f"CASE WHEN {bad} THEN NULL ELSE {v}_mean END AS {v}_mean, "
            f"CASE WHEN {bad} THEN 0 ELSE {v}_count END AS {v}_count")


MASK_OUTLIERS_SQL = f"""WITH hvg AS ({HOURLY_VITAL_GRID_SQL})
SELECT stay_id, hours_in, {", ".join(_masked(v) for v in _VITALS)} FROM hvg"""

OBSERVATION_MASK_SQL = f"""WITH m AS ({MASK_OUTLIERS_SQL})
SELECT stay_id, hours_in, {", ".join(f"CASE WHEN {v}_count > 0 THEN 1 ELSE 0 END AS {v}_mask" for v in _VITALS)}
FROM m"""

FIT_SCALER_SQL = f"""WITH m AS ({MASK_OUTLIERS_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{v}' AS variable, COUNT({v}_mean) AS n, AVG({v}_mean) AS mean, "
    f"CASE WHEN COUNT({v}_mean) >= 2 THEN STDDEV_SAMP({v}_mean) END AS std FROM m" for v in _VITALS)

_INTERVAL_CTE = f"""
clamped AS (
  SELECT iv.stay_id, iv.treatment,
    CAST(floor((epoch_us(greatest(iv.starttime, w.icu_intime)) - epoch_us(w.icu_intime)) / {_HOUR_US}) AS BIGINT) AS sb,
    CAST(floor((epoch_us(least(iv.endtime, w.icu_outtime)) - epoch_us(w.icu_intime)) / {_HOUR_US}) AS BIGINT) AS eb
  FROM iv JOIN win w ON iv.stay_id = w.stay_id
  WHERE iv.starttime < w.icu_outtime AND iv.endtime > w.icu_intime
),
covered AS (
  SELECT DISTINCT stay_id, treatment, CAST(unnest(range(sb, eb + 1)) AS BIGINT) AS hours_in
  FROM clamped WHERE sb <= eb
)"""


def _hours_sql(iv_sql: str, flags: tuple[str, ...]) -> str:
    cols = ", ".join(
        f"CAST(COALESCE(MAX(CASE WHEN c.treatment = '{f}' THEN 1 END), 0) AS INTEGER) AS {f}" for f in flags)
    return f"""WITH {COHORT_CTE},
iv AS ({iv_sql}),{_INTERVAL_CTE}
SELECT g.stay_id, g.hours_in, {cols}
FROM grid g LEFT JOIN covered c ON c.stay_id = g.stay_id AND c.hours_in = g.hours_in
GROUP BY g.stay_id, g.hours_in"""


VENTILATION_HOURS_SQL = _hours_sql(
    "SELECT stay_id, starttime, endtime, 'vent' AS treatment FROM ventilation", ("vent",))

_DRUGS = ("dopamine", "epinephrine", "norepinephrine", "phenylephrine", "vasopressin", "dobutamine", "milrinone")

VASOACTIVE_HOURS_SQL = _hours_sql(
    " UNION ALL ".join(f"SELECT stay_id, starttime, endtime, '{d}' AS treatment FROM vasoactive_agent "
                       f"WHERE {d} IS NOT NULL" for d in _DRUGS), _DRUGS)

TRANSFUSION_HOURS_SQL = _hours_sql(
    """SELECT stay_id, starttime, endtime,
         CASE WHEN itemid IN (225168, 226368, 227070) THEN 'rbc_trans'
              WHEN itemid IN (225170, 226369, 227071) THEN 'platelets_trans'
              ELSE 'ffp_trans' END AS treatment
       FROM inputevents
       WHERE amount > 0 AND itemid IN (225168, 226368, 227070, 225170, 226369, 227071, 220970, 226367, 227072)""",
    ("rbc_trans", "platelets_trans", "ffp_trans"))

HEPARIN_HOURS_SQL = _hours_sql(
    """SELECT stay_id, starttime, endtime, 'heparin' AS treatment FROM inputevents
       WHERE amount > 0 AND itemid IN (225152, 225975, 229597, 230044)""", ("heparin",))

BOLUS_FLUID_HOURS_SQL = _hours_sql(
    """SELECT stay_id, starttime, endtime, 'colloid_bolus' AS treatment FROM inputevents
       WHERE statusdescription IS NOT NULL AND statusdescription <> 'Rewritten'
         AND itemid IN (220864, 220862, 225174, 225795, 225796)
         AND ((rateuom = 'mL/hour' AND rate > 100) OR (rateuom = 'mL/min' AND rate > 100 / 60.0)
              OR (rateuom = 'mL/kg/hour' AND rate * patientweight > 100))
       UNION ALL
       SELECT stay_id, starttime, endtime, 'crystalloid_bolus' AS treatment FROM inputevents
       WHERE statusdescription IS NOT NULL AND statusdescription <> 'Rewritten'
         AND itemid IN (225158, 225828, 225944, 225797, 225159, 225823, 225825, 225827, 225941, 226089)
         AND ((rate IS NOT NULL AND ((rateuom = 'mL/hour' AND rate > 248) OR (rateuom = 'mL/min' AND rate > 248 / 60.0)))
              OR (rate IS NULL AND ((amountuom = 'L' AND amount > 0.248) OR (amountuom = 'ml' AND amount > 248))))""",
    ("colloid_bolus", "crystalloid_bolus"))

CHEMISTRY_PER_SPECIMEN_SQL = f"""WITH {COHORT_CTE},
chem AS (
  SELECT specimen_id, MAX(subject_id) AS subject_id, MAX(charttime) AS charttime,
    MAX(CASE WHEN itemid = 50862 THEN valuenum END) AS albumin,
    MAX(CASE WHEN itemid = 50930 THEN valuenum END) AS globulin,
    MAX(CASE WHEN itemid = 50976 THEN valuenum END) AS total_protein,
    MAX(CASE WHEN itemid = 50868 THEN valuenum END) AS aniongap,
    MAX(CASE WHEN itemid = 50882 THEN valuenum END) AS bicarbonate,
    MAX(CASE WHEN itemid = 51006 THEN valuenum END) AS bun,
    MAX(CASE WHEN itemid = 50893 THEN valuenum END) AS calcium,
    MAX(CASE WHEN itemid = 50902 THEN valuenum END) AS chloride,
    MAX(CASE WHEN itemid = 50912 THEN valuenum END) AS creatinine,
    MAX(CASE WHEN itemid = 50931 THEN valuenum END) AS glucose,
    MAX(CASE WHEN itemid = 50983 THEN valuenum END) AS sodium,
    MAX(CASE WHEN itemid = 50971 THEN valuenum END) AS potassium
  FROM labevents
  WHERE itemid IN (50862, 50930, 50976, 50868, 50882, 51006, 50893, 50902, 50912, 50931, 50983, 50971)
    AND valuenum IS NOT NULL AND valuenum <= 9999 AND (valuenum > 0 OR itemid = 50868)
  GROUP BY specimen_id
)
SELECT w.stay_id, c.specimen_id, c.subject_id, c.charttime, c.albumin, c.globulin, c.total_protein, c.aniongap,
       c.bicarbonate, c.bun, c.calcium, c.chloride, c.creatinine, c.glucose, c.sodium, c.potassium
FROM chem c JOIN win w ON w.subject_id = c.subject_id
WHERE c.charttime BETWEEN w.icu_intime AND w.icu_outtime"""

CULTURE_FEATURES_SQL = f"""WITH {COHORT_CTE}
SELECT m.microevent_id, w.stay_id, m.charttime,
  CAST(floor((epoch_us(m.charttime) - epoch_us(w.icu_intime)) / {_HOUR_US}) AS BIGINT) AS hours_in,
  m.spec_type_desc AS specimen,
  CASE m.spec_type_desc {{site_cases}} END AS culturesite,
  CASE WHEN m.test_name LIKE '%SCREEN%' THEN 1 ELSE 0 END AS screen,
  CASE WHEN m.org_name IS NOT NULL AND m.org_name <> 'NEGATIVE' THEN 1 ELSE 0 END AS positive,
  CASE WHEN m.interpretation IS NOT NULL THEN 1 ELSE 0 END AS has_sensitivity
FROM microbiologyevents m JOIN win w ON w.subject_id = m.subject_id
WHERE m.charttime IS NOT NULL AND m.charttime BETWEEN w.icu_intime AND w.icu_outtime"""


def _site_cases() -> str:
    from wardgrid.catalog import CULTURE_SITE_MAP
    return " ".join("WHEN '{}' THEN '{}'".format(k.replace("'", "''"), v) for k, v in CULTURE_SITE_MAP.items())


CULTURE_FEATURES_SQL = CULTURE_FEATURES_SQL.replace("{site_cases}", _site_cases())

PATIENT_GROUP_IDS_SQL = """
SELECT DISTINCT 'arf' AS patient_group, stay_id FROM chartevents
  WHERE itemid IN (224700, 220339) AND stay_id IS NOT NULL
UNION
SELECT DISTINCT 'arf', i.stay_id FROM icustay_detail i JOIN labevents l ON l.subject_id = i.subject_id
  WHERE l.itemid = 50819 AND l.charttime BETWEEN i.icu_intime AND i.icu_outtime
UNION
SELECT DISTINCT 'arf', stay_id FROM ventilation WHERE stay_id IS NOT NULL
UNION
SELECT DISTINCT 'shock', stay_id FROM vasoactive_agent
  WHERE stay_id IS NOT NULL AND (norepinephrine IS NOT NULL OR epinephrine IS NOT NULL OR dopamine IS NOT NULL
        OR vasopressin IS NOT NULL OR phenylephrine IS NOT NULL)"""

STAYS_WITHOUT_EVENTS_SQL = f"""WITH {COHORT_CTE}
SELECT 'ventilation' AS treatment, stay_id FROM cohort
  WHERE stay_id NOT IN (SELECT stay_id FROM ventilation WHERE stay_id IS NOT NULL)
UNION ALL
SELECT 'vasoactive', stay_id FROM cohort
  WHERE stay_id NOT IN (SELECT stay_id FROM vasoactive_agent WHERE stay_id IS NOT NULL)
UNION ALL
SELECT 'transfusion', stay_id FROM cohort
  WHERE stay_id NOT IN (SELECT stay_id FROM inputevents WHERE stay_id IS NOT NULL AND itemid IN
        (225168, 226368, 227070, 225170, 226369, 227071, 220970, 226367, 227072))"""

def _item_map_values() -> str:
    from wardgrid.catalog import ITEM_MAP_CSV
    rows = [line.split(",", 2) for line in ITEM_MAP_CSV.strip().splitlines()[1:]]
    return ", ".join("({}, '{}')".format(int(r[0]), r[1].replace("'", "''")) for r in rows)


ITEM_LOOKUP_SQL = """
WITH m AS (SELECT DISTINCT itemid, variable FROM (VALUES {values}) AS t(itemid, variable)),
counts AS (
  SELECT 'chart' AS source, itemid, COUNT(*) AS n_rows FROM chartevents GROUP BY itemid
  UNION ALL
  SELECT 'lab', itemid, COUNT(*) FROM labevents GROUP BY itemid
)
SELECT c.source, c.itemid, m.variable, c.n_rows FROM counts c LEFT JOIN m USING (itemid)""".replace(
    "{values}", _item_map_values())

BLOOD_COUNT_CTE = COHORT_CTE + """,
bc_le AS (
  SELECT *, CASE itemid WHEN 51221 THEN 'hematocrit' WHEN 51222 THEN 'hemoglobin' WHEN 51248 THEN 'mch'
    WHEN 51249 THEN 'mchc' WHEN 51250 THEN 'mcv' WHEN 51265 THEN 'platelet' WHEN 51279 THEN 'rbc'
    WHEN 51277 THEN 'rdw' WHEN 51301 THEN 'wbc' WHEN 51214 THEN 'fibrinogen' WHEN 51237 THEN 'inr'
    WHEN 51274 THEN 'pt' WHEN 51275 THEN 'ptt' END AS variable
  FROM labevents
  WHERE itemid IN (51221, 51222, 51248, 51249, 51250, 51265, 51279, 51277, 51301, 51214, 51237, 51274, 51275)
),
bc_spec AS (SELECT specimen_id, MAX(subject_id) AS subject_id, MAX(charttime) AS charttime FROM bc_le GROUP BY 1),
bc_vals AS (SELECT specimen_id, variable, MAX(valuenum) AS value FROM bc_le WHERE valuenum IS NOT NULL GROUP BY ALL),
bc AS (
  SELECT w.stay_id, s.specimen_id, v.variable, s.charttime, v.value
  FROM bc_spec s JOIN win w ON w.subject_id = s.subject_id AND s.charttime BETWEEN w.icu_intime AND w.icu_outtime
  JOIN bc_vals v USING (specimen_id)
)"""

BLOOD_COUNT_PER_SPECIMEN_SQL = f"WITH {BLOOD_COUNT_CTE} SELECT * FROM bc"

EXTRA_CTE = COHORT_CTE + """,
imap AS (SELECT DISTINCT itemid, variable FROM (VALUES {values}) AS t(itemid, variable)),
ex_chart AS (
  SELECT c.stay_id, c.charttime, c.itemid, c.value, c.valueuom FROM chartevents c JOIN win w ON c.stay_id = w.stay_id
  WHERE c.itemid IN (SELECT itemid FROM imap WHERE itemid >= 200000) AND c.valuenum IS NOT NULL
    AND c.charttime BETWEEN w.icu_intime AND w.icu_outtime
),
ex_lab AS (
  SELECT DISTINCT w.stay_id, l.charttime, l.itemid, l.value, l.valueuom FROM labevents l JOIN win w ON l.hadm_id = w.hadm_id
  WHERE l.itemid IN (SELECT itemid FROM imap WHERE itemid < 200000) AND l.valuenum > 0
    AND l.charttime BETWEEN w.icu_intime AND w.icu_outtime
),
ex_u AS (SELECT *, regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS t FROM (SELECT * FROM ex_chart UNION ALL SELECT * FROM ex_lab)),
extra AS (
  SELECT u.stay_id, u.charttime, u.itemid, m.variable,
    CASE WHEN regexp_full_match(u.t, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(u.t AS DOUBLE) END
      AS value_num,
    u.valueuom
  FROM ex_u u JOIN imap m USING (itemid)
)""".replace("{values}", _item_map_values())

CHART_LAB_EXTRA_SQL = f"WITH {EXTRA_CTE} SELECT * FROM extra"

_CHEM_BODY = CHEMISTRY_PER_SPECIMEN_SQL.split(f"WITH {COHORT_CTE},", 1)[1]
POOL_VARIABLES_SQL = (
    f"WITH {VITALS_CTE},\n" + BLOOD_COUNT_CTE.split(COHORT_CTE + ",", 1)[1] + ",\n"
    + EXTRA_CTE.split(COHORT_CTE + ",", 1)[1] + ",\n" + _CHEM_BODY.replace("\nSELECT w.stay_id", ",\nchem_rows AS (SELECT w.stay_id", 1)
    + f"""),
sides AS (
  SELECT stay_id, CAST(floor((epoch_us(charttime) - epoch_us(icu_intime)) / {_HOUR_US}) AS BIGINT) AS hours_in,
         target, value
  FROM (
    SELECT stay_id, icu_intime, charttime, 'glucose' AS target, glucose AS value, 'v' AS side FROM vit
    UNION ALL
    SELECT c.stay_id, w.icu_intime, c.charttime, x.target, x.value, 'c' FROM chem_rows c JOIN win w USING (stay_id),
      LATERAL (VALUES ('glucose', c.glucose), ('sodium', c.sodium), ('chloride', c.chloride),
                      ('bicarbonate', c.bicarbonate), ('creatinine', c.creatinine), ('bun', c.bun)) x(target, value)
    UNION ALL
    SELECT b.stay_id, w.icu_intime, b.charttime, b.variable, b.value, 'b' FROM bc b JOIN win w USING (stay_id)
      WHERE b.variable IN ('hemoglobin', 'platelet', 'wbc')
    UNION ALL
    SELECT e.stay_id, w.icu_intime, e.charttime,
      CASE e.variable WHEN 'Sodium' THEN 'sodium' WHEN 'Chloride' THEN 'chloride' WHEN 'Bicarbonate' THEN 'bicarbonate'
        WHEN 'Creatinine' THEN 'creatinine' WHEN 'Blood urea nitrogen' THEN 'bun' WHEN 'Hemoglobin' THEN 'hemoglobin'
        WHEN 'Platelets' THEN 'platelet' WHEN 'White blood cell count' THEN 'wbc' END, e.value_num, 'e'
    FROM extra e JOIN win w USING (stay_id)
    WHERE e.variable IN ('Sodium', 'Chloride', 'Bicarbonate', 'Creatinine', 'Blood urea nitrogen', 'Hemoglobin',
                         'Platelets', 'White blood cell count')
  ) WHERE value IS NOT NULL
)
SELECT stay_id, hours_in, target AS variable, AVG(value) AS mean, COUNT(*) AS count FROM sides
GROUP BY stay_id, hours_in, target""")

_SITES = [f"cul_site{i}" for i in range(14)]

CULTURE_GRID_SQL = f"""WITH {COHORT_CTE},
cf AS ({CULTURE_FEATURES_SQL.split(f"WITH {COHORT_CTE}", 1)[1]}),
lasts AS (
  SELECT DISTINCT stay_id, hours_in,
    last_value(positive IGNORE NULLS) OVER w AS positive_last,
    last_value(screen IGNORE NULLS) OVER w AS screen_last,
    last_value(has_sensitivity IGNORE NULLS) OVER w AS has_sensitivity_last,
    last_value(culturesite IGNORE NULLS) OVER w AS site
  FROM cf
  WINDOW w AS (PARTITION BY stay_id, hours_in ORDER BY charttime, microevent_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT g.stay_id, g.hours_in,
  l.positive_last, CASE WHEN l.positive_last IS NULL THEN 0 ELSE 1 END AS positive_mask,
  l.screen_last, CASE WHEN l.screen_last IS NULL THEN 0 ELSE 1 END AS screen_mask,
  l.has_sensitivity_last, CASE WHEN l.has_sensitivity_last IS NULL THEN 0 ELSE 1 END AS has_sensitivity_mask,
  {", ".join(f"CASE WHEN l.site = '{s}' THEN 1 ELSE 0 END AS {s}" for s in _SITES)}
FROM grid g LEFT JOIN lasts l ON l.stay_id = g.stay_id AND l.hours_in = g.hours_in"""

_ALL_FLAGS = ("vent", *_DRUGS, "heparin", "rbc_trans", "platelets_trans", "ffp_trans", "colloid_bolus",
              "crystalloid_bolus")


def _iv_body(sql: str) -> str:
    return sql.split("iv AS (", 1)[1].split("),\nclamped AS", 1)[0]


INTERVENTION_MATRIX_SQL = _hours_sql(" UNION ALL ".join(
    f"SELECT * FROM ({_iv_body(s)})" for s in (VENTILATION_HOURS_SQL, VASOACTIVE_HOURS_SQL, HEPARIN_HOURS_SQL,
                                               TRANSFUSION_HOURS_SQL, BOLUS_FLUID_HOURS_SQL)), _ALL_FLAGS)

_STATS_ROW = ", ".join(f"MAX(CASE WHEN variable = '{v}' THEN mean END) AS {v}__m, "
                       f"MAX(CASE WHEN variable = '{v}' THEN std END) AS {v}__s" for v in _VITALS)

ZSCORE_SQL = f"""WITH m AS ({MASK_OUTLIERS_SQL}), s AS (SELECT {_STATS_ROW} FROM ({FIT_SCALER_SQL}))
SELECT m.stay_id, m.hours_in, {", ".join(
    f"CASE WHEN s.{v}__s IS NULL OR s.{v}__s = 0 THEN NULL ELSE (m.{v}_mean - s.{v}__m) / s.{v}__s END AS {v}_mean, "
    f"m.{v}_count" for v in _VITALS)}
FROM m, s"""

IMPUTE_SQL = f"""WITH z AS ({ZSCORE_SQL})
SELECT stay_id, hours_in, {", ".join(
    f"COALESCE({v}_mean, last_value({v}_mean IGNORE NULLS) OVER (PARTITION BY stay_id ORDER BY hours_in "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), AVG({v}_mean) OVER (PARTITION BY stay_id), 0.0) AS {v}"
    for v in _VITALS)}
FROM z"""

KEY_SET_CHECK_SQL = ("SELECT CAST(NULL AS BIGINT) AS stay_id, CAST(NULL AS BOOLEAN) AS in_vital, "
                     "CAST(NULL AS BOOLEAN) AS in_inv, CAST(NULL AS BOOLEAN) AS in_static WHERE false")

_POOLED = ("glucose", "sodium", "chloride", "bicarbonate", "creatinine", "bun", "hemoglobin", "platelet", "wbc")
# Upper bounds of the pooled labs' hourly means (no lower bounds apply).
_LAB_HIGH = {"glucose": 2200, "sodium": 250, "chloride": 200, "bicarbonate": 66, "creatinine": 66, "bun": 300,
             "hemoglobin": 30, "platelet": 2200, "wbc": 1100}

HOURLY_LAB_GRID_SQL = f"""WITH {COHORT_CTE},
p AS ({POOL_VARIABLES_SQL}),
w AS (SELECT stay_id, hours_in, {", ".join(
    f"MAX(CASE WHEN variable = '{v}' THEN mean END) AS {v}_m, MAX(CASE WHEN variable = '{v}' THEN count END) AS {v}_c"
    for v in _POOLED)} FROM p GROUP BY stay_id, hours_in)
SELECT g.stay_id, g.hours_in, {", ".join(
    f"CASE WHEN w.{v}_m > {_LAB_HIGH[v]} THEN NULL ELSE w.{v}_m END AS {v}_mean, "
    f"CASE WHEN w.{v}_m > {_LAB_HIGH[v]} THEN 0 ELSE COALESCE(w.{v}_c, 0) END AS {v}_count" for v in _POOLED)}
FROM grid g LEFT JOIN w ON w.stay_id = g.stay_id AND w.hours_in = g.hours_in"""
