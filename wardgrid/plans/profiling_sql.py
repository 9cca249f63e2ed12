"""Reference SQL (DuckDB dialect) for the profiling reports."""

from wardgrid.plans.offsets_sql import STAY_SUMMARY_OFFSETS_SQL
from wardgrid.plans.timestamped_sql import INTERVENTION_MATRIX_SQL, MASK_OUTLIERS_SQL

STAY_SUMMARY_TIMESTAMPED_SQL = """
SELECT i.subject_id, i.hadm_id, i.stay_id, i.gender, i.admission_age, i.race, i.los_icu, i.los_hospital,
  i.icu_intime, i.icu_outtime, i.hospstay_seq, i.icustay_seq, i.hospital_expire_flag,
  CASE WHEN EXISTS (SELECT 1 FROM admissions a WHERE a.hadm_id = i.hadm_id
                    AND a.deathtime BETWEEN i.icu_intime AND i.icu_outtime) THEN 1 ELSE 0 END AS death_in_icu,
  CASE WHEN EXISTS (SELECT 1 FROM ventilation v WHERE v.stay_id = i.stay_id
                    AND v.ventilation_status IN ('InvasiveVent', 'Tracheostomy')) THEN 1 ELSE 0 END AS invasive_vent,
  CASE WHEN EXISTS (SELECT 1 FROM ventilation v WHERE v.stay_id = i.stay_id
                    AND v.ventilation_status IN ('SupplementalOxygen', 'NonInvasiveVent', 'HFNC'))
       THEN 1 ELSE 0 END AS noninvasive_vent,
  CASE WHEN EXISTS (SELECT 1 FROM ventilation v WHERE v.stay_id = i.stay_id) THEN 1 ELSE 0 END AS ventilation
FROM icustay_detail i"""

GROUP_SIZE_SUMMARY_SQL = """
WITH per AS (SELECT subject_id, COUNT(*) AS k FROM icustay_detail GROUP BY subject_id),
d AS (SELECT k, COUNT(*) AS n_subjects FROM per GROUP BY k)
SELECT k AS stays_per_subject, n_subjects, n_subjects / SUM(n_subjects) OVER () AS share,
  SUM(CASE WHEN k > 1 THEN n_subjects ELSE 0 END) OVER () / SUM(n_subjects) OVER () AS share_multi
FROM d"""

RATE_BY_GROUP_SQL = """
SELECT 'admit_year' AS grouping, CAST(year(admittime) AS VARCHAR) AS group_value, COUNT(*) AS n,
       round(100.0 * AVG(hospital_expire_flag), 2) AS rate_pct FROM admissions GROUP BY 2
UNION ALL
SELECT 'admission_type', admission_type, COUNT(*), round(100.0 * AVG(hospital_expire_flag), 2)
  FROM admissions WHERE admission_type IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'insurance', insurance, COUNT(*), round(100.0 * AVG(hospital_expire_flag), 2)
  FROM admissions WHERE insurance IS NOT NULL GROUP BY 2"""

HISTOGRAM_SQL = """
WITH v AS (SELECT least(los_icu, 30.0) AS v FROM icustay_detail WHERE los_icu IS NOT NULL AND least(los_icu, 30.0) >= 0),
c AS (SELECT least(CAST(floor(v / 1.5) AS INTEGER), 19) AS bin, COUNT(*) AS n FROM v GROUP BY 1),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20))
SELECT b.bin, b.bin * 1.5 AS bin_low, (b.bin + 1) * 1.5 AS bin_high, COALESCE(c.n, 0) AS n,
  COALESCE(c.n, 0) / ((SELECT COUNT(*) FROM v) * 1.5) AS density
FROM b LEFT JOIN c USING (bin)"""

FLAG_BURDEN_SQL = f"""
WITH s AS ({STAY_SUMMARY_TIMESTAMPED_SQL}),
c AS (SELECT CAST(hospital_expire_flag + invasive_vent + noninvasive_vent AS INTEGER) AS n_flags, COUNT(*) AS n
      FROM s GROUP BY 1),
f AS (SELECT CAST(range AS INTEGER) AS n_flags FROM range(4))
SELECT f.n_flags, COALESCE(c.n, 0) AS n_stays,
  round(100.0 * COALESCE(c.n, 0) / (SELECT COUNT(*) FROM s), 2) AS pct
FROM f LEFT JOIN c USING (n_flags)"""

AGE_BANDS_SQL = """
WITH b AS (
  SELECT CASE WHEN admission_age > 0 AND admission_age <= 30 THEN '18-30'
              WHEN admission_age > 30 AND admission_age <= 50 THEN '31-50'
              WHEN admission_age > 50 AND admission_age <= 65 THEN '51-65'
              WHEN admission_age > 65 AND admission_age <= 80 THEN '66-80'
              WHEN admission_age > 80 AND admission_age <= 100 THEN '81+' END AS band,
         hospital_expire_flag
  FROM icustay_detail
)
SELECT band, CAST(CASE band WHEN '18-30' THEN 1 WHEN '31-50' THEN 2 WHEN '51-65' THEN 3 WHEN '66-80' THEN 4
                  ELSE 5 END AS INTEGER) AS band_order,
       COUNT(*) AS n_stays, SUM(hospital_expire_flag) AS deaths, SUM(hospital_expire_flag) / COUNT(*) AS death_rate
FROM b WHERE band IS NOT NULL GROUP BY band"""

DATE_FEATURES_SQL = """
SELECT hadm_id, year(admittime) AS admit_year, (epoch_us(dischtime) - epoch_us(admittime)) / 86400000000.0 AS los_days,
  (SELECT MIN(admittime) FROM admissions) AS span_start, (SELECT MAX(dischtime) FROM admissions) AS span_end
FROM admissions"""

TOP_K_VALUES_SQL = """
WITH long AS (
  SELECT 'drugname' AS column_name, drugname AS value FROM medication
  UNION ALL SELECT 'spec_type_desc', spec_type_desc FROM microbiologyevents
),
c AS (SELECT column_name, value, COUNT(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank,
             n / SUM(n) OVER (PARTITION BY column_name) AS share FROM c)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, n, share FROM r WHERE rank <= 10"""

GRAIN_CHECK_SQL = """
SELECT 'icustay_detail' AS table_name, 'stay_id' AS key_columns, (SELECT COUNT(*) FROM icustay_detail) AS n_rows,
  (SELECT COUNT(*) FROM (SELECT DISTINCT stay_id FROM icustay_detail)) AS n_keys
UNION ALL SELECT 'admissions', 'hadm_id', (SELECT COUNT(*) FROM admissions),
  (SELECT COUNT(*) FROM (SELECT DISTINCT hadm_id FROM admissions))
UNION ALL SELECT 'chartevents', 'stay_id,charttime,itemid', (SELECT COUNT(*) FROM chartevents),
  (SELECT COUNT(*) FROM (SELECT DISTINCT stay_id, charttime, itemid FROM chartevents))
UNION ALL SELECT 'labevents', 'specimen_id,itemid', (SELECT COUNT(*) FROM labevents),
  (SELECT COUNT(*) FROM (SELECT DISTINCT specimen_id, itemid FROM labevents))
UNION ALL SELECT 'lab', 'patientunitstayid,labname,labresultoffset,labresultrevisedoffset', (SELECT COUNT(*) FROM lab),
  (SELECT COUNT(*) FROM (SELECT DISTINCT patientunitstayid, labname, labresultoffset, labresultrevisedoffset FROM lab))"""

NUMERIC_SUMMARY_SQL = """
WITH long AS (
  SELECT 'icustay_detail' AS table_name, 'admission_age' AS column_name, CAST(admission_age AS DOUBLE) AS v FROM icustay_detail
  UNION ALL SELECT 'icustay_detail', 'los_icu', los_icu FROM icustay_detail
  UNION ALL SELECT 'icustay_detail', 'los_hospital', los_hospital FROM icustay_detail
  UNION ALL SELECT 'patient', 'admissionheight', admissionheight FROM patient
  UNION ALL SELECT 'patient', 'admissionweight', admissionweight FROM patient
  UNION ALL SELECT 'patient', 'unitdischargeoffset', CAST(unitdischargeoffset AS DOUBLE) FROM patient
)
SELECT table_name, column_name, COUNT(v) AS n, AVG(v) AS mean, CASE WHEN COUNT(v) >= 2 THEN STDDEV_SAMP(v) END AS std,
  MIN(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
  MAX(v) AS max, 100.0 * SUM(CASE WHEN v IS NULL THEN 1 ELSE 0 END) / COUNT(*) AS pct_missing
FROM long GROUP BY table_name, column_name"""

CATEGORICAL_SUMMARY_SQL = """
WITH long AS (
  SELECT 'icustay_detail' AS table_name, 'gender' AS column_name, gender AS v FROM icustay_detail
  UNION ALL SELECT 'icustay_detail', 'race', race FROM icustay_detail
  UNION ALL SELECT 'admissions', 'admission_type', admission_type FROM admissions
  UNION ALL SELECT 'admissions', 'insurance', insurance FROM admissions
  UNION ALL SELECT 'admissions', 'discharge_location', discharge_location FROM admissions
  UNION ALL SELECT 'admissions', 'marital_status', marital_status FROM admissions
  UNION ALL SELECT 'patient', 'gender', gender FROM patient
  UNION ALL SELECT 'patient', 'ethnicity', ethnicity FROM patient
  UNION ALL SELECT 'patient', 'hospitaldischargestatus', hospitaldischargestatus FROM patient
  UNION ALL SELECT 'patient', 'unittype', unittype FROM patient
),
c AS (SELECT table_name, column_name, v, COUNT(*) AS n FROM long WHERE v IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, v) AS rk FROM c),
top AS (SELECT table_name, column_name, list(v ORDER BY rk) AS top_values, list(n ORDER BY rk) AS top_counts
        FROM r WHERE rk <= 3 GROUP BY ALL),
base AS (SELECT table_name, column_name, COUNT(DISTINCT v) AS n_distinct,
                SUM(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS n_missing FROM long GROUP BY ALL)
SELECT b.table_name, b.column_name, b.n_distinct, b.n_missing, COALESCE(t.top_values, []) AS top_values,
       COALESCE(t.top_counts, []) AS top_counts
FROM base b LEFT JOIN top t USING (table_name, column_name)"""

CORRELATION_MATRIX_SQL = f"""
WITH s AS ({STAY_SUMMARY_TIMESTAMPED_SQL}),
long AS (
  UNPIVOT (SELECT stay_id, hospital_expire_flag, death_in_icu, invasive_vent, noninvasive_vent, ventilation FROM s)
  ON hospital_expire_flag, death_in_icu, invasive_vent, noninvasive_vent, ventilation INTO NAME var VALUE x
)
SELECT a.var AS var_a, b.var AS var_b,
  CASE WHEN stddev_pop(a.x) > 0 AND stddev_pop(b.x) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(a.x, b.x) / (stddev_pop(a.x) * stddev_pop(b.x)))) END AS corr
FROM long a JOIN long b ON a.stay_id = b.stay_id GROUP BY a.var, b.var"""

_TS_OUT = ("hospital_expire_flag", "death_in_icu", "invasive_vent", "noninvasive_vent", "ventilation")

OUTCOME_PREVALENCE_SQL = f"""
WITH t AS ({STAY_SUMMARY_TIMESTAMPED_SQL}), o AS ({STAY_SUMMARY_OFFSETS_SQL}),
long AS (
  {" UNION ALL ".join(f"SELECT 'timestamped' AS source, '{c}' AS outcome, {c} AS v FROM t" for c in _TS_OUT)}
  UNION ALL SELECT 'offset', 'hospital_expire_flag', hospital_expire_flag FROM o
  UNION ALL SELECT 'offset', 'death_in_icu', death_in_icu FROM o
)
SELECT source, outcome, COUNT(*) AS n_stays, SUM(CASE WHEN v = 1 THEN 1 ELSE 0 END) AS n_positive,
  SUM(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS n_null,
  round(100.0 * SUM(CASE WHEN v = 1 THEN 1 ELSE 0 END) / COUNT(*), 2) AS pct
FROM long GROUP BY source, outcome"""

SOURCE_COMPARISON_SQL = f"""
WITH t AS ({STAY_SUMMARY_TIMESTAMPED_SQL}), o AS ({STAY_SUMMARY_OFFSETS_SQL})
SELECT 'timestamped' AS source, COUNT(*) AS n_stays, 100.0 * AVG(hospital_expire_flag) AS mort_pct,
  AVG(admission_age) AS mean_age, 100.0 * SUM(CASE WHEN gender = 'M' THEN 1 ELSE 0 END) / COUNT(*) AS male_pct,
  AVG(los_icu * 24.0) AS mean_los_hours
FROM t
UNION ALL
SELECT 'offset', COUNT(*), 100.0 * AVG(hospital_expire_flag),
  AVG(CASE WHEN age = '> 89' THEN 90.0 WHEN regexp_full_match(age, '[0-9]+') THEN CAST(age AS DOUBLE) END),
  100.0 * SUM(CASE WHEN gender = 'Male' THEN 1 ELSE 0 END) / COUNT(*), AVG(icu_los_hours)
FROM o"""

_FLAGS = ("vent", "dopamine", "epinephrine", "norepinephrine", "phenylephrine", "vasopressin", "dobutamine",
          "milrinone", "heparin", "rbc_trans", "platelets_trans", "ffp_trans", "colloid_bolus", "crystalloid_bolus")

INTERVENTION_COVERAGE_SQL = f"""
WITH inv AS ({INTERVENTION_MATRIX_SQL}),
long AS (UNPIVOT (SELECT stay_id, {", ".join(_FLAGS)} FROM inv) ON {", ".join(_FLAGS)} INTO NAME intervention VALUE v),
per AS (SELECT intervention, stay_id, MAX(v) AS ever FROM long GROUP BY ALL)
SELECT l.intervention, 100.0 * SUM(l.v) / COUNT(*) AS pct_hours,
  (SELECT 100.0 * SUM(ever) / COUNT(*) FROM per p WHERE p.intervention = l.intervention) AS pct_stays
FROM long l GROUP BY l.intervention"""

_V = ("heart_rate", "sbp", "dbp", "mbp", "sbp_ni", "dbp_ni", "mbp_ni", "resp_rate", "temperature", "spo2", "glucose")

VARIABLE_COVERAGE_SQL = f"""
WITH m AS ({MASK_OUTLIERS_SQL}),
long AS ({" UNION ALL ".join(f"SELECT stay_id, '{v}' AS variable, {v}_mean AS x FROM m" for v in _V)}),
per AS (SELECT variable, stay_id, COUNT(x) AS k FROM long GROUP BY ALL)
SELECT l.variable,
  (SELECT 100.0 * SUM(CASE WHEN k > 0 THEN 1 ELSE 0 END) / COUNT(*) FROM per p WHERE p.variable = l.variable)
    AS pct_available,
  100.0 * COUNT(l.x) / COUNT(*) AS pct_measured, AVG(l.x) AS mean, STDDEV_SAMP(l.x) AS std, MIN(l.x) AS min,
  MAX(l.x) AS max
FROM long l GROUP BY l.variable"""
