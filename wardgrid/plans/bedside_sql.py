"""Reference SQL of the specimen, coma, culture, treatment and comorbidity panels."""

from __future__ import annotations

from wardgrid import catalog
from wardgrid.plans import offsets_sql, timestamped_sql
from wardgrid.plans.bedside import CHARTED_TREATMENTS, OFFSET_CULTURE_SITES, OFFSET_DRUGS, SPECIMEN_ITEMS

_ITEMS = ", ".join(f"({code}, '{name}')" for name, code in SPECIMEN_ITEMS.items())

SPECIMEN_PANELS_SQL = f"""WITH {timestamped_sql.COHORT_CTE},
items(itemid, variable) AS (VALUES {_ITEMS}),
found AS (SELECT l.subject_id, l.specimen_id, l.charttime, l.valuenum, i.variable FROM labevents l JOIN items i USING (itemid)),
drawn AS (SELECT subject_id, specimen_id, max(charttime) AS charttime FROM found GROUP BY ALL),
best AS (SELECT subject_id, specimen_id, variable, max(valuenum) AS value FROM found WHERE valuenum IS NOT NULL GROUP BY ALL)
SELECT w.stay_id, specimen_id, variable, d.charttime, value
FROM best JOIN drawn d USING (subject_id, specimen_id) JOIN win w USING (subject_id)
WHERE d.charttime BETWEEN w.icu_intime AND w.icu_outtime"""

COMA_SCORES_SQL = f"""WITH {timestamped_sql.COHORT_CTE},
part AS (
  SELECT c.stay_id, w.icu_intime, c.charttime, c.itemid, max(c.valuenum) AS v FROM chartevents c JOIN win w USING (stay_id)
  WHERE c.charttime BETWEEN w.icu_intime AND w.icu_outtime AND c.valuenum >= 1
    AND ((c.itemid = 220739 AND c.valuenum <= 4) OR (c.itemid = 223900 AND c.valuenum <= 5) OR (c.itemid = 223901 AND c.valuenum <= 6))
  GROUP BY ALL),
latest AS (
  SELECT t.stay_id, t.icu_intime, t.charttime, p.itemid, max_by(p.v, p.charttime) AS v
  FROM (SELECT DISTINCT stay_id, icu_intime, charttime FROM part) t JOIN part p ON p.stay_id = t.stay_id AND p.charttime <= t.charttime
  GROUP BY ALL),
score AS (
  SELECT 'timestamped' AS source, stay_id, CAST(floor(epoch_us(charttime) / 3600000000.0 - epoch_us(icu_intime) / 3600000000.0 + 1e-9) AS BIGINT) AS hours_in, sum(v) AS v
  FROM latest GROUP BY stay_id, icu_intime, charttime HAVING count(*) = 3
  UNION ALL
  SELECT 'offset', o.patientunitstayid, CAST(floor(o.nursingchartoffset / 60.0) AS BIGINT), o.v
  FROM (SELECT patientunitstayid, nursingchartoffset, avg(v) AS v
        FROM (SELECT *, CASE WHEN regexp_full_match(nursingchartvalue, '-?[0-9]+\\.?[0-9]*') THEN CAST(nursingchartvalue AS DOUBLE) END AS v FROM nursecharting)
        WHERE nursingchartcelltypevallabel = 'Glasgow coma score' AND nursingchartcelltypevalname = 'GCS Total' AND nursingchartoffset >= 0 AND v BETWEEN 3 AND 15
        GROUP BY ALL) o
  JOIN ({offsets_sql.COHORT_OFFSETS_SQL}) c USING (patientunitstayid)
  WHERE floor(o.nursingchartoffset / 60.0) <= floor(c.unitdischargeoffset / 60.0))
SELECT source, stay_id, hours_in, avg(v) AS gcs_mean, count(*) AS gcs_count FROM score GROUP BY ALL"""


def _rule(rules) -> str:
    texts = lambda values: [f"'{v}'" for v in values]
    return " OR ".join(f"left(code, {n}) IN ({', '.join(texts(v))})" if test == "in" else f"left(code, {n}) BETWEEN {' AND '.join(texts(v))}"
                       for n, test, v in rules)


_FLAGS = ", ".join(f"CAST(max(CASE WHEN {_rule(rules)} THEN 1 ELSE 0 END) AS INT) AS {name}" for name, rules in catalog.CHARLSON_ICD9_RULES)
_NAMES = ", ".join(f"f.{name}" for name, _ in catalog.CHARLSON_ICD9_RULES)

COMORBIDITY_FLAGS_SQL = f"""WITH codes AS (
  SELECT hadm_id, CASE WHEN icd_version = 9 AND length(icd_code) > 3 THEN left(icd_code, 3) || '.' || substr(icd_code, 4)
                       WHEN icd_version = 9 THEN icd_code END AS code FROM diagnoses_icd
  UNION ALL SELECT hadm_id, unnest(icd9_codes) FROM diagnoses_icd WHERE icd_version = 10),
a AS (SELECT hadm_id, {_FLAGS} FROM codes GROUP BY hadm_id),
b AS (SELECT patientunitstayid, {_FLAGS} FROM (SELECT patientunitstayid, icd9code AS code FROM diagnosis) GROUP BY patientunitstayid)
SELECT 'timestamped' AS source, s.stay_id, {_NAMES} FROM icustay_detail s LEFT JOIN a f USING (hadm_id)
UNION ALL SELECT 'offset', p.patientunitstayid, {_NAMES} FROM patient p LEFT JOIN b f USING (patientunitstayid)"""

_HOURS = f"""hours AS (
  SELECT patientunitstayid, unitdischargeoffset, unnest(range(CAST(floor(unitdischargeoffset / 60.0) AS BIGINT) + 1)) AS hours_in
  FROM ({offsets_sql.COHORT_OFFSETS_SQL}))"""
_SITES = ", ".join(f"('{site}', '{column}')" for site, column in OFFSET_CULTURE_SITES.items())
_LAST = ", ".join(f"max_by({f}, o) FILTER ({f} IS NOT NULL) AS {f}" for f in ("positive", "screen", "has_sensitivity", "site"))

CULTURE_GRID_OFFSETS_SQL = f"""WITH {_HOURS},
sites(culturesite, site) AS (VALUES {_SITES}),
rows_ AS (
  SELECT m.patientunitstayid, CAST(floor(culturetakenoffset / 60.0) AS BIGINT) AS hours_in, culturetakenoffset * 1000000000 + microlabid AS o,
    CASE WHEN organism = 'no growth' THEN 0 WHEN organism <> '' THEN 1 END AS positive, CASE WHEN antibiotic <> '' THEN 1 END AS screen,
    CASE sensitivitylevel WHEN 'Sensitive' THEN 1 WHEN 'Resistant' THEN 0 END AS has_sensitivity, s.site
  FROM microlab m LEFT JOIN sites s USING (culturesite) WHERE culturetakenoffset >= 0),
last AS (SELECT patientunitstayid, hours_in, {_LAST} FROM rows_ GROUP BY ALL)
SELECT patientunitstayid, hours_in,
  {", ".join(f"{f} AS {f}_last, CAST({f} IS NOT NULL AS INT) AS {f}_mask" for f in ("positive", "screen", "has_sensitivity"))},
  {", ".join(f"CAST(coalesce(site = '{c}', false) AS INT) AS {c}" for c in catalog.CULTURE_SITE_COLUMNS)}
FROM hours LEFT JOIN last USING (patientunitstayid, hours_in)"""


def _drug(name: str) -> str:
    text = "replace(lower(drugname), 'norepinephrine', '')" if name == "epinephrine" else "lower(drugname)"
    return f"SELECT patientunitstayid, '{name}' AS flag, drugorderoffset AS a, drugstopoffset AS b FROM medication WHERE drugordercancelled = 'No' AND contains({text}, '{name}')"


def _charted(name: str, words: tuple[str, ...]) -> str:
    test = " OR ".join(f"contains(lower(cellpath), '{w}')" for w in words)
    return f"SELECT patientunitstayid, '{name}', min(intakeoutputoffset), max(intakeoutputoffset) FROM intakeoutput WHERE {test} GROUP BY patientunitstayid"


INTERVENTION_MATRIX_OFFSETS_SQL = f"""WITH {_HOURS},
spans AS ({" UNION ALL ".join([*map(_drug, OFFSET_DRUGS), *(_charted(n, w) for n, w in CHARTED_TREATMENTS.items())])}),
hit AS (
  SELECT DISTINCT h.patientunitstayid, h.hours_in, flag FROM hours h JOIN spans s USING (patientunitstayid)
  WHERE a IS NOT NULL AND b IS NOT NULL AND h.hours_in BETWEEN floor(greatest(a, 0) / 60.0) AND floor(least(b, unitdischargeoffset) / 60.0)),
wide AS (SELECT patientunitstayid, hours_in, {", ".join(f"max(CAST(flag = '{f}' AS INT)) AS {f}" for f in (*OFFSET_DRUGS, *CHARTED_TREATMENTS))} FROM hit GROUP BY ALL)
SELECT patientunitstayid, hours_in, x.antibiotic, {", ".join(f"coalesce({f}, 0) AS {f}" for f in (*OFFSET_DRUGS, *CHARTED_TREATMENTS))}
FROM hours LEFT JOIN wide USING (patientunitstayid, hours_in) JOIN ({offsets_sql.ANTIBIOTIC_HOURS_OFFSETS_SQL}) x USING (patientunitstayid, hours_in)"""
