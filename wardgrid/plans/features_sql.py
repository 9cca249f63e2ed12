"""Reference SQL of the hourly lab and bedside grids, the whole feature table and the comparison of both sources."""

from __future__ import annotations

from collections.abc import Mapping

from wardgrid import catalog
from wardgrid.plans import bedside_sql, features, offsets_sql, timestamped_sql

_HOUR = "CAST(floor((epoch_us(charttime) - epoch_us(icu_intime)) / 3600000000.0) AS BIGINT)"


def _values(names: Mapping[str, object]) -> str:
    text = lambda v: str(v) if isinstance(v, (int, float)) else "'{}'".format(v.replace("'", "''"))
    return ", ".join(f"({text(k)}, {text(v)})" for k, v in names.items())


def _bounded(rows: str, bounds) -> str:
    low, high = bounds
    return f"""SELECT r.* FROM (SELECT * EXCLUDE (value), avg(value) AS mean FROM ({rows}) WHERE value IS NOT NULL GROUP BY ALL) r
  LEFT JOIN (VALUES {_values(low)}) l(variable, b) ON l.variable = r.variable LEFT JOIN (VALUES {_values(high)}) h(variable, b) ON h.variable = r.variable
  WHERE coalesce(r.mean >= l.b, true) AND coalesce(r.mean <= h.b, true)"""


def _lab_rows(hours: str, means: str, key: str) -> str:
    names = ", ".join(f"('{v}')" for v in features.LABS)
    return f"""SELECT h.{key}, h.hours_in, n.variable, m.mean, CAST(m.mean IS NOT NULL AS INT) AS mask
FROM {hours} h CROSS JOIN (VALUES {names}) n(variable) LEFT JOIN {means} m ON m.{key} = h.{key} AND m.hours_in = h.hours_in AND m.variable = n.variable"""


_CHEMISTRY = " UNION ALL ".join(f"SELECT stay_id, charttime, '{'calcium_chem' if c == 'calcium' else c}' AS variable, {c} AS value FROM chemistry"
                                for c in features.CHEMISTRY_ITEMS if c != "globulin")
LAB_GRID_FULL_SQL = f"""WITH {timestamped_sql.COHORT_CTE},
chemistry AS MATERIALIZED ({timestamped_sql.CHEMISTRY_PER_SPECIMEN_SQL}),
lab_value AS (
  {_CHEMISTRY}
  UNION ALL SELECT stay_id, charttime, 'glucose', glucose FROM ({timestamped_sql.VITALS_PER_CHARTTIME_SQL})
  UNION ALL SELECT stay_id, charttime, variable, value FROM ({timestamped_sql.BLOOD_COUNT_PER_SPECIMEN_SQL})
  UNION ALL SELECT stay_id, charttime, variable, value FROM ({bedside_sql.SPECIMEN_PANELS_SQL})
  UNION ALL SELECT e.stay_id, e.charttime, n.target, e.value_num FROM ({timestamped_sql.CHART_LAB_EXTRA_SQL}) e
    JOIN (VALUES {_values(features.EXTRA_LABS)}) n(variable, target) USING (variable)),
lab_mean AS ({_bounded(f"SELECT stay_id, {_HOUR} AS hours_in, variable, value FROM lab_value JOIN win USING (stay_id)", features.TIMESTAMPED_BOUNDS)})
{_lab_rows("grid", "lab_mean", "stay_id")}"""

_OFFSET_NAMES = features.OFFSET_LABS | features.OFFSET_LABS_UNLIMITED | {features.OFFSET_BANDS: "bands"}
_QUOTED = lambda names: ", ".join("'{}'".format(n.replace("'", "''")) for n in names)
_OFFSET_CLEAN = offsets_sql._clean_labs(_QUOTED(_OFFSET_NAMES), f"""labresult > 0 AND (labname NOT IN ({_QUOTED(features.OFFSET_LABS)}) OR labresult <= 9999)
    AND (labname <> '-bands' OR labresult <= 100)""")
_GASES = " UNION ALL ".join(f"SELECT patientunitstayid, chartoffset, '{v}', {c} FROM gases" for c, v in features.OFFSET_GASES.items())
LAB_GRID_OFFSETS_SQL = f"""WITH {offsets_sql.COHORT_CTE}, {bedside_sql._HOURS}, {_OFFSET_CLEAN},
gases AS MATERIALIZED ({offsets_sql.BLOOD_GAS_OFFSETS_SQL}),
lab_value AS (
  SELECT k.patientunitstayid, k.labresultoffset AS chartoffset, n.variable, max(k.labresult) AS value
  FROM kept k JOIN (VALUES {_values(_OFFSET_NAMES)}) n(labname, variable) USING (labname) GROUP BY ALL
  UNION ALL {_GASES}),
lab_mean AS ({_bounded("SELECT patientunitstayid, CAST(floor(chartoffset / 60.0) AS BIGINT) AS hours_in, variable, value FROM lab_value", features.OFFSET_BOUNDS)})
{_lab_rows("hours", "lab_mean", "patientunitstayid")}"""

_BEDSIDE = ", ".join(f"max(m.mean) FILTER (m.variable = '{v}') AS {v}_mean, CAST(count(m.mean) FILTER (m.variable = '{v}') > 0 AS INT) AS {v}_mask"
                     for v in features.BEDSIDE)
BEDSIDE_GRID_SQL = f"""WITH {timestamped_sql.COHORT_CTE}, {bedside_sql._HOURS},
coma AS MATERIALIZED ({bedside_sql.COMA_SCORES_SQL}),
charted AS ({_bounded(f'''SELECT stay_id, {_HOUR} AS hours_in, n.target AS variable, value_num AS value
    FROM ({timestamped_sql.CHART_LAB_EXTRA_SQL}) JOIN win USING (stay_id) JOIN (VALUES {_values(features.EXTRA_BEDSIDE)}) n(variable, target) USING (variable)''',
                      features.TIMESTAMPED_BOUNDS)}),
noted AS ({_bounded(f'''SELECT patientunitstayid AS stay_id, CAST(floor(intakeoutputoffset / 60.0) AS BIGINT) AS hours_in, variable, cellvaluenumeric AS value
    FROM intakeoutput JOIN (VALUES {_values(features.CHARTED_OUTPUTS)}) n(variable, part) ON contains(lower(cellpath), part) WHERE intakeoutputoffset >= 0
    UNION ALL SELECT patientunitstayid, CAST(floor(chartoffset / 60.0) AS BIGINT), 'peep', peep FROM ({offsets_sql.BLOOD_GAS_OFFSETS_SQL})''',
                    features.OFFSET_BOUNDS)}),
m AS (SELECT source, stay_id, hours_in, 'gcs' AS variable, gcs_mean AS mean FROM coma
  UNION ALL SELECT 'timestamped', * FROM charted UNION ALL SELECT 'offset', * FROM noted),
h AS (SELECT 'timestamped' AS source, stay_id, hours_in FROM grid UNION ALL SELECT 'offset', patientunitstayid, hours_in FROM hours)
SELECT h.source, h.stay_id, h.hours_in, {_BEDSIDE} FROM h LEFT JOIN m USING (source, stay_id, hours_in) GROUP BY ALL"""


def _one(name: str, value: str, mask: str, table: str, source: str, key: str) -> str:
    return f"SELECT '{source}' AS source, {key} AS stay_id, hours_in, '{name}' AS variable, CAST({value} AS DOUBLE) AS value, CAST({mask} AS INT) AS mask FROM {table}"


def _recorded(source: str, key: str, cultures: str, treatments: str, absent: tuple[str, ...]) -> list[str]:
    return ([_one(f, f"{f}_last", f"{f}_mask", cultures, source, key) for f in features.bedside.CULTURE_FIELDS]
            + [_one(c, c, "1", cultures, source, key) for c in catalog.CULTURE_SITE_COLUMNS]
            + [_one(f, *(("NULL", "0") if f in absent else (f, "1")), treatments, source, key) for f in features.FLAGS])


RECORDED_FEATURES_SQL = f"""WITH a AS MATERIALIZED ({timestamped_sql.CULTURE_GRID_SQL}), b AS MATERIALIZED ({timestamped_sql.INTERVENTION_MATRIX_SQL}),
c AS MATERIALIZED ({bedside_sql.CULTURE_GRID_OFFSETS_SQL}), d AS MATERIALIZED ({bedside_sql.INTERVENTION_MATRIX_OFFSETS_SQL})
{" UNION ALL ".join(_recorded("timestamped", "stay_id", "a", "b", ("antibiotic", "crrt")) + _recorded("offset", "patientunitstayid", "c", "d", ("vent",)))}"""
