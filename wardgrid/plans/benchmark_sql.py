"""Reference SQL (DuckDB dialect) for the task labels and class balance."""

from wardgrid.plans.timestamped_sql import (_HOUR_US, COHORT_CTE, EXTRA_CTE, VASOACTIVE_HOURS_SQL,
                                            VENTILATION_HOURS_SQL)

LABEL_MORTALITY_ROWS_SQL = f"""WITH {COHORT_CTE}
SELECT c.stay_id, CAST(c.mort_hosp AS INTEGER) AS label
FROM cohort c JOIN win w USING (stay_id)
WHERE w.max_hours + 1 >= 28 AND c.mort_hosp IS NOT NULL"""


def _onset_labels(onset_cte: str) -> str:
    return f""",
{onset_cte},
th AS (SELECT CAST(unnest([2, 6]) AS INTEGER) AS thresh)
SELECT th.thresh, w.stay_id, CAST(CASE WHEN o.onset_hour IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label,
       o.onset_hour
FROM win w CROSS JOIN th LEFT JOIN onset o USING (stay_id)
WHERE w.max_hours + 1 >= th.thresh AND (o.onset_hour IS NULL OR o.onset_hour >= th.thresh + 4)"""


LABEL_ONSET_ARF_SQL = f"WITH {EXTRA_CTE}" + _onset_labels(f"""
vh AS ({VENTILATION_HOURS_SQL}),
peep AS (
  SELECT e.stay_id, CAST(floor((epoch_us(e.charttime) - epoch_us(w.icu_intime)) / {_HOUR_US}) AS BIGINT) AS hours_in,
         e.variable, AVG(e.value_num) AS m, COUNT(e.value_num) AS c
  FROM extra e JOIN win w USING (stay_id)
  WHERE e.variable IN ('Positive end-expiratory pressure', 'Positive end-expiratory pressure Set')
    AND e.value_num IS NOT NULL
  GROUP BY ALL
),
hours AS (
  SELECT stay_id, hours_in FROM vh WHERE vent = 1
  UNION ALL
  SELECT stay_id, hours_in FROM peep WHERE c > 0 AND NOT (variable = 'Positive end-expiratory pressure' AND m > 30)
),
onset AS (SELECT stay_id, MIN(hours_in) AS onset_hour FROM hours GROUP BY stay_id)""")

LABEL_ONSET_SHOCK_SQL = f"WITH {COHORT_CTE}" + _onset_labels(f"""
va AS ({VASOACTIVE_HOURS_SQL}),
onset AS (
  SELECT stay_id, MIN(hours_in) AS onset_hour FROM va
  WHERE dopamine = 1 OR epinephrine = 1 OR norepinephrine = 1 OR phenylephrine = 1 OR vasopressin = 1
  GROUP BY stay_id
)""")

CLASS_BALANCE_SQL = f"""
WITH m AS ({LABEL_MORTALITY_ROWS_SQL}), a AS ({LABEL_ONSET_ARF_SQL}), s AS ({LABEL_ONSET_SHOCK_SQL}),
rows AS (
  SELECT 'mortality_24' AS task, label FROM m
  UNION ALL SELECT 'arf_' || CAST(thresh AS VARCHAR), label FROM a
  UNION ALL SELECT 'shock_' || CAST(thresh AS VARCHAR), label FROM s
)
SELECT task, COUNT(*) AS n_total, SUM(label) AS n_pos, COUNT(*) - SUM(label) AS n_neg,
       round(100.0 * SUM(label) / COUNT(*), 2) AS pct_pos
FROM rows GROUP BY task"""
