"""Reference SQL (DuckDB dialect) for the stand-in metric reports.

The ROC area here is counted over all positive-negative pairs, a brute-force
statement independent of the cumulative-count method of the Spark job.
"""

STAND_IN_CTE = """
scored AS (
  SELECT stay_id, 'age' AS model, CAST(hospital_expire_flag AS INTEGER) AS label,
         round(least(admission_age, 100.0) / 100.0, 2) AS score
  FROM icustay_detail
  UNION ALL
  SELECT stay_id, 'los', CAST(hospital_expire_flag AS INTEGER), round(los_icu / (los_icu + 5.0), 2)
  FROM icustay_detail WHERE los_icu IS NOT NULL
),
per_score AS (
  SELECT model, score, SUM(label) AS pos, COUNT(*) - SUM(label) AS neg FROM scored GROUP BY model, score
),
desc_cum AS (
  SELECT *, SUM(pos) OVER (PARTITION BY model ORDER BY score DESC) AS tp,
            SUM(neg) OVER (PARTITION BY model ORDER BY score DESC) AS fp,
            SUM(pos) OVER (PARTITION BY model) AS p_all, SUM(neg) OVER (PARTITION BY model) AS n_all
  FROM per_score
)"""

AUROC_SQL = f"""WITH {STAND_IN_CTE},
wins AS (
  SELECT p.model, SUM(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) AS w
  FROM scored p JOIN scored q ON p.model = q.model AND p.label = 1 AND q.label = 0
  GROUP BY p.model
),
tot AS (SELECT model, COUNT(*) AS n, SUM(label) AS n_pos, COUNT(*) - SUM(label) AS n_neg FROM scored GROUP BY model)
SELECT t.model, t.n, t.n_pos, CASE WHEN t.n_pos > 0 AND t.n_neg > 0 THEN w.w / (t.n_pos * t.n_neg) END AS auc
FROM tot t LEFT JOIN wins w USING (model)"""

AVERAGE_PRECISION_SQL = f"""WITH {STAND_IN_CTE}
SELECT model, SUM(pos + neg) AS n, SUM(pos) AS n_pos,
       CASE WHEN SUM(pos) > 0 THEN SUM(pos * tp / (tp + fp)) / SUM(pos) END AS ap
FROM desc_cum GROUP BY model"""

LOG_LOSS_SQL = f"""WITH {STAND_IN_CTE}
SELECT model, COUNT(*) AS n,
  AVG(-(label * ln(least(greatest(score, 1e-15), 1 - 1e-15))
        + (1 - label) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS log_loss
FROM scored GROUP BY model"""

CONFUSION_MATRIX_SQL = f"""WITH {STAND_IN_CTE},
cells AS (
  SELECT m.model, l.label, p.pred FROM (SELECT DISTINCT model FROM scored) m,
    (VALUES (0), (1)) l(label), (VALUES (0), (1)) p(pred)
),
counts AS (
  SELECT model, label, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS pred, COUNT(*) AS n FROM scored GROUP BY ALL
),
full_ AS (SELECT c.model, c.label, c.pred, COALESCE(n.n, 0) AS n FROM cells c LEFT JOIN counts n USING (model, label, pred))
SELECT model, label, pred, n,
  CASE WHEN SUM(n) OVER (PARTITION BY model, label) > 0 THEN n / SUM(n) OVER (PARTITION BY model, label) END AS share
FROM full_"""

ROC_PR_CURVES_SQL = f"""WITH {STAND_IN_CTE}
SELECT model, score AS threshold, tp, fp, tp / p_all AS tpr, fp / n_all AS fpr, tp / (tp + fp) AS precision,
       tp / p_all AS recall, p_all / (p_all + n_all) AS baseline
FROM desc_cum"""

THRESHOLD_SWEEP_SQL = f"""WITH {STAND_IN_CTE},
t AS (SELECT unnest(CAST([0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5] AS DOUBLE[])) AS threshold),
c AS (
  SELECT s.model, t.threshold,
    SUM(CASE WHEN s.score >= t.threshold AND s.label = 1 THEN 1 ELSE 0 END) AS tp,
    SUM(CASE WHEN s.score >= t.threshold AND s.label = 0 THEN 1 ELSE 0 END) AS fp,
    SUM(CASE WHEN s.score < t.threshold AND s.label = 1 THEN 1 ELSE 0 END) AS fn
  FROM scored s, t GROUP BY s.model, t.threshold
)
SELECT model, threshold, tp, fp, fn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall
FROM c"""
