WITH scored AS (SELECT churn_proba AS score, churn_true AS label FROM test_predictions),
grid AS (SELECT k / 20.0 AS threshold FROM range(1, 20) r(k)),
sweep AS (
    SELECT g.threshold,
           count(*) FILTER (WHERE s.score >= g.threshold AND s.label = 1) AS tp,
           count(*) FILTER (WHERE s.score >= g.threshold AND s.label = 0) AS fp,
           count(*) FILTER (WHERE s.score < g.threshold AND s.label = 1) AS fn
    FROM grid g, scored s GROUP BY g.threshold
)
SELECT threshold::DOUBLE AS best_thr, f1 FROM (
    SELECT threshold, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM sweep
) ORDER BY f1 DESC, threshold ASC LIMIT 1
