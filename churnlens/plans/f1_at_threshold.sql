WITH scored AS (SELECT churn_proba AS score, churn_true AS label FROM test_predictions)
SELECT 0.10::DOUBLE AS threshold, tp, fp, fn,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM (SELECT count(*) FILTER (WHERE score >= 0.10 AND label = 1) AS tp,
             count(*) FILTER (WHERE score >= 0.10 AND label = 0) AS fp,
             count(*) FILTER (WHERE score < 0.10 AND label = 1) AS fn FROM scored)
