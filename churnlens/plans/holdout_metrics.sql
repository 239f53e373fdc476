WITH scored AS (SELECT churn_proba AS score, churn_true AS label FROM test_predictions),
per_score AS (
    SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM scored GROUP BY score
),
cum AS (
    SELECT score, pos, neg,
           sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
           sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
           row_number() OVER (ORDER BY score DESC) AS idx
    FROM per_score
)
SELECT
    (SELECT CASE WHEN sum(pos) * sum(neg) > 0 THEN sum(neg * (tp - pos / 2.0)) / (sum(pos) * sum(neg))::DOUBLE END FROM cum) AS roc_auc,
    (SELECT CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)::DOUBLE) / sum(pos)::DOUBLE ELSE 0.0 END FROM cum) AS pr_auc,
    (SELECT CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END
     FROM (SELECT count(*) FILTER (WHERE score >= 0.10 AND label = 1) AS tp,
                  count(*) FILTER (WHERE score >= 0.10 AND label = 0) AS fp,
                  count(*) FILTER (WHERE score < 0.10 AND label = 1) AS fn FROM scored)) AS f1,
    0.10::DOUBLE AS best_threshold_used,
    (SELECT count(*) FROM scored) AS n_test,
    (SELECT count(*) FILTER (WHERE label = 1) FROM scored) AS n_pos_test,
    (SELECT count(*) FILTER (WHERE label = 0) FROM scored) AS n_neg_test,
    'future' AS labels_source
