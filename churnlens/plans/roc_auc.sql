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
SELECT CASE WHEN sum(pos) * sum(neg) > 0 THEN sum(neg * (tp - pos / 2.0)) / (sum(pos) * sum(neg))::DOUBLE END AS roc_auc,
       coalesce(sum(pos), 0)::BIGINT AS n_pos, coalesce(sum(neg), 0)::BIGINT AS n_neg
FROM cum
