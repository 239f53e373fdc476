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
),
ptot AS (SELECT sum(pos) AS p, max(idx) AS m FROM cum),
pr AS (
    SELECT (t.m - c.idx)::INTEGER AS point, c.score AS threshold, c.tp / (c.tp + c.fp)::DOUBLE AS precision,
           CASE WHEN t.p > 0 THEN c.tp / t.p::DOUBLE ELSE 1.0 END AS recall
    FROM cum c, ptot t
    UNION ALL
    SELECT coalesce(t.m, 0)::INTEGER, NULL, 1.0, 0.0 FROM ptot t
)
SELECT * FROM pr
