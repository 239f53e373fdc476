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
tot AS (SELECT sum(pos) AS p, sum(neg) AS n, max(idx) AS m FROM cum),
nxt AS (SELECT c.*, lead(pos) OVER (ORDER BY idx) AS pos_next, lead(neg) OVER (ORDER BY idx) AS neg_next FROM cum c),
kept AS (
    SELECT n.* FROM nxt n, tot t
    WHERE NOT (t.m > 2 AND n.idx > 1 AND n.idx < t.m AND n.pos_next = n.pos AND n.neg_next = n.neg)
),
roc AS (
    SELECT 0 AS point, 'Infinity'::DOUBLE AS threshold,
           CASE WHEN t.n > 0 THEN 0.0 END AS fpr, CASE WHEN t.p > 0 THEN 0.0 END AS tpr FROM tot t
    UNION ALL
    SELECT row_number() OVER (ORDER BY k.score DESC)::INTEGER AS point, k.score AS threshold,
           CASE WHEN t.n > 0 THEN k.fp / t.n::DOUBLE END AS fpr, CASE WHEN t.p > 0 THEN k.tp / t.p::DOUBLE END AS tpr
    FROM kept k, tot t
),
ptot AS (SELECT sum(pos) AS p, max(idx) AS m FROM cum),
pr AS (
    SELECT (t.m - c.idx)::INTEGER AS point, c.score AS threshold, c.tp / (c.tp + c.fp)::DOUBLE AS precision,
           CASE WHEN t.p > 0 THEN c.tp / t.p::DOUBLE ELSE 1.0 END AS recall
    FROM cum c, ptot t
    UNION ALL
    SELECT coalesce(t.m, 0)::INTEGER, NULL, 1.0, 0.0 FROM ptot t
)
SELECT
    (SELECT CASE WHEN count(*) FILTER (WHERE a.fpr IS NULL OR a.tpr IS NULL OR b.fpr IS NULL OR b.tpr IS NULL) = 0
                 THEN coalesce(sum(abs(b.fpr - a.fpr) * (a.tpr + b.tpr) / 2), 0.0) END
     FROM roc a JOIN roc b ON b.point = a.point + 1) AS roc_area,
    (SELECT coalesce(sum(abs(b.recall - a.recall) * (a.precision + b.precision) / 2), 0.0)
     FROM pr a JOIN pr b ON b.point = a.point + 1) AS pr_area
