WITH s AS (SELECT churn_proba AS score, churn_true AS label FROM test_predictions),
n AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS p FROM s),
ranked AS (SELECT score, row_number() OVER (ORDER BY score) - 1 AS r FROM s),
cuts AS (SELECT DISTINCT r.score AS cut FROM ranked r, n, range(1, 10) t(i) WHERE r.r = least(n.n - 1, (n.n * t.i) // 10)),
binned AS (SELECT s.*, (SELECT count(*) FROM cuts WHERE cut <= s.score) AS b FROM s),
nb AS (SELECT count(*) + 1 AS k FROM cuts)
SELECT (nb.k - b)::INTEGER AS bin, count(*) AS n_users, count(*) FILTER (WHERE label = 1) AS churners,
       count(*) FILTER (WHERE label = 1) / count(*)::DOUBLE AS churn_rate,
       (count(*) FILTER (WHERE label = 1) / count(*)::DOUBLE) / (n.p / n.n::DOUBLE) AS lift,
       min(score) AS min_score, max(score) AS max_score
FROM binned, n, nb GROUP BY b, nb.k, n.p, n.n
