WITH feats AS (SELECT feature FROM logit_weights WHERE position >= 1),
nodes AS (SELECT DISTINCT tree_id, node_id, feature, gain FROM gbt_trees WHERE left_child IS NOT NULL),
mg AS (SELECT feature, avg(coalesce(gain, 0.0)) AS mean_gain FROM nodes GROUP BY feature),
j AS (SELECT f.feature, coalesce(m.mean_gain, 0.0) AS mean_gain FROM feats f LEFT JOIN mg m ON f.feature = m.feature),
imp AS (SELECT feature, CASE WHEN sum(mean_gain) OVER () > 0 THEN mean_gain / sum(mean_gain) OVER () ELSE 0.0 END AS importance FROM j)
SELECT feature, importance, row_number() OVER (ORDER BY importance DESC, feature ASC)::INTEGER AS rank FROM imp
