WITH report AS (SELECT DISTINCT run_id, model, roc_auc, pr_auc, f1, best_thr, fit_sec FROM candidate_report)
SELECT run_id, model AS chosen_model, roc_auc, best_thr FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY roc_auc DESC, CASE model WHEN 'lightgbm' THEN 0 WHEN 'xgboost' THEN 1 WHEN 'logreg' THEN 2 ELSE 3 END) AS r
    FROM report WHERE roc_auc IS NOT NULL
) WHERE r = 1
