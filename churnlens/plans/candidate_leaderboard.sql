WITH report AS (SELECT DISTINCT run_id, model, roc_auc, pr_auc, f1, best_thr, fit_sec FROM candidate_report)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY roc_auc DESC NULLS LAST, CASE model WHEN 'lightgbm' THEN 0 WHEN 'xgboost' THEN 1 WHEN 'logreg' THEN 2 ELSE 3 END, model)::INTEGER AS rank,
       model, roc_auc, pr_auc, f1, best_thr, fit_sec
FROM report
