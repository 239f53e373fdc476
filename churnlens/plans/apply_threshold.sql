SELECT user_id, churn_proba, CASE WHEN churn_proba >= 0.10 THEN 1 ELSE 0 END AS churn_pred FROM test_predictions
