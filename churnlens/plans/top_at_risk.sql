SELECT row_number() OVER (ORDER BY churn_proba DESC, user_id ASC)::INTEGER AS rank, user_id, churn_proba, churn_true
FROM test_predictions ORDER BY churn_proba DESC, user_id ASC LIMIT 200
