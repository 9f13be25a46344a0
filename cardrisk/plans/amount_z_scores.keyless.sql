-- without: transaction_id
-- Global z-score, tier and outlier flag per distinct transaction, without its key.
WITH {scored_fact}
SELECT transaction_timestamp, transaction_amount AS amount, amount_z_score, is_amount_outlier_3sigma, amount_risk_category
FROM fact
